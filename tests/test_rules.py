"""Tests for ties, nulls and edge cases in job rules, on synthetic rows with hand-computed results."""

from __future__ import annotations

from stayledger.plans import (
    crawl,
    duplicates,
    hosts,
    maps,
    owners,
    permits,
    registry,
    sales,
)
from tests import building as b
from tests.comparing import rows


def edit(edit_id: int, listing_id: str, days: float = 0, **fields: object) -> dict:
    return dict(
        edit_id=edit_id,
        listing_id=listing_id,
        edited_at=b.timestamp_at(days=days),
        **fields,
    )


def write_host_tables(input_dir) -> str:
    return b.write_tables(
        input_dir,
        registry_rows=[
            b.stored("blank", host_id="", host_name=""),
            b.stored("half", host_id="kept"),
            b.stored("full", host_id="7", host_name="Kept"),
            b.stored("nameless"),
            b.stored("unasked"),
        ],
        detail_pages=[
            *(
                b.make_host_lookup(n, listing_id, 7, "Jo")
                for n, listing_id in enumerate(["blank", "half", "full", "x"])
            ),
            b.make_host_lookup(8, "blank", "old", "Old", fetched_at=b.timestamp_at()),
            b.make_host_lookup(9, "nameless", "9", None),
        ],
    )


def test_host_backfill_fills_missing_fields_without_overwriting(spark, inputs):
    assert rows(hosts.host_backfill(spark, write_host_tables(inputs)).drop("city")) == [
        ("blank", "7", "Jo", True, True),
        ("full", "7", "Kept", False, False),
        ("half", "kept", "Jo", False, True),
        ("nameless", "9", None, True, False),
        ("unasked", None, None, False, False),
    ]


def test_host_conflicts_ignore_missing_values(spark, inputs):
    assert rows(
        hosts.host_conflicts(spark, write_host_tables(inputs)).drop("city", "lookup_id")
    ) == [
        ("full", "host_name", "Kept", "Jo"),
        ("half", "host_id", "kept", "7"),
    ]


def test_listings_match_parcels_without_unit_on_exact_address(spark, inputs):
    addresses = {
        "two": ("1", "Große St"),
        "space": ("1", "Große St "),
        "blank": ("", ""),
    }
    addresses |= {
        "unit": ("2", "Elm St"),
        "lower": ("3", "Elm St"),
        "abroad": ("4", "Elm St"),
    }
    source = b.write_tables(
        inputs,
        registry_rows=[
            b.stored(listing_id, **b.address(*address))
            for listing_id, address in addresses.items()
        ],
        parcels=[
            b.address("1", "GROSSE ST", owner_raw="DOE, JO"),
            b.address("1", "GROSSE ST", unit=""),
            *(
                b.address("2", "ELM ST", unit=" "),
                b.address("3", "Elm St"),
                b.address("", ""),
            ),
            b.address("4", "ELM ST", city="Elsewhere"),
        ],
    )
    assert rows(
        owners.listing_owners(spark, source), "listing_id", "record_id", "owner_name"
    ) == [
        *(
            (listing_id, None, None)
            for listing_id in ("abroad", "blank", "lower", "space")
        ),
        *(("two", 1, "Jo Doe"), ("two", 2, None), ("unit", None, None)),
    ]


def test_networks_link_hosts_and_owners_ignoring_nulls_and_name_collisions(
    spark, inputs
):
    source = b.write_tables(
        inputs,
        registry_rows=[
            b.stored("9", host_id="h"),
            b.stored("10", host_id="h", **b.address("1", "Elm St")),
            b.stored("11", host_id="i", **b.address("1", "Elm St", city="Elsewhere")),
            b.stored("20", host_id="Jo Doe"),
            *(
                b.stored(listing_id, **b.address("2", "Elm St"))
                for listing_id in ("30", "31")
            ),
        ],
        parcels=[
            b.address("1", "ELM ST", owner_raw="DOE, JO"),
            b.address("1", "ELM ST", owner_raw="ELM LLC"),
            b.address("1", "ELM ST", owner_raw="DOE, JO A", city="Elsewhere"),
            b.address("2", "ELM ST"),
        ],
    )
    assert rows(owners.operator_networks(spark, source)) == [
        *(("10", "10", 3, 2, 2), ("11", "10", 3, 2, 2), ("20", "20", 1, 1, 0)),
        *(("30", "30", 1, 0, 0), ("31", "31", 1, 0, 0), ("9", "10", 3, 2, 2)),
    ]


def test_border_listing_joins_first_hotspot_without_merging_clusters(spark, inputs):
    meters_north = {
        "9": 0,
        "91": 0,
        "92": 0,
        "93": 140,
        "0": 289,
        "10": 438,
        "11": 578,
        "12": 578,
    }
    meters_north |= {"13": 578, "far": 729}
    listings = [
        b.stored(listing_id, lat=f"{m * b.DEGREES_PER_METER:.9f}", lon=0)
        for listing_id, m in meters_north.items()
    ]
    source = b.write_tables(
        inputs, registry_rows=[*listings, b.stored("unlocated", lat=0)]
    )
    assert rows(maps.rental_hotspots(spark, source)) == [
        *(("0", 3, "border", "10"), ("10", 5, "core", "10")),
        *((listing_id, 4, "border", "10") for listing_id in ("11", "12", "13")),
        *((listing_id, 4, "border", "93") for listing_id in ("9", "91", "92")),
        *(("93", 5, "core", "93"), ("far", 1, "noise", None)),
    ]


def test_relistings_require_four_words_and_80_percent_overlap_within_400_meters(
    spark, inputs
):
    def make_listing(
        listing_id: str, title: str, meters: int, **fields: object
    ) -> dict:
        return b.stored(
            listing_id,
            title=title,
            lat=f"{meters * b.DEGREES_PER_METER:.9f}",
            lon=0,
            **fields,
        )

    listings = [
        make_listing("9", "Sunny loft near park", 0, **b.address("1", "Elm St")),
        make_listing("10", "PARK, near: loft (sunny) 2", 399, street_number="1"),
        make_listing("8", "sunny loft near park", 798, **b.address("2", "Elm St")),
        make_listing("too far", "sunny loft near park", 1199),
        make_listing("other city", "sunny loft near park", 0, city="Elsewhere"),
        make_listing("other words", "sunny loft near park and lake", 0),
        *(
            make_listing(listing_id, "tiny tiny old hut", 0)
            for listing_id in ("short", "short too")
        ),
    ]
    groups_df = duplicates.relisting_groups(
        spark, b.write_tables(inputs, registry_rows=listings)
    )
    assert rows(groups_df) == [
        (listing_id, "10", 3, "8") for listing_id in ("10", "8", "9")
    ]


def test_selects_latest_priced_sale_before_first_sighting(spark, inputs):
    def make_sale(
        sale_id: int, street_number: str, days: int, amount: int, time_suffix: str = ""
    ) -> dict:
        return b.deed(
            sale_id,
            "p",
            f"{b.date_at(days)}{time_suffix}",
            amount,
            street_number=street_number,
        )

    source = b.write_tables(
        inputs,
        registry_rows=[
            b.stored(listing_id, **b.address("1", "Elm St"))
            for listing_id in ("old", "unseen")
        ],
        search_pages=[b.page(1, *map(b.result, ["old", "1", "2", "3", "no address"]))],
        registry_edits=[edit(int(n), n, **b.address(n, "Elm St")) for n in "123"],
        parcel_sales=[
            *(
                make_sale(1, "1", -365, 5),
                make_sale(2, "1", -365, 9),
                make_sale(3, "1", -365, 9),
            ),
            *(
                make_sale(4, "1", -1, 0),
                make_sale(5, "2", -366, 9),
                make_sale(6, "3", 0, 9, " 21:30:00-05"),
            ),
        ],
    )
    result_df = sales.sales_turned_rentals(spark, source)
    assert rows(
        result_df, "listing_id", "is_new", "sale_id", "days_before", "converted"
    ) == [
        ("1", True, 2, 365, True),
        ("2", True, 5, 366, False),
        ("3", True, None, None, False),
        ("old", False, 2, 365, False),
    ]


def test_tiles_split_above_18_listings_up_to_depth_10_with_ties_assigned_northeast(
    spark, inputs
):
    listings = [b.stored(f"on the cut {n}", lat=0.5, lon=0.5) for n in range(19)]
    listings += [b.stored(f"just fitting {n}", lat=0.1, lon=0.1) for n in range(18)]
    area = dict(ne_lat=1, ne_lon=1, sw_lat=0, sw_lon=0)
    source = b.write_tables(inputs, search_areas=[area], registry_rows=listings)
    tiles = rows(
        crawl.adaptive_search_tiles(spark, source), "n_listings", "tile_path", "ne_lat"
    )
    assert len(tiles) == 4 + 9 * 3 and tiles[-3][0] == 0
    assert tiles[-2:] == [(18, "3", 0.5), (19, "0" + "3" * 9, 0.5 + 2**-10)]


def test_enforcement_uses_latest_crawl_and_latest_permit_list(spark, inputs):
    def make_listing(street_number: str, **fields: object) -> dict:
        return b.stored(
            street_number,
            **{"lat": 0.5, "lon": 0.5, **b.address(street_number, "Elm St"), **fields},
        )

    listings = [
        make_listing("1"),
        make_listing("2"),
        make_listing("3"),
        make_listing("4", lat=5),
        make_listing("5", last_seen="2032-01-01"),
    ]
    source = b.write_tables(
        inputs,
        registry_rows=[
            *listings,
            make_listing("6", city="Never crawled", last_seen="2019-01-01"),
        ],
        search_pages=[
            b.page(1, b.result("3")),
            b.page(2, *map(b.result, "124"), run=30),
            b.page(3, run=60, body=None),
        ],
        permits=[
            b.address("1", "Elm St", permit_year=2023),
            b.address("2", " elm street", permit_year=2024),
        ],
        boundaries=[b.make_boundary(b.make_box_ring(0, 0, 1, 1), layer="permit_zone")],
    )
    expected = [(b.CITY, "1", "ELM ST", b.date_at(30), 1, "1", 0)]
    assert rows(permits.enforcement_worklist(spark, source)) == expected
    worklist_2023_df = permits.enforcement_worklist(spark, source, permit_year=2023)
    assert rows(worklist_2023_df, "street_number") == [("2",)]


def test_compliance_history_uses_edits_and_permits_as_of_run_date(spark, inputs):
    run_offsets = (-400, -10, 0, 10)
    source = b.write_tables(
        inputs,
        registry_rows=[b.stored("a", **b.address("1", "Elm St"))],
        search_pages=[
            b.page(offset, b.result("a"), b.result("b"), run=offset)
            for offset in run_offsets
        ],
        registry_edits=[
            edit(1, "b", 0.999, **b.address("9", "Elm St")),
            edit(2, "b", 0.999, street_number="2"),
            edit(3, "a", 1, street_number=""),
        ],
        permits=[b.address(n, "Elm St", permit_year=2022 + int(n)) for n in "112"],
    )
    assert rows(
        permits.compliance_history(spark, source).drop("city", "n_listings")
    ) == [
        (b.date_at(-400), None, 0, 1, 1, 0, 0, 0),
        (b.date_at(-10), 2023, 1, 0, 1, 0, 1, 0),
        (b.date_at(0), 2024, 1, 1, 0, 1, 0, 1),
        (b.date_at(10), 2024, 1, 0, 1, 0, 0, 0),
    ]


def test_renewals_skip_years_without_permit_list(spark, inputs):
    numbers_by_year = {
        2020: ["1", "1", "2", ""],
        2022: ["2", "3"],
        2023: ["1", "3", "4"],
    }
    permit_rows = [
        b.address(n, "Elm St", permit_year=year)
        for year in numbers_by_year
        for n in numbers_by_year[year]
    ]
    renewals_df = permits.permit_renewals(
        spark, b.write_tables(inputs, permits=permit_rows)
    )
    assert rows(renewals_df.drop("city")) == [
        (2020, None, 2, 0, 2, 0),
        (2022, 2020, 2, 1, 1, 1),
        (2023, 2022, 3, 1, 2, 1),
    ]


def test_deeds_are_ranked_by_date_then_amount_with_nulls_last(spark, inputs):
    dates_and_amounts = [
        (None, 9),
        ("2010-01-01", None),
        *[("2010-01-01", 5)] * 2,
        ("2020-01-01", 0),
    ]
    deeds = [
        b.deed(sale_id, "p", *sale) for sale_id, sale in enumerate(dates_and_amounts, 1)
    ]
    ranked_df = sales.parcel_deed_history(
        spark, b.write_tables(inputs, parcel_sales=deeds)
    )
    assert rows(ranked_df, "deed_no", "sale_id") == list(enumerate([5, 3, 4, 2, 1], 1))


def test_registry_issues_are_reported_with_line_numbers(spark, inputs):
    registry_rows = [
        b.stored(""),
        b.stored("a"),
        b.stored("a", lat="far"),
        b.stored("b", street_name="X"),
    ]
    issues_df = registry.registry_issues(
        spark, b.write_tables(inputs, registry_rows=registry_rows)
    )
    assert rows(issues_df, "line_no", "issue") == [
        (1, "no_id"),
        (2, "superseded"),
        (3, "unreadable_lat"),
        (4, "half_address"),
    ]
