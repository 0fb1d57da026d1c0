"""Tie, null and edge-case tests for the host, owner and sales jobs, with hand-computed results."""

from __future__ import annotations

import pytest

from stayledger.plans import hosts, owners, sales
from tests import building as b
from tests.comparing import assert_same_rows, rows


def make_owner_rows(*raw_names: str | None, **fields: object) -> list[dict]:
    return [{"owner_raw": raw_name, **fields} for raw_name in raw_names]


@pytest.fixture
def holdings(inputs) -> str:
    """Write inputs where one owner has two parcels at no. 1, shares no. 2 and has a unit at no. 3."""
    listings = [
        ("a", "1", "h", "jo & Al"),
        ("b", "1", "h", "Jó"),
        ("c", "1", None, None),
    ]
    listings += [("d", "2", "i", "Jo"), ("e", "3", "j", "Jo")]
    return b.write_tables(
        inputs,
        registry_rows=[
            b.stored(
                listing_id,
                **b.address(number, "Elm St", host_id=host_id, host_name=name),
            )
            for listing_id, number, host_id, name in listings
        ],
        parcels=[
            *make_owner_rows("DOE, JO", "DOE, JO A", None, **b.address("1", "ELM ST")),
            *make_owner_rows("DOE, JO", "ELM LLC", **b.address("2", "ELM ST")),
            *make_owner_rows("DOE, JO", **b.address("3", "ELM ST", unit="B")),
        ],
    )


def test_shared_address_counts_for_both_owners_and_unit_only_as_holding(
    spark, holdings
):
    assert rows(owners.owner_portfolios(spark, holdings)) == [
        ("Elm LLC", 1, 1, 1, 1, 1, 1.0),
        ("Jo Doe", 4, 3, 1, 2, 4, 0.75),
    ]


def test_company_takes_precedence_and_first_name_match_is_accent_sensitive(
    spark, holdings
):
    result_df = owners.owner_hosted_listings(spark, holdings)
    assert rows(result_df, "listing_id", "n_owners", "relation") == [
        *(("a", 1, "owner_hosted"), ("b", 1, "third_party"), ("c", 1, "no_host")),
        *(("d", 2, "company"), ("e", 0, "no_owner")),
    ]


def test_owner_names_returns_first_owner_or_null_per_parcel(spark, inputs):
    names = {
        None: None,
        "": None,
        "ROE, ANN B, JR": "Ann Roe",
        "ROE, AL & BO": "Al Roe",
    }
    names |= {"O'HARA-ÉCU, JO ": "O'Hara-Écu, Jo ", "2ND ELM LLC": "2Nd Elm LLC"}
    cleaned_df = owners.owner_names(
        spark, b.write_tables(inputs, parcels=make_owner_rows(*names))
    )
    assert rows(cleaned_df) == list(enumerate(names.values(), 1))


def test_top_owners_includes_owner_of_exactly_one_in_2000_named_parcels(spark, inputs):
    parcels = make_owner_rows(*["BIG LLC"] * 3997, "DOE, JO", "ROE, AL", None, "")
    parcels += make_owner_rows("DOE, JO A", unit="B", city="Elsewhere")
    top_df = owners.approx_top_owners(spark, b.write_tables(inputs, parcels=parcels))
    assert rows(top_df) == [("Big LLC", 3997, 4000), ("Jo Doe", 2, 4000)]


def test_spelling_variants_of_eight_or_more_characters_group_transitively_per_city(
    spark, inputs
):
    parcels = make_owner_rows(
        "DOE, JANE", *["DOE, JANNE", "DOE, JANNET"] * 2, "DOE, JAN", "DEO, JANE"
    )
    parcels += make_owner_rows("DOE, JUNE", city="Elsewhere")
    groups_df = owners.owner_spelling_groups(
        spark, b.write_tables(inputs, parcels=parcels)
    )
    assert rows(groups_df.drop("city")) == [
        ("Jane Doe", 1, "Janne Doe", 5),
        ("Janne Doe", 2, "Janne Doe", 5),
        ("Jannet Doe", 2, "Janne Doe", 5),
    ]


def test_host_portfolio_spans_cities_and_breaks_name_ties_by_sort_order(spark, inputs):
    source = b.write_tables(
        inputs,
        registry_rows=[
            b.stored(
                "a",
                host_id="h",
                host_name="al",
                review_count=3,
                **b.address("1", "Elm St"),
            ),
            b.stored("b", host_id="h", host_name="Zed", **b.address("1", "ELM ST")),
            *(
                b.stored("c", city="Elsewhere"),
                b.stored("d", host_id="H"),
                b.stored("e"),
            ),
        ],
        detail_pages=[b.make_host_lookup(1, "c", "h", None)],
        permits=[b.address("1", "Elm St", permit_year=2023)] * 2,
    )
    assert rows(hosts.host_portfolios(spark, source)) == [
        ("H", None, 1, 1, 0, 0, 0),
        ("h", "Zed", 3, 2, 1, 1, 3),
    ]


def test_top_hosts_breaks_ties_by_string_id_and_computes_shares_before_limit(
    spark, inputs
):
    listings = [
        b.stored(f"n{n}", host_id=host)
        for n, host in enumerate([*range(1, 12), 9, None])
    ]
    listings += [b.stored("hostless", city="Elsewhere")]
    top_df = hosts.top_hosts_by_city(
        spark, b.write_tables(inputs, registry_rows=listings)
    )
    tied = enumerate("1 10 11 2 3 4 5 6 7".split(), 2)
    assert_same_rows(
        rows(top_df, "host_rank", "host_id", "share", "cumulative_share"),
        [
            (1, "9", 2 / 12, 2 / 12),
            *((rank, host, 1 / 12, (rank + 1) / 12) for rank, host in tied),
        ],
    )


def test_sales_are_grouped_by_utc_year_without_listing_join_fan_out(spark, inputs):
    deeds = [
        ("1999-12-31 21:30:00-05", 10, "1"),
        ("2000-06-01", 15, "1"),
        ("2000-06-01", 0, "1"),
    ]
    deeds += [
        ("1999-12-31", 99, "1"),
        *[("2001-01-01", 7, None)] * 2,
        ("2001-01-01", 100, "2"),
    ]
    source = b.write_tables(
        inputs,
        registry_rows=[
            b.stored(listing_id, **b.address("1", "Elm St")) for listing_id in "ab"
        ],
        parcel_sales=[
            b.deed(n, "p", sale_date, amount, street_number=number)
            for n, (sale_date, amount, number) in enumerate(deeds)
        ],
    )
    assert rows(sales.rental_sales_by_year(spark, source).drop("city")) == [
        (2000, 2, 2, 12.5, None),
        (2001, 3, 0, None, 7),
    ]
