"""Tests for crawl planning and page ingestion. All responses, valid or malformed, are synthetic."""

from __future__ import annotations

import pytest

from stayledger.plans import crawl, history, hosts
from stayledger.sources.outputs import Output
from tests import building as b
from tests.comparing import rows


def drop_listing_field(key: str, result: dict) -> dict:
    return {
        "listing": {
            name: value for name, value in result["listing"].items() if name != key
        }
    }


def test_tiles_are_ordered_east_to_west_then_north_to_south(spark, inputs):
    source = b.write_tables(
        inputs, search_areas=[dict(ne_lat=3, ne_lon=6, sw_lat=0, sw_lon=0)]
    )
    tiles = rows(
        crawl.search_tile_grid(spark, source, n=3), "tile_idx", "ne_lat", "sw_lon"
    )
    assert tiles[:4] + tiles[-1:] == [
        (0, 3, 4),
        (1, 3, 2),
        (2, 3, 0),
        (3, 2, 4),
        (8, 1, 0),
    ]
    with pytest.raises(ValueError, match="at least one"):
        crawl.search_tile_grid(spark, source, n=0)


def test_validation_distinguishes_missing_keys_from_nulls_and_quarantines(
    spark, inputs, output
):
    valid = b.result("1")
    bodies_by_status = {
        "ok": [
            b.make_search_body([]),
            b.make_search_body(
                [7, {"listing": None}, b.result("1", None, None, name=None)]
            ),
            b.make_search_body(
                [{"listing": {"city": "Elsewhere"}}, {"listing": {"city": None}}]
            ),
        ],
        "not_json": [
            None,
            "",
            "<html>",
            b.make_search_body([valid])[:-1],
            b.make_search_body([valid]) + "x",
        ],
        "no_results": [
            "null",
            "[]",
            '{"data":null}',
            b.make_search_body({}),
            b.make_search_body("[]"),
        ],
        "missing_key": [
            *(
                b.make_search_body([valid, drop_listing_field(key, valid)])
                for key in valid["listing"]
            ),
            b.make_search_body([b.result("1", coordinate=None)]),
            b.make_search_body(
                [b.result(None), b.result("1", coordinate={"latitude": 1})]
            ),
        ],
        "no_id": [
            b.make_search_body([valid, b.result(None)]),
            b.make_search_body([b.result("")]),
        ],
    }
    cases = [
        (status, body) for status, bodies in bodies_by_status.items() for body in bodies
    ]
    pages = [b.page(n, body=body) for n, (_, body) in enumerate(cases)]
    source = b.write_tables(inputs, search_pages=pages * 2)

    validated = crawl.search_page_validation(spark, source, output)
    assert rows(validated, "fetch_id", "status") == [
        (n, case[0]) for n, case in enumerate(cases)
    ]
    quarantine = Output(spark, output).table("quarantine/search_pages").read()
    invalid_rows = [(n, *case) for n, case in enumerate(cases) if case[0] != "ok"]
    assert rows(quarantine, "fetch_id", "status", "body") == invalid_rows
    with pytest.raises(ValueError, match="page 3 failed validation: not_json"):
        crawl.search_page_validation(spark, source, strict=True)


def test_sightings_preserve_id_precision_and_position_and_skip_invalid_pages(
    spark, inputs, output
):
    results = [
        {"banner": True},
        b.result(
            1234567890123456789, 90, -180, name="a\nb", avgRatingLocalized="4.9 (12)"
        ),
        b.result("2", city=b.CITY.lower()),
        b.result("3", "1.5", 181, name="", roomTypeCategory=None),
    ]
    pages = [b.page(1, *results), b.page(2, b.result("4"), b.result(None))]
    sightings = crawl.search_sightings(
        spark, b.write_tables(inputs, search_pages=pages), output
    )
    assert rows(
        sightings,
        "pos",
        "listing_id",
        "lat",
        "lon",
        "room_type",
        "title",
        "review_count",
    ) == [
        (1, "1234567890123456789", 90, -180, "entire_home", "a\nb", 12),
        (3, "3", None, None, None, None, None),
    ]
    assert rows(
        Output(spark, output).table("quarantine/search_pages").read(), "fetch_id"
    ) == [(2,)]


def test_reloading_a_run_overwrites_only_its_snapshot(spark, inputs, output):
    pages = [b.page(1, b.result("a"), b.result("b")), b.page(2, b.result("c"), run=7)]
    crawl.listing_snapshots(
        spark, b.write_tables(inputs / "first", search_pages=pages), output
    )
    pages = [b.page(1, b.result("d")), b.page(2, b.result("not reloaded"), run=7)]
    source = b.write_tables(inputs / "again", search_pages=pages)
    reloaded = crawl.listing_snapshots(spark, source, output, run_date=b.date_at(0))
    assert rows(reloaded, "run_date", "listing_id") == [
        (b.date_at(0), "d"),
        (b.date_at(7), "c"),
    ]
    failed_source = b.write_tables(
        inputs / "failed", search_pages=[b.page(1, body=None)]
    )
    assert rows(
        crawl.listing_snapshots(spark, failed_source, output), "listing_id"
    ) == [("c",)]


def test_search_worklist_drops_successfully_fetched_pages(spark, inputs, output):
    area = dict(ne_lat=1, ne_lon=1, sw_lat=0, sw_lon=0)
    pages = [b.page(1, then="x"), b.page(2, page_cursor="x", body=None)]
    source = b.write_tables(inputs, search_areas=[area], search_pages=pages)
    worklist = crawl.search_resume_worklist(spark, source, output, n=1)
    assert rows(worklist, "page_cursor", "n_failed") == [("x", 1)]
    b.write_tables(inputs, search_pages=[b.page(3, page_cursor="x")])
    crawl.search_resume_worklist(spark, source, output, n=1)
    assert Output(spark, output).table("search_worklist").read().isEmpty()


def test_incremental_history_is_idempotent_and_matches_full_rebuild(
    spark, inputs, output
):
    titles = ["A", "A", None, "A"]
    pages = [
        b.page(run, b.result("1", name=title), run=run)
        for run, title in enumerate(titles)
    ]
    for step, page in enumerate([*pages[:2], pages[1], *pages[2:], pages[2]]):
        source = b.write_tables(inputs / str(step), search_pages=[page])
        incremental = history.listing_change_history(spark, source, output)
    assert rows(
        incremental, "version_no", "title", "valid_from", "valid_to", "n_runs"
    ) == [
        (1, "A", b.date_at(0), b.date_at(2), 2),
        (2, None, b.date_at(2), b.date_at(3), 1),
        (3, "A", b.date_at(3), None, 1),
    ]
    source = b.write_tables(inputs / "all", search_pages=pages)
    rebuilt = history.listing_change_history(spark, source, output, rebuild=True)
    assert rows(rebuilt) == rows(incremental)


def test_history_merges_late_arriving_runs_and_pages_in_order(spark, inputs, output):
    pages = [
        b.page(5, b.result("1", name="A"), b.result("2", name="Once"), run=2),
        b.page(1, b.result("1", name="A")),
        b.page(3, b.result("1", name="B"), run=1),
        b.page(2, b.result("1", name="Earlier in the run"), run=1),
    ]
    for step, page in enumerate(pages):
        source = b.write_tables(inputs / str(step), search_pages=[page])
        incremental = history.listing_change_history(spark, source, output)
    assert rows(incremental, "listing_id", "version_no", "title", "valid_to") == [
        ("1", 1, "A", b.date_at(1)),
        ("1", 2, "B", b.date_at(2)),
        ("1", 3, "A", None),
        ("2", 1, "Once", None),
    ]


def test_later_run_merges_into_stored_sketches(spark, inputs, output):
    for run, ids in ((0, "abc"), (100, "cd"), (100, "cd")):
        pages = [b.page(run, *map(b.result, ids), run=run)]
        source = b.write_tables(inputs / str(run), search_pages=pages)
        estimates = history.approx_distinct_listings(spark, source, output)
    counts = rows(estimates, "level", "n_sightings", "approx_listings")
    assert counts == [
        ("city", 5, 4),
        ("quarter", 2, 2),
        ("quarter", 3, 3),
        ("total", 5, 4),
    ]


def test_host_details_use_first_section_of_latest_valid_response(spark, inputs, output):
    no_sections = (
        '{"data":{"presentation":{"stayProductDetailPage":{"sections":null}}}}'
    )
    lookups = [
        b.make_host_lookup(1, "a", "old", "Old"),
        b.make_host_lookup(
            2, "a", None, None, body=b.make_detail_body([42, "second"], ["", "Second"])
        ),
        b.make_host_lookup(3, "a", None, None, body="{"),
        b.make_host_lookup(4, "b", None, None, body='{"errors":[]}'),
        b.make_host_lookup(5, "b", None, None, body=no_sections),
    ]
    listings = [
        b.stored("a"),
        b.stored("b", host_id=7),
        b.stored("c", host_id=7, host_name="C"),
    ]
    source = b.write_tables(inputs, detail_pages=lookups * 2, registry_rows=listings)
    out = Output(spark, output)

    assert rows(hosts.host_details(spark, source, output)) == [("a", 2, "42", None)]
    quarantine = rows(
        out.table("quarantine/detail_pages").read(), "lookup_id", "status"
    )
    assert quarantine == [(3, "not_json"), (4, "no_detail_page")]
    worklist = hosts.host_lookup_worklist(spark, source, output)
    assert rows(worklist, "listing_id", "answered") == [("a", True), ("b", False)]
    assert rows(out.table("host_worklist").read(), "listing_id", "needs_host_id") == [
        ("b", False)
    ]
