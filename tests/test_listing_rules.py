"""Test ties, nulls and edge cases in listing and crawl jobs using hand-checked synthetic rows."""

from __future__ import annotations

from datetime import date

import pytest

from stayledger.plans import addresses, crawl, duplicates, history, registry
from stayledger.streaming.listings import stream_new_listing_alerts
from tests import building as b
from tests.comparing import assert_same_rows, rows


@pytest.fixture
def runs(inputs) -> str:
    """Write crawl runs where `a` is always listed, `b` has a gap and `c` is new in the last run.

    The data also includes one failed run and one run in another city.
    """
    pages = [
        b.page(1, *map(b.result, "ab")),
        b.page(2, b.result("x", city="Elsewhere"), run=5, city="Elsewhere"),
        b.page(3, *map(b.result, "aa"), run=10),
        b.page(4, run=20, body=None),
        b.page(5, *map(b.result, "abc"), run=30),
    ]
    return b.write_tables(inputs, search_pages=pages)


def test_activity_spell_ends_only_on_absence_from_same_city_run(spark, runs):
    assert rows(history.listing_activity_spells(spark, runs).drop("city")) == [
        ("a", 1, b.date_at(0), b.date_at(30), 3, True),
        ("b", 1, b.date_at(0), b.date_at(0), 1, False),
        ("b", 2, b.date_at(30), b.date_at(30), 1, True),
        ("c", 1, b.date_at(30), b.date_at(30), 1, True),
        ("x", 1, b.date_at(5), b.date_at(5), 1, True),
    ]


def test_churn_distinguishes_returning_from_new_listings(spark, runs):
    assert rows(history.run_churn(spark, runs)) == [
        (b.CITY, b.date_at(0), 2, 2, 0, 0, 0),
        (b.CITY, b.date_at(10), 1, 0, 1, 0, 1),
        (b.CITY, b.date_at(30), 3, 1, 1, 1, 0),
        ("Elsewhere", b.date_at(5), 1, 1, 0, 0, 0),
    ]


def test_retention_ignores_temporary_gaps_and_keeps_fully_churned_cohorts(spark, runs):
    expected = [
        *(
            (0, 0, 2, 2, 2, 1),
            (0, 5, 2, 0, 2, 1),
            (0, 10, 2, 1, 2, 1),
            (0, 30, 2, 2, 2, 1),
        ),
        *(
            (5, 5, 1, 1, 1, 1),
            (5, 10, 1, 0, 0, 0),
            (5, 30, 1, 0, 0, 0),
            (30, 30, 1, 1, 1, 1),
        ),
    ]
    assert rows(history.listing_cohort_retention(spark, runs)) == [
        (b.date_at(cohort), b.date_at(run), *metrics)
        for cohort, run, *metrics in expected
    ]


def test_review_activity_looks_back_one_year_from_last_run_and_clamps_at_zero(
    spark, inputs
):
    counts = [
        ("a", 0, 1),
        ("a", 35, 3),
        ("a", 36, 9),
        ("a", 99, 8),
        ("b", 36, 5),
        ("b", 99, 2),
    ]
    ratings = [
        (listing, run, f"4.5 ({count})")
        for listing, run, count in [*counts, ("c", 0, 4)]
    ]
    pages = [
        b.page(n, b.result(listing, avgRatingLocalized=rating), run=run)
        for n, (listing, run, rating) in enumerate(
            [*ratings, ("c", 99, "New"), ("d", 0, "New")]
        )
    ]
    source = b.write_tables(
        inputs, search_pages=[*pages, b.page(99, run=400, body=None)]
    )
    assert rows(history.review_activity(spark, source)) == [
        ("a", 8, b.date_at(35), 5, b.date_at(36)),
        ("b", 2, b.date_at(36), 0, None),
        ("c", 4, b.date_at(0), 0, None),
    ]


def test_coverage_deduplicates_pages_and_counts_other_city_listings_only_as_results(
    spark, inputs
):
    pages = [b.page(1, *map(b.result, "aab"), {}, b.result("z", city="Elsewhere"))] * 2
    pages += [b.page(2, body=None), b.page(3, b.result("b"), area_id=2)]
    pages += [b.page(4, body="<html>", tile_idx=2), b.page(5, b.result("a"), run=1)]
    assert rows(
        crawl.crawl_coverage(spark, b.write_tables(inputs, search_pages=pages))
    ) == [
        (b.date_at(0), 1, 0, 2, 1, 5, 3, 2, 1),
        (b.date_at(0), 1, 2, 1, 1, 0, 0, 0, 0),
        (b.date_at(0), 2, 0, 1, 0, 1, 1, 1, 0),
        (b.date_at(1), 1, 0, 1, 0, 1, 1, 1, 1),
    ]


def test_cursor_chain_follows_latest_successful_retry_until_end_gap_or_cycle(
    spark, inputs
):
    links = [
        (0, None, "x"),
        (0, None, "a"),
        (0, "a", None),
        (0, "x", None),
        (1, None, "a"),
    ]
    links += [(2, None, "a"), (2, "a", "b"), (2, "b", "a"), (3, "a", None)]
    pages = [
        b.page(n, tile_idx=tile, page_cursor=cursor, then=next_cursor)
        for n, (tile, cursor, next_cursor) in enumerate(links)
    ]
    pages += [
        b.page(90 + tile, tile_idx=tile, page_cursor="a", body=None) for tile in (0, 1)
    ]
    chains_df = crawl.cursor_chain_walk(
        spark, b.write_tables(inputs, search_pages=pages)
    )
    assert rows(chains_df.drop("run_date", "area_id")) == [
        (0, "complete", None, 2, 1),
        (1, "broken", "a", 1, 0),
        (2, "loop", "a", 3, 0),
        (3, "not_started", None, 0, 1),
    ]


def test_address_grouping_ignores_street_case_but_not_whitespace(spark, inputs):
    records = [
        *[
            b.stored(
                "9", **b.address("1", "Elm St", host_id="h", room_type="entire_home")
            )
        ]
        * 2,
        b.stored("10", **b.address("1", "ELM st", room_type="Entire_home")),
        b.stored("11", **b.address("1", "Elm St ")),
        b.stored("12", **b.address("1", "Elm St", city="Elsewhere")),
        *(b.stored(listing_id, street_number="1") for listing_id in ("13", "14")),
    ]
    shared_df = addresses.multi_listing_addresses(
        spark, b.write_tables(inputs, registry_rows=records)
    )
    assert rows(shared_df) == [(b.CITY, "1", "ELM ST", 2, 1, 1, "10,9")]


def test_offsets_use_latest_sighted_position_and_are_suspect_beyond_300_meters(
    spark, inputs
):
    def make_results(**offsets_m: int) -> list[dict]:
        return [
            b.result(key, north_m * b.DEGREES_PER_METER, 0)
            for key, north_m in offsets_m.items()
        ]

    address = b.address("1", "Elm St", lat=0, lon=0)
    records = [
        b.stored(listing_id, **address)
        for listing_id in ("same", "near", "far", "unseen")
    ]
    source = b.write_tables(
        inputs,
        registry_rows=[*records, b.stored("unaddressed", lat=0, lon=0)],
        search_pages=[
            b.page(1, *make_results(same=0, near=500, far=301, unaddressed=5)),
            b.page(2, *make_results(near=299), b.result("far", None, 0), run=1),
        ],
    )
    assert rows(addresses.coordinate_offsets(spark, source).drop("city")) == [
        ("far", b.date_at(0), pytest.approx(301), "suspect"),
        ("near", b.date_at(1), pytest.approx(299), "plausible"),
        ("same", b.date_at(0), 0, "uncorrected"),
    ]


def test_similar_titles_deduplicate_word_sets_and_match_at_80_percent_jaccard(
    spark, inputs
):
    titles = {"9": "sunny loft near park", "2": "sunny loft near park view"}
    titles |= {"3": "sunny loft near lake", "4": "loft near park", "5": None}
    records = [
        b.stored(listing_id, title=title) for listing_id, title in titles.items()
    ]
    records += [b.stored("10", title="Park near LOFT, sunny sunny", city="Elsewhere")]
    pairs_df = duplicates.approx_similar_titles(
        spark, b.write_tables(inputs, registry_rows=records)
    )
    assert_same_rows(rows(pairs_df), [("10", "2", 0.8, 2, 1)])


def test_upsert_overwrites_only_title_review_count_and_last_seen_even_with_null(
    spark, inputs
):
    old = {"title": "Old", "review_count": 7, "last_seen": "2032-01-01"}
    updates = b.result("both", name=""), b.result(
        "new", 3, 4, avgRatingLocalized="4.9 (12)"
    )
    source = b.write_tables(
        inputs,
        registry_rows=[
            b.stored("both", lat=5, comments="kept", **old),
            b.stored("unseen", **old),
        ],
        search_pages=[b.page(9, b.result("both")), b.page(1, *updates, run=1)],
    )
    columns = (
        "lat",
        "lon",
        "room_type",
        "title",
        "last_seen",
        "review_count",
        "comments",
    )
    assert rows(registry.registry_merge(spark, source), "listing_id", *columns) == [
        ("both", 5, None, None, None, b.date_at(1), None, "kept"),
        ("new", 3, 4, "entire_home", "Home new", b.date_at(1), 12, None),
        ("unseen", None, None, None, "Old", date(2032, 1, 1), 7, None),
    ]


def test_title_cleanup_only_replaces_each_line_break_with_one_space(spark, inputs):
    titles = {"broken": "a\r\nb\n\rc", "escaped": " a\\n\t", "missing": None}
    records = [
        b.stored(listing_id, title=title) for listing_id, title in titles.items()
    ]
    cleaned_df = registry.listing_title_cleanup(
        spark, b.write_tables(inputs, registry_rows=records)
    )
    assert rows(cleaned_df) == [
        ("broken", "a b  c", True),
        ("escaped", " a\\n\t", False),
        ("missing", None, False),
    ]


def test_late_arriving_earlier_sighting_updates_alert(spark, inputs, output):
    source = b.write_tables(
        inputs,
        registry_rows=[b.stored("known")],
        boundaries=[b.make_boundary(b.make_box_ring(0, 0, 1, 1), layer="permit_zone")],
        search_pages=[
            b.page(1, b.result("known"), b.result("corner", name="Later"), run=1)
        ],
    )
    stream_new_listing_alerts(spark, source, output)
    sightings = [
        ("corner", 1, 1),
        ("corner", 9, 9),
        ("outside", 2, 2),
        ("unlocated", None, 2),
    ]
    b.write_tables(
        inputs, search_pages=[b.page(2, *(b.result(*args) for args in sightings))] * 2
    )
    assert rows(
        stream_new_listing_alerts(spark, source, output), "title", "in_permit_zone"
    ) == [
        ("Home corner", True),
        ("Home outside", False),
        ("Home unlocated", None),
    ]
