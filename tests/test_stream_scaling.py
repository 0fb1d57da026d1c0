"""Tests for the disk and shuffle cost of the streaming join between host lookups and pages."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from stayledger.session import prepare_session
from stayledger.streaming import crawl
from tests import building as b
from tests.comparing import assert_matches_sql_definition, rows
from tests.measuring import record_calls, find_plan_operators


def test_state_store_disk_preallocation_is_opt_in(spark):
    config_key = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"
    default_session = spark.newSession()
    custom_session = spark.newSession()
    custom_session.conf.set(config_key, "true")
    for session, expected in ((default_session, "false"), (custom_session, "true")):
        prepare_session(session)
        assert session.conf.get(config_key, None) == expected


def test_shuffles_only_listing_ids(spark, inputs, monkeypatch):
    title = "x" * 100_000
    source = b.write_tables(
        inputs,
        search_pages=[b.page(1, b.result("a", name=title))],
        detail_pages=[b.make_host_lookup(7, "a", "h", "Jo")],
    )
    await_calls = record_calls(monkeypatch, StreamingQuery, "awaitTermination")
    assert rows(crawl.stream_host_lookups(spark, source), "lookup_id", "fetch_id") == [
        (7, 1)
    ]
    [(query,)] = await_calls
    shuffle_sizes = [
        exchange.metrics().apply("dataSize").value()
        for exchange in find_plan_operators(query, "Exchange")
    ]
    assert 0 < sum(shuffle_sizes) < len(title)


def test_duplicate_empty_and_malformed_records_add_no_pairs(spark, inputs):
    page_with_duplicate = b.page(
        1, b.result("a"), b.result("a", name="Again"), b.result("b")
    )
    # Synthetic pages: one empty, one without a body, and one invalidated by a null id.
    pages_without_listings = [
        b.page(2),
        b.page(3, body=None),
        b.page(4, b.result("a"), b.result(None)),
    ]
    lookups = [
        b.make_host_lookup(1, "a", "h", "Jo"),
        b.make_host_lookup(2, "b", None, ""),
        b.make_host_lookup(3, None, "h", ""),
    ]
    source = b.write_tables(
        inputs,
        search_pages=[page_with_duplicate, *pages_without_listings] * 2,
        detail_pages=lookups * 2,
    )
    pairs_df = crawl.stream_host_lookups(spark, source)
    assert rows(pairs_df, "lookup_id", "fetch_id", "host_name") == [
        (1, 1, "Jo"),
        (2, 1, None),
    ]
    assert_matches_sql_definition(pairs_df, "stream_host_lookups", source)
