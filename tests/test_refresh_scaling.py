"""Tests that an incremental refresh does not re-rank sightings from earlier runs."""

from __future__ import annotations

import pytest

from stayledger.operators import pages
from stayledger.plans.refresh import registry_refresh
from tests import building as b
from tests.comparing import rows
from tests.measuring import record_calls


def test_refresh_ranks_only_new_pages(spark, inputs, output, monkeypatch):
    sightings_calls = record_calls(monkeypatch, pages, "sightings")

    def run_refresh(**tables: list[dict]) -> list[tuple]:
        source = b.write_tables(inputs, **tables)
        return rows(registry_refresh(spark, source, output), "listing_id", "title")

    run_refresh(search_pages=[b.page(1, b.result("1"), b.result("2"), run=7)])
    late_page = b.page(2, b.result("1", name="Older"))
    new_page = b.page(3, b.result("2", name="Newer"), run=14)
    expected = [("1", "Home 1"), ("2", "Newer")]
    assert run_refresh(search_pages=[late_page, new_page]) == expected
    assert run_refresh(detail_pages=[b.make_host_lookup(1, "1", "5", "Jo")]) == expected
    assert [rows(call[0], "fetch_id") for call in sightings_calls] == [
        [(1,)],
        [(2,), (3,)],
    ]


def test_pages_parsed_before_interruption_are_ranked_on_restart(
    spark, inputs, output, stop_at
):
    source = b.write_tables(inputs, search_pages=[b.page(1, b.result("1"))])
    registry_refresh(spark, source, output)
    b.write_tables(inputs, search_pages=[b.page(2, b.result("2"))])
    stop_at("/latest_sightings/")
    with pytest.raises(InterruptedError):
        registry_refresh(spark, source, output)
    b.write_tables(inputs, search_pages=[b.page(3, b.result("3"))])
    assert rows(registry_refresh(spark, source, output), "listing_id") == [
        ("1",),
        ("2",),
        ("3",),
    ]
