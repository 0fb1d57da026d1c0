"""Tests for the registry jobs: saved outputs, quarantined rows and recovery after interruption."""

from __future__ import annotations

import os
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from stayledger.plans import refresh, registry
from stayledger.sources.inputs import Location, get_input_location, read_incremental
from stayledger.sources.outputs import Output
from stayledger.sources.saved_registry import RegistryStore
from tests import building as b
from tests.comparing import assert_matches_sql_definition, rows

HEADERS = (
    "id,lat,lon,type,title,street number,street name,2023 approved,last seen,ratings,host id,"
    "host name,owner name,count by host id,count by owner name,comments,city"
).split(",")


@pytest.fixture
def source(inputs) -> str:
    """Write listings 9 (stored and crawled), 10 (stored) and 11 (crawled), plus a malformed page."""
    curated = b.address(
        "7", "Elm St", lon=3, review_count=5, host_name="Jo", comments="checked"
    )
    return b.write_tables(
        inputs,
        registry_rows=[
            b.stored("9", title="Superseded"),
            b.stored("9", title="Old", **curated),
            b.stored(
                "10",
                lat="0.0005",
                lon="east",
                last_seen="2023-12-02",
                room_type="<hut>",
            ),
            b.stored("", title="No id"),
        ],
        search_pages=[
            b.page(1, b.result("9"), b.result("11")),
            b.page(2, body="<html>"),
        ],
        detail_pages=[
            b.make_host_lookup(1, "9", "h", "Other"),
            b.make_host_lookup(2, "11", "h", "Kim"),
        ],
        permits=[b.address("7", "Elm St", permit_year=2023)] * 2,
        parcels=[
            b.address("7", "ELM ST", owner_raw="DOE, JO"),
            b.address("7", "ELM ST", unit="B"),
        ],
    )


def feeds(source: str) -> dict[str, Location]:
    return {table: get_input_location(source, table) for table in refresh.FEED_TABLES}


def test_refresh_preserves_curated_cells_and_writes_all_outputs(spark, source, output):
    out = Output(spark, output)
    refresh.registry_refresh(spark, source, output)
    header, csv_rows = b.read_csv_folder(out.table("editable_registry").current().path)
    assert header == [*HEADERS, "revision"]
    assert {row.pop() for row in csv_rows} == {RegistryStore(out).stamp}
    without_city = HEADERS[:16], [row[:16] for row in csv_rows]
    assert b.read_csv_folder(out.table("registry_csv").current().path) == without_city
    assert [",".join(row) for row in csv_rows] == [
        "10,0.0005,,<hut>,,,,false,2023-12-02,,,,,,,,Elmford",
        "11,1.0,2.0,entire_home,Home 11,,,false,2024-01-06,,,,,,,,Elmford",
        *["9,,3.0,,Home 9,7,Elm St,true,2024-01-06,,h,Jo,Jo Doe,2,2,checked,Elmford"]
        * 2,
    ]
    assert rows(out.table("quarantine/search_pages").read(), "body") == [("<html>",)]
    assert rows(out.table("quarantine/registry_rows").read(), "title") == [("No id",)]


def test_refresh_starts_empty_without_registry_but_fails_on_invalid_path(spark, source):
    assert rows(refresh.registry_refresh(spark, feeds(source)), "listing_id") == [
        ("11",),
        ("9",),
    ]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        refresh.registry_refresh(
            spark, feeds(source) | {"registry_rows": f"{source}/typo"}
        )


def test_refresh_restarts_from_last_complete_registry(
    spark, source, inputs, output, stop_at
):
    first_df = refresh.registry_refresh(spark, source, output)
    first_rows = rows(first_df)
    later_source = b.write_tables(
        inputs / "later", search_pages=[b.page(3, b.result("12"), run=30)]
    )
    updated_source = feeds(source) | {
        "registry_rows": get_input_location(source, "registry_rows"),
        "search_pages": get_input_location(later_source, "search_pages"),
    }
    stop_at("/registry/")
    with pytest.raises(InterruptedError):
        refresh.registry_refresh(spark, updated_source, output)
    second_df = refresh.registry_refresh(spark, updated_source, output).distinct()
    assert rows(second_df, "listing_id", "host_name", "comments") == [
        ("10", None, None),
        ("11", "Kim", None),
        ("12", None, None),
        ("9", "Jo", "checked"),
    ]
    assert rows(first_df) == first_rows


def test_incremental_refresh_parses_only_new_files(spark, source, inputs, output):
    refresh.registry_refresh(spark, source, output)
    late_page = b.page(3, b.result("9", name="Outdated"), b.result("12"), run=-30)
    b.write_tables(inputs, search_pages=[late_page, b.page(4, body="")])
    refreshed_df = refresh.registry_refresh(spark, source, output).distinct()
    assert rows(refreshed_df, "title") == [
        (None,),
        ("Home 11",),
        ("Home 12",),
        ("Home 9",),
    ]
    out = Output(spark, output)
    assert rows(out.table("quarantine/search_pages").read(), "fetch_id") == [(2,), (4,)]
    log = out.log("parsed_pages")
    assert rows(log.read_versions(log.current()), "fetch_id") == [(3,), (4,)]


def test_file_with_old_modification_time_triggers_full_reload(spark, source, inputs):
    first_batch = read_incremental(spark, source, "search_pages", None)
    empty_batch = read_incremental(spark, source, "search_pages", first_batch.mark)
    assert (
        empty_batch.mark == first_batch.mark
        and empty_batch.rows.rdd.getNumPartitions() == 0
    )

    b.write_tables(inputs, search_pages=[b.page(3)])
    os.utime(max((inputs / "search_pages.parquet").iterdir()), (1, 1))
    full_batch = read_incremental(spark, source, "search_pages", first_batch.mark)
    assert not full_batch.are_additions and rows(full_batch.rows, "fetch_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_edits_from_partial_export_persist_across_refreshes(
    spark, source, inputs, output
):
    refresh.registry_refresh(spark, source, output)
    (export_file,) = Path(
        Output(spark, output).table("editable_registry").current().path
    ).glob("*.csv")
    edited_file = inputs / "edited.csv"
    header, _, line, *_ = export_file.read_text().splitlines(keepends=True)
    edited_file.write_text(header + line.replace("Home 11,,,", "Home 11,7,Elm St,"))
    refreshed_df = refresh.registry_refresh(
        spark, feeds(source) | {"registry_rows": str(edited_file)}, output
    )
    edited_df = refreshed_df.filter("listing_id = '11'")
    assert (
        rows(edited_df, "approved", "owner_name", "count_by_owner_name")
        == [(True, "Jo Doe", 4)] * 2
    )
    assert rows(refreshed_df.select("listing_id").distinct()) == [
        ("10",),
        ("11",),
        ("9",),
    ]

    source_copy = shutil.copytree(
        source, inputs.with_name("copy"), copy_function=shutil.copy
    )
    for unedited_source in (source, str(source_copy)):
        assert rows(refresh.registry_refresh(spark, unedited_source, output)) == rows(
            refreshed_df
        )


def test_marker_retry_does_not_repeat_registry_refresh(spark, source, output, stop_at):
    stop_at("/markers/")
    with pytest.raises(InterruptedError):
        refresh.refresh_map_markers(spark, source, output)
    links = {
        "map_link": "https://m.example/?a&q={query}",
        "listing_link": "/home/{listing_id}",
    }
    markers_df = refresh.refresh_map_markers(spark, source, output, **links)
    assert len(list(Output(spark, output).table("registry").versions())) == 1
    assert rows(markers_df.distinct(), "color", "label", "location_url") == [
        ("gray", "0.0005, (approximate)", "https://m.example/?a&q=search/0.0005,"),
        ("gray", "1.0,2.0 (approximate)", "https://m.example/?a&q=search/1.0,2.0"),
        ("green", "7 Elm St", "https://m.example/?a&q=place/7+Elm+St+Elmford/"),
    ]
    assert rows(markers_df, "listing_id", "popup")[0][1] == (
        '<ul><li><a href="https://m.example/?a&amp;q=search/0.0005,">0.0005, (approximate)</a></li>'
        '<li><a href="/home/10">Listing (&lt;hut&gt;)</a></li></ul>'
    )


def test_replay_skips_completed_runs_and_retries_partially_written_run(
    spark, source, inputs, output, stop_at
):
    later_pages = [
        b.page(3, b.result("11", 5, 5, name="Moved"), run=1),
        b.page(4, run=2, body=None),
    ]
    b.write_tables(inputs, search_pages=later_pages)
    stop_at(b.date_at(1).isoformat())
    with pytest.raises(InterruptedError):
        refresh.registry_replay_runs(spark, source, output)
    replayed_df = refresh.registry_replay_runs(spark, source, output)
    assert_matches_sql_definition(replayed_df, "registry_replay_runs", source)
    assert rows(refresh.registry_replay_runs(spark, source, output)) == rows(
        replayed_df
    )

    table = Output(spark, output).table("registry_by_run")
    versions = list(table.versions())
    assert [(v.number, date.fromisoformat(v.tag)) for v in versions] == [
        (4, b.date_at(2)),
        (3, b.date_at(1)),
        (1, b.date_at(0)),
    ]
    snapshots_df = table.read_versions(versions[0], versions[-1]).filter(
        "listing_id = '11'"
    )
    assert rows(snapshots_df, "title", "lat", "host_name") == [
        ("Home 11", 1, None),
        ("Moved", 1, "Kim"),
    ]


def test_load_reports_unparseable_cells_and_quarantines_rows_without_id(
    spark, source, output
):
    out = Output(spark, output)
    registry.registry_load(spark, source, output)
    assert rows(out.table("stored_registry").read(), "title", "n_rows") == [
        (None, 1),
        ("Old", 2),
    ]
    assert rows(out.table("unreadable_cells").read()) == [
        (3, b.CITY, "10", "lon", "east")
    ]
    assert rows(out.table("quarantine/registry_rows").read(), "line_no") == [(4,)]


def test_audit_log_appends_only_new_changes(spark, source, inputs, output):
    first_changes = rows(registry.registry_merge_changes(spark, source, output))
    assert ("9", "review_count", "update", "5", None) in first_changes
    b.write_tables(inputs, search_pages=[b.page(3, b.result("12"))])
    second_changes = rows(registry.registry_merge_changes(spark, source, output))
    assert len(second_changes) == len(first_changes) + 2
    assert rows(Output(spark, output).log("merge_audit").read()) == second_changes


def test_edits_are_resolved_per_cell_and_unmatched_edits_are_quarantined(
    spark, source, inputs, output
):
    def make_edit(edit_id: int, minute: int, listing_id: str = "9", **fields) -> dict:
        edited_at = b.timestamp_at(minutes=minute)
        return {
            "edit_id": edit_id,
            "listing_id": listing_id,
            "edited_at": edited_at,
            **fields,
        }

    edits = [
        make_edit(1, 9, street_number="8", lat=91.0),
        make_edit(2, 1, street_number="1", lat=4.0, comments="first"),
        make_edit(3, 1, comments=""),
        make_edit(4, 1, "unknown"),
    ]
    b.write_tables(inputs, registry_edits=edits * 2)
    edited_df = registry.registry_apply_edits(spark, source, output).filter(
        "listing_id = '9'"
    )
    columns = ("street_number", "street_name", "lat", "lon", "comments", "n_edits")
    assert rows(edited_df, *columns) == [("8", "Elm St", 4, 3, None, 3)]
    unmatched_df = Output(spark, output).table("quarantine/registry_edits").read()
    assert rows(unmatched_df, "edit_id") == [(4,)]


def test_csv_export_is_readable_by_other_parsers_and_round_trips(spark, inputs, output):
    titles = [
        'a "b", c',
        "a\r\nb",
        "a\rb",
        "a\n",
        "back\\",
        '\\"',
        " x ",
        "é😀",
        "#",
        "null",
    ]
    listings = [
        b.stored(f"{n}" * 19, title=title, lat="-0.00001")
        for n, title in enumerate(titles)
    ]
    source = b.write_tables(inputs, registry_rows=listings)
    first_df = registry.registry_csv_round_trip(spark, source, output)
    export_dir = Output(spark, output).table("editable_registry").current().path
    header, csv_rows = b.read_csv_folder(export_dir)
    assert header == HEADERS
    assert [(row[1], row[4]) for row in csv_rows] == [
        ("-0.00001", title) for title in titles
    ]
    second_df = registry.registry_csv_round_trip(
        spark, {"registry_rows": Location(export_dir, "csv")}
    )
    assert rows(second_df) == rows(first_df)


def test_load_rejects_registry_file_without_id_header(spark, tmp_path):
    (tmp_path / "registry.csv").write_text(",".join(HEADERS[1:]))
    with pytest.raises(ValueError, match="lacks the header 'id'"):
        registry.registry_load(spark, {"registry_rows": str(tmp_path / "registry.csv")})


@pytest.mark.usefixtures("many_partitions")
def test_export_is_sorted_across_part_files(spark, data_dir, output):
    refresh.registry_refresh(spark, str(data_dir / "sf0.001"), output)
    export_dir = Path(Output(spark, output).table("registry_csv").current().path)
    ids = [row[0] for row in b.read_csv_folder(export_dir)[1]]
    assert len(list(export_dir.glob("*.csv"))) > 1 and ids == sorted(ids)
