"""Tests that streaming results match batch results.

Covers arrival order, micro-batch boundaries, duplicates and restarts.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stayledger.jobs import discover_jobs
from stayledger.sources import files
from stayledger.sources.inputs import stream_input
from stayledger.sources.outputs import Output, UpsertTable
from stayledger.streaming import crawl, listings, records
from stayledger.streaming.sinks import detached, run_foreach_batch
from tests import building as b
from tests.awkward import write_awkward_tables
from tests.comparing import assert_matches_sql_definition, rows

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}
STREAMING_INPUTS = ("search_pages", "detail_pages", "parcel_sales", "registry_edits")


@pytest.fixture(scope="module")
def resumed(spark, tmp_path_factory) -> Iterator[tuple[str, dict[str, Future]]]:
    """Run each stream on a third of the edge-case rows, then resume it on two more files."""
    full_dataset_dir = Path(
        write_awkward_tables(tmp_path_factory.mktemp("whole"), seed=2)
    )
    tables = {
        path.stem: pq.read_table(path).to_pylist()
        for path in full_dataset_dir.iterdir()
    }
    input_dir = tmp_path_factory.mktemp("arriving")
    output_dir = tmp_path_factory.mktemp("output")

    def get_split(index: int) -> dict[str, list[dict]]:
        return {name: tables[name][index::3] for name in STREAMING_INPUTS}

    def run_job(name: str):
        return STREAMING_JOBS[name](
            spark, str(input_dir), str(output_dir), files_per_batch=1
        ).toArrow()

    with ThreadPoolExecutor(max_workers=5) as pool:
        b.write_tables(input_dir, **(tables | get_split(0)))
        list(pool.map(run_job, STREAMING_JOBS))
        b.write_tables(input_dir, **get_split(1))
        b.write_tables(input_dir, **get_split(2))
        yield str(input_dir), {
            name: pool.submit(run_job, name) for name in STREAMING_JOBS
        }


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_resumed_stream_matches_sql_definition(resumed, name):
    input_dir, futures = resumed
    assert_matches_sql_definition(futures[name].result(), name, input_dir)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_sightings_ingest", "sighting_log"),
        ("stream_crawl_health", "crawl_health"),
        ("stream_registry_upsert", "live_sightings"),
    ],
)
def test_replaying_written_but_uncommitted_batch_adds_no_duplicates(
    spark, inputs, output, monkeypatch, name, table
):
    malformed_page = b.page(
        9, body="<html>"
    )  # Synthetic malformed page, included in both files.
    b.write_tables(inputs, search_pages=[b.page(1, b.result("a")), malformed_page])
    source = b.write_tables(
        inputs, search_pages=[b.page(2, b.result("a", name="New")), malformed_page]
    )
    original_write_marker = files.write_marker

    def write_marker_then_fail(session, path, line):
        original_write_marker(session, path, line)
        if path.startswith(f"{output}/{table}/version=000002"):
            raise InterruptedError

    monkeypatch.setattr(files, "write_marker", write_marker_then_fail)
    with pytest.raises(StreamingQueryException):
        STREAMING_JOBS[name](spark, source, output, files_per_batch=1)
    assert_matches_sql_definition(
        STREAMING_JOBS[name](spark, source, output, files_per_batch=1), name, source
    )
    output_folder = Output(spark, output)
    quarantine_name = f"quarantine/{table}"
    quarantine_tables = {
        "sighting_log": output_folder.log(quarantine_name),
        "live_sightings": UpsertTable(output_folder, quarantine_name, ["fetch_id"]),
    }
    if table in quarantine_tables:
        assert rows(quarantine_tables[table].read(), "fetch_id") == [(9,)]


def test_late_page_merges_two_sessions(spark, inputs, output):
    def make_page(fetch_id: int, **offset: int) -> dict:
        return b.page(
            fetch_id, fetched_at=b.timestamp_at(**offset), tile_idx=fetch_id % 2
        )

    pages = [
        make_page(1),
        make_page(2, minutes=60),
        make_page(3, minutes=90, microseconds=1),
    ]
    source = b.write_tables(inputs, search_pages=pages)
    assert crawl.stream_crawl_sessions(spark, source, output).count() == 3
    b.write_tables(inputs, search_pages=[make_page(4, minutes=30)])
    sessions_df = crawl.stream_crawl_sessions(spark, source, output)
    assert rows(sessions_df, "n_pages", "n_tiles") == [(1, 1), (3, 2)]
    assert rows(Output(spark, output).table("crawl_sessions").read()) == rows(
        sessions_df
    )


def test_invalid_page_advances_event_time_and_late_page_retracts_delisting(
    spark, inputs, output
):
    pages = [b.page(1, b.result("a"), b.result("b")), b.page(2, run=91, body=None)]
    source = b.write_tables(inputs, search_pages=pages)
    delistings = [("a", b.date_at(0), None, 91), ("b", b.date_at(0), None, 91)]
    assert rows(listings.stream_delistings(spark, source, output)) == delistings
    b.write_tables(inputs, search_pages=[b.page(3, b.result("a"), run=1)])
    assert rows(listings.stream_delistings(spark, source, output)) == delistings[1:]
    assert rows(Output(spark, output).table("silences").read()) == delistings[1:]


def test_stream_starts_with_empty_input_directory(spark, inputs, output):
    (inputs / "parcel_sales.parquet").mkdir(parents=True)
    source = b.write_tables(inputs)
    assert records.stream_latest_sales(spark, source, output).isEmpty()
    deeds = [b.deed(1, "p", "2020-01-01", 5), b.deed(2, "p", "soon", 9)]
    b.write_tables(inputs, parcel_sales=deeds)
    assert rows(records.stream_latest_sales(spark, source, output), "sale_id") == [(1,)]
    assert rows(
        Output(spark, output).log("quarantine/latest_sales").read(), "sale_id"
    ) == [(2,)]
    assert rows(Output(spark, output).table("latest_sales").read(), "is_rental") == [
        (False,)
    ]


def test_detached_batch_uses_adaptive_query_execution(spark, inputs, output):
    source = b.write_tables(inputs, search_pages=[b.page(1)])
    stateful_df = stream_input(spark, source, "search_pages", 1).dropDuplicates(
        ["fetch_id"]
    )
    table = Output(spark, output).table("pages")
    aqe_settings = []
    temp_files = []

    def process_batch(batch_df, _):
        with detached(batch_df, spark) as detached_df:
            for df in (batch_df, detached_df):
                aqe_settings.append(
                    df.sparkSession.conf.get("spark.sql.adaptive.enabled")
                )
            table.write(detached_df)
            temp_files.extend(detached_df.inputFiles())

    assert rows(run_foreach_batch(stateful_df, table, process_batch), "fetch_id") == [
        (1,)
    ]
    assert aqe_settings == ["false", "true"]
    assert temp_files and not any(files.exists(spark, file) for file in temp_files)


def test_host_lookup_join_distributes_hot_key_across_tasks(spark, inputs):
    source = b.write_tables(
        inputs,
        search_pages=[b.page(fetch_id, b.result("hot")) for fetch_id in range(200)],
        detail_pages=[b.make_host_lookup(1, "hot", "h", "Jo")],
    )
    pairs_df = crawl.stream_host_lookups(spark.newSession(), source)
    assert rows(pairs_df, "fetch_id") == [(fetch_id,) for fetch_id in range(200)]
    assert max(rows(pairs_df.groupBy("_metadata.file_path").count(), "count")) < (100,)
