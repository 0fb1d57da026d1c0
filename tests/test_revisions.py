"""Tests for rebuilding earlier revisions from history and undoing edits without losing others."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from stayledger import cli
from stayledger.operators.reconciliation import CELL_COLUMNS, CRAWL_ORIGIN, reconcile
from stayledger.operators.registry import LISTING_COLUMNS, typed_cells
from stayledger.operators.revisions import get_edits_to_undo, listings_as_of_revision
from stayledger.plans.revisions import registry_at_revision, registry_undo_edits
from stayledger.sources.saved_registry import LOG_SCHEMAS, RegistryStore
from tests import building as b
from tests.comparing import rows
from tests.test_reconciliation import ELM, OAK, RegistryHarness, write_edited_csv

REVISIONS = range(1, 4)


def add_missing_cell_columns(df):
    return df.withColumns({n: F.lit("") for n in CELL_COLUMNS if n not in df.columns})


@pytest.fixture(scope="module")
def random_past() -> tuple[list[dict], list[tuple]]:
    """Return each listing's comment at every revision and the change log in chronological order."""
    rng = Random(5)
    states = [{str(n): None for n in range(150)}]
    changes = []
    for revision in REVISIONS:
        state = dict(states[-1])
        for listing_id in map(str, range(300)):
            origins = [rng.choice(["ann", "zoe"]), CRAWL_ORIGIN]
            for origin in (origin for origin in origins if rng.random() < 0.5):
                if listing_id not in state:
                    changes.append((revision, listing_id, "city", None, "", origin))
                old_value, state[listing_id] = state.get(listing_id), rng.choice(
                    [None, "x", "y", "z"]
                )
                if old_value != state[listing_id]:
                    changes.append(
                        (
                            revision,
                            listing_id,
                            "comments",
                            old_value,
                            state[listing_id],
                            origin,
                        )
                    )
        states.append(state)
    return states, changes


def test_rebuilds_every_revision_from_history(spark, random_past):
    states, changes = random_past
    history_df = spark.createDataFrame(changes[::-1], LOG_SCHEMAS["registry_history"])
    current_df = spark.createDataFrame(
        states[-1].items(), "listing_id string, comments string"
    )
    for revision, state in enumerate(states):
        rebuilt_df = listings_as_of_revision(
            typed_cells(add_missing_cell_columns(current_df)), history_df, revision
        )
        assert rows(rebuilt_df, "listing_id", "comments") == sorted(state.items())


def test_undoes_edit_only_if_it_is_latest_change_to_cell(spark, random_past):
    _, changes = random_past
    history_df = spark.createDataFrame(changes[::-1], LOG_SCHEMAS["registry_history"])
    latest_by_cell = {change[1:3]: change for change in changes}
    for revision in REVISIONS:
        expected = [
            (*change[1:3], "zoe", *change[3:5], latest_by_cell[change[1:3]] == change)
            for change in changes
            if (change[0], change[2], change[5]) == (revision, "comments", "zoe")
        ]
        assert rows(
            get_edits_to_undo(history_df, revision, F.col("origin") == "zoe")
        ) == sorted(expected)


def test_listing_inserted_with_conflicting_city_is_absent_from_previous_revision(spark):
    ddl = "listing_id string, city string, copy string, base_revision int, line_no long"
    conflicting_rows = [
        ("9", city, city, None, 1, []) for city in ("Elmford", "Oakham")
    ]
    incoming_df = add_missing_cell_columns(
        spark.createDataFrame(conflicting_rows, f"{ddl}, absent array<string>")
    )
    merged = reconcile(
        typed_cells(incoming_df.select(*LISTING_COLUMNS).limit(0)), incoming_df
    )
    history_df = merged.changes.withColumn("revision", F.lit(1))
    assert rows(
        listings_as_of_revision(merged.listings, history_df, 1), "listing_id", "city"
    ) == [("9", "")]
    assert listings_as_of_revision(merged.listings, history_df, 0).isEmpty()


def test_undoing_one_file_preserves_edits_from_other_file(
    spark, inputs, output, tmp_path
):
    registry_rows = [b.stored("1", lat="0.00001", comments='a,"\nb'), b.stored("2")]
    pages = [b.page(1, b.result("1"), b.result("3"))]
    harness = RegistryHarness(
        spark,
        b.write_tables(inputs, registry_rows=registry_rows, search_pages=pages),
        output,
    )
    with pytest.raises(FileNotFoundError, match="No refresh"):
        registry_at_revision(spark, output, revision=0)
    harness.refresh(harness.original)
    rows_before_edits = rows(RegistryStore(harness.out).listings())
    bad_edits = {"1": ELM | {"lat": "5", "comments": ""}}
    bad_csv = write_edited_csv(tmp_path / "wrong.csv", harness.export(), bad_edits)
    harness.refresh(
        None,
        bad_csv,
        write_edited_csv(tmp_path / "right.csv", harness.export(), {"2": OAK}),
    )

    def run_cli(job: str, revision: int, *args: str):
        args = [job, "--output", output, "--revision", str(revision), *args]
        return cli.run(spark, cli.build_parser().parse_args(args))

    assert rows(run_cli("registry_at_revision", 1)) == rows_before_edits
    assert rows(run_cli("registry_at_revision", 0), "listing_id") == [("1",), ("2",)]
    with pytest.raises(ValueError, match="revisions 0 to 2, not 3"):
        registry_at_revision(spark, output, revision=3)
    with pytest.raises(ValueError, match="no edit from nobody.csv"):
        registry_undo_edits(spark, output, revision=2, origins=["nobody.csv"])

    origin = (
        RegistryStore(harness.out)
        .history()
        .filter("new_value = 'Elm St'")
        .first()
        .origin
    )
    assert (
        rows(run_cli("registry_undo_edits", 2, "--origins", origin), "is_undone")
        == [(True,)] * 4
    )
    addresses = harness.refresh(
        None, bad_csv, harness.out.table("undoing_copy").current().path
    )
    assert addresses == [("1", None, None), ("2", "9", "Oak St"), ("3", None, None)]
    assert rows(RegistryStore(harness.out).listings())[0] == rows_before_edits[0]
