"""Tests that manually edited registry copies are merged cell by cell without lost updates."""

from __future__ import annotations

import csv
from collections import defaultdict
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from stayledger import cli
from stayledger.algorithms import joins
from stayledger.operators.reconciliation import CELL_COLUMNS, CRAWL_ORIGIN, reconcile
from stayledger.operators.registry import typed_cells
from stayledger.plans.refresh import FEED_TABLES, registry_refresh
from stayledger.plans.registry import registry_reconcile_copies
from stayledger.sources.inputs import get_input_location
from stayledger.sources.outputs import Output
from stayledger.sources.saved_registry import LOG_SCHEMAS, RegistryStore
from tests import building as b
from tests.comparing import rows

CsvRows = list[dict[str, str]]
NUMBER, STREET = "street number", "street name"
ELM = {NUMBER: "7", STREET: "Elm St"}
OAK = {NUMBER: "9", STREET: "Oak St"}
BLANK_ROW = {
    "city": b.CITY,
    "lat": "",
    "lon": "",
    "type": "",
    "title": "",
    NUMBER: "",
    STREET: "",
}


def write_edited_csv(
    path: Path, csv_rows: CsvRows, edits: dict[str, dict] | None = None
) -> str:
    """Write `csv_rows` with `edits` (keyed by listing id) applied and return the file path."""
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, list(csv_rows[0]))
        writer.writeheader()
        writer.writerows(row | (edits or {}).get(row["id"], {}) for row in csv_rows)
    return str(path)


class RegistryHarness:
    """Test harness for refreshing a registry and reading its export and conflict log."""

    def __init__(self, spark, source: str, output: str) -> None:
        self.out = Output(spark, output)
        self.feeds = {table: get_input_location(source, table) for table in FEED_TABLES}
        self.original = get_input_location(source, "registry_rows")

    def refresh(self, registry_rows: object = None, *copies: str) -> list[tuple]:
        source = self.feeds | {"registry_rows": registry_rows}
        registry_df = registry_refresh(
            self.out.spark, source, self.out.folder, copies=copies
        )
        return rows(
            registry_df.select("listing_id", "street_number", "street_name").distinct()
        )

    def export(self) -> CsvRows:
        header, csv_rows = b.read_csv_folder(
            self.out.table("editable_registry").current().path
        )
        return [dict(zip(header, row)) for row in csv_rows]

    def conflicts(self) -> list[tuple]:
        columns = (
            "revision",
            "listing_id",
            "column_name",
            "base_value",
            "value",
            "kept_value",
        )
        return rows(RegistryStore(self.out).conflicts(), *columns)


@pytest.fixture
def source(inputs) -> str:
    return b.write_tables(
        inputs,
        registry_rows=[b.stored("1", title="Old"), b.stored("2")],
        search_pages=[b.page(1, b.result("1"))],
        detail_pages=[b.make_host_lookup(1, "2", "h", "Kim")],
        permits=[b.address("7", "Elm St", permit_year=2023)] * 2,
    )


@pytest.fixture
def desk(spark, source, output) -> RegistryHarness:
    harness = RegistryHarness(spark, source, output)
    harness.refresh(harness.original)
    return harness


@pytest.mark.parametrize("step", [1, -1])
def test_two_copies_of_same_export_are_both_applied_in_either_order(
    desk, tmp_path, step
):
    elm_copy = write_edited_csv(tmp_path / "a.csv", desk.export(), {"1": ELM})
    oak_copy = write_edited_csv(tmp_path / "b.csv", desk.export(), {"2": OAK})
    first, second = [elm_copy, oak_copy][::step]
    desk.refresh(first)
    expected = [("1", "7", "Elm St"), ("2", "9", "Oak St")]
    assert (
        desk.refresh(second)
        == desk.refresh(first)
        == desk.refresh(desk.original)
        == expected
    )
    assert RegistryStore(desk.out).revision == 3 and desk.conflicts() == []


def test_cell_is_cleared_by_newer_export_but_not_by_stale_export(desk, tmp_path):
    stale_copy = write_edited_csv(tmp_path / "old.csv", desk.export())
    desk.refresh(
        write_edited_csv(tmp_path / "a.csv", desk.export(), {"1": ELM, "2": OAK})
    )
    duplicate_row, *other_rows = desk.export()
    cleared_copy = write_edited_csv(
        tmp_path / "b.csv", [duplicate_row | {NUMBER: "", STREET: ""}, *other_rows]
    )
    assert other_rows[0] == duplicate_row
    assert desk.refresh(stale_copy, cleared_copy) == [
        ("1", None, None),
        ("2", "9", "Oak St"),
    ]
    history_df = RegistryStore(desk.out).history()
    assert rows(history_df.filter(F.col("origin") == CRAWL_ORIGIN).drop("origin")) == [
        (1, "1", "last_seen", None, "2024-01-06"),
        (1, "1", "title", "Old", "Home 1"),
        (1, "2", "host_id", None, "h"),
        (1, "2", "host_name", None, "Kim"),
    ]
    number_history_df = history_df.filter(
        "listing_id = '1' AND column_name = 'street_number'"
    )
    file_name = F.substring_index("origin", "/", -1)
    changes_df = number_history_df.select(
        "revision", "old_value", "new_value", file_name
    )
    assert rows(changes_df) == [(2, None, "7", "a.csv"), (3, "7", None, "b.csv")]


def test_late_conflicting_edit_is_logged_once_after_interruption(
    desk, tmp_path, stop_at
):
    early_copy = write_edited_csv(tmp_path / "a.csv", desk.export(), {"1": ELM})
    late_copy = write_edited_csv(
        tmp_path / "b.csv", desk.export(), {"1": ELM | {NUMBER: "8"}, "2": OAK}
    )
    desk.refresh(None, early_copy)
    stop_at("/registry/")
    with pytest.raises(InterruptedError):
        desk.refresh(None, late_copy)
    assert desk.conflicts() == []
    assert desk.refresh(None, early_copy, late_copy) == [
        ("1", "7", "Elm St"),
        ("2", "9", "Oak St"),
    ]
    assert desk.conflicts() == [(3, "1", "street_number", None, "8", "7")]
    assert RegistryStore(desk.out).history().filter("revision = 3").count() == 2


def test_copies_without_known_base_revision_preserve_each_others_edits(desk, tmp_path):
    original_rows = [BLANK_ROW | {"id": "1", "title": "Old"}, BLANK_ROW | {"id": "2"}]
    desk.refresh(write_edited_csv(tmp_path / "a.csv", original_rows, {"1": ELM}))
    # A revision from another registry does not identify a base revision in this one.
    foreign_rows = [row | {"revision": "r2-ffffff"} for row in original_rows]
    merged_rows = desk.refresh(
        write_edited_csv(tmp_path / "b.csv", foreign_rows, {"2": OAK})
    )
    assert merged_rows == [("1", "7", "Elm St"), ("2", "9", "Oak St")]
    store = RegistryStore(desk.out)
    assert rows(store.history().filter("revision = 3"), "new_value") == [
        ("9",),
        ("Oak St",),
    ]


# Each case covers two initially null cells and holds: their history as (revision, origin, *values),
# the copy's base revision, the copy's values, the expected merged values and the expected conflicts.
LATE_MERGE_CASES = {
    "untouched": ([(2, "a", "x", "y")], 1, (None, None), ("x", "y"), []),
    "same edit": ([(2, "a", "x", None)], 1, ("x", "y"), ("x", "y"), []),
    "other edit": ([(2, "a", "x", None)], 1, ("z", "y"), ("x", "y"), ["z"]),
    "correction": ([(2, "a", "x", "y")], 2, ("z", None), ("z", None), []),
    "over the crawl": ([(2, CRAWL_ORIGIN, "x", "y")], 1, ("z", None), ("z", "y"), []),
    "since corrected": (
        [(2, "a", "x", None), (3, "b", "z", None)],
        1,
        ("x", "y"),
        ("z", "y"),
        [],
    ),
    "since undone": (
        [(2, "a", "x", None), (3, "b", None, None)],
        1,
        ("z", None),
        ("z", None),
        [],
    ),
    "late clearing": (
        [(2, "a", "x", "y"), (3, "b", "z", "y")],
        2,
        (None, "y"),
        ("z", "y"),
        [None],
    ),
    "undated, older": ([(2, "a", "x", "y")], None, (None, None), ("x", "y"), []),
    "undated, newer": ([(2, "a", "x", "y")], None, ("z", "y"), ("z", "y"), []),
    "undated, in doubt": ([(2, "a", "x", "y")], None, (None, "y"), ("x", "y"), []),
    "undated, unrelated": ([(2, "a", "x", "y")], None, ("z", None), ("x", "y"), ["z"]),
    "undated, like an undoing": (
        [(2, "a", "x", None), (3, "b", None, "y")],
        None,
        (None, "z"),
        (None, "y"),
        ["z"],
    ),
}


def run_merge_cases(spark, cases: dict[str, tuple]) -> dict[str, tuple]:
    """Reconcile each case (see `LATE_MERGE_CASES` for the format) as its own listing and copy."""
    columns = ("street_name", "comments")
    history_rows = []
    registry_rows = []
    copy_rows = []
    for case, (steps, base_revision, cells, _, _) in cases.items():
        state = (None, None)
        for revision, origin, *new_state in steps:
            changes = (
                change
                for change in zip(columns, state, new_state)
                if change[1] != change[2]
            )
            history_rows += [(revision, case, *change, origin) for change in changes]
            state = new_state
        registry_rows.append((case, *state))
        copy_rows.append((case, *cells, case, base_revision, 1, []))

    def make_df(values: list[tuple], extra_ddl: str = ""):
        ddl = f"listing_id string, street_name string, comments string{extra_ddl}"
        blank_columns = {
            name: F.lit("") for name in CELL_COLUMNS if name not in columns
        }
        return spark.createDataFrame(values, ddl).withColumns(blank_columns)

    copies_df = make_df(
        copy_rows,
        ", copy string, base_revision int, line_no long, absent array<string>",
    )
    history_df = spark.createDataFrame(history_rows, LOG_SCHEMAS["registry_history"])
    merged = reconcile(typed_cells(make_df(registry_rows)), copies_df, history_df)
    conflicts = rows(merged.conflicts, "listing_id", "value")
    return {
        case: (
            tuple(cells),
            [value for listing_id, value in conflicts if listing_id == case],
        )
        for case, *cells in rows(merged.listings, "listing_id", *columns)
    }


def test_each_copy_is_merged_against_its_base_revision(spark):
    assert run_merge_cases(spark, LATE_MERGE_CASES) == {
        name: case[3:] for name, case in LATE_MERGE_CASES.items()
    }


def test_merge_using_change_log_matches_merge_using_full_snapshots(spark):
    rng = Random(8)
    values = [None, "x", "y", "z"]
    cases = {}
    for case_id in range(1000):
        states = [(None, None), *(rng.choices(values, k=2) for _ in range(4))]
        base_revision, copy_values = rng.randrange(len(states)), rng.choices(
            values, k=2
        )
        merged, conflicts = list(states[-1]), []
        for index, value in enumerate(copy_values):
            since_export = [state[index] for state in states[base_revision:]]
            if value not in since_export and since_export[0] == since_export[-1]:
                merged[index] = value
            elif value not in since_export:
                conflicts.append(value)
        steps = [(revision, "someone", *state) for revision, state in enumerate(states)]
        conflicts.sort(key=values.index)
        cases[str(case_id)] = (
            steps,
            base_revision,
            copy_values,
            tuple(merged),
            conflicts,
        )
    assert run_merge_cases(spark, cases) == {
        name: case[3:] for name, case in cases.items()
    }


def test_random_copies_match_reference_implementation_in_any_order(
    spark, tmp_path, output
):
    rng = Random(3)
    headers = [NUMBER, STREET, "lat", "lon", "comments"]
    texts = ["", " ", "a", 'b,"\nc', "null"]
    numbers = ["", "0", "-0.0", "1.5", " 1.50", "0.00001"]

    def sample_cell(header: str) -> str:
        return rng.choice(numbers if header in ("lat", "lon") else texts)

    def parse_cell(header: str, text: str) -> object:
        return (float(text) if header in ("lat", "lon") else text) if text else None

    base_rows = [
        BLANK_ROW | {"id": str(n)} | {name: sample_cell(name) for name in headers}
        for n in range(150)
    ]
    copy_edits = [
        {
            row["id"]: {name: sample_cell(name) for name in rng.sample(headers, 2)}
            for row in base_rows
        }
        for _ in range(4)
    ]
    expected, conflicts = [], defaultdict(set)
    for row in base_rows:
        cells = [parse_cell(name, row[name]) for name in headers]
        n_changed = 0
        for index, name in enumerate(headers):
            copy_values = {
                parse_cell(name, edits[row["id"]].get(name, row[name]))
                for edits in copy_edits
            }
            new_values = copy_values - {cells[index]}
            if len(new_values) == 1:
                cells[index], n_changed = new_values.pop(), n_changed + 1
            elif new_values:
                conflicts[row["id"]].add(name.replace(" ", "_"))
        expected.append(
            (row["id"], b.CITY, *cells, n_changed, len(conflicts[row["id"]]))
        )

    export = write_edited_csv(tmp_path / "export.csv", base_rows)
    copies = [
        write_edited_csv(tmp_path / f"copy{n}.csv", base_rows, edits)
        for n, edits in enumerate(copy_edits)
    ]
    first_df = registry_reconcile_copies(spark, export, copies, output)
    second_df = registry_reconcile_copies(
        spark, export, [*copies[::-1], copies[0], export], output
    )
    assert rows(first_df) == rows(second_df) == sorted(expected)
    conflicts_df = Output(spark, output).table("conflicting_cells").read()
    assert rows(conflicts_df.select("listing_id", "column_name").distinct()) == sorted(
        (listing_id, name) for listing_id, names in conflicts.items() for name in names
    )


def test_partial_and_malformed_copies_update_only_valid_provided_cells(
    spark, tmp_path, output
):
    base_rows = [
        BLANK_ROW | ELM | {"id": "1", "lat": "1.5", "lon": "2.5"},
        BLANK_ROW | OAK | {"id": "2"},
    ]
    export = write_edited_csv(tmp_path / "export.csv", base_rows)
    (tmp_path / "inbox").mkdir()
    ann_rows = [
        {"id": "1", "lat": "1,75", NUMBER: "8"},
        {"id": "", "lat": "", NUMBER: "3"},
    ]
    write_edited_csv(tmp_path / "inbox/ann.csv", ann_rows)
    write_edited_csv(
        tmp_path / "inbox/bo.csv", [{NUMBER: "", "id": "1"}, {NUMBER: "5", "id": "3"}]
    )
    args = ["--base", export, "--copies", str(tmp_path / "inbox"), "--output", output]
    merged_df = cli.run(
        spark, cli.build_parser().parse_args(["registry_reconcile_copies", *args])
    )
    assert rows(merged_df) == [
        ("1", b.CITY, "7", "Elm St", 1.5, 2.5, None, 0, 1),
        ("2", b.CITY, "9", "Oak St", None, None, None, 0, 0),
        ("3", "", "5", None, None, None, None, 2, 0),
    ]
    out = Output(spark, output)
    conflicts_df = out.table("conflicting_cells").read()
    assert rows(
        conflicts_df.withColumn("copy", F.substring_index("copy", "/", -1))
    ) == [
        ("1", "street_number", "ann.csv", "7", "8"),
        ("1", "street_number", "bo.csv", "7", None),
    ]
    assert rows(out.table("unreadable_cells").read(), "listing_id", "cell") == [
        ("1", "1,75")
    ]
    assert rows(out.table("quarantine/registry_rows").read(), "street_number") == [
        ("3",)
    ]


def test_rejects_copy_with_mismatched_revision_or_missing_id_column(spark, tmp_path):
    csv_rows = [BLANK_ROW | {"id": "1", "revision": "r2-abcdef"}]
    export = write_edited_csv(tmp_path / "export.csv", csv_rows)
    stale_copy = write_edited_csv(
        tmp_path / "older.csv", csv_rows, {"1": {"revision": "r1-abcdef"}}
    )
    with pytest.raises(
        ValueError, match="older.csv was made from revision r1-abcdef, not r2"
    ):
        registry_reconcile_copies(spark, export, [export, stale_copy])
    (tmp_path / "keyless.csv").write_text("lat,lon\n1,2\n")
    with pytest.raises(ValueError, match="lacks the header 'id'"):
        registry_reconcile_copies(spark, export, [str(tmp_path / "keyless.csv")])
    assert rows(registry_reconcile_copies(spark, export, []), "n_changed") == [(0,)]


def test_prefilter_is_skipped_when_keys_exceed_broadcast_limit(spark, monkeypatch):
    assert rows(joins.prefilter_by_broadcast(spark.range(9), spark.range(2))) == [
        (0,),
        (1,),
    ]
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 1)
    assert joins.prefilter_by_broadcast(spark.range(9), spark.range(2)).count() == 9
