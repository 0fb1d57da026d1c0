"""Versioned output tables for job results.

Nothing is ever overwritten or deleted. Every write goes to a new folder, `<table>/version=<n>`,
and is committed only once its `_COMPLETE` marker exists. A job that fails midway therefore leaves
the previous version current, and a job can safely read the table that it is about to replace.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayledger.algorithms.ranking import first_per_key
from stayledger.session import get_shared_dir
from stayledger.sources import files

VERSION_PREFIX = "version="
COMMIT_MARKER = "_COMPLETE"
_COMPACTED = "compacted"


class TableVersion(NamedTuple):
    """A single write to a table. The tag identifies it so that a restarted job can detect it."""

    number: int
    tag: str
    path: str

    @property
    def folder(self) -> str:
        """The last component of the path."""
        return self.path.rpartition("/")[2]


class SnapshotTable:
    """A table in which each write is a full snapshot. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def _version(self, folder: str) -> TableVersion:
        number, _, tag = folder.removeprefix(VERSION_PREFIX).partition("_")
        return TableVersion(int(number), tag, f"{self.path}/{folder}")

    def _started(self) -> list[TableVersion]:
        names = files.list_child_names(self.spark, self.path)
        all_versions = (
            self._version(name) for name in names if name.startswith(VERSION_PREFIX)
        )
        return sorted(all_versions, reverse=True)

    def versions(self) -> Iterator[TableVersion]:
        """Iterate over the committed versions, newest first."""
        return (
            v
            for v in self._started()
            if files.exists(self.spark, f"{v.path}/{COMMIT_MARKER}")
        )

    def current(self) -> TableVersion:
        """Return the latest committed version."""
        for version in self.versions():
            return version
        raise FileNotFoundError(f"No complete version in {self.path}")

    def current_tag(self) -> str | None:
        """Return the tag of the latest committed version, or None if there is no such version."""
        return next((version.tag for version in self.versions()), None)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.current_tag() is not None

    def notes(self) -> dict:
        """Return the metadata stored with the latest committed version."""
        return self._marker(self.current()).get("notes", {}) if self.exists() else {}

    def publish(
        self,
        write_fn: Callable[[str], None],
        tag: str = "",
        schema: StructType | None = None,
        notes: Callable[[TableVersion], dict] = lambda version: {},
    ) -> TableVersion:
        """Call `write_fn` to write the next version's folder, in any format, then commit it.

        The metadata from `notes` is stored in the marker, so it commits atomically with the data.
        """
        number = 1 + max((version.number for version in self._started()), default=0)
        path = f"{self.path}/{VERSION_PREFIX}{number:06d}" + (f"_{tag}" if tag else "")
        version = TableVersion(number, tag, path)
        write_fn(path)
        marker = {**(schema.jsonValue() if schema else {}), "notes": notes(version)}
        files.write_marker(self.spark, f"{path}/{COMMIT_MARKER}", json.dumps(marker))
        return version

    def write(self, df: DataFrame, tag: str = "", **notes: object) -> DataFrame:
        """Write `df` as the next Parquet version, with `notes` as metadata, and read it back."""
        version = self.publish(df.write.parquet, tag, df.schema, lambda _: notes)
        return self.spark.read.schema(df.schema).parquet(version.path)

    def read_versions(self, *versions: TableVersion) -> DataFrame:
        """Read the given Parquet versions into one DataFrame."""
        paths = [version.path for version in versions]
        return self.spark.read.schema(self._schema(versions[0])).parquet(*paths)

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self.read_versions(self.current())

    def _marker(self, version: TableVersion) -> dict:
        return json.loads(
            files.read_marker(self.spark, f"{version.path}/{COMMIT_MARKER}")
        )

    def _schema(self, version: TableVersion) -> StructType:
        return StructType.fromJson(self._marker(version))


class PartitionedTable(SnapshotTable):
    """A table written with dynamic partition overwrite semantics.

    Each version's metadata maps every partition to its folder, so a read needs only one marker.
    """

    def __init__(self, spark: SparkSession, path: str, column: str) -> None:
        super().__init__(spark, path)
        self.column = column

    def write(
        self, df: DataFrame, tag: str = "", *, reloaded: Collection = ()
    ) -> DataFrame:
        """Overwrite the partitions present in `df` and return the whole table.

        Partitions listed in `reloaded` (numbers or dates) are dropped if `df` has no rows for them.
        """
        cleared = {f"{self.column}={value}" for value in reloaded}
        retained = {
            name: folder
            for name, folder in self._partitions().items()
            if name not in cleared
        }

        def build_metadata(version: TableVersion) -> dict:
            written = files.list_child_names(self.spark, version.path)
            return {"partitions": retained | dict.fromkeys(written, version.folder)}

        # Rebalancing gives a small partition one file and spreads a large one over many tasks.
        writer = df.hint("rebalance", self.column).write.partitionBy(self.column)
        self.publish(writer.parquet, tag, df.schema, build_metadata)
        return self.read()

    def read(self) -> DataFrame:
        """Read the latest version of each partition."""
        schema = self._schema(self.current())
        paths = [
            f"{self.path}/{folder}/{name}"
            for name, folder in self._partitions().items()
        ]
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)

    def _partitions(self) -> dict[str, str]:
        """Map each partition to its version folder, listing directories if metadata is missing."""
        manifest = self.notes().get("partitions")
        if manifest is not None:
            return manifest
        return {
            name: version.folder
            for version in sorted(self.versions())
            for name in files.list_child_names(self.spark, version.path)
        }


class AppendOnlyTable(SnapshotTable):
    """A table to which each write appends rows.

    Repeating the last write with the same non-empty tag replaces it, so replays are idempotent.
    Each version's metadata lists the parts that make up the table. Whenever `compact_after` older
    parts accumulate at one level, they are compacted into one part at the next level, so the
    number of parts grows only logarithmically with the number of writes.
    """

    def __init__(self, spark: SparkSession, path: str, compact_after: int = 16) -> None:
        super().__init__(spark, path)
        self.compact_after = compact_after

    def write(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Append `df` and read the appended rows back."""
        parts = self._parts()
        if tag and parts and parts[-1][0].tag == tag:
            parts.pop()
        threshold = self.compact_after
        while (
            len(parts) >= threshold and (level := parts[-threshold][1]) == parts[-1][1]
        ):
            merged = self.read_versions(*(version for version, _ in parts[-threshold:]))
            parts = self._add_part(parts[:-threshold], merged, _COMPACTED, level + 1)
        return self.read_versions(self._add_part(parts, df, tag, 0)[-1][0])

    def replace(self, df: DataFrame, tag: str = "") -> None:
        """Replace the table's contents with `df`."""
        self._add_part([], df, tag, 0)

    def read(self) -> DataFrame:
        """Read all appended rows."""
        return self.read_versions(
            *[version for version, _ in self._parts()] or [self.current()]
        )

    def _parts(self) -> list[tuple[TableVersion, int]]:
        """Return the active versions, oldest first, with their compaction levels."""
        manifest = self.notes().get("parts")
        if manifest is None:
            by_tag = {
                version.tag or version.number: version
                for version in sorted(self.versions())
            }
            return [(version, 0) for version in by_tag.values()]
        return [(self._version(folder), level) for folder, level in manifest]

    def _add_part(
        self, parts: list[tuple[TableVersion, int]], df: DataFrame, tag: str, level: int
    ) -> list[tuple[TableVersion, int]]:
        def build_metadata(new_version: TableVersion) -> dict:
            return {
                "parts": [
                    (version.folder, part_level)
                    for version, part_level in [*parts, (new_version, level)]
                ]
            }

        return [
            *parts,
            (self.publish(df.write.parquet, tag, df.schema, build_metadata), level),
        ]


class UpsertTable(SnapshotTable):
    """A merge-on-read table with one row per key, in which a write stores only the changed rows.

    Reads deduplicate by key, keeping the first row by `precedence` and breaking ties by the latest
    write. Upserts are therefore idempotent. After `compact_after` writes the table is compacted
    into a full snapshot, so a read never scans more than that many versions.
    """

    def __init__(
        self,
        out: Output,
        name: str,
        keys: Sequence[str],
        precedence: Sequence[Column] = (),
        compact_after: int = 16,
    ) -> None:
        super().__init__(out.spark, out.path(name))
        self.keys = keys
        self.precedence = precedence
        self.compact_after = compact_after

    def upsert(self, updates: DataFrame) -> None:
        """Insert new keys and update existing ones, subject to `precedence`."""
        live_versions = self._live_versions()
        versioned_df = updates.withColumn(
            "_after", F.lit(live_versions[0].number if live_versions else 0)
        )
        if len(live_versions) < self.compact_after:
            self.write(versioned_df)
        else:
            self.write(
                self._settled(
                    versioned_df.unionByName(self.read_versions(*live_versions))
                ),
                _COMPACTED,
            )

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with `df`."""
        self.write(df.withColumn("_after", F.lit(0)), _COMPACTED)

    def read(self) -> DataFrame:
        """Read the table, deduplicated to one row per key."""
        live_versions = self._live_versions() or [self.current()]
        return self._settled(self.read_versions(*live_versions)).drop("_after")

    def _live_versions(self) -> list[TableVersion]:
        live_versions = []
        for version in self.versions():
            live_versions.append(version)
            if version.tag == _COMPACTED:
                break
        return live_versions

    def _settled(self, df: DataFrame) -> DataFrame:
        order = [*self.precedence, -F.col("_after")]
        return first_per_key(df, self.keys, order).select(*df.columns)


class Output:
    """A job's output folder; by default a new one inside the cluster's shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = str(
            folder or f"{get_shared_dir(spark)}/stayledger-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        """Return the path of the table `name`."""
        return f"{self.folder.rstrip('/')}/{name}"

    def table(self, name: str) -> SnapshotTable:
        """Return the snapshot table `name`, which need not exist yet."""
        return SnapshotTable(self.spark, self.path(name))

    def partitioned_table(self, name: str, column: str) -> PartitionedTable:
        """Return the table `name`, partitioned by `column` and overwritten per partition."""
        return PartitionedTable(self.spark, self.path(name), column)

    def log(self, name: str) -> AppendOnlyTable:
        """Return the append-only table `name`."""
        return AppendOnlyTable(self.spark, self.path(name))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as a new snapshot of the table `name` and read it back."""
        return self.table(name).write(df)

    def quarantine(self, name: str, df: DataFrame) -> DataFrame:
        """Write invalid input rows to `quarantine/<name>` and read them back."""
        return self.save(f"quarantine/{name}", df)
