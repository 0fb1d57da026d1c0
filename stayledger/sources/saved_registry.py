"""Storage for the registry and its change history in an output folder."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayledger.operators.registry import LISTING_COLUMNS
from stayledger.sources.inputs import short_digest
from stayledger.sources.outputs import Output

LOG_SCHEMAS = {
    "registry_history": (
        "revision int, listing_id string, column_name string, old_value string, "
        "new_value string, origin string"
    ),
    "registry_conflicts": (
        "revision int, listing_id string, column_name string, copy string, base_value string, "
        "value string, kept_value string"
    ),
}


class RegistryStore:
    """The `registry` table and its history and conflict logs. Each refresh commits one revision.

    The logs are written first, and their rows become visible only once the registry is committed
    at the same revision. Retrying a failed refresh replaces its uncommitted log rows.
    """

    def __init__(self, out: Output) -> None:
        self.out = out
        self.table = out.table("registry")
        self._notes = {
            "revision": 0,
            "series": short_digest(out.folder)[:6],
            "curations": [],
        }
        self._notes |= self.table.notes()

    @property
    def revision(self) -> int:
        """The number of completed refreshes."""
        return self._notes["revision"]

    @property
    def stamp(self) -> str:
        """The stamp that identifies this registry and its current revision in exported rows."""
        return f"r{self.revision}-{self._notes['series']}"

    def revision_of(self, stamp: Column) -> Column:
        """Parse the revision from a stamp; null if it is not a revision of this registry."""
        digits = F.regexp_extract(
            F.trim(stamp), rf"^r(\d+)-{self._notes['series']}\z", 1
        )
        return F.when(digits.try_cast("int") <= self.revision, digits.try_cast("int"))

    def has_taken_up(self, digest: str) -> bool:
        """Return whether an edited copy with this content digest has already been merged."""
        return digest in self._notes["curations"]

    def listings(self) -> DataFrame:
        """Return one row per listing, without the derived columns that each refresh recomputes."""
        return self.table.read().select(*LISTING_COLUMNS).dropDuplicates(["listing_id"])

    def history(self) -> DataFrame:
        """Return every cell-level change since the initial load, with its revision and origin."""
        return self._read("registry_history")

    def conflicts(self) -> DataFrame:
        """Return every edit that was rejected because it conflicted with another."""
        return self._read("registry_conflicts")

    def commit(
        self,
        df: DataFrame,
        tag: str,
        changes: Iterable[DataFrame],
        conflicts: Iterable[DataFrame],
        digests: Iterable[str],
    ) -> None:
        """Commit `df` as the next revision and record the `digests` of the merged copies."""
        revision = self.revision + 1
        for name, log_dfs in zip(LOG_SCHEMAS, (changes, conflicts), strict=True):
            with_revision = (
                log_df.withColumn("revision", F.lit(revision)) for log_df in log_dfs
            )
            entries = reduce(DataFrame.unionByName, with_revision, self._empty(name))
            self.out.log(name).write(entries, f"r{revision}")
        merged_digests = list(dict.fromkeys([*self._notes["curations"], *digests]))
        metadata = self._notes | {"revision": revision, "curations": merged_digests}
        self.table.write(df, tag, **metadata)
        self._notes = metadata

    def _read(self, name: str) -> DataFrame:
        if not self.revision:
            return self._empty(name)
        return self.out.log(name).read().filter(F.col("revision") <= self.revision)

    def _empty(self, name: str) -> DataFrame:
        return self.out.spark.range(0).to(StructType.fromDDL(LOG_SCHEMAS[name]))
