"""Single-pass aggregation at multiple levels of granularity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rollup_with_subtotals(
    df: DataFrame, levels: Mapping[str, str], *aggregates: Column
) -> DataFrame:
    """Return a rollup with a `level` column, including a `total` row even if `df` is empty.

    `levels` maps each level's name to the grouping column it adds, from coarse to fine. The first
    of these columns must never be null, and the aggregates must ignore an all-null row.
    """
    group_cols = list(levels.values())
    level = F.lit([*reversed(levels), "total"])[F.bit_count(F.grouping_id())]
    null_row_df = df.sparkSession.range(0, 1, 1, 1).select()
    return (
        df.unionByName(null_row_df, allowMissingColumns=True)
        .rollup(*group_cols)
        .agg(level.alias("level"), F.struct(*aggregates).alias("_all"))
        .filter(F.col(group_cols[0]).isNotNull() | (F.col("level") == "total"))
        .select("level", *group_cols, "_all.*")
    )
