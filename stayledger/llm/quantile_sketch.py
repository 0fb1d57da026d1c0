"""DDSketch (Masson et al., 2019) on DataFrames: histograms with logarithmically sized buckets.

A sketch is the set of `bucket` and `count` rows that share a key. Merging sums the counts, which
is exact, so results do not depend on partitioning or task retries. Values from 1e-9 to 1e9 occupy
at most about 4,000 buckets, regardless of row count.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Build one sketch per key from non-null values. Values <= 0 go in the null bucket."""
    bucket = F.ceil(F.log(value_column) / math.log(BUCKET_GROWTH_FACTOR)).alias(
        "bucket"
    )
    return df.filter(F.col(value_column).isNotNull()).groupBy(*keys, bucket).count()


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by `keys`. The result is identical to sketching their combined values."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's value count `n` and one column per named entry in `quantiles`.

    Quantile q is the smallest value whose cumulative frequency is at least q, accurate to within
    `RELATIVE_ERROR`.
    """
    window = Window.partitionBy(*keys)
    bucket_value = F.coalesce(
        2 * F.pow(F.lit(BUCKET_GROWTH_FACTOR), "bucket") / (BUCKET_GROWTH_FACTOR + 1),
        F.lit(0.0),
    )
    count_windows = {
        "n": window,
        "reached": window.orderBy(F.asc_nulls_first("bucket")),
    }
    estimates = (
        F.min(F.when(F.col("reached") >= quantile * F.col("n"), bucket_value)).alias(
            name
        )
        for name, quantile in quantiles.items()
    )
    cumulative = sketches.withColumns(
        {name: F.sum("count").over(spec) for name, spec in count_windows.items()}
    )
    return cumulative.groupBy(*keys).agg(F.max("n").alias("n"), *estimates)
