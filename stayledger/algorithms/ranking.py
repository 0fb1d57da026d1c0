"""Skew-tolerant top-k selection, row numbering, running totals and medians."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.session import checkpointed

SortOrder = Sequence[Column | str]


def _select_row_per_key(
    select_fn: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    aggregates: Sequence[Column],
) -> DataFrame:
    non_key_struct = F.struct(*(name for name in df.columns if name not in keys))
    # Spark uses sort-based aggregation for structs; it is fastest with the most specific key first.
    grouped = df.groupBy(*reversed(keys))
    selected = grouped.agg(
        select_fn(non_key_struct, F.struct(*order_by)).alias("_row"), *aggregates
    )
    return selected.select(*keys, "_row.*", *selected.columns[len(keys) + 1 :])


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, *aggregates: Column
) -> DataFrame:
    """Return the last row in `order_by` order for each key, plus the group's `aggregates`.

    Nulls sort first. Rows are partially aggregated in each task before the shuffle.
    """
    return _select_row_per_key(F.max_by, df, keys, order_by, aggregates)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, *aggregates: Column
) -> DataFrame:
    """Like `last_per_key`, but return the first row in `order_by` order."""
    return _select_row_per_key(F.min_by, df, keys, order_by, aggregates)


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `k` rows for each key, numbered from 1 in `rank_col`.

    For `k` up to 1,000, Spark limits each task's rows to `k` per key before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def range_partition_and_sort(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    n_partitions: int | None = None,
) -> DataFrame:
    """Sort into evenly sized range partitions, so that a large group spans many partitions.

    Partition boundaries come from a random sample; the checkpoint ensures that all downstream
    consumers see the same ones.
    """
    partition_args = [n_partitions] if n_partitions else []
    sorted_df = df.repartitionByRange(
        *partition_args, *keys, *order_by
    ).sortWithinPartitions(*keys, *order_by)
    return checkpointed(
        sorted_df.withColumns(
            {
                "_group": F.struct(*keys) if keys else F.lit(0),
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )


def _with_partition_totals(sorted_df: DataFrame, weight: Column) -> DataFrame:
    """Add each group's weight in prior partitions, total weight and first row id per partition."""
    group_window = Window.partitionBy("_group")
    totals = (
        sorted_df.groupBy("_group", "_slice")
        .agg(F.sum(weight).alias("_weight"), F.min("_place").alias("_first_place"))
        .withColumn(
            "_before",
            F.sum("_weight").over(group_window.orderBy("_slice")) - F.col("_weight"),
        )
        .withColumn("_total", F.sum("_weight").over(group_window))
    )
    return sorted_df.join(totals, ["_slice", "_group"])


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    size: str | None = None,
) -> DataFrame:
    """Number each group's rows from 1, like `row_number`, without moving a group to a single task.

    If `size` is given, also add a column of that name with the group's row count.
    """
    return number_sorted_partitions(
        range_partition_and_sort(df, keys, order_by), output_col, size
    )


def number_sorted_partitions(
    sorted_df: DataFrame, output_col: str, size: str | None = None
) -> DataFrame:
    """Like `with_row_number`, but for the output of `range_partition_and_sort`."""
    row_number = F.col("_before") + F.col("_place") - F.col("_first_place") + 1
    added_cols = [row_number.alias(output_col)] + (
        [F.col("_total").alias(size)] if size else []
    )
    original_cols = sorted_df.drop("_group", "_slice", "_place").columns
    return _with_partition_totals(sorted_df, F.lit(1)).select(
        *original_cols, *added_cols
    )


def with_preceding_total(
    df: DataFrame, order_by: SortOrder, weight: Column, output_col: str
) -> DataFrame:
    """Add the sum of `weight` over all preceding rows, without moving the data to a single task."""
    sorted_df = _with_partition_totals(
        range_partition_and_sort(df, [], order_by), weight
    )
    local_prefix_sum = (
        F.sum(weight).over(Window.partitionBy("_slice").orderBy("_place")) - weight
    )
    return sorted_df.select(
        *df.columns, (F.col("_before") + local_prefix_sum).alias(output_col)
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the count `n` and exact `median` of the non-null values in each group.

    Spark's built-in median holds all distinct values of a group in one buffer. This instead builds
    a histogram and locates the median from cumulative counts across range partitions.
    """
    histogram = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    sorted_df = _with_partition_totals(
        range_partition_and_sort(histogram, keys, [value_col]), F.col("count")
    )
    partition_window = Window.partitionBy("_slice", "_group").orderBy(value_col)
    cumulative_count = F.col("_reached")
    half_total = F.col("_total") / 2
    value = F.col(value_col).cast("double")
    return (
        sorted_df.withColumn(
            "_reached", F.col("_before") + F.sum("count").over(partition_window)
        )
        .filter(
            (cumulative_count >= half_total)
            & (cumulative_count - F.col("count") <= half_total)
        )
        .groupBy(*keys)
        .agg(
            F.max("_total").alias("n"),
            ((F.min(value) + F.max(value)) / 2).alias("median"),
        )
    )
