"""Parallel traversal of many linked lists of arbitrary length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.algorithms.joins import skew_join, with_group_totals
from stayledger.session import checkpointed
from stayledger.sources.outputs import Output

# Lists with at most this many links are collected into a single row and traversed there.
SHORT_LIST_THRESHOLD = 64


def traverse_linked_lists(
    links: DataFrame,
    keys: Sequence[str],
    short_list_threshold: int = SHORT_LIST_THRESHOLD,
) -> DataFrame:
    """Traverse each key's list from its head (the link with a null `cursor`) via `next_cursor`.

    `links` has one row per key and cursor. The result has one row per key that has a head, with
    `n_reached`, the number of distinct links visited, and `stop_cursor`, the next cursor of the
    last visited link. `stop_cursor` is null if the list terminates normally; otherwise it refers to
    a missing link or an already visited one (a cycle).
    """
    links = links.select(*keys, "cursor", "next_cursor")
    links_with_counts = checkpointed(
        with_group_totals(links, keys, F.count("*").alias("n_links"))
    )
    short_results = _traverse_in_single_row(
        links_with_counts.filter(F.col("n_links") <= short_list_threshold), keys
    )
    long_lists = links_with_counts.filter(F.col("n_links") > short_list_threshold)
    return (
        short_results
        if long_lists.isEmpty()
        else short_results.unionByName(_traverse_by_pointer_jumping(long_lists, keys))
    )


def _traverse_in_single_row(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    is_head = F.col("cursor").isNull()
    lists = links.groupBy(*keys).agg(
        F.max(F.when(is_head, F.array("next_cursor"))).alias("start"),
        F.map_from_entries(
            F.collect_list(F.when(~is_head, F.struct("cursor", "next_cursor")))
        ).alias("next_of"),
    )

    def extend_path(path: Column, _: Column) -> Column:
        cursor = F.element_at(path, -1)
        is_unvisited = F.array_position(path, cursor) == F.size(path)
        extended_path = F.array_append(path, F.try_element_at("next_of", cursor))
        return F.when(
            is_unvisited & F.map_contains_key("next_of", cursor), extended_path
        ).otherwise(path)

    # `trail` accumulates the next cursor of each visited link.
    paths = lists.filter(F.col("start").isNotNull()).withColumn(
        "trail", F.aggregate(F.map_keys("next_of"), "start", extend_path)
    )
    return paths.select(
        *keys,
        F.size("trail").cast("long").alias("n_reached"),
        F.element_at("trail", -1).alias("stop_cursor"),
    )


def _traverse_by_pointer_jumping(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Traverse long lists, doubling the visited prefix and each `jump` stride per iteration."""
    link_keys = [*keys, "cursor"]
    initial_step = F.when(F.col("cursor").isNull(), F.lit(0).cast("long"))
    state = links.select(
        *link_keys,
        "next_cursor",
        F.col("next_cursor").alias("jump"),
        initial_step.alias("step"),
    )
    # Write to a table because a checkpoint would inherit the self-join's size estimate, whose
    # number of digits doubles with each iteration.
    state_table = Output(links.sparkSession).table("chain_walk")
    stride = 1
    # A path can be longer than `stride` links only if that many have already been visited.
    while not state.filter(F.col("step") == stride - 1).isEmpty():
        target_steps = state.groupBy(*keys, F.col("jump").alias("cursor")).agg(
            (F.min("step") + stride).alias("arrival")
        )
        next_jumps = state.select(*link_keys, "jump").toDF(*keys, "jump", "double_jump")
        state = skew_join(
            state.join(target_steps, link_keys, "left"),
            next_jumps,
            [*keys, "jump"],
            "left",
        )
        state = state_table.write(
            state.select(
                *link_keys,
                "next_cursor",
                F.col("double_jump").alias("jump"),
                F.coalesce("step", "arrival").alias("step"),
            )
        )
        stride *= 2
    return (
        state.filter(F.col("step").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_reached"),
            F.max_by("next_cursor", "step").alias("stop_cursor"),
        )
    )
