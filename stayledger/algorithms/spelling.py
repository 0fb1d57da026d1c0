"""Fuzzy string matching by edit distance, without comparing all pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def find_single_edit_links(
    df: DataFrame, scope_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Link distinct strings within a scope that differ by one insertion, deletion or substitution.

    Returns `scope_cols`, `text_col` and `other`. Strings that differ only at the same position all
    link to the smallest of them, so the links form the same connected components as the full set
    of pairs but grow linearly.
    """
    text, position = F.col(text_col), F.col("_place")
    # Position 0 keeps the string unchanged; any other position deletes that character.
    deletion_variant = F.concat(
        F.left(text, position - 1), F.substr(text, position + 1)
    )
    variants_df = df.select(
        *scope_cols,
        text_col,
        F.explode(F.sequence(F.lit(0), F.length(text))).alias("_place"),
    ).withColumn("_remainder", F.xxhash64(deletion_variant))

    # Partition size is bounded by the number of positions times the alphabet size.
    variant_window = Window.partitionBy("_remainder", *scope_cols).orderBy(position)
    deletion_match = F.min(F.when(position == 0, text)).over(variant_window)
    substitution_match = F.min(text).over(variant_window.rangeBetween(0, 0))
    return (
        variants_df.withColumn("other", F.coalesce(deletion_match, substitution_match))
        .filter((text != F.col("other")) & (F.levenshtein(text, "other", 1) == 1))
        .select(*scope_cols, text_col, "other")
    )


def edit_distance_join(
    left_df: DataFrame,
    right_df: DataFrame,
    scope_cols: Sequence[str],
    left_col: str,
    right_col: str,
    max_edits: int,
) -> DataFrame:
    """Return the distinct row pairs within a scope whose `edit_distance` is at most `max_edits`.

    When the right string is split into `max_edits + 1` segments, at least one appears unchanged in
    a matching left string at nearly the same position. Only rows that share such a segment are
    compared; see Li et al., "Pass-Join: A Partition-based Method for Similarity Joins" (2011).
    """
    n_segments = max_edits + 1
    offsets = range(-max_edits, max_edits + 1)

    def explode_segments(
        df: DataFrame, text_col: str, specs: list[tuple[int, int, int]]
    ) -> DataFrame:
        def hash_segment(segment: int, length_diff: int, shift: int) -> Column:
            length = F.length(text_col) - length_diff
            start, end = (
                (length * i / n_segments).cast("int") for i in (segment, segment + 1)
            )
            return F.hash(
                F.lit(segment), F.substr(text_col, start + shift + 1, end - start)
            )

        # Adjacent lengths often yield the same segment, so deduplicate before the shuffle.
        hashes = F.array_distinct(F.array(*(hash_segment(*spec) for spec in specs)))
        return df.withColumn("_piece", F.explode(hashes))

    # Some unchanged segment has no more edits than segments before it, and likewise after it.
    probe_specs = [
        (segment, length_diff, shift)
        for segment in range(n_segments)
        for length_diff in offsets
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= max_edits - segment
    ]
    index_specs = [(segment, 0, 0) for segment in range(n_segments)]
    # `_piece` is new on both sides, so each gets its own shuffle and a skewed key can be split.
    candidates_df = explode_segments(left_df, left_col, probe_specs).join(
        explode_segments(right_df, right_col, index_specs), ["_piece", *scope_cols]
    )
    return (
        candidates_df.drop("_piece")
        .withColumn("edit_distance", F.levenshtein(left_col, right_col, max_edits))
        .filter(F.col("edit_distance") >= 0)
        .distinct()
    )
