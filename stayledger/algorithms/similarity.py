"""Exact set similarity join for word sets with a Jaccard similarity of at least 0.8.

The input has one row per distinct set: an id `wording` and the sorted array `words`. Only rows
with equal values in the `scope_cols` columns are compared.

Two sets are similar when their symmetric difference is at most a quarter of their intersection.
For short sets that leaves few possibilities, so each set is expanded into the subsets obtained by
dropping up to two words, and sets are grouped by subset. This yields no false positives, however
frequent the words are. Long sets have too many subsets, so they use prefix filtering on their
rarest words followed by verification, as in Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.algorithms.joins import skew_join, with_group_totals
from stayledger.session import checkpointed

# In a similar pair, at most 1/5 of the larger set's words and 1/9 of the smaller's are unshared.
LARGER_SHARE, SMALLER_SHARE = 5, 9
# A set of 15 or more words may have three unshared words, and any match has at least 12 words.
LONG_SET, LONG_SET_PARTNER = 15, 12


def jaccard_similarity(a: Column | str, b: Column | str) -> Column:
    """Return the size of the intersection of two arrays divided by the size of their union."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def digest(*words: Column | str) -> Column:
    """Return the 16-byte MD5 hash of the given words and arrays of words."""
    return F.unhex(F.md5(F.concat_ws(" ", *words)))


def build_similarity_groups(
    sets_df: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Group similar sets without enumerating pairs.

    Returns the scope columns, `wording`, the group id `meeting` and the flag `is_host`. Every
    member of a group is similar to each of its hosts, and any two similar sets share a group in
    which one of them is a host.
    """
    size = F.size("words")
    columns = [*scope_cols, "wording", "meeting", "is_host"]
    short_groups_df = _group_by_common_subsets(sets_df.filter(size < LONG_SET)).select(
        *columns
    )
    if sets_df.filter(size >= LONG_SET).isEmpty():
        return short_groups_df
    long_groups_df = _group_by_similar_families(
        sets_df.filter(size >= LONG_SET_PARTNER), scope_cols
    )
    return short_groups_df.union(long_groups_df.select(*columns))


def find_similar_pairs(sets_df: DataFrame) -> DataFrame:
    """Return each pair of similar sets once, with `wording_a` < `wording_b`."""
    groups_df = build_similarity_groups(sets_df)
    hosts_df = groups_df.filter("is_host").select(
        "meeting", F.col("wording").alias("partner")
    )
    return (
        skew_join(groups_df, hosts_df, ["meeting"])
        .filter(F.col("wording") != F.col("partner"))
        .select(
            F.least("wording", "partner").alias("wording_a"),
            F.greatest("wording", "partner").alias("wording_b"),
        )
        .distinct()
    )


def _group_by_common_subsets(sets_df: DataFrame) -> DataFrame:
    """Group short sets by a common subset and the number of words its hosts dropped to form it."""
    size = F.size("words")
    first = F.col("first")
    second = F.col("second")
    # Positions are 1-based; 0 means no word is dropped.
    first_positions = F.sequence(
        F.lit(0), F.when(size >= LARGER_SHARE, size).otherwise(0)
    )
    can_drop_two = (size >= 2 * LARGER_SHARE) & (first > 0)
    second_positions = F.sequence(
        F.lit(0), F.when(can_drop_two, first - 1).otherwise(0)
    )
    subset = F.array_except(
        "words", F.array(F.get("words", first - 1), F.get("words", second - 1))
    )

    # Match hosts that dropped no more words than this set, within the pair's combined limit.
    n_dropped = (first > 0).cast("int") + (second > 0).cast("int")
    max_total_drops = ((size - n_dropped) / 4).cast("int")
    host_drop_counts = F.sequence(
        F.lit(0), F.least(n_dropped, max_total_drops - n_dropped)
    )
    return (
        sets_df.withColumn("first", F.explode(first_positions))
        .withColumn("second", F.explode(second_positions))
        .withColumn("host_dropped", F.explode(host_drop_counts))
        .withColumn("is_host", F.col("host_dropped") == n_dropped)
        .withColumn("meeting", digest("host_dropped", subset))
    )


def _group_by_similar_families(
    sets_df: DataFrame, scope_cols: Sequence[str]
) -> DataFrame:
    """Build one group per family, then add the similar families of equal or larger set size."""
    members_df = checkpointed(_with_families(sets_df, scope_cols))
    families_df = members_df.select(*scope_cols, "family", "size", "shared").distinct()
    size = F.col("size")

    def explode_prefix(divisor: int) -> DataFrame:
        prefix_length = (size / divisor).cast("int") + 1 - (size - F.size("shared"))
        prefix = F.slice("shared", 1, F.greatest(prefix_length, F.lit(0)))
        return families_df.withColumn("word", F.explode(prefix))

    probe_df = explode_prefix(LARGER_SHARE).filter(size >= LONG_SET)
    index_df = explode_prefix(SMALLER_SHARE).toDF(
        *scope_cols, "meeting", "host_size", "theirs", "word"
    )
    overlap = F.size(F.array_intersect("shared", "theirs"))
    matches_df = (
        skew_join(probe_df, index_df, [*scope_cols, "word"])
        .filter((F.col("family") != F.col("meeting")) & (F.col("host_size") <= size))
        .filter(4 * (size + F.col("host_size") - 2 * overlap) <= overlap)
        .select(*scope_cols, "family", "meeting", F.lit(False).alias("is_host"))
        .distinct()
    )
    hosts_df = members_df.withColumns(
        {"meeting": F.col("family"), "is_host": F.lit(True)}
    )
    return hosts_df.unionByName(
        skew_join(members_df, matches_df, [*scope_cols, "family"])
    )


def _with_families(sets_df: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Compute each set's `size`, the words `shared` with other sets (rarest first) and `family`.

    Sets that differ only in a few unique words, such as copies of a template with a unit number,
    are similar to each other and have the same similarity to every other set. They get the same
    family id, which avoids comparing them pairwise.
    """
    tokens_df = sets_df.select(*scope_cols, "wording", F.explode("words").alias("word"))
    tokens_df = with_group_totals(
        tokens_df, [*scope_cols, "word"], F.count("*").alias("n_uses")
    )
    shared = F.collect_list(F.when(F.col("n_uses") > 1, F.struct("n_uses", "word")))
    size = F.col("size")
    has_few_unique = SMALLER_SHARE * (size - F.size("shared")) <= size
    singleton_id = digest(F.lit("only"), "wording")
    return (
        tokens_df.groupBy(*scope_cols, "wording")
        .agg(
            F.count("*").cast("int").alias("size"),
            F.sort_array(shared)["word"].alias("shared"),
        )
        .withColumn(
            "family",
            F.when(has_few_unique, digest(size, "shared")).otherwise(singleton_id),
        )
    )
