"""Exact Jaccard similarity self-join on word shingles, using count-vector R-trees.

A single tree over the whole corpus would neither fit in one task nor separate documents of similar
length, so Spark first partitions the documents into cells. These steps provably lose no match:

1. Documents with identical shingle sets are deduplicated to one representative.
2. A document is pruned if too many of its shingles are unique to it.
3. With shingles ordered by ascending frequency, two similar sets must share a prefix shingle (the
   prefix filter of Chaudhuri et al., 2006). Sets that share one are assigned to the same cell.

Cells are split into blocks of bounded size, and `count_tree` finds and verifies the links (pairs
that meet the threshold). Only count vectors are replicated across the blocks of an oversized cell;
shingles are joined in afterwards for the candidates that pass the tree filter. Shingles are
compared by 64-bit hash, and whole sets by 128-bit hash.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from stayledger.algorithms.components import connected_components
from stayledger.algorithms.joins import skew_join
from stayledger.algorithms.ranking import with_row_number
from stayledger.llm.count_tree import (
    TreeNode,
    CountVectorFilter,
    CountTree,
    CountTreeJoin,
    pack_counts,
)
from stayledger.llm.frames import (
    SaveFunction,
    broadcast_if_small,
    saved,
    scratch,
    text_or_empty,
    with_salted_totals,
    exclude_ids,
)
from stayledger.llm.shingles import compute_shingle_sets
from stayledger.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    lengths_to_offsets,
    slice_batches,
)

# Block capacity is measured in slots, so a long document counts as several documents.
SHINGLES_PER_SLOT = 1000
# Step 2 samples this multiple of the largest fraction of unique shingles that still allows a link.
EVIDENCE_FACTOR = 1.5
# Grouping keys: sets with the same values in these columns are searched together.
TASK_KEYS = ["cell", "block", "share"]


class JaccardConfig(NamedTuple):
    """Similarity and partitioning settings for the Jaccard join.

    Attributes:
        width: Number of words per shingle.
        percent: Similarity threshold. Two sets link if 100 * intersection >= percent * union.
        block_size: Average number of documents per block. Affects performance, never the result.
    """

    width: int = 5
    percent: int = 80
    block_size: int = 1000


def jaccard_join(
    docs: DataFrame,
    settings: JaccardConfig = JaccardConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, and map each document to its set.

    Returns the members (`doc_id`, `n_shingles`, and `representative`, the smallest id with the same
    set) and the pairs of representatives (`a` < `b`, and their `overlap` in shingles). The number
    of pairs is quadratic in the size of a near-duplicate group; `jaccard_components` avoids this.

    Ids must be integers, and texts are tokenized as in `compute_shingle_sets`. A null or blank text
    has no shingles, is its own representative and has no links. Rows with a null id are dropped.
    Rows with the same id are deduplicated, keeping the text with the highest hash. Long texts are
    not truncated. Other columns are ignored, and empty input yields empty output.
    """
    members, links = _run_similarity_join(
        _select_versioned_texts(docs, id_column, text_column),
        settings,
        saved,
        spanning=False,
    )
    ordered_pair = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return members, links.select(*ordered_pair, "overlap").distinct()


def jaccard_components(
    docs: DataFrame,
    settings: JaccardConfig = JaccardConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Label each document with its connected component in the similarity graph.

    Returns `doc_id`, `n_shingles` and `component_id`, the smallest id in the component. Links and
    edge cases are as in `jaccard_join`. Pairs already known to be connected are never compared, so
    a large group of near duplicates takes linear time.
    """
    with scratch(docs.sparkSession) as save:
        return saved(
            _label_components(
                _select_versioned_texts(docs, id_column, text_column), settings, save
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    settings: JaccardConfig = JaccardConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep rows whose id is the smallest in its component or is null, preserving all columns."""
    with scratch(docs.sparkSession) as save:
        components = _label_components(
            _select_versioned_texts(docs, id_column, text_column), settings, save
        )
        duplicate_ids = saved(
            components.filter("doc_id != component_id").select("doc_id")
        )
    return exclude_ids(docs, id_column, broadcast_if_small(duplicate_ids))


def _select_versioned_texts(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )
    return texts.filter("doc_id IS NOT NULL").withColumn("version", F.xxhash64("text"))


def _label_components(
    texts: DataFrame, settings: JaccardConfig, save_result: SaveFunction
) -> DataFrame:
    members, links = _run_similarity_join(texts, settings, save_result, spanning=True)
    components = connected_components(links.select("a", "b")).toDF(
        "representative", "component"
    )
    component_id = F.coalesce("component", "representative").alias("component_id")
    labelled = skew_join(members, components, ["representative"], "left")
    return labelled.select("doc_id", "n_shingles", component_id)


def _run_similarity_join(
    texts: DataFrame, settings: JaccardConfig, save_result: SaveFunction, spanning: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the members and links, materialized with `save_result`.

    With `spanning`, return only enough links to preserve the connected components.
    """
    if min(settings) < 1 or settings.percent > 100:
        raise ValueError(
            "width and block_size must be positive, and percent from 1 to 100"
        )
    with scratch(texts.sparkSession) as save:
        with scratch(texts.sparkSession) as save_samples:
            sample_fraction = min(1.0, EVIDENCE_FACTOR * (100 - settings.percent) / 100)
            samples = save_samples(
                _compute_shingle_samples(texts, settings.width, sample_fraction)
            )
            members = save_result(_assign_representatives(samples))
            candidates = save(
                _filter_link_candidates(samples, members, settings.percent)
            )
        candidate_texts = texts.join(
            broadcast_if_small(candidates), ["doc_id", "version"], "left_semi"
        )
        sets = save(
            _compute_shingle_samples(candidate_texts.distinct(), settings.width, 1.0)
        )
        cells = save(
            _merge_buckets_into_cells(
                save(_build_prefix_buckets(sets, settings.percent)), settings.percent
            )
        )
        links = _search_cells(cells, sets, settings, spanning, save, save_result)
    return members.drop("version"), links


def _compute_shingle_samples(
    texts: DataFrame, width: int, fraction: float
) -> DataFrame:
    """Return each set's size, fingerprint and shingles in the lowest `fraction` of the hash range."""
    schema = "doc_id long, version long, n_shingles long, fingerprint binary, shingles array<long>"
    ceiling = min(int(fraction * 2**64), 2**64 - 1) - 2**63
    return map_batches(texts, _shingle_batches, schema, width=width, ceiling=ceiling)


def _shingle_batches(batches: Batches, width: int, ceiling: int) -> Batches:
    for batch in slice_batches(batches):
        sets = compute_shingle_sets(batch["text"], width)
        samples = [tokens[: tokens.searchsorted(ceiling, "right")] for tokens in sets]
        offsets = lengths_to_offsets([len(tokens) for tokens in samples]).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "version": batch["version"],
                "n_shingles": [len(tokens) for tokens in sets],
                "fingerprint": [xxh3_128_digest(tokens) for tokens in sets],
                "shingles": pa.ListArray.from_arrays(offsets, np.concatenate(samples)),
            }
        )


def _assign_representatives(samples: DataFrame) -> DataFrame:
    max_version = F.max(F.struct("version", "n_shingles", "fingerprint")).alias(
        "latest"
    )
    docs = samples.groupBy("doc_id").agg(max_version).select("doc_id", "latest.*")
    docs = with_salted_totals(
        docs, ["fingerprint"], "doc_id", F.min("doc_id").alias("first")
    )
    representative = F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(
        F.col("doc_id")
    )
    return docs.select(
        "doc_id", "version", "n_shingles", representative.alias("representative")
    )


def _filter_link_candidates(
    samples: DataFrame, members: DataFrame, percent: int
) -> DataFrame:
    """Return the representatives that could still meet the similarity threshold.

    Sampling is by shingle hash, so a shingle that occurs in only one sample is unique to that set.
    A set is pruned only if its sampled unique shingles alone rule out any link.
    """
    representatives = members.filter("doc_id = representative AND n_shingles > 0")
    unique_counts = (
        samples.join(representatives.hint("merge"), ["doc_id", "version"], "left_semi")
        .select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
        .filter("doc_id = last")
        .groupBy("doc_id")
        .count()
    )
    max_overlap = F.col("n_shingles") - F.coalesce("count", F.lit(0))
    is_candidate = 100 * max_overlap >= percent * F.col("n_shingles")
    return (
        representatives.join(unique_counts, "doc_id", "left")
        .filter(is_candidate)
        .select("doc_id", "version")
    )


def _build_prefix_buckets(sets: DataFrame, percent: int) -> DataFrame:
    """Return the prefix buckets in which each set must be searched for matches.

    Shingles that occur in exactly the same sets form one `bucket`. `rest` counts a set's shingles
    in this bucket and all more frequent ones, which is an upper bound on its overlap with any set
    whose first shared bucket is this one.
    """
    postings = sets.select(
        "doc_id", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(
            F.count("*").alias("n_holders"),
            F.bit_xor(F.xxhash64("doc_id")).alias("bucket"),
        )
        .filter("n_holders > 1")
    )
    doc_window = Window.partitionBy("doc_id")
    frequency_window = doc_window.orderBy(F.desc("n_holders"), "bucket")
    typicality = F.sum(F.col("count") * F.col("n_holders")).over(doc_window) / F.col(
        "n_shingles"
    )
    return (
        skew_join(postings, shared_shingles.hint("merge"), ["shingle"])
        .groupBy("doc_id", "n_shingles", "n_holders", "bucket")
        .count()
        .withColumns(
            {"rest": F.sum("count").over(frequency_window), "typicality": typicality}
        )
        .filter(100 * F.col("rest") >= percent * F.col("n_shingles"))
        .select("bucket", "doc_id", "n_shingles", "rest", "typicality")
    )


def _merge_buckets_into_cells(prefixes: DataFrame, percent: int) -> DataFrame:
    """Merge buckets with the same leader (the set with the highest `typicality`) into one `cell`.

    `reach` is the size of the largest set that a given set can link with in that cell.
    """
    buckets = with_salted_totals(
        prefixes,
        ["bucket"],
        "doc_id",
        F.count("*").alias("n_sets"),
        F.min("n_shingles").alias("smallest"),
        F.max(F.struct("typicality", "doc_id")).getField("doc_id").alias("cell"),
    )
    max_match_size = F.expr(f"rest * {100 + percent} div {percent}") - F.col(
        "n_shingles"
    )
    slots = F.greatest(F.col("n_shingles") / SHINGLES_PER_SLOT, F.lit(1)).cast("long")
    return (
        buckets.filter((F.col("n_sets") > 1) & (max_match_size >= F.col("smallest")))
        .groupBy("cell", "doc_id", "n_shingles")
        .agg(F.max(max_match_size).alias("reach"), slots.alias("slots"))
    )


def _search_cells(
    cells: DataFrame,
    sets: DataFrame,
    settings: JaccardConfig,
    spanning: bool,
    save: SaveFunction,
    save_result: SaveFunction,
) -> DataFrame:
    """Find links within each cell's hash-partitioned blocks, then across those blocks.

    The first pass replicates the cell's leader to every block. With `spanning`, sets that it
    connects to their leader are marked `settled` and are not compared with each other in the
    second pass.
    """

    def find_links(assignments: DataFrame) -> DataFrame:
        schema = "cell long, a long, b long, overlap long"
        with_shingles = _attach_set_contents(
            assignments, sets.select("doc_id", "shingles"), save
        )
        options = {"percent": settings.percent, "spanning": spanning}
        return save_result(
            map_groups(with_shingles, TASK_KEYS, _search_block, schema, **options)
        )

    is_leader = F.col("doc_id") == F.col("cell")
    cells = save(
        with_salted_totals(cells, ["cell"], "doc_id", _n_blocks(settings.block_size))
    )
    block = F.explode(
        F.when(is_leader, _all_block_ids()).otherwise(F.array(_random_block()))
    )
    intra_block_links = find_links(
        cells.withColumns({"block": block, "share": F.lit(0), "side": F.lit(0)})
    )
    oversized_cells = cells.filter("n_blocks > 1").drop("n_blocks")
    if oversized_cells.isEmpty():
        return intra_block_links
    leader_links = intra_block_links.filter(
        F.lit(spanning) & (F.col("b") == F.col("cell"))
    )
    oversized_cells = oversized_cells.join(
        leader_links.withColumnRenamed("a", "doc_id"), ["cell", "doc_id"], "left"
    )
    oversized_cells = save(
        oversized_cells.withColumn("settled", is_leader | ~F.isnull("b"))
    )
    ids = broadcast_if_small(save(oversized_cells.select("doc_id").distinct()))
    shingles = sets.select("doc_id", "shingles").join(ids, "doc_id", "left_semi")
    vectors = map_batches(shingles, _count_vector_batches, "doc_id long, vector binary")
    assignments = _attach_set_contents(
        _assign_cross_block_tasks(oversized_cells, settings.block_size, save),
        vectors,
        save,
    )
    schema = assignments.drop("vector").schema
    candidates = map_groups(
        assignments, TASK_KEYS, _prefilter_block, schema, percent=settings.percent
    )
    return intra_block_links.union(find_links(candidates))


def _attach_set_contents(
    assignments: DataFrame, contents: DataFrame, save: SaveFunction
) -> DataFrame:
    """Replicate each set's `contents` to every task and join side it has in `assignments`."""
    return contents.join(
        broadcast_if_small(save(assignments.select(*TASK_KEYS, "side", "doc_id"))),
        "doc_id",
    )


def _count_vector_batches(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        vectors = [
            pack_counts(tokens) for tokens in _to_shingle_arrays(batch["shingles"])
        ]
        yield pa.record_batch({"doc_id": batch["doc_id"], "vector": vectors})


def _assign_cross_block_tasks(
    members: DataFrame, block_size: int, save: SaveFunction
) -> DataFrame:
    """Assign sets in oversized cells to tasks so each is compared with all smaller sets in `reach`.

    A set can be the smaller of a pair only if its `reach` is at least its own size. Those sets form
    the build side and are split into blocks by size. The sets that probe a block are
    hash-partitioned into shards (`share`), and the block is replicated to each shard.
    """
    size = F.col("n_shingles")
    is_settled = F.col("settled")
    block_keys = ["cell", "block"]
    build_sets = members.filter(F.col("reach") >= size)
    ranked = with_row_number(
        build_sets, ["cell", "settled"], ["n_shingles", "doc_id"], "place"
    )
    block_number = F.floor((F.col("place") - 1) * F.col("slots") / block_size)
    indexed = save(
        ranked.withColumn("block", F.struct(is_settled, block_number.alias("number")))
    )
    blocks = save(indexed.groupBy(*block_keys).agg(F.min(size).alias("smallest")))
    probes = members.join(broadcast_if_small(blocks), "cell").filter(
        (F.col("smallest") <= F.least("reach", size))
        & ~(is_settled & F.col("block.settled"))
    )
    shard_counts = broadcast_if_small(
        save(probes.groupBy(*block_keys).agg(_n_blocks(block_size)))
    )
    build_columns = {"share": F.explode(_all_block_ids()), "side": F.lit(0)}
    probe_columns = {"share": _random_block(), "side": F.lit(1)}
    return (
        indexed.join(shard_counts, block_keys)
        .withColumns(build_columns)
        .unionByName(
            probes.join(shard_counts, block_keys).withColumns(probe_columns),
            allowMissingColumns=True,
        )
    )


def _n_blocks(block_size: int) -> Column:
    return F.ceil(F.sum("slots") / block_size).alias("n_blocks")


def _random_block() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col("n_blocks"))


def _all_block_ids() -> Column:
    return F.sequence(F.lit(0), F.col("n_blocks") - 1)


def _to_shingle_arrays(shingles: pa.ListArray) -> list[np.ndarray]:
    ends = np.cumsum(shingles.value_lengths().to_numpy())
    return np.split(shingles.flatten().to_numpy(), ends[:-1])


def _build_side_trees(
    rows: pa.Table, tree_builder: CountTree
) -> tuple[TreeNode, TreeNode]:
    """Build one tree per join side, returning the same tree twice if there is only one side."""
    sides = rows["side"].to_numpy()
    trees = [
        tree_builder.tree(np.flatnonzero(sides == side)) for side in set(sides.tolist())
    ]
    return trees[0], trees[-1]


def _prefilter_block(rows: pa.Table, percent: int) -> pa.Table:
    """Keep rows whose count vectors allow a link within a single join side or between two."""
    vector_filter = CountVectorFilter(
        rows["vector"].to_pylist(), rows["doc_id"].to_numpy(), percent
    )
    return rows.drop_columns("vector").filter(
        vector_filter.survivors(*_build_side_trees(rows, vector_filter))
    )


def _search_block(rows: pa.Table, percent: int, spanning: bool) -> pa.Table:
    """Find links within a single join side or between two.

    With `spanning`, return only a link from each set to the root of its component.
    """
    ids = rows["doc_id"].to_numpy()
    cell = rows["cell"][0].as_py()
    join = CountTreeJoin(_to_shingle_arrays(rows["shingles"].combine_chunks()), percent)
    links = join.links(*_build_side_trees(rows, join))
    if spanning:
        for a, b, _ in links:
            join.connect(a, b)
        for leader in np.flatnonzero(ids == cell):
            join.labels[join.labels == join.labels[leader]] = leader
        links = (
            (member, root, 0)
            for member, root in enumerate(join.labels)
            if member != root
        )
    non_self_links = (link for link in links if ids[link[0]] != ids[link[1]])
    a, b, overlap = np.fromiter(non_self_links, np.dtype((np.int64, 3))).T
    return pa.table(
        {"cell": np.full(len(a), cell), "a": ids[a], "b": ids[b], "overlap": overlap}
    )
