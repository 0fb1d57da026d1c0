"""A positional inverted index, partitioned by document, with phrase and proximity search.

Documents are partitioned into segments, each a small inverted index stored in its own file. Spark
reads the files as buckets, so posting lists are intersected in the task that reads them, without
being shuffled. Uses only built-in Spark functions.
"""

from __future__ import annotations

import math
import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.algorithms.joins import skew_join, prefilter_by_broadcast
from stayledger.functions.barriers import with_pushdown_barrier
from stayledger.llm.frames import (
    SaveFunction,
    broadcast_if_small,
    configured,
    new_scratch_path,
    saved,
    materialize_bucketed,
    text_or_empty,
)
from stayledger.sources.files import scratch_folder

# Non-alphanumeric ASCII. Java regex uses a lookup table for single characters, but not for ranges.
SEPARATOR_CHARS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{SEPARATOR_CHARS}]+"
# End-of-document marker. Words are never empty, so it cannot collide with a real term.
END_SENTINEL = ""
# Postings are ten times the size of their text, and a segment should sort without spilling.
SEGMENT_BYTES = 12 << 20
# Avoids a shuffle when joining on segment, document and term with inputs bucketed only by segment.
SEGMENT_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
DOC_KEYS = ["doc", "segment"]


class PositionalIndex(NamedTuple):
    """The materialized tables of an index, which are query-independent and reusable across searches.

    Attributes:
        postings: The ascending `positions` of each `term` in each `doc` of a `segment`.
        terms: Each `term` with its `count` in the whole corpus.
        documents: The `doc_id` and `n_words` of each `doc`, a surrogate key for the input row.
        n_buckets: The number of buckets, and therefore of tasks that search the segments.
    """

    postings: DataFrame
    terms: DataFrame
    documents: DataFrame
    n_buckets: int


def extract_terms(text: Column) -> Column:
    """Split `text` into words, lowercasing ASCII letters only."""

    def lowercase_ascii(word: Column) -> Column:
        # `lower` is faster, but also changes non-ASCII letters, so use it only for ASCII words.
        translated = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
        return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
            translated
        )

    return F.transform(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), lowercase_ascii
    )


def build_index(
    docs: DataFrame,
    folder: str | None = None,
    *,
    segment_bytes: int = SEGMENT_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> PositionalIndex:
    """Build a positional index of `docs` in `folder`, by default a new path in the shared folder.

    Each segment covers about `segment_bytes` of text; a small corpus is still spread over all
    cores. Each input row is a document, even with a null or duplicate id. Null texts have no words,
    and long texts are never truncated. Other columns are ignored, and empty input produces an empty
    index.
    """
    spark = docs.sparkSession
    folder = folder or new_scratch_path(spark, "index")
    texts = docs.select(
        F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_segments = max(
        math.ceil(n_bytes / segment_bytes), spark.sparkContext.defaultParallelism
    )
    n_buckets = min(
        n_segments, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    # Sorting by hash clusters postings by term as well as a string sort, and enables radix sort.
    postings = _build_postings(texts.repartition(n_segments)).sortWithinPartitions(
        F.hash("term")
    )
    postings = materialize_bucketed(
        postings, "segment", n_buckets, f"{folder}/postings"
    )
    word_postings = postings.filter(F.col("term") != END_SENTINEL)
    sentinel_postings = postings.filter(F.col("term") == END_SENTINEL)
    n_words = F.col("positions")[0].cast("long").alias("n_words")
    return PositionalIndex(
        word_postings.select(*DOC_KEYS, "term", "positions"),
        saved(
            word_postings.groupBy("term").agg(F.sum("count").alias("count")),
            f"{folder}/terms",
        ),
        saved(
            sentinel_postings.select("doc", "doc_id", n_words), f"{folder}/documents"
        ),
        n_buckets,
    )


def _build_postings(texts: DataFrame) -> DataFrame:
    """Build one posting per document and term, treating each partition as a segment.

    Each document's words are sorted within its row and split into runs of the same term, which
    avoids an aggregation. Only the `END_SENTINEL` row carries the `doc_id`.
    """
    terms = F.col("terms")
    id_columns = [*DOC_KEYS, "doc_id"]
    indices = F.sequence(F.lit(0), F.size(terms) - 1)
    sorted_by_term = F.sort_array(F.arrays_zip(terms, indices.alias("positions")))
    run_starts = F.filter(indices, lambda i: ~terms[i].eqNullSafe(F.get(terms, i - 1)))
    run_length = F.coalesce(F.get("firsts", F.col("run") + 1), F.size(terms)) - F.col(
        "first"
    )
    return (
        texts.select(
            F.spark_partition_id().alias("segment"),
            F.monotonically_increasing_id().alias("doc"),
            "doc_id",
            F.array_append(extract_terms(F.col("text")), END_SENTINEL).alias("terms"),
        )
        .select(*id_columns, with_pushdown_barrier(words=sorted_by_term))
        .select(
            *id_columns,
            with_pushdown_barrier(
                terms=F.col("words.terms"), positions=F.col("words.positions")
            ),
        )
        .withColumn("firsts", run_starts)
        .select("*", F.posexplode_outer("firsts").alias("run", "first"))
        .select(
            *DOC_KEYS,
            terms[F.col("first")].alias("term"),
            run_length.alias("count"),
            F.slice("positions", F.col("first") + 1, run_length).alias("positions"),
            F.when(F.col("run") == 0, F.col("doc_id")).alias("doc_id"),
        )
    )


def search_phrases(
    index: PositionalIndex,
    phrases: DataFrame,
    slop: int = 0,
    save: SaveFunction = saved,
) -> DataFrame:
    """Find all occurrences of `phrases`, which must have a unique `phrase` id and non-null `terms`.

    The posting lists of each phrase's two rarest terms are intersected first, once per distinct
    term pair and distance. The other terms are looked up only in the resulting candidate documents.
    A term may be up to `slop` words from its expected position relative to the rarest term. Phrases
    are counted and broadcast if small enough; otherwise they are shuffle-joined with the posting
    lists of their rarest terms.

    Returns a DataFrame, materialized by `save`, with `doc`, `phrase`, `start`, `length` and
    `shift`. `shift` is the largest distance of any term from its expected position: 0 for an exact
    match, positive for a proximity match. A phrase with no terms never matches.
    """
    if slop < 0:
        raise ValueError("slop must not be negative")
    spark = phrases.sparkSession
    with scratch_folder(spark) as folder:

        def bucket_by_segment(df: DataFrame, name: str) -> DataFrame:
            return materialize_bucketed(
                df, "segment", index.n_buckets, f"{folder}/{name}"
            )

        phrases_with_pair = saved(
            _with_rarest_pair(phrases, index.terms), f"{folder}/phrases"
        )
        pairs = saved(phrases_with_pair.select("pair").distinct(), f"{folder}/pairs")
        rare_terms = pairs.select(
            F.explode(F.array("pair.rarest", "pair.second")).alias("term")
        )
        rare_postings = bucket_by_segment(
            prefilter_by_broadcast(index.postings, rare_terms.distinct()), "short_lists"
        )
        phrase_postings = prefilter_by_broadcast(
            index.postings,
            phrases_with_pair.select(F.explode("terms").alias("term")).distinct(),
        )
        with configured(spark, SEGMENT_JOIN_CONF):
            pair_matches = bucket_by_segment(
                _find_pair_occurrences(rare_postings, pairs, slop), "found"
            )
            return save(
                _verify_full_phrases(
                    pair_matches,
                    broadcast_if_small(phrases_with_pair, "terms"),
                    phrase_postings,
                    slop,
                )
            )


def _with_rarest_pair(phrases: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Add the `pair` of each phrase's two rarest terms, dropping phrases with an unindexed term.

    Ties go to the earlier term. `lead` is the offset of the rarest term. In a single-term phrase,
    the term is paired with itself.
    """
    phrase_terms = phrases.select(
        "phrase",
        F.size("terms").alias("length"),
        F.posexplode("terms").alias("offset", "term"),
    )
    sorted_by_count = F.sort_array(F.collect_list(F.struct("count", "offset", "term")))
    sorted_by_offset = F.sort_array(F.collect_list(F.struct("offset", "term")))
    rarest = F.col("ranked")[0]
    second_rarest = F.coalesce(F.get("ranked", 1), rarest)
    pair = F.struct(
        rarest["term"].alias("rarest"),
        second_rarest["term"].alias("second"),
        (second_rarest["offset"] - rarest["offset"]).alias("distance"),
    )
    return (
        skew_join(phrase_terms, term_counts, ["term"])
        .groupBy("phrase", "length")
        .agg(sorted_by_count.alias("ranked"), sorted_by_offset["term"].alias("terms"))
        .filter(F.size("terms") == F.col("length"))
        .select("phrase", "terms", rarest["offset"].alias("lead"), pair.alias("pair"))
    )


def _find_pair_occurrences(
    postings: DataFrame, pairs: DataFrame, slop: int
) -> DataFrame:
    """Find `anchors` per document and pair: rarest-term positions with the second term in range."""
    rarest_postings = postings.join(
        broadcast_if_small(pairs), F.col("term") == F.col("pair.rarest")
    ).select(
        *DOC_KEYS,
        "pair",
        F.col("positions").alias("anchors"),
        F.col("pair.second").alias("term"),
    )

    def get_candidate_anchors(position: Column) -> Column:
        exact_anchor = position - F.col("pair.distance")
        return F.sequence(exact_anchor - slop, exact_anchor + slop)

    anchors = F.array_intersect(
        F.flatten(F.transform("positions", get_candidate_anchors)), "anchors"
    )
    return (
        rarest_postings.join(postings.hint("merge"), [*DOC_KEYS, "term"])
        .select(*DOC_KEYS, "pair", with_pushdown_barrier(anchors=anchors))
        .filter(F.size("anchors") > 0)
    )


def _verify_full_phrases(
    pair_matches: DataFrame, phrases: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Join pair matches to their phrases and keep the occurrences where every term matches."""
    required_terms = pair_matches.join(phrases, "pair").select(
        *(*DOC_KEYS, "phrase", "lead", "anchors"),
        F.size("terms").alias("length"),
        F.posexplode("terms").alias("offset", "term"),
    )
    candidate_postings = postings.join(
        pair_matches.select(DOC_KEYS).distinct().hint("shuffle_hash"),
        DOC_KEYS,
        "left_semi",
    )
    shifted_offset = F.col("offset") + F.col("step")
    expected_positions = F.transform(
        "anchors", lambda anchor: anchor - F.col("lead") + shifted_offset
    )
    occurrence_keys = [*DOC_KEYS, "phrase", "start", "length"]
    return (
        required_terms.join(candidate_postings.hint("merge"), [*DOC_KEYS, "term"])
        .withColumn("step", F.explode(F.sequence(F.lit(-slop), F.lit(slop))))
        .withColumn(
            "position", F.explode(F.array_intersect("positions", expected_positions))
        )
        .withColumn("start", F.col("position") - shifted_offset)
        .groupBy(*occurrence_keys, "offset")
        .agg(F.min(F.abs("step")).alias("shift"))
        .groupBy(*occurrence_keys)
        .agg(F.max("shift").alias("shift"), F.count("*").alias("n_found"))
        .filter("n_found = length")
        .drop("segment", "n_found")
    )
