"""Exact deduplication of documents by content.

Documents are first grouped by a 128-bit hash, which shuffles only ids and hashes. Texts that share
a hash are then compared byte by byte, so a hash collision never merges different texts. Both steps
use map-side aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.barriers import with_pushdown_barrier
from stayledger.llm.frames import (
    broadcast_if_small,
    filter_by_ids,
    saved,
    scratch,
    text_or_empty,
    with_salted_totals,
    exclude_ids,
)

ASCII_WHITESPACE = " \t\n\v\f\r"

TextFunction = Callable[[Column], Column]


def without_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), ASCII_WHITESPACE, text)


def longest_first(text: Column) -> Column:
    """Return a rank that prefers the text with the most code points."""
    return -F.length(text)


@dataclass(frozen=True)
class DedupPolicy:
    """Defines which texts are duplicates and which one to keep.

    Attributes:
        normalize: Maps a text to the content that is compared.
        rank: The duplicate with the lowest rank is kept, with ties broken by the smallest id.
        content_hash: Groups candidate duplicates. It affects performance, never the result.
    """

    normalize: TextFunction = lambda text: text
    rank: TextFunction = lambda text: F.lit(0)
    content_hash: TextFunction = lambda content: F.unhex(F.md5(content))


def exact_duplicates(
    docs: DataFrame,
    equality: DedupPolicy = DedupPolicy(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Map each row to the document that is kept from its duplicate group.

    Returns `doc_id`, `keep_id`, `group_size` (rows with the same content), `kept` (whether the two
    ids are equal) and `text_sha256` of the content. Null text is treated as empty, and null ids
    rank last. Repeated rows are counted and reported once per occurrence. Texts are compared in
    full regardless of length. Other columns are ignored, and empty input yields empty output.
    """
    texts = docs.select(
        F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )
    digest = F.sha2("content", 256).alias("text_sha256")
    hashes = saved(
        _normalize_and_hash(texts, equality).select("doc_id", "hash", digest)
    )
    candidate_ids = _find_ids_with_duplicate_hash(hashes)
    singletons = exclude_ids(hashes, "doc_id", candidate_ids).select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).alias("group_size"),
        "text_sha256",
    )
    verified = with_salted_totals(
        _normalize_and_hash(filter_by_ids(texts, "doc_id", candidate_ids), equality),
        ["hash", "content"],
        "doc_id",
        F.min("precedence").getField("doc_id").alias("keep_id"),
        F.count("*").alias("group_size"),
    ).select("doc_id", "keep_id", "group_size", digest)
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return verified.union(singletons).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    equality: DedupPolicy = DedupPolicy(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one row, with all columns, per `exact_duplicates` group."""
    texts = docs.select(
        F.col(id_column).alias("doc_id"),
        text_or_empty(text_column).alias("text"),
        F.struct("*").alias("row"),
    )
    with scratch(docs.sparkSession) as save:
        candidate_ids = _find_ids_with_duplicate_hash(
            save(_normalize_and_hash(texts, equality).select("doc_id", "hash"))
        )
    groups = _normalize_and_hash(
        filter_by_ids(texts, "doc_id", candidate_ids), equality
    ).groupBy("hash", "content")
    deduplicated = groups.agg(F.min_by("row", "precedence").alias("row")).select(
        "row.*"
    )
    return exclude_ids(docs, id_column, candidate_ids).union(deduplicated)


def _normalize_and_hash(texts: DataFrame, equality: DedupPolicy) -> DataFrame:
    text, doc_id = F.col("text"), F.col("doc_id")
    return (
        texts.select(
            "*", with_pushdown_barrier(content=equality.normalize(text).cast("binary"))
        )
        .select(
            "*", with_pushdown_barrier(hash=equality.content_hash(F.col("content")))
        )
        .withColumn(
            "precedence", F.struct(equality.rank(text), doc_id.isNull(), doc_id)
        )
    )


def _find_ids_with_duplicate_hash(hashes: DataFrame) -> DataFrame:
    with_counts = with_salted_totals(
        hashes, ["hash"], "doc_id", F.count("*").alias("n_rows")
    )
    return broadcast_if_small(
        saved(with_counts.filter("n_rows > 1").select("doc_id").distinct())
    )
