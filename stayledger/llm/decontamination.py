"""Detect benchmark contamination in training documents using a positional inverted index.

Benchmark items are split into n-grams, each distinct n-gram is run as a phrase query against an
index of all documents, and the matches are merged into spans. Uses only built-in functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.barriers import with_pushdown_barrier
from stayledger.llm.frames import (
    broadcast_if_small,
    saved,
    scratch,
    text_or_empty,
    exclude_ids,
)
from stayledger.llm.positional_index import build_index, search_phrases, extract_terms
from stayledger.sources.files import scratch_folder


def extract_item_ngrams(
    items: DataFrame,
    window: int,
    *,
    id_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each item's distinct n-grams of `window` words, as `item_id` and `terms`.

    An item shorter than `window` yields a single n-gram, and an item without words yields none.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    terms = extract_terms(text_or_empty(text_column))
    start_positions = F.sequence(
        F.lit(1), F.greatest(F.size("terms") - window + 1, F.lit(1))
    )
    return (
        items.select(with_pushdown_barrier(item_id=F.col(id_column), terms=terms))
        .filter(F.size("terms") > 0)
        .withColumn("first", F.explode(start_positions))
        .select("item_id", F.slice("terms", F.col("first"), window).alias("terms"))
        .distinct()
    )


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    *,
    window: int = 10,
    slop: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Report the n-grams of `window` words that each document shares with benchmark `items`.

    `items` has `item_id` and `text`. Words are sequences of ASCII letters, digits and non-ASCII
    characters, with A to Z lowercased. Returns `doc_id`, `n_words`, `hit_spans` (word ranges
    `[start, end)` covering all exact matches), `n_hit` (words in those spans), the sorted
    `item_ids` of the exact matches, `near_item_ids` (other items that match only within `slop`)
    and `contaminated` (whether there is an exact match).

    Each row is a separate document, even if its id is null or duplicated. Null text has no words.
    Duplicate items are listed once; items with a null id count towards hits but are not listed.
    Other columns are ignored. Texts are indexed in full regardless of length. An empty benchmark
    leaves all documents uncontaminated, and empty `docs` yields empty output.
    """
    with scratch(docs.sparkSession) as save, scratch_folder(
        docs.sparkSession
    ) as folder:
        ngrams = save(extract_item_ngrams(items, window))
        phrases = save(_assign_phrase_ids(ngrams))
        index = build_index(docs, folder, id_column=id_column, text_column=text_column)
        matches = search_phrases(index, phrases, slop, save)
        phrase_items = broadcast_if_small(
            save(ngrams.join(phrases, "terms").drop("terms"))
        )
        report = index.documents.join(
            _merge_hit_spans(matches.filter("shift = 0")), "doc", "left"
        )
        report = report.join(
            _collect_matched_items(matches, phrase_items), "doc", "left"
        )
        array_columns = ("hit_spans", "item_ids", "near_item_ids")
        return saved(
            report.select(
                "doc_id",
                "n_words",
                F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                *(F.coalesce(name, F.array()).alias(name) for name in array_columns),
                F.col("n_hit").isNotNull().alias("contaminated"),
            )
        )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    *,
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that `benchmark_overlap` would flag, and any rows that share their ids.

    All columns are preserved. Runs the same search, but does not compute spans or matched items.
    """
    with scratch(docs.sparkSession) as save, scratch_folder(
        docs.sparkSession
    ) as folder:
        phrases = save(_assign_phrase_ids(extract_item_ngrams(items, window)))
        index = build_index(docs, folder, id_column=id_column, text_column=text_column)
        matched_docs = (
            search_phrases(index, phrases, save=save).select("doc").distinct()
        )
        contaminated_ids = saved(
            index.documents.join(matched_docs, "doc", "left_semi")
            .select("doc_id")
            .distinct()
        )
    return exclude_ids(docs, id_column, broadcast_if_small(contaminated_ids))


def _assign_phrase_ids(ngrams: DataFrame) -> DataFrame:
    return (
        ngrams.select("terms")
        .distinct()
        .withColumn("phrase", F.monotonically_increasing_id())
    )


def _merge_hit_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches. Window partitions hold at most one row per word."""
    intervals = matches.groupBy("doc", "start").agg(
        F.max(F.col("start") + F.col("length")).alias("end")
    )
    doc_window = Window.partitionBy("doc").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("after_gap").over(doc_window))
        .groupBy("doc", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("hit_spans"),
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        )
    )


def _collect_matched_items(matches: DataFrame, phrase_items: DataFrame) -> DataFrame:
    best_matches = matches.groupBy("doc", "phrase").agg(F.min("shift").alias("shift"))
    exact_item_ids = F.collect_set(F.when(F.col("shift") == 0, F.col("item_id")))
    return (
        best_matches.join(phrase_items, "phrase")
        .groupBy("doc")
        .agg(
            F.sort_array(exact_item_ids).alias("item_ids"),
            F.sort_array(
                F.array_except(F.collect_set("item_id"), exact_item_ids)
            ).alias("near_item_ids"),
        )
    )
