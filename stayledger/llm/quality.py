"""Document quality filtering with adaptive thresholds per language and source.

No single cutoff suits every corpus: German words are longer than English ones, and a programming
forum is full of symbols. Each signal is therefore sketched per language and source, and a document
fails if it is an outlier relative to its own group's quartiles (Tukey's fences). Unlike a fixed
percentile cutoff, this drops nothing from a clean group and is robust to up to 25% low-quality
documents.

Texts are scanned once and never shuffled. The steps can also run independently: sketches saved
from separate batches of a corpus can simply be unioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.algorithms.joins import skew_join
from stayledger.algorithms.ranking import first_per_key
from stayledger.functions.barriers import with_pushdown_barrier
from stayledger.llm.frames import broadcast_if_small, saved, text_or_empty, exclude_ids
from stayledger.llm.quantile_sketch import (
    build_sketches,
    merge_sketches,
    estimate_quantiles,
)
from stayledger.llm.tasks import Batches, map_batches, slice_batches
from stayledger.llm.text_counts import COUNT_COLUMNS, compute_text_counts

GROUP_KEYS = ("lang", "source")
# Aggregation levels at which thresholds are computed, from narrowest to widest.
SCOPES = ("source", "language", "corpus")


class QualitySignal(NamedTuple):
    """A per-document quality metric.

    Attributes:
        name: Name reported in `failed_signals`.
        formula: Non-negative SQL expression over the columns of `measure_documents`.
        least_spread: Lower bound on the interquartile range (IQR), for low-variance groups such as
            one where most documents contain no symbols.
        sides: Which bounds to enforce: `low`, `high`, or both.
    """

    name: str
    formula: str
    least_spread: float
    sides: tuple[str, ...]


SIGNALS = (
    QualitySignal("length", "log2(n_words)", 1.0, ("low",)),
    QualitySignal("word_length", "word_chars / n_words", 0.3, ("low", "high")),
    QualitySignal("symbols", "n_symbols / n_words", 0.04, ("high",)),
    QualitySignal("duplicate_lines", "n_dup_lines / n_lines", 0.15, ("high",)),
    QualitySignal("repeated_words", "n_repeat_words / n_words", 0.08, ("high",)),
)


class QualityRules(NamedTuple):
    """Quality filter configuration.

    Attributes:
        min_words: Minimum word count to pass the base rule, regardless of group.
        max_repeat_percent: Maximum percentage of words in repeated n-grams to pass the base rule.
        signals: Signals to compute adaptive thresholds for.
        reach: IQR multiplier that sets how far outside the quartiles the thresholds lie.
        min_docs: Minimum group size. A smaller source falls back to its language's thresholds, and
            a smaller language to the corpus-wide thresholds.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    signals: Sequence[QualitySignal] = SIGNALS
    reach: float = 3.0
    min_docs: int = 100


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), **columns: str
) -> DataFrame:
    """Compute document metrics, fit thresholds on them, and flag each document as kept or not.

    Returns the columns of `measure_documents` plus those added by `apply_thresholds`. Column name
    overrides in `columns` are forwarded to `measure_documents`.

    A null or empty text has no words, fails the base rule and does not affect the thresholds. Texts
    are never truncated. A null language or source forms its own group. Every input row is counted
    and produces one output row, even if its id is null or duplicated. Values exactly at a threshold
    pass. Other columns are ignored, and empty input produces empty output.
    """
    metrics = saved(measure_documents(docs, **columns))
    thresholds = saved(
        compute_adaptive_thresholds(sketch_signals(metrics, rules), rules)
    )
    return apply_thresholds(metrics, thresholds, rules)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), **columns: str
) -> DataFrame:
    """Return the full rows that pass `evaluate_quality`, dropping all rows of any failed id."""
    failed_ids = saved(
        evaluate_quality(docs, rules, **columns).filter("NOT kept").select("doc_id")
    )
    return exclude_ids(
        docs, columns.get("id_column", "doc_id"), broadcast_if_small(failed_ids)
    )


def measure_documents(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """Return `doc_id`, `lang`, `source` and text counts for each row.

    The counts are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_lines` (non-blank
    lines), `n_dup_lines` (non-blank lines that duplicate an earlier one) and `n_repeat_words`
    (words in 8-grams that occur more than once in the text). Words are split on ASCII whitespace.
    """
    texts = docs.select(
        id_column, lang_column, source_column, text_or_empty(text_column)
    )
    texts = texts.toDF("doc_id", *GROUP_KEYS, "text")
    count_columns = dict.fromkeys(COUNT_COLUMNS, F.lit(None).cast("long"))
    return map_batches(
        texts, _count_batches, texts.drop("text").withColumns(count_columns).schema
    )


def sketch_signals(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a quantile sketch per `lang`, `source` and `signal`, skipping wordless documents."""
    values = metrics.filter("n_words > 0").select(
        *GROUP_KEYS, F.inline(_signal_values(rules))
    )
    return build_sketches(values, [*GROUP_KEYS, "signal"], "value")


def compute_adaptive_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute per-signal `limits` for each `lang` and `source`, with the `scope` they come from.

    Sketches for wider scopes are built by merging the per-source sketches.
    """
    pooled = merge_sketches(
        sketches.withColumn("pool", _explode_scopes()), ["pool", "signal"]
    )
    quartiles = estimate_quantiles(
        pooled, ["pool", "signal"], {"low": 0.25, "high": 0.75}
    )
    bounds = F.coalesce(
        *(_outlier_bounds(signal, rules.reach) for signal in rules.signals)
    )
    limits = F.map_from_entries(F.collect_list(F.struct("signal", bounds))).alias(
        "limits"
    )
    is_eligible = (F.col("n_docs") >= rules.min_docs) | (
        F.col("pool.scope") == SCOPES[-1]
    )
    eligible = (
        quartiles.groupBy("pool")
        .agg(F.max("n").alias("n_docs"), limits)
        .filter(is_eligible)
    )
    groups = (
        sketches.select(*GROUP_KEYS).distinct().withColumn("pool", _explode_scopes())
    )
    narrowest = first_per_key(
        skew_join(groups, eligible, ["pool"]), GROUP_KEYS, ["pool.width"]
    )
    return narrowest.select(*GROUP_KEYS, "pool.scope", "n_docs", "limits")


def apply_thresholds(
    metrics: DataFrame, thresholds: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Join saved `thresholds` to `metrics` and add `base_failed`, `failed_signals` and `kept`.

    Documents in a group without thresholds are checked against the base rule only.
    """

    def is_outlier(entry: Column) -> Column:
        limits = F.col("limits")[entry["signal"]]
        return (entry["value"] < limits["low"]) | (entry["value"] > limits["high"])

    n_words = F.col("n_words")
    join_key = F.struct(*GROUP_KEYS).alias("group")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    failed_signals = F.when(
        n_words > 0, F.filter(_signal_values(rules), is_outlier)["signal"]
    )
    check_results = with_pushdown_barrier(
        base_failed=(n_words < rules.min_words) | is_repetitive,
        failed_signals=F.coalesce(failed_signals, F.array()),
    )
    group_limits = broadcast_if_small(thresholds.select(join_key, "limits"), "limits")
    return (
        skew_join(metrics.select("*", join_key), group_limits, ["group"], "left")
        .select(*metrics.columns, check_results)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_signals") == 0))
    )


def _count_batches(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        keys = {name: batch[name] for name in ("doc_id", *GROUP_KEYS)}
        yield pa.record_batch(keys | compute_text_counts(batch["text"]))


def _signal_values(rules: QualityRules) -> Column:
    def to_struct(signal: QualitySignal) -> Column:
        value = F.expr(signal.formula).cast("double")
        return F.struct(F.lit(signal.name).alias("signal"), value.alias("value"))

    return F.array(*map(to_struct, rules.signals))


def _explode_scopes() -> Column:
    """Explode a group into one row per scope. As in a rollup, each wider scope nulls one more key."""

    def build_pool_key(level: int, scope: str) -> Column:
        retained = GROUP_KEYS[: len(GROUP_KEYS) - level]
        keys = (
            F.when(F.lit(key in retained), F.col(key)).alias(key) for key in GROUP_KEYS
        )
        return F.struct(F.lit(level).alias("width"), F.lit(scope).alias("scope"), *keys)

    return F.explode(
        F.array(*(build_pool_key(level, scope) for level, scope in enumerate(SCOPES)))
    )


def _outlier_bounds(signal: QualitySignal, iqr_multiplier: float) -> Column:
    margin = iqr_multiplier * F.greatest(
        F.col("high") - F.col("low"), F.lit(signal.least_spread)
    )
    bounds = {"low": F.col("low") - margin, "high": F.col("high") + margin}
    enforced = (
        F.when(F.lit(side in signal.sides), bound).alias(side)
        for side, bound in bounds.items()
    )
    return F.when(F.col("signal") == signal.name, F.struct(*enforced))
