"""Train/test splitting of listings and model evaluation metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Floating-point summation order is nondeterministic, so risks are rounded for reproducibility.
# Rounding also bounds the number of distinct risks, and so the window size in `evaluate_ranking`.
RISK_DECIMALS = 4


def split(label: Column) -> Column:
    """Assign a split: `unknown` if unlabeled, `test` for ids ending in 0 or 1, else `train`."""
    is_held_out = F.right("listing_id", F.lit(1)).isin("0", "1")
    return (
        F.when(label.isNull(), "unknown").when(is_held_out, "test").otherwise("train")
    )


def in_split(name: str) -> Column:
    """Return whether a row belongs to the split called `name`."""
    return F.col("split") == name


def evaluate_ranking(scored: DataFrame, label: str) -> DataFrame:
    """Compute the row count, positive count and ROC AUC of each labeled split."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("split").orderBy("risk"))
        - negatives / 2
    )
    n_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        scored.filter(~in_split("unknown"))
        .groupBy("split", "risk")
        .agg(
            F.count_if(label).alias("positives"),
            F.count_if(~F.col(label)).alias("negatives"),
        )
        .withColumn("wins", positives * negatives_below)
        .groupBy("split")
        .agg(
            F.sum(positives + negatives).alias("n_rows"),
            F.sum(positives).alias("n_positive"),
            F.try_divide(F.sum("wins"), n_pairs).alias("auc"),
        )
    )


def evaluate_classification(
    scored: DataFrame, label: str, prediction: str
) -> DataFrame:
    """Count the rows, model errors and majority-class baseline errors of each labeled split."""
    return (
        scored.filter(~in_split("unknown"))
        .groupBy("split", label)
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col(label) == F.col(prediction)).alias("right"),
        )
        .groupBy("split")
        .agg(
            F.sum("n").alias("n_rows"),
            (F.sum("n") - F.sum("right")).alias("n_wrong"),
            (F.sum("n") - F.max("n")).alias("n_wrong_by_guessing"),
        )
    )
