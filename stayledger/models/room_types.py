"""Room type classification from listing titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.algorithms.joins import skew_join
from stayledger.functions.text import word_set
from stayledger.models import evaluation
from stayledger.plans.datasets import Datasets
from stayledger.session import checkpointed
from stayledger.sources.inputs import Source
from stayledger.sources.outputs import Output

# Smoothing pseudo-count: titles added per word, distributed according to the class priors.
PRIOR_TITLES = 20
# Decimal sums are order-independent, so identical titles always get the same score.
LOG_TYPE = "decimal(18, 9)"


def fit_room_types(listings: DataFrame) -> DataFrame:
    """Fit a naive Bayes model as a table with one row per observed `word` and `room_type` pair.

    `weight` is what the word adds to the type's `log_prior`. Each type also has a row with a null
    word. `listings` is read twice.
    """
    class_counts = checkpointed(listings.groupBy("room_type").count())
    class_priors = class_counts.select(
        "room_type", (class_counts["count"] / class_counts.agg(F.sum("count")).scalar())
    )
    words = F.explode(F.array_append(word_set("title"), None)).alias("word")
    word_counts = (
        listings.select("room_type", words).groupBy("word", "room_type").count()
    )
    return skew_join(
        word_counts, class_priors.toDF("room_type", "share"), ["room_type"]
    ).select(
        "word",
        "room_type",
        F.col("count").alias("n_titles"),
        F.log("share").cast(LOG_TYPE).alias("log_prior"),
        F.log1p(F.col("count") / (PRIOR_TITLES * F.col("share")))
        .cast(LOG_TYPE)
        .alias("weight"),
    )


def predict_room_types(model: DataFrame, listings: DataFrame) -> DataFrame:
    """Add `predicted_type` for each `title` using a fitted or reloaded model.

    A type that shares no word with a title scores only its prior, so among such types only the
    majority class needs to be considered. `listings` is read twice.
    """
    majority_class = model.agg(
        F.max(F.struct(F.col("log_prior").alias("score"), "room_type"))
    ).scalar()
    words = (
        listings.select("title")
        .distinct()
        .withColumn("word", F.explode(word_set("title")))
    )
    best_per_title = (
        skew_join(words, model, ["word"])
        .groupBy("title", "room_type")
        .agg((F.max("log_prior") + F.sum("weight")).cast(LOG_TYPE).alias("score"))
        .groupBy("title")
        .agg(F.max(F.struct("score", "room_type")).alias("_best"))
    )
    predicted = F.greatest("_best", majority_class)["room_type"].alias("predicted_type")
    return skew_join(listings, best_per_title, ["title"], "left").select(
        *listings.columns, predicted
    )


def room_type_model(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Predict room types from titles, to impute missing types and flag homes advertised as rooms.

    The model is naive Bayes over all title words, with no minimum frequency. Writes
    `room_type_model`, `room_type_predictions` and `room_type_quality`. Predictions are null if
    there is no training data.
    """
    output_folder = Output(spark, output)
    split = evaluation.split(F.col("room_type")).alias("split")
    titled_listings = Datasets(spark, source).merged.filter(F.col("title").isNotNull())
    examples = checkpointed(
        titled_listings.select("listing_id", split, "room_type", "title")
    )
    training = examples.filter(evaluation.in_split("train"))
    model = output_folder.save("room_type_model", fit_room_types(training))
    scored = output_folder.save(
        "room_type_predictions", predict_room_types(model, examples).drop("title")
    )
    metrics = evaluation.evaluate_classification(scored, "room_type", "predicted_type")
    output_folder.save("room_type_quality", metrics)
    return scored
