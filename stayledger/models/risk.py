"""Risk models for prioritizing the search for unknown listing addresses."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.algorithms.joins import skew_join, with_group_totals
from stayledger.algorithms.ranking import last_per_key
from stayledger.models import evaluation
from stayledger.operators.permits import DEFAULT_PERMIT_YEAR
from stayledger.plans.datasets import Datasets
from stayledger.session import checkpointed
from stayledger.sources.inputs import Source
from stayledger.sources.outputs import Output

ROOM_TYPES = ("entire_home", "private_room", "shared_room", "hotel_room")
# Non-feature columns of an examples table, apart from the label.
ID_COLUMNS = ("listing_id", "split")


def _select_features(listings: DataFrame, **features: Column) -> DataFrame:
    """Select `features` plus the room type and review features as doubles, filling nulls with 0."""
    features |= {
        f"is_{room_type}": F.col("room_type") == room_type for room_type in ROOM_TYPES
    }
    features |= {
        "reviews": F.log1p("review_count"),
        "has_reviews": F.isnotnull("review_count"),
    }
    feature_columns = [
        value.cast("double").alias(name) for name, value in features.items()
    ]
    return listings.select("listing_id", *feature_columns).fillna(0.0)


def build_permit_features(listings: DataFrame) -> DataFrame:
    """Build the permit model's features. Street columns, comments and permits are not used."""
    latest_by_city = listings.groupBy("city").agg(F.max("last_seen").alias("latest"))
    with_host_counts = with_group_totals(
        listings, ["host_id"], F.count("*").alias("n_of_host")
    )
    return _select_features(
        skew_join(with_host_counts, latest_by_city, ["city"], "left"),
        portfolio=F.log1p("n_of_host"),
        has_host=F.col("host_id").isNotNull(),
        staleness=F.log1p(F.datediff("latest", "last_seen")),
    )


def build_delisting_features(
    snapshots: DataFrame, current_from: date, current_to: date
) -> DataFrame:
    """Build point-in-time features as of `current_to` for listings seen since `current_from`."""
    run_date = F.col("run_date")
    review_count = F.col("review_count")
    history = snapshots.filter(run_date <= current_to)
    review_count_date = F.when(review_count.isNotNull(), run_date)
    active_listings = last_per_key(
        history,
        ["listing_id"],
        [run_date],
        F.min(run_date).alias("first_run"),
        F.count("*").alias("n_runs"),
        (F.max(review_count) - F.min(review_count)).alias("reviews_gained"),
        F.datediff(F.max(review_count_date), F.min(review_count_date)).alias(
            "days_counted"
        ),
    ).filter(run_date >= current_from)
    city_runs = history.groupBy("city").agg(F.collect_set(run_date).alias("city_runs"))
    n_eligible_runs = F.size(
        F.filter("city_runs", lambda run: run >= F.col("first_run"))
    )
    return _select_features(
        skew_join(active_listings, city_runs, ["city"]),
        monthly_reviews=F.log1p(30 * F.try_divide("reviews_gained", "days_counted")),
        has_review_trend=F.col("days_counted") > 0,
        age=F.log1p(F.datediff(F.lit(current_to), "first_run")),
        attendance=F.col("n_runs") / n_eligible_runs,
        missed_latest_run=run_date < F.array_max("city_runs"),
    )


def score_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add `risk`, the positive-class probability from a fitted or reloaded model."""
    risk = F.round(vector_to_array("probability")[1], evaluation.RISK_DECIMALS)
    return model.transform(features).select(*features.columns, risk.alias("risk"))


def unapproved_risk_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    permit_year: int = DEFAULT_PERMIT_YEAR,
) -> DataFrame:
    """Score how likely each stored listing is to lack a permit, without using address features.

    Trains on room type, reviews, staleness and the size of the host's portfolio. Writes
    `unapproved_risk_model`, `unapproved_risk_scores` and `unapproved_risk_quality`.
    """
    data = Datasets(spark, source)
    status = F.col("status")
    labels = data.with_status(data.stored, permit_year).select(
        "listing_id",
        F.when(status != "unknown", status == "unapproved").alias("unapproved"),
    )
    examples = build_permit_features(data.stored).join(labels, "listing_id")
    return _train_and_evaluate(
        examples, "unapproved", Output(spark, output), "unapproved_risk"
    )


def delisting_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    current_from: date = date(2024, 7, 1),
    current_to: date = date(2024, 8, 31),
    gone_by: date = date(2024, 12, 1),
) -> DataFrame:
    """Predict which listings seen from `current_from` to `current_to` will be delisted.

    A listing is labeled `gone` if it appears in no run on or after `gone_by`. Trains on review
    growth, age and missed runs up to `current_to`. Writes `delisting_model`, `delisting_scores` and
    `delisting_quality`.
    """
    snapshots = checkpointed(
        Datasets(spark, source).snapshots("city", "room_type", "review_count")
    )
    labels = snapshots.groupBy("listing_id").agg(
        (F.max("run_date") < gone_by).alias("gone")
    )
    examples = build_delisting_features(snapshots, current_from, current_to).join(
        labels, "listing_id"
    )
    return _train_and_evaluate(examples, "gone", Output(spark, output), "delisting")


def _train_and_evaluate(
    examples: DataFrame, label: str, output_folder: Output, name: str
) -> DataFrame:
    """Fit and save a logistic regression on the train split, then score all rows and evaluate."""
    examples = checkpointed(
        examples.withColumn("split", evaluation.split(F.col(label)))
    )
    feature_columns = [
        column for column in examples.columns if column not in (*ID_COLUMNS, label)
    ]
    # Laplace smoothing: one all-zero example per class lets even an empty train split be fitted.
    pseudo_examples = output_folder.spark.range(0, 2, 1, 1).select(
        F.col("id").cast("boolean").alias(label)
    )
    training = (
        examples.filter(evaluation.in_split("train"))
        .unionByName(pseudo_examples, allowMissingColumns=True)
        .fillna(0.0)
        .withColumn("label", F.col(label).cast("double"))
    )
    assembler = VectorAssembler(inputCols=feature_columns, outputCol="features")
    model = Pipeline(stages=[assembler, LogisticRegression(regParam=0.01)]).fit(
        training
    )
    output_folder.table(f"{name}_model").publish(model.save)

    scored = score_risk(model, examples).select(*ID_COLUMNS, label, "risk")
    scored = output_folder.save(f"{name}_scores", scored)
    output_folder.save(f"{name}_quality", evaluation.evaluate_ranking(scored, label))
    return scored
