"""Track listing activity, churn and attribute changes across crawl runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayledger.algorithms.subtotals import rollup_with_subtotals
from stayledger.operators import history, pages
from stayledger.plans.datasets import Datasets
from stayledger.session import checkpointed
from stayledger.sources.inputs import Source
from stayledger.sources.outputs import Output, UpsertTable

# A HyperLogLog sketch of 2^14 buckets takes at most 16 KB and has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def _load_presence(datasets: Datasets) -> DataFrame:
    return checkpointed(datasets.snapshots("city"))


def listing_activity_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each listing's activity spells: periods of consecutive runs in which it was seen.

    A date on which the listing's city wasn't crawled does not end a spell.
    """
    return history.compute_activity_spells(_load_presence(Datasets(spark, source)))


def run_churn(spark: SparkSession, source: Source) -> DataFrame:
    """Count new, retained, returning and churned listings per city and run."""
    return history.compute_churn(_load_presence(Datasets(spark, source)))


def listing_change_history(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    rebuild: bool = False,
) -> DataFrame:
    """Maintain an SCD Type 2 history of each listing's title, room type and coordinates.

    Upserts the last sighting per listing and run into `tracked_sightings`, then recomputes the
    affected listings' versions in `change_history`, so runs and pages may arrive in any order.
    Returns the full `change_history` table; `valid_to` is exclusive.
    With `rebuild`, both tables are overwritten and any data not in the source is discarded.
    """
    out = Output(spark, output)
    order_cols = pages.SIGHTING_ORDER[1:]
    latest_first = [F.bitwise_not(column) for column in order_cols]
    sightings_table = UpsertTable(
        out, "tracked_sightings", ["run_date", "listing_id"], latest_first
    )
    history_table = out.table("change_history")
    updates = checkpointed(
        Datasets(spark, source).snapshots(*history.TRACKED_COLUMNS, *order_cols)
    )
    if rebuild or not history_table.exists():
        sightings_table.replace(updates)
        return history_table.write(history.versions(updates))
    sightings_table.upsert(updates)
    affected_ids = updates.select("listing_id").distinct()
    recomputed = history.versions(
        sightings_table.read().join(affected_ids, "listing_id", "left_semi")
    )
    return history_table.write(
        recomputed.unionByName(
            history_table.read().join(affected_ids, "listing_id", "left_anti")
        )
    )


def review_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each listing's trailing twelve-month review count and latest review date.

    The window ends at the latest run. The baseline is the last count observed on or before the
    window start or, for newer listings, the first observed count.
    """
    datasets = Datasets(spark, source)
    year_start = (
        datasets.raw("search_pages").agg(F.date_sub(F.max("run_date"), 365)).scalar()
    )
    run_date = F.col("run_date")
    review_count = F.col("review_count")
    observation = F.struct(run_date, review_count)
    previous_count = F.lag(review_count).over(
        Window.partitionBy("listing_id").orderBy(run_date)
    )
    review_delta = F.col("latest_count") - F.col("baseline.review_count")
    return (
        datasets.snapshots("review_count")
        .filter(review_count.isNotNull())
        .withColumns(
            {
                "has_risen": review_count > previous_count,
                "is_early": run_date <= year_start,
            }
        )
        .groupBy("listing_id")
        .agg(
            F.max_by(review_count, run_date).alias("latest_count"),
            F.coalesce(
                F.max(F.when(F.col("is_early"), observation)), F.min(observation)
            ).alias("baseline"),
            F.max(F.when(F.col("has_risen"), run_date)).alias("last_review_run"),
        )
        .select(
            "listing_id",
            "latest_count",
            F.col("baseline.run_date").alias("baseline_run"),
            F.greatest(review_delta, F.lit(0)).alias("reviews_12m"),
            "last_review_run",
        )
    )


def listing_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute listing retention per run, with cohorts defined by first-seen run.

    A listing is retained at a run if it is seen in that run or any later one, so temporary gaps
    do not count as churn.
    """
    listing_runs = (
        Datasets(spark, source)
        .sightings.groupBy("listing_id")
        .agg(
            F.collect_set("run_date").alias("runs"),
            F.max("run_date").alias("final_run"),
        )
        .withColumn("cohort_run", F.array_min("runs"))
    )
    counts = checkpointed(
        listing_runs.select(
            "cohort_run", "final_run", F.explode("runs").alias("run_date")
        )
        .groupBy("cohort_run", "run_date")
        .agg(
            F.count("*").alias("n_seen"),
            F.count_if(F.col("run_date") == F.col("final_run")).alias("n_ending"),
        )
    )
    all_runs = counts.agg(F.collect_set("run_date")).scalar()
    cohort_window = Window.partitionBy("cohort_run")
    return (
        counts.select("cohort_run")
        .distinct()
        .withColumn("run_date", F.explode(all_runs))
        .filter(F.col("run_date") >= F.col("cohort_run"))
        .join(counts, ["cohort_run", "run_date"], "left")
        .fillna(0)
        .select(
            "cohort_run",
            "run_date",
            F.sum("n_ending").over(cohort_window).alias("n_cohort"),
            "n_seen",
            F.sum("n_ending")
            .over(cohort_window.orderBy(F.desc("run_date")))
            .alias("n_surviving"),
        )
        .withColumn("retention", F.col("n_surviving") / F.col("n_cohort"))
    )


def approx_distinct_listings(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate distinct listing counts per city and quarter, per city and overall.

    Writes one HyperLogLog sketch per city and run to `listing_sketches`, overwriting only the
    partitions for the source's runs. Estimates merge all stored sketches, so new runs can be
    loaded incrementally without the earlier pages.
    """
    datasets = Datasets(spark, source)
    run_sketches = (
        pages.sightings(datasets.pages)
        .groupBy("city", "run_date")
        .agg(
            F.count("*").alias("n_sightings"),
            F.hll_sketch_agg("listing_id", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    table = Output(spark, output).partitioned_table("listing_sketches", "run_date")
    all_sketches = table.write(run_sketches, reloaded=datasets.run_dates)
    return rollup_with_subtotals(
        all_sketches.withColumn("quarter_start", F.trunc("run_date", "quarter")),
        {"city": "city", "quarter": "quarter_start"},
        F.coalesce(F.sum("n_sightings"), F.lit(0)).alias("n_sightings"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_listings"),
    )
