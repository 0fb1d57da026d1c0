"""Track listings across runs.

`presence` has one row per `city`, `listing_id` and `run_date`, and is read twice. A city's runs
are the dates on which it has rows. Every window here is partitioned by listing or city and holds
at most one row per run, so partition size is bounded by the number of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayledger.algorithms.joins import skew_join

TRACKED_COLUMNS = ("title", "room_type", "lat", "lon")


def _number_city_runs(presence: DataFrame) -> DataFrame:
    """Return each city's runs with a 1-based `run_no` in date order and an `is_latest` flag."""
    city_window = Window.partitionBy("city").orderBy("run_date")
    return (
        presence.select("city", "run_date")
        .distinct()
        .withColumn("run_no", F.row_number().over(city_window))
        .withColumn("is_latest", F.lead("run_date").over(city_window).isNull())
    )


def _with_run_numbers(presence: DataFrame) -> DataFrame:
    """Add the city's run number for each row and for the listing's previous row.

    `appearance_no` counts only the runs in which the listing was seen in that city.
    """
    listing_window = Window.partitionBy("city", "listing_id").orderBy("run_date")
    numbered = skew_join(presence, _number_city_runs(presence), ["city", "run_date"])
    return numbered.withColumns(
        {
            "appearance_no": F.row_number().over(listing_window),
            "previous_run_no": F.lag("run_no").over(listing_window),
        }
    )


def compute_activity_spells(presence: DataFrame) -> DataFrame:
    """Group each listing's consecutive runs in a city into spells, flagging those still active."""
    # Gaps and islands: the cumulative number of missed runs is constant within a spell.
    missed_runs = (F.col("run_no") - F.col("appearance_no")).alias("missed")
    spell_no = F.row_number().over(
        Window.partitionBy("city", "listing_id").orderBy("missed")
    )
    return (
        _with_run_numbers(presence)
        .groupBy("city", "listing_id", missed_runs)
        .agg(
            F.min("run_date").alias("first_run"),
            F.max("run_date").alias("last_run"),
            F.count("*").alias("n_runs"),
            F.bool_or("is_latest").alias("active"),
        )
        .withColumn("spell_no", spell_no)
        .select(
            "city",
            "listing_id",
            "spell_no",
            "first_run",
            "last_run",
            "n_runs",
            "active",
        )
    )


def compute_churn(presence: DataFrame) -> DataFrame:
    """Count the new, retained, returning and churned listings for each city and run."""
    run_gap = F.col("run_no") - F.col("previous_run_no")
    previous_n_seen = F.lag("n_seen", 1, 0).over(
        Window.partitionBy("city").orderBy("run_date")
    )
    return (
        _with_run_numbers(presence)
        .groupBy("city", "run_date")
        .agg(
            F.count("*").alias("n_seen"),
            F.count_if(run_gap.isNull()).alias("n_new"),
            F.count_if(run_gap == 1).alias("n_kept"),
            F.count_if(run_gap > 1).alias("n_returned"),
        )
        .withColumn("n_gone", previous_n_seen - F.col("n_kept"))
    )


def versions(snapshots: DataFrame) -> DataFrame:
    """Collapse each listing's consecutive equal `TRACKED_COLUMNS` into SCD Type 2 versions."""
    listing_window = Window.partitionBy("listing_id")
    ordered_window = listing_window.orderBy("run_date")
    tracked_values = F.struct(*TRACKED_COLUMNS)
    return (
        snapshots.withColumn(
            "has_changed", tracked_values != F.lag(tracked_values).over(ordered_window)
        )
        .withColumn(
            "version_no",
            (1 + F.count_if("has_changed").over(ordered_window)).cast("int"),
        )
        .groupBy("listing_id", "version_no", *TRACKED_COLUMNS)
        .agg(F.min("run_date").alias("valid_from"), F.count("*").alias("n_runs"))
        .withColumn(
            "valid_to", F.lead("valid_from").over(listing_window.orderBy("version_no"))
        )
        .select(
            "listing_id",
            "version_no",
            *TRACKED_COLUMNS,
            "valid_from",
            "valid_to",
            "n_runs",
        )
    )
