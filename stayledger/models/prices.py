"""Home price model and repeat-sales price index, fitted on recorded deeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.algorithms.joins import skew_join
from stayledger.algorithms.kernels import fit_price_index
from stayledger.functions.dates import SECONDS_PER_DAY
from stayledger.functions.geo import clamp
from stayledger.operators import sales
from stayledger.plans.datasets import Datasets
from stayledger.session import checkpointed
from stayledger.sources.inputs import Source
from stayledger.sources.outputs import Output

# Levels of the price hierarchy, from coarse to fine: their grouping keys and prior weight, i.e. the
# number of observations at which a level weighs as much as its parent level's estimate.
PRICE_LEVELS = {
    "city": (("city",), 1.0),
    "street": (("city", "street_name"), 2.0),
    "parcel": (("city", "parcel_number"), 0.15),
}
LOCATION_COLUMNS = ("city", "street_name", "parcel_number")
# Deeds with a nominal amount or placeholder date say little about the market and are downweighted.
NOMINAL_AMOUNT = 1000
MIN_PLAUSIBLE_DATE = date(1901, 1, 1)
OUTLIER_WEIGHT = 1e-4
# Shrinks the trend toward zero when sales span a short period; in observations times years squared.
TREND_DAMPING = 10.0
# Floating-point summation order is nondeterministic, so results are rounded for reproducibility.
DECIMALS = 6
# The logarithm of the largest amount that a deed can hold.
MAX_LOG_PRICE = 43.0
# A price ratio between two sales outside this range is treated as a gift or a data error.
PLAUSIBLE_RATIO_RANGE = (0.1, 10.0)


def _fractional_year() -> Column:
    return F.unix_seconds("sold_at") / (365.25 * SECONDS_PER_DAY)


def _weighted_mean(value: Column) -> Column:
    return F.sum(F.col("weight") * value) / F.sum("weight")


def fit_prices(training: DataFrame) -> DataFrame:
    """Fit one annual `growth` rate of log prices and a detrended `log_price` per location.

    The model is a table with one row for the market and one per city, street and parcel. A parcel
    contributes at most one observation per year, so that a time-share doesn't dominate its city.
    """
    year = F.col("year")
    log_price = F.col("log_price")
    is_plausible = (F.col("sale_amount") >= NOMINAL_AMOUNT) & sales.sold_since(
        MIN_PLAUSIBLE_DATE
    )
    observations = checkpointed(
        training.withColumn(
            "weight", F.when(is_plausible, 1.0).otherwise(OUTLIER_WEIGHT)
        )
        .groupBy(*LOCATION_COLUMNS, F.floor(_fractional_year()).alias("whole_year"))
        .agg(
            _weighted_mean(_fractional_year()).alias("year"),
            _weighted_mean(F.log("sale_amount")).alias("log_price"),
            F.max("weight").alias("weight"),
        )
    )

    def comoment(a: Column, b: Column) -> Column:
        return F.sum("weight") * (
            _weighted_mean(a * b) - _weighted_mean(a) * _weighted_mean(b)
        )

    # Estimate within cities, so that an expensive city with a short history doesn't bias the trend.
    (growth,) = (
        observations.groupBy("city")
        .agg(comoment(year, log_price).alias("rise"), comoment(year, year).alias("run"))
        .agg(F.sum("rise") / (F.sum("run") + TREND_DAMPING))
        .first()
    )
    growth = F.round(F.lit(growth).cast("double"), DECIMALS)
    level = F.lit("market")
    for name, (keys, _) in PRICE_LEVELS.items():
        level = F.when(F.grouping(keys[-1]) == 0, name).otherwise(level)
    return observations.groupingSets(
        [(), *(keys for keys, _ in PRICE_LEVELS.values())], *LOCATION_COLUMNS
    ).agg(
        level.alias("level"),
        growth.alias("growth"),
        F.round(_weighted_mean(log_price - growth * year), DECIMALS).alias("log_price"),
        F.round(F.sum("weight"), DECIMALS).alias("support"),
    )


def predict_prices(model: DataFrame, deeds: DataFrame) -> DataFrame:
    """Add each deed's `predicted_amount` using a model table from `fit_prices`.

    Each level's price is blended with its parent's estimate, with a weight that grows with the
    level's `support`.
    """
    market = model.filter(F.col("level") == "market").select(
        F.struct("growth", "log_price")
    )
    estimate = F.col("estimate")
    df = deeds.withColumn("market", market.scalar())
    df = df.withColumn("estimate", F.col("market.log_price"))
    for name, (keys, prior_weight) in PRICE_LEVELS.items():
        prices = model.filter(F.col("level") == name).select(
            *keys, "log_price", "support"
        )
        level_weight = F.col("support") / (F.col("support") + prior_weight)
        blended = F.coalesce(
            estimate + level_weight * (F.col("log_price") - estimate), estimate
        )
        df = skew_join(df, prices, keys, "left").withColumn("estimate", blended)
        df = df.drop("log_price", "support")
    log_price = clamp(
        estimate + F.col("market.growth") * _fractional_year(), 0.0, MAX_LOG_PRICE
    )
    predicted = F.when(estimate.isNotNull(), F.round(F.exp(log_price), 2))
    return df.select(*deeds.columns, predicted.alias("predicted_amount"))


def sale_price_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    valued_from: date = date(2020, 1, 1),
) -> DataFrame:
    """Fit the price model on priced sales before `valued_from` and predict those since.

    A large gap between amount and prediction indicates a sale far from market value. Writes
    `price_model` and `price_predictions`.
    """
    output_folder = Output(spark, output)
    priced_sales = Datasets(spark, source).sales.filter(sales.is_priced())
    is_recent = sales.sold_since(valued_from)
    model = output_folder.save(
        "price_model", fit_prices(priced_sales.filter(~is_recent))
    )
    predictions = predict_prices(model, priced_sales.filter(is_recent))
    columns = ("sale_id", "city", "sold_at", "sale_amount", "predicted_amount")
    return output_folder.save("price_predictions", predictions.select(*columns))


def repeat_sales_index(spark: SparkSession, source: Source) -> DataFrame:
    """Fit each city's annual house price index, starting at 100, from parcels sold repeatedly.

    Uses the regression of Bailey, Muth and Nourse (1963), with a penalty on yearly changes that
    interpolates years without sales. Resales are pre-aggregated by pair of years, so the size of a
    city's regression depends on the number of years and not on the number of sales.
    """
    purchase_year = F.year("bought_on").alias("bought")
    sale_year = F.year("sold_on").alias("sold")
    return (
        sales.pair_repeat_sales(Datasets(spark, source).sales)
        .filter(
            (purchase_year != sale_year)
            & F.col("price_ratio").between(*PLAUSIBLE_RATIO_RANGE)
        )
        .groupBy("city", purchase_year, sale_year)
        .agg(F.count("*").alias("n_pairs"), F.sum(F.log("price_ratio")).alias("gain"))
        .groupBy("city")
        .applyInArrow(
            fit_price_index,
            "city string, index_year int, price_index double, n_pairs bigint",
        )
    )
