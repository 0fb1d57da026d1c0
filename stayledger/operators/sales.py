"""Parsing recorded deeds and deriving latest sales and repeat sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.algorithms.joins import prefilter_by_bloom_filter, skew_join
from stayledger.algorithms.ranking import first_per_key
from stayledger.functions.addresses import ADDRESS_KEYS
from stayledger.functions.barriers import with_pushdown_barrier
from stayledger.functions.dates import parse_timestamp, utc_date, utc_midnight
from stayledger.functions.text import blank_to_null, blanks_to_nulls
from stayledger.session import checkpointed

DEFAULT_CUTOFF = date(2000, 1, 1)
PARCEL_KEY = ("city", "parcel_number")
SALE_COLUMNS = (
    *("sale_id", "city", "parcel_number", "street_number", "street_name"),
    *("sold_at", "sale_amount"),
)


def parse_sales(deeds: DataFrame) -> DataFrame:
    """Add `sold_at` and `date_status` (`ok`, `blank` or `unreadable`); empty keys become null."""
    date_status = (
        F.when(F.col("sold_at").isNotNull(), "ok")
        .when(blank_to_null("sale_date").isNull(), "blank")
        .otherwise("unreadable")
    )
    cleaned_keys = blanks_to_nulls("parcel_number", "street_number", "street_name")
    parsed = deeds.select(
        "*", with_pushdown_barrier(sold_at=parse_timestamp(F.col("sale_date")))
    )
    return parsed.withColumns({**cleaned_keys, "date_status": date_status})


def is_priced() -> Column:
    """Return whether a sale has a date and a positive amount."""
    return F.col("sold_at").isNotNull() & (F.col("sale_amount") > 0)


def sold_since(cutoff: date) -> Column:
    """Return whether a sale took place on or after the UTC day `cutoff`."""
    return F.col("sold_at") >= utc_midnight(cutoff)


def latest_sale_order() -> list[Column]:
    """Return ascending sort keys that rank a parcel's latest sale first.

    Timestamp ties are broken by the highest amount, since a deed is often re-recorded with a zero
    amount, then by the lowest address and id. Nulls sort last.
    """
    sort_keys = [
        F.bitwise_not(F.unix_micros("sold_at")),
        F.bitwise_not("sale_amount"),
        F.col("street_name"),
        F.col("street_number"),
    ]
    return [expr for key in sort_keys for expr in (key.isNull(), key)] + [
        F.col("sale_id")
    ]


def latest_sales(sales: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Return each parcel's latest sale, if it is on or after `cutoff`.

    Within a city, all sales without a parcel number are treated as one parcel.
    """
    recent = sales.filter(sold_since(cutoff)).select(*SALE_COLUMNS)
    return first_per_key(recent, PARCEL_KEY, latest_sale_order()).select(*SALE_COLUMNS)


def get_candidate_parcels(deeds: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return parcels with a raw deed at `addresses`; may include false positives and duplicates."""
    candidates = prefilter_by_bloom_filter(deeds, addresses.select(*ADDRESS_KEYS))
    return candidates.withColumns(blanks_to_nulls("parcel_number")).select(*PARCEL_KEY)


def get_latest_sales_and_invalid_deeds(
    deeds: DataFrame, cutoff: date, parcels: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the `latest_sales` rows and the raw deeds with an unparseable date, in a single scan.

    If `parcels` is given, a Bloom filter drops most other parcels before the shuffle.
    Deeds with an unparseable date are returned regardless of their parcel.
    """
    has_invalid_date = F.col("date_status") == "unreadable"
    parsed = parse_sales(deeds.withColumn("raw", F.struct("*")))
    candidates = parsed.filter(sold_since(cutoff) | has_invalid_date).select(
        *SALE_COLUMNS,
        F.when(has_invalid_date, F.col("raw")).alias("raw"),
        F.when(has_invalid_date, F.col("sale_id")).alias("unreadable_id"),
    )
    if parcels is not None:
        candidates = prefilter_by_bloom_filter(
            candidates, parcels, spared=F.col("raw").isNotNull()
        )
    deduplicated = checkpointed(
        first_per_key(candidates, ["unreadable_id", *PARCEL_KEY], latest_sale_order())
    )
    latest = deduplicated.filter("raw IS NULL").select(*SALE_COLUMNS)
    return latest, deduplicated.filter("raw IS NOT NULL").select("raw.*")


def with_rental_flag(sales: DataFrame, rental_addresses: DataFrame) -> DataFrame:
    """Add `is_rental`: whether the sale's address is among the distinct `rental_addresses`."""
    rentals = rental_addresses.withColumnRenamed("street_key", "street_name")
    flagged = skew_join(
        sales, rentals.withColumn("is_rental", F.lit(True)), ADDRESS_KEYS, "left"
    )
    return flagged.fillna({"is_rental": False}).select(*sales.columns, "is_rental")


def pair_repeat_sales(sales: DataFrame) -> DataFrame:
    """Pair each priced sale with the parcel's previous one, keeping one sale per UTC day.

    Sales are deduplicated by day first, so even a time-share parcel contributes at most one row
    per calendar day to its window partition.
    """
    priced = sales.filter(is_priced() & F.col("parcel_number").isNotNull()).select(
        *PARCEL_KEY, utc_date("sold_at").alias("sold_on"), "sale_id", "sale_amount"
    )
    daily_sales = first_per_key(
        priced, [*PARCEL_KEY, "sold_on"], [-F.col("sale_amount"), "sale_id"]
    )
    window = Window.partitionBy(*PARCEL_KEY).orderBy("sold_on")
    bought_on = F.lag("sold_on").over(window)
    return daily_sales.select(
        "sale_id",
        *PARCEL_KEY,
        F.lag("sale_id").over(window).alias("previous_sale_id"),
        bought_on.alias("bought_on"),
        "sold_on",
        F.datediff("sold_on", bought_on).alias("days_held"),
        (F.col("sale_amount") / F.lag("sale_amount").over(window)).alias("price_ratio"),
    ).filter(F.col("previous_sale_id").isNotNull())
