"""Estimate address coordinates, since the assessors' exports do not include them.

House numbers increase steadily along a street. Each street is projected onto its longer axis
(latitude or longitude), and a linear model from house number to that coordinate is fitted to the
addresses with known positions. Estimates are only approximate for a street that doubles back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.algorithms.joins import skew_join, with_group_totals
from stayledger.algorithms.ranking import first_per_key
from stayledger.functions.addresses import house_number, tidy_street_name
from stayledger.functions.geo import METERS_PER_DEGREE, Point, clamp
from stayledger.operators.streets import SEGMENT_COLUMNS, explode_street_segments
from stayledger.session import checkpointed

STREET = ("city", "street")
# Addresses are joined to their street's segments in buckets of this many degrees (about 200 m).
# A known position further than that from the street's bounding box is dropped as an outlier.
BUCKET_SIZE_DEG = 0.002
# A known position this far from where uniform numbering would put it gets half the weight.
UNCERTAINTY_M = 60.0
# Weight of the uniform-numbering prior, as an equivalent number of known positions.
PRIOR_WEIGHT = 0.1


def geocode(
    addresses: DataFrame, known_positions: DataFrame, streets: DataFrame
) -> DataFrame:
    """Add `lat` and `lon` to the distinct `addresses` that have a number and a mapped street.

    `addresses` and `known_positions` have `city`, a normalized `street` and `street_number`;
    `known_positions` also has `lat` and `lon`. `streets` holds street features. `addresses` is
    read twice. An address in a gap between segments is snapped to the nearer end of the gap.
    """
    start = Point.named("start_")
    end = Point.named("end_")
    normalized_streets = streets.withColumn(
        "street_name", tidy_street_name("street_name")
    )
    has_valid_coordinates = (F.greatest(F.abs(start.lat), F.abs(end.lat)) <= 90) & (
        F.greatest(F.abs(start.lon), F.abs(end.lon)) <= 180
    )
    segments = checkpointed(
        explode_street_segments(normalized_streets)
        .select("city", F.col("street_name").alias("street"), *SEGMENT_COLUMNS)
        .filter(has_valid_coordinates)
        .distinct()
    )
    numbered = addresses.withColumn("number", house_number("street_number")).dropna(
        subset="number"
    )
    street_models = _calibrate(
        checkpointed(_compute_street_extents(segments, numbered)), known_positions
    )

    street_fraction = clamp(
        0.5 + F.col("shift") + F.col("slope") * _number_offset(), 0.0, 1.0
    )
    measure = F.col("measure")
    bucketed_addresses = checkpointed(
        skew_join(numbered, street_models, STREET)
        .withColumn(
            "measure", F.col("low") + street_fraction * (F.col("high") - F.col("low"))
        )
        .select(
            *addresses.columns,
            measure,
            F.floor(measure / BUCKET_SIZE_DEG).alias("own_stretch"),
        )
    )
    buckets = F.sequence(
        F.floor(_axis_coordinate(start) / BUCKET_SIZE_DEG),
        F.floor(_axis_coordinate(end) / BUCKET_SIZE_DEG),
    )
    bucketed_segments = skew_join(
        segments, street_models.select(*STREET, "runs_north"), STREET
    ).select(
        *STREET, *SEGMENT_COLUMNS, "runs_north", F.explode(buckets).alias("stretch")
    )
    with_nearest_buckets = skew_join(
        bucketed_addresses,
        _find_nearest_mapped_buckets(bucketed_addresses, bucketed_segments),
        [*STREET, "own_stretch"],
    )
    raw_fraction = F.try_divide(
        measure - _axis_coordinate(start),
        _axis_coordinate(end) - _axis_coordinate(start),
    )
    segment_fraction = clamp(F.coalesce(raw_fraction, F.lit(0.5)), 0.0, 1.0)
    point = Point(
        start.lat + segment_fraction * (end.lat - start.lat),
        start.lon + segment_fraction * (end.lon - start.lon),
    )
    candidates = skew_join(
        with_nearest_buckets, bucketed_segments, [*STREET, "stretch"]
    ).select(
        *addresses.columns,
        *point.aliased(""),
        F.abs(_axis_coordinate(point) - measure).alias("miss"),
    )
    return first_per_key(candidates, addresses.columns, ["miss", "lat", "lon"]).drop(
        "miss"
    )


def _find_nearest_mapped_buckets(
    bucketed_addresses: DataFrame, bucketed_segments: DataFrame
) -> DataFrame:
    """Map each address bucket (`own_stretch`) to the nearest buckets that contain a segment.

    A bucket with a segment maps to itself; any other maps to the nearest one on each side. Each
    window partition holds only one row per bucket of a street.
    """
    mapped_buckets = bucketed_segments.select(
        *STREET, F.col("stretch").alias("own_stretch"), "stretch"
    )
    all_buckets = mapped_buckets.unionByName(
        bucketed_addresses.select(*STREET, "own_stretch"), allowMissingColumns=True
    )
    street_window = Window.partitionBy(*STREET)
    nearest_buckets = F.array(
        F.max("stretch").over(street_window.orderBy("own_stretch")),
        F.min("stretch").over(street_window.orderBy(F.desc("own_stretch"))),
    )
    return (
        all_buckets.groupBy(*STREET, "own_stretch")
        .agg(F.max("stretch").alias("stretch"))
        .withColumn("stretch", F.array_distinct(F.array_compact(nearest_buckets)))
        .withColumn("stretch", F.explode("stretch"))
    )


def _axis_coordinate(point: Point) -> Column:
    return F.when(F.col("runs_north"), point.lat).otherwise(point.lon)


def _normalized_offset(value: Column, low_col: str, high_col: str) -> Column:
    """Rescale a value so that the range between two columns maps to [-0.5, 0.5]."""
    return F.coalesce(
        F.try_divide(value - F.col(low_col), F.col(high_col) - F.col(low_col)) - 0.5,
        F.lit(0.0),
    )


def _number_offset() -> Column:
    return _normalized_offset(F.col("number"), "first_number", "last_number")


def _compute_street_extents(segments: DataFrame, numbered: DataFrame) -> DataFrame:
    """Compute each street's bounding box, axis, axis bounds (`low`, `high`) and number range."""
    sw, ne = Point.named("sw_"), Point.named("ne_")
    corners = [
        agg_fn(endpoint_fn(f"start_{axis}", f"end_{axis}")).alias(f"{corner}_{axis}")
        for corner, agg_fn, endpoint_fn in (
            ("sw", F.min, F.least),
            ("ne", F.max, F.greatest),
        )
        for axis in ("lat", "lon")
    ]
    number_ranges = numbered.groupBy(*STREET).agg(
        F.min("number").alias("first_number"), F.max("number").alias("last_number")
    )
    height = ne.lat - sw.lat
    width = (ne.lon - sw.lon) * F.cos(F.radians(ne.lat))
    return (
        segments.groupBy(*STREET)
        .agg(*corners)
        .join(number_ranges, list(STREET))
        .withColumn("runs_north", height >= width)
        .withColumn("length_m", F.greatest(height, width) * METERS_PER_DEGREE)
        .withColumns({"low": _axis_coordinate(sw), "high": _axis_coordinate(ne)})
    )


def _calibrate(extents: DataFrame, known_positions: DataFrame) -> DataFrame:
    """Fit the `shift` and `slope` that map a house number offset to an offset along the street.

    This is a ridge regression toward uniform numbering from end to end. A street without known
    positions takes its numbering direction from the city's parallel streets.
    """
    point = Point.named()
    sw = Point.named("sw_")
    ne = Point.named("ne_")
    x, y = F.col("x"), F.col("y")
    positions = known_positions.select(
        *STREET, house_number("street_number").alias("number"), "lat", "lon"
    )
    control_points = (
        skew_join(positions.distinct(), extents, STREET)
        .filter(F.col("number").between(F.col("first_number"), F.col("last_number")))
        .filter(point.lat.between(sw.lat - BUCKET_SIZE_DEG, ne.lat + BUCKET_SIZE_DEG))
        .filter(point.lon.between(sw.lon - BUCKET_SIZE_DEG, ne.lon + BUCKET_SIZE_DEG))
        .withColumns(
            {
                "x": _number_offset(),
                "y": _normalized_offset(_axis_coordinate(point), "low", "high"),
            }
        )
    )
    weight = 1 / (1 + ((F.abs(x) - F.abs(y)) * F.col("length_m") / UNCERTAINTY_M) ** 2)
    moments = {"w": F.lit(1), "wx": x, "wy": y, "wxx": x * x, "wxy": x * y}
    weighted_sums = control_points.groupBy(*STREET).agg(
        *(F.sum(weight * term).alias(name) for name, term in moments.items())
    )
    street_stats = checkpointed(
        extents.join(weighted_sums, list(STREET), "left").fillna(0.0, list(moments))
    )
    street_stats = with_group_totals(
        street_stats, ["city", "runs_north"], F.sum("wxy").alias("custom")
    )

    w, wx, wy, wxx, wxy = map(F.col, moments)
    # Offsets that are uniformly distributed along a street have a variance of 1/12.
    slope_prior = PRIOR_WEIGHT / 12
    direction = F.when(wxy + PRIOR_WEIGHT * F.tanh("custom") < 0, -1).otherwise(1)
    w = w + PRIOR_WEIGHT
    wxx = wxx + slope_prior
    wxy = wxy + slope_prior * direction
    slope = (w * wxy - wx * wy) / (w * wxx - wx * wx)
    return street_stats.withColumns({"slope": slope, "shift": (wy - slope * wx) / w})
