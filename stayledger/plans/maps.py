"""Build map layers, tiles and clusters from the registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.algorithms.clustering import assign_dbscan_clusters
from stayledger.functions import geo
from stayledger.functions.addresses import ADDRESS_KEYS
from stayledger.functions.text import render_template, safe_folder_name, lookup_value
from stayledger.operators import markers, shapes
from stayledger.operators.permits import DEFAULT_PERMIT_YEAR
from stayledger.plans.datasets import Datasets
from stayledger.session import checkpointed
from stayledger.sources.inputs import Source
from stayledger.sources.outputs import Output

# Approximate latitude limit of the Web Mercator projection.
MAX_LATITUDE = 85
FEATURE_TEMPLATE = (
    '{{"type":"Feature","properties":{properties},"geometry":{geometry}}}'
)
FEATURE_INDEX_SCHEMA = f"properties struct<city: string, color: string>, geometry struct<{shapes.GEOMETRY_SCHEMA}>"


def street_layer_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load street layers as one row per line feature, with line count, vertex count and length.

    Writes the features with their geometry to `streets`, and unparseable layers and skipped
    features to `quarantine/street_layers`.
    """
    out = Output(spark, output)
    parsed = checkpointed(Datasets(spark, source).street_features)
    out.quarantine("street_layers", shapes.get_skipped_streets(parsed))
    metrics = {
        "n_lines": F.size("lines"),
        "n_positions": F.size(F.flatten("lines")),
        "length_m": geo.length_m(F.col("lines")),
    }
    saved = out.save("streets", shapes.streets(parsed).withColumns(metrics))
    return saved.drop("geometry_type", "lines")


def map_tile_counts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    permit_year: int = DEFAULT_PERMIT_YEAR,
    max_zoom: int = 14,
) -> DataFrame:
    """Aggregate markers into Web Mercator tiles at every zoom level to keep large maps usable.

    Listings are counted once at `max_zoom`, and those counts are rolled up to lower zoom levels.
    Writes `map_tiles`.
    """
    datasets = Datasets(spark, source)
    coordinate_sums = [F.sum(axis).alias(axis) for axis in ("lat", "lon")]
    addresses = (
        datasets.located.filter(F.abs("lat") <= MAX_LATITUDE)
        .withColumns(geo.web_mercator_tile(geo.Point.named(), max_zoom))
        .groupBy("tile_x", "tile_y", *ADDRESS_KEYS)
        .agg(F.count("*").alias("n_here"), *coordinate_sums)
    )
    count_exprs = {"n_listings": F.sum("n_here")} | {
        f"n_{color}": F.sum(
            F.when(F.col("status") == status, F.col("n_here")).otherwise(0)
        )
        for status, color in markers.STATUS_COLORS.items()
    }
    max_zoom_tiles = (
        datasets.with_status(addresses, permit_year)
        .groupBy("tile_x", "tile_y")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()), *coordinate_sums
        )
    )
    scale_factor = F.pow(2, max_zoom - F.col("zoom"))
    tiles = (
        max_zoom_tiles.withColumn(
            "zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom)))
        )
        .withColumns(
            {
                axis: (F.col(axis) / scale_factor).cast("int")
                for axis in ("tile_x", "tile_y")
            }
        )
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            *(
                (F.sum(axis) / F.sum("n_listings")).alias(f"mean_{axis}")
                for axis in ("lat", "lon")
            ),
        )
    )
    return Output(spark, output).save("map_tiles", tiles)


def map_layer_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    permit_year: int = DEFAULT_PERMIT_YEAR,
) -> DataFrame:
    """Export listings and streets as GeoJSON features, and return an index of the output.

    Writes `map_layers` as newline-delimited GeoJSON, partitioned by layer and city.
    """
    datasets = Datasets(spark, source)
    listings = _to_geojson_features(
        datasets.with_status(datasets.located, permit_year),
        "listings",
        _geometry_json("Point", F.array("lon", "lat")),
        "listing_id",
        F.col("room_type").alias("rental_type"),
        lookup_value(F.col("status"), markers.STATUS_COLORS).alias("color"),
    )
    street_geometry = F.when(
        F.col("geometry_type") == "LineString",
        _geometry_json("LineString", F.col("lines")[0]),
    ).otherwise(_geometry_json("MultiLineString", F.col("lines")))
    streets = _to_geojson_features(
        datasets.streets, "streets", street_geometry, "street_name"
    )

    partition_cols = ("layer", "place")
    writer = (
        listings.union(streets)
        .hint("rebalance", *partition_cols)
        .write.partitionBy(*partition_cols)
    )
    export = Output(spark, output).table("map_layers").publish(writer.text)
    return _index_features(spark.read.text(export.path, recursiveFileLookup=True))


def _geometry_json(geometry_type: str, coordinates: Column) -> Column:
    return F.to_json(
        F.struct(F.lit(geometry_type).alias("type"), coordinates.alias("coordinates"))
    )


def _to_geojson_features(
    df: DataFrame, layer: str, geometry: Column, *properties: Column | str
) -> DataFrame:
    properties_json = F.to_json(
        F.struct("city", *properties), {"ignoreNullFields": "false"}
    )
    return df.select(
        render_template(
            FEATURE_TEMPLATE, properties=properties_json, geometry=geometry
        ).alias("value"),
        F.lit(layer).alias("layer"),
        safe_folder_name("city").alias("place"),
    )


def _index_features(json_lines: DataFrame) -> DataFrame:
    geometry = F.col("feature.geometry")
    is_point = geometry["type"] == "Point"
    positions = F.when(is_point, shapes.parts(geometry, "Point")).otherwise(
        F.flatten(shapes.parts(geometry, "LineString"))
    )
    bbox_aggs = [
        (F.min if name.startswith("min") else F.max)(value).alias(name)
        for name, value in geo.bounding_box(F.col("positions")).items()
    ]
    return (
        json_lines.withColumn("feature", F.from_json("value", FEATURE_INDEX_SCHEMA))
        .select(
            "feature.properties.*",
            F.when(is_point, "listings").otherwise("streets").alias("layer"),
            positions.alias("positions"),
        )
        .groupBy("city", "layer")
        .agg(
            F.count("*").alias("n_features"),
            F.count_if(F.col("color") == markers.STATUS_COLORS["unapproved"]).alias(
                "n_red"
            ),
            *bbox_aggs,
        )
    )


def rental_hotspots(
    spark: SparkSession,
    source: Source,
    *,
    radius_m: float = 150.0,
    min_neighbors: int = 5,
) -> DataFrame:
    """Cluster rentals with DBSCAN, ignoring city and neighborhood boundaries.

    A `core` listing has at least `min_neighbors` listings within `radius_m`, including itself. A
    `border` listing is within `radius_m` of a core listing, and the rest are `noise`.
    `hotspot_id` is the smallest core listing ID in the cluster.
    """
    points = Datasets(spark, source).located.select("listing_id", "lat", "lon")
    clustered = assign_dbscan_clusters(points, "listing_id", radius_m, min_neighbors)
    return clustered.withColumnRenamed("cluster", "hotspot_id")
