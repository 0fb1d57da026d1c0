"""A global grid of nearly square cells that turns proximity searches into equi-joins.

Rows are latitude bands. Each row has enough columns to keep its cells no wider than they are tall,
so the grid also works near the poles and across the antimeridian.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.geo import EARTH_RADIUS_M, Point, clamp

CELL_KEYS = ("cell_row", "cell_column")
DEGREES_PER_METER = 180 / (math.pi * EARTH_RADIUS_M)
# Pads every search radius slightly, so floating-point error can add a cell but never miss one.
SAFETY_FACTOR = 1.0001


@dataclass(frozen=True)
class Grid:
    """A grid whose cells are `size_m` meters tall and at most that wide."""

    size_m: float

    @classmethod
    def with_diagonal(cls, diagonal_m: float) -> Grid:
        """Create a grid in which any two points in a cell are less than `diagonal_m` apart."""
        return cls(diagonal_m / math.sqrt(2) / SAFETY_FACTOR)

    @property
    def _step(self) -> float:
        return self.size_m * DEGREES_PER_METER

    def _n_columns(self, row: Column) -> Column:
        widest_latitude = (F.abs(row + 0.5) - 0.5) * self._step
        return F.greatest(
            F.ceil(360 / self._step * F.cos(F.radians(widest_latitude))), F.lit(1)
        )

    def cell(self, point: Point) -> dict[str, Column]:
        """Return the `CELL_KEYS` columns of the cell that contains `point`."""
        row = F.floor(point.lat / self._step)
        n_columns = self._n_columns(row)
        column = F.least(F.floor((point.lon + 180) / 360 * n_columns), n_columns - 1)
        return {"cell_row": row, "cell_column": column}

    def cells_near(
        self, df: DataFrame, start: Point, end: Point, radius_m: Column
    ) -> DataFrame:
        """Explode each row into one row per cell within `radius_m` of a line segment.

        For a single point, pass it as both `start` and `end`. The number of cells grows with the
        segment's length, not with the area of its bounding box.
        """
        radius_deg = radius_m * (DEGREES_PER_METER * SAFETY_FACTOR)
        south = clamp(F.least(start.lat, end.lat) - radius_deg, -90.0, 90.0)
        north = clamp(F.greatest(start.lat, end.lat) + radius_deg, -90.0, 90.0)
        row = F.col("cell_row")
        n_columns = F.col("_n_columns")

        def interpolate_lon(lat: Column, default_fraction: float) -> Column:
            fraction = F.coalesce(
                F.try_divide(lat - start.lat, end.lat - start.lat),
                F.lit(default_fraction),
            )
            return clamp(
                start.lon + clamp(fraction, 0.0, 1.0) * (end.lon - start.lon),
                -180.0,
                180.0,
            )

        def lon_to_column(lon: Column) -> Column:
            return F.floor((lon + 180) / 360 * n_columns)

        lon_bounds = interpolate_lon(
            row * self._step - radius_deg, 0.0
        ), interpolate_lon((row + 1) * self._step + radius_deg, 1.0)
        min_cos_lat = F.cos(F.radians((F.abs(row + 0.5) + 0.5) * self._step))
        sin_radius = F.sin(F.radians(radius_deg))
        lon_margin = F.when(
            sin_radius < min_cos_lat, F.degrees(F.asin(sin_radius / min_cos_lat))
        ).otherwise(180.0)
        last_column = F.least(
            lon_to_column(F.greatest(*lon_bounds) + lon_margin),
            F.col("_first") + n_columns - 1,
        )
        cell_rows = F.sequence(F.floor(south / self._step), F.floor(north / self._step))
        return (
            df.withColumn("cell_row", F.explode(cell_rows))
            .withColumn("_n_columns", self._n_columns(row))
            .withColumn("_first", lon_to_column(F.least(*lon_bounds) - lon_margin))
            .withColumn("_column", F.explode(F.sequence("_first", last_column)))
            .select(*df.columns, row, F.pmod("_column", n_columns).alias("cell_column"))
        )
