"""Spatial distance join, implemented as an equi-join on the cells of a global grid."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    degrees,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    when,
)

from stationflow.functions.geo import EARTH_RADIUS_M, distance_m
from stationflow.operators.joins import salt_skewed_keys

POINTS_PER_SALT_BUCKET = 5_000

# Pad the search radius so that rounding errors cannot exclude a point exactly on the boundary.
_MARGIN = 1.001
_CELL_COLUMNS = ["_band", "_column"]


def join_within(
    left: DataFrame,
    left_point: str,
    right: DataFrame,
    right_point: str,
    radius_m: float,
    on: Sequence[str] = (),
    how: str = "inner",
    points_per_lane: int = POINTS_PER_SALT_BUCKET,
) -> DataFrame:
    """Join rows whose points are at most ``radius_m`` apart and whose ``on`` columns are equal.

    ``how`` is ``inner`` or ``left``. The result has the columns of both sides and ``distance_m``. Cells
    are twice the radius wide. Each left row maps to one cell, while each right row is replicated to the
    cells its search radius overlaps (about four), so put the larger table on the left. Skewed cells are salted.
    """
    grid = _Grid(reach=math.degrees(radius_m / EARTH_RADIUS_M) * _MARGIN)
    left_cells_df, right_cells_df, join_keys = salt_skewed_keys(
        grid.in_own_cell(left, left_point),
        grid.in_reached_cells(right, right_point),
        [*_CELL_COLUMNS, *on],
        points_per_lane,
        how,
    )
    right_keys = {key: f"_offered_{key}" for key in join_keys}
    distance = distance_m(left_point, right_point)
    conditions = [
        *[col(key) == col(right_key) for key, right_key in right_keys.items()],
        # Prefilter on latitude to rule out half of a cell's candidates without any trigonometry.
        expr(f"abs({left_point}.lttd - {right_point}.lttd)") <= grid.reach,
        distance <= radius_m,
    ]
    joined_df = left_cells_df.join(
        right_cells_df.withColumnsRenamed(right_keys), conditions, how
    )
    right_columns = [column for column in right.columns if column not in on]
    return joined_df.select(*left.columns, *right_columns, distance.alias("distance_m"))


@dataclass(frozen=True)
class _Grid:
    """A grid of latitude bands, each ``2 * reach`` degrees high and divided into roughly square cells."""

    reach: float

    def in_own_cell(self, df: DataFrame, point: str) -> DataFrame:
        """Add the grid cell that contains the point."""
        bands_df = self._with_column_cnt(
            df.withColumn("_band", self._band(col(f"{point}.lttd")))
        )
        return self._wrapped(
            bands_df.withColumn("_column", self._column(col(f"{point}.lgtd")))
        )

    def in_reached_cells(self, df: DataFrame, point: str) -> DataFrame:
        """Replicate each row to every cell that the search radius around its point may overlap."""
        latitude = col(f"{point}.lttd")
        longitude = col(f"{point}.lgtd")
        bands = sequence(
            self._band(latitude - self.reach), self._band(latitude + self.reach)
        )
        bands_df = self._with_column_cnt(df.withColumn("_band", explode(bands)))

        half_width = degrees(
            asin(math.sin(math.radians(self.reach)) / cos(radians(latitude)))
        )
        contains_pole = F.abs(latitude) + self.reach >= 90
        longitude_delta = when(contains_pole, 180.0).otherwise(half_width)
        west = self._column(longitude - longitude_delta)
        east = self._column(longitude + longitude_delta)
        max_east = west + col("_column_cnt") - 1
        columns = sequence(west, least(east, max_east))
        return self._wrapped(bands_df.withColumn("_column", explode(columns)))

    def _band(self, latitude: Column) -> Column:
        return floor(latitude / (2 * self.reach))

    def _with_column_cnt(self, bands_df: DataFrame) -> DataFrame:
        """Add each band's cell count. Bands get shorter towards the poles, so they have fewer cells."""
        max_abs_latitude = least(
            expr("greatest(abs(_band), abs(_band + 1))") * (2 * self.reach), lit(90.0)
        )
        column_cnt = floor(cos(radians(max_abs_latitude)) * (180 / self.reach))
        return bands_df.withColumn("_column_cnt", greatest(column_cnt, lit(1)))

    @staticmethod
    def _column(longitude: Column) -> Column:
        return floor(longitude / 360 * col("_column_cnt"))

    @staticmethod
    def _wrapped(cells_df: DataFrame) -> DataFrame:
        """Wrap grid column indices around the antimeridian."""
        return cells_df.withColumn("_column", pmod("_column", "_column_cnt")).drop(
            "_column_cnt"
        )
