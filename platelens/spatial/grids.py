"""Spatial grids: 2D cells for map rendering and 3D cubes for neighbour search.

Cubes have the same size everywhere, so searches need no special case at the poles or at the
antimeridian.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platelens.analytics.scores import bucket_counts
from platelens.functions.geo import is_valid_point

AXES = ("x", "y", "z")
CELLS_PER_DEGREE = (4, 32, 256)


def filter_located_venues(venues: DataFrame) -> DataFrame:
    """Return the venues with valid coordinates."""
    return venues.filter(is_valid_point(F.col("lat"), F.col("lon")))


def risk_map_grid(
    venues: DataFrame, resolutions: Sequence[int] = CELLS_PER_DEGREE
) -> DataFrame:
    """Aggregate venue count, risk bucket counts and mean score by resolution and occupied cell."""
    resolution = F.col("cells_per_degree")
    return (
        filter_located_venues(venues)
        .withColumn("cells_per_degree", F.explode(F.lit(list(resolutions))))
        .groupBy(
            resolution,
            F.floor(F.col("lon") * resolution).cast("int").alias("cell_x"),
            F.floor(F.col("lat") * resolution).cast("int").alias("cell_y"),
        )
        .agg(
            F.count("*").alias("venues"),
            *bucket_counts(),
            F.avg("score").alias("mean_score"),
        )
    )


def struct_per_axis(axis_expr: Callable[[str], Column]) -> Column:
    """Build a struct with one field for each axis in ``AXES``."""
    return F.struct(*(axis_expr(axis).alias(axis) for axis in AXES))


def position_to_cube(position: Column, cube_size: Column | float) -> Column:
    """Return the index of the cube containing ``position``, given edge length ``cube_size``."""
    return struct_per_axis(lambda axis: F.floor(position[axis] / cube_size))


def explode_nearby_cubes(
    df: DataFrame,
    output_column: str,
    position: Column,
    radius: Column | float,
    cube_size: Column | float,
) -> DataFrame:
    """Explode each row into one row per cube within ``radius`` of its position on every axis."""
    for axis in AXES:
        min_index, max_index = (
            F.floor((position[axis] + radius * sign) / cube_size) for sign in (-1, 1)
        )
        df = df.withColumn(f"_{axis}", F.explode(F.sequence(min_index, max_index)))
    cube = struct_per_axis(lambda axis: F.col(f"_{axis}"))
    return df.withColumn(output_column, cube).drop(*(f"_{axis}" for axis in AXES))
