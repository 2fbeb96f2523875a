"""Named spatial queries over venue locations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from platelens.datasets import load_clean_feed
from platelens.operators.scoring import score_venues
from platelens.settings import REPORT_TIME
from platelens.spatial import grids, hotspots, nearest, zones


def _load_scored_venues(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    return score_venues(
        load_clean_feed(spark, data_dir), as_of, describe=["lat", "lon"]
    )


def risk_map_grid(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Aggregate venue risk on map grids at three zoom levels."""
    return grids.risk_map_grid(_load_scored_venues(spark, data_dir, as_of))


def nearest_safe_venues(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Find up to three nearest safe venues within 500 metres of each venue rated ``AVOID``."""
    return nearest.nearest_safe_venues(_load_scored_venues(spark, data_dir, as_of))


def risk_hotspots(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Find clusters of three or more unsafe venues, linking venues at most 150 metres apart."""
    return hotspots.risk_hotspots(_load_scored_venues(spark, data_dir, as_of))


def inspection_zones(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Group the venues with valid coordinates into twenty compact zones."""
    return zones.inspection_zones(_load_scored_venues(spark, data_dir, as_of))
