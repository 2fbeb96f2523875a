"""Data quality checks that flag premises whose published values need review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platelens.functions.geo import distance_m, is_valid_point
from platelens.operators.cleaning import parse_coordinates
from platelens.operators.days import DAY_KEY, truncate_to_day, standing
from platelens.operators.scoring import recency
from platelens.plans.ranking import first_per_key

MOVE_THRESHOLD_M = 250


def latest_tie_conflicts(inspections: DataFrame) -> DataFrame:
    """Find premises where the venue and the keyed table disagree on the latest day's result.

    A venue uses the day's latest timestamp, then the first source row. The table does the opposite.
    """
    row = F.struct("src_seq", "result")
    daily_results = (
        truncate_to_day(inspections)
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("day_rows"),
            F.max_by(row, recency(inspections, "inspected_at")).alias("venue"),
            F.max_by(row, standing()).alias("table"),
        )
    )
    latest = first_per_key(daily_results, ["premise_id"], [F.desc("inspection_date")])
    return latest.filter(F.col("venue.result") != F.col("table.result")).select(
        "premise_id",
        F.col("inspection_date").alias("latest_date"),
        "day_rows",
        F.col("venue.src_seq").alias("venue_seq"),
        F.col("venue.result").alias("venue_result"),
        F.col("table.src_seq").alias("table_seq"),
        F.col("table.result").alias("table_result"),
    )


def coordinate_audit(
    inspections: DataFrame, move_threshold_m: int = MOVE_THRESHOLD_M
) -> DataFrame:
    """Find venues whose published point is missing, invalid or far from their most frequent one."""
    lat, lon = F.col("lat"), F.col("lon")
    point = F.struct(lat, lon)
    frequency_order = F.when(
        is_valid_point(lat, lon), F.struct(-F.col("rows"), lat, lon)
    )
    premises = (
        parse_coordinates(inspections)
        .groupBy("premise_id", lat, lon)
        .agg(F.count("*").alias("rows"), F.max(recency(inspections)).alias("recency"))
        .groupBy("premise_id")
        .agg(
            F.min_by(point, frequency_order).alias("usual"),
            F.max_by(point, "recency").alias("published"),
        )
        .filter(F.col("usual").isNotNull())
        .select("premise_id", "usual", "published.*")
    )
    usual_lat = F.col("usual.lat")
    usual_lon = F.col("usual.lon")
    distance = distance_m(usual_lat, usual_lon, lat, lon)
    problem = (
        F.when(lat.isNull(), "missing")
        .when(~is_valid_point(lat, lon), "unusable")
        .when(distance > move_threshold_m, "moved")
    )
    return premises.filter(problem.isNotNull()).select(
        "premise_id",
        problem.alias("problem"),
        usual_lat.alias("usual_lat"),
        usual_lon.alias("usual_lon"),
        F.when(problem == "moved", distance).alias("distance_m"),
    )
