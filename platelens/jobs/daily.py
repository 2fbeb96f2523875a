"""Resumable backfill that publishes one venue release per day in a date range."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platelens.functions.dates import timestamp_literal
from platelens.functions.numbers import total
from platelens.operators import scoring
from platelens.operators.cleaning import drop_unnamed, parse_coordinates
from platelens.plans.staging import materialize
from platelens.quality.venue_rules import validate_features
from platelens.sinks.geojson_files import read_features, write_features
from platelens.sinks.metadata import run_metadata, write_metadata
from platelens.sinks.versions import VersionedFolder

RUN_TIME = time(12, tzinfo=timezone.utc)

_ROW_COUNT_NAME = "inspection_rows"


def run_dates(first: date, last: date) -> list[date]:
    """Return every date from ``first`` to ``last``, inclusive."""
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def daily_rebuild(
    inspections: DataFrame, first: date, last: date, source: str, out: str
) -> list[date]:
    """Publish a release for each run date that has none yet, and return those dates.

    Each run includes the rows delivered by its ``RUN_TIME``. Its release is committed under
    ``out/run_date=<day>`` once venues and metadata are both written, so readers never see a
    partial release, and a restart repeats only the interrupted run. The feed is read once,
    regardless of how many runs are pending.
    """
    spark = inspections.sparkSession
    pending = [
        day
        for day in run_dates(first, last)
        if not _get_release_folder(spark, out, day).version
    ]
    if not pending:
        return pending
    run_times = [datetime.combine(day, RUN_TIME) for day in pending]
    partial_aggs = materialize(
        _aggregate_by_run_range(drop_unnamed(inspections), run_times)
    )
    for run_index, as_of in enumerate(run_times):
        _publish(_build_run_venues(partial_aggs, run_index), as_of, source, out)
    return pending


def summarize_releases(
    spark: SparkSession, first: date, last: date, out: str
) -> DataFrame:
    """Aggregate published venue counts, scores and inspection row counts by run date and bucket."""
    releases = [
        read_features(
            spark,
            f"{_get_release_folder(spark, out, day).current_path()}/venues",
            [_ROW_COUNT_NAME],
        ).withColumn("run_date", F.lit(day))
        for day in run_dates(first, last)
    ]
    return (
        reduce(DataFrame.unionByName, releases)
        .groupBy("run_date", "bucket")
        .agg(
            F.count("*").alias("venues"),
            F.sum(F.col("score").cast("long")).alias("score_sum"),
            F.sum(_ROW_COUNT_NAME).alias(_ROW_COUNT_NAME),
        )
    )


def _get_release_folder(spark: SparkSession, out: str, day: date) -> VersionedFolder:
    return VersionedFolder(spark, f"{out}/run_date={day}")


def _count_true(conditions: Sequence[Column]) -> Column:
    return F.array_size(F.array_remove(F.array(*conditions), False))


def _aggregate_by_run_range(
    inspections: DataFrame, run_times: Sequence[datetime]
) -> DataFrame:
    """Pre-aggregate rows by premise and the range of runs they apply to.

    A row is included from run index ``seen_from`` onward, and is recent before index ``old_from``.
    """
    delivered_at = F.col("delivered_at")
    recency = scoring.recency(inspections)
    seen_from = _count_true(
        [delivered_at > timestamp_literal(as_of) for as_of in run_times]
    )
    old_from = _count_true([scoring.is_recent(as_of) for as_of in run_times])
    return (
        inspections.filter(delivered_at <= timestamp_literal(run_times[-1]))
        .groupBy("premise_id", seen_from.alias("seen_from"), old_from.alias("old_from"))
        .agg(
            scoring.latest_row(scoring.FULL_DESCRIPTION_COLUMNS, recency),
            F.max(recency).alias("recency"),
            *scoring.counter_aggregates(F.lit(True)),
        )
    )


def _build_run_venues(partial_aggs: DataFrame, run_index: int) -> DataFrame:
    is_recent = F.col("old_from") > run_index
    premises = (
        partial_aggs.filter(F.col("seen_from") <= run_index)
        .groupBy("premise_id")
        .agg(
            F.max_by("latest", "recency").alias("latest"),
            F.sum("recent_rows").alias(_ROW_COUNT_NAME),
            *(
                total(F.when(is_recent, F.col(name))).alias(name)
                for name in scoring.COUNTERS
            ),
        )
    )
    return scoring.with_score(parse_coordinates(premises.select("*", "latest.*")))


def _publish(venues: DataFrame, as_of: datetime, source: str, out: str) -> None:
    features = validate_features(
        scoring.to_geojson_features(venues, extra=[_ROW_COUNT_NAME])
    )
    releases = _get_release_folder(venues.sparkSession, out, as_of.date())
    subfolder = releases.new_subfolder("release")
    write_features(features, f"{releases.path(subfolder)}/venues")
    write_metadata(run_metadata(features, source, 0, as_of), releases.path(subfolder))
    releases.commit(current=subfolder)
