"""Aggregate infraction rows into one visit per premise and day, using the latest delivery."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platelens.functions.dates import utc_day
from platelens.functions.labels import FAILED_RESULTS, KNOWN_RESULTS, OTHER
from platelens.functions.text import non_empty
from platelens.operators import scoring
from platelens.operators.cleaning import drop_anonymous, is_anonymous

VISIT_KEY = ("premise_id", "visit_date")

# Ordered by increasing severity. A visit takes the most severe result among its rows.
VISIT_RESULTS = (OTHER, *KNOWN_RESULTS)

_MEASURES = ("gravity", "row_count", "critical_cnt", "noncritical_cnt", "codes")


def select_visit_rows(inspections: DataFrame) -> DataFrame:
    """Drop anonymous rows from cleaned inspections and add the UTC date as ``visit_date``."""
    return drop_anonymous(inspections).withColumn(
        "visit_date", utc_day("inspection_date")
    )


def inspection_visits(inspections: DataFrame) -> DataFrame:
    """Return one row per premise and day, keeping only the latest delivery of each visit."""
    deliveries = (
        select_visit_rows(inspections)
        .groupBy(*VISIT_KEY, "delivered_at")
        .agg(*_measure_aggregates())
    )
    return (
        deliveries.groupBy(*VISIT_KEY)
        .agg(*_latest_measures())
        .select(*_visit_columns())
    )


def build_scored_visits(inspections: DataFrame, as_of: datetime) -> DataFrame:
    """Compute ``inspection_visits`` with each premise's ``score`` and ``bucket`` in one pass.

    Rows with a blank name or address count towards the score but belong to no visit, so their
    ``delivered_at`` is set to null. Each window partition holds only one row per day.
    """
    delivered_at = F.when(~is_anonymous(), F.col("delivered_at"))
    df = inspections.withColumns(
        {"visit_date": utc_day("inspection_date"), "delivered_at": delivered_at}
    )
    daily_totals = (
        df.groupBy(*VISIT_KEY, "delivered_at")
        .agg(
            *_measure_aggregates(),
            *scoring.counter_aggregates(scoring.is_recent(as_of))
        )
        .groupBy(*VISIT_KEY)
        .agg(*_latest_measures(), *scoring.sum_counters())
    )
    window = Window.partitionBy("premise_id")
    totals = daily_totals.withColumns(
        {name: F.sum(name).over(window) for name in scoring.COUNTERS}
    )
    scored = scoring.with_score(totals).select(*_visit_columns(), "score", "bucket")
    return scored.filter(F.col("result").isNotNull())


def _measure_aggregates() -> list[Column]:
    """Return the ``_MEASURES`` aggregates. All are numeric to avoid a sort-based aggregation."""
    severity = F.array_position(F.lit(list(KNOWN_RESULTS)), F.col("result")).cast("int")
    return [
        F.max(severity).alias("gravity"),
        F.count("*").alias("row_count"),
        F.sum("critical_cnt").alias("critical_cnt"),
        F.sum("noncritical_cnt").alias("noncritical_cnt"),
        F.count_distinct(non_empty("code")).alias("codes"),
    ]


def _latest_measures() -> list[Column]:
    return [F.max_by(name, "delivered_at").alias(name) for name in _MEASURES]


def _visit_columns() -> list[Column | str]:
    return [
        *VISIT_KEY,
        F.get(F.lit(list(VISIT_RESULTS)), "gravity").alias("result"),
        "row_count",
        F.col("critical_cnt").alias("critical"),
        F.col("noncritical_cnt").alias("noncritical"),
        "codes",
    ]


def is_failed(result_col: str = "result") -> Column:
    """True for a closure or a conditional pass."""
    return F.col(result_col).isin(*FAILED_RESULTS)
