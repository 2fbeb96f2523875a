"""Reports on the output of ``inspection_visits``.

A premise has at most one visit a day, so its window partitions hold at most one row per day,
however many feed rows it has.
"""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from platelens.functions.labels import CLOSED, CONDITIONAL, OTHER, PASS
from platelens.operators.visits import is_failed
from platelens.plans.ranking import first_per_key, number_rows

FOLLOW_UP_DAYS = 30
ROUTINE_DAYS = 365

GAP_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _visit_window() -> WindowSpec:
    return Window.partitionBy("premise_id").orderBy("visit_date")


def _filter_visits_as_of(visits: DataFrame, as_of: date) -> DataFrame:
    return visits.filter(F.col("visit_date") <= as_of)


def _with_next_visit(visits: DataFrame, as_of: date) -> DataFrame:
    return _filter_visits_as_of(visits, as_of).withColumns(
        {
            "next_result": F.lead("result").over(_visit_window()),
            "gap_days": F.datediff(
                F.lead("visit_date").over(_visit_window()), "visit_date"
            ),
        }
    )


def closure_spells(visits: DataFrame, as_of: date) -> DataFrame:
    """Return each run of consecutive CLOSED visits and the passing visit that ended it, if any."""
    graded_visits = _filter_visits_as_of(visits, as_of).filter(F.col("result") != OTHER)
    is_closed = F.col("result") == CLOSED
    desc_window = Window.partitionBy("premise_id").orderBy(F.desc("visit_date"))
    next_pass = F.min(F.when(~is_closed, F.struct("visit_date", "result"))).over(
        desc_window
    )
    closures = (
        graded_visits.withColumn("reopening", next_pass)
        .filter(is_closed)
        .groupBy("premise_id", "reopening")
        .agg(
            F.min("visit_date").alias("closed_on"), F.count("*").alias("closed_visits")
        )
    )
    reopened_on = F.col("reopening.visit_date")
    return closures.select(
        "premise_id",
        "closed_on",
        "closed_visits",
        reopened_on.alias("reopened_on"),
        F.col("reopening.result").alias("reopened_as"),
        F.datediff(F.coalesce(reopened_on, F.lit(as_of)), "closed_on").alias(
            "days_closed"
        ),
    )


def followup_outcomes(visits: DataFrame, as_of: date) -> DataFrame:
    """Return counts and gaps in days by result and next result; ``NONE`` means no next visit."""
    transitions = (
        _with_next_visit(visits, as_of)
        .fillna("NONE", ["next_result"])
        .groupBy("result", "next_result")
        .agg(
            F.count("*").alias("visits"),
            F.avg("gap_days").alias("mean_gap_days"),
            F.max("gap_days").alias("max_gap_days"),
        )
    )
    share = F.col("visits") / F.sum("visits").over(Window.partitionBy("result"))
    return transitions.select(
        "result",
        "next_result",
        "visits",
        share.alias("share"),
        "mean_gap_days",
        "max_gap_days",
    )


def visit_gap_quantiles(
    visits: DataFrame, as_of: date, rank_error: float = 0.001
) -> DataFrame:
    """Estimate quantiles of the days between visits, by the earlier visit's year and result."""
    quantiles = F.percentile_approx(
        "gap_days", list(GAP_QUANTILES.values()), int(1 / rank_error)
    )
    return (
        _with_next_visit(visits, as_of)
        .filter(F.col("gap_days").isNotNull())
        .groupBy(F.year("visit_date").alias("visit_year"), "result")
        .agg(
            F.count("*").alias("gaps"),
            *(quantiles[index].alias(name) for index, name in enumerate(GAP_QUANTILES)),
        )
    )


def overdue_premises(scored_visits: DataFrame, as_of: date) -> DataFrame:
    """Return premises that are overdue for a visit, ranked by urgency, with their risk bucket.

    A follow-up is due 30 days after a failed visit; otherwise a routine visit is due after 365.
    """
    latest_visits = first_per_key(
        _filter_visits_as_of(scored_visits, as_of),
        ["premise_id"],
        [F.desc("visit_date")],
    )
    allowed_days = F.when(is_failed(), FOLLOW_UP_DAYS).otherwise(ROUTINE_DAYS)
    overdue = latest_visits.select(
        "premise_id",
        F.col("visit_date").alias("last_visit"),
        F.col("result").alias("last_result"),
        (F.datediff(F.lit(as_of), "visit_date") - allowed_days).alias("days_overdue"),
        "bucket",
    ).filter(F.col("days_overdue") > 0)
    result = F.col("last_result")
    sort_order = [
        result != CLOSED,
        result != CONDITIONAL,
        F.desc("days_overdue"),
        "premise_id",
    ]
    return number_rows(overdue, sort_order, "priority_no")


def result_rollup(visits: DataFrame) -> DataFrame:
    """Count visits, exact distinct premises and results for each month, each year and ``all``."""
    day = F.col("visit_date").cast("string")
    result = F.col("result")
    periods = F.array(F.substring(day, 1, 7), F.substring(day, 1, 4), F.lit("all"))
    return (
        visits.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.count("*").alias("visits"),
            F.count_distinct("premise_id").alias("premises"),
            F.count_if(result == PASS).alias("passed"),
            F.count_if(result == CONDITIONAL).alias("conditional"),
            F.count_if(result == CLOSED).alias("closed"),
            F.sum("critical").alias("critical"),
        )
        .withColumn(
            "failure_rate", (F.col("conditional") + F.col("closed")) / F.col("visits")
        )
    )
