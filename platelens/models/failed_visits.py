"""Predict the probability that each premise fails its next visit."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platelens.functions.labels import CLOSED
from platelens.models.probability import fit_logistic_regression
from platelens.operators.visits import is_failed
from platelens.plans.staging import materialize

_HALF_LIFE_DAYS = 365
_FOLLOW_UP_DAYS = 30


def predict_failed_visits(visits: DataFrame, cutoff: date, end_date: date) -> DataFrame:
    """Predict each premise's ``risk`` of failing its first visit from ``cutoff`` through ``end_date``.

    The model is trained on snapshots taken at the same date in earlier years, whose labels are
    known. This accounts for seasonality and pending follow-ups, and avoids leaking data from the
    cutoff onward. ``next_failed`` holds the actual outcome for evaluation.
    """
    snapshots = materialize(_build_history_snapshots(visits, cutoff, end_date))
    training_df = snapshots.filter(
        (F.col("years_back") > 0) & (F.col("next_visit") < cutoff)
    )
    risk = fit_logistic_regression(training_df, _build_features(), F.col("next_failed"))
    return snapshots.filter(F.col("years_back") == 0).select(
        "premise_id",
        "past_visits",
        "past_failed",
        "next_failed",
        risk.alias("risk"),
    )


def _build_history_snapshots(
    visits: DataFrame, cutoff: date, end_date: date
) -> DataFrame:
    """Build each premise's point-in-time history and next visit at each anniversary of the cutoff."""
    visit_date = F.col("visit_date")
    failed = is_failed()
    month_offset = F.col("years_back") * -12
    age_days = F.datediff(F.add_months(F.lit(cutoff), month_offset), visit_date)
    is_past = age_days > 0
    in_horizon = (age_days <= 0) & (
        visit_date <= F.add_months(F.lit(end_date), month_offset)
    )
    decay_weight = F.when(is_past, F.pow(0.5, age_days / _HALF_LIFE_DAYS))

    def sum_log_infractions(column: str) -> Column:
        # Log-transform so that one mistyped count can't outweigh the rest of the history.
        return F.sum(F.when(is_past, F.log1p(F.greatest(column, F.lit(0))))).alias(
            column
        )

    year_offsets = F.sequence(
        F.lit(0), F.greatest(end_date.year - F.year(visit_date), F.lit(0))
    )
    return (
        visits.withColumn("years_back", F.explode(year_offsets))
        .groupBy("premise_id", "years_back")
        .agg(
            F.count_if(is_past).alias("past_visits"),
            F.count_if(is_past & failed).alias("past_failed"),
            F.count_if(is_past & (F.col("result") == CLOSED)).alias("past_closed"),
            F.sum(decay_weight).alias("fresh_visits"),
            F.sum(decay_weight * failed.cast("int")).alias("fresh_failed"),
            sum_log_infractions("critical"),
            sum_log_infractions("noncritical"),
            F.min(F.when(is_past, age_days)).alias("days_since_visit"),
            F.min(F.when(is_past & failed, age_days)).alias("days_since_failure"),
            F.min(F.when(in_horizon, visit_date)).alias("next_visit"),
            F.min_by(failed, F.when(in_horizon, visit_date)).alias("next_failed"),
        )
        .filter(F.col("past_visits") > 0)
    )


def _build_features() -> list[Column]:
    def smoothed_log_rate(numerator: str, denominator: str = "past_visits") -> Column:
        return F.log((F.col(numerator) + 0.5) / (F.col(denominator) + 3))

    days_since_visit = F.col("days_since_visit")
    last_visit_failed = days_since_visit.eqNullSafe(F.col("days_since_failure"))
    return [
        smoothed_log_rate("past_failed"),
        smoothed_log_rate("past_closed"),
        smoothed_log_rate("fresh_failed", denominator="fresh_visits"),
        smoothed_log_rate("critical"),
        smoothed_log_rate("noncritical"),
        last_visit_failed,
        last_visit_failed & (days_since_visit <= _FOLLOW_UP_DAYS),
    ]
