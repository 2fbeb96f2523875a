"""Forecast weekly visit counts by result."""

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platelens.operators.visits import VISIT_RESULTS
from platelens.plans.staging import materialize

BASELINE_WEEKS = 52

_WEEKS_PER_YEAR = 365.25 / 7
_HARMONICS = (1, 2)

# A week below this fraction of its year's mean visits is treated as partially covered by the feed.
_MIN_COVERAGE_RATIO = 0.25


def forecast_weekly_visits(
    visits: DataFrame, first_week: date, horizon_weeks: int = 12
) -> DataFrame:
    """Forecast ``horizon_weeks`` weeks starting on ``first_week``, with actuals and a baseline.

    The baseline is the mean of the previous year. The model trains on all weeks before
    ``first_week`` to estimate each result's relative seasonal deviation from its yearly mean, and
    scales the baseline accordingly. Ridge regression shrinks uncertain seasonal effects toward
    zero. Weeks and years are weighted by feed coverage, so a few mistyped dates have little effect.
    """
    week = F.col("week")
    actual = F.col("actual")
    covered = F.col("covered")
    result_window = Window.partitionBy("result")
    year_window = Window.partitionBy("result", F.floor(week / BASELINE_WEEKS))
    last_year_actual = F.when(week.between(-BASELINE_WEEKS, -1), actual)
    coverage_threshold = (
        F.sum("all_results").over(year_window) / BASELINE_WEEKS * _MIN_COVERAGE_RATIO
    )
    coverage = F.least(
        F.zeroifnull(F.try_divide("all_results", coverage_threshold)), F.lit(1)
    )
    series = materialize(
        _count_weekly_visits(visits, first_week, horizon_weeks)
        .withColumn("covered", coverage)
        .withColumns(
            {
                "baseline": F.avg(last_year_actual).over(result_window),
                "year_mean": F.try_divide(
                    F.sum(actual).over(year_window), F.sum(covered).over(year_window)
                ),
                "weight": covered * F.sum(covered).over(year_window) / BASELINE_WEEKS,
                "features": array_to_vector(F.array(*_seasonal_features())),
            }
        )
    )
    training = series.filter((week < 0) & (F.col("year_mean") > 0) & (covered > 0))
    training = training.withColumn("label", actual / F.col("year_mean") - 1)
    if not training.agg(F.max("label") > F.min("label")).first()[0]:
        predictions = series.withColumn("prediction", F.lit(0.0))
    else:
        estimator = LinearRegression(
            regParam=0.05, fitIntercept=False, solver="normal", weightCol="weight"
        )
        predictions = estimator.fit(training).transform(series)
    return predictions.filter(week >= 0).select(
        F.date_add(F.lit(first_week), week.cast("int") * 7).alias("week_start"),
        "result",
        "actual",
        "baseline",
        (F.col("baseline") * F.greatest(1 + F.col("prediction"), F.lit(0))).alias(
            "forecast"
        ),
    )


def _count_weekly_visits(
    visits: DataFrame, first_week: date, horizon_weeks: int
) -> DataFrame:
    """Count visits by week and result, zero-filling the baseline year and the forecast horizon.

    Week 0 is the first forecast week. ``all_results`` is the week's total.
    """
    week = F.floor(F.datediff("visit_date", F.lit(first_week)) / 7).alias("week")
    calendar = visits.sparkSession.range(
        -BASELINE_WEEKS, horizon_weeks, numPartitions=1
    ).toDF("week")
    counts = F.array(
        *(F.count_if(F.col("result") == result) for result in VISIT_RESULTS)
    )
    counts_by_result = F.map_from_arrays(F.lit(list(VISIT_RESULTS)), counts)
    return (
        visits.select(week, "result")
        .filter(F.col("week") < horizon_weeks)
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("week")
        .agg(
            F.count("result").alias("all_results"), counts_by_result.alias("by_result")
        )
        .select("week", "all_results", F.explode("by_result").alias("result", "actual"))
    )


def _seasonal_features() -> list[Column]:
    """Return Fourier terms for yearly seasonality, with a separate set for each result."""
    angle = F.col("week") * (2 * math.pi / _WEEKS_PER_YEAR)
    fourier_terms = [
        trig_fn(angle * harmonic)
        for harmonic in _HARMONICS
        for trig_fn in (F.sin, F.cos)
    ]
    indicators = [
        (F.col("result") == result).cast("double") for result in VISIT_RESULTS
    ]
    return [term * indicator for indicator in indicators for term in fourier_terms]
