"""Profile the raw feed and identify the rows that cleaning would affect."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platelens.functions import labels
from platelens.functions.dates import timestamp_literal, to_instant
from platelens.functions.identity import content_digest
from platelens.functions.numbers import to_number, total
from platelens.functions.text import is_blank, null_to_empty
from platelens.operators.fields import FIELDS
from platelens.plans.staging import compute_once

# Expected status for each result. Any other result maps to ``none``.
_EXPECTED_STATUS = {labels.PASS: "ok", labels.CONDITIONAL: "warn", labels.CLOSED: "bad"}


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact null, blank and distinct counts, max length and mode for each text column.

    All columns share one scan, and value counts are partially aggregated before the shuffle.
    """
    frequencies = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero count for each column, so that empty input still produces one row per column.
    zero_counts = df.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(columns))), F.lit(None).cast("string"), "id"
    )
    value, count = F.col("value"), F.col("count")
    non_null_count = F.when(value.isNotNull(), count)
    frequency_order = F.when(value.isNotNull(), F.struct(-count, value))
    return (
        frequencies.union(zero_counts)
        .groupBy("column_name")
        .agg(
            total(F.when(value.isNull(), count)).alias("nulls"),
            total(F.when(is_blank(value), non_null_count)).alias("blanks"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            F.min_by(value, frequency_order).alias("top_value"),
            F.zeroifnull(F.max(non_null_count)).alias("top_count"),
        )
    )


def _is_invalid_count(column: str) -> Column:
    number = to_number(column)
    return (null_to_empty(column) != "") & ~F.coalesce(
        (number >= 0) & (number % 1 == 0), F.lit(False)
    )


def _build_quality_checks(as_of: datetime) -> Mapping[str, Column]:
    timestamp = F.col("_instant")
    return {
        "bad_date": timestamp.isNull(),
        "future_date": timestamp > timestamp_literal(as_of),
        "no_name": is_blank("establishment_name"),
        "no_address": is_blank("establishment_address"),
        "unknown_result": ~labels.is_known_outcome("outcome"),
        "bad_count": (
            _is_invalid_count("critical_infractions")
            | _is_invalid_count("noncritical_infractions")
        ),
        "no_point": to_number("latitude").isNull() | to_number("longitude").isNull(),
    }


def faulty_rows(feed: DataFrame, as_of: datetime) -> DataFrame:
    """Return the raw rows that the build would drop, default or alter, with their failed checks."""
    failures = [
        F.when(condition, name)
        for name, condition in _build_quality_checks(as_of).items()
    ]
    parsed = compute_once(feed, _instant=to_instant("inspection_date"))
    invalid_df = compute_once(parsed, faults=F.concat_ws(",", *failures)).filter(
        F.col("faults") != ""
    )
    return invalid_df.select(*feed.columns, F.split("faults", ",").alias("faults"))


def source_field_quality(records: DataFrame) -> DataFrame:
    """Count blank and unusable values in conformed records, per source and field.

    A value is unusable if it is present but cannot be parsed as the date, number, count or known
    result that its field requires.
    """
    is_unusable = {
        "lat": to_number("lat").isNull(),
        "lon": to_number("lon").isNull(),
        "inspection_date": to_instant("inspection_date").isNull(),
        "result": ~labels.is_known_outcome("result"),
        "critical_cnt": _is_invalid_count("critical_cnt"),
        "noncritical_cnt": _is_invalid_count("noncritical_cnt"),
    }
    states = {
        field: F.when(is_blank(field), "blank").when(
            F.lit(is_unusable.get(field, False)), "bad"
        )
        for field in FIELDS
    }
    # State combinations have low cardinality, so aggregate before unpivoting.
    combinations = compute_once(records, **states).groupBy("source_id", *FIELDS).count()
    state, count = F.col("state"), F.col("count")
    return (
        combinations.unpivot(["source_id", "count"], list(FIELDS), "field", "state")
        .groupBy("source_id", "field")
        .agg(
            F.sum(count).alias("records"),
            total(F.when(state == "blank", count)).alias("blank"),
            total(F.when(state == "bad", count)).alias("unusable"),
        )
    )


def duplicate_rows(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per group of duplicates on ``columns``, with counts and delivery times.

    Only row digests are shuffled, after partial aggregation within each task.
    """
    per_delivery = feed.groupBy(
        content_digest(columns).alias("digest"), "delivered_at"
    ).agg(F.min("src_seq").alias("first_seq"), F.count("*").alias("copies"))
    groups = per_delivery.groupBy("digest").agg(
        F.min("first_seq").alias("first_seq"),
        F.sum("copies").alias("copies"),
        F.count("*").alias("deliveries"),
        F.min("delivered_at").alias("first_delivered"),
        F.max("delivered_at").alias("last_delivered"),
    )
    return groups.filter(F.col("copies") > 1).drop("digest")


def result_label_audit(conformed: DataFrame) -> DataFrame:
    """Return each raw outcome with its scored result, displayed status and whether they agree."""
    result = F.col("result")
    expected_status = F.coalesce(
        *(
            F.when(result == label, status)
            for label, status in _EXPECTED_STATUS.items()
        ),
        F.lit("none"),
    )
    return (
        conformed.groupBy(null_to_empty(result).alias("outcome"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("result", labels.canonical_result("outcome"))
        .withColumn("status", labels.status_class("outcome"))
        .withColumn("agrees", F.col("status") == expected_status)
    )
