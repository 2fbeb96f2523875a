"""Point-in-time lookup of the result a visitor saw when opening a place's history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platelens.functions.identity import place_key
from platelens.lookup.places import (
    count_place_variants,
    filter_by_place_variants,
    with_inspected_at,
)
from platelens.plans.ranking import running_max
from platelens.plans.staging import materialize


def result_at_click(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the row shown at each history request, and whether a newer one was undelivered.

    Instead of joining clicks to rows, each place's deliveries, inspections and clicks are unioned
    into one timeline with two running maxima: the latest-inspected row delivered so far, and the
    latest inspection that has occurred. The page was stale if the second is later than the first.
    """
    clicks = materialize(
        requests.select(
            "request_id",
            place_key("place_name", "place_address").alias("place_key"),
            F.col("clicked_at").alias("at"),
        ).distinct()
    )
    df = filter_by_place_variants(
        df, count_place_variants(df, clicks.select("place_key").distinct())
    )
    timeline = materialize(_build_place_events(with_inspected_at(df))).unionByName(
        clicks, True
    )
    as_of_df = running_max(timeline, "place_key", "at", ["shown", "last_inspected"])

    last_inspected = F.col("last_inspected")
    is_stale = F.coalesce(
        last_inspected > F.col("shown.inspected_at"), last_inspected.isNotNull()
    )
    return as_of_df.filter(F.col("request_id").isNotNull()).select(
        "request_id",
        "place_key",
        F.bitwise_not("shown.earliness").alias("shown_seq"),
        F.col("shown.result").alias("shown_outcome"),
        is_stale.alias("stale"),
    )


def _build_place_events(df: DataFrame) -> DataFrame:
    """Aggregate delivery and inspection events into one row per place and timestamp."""
    row = F.struct(
        "inspected_at", F.bitwise_not("src_seq").alias("earliness"), "result"
    )
    event_times = F.posexplode(F.array("delivered_at", "inspected_at")).alias(
        "kind", "at"
    )
    is_delivery = F.col("kind") == 0
    return (
        df.select("place_key", row.alias("row"), event_times)
        .filter(F.col("at").isNotNull())
        .groupBy("place_key", "at")
        .agg(
            F.max(F.when(is_delivery, F.col("row"))).alias("shown"),
            F.max(F.when(~is_delivery, F.col("at"))).alias("last_inspected"),
        )
    )
