"""Mappings from premise ids to place keys and licences."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platelens.functions.identity import premise_id
from platelens.functions.risk import worst_bucket
from platelens.lookup.places import with_place_key
from platelens.operators import scoring
from platelens.operators.cleaning import drop_unnamed
from platelens.operators.visits import select_visit_rows
from platelens.plans.ranking import first_per_key
from platelens.plans.staging import materialize


def identity_crosswalk(inspections: DataFrame) -> DataFrame:
    """Return each co-occurring premise id and place key, with the cardinality in both directions.

    Rows are pre-aggregated by name and address, so window partitions scale with a business's
    variants rather than its rows.
    """
    variants = drop_unnamed(inspections, drop_empty=True).groupBy(
        "premise_id", "name", "address"
    )
    return (
        with_place_key(variants.count())
        .groupBy("premise_id", "place_key")
        .agg(F.sum("count").alias("row_count"))
        .withColumn(
            "places_of_premise", F.count("*").over(Window.partitionBy("premise_id"))
        )
        .withColumn(
            "premises_of_place", F.count("*").over(Window.partitionBy("place_key"))
        )
    )


def scored_places(typed_feed: DataFrame, as_of: datetime) -> DataFrame:
    """Return each place in a typed feed with the worst score and bucket among its premises.

    Both keys derive from the name and address, so the feed is scanned once and aggregated by
    name and address variant. A variant counts toward a premise only if it has a dated row.
    """
    variants = typed_feed.groupBy("name", "address").agg(
        F.max(scoring.recency(typed_feed)).alias("recency"),
        *scoring.counter_aggregates(scoring.is_recent(as_of)),
    )
    variants = materialize(
        variants.withColumn("premise_id", premise_id("name", "address"))
    )
    scores = scoring.with_score(
        variants.groupBy("premise_id").agg(*scoring.sum_counters())
    )

    def null_if_undated(column: str) -> Column:
        return F.when(F.isnotnull("recency.inspection_date"), F.col(column))

    latest = F.max_by(F.struct("name", "address"), "recency")
    return (
        with_place_key(drop_unnamed(variants, drop_empty=True))
        .join(scores.select("premise_id", "score", "bucket"), "premise_id")
        .groupBy("place_key")
        .agg(
            latest["name"].alias("name"),
            latest["address"].alias("address"),
            F.count_distinct(null_if_undated("premise_id")).alias("premises"),
            F.min(null_if_undated("score")).alias("lowest_score"),
            worst_bucket(null_if_undated("bucket")).alias("worst_bucket"),
        )
    )


def establishment_history(inspections: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the names and addresses each licence traded under.

    Rows are first deduplicated to one per licence and day, which bounds each window partition by
    the number of calendar days.
    """
    licence_column = "establishment_id"
    licensed_visits = select_visit_rows(inspections).filter(F.col(licence_column) != "")
    daily_visits = first_per_key(
        licensed_visits,
        [licence_column, "visit_date"],
        [F.desc("inspection_date"), "src_seq"],
    )
    date_window = Window.partitionBy(licence_column).orderBy("visit_date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = daily_visits.withColumns(
        {
            "continues": F.col("premise_id").eqNullSafe(
                F.lag("premise_id").over(date_window)
            ),
            "days_left": F.count("*").over(unbounded_window)
            - F.row_number().over(date_window)
            + 1,
        }
    )
    return flagged.filter(~F.col("continues")).select(
        licence_column,
        F.row_number().over(date_window).alias("spell_no"),
        "premise_id",
        "name",
        "address",
        F.col("visit_date").alias("valid_from"),
        F.lead("visit_date").over(date_window).alias("valid_to"),
        (F.col("days_left") - F.lead("days_left", 1, 0).over(date_window)).alias(
            "visit_days"
        ),
    )
