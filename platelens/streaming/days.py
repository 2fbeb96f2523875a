"""Upsert a stream of deliveries into the table keyed by premise and day."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platelens.operators import cleaning
from platelens.operators.days import (
    DAY_KEY,
    truncate_to_day,
    quarter_partition,
    latest_by_premise,
    standing,
)
from platelens.plans.joins import lookup_join
from platelens.plans.ranking import first_per_key
from platelens.plans.staging import cached, materialize
from platelens.sinks.tables import KeyedTable
from platelens.streaming.increments import StreamOutput

# Stored with each row to rank it against incoming rows; null for rows that predate the stream.
_PROVENANCE_TYPES = {
    "delivered_at": "timestamp",
    "inspected_at": "timestamp",
    "src_seq": "long",
}


def days_table(spark: SparkSession, output: StreamOutput) -> KeyedTable:
    """Return the premise-day table, which is partitioned by quarter and has provenance columns."""
    keys = ["inspection_date", "premise_id"]
    return KeyedTable(spark, output.path("days"), keys, period=quarter_partition())


def quarantine_table(spark: SparkSession, output: StreamOutput) -> KeyedTable:
    """Return the table of rows quarantined for a null name or address."""
    return KeyedTable(spark, output.path("quarantine"), ["src_seq"])


def refresh_days(
    raw_feed: DataFrame,
    stored_days: DataFrame,
    output: StreamOutput,
    field_map: Mapping[str, str] | None = None,
    date_formats: Sequence[str] = (),
) -> StreamingQuery:
    """Upsert each micro-batch of a raw feed into the table, which is seeded from ``stored_days``.

    The table is the only state. An incoming row replaces the stored row only if it ranks higher,
    so late, out-of-order and replayed deliveries give the same result as merging in time order.
    The ``latest_by_premise`` view is refreshed after each merge.
    """
    table = days_table(raw_feed.sparkSession, output)
    if not table.exists():
        null_columns = {
            name: F.lit(None).cast(dtype) for name, dtype in _PROVENANCE_TYPES.items()
        }
        table.replace(
            cleaning.select_canonical_columns(stored_days).withColumns(null_columns)
        )

    def refresh_view() -> None:
        days = days_table(raw_feed.sparkSession, output).read()
        latest_by_premise(cleaning.select_canonical_columns(days))

    def upsert_batch(batch_df: DataFrame, batch_key: str) -> None:
        with cached(
            cleaning.clean_inspections(batch_df, field_map, date_formats)
        ) as inspections:
            unnamed = cleaning.select_unnamed_rows(inspections).distinct()
            quarantine_table(batch_df.sparkSession, output).merge(unnamed, batch_key)
            days = days_table(batch_df.sparkSession, output)
            days.merge(
                _select_rows_to_upsert(cleaning.drop_unnamed(inspections), days),
                batch_key,
            )
        refresh_view()

    refresh_view()
    return output.start(raw_feed, upsert_batch)


def _rank() -> Column:
    return F.struct("delivered_at", standing().alias("standing"))


def _select_rows_to_upsert(inspections: DataFrame, days: KeyedTable) -> DataFrame:
    """Return the batch's top-ranked row per key, if the key is new or it outranks the stored row.

    The scan reads only the key and provenance columns of the batch's quarter partitions, and skips
    dates that are not in the batch. Only the incoming keys are shuffled.
    """
    incoming = truncate_to_day(inspections).select(
        *cleaning.INSPECTION_COLUMNS, *_PROVENANCE_TYPES
    )
    incoming = materialize(first_per_key(incoming, DAY_KEY, [_rank().desc()]))
    stored = (
        days.read(incoming)
        .filter(_build_day_filter(incoming))
        .select(*DAY_KEY, _rank().alias("held"))
    )
    stored = lookup_join(
        stored, incoming.select(*DAY_KEY), DAY_KEY, "left_semi", spread_by="held"
    )
    joined = incoming.join(stored, list(DAY_KEY), "left")
    return joined.filter(F.col("held").isNull() | (_rank() > F.col("held"))).drop(
        "held"
    )


def _build_day_filter(df: DataFrame) -> Column:
    """Build a date filter for Parquet pushdown. The IN list is bounded at one entry per day."""
    (dates,) = df.agg(F.collect_set("inspection_date")).first()
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return F.expr(f"inspection_date IN ({date_literals})") if dates else F.lit(False)
