"""Sessionize a stream of per-keystroke search requests by visitor.

Without a watermark, Spark's session windows must rewrite every session on each trigger. Instead,
sessions are stored as mergeable intervals, so a micro-batch updates only its own visitors'
sessions. The table is partitioned by week and sessions are split at week boundaries, so a batch
reads only the weeks it touches. Split sessions are merged on read.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platelens.functions.dates import SECONDS_PER_DAY, time_bucket
from platelens.plans.joins import lookup_join
from platelens.plans.staging import materialize
from platelens.sinks.tables import DELETED_COLUMN, KeyedTable
from platelens.streaming.increments import StreamOutput, first_seen

GAP_SECONDS = 30 * 60

_SESSION_KEY = ["visitor_id", "started_at"]


def stream_search_sessions(searches: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Maintain sessions for each known visitor. A late search may extend a session or merge two."""
    requests = first_seen(
        searches.filter(F.col("visitor_id").isNotNull()), "request_id"
    )
    non_empty_search = F.when(F.col("q") != "", F.struct("typed_at", "request_id", "q"))
    request_intervals = requests.select(
        "visitor_id",
        F.col("typed_at").alias("started_at"),
        F.col("typed_at").alias("ended_at"),
        F.lit(1).cast("long").alias("requests"),
        non_empty_search.alias("last_text"),
    )
    _table(searches.sparkSession, output).create(request_intervals.schema)

    def merge_batch(batch_df: DataFrame, batch_key: str) -> None:
        table = _table(batch_df.sparkSession, output)
        table.merge(_compute_session_changes(table, batch_df), batch_key)

    return output.start(request_intervals, merge_batch)


def read_sessions(spark: SparkSession, output: StreamOutput) -> DataFrame:
    """Return all sessions, including open ones, each with its last non-empty query."""
    sessions = _sessionize(_table(spark, output).read())
    return sessions.withColumn("final_q", F.col("last_text.q")).drop("last_text")


def _table(spark: SparkSession, output: StreamOutput) -> KeyedTable:
    return KeyedTable(
        spark, output.path("sessions"), _SESSION_KEY, period=_week_partition()
    )


def _week_partition() -> Column:
    return time_bucket("started_at", 7 * SECONDS_PER_DAY)


def _compute_session_changes(table: KeyedTable, batch_df: DataFrame) -> DataFrame:
    """Return new and updated sessions, plus delete markers for sessions merged into others."""
    # Requests in the same gap-sized bucket always share a session. Pre-aggregating them bounds
    # the size of a very active visitor's window partition.
    incoming = materialize(
        _merge_intervals(batch_df, time_bucket("started_at", GAP_SECONDS))
    )
    stored = table.read(incoming)
    visitors = incoming.select("visitor_id").distinct()
    before = lookup_join(
        stored, visitors, ["visitor_id"], "left_semi", spread_by="started_at"
    )
    after = _sessionize(before.unionByName(incoming), _week_partition())

    # A session only ever gains requests, so an unchanged count means an unchanged session.
    joined = after.join(
        before.select(*_SESSION_KEY, F.col("requests").alias("had")),
        _SESSION_KEY,
        "full",
    )
    changed = joined.filter(~F.col("requests").eqNullSafe(F.col("had"))).drop("had")
    return changed.withColumn(DELETED_COLUMN, F.col("requests").isNull())


def _sessionize(intervals: DataFrame, *within: Column) -> DataFrame:
    """Merge intervals at most ``GAP_SECONDS`` apart, partitioned by visitor and ``within``."""
    window = Window.partitionBy("visitor_id", *within).orderBy("started_at", "ended_at")
    prev_end = F.max("ended_at").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_session = (
        F.unix_micros("started_at") - F.unix_micros(prev_end) > GAP_SECONDS * 1_000_000
    )
    session_id = F.struct(F.count_if("opens").over(window), *within)
    return _merge_intervals(intervals.withColumn("opens", is_new_session), session_id)


def _merge_intervals(intervals: DataFrame, group_key: Column) -> DataFrame:
    return (
        intervals.withColumn("group", group_key)
        .groupBy("visitor_id", "group")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("requests").alias("requests"),
            F.max("last_text").alias("last_text"),
        )
        .drop("group")
    )
