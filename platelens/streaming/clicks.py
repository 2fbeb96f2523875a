"""Attribute each history click to the search that led to it, across two streams.

Spark's stream-stream outer join requires a watermark and cannot update rows it has emitted.
Instead, both streams are merged into one event log, and each micro-batch relinks the clicks it
could affect. The log and links are partitioned by week, so a batch reads only the weeks it touches.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platelens.functions.dates import SECONDS_PER_DAY, time_bucket
from platelens.plans.joins import lookup_join
from platelens.plans.staging import materialize
from platelens.sinks.tables import KeyedTable
from platelens.streaming.increments import StreamOutput

LOOK_BACK_SECONDS = 10 * 60


def stream_search_clicks(
    searches: DataFrame, clicks: DataFrame, output: StreamOutput
) -> StreamingQuery:
    """Link each click to its visitor's latest non-empty search in the preceding ten minutes."""
    events = bucket_events(searches, clicks)
    _links_table(events.sparkSession, output).create(link_clicks(events).schema)

    def update_links(batch_df: DataFrame, batch_key: str) -> None:
        batch_df = materialize(batch_df.distinct())
        log = _events_table(batch_df.sparkSession, output)
        log.merge(batch_df, batch_key)
        join_keys = batch_df.select("lane").distinct()
        affected = lookup_join(
            log.read(batch_df), join_keys, ["lane"], "left_semi", spread_by="at"
        )
        _links_table(batch_df.sparkSession, output).merge(
            link_clicks(affected), batch_key
        )

    return output.start(events, update_links)


def read_links(spark: SparkSession, output: StreamOutput) -> DataFrame:
    """Return every processed click with its linked search, or nulls if it has none."""
    return _links_table(spark, output).read().drop("slot")


def _links_table(spark: SparkSession, output: StreamOutput) -> KeyedTable:
    return KeyedTable(
        spark, output.path("links"), ["slot", "request_id"], period=_week_partition()
    )


def _events_table(spark: SparkSession, output: StreamOutput) -> KeyedTable:
    keys = ["slot", "is_search", "request_id"]
    return KeyedTable(spark, output.path("events"), keys, period=_week_partition())


def _week_partition() -> Column:
    return F.floor(F.col("slot") * LOOK_BACK_SECONDS / (7 * SECONDS_PER_DAY))


def bucket_events(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """Union clicks with valid searches and add ``lane``, a hash of the visitor and time bucket.

    Each search is also copied into the next bucket, so a click shares its ``lane`` with every
    search it could link to.
    """
    bucket = time_bucket("at", LOOK_BACK_SECONDS)
    searches = (
        searches.filter(F.col("visitor_id").isNotNull() & (F.col("q") != ""))
        .select("request_id", "visitor_id", F.col("typed_at").alias("at"), "q")
        .withColumn("slot", F.explode(F.array(bucket, bucket + 1)))
    )
    clicks = clicks.select("request_id", "visitor_id", F.col("clicked_at").alias("at"))
    events = searches.unionByName(
        clicks.withColumn("slot", bucket), allowMissingColumns=True
    )
    join_key = F.xxhash64("visitor_id", "slot")
    return events.withColumns({"lane": join_key, "is_search": F.col("q").isNotNull()})


def link_clicks(events: DataFrame) -> DataFrame:
    """Match each click to the latest search in its look-back window using a running maximum.

    ``events`` must contain all of the ``bucket_events`` rows for each ``lane`` it includes.
    """
    is_search = F.col("is_search")
    window = Window.partitionBy("visitor_id", "slot").orderBy("at")
    latest_search = F.max(F.when(is_search, F.struct("at", "request_id", "q"))).over(
        window
    )
    elapsed_micros = F.unix_micros("at") - F.unix_micros("latest.at")
    search = F.when(elapsed_micros <= LOOK_BACK_SECONDS * 1_000_000, F.col("latest"))
    return (
        events.distinct()
        .withColumn("latest", latest_search)
        .filter(~is_search)
        .select(
            "request_id",
            search["request_id"].alias("search_id"),
            search["q"].alias("q"),
            search["at"].alias("typed_at"),
            "slot",
        )
    )
