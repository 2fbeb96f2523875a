"""GeoJSON output, sharded into FeatureCollection files of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platelens.session import get_shuffle_partitions

SHARD_BYTES = 4 << 20

# Target features per hash bucket, so that a small export does not produce many small files.
_FEATURES_PER_BUCKET = 2000

COLLECTION_SCHEMA = """
    type string,
    features array<struct<
        type: string,
        geometry: struct<type: string, coordinates: array<double>>,
        properties: struct<
            premise_id: string, name: string, address: string,
            latest_result: string, latest_date: string, score: double, bucket: string,
            counts_12mo: struct<
                closed: bigint, conditional: bigint, critical: bigint, noncritical: bigint
            >,
            violation: string, action: string, severity: string, code: string,
            inspection_rows: bigint
        >
    >>
"""


def write_features(
    features: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Append the ``feature`` column to ``path``, writing one FeatureCollection per file.

    Features are hashed into buckets (the ``lane`` column), and each bucket starts a new shard when
    its cumulative size crosses a multiple of ``shard_bytes``. A shard therefore exceeds that size
    by at most one feature, and only one shuffle is needed. ``features`` is also counted, so it
    should be materialized to avoid recomputation.
    """
    feature = F.col("feature")
    premise_id = feature["properties"]["premise_id"]
    num_buckets = min(
        get_shuffle_partitions(features.sparkSession),
        features.count() // _FEATURES_PER_BUCKET + 1,
    )
    feature_bytes = (
        F.octet_length(F.to_json(feature, {"ignoreNullFields": "false"})) + 1
    )
    cumulative_window = (
        Window.partitionBy(*partition_by, "lane")
        .orderBy(premise_id)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    collections = (
        features.withColumn(
            "lane", F.pmod(F.xxhash64(premise_id), F.lit(num_buckets)).cast("int")
        )
        .repartitionById(num_buckets, "lane")
        .withColumn(
            "shard", F.floor(F.sum(feature_bytes).over(cumulative_window) / shard_bytes)
        )
        .groupBy(*partition_by, "lane", "shard")
        .agg(F.collect_list(feature).alias("features"))
        .select(*partition_by, F.lit("FeatureCollection").alias("type"), "features")
    )
    writer = collections.write.mode("append").partitionBy(*partition_by)
    writer.options(maxRecordsPerFile=1, ignoreNullFields=False).json(path)


def read_features(
    spark: SparkSession, path: str, extra: Sequence[str] = ()
) -> DataFrame:
    """Read an export as one flat row per feature, including the optional ``extra`` properties."""
    collections = spark.read.schema(COLLECTION_SCHEMA).json(path, mode="FAILFAST")
    return flatten_features(collections, extra=extra)


def flatten_features(
    collections: DataFrame, keep_columns: Sequence[str] = (), extra: Sequence[str] = ()
) -> DataFrame:
    """Flatten ``COLLECTION_SCHEMA`` rows to one row per feature, retaining ``keep_columns``."""
    leading_fields = (
        "name",
        "address",
        "latest_result",
        "latest_date",
        "score",
        "bucket",
    )
    trailing_fields = ("violation", "action", "severity", "code", *extra)
    return collections.select(*keep_columns, F.inline("features")).select(
        *keep_columns,
        "properties.premise_id",
        F.col("geometry.type").alias("geometry_type"),
        F.get("geometry.coordinates", 0).alias("lon"),
        F.get("geometry.coordinates", 1).alias("lat"),
        *(
            f"properties.{name}"
            for name in (*leading_fields, "counts_12mo.*", *trailing_fields)
        ),
    )
