"""CSV exports in the full and slim published layouts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platelens.operators.cleaning import INSPECTION_COLUMNS
from platelens.session import get_shuffle_partitions
from platelens.sources.splits import in_fixed_splits, split_sizes, with_source_order

# Plain RFC 4180 output. Spark's defaults would trim values, escape with a backslash and quote ''.
_WRITE_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ssxxx",
}
_READ_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "lineSep": "\n"}

_EXPORT_SCHEMA = ", ".join(
    f"{column} {'bigint' if column.endswith('_cnt') else 'string'}"
    for column in INSPECTION_COLUMNS
)

# Spark pads part file numbers to five digits, so any more files would not sort correctly by name.
_MAX_SORTED_FILES = 100_000


def sort_for_export(
    inspections: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Sort cleaned rows by premise, newest first, so that file name order matches row order."""
    sort_columns = [*partition_by, "premise_id", F.desc("inspection_date"), "src_seq"]
    if get_shuffle_partitions(inspections.sparkSession) <= _MAX_SORTED_FILES:
        return inspections.orderBy(*sort_columns)
    return inspections.repartitionByRange(
        _MAX_SORTED_FILES, *sort_columns
    ).sortWithinPartitions(*sort_columns)


def write_inspections(
    inspections: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Append cleaned inspections to ``path`` as sorted, eleven-column CSV files."""
    sorted_df = sort_for_export(inspections, partition_by).select(
        *partition_by, *INSPECTION_COLUMNS
    )
    sorted_df.write.mode("append").partitionBy(*partition_by).options(
        **_WRITE_OPTIONS
    ).csv(path)


def write_slim(slim: DataFrame, path: str) -> None:
    """Write the four-column CSV to a new directory without a shuffle."""
    slim.write.options(**_WRITE_OPTIONS).csv(path)


def read_inspections(
    spark: SparkSession, path: str, row_number: str | None = None
) -> DataFrame:
    """Read an eleven-column export, filling null strings with ``''``.

    If ``row_number`` is set, add a column of that name numbering the rows in file name order.
    """
    df = spark.read.schema(_EXPORT_SCHEMA).options(**_READ_OPTIONS).csv(path)
    if row_number:
        df = in_fixed_splits(df)
        numbered_df = with_source_order(df, split_sizes(df), row_number)
        df = numbered_df.select(row_number, *INSPECTION_COLUMNS)
    return df.fillna("")
