"""Permissive readers for the published CSV files that back the lookup.

Malformed records never fail a read, and no string is treated as a null marker.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platelens.functions.csv_text import skip_header, csv_cells, csv_records
from platelens.functions.text import non_empty
from platelens.plans.joins import lookup_join
from platelens.plans.staging import compute_once
from platelens.sources.csv_records import scan_records
from platelens.sources.splits import FILE, Paths

# Case-sensitive header aliases for each lookup field, in order of preference.
PAGE_HEADERS = {
    "name": ("name", "Establishment Name"),
    "address": ("address", "Establishment Address"),
    "inspection_date": ("inspection_date", "Inspection Date"),
    "result": ("result", "Outcome"),
    "violation": ("violation", "Infraction Details", "Details"),
    "action": ("action", "Action", "Notice"),
    "severity": ("severity", "Severity", "Severity Category"),
    "code": ("code", "Infraction Code", "InfractionCode", "Code"),
}
_KNOWN_HEADERS = [header for aliases in PAGE_HEADERS.values() for header in aliases]


def _split_header_and_records(files: DataFrame) -> DataFrame:
    """Split each file into ``header`` cells and raw ``records``, defaulting to empty arrays."""
    files = compute_once(files, lines=csv_records("file_text"))
    return compute_once(
        files,
        header=F.coalesce(csv_cells(F.get("lines", 0)), F.array()),
        records=F.coalesce(skip_header("lines"), F.array()),
    )


def scan_published(files: DataFrame) -> DataFrame:
    """Count each file's header cells, records, and records with too few or too many cells."""
    cell_counts = F.transform("records", lambda record: F.array_size(csv_cells(record)))
    files = compute_once(_split_header_and_records(files), widths=cell_counts)
    expected_count = F.array_size("header")

    def count_records(predicate: Callable[[Column], Column]) -> Column:
        return F.array_size(F.filter("widths", predicate)).cast("long")

    return files.select(
        "file_id",
        expected_count.alias("header_cells"),
        F.array_size("widths").cast("long").alias("records"),
        count_records(lambda cell_count: cell_count < expected_count).alias(
            "short_records"
        ),
        count_records(lambda cell_count: cell_count > expected_count).alias(
            "long_records"
        ),
    )


def published_records(files: DataFrame) -> DataFrame:
    """Parse every record into the eight lookup fields, using each file's own header.

    ``src_seq`` is a struct of ``file_id`` and ``record_no``. ``malformed`` flags records whose
    cell count differs from the header's.
    """
    files = _with_layout(_split_header_and_records(files), "header")
    records = files.select("*", F.posexplode("records").alias("index", "record"))
    source_position = F.struct(
        "file_id", (F.col("index").cast("long") + 1).alias("record_no")
    )
    records = records.select(
        source_position.alias("src_seq"), "positions", "width", "record"
    )
    return coalesce_aliases(compute_once(records, cells=csv_cells("record")))


def read_published(spark: SparkSession, paths: Paths) -> DataFrame:
    """Parse on-disk files of any size like ``published_records``, numbering rows in path order."""
    records, files, _ = scan_records(spark, paths)
    layouts = _with_layout(files, "headers").select(FILE, "positions", "width")
    return coalesce_aliases(lookup_join(records, layouts, [FILE], spread_by="src_seq"))


def _with_layout(files: DataFrame, header_column: str) -> DataFrame:
    positions = F.transform(
        F.lit(_KNOWN_HEADERS), lambda h: F.array_position(header_column, h) - 1
    )
    return compute_once(files, positions=positions, width=F.array_size(header_column))


def coalesce_aliases(records: DataFrame) -> DataFrame:
    """Resolve each field per record to the first non-empty cell among its header aliases."""

    def get_cell(header: str) -> Column:
        position = F.col("positions")[_KNOWN_HEADERS.index(header)]
        return non_empty(F.get("cells", position.cast("int")))

    return records.select(
        "src_seq",
        *(
            F.coalesce(*map(get_cell, aliases), F.lit("")).alias(field)
            for field, aliases in PAGE_HEADERS.items()
        ),
        (F.array_size("cells") != F.col("width")).alias("malformed"),
    )
