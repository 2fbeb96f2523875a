"""Test helpers for building small tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from platelens.definitions import build_query_sql
from platelens.operators.fields import FIELDS
from platelens.session import BROADCAST_BYTES, HOT_KEY_ROWS
from platelens.sources.tables import SCHEMAS

STRESS_CONFIG = {
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_BYTES: "0",
    HOT_KEY_ROWS: "5",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "struct": pa.struct([(field, pa.string()) for field in FIELDS]),
}
_file_numbers = count()


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def feed_row(
    name="Deli", address="1 Main St", date="2025-06-01", outcome="Pass", **others
):
    """Build a feed row with valid defaults. Use ``feed`` to assign its ``src_seq``."""
    return {
        "delivered_at": parse_utc("2025-08-01 06:00"),
        "establishment_name": name,
        "establishment_address": address,
        "inspection_date": date,
        "outcome": outcome,
        **others,
    }


def feed(*rows):
    """Assign sequential ``src_seq`` values to feed rows in argument order."""
    return [{"src_seq": position, **row} for position, row in enumerate(rows, 1)]


def create_arrow_table(name, rows):
    columns = (column.split() for column in SCHEMAS[name].partition("<")[0].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_dataframe(spark, name, rows):
    """Create a DataFrame from rows using the schema of the named warehouse table."""
    return spark.createDataFrame(create_arrow_table(name, rows))


def append_table_file(folder, name, rows):
    """Atomically add a Parquet file to a warehouse table so streams never read a partial file."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(name, rows), table_dir / "_draft")
    (table_dir / "_draft").rename(table_dir / f"part-{next(_file_numbers):05d}.parquet")


def write_tables(folder, **tables):
    """Write every warehouse table and return the folder path. Omitted tables are written empty."""
    for name in SCHEMAS:
        append_table_file(folder, name, tables.get(name, []))
    return str(folder)


def load(folder, name):
    """Read a warehouse table as a list of dicts."""
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def run_reference_sql(folder, name):
    """Run the named SQL definition in DuckDB on the tables in ``folder``; return an Arrow table."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.register(
                table_name, pq.read_table(Path(folder, f"{table_name}.parquet"))
            )
        return conn.sql(build_query_sql(name)).to_arrow_table()


def collect_dicts(result):
    """Collect a DataFrame or Arrow table as a list of dicts."""
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as a list of tuples, preserving row order."""
    return [
        tuple(row.values()) for row in collect_dicts(df.select(*columns or df.columns))
    ]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return float(f"{value:.12g}") if isinstance(value, float) else value


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts are equal as multisets, including column names and order."""
    row_counts = [
        Counter(
            tuple((name, _normalize_value(value)) for name, value in row.items())
            for row in rows
        )
        for rows in (actual, expected)
    ]
    extra = sorted(row_counts[0] - row_counts[1], key=repr)
    missing = sorted(row_counts[1] - row_counts[0], key=repr)
    assert not extra and not missing, (
        f"{len(extra)} surplus rows, such as {extra[:2]}; "
        f"{len(missing)} missing rows, such as {missing[:2]}"
    )


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
