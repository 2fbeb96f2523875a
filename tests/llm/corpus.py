"""Helpers for building small test corpora. All text is synthetic."""

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from platelens.definitions import build_query_sql

VOCABULARY = [
    a + b + c
    for a in "bdfgklmnprst"
    for b in "aeiouéя"
    for c in ("", "n", "sto", "rrel")
]

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "row key_id key_text score predicted words node component count shard slot rank size range "
    "findings sections n_tokens ids part start weight added is_first"
).split()


def random_text(rng, num_words):
    return " ".join(rng.choices(VOCABULARY, k=num_words))


def apply_random_edits(rng, text, num_edits):
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [rng.choice(VOCABULARY)]
    return " ".join(words)


def table(spark, rows, **types):
    """Build a three-partition DataFrame from tuples, adding columns to expose name collisions."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    extra_columns = {
        name: F.lit("extra") for name in COLLIDING_COLUMN_NAMES if name not in types
    }
    return spark.createDataFrame(arrow_table).repartition(3).withColumns(extra_columns)


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text) pairs using ``table``."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def run_reference_sql(folder, table_name, query_name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(build_query_sql(query_name)).to_arrow_table()
