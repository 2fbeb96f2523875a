"""Helpers for controlling materialization, caching and parallelism."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from platelens.functions.numbers import total
from platelens.session import get_checkpoint_folder, get_shuffle_partitions

_FIELD_BYTES = 16
_ROWS_PER_TASK = 1000


class Measured(NamedTuple):
    """A materialized DataFrame with its row count and estimated size in bytes."""

    table: DataFrame
    rows: int
    size_bytes: int

    def renamed(self, *columns: str) -> "Measured":
        """Return a copy with the columns renamed by position."""
        return self._replace(table=self.table.toDF(*columns))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, so it survives executor loss."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_measure(rows: DataFrame) -> Measured:
    """Materialize a DataFrame, collecting its row count and estimated size in the same pass."""
    row_bytes = F.lit(_FIELD_BYTES * len(rows.columns)).cast("long")
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += F.zeroifnull(F.octet_length(F.to_json(field.name))) * 4
    observation = Observation()
    table = materialize(
        rows.observe(
            observation,
            F.count("*").alias("rows"),
            total(row_bytes).alias("size_bytes"),
        )
    )
    return Measured(table, **observation.get)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context, and unpersist it on exit.

    Lineage is preserved, so partitions on a lost executor are recomputed.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, ensuring that expensive expressions are evaluated only once.

    The optimizer copies a projected expression into each filter pushed down past it, and may
    inline it in the body of an array function. It does neither with the output of a generator.
    """
    fields = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_cols, F.inline(F.array(fields)))


def spread(measured: Measured, *keys: str) -> DataFrame:
    """Repartition based on row count, ahead of a step that explodes rows or is expensive per row.

    Adaptive query execution sizes partitions by input bytes and would give such a step too few.
    """
    max_partitions = get_shuffle_partitions(measured.table.sparkSession)
    return measured.table.repartition(
        min(measured.rows // _ROWS_PER_TASK + 1, max_partitions), *keys
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
