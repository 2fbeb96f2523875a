"""Helpers for building document keys and passing extra columns through an operator."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_COLUMNS = ("key_id", "key_text")

_MAX_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def document_key() -> dict[str, Column]:
    """Return non-null ``KEY_COLUMNS`` expressions that distinguish texts with the same id.

    Keys sort by id, with null ids last. Only duplicate rows have equal keys.
    """
    return {
        "key_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)),
        "key_text": F.xxhash64(text_or_empty()),
    }


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and the ``KEY_COLUMNS``."""
    return documents.select("doc_id", text_or_empty().alias("text")).withColumns(
        document_key()
    )


def select_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select the ``KEY_COLUMNS`` and nest each input row in a ``row`` struct to avoid name collisions."""
    key_cols = (expr.alias(name) for name, expr in document_key().items())
    return documents.select(F.struct("*").alias("row"), *key_cols)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing columns of the same name."""
    nested = df.select(F.struct("*").alias("row"), struct.alias("added"))
    added_names = nested.schema["added"].dataType.names
    retained_cols = (
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in added_names
    )
    return nested.select(*retained_cols, "added.*")
