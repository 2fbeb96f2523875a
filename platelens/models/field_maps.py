"""Suggest field mappings for unmapped columns based on their cell values."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platelens.models.words import words
from platelens.operators.fields import FIELDS, REQUIRED_FIELDS
from platelens.plans.ranking import first_per_key
from platelens.plans.staging import materialize
from platelens.sources.landed import MISSING_FIELDS, OK

MIN_CONFIDENCE = 0.5

_NUM_HASH_FEATURES = 1 << 16
_COLUMN_KEY = ["source_id", "header"]


def suggest_field_map(
    validated_files: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Suggest headers for the unmapped fields of files that were rejected for missing fields.

    A Naive Bayes classifier is trained on word and shape features from all mapped columns. An
    unmapped column's ``confidence`` for a field is the mean probability over its cells. Each column
    is matched to its most likely unmapped field, then each field keeps its most likely column.
    ``required`` flags the mappings without which the files would still be rejected.
    """
    cells = materialize(_count_distinct_cells(validated_files))
    labelled = cells.filter(F.col("field").isNotNull())
    # Safe to collect: one row per logical field, so thirteen at most.
    field_counts = dict(labelled.groupBy("field").sum("count").collect())
    fields = sorted(field_counts)

    unlabelled = _with_features(cells.filter(F.col("field").isNull()))
    if fields:
        model = NaiveBayes(weightCol="weight", smoothing=0.01).fit(
            _build_weighted_examples(labelled, field_counts)
        )
        unlabelled = model.transform(unlabelled).withColumn(
            "odds", vector_to_array("probability")
        )
    else:
        unlabelled = unlabelled.withColumn("odds", F.array().cast("array<double>"))

    count = F.col("count")
    field_probs = F.map_from_arrays(F.lit(fields).cast("array<string>"), "odds")
    scored = (
        unlabelled.select(
            *_COLUMN_KEY,
            "free",
            count,
            F.explode(field_probs).alias("field", "probability")
        )
        .filter(F.array_contains("free", F.col("field")))
        .groupBy(*_COLUMN_KEY, "field")
        .agg(
            (F.sum(count * F.col("probability")) / F.sum(count)).alias("confidence"),
            F.sum(count).alias("cells"),
        )
        .filter(F.col("confidence") >= min_confidence)
    )
    best_per_column = first_per_key(
        scored, _COLUMN_KEY, [F.desc("confidence"), "field"]
    )
    suggestions = first_per_key(
        best_per_column, ["source_id", "field"], [F.desc("confidence"), "header"]
    )
    return suggestions.select(
        "source_id",
        "field",
        F.col("header").alias("suggested_header"),
        F.col("field").isin(*REQUIRED_FIELDS).alias("required"),
        F.round("confidence", 6).alias("confidence"),
        "cells",
    )


def _count_distinct_cells(validated_files: DataFrame) -> DataFrame:
    """Count each non-empty cell value in mapped columns and in rejected files' unmapped columns.

    Mapped cells carry their ``field``. Unmapped cells carry their source, their header and the
    file's unmapped fields (``free``).
    """
    field_names = F.lit(list(FIELDS))
    unmapped_fields = F.filter(
        field_names, lambda _, index: F.col("bound")[index].isNull()
    )
    files = validated_files.filter(F.col("status").isin(OK, MISSING_FIELDS)).withColumn(
        "free", unmapped_fields
    )
    records = files.select("*", F.explode("records").alias("cells"))
    cells = records.select("*", F.posexplode("clean_headers").alias("column", "header"))
    position = F.array_position("bound", F.col("header")).cast("int")
    cells = cells.withColumns(
        {"cell": F.get("cells", "column"), "field": F.get(field_names, position - 1)}
    )
    is_unmapped = F.col("field").isNull()
    context_columns = [
        F.when(is_unmapped, F.col(name)).alias(name) for name in (*_COLUMN_KEY, "free")
    ]
    # A field map cannot reference an empty header.
    is_mappable = (F.col("status") == MISSING_FIELDS) & (F.col("header") != "")
    is_eligible = (F.col("cell") != "") & (~is_unmapped | is_mappable)
    return cells.filter(is_eligible).groupBy("field", "cell", *context_columns).count()


def _build_weighted_examples(
    labelled: DataFrame, field_counts: dict[str, int]
) -> DataFrame:
    """Build class-balanced examples, since a field few publishers send is no less likely here."""
    fields = sorted(field_counts)
    label = (F.array_position(F.lit(fields), F.col("field")) - 1).cast("int")
    class_weights = F.lit(
        [min(field_counts.values()) / field_counts[field] for field in fields]
    )
    weighted = labelled.withColumns(
        {"label": label, "weight": F.col("count") * F.get(class_weights, label)}
    )
    return _with_features(weighted)


def _with_features(cells: DataFrame) -> DataFrame:
    terms = cells.withColumn(
        "terms", F.concat(words("cell"), F.array(*_shape_features(F.col("cell"))))
    )
    hasher = HashingTF(numFeatures=_NUM_HASH_FEATURES, binary=True, inputCol="terms")
    return hasher.setOutputCol("features").transform(terms)


def _shape_features(cell: Column) -> list[Column]:
    """Return word-shape features: ``12 Elm St`` has the shapes ``99 a a`` and ``9 a a``."""
    shape = F.regexp_replace(
        F.regexp_replace(cell, r"[\p{L}\p{M}]++", "a"), r"\p{N}", "9"
    )
    short_shape = F.regexp_replace(shape, "9++", "9")
    return [F.concat(F.lit("digits:"), shape), F.concat(F.lit("outline:"), short_shape)]
