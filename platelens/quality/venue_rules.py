"""Validation rules for the published venue GeoJSON, reported as a table of violations.

External documents are validated as JSON. Venues built by this library are validated as typed
columns, before they are written.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StringType

from platelens.errors import ValidationError
from platelens.functions import json_text
from platelens.functions.reuse import reusable
from platelens.operators.scoring import PUBLISHED_COUNTS
from platelens.plans.staging import compute_once, materialize

# Required string properties of every feature.
TEXT_PROPERTIES = (
    "premise_id",
    "name",
    "address",
    "latest_result",
    "latest_date",
    "bucket",
)

_PROPERTY_TYPES = {
    **dict.fromkeys(TEXT_PROPERTIES, StringType),
    "score": NumericType,
    **{f"counts_12mo.{name}": IntegralType for name in PUBLISHED_COUNTS},
}
_MAX_ERROR_EXAMPLES = 5


def validate_features(features: DataFrame) -> DataFrame:
    """Materialize ``to_geojson_features`` output and raise ``ValidationError`` on any violation."""
    features = materialize(features)
    examples = (
        venue_violations(features)
        .orderBy("premise_id", "path")
        .take(_MAX_ERROR_EXAMPLES)
    )
    if examples:
        details = "; ".join(
            f"{row.premise_id}: {row.path} is {row.problem}" for row in examples
        )
        raise ValidationError(
            f"venues break the published rules, for example {details}"
        )
    return features


def venue_violations(features: DataFrame) -> DataFrame:
    """Return one row per null or mistyped property in ``to_geojson_features`` output."""
    properties = features.select(
        *(f"feature.properties.{path}" for path in _PROPERTY_TYPES)
    )
    rules = {}
    for (path, expected_type), field in zip(_PROPERTY_TYPES.items(), properties.schema):
        is_mistyped = F.lit(not isinstance(field.dataType, expected_type))
        rules[f"properties.{path}"] = F.when(
            is_mistyped | F.isnull(field.name), "invalid"
        )
    # Building the error map is expensive, so filter out valid venues first.
    invalid_df = properties.filter(F.coalesce(*rules.values()).isNotNull())
    return invalid_df.select(
        "premise_id", F.explode(_build_error_map(rules)).alias("path", "problem")
    )


def find_document_violations(documents: DataFrame) -> DataFrame:
    """Return all violations in each ``document_text``. ``feature_no`` is 0 for document errors.

    Children of a missing or invalid member are not reported. To parse each document only once, a
    null placeholder is prepended to its features, and that row carries the document-level errors.
    """
    root = json_text.document_members("document_text", "type", "features")
    df = compute_once(documents, members=root)
    df = compute_once(
        df, features=json_text.elements(_get_member("members", "features"))
    )
    df = compute_once(df, own=_document_errors())

    elements = F.array_prepend(F.coalesce("features", F.array()), None)
    df = df.select(
        "document_id", "own", F.posexplode(elements).alias("feature_no", "feature")
    )
    levels = {
        "members": (F.col("feature"), "type", "geometry", "properties"),
        "properties": (
            _get_member("members", "properties"),
            *TEXT_PROPERTIES,
            "score",
            "counts_12mo",
        ),
        "counts": (_get_member("properties", "counts_12mo"), *PUBLISHED_COUNTS),
    }
    for level, member_args in levels.items():
        df = compute_once(df, **{level: json_text.members(*member_args)})
    feature_no = F.col("feature_no")
    errors = F.when(feature_no == 0, F.col("own")).otherwise(_feature_errors())
    return df.select(
        "document_id",
        feature_no.cast("long"),
        F.explode(errors).alias("path", "problem"),
    )


@reusable
def _document_errors() -> Column:
    features_rule = _check_member(
        "members", "features", lambda _: F.isnotnull("features")
    )
    return _build_error_map(
        {**_root_rules("FeatureCollection"), "features": features_rule}
    )


@reusable
def _feature_errors() -> Column:
    rules = _root_rules("Feature")
    rules["geometry"] = _check_member("members", "geometry", _is_geometry)
    rules["properties"] = _check_member(
        "members", "properties", lambda _: F.isnotnull("properties")
    )
    for name in TEXT_PROPERTIES:
        rules[f"properties.{name}"] = _check_member(
            "properties", name, json_text.is_string
        )
    rules["properties.score"] = _check_member(
        "properties", "score", json_text.is_number
    )
    counts_path = "properties.counts_12mo"
    rules[counts_path] = _check_member(
        "properties", "counts_12mo", lambda _: F.isnotnull("counts"), False
    )
    for name in PUBLISHED_COUNTS:
        rules[f"{counts_path}.{name}"] = _check_member(
            "counts", name, json_text.is_whole_number, False
        )
    return _build_error_map(rules)


def _root_rules(type_name: str) -> dict[str, Column]:
    return {
        "$": F.when(F.col("members").isNull(), "invalid"),
        "type": _check_member(
            "members", "type", lambda value: json_text.is_word(value, type_name)
        ),
    }


def _is_geometry(value: Column) -> Column:
    return json_text.is_null(value) | json_text.is_object(value)


def _get_member(parent_col: str, name: str) -> Column:
    return json_text.member(F.col(parent_col), name)


def _check_member(
    parent_col: str,
    name: str,
    is_valid: Callable[[Column], Column],
    required: bool = True,
) -> Column:
    """Return the error for a member, or null if it is valid or ``parent_col`` is not an object."""
    value = _get_member(parent_col, name)
    error = F.when(value.isNull(), "missing" if required else None)
    return F.when(
        F.col(parent_col).isNotNull(), error.when(~is_valid(value), "invalid")
    )


def _build_error_map(rules: Mapping[str, Column]) -> Column:
    """Build a map from JSON path to error, omitting valid paths."""
    errors = F.map_from_arrays(F.lit(list(rules)), F.array(*rules.values()))
    return F.map_filter(errors, lambda _, error: error.isNotNull())
