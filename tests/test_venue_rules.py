"""Tests for pre-publish venue validation, using synthetic venues."""

from pyspark.sql import functions as F

from platelens.operators.scoring import PUBLISHED_COUNTS
from platelens.quality.venue_rules import TEXT_PROPERTIES, venue_violations
from tests.support import collect_tuples


def test_valid_venues_are_filtered_out_before_exploding_violations(spark, capsys):
    row_id = F.col("id")
    text_columns = dict.fromkeys(TEXT_PROPERTIES, row_id.cast("string"))
    text_columns["name"] = F.when(row_id != 2, "Deli")
    properties = F.struct(
        *(column.alias(name) for name, column in text_columns.items()),
        row_id.alias("score"),
        F.struct(*(row_id.alias(name) for name in PUBLISHED_COUNTS)).alias(
            "counts_12mo"
        ),
    )
    features_df = spark.range(5).select(
        F.struct(properties.alias("properties")).alias("feature")
    )
    violations_df = venue_violations(features_df)
    violations_df.explain()
    assert "Filter" in capsys.readouterr().out.partition("Generate")[2]
    assert collect_tuples(violations_df) == [("2", "properties.name", "invalid")]
