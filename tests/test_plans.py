"""Tests for skew-handling utilities and physical query plans."""

import random
from itertools import combinations
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from platelens.catalog import discover_queries
from platelens.plans import joins, ranking
from platelens.plans.components import with_connected_components
from platelens.plans.staging import materialize
from platelens.session import BROADCAST_BYTES, CHECKPOINT_DIR, get_checkpoint_folder
from tests.support import (
    assert_same_rows,
    collect_dicts,
    session_settings,
    collect_tuples,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def skewed_df(spark):
    """Return a 3,000-row DataFrame in which half the rows have key 0."""
    row_id = F.col("id")
    return spark.range(3000).withColumn(
        "key", F.when(row_id % 2 == 0, 0).otherwise(row_id % 700)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("limit", "join"), [("0", "SortMergeJoin"), ("9000", "ShuffledHashJoin")]
)
def test_lookup_join_is_salted_above_broadcast_threshold(
    strained, plan_of, how, limit, join
):
    df = skewed_df(strained)
    lookup_df = strained.range(0, 700, 3).select(
        F.col("id").alias("key"), F.explode(F.lit([1, 2]))
    )
    with session_settings(strained, {BROADCAST_BYTES: limit}):
        joined_df = joins.lookup_join(df, lookup_df, ["key"], how, spread_by="id")
    assert join in plan_of(joined_df)
    assert "Broadcast" not in plan_of(joined_df)
    assert_same_rows(
        collect_dicts(joined_df), collect_dicts(df.join(lookup_df, "key", how))
    )


def test_salted_join_distributes_hot_key_across_partitions(strained):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(strained, settings):
        keys_df = strained.range(700).toDF("key")
        joined_df = joins.salted_join(
            skewed_df(strained), keys_df, ["key"], spread_by="id"
        )
        partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).count()
        assert partition_sizes_df.agg(F.max("count")).first()[0] < 750


def test_lookup_join_broadcasts_small_table(spark, plan_of):
    joined_df = joins.lookup_join(
        skewed_df(spark), spark.range(9).toDF("key"), ["key"], spread_by="id"
    )
    assert "BroadcastHashJoin" in plan_of(joined_df)


def test_candidate_pairs_emits_each_pair_in_large_block_once(spark):
    members_df = spark.range(700).withColumn(
        "block", F.greatest(F.col("id") - 599, F.lit(0))
    )
    pairs_df = joins.candidate_pairs(members_df, "block", "id")
    assert sorted(collect_tuples(pairs_df, "id_a", "id_b")) == list(
        combinations(range(600), 2)
    )


def test_tiled_join_splits_key_skewed_on_both_sides(spark):
    df = skewed_df(spark)
    joined_df = joins.tiled_join(df, df.withColumnRenamed("id", "other"), "key")
    tile_sizes_df = joined_df.groupBy("key", "tile").count()
    expected_df = df.groupBy("key").agg(F.count("*") * F.count("*"))
    assert sorted(collect_tuples(tile_sizes_df.groupBy("key").sum("count"))) == sorted(
        collect_tuples(expected_df, "*")
    )
    assert tile_sizes_df.agg(F.max("count")).first()[0] < 2 * joins.TILE_ROWS**2


def test_number_rows_per_key_matches_window_row_number_on_hot_keys(strained):
    df = skewed_df(strained)
    order_by = [F.desc(F.col("id") % 7), "id"]
    numbered_df = ranking.number_rows_per_key(df, ["key"], order_by, "no")
    expected_df = df.withColumn(
        "no", F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert sorted(collect_tuples(numbered_df, "id", "no")) == sorted(
        collect_tuples(expected_df, "id", "no")
    )


def test_running_total_accumulates_across_range_partitions(spark):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        totals_df = ranking.running_total(spark.range(1000), ["id"], "id", "total")
        assert sorted(collect_tuples(totals_df)) == [
            (n, n * (n + 1) // 2) for n in range(1000)
        ]


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(300)] + [
        (400, leaf) for leaf in range(401, 600)
    ]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(170)]
    expected = {node: frozenset([node]) for node in range(1000)}
    for a, b in edges:
        expected.update(
            dict.fromkeys(expected[a] | expected[b], expected[a] | expected[b])
        )

    edges_df = spark.createDataFrame(edges, "a long, b long")
    labelled_df = with_connected_components(
        spark.range(1000), "id", edges_df, spread_by="id"
    )
    components_df = labelled_df.groupBy("component").agg(
        F.collect_list("id").alias("members")
    )
    assert {
        frozenset(members) for (members,) in collect_tuples(components_df, "members")
    } == set(expected.values())


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_materialize_writes_to_checkpoint_dir_and_truncates_lineage(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    source_path = tmp_path / "source.txt"
    source_path.write_text("a\nb\n")
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = materialize(spark.read.text(str(source_path)))
    source_path.write_text("")
    assert collect_tuples(df) == [("a",), ("b",)]
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints


def test_scoring_uses_one_scan_and_one_shuffle_with_partial_aggregation(
    spark, sample_tables, plan_of
):
    plan = plan_of(discover_queries()["venue_scores"](spark, sample_tables))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "partial_max_by" in plan
    assert "infraction_details" not in plan
    assert plan.count("RLIKE(trim(inspection_date") == 4


@pytest.mark.parametrize("name", ["visit_scores", "closure_spells", "bucket_outlook"])
def test_reports_scan_feed_once_without_joins(spark, sample_tables, plan_of, name):
    plan = plan_of(discover_queries()[name](spark, sample_tables))
    assert plan.count("FileScan") == 1
    assert "Join" not in plan
    assert "infraction_code" not in plan


@pytest.mark.parametrize(
    ("name", "operator"),
    [
        ("latest_inspection", "Partial"),
        ("one_per_day", "PushedFilters: [IsNotNull(establishment_name)"),
        ("search_places", "TakeOrderedAndProject"),
        ("search_many", "WindowGroupLimit"),
        ("history_timeline", "partial_collect_list"),
        ("result_at_click", "partial_max"),
        ("venue_violations", "Generate"),
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, sample_tables, plan_of, name, operator
):
    plan = plan_of(discover_queries()[name](spark, sample_tables))
    assert operator in plan
    for forbidden in (
        "EvalPython",
        "CartesianProduct",
        "NestedLoop",
        "SinglePartition",
    ):
        assert forbidden not in plan
