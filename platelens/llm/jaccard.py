"""Group near-duplicate documents with an exact Jaccard self-join on word shingles.

1. Collapse documents with identical shingle sets into one node.
2. Similar sets share several of their rarest shingles (an extended prefix filter). Assign the
   nodes that share such a shingle to one block, keyed by their smallest node id.
3. Similar sets have similar sizes. Split each block into size bands, each also including the
   members of the next band, and split each band into tiles of bounded size.
4. Within a tile, bound each pair's overlap with bitmap signatures and intersect sorted arrays for
   the remaining pairs (Sandes, Teodoro and Melo, "Bitmap filter", 2020). A tile emits only the
   edges that merge two groups, never all pairs.
5. Compare the tiles of each band, skipping pairs whose members are both already connected to the
   band's leader. The cost of a large group of near duplicates is therefore linear in its size.
"""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platelens.llm import blocks
from platelens.llm.documents import KEY_COLUMNS, select_keyed_rows, select_keyed_texts
from platelens.llm.shingles import (
    SKETCH_SLOTS,
    hash_shingles,
    link_tile,
    build_shingle_sets,
    sketch_slots,
)
from platelens.plans.components import with_connected_components
from platelens.plans.joins import lookup_join
from platelens.plans.ranking import first_per_key
from platelens.plans.staging import materialize, materialize_and_measure
from platelens.session import get_shuffle_partitions

TILE_SETS = 256

_TILE_SHINGLES = 1 << 19
_BAND_KEY = ["block", "band"]


def find_jaccard_groups(
    documents: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    tile_sets: int = TILE_SETS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_members`` for each input row.

    Text is split on ASCII whitespace, and A-Z are lowercased. A document's set holds its distinct
    ``width``-word shingles, compared by hash; a shorter document forms a single shingle. Two
    documents share an edge if their Jaccard similarity is at least ``threshold``, with no false
    negatives. ``component_id`` is the smallest id in the row's connected component, and
    ``n_members`` is the number of rows in that component, including the row itself.

    Null or blank texts have no shingles and no edges. Matching depends only on the text, even
    when ids are duplicated or null. Other columns are ignored.
    """
    grouped = _assign_components(documents, width, threshold, tile_sets)
    return grouped.select("doc_id", "n_shingles", "component_id", "n_members")


def drop_near_duplicates(
    documents: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    tile_sets: int = TILE_SETS
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``find_jaccard_groups`` group.

    Null ids sort last, and ties are broken by text hash. All rows with null or blank text are kept.
    """
    duplicate_keys = materialize_and_measure(
        _assign_components(documents, width, threshold, tile_sets)
        .filter(F.col("n_members") > 1)
        .groupBy(*KEY_COLUMNS, "is_first")
        .count()
        .filter(~F.col("is_first") | (F.col("count") > 1))
        .drop("count")
    )
    flagged = lookup_join(
        select_keyed_rows(documents),
        duplicate_keys,
        KEY_COLUMNS,
        "left",
        spread_by="key_text",
    )
    deduped = flagged.filter(F.col("is_first").isNull())
    if not duplicate_keys.table.filter("is_first").isEmpty():
        deduped = deduped.unionByName(
            first_per_key(flagged.filter("is_first"), KEY_COLUMNS, [F.to_json("row")])
        )
    return deduped.select("row.*")


def _assign_components(
    documents: DataFrame, width: int, threshold: float, tile_sets: int
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("need width >= 1 and 0 < threshold <= 1")
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    texts = select_keyed_texts(documents)
    profiles = _build_set_profiles(texts, width, threshold_ratio)
    nodes = profiles.filter(F.col("node") == F.col("row_number"))
    assignments = materialize(
        _assign_bands(_blocks(nodes, threshold_ratio), threshold, tile_sets)
    )
    sets = materialize(_build_banded_sets(texts, nodes, assignments, width))
    edges = _find_edges(sets, assignments, threshold_ratio)

    labeled = with_connected_components(
        profiles.drop("prefix", "digest"), "node", edges, spread_by="row_number"
    )
    groups = (
        labeled.groupBy("component")
        .agg(
            F.min(F.struct(*KEY_COLUMNS, "doc_id")).alias("first"),
            F.count("*").alias("n_members"),
        )
        .filter(F.col("n_members") > 1)
        .select("component", "n_members", "first.*")
        .toDF("component", "n_members", "first_key", "first_text", "first_id")
    )
    is_first = (F.col("key_id") == F.col("first_key")) & (
        F.col("key_text") == F.col("first_text")
    )
    return lookup_join(
        labeled, groups, ["component"], "left", spread_by="row_number"
    ).withColumns(
        {
            "component_id": F.coalesce("first_id", "doc_id"),
            "n_members": F.coalesce("n_members", F.lit(1)),
            "is_first": is_first,
        }
    )


def _build_frequency_sketch(texts: DataFrame, width: int) -> np.ndarray:
    """Build a fixed-size sketch of log counts for hash slots that are heavy hitters in any task.

    Both words and shingles are counted. The sketch is only used to order shingles, keeping
    boilerplate and common phrases out of prefixes; any ordering produces the same edges.
    """

    def find_heavy_hitters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SKETCH_SLOTS, np.int32)
        for batch in batches:
            for block_slice in blocks.block_slices(batch["text"]):
                hashes = hash_shingles(batch["text"][block_slice], width)
                np.add.at(
                    counts,
                    sketch_slots(np.append(hashes.words, hashes.shingles)),
                    np.int32(1),
                )
        slots = np.flatnonzero(counts > counts.mean() + 4 * np.sqrt(counts.mean()) + 2)
        yield pa.record_batch({"slot": slots, "count": counts[slots]})

    heavy_hitters = (
        texts.select("text")
        .mapInArrow(find_heavy_hitters, "slot long, count int")
        .groupBy("slot")
        .agg(F.ceil(F.log2(F.sum("count"))).cast("byte").alias("level"))
        .toArrow()
    )
    sketch = np.zeros(SKETCH_SLOTS, np.int8)
    sketch[heavy_hitters["slot"].to_numpy()] = heavy_hitters["level"].to_numpy()
    return sketch


def _build_set_profiles(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute each row's set size, prefix and ``node`` (the first row with an identical set)."""
    sketch = _build_frequency_sketch(texts, width)
    extra_fraction = _extra_prefix_fraction(threshold)

    def get_prefix(shingles: np.ndarray) -> np.ndarray:
        size = len(shingles)
        rarest_first = np.argsort(sketch[sketch_slots(shingles)], kind="stable")
        return shingles[
            rarest_first[
                : size - ceil(threshold * size) + 1 + floor(extra_fraction * size)
            ]
        ]

    def profile_block(block: pa.Array) -> pa.Array:
        sets = build_shingle_sets(block, width, sketch)
        return blocks.to_struct_array(
            n_shingles=pa.array(map(len, sets), pa.int64()),
            digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            prefix=_arrays_to_list_array([get_prefix(shingles) for shingles in sets]),
        )

    schema = "n_shingles long, digest binary, prefix array<long>"
    profiles = materialize(
        texts.withColumn(
            "set", blocks.map_blocks(profile_block, schema, F.col("text"))
        ).select(
            "doc_id",
            *KEY_COLUMNS,
            "set.*",
            F.monotonically_increasing_id().alias("row_number")
        )
    )
    duplicate_sets = (
        profiles.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("row_number").alias("node"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .drop("copies")
    )
    joined = lookup_join(
        profiles, duplicate_sets, ["digest"], "left", spread_by="row_number"
    )
    return joined.withColumn("node", F.coalesce("node", "row_number"))


def _extra_prefix_fraction(threshold: Fraction) -> float:
    """Return the fraction of a set added to its prefix. Each extra shingle guarantees one more match."""
    return float(threshold * (1 - threshold) / 3)


def _blocks(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign nodes to blocks. The many shingles shared by near duplicates map to only a few blocks.

    Each node skips its most frequent shingles, one per extra prefix shingle of its smallest
    possible match. Matching nodes both retain their rarest shared shingle, while a node that
    only quotes a passage is not assigned to any block.
    """
    postings = nodes.select("node", "n_shingles", F.explode("prefix").alias("shingle"))
    # Materialize so both sides of the join are plain shuffles and Spark can split skewed partitions.
    shared_shingles = materialize(
        postings.groupBy("shingle")
        .agg(F.min("node").alias("block"), F.count("*").alias("nodes"))
        .filter(F.col("nodes") > 1)
    )
    min_match_size = F.floor(F.col("n_shingles") * float(threshold))
    num_retained = F.size("shared") - F.floor(
        min_match_size * _extra_prefix_fraction(threshold)
    ).cast("int")
    node_blocks = F.array_distinct(
        F.slice("shared.block", 1, F.greatest(num_retained, F.lit(0)))
    )
    return (
        postings.join(shared_shingles, "shingle")
        .groupBy("node", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("nodes", "block"))).alias("shared"))
        .select(F.explode(node_blocks).alias("block"), "node", "n_shingles")
    )


def _assign_bands(members: DataFrame, threshold: float, tile_sets: int) -> DataFrame:
    """Assign nodes to size bands and attach each band's leader (smallest node id) and tile count."""
    primary_band = F.floor(F.log("n_shingles") / (1e-6 - log(threshold)))
    assignments = materialize(members).withColumn(
        "band", F.explode(F.array(primary_band, primary_band - 1))
    )
    required_tiles = F.greatest(
        F.count("*") / tile_sets, F.sum("n_shingles") / _TILE_SHINGLES
    )
    bands = (
        assignments.groupBy(*_BAND_KEY)
        .agg(
            F.min("node").alias("leader"),
            F.least(F.ceil(required_tiles), F.count("*")).alias("tiles"),
            (F.bool_or(F.col("band") == primary_band) & (F.count("*") > 1)).alias(
                "has_pairs"
            ),
        )
        .filter("has_pairs")
        .drop("has_pairs")
    )
    return lookup_join(assignments, bands, _BAND_KEY, spread_by="node").drop(
        "n_shingles"
    )


def _build_banded_sets(
    texts: DataFrame, nodes: DataFrame, assignments: DataFrame, width: int
) -> DataFrame:
    """Build the full ``shingles`` set and band assignments (``seats``), only for nodes in a band."""
    assignment = F.struct(*_BAND_KEY, "leader", "tiles")
    assignments_by_node = assignments.groupBy("node").agg(
        F.collect_list(assignment).alias("seats")
    )
    assigned_nodes = nodes.select("node", *KEY_COLUMNS).join(
        assignments, "node", "left_semi"
    )
    node_texts = lookup_join(
        texts, assigned_nodes, KEY_COLUMNS, spread_by="key_text"
    ).select("node", "text")
    shingles = blocks.map_blocks(
        lambda block: _arrays_to_list_array(build_shingle_sets(block, width)),
        "array<long>",
        F.col("text"),
    )
    deduped = node_texts.dropDuplicates(["node"]).join(assignments_by_node, "node")
    return deduped.select("node", "seats", shingles.alias("shingles"))


def _find_edges(
    sets: DataFrame, assignments: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges ``a``-``b`` with the same connected components as the full similarity graph."""
    all_tiles = F.sequence(F.lit(0), F.col("tiles") - 1)
    assigned_tile = F.array(_tile_id(F.col("tiles")))
    tile_ids = F.when(F.col("node") == F.col("leader"), all_tiles).otherwise(
        assigned_tile
    )
    member = F.struct(F.col("node").alias("group"), "shingles")
    tiled = sets.select("node", "shingles", F.inline("seats")).select(
        *_BAND_KEY, F.explode(tile_ids).alias("tile"), F.array(member).alias("members")
    )
    intra_tile_edges = materialize(_link_tiles(tiled, threshold))
    multi_tile_assignments = assignments.filter(F.col("tiles") > 1)
    if multi_tile_assignments.isEmpty():
        return intra_tile_edges.select("a", "b")
    cross_tile_edges = _link_tiles(
        _build_tile_pairs(sets, multi_tile_assignments, intra_tile_edges), threshold
    )
    return intra_tile_edges.unionByName(cross_tile_edges).select("a", "b")


def _build_tile_pairs(
    sets: DataFrame, assignments: DataFrame, intra_tile_edges: DataFrame
) -> DataFrame:
    """Re-tile multi-tile bands, unmatched members first, and pair each unmatched tile with every tile.

    A member is unmatched if the intra-tile pass did not connect it to the band's leader.
    """
    node_edges = intra_tile_edges.withColumnRenamed("a", "node")
    members = materialize(
        assignments.join(node_edges, [*_BAND_KEY, "node"], "left").withColumn(
            "group", F.coalesce("b", "node")
        )
    )
    is_unmatched = F.col("group") != F.col("leader")
    unmatched_fraction = F.count_if(is_unmatched) / F.count("*")
    unresolved_bands = (
        members.groupBy(*_BAND_KEY)
        .agg(F.ceil(F.max("tiles") * unmatched_fraction).alias("stray_tiles"))
        .filter(F.col("stray_tiles") > 0)
    )
    unmatched_tiles = F.col("stray_tiles")
    tile_id = F.col("own")
    other_tile_id = F.col("other")
    matched_tiles = F.col("tiles") - unmatched_tiles + 1
    max_other_tile_id = F.when(tile_id < unmatched_tiles, F.col("tiles")).otherwise(
        unmatched_tiles - 1
    )
    pair_id = F.least(tile_id, other_tile_id) * (F.col("tiles") + 1) + F.greatest(
        tile_id, other_tile_id
    )
    multi_tile_sets = sets.filter(
        F.exists("seats", lambda assignment: assignment.tiles > 1)
    ).drop("seats")
    return (
        lookup_join(members, unresolved_bands, _BAND_KEY, spread_by="node")
        .join(multi_tile_sets, "node")
        .withColumn(
            "own",
            F.when(is_unmatched, _tile_id(unmatched_tiles)).otherwise(
                unmatched_tiles + _tile_id(matched_tiles)
            ),
        )
        .groupBy(*_BAND_KEY, "tiles", "stray_tiles", "own")
        .agg(F.collect_list(F.struct("group", "shingles")).alias("members"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), max_other_tile_id)))
        .select(*_BAND_KEY, pair_id.alias("tile"), "members")
    )


def _tile_id(num_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_tiles)


def _link_tiles(tiled: DataFrame, threshold: Fraction) -> DataFrame:
    """Compare the sets in each tile and return an edge for each group ``a`` merged into group ``b``."""

    def merge_groups(tile: pa.Table) -> pa.Table:
        members = pc.list_flatten(tile["members"]).combine_chunks()
        old_groups = members.field("group").to_numpy()
        new_groups = link_tile(members.field("shingles"), old_groups, threshold)
        first_indices = np.unique(old_groups, return_index=True)[1]
        merged_indices = first_indices[
            old_groups[first_indices] != new_groups[first_indices]
        ]
        band_cols = {
            name: pa.repeat(tile[name][0], len(merged_indices)) for name in _BAND_KEY
        }
        return pa.table(
            {
                **band_cols,
                "a": old_groups[merged_indices],
                "b": new_groups[merged_indices],
            }
        )

    repartitioned = tiled.repartition(
        get_shuffle_partitions(tiled.sparkSession), *_BAND_KEY, "tile"
    )
    schema = "block long, band long, a long, b long"
    return repartitioned.groupBy(*_BAND_KEY, "tile").applyInArrow(merge_groups, schema)


def _arrays_to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return blocks.to_list_array(
        np.concatenate(arrays), [len(array) for array in arrays]
    )
