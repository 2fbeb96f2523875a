"""Find near-duplicate place keys with MinHash LSH and verify them by exact Jaccard similarity."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platelens.functions.text import char_ngrams, jaccard
from platelens.lookup.places import with_place_key
from platelens.plans.joins import candidate_pairs, lookup_join
from platelens.plans.ranking import number_rows
from platelens.plans.staging import (
    Measured,
    compute_once,
    materialize,
    materialize_and_measure,
    spread,
)

MAX_BUCKET_SIZE = 128

# Buckets are hashed into shards (the "lane" column) of about this many eight-byte entries.
# Each shard is sorted by one task.
LANE_ENTRIES = 1 << 19

# Typical similarity of two branches of one chain, and how many such collisions to allow per key
# and band.
_RELATED_SIMILARITY = 0.35
_RELATED_PER_BAND = 16


def choose_lsh_params(
    num_keys: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Return the number of hashes per band and the number of bands.

    Hashes per band grow with the key count to limit collisions between loosely related keys, even
    if all belong to one chain. The band count is then chosen so that a pair exactly at the
    threshold is missed with probability ``miss_rate``; more similar pairs are missed far less often.
    """
    reduction_factor = max(num_keys / _RELATED_PER_BAND, 1)
    hashes_per_band = max(
        math.ceil(math.log(reduction_factor, 1 / _RELATED_SIMILARITY)), 3
    )
    if threshold >= 1:
        return hashes_per_band, 1
    return hashes_per_band, math.ceil(
        math.log(miss_rate) / math.log1p(-(threshold**hashes_per_band))
    )


def near_duplicate_places(
    df: DataFrame,
    threshold: float = 0.8,
    miss_rate: float = 0.005,
    crowded_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return pairs of place keys whose trigram Jaccard similarity is at least ``threshold``."""
    keys = (
        with_place_key(df.select("name", "address").distinct())
        .select("place_key")
        .distinct()
    )
    keys = materialize_and_measure(
        number_rows(keys.filter(F.length("place_key") >= 3), ["place_key"], "id")
    )
    hashes_per_band, num_bands = choose_lsh_params(keys.rows, threshold, miss_rate)
    # Near duplicates collide in many bands, so deduplicate buckets with identical members.
    collisions = materialize(
        _find_lsh_collisions(keys, hashes_per_band, num_bands).distinct()
    )

    pairs = _generate_bucket_pairs(collisions, keys, threshold, crowded_bucket)
    pairs = spread(materialize_and_measure(pairs.distinct()), "id_a", "id_b")
    for join_side, other_side in ("ab", "ba"):
        key_lookup = keys.renamed(f"text_{join_side}", f"id_{join_side}")
        pairs = lookup_join(
            pairs, key_lookup, [f"id_{join_side}"], spread_by=f"id_{other_side}"
        )
    trigrams = {side: char_ngrams(f"text_{side}", 3) for side in "ab"}
    pairs = compute_once(compute_once(pairs, **trigrams), similarity=jaccard("a", "b"))
    return pairs.filter(F.col("similarity") >= threshold).select(
        F.least("text_a", "text_b").alias("key_a"),
        F.greatest("text_a", "text_b").alias("key_b"),
        "similarity",
    )


def _find_lsh_collisions(
    keys: Measured, hashes_per_band: int, num_bands: int
) -> DataFrame:
    """Return the sorted ``ids`` of each bucket with multiple keys. Keys must be numbered from 1.

    A key's bucket in a band combines its minimum trigram hash under each of the band's
    permutations. A permutation is a multiplication by an odd number modulo 2 ** 64. There are
    hundreds of them, so each is vectorized over a whole batch of keys with NumPy.

    Nearly all buckets are singletons, so entries are shuffled once, packed in arrays, and never
    materialized. An entry stores the bucket hash in its high bits and the key id in its low bits.
    Collisions caused by truncating the hash only add candidates.
    """
    multipliers = (
        np.random.default_rng(0).integers(
            2**64, size=(num_bands, hashes_per_band), dtype="uint64"
        )
        | 1
    )
    num_shards = keys.rows * num_bands // LANE_ENTRIES + 1
    id_bits = keys.rows.bit_length()

    def hash_into_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trigram_hashes = batch["trigrams"].flatten().to_numpy().view("uint64")
            trigram_counts = batch["trigrams"].value_lengths().to_numpy()
            key_offsets = trigram_counts.cumsum() - trigram_counts
            band_hashes = [
                sum(
                    np.minimum.reduceat(trigram_hashes * multiplier, key_offsets)
                    for multiplier in band
                )
                for band in multipliers
            ]
            buckets = np.stack(band_hashes).view("int64")
            entries = ((buckets >> id_bits << id_bits) | batch["id"].to_numpy()).ravel()
            shard_ids = buckets.ravel() % num_shards
            sort_indices = shard_ids.argsort()
            unique_shards, shard_offsets = np.unique(
                shard_ids[sort_indices], return_index=True
            )
            packed = pa.ListArray.from_arrays(
                np.append(shard_offsets, len(sort_indices)), entries[sort_indices]
            )
            yield pa.record_batch({"lane": unique_shards, "entries": packed})

    def find_shard_collisions(shard: pa.Table) -> pa.Table:
        entries = np.sort(shard["entries"].combine_chunks().flatten().to_numpy())
        bucket_sizes = np.unique(entries >> id_bits, return_counts=True)[1]
        ids = entries[np.repeat(bucket_sizes > 1, bucket_sizes)] & ((1 << id_bits) - 1)
        offsets = np.append(0, bucket_sizes[bucket_sizes > 1].cumsum())
        return pa.table({"ids": pa.ListArray.from_arrays(offsets, ids)})

    trigrams = F.transform(
        char_ngrams("place_key", 3), lambda trigram: F.xxhash64(trigram)
    )
    return (
        spread(keys, "id")
        .select("id", trigrams.alias("trigrams"))
        .mapInArrow(hash_into_shards, "lane long, entries array<long>")
        .groupBy("lane")
        .applyInArrow(find_shard_collisions, "ids array<long>")
    )


def _generate_bucket_pairs(
    buckets: DataFrame, keys: Measured, threshold: float, max_size: int
) -> DataFrame:
    """Generate candidate pairs with ``id_a < id_b``, first splitting buckets over ``max_size`` keys."""
    is_oversized = F.size("ids") > max_size
    subsequent_ids = F.slice("ids", F.col("index") + 2, F.size("ids"))
    pairs = (
        buckets.filter(~is_oversized)
        .select("ids", F.posexplode("ids").alias("index", "id_a"))
        .select("id_a", F.explode(subsequent_ids).alias("id_b"))
    )
    oversized = buckets.filter(is_oversized).withColumn("bucket", F.xxhash64("ids"))
    if oversized.isEmpty():
        return pairs
    members = spread(
        materialize_and_measure(
            oversized.select("bucket", F.explode("ids").alias("id"))
        ),
        "id",
    )
    sub_bucket_pairs = candidate_pairs(
        _split_oversized_buckets(members, keys, threshold), "bucket", "id"
    )
    return pairs.unionByName(sub_bucket_pairs.drop("bucket"))


def _split_oversized_buckets(
    members: DataFrame, keys: Measured, threshold: float
) -> DataFrame:
    """Split each bucket by prefix filtering on its rarest trigrams, without losing true matches.

    Near duplicates differ in only a small fraction of their trigrams, so under any common ordering
    they share one of their first few. Trigrams that cause the skew, such as those of a chain's
    name, are the most frequent in the bucket and sort last.
    """
    member_trigrams = lookup_join(members, keys, ["id"], spread_by="bucket").select(
        "id", "bucket", F.explode(char_ngrams("place_key", 3)).alias("trigram")
    )
    trigram_counts = member_trigrams.groupBy("bucket", "trigram").count()
    member_window = Window.partitionBy("bucket", "id")
    max_missing = F.floor(F.count("*").over(member_window) * (1 - threshold) + 1e-9)
    is_rare = (
        F.row_number().over(member_window.orderBy("count", "trigram"))
        <= max_missing + 1
    )
    sub_buckets = (
        lookup_join(
            member_trigrams, trigram_counts, ["bucket", "trigram"], spread_by="id"
        )
        .withColumn("is_rare", is_rare)
        .filter("is_rare")
        .select("id", F.xxhash64("bucket", "trigram").alias("bucket"))
    )
    return materialize(sub_buckets)
