"""Precomputed typeahead results for the shortest searches, which match the most places."""

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platelens.functions.text import fold_string
from platelens.lookup.places import newest_first
from platelens.lookup.search import MAX_HITS
from platelens.lookup.substrings import explode_ngrams, prepare_searchable_places
from platelens.plans.joins import lookup_join
from platelens.plans.ranking import top_per_key
from platelens.sinks.tables import PartitionedTable

NUM_SHARDS = 16


def typeahead_index(places: DataFrame, k: int = MAX_HITS) -> DataFrame:
    """Return the ``k`` most recent places and the match count per n-gram of up to three characters.

    A letter such as "e" occurs in nearly every place, and sorting them all for its top ``k`` would
    dominate the job. The counting pass therefore also computes a cutoff timestamp below which no
    place can rank, and the second pass sorts only the few places at or after it.
    """
    ngrams = explode_ngrams(prepare_searchable_places(places))
    candidates = lookup_join(
        ngrams, _summarize_ngrams(ngrams, k), ["fragment"], spread_by="src_seq"
    )
    candidates = candidates.filter(
        F.isnull("cutoff") | (F.col("inspected_at") >= F.col("cutoff"))
    )
    hits = top_per_key(candidates, ["fragment"], newest_first(), k, "hit_no")
    return hits.select("fragment", "hit_no", "place_key", "matches")


def _summarize_ngrams(ngrams: DataFrame, k: int) -> DataFrame:
    """Compute each n-gram's match count and a ``cutoff`` timestamp met by at least ``k`` places.

    Places are hashed into at least ``2k`` buckets. Each bucket's latest timestamp comes from a
    different place, so the ``k``-th latest of these is a safe cutoff. It is null if fewer than
    ``k`` buckets contain a dated place.
    """
    bucket = F.pmod(F.hash("place_key"), F.lit(1 << (2 * k - 1).bit_length()))
    return (
        ngrams.groupBy("fragment", bucket)
        .agg(F.count("*").alias("matches"), F.max("inspected_at").alias("newest"))
        .groupBy("fragment")
        .agg(
            F.sum("matches").alias("matches"),
            F.get(F.sort_array(F.collect_list("newest"), asc=False), k - 1).alias(
                "cutoff"
            ),
        )
    )


class StoredIndex:
    """A ``typeahead_index`` on disk, sharded by the CRC32 of ``fragment`` and sorted per shard."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = PartitionedTable(spark, root, "shard")

    def replace(self, index: DataFrame) -> None:
        """Overwrite all shards with a new index."""
        sharded = index.withColumn("shard", F.crc32("fragment") % NUM_SHARDS)
        self._table.replace_partitions(
            sharded, range(NUM_SHARDS), sort_by=["fragment", "hit_no"]
        )

    def read(self) -> DataFrame:
        """Read the full index."""
        return self._table.read().drop("shard")

    def fetch(self, search_text: str) -> DataFrame:
        """Return the hits for a short search, reading only the shard that can contain them."""
        fragment = fold_string(search_text)
        shard = self._table.read().filter(
            F.col("shard") == zlib.crc32(fragment.encode()) % NUM_SHARDS
        )
        return shard.filter(F.col("fragment") == fragment).drop("shard")
