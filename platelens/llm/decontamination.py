"""Detect benchmark contamination in documents with SimHash, using only built-in Spark functions.

A sliding *window* starts at every word of a document and has the same word count as a benchmark
item. It matches the item if their fingerprints are within a Hamming radius and it contains enough
of the item's shingles by weight.

1. Prune windows whose total benchmark shingle weight is too low for any item of their size. This
   causes no false negatives and avoids fingerprinting clean text.
2. Compute the SimHash of each remaining window in constant time from prefix sums of word votes.
3. Split fingerprints into blocks. Any two within the radius have a block that differs in at most
   ``radius // blocks`` bits, so an equi-join with each item's nearby block values finds all pairs
   (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012).
4. Verify each candidate pair with an exact comparison of weighted shingles.
"""

import json
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platelens.llm.documents import (
    KEY_COLUMNS,
    document_key,
    select_keyed_rows,
    select_keyed_texts,
    text_or_empty,
)
from platelens.plans.joins import lookup_join
from platelens.plans.staging import Measured, compute_once, materialize_and_measure
from platelens.session import get_shuffle_partitions

_WORD = r"[\p{L}\p{M}\p{N}]+"

# A fingerprint has 60 bits. The per-bit vote counters are packed three per long, in 20-bit lanes.
_BLOCKS, _BLOCK_BITS = 5, 12
_LANE_BITS = 20
_LANE_ONES = 1 | 1 << _LANE_BITS | 1 << 2 * _LANE_BITS
_MAX_VOTES = 8

# A weighted shingle is encoded as its hash with the lowest byte replaced by the weight.
_MAX_SHINGLE_WEIGHT = 255


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    radius: int = 14,
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) it contains.

    The output has ``doc_id``, ``item_id``, ``similarity``, and the best window's ``start_word``
    (0-based), ``n_words`` and Hamming ``distance``. Similarity ties go to the earliest window.

    Words are lowercased runs of letters and digits, and a shingle is ``width`` consecutive words.
    A shingle shared by n items, as in a prompt template, has weight 1/n. ``similarity`` is the
    weighted fraction of the item's distinct shingles present in the window. Every window at or
    above ``threshold`` and within ``radius`` is found, regardless of text length.

    Documents and items with null text or fewer than ``width`` words never match.
    Duplicate rows count once, null ids are preserved, and other columns are ignored.
    """
    return _match_benchmark_items(documents, benchmark, width, threshold, radius).drop(
        *KEY_COLUMNS
    )


def drop_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    radius: int = 14,
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks`` and return the remaining rows unchanged."""
    leaked_keys = (
        _match_benchmark_items(documents, benchmark, width, threshold, radius)
        .select(*KEY_COLUMNS)
        .distinct()
    )
    clean_rows = lookup_join(
        select_keyed_rows(documents),
        leaked_keys,
        KEY_COLUMNS,
        "left_anti",
        spread_by="key_text",
    )
    return clean_rows.select("row.*")


def _match_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int,
    threshold: float,
    radius: int,
) -> DataFrame:
    if width < 1 or radius < 0 or not 0 < threshold <= 1:
        raise ValueError("need width >= 1, radius >= 0 and 0 < threshold <= 1")
    vocabulary, items = _index_items(benchmark, width)
    # Safe to collect: one entry per item length, bounded by the longest item's word count.
    min_weights = dict(
        items.table.groupBy("n_words").agg(F.min("weight")).collect()
    ) or {width: 1}
    segments = _find_candidate_segments(
        documents, vocabulary, min_weights, width, threshold
    )
    pairs = _join_within_radius(
        _build_candidate_windows(segments, min_weights, width, threshold),
        items.table,
        radius,
    )

    item_shingles = items.table.select("item", "item_id", "shingles", "weight")
    overlap_weight = _total_weight(F.array_intersect("shingles", "held"))
    verified = compute_once(
        lookup_join(pairs, item_shingles, ["item"], spread_by="key_id"),
        similarity=overlap_weight / F.col("weight"),
    ).filter(F.col("similarity") >= threshold)
    window = F.struct("similarity", "start_word", "n_words", "distance")
    best_window = F.min_by(window, F.struct(-F.col("similarity"), "start_word")).alias(
        "best"
    )
    leaks = verified.groupBy(*KEY_COLUMNS, "doc_id", "item", "item_id").agg(best_window)
    return leaks.select(*KEY_COLUMNS, "doc_id", "item_id", "best.*")


def _index_items(benchmark: DataFrame, width: int) -> tuple[Measured, Measured]:
    """Build the weighted shingle vocabulary and a table of each item's fingerprint and shingles."""
    texts = benchmark.select("item_id", "text").distinct()
    items = compute_once(
        texts, item=F.xxhash64("item_id", "text"), words=_extract_words()
    ).drop("text")
    postings = _explode_shingles(items, width).select("item", "shingle").distinct()
    weighted_shingle = F.col("shingle").bitwiseAND(~_MAX_SHINGLE_WEIGHT) + F.ceil(
        _MAX_SHINGLE_WEIGHT / F.count("*")
    )
    vocabulary = materialize_and_measure(
        postings.groupBy("shingle").agg(weighted_shingle.alias("weighted"))
    )
    item_shingles = (
        lookup_join(postings, vocabulary, ["shingle"], spread_by="item")
        .groupBy("item")
        .agg(F.collect_list("weighted").alias("shingles"))
    )
    indexed_items = items.join(item_shingles, "item").select(
        "item",
        "item_id",
        "shingles",
        F.size("words").alias("n_words"),
        _total_weight(F.col("shingles")).alias("weight"),
        simhash(F.col("words")).alias("item_print"),
    )
    return vocabulary, materialize_and_measure(indexed_items)


def _find_candidate_segments(
    documents: DataFrame,
    vocabulary: Measured,
    min_weights: dict,
    width: int,
    threshold: float,
) -> DataFrame:
    """Find document segments with enough benchmark shingles to match the lowest-weight item.

    Segments are twice as long as the longest item and overlap by half, so a window that starts in
    a segment's first half fits inside it. ``hits`` holds the weighted shingle at each word, or 0.
    """
    stride = max(min_weights)
    tokenized = compute_once(
        documents.select("doc_id", "text"), words=_extract_words(), **document_key()
    )
    shingles = _explode_shingles(tokenized, width).select(*KEY_COLUMNS, "at", "shingle")
    segment_start = F.col("at") - F.col("at") % stride
    candidate_segments = (
        lookup_join(shingles, vocabulary, ["shingle"], spread_by="key_id")
        .withColumn("first", F.explode(F.array(segment_start, segment_start - stride)))
        .filter(F.col("first") >= 0)
        .groupBy(*KEY_COLUMNS, "first")
        .agg(
            F.map_from_entries(F.collect_set(F.struct("at", "weighted"))).alias(
                "hit_at"
            )
        )
        .filter(
            _total_weight(F.map_values("hit_at")) / min(min_weights.values())
            >= threshold
        )
        .groupBy(*KEY_COLUMNS)
        .agg(F.collect_list(F.struct("first", "hit_at")).alias("segments"))
    )
    texts = lookup_join(
        select_keyed_texts(documents),
        candidate_segments,
        KEY_COLUMNS,
        spread_by="key_text",
    )
    hits = F.transform(
        "words",
        lambda _, offset: F.zeroifnull(
            F.try_element_at("hit_at", F.col("first") + offset)
        ),
    )
    return (
        compute_once(texts, words=_extract_words())
        .select(*KEY_COLUMNS, "doc_id", "words", F.inline("segments"))
        .withColumn("words", F.slice("words", F.col("first") + 1, 2 * stride))
        .repartition(
            get_shuffle_partitions(documents.sparkSession), *KEY_COLUMNS, "first"
        )
        .transform(compute_once, hits=hits)
    )


def _build_candidate_windows(
    segments: DataFrame, min_weights: dict, width: int, threshold: float
) -> DataFrame:
    """Return the windows that could match an item of their size, with fingerprints and shingles."""
    sizes = [
        {"n_words": size, "lightest": weight} for size, weight in min_weights.items()
    ]
    sizes_array = F.from_json(
        F.lit(json.dumps(sizes)), "array<struct<n_words: int, lightest: long>>"
    )
    start = F.col("start")
    end = F.least(start + F.col("n_words"), F.size("hits"))
    shingles_end = end - width + 1
    last_start = F.least(F.lit(max(min_weights) - 1), F.size("hits") - width)
    weights = F.col("weights")
    tallies = F.col("tallies")
    return (
        compute_once(
            segments,
            weights=_prefix_sums("hits", F.lit(0).cast("long"), _add_weight),
            tallies=_prefix_sums("words", _zero_votes(), _add_votes),
        )
        .withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))
        .select("*", F.inline(sizes_array))
        .filter(
            (weights[shingles_end] - weights[start]) / F.col("lightest") >= threshold
        )
        .transform(compute_once, before=tallies[start], after=tallies[end])
        .transform(
            compute_once, fingerprint=_fingerprint(F.col("before"), F.col("after"))
        )
        .select(
            *KEY_COLUMNS,
            "doc_id",
            "n_words",
            "fingerprint",
            (F.col("first") + start).alias("start_word"),
            F.slice("hits", start + 1, shingles_end - start).alias("held"),
        )
    )


def _join_within_radius(windows: DataFrame, items: DataFrame, radius: int) -> DataFrame:
    """Join windows to items of the same size within Hamming ``radius``, emitting each pair once."""
    block_radius = radius // _BLOCKS
    num_block_values = 1 << _BLOCK_BITS
    flip_masks = [
        mask for mask in range(num_block_values) if mask.bit_count() <= block_radius
    ]

    def split_blocks(fingerprint: Column) -> list[Column]:
        shifted = (
            F.shiftright(fingerprint, block * _BLOCK_BITS) for block in range(_BLOCKS)
        )
        return [value.bitwiseAND(num_block_values - 1) for value in shifted]

    def explode_probes(df: DataFrame, fingerprint_col: str) -> DataFrame:
        values = F.posexplode(F.array(*split_blocks(F.col(fingerprint_col)))).alias(
            "block", "value"
        )
        table_id = F.col("n_words").cast("long") * _BLOCKS + F.col("block")
        return df.select("*", values).withColumn(
            "probe", table_id * num_block_values + F.col("value")
        )

    index = (
        explode_probes(items, "item_print")
        .withColumn(
            "flip", F.explode(F.from_json(F.lit(json.dumps(flip_masks)), "array<long>"))
        )
        .select(
            F.col("probe").bitwiseXOR(F.col("flip")).alias("probe"),
            "item",
            "item_print",
        )
    )
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("item_print"))
    block_matches = F.array(
        *(F.bit_count(block) <= block_radius for block in split_blocks(diff_bits))
    )
    return (
        lookup_join(
            explode_probes(windows, "fingerprint"), index, ["probe"], spread_by="key_id"
        )
        .withColumn("distance", F.bit_count(diff_bits))
        .filter(F.col("distance") <= radius)
        .filter(F.array_position(block_matches, True) == F.col("block") + 1)
    )


def simhash(words: Column) -> Column:
    """Compute the 60-bit SimHash of a word array, weighting each word by its length (capped at 8)."""
    return F.aggregate(
        words, _zero_votes(), _add_votes, lambda acc: _fingerprint(_zero_votes(), acc)
    )


def _zero_votes() -> Column:
    return F.array_repeat(F.lit(0).cast("long"), _LANE_BITS)


def _add_votes(tally: Column, word: Column) -> Column:
    def update_lanes(lanes: Column, shift: Column) -> Column:
        bits = F.call_function("shiftright", F.xxhash64(word), shift).bitwiseAND(
            _LANE_ONES
        )
        return lanes + (2 * bits - _LANE_ONES) * F.least(
            F.length(word), F.lit(_MAX_VOTES)
        )

    return F.transform(tally, update_lanes)


def _fingerprint(before: Column, after: Column) -> Column:
    """Set a bit for each lane that increased between two tallies, via a biased carry into its top bit.

    The loop over lanes is unrolled. A higher-order array function would break whole-stage codegen
    here, materializing every window as a row with a copy of all its segment's tallies.
    """
    top_bit = _LANE_BITS - 1
    bias = ((1 << top_bit) - 1) * _LANE_ONES
    biased = (after[i] - before[i] + bias for i in range(_LANE_BITS))
    signs = (F.shiftright(lanes, top_bit).bitwiseAND(_LANE_ONES) for lanes in biased)
    return reduce(lambda bits, sign: 2 * bits + sign, signs)


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD), 0)


def _explode_shingles(df: DataFrame, width: int) -> DataFrame:
    """Explode ``words`` into one row per ``shingle``, with its start position in ``at``."""
    last_start = F.size("words") - width
    shingle = F.xxhash64(
        *(F.get("words", F.col("at") + offset) for offset in range(width))
    )
    starts = df.filter(last_start >= 0).withColumn(
        "at", F.explode(F.sequence(F.lit(0), last_start))
    )
    return starts.withColumn("shingle", shingle)


def _add_weight(total: Column, shingle: Column) -> Column:
    return total + shingle.bitwiseAND(_MAX_SHINGLE_WEIGHT)


def _total_weight(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0).cast("long"), _add_weight)


def _prefix_sums(array_col: str, zero: Column, add) -> Column:
    """Return the prefix sums of an array column, starting with ``zero`` for the empty prefix."""
    return F.aggregate(
        array_col,
        F.array(zero),
        lambda acc, x: F.concat(acc, F.array(add(F.element_at(acc, -1), x))),
    )
