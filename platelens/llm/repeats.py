"""Exact deduplication of long substrings, using a set of suffix arrays.

The index (see ``suffix_index``) finds suffixes with matching heads (fixed-length prefixes). The
surrounding windows are then compared byte for byte, so hash collisions cannot cause a removal.
Windows are partitioned by their anchor's head. To avoid skew, those with a hot head are partitioned
by their own content instead. Identical windows are deduplicated map-side, before the shuffle.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platelens.llm import blocks, suffixes
from platelens.llm.documents import KEY_COLUMNS, select_keyed_texts
from platelens.llm.suffix_index import SuffixIndex
from platelens.plans.joins import lookup_join
from platelens.plans.staging import compute_once
from platelens.session import (
    get_hot_key_threshold,
    get_shuffle_partitions,
    new_work_folder,
)

_SPARK_HASH_SEED = 42
_MIN_HOT_KEY_ROWS = 1000
_BLOCK_BYTES = 4 << 20
_PIECES_PER_BATCH = 1 << 17

# ``meeting`` is the shuffle key, and ``lead`` is the anchor's offset from ``start``. A stretch
# (a run of consecutive windows) with null ``bytes`` is a known duplicate.
_STRETCH_SCHEMA = "meeting long, key_id long, key_text long, start long, windows long, lead long, bytes binary"
_SPAN_SCHEMA = "key_id long, key_text long, start long, end long"


def remove_repeats(
    documents: DataFrame, length: int = 100, *, batches: int = 4
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that has an earlier occurrence.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Texts are compared in full as UTF-8, without normalization, and substrings never span documents.
    The corpus is added to a temporary index in ``batches`` id ranges; the number of batches does
    not affect the result.

    Returns each row's ``doc_id``, ``n_bytes``, ``removed`` (the maximal spans, with ``start`` and
    exclusive ``end`` byte offsets) and ``kept``, which is binary as a span may split a character.

    Null text is treated as empty, and null ids sort last. Duplicate rows count as one document and
    get the same result. Different texts sharing an id are ordered by hash. Other columns are ignored.
    """
    spark = documents.sparkSession
    index = SuffixIndex(spark, new_work_folder(spark, "suffix-index"), length)
    try:
        matches = [
            index.add(documents.filter(id_filter))
            for id_filter in _build_id_range_filters(documents, batches)
        ]
    finally:
        index.discard()
    texts = select_keyed_texts(documents)
    return _remove_spans(
        texts,
        _find_repeated_spans(texts, reduce(DataFrame.unionByName, matches), length),
    )


def remove_new_repeats(
    index: SuffixIndex, batch: DataFrame, indexed: DataFrame
) -> DataFrame:
    """Add a batch to a persistent index and return the ``remove_repeats`` result for that batch.

    ``indexed`` holds the documents from earlier batches, which must have smaller ids.
    """
    matches = index.with_salted(index.add(batch))
    texts = select_keyed_texts(batch).unionByName(select_keyed_texts(indexed))
    return _remove_spans(
        select_keyed_texts(batch), _find_repeated_spans(texts, matches, index.length)
    )


def _build_id_range_filters(documents: DataFrame, num_batches: int) -> list[Column]:
    """Build id range filters that split the documents into about ``num_batches`` even batches."""
    quantiles = [batch / num_batches for batch in range(1, num_batches)]
    doc_id = F.col("doc_id")
    boundaries = (
        quantiles and documents.agg(F.approx_percentile(doc_id, quantiles)).first()[0]
    )
    if not boundaries:
        return [F.lit(True)]
    inner_filters = [
        (doc_id >= low) & (doc_id < high)
        for low, high in pairwise(boundaries)
        if low < high
    ]
    return [
        doc_id < boundaries[0],
        *inner_filters,
        (doc_id >= boundaries[-1]) | doc_id.isNull(),
    ]


def _find_repeated_spans(
    texts: DataFrame, matches: DataFrame, length: int
) -> DataFrame:
    """Return spans covering all duplicate windows, with each window in only one span."""
    spark = texts.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    hot_key_threshold = min(
        get_hot_key_threshold(spark),
        max(matches.count() // num_partitions, _MIN_HOT_KEY_ROWS),
    )
    hot_heads = (
        matches.groupBy("head_hash").count().filter(F.col("count") > hot_key_threshold)
    )
    hot_head = F.when(F.col("count").isNotNull(), F.col("head_hash"))
    anchors = (
        lookup_join(matches, hot_heads, ["head_hash"], "left", spread_by="key_id")
        .groupBy("key_id")
        .agg(
            F.collect_set("offset").alias("anchors"),
            F.collect_set(hot_head).alias("hot_heads"),
        )
    )
    return (
        texts.join(anchors.hint("shuffle_hash"), "key_id")
        .mapInArrow(partial(_extract_matched_stretches, length), _STRETCH_SCHEMA)
        .repartition(num_partitions, "meeting")
        .sortWithinPartitions("meeting", *KEY_COLUMNS, "start")
        .mapInArrow(partial(_compare_stretch_groups, length), _SPAN_SCHEMA)
    )


def _remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans and remove them from the text.

    The join key is the id alone, as in the anchors join, so both joins can reuse one shuffle of
    the texts.
    """
    sorted_spans = F.sort_array(
        F.collect_set(F.struct("start", "end", "key_text"))
    ).alias("spans")
    joined = texts.join(
        spans.groupBy("key_id").agg(sorted_spans).hint("shuffle_hash"), "key_id", "left"
    )
    text_spans = F.filter(
        F.coalesce("spans", F.array()), lambda span: span.key_text == F.col("key_text")
    )
    boundaries = compute_once(
        joined,
        data=F.col("text").cast("binary"),
        starts=text_spans.start,
        ends=F.sort_array(text_spans.end),
    )

    def is_gap(end: Column, start: Column) -> Column:
        return F.coalesce(end < start, F.lit(True))

    merged = compute_once(
        boundaries,
        start=F.filter("starts", lambda start, i: is_gap(F.get("ends", i - 1), start)),
        end=F.filter("ends", lambda end, i: is_gap(end, F.get("starts", i + 1))),
    )
    n_bytes = F.length("data").cast("long")
    retained_segments = F.zip_with(
        F.array_prepend("end", F.lit(0).cast("long")),
        F.array_append("start", n_bytes),
        lambda start, end: F.substring("data", start + 1, end - start).cast("string"),
    )
    return merged.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        F.arrays_zip("start", "end").alias("removed"),
        F.array_join(retained_segments, "").cast("binary").alias("kept"),
    )


def _extract_matched_stretches(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the matched anchors' stretches, splitting those with hot heads into single windows."""
    for batch in batches:
        for block_slice in blocks.block_slices(batch["text"], _BLOCK_BYTES):
            block = batch[block_slice].sort_by(
                [(name, "ascending") for name in KEY_COLUMNS]
            )
            block = block.filter(_differs_from_previous(block, KEY_COLUMNS))
            data, offsets = blocks.get_bytes_and_offsets(block["text"])
            doc_indices = pc.list_parent_indices(block["anchors"]).to_numpy()
            matched_anchors = (
                offsets[doc_indices] + block["anchors"].flatten().to_numpy()
            )
            stretches = suffixes.find_stretches(data, offsets, length)
            stretches = stretches.take(
                np.isin(stretches.anchor, matched_anchors, kind="table")
            )
            head_hashes = _spark_xxhash64(
                suffixes.extract_substrings(
                    data, stretches.anchor, suffixes.head_bytes(length)
                )
            )
            is_hot = np.isin(head_hashes, block["hot_heads"].flatten().to_numpy())
            stretch_indices, window_indices = blocks.expand_runs(
                np.where(is_hot, stretches.windows, 1)
            )
            for chunk_start in range(0, len(stretch_indices), _PIECES_PER_BATCH):
                chunk_slice = slice(chunk_start, chunk_start + _PIECES_PER_BATCH)
                chunk = stretches.take(stretch_indices[chunk_slice])
                chunk_is_hot = is_hot[stretch_indices[chunk_slice]]
                window_counts = np.where(chunk_is_hot, 1, chunk.windows)
                chunk = chunk._replace(
                    start=chunk.start + window_indices[chunk_slice],
                    windows=window_counts,
                )
                yield from _deduplicate_stretches(
                    block,
                    chunk,
                    head_hashes[stretch_indices[chunk_slice]],
                    chunk_is_hot,
                    length,
                )


def _deduplicate_stretches(
    block: pa.RecordBatch,
    stretches: suffixes.Stretches,
    head_hashes: np.ndarray,
    is_hot: np.ndarray,
    length: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each stretch's first occurrence with its bytes, and its duplicates with null bytes."""
    data, offsets = blocks.get_bytes_and_offsets(block["text"])
    view = memoryview(data)
    ends = stretches.start + stretches.windows + length - 1
    spans = zip(stretches.start.tolist(), ends.tolist())
    contents = pa.array(
        [view[start:end].tobytes() for start, end in spans], pa.binary()
    )
    is_first = suffixes.first_occurrence_indices(contents) == np.arange(len(contents))
    shuffle_keys = head_hashes.copy()
    shuffle_keys[is_first & is_hot] = _spark_xxhash64(
        contents.filter(is_first & is_hot)
    )

    def to_record_batch(
        subset: suffixes.Stretches, keys: np.ndarray, payloads: pa.Array
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "meeting": keys,
                **{name: block[name].take(subset.text) for name in KEY_COLUMNS},
                "start": subset.start - offsets[subset.text],
                "windows": subset.windows,
                "lead": subset.anchor - subset.start,
                "bytes": payloads,
            }
        )

    yield to_record_batch(
        stretches.take(is_first), shuffle_keys[is_first], contents.filter(is_first)
    )
    duplicates = stretches.take(~is_first)
    run_starts = np.flatnonzero(
        duplicates.start != np.append(-1, duplicates.start + duplicates.windows)[:-1]
    )
    duplicates = duplicates.take(run_starts)._replace(
        windows=np.add.reduceat(duplicates.windows, run_starts)
    )
    yield to_record_batch(
        duplicates,
        block["key_id"].to_numpy()[duplicates.text],
        pa.nulls(len(run_starts), pa.binary()),
    )


def _compare_stretch_groups(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert sorted stretches to spans, buffering each shuffle key's group until it is complete."""
    buffered = []
    for batch in batches:
        duplicates = batch.filter(batch["bytes"].is_null())
        yield _windows_to_spans(duplicates, 0, duplicates["windows"].to_numpy(), length)
        batch = batch.filter(batch["bytes"].is_valid())
        group_starts = np.flatnonzero(_differs_from_previous(batch, ["meeting"]))
        if len(group_starts) > 1:
            yield _find_repeated_windows(
                pa.concat_batches([*buffered, batch[: group_starts[-1]]]), length
            )
            buffered, batch = [], batch[group_starts[-1] :]
        buffered.append(batch)
    if buffered:
        yield _find_repeated_windows(pa.concat_batches(buffered), length)


def _find_repeated_windows(stretches: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the spans of duplicate windows.

    Identical windows are the same distance from their anchors, so each distance is compared
    separately.
    """
    stretches = stretches.filter(
        _differs_from_previous(stretches, [*KEY_COLUMNS, "start"])
    )
    data, offsets = blocks.get_bytes_and_offsets(stretches["bytes"])
    window_counts = stretches["windows"].to_numpy()
    anchor_offsets = stretches["lead"].to_numpy()
    num_distances = length - suffixes.head_bytes(length) + 1
    is_duplicate = np.zeros((len(stretches), num_distances + 2), bool)
    for distance in range(num_distances):
        rows = np.flatnonzero(
            (anchor_offsets >= distance) & (anchor_offsets - distance < window_counts)
        )
        window_indices = anchor_offsets[rows] - distance
        first_indices = suffixes.first_occurrence_indices(
            suffixes.extract_substrings(data, offsets[rows] + window_indices, length)
        )
        is_duplicate[rows, window_indices + 1] = first_indices < np.arange(len(rows))
    rows, boundaries = np.nonzero(np.diff(is_duplicate))
    return _windows_to_spans(
        stretches.drop_columns("bytes").take(rows[::2]),
        boundaries[::2],
        boundaries[1::2],
        length,
    )


def _windows_to_spans(
    stretches: pa.RecordBatch, first: np.ndarray | int, after: np.ndarray, length: int
) -> pa.RecordBatch:
    """Return the byte span covered by each stretch's windows in the range ``[first, after)``."""
    start = stretches["start"].to_numpy()
    key_columns = {name: stretches[name] for name in KEY_COLUMNS}
    return pa.record_batch(
        {**key_columns, "start": start + first, "end": start + after + length - 1}
    )


def _differs_from_previous(
    batch: pa.RecordBatch, columns: list[str] | tuple[str, ...]
) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any of ``columns``."""
    values = np.stack([batch[name].to_numpy() for name in columns])
    return np.append(True, (values[:, 1:] != values[:, :-1]).any(axis=0))[: len(batch)]


def _spark_xxhash64(strings: pa.Array) -> np.ndarray:
    """Hash each string, matching the output of Spark's ``xxhash64``."""
    hashes = (
        xxhash.xxh64_intdigest(string, _SPARK_HASH_SEED)
        for string in strings.to_pylist()
    )
    return np.fromiter(hashes, np.uint64, len(strings)).view(np.int64)
