"""Score document quality with a line-level conditional random field (CRF).

Each line is labelled good or bad based on its own shape features and on the features and labels
of the adjacent lines. A document's score is the expected fraction of its bytes that are in good
lines. Scoring takes one pass without a shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platelens.llm import blocks
from platelens.llm.crf import LinearChainCRF, fit_crf
from platelens.llm.documents import text_or_empty, with_struct_fields

THRESHOLD = 0.3

# Byte classes. Any byte that is not listed is classified as a symbol.
_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _PAUSE, _WIDE, _SYMBOL = _KINDS = range(8)
_BYTE_KINDS = np.full(256, _SYMBOL, np.uint8)
_BYTE_KINDS[list(b"abcdefghijklmnopqrstuvwxyz")] = _LOWER
_BYTE_KINDS[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = _UPPER
_BYTE_KINDS[list(b"0123456789")] = _DIGIT
_BYTE_KINDS[list(b" \t\v\f\r")] = _SPACE
_BYTE_KINDS[list(b".?")] = _STOP
_BYTE_KINDS[list(b",;:'\"()-")] = _PAUSE
_BYTE_KINDS[128:] = _WIDE

_NUM_SHAPE_FEATURES = len(_KINDS) + 8
_SHORT_WORD_BYTES = 3
_MIN_SCALE = 0.05
_HALF_WEIGHT_BYTES = 40


class LineModel(NamedTuple):
    """A fitted classifier: feature means, feature scales (``spread``) and the CRF (``field``)."""

    mean: np.ndarray
    spread: np.ndarray
    field: LinearChainCRF


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 10_000,
    max_lines: int = 100,
) -> LineModel:
    """Fit the model to ``labels`` (``doc_id``, ``quality`` 0 or 1), using only text features.

    Training uses a bounded sample: ``max_documents`` labelled documents, selected by a hash of
    their ids, and at most ``max_lines`` evenly spaced lines of each. Lines inherit their document's
    label. Documents are concatenated in pairs, or the CRF would never see the label change.

    Null labels, null ids and blank texts are ignored. Duplicate labels are resolved by majority
    vote, with ties counted as good. With no training data, every line scores 0.5.
    """
    sample_key = F.xxhash64("doc_id")
    sampled_labels = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((F.avg("quality") >= 0.5).cast("int").alias("good"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(sample_key)
        .limit(max_documents)
    )
    features_col = blocks.map_blocks(
        lambda texts: _sample_shape_features(texts, max_lines),
        "array<float>",
        text_or_empty(),
    )
    sample = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "good", features_col.alias("shapes"))
        .filter(F.size("shapes") > 0)
        .orderBy(sample_key, "shapes")
        .limit(max_documents)
        .toArrow()
    )
    shape_features = (
        pc.list_flatten(sample["shapes"])
        .to_numpy()
        .reshape(-1, _NUM_SHAPE_FEATURES)
        .astype(float)
    )
    line_counts = (
        pc.list_value_length(sample["shapes"]).to_numpy() // _NUM_SHAPE_FEATURES
    )
    chain_lengths = np.bincount(np.arange(len(line_counts)) // 2, line_counts).astype(
        int
    )
    scaling_data = (
        shape_features if len(shape_features) else np.zeros((1, _NUM_SHAPE_FEATURES))
    )
    mean = scaling_data.mean(axis=0)
    scale = np.maximum(scaling_data.std(axis=0), _MIN_SCALE)
    line_labels = np.repeat(sample["good"].to_numpy(), line_counts)
    crf = fit_crf(
        _build_features(shape_features, chain_lengths, mean, scale),
        line_labels,
        chain_lengths,
    )
    return LineModel(mean, scale, crf)


def score_quality(
    documents: DataFrame, model: LineModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace the ``score``, ``line_scores`` and ``predicted`` columns.

    ``line_scores`` holds each non-blank line's probability of being good, and ``score`` is their
    length-weighted mean. ``predicted`` is 1 when ``score >= threshold``. Null, empty or blank text
    scores 0. Each row is scored independently and in full, so duplicate rows get the same score.
    """

    def score_block(texts: pa.Array) -> pa.Array:
        lines, doc_indices = _split_lines(texts)
        line_counts = np.bincount(doc_indices, minlength=len(texts))
        chain_lengths = line_counts[line_counts > 0]
        features = _build_features(
            _extract_shape_features(lines, doc_indices),
            chain_lengths,
            model.mean,
            model.spread,
        )
        line_scores = model.field.marginals(features, chain_lengths)
        line_lengths = pc.binary_length(lines).to_numpy()
        total_bytes = np.maximum(np.bincount(doc_indices, line_lengths, len(texts)), 1)
        doc_scores = (
            np.bincount(doc_indices, line_lengths * line_scores, len(texts))
            / total_bytes
        )
        return blocks.to_struct_array(
            score=doc_scores.round(12),
            line_scores=blocks.to_list_array(line_scores, line_counts),
        )

    scores = blocks.map_blocks(
        score_block, "score double, line_scores array<double>", text_or_empty()
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return with_struct_fields(documents, scores).withColumn("predicted", predicted)


def filter_by_quality(
    documents: DataFrame, model: LineModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_quality`` predicts to be good, unchanged."""
    scored = score_quality(
        documents.select(F.struct("*").alias("row"), "text"), model, threshold
    )
    return scored.filter(F.col("predicted") == 1).select("row.*")


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the trimmed, non-blank lines and the document index of each."""
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(lines_by_doc.flatten())
    is_nonblank = pc.not_equal(lines, "")
    return (
        lines.filter(is_nonblank),
        pc.list_parent_indices(lines_by_doc).filter(is_nonblank).to_numpy(),
    )


def _extract_shape_features(lines: pa.Array, doc_indices: np.ndarray) -> np.ndarray:
    """Compute language-agnostic shape features for each line. Column 0 is the log length."""
    data, offsets = blocks.get_bytes_and_offsets(lines)
    num_lines = len(lines)
    line_lengths = np.diff(offsets)
    kinds = _BYTE_KINDS[data]
    bin_indices = np.repeat(np.arange(num_lines) * len(_KINDS), line_lengths) + kinds
    kind_counts = np.bincount(bin_indices, minlength=num_lines * len(_KINDS)).reshape(
        num_lines, len(_KINDS)
    )

    words = blocks.split_words(lines)
    word_counts = np.bincount(words.text, minlength=num_lines)
    line_word_keys = words.text << 32 | words.code
    doc_line_keys = doc_indices << 32 | lines.dictionary_encode().indices.to_numpy()
    is_first_occurrence = np.zeros(num_lines)
    is_first_occurrence[np.unique(doc_line_keys, return_index=True)[1]] = 1

    def word_fraction(condition: np.ndarray) -> np.ndarray:
        return np.bincount(words.text[condition], minlength=num_lines) / word_counts

    return np.column_stack(
        [
            np.log(line_lengths),
            np.sqrt(kind_counts / line_lengths[:, None]),
            np.log(line_lengths / word_counts),
            word_fraction(words.sizes() <= _SHORT_WORD_BYTES),
            word_fraction(np.diff(line_word_keys, prepend=-1) == 0),
            word_fraction(np.diff(np.sort(line_word_keys), prepend=-1) == 0),
            kinds[offsets[:-1]] == _LOWER,
            kinds[offsets[1:] - 1] == _STOP,
            is_first_occurrence,
        ]
    )


def _sample_shape_features(texts: pa.Array, max_lines: int) -> pa.Array:
    lines, doc_indices = _split_lines(texts)
    line_counts = np.bincount(doc_indices, minlength=len(texts))
    sample_sizes = np.minimum(line_counts, max_lines)
    doc, position = blocks.expand_runs(sample_sizes)
    line_indices = (
        blocks.lengths_to_offsets(line_counts)[doc]
        + position * line_counts[doc] // sample_sizes[doc]
    )
    shape_features = _extract_shape_features(lines, doc_indices)[line_indices].astype(
        np.float32
    )
    return blocks.to_list_array(
        shape_features.ravel(), sample_sizes * _NUM_SHAPE_FEATURES
    )


def _build_features(
    shape_features: np.ndarray,
    chain_lengths: np.ndarray,
    mean: np.ndarray,
    scale: np.ndarray,
) -> np.ndarray:
    """Standardize features and add those of adjacent lines, down-weighting noisy short lines."""
    line_lengths = np.exp(shape_features[:, :1])
    scaled = (shape_features - mean) / scale
    weighted = scaled * line_lengths / (line_lengths + _HALF_WEIGHT_BYTES)
    chain, position = blocks.expand_runs(chain_lengths)
    is_first = position == 0
    is_last = position == chain_lengths[chain] - 1
    prev_features = np.roll(weighted, 1, axis=0) * ~is_first[:, None]
    next_features = np.roll(weighted, -1, axis=0) * ~is_last[:, None]
    return np.column_stack(
        [
            np.ones(len(scaled)),
            is_first,
            is_last,
            scaled,
            weighted,
            prev_features,
            next_features,
        ]
    )
