"""Exact top-k maximum inner product search with norm-based pruning.

Vectors are rotated into the SVD basis, which preserves inner products and concentrates most of
their energy in the leading dimensions. Candidates are scanned in descending norm order. By the
Cauchy-Schwarz inequality, a query can stop once its norm times the candidate's is below its k-th
score. A pair is pruned if its inner product over the leading dimensions, plus the product of the
tail norms, is below that score (Li, Chan, Yiu and Mamoulis, "FEXIPRO", 2017). The remaining pairs
are scored with integer arithmetic.

Each query block is cogrouped with each candidate block, and each pairing emits k rows per query.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platelens.llm.blocks import expand_runs
from platelens.plans.ranking import top_per_key

_HEAD_ENERGY = 0.85
_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 2048
_VALUES_PER_BATCH = 1 << 20

# Bounds are relaxed by this fraction of the product of the two norms, well above any rounding error.
_TOLERANCE = 1e-9

_LONG = np.iinfo(np.int64)
_HIT_COLUMNS = ("query_id", "query_key", "vec_id", "score")


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``; return null if any is null or non-finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return each query's top ``k`` candidates: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``vector``, an integer array; other columns are ignored.
    A query never matches a candidate with the same id, and ties go to the smaller ``vec_id``.
    Each task holds about ``block_values`` vector components from each input.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded.
    Queries are deduplicated, while duplicate candidates each get their own rank. Scores are
    clamped to the int64 range. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _filter_valid_vectors(queries).distinct()
    candidates = _filter_valid_vectors(candidates)
    (query_count, query_width), (candidate_count, width) = _get_matrix_shape(
        queries
    ), _get_matrix_shape(candidates)
    width = max(width, query_width, 1)
    rotation, head = _compute_singular_vectors(candidates, width)
    query_blocks = max(ceil(query_count * width / block_values), 1)
    min_candidate_blocks = ceil(
        queries.sparkSession.sparkContext.defaultParallelism / query_blocks
    )
    candidate_blocks = max(
        ceil(candidate_count * width / block_values), min_candidate_blocks
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ):
        return df.select(
            F.col("vec_id").alias("id"),
            F.col("vector").alias("values"),
            F.xxhash64("vector").alias("key"),
            F.pmod(F.hash("vec_id", "vector"), F.lit(num_blocks)).alias(block_col),
            F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
        ).groupBy("across", "down")

    def search_tile(asked: pa.Table, offered: pa.Table) -> pa.Table:
        results = [np.empty((len(_HIT_COLUMNS), 0), np.int64)]
        candidate_vectors = _rotate_vectors(offered, rotation, head)
        candidate_vectors = candidate_vectors.take(
            np.argsort(-candidate_vectors.length)
        )
        for start in range(0, len(asked), _QUERY_BATCH_SIZE):
            query_batch = asked.slice(start, _QUERY_BATCH_SIZE)
            query_indices, ids, scores = _scan_top_k(
                _rotate_vectors(query_batch, rotation, head), candidate_vectors, k
            )
            query_keys = (
                query_batch["id"].to_numpy()[query_indices],
                query_batch["key"].to_numpy()[query_indices],
            )
            results.append(np.stack([*query_keys, ids, scores]))
        return pa.table(list(np.hstack(results)), list(_HIT_COLUMNS))

    hits = (
        group_by_tile(queries, "across", query_blocks, "down", candidate_blocks)
        .cogroup(
            group_by_tile(candidates, "down", candidate_blocks, "across", query_blocks)
        )
        .applyInArrow(search_tile, ", ".join(f"{name} long" for name in _HIT_COLUMNS))
    )
    top_hits = top_per_key(
        hits, ["query_id", "query_key"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return typed.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _get_matrix_shape(df: DataFrame) -> tuple[int, int]:
    return df.agg(F.count("*"), F.zeroifnull(F.max(F.size("vector")))).first()


def _compute_singular_vectors(
    candidates: DataFrame, width: int
) -> tuple[np.ndarray, int]:
    """Return the candidates' right singular vectors and the number needed to reach ``_HEAD_ENERGY``."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((width, width))
        for batch in batches:
            values = _to_matrix(batch["vector"], width).astype(float)
            partial_gram += values.T @ values
        yield pa.record_batch(
            {"cell": np.arange(partial_gram.size), "part": partial_gram.ravel()}
        )

    partial_sums = candidates.select("vector").mapInArrow(
        compute_partial_gram, "cell long, part double"
    )
    cells = partial_sums.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    gram = np.zeros(width * width)
    gram[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    singular_vectors, energy, _ = np.linalg.svd(gram.reshape(width, width))
    return (
        singular_vectors,
        int(np.searchsorted(np.cumsum(energy), _HEAD_ENERGY * energy.sum())) + 1,
    )


class _Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    head: np.ndarray
    length: np.ndarray
    tail_length: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "_Vectors":
        return _Vectors(*(field[indices] for field in self))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    has_value = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _rotate_vectors(table: pa.Table, rotation: np.ndarray, head: int) -> _Vectors:
    values = _to_matrix(table["values"], len(rotation))
    rotated = values @ rotation
    norms = np.linalg.norm(rotated, axis=1), np.linalg.norm(rotated[:, head:], axis=1)
    return _Vectors(table["id"].to_numpy(), values, rotated[:, :head], *norms)


def _scan_top_k(queries: _Vectors, sorted_candidates: _Vectors, k: int) -> np.ndarray:
    """Return the top-k hits as an array with three rows: query index, candidate id and score.

    Candidates must be sorted by descending norm.
    """
    top_hits = np.empty((3, 0), np.int64)
    kth_scores = np.full(len(queries.ids), -np.inf)
    start = 0
    batch_size = min(2 * k, _CANDIDATE_BATCH_SIZE)
    while start < len(sorted_candidates.ids):
        batch = sorted_candidates.take(slice(start, start + batch_size))
        start = start + batch_size
        batch_size = min(2 * batch_size, _CANDIDATE_BATCH_SIZE)
        norm_bounds = queries.length * batch.length[0]
        thresholds = kth_scores - _TOLERANCE * norm_bounds
        active = np.flatnonzero(norm_bounds >= thresholds)
        if not len(active):
            break
        active_queries = queries.take(active)
        pair_bounds = active_queries.head @ batch.head.T + np.outer(
            active_queries.tail_length, batch.tail_length
        )
        needs_scoring = (pair_bounds >= thresholds[active, None]) & (
            active_queries.ids[:, None] != batch.ids
        )
        row, column = np.nonzero(needs_scoring)
        hits = np.stack(
            [
                active[row],
                batch.ids[column],
                _scores(active_queries, row, batch, column),
            ]
        )
        top_hits = np.hstack([top_hits, hits])
        top_hits = top_hits[:, np.lexsort((top_hits[1], ~top_hits[2], top_hits[0]))]
        _, rank = expand_runs(np.bincount(top_hits[0]))
        is_kth = (rank == k - 1) & (top_hits[2] > _LONG.min)
        kth_scores[top_hits[0, is_kth]] = top_hits[2, is_kth]
        top_hits = top_hits[:, rank < k]
    return top_hits


def _scores(
    asked: _Vectors, row: np.ndarray, offered: _Vectors, column: np.ndarray
) -> np.ndarray:
    may_overflow = asked.length.max() * offered.length.max() >= _LONG.max / 2
    query_values = asked.values.astype(object) if may_overflow else asked.values
    scores = np.empty(len(row), np.int64)
    batch_size = ceil(_VALUES_PER_BATCH / query_values.shape[1])
    for start in range(0, len(row), batch_size):
        pairs = slice(start, start + batch_size)
        exact_scores = (query_values[row[pairs]] * offered.values[column[pairs]]).sum(
            axis=1
        )
        scores[pairs] = exact_scores.clip(_LONG.min, _LONG.max)
    return scores
