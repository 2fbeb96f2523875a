"""Test the CRF against exhaustive enumeration, and the quality classifier on held-out documents."""

import random
import zlib
from itertools import pairwise, product
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from platelens.llm import queries
from platelens.llm.crf import LinearChainCRF, fit_crf
from platelens.llm.quality import fit_quality_model, filter_by_quality, score_quality
from tests.llm.corpus import documents, random_text, table
from tests.support import collect_dicts, load, collect_tuples


def labelling_probabilities(model, features):
    """Return the probability of every possible label sequence for one chain."""
    scores = {
        labels: np.exp(
            labels @ features @ model.weights
            + sum(model.transitions[s] for s in pairwise(labels))
        )
        for labels in product((0, 1), repeat=len(features))
    }
    return {labels: score / sum(scores.values()) for labels, score in scores.items()}


def test_marginals_match_exhaustive_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 1, 6, 2])
    model = LinearChainCRF(rng.normal(size=4), rng.normal(size=(2, 2)))
    features = rng.normal(size=(12, 4))
    expected = [
        sum(
            prob * np.array(labels)
            for labels, prob in labelling_probabilities(model, chain).items()
        )
        for chain in np.split(features, np.cumsum(lengths)[:-1])
    ]
    assert model.marginals(features, lengths) == pytest.approx(np.concatenate(expected))


def test_fit_crf_reaches_local_optimum():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(40, 3, 2))
    labels = (features[:, :, 0].cumsum(axis=1) > rng.normal(size=(40, 3))).astype(int)

    def penalised_log_likelihood(params):
        model = LinearChainCRF(params[:2], params[2:].reshape(2, 2))
        probs = [
            labelling_probabilities(model, chain)[tuple(chain_labels)]
            for chain, chain_labels in zip(features, labels)
        ]
        return np.log(probs).sum() - params @ params / 2

    fitted = fit_crf(features.reshape(-1, 2), labels.ravel(), np.full(40, 3))
    fitted_params = np.concatenate([fitted.weights, fitted.transitions.ravel()])
    perturbed = fitted_params + np.vstack([np.eye(6), -np.eye(6)]) * 0.01
    assert penalised_log_likelihood(fitted_params) > max(
        map(penalised_log_likelihood, perturbed)
    )


@pytest.fixture(scope="module")
def sample(spark, sample_tables):
    return [
        queries.read_corpus_table(spark, sample_tables, n)
        for n in ("documents", "labels")
    ]


@pytest.fixture(scope="module")
def model(sample):
    return queries.quality_model(*sample)


def test_classifies_held_out_documents(spark, sample_tables):
    labels = {row["doc_id"]: row["quality"] for row in load(sample_tables, "labels")}
    rows = collect_tuples(queries.quality_scores(spark, sample_tables))
    assert len(rows) == len(load(sample_tables, "documents"))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    for label in (0, 1):
        predictions = [row[3] for row in rows if row[1] and labels.get(row[0]) == label]
        assert fmean(predicted == label for predicted in predictions) > 0.9


def test_held_out_labels_do_not_affect_training(sample, model):
    docs_df, labels_df = sample
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped = F.when(is_held_out, 1 - F.col("quality")).otherwise(F.col("quality"))
    retrained = queries.quality_model(
        docs_df.repartition(2), labels_df.withColumn("quality", flipped)
    )
    assert retrained.field.weights.tolist() == model.field.weights.tolist()


def test_scores_individual_lines_and_edge_case_rows(spark, sample_tables, model):
    good_ids = {
        row["doc_id"] for row in load(sample_tables, "labels") if row["quality"]
    }
    texts = [
        row["text"]
        for row in load(sample_tables, "documents")
        if row["doc_id"] in good_ids
    ]
    good_lines = [
        line.strip() for text in texts for line in text.split("\n") if len(line) > 400
    ][:6]
    # Append synthetic low-quality lines.
    lines = good_lines + [line.replace(" ", "$$$ ") for line in good_lines]
    long_text = "\n".join(good_lines * 500)
    rows = [
        (1, "\n".join(lines)),
        (2, None),
        (3, ""),
        (4, " \n\t"),
        *[(None, long_text)] * 2,
    ]
    input_df = documents(spark, rows)
    mixed_row, *blank_rows, long_row, duplicate_row = collect_dicts(
        score_quality(input_df, model).sort(F.asc_nulls_last("doc_id"))
    )

    assert [round(score) for score in mixed_row["line_scores"]] == [1] * 6 + [0] * 6
    byte_lengths = [len(line.encode()) for line in lines]
    assert mixed_row["score"] == pytest.approx(
        fmean(mixed_row["line_scores"], byte_lengths)
    )
    assert [(row["score"], row["predicted"]) for row in blank_rows] == [(0, 0)] * 3
    assert (
        len(long_row["line_scores"]) == 3000
        and long_row["score"] == duplicate_row["score"] > 0.9
    )
    filtered_df = filter_by_quality(input_df, model, threshold=0.9)
    assert filtered_df.columns == input_df.columns
    assert collect_tuples(filtered_df, "doc_id", "score") == [(None, "extra")] * 2


@pytest.mark.parametrize(
    ("labels", "lowest", "highest"),
    [([], 0.5, 0.5), ([(1, 0), (1, 0), (1, 1), (2, 1), (None, 1), (3, None)], 0, 0.49)],
)
def test_fits_model_with_missing_or_conflicting_labels(spark, labels, lowest, highest):
    docs_df = documents(
        spark, [(1, random_text(random.Random(1), 50)), (2, None), (3, "a b")]
    )
    fitted = fit_quality_model(
        docs_df, table(spark, labels, doc_id=pa.int64(), quality=pa.int32())
    )
    assert (
        lowest
        <= dict(collect_tuples(score_quality(docs_df, fitted), "doc_id", "score"))[1]
        <= highest
    )
    assert score_quality(documents(spark, []), fitted).isEmpty()
