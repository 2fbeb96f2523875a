"""Test shard assignment against a global sort by exact fractional rank."""

import json
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from platelens.llm import queries
from platelens.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import table
from tests.support import collect_dicts, load, collect_tuples


def make_documents_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def brute_force(input_df, num_shards, seed):
    by_source = defaultdict(list)
    shuffled_df = input_df.orderBy(
        F.xxhash64(F.lit(seed), "doc_id"), F.xxhash64("text")
    )
    for row in collect_tuples(shuffled_df, "doc_id", "text", "source"):
        by_source[row[2]].append(row)
    ranked_rows = sorted(
        (Fraction(2 * rank + 1, 2 * len(rows)), len(rows), json.dumps(source), row)
        for source, rows in by_source.items()
        for rank, row in enumerate(rows)
    )
    shard_sizes = Counter()
    for position, (*_, row) in enumerate(ranked_rows):
        shard = position * num_shards // len(ranked_rows)
        yield *row, shard, shard_sizes[shard]
        shard_sizes[shard] += 1


@pytest.mark.parametrize(
    ("session", "shards", "seed"), [("spark", 7, 0), ("strained", 900, 5)]
)
def test_shard_assignment_matches_global_sort_on_edge_cases(
    request, session, shards, seed
):
    rng = random.Random(1)
    sources = ["hot"] * 405 + ["a", "b", None] * 45 + ["", "c"] * 15 + list("uvwxyz")
    rows = [
        (doc_id, rng.choice(["x", "", None]), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [rows[0], (0, "long " * 99_999, "hot"), (None, "p", "d"), (None, "q", "d")]
    input_df = make_documents_df(request.getfixturevalue(session), rows)
    sharded_df = assign_shards(input_df, shards, seed=seed)
    assert set(sharded_df.columns) == set(input_df.columns)
    actual = collect_tuples(sharded_df, "doc_id", "text", "source", "shard", "slot")
    assert Counter(actual) == Counter(brute_force(input_df, shards, seed))


def test_written_shards_preserve_source_distribution(spark, sample_tables, tmp_path):
    texts = {
        row["doc_id"]: row["text"].encode() for row in load(sample_tables, "documents")
    }
    rows = collect_dicts(
        queries.shard_manifest(spark, sample_tables, str(tmp_path / "out"))
    )
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in rows
    ) == sorted(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert len(list(tmp_path.glob("out/shard=*"))) == 40
    source_totals = Counter(row["source"] for row in rows)
    for shard in range(40):
        shard_rows = [row for row in rows if row["shard"] == shard]
        assert abs(len(shard_rows) - len(rows) / 40) < 1
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        source_counts = Counter(row["source"] for row in shard_rows)
        assert all(
            abs(source_counts[source] - total / 40) < 2
            for source, total in source_totals.items()
        )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        collect_tuples(
            write_shards(make_documents_df(spark, []), str(tmp_path / "out"), 4)
        )
        == []
    )
