"""End-to-end pipeline tests on the sample data, with test cases injected for each stage."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from platelens.llm import queries
from tests.llm.corpus import COLLIDING_COLUMN_NAMES
from tests.support import collect_dicts, load


def write_tables_with_documents(sample_tables, folder, rows):
    for name in ("labels", "benchmark"):
        shutil.copy(f"{sample_tables}/{name}.parquet", folder)
    base_schema = pq.read_schema(f"{sample_tables}/documents.parquet")
    schema = pa.schema(
        [*base_schema, *((name, pa.string()) for name in COLLIDING_COLUMN_NAMES)]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / "documents.parquet")
    return schema.names


def test_each_stage_processes_previous_stage_output(spark, sample_tables, tmp_path):
    rows = load(sample_tables, "documents")
    labels = {row["doc_id"]: row["quality"] for row in load(sample_tables, "labels")}
    good_texts = sorted(
        {r["text"] for r in rows if labels.get(r["doc_id"]) and r["n_chars"] > 3000}
    )
    clean_text, leak_prefix, secret_prefix = (
        text.replace("e", "o") for text in good_texts[::10][:3]
    )
    # The low-quality text and the password are synthetic test data.
    injected = {
        -9: clean_text,
        -8: clean_text,
        -7: clean_text + " More.",
        -6: f"{leak_prefix} {load(sample_tables, 'benchmark')[0]['text']}",
        -5: f"{secret_prefix} password=notARealPassword",
        -4: clean_text.replace(" ", "### "),
        -3: None,
        None: "",
    }
    rows += [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*injected.items(), (-9, clean_text)]
    ]
    columns = write_tables_with_documents(sample_tables, tmp_path, rows)

    result = collect_dicts(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    )
    stages = [
        pq.read_table(tmp_path / "out" / name) for name, _ in corpus_pipeline.STAGES
    ]
    assert all(stage.column_names == columns for stage in stages[:-1])
    retained_ids = [
        sorted(n for n in stage["doc_id"].to_pylist() if n in injected)
        for stage in stages
    ]
    assert retained_ids == [
        [-9, -9, -8, -7, -6, -5],
        [-9, -6, -5],
        [-9, -5],
        [-9, -5],
        [-9, -5],
    ]

    tokenizer = SentencePieceProcessor(
        model_file=queries.tokenizer_file(queries.PIECE_MODEL)
    )
    texts = {row["doc_id"]: tokenizer.decode(row["ids"]) for row in result}
    assert (texts[-9], texts[-5]) == (
        clean_text,
        f"{secret_prefix} password=[REDACTED]",
    )
    assert all(row["n_chars"] == len(texts[row["doc_id"]]) for row in result)
    assert len(result) > len(rows) / 2


def test_pipeline_handles_empty_corpus(spark, sample_tables, tmp_path):
    write_tables_with_documents(sample_tables, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
