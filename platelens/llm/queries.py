"""Run the corpus operators with production settings on a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platelens.llm.decontamination import find_leaks
from platelens.llm.documents import text_or_empty
from platelens.llm.inner_products import quantize, top_inner_products
from platelens.llm.jaccard import find_jaccard_groups
from platelens.llm.pieces import encode_and_verify
from platelens.llm.quality import LineModel, fit_quality_model, score_quality
from platelens.llm.repeats import remove_repeats
from platelens.llm.secrets import scan_secrets
from platelens.llm.sharding import write_shards
from platelens.llm.token_counts import SENTENCE_END, attribute_tokens
from platelens.session import new_work_folder

PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_RANKS = "byte_bpe_50k.tiktoken"

_STRONG_KINDS = ("assign", "access", "hex")
_RECORD_OVERHEAD_BYTES = 16


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def quality_model(documents: DataFrame, labels: DataFrame) -> LineModel:
    """Fit the quality classifier on the training split, excluding held-out labels."""
    return fit_quality_model(documents, labels.filter(~_is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether it is in the 20% holdout set."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_model(documents, read_corpus_table(spark, data_dir, "labels"))
    scored = score_quality(documents, model)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each (document, benchmark item) pair where the document contains the item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_leaks(read_corpus_table(spark, data_dir, "documents"), benchmark)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th vector."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), 1024).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    model_path = tokenizer_file(PIECE_MODEL, tokenizer_dir)
    documents = read_corpus_table(spark, data_dir, "documents")
    encoded = documents.select(
        "doc_id", encode_and_verify(F.col("text"), model_path).alias("pieces")
    )
    n_tokens = F.zeroifnull(F.array_size("pieces.ids")).cast("long")
    return encoded.select("doc_id", n_tokens.alias("n_tokens"), "pieces.*")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the strong findings."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)
        )
        return F.array_join(spans, ",")

    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in _STRONG_KINDS
        ),
        F.sha2(format_spans(filter_findings(*_STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to 40 shards stratified by source, and return the manifest."""
    documents = read_corpus_table(spark, data_dir, "documents")
    text_bytes = text_or_empty().cast("binary")
    return write_shards(
        documents, output_dir or new_work_folder(spark, "shards"), 40
    ).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + _RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.9 on three-word shingles."""
    return find_jaccard_groups(
        read_corpus_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes and summarize the result per document."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents"), 100).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def sentence_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's total and per-sentence token counts."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ranks_path = tokenizer_file(TOKEN_RANKS, tokenizer_dir)
    return attribute_tokens(documents, ranks_path, SENTENCE_END, rule="largest").drop(
        "text"
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
