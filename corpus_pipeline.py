"""Prepare raw documents for training: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes the session, the previous stage's output and the table directory. All stages but
the last preserve the input columns, whatever their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platelens.llm.decontamination import drop_leaks
from platelens.llm.documents import text_or_empty
from platelens.llm.jaccard import drop_near_duplicates
from platelens.llm.pieces import encode_pieces
from platelens.llm.quality import filter_by_quality
from platelens.llm.queries import (
    PIECE_MODEL,
    quality_model,
    read_corpus_table,
    tokenizer_file,
)
from platelens.llm.secrets import redact_secrets
from platelens.session import new_work_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows the classifier rejects, including null or blank text. Duplicates score the same."""
    return filter_by_quality(
        docs, quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group. Rows with no words are all kept."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that contains a benchmark item. Rows with null or empty text are kept."""
    return drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``ids`` and ``n_tokens``. Null or empty text produces no token ids."""
    encoded = docs.withColumn(
        "ids", encode_pieces(text_or_empty(), tokenizer_file(PIECE_MODEL))
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, materializing each as Parquet under ``output_dir``."""
    output_dir = output_dir or new_work_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
