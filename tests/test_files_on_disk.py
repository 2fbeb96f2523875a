"""Test that files on disk are parsed like files stored in a table. All test files are synthetic."""

import json
from pathlib import Path

import pytest
from platelens.quality.venue_rules import find_document_violations
from platelens.sources.published import PAGE_HEADERS, read_published
from tests import brute_force
from tests.support import load, session_settings, collect_tuples

SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "150",
    "spark.sql.files.openCostInBytes": "0",
    "spark.sql.files.maxPartitionNum": "4",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
}


def write_landing_files(folder, texts):
    folder.mkdir(exist_ok=True)
    for index, text in enumerate(texts):
        (folder / f"file-{index:03d}").write_bytes((text or "").encode())
    return str(folder)


def test_reads_published_files_with_mixed_layouts(spark, awkward_tables, tmp_path):
    files = sorted(
        load(awkward_tables, "published_files"), key=lambda file: file["file_id"]
    )
    with session_settings(spark, SMALL_PARTITION_CONF):
        records_df = read_published(
            spark, write_landing_files(tmp_path, [file["file_text"] for file in files])
        )
        rows = sorted(
            collect_tuples(
                records_df.filter("name <> '' AND address <> ''").drop("malformed")
            )
        )
    expected = brute_force.lookup_rows(awkward_tables)
    assert [row[1:] for row in rows] == [
        tuple(map(row.get, PAGE_HEADERS)) for row in expected
    ]
