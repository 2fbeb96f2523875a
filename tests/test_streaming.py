"""Tests that streams match batch results regardless of batching, ordering, restarts or replays."""

import random
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from platelens.definitions import list_defined_queries
from platelens.errors import CommitConflict
from platelens.sinks.tables import KeyedTable
from platelens.sinks.versions import VersionedFolder
from platelens.sources.tables import read_table, stream_table
from platelens.streaming import clicks, days, queries, sessions
from platelens.streaming.feed import NEW_ROWS, read_current, stream_new_rows
from platelens.streaming.increments import StreamOutput
from tests import awkward, brute_force
from tests.support import (
    append_table_file,
    assert_same_rows,
    run_reference_sql,
    collect_dicts,
    feed,
    feed_row,
    collect_tuples,
    parse_utc,
    write_tables,
)

STREAMED_TABLES = {
    "refresh_days": ["inspection_feed"],
    "stream_feed_files": ["feed_files"],
    "stream_new_rows": ["inspection_feed"],
    "stream_latest_by_place": ["inspection_feed"],
    "stream_venue_scores": ["inspection_feed"],
    "stream_closure_alerts": ["inspection_feed"],
    "stream_rolling_results": ["inspection_feed"],
    "stream_search_sessions": ["search_requests"],
    "stream_search_clicks": ["search_requests", "history_requests"],
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_out_of_order_stream_matches_batch_after_post_commit_crash(
    spark, tmp_path, monkeypatch, name
):
    tables = awkward.tables(seed=11)
    stream_inputs = {table: tables.pop(table) for table in STREAMED_TABLES[name]}
    for rows in stream_inputs.values():
        random.Random(1).shuffle(rows)
    tables_dir = write_tables(tmp_path / "tables", **tables)

    def append_batch_and_run(batch_index):
        for table, rows in stream_inputs.items():
            append_table_file(tables_dir, table, rows[batch_index::3])
        return getattr(queries, name)(spark, tables_dir, str(tmp_path / "out"))

    original_commit = VersionedFolder.commit

    def commit_and_crash(self, **entries):
        original_commit(self, **entries)
        raise RuntimeError("stopped before the progress was saved")

    append_batch_and_run(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(VersionedFolder, "commit", commit_and_crash)
        append_batch_and_run(1)
    result = collect_dicts(append_batch_and_run(2))

    if name in list_defined_queries():
        assert_same_rows(result, collect_dicts(run_reference_sql(tables_dir, name)))
    else:
        assert_same_rows(result, getattr(brute_force, name)(tables_dir))


def test_refresh_days_is_idempotent_on_replay(strained, tmp_path):
    tables = awkward.tables(seed=12)
    tables_dir = write_tables(tmp_path / "tables", **tables)
    output_dir = str(tmp_path / "out")
    initial_rows = collect_dicts(queries.refresh_days(strained, tables_dir, output_dir))
    unnamed_rows = [
        row
        for row in collect_dicts(run_reference_sql(tables_dir, "clean_rows"))
        if not row["is_named"]
    ]

    append_table_file(tables_dir, "inspection_feed", tables["inspection_feed"][::2] * 2)
    assert_same_rows(
        collect_dicts(queries.refresh_days(strained, tables_dir, output_dir)),
        initial_rows,
    )
    assert days.quarantine_table(
        strained, StreamOutput(output_dir)
    ).read().count() == len(unnamed_rows)


def test_score_stream_rejects_resume_with_different_as_of(
    spark, awkward_tables, tmp_path
):
    queries.stream_venue_scores(spark, awkward_tables, str(tmp_path))
    with pytest.raises(CommitConflict, match="2025-08-29"):
        queries.stream_venue_scores(
            spark, awkward_tables, str(tmp_path), as_of=parse_utc("2026-01-01")
        )


def test_running_stream_processes_new_files(spark, tmp_path):
    tables_dir = write_tables(tmp_path / "tables")
    output = StreamOutput(str(tmp_path / "out"), every="100 milliseconds")
    names_df = stream_table(spark, tables_dir, "inspection_feed").select(
        "establishment_name"
    )
    query = stream_new_rows(names_df, output)
    try:
        for batch_names, expected in [("ab", "ab"), ("bc", "abc")]:
            append_table_file(
                tables_dir, "inspection_feed", feed(*map(feed_row, batch_names))
            )
            # Call twice: the first call may return based on a listing that predates the new file.
            query.processAllAvailable()
            query.processAllAvailable()
            assert sorted(
                collect_tuples(read_current(spark, output, NEW_ROWS))
            ) == list(zip(expected))
    finally:
        query.stop()


def test_late_search_merges_sessions_and_reattributes_click(strained, tmp_path):
    def make_search(request_id, time, q):
        return {
            "request_id": request_id,
            "visitor_id": 1,
            "typed_at": make_timestamp(time),
            "q": q,
        }

    def make_timestamp(time):
        return parse_utc(f"2025-08-01 {time}")

    def run_streams():
        sessions_df = queries.stream_search_sessions(
            strained, tables_dir, str(tmp_path / "sessions")
        )
        clicks_df = queries.stream_search_clicks(
            strained, tables_dir, str(tmp_path / "links")
        )
        return sorted(
            collect_tuples(sessions_df, "requests", "final_q")
        ), collect_tuples(clicks_df, "search_id")

    tables_dir = write_tables(
        tmp_path / "tables",
        search_requests=[
            make_search(1, "10:00", "ca"),
            make_search(2, "11:00", "deli"),
        ],
        history_requests=[
            {"request_id": 1, "visitor_id": 1, "clicked_at": make_timestamp("10:40")}
        ],
    )
    assert run_streams() == ([(1, "ca"), (1, "deli")], [(None,)])
    append_table_file(
        tables_dir,
        "search_requests",
        [make_search(3, "10:30", "cafe"), make_search(1, "10:00", "ca")],
    )
    assert run_streams() == ([(3, "deli")], [(3,)])


@pytest.fixture
def files_read(monkeypatch):
    """Record the input files of each partition-pruned KeyedTable read made by a micro-batch."""
    original_read = KeyedTable.read
    files_per_read = []

    def read_spy(table, periods_of=None):
        df = original_read(table, periods_of)
        if periods_of is not None:
            files_per_read.append([Path(file) for file in df.inputFiles()])
        return df

    monkeypatch.setattr(KeyedTable, "read", read_spy)
    return files_per_read


def test_custom_schema_feed_reads_only_affected_quarter_and_refreshes_view(
    spark, tmp_path, files_read
):
    tables_dir = write_tables(
        tmp_path / "tables",
        inspection_feed=feed(
            feed_row(date="Aug 1, 2025", outcome="Closed", establishment_id="7")
        ),
        stored_days=awkward.tables(seed=1)["stored_days"],
    )
    raw_df = stream_table(spark, tables_dir, "inspection_feed").withColumnRenamed(
        "outcome", "Befund"
    )
    days.refresh_days(
        raw_df,
        read_table(spark, tables_dir, "stored_days"),
        StreamOutput(str(tmp_path / "out")),
        {"id": "establishment_id", "result": "befund"},
        ["MMM d, yyyy"],
    ).awaitTermination()
    latest_df = spark.sql(
        "SELECT inspection_date, result FROM latest_by_premise WHERE name = 'Deli'"
    )
    assert collect_tuples(latest_df.filter("premise_id = '7'")) == [
        (date(2025, 8, 1), "CLOSED")
    ]
    assert [{file.parent.name for file in files} for files in files_read] == [
        {"period=20253"}
    ]


@pytest.mark.parametrize(("job", "table"), [(sessions, "sessions"), (clicks, "events")])
def test_micro_batch_reads_stay_bounded_as_history_grows(
    spark, tmp_path, monkeypatch, files_read, job, table
):
    monkeypatch.setattr(job, "KeyedTable", partial(KeyedTable, max_change_sets=1))
    monkeypatch.setattr(
        queries, "stream_table", partial(stream_table, increment_bytes=1)
    )
    tables_dir = write_tables(tmp_path / "tables")
    start_ts = parse_utc("2025-08-01")
    for step in range(8):
        late_ts = start_ts + timedelta(hours=step)
        current_ts = late_ts + timedelta(weeks=9 + step // 4)
        searches = [
            {"request_id": 2 * step + n, "visitor_id": 1, "typed_at": ts, "q": "a"}
            for n, ts in enumerate([late_ts, current_ts])
        ]
        append_table_file(tables_dir, "search_requests", searches)
    run_stream = (
        queries.stream_search_sessions
        if job is sessions
        else queries.stream_search_clicks
    )
    run_stream(spark, tables_dir, str(tmp_path / "out"))

    # Each micro-batch touches two of three weekly partitions, each with a base and one change set.
    dirs_per_read = [len({file.parent for file in files}) for files in files_read]
    assert len(dirs_per_read) >= 8 and max(dirs_per_read) <= 4
    commit_record = VersionedFolder(spark, tmp_path / "out" / table).record
    assert len(commit_record["base"]) + len(commit_record["changes"]) <= 6
