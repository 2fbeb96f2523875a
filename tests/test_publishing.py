"""End-to-end tests for publishing releases from feed files via the library and the CLI."""

import csv
import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from platelens import cli
from platelens.datasets import load_clean_feed, load_publishable_feed
from platelens.errors import FeedError, ValidationError
from platelens.jobs import daily, exports, merges, per_source, queries, release
from platelens.operators import scoring
from platelens.settings import QUARANTINE, REPORT_TIME, BuildSettings
from platelens.sinks.geojson_files import write_features
from platelens.sinks.tables import KeyedTable
from platelens.sinks.versions import VersionedFolder
from platelens.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    collect_dicts,
    collect_tuples,
    parse_utc,
    write_tables,
)

SETTINGS = BuildSettings(REPORT_TIME)

# This feed and its malformed variants below are synthetic test data.
CSV_HEADER = (
    "Establishment Name,Establishment Address,Inspection Date,Outcome,Infraction Details,"
    "Infraction Code,Critical Infractions,Latitude,Longitude,Min. Per Year\n"
)
FEED_CSV = CSV_HEADER + (
    "Café Olé,1 King St,2025-08-01,Pass,,,0,43.65,-79.38\n"
    'Café Olé,1 King St,2025-03-01,Conditional Pass,"Dirty floor,\n""wet""",007,1,43.65,-79.38\n'
    "Cafe Ole,1 King St,2025-08-10,pass,NA,,0,43.65,-79.38\n"
    "Noodle Bar,2 Queen St,2025-07-01,Closed,Pests,C01,2,43.66,-79.39\n"
    "NOODLE BAR ,2 Queen St,2025-07-01,Failed,No hot water,C02,1.9,43.66,-79.39\n"
    "Old Diner,3 Bay St,2022-01-15,Closed,,,4,43.64,-79.37\n"
    "Edge Grill,4 King St,2024-08-29,Conditional Pass,,,0,,\n"
    "Taco Stop,5 Front St,2025-06-01,Fined,,,7,unknown,-79.36\n"
    "Bad Date Deli,6 Main St,not a date,Pass,,,0,43.60,-79.30\n"
    "Future Foods,7 Main St,2026-01-01,,,,0,43.61,-79.31\n"
)
MISSING_NAME_ROW = ",9 Side St,2025-08-01,Pass\n"


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*_):
    raise SimulatedCrash


@pytest.fixture
def land(tmp_path):
    def write_landing_file(text, name="feed.csv"):
        path = tmp_path / "landing" / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(text.encode())
        return str(path)

    return write_landing_file


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def read_csv_rows(csv_dir):
    rows = []
    for path in sorted(Path(csv_dir).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_release_contains_all_outputs(spark, land, out):
    published = release.publish(spark, land(FEED_CSV), out, SETTINGS)

    assert sorted(
        collect_tuples(
            published.venues(), "name", "latest_result", "score", "bucket", "lat"
        )
    ) == [
        ("Cafe Ole", "PASS", 100, "safe", 43.65),
        ("Café Olé", "PASS", 70, "caution", 43.65),
        ("Edge Grill", "CONDITIONAL PASS", 90, "safe", None),
        ("Future Foods", "", 100, "safe", 43.61),
        ("Noodle Bar", "CLOSED", 45, "avoid for now", 43.66),
        ("Old Diner", "CLOSED", 90, "safe", 43.64),
        ("Taco Stop", "FINED", 65, "caution", None),
    ]
    exported_rows = read_csv_rows(f"{published.path}/inspections")
    assert [row["premise_id"] for row in exported_rows] == sorted(
        row["premise_id"] for row in exported_rows
    )
    assert [
        list(row.values())[3:] for row in exported_rows if row["code"] == "007"
    ] == [
        ["2025-03-01 00:00:00+00:00", "CONDITIONAL PASS", 'Dirty floor,\n"wet"']
        + ["", "", "007", "1", "0"]
    ]
    latest_df = spark.sql(
        "SELECT code FROM latest_by_premise WHERE address = '2 Queen St'"
    )
    assert collect_tuples(latest_df) == [("C02",)]
    assert json.loads(Path(published.path, "metadata.json").read_text()) == {
        "updated_at": "2025-08-29T12:00:00+00:00",
        "source_url": land(FEED_CSV),
        "total_venues": 7,
        "window": {"start": None, "end": "2025-08-29"},
    }


def test_crash_keeps_previous_release_and_retry_preserves_history(
    spark, land, out, monkeypatch
):
    first_release = release.publish(spark, land(FEED_CSV), out, SETTINGS)
    correction_path = land(
        CSV_HEADER + "Old Diner,3 Bay St,2022-01-15,Pass\n" + MISSING_NAME_ROW,
        "next.csv",
    )
    quarantine_settings = replace(SETTINGS, mode=QUARANTINE)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(release, "write_metadata", stop)
        release.publish(spark, correction_path, out, quarantine_settings)
    assert release.Release.current(spark, out) == first_release
    assert first_release.venues().count() == 7

    second_release = release.publish(spark, correction_path, out, quarantine_settings)
    assert second_release.days().count() == first_release.days().count() == 8
    assert collect_tuples(
        second_release.days().filter("name = 'Old Diner'"), "result"
    ) == [("PASS",)]
    assert collect_tuples(second_release.quarantine(), "address", "reason") == [
        ("9 Side St", "null_name")
    ]
    rerun_release = release.publish(spark, correction_path, out, quarantine_settings)
    assert_same_rows(
        collect_dicts(rerun_release.summary()), collect_dicts(second_release.summary())
    )


@pytest.mark.parametrize(
    ("text", "feed_format", "error", "message"),
    [
        (FEED_CSV + MISSING_NAME_ROW, "CSV", ValidationError, "1 rows have no name"),
        (
            FEED_CSV.replace("Outcome", "Grade"),
            "csv",
            FeedError,
            "no column for result",
        ),
        (FEED_CSV.replace("Latitude", "min-per-year"), "csv", FeedError, "clash"),
        (FEED_CSV.replace("Latitude", "OUTCOME"), "csv", FeedError, "clash"),
        (
            FEED_CSV + "a,b,2025-01-01,Pass,,,,,,,surplus\n",
            "csv",
            FeedError,
            "more cells",
        ),
        (FEED_CSV, "xml", FeedError, "unsupported feed format 'xml'"),
        ('{"features": [', "geojson", FeedError, "not a GeoJSON collection"),
    ],
    ids=[
        "unnamed",
        "missing",
        "clash",
        "case clash",
        "long record",
        "format",
        "cut short",
    ],
)
def test_invalid_feed_raises_and_publishes_nothing(
    spark, land, out, text, feed_format, error, message
):
    with pytest.raises(error, match=message):
        release.publish(spark, land(text), out, SETTINGS, feed_format)
    assert not Path(out).exists()


def test_publish_logs_dropped_row_counts(spark, land, out, caplog):
    release.publish(spark, land(FEED_CSV), out, replace(SETTINGS, years=1))
    assert "read 10 rows: 1 had a bad date and 2 were too old" in caplog.messages

    empty_release = release.publish(
        spark, land(CSV_HEADER + "Deli,1 St,soon,Pass\n"), out, SETTINGS
    )
    assert "read 1 rows: 1 had a bad date and 0 were too old" in caplog.messages
    assert collect_tuples(empty_release.metadata(), "total_venues") == [(0,)]


def test_cli_publish_and_lookup(spark, land, out, capsys):
    settings_path = land("--as-of=2025-08-29T12:00\n--years=2\n", "settings.txt")
    cli.main(["publish", land(FEED_CSV), out, f"@{settings_path}"])
    export_path = capsys.readouterr().out.splitlines()[-1] + "/inspections"
    for i, input_path in enumerate([out, export_path]):
        cli.main(["lookup", input_path, "OLÉ", "--save", f"{out}/hits-{i}"])
        hits_df = spark.read.parquet(f"{out}/hits-{i}").orderBy("line_no")
        assert collect_tuples(hits_df, "hit_no", "name", "line") == [
            (1, "Cafe Ole", "• 2025-08-10 — PASS"),
            (1, "Cafe Ole", "• 2025-08-01 — PASS"),
            (
                1,
                "Cafe Ole",
                '• 2025-03-01 — CONDITIONAL PASS — Code: 007 — Dirty floor,\n"wet"',
            ),
        ]
    with pytest.raises(SystemExit, match="unsupported feed format"):
        cli.main(["slim", land(FEED_CSV), out, "--format", "xml"])


def test_cli_date_format_applies_to_slim_lookup_and_sources(spark, land, out):
    csv_text = (
        CSV_HEADER + 'Deli,1 St,"Dec 9, 2024",Closed\nDeli,1 St,"Aug 1, 2025",Pass\n'
    )
    tables_dir = write_tables(
        f"{out}/tables",
        feed_sources=[{"source_id": 1, "source_url": "city"}],
        feed_files=[{"file_id": 1, "source_id": 1, "file_text": csv_text}],
    )
    for command in (
        ["slim", land(csv_text), f"{out}/slim"],
        ["lookup", land(csv_text), "deli", "--save", f"{out}/hits"],
        ["sources", tables_dir, f"{out}/sources"],
    ):
        cli.main([*command, "--date-format", "MMM d, yyyy"])

    slim_path, sources_path = (
        VersionedFolder(spark, f"{out}/{name}").current_path()
        for name in ("slim", "sources")
    )
    assert [row["inspection_date"] for row in read_csv_rows(slim_path)] == [
        "2024-12-09",
        "2025-08-01",
    ]
    assert set(collect_tuples(spark.read.parquet(f"{out}/hits"), "shown_result")) == {
        ("Pass",)
    }
    venues_df = per_source.SourcesRelease(spark, sources_path).venues()
    assert collect_tuples(venues_df, "latest_date") == [(date(2025, 8, 1),)]


def test_cli_passes_options_to_named_query(spark, sample_tables, out):
    cli.main(
        ["query", "venue_scores", sample_tables, "--as-of", "2300-01-01", "--save", out]
    )
    assert set(collect_tuples(spark.read.parquet(out), "score", "bucket")) == {
        (90, "safe")
    }


def test_cli_unused_lists_superseded_exports(spark, land, out, capsys):
    for _ in range(2):
        cli.main(["slim", land(FEED_CSV), out])
    superseded_path, _ = capsys.readouterr().out.splitlines()
    cli.main(["unused", out])
    assert capsys.readouterr().out.splitlines() == [superseded_path]


def test_shards_are_valid_geojson_with_bounded_size(spark, sample_tables, out):
    inspections_df = load_publishable_feed(spark, sample_tables)
    venues_df = scoring.score_venues(
        inspections_df, REPORT_TIME, scoring.FULL_DESCRIPTION_COLUMNS
    )
    write_features(scoring.to_geojson_features(venues_df), out, shard_bytes=50_000)
    shards = [path.read_bytes() for path in Path(out).glob("*.json")]
    features = [
        feature for shard in shards for feature in json.loads(shard)["features"]
    ]
    assert len(features) == venues_df.count()
    assert max(map(len, shards)) <= 50_000 + max(
        len(json.dumps(feature)) for feature in features
    )
    assert not any(brute_force.find_document_errors(shard) for shard in shards)


def test_invalid_venue_blocks_export(spark, awkward_tables, out):
    inspections_df = load_clean_feed(spark, awkward_tables)
    venues_df = scoring.score_venues(
        inspections_df, REPORT_TIME, scoring.FULL_DESCRIPTION_COLUMNS
    )
    with pytest.raises(ValidationError, match="properties.(name|address) is invalid"):
        exports.export_venues(venues_df, out)
    assert not Path(out).exists()


def test_property_type_mismatch_blocks_export(spark, sample_tables, out):
    inspections_df = load_publishable_feed(spark, sample_tables)
    venues_df = scoring.score_venues(
        inspections_df, REPORT_TIME, scoring.FULL_DESCRIPTION_COLUMNS
    )
    with pytest.raises(
        ValidationError, match="properties.counts_12mo.closed is invalid"
    ):
        exports.export_venues(venues_df.withColumn("closed", F.col("closed") / 2), out)


def test_daily_rebuild_resumes_from_interrupted_run(
    spark, awkward_tables, out, monkeypatch
):
    date_range = (date(2025, 8, 27), date(2025, 8, 29))
    inspections_df = load_clean_feed(spark, awkward_tables)
    writers = iter([daily.write_metadata, stop])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(daily, "write_metadata", lambda *args: next(writers)(*args))
        daily.daily_rebuild(inspections_df, *date_range, "feed", out)
    with pytest.raises(FileNotFoundError, match="2025-08-28"):
        daily.summarize_releases(spark, *date_range, out)

    assert (
        daily.daily_rebuild(inspections_df, *date_range, "feed", out)
        == daily.run_dates(*date_range)[1:]
    )
    assert daily.daily_rebuild(inspections_df, *date_range, "feed", out) == []
    expected = run_reference_sql(awkward_tables, "daily_rebuild")
    assert_same_rows(
        collect_dicts(daily.summarize_releases(spark, *date_range, out)),
        collect_dicts(expected),
    )


def test_build_sources_partitions_by_source_and_preserves_history(
    spark, awkward_tables, out
):
    sources_df = read_table(spark, awkward_tables, "feed_sources")
    files_df = read_table(spark, awkward_tables, "feed_files")
    full_release = per_source.build_sources(sources_df, files_df, REPORT_TIME, out)

    outputs = {
        path.name
        for path in Path(full_release.path, "sources", "source_id=0").iterdir()
    }
    assert outputs == {
        f"output={name}" for name in ("venues", "inspections", "days", "metadata")
    }
    metadata_counts = collect_tuples(
        full_release.metadata().filter("total_venues > 0"), "source_id", "total_venues"
    )
    assert sorted(metadata_counts) == sorted(
        collect_tuples(full_release.venues().groupBy("source_id").count())
    )
    landed_files = brute_force.load_landed_files(awkward_tables)
    expected_rejected = [
        (file.file_id, file.status) for file in landed_files if file.status != "ok"
    ]
    assert (
        sorted(collect_tuples(full_release.rejected_files(), "file_id", "status"))
        == expected_rejected
    )
    assert not full_release.quarantine().isEmpty()

    subset_release = per_source.build_sources(
        sources_df, files_df.filter("source_id = 1"), REPORT_TIME, out
    )
    assert_same_rows(
        collect_dicts(subset_release.days()), collect_dicts(full_release.days())
    )


def test_upsert_days_is_idempotent(spark, awkward_tables, out):
    queries.upsert_days(spark, awkward_tables, out)
    initial_files = set(Path(out, "days").rglob("*.parquet"))
    rerun_df = queries.upsert_days(spark, awkward_tables, out)
    assert set(Path(out, "days").rglob("*.parquet")) == initial_files
    assert spark.table("latest_by_premise").count() == len(
        set(collect_tuples(rerun_df, "premise_id"))
    )
    assert_same_rows(
        collect_dicts(rerun_df),
        collect_dicts(run_reference_sql(awkward_tables, "upsert_days")),
    )
    unnamed_rows = [
        row
        for row in collect_dicts(run_reference_sql(awkward_tables, "clean_rows"))
        if not row["is_named"]
    ]
    assert KeyedTable(spark, f"{out}/quarantine", ["src_seq"]).read().count() == len(
        unnamed_rows
    )


def test_applying_venue_changes_to_old_snapshot_yields_new_snapshot(
    spark, sample_tables, out
):
    inspections_df = load_clean_feed(spark, sample_tables)
    old_df, new_df = (
        merges.venues_as_of(inspections_df, as_of, 2)
        for as_of in (parse_utc("2025-07-29"), REPORT_TIME)
    )
    table = KeyedTable(spark, out, ["premise_id"])
    table.replace(old_df)
    changes_df = merges.diff_venues(old_df, new_df)
    assert set(collect_tuples(changes_df, "change_type")) == {
        ("insert",),
        ("update",),
        ("delete",),
    }
    for _ in range(2):
        merges.apply_venue_changes(table, changes_df)
        assert_same_rows(collect_dicts(table.read()), collect_dicts(new_df))
