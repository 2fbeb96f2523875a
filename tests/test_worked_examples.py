"""Hand-computed test cases covering tie-breaking and boundary conditions in the reports.

Expected rows are derived independently of the SQL definitions. They use premise names in place of
premise IDs, and strings for dates and timestamps. All test data is synthetic.
"""

import hashlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from platelens.catalog import discover_queries
from platelens.sinks.tables import KeyedTable
from tests.support import (
    collect_dicts,
    feed,
    feed_row,
    load,
    collect_tuples,
    parse_utc,
    write_tables,
)

QUERIES = discover_queries()
CASES = {}
AVOID = "avoid for now"
CONDITIONAL = "CONDITIONAL PASS"


def sha1(text):
    return hashlib.sha1(text.encode()).hexdigest()


def premise(name, address="1 Main St"):
    return sha1(f"{name}|{address}".lower())[:16]


LOW, MID, HIGH = sorted(["Inn", "Pub", "Bar"], key=premise)
NAMES_BY_PREMISE_ID = {
    premise(name): name for name in ("Deli", "Café", "Cafe", LOW, MID, HIGH)
}


def case(name, rows, columns, expected, options=None, **tables):
    CASES[name] = (
        {"inspection_feed": feed(*rows), **tables},
        options or {},
        columns,
        expected,
    )


def row(day="2025-06-01", outcome="Pass", name="Deli", sent="2025-08-01", **overrides):
    column_aliases = {
        "id": "establishment_id",
        "code": "infraction_code",
        "text": "infraction_details",
        "critical": "critical_infractions",
        "lat": "latitude",
        "lon": "longitude",
    }
    fields = {
        column_aliases.get(column, column): value for column, value in overrides.items()
    }
    return feed_row(
        name, date=day, outcome=outcome, delivered_at=parse_utc(sent), **fields
    )


def make_stored_row(day, name="Deli", **overrides):
    key = {"premise_id": premise(name), "inspection_date": date.fromisoformat(day)}
    defaults = {
        "address": "1 Main St",
        "result": "PASS",
        "critical_cnt": 0,
        "noncritical_cnt": 0,
    }
    return {**key, "name": name, **defaults, **overrides}


TWO_YEAR_BOUNDARY_ROWS = [
    row("2023-08-29T11:59:59", name=LOW),
    row("2023-08-29T12:00:00", name=MID),
    row("2030-01-01", name=""),
    row("soon", name=" "),
    row(name=None),
]
ONE_YEAR_BOUNDARY_ROWS = [
    row("2024-08-29T11:59:59", "Closed", critical="9"),
    *[row("2024-08-29T12:00:00", "Conditional", critical="1")] * 2,
    row("2030-01-01", "Fail"),
    row("2020-01-01", "Closed", LOW),
]
SAME_DAY_ROWS = [
    row("2025-06-01T09:00", "Pass"),
    row("2025-06-01T09:00", "Conditional"),
    row("2025-06-01T17:00", "Closed", lat="1.5", lon="2.5"),
    row("2025-06-01T17:00", "Fined"),
]

case(
    "clean_inspections",
    [
        row(
            "2025-07-31T23:30:00-04:00",
            "Closed, conditional",
            " DELI\t",
            critical="-1.9",
        ),
        row("8/2/2025", "Failed to pass", critical="1e1"),
        row("2025/8/3", " fined", critical="1,5"),
        row("2025-02-30"),
    ],
    "premise_id inspection_date result critical_cnt",
    [
        ("Deli", "2025-08-01 03:30", CONDITIONAL, -1),
        ("Deli", "2025-08-02", "PASS", 10),
        ("Deli", "2025-08-03", " FINED", 0),
    ],
)
case("ingest_counts", TWO_YEAR_BOUNDARY_ROWS, "*", [(5, 1, 1, 3, 4, 3)])
case("trailing_years", TWO_YEAR_BOUNDARY_ROWS, "src_seq", [(2,), (3,), (5,)])
case(
    "run_metadata",
    TWO_YEAR_BOUNDARY_ROWS,
    "window_years total_venues window_start window_end",
    [(0, 3, None, "2025-08-29"), (2, 2, "2023-08-29", "2025-08-29")],
)
case("recent_counters", ONE_YEAR_BOUNDARY_ROWS, "*", [("Deli", 1, 2, 2, 0, 3)])
case(
    "attach_counters",
    ONE_YEAR_BOUNDARY_ROWS,
    "premise_id last_stored_day closed recent_rows",
    [("Deli", "2021-02-01", 1, 3), (LOW, "2020-01-01", 0, 0)],
    stored_days=[
        make_stored_row("2021-01-01"),
        make_stored_row("2021-02-01"),
        make_stored_row("2020-01-01", LOW),
    ],
)
case(
    "publish_release",
    [
        row(critical="1"),
        row(critical="2"),
        row("2020-01-01", critical="4"),
        row(name=None),
    ],
    "*",
    [
        ("inspections", 3, 1, 7),
        ("venues", 1, 1, 3),
        ("days", 3, 2, 22),
        ("quarantine", 1, 1, 0),
        ("metadata", 1, 1, 0),
    ],
    stored_days=[
        make_stored_row("2020-01-01", critical_cnt=8),
        make_stored_row("2020-01-01", LOW, critical_cnt=16),
    ],
)
case(
    "export_inspections",
    [
        row(name=HIGH, code="NA"),
        row("2025-06-01T09:00:00.1", name=LOW, code=" a "),
        row("2025-06-01T09:00:00.1", name=LOW),
        row("2025-06-01T09:00:00.2", name=LOW, code='"b",\n'),
    ],
    "row_no premise_id inspection_date code",
    [
        (1, LOW, "2025-06-01 09:00:00+00:00", '"b",\n'),
        (2, LOW, "2025-06-01 09:00:00+00:00", " a "),
        (3, LOW, "2025-06-01 09:00:00+00:00", ""),
        (4, HIGH, "2025-06-01 00:00:00+00:00", "NA"),
    ],
)
case(
    "export_venue_features",
    [*SAME_DAY_ROWS, row("2020-01-01", "Closed", LOW, lat="1"), row(name=None)],
    "premise_id geometry_type lon lat latest_result score bucket code",
    [
        ("Deli", "Point", 2.5, 1.5, "CLOSED", 35, AVOID, ""),
        (LOW, None, None, None, "CLOSED", 90, "safe", ""),
    ],
)
case(
    "latest_tie_conflicts",
    [*SAME_DAY_ROWS, row("2025-05-01", "Closed", LOW), *[row(name=LOW)] * 2],
    "*",
    [("Deli", "2025-06-01", 4, 3, "CLOSED", 2, CONDITIONAL)],
)
case(
    "day_versions",
    [
        *SAME_DAY_ROWS,
        row(outcome="Conditional", sent="2025-08-02"),
        row(outcome="Conditional", sent="2025-08-03", code=""),
        row(outcome="Conditional", sent="2025-08-04"),
    ],
    "version_no result code valid_from valid_to",
    [
        (1, CONDITIONAL, None, "2025-08-01", "2025-08-03"),
        (2, CONDITIONAL, "", "2025-08-03", "2025-08-04"),
        (3, CONDITIONAL, None, "2025-08-04", None),
    ],
)
case(
    "merge_venue_changes",
    [
        row(sent="2025-07-29 12:00"),
        row(name=LOW, sent="2025-07-29 12:00:01"),
        row("2023-08-01", name=MID, sent="2023-08-02"),
        row("2024-08-01", "Closed", HIGH, sent="2024-08-02"),
    ],
    "*",
    [
        (LOW, "insert", None, None, 100, "safe"),
        (MID, "delete", 90, "safe", None, None),
        (HIGH, "update", 60, AVOID, 90, "safe"),
    ],
)
case(
    "reconcile_store",
    [row("2021-01-02"), row("2021-01-03", "Closed", code=""), row("2021-01-04")],
    "inspection_date state changed_columns",
    [
        ("2021-01-01", "store_only", None),
        ("2021-01-02", "same", None),
        ("2021-01-03", "changed", "result,code"),
        ("2021-01-04", "feed_only", None),
    ],
    stored_days=[
        make_stored_row("2021-01-01"),
        make_stored_row("2021-01-02"),
        make_stored_row("2021-01-03"),
    ],
)
case(
    "result_cards",
    [
        row(
            "6/1/2025", "Conditional Pass", "Café", code="7", text="", severity="Minor"
        ),
        row("2025-06-01", "Closed", "CAFE"),
        row(None, None),
    ],
    "name shown_result status last_day detail",
    [
        ("Café", "Conditional Pass", "ok", "6/1/2025", "Code: 7 — Minor"),
        ("Deli", "—", "none", "—", ""),
    ],
)
case(
    "place_history",
    [
        row("some time ago", "", "Café"),
        row(name="CAFE", text="Mice"),
        row(name="Cafe"),
        row(),
    ],
    "line_no src_seq line",
    [
        (1, 2, "• 2025-06-01 — Pass — Mice"),
        (2, 3, "• 2025-06-01 — Pass"),
        (3, 1, "• some time  — —"),
    ],
    history_requests=[{"place_name": "cafÉ", "place_address": "1 MAIN ST"}] * 2,
)
case(
    "feed_profile",
    [row(code=code) for code in ("b", "b", "B", "B", "", " \t", "🍜🍜🍜", None)],
    "nulls blanks distinct_values max_length top_value top_count",
    [
        (1, 2, 5, 3, "B", 2),
        *[
            (0, 0, 1, len(text), text, 8)
            for text in ("Deli", "1 Main St", "2025-06-01", "Pass")
        ],
        *[(8, 0, 0, None, None, 0)] * 8,
    ],
)
case(
    "feed_row_faults",
    [
        row("2025-08-29T12:00:00", critical="2.0", lat="0", lon="999"),
        row("2025-08-29T12:00:01", critical="-1", lat="0", lon="0"),
        row("soon", "Fined", " ", address=None, critical="", lat="NaN", lon="0"),
    ],
    "*",
    [(2, "future_date"), (2, "bad_count")]
    + [
        (3, fault)
        for fault in ("bad_date", "unknown_result", "no_name", "no_address", "no_point")
    ],
)
case(
    "duplicate_rows",
    [row(code=""), row(sent="2025-08-03"), row(), row(), row(name="deli")],
    "*",
    [(2, 3, 2, "2025-08-01", "2025-08-03")],
)
case(
    "result_label_audit",
    [
        row(outcome=text)
        for text in ("Conditional Pass", "Health hazard", "Failed to pass", "", None)
    ],
    "*",
    [
        ("Conditional Pass", 1, CONDITIONAL, "ok", False),
        ("Health hazard", 1, "HEALTH HAZARD", "bad", False),
        ("Failed to pass", 1, "PASS", "ok", True),
        ("", 2, "", "none", True),
    ],
)
case(
    "coordinate_audit",
    [
        *(
            row("2025-01-01", name=name, lat="10", lon="20")
            for name in ("Deli", LOW, MID, HIGH)
        ),
        row(lat="10.00225", lon="20"),
        row(name=LOW, lat="10.00226", lon="20"),
        row(name=MID, lat="0", lon="0"),
        row(name=HIGH, lat="10"),
    ],
    "*",
    [
        (LOW, "moved", 10, 20, 251),
        (MID, "unusable", 10, 20, None),
        (HIGH, "missing", 10, 20, None),
    ],
)
case(
    "followup_outcomes",
    [
        *(row(day, "Closed") for day in ("2025-08-01", "2025-08-02", "2025-08-05")),
        *(row("2025-08-09"), row("2025-08-29", "Closed"), row("2025-08-30")),
    ],
    "*",
    [
        ("CLOSED", "CLOSED", 2, 0.5, 2, 3),
        ("CLOSED", "PASS", 1, 0.25, 4, 4),
        ("CLOSED", "NONE", 1, 0.25, None, None),
        ("PASS", "CLOSED", 1, 1, 20, 20),
    ],
)
case(
    "overdue_premises",
    [
        *(row("2025-07-30", "Closed", "Cafe"), row("2024-08-29", name="Café")),
        *(
            row("2025-07-29", "Closed"),
            row("2025-08-30"),
            row("2025-07-20", "Conditional", MID),
        ),
        *(row("2024-08-01", name=HIGH), row("2024-08-01", "Fined", LOW)),
    ],
    "priority_no premise_id days_overdue bucket",
    [
        (1, "Deli", 1, AVOID),
        (2, MID, 10, "caution"),
        (3, LOW, 28, "safe"),
        (4, HIGH, 28, "safe"),
    ],
)
case(
    "result_rollup",
    [
        row("2024-12-31T23:59", "Closed"),
        row("2025-01-01", "Conditional"),
        row(),
        row(outcome="?"),
    ]
    + [row(outcome="Fined", name=LOW, critical="2")],
    "*",
    [
        ("2024-12", 1, 1, 0, 0, 1, 0, 1),
        ("2024", 1, 1, 0, 0, 1, 0, 1),
        ("2025-01", 1, 1, 0, 1, 0, 0, 1),
        ("2025-06", 2, 2, 1, 0, 0, 2, 0),
        ("2025", 3, 2, 1, 1, 0, 2, 1 / 3),
        ("all", 4, 2, 1, 1, 1, 2, 0.5),
    ],
)
case(
    "repeat_infractions",
    [
        row(day, code="A")
        for day in ("2021-01-01", "2022-01-01", "2022-01-01", "2023-01-02")
    ]
    + [row("2021-01-02", code="a")],
    "*",
    [("Deli", "A", 3, 1, "2021-01-01", "2023-01-02", 2)],
)
case(
    "top_infractions",
    [row(code=code) for code in "JIHGFEDCBAAA"]
    + [row(code="K", text=text) for text in ("b", " ", " ")]
    + [row("2025-01-01", code="K", text="a")],
    "rank_no code citations usual_text",
    [
        (1, "K", 2, "a"),
        *((rank, code, 1, None) for rank, code in enumerate("ABCDEFGHI", 2)),
    ],
)
case(
    "frequent_infraction_sets",
    [
        row(f"2025-06-0{day}", code=code)
        for day, codes in enumerate(["BA", "ABC", "DD", "A"], 1)
        for code in codes
    ],
    "*",
    [("A", 1, 3, 0.75), ("B", 1, 2, 0.5), ("A,B", 2, 2, 0.5)],
)
SNAPSHOT_BOUNDARY_ROWS = [row("2024-07-01", "Closed"), row("2025-07-01", name=LOW)]
case(
    "score_history",
    SNAPSHOT_BOUNDARY_ROWS,
    "premise_id snapshot_date closed score",
    [
        ("Deli", "2025-07-01", 1, 60),
        ("Deli", "2025-08-01", 0, 90),
        (LOW, "2025-08-01", 0, 100),
    ],
    {"first": date(2025, 7, 1)},
)
case(
    "bucket_transitions",
    [*SNAPSHOT_BOUNDARY_ROWS, row("2025-06-30", "Closed", HIGH)],
    "from_bucket to_bucket premises share",
    [(AVOID, "safe", 1, 0.5), (AVOID, AVOID, 1, 0.5), ("new", "safe", 1, 1)],
    {"first": date(2025, 7, 1)},
)
case(
    "chain_scorecard",
    [
        *(row(outcome="Closed", name="Cafe"), row(outcome="Closed", name="Café")),
        *(
            row(outcome="Conditional", name=" CAFE", address="2"),
            row(name="Cafe", address="3"),
        ),
        *(row(address=address) for address in ("é", "E", "2", " ")),
    ],
    "*",
    [("cafe", 3, 4, 73.75, 1, 2, min("Cafe", "Café", key=premise))],
)
SAMPLED_NAMES = sorted(
    [LOW, MID, HIGH], key=lambda name: sha1(f"2025-08|{premise(name)}")
)[:2]
case(
    "audit_sample",
    [row(), *(row(outcome="Closed", name=name) for name in (LOW, MID, HIGH))],
    "*",
    [("Deli", "safe", 100, 1), *((name, AVOID, 60, 1.5) for name in SAMPLED_NAMES)],
)
case(
    "approx_top_searches",
    [],
    "*",
    [("cafe", 1995, 2000), ("cafe ", 4, 2000)],
    search_requests=[
        {"q": q} for q in ["CAFÉ"] * 1995 + ["cafe "] * 4 + ["x", "́", "", None]
    ],
)
NAME_VARIANT_ROWS = [
    row(name="Cafe"),
    row(name="Cafe ", critical="9"),
    row(outcome="Closed", name="Café"),
]
case(
    "identity_crosswalk",
    [*NAME_VARIANT_ROWS, row(name="CAFE"), row(name="")],
    "*",
    [
        ("Cafe", "cafe|1 main st", 2, 2, 2),
        ("Cafe", "cafe |1 main st", 1, 2, 1),
        ("Café", "cafe|1 main st", 1, 1, 2),
    ],
)
case(
    "scored_places",
    [*NAME_VARIANT_ROWS, row("soon")],
    "name premises lowest_score worst_bucket",
    [("Cafe", 2, 55, AVOID), ("Cafe ", 1, 55, "caution"), ("Deli", 0, None, None)],
)
case(
    "establishment_history",
    [
        row(f"2025-06-0{day}", name=name, id="007")
        for day, name in [(1, "Deli"), (2, " DELI"), (3, LOW), (3, HIGH), (4, "deli")]
    ]
    + [row(id="7"), row(id="")],
    "establishment_id spell_no name valid_from valid_to visit_days",
    [
        ("007", 1, "Deli", "2025-06-01", "2025-06-03", 2),
        ("007", 2, LOW, "2025-06-03", "2025-06-04", 1),
        ("007", 3, "deli", "2025-06-04", None, 1),
        ("7", 1, "Deli", "2025-06-01", None, 1),
    ],
)
LINKED_NAMES = ("Café", "Cafe", "Deli")
case(
    "resolve_premises",
    [
        *(row(outcome="Conditional", name="Café"), row(name="Cafe", id="7")),
        *(
            row(outcome="Conditional", id="7"),
            row(name=LOW, id=""),
            row(name=MID, id=""),
        ),
    ],
    "*",
    [(name, min(LINKED_NAMES, key=premise), 3, 50, "caution") for name in LINKED_NAMES]
    + [(LOW, LOW, 1, 100, "safe"), (MID, MID, 1, 100, "safe")],
)


def readable(value):
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%d %H:%M}".removesuffix(" 00:00")
    return (
        str(value) if isinstance(value, date) else NAMES_BY_PREMISE_ID.get(value, value)
    )


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    def run_case(name, data_dir):
        tables, options, columns, _ = CASES[name]
        result_df = QUERIES[name](spark, write_tables(data_dir, **tables), **options)
        return [
            tuple(map(readable, values))
            for values in collect_tuples(result_df, *columns.split())
        ]

    tests = [test for test in request.session.items if "answers" in test.fixturenames]
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in names
        }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(answers, name):
    assert Counter(answers[name].result()) == Counter(CASES[name][-1])


def test_invalid_rows_are_quarantined_unchanged(spark, awkward_tables, tmp_path):
    QUERIES["feed_row_faults"](spark, awkward_tables, str(tmp_path))
    source_by_seq = {
        row["src_seq"]: row for row in load(awkward_tables, "inspection_feed")
    }
    quarantined = collect_dicts(KeyedTable(spark, tmp_path, ["src_seq"]).read())
    assert quarantined and all(
        row.pop("faults") and row == source_by_seq[row["src_seq"]]
        for row in quarantined
    )


def test_score_history_backfill_overwrites_only_requested_month(spark, tmp_path):
    def backfill(outcome, start_month, end_month):
        data_dir = write_tables(
            tmp_path / outcome, inspection_feed=feed(row("2025-01-15", outcome))
        )
        date_range = date(2025, start_month, 1), date(2025, end_month, 1)
        history_df = QUERIES["score_history"](
            spark, data_dir, str(tmp_path / "out"), *date_range
        )
        return collect_tuples(history_df.orderBy("snapshot_date"), "score")

    assert backfill("Pass", 2, 4) == [(100,), (100,), (100,)]
    assert backfill("Closed", 3, 3) == [(100,), (60,), (100,)]
