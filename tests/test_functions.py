"""Test column expressions on known examples and against Python references on random strings."""

import random
from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from platelens.functions import (
    csv_text,
    dates,
    display,
    identity,
    labels,
    numbers,
    risk,
    text,
)
from platelens.operators.fields import clean_header, clean_header_column
from tests import brute_force
from tests.support import collect_tuples, parse_utc


def apply_to_strings(spark, function, values):
    """Apply a column function to each string and return the results in input order."""
    df = spark.createDataFrame(pa.table({"value": pa.array(list(values), pa.string())}))
    return [
        result
        for (result,) in collect_tuples(
            df.select(function(F.col("value")).alias("out"))
        )
    ]


def generate_random_strings(fragments, longest, num_strings=3000):
    rng = random.Random(3)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(longest)))
        for _ in range(num_strings)
    ]


EXAMPLES = {
    labels.canonical_result: {
        " conditional pass ": "CONDITIONAL PASS",
        "Closed, conditional": "CONDITIONAL PASS",
        "Pass, then closed": "CLOSED",
        "Failed to pass": "PASS",
        "FAIL": "CLOSED",
        " pending ": " PENDING ",
        "geschloßen": "GESCHLOSSEN",
        None: "",
    },
    labels.status_class: {
        "CONDITIONAL PASS": "ok",
        "Conditional": "warn",
        "Health hazard": "bad",
        "PENDING": "none",
        None: "none",
    },
    numbers.to_count: {
        "1.9": 1,
        "-1.9": -1,
        "1e2": 100,
        " 0 ": 0,
        "x": 0,
        "NaN": 0,
        None: 0,
    },
    text.fold_text: {
        "Café OLÉ": "cafe ole",
        "ﬁsh ①": "fish 1",
        "Øß": "øß",
        "A™": "aTM",
        None: "",
    },
    clean_header_column: {
        " Min. Per Year ": "min_per_year",
        "Fine ($)": "fine_",
        "Café": "caf_",
    },
    dates.to_instant: {
        "2025-08-01T23:30:00-04:00": parse_utc("2025-08-02 03:30"),
        "2025-08-01 10:15+05:30": parse_utc("2025-08-01 04:45"),
        "08/01/2025": parse_utc("2025-08-01"),
        "1678-01-01T00:00+18:00": parse_utc("1677-12-31 06:00"),
        "2025-02-30": None,
        "12:30:00": None,
        "2025": None,
        "now": None,
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_functions_match_known_examples(strained, function):
    assert apply_to_strings(strained, function, EXAMPLES[function]) == list(
        EXAMPLES[function].values()
    )


@pytest.mark.parametrize(
    ("function", "plain"),
    [
        (text.fold_text, brute_force.fold),
        (text.fold_text, text.fold_string),
        (text.strip, str.strip),
        (text.is_blank, lambda value: not value.strip()),
        (clean_header_column, clean_header),
    ],
)
def test_text_functions_match_python_reference(spark, function, plain):
    fragments = [*"aZ~!\x00\x7f İıΣςßẞǅÅ™ﬁ½한ệ🍜ְ́ͅ͏​﻿", *text.WHITE_SPACE]
    values = generate_random_strings(fragments, longest=6)
    assert apply_to_strings(spark, function, values) == [
        plain(value) for value in values
    ]


def test_number_parsing_matches_python_reference(spark):
    values = generate_random_strings([*"0159.e-+ ,d\n", "1e14", "inf", "٣"], longest=6)
    assert apply_to_strings(spark, numbers.to_number, values) == [
        brute_force.number(v) for v in values
    ]


def test_timestamp_parsing_matches_python_reference(strained):
    days = [
        "2024-02-29",
        "2023-02-29",
        "1969-12-31",
        "2262-01-01",
        "13/1/2024",
        "2024/1/02",
    ]
    times = [
        "",
        "T",
        "T23:59",
        " 00:00:60",
        "t01:02",
        "T01:02:03.",
        "T01:02:03.123456",
        "T1:02",
    ]
    zones = ["", " ", "Z", "z", "-00:00", "+18:00", "-18:30", "+05:60", "+0530", "7"]
    values = [day + time + zone for day in days for time in times for zone in zones]
    assert apply_to_strings(strained, dates.to_instant, values) == [
        brute_force.instant(v) for v in values
    ]


def test_csv_parsing_matches_python_reference(spark):
    def parse_csv(value):
        records = F.transform(csv_text.csv_records(value), csv_text.csv_cells)
        return F.struct(records, csv_text.has_valid_quotes(value))

    values = generate_random_strings([*'aé ,,"""\n\r\\﻿', "\r\n"], longest=14)
    results = [
        tuple(result.values()) for result in apply_to_strings(spark, parse_csv, values)
    ]
    assert results == [brute_force.split_csv(value) for value in values]


def test_large_csv_cell_is_parsed_intact(spark):
    cell = 'a"\r' * 400_000
    csv_record = '"' + cell.replace('"', '""') + '",b'
    assert apply_to_strings(spark, csv_text.csv_cells, [csv_record]) == [[cell, "b"]]


def test_extra_date_formats_are_parsed_as_utc(strained):
    parsed = apply_to_strings(
        strained, lambda value: dates.to_instant(value, ["dd.MM.yyyy"]), ["01.08.2025"]
    )
    assert parsed == [parse_utc("2025-08-01")]


def test_subtracting_year_from_leap_day_preserves_time_of_day(strained):
    year_earlier = dates.years_before(datetime(2024, 2, 29, 23, 30), 1)
    result_df = strained.range(1).select(
        year_earlier.alias("at"), dates.utc_day(year_earlier).alias("day")
    )
    assert collect_tuples(result_df) == [
        (parse_utc("2023-02-28 23:30"), date(2023, 2, 28))
    ]


def test_conditional_first_maps_conditional_pass_to_warning(spark):
    def classify_status(outcome):
        return labels.status_class(outcome, conditional_first=True)

    assert apply_to_strings(spark, classify_status, ["Conditional Pass", "Pass"]) == [
        "warn",
        "ok",
    ]


def test_premise_id_ignores_case_and_surrounding_whitespace_but_not_accents(spark):
    def build_premise_id(name):
        return identity.premise_id(name, F.lit("1 King St"))

    ids = apply_to_strings(
        spark, build_premise_id, ["Café Olé", "　CAFÉ OLÉ\x1f", "Cafe Ole", None, "NaN"]
    )
    assert ids[0] == ids[1] == "37fd3feb5574e41d" != ids[2]
    assert ids[3] == ids[4]


def test_content_digest_avoids_concatenation_collisions(spark):
    rows = [
        ("ab", ""),
        ("a", "b"),
        ("ab", None),
        (None, "ab"),
        ("", None),
        ("a1:1:b", None),
    ]
    df = spark.createDataFrame(rows, "x string, y string")
    assert df.select(identity.content_digest(["x", "y"])).distinct().count() == len(
        rows
    )


def test_risk_scores_and_buckets(spark):
    cases = [
        (0, 0, 0, 1, 100, "safe"),
        (0, 0, 0, 0, 90, "safe"),
        (0, 0, 6, 1, 70, "safe"),
        (0, 0, 7, 1, 65, "caution"),
        (0, 0, 12, 1, 40, "caution"),
        (0, 0, 13, 1, 35, "avoid for now"),
        (0, 5, 0, 1, 50, "caution"),
        (3, 0, 0, 1, 60, "avoid for now"),
        (1, 2, 9, 1, 0, "avoid for now"),
        (0, 1, -9, 1, 100, "caution"),
    ]
    df = spark.createDataFrame(
        [case[:4] for case in cases], "a int, b int, c int, d int"
    )
    score = risk.risk_score(df.a, df.b, df.c, df.d)
    scored_df = df.withColumns(
        {"score": score, "bucket": risk.risk_bucket(score, df.a, df.b)}
    )
    assert collect_tuples(scored_df) == cases


def test_history_lines_omit_empty_fields(spark):
    def format_line(value):
        detail = display.detail_line(value, F.lit(""), F.lit(None), value)
        return display.format_history_line(F.lit("2026-01-01T08:00"), value, detail)

    lines = apply_to_strings(spark, format_line, ["C1", "", None])
    assert lines == ["• 2026-01-01 — C1 — Code: C1 — C1", *["• 2026-01-01 — —"] * 2]
