"""Tests that scores over time match a point-in-time recomputation."""

from datetime import datetime, timedelta

import pytest

from platelens.analytics.queries import bucket_outlook
from platelens.datasets import load_premise_scores
from tests.support import (
    collect_dicts,
    feed,
    feed_row,
    collect_tuples,
    parse_utc,
    write_tables,
)


@pytest.mark.parametrize("year", [2023, 2024])
def test_warning_expires_on_predicted_date_around_leap_day(spark, tmp_path, year):
    as_of = parse_utc(f"{year}-06-01 12:00")
    closure_times = [
        parse_utc(f"{year}-02-27 12:00") + timedelta(hours=12 * step)
        for step in range(7)
    ]
    rows = [
        feed_row(str(ts), date=ts.isoformat(), outcome="Closed") for ts in closure_times
    ]
    tables_dir = write_tables(tmp_path, inspection_feed=feed(*rows))

    outlook = collect_dicts(bucket_outlook(spark, tables_dir, as_of))
    assert len(outlook) == len(closure_times)
    for day in {
        row["changes_on"] - timedelta(days=offset)
        for row in outlook
        for offset in (0, 1)
    }:
        scores_df = load_premise_scores(
            spark, tables_dir, datetime.combine(day, as_of.timetz())
        )
        safe_ids = set(
            collect_tuples(scores_df.filter("bucket = 'safe'"), "premise_id")
        )
        assert safe_ids == {
            (row["premise_id"],) for row in outlook if row["changes_on"] <= day
        }
