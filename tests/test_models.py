"""Evaluate models on held-out data and check for temporal leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations
from statistics import fmean

import pytest

from platelens.datasets import load_clean_feed
from platelens.models import queries, topics
from platelens.models.severity import SEVERITIES
from platelens.settings import as_utc
from tests import brute_force
from tests.support import (
    run_reference_sql,
    collect_dicts,
    feed,
    feed_row,
    load,
    collect_tuples,
    parse_utc,
    write_tables,
)


@pytest.fixture(params=["sample_tables", "awkward_tables", "empty_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def compute_roc_auc(rows, score_fn, label_col):
    positives = [score_fn(row) for row in rows if row[label_col]]
    negatives = [score_fn(row) for row in rows if not row[label_col]]
    return fmean((p > n) + (p == n) / 2 for p in positives for n in negatives)


def mark_visits_closed_after_cutoff(folder, cutoff, tmp_path):
    rows = load(folder, "inspection_feed")
    for row in rows:
        inspected_at = brute_force.instant(row["inspection_date"])
        if inspected_at and inspected_at >= cutoff:
            row["outcome"] = "Closed"
    return write_tables(tmp_path, inspection_feed=rows)


def test_failure_risk_covers_all_premises_with_history(spark, folder):
    history, next_failed = defaultdict(list), {}
    for visit in sorted(
        collect_dicts(run_reference_sql(folder, "inspection_visits")),
        key=lambda v: v["visit_date"],
    ):
        failed = visit["result"] in ("CLOSED", "CONDITIONAL PASS")
        if visit["visit_date"] < date(2025, 1, 1):
            history[visit["premise_id"]].append(failed)
        elif visit["visit_date"] <= date(2025, 8, 29):
            next_failed.setdefault(visit["premise_id"], failed)
    rows = collect_tuples(queries.predict_failed_visits(spark, folder))
    expected = [
        (key, len(outcomes), sum(outcomes), next_failed.get(key))
        for key, outcomes in history.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert all(0 <= row[4] <= 1 for row in rows)


def test_failure_risk_outperforms_historical_rate_without_leakage(
    spark, sample_tables, tmp_path
):
    risks_df = queries.predict_failed_visits(spark, sample_tables)
    eval_rows = collect_dicts(risks_df.filter("next_failed IS NOT NULL"))
    baseline_auc = compute_roc_auc(
        eval_rows, lambda r: r["past_failed"] / r["past_visits"], "next_failed"
    )
    assert (
        compute_roc_auc(eval_rows, lambda row: row["risk"], "next_failed")
        > baseline_auc
    )
    assert fmean(
        row["risk"] - row["next_failed"] for row in eval_rows
    ) == pytest.approx(0, abs=0.04)

    perturbed_folder = mark_visits_closed_after_cutoff(
        sample_tables, queries.TRAIN_BEFORE, tmp_path
    )
    perturbed_risks = dict(
        collect_tuples(
            queries.predict_failed_visits(spark, perturbed_folder), "premise_id", "risk"
        )
    )
    assert perturbed_risks == pytest.approx(
        dict(collect_tuples(risks_df, "premise_id", "risk")), abs=1e-9
    )


def test_severity_is_predicted_for_all_non_training_rows(spark, folder):
    expected = {}
    for row in load(folder, "inspection_feed"):
        label = (row["severity"] or "").strip().lower()
        is_training_row = (
            label in SEVERITIES and row["delivered_at"] < queries.TRAIN_BEFORE
        )
        if (row["infraction_details"] or "").strip() and not is_training_row:
            expected[row["src_seq"]] = label if label in SEVERITIES else None
    rows = collect_tuples(queries.predict_severity(spark, folder))
    assert sorted(row[:2] for row in rows) == sorted(expected.items())
    assert {row[2] for row in rows} <= set(SEVERITIES)


def test_severity_halves_majority_class_baseline_error(spark, sample_tables):
    rows = collect_tuples(
        queries.predict_severity(spark, sample_tables).dropna(), "label", "predicted"
    )
    baseline_errors = len(rows) - max(Counter(label for label, _ in rows).values())
    assert sum(label != predicted for label, predicted in rows) <= baseline_errors / 2


@pytest.mark.parametrize("taught", [[], ["Crucial"], ["Significant", "Crucial"]])
def test_severity_predicts_training_label_or_defaults_to_minor(spark, tmp_path, taught):
    rows = [
        feed_row(
            infraction_details=f"{label} case",
            severity=label,
            delivered_at=parse_utc("2024-01-01"),
        )
        for label in taught
    ]
    rows.append(feed_row(infraction_details="filler " * 5000 + "CRUCIAL CASE"))
    folder = write_tables(tmp_path, inspection_feed=feed(*rows))
    predicted = collect_tuples(queries.predict_severity(spark, folder), "predicted")
    assert predicted == [("crucial" if taught else "minor",)]


def compute_premise_features(folder):
    features = defaultdict(lambda: defaultdict(set))
    for row in collect_dicts(run_reference_sql(folder, "clean_rows")):
        if row["is_identified"]:
            premise = features[row["premise_id"]]
            premise["trigrams"] |= brute_force.trigrams(row["stripped_name"].lower())
            premise["addresses"].add(row["stripped_address"].lower())
            premise["licences"] |= {row["establishment_id"]} - {None, ""}
            premise["deliveries"].add(as_utc(row["delivered_at"]))
    return features


def test_all_same_address_pairs_are_labelled_and_scored(strained, folder):
    expected = [
        (
            id_a,
            id_b,
            (
                bool(a["licences"] & b["licences"])
                if a["licences"] and b["licences"]
                else None
            ),
            max(min(a["deliveries"]), min(b["deliveries"]))
            >= queries.HOLD_OUT_PREMISES_FROM,
        )
        for (id_a, a), (id_b, b) in combinations(
            sorted(compute_premise_features(folder).items()), 2
        )
        if a["addresses"] & b["addresses"]
    ]
    rows = collect_tuples(queries.match_premises(strained, folder))
    assert sorted(row[:4] for row in rows) == expected
    assert all(0 <= row[4] <= 1 for row in rows)


def test_matching_auc_meets_name_similarity_baseline_on_holdout(spark, sample_tables):
    features = compute_premise_features(sample_tables)

    def jaccard_similarity(pair):
        a, b = (features[pair[side]]["trigrams"] for side in ("premise_a", "premise_b"))
        return len(a & b) / max(len(a | b), 1)

    eval_rows = collect_dicts(
        queries.match_premises(spark, sample_tables).filter("held_out").dropna()
    )
    model_auc = compute_roc_auc(
        eval_rows, lambda pair: pair["match_score"], "same_licence"
    )
    assert model_auc >= compute_roc_auc(eval_rows, jaccard_similarity, "same_licence")


def test_forecast_error_does_not_exceed_baseline_plus_tolerance(spark, folder):
    def to_week_index(day):
        return (day - queries.FIRST_FORECAST_WEEK).days // 7

    visits = collect_dicts(run_reference_sql(folder, "inspection_visits"))
    counts = Counter(
        (to_week_index(visit["visit_date"]), visit["result"]) for visit in visits
    )
    rows = collect_dicts(queries.forecast_weekly_visits(spark, folder))
    assert Counter(to_week_index(row["week_start"]) for row in rows) == dict.fromkeys(
        range(12), 4
    )
    for row in rows:
        assert row["actual"] == counts[to_week_index(row["week_start"]), row["result"]]
        prior_year_counts = [counts[week, row["result"]] for week in range(-52, 0)]
        assert row["baseline"] == pytest.approx(fmean(prior_year_counts))
        assert row["forecast"] >= 0
    errors = {
        k: sum(abs(row[k] - row["actual"]) for row in rows)
        for k in ("forecast", "baseline")
    }
    assert errors["forecast"] <= 1.25 * errors["baseline"] + 48


def test_forecast_has_no_temporal_leakage(spark, sample_tables, tmp_path):
    perturbed_folder = mark_visits_closed_after_cutoff(
        sample_tables, parse_utc("2025-05-05"), tmp_path
    )
    original_forecast, perturbed_forecast = (
        {
            (row[0], row[1]): row[4]
            for row in collect_tuples(queries.forecast_weekly_visits(spark, folder))
        }
        for folder in (sample_tables, perturbed_folder)
    )
    assert perturbed_forecast == pytest.approx(original_forecast, abs=1e-9)


def test_forecast_learns_seasonality_from_old_visits(spark, tmp_path):
    def make_visits(week, count):
        day = str(queries.FIRST_FORECAST_WEEK + timedelta(weeks=week))
        return [feed_row(f"Venue {i}", date=day) for i in range(count)]

    rows = [row for week in range(-52, 0) for row in make_visits(week, 2)]
    rows += [
        row
        for week in range(-312, -260)
        for row in make_visits(week, 6 if week < -300 else 2)
    ]
    folder = write_tables(tmp_path, inspection_feed=feed(*rows))
    forecast_df = queries.forecast_weekly_visits(spark, folder)
    assert (
        fmean(
            value
            for (value,) in collect_tuples(
                forecast_df.filter("baseline = 2"), "forecast"
            )
        )
        > 2.5
    )


def test_failure_risk_learns_from_old_visits(spark, tmp_path):
    rows = [
        feed_row(f"Venue {i}", date=f"{year}-03-01", outcome=["Pass", "Closed"][i % 2])
        for i in range(40)
        for year in (2010, 2011)
    ]
    folder = write_tables(tmp_path, inspection_feed=feed(*rows))
    risks_df = queries.predict_failed_visits(spark, folder)
    assert {
        (failed, round(risk))
        for failed, risk in collect_tuples(risks_df, "past_failed", "risk")
    } == {
        (0, 0),
        (2, 1),
    }


def test_rare_terms_in_large_vocabulary_become_topic_labels(spark):
    common_text = " ".join(f"w{i}" for i in range(33_000))
    texts = [
        (common_text, 1),
        (common_text + " w1", 1),
        ("zzmice", 900),
        ("zzmould", 900),
    ]
    topics_df = topics.assign_text_topics(
        spark.createDataFrame(texts, "violation string, count long"), 3
    )
    labels = dict(collect_tuples(topics_df, "violation", "topic_words"))
    assert (labels["zzmice"], labels["zzmould"]) == ("zzmice", "zzmould")


def test_premise_topic_distribution_includes_all_findings(spark, folder):
    findings = {
        (row["premise_id"], row["visit_date"], row["violation"])
        for row in collect_dicts(run_reference_sql(folder, "clean_rows"))
        if row["is_identified"] and (row["violation"] or "").strip()
    }
    totals = collect_tuples(
        queries.violation_topics(spark, folder).groupBy("premise_id").sum()
    )
    assert {row[0]: row[2] for row in totals} == Counter(
        finding[0] for finding in findings
    )
    assert [row[3] for row in totals] == pytest.approx([1] * len(totals))


def test_unsupervised_topics_recover_code_families(spark, sample_tables):
    coded_df = load_clean_feed(spark, sample_tables).filter(
        "code <> '' AND violation <> ''"
    )
    topics_df = coded_df.join(
        topics.assign_text_topics(coded_df.groupBy("violation").count()), "violation"
    )
    families_by_topic = defaultdict(Counter)
    for topic, code in collect_tuples(topics_df, "topic_no", "code"):
        families_by_topic[topic][code[0]] += 1
    assert (
        sum(max(counts.values()) for counts in families_by_topic.values())
        > 0.7 * coded_df.count()
    )
