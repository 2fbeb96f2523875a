"""Named reports on visits, infractions, scores and searches."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from platelens.analytics import infractions, scores, sketches, visits
from platelens.datasets import load_clean_feed, load_feed_visits, load_premise_scores
from platelens.operators.scoring import score_venues
from platelens.operators.visits import build_scored_visits
from platelens.session import new_work_folder
from platelens.settings import REPORT_TIME
from platelens.sources.tables import read_table

FIRST_SNAPSHOT = date(2022, 9, 1)
LAST_SNAPSHOT = date(2025, 8, 1)
AUDIT_SAMPLE_SEED = "2025-08"


def closure_spells(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return each premise's closure periods and the visits that ended them."""
    return visits.closure_spells(load_feed_visits(spark, data_dir), as_of.date())


def followup_outcomes(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Summarise result transitions between consecutive visits, with the gaps in days."""
    return visits.followup_outcomes(load_feed_visits(spark, data_dir), as_of.date())


def approx_visit_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Estimate the median and tail quantiles of days to the next visit, by year and result."""
    return visits.visit_gap_quantiles(load_feed_visits(spark, data_dir), as_of.date())


def overdue_premises(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """List the premises that are overdue for a visit, most urgent first."""
    return visits.overdue_premises(
        build_scored_visits(load_clean_feed(spark, data_dir), as_of), as_of.date()
    )


def result_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up visit counts, premise counts and failure rates by month, by year and overall."""
    return visits.result_rollup(load_feed_visits(spark, data_dir))


def repeat_infractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return premises cited for the same infraction again within a year."""
    return infractions.repeat_infractions(load_clean_feed(spark, data_dir))


def top_infractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's ten most cited infractions, with their most common description."""
    return infractions.top_infractions(load_clean_feed(spark, data_dir))


def frequent_infraction_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of infractions that are frequently cited at the same visit."""
    return infractions.frequent_infraction_sets(load_clean_feed(spark, data_dir))


def visit_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Compare visit- and row-level scores to show penalties from duplicate or redelivered rows."""
    return scores.visit_scores(
        build_scored_visits(load_clean_feed(spark, data_dir), as_of), as_of
    )


def score_history(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    first: date = FIRST_SNAPSHOT,
    last: date = LAST_SNAPSHOT,
) -> DataFrame:
    """Backfill each premise's month-start score snapshots for a date range and return the table."""
    out = out or new_work_folder(spark, "score-history")
    return scores.backfill_scores(load_clean_feed(spark, data_dir), first, last, out)


def bucket_transitions(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_SNAPSHOT,
    last: date = LAST_SNAPSHOT,
) -> DataFrame:
    """Count premises by month-over-month risk bucket transition."""
    history = scores.score_history(load_clean_feed(spark, data_dir), first, last)
    return scores.bucket_transitions(history, first)


def bucket_outlook(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Project the date on which each at-risk premise changes bucket as its findings expire."""
    return scores.bucket_outlook(load_clean_feed(spark, data_dir), as_of)


def chain_scorecard(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Compare the scores of chains: businesses that share a name at three or more addresses."""
    venues = score_venues(load_clean_feed(spark, data_dir), as_of, ["name", "address"])
    return scores.chain_scorecard(venues)


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    draw: str = AUDIT_SAMPLE_SEED,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Return a deterministic stratified sample of venues to audit, oversampling riskier buckets."""
    return scores.audit_sample(load_premise_scores(spark, data_dir, as_of), draw)


def approx_premises_inspected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct premises inspected in each month and its trailing twelve months."""
    return sketches.estimate_premises_inspected(load_clean_feed(spark, data_dir))


def approx_top_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the searches frequent enough that their results are worth precomputing."""
    return sketches.top_searches(read_table(spark, data_dir, "search_requests"))
