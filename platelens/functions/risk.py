"""Premise risk scores and buckets, based on counts over the last twelve months."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SAFE = "safe"
CAUTION = "caution"
AVOID = "avoid for now"

# Starting score, penalties and bucket thresholds (exclusive upper bounds).
MAX_SCORE = 100
CLOSURE_PENALTY = 40
CONDITIONAL_PENALTY = 25
MAX_PENALISED_CONDITIONALS = 2
CRITICAL_PENALTY = 5
NOT_RECENT_PENALTY = 10
AVOID_THRESHOLD = 40
CAUTION_THRESHOLD = 70


def risk_score(
    closed: Column, conditional: Column, critical: Column, any_recent: Column
) -> Column:
    """Compute a score from 0 (worst) to 100. The counts must not be null."""
    penalty = (
        F.when(closed > 0, CLOSURE_PENALTY).otherwise(0)
        + F.least(conditional, F.lit(MAX_PENALISED_CONDITIONALS)) * CONDITIONAL_PENALTY
        + critical * CRITICAL_PENALTY
        + F.when(any_recent.cast("boolean"), 0).otherwise(NOT_RECENT_PENALTY)
    )
    return (MAX_SCORE - F.least(F.greatest(penalty, F.lit(0)), F.lit(MAX_SCORE))).cast(
        "long"
    )


def risk_bucket(score: Column, closed: Column, conditional: Column) -> Column:
    """The advice for a premise. A recent closure or conditional pass outweighs a good score."""
    return (
        F.when((closed > 0) | (score < AVOID_THRESHOLD), AVOID)
        .when((conditional > 0) | (score < CAUTION_THRESHOLD), CAUTION)
        .otherwise(SAFE)
    )


def worst_bucket(bucket: Column) -> Column:
    """Return the most severe risk bucket in a group, or null if it has none."""
    return F.max_by(bucket, F.array_position(F.lit([SAFE, CAUTION, AVOID]), bucket))
