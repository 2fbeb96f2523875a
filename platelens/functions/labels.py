"""Map free-text outcomes to canonical results for scoring and statuses for display."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from platelens.functions.reuse import reusable
from platelens.functions.text import null_to_empty

PASS = "PASS"
CONDITIONAL = "CONDITIONAL PASS"
CLOSED = "CLOSED"
OTHER = "OTHER"
KNOWN_RESULTS = (PASS, CONDITIONAL, CLOSED)
FAILED_RESULTS = (CONDITIONAL, CLOSED)

# (keyword, label) pairs matched against an outcome, in order of precedence.
RESULT_KEYWORDS = (
    ("conditional", CONDITIONAL),
    ("closed", CLOSED),
    ("pass", PASS),
    ("fail", CLOSED),
)
STATUS_KEYWORDS = (
    ("pass", "ok"),
    ("cond", "warn"),
    ("fail", "bad"),
    ("closed", "bad"),
    ("hazard", "bad"),
)


def _label_by_keyword(
    text: Column | str, rules: Sequence[tuple[str, str]], default: Column
) -> Column:
    lowered = F.lower(text)
    return F.coalesce(
        *(F.when(lowered.contains(keyword), label) for keyword, label in rules), default
    )


@reusable
def canonical_result(outcome: Column | str) -> Column:
    """PASS, CONDITIONAL PASS or CLOSED; any other outcome upper-cased, and ``''`` for null."""
    return _label_by_keyword(outcome, RESULT_KEYWORDS, F.upper(null_to_empty(outcome)))


def is_known_outcome(outcome: Column | str) -> Column:
    """Check whether the outcome contains a keyword from ``RESULT_KEYWORDS``."""
    return _label_by_keyword(outcome, RESULT_KEYWORDS, F.lit(None)).isNotNull()


@reusable
def status_class(outcome: Column | str, conditional_first: bool = False) -> Column:
    """Map an outcome to its status badge: ``ok``, ``warn``, ``bad`` or ``none``.

    A conditional pass matches "pass" and maps to ``ok`` unless ``conditional_first`` is set.
    """
    rules = STATUS_KEYWORDS
    if conditional_first:
        rules = sorted(rules, key=lambda rule: rule[1] != "warn")
    return _label_by_keyword(outcome, rules, F.lit("none"))
