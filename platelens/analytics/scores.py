"""Risk score reports: visit-level scores, monthly history, projections, chains and audit samples."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platelens.functions.dates import micros_of_day, utc_day, years_before
from platelens.functions.risk import AVOID, CAUTION, MAX_SCORE, NOT_RECENT_PENALTY, SAFE
from platelens.functions.text import fold_text, strip
from platelens.operators.scoring import (
    COUNTERS,
    counter_aggregates,
    is_recent,
    with_score,
)
from platelens.plans.ranking import number_rows
from platelens.sinks.tables import PartitionedTable

# The audit samples one in this many venues from each bucket.
AUDIT_SAMPLING_INTERVALS = {AVOID: 2, CAUTION: 5, SAFE: 50}

_RECENT_MONTHS = 12


def visit_scores(scored_visits: DataFrame, as_of: datetime) -> DataFrame:
    """Return each premise's visit-level score and its standard score, which counts every row."""
    renamed_visits = scored_visits.withColumnsRenamed(
        {"critical": "critical_cnt", "noncritical": "noncritical_cnt"}
    )
    is_recent_visit = F.col("visit_date") > utc_day(years_before(as_of, 1))

    def score_cols(prefix: str) -> list[Column]:
        return [F.col(name).alias(f"{prefix}_{name}") for name in ("score", "bucket")]

    scores = with_score(
        renamed_visits.groupBy("premise_id", *score_cols("row")).agg(
            *counter_aggregates(is_recent_visit)
        )
    )
    count_cols = ("closed", "conditional", "critical")
    return scores.select(
        "premise_id", *count_cols, *score_cols("visit"), "row_score", "row_bucket"
    )


def _month_index(day: date) -> int:
    return day.year * 12 + day.month - 1


def snapshot_dates(start_date: date, end_date: date) -> list[date]:
    """Return the first day of each month from ``start_date``'s through ``end_date``'s."""
    months = range(_month_index(start_date), _month_index(end_date) + 1)
    return [date(month // 12, month % 12 + 1, 1) for month in months]


def score_history(
    inspections: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each premise's counts, score and bucket at each of the ``snapshot_dates``.

    Rows are aggregated to monthly counts once. A month's counts take effect at the next snapshot
    and expire twelve snapshots later, so a running sum of these deltas gives every state of a
    premise. Only the fully computed states are exploded across the snapshots they are valid for.
    """
    start_index = _month_index(start_date)
    end_index = _month_index(end_date)
    day = utc_day("inspection_date")
    valid_from = F.col("since")
    monthly_counts = (
        inspections.groupBy(
            "premise_id", (F.year(day) * 12 + F.month(day)).alias("enters")
        )
        .agg(*counter_aggregates(F.lit(True)))
        .filter(F.col("enters") <= end_index)
    )
    effective_month = F.col("enters") + F.when(
        F.col("sign") < 0, _RECENT_MONTHS
    ).otherwise(0)
    deltas = (
        monthly_counts.withColumn("sign", F.explode(F.lit([1, -1])))
        .withColumn("since", F.greatest(effective_month, F.lit(start_index)))
        .filter(valid_from <= end_index)
    )
    running_window = Window.partitionBy("premise_id").orderBy(valid_from)
    states = deltas.select(
        "premise_id",
        valid_from,
        F.lead(valid_from, 1, end_index + 1).over(running_window).alias("until"),
        *(
            F.sum(F.col(name) * F.col("sign")).over(running_window).alias(name)
            for name in COUNTERS
        ),
    ).filter(valid_from < F.col("until"))
    month = F.explode(F.sequence(valid_from, F.col("until") - 1))
    snapshot_date = F.add_months(
        F.lit(start_date.replace(day=1)), F.col("month") - start_index
    )
    return (
        with_score(states)
        .withColumn("month", month)
        .select(
            "premise_id",
            snapshot_date.alias("snapshot_date"),
            "closed",
            "conditional",
            "critical",
            "score",
            "bucket",
        )
    )


def score_history_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table that stores ``score_history``, partitioned by snapshot date."""
    return PartitionedTable(spark, root, "snapshot_date")


def backfill_scores(
    inspections: DataFrame, start_date: date, end_date: date, root: str
) -> DataFrame:
    """Overwrite only the snapshot partitions in the date range, and return the whole table."""
    table = score_history_table(inspections.sparkSession, root)
    table.replace_partitions(
        score_history(inspections, start_date, end_date),
        snapshot_dates(start_date, end_date),
    )
    return table.read()


def bucket_transitions(history: DataFrame, start_date: date) -> DataFrame:
    """Count premises by bucket transition after ``start_date``; first-seen ones start as ``new``."""
    previous_bucket = F.lag("bucket", 1, "new").over(
        Window.partitionBy("premise_id").orderBy("snapshot_date")
    )
    transitions = (
        history.withColumn("from_bucket", previous_bucket)
        .filter(F.col("snapshot_date") > start_date)
        .groupBy("snapshot_date", "from_bucket", F.col("bucket").alias("to_bucket"))
        .agg(F.count("*").alias("premises"))
    )
    from_bucket_total = F.sum("premises").over(
        Window.partitionBy("snapshot_date", "from_bucket")
    )
    return transitions.withColumn("share", F.col("premises") / from_bucket_total)


def bucket_outlook(inspections: DataFrame, as_of: datetime) -> DataFrame:
    """Project the next bucket change of each venue not rated safe, assuming no new rows arrive.

    Builds are assumed to run daily at the time of day of ``as_of``. Rows are aggregated by expiry
    date, so a premise's window partition has at most one row per day.
    """
    expiring_counts = (
        inspections.filter(is_recent(as_of))
        .groupBy("premise_id", _expiry_date(as_of).alias("changes_on"))
        .agg(*counter_aggregates(F.lit(True)))
    )
    desc_window = Window.partitionBy("premise_id").orderBy(F.desc("changes_on"))
    pre_expiry_scores = with_score(
        expiring_counts.withColumns({c: F.sum(c).over(desc_window) for c in COUNTERS})
    )
    transitions = pre_expiry_scores.withColumns(
        {
            "next_score": F.lag("score", 1, MAX_SCORE - NOT_RECENT_PENALTY).over(
                desc_window
            ),
            "next_bucket": F.lag("bucket", 1, SAFE).over(desc_window),
        }
    )
    transition = F.struct("changes_on", "next_score", "next_bucket")
    premises = transitions.groupBy("premise_id").agg(
        F.min_by(F.struct("score", "bucket"), "changes_on").alias("now"),
        F.min(F.when(F.col("next_bucket") != F.col("bucket"), transition)).alias(
            "change"
        ),
    )
    return premises.select("premise_id", "now.*", "change.*").filter(
        F.col("bucket") != SAFE
    )


def _expiry_date(as_of: datetime) -> Column:
    """Return the first build date that excludes a row; a year from 29 February is 1 March."""
    micros = F.unix_micros("inspection_date") - micros_of_day(as_of)
    next_build = F.date_add(utc_day(F.timestamp_micros(micros)), 1)
    return F.date_add(
        F.add_months(F.trunc(next_build, "month"), 12), F.day(next_build) - 1
    )


def bucket_counts() -> list[Column]:
    """Return aggregates that count a group's venues rated ``caution`` and ``avoid for now``."""
    return [
        F.count_if(F.col("bucket") == CAUTION).alias("caution_venues"),
        F.count_if(F.col("bucket") == AVOID).alias("avoid_venues"),
    ]


def chain_scorecard(venues: DataFrame, min_addresses: int = 3) -> DataFrame:
    """Aggregate scores by chain: one normalised name at ``min_addresses`` or more addresses."""
    normalised_cols = {
        "chain_name": strip(fold_text("name")),
        "branch": strip(fold_text("address")),
    }
    return (
        venues.withColumns(normalised_cols)
        .filter((F.col("chain_name") != "") & (F.col("branch") != ""))
        .groupBy("chain_name")
        .agg(
            F.count_distinct("branch").alias("addresses"),
            F.count("*").alias("venues"),
            F.avg("score").alias("mean_score"),
            *bucket_counts(),
            F.min(F.struct("score", "premise_id"))["premise_id"].alias(
                "worst_premise_id"
            ),
        )
        .filter(F.col("addresses") >= min_addresses)
    )


def audit_sample(scores: DataFrame, seed: str) -> DataFrame:
    """Return a deterministic, exact-size sample of each bucket, with inverse-probability weights.

    Each premise id is hashed with the seed, and the lowest hashes in each bucket are selected.
    Hashes are ranked in range partitions across the cluster, which avoids a single task per
    bucket.
    """
    sample_hash = F.sha1(F.concat_ws("|", F.lit(seed), "premise_id")).alias("ticket")
    hashed = scores.select("premise_id", "bucket", "score", sample_hash)
    ranked = number_rows(hashed, ["bucket", "ticket", "premise_id"], "position")
    intervals = F.create_map(
        *(F.lit(part) for entry in AUDIT_SAMPLING_INTERVALS.items() for part in entry)
    )
    # One row per bucket (three at most), so this is safe to broadcast.
    quotas = ranked.groupBy("bucket").agg(
        F.min("position").alias("first"),
        F.count("*").alias("venues"),
        F.ceil(F.count("*") / intervals[F.col("bucket")]).alias("drawn"),
    )
    weight = (F.col("venues") / F.col("drawn")).alias("weight")
    return (
        ranked.join(F.broadcast(quotas), "bucket")
        .filter(F.col("position") < F.col("first") + F.col("drawn"))
        .select("premise_id", "bucket", "score", weight)
    )
