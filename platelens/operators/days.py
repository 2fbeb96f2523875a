"""Operations on the keyed table, which holds one row per premise and UTC day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platelens.functions.dates import utc_day
from platelens.operators.cleaning import INSPECTION_COLUMNS
from platelens.plans.ranking import first_per_key, top_per_key

DAY_KEY = ("premise_id", "inspection_date")
DAY_VALUE_COLUMNS = tuple(
    column for column in INSPECTION_COLUMNS if column not in DAY_KEY
)
LATEST_VIEW = "latest_by_premise"


def quarter_partition() -> Column:
    """Return a stored row's year-quarter partition value, such as 20253 for Q3 2025."""
    return F.year("inspection_date") * 10 + F.quarter("inspection_date")


def truncate_to_day(inspections: DataFrame) -> DataFrame:
    """Truncate ``inspection_date`` to its UTC day, keeping the timestamp as ``inspected_at``."""
    timestamp = F.col("inspection_date")
    return inspections.withColumns(
        {"inspected_at": timestamp, "inspection_date": utc_day(timestamp)}
    )


def standing() -> Column:
    """Return the deduplication priority of a row from ``truncate_to_day``.

    The earliest inspection of the day ranks highest. Ties go to the last row in source order.
    """
    return F.struct((-F.unix_micros("inspected_at")).alias("earliness"), "src_seq")


def one_per_day(inspections: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate to one row per premise, day and any extra key columns in ``within``."""
    deduplicated = first_per_key(
        truncate_to_day(inspections), [*DAY_KEY, *within], [standing().desc()]
    )
    return deduplicated.select(*within, *INSPECTION_COLUMNS)


def upsert_days(
    stored: DataFrame | None, inspections: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate a reload as in ``one_per_day`` and upsert it into ``stored``, if given.

    Matching rows are replaced in full and none are deleted. Stored rows have the lowest priority
    for their key, so one shuffle handles both the deduplication and the upsert.
    """
    candidates = truncate_to_day(inspections).select(
        *within, *INSPECTION_COLUMNS, standing().alias("standing")
    )
    if stored is not None:
        stored = stored.select(*within, *INSPECTION_COLUMNS)
        candidates = candidates.unionByName(stored, allowMissingColumns=True)
    return first_per_key(candidates, [*DAY_KEY, *within], [F.desc("standing")]).drop(
        "standing"
    )


def latest_by_premise(days: DataFrame) -> DataFrame:
    """Return the latest row per premise, also registered as the temp view ``latest_by_premise``."""
    latest = top_per_key(days, ["premise_id"], [F.desc("inspection_date")], 1, "rn")
    latest.createOrReplaceTempView(LATEST_VIEW)
    return latest


def reconcile_days(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Diff a ``one_per_day`` batch against ``stored``, giving each key's state and changed columns."""
    old, new = F.col("old"), F.col("new")
    joined = stored.select(*DAY_KEY, F.struct(*DAY_VALUE_COLUMNS).alias("old")).join(
        batch.select(*DAY_KEY, F.struct(*DAY_VALUE_COLUMNS).alias("new")),
        list(DAY_KEY),
        "full",
    )
    state = (
        F.when(new.isNull(), "store_only")
        .when(old.isNull(), "feed_only")
        .when(old.eqNullSafe(new), "same")
        .otherwise("changed")
    )
    diff_columns = F.concat_ws(
        ",", *(F.when(~old[c].eqNullSafe(new[c]), c) for c in DAY_VALUE_COLUMNS)
    )
    changed_columns = F.when(state == "changed", diff_columns)
    return joined.select(
        *DAY_KEY, state.alias("state"), changed_columns.alias("changed_columns")
    )


def day_versions(inspections: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history for each premise and day, versioned by delivery time.

    An unchanged redelivery does not create a version. Each window partition holds one row per
    delivery of that day, regardless of how many rows the deliveries contained.
    """
    delivery_window = Window.partitionBy(*DAY_KEY).orderBy("delivered_at")
    values = F.struct(*DAY_VALUE_COLUMNS)
    return (
        one_per_day(inspections, within=["delivered_at"])
        .withColumn("restated", values.eqNullSafe(F.lag(values).over(delivery_window)))
        .filter(~F.col("restated"))
        .select(
            *INSPECTION_COLUMNS,
            F.row_number().over(delivery_window).alias("version_no"),
            F.col("delivered_at").alias("valid_from"),
            F.lead("delivered_at").over(delivery_window).alias("valid_to"),
        )
    )
