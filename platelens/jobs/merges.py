"""Jobs that merge changes into persistent tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platelens.functions.dates import timestamp_literal
from platelens.operators import cleaning, days, scoring
from platelens.plans.staging import cached, materialize
from platelens.sinks.tables import DELETED_COLUMN, KeyedTable


def merge_reload(
    inspections: DataFrame, table: KeyedTable, quarantine: KeyedTable
) -> None:
    """Merge a full reload of cleaned rows into the table keyed by premise and day.

    Rows without a name or address go to ``quarantine``, which is keyed by ``src_seq``. Only changed
    rows are written, so repeating the same reload writes none. The ``latest_by_premise`` view is
    then registered on the merged table.
    """
    with cached(inspections) as cached_df:
        quarantine.merge_differences(
            cleaning.select_unnamed_rows(cached_df).hint("rebalance")
        )
        table.merge_differences(days.one_per_day(cleaning.drop_unnamed(cached_df)))
    days.latest_by_premise(table.read())


def venues_as_of(inspections: DataFrame, as_of: datetime, years: int) -> DataFrame:
    """Build a point-in-time snapshot of scored venues from the rows delivered by ``as_of``."""
    delivered = cleaning.drop_unnamed(inspections).filter(
        F.col("delivered_at") <= timestamp_literal(as_of)
    )
    venues = scoring.score_venues(
        cleaning.trailing_years(delivered, years, as_of), as_of
    )
    return venues.select(*scoring.VENUE_COLUMNS)


def diff_venues(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return premises that differ between releases, with ``change_type`` and old and new values."""
    values = F.struct(*(column for column in old_df.columns if column != "premise_id"))
    joined = old_df.select("premise_id", values.alias("old")).join(
        new_df.select("premise_id", values.alias("new")), "premise_id", "full"
    )
    change_type = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .otherwise("update")
    )
    return joined.filter(~F.col("old").eqNullSafe(F.col("new"))).withColumn(
        "change_type", change_type
    )


def apply_venue_changes(table: KeyedTable, changes: DataFrame) -> None:
    """Merge the output of ``diff_venues`` into a venue table. The merge is idempotent."""
    table.merge(
        changes.select(
            "premise_id", "new.*", F.col("new").isNull().alias(DELETED_COLUMN)
        )
    )


def merge_venue_changes(table: KeyedTable, new_df: DataFrame) -> DataFrame:
    """Sync a venue table to ``new_df``, writing only changed rows, and return a change report."""
    changes = materialize(diff_venues(table.read(), new_df))
    apply_venue_changes(table, changes)
    report_fields = [
        (side, column) for side in ("old", "new") for column in ("score", "bucket")
    ]
    return changes.select(
        "premise_id",
        "change_type",
        *(
            F.col(side)[column].alias(f"{side}_{column}")
            for side, column in report_fields
        ),
    )
