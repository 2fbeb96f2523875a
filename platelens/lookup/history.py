"""Inspection history per place, as individual lines and as paginated text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platelens.functions.display import NO_HISTORY, detail_line, format_history_line
from platelens.functions.identity import place_key
from platelens.lookup.places import (
    newest_first,
    count_place_variants,
    filter_by_place_variants,
    with_inspected_at,
)
from platelens.plans.ranking import number_rows_per_key

PAGE_LINES = 1000


def get_requested_keys(requests: DataFrame) -> DataFrame:
    """Return the distinct ``place_key`` values of the history requests."""
    return requests.select(
        place_key("place_name", "place_address").alias("place_key")
    ).distinct()


def rank_history_lines(
    keyed_df: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Format each page row as a ``line``, numbered newest first within its ``place_key``."""
    detail = detail_line("code", "violation", "action", "severity")
    line = format_history_line("inspection_date", "result", detail).alias("line")
    lines = with_inspected_at(keyed_df).select(
        "place_key", "inspected_at", "src_seq", line
    )
    ranked_df = number_rows_per_key(
        lines, ["place_key"], newest_first(), "line_no", counts
    )
    return ranked_df.select("place_key", "line_no", "src_seq", "line")


def place_history(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all history lines, including duplicates, for each ``place_key`` in ``keys``."""
    variants = count_place_variants(df, keys)
    return rank_history_lines(filter_by_place_variants(df, variants), variants.table)


def history_timeline(
    df: DataFrame, keys: DataFrame, page_size: int = PAGE_LINES
) -> DataFrame:
    """Render every place's full history as text, in pages of at most ``page_size`` lines.

    A placeholder row without a line is added to the first page of each place in ``keys``, so a
    place with no rows still gets a page with the ``NO_HISTORY`` message.
    """
    variants = count_place_variants(df)
    lines = rank_history_lines(
        filter_by_place_variants(df, variants), variants.table
    ).select(
        "place_key",
        F.ceil(F.col("line_no") / page_size).alias("page_no"),
        F.struct("line_no", "line").alias("entry"),
    )
    placeholders = keys.select("place_key", F.lit(1).alias("page_no"))
    pages = (
        lines.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("place_key", "page_no")
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    )
    line_count = F.array_size("entries")
    timeline = F.when(line_count > 0, F.array_join("entries.line", "\n")).otherwise(
        NO_HISTORY
    )
    return pages.select(
        "place_key",
        "page_no",
        line_count.alias("line_count"),
        timeline.alias("timeline"),
    )
