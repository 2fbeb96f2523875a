"""Estimates from mergeable sketches, which avoid shuffling every premise or search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platelens.functions.dates import utc_day
from platelens.functions.text import fold_text

MIN_SEARCH_SUPPORT = 0.002

# 2 ** 14 registers give a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14
_TRAILING_MONTHS = 12


def estimate_premises_inspected(inspections: DataFrame) -> DataFrame:
    """Estimate distinct premises for each month with data, and for its trailing twelve months.

    Rows are aggregated once into monthly HyperLogLog sketches, which are unioned to cover a year.
    """
    monthly_sketches = inspections.groupBy(
        F.trunc(utc_day("inspection_date"), "month").alias("month")
    ).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg("premise_id", _HLL_LG_CONFIG_K).alias("sketch"),
    )
    is_report_month = F.col("age") == 0
    return (
        monthly_sketches.withColumn(
            "age", F.explode(F.lit(list(range(_TRAILING_MONTHS))))
        )
        .groupBy(F.add_months("month", "age").alias("month_start"))
        .agg(
            F.max(F.when(is_report_month, F.col("rows"))).alias("row_count"),
            F.max(F.when(is_report_month, F.hll_sketch_estimate("sketch"))).alias(
                "premises"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("premises_12mo"),
        )
        .filter(F.col("row_count").isNotNull())
    )


def top_searches(
    requests: DataFrame, min_support: float = MIN_SEARCH_SUPPORT
) -> DataFrame:
    """Return exact counts of normalised searches that make up at least ``min_support`` of the log.

    A frequent-items sketch yields at most ``2 / min_support`` candidates with no false negatives.
    A second pass counts those and groups the long tail under one key to avoid shuffling it.
    """
    query_col = F.col("folded_q")
    queries = requests.select(fold_text("q").alias("folded_q")).filter(query_col != "")
    candidates = queries.freqItems(["folded_q"], min_support / 2)
    candidates = candidates.select(F.explode(candidates.columns[0]).alias("candidate"))
    counts = (
        queries.join(F.broadcast(candidates), query_col == F.col("candidate"), "left")
        .groupBy(F.col("candidate").alias("folded_q"))
        .agg(F.count("*").alias("requests"))
    )
    report = counts.agg(
        F.collect_list(F.struct("folded_q", "requests")).alias("searches"),
        F.sum("requests").alias("total_requests"),
    ).select(F.inline("searches"), "total_requests")
    is_frequent = F.col("requests") / F.col("total_requests") >= min_support
    return report.filter(query_col.isNotNull() & is_frequent)
