"""Reports on the most cited, repeated and co-occurring infractions."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platelens.functions.dates import utc_day
from platelens.functions.text import is_blank
from platelens.operators.visits import VISIT_KEY, select_visit_rows
from platelens.plans.joins import lookup_join
from platelens.plans.ranking import first_per_key, top_per_key
from platelens.plans.staging import materialize
from platelens.session import get_shuffle_partitions

REPEAT_WITHIN_DAYS = 365
TOP_CODES = 10

# An itemset is frequent if it occurs in at least one in this many visits, and at least twice.
BASKETS_PER_MIN_SUPPORT = 250
_MIN_SUPPORT_COUNT = 2


def citations(inspections: DataFrame) -> DataFrame:
    """Return distinct (premise, day, code) rows, so duplicate and redelivered rows count once."""
    coded_rows = select_visit_rows(inspections).filter(F.col("code") != "")
    return coded_rows.select(*VISIT_KEY, "code").distinct()


def repeat_infractions(
    inspections: DataFrame, within_days: int = REPEAT_WITHIN_DAYS
) -> DataFrame:
    """Return premises re-cited for a code within ``within_days``, with the peak rolling count."""
    trailing_window = (
        Window.partitionBy("premise_id", "code")
        .orderBy(F.unix_date("visit_date"))
        .rangeBetween(-within_days, 0)
    )
    return (
        citations(inspections)
        .withColumn("in_year", F.count("*").over(trailing_window))
        .groupBy("premise_id", "code")
        .agg(
            F.count("*").alias("citations"),
            F.count_if(F.col("in_year") > 1).alias("repeats"),
            F.min("visit_date").alias("first_day"),
            F.max("visit_date").alias("last_day"),
            F.max("in_year").alias("most_in_year"),
        )
        .filter(F.col("repeats") > 0)
    )


def top_infractions(inspections: DataFrame, k: int = TOP_CODES) -> DataFrame:
    """Return each year's top ``k`` codes by visit count, with their most common description."""
    keys = ["inspection_year", "code"]
    day = utc_day("inspection_date")
    coded_rows = inspections.filter(F.col("code") != "").withColumns(
        {"day": day, "inspection_year": F.year(day)}
    )
    counts = (
        coded_rows.groupBy(*keys, "premise_id")
        .agg(F.count_distinct("day").alias("days"))
        .groupBy(*keys)
        .agg(F.sum("days").alias("citations"), F.count("*").alias("premises"))
    )
    top_codes = top_per_key(
        counts, ["inspection_year"], [F.desc("citations"), "code"], k, "rank_no"
    )
    text_counts = (
        coded_rows.filter(~is_blank("violation")).groupBy(*keys, "violation").count()
    )
    top_texts = first_per_key(text_counts, keys, [F.desc("count"), "violation"])
    return top_codes.join(
        top_texts.withColumnRenamed("violation", "usual_text"), keys, "left"
    ).select(
        "inspection_year", "rank_no", "code", "citations", "premises", "usual_text"
    )


def frequent_infraction_sets(
    inspections: DataFrame, support_divisor: int = BASKETS_PER_MIN_SUPPORT
) -> DataFrame:
    """Find code sets with support of at least ``1 / support_divisor``, using parallel FP-growth.

    A basket holds the codes cited at one visit. Infrequent codes cannot be in a frequent itemset,
    so they are pruned first, which bounds basket size by the number of frequent codes.
    """
    citation_rows = materialize(citations(inspections))
    total_basket_count = citation_rows.select(*VISIT_KEY).distinct().count()
    min_count = max(math.ceil(total_basket_count / support_divisor), _MIN_SUPPORT_COUNT)
    frequent_codes = (
        citation_rows.groupBy("code").count().filter(F.col("count") >= min_count)
    )
    baskets = materialize(
        lookup_join(
            citation_rows, frequent_codes, ["code"], "left_semi", spread_by="premise_id"
        )
        .groupBy(*VISIT_KEY)
        .agg(F.collect_list("code").alias("items"))
        .select("items")
    )
    retained_basket_count = baskets.count()
    itemsets = baskets.withColumn("freq", F.lit(0).cast("long"))
    if retained_basket_count:
        # FP-growth converts minSupport to a count by rounding up; subtracting 0.5 keeps it exact.
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / retained_basket_count,
            numPartitions=get_shuffle_partitions(baskets.sparkSession),
        )
        itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.select(
        F.array_join(F.sort_array("items"), ",").alias("codes"),
        F.array_size("items").alias("set_size"),
        F.col("freq").alias("baskets"),
        F.try_divide("freq", F.lit(total_basket_count)).alias("support"),
    )
