"""Entity resolution for premises at the same address, using licence numbers as labels."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platelens.functions.dates import timestamp_literal, utc_day
from platelens.functions.text import char_ngrams, fold_text, jaccard, non_empty, strip
from platelens.models.probability import fit_logistic_regression
from platelens.operators.cleaning import drop_anonymous
from platelens.plans.joins import candidate_pairs, lookup_join
from platelens.plans.staging import materialize, materialize_and_measure

_PAIR_KEY = ["premise_a", "premise_b"]
_HANDOVER_DAYS = 180


def match_premises(inspections: DataFrame, hold_out_from: datetime) -> DataFrame:
    """Score each pair of premises at the same address by the probability of a shared licence.

    Licences only label the training pairs; the features use names and delivery periods, which
    every feed has. Pairs with a premise first delivered at or after ``hold_out_from`` are held out
    of training. The output has one row per pair, so it grows quadratically with the number of
    premises at the most shared address; ``candidate_pairs`` distributes that work evenly.
    """
    delivered_at = F.col("delivered_at")
    records = materialize(
        drop_anonymous(inspections)
        .groupBy(
            F.col("premise_id").alias("premise"),
            F.lower(strip("name")).alias("name"),
            F.lower(strip("address")).alias("address"),
            non_empty("establishment_id").alias("licence"),
        )
        .agg(
            F.min(delivered_at).alias("first_seen"),
            F.max(delivered_at).alias("last_seen"),
        )
    )
    premise_addresses = materialize(records.select("premise", "address").distinct())
    pairs = candidate_pairs(premise_addresses, "address", "premise")
    profiles = materialize_and_measure(
        _build_premise_profiles(records, premise_addresses)
    )
    for side, other_side in ("ab", "ba"):
        profile = profiles.renamed(f"premise_{side}", side)
        pairs = lookup_join(
            pairs, profile, [f"premise_{side}"], spread_by=f"premise_{other_side}"
        )

    a, b = F.col("a"), F.col("b")
    # Pipe characters in a name can make a pair share two addresses; deduplicate to the first.
    first_address = F.array_min(F.array_intersect(a["addresses"], b["addresses"]))
    pairs = pairs.filter(F.col("address") == first_address)
    pairs = lookup_join(
        pairs,
        _find_shared_licence_pairs(records),
        _PAIR_KEY,
        "left",
        spread_by="address",
    )
    latest_first_seen = F.greatest(a["first_seen"], b["first_seen"])
    features = _build_pair_features(a, b)
    pairs = materialize(
        pairs.select(
            *_PAIR_KEY,
            F.when(a["licensed"] & b["licensed"], F.isnotnull("shared")).alias(
                "same_licence"
            ),
            (latest_first_seen >= timestamp_literal(hold_out_from)).alias("held_out"),
            *(value.alias(name) for name, value in features.items()),
        )
    )
    label = F.col("same_licence")
    examples = pairs.filter(label.isNotNull() & ~F.col("held_out"))
    score = fit_logistic_regression(examples, [F.col(name) for name in features], label)
    return pairs.select(*_PAIR_KEY, label, "held_out", score.alias("match_score"))


def _find_shared_licence_pairs(records: DataFrame) -> DataFrame:
    licensed = records.filter(F.col("licence").isNotNull())
    premise_licences = licensed.select(
        "premise", F.struct("address", "licence").alias("held")
    )
    pairs = (
        candidate_pairs(premise_licences, "held", "premise")
        .select(*_PAIR_KEY)
        .distinct()
    )
    return pairs.withColumn("shared", F.lit(True))


def _build_premise_profiles(
    records: DataFrame, premise_addresses: DataFrame
) -> DataFrame:
    shared_addresses = (
        premise_addresses.groupBy("address").count().filter(F.col("count") > 1)
    )
    profile = F.struct(
        char_ngrams(F.min("name"), 3).alias("trigrams"),
        char_ngrams(F.min("folded_name"), 3).alias("folded_trigrams"),
        F.collect_set("address").alias("addresses"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max("count").alias("tenants"),
        (F.count("licence") > 0).alias("licensed"),
    )
    records = lookup_join(records, shared_addresses, ["address"], spread_by="premise")
    return (
        records.withColumn("folded_name", fold_text("name"))
        .groupBy("premise")
        .agg(profile.alias("profile"))
    )


def _build_pair_features(a: Column, b: Column) -> dict[str, Column]:
    later_start = utc_day(F.greatest(a["first_seen"], b["first_seen"]))
    gap_days = F.datediff(later_start, utc_day(F.least(a["last_seen"], b["last_seen"])))
    return {
        "name_likeness": jaccard(a["trigrams"], b["trigrams"]),
        "folded_likeness": jaccard(a["folded_trigrams"], b["folded_trigrams"]),
        "crowding": F.log(a["tenants"]),
        # A renamed business first appears soon after its old name was last seen.
        "handover": F.when(gap_days >= 0, F.exp(-gap_days / _HANDOVER_DAYS)).otherwise(
            0.0
        ),
    }
