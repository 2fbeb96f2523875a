"""Spelling suggestions for searches with no results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platelens.functions.text import fold_text
from platelens.lookup.substrings import (
    find_substring_matches,
    prepare_searchable_places,
)
from platelens.plans.joins import tiled_join
from platelens.plans.ranking import first_per_key
from platelens.plans.staging import (
    Measured,
    materialize,
    materialize_and_measure,
    spread,
)

MAX_EDIT_DISTANCE = 2

_MIN_BLOCKS = 6
_SHORT_NAME_LENGTH = 7


def search_suggestions(places: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each unmatched normalized search with the closest name within two edits, if any.

    Ties are broken by the number of places with that name, descending, then by name, ascending.
    """
    places = prepare_searchable_places(places)
    term_counts = materialize(
        requests.select("request_id", fold_text("q").alias("needle"))
        .filter(F.col("needle") != "")
        .groupBy("needle")
        .agg(F.count_distinct("request_id").alias("requests"))
    )
    matched = (
        find_substring_matches(places, term_counts.select("needle"))
        .select("needle")
        .distinct()
    )
    unmatched = materialize_and_measure(
        term_counts.join(matched, "needle", "left_anti")
    )
    names = places.groupBy(F.col("folded_name").alias("suggestion")).count()
    distance = F.levenshtein("needle", "suggestion", MAX_EDIT_DISTANCE)
    candidates = (
        find_candidate_names(unmatched, materialize_and_measure(names))
        .withColumn("edits", distance)
        .filter("edits >= 0")
    )
    best_matches = first_per_key(
        candidates.drop("requests"), ["needle"], ["edits", *_suggestion_order()]
    )
    return unmatched.table.join(best_matches, "needle", "left").select(
        F.col("needle").alias("folded_q"), "requests", "suggestion", "edits"
    )


def _suggestion_order() -> list[Column]:
    return [F.desc("count"), F.asc("suggestion")]


def find_candidate_names(terms: Measured, names: Measured) -> DataFrame:
    """Pair each ``needle`` with candidate names, including its best ``suggestion`` within two edits.

    Each name is split into blocks. Two edits affect at most two blocks, so the rest of the name
    occurs unchanged in the search term. Both sides therefore emit a signature of the remaining
    text for each pair of blocks, which is used as the join key. The block count grows by one per
    tenfold increase in names, so that signatures cover more of the text and strings that only
    share a word don't collide.

    Short names leave too little text for this, so their signatures are patterns with up to two
    wildcards, each matching zero or one character. The edit distance between strings sharing a
    pattern is at most its wildcard count, so only the top-ranked name per pattern is kept.
    """
    max_blocks = max(len(str(names.rows)) + 1, _MIN_BLOCKS)
    terms_df = spread(terms, "needle")
    names_df = spread(names, "suggestion")
    is_short = F.length("suggestion") <= _SHORT_NAME_LENGTH
    excess_length = F.length("needle") - _SHORT_NAME_LENGTH
    patterns = _hash_wildcard_patterns(names_df.filter(is_short), "suggestion")
    names_df = first_per_key(patterns, ["signature"], _suggestion_order()).unionByName(
        _hash_block_signatures(
            names_df.filter(~is_short), "suggestion", max_blocks, growths=[0]
        )
    )
    terms_df = _hash_wildcard_patterns(
        terms_df.filter(excess_length <= MAX_EDIT_DISTANCE), "needle"
    ).unionByName(
        _hash_block_signatures(
            terms_df.filter(excess_length > -MAX_EDIT_DISTANCE),
            "needle",
            max_blocks,
            growths=[-1, 0, 1],
        )
    )
    return tiled_join(terms_df, names_df, "signature")


def _hash_wildcard_patterns(df: DataFrame, text_column: str) -> DataFrame:
    """Hash the literal segments of the text for each placement of zero, one or two wildcards.

    Slot 2n is the gap before character n, slot 2n + 1 is that character, and -1 means no wildcard.
    """
    first_slot = F.col("_first")
    second_slot = F.col("_second")

    def slot_start(slot: Column) -> Column:
        return F.shiftright(slot, 1)

    def slot_end(slot: Column) -> Column:
        return F.shiftright(slot + 1, 1)

    segments = F.array(
        F.when(first_slot >= 0, F.left(text_column, slot_start(first_slot))),
        F.when(
            second_slot >= 0,
            F.substr(
                text_column,
                slot_end(first_slot) + 1,
                slot_start(second_slot) - slot_end(first_slot),
            ),
        ),
        F.substr(text_column, slot_end(second_slot) + 1),
    )
    max_first_slot = F.greatest(2 * slot_start(second_slot), F.lit(-1))
    return (
        df.withColumn(
            "_second", F.explode(F.sequence(F.lit(-1), 2 * F.length(text_column)))
        )
        .withColumn("_first", F.explode(F.sequence(F.lit(-1), max_first_slot)))
        .select(*df.columns, F.xxhash64(segments).alias("signature"))
    )


def _hash_block_signatures(
    df: DataFrame, text_column: str, max_blocks: int, growths: list[int]
) -> DataFrame:
    """Hash the text with each pair of blocks removed.

    ``growths`` lists the allowed length differences between a removed block and the corresponding
    block of the target name.
    """
    growth_1 = F.col("_growth_1")
    growth_2 = F.col("_growth_2")
    target_length = F.col("_length")
    num_blocks = F.col("_blocks")
    first_block = F.col("_first")
    second_block = F.col("_second")
    block_pairs = (
        df.withColumn("_growth_1", F.explode(F.lit(growths)))
        .withColumn("_growth_2", F.explode(F.lit(growths)))
        .withColumn("_length", F.length(text_column) - growth_1 - growth_2)
        .filter(target_length >= 0)
        .withColumn(
            "_blocks", F.greatest(F.least(target_length, F.lit(max_blocks)), F.lit(2))
        )
        .withColumn("_second", F.explode(F.sequence(F.lit(1), num_blocks - 1)))
        .withColumn("_first", F.explode(F.sequence(F.lit(0), second_block - 1)))
    )

    def offset(block: Column) -> Column:
        return (target_length * block / num_blocks).cast("int")

    prefix = F.left(text_column, offset(first_block))
    middle = F.substr(
        text_column,
        offset(first_block + 1) + growth_1 + 1,
        offset(second_block) - offset(first_block + 1),
    )
    suffix = F.right(text_column, target_length - offset(second_block + 1))
    signature = F.xxhash64(
        target_length, first_block, second_block, prefix, middle, suffix
    )
    return block_pairs.select(*df.columns, signature.alias("signature"))
