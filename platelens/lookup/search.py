"""Substring search over places, for a single search or a batch.

A place matches if its normalized name or address contains the normalized search term (the
``needle`` column) as a literal substring. Hits are ranked by recency only.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from platelens.functions.text import fold_string, fold_text
from platelens.lookup import places as place_list
from platelens.lookup.history import rank_history_lines
from platelens.lookup.substrings import (
    find_substring_matches,
    prepare_searchable_places,
)
from platelens.operators.cleaning import drop_unnamed, is_named
from platelens.operators.scoring import recency
from platelens.plans.joins import lookup_join
from platelens.plans.staging import materialize, materialize_and_measure

log = logging.getLogger(__name__)

MAX_HITS = 50

_RECENT_FRACTION = 1 / 16


def match_places(places: DataFrame, search_text: str | None) -> DataFrame:
    """Return the places matching ``search_text``. Text that normalizes to empty matches nothing."""
    is_match = _contains_search_text(
        "folded_name", search_text
    ) | _contains_search_text("folded_address", search_text)
    return (
        place_list.with_normalized_text(places).filter(is_match).select(*places.columns)
    )


def _contains_search_text(normalized_column: str, search_text: str | None) -> Column:
    term = fold_string(search_text)
    return F.col(normalized_column).contains(term) if term else F.lit(False)


def search_places(
    places: DataFrame, search_text: str | None, k: int = MAX_HITS
) -> DataFrame:
    """Return the ``k`` most recently inspected matches, ranked in ``hit_no``.

    Each task keeps a local top ``k``, so only the global top ``k`` are collected and ranked.
    """
    top_matches = (
        match_places(places, search_text).orderBy(*place_list.newest_first()).limit(k)
    )
    hit = F.struct(recency(places, "inspected_at"), F.struct("*").alias("place"))
    sorted_hits = top_matches.agg(
        F.sort_array(F.collect_list(hit), asc=False).alias("hits")
    )
    indexed_hits = sorted_hits.select(F.posexplode("hits").alias("index", "hit"))
    return indexed_hits.select("hit.place.*", (F.col("index") + 1).alias("hit_no"))


def lookup(
    page_rows: DataFrame, search_text: str | None, k: int = MAX_HITS
) -> DataFrame:
    """Search page rows and return each hit's history lines joined with its card.

    Only rows whose key contains the search term can belong to a hit, so the rest are filtered out
    during the scan.
    """
    keyed_rows = place_list.with_place_key(page_rows)
    candidates = materialize(
        keyed_rows.filter(_contains_search_text("place_key", search_text))
    )
    hits = search_places(
        place_list.latest_by_place(candidates, place_list.CARD_FIELDS), search_text, k
    )
    cards = materialize_and_measure(
        place_list.result_cards(hits, "hit_no").drop("detail")
    )
    hit_rows = lookup_join(
        candidates, cards, ["place_key"], "left_semi", spread_by="src_seq"
    )
    lines = lookup_join(
        rank_history_lines(hit_rows), cards, ["place_key"], spread_by="src_seq"
    )
    return lines.select(
        "hit_no", "line_no", *cards.table.drop("hit_no").columns, "line"
    )


def search_published_records(
    records: DataFrame,
    search_text: str | None,
    k: int = MAX_HITS,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Run ``lookup`` on ``published_records`` and log load metrics observed in the same pass."""
    if not fold_string(search_text):
        return lookup(records, search_text, k)
    load_metrics = Observation()
    records = records.observe(
        load_metrics,
        F.count_if(is_named(drop_empty=True)).alias("loaded"),
        F.count_if("malformed").alias("malformed"),
    )
    page_rows = place_list.with_inspected_at(
        drop_unnamed(records, drop_empty=True), date_formats
    )
    results = lookup(page_rows, search_text, k)
    log.warning(
        "loaded %(loaded)s rows; %(malformed)s records were malformed", load_metrics.get
    )
    return results


def search_many(places: DataFrame, searches: DataFrame, k: int = MAX_HITS) -> DataFrame:
    """Return the top ``k`` hits for each distinct ``q``; the batch form of ``search_places``.

    Searches are deduplicated by normalized term, and the most recent places are searched first.
    A term with ``k`` matches there, such as "e" or "street", skips the remaining places. Ranking
    uses only the timestamp and source position; the place key is joined back to the final hits.
    """
    places = prepare_searchable_places(places)
    normalized_searches = (
        searches.select("q").distinct().withColumn("needle", fold_text("q"))
    )
    normalized_searches = materialize(normalized_searches.filter(F.col("needle") != ""))
    terms = normalized_searches.select("needle").distinct()

    inspected_micros = F.unix_micros("inspected_at")
    (cutoff,) = places.agg(
        F.percentile_approx(inspected_micros, 1 - _RECENT_FRACTION)
    ).first()
    is_recent = F.coalesce(inspected_micros >= F.lit(cutoff), F.lit(False))
    recent_hits = materialize(
        _select_top_hits(find_substring_matches(places.filter(is_recent), terms), k)
    )
    remaining_terms = terms.join(
        recent_hits.filter(F.col("hit_no") == k), "needle", "left_anti"
    )
    older_matches = find_substring_matches(places.filter(~is_recent), remaining_terms)
    hits = _select_top_hits(
        older_matches.unionByName(recent_hits.drop("hit_no")), k
    ).drop("inspected_at")
    results = hits.join(normalized_searches, "needle").join(places, "src_seq")
    return results.select("q", "hit_no", "place_key", "inspected_at")


def _select_top_hits(matches: DataFrame, k: int) -> DataFrame:
    # Use dense_rank so that repeated occurrences of a term in one place share a rank.
    hit_no = F.dense_rank().over(
        Window.partitionBy("needle").orderBy(*place_list.newest_first())
    )
    return matches.withColumn("hit_no", hit_no).filter(F.col("hit_no") <= k).distinct()
