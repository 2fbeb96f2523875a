"""Named queries behind the lookup page."""

from pyspark.sql import DataFrame, SparkSession

from platelens.datasets import load_feed_page_rows, load_feed_places
from platelens.lookup import clicks, history, places, search, suggestions, typeahead
from platelens.session import new_work_folder
from platelens.sources.published import published_records
from platelens.sources.tables import read_table

EXAMPLE_SEARCH = "ÄR"


def _read_requested_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.get_requested_keys(read_table(spark, data_dir, "history_requests"))


def lookup_places(
    spark: SparkSession, data_dir: str, text: str = EXAMPLE_SEARCH
) -> DataFrame:
    """Search the published files and return each hit's card and full history."""
    records = published_records(read_table(spark, data_dir, "published_files"))
    return search.search_published_records(records, text)


def latest_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all searchable places, ranked by most recent inspection."""
    return places.rank_places_by_recency(load_feed_places(spark, data_dir, "result"))


def result_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's card: latest result, status class, date and detail line."""
    return places.result_cards(load_feed_places(spark, data_dir, *places.CARD_FIELDS))


def search_places(
    spark: SparkSession, data_dir: str, text: str = EXAMPLE_SEARCH
) -> DataFrame:
    """Return cards for the 50 most recently inspected places in the feed that match ``text``."""
    hits = search.search_places(
        load_feed_places(spark, data_dir, *places.CARD_FIELDS), text
    )
    return places.result_cards(hits, "hit_no")


def search_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recently inspected matches for each logged search."""
    searches = read_table(spark, data_dir, "search_requests")
    return search.search_many(load_feed_places(spark, data_dir), searches)


def search_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest place name for each logged search that returned no results."""
    searches = read_table(spark, data_dir, "search_requests")
    return suggestions.search_suggestions(load_feed_places(spark, data_dir), searches)


def typeahead_index(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build, write and return the typeahead index for searches of up to three characters."""
    stored_index = typeahead.StoredIndex(
        spark, out or new_work_folder(spark, "typeahead")
    )
    stored_index.replace(typeahead.typeahead_index(load_feed_places(spark, data_dir)))
    return stored_index.read()


def place_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all history lines for the places that users requested."""
    return history.place_history(
        load_feed_page_rows(spark, data_dir), _read_requested_keys(spark, data_dir)
    )


def history_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's history as paginated text, plus a notice for requested places with none."""
    page_rows = load_feed_page_rows(spark, data_dir)
    return history.history_timeline(page_rows, _read_requested_keys(spark, data_dir))


def result_at_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result displayed as of each history request, and whether it was already stale."""
    requests = read_table(spark, data_dir, "history_requests")
    return clicks.result_at_click(load_feed_page_rows(spark, data_dir), requests)
