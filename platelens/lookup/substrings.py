"""Match many search terms (the ``needle`` column) against many places without a cross join.

Each place generates candidate substrings, which are equi-joined to the search terms. The work per
place is therefore bounded by the length of its text, regardless of the number of terms.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platelens.lookup.places import with_normalized_text
from platelens.plans.joins import lookup_join
from platelens.plans.staging import materialize_and_measure, spread

MAX_NGRAM_LENGTH = 3

# Prefix sizes in bytes. Each search term is indexed by the largest one that fits within it.
_PREFIX_SIZES = [1, 2, 4, 8]

# Maximum size of a candidate substring at any offset, regardless of search term length.
_CANDIDATE_BYTES = 64

_TEXT_COLUMNS = ("folded_name", "folded_address")
_RECENCY_COLUMNS = ("inspected_at", "src_seq")


def prepare_searchable_places(places: DataFrame) -> DataFrame:
    """Add normalized text columns, then materialize and evenly repartition the places."""
    normalized = with_normalized_text(places).select(
        "place_key", *_RECENCY_COLUMNS, *_TEXT_COLUMNS
    )
    return spread(materialize_and_measure(normalized), "src_seq")


def explode_ngrams(places: DataFrame) -> DataFrame:
    """Return one row per place and distinct n-gram (``fragment``) of up to three characters.

    Expects the output of ``prepare_searchable_places``. Every n-gram is a prefix of the longest
    one at its offset. Sorting those makes equal prefixes adjacent, so an n-gram is a duplicate if
    and only if the previous entry starts with it.
    """
    ngram_pattern = F.lit(f"(?s)(?=(.{{1,{MAX_NGRAM_LENGTH}}})).")
    sorted_ngrams = F.sort_array(
        F.concat(*(F.regexp_extract_all(c, ngram_pattern) for c in _TEXT_COLUMNS))
    )
    adjacent_pairs = F.arrays_zip(
        "longest", F.array_prepend("longest", "").alias("before")
    )
    return (
        places.withColumn("longest", sorted_ngrams)
        .select("place_key", *_RECENCY_COLUMNS, F.inline(adjacent_pairs))
        .withColumn("length", F.explode(F.sequence(F.lit(1), F.length("longest"))))
        .withColumn("fragment", F.left("longest", "length"))
        .filter(~F.startswith("before", "fragment"))
        .select("place_key", *_RECENCY_COLUMNS, "fragment")
    )


def find_substring_matches(places: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each distinct ``needle`` with the timestamp and source position of each matching place.

    A place may appear once per occurrence of the term. Candidates are limited to substrings with
    the same prefix and length as some term. Terms longer than ``_CANDIDATE_BYTES`` are joined on
    their leading bytes and then verified against the full text.

    Text is sliced as UTF-8 bytes, which takes constant time at any offset. Matching stays exact
    because no character's encoding occurs inside another's.
    """
    num_bytes = F.length("bytes")
    length = F.col("length")
    leading_bytes = F.substring(F.col("needle").cast("binary"), 1, _CANDIDATE_BYTES)
    term_index = materialize_and_measure(
        terms.select("needle", leading_bytes.alias("bytes"))
    )
    is_long = F.octet_length("needle") > _CANDIDATE_BYTES
    short_terms, long_terms = (
        term_index._replace(table=term_index.table.filter(cond))
        for cond in (~is_long, is_long)
    )
    prefix_size = F.greatest(
        *(F.when(num_bytes >= size, size) for size in _PREFIX_SIZES)
    )
    lengths_by_prefix = short_terms.table.groupBy(
        F.substring("bytes", 1, prefix_size).alias("head")
    ).agg(F.collect_set(num_bytes).alias("lengths"))

    texts = places.select(
        *_RECENCY_COLUMNS, F.explode(F.array(*_TEXT_COLUMNS)).alias("text")
    )
    prefixes = (
        _explode_byte_offsets(texts)
        .withColumn("length", F.explode(F.lit(_PREFIX_SIZES)))
        .filter(length <= num_bytes)
        .select(
            *_RECENCY_COLUMNS, "bytes", F.substring("bytes", 1, length).alias("head")
        )
    )
    candidates = (
        lookup_join(prefixes, lengths_by_prefix, ["head"], spread_by="src_seq")
        .withColumn("length", F.explode("lengths"))
        .filter(length <= num_bytes)
        .select(*_RECENCY_COLUMNS, F.substring("bytes", 1, length).alias("bytes"))
    )
    short_matches = lookup_join(candidates, short_terms, ["bytes"], spread_by="src_seq")

    long_texts = texts.filter(F.octet_length("text") > _CANDIDATE_BYTES)
    prefix_matches = lookup_join(
        _explode_byte_offsets(long_texts), long_terms, ["bytes"], spread_by="src_seq"
    )
    long_candidates = (
        prefix_matches.select("needle", "src_seq")
        .distinct()
        .join(long_texts, "src_seq")
    )
    long_matches = long_candidates.filter(F.contains("text", "needle"))
    return short_matches.select("needle", *_RECENCY_COLUMNS).union(
        long_matches.select("needle", *_RECENCY_COLUMNS)
    )


def _explode_byte_offsets(texts: DataFrame) -> DataFrame:
    return (
        texts.withColumn("bytes", F.col("text").cast("binary"))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.length("bytes"))))
        .select(
            *_RECENCY_COLUMNS,
            F.substring("bytes", F.col("start"), _CANDIDATE_BYTES).alias("bytes"),
        )
    )
