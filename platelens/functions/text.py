"""String helpers for whitespace, empty values, accent folding and character n-grams."""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from platelens.functions.reuse import reusable

# Unicode whitespace (highest code point: U+3000), plus the separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_ACCENTS = "[\u0300-\u036f]"

# Spark has no NFKD function, but it ships ICU for its collations and can call static methods.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


@reusable
def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    text = F.trim(text)
    last_byte = F.substring(text.cast("binary"), -1, 1).cast("string")
    is_stripped = _starts_with_visible_char(text) & _starts_with_visible_char(last_byte)
    return F.when(is_stripped, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def _starts_with_visible_char(text: Column) -> Column:
    """Check for a leading visible ASCII character, so most values skip the slow Unicode trim."""
    return text.between("!", "~")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with ``''``."""
    return F.coalesce(text, F.lit(""))


def non_empty(text: Column | str) -> Column:
    """Replace ``''`` with null."""
    return F.nullif(text, F.lit(""))


def default_if_empty(text: Column | str, default: str) -> Column:
    """Replace null or ``''`` with a default."""
    return F.coalesce(non_empty(text), F.lit(default))


@reusable
def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or whitespace-only."""
    text = null_to_empty(text)
    return ~_starts_with_visible_char(text) & (F.ltrim(text, F.lit(WHITE_SPACE)) == "")


@reusable
def fold_text(text: Column | str) -> Column:
    """Normalize text for comparison: lower-case it, apply NFKD and remove accents.

    Null becomes ``''`` and nothing is trimmed. Select the result into a column before joining
    or aggregating on it, because Spark allows reflective calls only in projections and filters.
    """
    text = null_to_empty(text)
    lowered = F.lower(text)
    decomposed = F.reflect(F.lit(_NORMALIZER), F.lit("decompose"), lowered, F.lit(True))
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, lowered).otherwise(
        F.regexp_replace(decomposed, _ACCENTS, "")
    )


def fold_string(text: str | None) -> str:
    """Normalize a Python search string like ``fold_text``, for use as a literal in the plan."""
    return re.sub(_ACCENTS, "", unicodedata.normalize("NFKD", (text or "").lower()))


def char_ngrams(text: Column | str, length: int) -> Column:
    """Extract the distinct n-grams of ``length`` code points in a single pass over the text."""
    ngram_pattern = f"(?s)(?=(.{{{length}}}))."
    return F.array_distinct(F.regexp_extract_all(text, F.lit(ngram_pattern), 1))


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Compute the Jaccard similarity of two arrays of distinct values; 0 when both are empty."""
    overlap = F.size(F.array_intersect(left, right))
    return F.coalesce(
        F.try_divide(overlap, F.size(left) + F.size(right) - overlap), F.lit(0.0)
    )
