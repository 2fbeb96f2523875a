"""Tokenization for the text models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]++"


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, preserving their order."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def word_bigrams(text: Column | str) -> Column:
    """Return each pair of consecutive words, joined by a space."""
    return F.regexp_extract_all(
        F.array_join(words(text), " "), F.lit(r"(?=(\S++ \S++))\S++"), 1
    )
