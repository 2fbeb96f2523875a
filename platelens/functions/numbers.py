"""Parsing of numeric feed fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from platelens.functions.reuse import reusable

_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_MAGNITUDE_LIMIT = 1e15


@reusable
def to_number(text: Column | str) -> Column:
    """Parse a decimal with magnitude below 1e15. Other values, like ``NaN`` or ``1,5``, are null."""
    text = F.trim(text)
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & (F.abs(value) < _MAGNITUDE_LIMIT), value)


@reusable
def to_count(text: Column | str) -> Column:
    """Parse an infraction count, truncating toward zero and keeping negatives; 0 if invalid."""
    # Fast path: nearly all counts are "0" or "1", which need no parsing.
    fast_path = F.when(F.trim(text) == "0", 0).when(F.trim(text) == "1", 1)
    return F.coalesce(fast_path, to_number(text).cast("long"), F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
