"""Keys and hashes that identify premises, places and row content.

Scoring identifies a business by its premise id, which trims whitespace and preserves accents.
The lookup uses the place key, which removes accents and preserves whitespace.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from platelens.functions.reuse import reusable
from platelens.functions.text import fold_text, strip

SEPARATOR = "|"

# Placeholder hashed for a null name or address, and the premise id's length in hex digits.
_NULL_PLACEHOLDER = "nan"
_ID_DIGITS = 16


@reusable
def premise_id(
    name: Column | str, address: Column | str, source_id: Column | str | None = None
) -> Column:
    """Return the source-provided id, falling back to a stable hash of the name and address."""
    parts = [
        strip(F.coalesce(part, F.lit(_NULL_PLACEHOLDER))) for part in (name, address)
    ]
    hashed = F.substring(
        F.sha1(F.concat_ws(SEPARATOR, *map(F.lower, parts))), 1, _ID_DIGITS
    )
    return hashed if source_id is None else F.coalesce(source_id, hashed)


@reusable
def place_key(name: Column | str, address: Column | str) -> Column:
    """Build a pipe-delimited key from the case- and accent-folded name and address."""
    return F.concat_ws(SEPARATOR, fold_text(name), fold_text(address))


def content_digest(columns: Sequence[Column | str]) -> Column:
    """Hash string columns to a 32-byte digest to reduce shuffle size; null differs from ``''``."""
    # Prefix each non-null value with its position and length so the encoding is unambiguous.
    parts = [
        F.concat(
            F.lit(f"{position}:"),
            F.octet_length(column).cast("string"),
            F.lit(":"),
            column,
        )
        for position, column in enumerate(columns)
    ]
    return F.unhex(F.sha2(F.concat_ws("", *parts), 256))
