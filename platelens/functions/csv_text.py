"""Parse CSV files, or individual CSV lines, stored in a string column.

Spark's CSV reader requires the same header for all files. Here each file has its own header, so it
is parsed within its row. The patterns use possessive quantifiers, so they run in linear time and
constant stack space regardless of cell length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from platelens.functions.reuse import reusable

# Cell values that publishers use to represent missing data.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_BYTE_ORDER_MARK = "\ufeff"
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_ANY_CELL = rf'(?:"{_QUOTED_CONTENT}"?)?+{_UNQUOTED_CONTENT}'
_VALID_CELL = rf'(?:"{_QUOTED_CONTENT}"|(?!"){_UNQUOTED_CONTENT})'

_RECORD = rf"(?:\A{_BYTE_ORDER_MARK})?+({_ANY_CELL}(?:,{_ANY_CELL})*+)(?:\r?\n|\z)"
_QUOTED_CELL = rf'(?s)\A"({_QUOTED_CONTENT})"?(.*)'
_VALID_FILE = rf"\A{_BYTE_ORDER_MARK}?+{_VALID_CELL}(?:(?:,|\r?\n){_VALID_CELL})*+\z"


@reusable
def csv_records(text: Column | str) -> Column:
    """Split a file's text into records, header first, skipping empty lines."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD), 1), "")


@reusable
def csv_cells(record: Column | str) -> Column:
    """Split a record into cells, unquoting them without trimming whitespace.

    An unterminated quote runs to the end. Text after a closing quote is appended to its cell.
    """
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_ANY_CELL})"), 1
    )
    has_quotes = F.contains(record, F.lit('"'))
    return F.when(has_quotes, F.transform(raw_cells, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(cell: Column) -> Column:
    content = F.replace(
        F.regexp_extract(cell, _QUOTED_CELL, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(cell, _QUOTED_CELL, 2)
    return F.when(cell.startswith('"'), F.concat(content, suffix)).otherwise(cell)


def has_valid_quotes(text: Column) -> Column:
    """Return whether every quoted cell in a file is terminated and ends at its closing quote."""
    return text.rlike(_VALID_FILE)


def skip_header(records: Column | str) -> Column:
    """Return a file's records without the header."""
    return F.slice(records, 2, F.array_size(records))


def null_if_missing(cell: Column) -> Column:
    """Return the cell, or null if it is one of the ``NULL_MARKERS``."""
    return F.when(~cell.isin(*NULL_MARKERS), cell)
