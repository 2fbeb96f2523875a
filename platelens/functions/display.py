"""Display formatting for result cards and history lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from platelens.functions.reuse import reusable
from platelens.functions.text import non_empty, null_to_empty, default_if_empty

# User-facing strings.
NO_VALUE = "—"
NO_NAME = "(unknown)"
NO_HISTORY = "No history found."
_FIELD_SEPARATOR = " — "
_BULLET = "• "
_CODE_LABEL = "Code: "


def format_display_date(date_text: Column | str) -> Column:
    """Return the first ten characters of the published date string for display."""
    return F.substring(null_to_empty(date_text), 1, 10)


@reusable
def detail_line(
    code: Column | str,
    violation: Column | str,
    action: Column | str,
    severity: Column | str,
) -> Column:
    """Concatenate a finding's non-empty fields into one line, or ``''`` if there are none."""
    labelled_code = F.concat(F.lit(_CODE_LABEL), non_empty(code))
    return F.concat_ws(
        _FIELD_SEPARATOR, labelled_code, *map(non_empty, (violation, action, severity))
    )


def format_history_line(
    date_text: Column | str, result: Column | str, detail: Column | str
) -> Column:
    """Format one bulleted entry in a place's inspection history."""
    prefix = F.concat(F.lit(_BULLET), format_display_date(date_text))
    return F.concat_ws(
        _FIELD_SEPARATOR, prefix, default_if_empty(result, NO_VALUE), non_empty(detail)
    )
