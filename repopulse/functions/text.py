"""Text expressions used by the word counts and the feed format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from repopulse.config import MISSING_TEXT


def usable_description(col: Column | str) -> Column:
    """The description, or null when it is missing or the feed's literal missing marker.

    Only the exact text ``None`` is the marker; ``none`` or `` None`` are real text.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c != F.lit(MISSING_TEXT), c)


def has_description(col: Column | str = "description") -> Column:
    """Predicate for a usable description, written so Parquet can evaluate it in the scan."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != F.lit(MISSING_TEXT))


def letters_only(col: Column | str) -> Column:
    """Delete every character except ASCII letters and the space: ``café C++ v2`` -> ``caf C v``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "[^a-zA-Z ]", "")


def split_words(col: Column | str, keep_empty: bool = True) -> Column:
    """Split at every single space.

    With ``keep_empty`` the pieces between two spaces stay as empty words (``'a  b'`` gives
    ``a``, ``''``, ``b`` and ``''`` gives one empty word), as the dashboard counts them.
    """
    c = F.col(col) if isinstance(col, str) else col
    if keep_empty:
        # Spark splits '' into no pieces; the dashboard counts it as one empty word.
        return F.when(c == F.lit(""), F.array(F.lit(""))).otherwise(F.split(c, " ", -1))
    return F.filter(F.split(c, " ", -1), lambda w: w != F.lit(""))


def field_text(col: Column | str) -> Column:
    """A value as one feed field: null becomes ``None``; tabs and line breaks become spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.coalesce(c.cast("string"), F.lit(MISSING_TEXT)), "\t\r\n", "   ")
