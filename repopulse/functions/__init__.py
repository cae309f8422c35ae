"""Column expressions shared by the operators. All run inside the JVM (no Python UDFs)."""

from repopulse.functions.text import (
    field_text, has_description, letters_only, split_words, usable_description,
)
from repopulse.functions.time import (
    batch_end, batch_of, batch_start, floor_time, format_utc,
)

__all__ = [
    "batch_end", "batch_of", "batch_start", "field_text", "floor_time", "format_utc",
    "has_description",
    "letters_only", "split_words", "usable_description",
]
