"""Console previews of results, as an operator watching the job would read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows printed per result: the numbers show a default page, the words a longer one.
PREVIEW_ROWS = {"languageCount": 20, "pushCount": 20, "starCount": 20, "wordCount": 50}


def preview(result: DataFrame, rows: int = 20) -> None:
    """Print the first ``rows`` rows; only those rows are fetched to the driver."""
    result.show(rows, truncate=False)
