"""Land search responses from a stream of page files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from repopulse.sinks.landing import land_pages
from repopulse.streaming.changelog import run_until_caught_up


def land_pages_stream(pages: DataFrame, root: str) -> None:
    """Land every micro-batch of pages with ``land_pages``.

    Pages already landed are skipped by ``page_seq``, so a retried micro-batch, a page
    delivered twice or a restart adds nothing twice.
    """
    run_until_caught_up(pages, lambda batch, epoch_id: land_pages(batch, root),
                        f"{root}/checkpoint", output_mode="append")
