"""Write feed lines as a text folder, one line per sighting."""

from __future__ import annotations

from pyspark.sql import DataFrame


FEED_FOLDER = "feed"


def export_feed(lines: DataFrame, root: str) -> str:
    """Write the ``line`` column as text files in ``root/feed``, replacing an earlier export.

    Lines never contain a line break (the encoder turns them into spaces), so every
    written line is one record. Only the ``feed`` folder this function writes is replaced,
    never ``root`` itself. Returns the folder written.
    """
    path = f"{root}/{FEED_FOLDER}"
    lines.select("line").write.mode("overwrite").text(path)
    return path
