"""Row-level operators on sightings: de-duplication, filters and batch assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.config import BATCH_SECONDS
from repopulse.functions.text import has_description


def dedup_sightings(sightings: DataFrame) -> DataFrame:
    """One row per ``seq``: re-delivered copies share their ``seq`` and every value.

    Because copies are exact, a DISTINCT over the selected columns (which include ``seq``)
    removes them. Unlike keeping the first row per ``seq``, it aggregates by hashing, with
    no sort, and its shuffle cannot skew since ``seq`` is unique per sighting.
    """
    return sightings.distinct()


def duplicate_sightings(sightings: DataFrame) -> DataFrame:
    """``seq`` values delivered more than once, with the number of copies."""
    return (sightings.groupBy("seq").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def with_description(sightings: DataFrame) -> DataFrame:
    """Sightings carrying a description. Empty text stays; only null and ``None`` go.

    The filter runs before de-duplication, so it reaches the Parquet scan.
    """
    usable = sightings.where(has_description())
    return dedup_sightings(usable)


def select_languages(sightings: DataFrame, tracked_languages: DataFrame) -> DataFrame:
    """Sightings whose language is exactly a tracked language (case and spaces matter).

    A semi join; the planner broadcasts the tracked list when it is small.
    """
    keys = tracked_languages.where(F.col("tracked")).select("language")
    return dedup_sightings(sightings.join(keys, "language", "left_semi")
                           .select(sightings.columns))


def assign_batches(sightings: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Tumbling arrival windows: each sighting with the window holding its ``ingest_ts``."""
    window = F.window("ingest_ts", f"{seconds} seconds")
    return (dedup_sightings(sightings.select("seq", "batch_id", "ingest_ts"))
            .select("seq", "batch_id", window.start.alias("window_start"),
                    window.end.alias("window_end")))
