"""Per-minute push counts that drop rows arriving behind an event-time watermark.

The watermark of a batch is the greatest ``pushed_at`` of all batches before it, minus a delay;
rows of the batch pushed before that are dropped. The running maximum is taken over one row per
batch, so the ordered window is bounded by the number of batches, not by the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions.time import floor_time

DELAY_MINUTES = 10


def latest_pushes(sightings: DataFrame) -> DataFrame:
    """The latest push of each repository in each minute, by batch: (batch_id, language,
    repository, minute_start, pushed_at). It passes the watermark if any push of that minute does.
    """
    return (sightings.where(F.col("pushed_at").isNotNull())
            .groupBy("batch_id", "language", "repository",
                     floor_time("pushed_at", 60).alias("minute_start"))
            .agg(F.max("pushed_at").alias("pushed_at")))


def batch_marks(pushes: DataFrame) -> DataFrame:
    """(batch_id, batch_max): the greatest push time of each batch."""
    return pushes.groupBy("batch_id").agg(F.max("pushed_at").alias("batch_max"))


def in_time(pushes: DataFrame, marks: DataFrame, delay_minutes: int = DELAY_MINUTES) -> DataFrame:
    """``pushes`` that are not behind the watermark that ``marks`` give for their batch.

    ``marks`` (batch_id, batch_max) may have several rows for a batch, and must have one at least
    for each batch of ``pushes``. More marks only raise the watermark, so what is behind it once
    stays behind.
    """
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    watermark = F.max("batch_max").over(earlier) - F.expr(f"INTERVAL {delay_minutes} MINUTES")
    marks = marks.groupBy("batch_id").agg(F.max("batch_max").alias("batch_max")).select(
        "batch_id", watermark.alias("watermark"))
    return pushes.join(marks, "batch_id").where(
        "watermark IS NULL OR pushed_at >= watermark").drop("watermark")


def count_pushes(pushes: DataFrame) -> DataFrame:
    """Distinct repositories per language and push minute."""
    return (pushes.select("language", "repository", "minute_start").distinct()
            .groupBy("language", "minute_start").agg(F.count(F.lit(1)).alias("repos")))


def late_push_counts(sightings: DataFrame, delay_minutes: int = DELAY_MINUTES) -> DataFrame:
    """Distinct repositories per (language, push minute) under the watermark rule."""
    pushes = latest_pushes(sightings)
    return count_pushes(in_time(pushes, batch_marks(pushes), delay_minutes))
