"""Streaming per-minute push counts under a watermark, with state kept between epochs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators.watermark import (
    DELAY_MINUTES, batch_marks, count_pushes, in_time, latest_pushes,
)
from repopulse.streaming.changelog import read_appended, run_until_caught_up, write_epoch

MARKS = "batch_id bigint, batch_max timestamp"
PUSHES = ("batch_id bigint, language string, repository string, minute_start timestamp, "
          "pushed_at timestamp")


def stream_push_counts(stream: DataFrame, root: str, delay_minutes: int = DELAY_MINUTES) -> None:
    """Keep the pushes that may pass the watermark, and each batch's greatest push time.

    Files may come in any order, and a batch in several. So the watermark of a batch can still
    rise when earlier batches come late: rows behind it so far are dropped at once, and
    ``read_push_counts`` applies the final one to the rest. Both tables (``root/pushes`` and
    ``root/marks``) are kept by epoch, so a retried epoch rewrites exactly its own rows.
    """
    def sink(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        pushes = latest_pushes(batch)
        write_epoch(batch_marks(pushes), epoch_id, f"{root}/marks")
        marks = spark.read.parquet(f"{root}/marks").where(F.col("epoch") <= epoch_id)
        write_epoch(in_time(pushes, marks, delay_minutes), epoch_id, f"{root}/pushes")

    run_until_caught_up(stream, sink, f"{root}/checkpoint", output_mode="append")


def read_push_counts(spark: SparkSession, root: str, delay_minutes: int = DELAY_MINUTES
                     ) -> DataFrame:
    """Distinct repositories per language and push minute, late rows left out."""
    return count_pushes(in_time(read_appended(spark, f"{root}/pushes", PUSHES),
                                read_appended(spark, f"{root}/marks", MARKS), delay_minutes))
