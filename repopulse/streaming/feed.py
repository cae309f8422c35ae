"""The feed decoder as a stream: accepted rows and quarantined records, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.sources import feed
from repopulse.streaming.changelog import read_appended, run_until_caught_up, write_epoch

ACCEPTED = "sightings"
QUARANTINE = "rejects"
DECODED_SCHEMA = ("line_seq bigint, record_no int, received_at timestamp, batch_id bigint, "
                  "language string, repository string, stars bigint, description string, "
                  "pushed_at timestamp")
REJECTS_SCHEMA = "line_seq bigint, record_no int, reason string, record string"


def decode_to_tables(lines: DataFrame, root: str) -> None:
    """Decode a stream of feed lines into ``root/sightings`` and ``root/rejects``.

    Each micro-batch writes both tables under its epoch; a retried epoch replaces its own
    output and the checkpoint skips committed ones, so every record lands exactly once.
    """
    def sink(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        write_epoch(feed.decode_feed(batch), epoch_id, f"{root}/{ACCEPTED}")
        write_epoch(feed.feed_rejects(batch), epoch_id, f"{root}/{QUARANTINE}")
        batch.unpersist()

    run_until_caught_up(lines, sink, f"{root}/checkpoint", output_mode="append")


def read_decoded(spark: SparkSession, root: str) -> DataFrame:
    return read_appended(spark, f"{root}/{ACCEPTED}", DECODED_SCHEMA)


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    return read_appended(spark, f"{root}/{QUARANTINE}", REJECTS_SCHEMA)


def decoded_repo_counts(lines: DataFrame) -> DataFrame:
    """Per (language, repository) among accepted feed records: record count and star sum."""
    return (feed.decode_feed(lines).groupBy("language", "repository")
            .agg(F.count(F.lit(1)).alias("sightings"), F.sum("stars").alias("star_sum")))
