"""Running totals kept in streaming state since the start of the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.text import split_words, usable_description
from repopulse.operators.repo_batch import pick_description
from repopulse.streaming.changelog import (
    changes_sink, compact, read_latest, run_until_caught_up,
)

REPO_KEY = ["language", "repository"]
PICK_KEY = ["batch_id", "language", "repository"]


def running_repo_counts(stream: DataFrame) -> DataFrame:
    """Sightings and star sum per (language, repository); re-delivered copies count once.

    The seq de-duplication keeps every seen seq in state: copies may arrive at any time
    later, so no watermark can bound it without changing the totals.
    """
    return (stream.dropDuplicates(["seq"]).groupBy(*REPO_KEY)
            .agg(F.count(F.lit(1)).alias("sightings"), F.sum("stars").alias("star_sum")))


def running_picks(stream: DataFrame) -> DataFrame:
    """Per (batch, language, repository): descriptions seen and the latest one so far.

    A batch split over several micro-batches keeps one state entry, so its pick is made
    over all of its sightings.
    """
    desc = usable_description("description")
    return (stream.dropDuplicates(["seq"]).groupBy(*PICK_KEY).agg(
        F.count(desc).alias("n_desc"),
        F.max_by(desc, F.when(desc.isNotNull(), F.col("seq"))).alias("latest_desc")))


def running_batches(stream: DataFrame) -> DataFrame:
    """``running_picks`` with the star counts and sums of each (batch, language, repository)."""
    desc = usable_description("description")
    return (stream.dropDuplicates(["seq"]).groupBy(*PICK_KEY).agg(
        F.count("stars").alias("star_n"), F.sum("stars").alias("star_sum"),
        F.count(desc).alias("n_desc"),
        F.max_by(desc, F.when(desc.isNotNull(), F.col("seq"))).alias("latest_desc")))


def words_from_picks(picks: DataFrame) -> DataFrame:
    """Dashboard word totals from the per-batch picks."""
    text = pick_description(F.col("n_desc"), F.col("latest_desc"))
    return (picks.where(F.col("n_desc") > 0)
            .select("language", F.explode(split_words(text)).alias("word"))
            .groupBy("language", "word").agg(F.count(F.lit(1)).alias("word_count")))


def batch_repo_counts(stream: DataFrame) -> DataFrame:
    """Distinct repositories per (batch, language), counted as (batch, repository) pairs arrive."""
    return (stream.dropDuplicates(PICK_KEY).groupBy("batch_id", "language")
            .agg(F.count(F.lit(1)).alias("push_count")))


def run_state(aggregate: DataFrame, root: str, partitions: int | None = None,
              keys: list[str] | None = None, compact_every: int | None = None,
              one_batch: bool = False) -> None:
    """Run a streaming aggregate until caught up, writing changed rows per epoch under ``root``.

    With ``keys`` and ``compact_every`` the change folders are folded into a snapshot every
    that many epochs. ``one_batch`` stops after the first micro-batch.
    """
    schema = aggregate.schema.simpleString()[len("struct<"):-1].replace(":", " ")
    sink = changes_sink(f"{root}/changes", keys, schema, compact_every)
    run_until_caught_up(aggregate, sink, f"{root}/checkpoint", partitions=partitions,
                        one_batch=one_batch)


def read_state(spark: SparkSession, root: str, keys: list[str], schema: str) -> DataFrame:
    return read_latest(spark, f"{root}/changes", keys, schema)


def compact_state(spark: SparkSession, root: str, keys: list[str], schema: str) -> int | None:
    """Fold the change folders written so far into one snapshot (run between triggers)."""
    return compact(spark, f"{root}/changes", keys, schema)
