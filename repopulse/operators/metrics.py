"""The dashboard's per-language numbers: repositories seen, repositories per batch, stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions.time import batch_end, format_utc
from repopulse.operators.sightings import dedup_sightings

REPO_KEY = ("language", "repository")


def total_repos(sightings: DataFrame) -> DataFrame:
    """Distinct repositories ever seen per language; a name under two languages counts in each.

    Counting distinct names is insensitive to re-delivered copies, so no de-duplication
    shuffle is needed: partial aggregation on (language, repository) runs before the shuffle.
    """
    return (sightings.select(*REPO_KEY).distinct()
            .groupBy("language").agg(F.count(F.lit(1)).alias("total_count")))


def active_repos(sightings: DataFrame) -> DataFrame:
    """Distinct repositories per language in each arrival batch (no row for absent ones)."""
    return (sightings.select("batch_id", *REPO_KEY).distinct()
            .groupBy("batch_id", "language").agg(F.count(F.lit(1)).alias("push_count")))


def last_batch_active_repos(sightings: DataFrame) -> DataFrame:
    """``active_repos`` of the largest batch present in ``sightings`` (any language)."""
    last = sightings.agg(F.max("batch_id").alias("batch_id"))
    return active_repos(sightings.join(last, "batch_id", "left_semi"))


def stamped_push_counts(sightings: DataFrame) -> DataFrame:
    """``active_repos`` with the batch's closing time as UTC text, as the payloads carry it."""
    return active_repos(sightings).withColumn(
        "time", format_utc(batch_end(F.col("batch_id"))))


def repo_mean_stars(sightings: DataFrame) -> DataFrame:
    """Per repository and language: sightings, non-null star count and sum, mean stars."""
    rows = dedup_sightings(sightings.select("seq", *REPO_KEY, "stars"))
    return (rows.groupBy(*REPO_KEY).agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count("stars").alias("star_count"),
        F.sum("stars").alias("star_sum"))
        .withColumn("mean_stars", F.col("star_sum") / F.col("star_count")))


def average_stars(sightings: DataFrame) -> DataFrame:
    """Per language, the plain mean of repository mean stars (each repository weighs one)."""
    means = repo_mean_stars(sightings).where(F.col("star_count") > 0)
    return means.groupBy("language").agg(F.avg("mean_stars").alias("average_star"))


def truncated_average_stars(sightings: DataFrame) -> DataFrame:
    """``average_stars`` truncated toward zero, as the dashboard displays it."""
    return average_stars(sightings).select(
        "language", F.col("average_star").cast("long").alias("average_star"))
