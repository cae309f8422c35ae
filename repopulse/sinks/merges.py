"""Batch-by-batch merges into keyed tables that stay correct when a batch is merged again.

Each table is kept as what every batch contributes. A merge appends the batches that it
touches and commits them as a new version (see ``versions``); a batch's newest version holds,
and readers add the batches up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.text import usable_description
from repopulse.operators.history import sighting_runs, versions
from repopulse.operators.repo_batch import BATCH_KEY, batch_descriptions
from repopulse.operators.sightings import dedup_sightings
from repopulse.operators.words import words_of_picks
from repopulse.sinks.versions import commit, latest_version

REPO_KEY = ("language", "repository")

REPO_STATE_SCHEMA = ("language string, repository string, first_seen timestamp, "
                     "last_seen timestamp, sightings bigint, stars_seq bigint, stars bigint, "
                     "desc_seq bigint, description string, pushed_at timestamp")
HISTORY_SCHEMA = ("language string, repository string, from_seq bigint, valid_from timestamp, "
                  "valid_to timestamp, stars bigint, description string, sightings bigint")
IDENTITY_SCHEMA = ("repo_id bigint, language string, repository string, "
                   "other_names array<string>, first_seen timestamp, last_seen timestamp, "
                   "sightings bigint, stars bigint")
REPO_LATEST_COLUMNS = ("language", "repository", "first_seen", "last_seen", "sightings",
                       "stars", "description", "pushed_at")


def _repo_summary(sightings: DataFrame) -> DataFrame:
    """Per batch and repository: the state columns summarising these sightings."""
    desc = usable_description("description")
    rated = F.when(F.col("stars").isNotNull(), F.col("seq"))
    described = F.when(desc.isNotNull(), F.col("seq"))
    return dedup_sightings(sightings).groupBy(*BATCH_KEY).agg(
        F.min("ingest_ts").alias("first_seen"), F.max("ingest_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("sightings"),
        F.max(rated).alias("stars_seq"), F.max_by("stars", rated).alias("stars"),
        F.max(described).alias("desc_seq"), F.max_by(desc, described).alias("description"),
        F.max("pushed_at").alias("pushed_at"))


def _combine(states: DataFrame) -> DataFrame:
    """Merge several state rows of one repository into one (min, max, sum, latest by seq)."""
    return states.groupBy(*REPO_KEY).agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
        F.max("stars_seq").alias("stars_seq"), F.max_by("stars", "stars_seq").alias("stars"),
        F.max("desc_seq").alias("desc_seq"),
        F.max_by("description", "desc_seq").alias("description"),
        F.max("pushed_at").alias("pushed_at"))


def _replace_batches(rows: DataFrame, batches: DataFrame, root: str) -> int:
    """Commit ``rows`` as all that these batches contribute; returns the version now current."""
    spark = rows.sparkSession
    target = latest_version(spark, root) + 1
    rows.write.mode("overwrite").parquet(f"{root}/contributions/v={target}")
    batches.write.mode("overwrite").parquet(f"{root}/batches/v={target}")
    commit(spark, root, target)
    return target


def _contributions(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed contribution of every batch, or None before the first merge."""
    current = latest_version(spark, root)
    if not current:
        return None
    committed = F.col("v") <= current
    newest = (spark.read.parquet(f"{root}/batches").where(committed)
              .groupBy("batch_id").agg(F.max("v").alias("v")))
    return (spark.read.parquet(f"{root}/contributions").where(committed)
            .join(newest, ["batch_id", "v"], "left_semi"))


def _touched(arrived: DataFrame, landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The batches that ``arrived`` belongs to, and all that has landed of them.

    Their range is a filter that reaches the scan of what has landed.
    """
    batches = arrived.select("batch_id").distinct()
    first, last = arrived.agg(F.min("batch_id"), F.max("batch_id")).first()
    return batches, landed.where(F.col("batch_id").between(first, last)).join(
        batches, "batch_id", "left_semi")


def merge_repo_latest(arrived: DataFrame, landed: DataFrame, root: str) -> int:
    """Merge newly arrived sightings into the repository table under ``root``.

    ``landed`` holds all sightings so far, the arrived ones included. Each batch that got new
    sightings is summed up again in full and replaces what it contributed before, so a batch
    may come in parts, in any order and more than once. Only those batches are written.
    Returns the version now current.
    """
    batches, rows = _touched(arrived, landed)
    return _replace_batches(_repo_summary(rows), batches, root)


def read_repo_latest(spark: SparkSession, root: str) -> DataFrame:
    """The repository table as of the latest merge."""
    found = _contributions(spark, root)
    if found is None:
        return spark.createDataFrame([], REPO_STATE_SCHEMA).select(*REPO_LATEST_COLUMNS)
    return _combine(found).select(*REPO_LATEST_COLUMNS)


def merge_word_totals(arrived: DataFrame, landed: DataFrame, root: str) -> int:
    """Add newly arrived sightings to the word totals under ``root``, as in ``merge_repo_latest``."""
    batches, rows = _touched(arrived, landed)
    pieces = (words_of_picks(batch_descriptions(rows)).groupBy("batch_id", "language", "word")
              .agg(F.count(F.lit(1)).alias("pieces")))
    return _replace_batches(pieces, batches, root)


def read_word_totals(spark: SparkSession, root: str) -> DataFrame:
    """(language, word, word_count) as of the latest merge."""
    found = _contributions(spark, root)
    if found is None:
        return spark.createDataFrame([], "language string, word string, word_count bigint")
    return found.groupBy("language", "word").agg(F.sum("pieces").alias("word_count"))


def merge_repo_history(arrived: DataFrame, landed: DataFrame, root: str) -> int:
    """Merge newly arrived sightings into the dated history, as in ``merge_repo_latest``.

    A late batch changes the versions around it: they are put together from the runs of equal
    sightings that each batch contributes.
    """
    batches, rows = _touched(arrived, landed)
    return _replace_batches(sighting_runs(rows), batches, root)


def read_repo_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every repository as of the latest merge, with its dates."""
    found = _contributions(spark, root)
    if found is None:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return versions(found)


def merge_identities(arrived: DataFrame, landed: DataFrame, ids: DataFrame, root: str) -> int:
    """Merge newly arrived sightings into the table of repositories by stable id.

    ``ids`` (seq, repo_id) names the repository of each sighting; ``arrived`` and ``landed`` are
    those of ``merge_repo_latest``. Sightings without an id go to ``root/unidentified``, by
    batch as well.
    """
    batches, rows = _touched(arrived, landed)
    named = dedup_sightings(rows).join(ids, "seq", "left")
    _replace_batches(named.where("repo_id IS NULL").drop("repo_id"), batches,
                     f"{root}/unidentified")
    rated = F.when(F.col("stars").isNotNull(), F.col("seq"))
    summed = named.where("repo_id IS NOT NULL").groupBy("batch_id", "repo_id", *REPO_KEY).agg(
        F.min("ingest_ts").alias("first_seen"), F.max("ingest_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("sightings"), F.max("seq").alias("last_seq"),
        F.max(rated).alias("stars_seq"), F.max_by("stars", rated).alias("stars"))
    return _replace_batches(summed, batches, root)


def read_identities(spark: SparkSession, root: str) -> DataFrame:
    """One row per repository id: its latest name, the other ones, when and how often seen."""
    found = _contributions(spark, root)
    if found is None:
        return spark.createDataFrame([], IDENTITY_SCHEMA)
    names = found.groupBy("repo_id", *REPO_KEY).agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"), F.max("last_seq").alias("last_seq"),
        F.max("stars_seq").alias("stars_seq"), F.max_by("stars", "stars_seq").alias("stars"))
    whole = names.groupBy("repo_id").agg(
        F.max_by(F.struct(*REPO_KEY), "last_seq").alias("name"),
        F.collect_set("repository").alias("names"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"), F.sum("sightings").alias("sightings"),
        F.max_by("stars", "stars_seq").alias("stars"))
    return whole.select("repo_id", "name.language", "name.repository", F.array_sort(
        F.array_remove("names", F.col("name.repository"))).alias("other_names"),
        "first_seen", "last_seen", "sightings", "stars")


def read_unidentified(spark: SparkSession, root: str) -> DataFrame | None:
    """The sightings without a repository id, or None before the first merge."""
    found = _contributions(spark, f"{root}/unidentified")
    return found if found is None else found.drop("v")
