"""The past states of repositories: runs of equal sightings, put together to dated versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions.text import usable_description
from repopulse.operators.repo_batch import BATCH_KEY
from repopulse.operators.sightings import dedup_sightings

REPO_KEY = ("language", "repository")
#: Batches that are put in order together (six hours), so that no task orders a whole repository.
PERIOD = 360


def sighting_runs(sightings: DataFrame) -> DataFrame:
    """Consecutive sightings of a repository in a batch with the same stars and description.

    Columns: the batch key, from_seq, valid_from (those of the first), stars, description, n.
    """
    rows = dedup_sightings(sightings.select(
        "seq", *BATCH_KEY, "ingest_ts", "stars", usable_description("description")
        .alias("description")))
    order = Window.partitionBy(*BATCH_KEY).orderBy("seq")
    same = (F.col("stars").eqNullSafe(F.lag("stars").over(order))
            & F.col("description").eqNullSafe(F.lag("description").over(order))
            & F.lag("seq").over(order).isNotNull())
    numbered = (rows.withColumn("new", F.when(same, 0).otherwise(1))
                .withColumn("run", F.sum("new").over(order)))
    return numbered.groupBy(*BATCH_KEY, "run").agg(
        F.min("seq").alias("from_seq"), F.min_by("ingest_ts", "seq").alias("valid_from"),
        F.first("stars").alias("stars"), F.first("description").alias("description"),
        F.count(F.lit(1)).alias("n")).drop("run")


def versions(runs: DataFrame) -> DataFrame:
    """Dated versions of each repository's stars and description, from its runs in any batches.

    A missing star count keeps the one before. Runs are ordered within periods of a repository;
    what a period must know of those before it (the last state and the number of sightings) is
    one row that goes first, and the start of the next version is looked up likewise. So a
    repository that holds a large share of all sightings is spread over its periods.
    """
    runs = runs.select(*REPO_KEY, F.floor(F.col("batch_id") / PERIOD).alias("period"), "from_seq",
                       "valid_from", "stars", "description", "n")
    whole = Window.partitionBy(*REPO_KEY)
    periods = whole.orderBy("period")
    earlier = periods.rowsBetween(Window.unboundedPreceding, -1)
    ends = runs.groupBy(*REPO_KEY, "period").agg(
        F.sum("n").alias("n"),
        F.max_by("stars", F.when(F.col("stars").isNotNull(), F.col("from_seq"))).alias("stars"),
        F.max_by("description", "from_seq").alias("description"))
    known = ends.select(
        *REPO_KEY, "period", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n"),
        F.last("stars", True).over(earlier).alias("stars"),
        F.lag("description").over(periods).alias("description"),
        F.sum("n").over(whole).alias("total"), F.lit(False).alias("run"))

    inside = Window.partitionBy(*REPO_KEY, "period").orderBy("run", "from_seq")
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    rows = runs.withColumn("run", F.lit(True)).unionByName(known, allowMissingColumns=True).select(
        *REPO_KEY, "period", "run", "from_seq", "valid_from", "description",
        F.last("stars", True).over(so_far).alias("stars"), F.sum("n").over(before).alias("before"),
        F.first("total", True).over(so_far).alias("total"))
    same = (F.col("stars").eqNullSafe(F.lag("stars").over(inside))
            & F.col("description").eqNullSafe(F.lag("description").over(inside)))
    starts = (rows.withColumn("begins", F.col("run") & ((F.col("before") == 0) | ~same))
              .where("begins").withColumn("start", F.struct("valid_from", "before")))
    following = starts.groupBy(*REPO_KEY, "period").agg(
        F.min_by("start", "from_seq").alias("start")).select(
        *REPO_KEY, "period", F.lead("start").over(periods).alias("later"))
    order = Window.partitionBy(*REPO_KEY, "period").orderBy("from_seq")
    dated = starts.join(following, [*REPO_KEY, "period"]).withColumn(
        "next", F.coalesce(F.lead("start").over(order), "later"))
    return dated.select(
        *REPO_KEY, "from_seq", "valid_from", F.col("next.valid_from").alias("valid_to"), "stars",
        "description", (F.coalesce("next.before", "total") - F.col("before")).alias("sightings"))
