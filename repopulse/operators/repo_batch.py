"""Per (batch, language, repository) aggregates: the fused building block of the dashboard.

One row per repository per arrival batch carries everything the four dashboard results
need: the sighting count, the star count and sum, and the picked description. Grouping by
the batch spreads even the hottest repository over all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions.text import letters_only, usable_description
from repopulse.operators.sightings import dedup_sightings, with_description

BATCH_KEY = ("batch_id", "language", "repository")


def pick_description(n_desc: F.Column, latest: F.Column) -> F.Column:
    """The dashboard's description pick: cleaned to letters and spaces only when there were
    two or more descriptions in the group, unchanged when there was one."""
    return F.when(n_desc >= 2, letters_only(latest)).otherwise(latest)


def repo_batch(sightings: DataFrame) -> DataFrame:
    """(batch_id, language, repository, n, star_n, star_sum, n_desc, last_desc).

    Rows are dealt out by the key first, so copies are removed and groups added up in place.
    """
    desc = usable_description("description")
    rows = sightings.select("seq", *BATCH_KEY, "stars", "description").repartition(*BATCH_KEY)
    grouped = dedup_sightings(rows).groupBy(*BATCH_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("stars").alias("star_n"),
        F.sum("stars").alias("star_sum"),
        F.count(desc).alias("n_desc"),
        F.max_by(desc, F.when(desc.isNotNull(), F.col("seq"))).alias("latest_desc"),
    )
    return grouped.select(*BATCH_KEY, "n", "star_n", "star_sum", "n_desc",
                          pick_description(F.col("n_desc"), F.col("latest_desc"))
                          .alias("last_desc"))


def batch_sighting_counts(sightings: DataFrame) -> DataFrame:
    """Sightings per repository and language in each batch."""
    return (dedup_sightings(sightings.select("seq", *BATCH_KEY))
            .groupBy(*BATCH_KEY).agg(F.count(F.lit(1)).alias("n")))


def batch_star_sums(sightings: DataFrame) -> DataFrame:
    """Star sum per repository and language in each batch, every sighting once."""
    return (dedup_sightings(sightings.select("seq", *BATCH_KEY, "stars"))
            .groupBy(*BATCH_KEY).agg(F.sum("stars").alias("star_sum")))


def batch_descriptions(sightings: DataFrame) -> DataFrame:
    """The picked description per repository and language in each batch."""
    rows = with_description(sightings.select("seq", *BATCH_KEY, "description"))
    grouped = rows.groupBy(*BATCH_KEY).agg(
        F.count(F.lit(1)).alias("n_desc"),
        F.max_by("description", "seq").alias("latest_desc"))
    return grouped.select(*BATCH_KEY, "n_desc",
                          pick_description(F.col("n_desc"), F.col("latest_desc"))
                          .alias("description"))
