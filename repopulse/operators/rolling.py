"""The dashboard over the last day instead of since the start, hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.config import BATCH_SECONDS, TOP_WORDS
from repopulse.functions.time import batch_start
from repopulse.operators.dashboard import TOP_WORDS_TYPE, top_words_lists
from repopulse.operators.ranking import top_per_group
from repopulse.operators.repo_batch import BATCH_KEY
from repopulse.operators.words import words_of_picks

HOUR = 3600 // BATCH_SECONDS


def rolling_dashboard(repo_batches: DataFrame, hours: int = 24, k: int = TOP_WORDS) -> DataFrame:
    """Per period of ``hours`` that ends at a full hour, and language: the four results of it alone.

    ``repo_batches`` has (batch_id, language, repository, star_n, star_sum, n_desc, last_desc).
    They are first added up by hour, so a repository or word goes into the periods that hold it
    once an hour, not once a sighting, and each one's hours are brought together before they are
    put into periods, so none of those copies is shuffled. Periods end with the one after the last
    batch.
    """
    last = repo_batches.agg(F.max("batch_id")).first()[0]
    if last is None:
        last = -1
    # A fixed number: small partitions grow by the periods, so they must not be put together.
    parts = int(repo_batches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hour = F.floor(F.col("batch_id") / HOUR)
    ends = F.explode(F.sequence(F.col("hour") + 1, F.least(
        F.col("hour") + hours, F.lit(last // HOUR + 1).cast("bigint")))).alias("period")
    repos = (repo_batches.select(*BATCH_KEY, "star_sum", "star_n")
             .repartition(parts, "language", "repository")
             .groupBy(hour.alias("hour"), "language", "repository")
             .agg(F.sum("star_sum").alias("star_sum"), F.sum("star_n").alias("star_n"),
                  F.max((F.col("batch_id") + 1) % HOUR == 0).alias("late"))
             .select(ends, "*").groupBy("period", "language", "repository")
             .agg((F.try_divide(F.sum("star_sum"), F.sum("star_n"))).alias("stars"),
                  F.max(F.col("late") & (F.col("hour") + 1 == F.col("period"))).alias("late")))
    numbers = repos.groupBy("period", "language").agg(
        F.count(F.lit(1)).alias("total_count"), F.count_if("late").alias("push_count"),
        F.avg("stars").alias("average_star"))
    words = (words_of_picks(repo_batches.where("n_desc > 0"), "last_desc")
             .groupBy(hour.alias("hour"), "language", "word").agg(F.count(F.lit(1)).alias("n"))
             .repartition(parts, "language", "word").select(ends, "*").groupBy("period", "language", "word")
             .agg(F.sum("n").alias("word_count")))
    top = top_words_lists(top_per_group(words, ["period", "language"],
                                        [F.desc("word_count"), F.asc("word")], k),
                          ["period", "language"])
    return numbers.join(top, ["period", "language"], "left").select(
        batch_start(F.col("period") * HOUR).alias("period_end"), "language", "total_count",
        "push_count", "average_star",
        F.coalesce("top_words", F.array().cast(TOP_WORDS_TYPE)).alias("top_words"))
