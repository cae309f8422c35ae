"""Results as of the end of every batch, as a replay of the stream would publish them.

All functions take per (batch_id, language, repository) rows, the shape of ``repo_batch``,
so a replay aggregates the raw sightings once. Running totals are built from per-batch
changes summed over an ordered window per language (or per word): each window partition
holds one row per batch, so its size is bounded by the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions.text import split_words
from repopulse.operators.words import cumulative_word_counts

REPO_KEY = ("language", "repository")
_EXACT = "decimal(38,18)"


def _running(partition: str, order: str = "batch_id") -> Window:
    return (Window.partitionBy(partition).orderBy(order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def batch_bounds(batches: DataFrame) -> tuple[int, int] | None:
    """Least and greatest batch_id (two scalars), or None for no rows."""
    row = batches.agg(F.min("batch_id").alias("lo"), F.max("batch_id").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def _language_grid(first: DataFrame, last_batch: int) -> DataFrame:
    """(language, batch_id) for each batch from the language's first one to ``last_batch``."""
    last = F.lit(last_batch).cast("long")
    return first.select("language", F.explode(F.sequence(F.col("first_batch").cast("long"),
                                                         last)).alias("batch_id"))


def results_by_batch(pairs: DataFrame) -> DataFrame:
    """Distinct repositories per language as of every batch, idle batches included.

    ``pairs`` holds (batch_id, language, repository) rows. A repository adds one to its
    language in the batch it is first seen; the count is the running sum of those.
    """
    bounds = batch_bounds(pairs)
    if bounds is None:
        return pairs.sparkSession.createDataFrame(
            [], "batch_id bigint, language string, total_count bigint")
    return running_totals(new_repos(pairs), bounds[1])


def new_repos(pairs: DataFrame) -> DataFrame:
    """(batch_id, language, new): repositories seen first in each batch."""
    first = pairs.groupBy(*REPO_KEY).agg(F.min("batch_id").alias("batch_id"))
    return first.groupBy("batch_id", "language").agg(F.count(F.lit(1)).alias("new"))


def running_totals(new: DataFrame, last_batch: int) -> DataFrame:
    """(batch_id, language, total_count) for every batch from a language's first to the last."""
    starts = new.groupBy("language").agg(F.min("batch_id").alias("first_batch"))
    grid = _language_grid(starts, last_batch)
    filled = grid.join(new, ["batch_id", "language"], "left").fillna(0, ["new"])
    return filled.select("batch_id", "language",
                         F.sum("new").over(_running("language")).cast("long")
                         .alias("total_count"))


def exact_mean(total: str, n: str) -> F.Column:
    """``total`` / ``n`` with 18 decimals, so that sums of means don't depend on their order."""
    return (F.col(total).cast(_EXACT) / F.col(n)).cast(_EXACT)


def mean_changes(star_rows: DataFrame) -> DataFrame:
    """(batch_id, language, delta, added): how the sum and number of repository means change."""
    per_repo = Window.partitionBy(*REPO_KEY).orderBy("batch_id")
    running = per_repo.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = star_rows.select(
        "batch_id", *REPO_KEY,
        F.sum("star_sum").over(running).alias("s"),
        F.sum("star_n").over(running).alias("c"))
    means = cum.where(F.col("c") > 0).select(
        "batch_id", *REPO_KEY,
        exact_mean("s", "c").alias("mean"))
    prev = F.lag("mean").over(per_repo)
    changes = means.select(
        "batch_id", "language",
        (F.col("mean") - F.coalesce(prev, F.lit(0).cast(_EXACT))).alias("delta"),
        F.when(prev.isNull(), 1).otherwise(0).alias("added"))
    return changes.groupBy("batch_id", "language").agg(
        F.sum("delta").alias("delta"), F.sum("added").alias("added"))


def average_stars_by_batch(star_rows: DataFrame) -> DataFrame:
    """Mean over repositories of each repository's mean stars, as of every batch.

    ``star_rows`` holds (batch_id, language, repository, star_sum, star_n). Each repository's
    running mean is followed per batch; its language total moves by the change of that mean
    (exact decimal arithmetic, so the running sum of changes equals the sum of means).
    """
    bounds = batch_bounds(star_rows)
    if bounds is None:
        return star_rows.sparkSession.createDataFrame(
            [], "batch_id bigint, language string, average_star double")
    return running_means(mean_changes(star_rows), bounds[1])


def running_means(per_batch: DataFrame, last_batch: int) -> DataFrame:
    """(batch_id, language, average_star) as of every batch, from the rows of ``mean_changes``."""
    starts = per_batch.groupBy("language").agg(F.min("batch_id").alias("first_batch"))
    grid = _language_grid(starts, last_batch)
    filled = grid.join(per_batch, ["batch_id", "language"], "left")
    total = F.sum(F.coalesce("delta", F.lit(0).cast(_EXACT))).over(_running("language"))
    repos = F.sum(F.coalesce("added", F.lit(0))).over(_running("language"))
    return filled.select("batch_id", "language",
                         (total / repos).cast("double").alias("average_star"))


def result_changes(repo_batches: DataFrame) -> DataFrame:
    """(result, language, word, batch_id, value): the four results in the batches that change them.

    A value holds until the next one of the same result, language and word; push counts hold for
    their batch alone. ``repo_batches`` has the columns of ``repo_batch``.
    """
    def rows(result: str, changes: DataFrame, value) -> DataFrame:
        word = F.col("word") if "word" in changes.columns else F.lit(None).cast("string")
        return changes.select(F.lit(result).alias("result"), "language", word.alias("word"),
                              "batch_id", value.cast("double").alias("value"))

    new = new_repos(repo_batches)
    means = mean_changes(repo_batches.select("batch_id", *REPO_KEY, "star_sum", "star_n"))
    so_far = _running("language")
    pushes = repo_batches.groupBy("batch_id", "language").agg(F.count(F.lit(1)).alias("n"))
    counts = cumulative_word_counts(repo_batches.where("n_desc > 0"), "last_desc")
    return (rows("languageCount", new, F.sum("new").over(so_far))
            .unionByName(rows("starCount", means, F.sum("delta").over(so_far)
                              / F.sum("added").over(so_far)))
            .unionByName(rows("pushCount", pushes, F.col("n")))
            .unionByName(rows("wordCount", counts, F.col("word_count"))))


def zero_filled_push_counts(pairs: DataFrame, languages: DataFrame) -> DataFrame:
    """Distinct repositories for every batch in range and every language given, 0 where none.

    ``languages`` has one column, language.
    """
    bounds = batch_bounds(pairs)
    if bounds is None:
        return pairs.sparkSession.createDataFrame(
            [], "batch_id bigint, language string, push_count bigint")
    languages = languages.distinct()
    counts = (pairs.join(languages, "language", "left_semi")
              .select("batch_id", *REPO_KEY).distinct()
              .groupBy("batch_id", "language").agg(F.count(F.lit(1)).alias("push_count")))
    batch_range = F.sequence(F.lit(bounds[0]).cast("long"), F.lit(bounds[1]).cast("long"))
    grid = languages.select("language", F.explode(batch_range).alias("batch_id"))
    return (grid.join(counts, ["batch_id", "language"], "left")
            .select("batch_id", "language",
                    F.coalesce("push_count", F.lit(0)).cast("long").alias("push_count")))


def publish_entries(repo_batches: DataFrame) -> DataFrame:
    """Payload sizes the replay publishes after every batch with sightings.

    languageCount: languages seen so far; pushCount: languages in the batch; starCount:
    languages with a repository mean so far; wordCount: distinct (language, word) so far.
    ``repo_batches`` has the columns of ``repo_batch``.
    """
    batches = repo_batches.select("batch_id").distinct()
    per_lang = repo_batches.groupBy("language").agg(
        F.min("batch_id").alias("seen"),
        F.min(F.when(F.col("star_n") > 0, F.col("batch_id"))).alias("rated"))
    words = (repo_batches.where(F.col("n_desc") > 0)
             .select("batch_id", "language", F.explode(split_words("last_desc")).alias("word"))
             .groupBy("language", "word").agg(F.min("batch_id").alias("batch_id")))
    firsts = (per_lang.select(F.col("seen").alias("batch_id"), F.lit("languageCount").alias("name"))
              .unionByName(per_lang.where(F.col("rated").isNotNull())
                           .select(F.col("rated").alias("batch_id"),
                                   F.lit("starCount").alias("name")))
              .unionByName(words.select("batch_id", F.lit("wordCount").alias("name")))
              .groupBy("batch_id", "name").agg(F.count(F.lit(1)).alias("added")))
    grid = batches.select("batch_id", F.explode(F.array(
        F.lit("languageCount"), F.lit("starCount"), F.lit("wordCount"))).alias("name"))
    cumulative = (grid.join(firsts, ["batch_id", "name"], "left")
                  .select("batch_id", "name",
                          F.sum(F.coalesce("added", F.lit(0))).over(_running("name"))
                          .cast("long").alias("entries")))
    push = (repo_batches.select("batch_id", "language").distinct()
            .groupBy("batch_id").agg(F.count(F.lit(1)).alias("entries"))
            .select("batch_id", F.lit("pushCount").alias("name"), "entries"))
    return cumulative.unionByName(push)
