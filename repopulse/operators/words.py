"""Description word counts: the dashboard's counting and the text statistics around it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.config import TOP_WORDS, WORD_PREVIEW_ROWS
from repopulse.functions.text import has_description, letters_only, split_words
from repopulse.functions.time import batch_start, floor_time
from repopulse.operators.ranking import top_per_group, with_global_position
from repopulse.operators.repo_batch import batch_descriptions

WORD_KEY = ("language", "word")


def words_of_picks(picks: DataFrame, text_col: str = "description") -> DataFrame:
    """One row per word piece of each picked description (empty pieces kept)."""
    return picks.select("batch_id", "language",
                        F.explode(split_words(text_col)).alias("word"))


def word_counts(sightings: DataFrame) -> DataFrame:
    """Words per language counted as the dashboard does.

    Each (batch, language, repository) contributes its picked description once, so a
    repository's words count again in every batch it appears in. Pieces between two
    spaces count as the empty word.
    """
    pieces = words_of_picks(batch_descriptions(sightings))
    return pieces.groupBy(*WORD_KEY).agg(F.count(F.lit(1)).alias("word_count"))


def word_counts_by_batch(sightings: DataFrame) -> DataFrame:
    """Cumulative word counts after each batch, for the words that batch contributed to.

    The running sum is partitioned by (language, word): a partition holds one row per
    batch the word occurred in, so its size is bounded by the number of batches.
    """
    return cumulative_word_counts(batch_descriptions(sightings))


def cumulative_word_counts(picks: DataFrame, text_col: str = "description") -> DataFrame:
    """Running word totals per batch from (batch_id, language, text) picks."""
    return running_word_counts(batch_pieces(picks, text_col))


def batch_pieces(picks: DataFrame, text_col: str = "description") -> DataFrame:
    """(batch_id, language, word, pieces) of the picked descriptions."""
    return (words_of_picks(picks, text_col)
            .groupBy("batch_id", *WORD_KEY).agg(F.count(F.lit(1)).alias("pieces")))


def running_word_counts(per_batch: DataFrame) -> DataFrame:
    """``batch_pieces`` added up from batch to batch: (batch_id, language, word, word_count)."""
    running = (Window.partitionBy(*WORD_KEY).orderBy("batch_id")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_batch.select("batch_id", *WORD_KEY,
                            F.sum("pieces").over(running).alias("word_count"))


def latest_descriptions(sightings: DataFrame) -> DataFrame:
    """Per (language, repository), the usable description of its highest ``seq``.

    Picking a maximum is unaffected by re-delivered copies, so no de-duplication is needed.
    """
    return (sightings.where(has_description())
            .groupBy("language", "repository")
            .agg(F.max_by("description", "seq").alias("description")))


def word_counts_latest(sightings: DataFrame) -> DataFrame:
    """Words of each repository's latest description, cleaned, empty pieces dropped."""
    words = latest_descriptions(sightings).select(
        "language", F.explode(split_words(letters_only("description"), keep_empty=False))
        .alias("word"))
    return words.groupBy(*WORD_KEY).agg(F.count(F.lit(1)).alias("word_count"))


def top_words(word_counts_df: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """The first ``k`` words per language by count, ties by word (code point order)."""
    return top_per_group(word_counts_df, ["language"],
                         [F.desc("word_count"), F.asc("word")], k).select(
        "language", "rank", "word", "word_count")


def sorted_word_counts(word_counts_df: DataFrame) -> DataFrame:
    """All languages' word counts with their place in one list by descending count."""
    return with_global_position(
        word_counts_df, [F.desc("word_count"), F.asc("language"), F.asc("word")],
        "position").select("language", "word", "word_count", "position")


def preview_word_counts(word_counts_df: DataFrame, rows: int = WORD_PREVIEW_ROWS) -> DataFrame:
    """The first rows of the sorted word counts, as the console preview prints them.

    Only the top rows leave each partition (take-ordered), so numbering them is cheap.
    """
    head = word_counts_df.orderBy(F.desc("word_count"), "language", "word").limit(rows)
    order = Window.orderBy(F.desc("word_count"), "language", "word")
    return head.select(F.row_number().over(order).cast("long").alias("position"),
                       "language", "word", "word_count")


def word_repo_frequency(sightings: DataFrame) -> DataFrame:
    """In how many repositories of a language each cleaned word occurs.

    Repeated descriptions collapse before the words are exploded.
    """
    texts = (sightings.where(has_description())
             .select("language", "repository", "description").distinct())
    words = texts.select("language", "repository",
                         F.explode(split_words(letters_only("description"), keep_empty=False))
                         .alias("word")).distinct()
    return words.groupBy(*WORD_KEY).agg(F.count(F.lit(1)).alias("repos"))


def bigram_counts(sightings: DataFrame) -> DataFrame:
    """Adjacent word pairs in each repository's latest cleaned description."""
    words = latest_descriptions(sightings).select(
        "language", split_words(letters_only("description"), keep_empty=False).alias("w"))
    pairs = words.where(F.size("w") >= 2).select(
        "language",
        F.explode(F.arrays_zip(F.slice("w", 1, F.size("w") - 1),
                               F.slice("w", 2, F.size("w") - 1))).alias("p"))
    return (pairs.select("language", F.col("p")["0"].alias("first"),
                         F.col("p")["1"].alias("second"))
            .groupBy("language", "first", "second")
            .agg(F.count(F.lit(1)).alias("pairs")))


def word_trends(sightings: DataFrame, k: int = 5) -> DataFrame:
    """Per language and arrival hour, the ``k`` words whose dashboard count rose most.

    A batch's picked words count in the hour its batch starts; ``rise`` is the count in the
    hour minus the count in the hour before (0 when absent there). Ties go to the word
    first in code point order. The previous hour is read off the word's own hours in order, at
    most one row for each.
    """
    picks = batch_descriptions(sightings).withColumn(
        "hour", floor_time(batch_start(F.col("batch_id")), 3600))
    counts = (picks.select("hour", "language", F.explode(split_words("description")).alias("word"))
              .groupBy("hour", "language", "word").agg(F.count(F.lit(1)).alias("word_count")))
    last = F.lag(F.struct("hour", "word_count")).over(Window.partitionBy(*WORD_KEY).orderBy("hour"))
    follows = F.col("last.hour") + F.expr("INTERVAL 1 HOUR") == F.col("hour")
    rises = (counts.withColumn("last", last)
             .withColumn("previous_count", F.when(follows, F.col("last.word_count")).otherwise(0))
             .withColumn("rise", F.col("word_count") - F.col("previous_count")))
    return top_per_group(rises, ["hour", "language"], [F.desc("rise"), F.asc("word")], k).select(
        "hour", "language", "rank", "word", "word_count", "previous_count", "rise")


def distinctive_words(counts: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` words that most set each language apart from all others.

    ``counts`` has (language, word, word_count). The score is the log-likelihood ratio of the
    word's share in the language against its share in the others; only words with a larger share
    qualify, compared in whole numbers. Ties go by word.
    """
    everywhere = Window.partitionBy("word")  # one row for each language
    languages = counts.groupBy("language").agg(F.sum("word_count").alias("c"))
    languages = languages.withColumn("all", F.sum("c").over(Window.partitionBy()))
    rows = (counts.withColumn("b", F.sum("word_count").over(everywhere) - F.col("word_count"))
            .join(languages, "language").withColumn("a", F.col("word_count"))
            .withColumn("d", F.col("all") - F.col("c")))
    whole = lambda name: F.col(name).cast("decimal(19,0)")
    share = (F.col("a") + F.col("b")) / F.col("all")
    part = lambda n, total: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / (F.col(total) * share))
                                   ).otherwise(0.0)
    scored = rows.where((F.col("d") > 0) & (whole("a") * whole("d") > whole("b") * whole("c"))
                        ).withColumn("score", 2 * (part("a", "c") + part("b", "d")))
    return top_per_group(scored, ["language"], [F.desc("score"), F.asc("word")], k).select(
        "language", "rank", "word", "word_count", "score")


def top_word_sources(sightings: DataFrame, k: int = TOP_WORDS, sources: int = 10) -> DataFrame:
    """The ``sources`` repositories that most of each top word's count comes from."""
    picks = batch_descriptions(sightings)
    counts = (picks.select("language", "repository", F.explode(split_words("description"))
                           .alias("word"))
              .groupBy(*WORD_KEY, "repository").agg(F.count(F.lit(1)).alias("repo_count")))
    top = top_words(counts.groupBy(*WORD_KEY).agg(F.sum("repo_count").alias("word_count")), k)
    return top_per_group(counts.join(top, list(WORD_KEY)), list(WORD_KEY),
                         [F.desc("repo_count"), F.asc("repository")], sources, "source_rank").select(
        "language", "rank", "word", "source_rank", "repository", "repo_count",
        (F.col("repo_count") / F.col("word_count")).alias("share"))
