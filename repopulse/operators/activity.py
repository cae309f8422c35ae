"""Repository activity over time: first and last sightings, sessions, windows, lags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions.text import has_description
from repopulse.functions.time import floor_time
from repopulse.operators.ranking import top_per_group
from repopulse.operators.sightings import dedup_sightings

REPO_KEY = ("language", "repository")
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(col: F.Column | str) -> F.Column:
    """Fold ASCII letters only; other characters keep their case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, _ASCII_UPPER, _ASCII_LOWER)


def repo_first_last_seen(sightings: DataFrame) -> DataFrame:
    """Per (language, repository): first and last arrival, sightings, batches, distinct pushes.

    Counting distinct ``seq`` values makes re-delivered copies count once; Spark evaluates
    the distinct counts by grouping on (key, value) first, which also spreads a hot key.
    """
    return sightings.groupBy(*REPO_KEY).agg(
        F.min("ingest_ts").alias("first_seen"),
        F.max("ingest_ts").alias("last_seen"),
        F.count_distinct("seq").alias("sightings"),
        F.count_distinct("batch_id").alias("batches"),
        F.count_distinct("pushed_at").alias("pushes"))


def new_repos_per_batch(sightings: DataFrame) -> DataFrame:
    """Repositories seen for the first time in each batch, per language."""
    first = sightings.groupBy(*REPO_KEY).agg(F.min("batch_id").alias("batch_id"))
    return first.groupBy("batch_id", "language").agg(F.count(F.lit(1)).alias("new_repos"))


def repo_language_overlap(sightings: DataFrame) -> DataFrame:
    """Repository names seen under two or more language texts."""
    per_pair = (dedup_sightings(sightings.select("seq", *REPO_KEY))
                .groupBy("repository", "language").agg(F.count(F.lit(1)).alias("n")))
    per_repo = per_pair.groupBy("repository").agg(
        F.sort_array(F.collect_list("language")).alias("languages"),
        F.sum("n").alias("sightings"))
    return (per_repo.withColumn("n_languages", F.size("languages"))
            .where(F.col("n_languages") >= 2)
            .select("repository", "languages", "n_languages", "sightings"))


def star_growth(sightings: DataFrame) -> DataFrame:
    """Stars at the first and the latest sighting with a star count, their change and maximum."""
    rated = sightings.where(F.col("stars").isNotNull())
    grouped = rated.groupBy(*REPO_KEY).agg(
        F.min_by("stars", "seq").alias("first_stars"),
        F.max_by("stars", "seq").alias("last_stars"),
        F.max("stars").alias("max_stars"))
    return grouped.select(*REPO_KEY, "first_stars", "last_stars",
                          (F.col("last_stars") - F.col("first_stars")).alias("star_change"),
                          "max_stars")


def description_changes(sightings: DataFrame) -> DataFrame:
    """Repositories observed with two or more distinct description texts."""
    grouped = sightings.where(has_description()).groupBy(*REPO_KEY).agg(
        F.count_distinct("description").alias("versions"),
        F.max_by("description", "seq").alias("last_description"))
    return grouped.where(F.col("versions") >= 2)


def language_share_by_batch(sightings: DataFrame) -> DataFrame:
    """Each language's share of a batch's sightings (a batch holds only a few languages)."""
    counts = (dedup_sightings(sightings.select("seq", "batch_id", "language"))
              .groupBy("batch_id", "language").agg(F.count(F.lit(1)).alias("sightings")))
    batch_total = F.sum("sightings").over(Window.partitionBy("batch_id"))
    return counts.withColumn("share", F.col("sightings") / batch_total)


def hot_repos(sightings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most often seen repositories per language, ties by name."""
    counts = (dedup_sightings(sightings.select("seq", *REPO_KEY))
              .groupBy(*REPO_KEY).agg(F.count(F.lit(1)).alias("sightings")))
    return top_per_group(counts, ["language"], [F.desc("sightings"), F.asc("repository")],
                         k).select("language", "rank", "repository", "sightings")


def owner_repo_counts(sightings: DataFrame) -> DataFrame:
    """Per owner (text before the first '/'): distinct repositories and sightings."""
    per_repo = (dedup_sightings(sightings.select("seq", "repository"))
                .groupBy("repository").agg(F.count(F.lit(1)).alias("n")))
    return (per_repo.withColumn("owner", F.substring_index("repository", "/", 1))
            .groupBy("owner").agg(F.count(F.lit(1)).alias("repos"),
                                  F.sum("n").alias("sightings")))


def language_variants(sightings: DataFrame, tracked_languages: DataFrame) -> DataFrame:
    """Stored language texts equal to a tracked one only after trimming and ASCII case folding."""
    counts = (dedup_sightings(sightings.select("seq", "language"))
              .groupBy("language").agg(F.count(F.lit(1)).alias("sightings"))
              .withColumnRenamed("language", "variant"))
    tracked = (tracked_languages.where(F.col("tracked")).select("language")
               .withColumn("folded", ascii_lower("language")))
    matched = counts.join(tracked, ascii_lower(F.trim("variant")) == F.col("folded"))
    exact = tracked.select(F.col("language").alias("variant"))
    return (matched.join(exact, "variant", "left_anti")
            .select("variant", "language", "sightings"))


def repository_case_variants(sightings: DataFrame) -> DataFrame:
    """Repository names stored in more than one letter case (ASCII folding)."""
    per_name = (dedup_sightings(sightings.select("seq", "repository"))
                .groupBy("repository").agg(F.count(F.lit(1)).alias("n")))
    grouped = (per_name.withColumn("name_lower", ascii_lower("repository"))
               .groupBy("name_lower").agg(
                   F.sort_array(F.collect_list("repository")).alias("variants"),
                   F.sum("n").alias("sightings")))
    return grouped.where(F.size("variants") >= 2)


def recent_repos(sightings: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most recently pushed repositories per language, from their latest sighting."""
    latest = sightings.groupBy(*REPO_KEY).agg(
        F.max_by(F.struct("stars", "pushed_at"), "seq").alias("s"))
    rows = latest.select(*REPO_KEY, "s.stars", "s.pushed_at")
    return top_per_group(rows, ["language"],
                         [F.desc_nulls_last("pushed_at"), F.asc("repository")], k).select(
        "language", "rank", "repository", "stars", "pushed_at")


def hourly_active_repos(sightings: DataFrame) -> DataFrame:
    """Distinct repositories and sightings per language in each arrival hour (UTC)."""
    rows = dedup_sightings(sightings.select("seq", "ingest_ts", *REPO_KEY))
    return (rows.withColumn("hour", floor_time("ingest_ts", 3600))
            .groupBy("hour", "language").agg(
                F.count_distinct("repository").alias("repos"),
                F.count(F.lit(1)).alias("sightings")))


def sliding_active_repos(sightings: DataFrame, length_minutes: int = 10,
                         slide_minutes: int = 1) -> DataFrame:
    """Distinct repositories per language in sliding arrival windows.

    Sightings first collapse to one row per repository and minute. Each of those opens the
    windows that the repository's minute before did not reach, and only the changes of the
    language's count are added up, so no row is repeated for every window that holds it.
    """
    slide = slide_minutes * 60
    reach = -(-length_minutes // slide_minutes)
    present = (sightings.select(*REPO_KEY, F.floor(F.unix_seconds("ingest_ts") / slide).alias("slot"))
               .where("slot IS NOT NULL").distinct())
    before = F.lag("slot").over(Window.partitionBy(*REPO_KEY).orderBy("slot"))
    opened = present.select("language", "slot", F.greatest(
        F.col("slot") - (reach - 1), before + 1).alias("first"))
    changes = (opened.select("language", F.explode(F.array(
        F.struct(F.col("first").alias("start"), F.lit(1).alias("change")),
        F.struct((F.col("slot") + 1).alias("start"), F.lit(-1).alias("change")))).alias("c"))
        .groupBy("language", "c.start").agg(F.sum("c.change").alias("change")))
    by_start = Window.partitionBy("language").orderBy("start")  # one row per minute at most
    held = changes.select("language", "start", F.lead("start").over(by_start).alias("until"),
                          F.sum("change").over(by_start).alias("repos")).where("repos > 0")
    return held.select("language", "repos", F.explode(F.sequence("start", F.col("until") - 1))
                       .alias("start")).select(
        F.timestamp_seconds(F.col("start") * slide).alias("window_start"), "language", "repos")


def session_repo_activity(sightings: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions per repository: a gap over ``gap_minutes`` starts a new session.

    Sightings are first summarised per (repository, gap-long time slot). Inside one slot no
    two sightings are more than a gap apart, so sessions only break between slots, and the
    ordered scan per repository runs over at most one row per slot: its size is bounded by
    the time span, not by how many sightings a hot repository has.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    rows = dedup_sightings(sightings.select("seq", *REPO_KEY, "ingest_ts"))
    us = F.unix_micros("ingest_ts")
    slots = (rows.withColumn("slot", F.floor(us / F.lit(gap_us)))
             .groupBy(*REPO_KEY, "slot").agg(
                 F.min("ingest_ts").alias("lo"), F.max("ingest_ts").alias("hi"),
                 F.count(F.lit(1)).alias("n")))
    by_time = Window.partitionBy(*REPO_KEY).orderBy("slot")
    gap = F.unix_micros("lo") - F.unix_micros(F.lag("hi").over(by_time))
    starts = slots.withColumn(
        "new", F.when(gap.isNull() | (gap > F.lit(gap_us)), 1).otherwise(0))
    numbered = starts.withColumn(
        "session", F.sum("new").over(by_time.rowsBetween(Window.unboundedPreceding,
                                                          Window.currentRow)))
    return (numbered.groupBy(*REPO_KEY, "session").agg(
        F.min("lo").alias("session_start"), F.max("hi").alias("session_end"),
        F.sum("n").alias("sightings"))
        .drop("session"))


def event_time_push_counts(sightings: DataFrame) -> DataFrame:
    """Distinct repositories per language in each minute of push time (late rows included)."""
    return (sightings.where(F.col("pushed_at").isNotNull())
            .select("language", "repository",
                    floor_time("pushed_at", 60).alias("minute_start")).distinct()
            .groupBy("language", "minute_start").agg(F.count(F.lit(1)).alias("repos")))


def returning_repos_per_batch(sightings: DataFrame) -> DataFrame:
    """Per batch and language: repositories seen for the first time and ones seen before.

    The churn of the recently-updated list: each (batch, repository) presence is compared
    with the repository's first batch.
    """
    present = sightings.select("batch_id", *REPO_KEY).distinct()
    first = present.groupBy(*REPO_KEY).agg(F.min("batch_id").alias("first_batch"))
    marked = present.join(first, list(REPO_KEY))
    is_new = F.col("batch_id") == F.col("first_batch")
    return marked.groupBy("batch_id", "language").agg(
        F.count(F.when(is_new, 1)).alias("new_repos"),
        F.count(F.when(~is_new, 1)).alias("returning_repos"))


def repo_rank_changes(sightings: DataFrame, k: int = 10) -> DataFrame:
    """Per language and arrival hour: repositories entering or leaving the ``k`` most seen.

    Each hour's top ``k`` (by sightings, ties by name) is compared with the previous hour's:
    ``entered`` rows carry the new rank, ``left`` rows the rank they held. Hours are matched
    by a join on the shifted hour, and each side holds at most ``k`` rows per language.
    """
    rows = dedup_sightings(sightings.select("seq", *REPO_KEY, "ingest_ts"))
    counts = (rows.withColumn("hour", floor_time("ingest_ts", 3600))
              .groupBy("hour", *REPO_KEY).agg(F.count(F.lit(1)).alias("sightings")))
    top = top_per_group(counts, ["hour", "language"],
                        [F.desc("sightings"), F.asc("repository")], k).select(
        "hour", *REPO_KEY, "rank")
    hours = counts.select("hour", "language").distinct()
    shifted = top.select((F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"),
                         *REPO_KEY, F.col("rank").alias("previous_rank"))
    # Only hours with sightings are compared; a repository counts as leaving an hour that had
    # sightings of its language but did not rank it.
    previous = shifted.join(hours, ["hour", "language"], "left_semi")
    both = top.join(previous, ["hour", *REPO_KEY], "full")
    entered = both.where(F.col("previous_rank").isNull()).select(
        "hour", *REPO_KEY, F.lit("entered").alias("change"), "rank")
    left = both.where(F.col("rank").isNull()).select(
        "hour", *REPO_KEY, F.lit("left").alias("change"), F.col("previous_rank").alias("rank"))
    return entered.unionByName(left)


def language_trend(sightings: DataFrame) -> DataFrame:
    """Per language and UTC day: repositories, the mean of their mean stars, share of sightings."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ingest_ts") / 86_400).cast("int"))
    rows = dedup_sightings(sightings.select("seq", *REPO_KEY, "stars", day.alias("day")))
    repos = rows.groupBy("day", *REPO_KEY).agg(F.count(F.lit(1)).alias("n"),
                                               F.avg("stars").alias("stars"))
    days = repos.groupBy("language", "day").agg(
        F.count(F.lit(1)).alias("repos"), F.avg("stars").alias("mean_stars"),
        F.sum("n").alias("sightings"))
    return days.withColumn("share", F.col("sightings") / F.sum("sightings").over(
        Window.partitionBy("day")))  # one row for each language
