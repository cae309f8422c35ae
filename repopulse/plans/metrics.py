"""Sighting hygiene and the dashboard's per-language numbers over ``repo_sightings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repopulse.operators import metrics, repo_batch as rb, sightings as ops
from repopulse.sources.tables import sightings as read_sightings
from repopulse.sources.tables import tracked_languages

# Copies share their seq and every value, so DISTINCT * removes exactly the re-deliveries.
SIGHTINGS_CTE = "WITH s AS (SELECT DISTINCT * FROM repo_sightings)\n"

# All sighting columns, times as UTC wall time.
SIGHTING_COLUMNS = ("seq, batch_id, timezone('UTC', ingest_ts) AS ingest_ts, language, repository, "
                    "stars, description, timezone('UTC', pushed_at) AS pushed_at")


def dedup_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ``seq``: re-delivered copies share their ``seq`` and every value."""
    return ops.dedup_sightings(read_sightings(spark, data_dir))


DEDUP_SIGHTINGS_SQL = SIGHTINGS_CTE + f"SELECT {SIGHTING_COLUMNS} FROM s"


def duplicate_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``seq`` values delivered more than once, with the number of copies."""
    return ops.duplicate_sightings(read_sightings(spark, data_dir))


DUPLICATE_SIGHTINGS_SQL = """
SELECT seq, count(*) AS copies FROM repo_sightings GROUP BY seq HAVING count(*) > 1
"""


def with_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings carrying a description. Empty text stays; only null and ``None`` go."""
    return ops.with_description(read_sightings(spark, data_dir))


WITH_DESCRIPTION_SQL = SIGHTINGS_CTE + f"""
SELECT {SIGHTING_COLUMNS} FROM s WHERE description IS NOT NULL AND description <> 'None'
"""


def select_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings whose language is exactly a tracked language (case and spaces matter)."""
    return ops.select_languages(read_sightings(spark, data_dir),
                                tracked_languages(spark, data_dir))


SELECT_LANGUAGES_SQL = SIGHTINGS_CTE + f"""
SELECT {SIGHTING_COLUMNS} FROM s
WHERE language IN (SELECT language FROM tracked_languages WHERE tracked)
"""


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tumbling arrival windows: each sighting with the window holding its ``ingest_ts``."""
    return ops.assign_batches(read_sightings(spark, data_dir))


ASSIGN_BATCHES_SQL = """
SELECT DISTINCT seq, batch_id,
       date_trunc('minute', timezone('UTC', ingest_ts)) AS window_start,
       date_trunc('minute', timezone('UTC', ingest_ts)) + INTERVAL 60 SECOND AS window_end
FROM repo_sightings
"""


def batch_sighting_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings per repository and language in each batch."""
    return rb.batch_sighting_counts(read_sightings(spark, data_dir))


BATCH_SIGHTING_COUNTS_SQL = SIGHTINGS_CTE + """
SELECT batch_id, language, repository, count(*) AS n FROM s GROUP BY ALL
"""


def batch_star_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star sum per repository and language in each batch, every sighting once."""
    return rb.batch_star_sums(read_sightings(spark, data_dir))


BATCH_STAR_SUMS_SQL = SIGHTINGS_CTE + """
SELECT batch_id, language, repository, CAST(sum(stars) AS BIGINT) AS star_sum FROM s GROUP BY ALL
"""


def batch_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The picked description per repository and language in each batch."""
    return rb.batch_descriptions(read_sightings(spark, data_dir))


BATCH_DESCRIPTIONS_SQL = SIGHTINGS_CTE + """
SELECT batch_id, language, repository, count(*) AS n_desc,
       CASE WHEN count(*) > 1 THEN regexp_replace(arg_max(description, seq), '[^a-zA-Z ]', '', 'g')
            ELSE arg_max(description, seq) END AS description
FROM s WHERE description IS NOT NULL AND description <> 'None'
GROUP BY ALL
"""


def repo_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """(batch_id, language, repository, n, star_n, star_sum, n_desc, last_desc)."""
    return rb.repo_batch(read_sightings(spark, data_dir))


REPO_BATCH_SQL = SIGHTINGS_CTE + """
SELECT batch_id, language, repository, count(*) AS n, count(stars) AS star_n,
       CAST(sum(stars) AS BIGINT) AS star_sum,
       count(*) FILTER (WHERE description IS NOT NULL AND description <> 'None') AS n_desc,
       CASE WHEN n_desc > 1
            THEN regexp_replace(arg_max(description, seq) FILTER (WHERE description <> 'None'),
                                '[^a-zA-Z ]', '', 'g')
            ELSE arg_max(description, seq) FILTER (WHERE description <> 'None') END AS last_desc
FROM s GROUP BY ALL
"""


def total_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct repositories ever seen per language; a name under two languages counts in each."""
    return metrics.total_repos(read_sightings(spark, data_dir))


TOTAL_REPOS_SQL = """
SELECT language, count(DISTINCT repository) AS total_count FROM repo_sightings GROUP BY language
"""


def active_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct repositories per language in each arrival batch (no row for absent ones)."""
    return metrics.active_repos(read_sightings(spark, data_dir))


ACTIVE_REPOS_SQL = """
SELECT batch_id, language, count(DISTINCT repository) AS push_count
FROM repo_sightings GROUP BY batch_id, language
"""


def stamped_push_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``active_repos`` with the batch's closing time as UTC text, as the payloads carry it."""
    return metrics.stamped_push_counts(read_sightings(spark, data_dir))


STAMPED_PUSH_COUNTS_SQL = """
SELECT batch_id, language, count(DISTINCT repository) AS push_count,
       strftime(TIMESTAMP '2026-03-02 00:00:00' + to_seconds(60 * (batch_id + 1)),
                '%Y-%m-%d %H:%M:%S') AS time
FROM repo_sightings GROUP BY batch_id, language
"""


def repo_mean_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository and language: sightings, non-null star count and sum, mean stars."""
    return metrics.repo_mean_stars(read_sightings(spark, data_dir))


REPO_MEAN_STARS_SQL = SIGHTINGS_CTE + """
SELECT language, repository, count(*) AS sightings, count(stars) AS star_count,
       CAST(sum(stars) AS BIGINT) AS star_sum, sum(stars) / count(stars) AS mean_stars
FROM s GROUP BY ALL
"""


def average_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, the plain mean of repository mean stars (each repository weighs one)."""
    return metrics.average_stars(read_sightings(spark, data_dir))


AVERAGE_STARS_SQL = SIGHTINGS_CTE + """
SELECT language, avg(mean_stars) AS average_star
FROM (SELECT language, repository, avg(stars) AS mean_stars FROM s GROUP BY ALL)
WHERE mean_stars IS NOT NULL GROUP BY language
"""


def truncated_average_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """``average_stars`` truncated toward zero, as the dashboard displays it."""
    return metrics.truncated_average_stars(read_sightings(spark, data_dir))


TRUNCATED_AVERAGE_STARS_SQL = SIGHTINGS_CTE + """
SELECT language, CAST(trunc(avg(mean_stars)) AS BIGINT) AS average_star
FROM (SELECT language, repository, avg(stars) AS mean_stars FROM s GROUP BY ALL)
WHERE mean_stars IS NOT NULL GROUP BY language
"""
