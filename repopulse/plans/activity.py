"""Repository activity over time, over ``repo_sightings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repopulse.operators import activity
from repopulse.sources.tables import sightings as read_sightings
from repopulse.sources.tables import tracked_languages

SIGHTINGS_CTE = "WITH s AS (SELECT DISTINCT * FROM repo_sightings)\n"


def repo_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (language, repository): first and last arrival, sightings, batches, distinct pushes."""
    return activity.repo_first_last_seen(read_sightings(spark, data_dir))


REPO_FIRST_LAST_SEEN_SQL = """
SELECT language, repository, timezone('UTC', min(ingest_ts)) AS first_seen,
       timezone('UTC', max(ingest_ts)) AS last_seen, count(DISTINCT seq) AS sightings,
       count(DISTINCT batch_id) AS batches, count(DISTINCT pushed_at) AS pushes
FROM repo_sightings GROUP BY ALL
"""


def new_repos_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories seen for the first time in each batch, per language."""
    return activity.new_repos_per_batch(read_sightings(spark, data_dir))


NEW_REPOS_PER_BATCH_SQL = """
SELECT b AS batch_id, language, count(*) AS new_repos
FROM (SELECT language, repository, min(batch_id) AS b FROM repo_sightings GROUP BY ALL)
GROUP BY ALL
"""


def repo_language_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repository names seen under two or more language texts."""
    return activity.repo_language_overlap(read_sightings(spark, data_dir))


REPO_LANGUAGE_OVERLAP_SQL = SIGHTINGS_CTE + """
SELECT repository, list_sort(list(DISTINCT language)) AS languages,
       CAST(count(DISTINCT language) AS INTEGER) AS n_languages, count(*) AS sightings
FROM s GROUP BY repository HAVING count(DISTINCT language) >= 2
"""


def star_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars at the first and the latest sighting with a star count, their change and maximum."""
    return activity.star_growth(read_sightings(spark, data_dir))


STAR_GROWTH_SQL = """
SELECT language, repository, arg_min(stars, seq) AS first_stars, arg_max(stars, seq) AS last_stars,
       arg_max(stars, seq) - arg_min(stars, seq) AS star_change, max(stars) AS max_stars
FROM repo_sightings WHERE stars IS NOT NULL GROUP BY ALL
"""


def description_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories observed with two or more distinct description texts."""
    return activity.description_changes(read_sightings(spark, data_dir))


DESCRIPTION_CHANGES_SQL = """
SELECT language, repository, count(DISTINCT description) AS versions,
       arg_max(description, seq) AS last_description
FROM repo_sightings WHERE description IS NOT NULL AND description <> 'None'
GROUP BY ALL HAVING count(DISTINCT description) >= 2
"""


def language_share_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's share of a batch's sightings (a batch holds only a few languages)."""
    return activity.language_share_by_batch(read_sightings(spark, data_dir))


LANGUAGE_SHARE_BY_BATCH_SQL = SIGHTINGS_CTE + """,
c AS (SELECT batch_id, language, count(*) AS sightings FROM s GROUP BY ALL)
SELECT batch_id, language, sightings, sightings / sum(sightings) OVER (PARTITION BY batch_id) AS share
FROM c
"""


def hot_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` most often seen repositories per language, ties by name."""
    return activity.hot_repos(read_sightings(spark, data_dir))


HOT_REPOS_SQL = SIGHTINGS_CTE + """,
c AS (SELECT language, repository, count(*) AS sightings FROM s GROUP BY ALL)
SELECT language, CAST(rank AS INTEGER) AS rank, repository, sightings FROM (
  SELECT *, row_number() OVER (PARTITION BY language ORDER BY sightings DESC, repository) AS rank
  FROM c)
WHERE rank <= 10
"""


def owner_repo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner (text before the first '/'): distinct repositories and sightings."""
    return activity.owner_repo_counts(read_sightings(spark, data_dir))


OWNER_REPO_COUNTS_SQL = SIGHTINGS_CTE + """
SELECT split_part(repository, '/', 1) AS owner, count(DISTINCT repository) AS repos,
       count(*) AS sightings
FROM s GROUP BY 1
"""


def language_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored language texts equal to a tracked one only after trimming and ASCII case folding."""
    return activity.language_variants(read_sightings(spark, data_dir),
                                      tracked_languages(spark, data_dir))


LANGUAGE_VARIANTS_SQL = SIGHTINGS_CTE + """,
c AS (SELECT language AS variant, count(*) AS sightings FROM s GROUP BY 1),
t AS (SELECT language FROM tracked_languages WHERE tracked)
SELECT c.variant, t.language, c.sightings
FROM c JOIN t ON translate(trim(c.variant), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               = translate(t.language, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
WHERE c.variant NOT IN (SELECT language FROM t)
"""


def repository_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repository names stored in more than one letter case (ASCII folding)."""
    return activity.repository_case_variants(read_sightings(spark, data_dir))


REPOSITORY_CASE_VARIANTS_SQL = SIGHTINGS_CTE + """
SELECT translate(repository, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name_lower,
       list_sort(list(DISTINCT repository)) AS variants, count(*) AS sightings
FROM s GROUP BY 1 HAVING count(DISTINCT repository) >= 2
"""


def recent_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` most recently pushed repositories per language, from their latest sighting."""
    return activity.recent_repos(read_sightings(spark, data_dir))


RECENT_REPOS_SQL = """
WITH l AS (
  SELECT language, repository,
         arg_max({'stars': stars, 'pushed_at': pushed_at}, seq) AS r
  FROM repo_sightings GROUP BY ALL)
SELECT language, CAST(rank AS INTEGER) AS rank, repository, stars, timezone('UTC', pushed_at) AS pushed_at
FROM (SELECT language, repository, r.stars AS stars, r.pushed_at AS pushed_at,
             row_number() OVER (PARTITION BY language
                                ORDER BY r.pushed_at DESC NULLS LAST, repository) AS rank
      FROM l)
WHERE rank <= 50
"""


def hourly_active_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct repositories and sightings per language in each arrival hour (UTC)."""
    return activity.hourly_active_repos(read_sightings(spark, data_dir))


HOURLY_ACTIVE_REPOS_SQL = SIGHTINGS_CTE + """
SELECT date_trunc('hour', timezone('UTC', ingest_ts)) AS hour, language,
       count(DISTINCT repository) AS repos, count(*) AS sightings
FROM s GROUP BY ALL
"""


def sliding_active_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct repositories per language in sliding arrival windows."""
    return activity.sliding_active_repos(read_sightings(spark, data_dir))


SLIDING_ACTIVE_REPOS_SQL = """
WITH m AS (SELECT DISTINCT language, repository,
                  date_trunc('minute', timezone('UTC', ingest_ts)) AS m FROM repo_sightings),
w AS (SELECT language, repository, m - to_minutes(k) AS window_start FROM m, range(0, 10) t(k))
SELECT window_start, language, count(DISTINCT repository) AS repos FROM w GROUP BY ALL
"""


def session_repo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity sessions per repository: a gap over ``gap_minutes`` starts a new session."""
    return activity.session_repo_activity(read_sightings(spark, data_dir))


SESSION_REPO_ACTIVITY_SQL = SIGHTINGS_CTE + """,
o AS (SELECT language, repository, seq, ingest_ts,
             lag(ingest_ts) OVER (PARTITION BY language, repository ORDER BY ingest_ts, seq) AS prev
      FROM s),
f AS (SELECT *, sum(CASE WHEN prev IS NULL OR ingest_ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY language, repository ORDER BY ingest_ts, seq
                        ROWS UNBOUNDED PRECEDING) AS sid
      FROM o)
SELECT language, repository, timezone('UTC', min(ingest_ts)) AS session_start,
       timezone('UTC', max(ingest_ts)) AS session_end, count(*) AS sightings
FROM f GROUP BY language, repository, sid
"""


def event_time_push_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct repositories per language in each minute of push time (late rows included)."""
    return activity.event_time_push_counts(read_sightings(spark, data_dir))


EVENT_TIME_PUSH_COUNTS_SQL = """
SELECT language, date_trunc('minute', timezone('UTC', pushed_at)) AS minute_start,
       count(DISTINCT repository) AS repos
FROM repo_sightings WHERE pushed_at IS NOT NULL GROUP BY ALL
"""


def returning_repos_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and language: repositories seen for the first time and ones seen before."""
    return activity.returning_repos_per_batch(read_sightings(spark, data_dir))


RETURNING_REPOS_PER_BATCH_SQL = """
WITH p AS (SELECT DISTINCT batch_id, language, repository FROM repo_sightings),
f AS (SELECT language, repository, min(batch_id) AS first_batch FROM p GROUP BY ALL)
SELECT batch_id, language, count(*) FILTER (WHERE batch_id = first_batch) AS new_repos,
       count(*) FILTER (WHERE batch_id <> first_batch) AS returning_repos
FROM p JOIN f USING (language, repository) GROUP BY batch_id, language
"""


def repo_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language and arrival hour: repositories entering or leaving the ``k`` most seen."""
    return activity.repo_rank_changes(read_sightings(spark, data_dir))


REPO_RANK_CHANGES_SQL = """
WITH s AS (SELECT DISTINCT * FROM repo_sightings),
c AS (SELECT date_trunc('hour', timezone('UTC', ingest_ts)) AS hour, language, repository,
             count(*) AS sightings FROM s GROUP BY ALL),
hours AS (SELECT DISTINCT hour, language FROM c),
top AS (SELECT hour, language, repository, rank FROM (
          SELECT *, row_number() OVER (PARTITION BY hour, language
                                       ORDER BY sightings DESC, repository) AS rank FROM c)
        WHERE rank <= 10),
prev AS (SELECT t.hour + INTERVAL 1 HOUR AS hour, t.language, t.repository, t.rank
         FROM top t JOIN hours h ON h.hour = t.hour + INTERVAL 1 HOUR AND h.language = t.language)
SELECT cur.hour, cur.language, cur.repository, 'entered' AS change, CAST(cur.rank AS INTEGER) AS rank
FROM top cur LEFT JOIN prev p
  ON p.hour = cur.hour AND p.language = cur.language AND p.repository = cur.repository
WHERE p.repository IS NULL
UNION ALL
SELECT p.hour, p.language, p.repository, 'left', CAST(p.rank AS INTEGER)
FROM prev p LEFT JOIN top cur
  ON p.hour = cur.hour AND p.language = cur.language AND p.repository = cur.repository
WHERE cur.repository IS NULL
"""


def language_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language and day: repositories, mean stars and the share of all sightings."""
    return activity.language_trend(read_sightings(spark, data_dir))


LANGUAGE_TREND_SQL = SIGHTINGS_CTE + """,
r AS (SELECT language, repository, CAST(timezone('UTC', ingest_ts) AS DATE) AS day, avg(stars) AS m,
             count(*) AS n FROM s GROUP BY ALL)
SELECT language, day, count(*) AS repos, avg(m) AS mean_stars, CAST(sum(n) AS BIGINT) AS sightings,
       sum(n) / sum(sum(n)) OVER (PARTITION BY day) AS share
FROM r GROUP BY language, day
"""
