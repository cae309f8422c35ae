"""Results as of every batch, replayed from ``repo_sightings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repopulse.operators import cumulative
from repopulse.operators.dashboard import batch_payloads, results_since, stored_repo_batch
from repopulse.operators.sightings import dedup_sightings
from repopulse.session import run_folder
from repopulse.sinks.delivery import Send, deliver
from repopulse.sources.tables import sightings as read_sightings
from repopulse.sources.tables import tracked_languages


def _star_rows(sightings: DataFrame) -> DataFrame:
    from pyspark.sql import functions as F

    return (dedup_sightings(sightings.select("seq", "batch_id", "language", "repository", "stars"))
            .groupBy("batch_id", "language", "repository")
            .agg(F.sum("stars").alias("star_sum"), F.count("stars").alias("star_n")))


def results_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct repositories per language as of every batch, idle batches included."""
    pairs = read_sightings(spark, data_dir).select("batch_id", "language", "repository")
    return cumulative.results_by_batch(pairs)


RESULTS_BY_BATCH_SQL = """
WITH f AS (SELECT language, repository, min(batch_id) AS b FROM repo_sightings GROUP BY ALL),
n AS (SELECT b, language, count(*) AS c FROM f GROUP BY ALL),
st AS (SELECT language, min(b) AS lo FROM n GROUP BY 1),
hi AS (SELECT max(batch_id) AS hi FROM repo_sightings),
g AS (SELECT language, unnest(range(lo, hi + 1)) AS batch_id FROM st, hi)
SELECT g.batch_id, g.language,
       CAST(sum(coalesce(n.c, 0)) OVER (PARTITION BY g.language ORDER BY g.batch_id) AS BIGINT)
         AS total_count
FROM g LEFT JOIN n ON n.b = g.batch_id AND n.language = g.language
"""


def average_stars_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over repositories of each repository's mean stars, as of every batch."""
    return cumulative.average_stars_by_batch(_star_rows(read_sightings(spark, data_dir)))


AVERAGE_STARS_BY_BATCH_SQL = """
WITH s AS (SELECT DISTINCT * FROM repo_sightings),
pk AS (SELECT language, repository, batch_id, sum(stars) AS ss, count(stars) AS sc FROM s GROUP BY ALL),
cum AS (SELECT language, repository, batch_id, sum(ss) OVER w AS total, sum(sc) OVER w AS n,
               lead(batch_id) OVER w AS next_b
        FROM pk WINDOW w AS (PARTITION BY language, repository ORDER BY batch_id)),
hi AS (SELECT max(batch_id) AS hi FROM repo_sightings),
valid AS (SELECT language, repository, batch_id AS from_b, coalesce(next_b - 1, hi) AS to_b,
                 total / n AS mean FROM cum, hi WHERE n > 0),
grid AS (SELECT language, unnest(range(from_b, to_b + 1)) AS batch_id, mean FROM valid)
SELECT batch_id, language, avg(mean) AS average_star FROM grid GROUP BY ALL
"""


def zero_filled_push_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct repositories for every batch in range and every given language, 0 where none."""
    languages = tracked_languages(spark, data_dir).where("tracked").select("language")
    pairs = read_sightings(spark, data_dir).select("batch_id", "language", "repository")
    return cumulative.zero_filled_push_counts(pairs, languages)


ZERO_FILLED_PUSH_COUNTS_SQL = """
WITH b AS (SELECT min(batch_id) AS lo, max(batch_id) AS hi FROM repo_sightings),
g AS (SELECT t.language, unnest(range(lo, hi + 1)) AS batch_id FROM tracked_languages t, b
      WHERE t.tracked),
c AS (SELECT batch_id, language, count(DISTINCT repository) AS n FROM repo_sightings GROUP BY ALL)
SELECT g.batch_id, g.language, coalesce(c.n, 0) AS push_count
FROM g LEFT JOIN c ON c.batch_id = g.batch_id AND c.language = g.language
"""


def publish_batches(spark: SparkSession, data_dir: str, send: Send | None = None) -> DataFrame:
    """Publish the results of every batch of a replay; returns the sizes of the full results.

    Each result goes to its endpoint through ``send`` (without it, the payloads are written
    below the checkpoint folder). A batch's word payload holds the words that it changed, so
    that the output does not grow as vocabulary times batches.
    """
    batches = stored_repo_batch(read_sightings(spark, data_dir))
    bounds = cumulative.batch_bounds(batches)
    if bounds:
        payloads = batch_payloads(results_since(batches, bounds[0]))
        if send:
            deliver(payloads, send)
        else:
            payloads.write.parquet(run_folder(spark, "publish_batches"))
    return cumulative.publish_entries(batches)


PUBLISH_BATCHES_SQL = """
WITH s AS (SELECT DISTINCT * FROM repo_sightings),
picked AS (
  SELECT batch_id, language,
         CASE WHEN count(*) > 1 THEN regexp_replace(arg_max(description, seq), '[^a-zA-Z ]', '', 'g')
              ELSE arg_max(description, seq) END AS d
  FROM s WHERE description IS NOT NULL AND description <> 'None'
  GROUP BY batch_id, language, repository),
words AS (SELECT language, word, min(batch_id) AS b
          FROM (SELECT batch_id, language, unnest(string_split(d, ' ')) AS word FROM picked)
          GROUP BY ALL),
bs AS (SELECT DISTINCT batch_id FROM s),
lang AS (SELECT language, min(batch_id) AS b FROM s GROUP BY 1),
rated AS (SELECT language, min(batch_id) AS b FROM s WHERE stars IS NOT NULL GROUP BY 1)
SELECT batch_id, 'languageCount' AS name, (SELECT count(*) FROM lang WHERE lang.b <= bs.batch_id) AS entries FROM bs
UNION ALL
SELECT batch_id, 'starCount', (SELECT count(*) FROM rated WHERE rated.b <= bs.batch_id) FROM bs
UNION ALL
SELECT batch_id, 'wordCount', (SELECT count(*) FROM words WHERE words.b <= bs.batch_id) FROM bs
UNION ALL
SELECT batch_id, 'pushCount', count(DISTINCT language) FROM s GROUP BY batch_id
"""
