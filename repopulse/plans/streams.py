"""Streaming queries over the stored tables: each reads its table as a file stream.

Every query runs its stream until it has caught up with the files present (trigger
``availableNow``) in a fresh folder below the checkpoint root, then returns the state or
the tables it wrote. The feed queries run the stream a second time from the checkpoint
to show that a restart neither loses nor repeats records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators.alerts import activity_alerts
from repopulse.operators.repo_batch import pick_description
from repopulse.operators.rolling import rolling_dashboard
from repopulse.session import run_folder
from repopulse.sinks.delivery import Send
from repopulse.sources.tables import tracked_languages
from repopulse.streaming import dashboard as live
from repopulse.streaming import feed as feed_stream_ops
from repopulse.streaming import running, watermark
from repopulse.streaming.sources import feed_stream, sightings_stream
from repopulse.plans.ingest import DECODE_FEED_SQL
from repopulse.plans.metrics import ACTIVE_REPOS_SQL
from repopulse.plans.replay import ZERO_FILLED_PUSH_COUNTS_SQL
from repopulse.plans.words import WORD_COUNTS_SQL

SIGHTINGS_FILE = "repo_sightings.parquet"
FEED_FILE = "feed_lines.parquet"
REPO_STATE = "language string, repository string, sightings bigint, star_sum bigint"


def _cores(spark: SparkSession) -> int:
    """State partitions for a new stream: one per core the application has."""
    return spark.sparkContext.defaultParallelism


def _repo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sightings into running per-repository counts; return the final state."""
    root = run_folder(spark, "running_repo_counts")
    running.run_state(running.running_repo_counts(
        sightings_stream(spark, data_dir, SIGHTINGS_FILE, None)), root, _cores(spark))
    return running.read_state(spark, root, running.REPO_KEY, REPO_STATE)


def running_sighting_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings per (language, repository) kept as streaming state since the start."""
    return _repo_counts(spark, data_dir).select("language", "repository", "sightings")


RUNNING_SIGHTING_COUNTS_SQL = """
SELECT language, repository, count(DISTINCT seq) AS sightings FROM repo_sightings GROUP BY ALL
"""


def running_star_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star sums per (language, repository) kept as streaming state since the start."""
    return _repo_counts(spark, data_dir).select("language", "repository", "star_sum")


RUNNING_STAR_SUMS_SQL = """
SELECT language, repository, CAST(sum(stars) AS BIGINT) AS star_sum
FROM (SELECT DISTINCT * FROM repo_sightings) GROUP BY ALL
"""


def running_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word totals over the stream: the per (batch, repository) picks are Spark state (JVM,
    one entry per group), and the totals are summed from them when read."""
    root = run_folder(spark, "running_words")
    running.run_state(running.running_picks(sightings_stream(spark, data_dir, SIGHTINGS_FILE, None)),
                      root, _cores(spark))
    picks = running.read_state(spark, root, running.PICK_KEY,
                               "batch_id bigint, language string, repository string, "
                               "n_desc bigint, latest_desc string")
    return running.words_from_picks(picks)


RUNNING_WORDS_SQL = WORD_COUNTS_SQL


def stream_active_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct repositories per batch and language, counted on the stream."""
    root = run_folder(spark, "stream_active_repos")
    running.run_state(running.batch_repo_counts(sightings_stream(spark, data_dir, SIGHTINGS_FILE, None)),
                      root, _cores(spark))
    return running.read_state(spark, root, ["batch_id", "language"],
                              "batch_id bigint, language string, push_count bigint")


STREAM_ACTIVE_REPOS_SQL = ACTIVE_REPOS_SQL


def stream_decode_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the feed as a stream into sightings and rejects; run twice to show a restart."""
    root = run_folder(spark, "stream_decode_feed")
    for _ in range(2):
        feed_stream_ops.decode_to_tables(feed_stream(spark, data_dir, FEED_FILE, None), root)
    return feed_stream_ops.read_decoded(spark, root)


STREAM_DECODE_FEED_SQL = DECODE_FEED_SQL


def resume_after_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-repository counts over the feed stream, stopped after its first file."""
    root = run_folder(spark, "resume_after_restart")
    for one_batch in (True, False):
        running.run_state(feed_stream_ops.decoded_repo_counts(
            feed_stream(spark, data_dir, FEED_FILE, 1 if one_batch else None)), root, _cores(spark),
            one_batch=one_batch)
    return running.read_state(spark, root, running.REPO_KEY, REPO_STATE)


RESUME_AFTER_RESTART_SQL = """
SELECT language, repository, count(*) AS sightings, CAST(sum(stars) AS BIGINT) AS star_sum
FROM ({decoded}) AS d GROUP BY ALL
""".format(decoded=DECODE_FEED_SQL)


def activity_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusually busy or quiet batches of the tracked languages, from counts kept on the stream.

    The stream is stopped after its first file and resumed.
    """
    root = run_folder(spark, "activity_alerts")
    for one_batch in (True, False):
        running.run_state(running.batch_repo_counts(sightings_stream(
            spark, data_dir, SIGHTINGS_FILE, 1 if one_batch else None)), root, _cores(spark),
            one_batch=one_batch)
    counts = running.read_state(spark, root, ["batch_id", "language"],
                                "batch_id bigint, language string, push_count bigint")
    return activity_alerts(counts, tracked_languages(spark, data_dir).where("tracked")
                           .select("language"))


ACTIVITY_ALERTS_JOB_SQL = """
WITH counts AS ({filled}),
h AS (SELECT *, count(*) OVER w AS n, CAST(sum(push_count) OVER w AS HUGEINT) AS s,
             CAST(sum(push_count * push_count) OVER w AS HUGEINT) AS q
      FROM counts
      WINDOW w AS (PARTITION BY language ORDER BY batch_id ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING))
SELECT batch_id, language, push_count, s / 60 AS mean_count, sqrt(60 * q - s * s) / 60 AS spread
FROM h WHERE n = 60 AND (60 * push_count - s) * (60 * push_count - s) > 9 * (60 * q - s * s)
""".format(filled=ZERO_FILLED_PUSH_COUNTS_SQL)


def rolling_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard over the last 24 hours, for every hour, from batches kept on the stream.

    The stream is stopped after its first file and resumed.
    """
    root = run_folder(spark, "rolling_dashboard")
    for one_batch in (True, False):
        running.run_state(running.running_batches(sightings_stream(
            spark, data_dir, SIGHTINGS_FILE, 1 if one_batch else None)), root, _cores(spark),
            one_batch=one_batch)
    state = running.read_state(
        spark, root, running.PICK_KEY, "batch_id bigint, language string, repository string, "
        "star_n bigint, star_sum bigint, n_desc bigint, latest_desc string")
    # Written once, so that repositories and words each read their own columns of it.
    state.withColumn("last_desc", pick_description(F.col("n_desc"), F.col("latest_desc"))).drop(
        "latest_desc").write.parquet(f"{root}/batches")
    return rolling_dashboard(spark.read.parquet(f"{root}/batches"))


ROLLING_DASHBOARD_JOB_SQL = """
WITH s AS (SELECT DISTINCT * REPLACE (timezone('UTC', ingest_ts) AS ingest_ts) FROM repo_sightings),
b AS (SELECT date_trunc('hour', min(ingest_ts)) AS lo, date_trunc('hour', max(ingest_ts)) AS hi FROM s),
ends AS (SELECT unnest(range(lo + INTERVAL 1 HOUR, hi + INTERVAL 2 HOUR, INTERVAL 1 HOUR)) AS period_end
         FROM b),
x AS (SELECT * FROM ends JOIN s ON ingest_ts < period_end AND ingest_ts >= period_end - INTERVAL 24 HOUR),
r AS (SELECT period_end, language, repository, avg(stars) AS m,
             bool_or(ingest_ts >= period_end - INTERVAL 1 MINUTE) AS late
      FROM x GROUP BY period_end, language, repository),
n AS (SELECT period_end, language, count(*) AS total_count, count(*) FILTER (WHERE late) AS push_count,
             avg(m) AS average_star FROM r GROUP BY ALL),
p AS (SELECT period_end, language, string_split(CASE WHEN count(*) > 1
             THEN regexp_replace(arg_max(description, seq), '[^a-zA-Z ]', '', 'g')
             ELSE arg_max(description, seq) END, ' ') AS pieces
      FROM x WHERE description <> 'None' GROUP BY period_end, batch_id, language, repository),
w AS (SELECT period_end, language, word, count(*) AS word_count
      FROM (SELECT period_end, language, unnest(pieces) AS word FROM p) GROUP BY ALL),
t AS (SELECT *, row_number() OVER (PARTITION BY period_end, language ORDER BY word_count DESC, word) AS k
      FROM w),
l AS (SELECT period_end, language, list({'word': word, 'word_count': word_count} ORDER BY k) AS top_words
      FROM t WHERE k <= 11 GROUP BY ALL)
SELECT n.*, coalesce(top_words, []) AS top_words FROM n LEFT JOIN l USING (period_end, language)
"""


def late_push_counts_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute push counts on the stream, dropping rows behind a ten-minute watermark."""
    root = run_folder(spark, "late_push_counts")
    watermark.stream_push_counts(sightings_stream(spark, data_dir, SIGHTINGS_FILE, None), root)
    return watermark.read_push_counts(spark, root)


LATE_PUSH_COUNTS_WATERMARK_SQL = """
WITH p AS (SELECT DISTINCT * FROM repo_sightings WHERE pushed_at IS NOT NULL),
b AS (SELECT batch_id, max(pushed_at) AS m FROM p GROUP BY 1),
w AS (SELECT batch_id,
             max(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 10 MINUTE AS wm
      FROM b)
SELECT language, date_trunc('minute', timezone('UTC', pushed_at)) AS minute_start,
       count(DISTINCT repository) AS repos
FROM p JOIN w USING (batch_id) WHERE wm IS NULL OR pushed_at >= wm GROUP BY ALL
"""


def live_results_job(spark: SparkSession, data_dir: str, send: Send | None = None) -> DataFrame:
    """Run the live dashboard job over the stored feed; returns the results of every batch."""
    root = run_folder(spark, "live_results")
    live.live_dashboard(feed_stream(spark, data_dir, FEED_FILE, None), root, send=send, trigger=None)
    return live.published_results(spark, root).select("batch_id", "result", "language", "word",
                                                      "value", "time")


def live_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live dashboard job over the stored feed and return its last batch's results."""
    root = run_folder(spark, "live_dashboard")
    live.live_dashboard(feed_stream(spark, data_dir, FEED_FILE, None), root, trigger=None)
    return live.latest_results(spark, root)


LIVE_DASHBOARD_JOB_SQL = """
WITH d AS ({decoded}),
last AS (SELECT max(batch_id) AS b FROM d),
means AS (SELECT language, repository, avg(stars) AS m FROM d GROUP BY ALL),
picked AS (
  SELECT language,
         CASE WHEN count(*) > 1
              THEN regexp_replace(arg_max(description, (line_seq, record_no)), '[^a-zA-Z ]', '', 'g')
              ELSE arg_max(description, (line_seq, record_no)) END AS t
  FROM d WHERE description IS NOT NULL GROUP BY batch_id, language, repository)
SELECT 'languageCount' AS result, language, NULL AS word,
       CAST(count(DISTINCT repository) AS DOUBLE) AS value FROM d GROUP BY language
UNION ALL
SELECT 'pushCount', language, NULL, CAST(count(DISTINCT repository) AS DOUBLE)
FROM d WHERE batch_id = (SELECT b FROM last) GROUP BY language
UNION ALL
SELECT 'starCount', language, NULL, avg(m) FROM means WHERE m IS NOT NULL GROUP BY language
UNION ALL
SELECT 'wordCount', language, word, CAST(count(*) AS DOUBLE)
FROM (SELECT language, unnest(string_split(t, ' ')) AS word FROM picked) GROUP BY ALL
""".format(decoded=DECODE_FEED_SQL)

# Results as of every batch, over the accepted feed records in place of the stored sightings.
LIVE_RESULTS_JOB_SQL = """
WITH d AS ({decoded}),
batches AS (SELECT DISTINCT batch_id FROM d),
firsts AS (SELECT language, repository, min(batch_id) AS b FROM d GROUP BY ALL),
means AS (SELECT b.batch_id, language, repository, avg(stars) AS m
          FROM batches AS b JOIN d ON d.batch_id <= b.batch_id GROUP BY ALL),
picked AS (
  SELECT batch_id, language,
         CASE WHEN count(*) > 1
              THEN regexp_replace(arg_max(description, (line_seq, record_no)), '[^a-zA-Z ]', '', 'g')
              ELSE arg_max(description, (line_seq, record_no)) END AS t
  FROM d WHERE description IS NOT NULL GROUP BY batch_id, language, repository),
pieces AS (SELECT batch_id, language, word, count(*) AS n
           FROM (SELECT batch_id, language, unnest(string_split(t, ' ')) AS word FROM picked)
           GROUP BY ALL),
r AS (
  SELECT batch_id, 'languageCount' AS result, language, NULL AS word, CAST(count(*) AS DOUBLE) AS value
  FROM batches JOIN firsts ON b <= batch_id GROUP BY ALL
  UNION ALL
  SELECT batch_id, 'pushCount', language, NULL, count(DISTINCT repository) FROM d GROUP BY ALL
  UNION ALL
  SELECT batch_id, 'starCount', language, NULL, avg(m) FROM means WHERE m IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT batch_id, 'wordCount', language, word,
         sum(n) OVER (PARTITION BY language, word ORDER BY batch_id) FROM pieces)
SELECT *, strftime(TIMESTAMP '2026-03-02 00:01:00' + to_minutes(batch_id), '%Y-%m-%d %H:%M:%S') AS time
FROM r
""".format(decoded=DECODE_FEED_SQL)
