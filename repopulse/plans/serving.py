"""Dashboard-side queries over the posted payloads in ``dashboard_posts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repopulse.sources import posts
from repopulse.sources.tables import dashboard_posts

# Posts with the type and length of every list, and the first reason a post is unusable.
POSTS_CTE = """
WITH v AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS vb FROM dashboard_posts),
o AS (SELECT *, CASE WHEN json_type(vb) = 'OBJECT' THEN vb END AS b FROM v),
t AS (SELECT *,
        coalesce(json_type(b, '$.Language') = 'ARRAY', false) AS a_lang,
        coalesce(json_type(b, '$.time') = 'ARRAY', false) AS a_time,
        coalesce(json_type(b, '$.Total_count') = 'ARRAY', false) AS a_total,
        coalesce(json_type(b, '$.Push_count') = 'ARRAY', false) AS a_push,
        coalesce(json_type(b, '$.Average_star') = 'ARRAY', false) AS a_avg,
        coalesce(json_type(b, '$.word') = 'ARRAY', false) AS a_word,
        coalesce(json_type(b, '$.count') = 'ARRAY', false) AS a_count
      FROM o),
l AS (SELECT *,
        CASE WHEN a_lang THEN json_array_length(b, '$.Language') END AS n_lang,
        CASE WHEN a_time THEN json_array_length(b, '$.time') END AS n_time,
        CASE WHEN a_total THEN json_array_length(b, '$.Total_count') END AS n_total,
        CASE WHEN a_push THEN json_array_length(b, '$.Push_count') END AS n_push,
        CASE WHEN a_avg THEN json_array_length(b, '$.Average_star') END AS n_avg,
        CASE WHEN a_word THEN json_array_length(b, '$.word') END AS n_word,
        CASE WHEN a_count THEN json_array_length(b, '$.count') END AS n_count
      FROM t),
k AS (SELECT *, CASE
        WHEN endpoint NOT IN ('updateData_languageCount', 'updateData_pushCount',
                              'updateData_starCount', 'updateData_wordCount') THEN 'unknown_endpoint'
        WHEN b IS NULL THEN 'invalid_json'
        WHEN NOT (a_lang AND a_time AND CASE endpoint
                   WHEN 'updateData_languageCount' THEN a_total
                   WHEN 'updateData_pushCount' THEN a_push
                   WHEN 'updateData_starCount' THEN a_avg
                   ELSE a_word AND a_count END) THEN 'missing_list'
        WHEN NOT (n_lang = n_time AND n_lang = CASE endpoint
                   WHEN 'updateData_languageCount' THEN n_total
                   WHEN 'updateData_pushCount' THEN n_push
                   WHEN 'updateData_starCount' THEN n_avg
                   ELSE n_word END
                  AND (endpoint <> 'updateData_wordCount' OR n_lang = n_count)) THEN 'misaligned'
        END AS reason
      FROM l),
ok AS (SELECT * FROM k WHERE reason IS NULL)
"""


def malformed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts the dashboard cannot use, with the first reason that applies."""
    return posts.malformed_posts(dashboard_posts(spark, data_dir))


MALFORMED_POSTS_SQL = POSTS_CTE + "SELECT post_id, endpoint, reason FROM k WHERE reason IS NOT NULL"


def payload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per position of every usable post: language, time, word and the number."""
    return posts.payload_rows(dashboard_posts(spark, data_dir))


PAYLOAD_ROWS_SQL = POSTS_CTE + """,
p AS (SELECT post_id, endpoint, b, unnest(range(CAST(n_lang AS BIGINT))) AS pos FROM ok)
SELECT post_id, endpoint, CAST(pos AS INTEGER) AS pos,
       json_extract_string(b, '$.Language[' || pos || ']') AS language,
       CASE WHEN endpoint = 'updateData_wordCount'
            THEN json_extract_string(b, '$.word[' || pos || ']') END AS word,
       TRY_CAST(json_extract(b, '$.' || CASE endpoint
                  WHEN 'updateData_languageCount' THEN 'Total_count'
                  WHEN 'updateData_pushCount' THEN 'Push_count'
                  WHEN 'updateData_starCount' THEN 'Average_star'
                  ELSE 'count' END || '[' || pos || ']') AS DOUBLE) AS value,
       json_extract_string(b, '$.time[' || pos || ']') AS time
FROM p
"""


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known endpoint, its usable post with the highest ``post_id`` (body unchanged)."""
    return posts.latest_snapshot(dashboard_posts(spark, data_dir))


LATEST_SNAPSHOT_SQL = POSTS_CTE + """
SELECT endpoint, max(post_id) AS post_id, timezone('UTC', arg_max(received_at, post_id)) AS received_at,
       arg_max(body, post_id) AS body
FROM ok GROUP BY endpoint
"""


def ready_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest snapshots, only once every endpoint has one (else no rows)."""
    return posts.ready_snapshot(dashboard_posts(spark, data_dir))


READY_SNAPSHOT_SQL = POSTS_CTE + """,
latest AS (SELECT endpoint, max(post_id) AS post_id,
                  timezone('UTC', arg_max(received_at, post_id)) AS received_at,
                  arg_max(body, post_id) AS body
           FROM ok GROUP BY endpoint)
SELECT * FROM latest WHERE (SELECT count(*) FROM latest) = 4
"""


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (endpoint, body) snapshots, re-sent copies folded into the first post."""
    return posts.snapshot_history(dashboard_posts(spark, data_dir))


SNAPSHOT_HISTORY_SQL = POSTS_CTE + """
SELECT endpoint, min(post_id) AS post_id, timezone('UTC', arg_min(received_at, post_id)) AS received_at,
       count(*) - 1 AS resends, max(list_max(json_extract_string(b, '$.time[*]'))) AS batch_time,
       max(n_lang) AS entries
FROM ok GROUP BY endpoint, body
"""


def dashboard_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per endpoint: usable posts, how late they arrived after their batch time, re-sends."""
    return posts.dashboard_staleness(dashboard_posts(spark, data_dir))


DASHBOARD_STALENESS_SQL = POSTS_CTE + """,
d AS (SELECT endpoint, post_id, body,
             CAST(floor(epoch(received_at)
                        - epoch(CAST(list_max(json_extract_string(b, '$.time[*]')) || '+00'
                                     AS TIMESTAMPTZ))) AS BIGINT) AS delay,
             post_id <> min(post_id) OVER (PARTITION BY endpoint, body) AS resent
      FROM ok)
SELECT endpoint, count(*) AS posts, count(*) FILTER (WHERE delay > 120) AS stale_posts,
       count(*) FILTER (WHERE resent) AS resent_posts, max(delay) AS max_delay_seconds
FROM d GROUP BY endpoint
"""


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of minutes whose result never reached the dashboard, per endpoint."""
    return posts.delivery_gaps(dashboard_posts(spark, data_dir))


DELIVERY_GAPS_SQL = """
WITH p AS ({payloads}),
t AS (SELECT DISTINCT endpoint, try_strptime(time, '%Y-%m-%d %H:%M:%S') AS m FROM p
      WHERE regexp_full_match(time, '[0-9]{{4}}-[0-9][0-9]-[0-9][0-9] [0-9][0-9]:[0-9][0-9]:00')),
g AS (SELECT endpoint, unnest(range(lo, hi + INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS m
      FROM (SELECT min(m) AS lo, max(m) AS hi FROM t),
           (VALUES ('updateData_languageCount'), ('updateData_pushCount'), ('updateData_starCount'),
                   ('updateData_wordCount')) AS e(endpoint)),
x AS (SELECT *, m - to_minutes(row_number() OVER (PARTITION BY endpoint ORDER BY m)) AS run
      FROM (SELECT * FROM g EXCEPT SELECT * FROM t))
SELECT endpoint, min(m) AS first_time, max(m) AS last_time, count(*) AS missing
FROM x GROUP BY endpoint, run
""".format(payloads=PAYLOAD_ROWS_SQL)
