"""Ingest queries over the landed inputs ``feed_lines`` and ``search_pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repopulse.session import run_folder
from repopulse.sinks.export import export_feed
from repopulse.sources import feed, pages
from repopulse.sources.tables import feed_lines, search_pages
from repopulse.sources.tables import sightings as read_sightings

# Feed records with their fields, trimmed star text and rejection reason.
FEED_RECORDS_CTE = r"""
WITH r AS (
  SELECT line_seq, received_at,
         unnest(string_split(line, chr(10))) AS raw,
         unnest(range(len(string_split(line, chr(10))))) AS record_no
  FROM feed_lines),
c AS (SELECT line_seq, received_at, record_no,
             CASE WHEN suffix(raw, chr(13)) THEN left(raw, length(raw) - 1) ELSE raw END AS record
      FROM r),
f AS (SELECT *, string_split(record, chr(9)) AS f FROM c WHERE record <> ''),
t AS (SELECT *, regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS st FROM f),
k AS (SELECT *, CASE WHEN len(f) < 4 THEN 'too_few_fields'
                     WHEN st IS NULL OR NOT regexp_full_match(st, '[+-]?[0-9]+')
                          OR TRY_CAST(st AS BIGINT) IS NULL THEN 'bad_stars' END AS reason
      FROM t)
"""


def decode_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sightings from feed lines; unreadable records are left out (see ``feed_rejects``)."""
    return feed.decode_feed(feed_lines(spark, data_dir))


DECODE_FEED_SQL = FEED_RECORDS_CTE + r"""
SELECT line_seq, CAST(record_no AS INTEGER) AS record_no, timezone('UTC', received_at) AS received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 60000000)
            AS BIGINT) AS batch_id,
       f[1] AS language, f[2] AS repository, CAST(st AS BIGINT) AS stars,
       CASE WHEN f[4] = 'None' THEN NULL ELSE f[4] END AS description,
       CASE WHEN regexp_full_match(f[5], '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
            THEN try_strptime(f[5], '%Y-%m-%dT%H:%M:%SZ') END AS pushed_at
FROM k WHERE reason IS NULL
"""


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot be read, with the reason and the record text."""
    return feed.feed_rejects(feed_lines(spark, data_dir))


FEED_REJECTS_SQL = FEED_RECORDS_CTE + """
SELECT line_seq, CAST(record_no AS INTEGER) AS record_no, reason, record FROM k WHERE reason IS NOT NULL
"""


def feed_reject_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed health: per arrival hour (UTC) and reason, rejected records and lines holding them."""
    return feed.feed_reject_stats(feed_lines(spark, data_dir))


FEED_REJECT_STATS_SQL = FEED_RECORDS_CTE + """
SELECT date_trunc('hour', timezone('UTC', received_at)) AS hour, reason, count(*) AS records,
       count(DISTINCT line_seq) AS lines
FROM k WHERE reason IS NOT NULL GROUP BY ALL
"""


def encode_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the sightings as feed lines and write them as a text folder; returns (seq, line)."""
    lines = feed.encode_feed(read_sightings(spark, data_dir))
    export_feed(lines, run_folder(spark, "encode_feed"))
    return lines


ENCODE_FEED_SQL = """
SELECT DISTINCT seq, concat_ws(chr(9),
  translate(coalesce(language, 'None'), chr(9) || chr(13) || chr(10), '   '),
  translate(coalesce(repository, 'None'), chr(9) || chr(13) || chr(10), '   '),
  coalesce(CAST(stars AS VARCHAR), 'None'),
  translate(coalesce(description, 'None'), chr(9) || chr(13) || chr(10), '   '),
  coalesce(strftime(timezone('UTC', pushed_at), '%Y-%m-%dT%H:%M:%SZ'), 'None')) AS line
FROM repo_sightings
"""

# Pages landed once, classified by their body.
PAGES_CTE = """
WITH p AS (SELECT DISTINCT * FROM search_pages),
v AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS vb FROM p),
o AS (SELECT *, CASE WHEN json_type(vb) = 'OBJECT' THEN vb END AS b FROM v),
c AS (SELECT *, CASE WHEN b IS NULL THEN 'invalid'
                     WHEN json_type(b, '$.items') = 'ARRAY' THEN 'ok' ELSE 'no_items' END AS status,
             CASE WHEN json_type(b, '$.items') = 'ARRAY'
                  THEN CAST(json_array_length(b, '$.items') AS INTEGER) END AS item_count,
             CASE WHEN json_type(b, '$.message') = 'VARCHAR'
                  THEN json_extract_string(b, '$.message') END AS message
      FROM o)
"""


def scan_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per page: (page_seq, language, fetched_at, status, item_count, message)."""
    return pages.scan_search_pages(search_pages(spark, data_dir))


SCAN_SEARCH_PAGES_SQL = PAGES_CTE + """
SELECT page_seq, language, timezone('UTC', fetched_at) AS fetched_at, status, item_count, message
FROM c
"""


def valid_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages carrying a result list, with its length."""
    return pages.valid_pages(search_pages(spark, data_dir))


VALID_PAGES_SQL = PAGES_CTE + """
SELECT page_seq, language, timezone('UTC', fetched_at) AS fetched_at, item_count
FROM c WHERE status = 'ok'
"""


def flatten_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sighting per result item: language from the search, other fields from the item."""
    return pages.flatten_pages(search_pages(spark, data_dir))


FLATTEN_PAGES_SQL = PAGES_CTE + r""",
i AS (SELECT page_seq, language, fetched_at, b, unnest(range(item_count)) AS item_pos
      FROM c WHERE status = 'ok')
SELECT page_seq, CAST(item_pos AS INTEGER) AS item_pos, language,
       timezone('UTC', fetched_at) AS fetched_at,
       json_extract_string(b, '$.items[' || item_pos || '].full_name') AS repository,
       TRY_CAST(json_extract(b, '$.items[' || item_pos || '].stargazers_count') AS BIGINT) AS stars,
       json_extract_string(b, '$.items[' || item_pos || '].description') AS description,
       CASE WHEN regexp_full_match(json_extract_string(b, '$.items[' || item_pos || '].pushed_at'),
                                   '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
            THEN try_strptime(json_extract_string(b, '$.items[' || item_pos || '].pushed_at'),
                              '%Y-%m-%dT%H:%M:%SZ') END AS pushed_at
FROM i
"""


def poll_page_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly polling health per language: pages by status, empty pages, rate limits, items."""
    return pages.poll_page_stats(search_pages(spark, data_dir))


POLL_PAGE_STATS_SQL = PAGES_CTE + """
SELECT language, date_trunc('hour', timezone('UTC', fetched_at)) AS hour, count(*) AS pages,
       count(*) FILTER (WHERE status = 'ok') AS ok_pages,
       count(*) FILTER (WHERE status = 'no_items') AS no_items_pages,
       count(*) FILTER (WHERE status = 'invalid') AS invalid_pages,
       count(*) FILTER (WHERE status = 'ok' AND item_count = 0) AS empty_pages,
       count(*) FILTER (WHERE lower(message) LIKE '%rate limit%') AS rate_limited,
       CAST(coalesce(sum(item_count), 0) AS BIGINT) AS items
FROM c GROUP BY ALL
"""


def poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each page the previous poll had already returned, and possible gaps."""
    return pages.poll_coverage(search_pages(spark, data_dir))


POLL_COVERAGE_SQL = PAGES_CTE + """,
n AS (SELECT page_seq, language, fetched_at, item_count, list_distinct(list_filter(
             json_extract_string(b, '$.items[*].full_name'), lambda x: x IS NOT NULL)) AS names
      FROM c WHERE item_count > 0),
l AS (SELECT *, lag(names) OVER (PARTITION BY language ORDER BY page_seq) AS previous FROM n)
SELECT page_seq, language, timezone('UTC', fetched_at) AS fetched_at, len(names) AS repos,
       CASE WHEN previous IS NOT NULL THEN len(list_intersect(names, previous)) END AS repeated,
       previous IS NOT NULL AND item_count >= 50 AND len(list_intersect(names, previous)) = 0
         AS possible_gap
FROM l
"""
