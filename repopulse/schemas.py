"""Declared schemas of the stored tables and of the search response body."""

from pyspark.sql.types import (
    ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)

SIGHTINGS = StructType([
    StructField("seq", LongType()),
    StructField("batch_id", LongType()),
    StructField("ingest_ts", TimestampType()),
    StructField("language", StringType()),
    StructField("repository", StringType()),
    StructField("stars", LongType()),
    StructField("description", StringType()),
    StructField("pushed_at", TimestampType()),
])

SIGHTING_IDS = StructType([
    StructField("seq", LongType()),
    StructField("repo_id", LongType()),
])

FEED_LINES = StructType([
    StructField("line_seq", LongType()),
    StructField("received_at", TimestampType()),
    StructField("line", StringType()),
])

SEARCH_PAGES = StructType([
    StructField("page_seq", LongType()),
    StructField("language", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("body", StringType()),
])

DASHBOARD_POSTS = StructType([
    StructField("post_id", LongType()),
    StructField("received_at", TimestampType()),
    StructField("endpoint", StringType()),
    StructField("body", StringType()),
])

TRACKED_LANGUAGES = StructType([
    StructField("language", StringType()),
    StructField("label", StringType()),
    StructField("position", IntegerType()),
    StructField("tracked", BooleanType()),
])

# One repository inside a search response; fields not listed here are ignored.
SEARCH_ITEM = StructType([
    StructField("full_name", StringType()),
    StructField("stargazers_count", LongType()),
    StructField("description", StringType()),
    StructField("pushed_at", StringType()),
])

# A search response: results, or an error message such as a rate limit.
SEARCH_BODY = StructType([
    StructField("items", ArrayType(SEARCH_ITEM)),
    StructField("message", StringType()),
])

# Rows accepted from the feed.
DECODED_FEED = StructType([
    StructField("line_seq", LongType()),
    StructField("record_no", IntegerType()),
    StructField("received_at", TimestampType()),
    StructField("batch_id", LongType()),
    StructField("language", StringType()),
    StructField("repository", StringType()),
    StructField("stars", LongType()),
    StructField("description", StringType()),
    StructField("pushed_at", TimestampType()),
])

TABLE_SCHEMAS = {
    "repo_sightings": SIGHTINGS,
    "sighting_ids": SIGHTING_IDS,
    "feed_lines": FEED_LINES,
    "search_pages": SEARCH_PAGES,
    "dashboard_posts": DASHBOARD_POSTS,
    "tracked_languages": TRACKED_LANGUAGES,
}
