"""Read the stored tables with their declared schemas (no inference, no full-file scan)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repopulse.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table as a DataFrame; filters and projections reach the Parquet scan."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "repo_sightings")


def sighting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sighting_ids")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_pages")


def dashboard_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_posts")


def tracked_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracked_languages")
