"""Numbered versions of a table folder with an append-only commit log.

A job writes version N+1 into its own sub-folder and then appends one commit row. Readers
take the highest committed version, so a job that dies half-way leaves the last good
version in place, and rerunning it rewrites the uncommitted folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.utils import AnalysisException

from repopulse.session import require_unwritten


def commits_path(root: str) -> str:
    return f"{root}/_commits"


def latest_version(spark: SparkSession, root: str) -> int:
    """Highest committed version, 0 when nothing was committed yet."""
    try:
        row = spark.read.schema("version long").json(commits_path(root)).agg(
            {"version": "max"}).first()
    except AnalysisException as error:
        require_unwritten(error)
        return 0
    return int(row[0]) if row and row[0] is not None else 0


def commit(spark: SparkSession, root: str, version: int) -> None:
    spark.createDataFrame([(version,)], "version long").coalesce(1).write.mode("append").json(
        commits_path(root))
