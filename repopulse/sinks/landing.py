"""Land decoded feed records and search results as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from repopulse.functions.time import batch_of
from repopulse.session import require_unwritten, run_folder
from repopulse.sources import feed, pages
from repopulse.sources.feed_repair import repaired_records, repaired_sightings

SIGHTINGS_TABLE = "sightings"
REJECTS_TABLE = "rejects"
QUARANTINE_TABLE = "quarantine"


def land_feed(lines: DataFrame, root: str) -> None:
    """Write accepted records to ``root/sightings`` and rejects (with reason) to ``root/rejects``.

    Each table is one plain scan of the lines. Both are replaced, so a rerun over the same input
    leaves the same tables.
    """
    feed.decode_feed(lines).write.mode("overwrite").parquet(f"{root}/{SIGHTINGS_TABLE}")
    feed.feed_rejects(lines).write.mode("overwrite").parquet(f"{root}/{REJECTS_TABLE}")


def land_repaired_feed(lines: DataFrame, root: str) -> None:
    """``land_feed`` with split records put back together; see ``feed_repair``."""
    records = repaired_records(lines)
    repaired_sightings(records).write.mode("overwrite").parquet(f"{root}/{SIGHTINGS_TABLE}")
    (records.where("reason IS NOT NULL").select("line_seq", "record_no", "reason", "record")
     .write.mode("overwrite").parquet(f"{root}/{REJECTS_TABLE}"))


def _landed_keys(spark: SparkSession, path: str, first: int | None, last: int | None) -> DataFrame:
    """``page_seq`` of the pages from ``first`` to ``last`` that are in a landed table."""
    try:
        landed = spark.read.parquet(path).select("page_seq")
    except AnalysisException as error:
        require_unwritten(error)
        return spark.createDataFrame([], "page_seq bigint")
    return landed.where(F.col("page_seq").between(first, last))


def land_pages(pages_df: DataFrame, root: str) -> None:
    """Append the results of new pages to ``root/sightings``; errors go to ``root/quarantine``.

    A page already landed (by ``page_seq``) is skipped before it is parsed, so a page delivered
    twice, or a rerun of the job, adds nothing. New pages are parsed once, into a table of their
    own that both tables are filled from. If the job stops between the two, a rerun adds the rest.
    """
    spark = pages_df.sparkSession
    span = pages_df.agg(F.min("page_seq"), F.max("page_seq")).first()
    landed = (_landed_keys(spark, f"{root}/{SIGHTINGS_TABLE}", *span)
              .union(_landed_keys(spark, f"{root}/{QUARANTINE_TABLE}", *span)).distinct())
    parsed = run_folder(spark, "parsed_pages")
    (pages.page_items(pages_df.join(landed, "page_seq", "left_anti").select(pages_df.columns))
     .write.parquet(parsed))
    rows = spark.read.parquet(parsed)
    (rows.where("item_pos IS NOT NULL").withColumn("batch_id", batch_of("fetched_at"))
     .select("page_seq", "item_pos", "batch_id", "fetched_at", "language", "repository", "stars",
             "description", "pushed_at")
     .write.mode("append").parquet(f"{root}/{SIGHTINGS_TABLE}"))
    (rows.where(F.col("status") != pages.OK)
     .select("page_seq", "language", "fetched_at", "status", "message", "body")
     .write.mode("append").parquet(f"{root}/{QUARANTINE_TABLE}"))
