"""Streaming readers over landed files, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repopulse.schemas import FEED_LINES, SEARCH_PAGES, SIGHTINGS


#: Bytes of the files in one micro-batch where their number isn't limited. Every micro-batch has costs
#: of its own, so a stream that is far behind catches up in few large ones, which use all cores.
BATCH_BYTES = 1 << 30


def _landed(spark: SparkSession, schema, folder: str, glob: str, max_files: int | None) -> DataFrame:
    """Files of ``folder`` that match ``glob``, or those inside it if it names a table folder."""
    reader = spark.readStream.schema(schema)
    reader = (reader.option("maxFilesPerTrigger", max_files) if max_files
              else reader.option("maxBytesPerTrigger", BATCH_BYTES))
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{glob}")
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if "*" not in glob and store.exists(path) and store.getFileStatus(path).isDirectory():
        return reader.parquet(f"{folder}/{glob}")
    return reader.option("pathGlobFilter", glob).parquet(folder)


def sightings_stream(spark: SparkSession, folder: str, glob: str = "repo_sightings*.parquet",
                     max_files: int | None = 1) -> DataFrame:
    """Sightings files arriving in ``folder``, at most ``max_files`` (None: BATCH_BYTES) per micro-batch."""
    return _landed(spark, SIGHTINGS, folder, glob, max_files)


def feed_stream(spark: SparkSession, folder: str, glob: str = "feed_lines*.parquet",
                max_files: int | None = 1) -> DataFrame:
    """Received feed lines landed as Parquet files in ``folder``."""
    return _landed(spark, FEED_LINES, folder, glob, max_files)


def pages_stream(spark: SparkSession, folder: str, glob: str = "search_pages*.parquet",
                 max_files: int | None = 1) -> DataFrame:
    """Landed search responses arriving in ``folder``."""
    return _landed(spark, SEARCH_PAGES, folder, glob, max_files)
