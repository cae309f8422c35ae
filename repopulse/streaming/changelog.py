"""Per-epoch change folders: the output side of every stateful stream in the library."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from repopulse.session import prefer_rocksdb_state, require_unwritten, state_partitions


def write_epoch(df: DataFrame, epoch_id: int, path: str) -> None:
    """Write one micro-batch's rows to ``path/epoch=N``; a retry of N replaces them."""
    df.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")


def changes_sink(path: str, keys: list[str] | None = None, schema: str | None = None,
                 compact_every: int | None = None) -> Callable[[DataFrame, int], None]:
    """Write each epoch's changed rows; every ``compact_every`` epochs fold them into a snapshot.

    Compaction runs inside the micro-batch, after its write, so it never races a write; it
    keeps reads of the state from growing with the number of epochs.
    """
    def sink(df: DataFrame, epoch_id: int) -> None:
        write_epoch(df, epoch_id, path)
        if compact_every and keys and (epoch_id + 1) % compact_every == 0:
            compact(df.sparkSession, path, keys, schema or "")
    return sink


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written to the epoch folders (for append-only outputs)."""
    try:
        return spark.read.parquet(path).drop("epoch")
    except AnalysisException as error:
        require_unwritten(error)
        return spark.createDataFrame([], schema)


def _compacted_path(path: str) -> str:
    return f"{path}-compacted"


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The newest row per key: the state after the last epoch.

    Reads the latest compaction (if any) plus the epoch folders written after it.
    """
    try:
        changes = spark.read.parquet(path)
    except AnalysisException as error:
        require_unwritten(error)
        return spark.createDataFrame([], schema)
    try:
        compacted = spark.read.parquet(_compacted_path(path))
        upto = compacted.agg(F.max("upto")).first()[0]
        base = compacted.where(F.col("upto") == upto).drop("upto").withColumn(
            "epoch", F.lit(upto).cast(changes.schema["epoch"].dataType))
        changes = base.unionByName(changes.where(F.col("epoch") > upto))
    except AnalysisException as error:
        require_unwritten(error)
    values = [c for c in changes.columns if c not in keys and c != "epoch"]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "epoch").alias("_s"))
    return latest.select(*keys, *[F.col(f"_s.{c}").alias(c) for c in values])


def compact(spark: SparkSession, path: str, keys: list[str], schema: str) -> int | None:
    """Fold all epoch folders so far into one snapshot; later reads skip the older epochs.

    The snapshot is written under a new ``upto=<epoch>`` folder, so a failed compaction
    leaves the previous one in use. Returns the epoch folded up to, or None.
    """
    try:
        upto = spark.read.parquet(path).agg(F.max("epoch")).first()[0]
    except AnalysisException as error:
        require_unwritten(error)
        return None
    if upto is None:
        return None
    state = read_latest(spark, path, keys, schema)
    state.write.mode("overwrite").parquet(f"{_compacted_path(path)}/upto={upto}")
    return int(upto)


def run_until_caught_up(df: DataFrame, sink: Callable[[DataFrame, int], None],
                        checkpoint: str, output_mode: str = "update",
                        partitions: int | None = None, one_batch: bool = False
                        ) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source allows.

    With ``one_batch`` the query is stopped once its first micro-batch is committed, and what the
    source has left waits for the next call.

    The checkpoint records offsets and state, so calling this again later resumes after
    the last committed micro-batch. ``partitions`` sets the state partitions of a new
    stream (default: the session's shuffle partitions; the checkpoint keeps its own).
    """
    prefer_rocksdb_state(df.sparkSession)
    with state_partitions(df.sparkSession, partitions):
        writer = (df.writeStream.outputMode(output_mode).foreachBatch(sink)
                  .option("checkpointLocation", checkpoint))
        # The next micro-batch of a slow trigger would be due long after this one is done.
        query = (writer.trigger(processingTime="1 day") if one_batch
                 else writer.trigger(availableNow=True)).start()
    while one_batch and query.isActive and not query.recentProgress:
        time.sleep(0.1)
    if one_batch and query.isActive:
        query.stop()
    query.awaitTermination()
    return query
