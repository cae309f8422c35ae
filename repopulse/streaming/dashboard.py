"""The live dashboard job: stream feed lines and publish four results for every batch."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repopulse.functions.time import batch_end, format_utc
from repopulse.operators.dashboard import (
    Totals, batch_payloads, folded, result_rows, results_of_rows, results_since,
)
from repopulse.operators.repo_batch import BATCH_KEY, pick_description
from repopulse.sinks.console import PREVIEW_ROWS, preview
from repopulse.sinks.delivery import Send, deliver
from repopulse.sources import feed
from repopulse.streaming.changelog import write_epoch

#: Batches behind the newest one that late lines may add to at no extra cost.
OPEN_BATCHES = 60
PROGRESS = "newest bigint, upto bigint, made bigint, since bigint"


def as_sightings(decoded: DataFrame) -> DataFrame:
    """Decoded feed records as sightings; arrival order (line_seq, record_no) is the seq."""
    return decoded.withColumn("seq", F.struct("line_seq", "record_no"))


def partial_batches(decoded: DataFrame) -> DataFrame:
    """What these records add to each (batch, language, repository); see ``merged_batches``."""
    described = F.when(F.col("description").isNotNull(), F.struct("line_seq", "record_no"))
    return decoded.groupBy(*BATCH_KEY).agg(
        F.count("stars").alias("star_n"), F.sum("stars").alias("star_sum"),
        F.count("description").alias("n_desc"), F.max(described).alias("desc_seq"),
        F.max_by("description", described).alias("latest_desc"))


def merged_batches(partials: DataFrame, one_epoch: bool = False) -> DataFrame:
    """One row per (batch, language, repository), however many files its records came in.

    Those of ``one_epoch`` have one row each already.
    """
    merged = partials if one_epoch else partials.groupBy(*BATCH_KEY).agg(
        F.sum("star_n").alias("star_n"), F.sum("star_sum").alias("star_sum"),
        F.sum("n_desc").alias("n_desc"), F.max_by("latest_desc", "desc_seq").alias("latest_desc"))
    return merged.select(*BATCH_KEY, "star_n", "star_sum", "n_desc", pick_description(
        F.col("n_desc"), F.col("latest_desc")).alias("last_desc"))


class Progress(NamedTuple):
    """What a micro-batch leaves for the next one."""

    newest: int | None = None  # greatest batch so far
    upto: int | None = None  # last batch in the totals; none were made yet without it
    made: int = 0  # epoch whose totals hold
    since: int = 0  # first epoch with records of batches after ``upto``


def _read_progress(spark: SparkSession, root: str, epoch_id: int) -> Progress:
    if not epoch_id:
        return Progress()
    return Progress(*spark.read.schema(PROGRESS).parquet(f"{root}/progress/epoch={epoch_id - 1}").first())


def _open_batches(spark: SparkSession, root: str, progress: Progress, epoch_id: int) -> DataFrame:
    """What the epochs since ``progress.since`` added to batches that aren't in the totals."""
    folders = [f"{root}/batches/epoch={e}" for e in range(progress.since, epoch_id + 1)]
    found = spark.read.option("basePath", f"{root}/batches").parquet(*folders)
    return found if progress.upto is None else found.where(F.col("batch_id") > progress.upto)


def _read_totals(spark: SparkSession, root: str, progress: Progress) -> Totals | None:
    if progress.upto is None:
        return None
    return Totals(progress.upto, *[spark.read.parquet(f"{root}/totals/{name}/epoch={progress.made}")
                                   for name in Totals._fields[1:]])


def live_dashboard(lines: DataFrame, root: str, send: Send | None = None,
                   trigger: str | None = "60 seconds", show: bool = False,
                   open_batches: int = OPEN_BATCHES) -> StreamingQuery:
    """Run the dashboard job over a stream of feed lines.

    Each micro-batch is decoded once. Unreadable records go to ``root/rejects`` with their
    reason, and what the others add to each (batch, language, repository) to ``root/batches``.
    Then that table is added up once, to ``root/merged``, and the four results of every batch from
    the earliest one touched on are derived from it, written to ``root/results`` and published from
    there as columnar payloads, stamped with the batch's closing time (through ``send``, or to
    ``root/payloads`` when none is given).
    Batches may come in several files and in any order: newer results replace older ones of
    the same batches. Everything is kept by epoch, so a retried epoch rewrites its own rows.

    The newest ``open_batches`` batches, up to twice as many, stay open; older ones are folded
    into totals. So a micro-batch reads the totals and the records of open batches, however long
    the stream has run. Only lines for a folded batch have all batches counted again.

    ``trigger`` None processes what is available and stops (replays and tests); the default
    runs one micro-batch per minute. ``show`` prints a preview of the newest batch's results.
    Returns the query, to await or stop.
    """
    def sink(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        parsed = feed.parse_records(feed.feed_records(batch)).persist()
        write_epoch(feed.rejected_rows(parsed), epoch_id, f"{root}/rejects")
        write_epoch(partial_batches(feed.accepted_rows(parsed)), epoch_id, f"{root}/batches")
        parsed.unpersist()
        touched = spark.read.parquet(f"{root}/batches/epoch={epoch_id}").agg(
            F.min("batch_id"), F.max("batch_id")).first()
        progress = _read_progress(spark, root, epoch_id)
        if touched[0] is not None:
            progress = publish(spark, epoch_id, touched, progress)
        write_epoch(spark.createDataFrame([progress], PROGRESS), epoch_id, f"{root}/progress")

    def publish(spark: SparkSession, epoch_id: int, touched: Row, progress: Progress) -> Progress:
        """Results from the earliest batch touched on; then fold what is old enough."""
        late = progress.upto is not None and touched[0] <= progress.upto
        known = progress._replace(upto=None, since=0) if late else progress
        totals = _read_totals(spark, root, known)
        partials = _open_batches(spark, root, known, epoch_id)
        write_epoch(merged_batches(partials, known.since == epoch_id), epoch_id, f"{root}/merged")
        batches = spark.read.parquet(f"{root}/merged/epoch={epoch_id}")
        write_epoch(result_rows(results_since(batches, touched[0], totals), ("batch_id",))
                    .withColumn("time", format_utc(batch_end("batch_id")))
                    .withColumn("from_batch", F.lit(touched[0])), epoch_id, f"{root}/results")
        results = results_of_rows(spark.read.parquet(f"{root}/results/epoch={epoch_id}"),
                                  ("batch_id",))
        if show:
            for name, table in results.items():
                newest = table.where(F.col("batch_id") == touched[1]).drop("batch_id")
                preview(newest.orderBy(F.desc("word_count")) if name == "wordCount" else newest,
                        PREVIEW_ROWS[name])
        payloads = batch_payloads(results)
        if send is None:
            write_epoch(payloads, epoch_id, f"{root}/payloads")
        else:
            deliver(payloads, send)

        newest = touched[1] if progress.newest is None else max(touched[1], progress.newest)
        upto = max(newest - open_batches, progress.upto) if late else newest - open_batches
        first = partials.agg(F.min("batch_id")).first()[0]
        due = late or upto - (first - 1 if known.upto is None else known.upto) >= open_batches
        if not due:
            return progress._replace(newest=newest)
        new = folded(batches, upto, totals, touched[0], results["wordCount"])
        for name in Totals._fields[1:]:
            write_epoch(getattr(new, name), epoch_id, f"{root}/totals/{name}")
        since = partials.where(F.col("batch_id") > upto).agg(F.min("epoch")).first()[0]
        return Progress(newest, upto, epoch_id, since)

    writer = lines.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/checkpoint")
    query = (writer.trigger(processingTime=trigger) if trigger
             else writer.trigger(availableNow=True)).start()
    if trigger is None:
        query.awaitTermination()
    return query


def published_results(spark: SparkSession, root: str) -> DataFrame:
    """(batch_id, time, result, language, word, value): the results that hold for each batch."""
    history = spark.read.parquet(f"{root}/results")
    later = Window.orderBy(F.desc("epoch")).rowsBetween(Window.unboundedPreceding, -1)
    epochs = (history.select("epoch", "from_batch").distinct()  # one row per micro-batch
              .select("epoch", F.min("from_batch").over(later).alias("replaced_from")))
    return (history.join(epochs, "epoch")
            .where("replaced_from IS NULL OR batch_id < replaced_from")
            .select("batch_id", "time", "result", "language", "word", "value"))


def latest_results(spark: SparkSession, root: str) -> DataFrame:
    """(result, language, word, value): the complete results as of the largest batch so far."""
    results = published_results(spark, root)
    last = results.agg(F.max("batch_id").alias("batch_id"))
    words = (results.where("result = 'wordCount'").groupBy("result", "language", "word")
             .agg(F.max_by("value", "batch_id").alias("value")))
    return (results.where("result != 'wordCount'").join(last, "batch_id", "left_semi")
            .select("result", "language", "word", "value").unionByName(words))
