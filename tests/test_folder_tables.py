"""Streams over tables stored as folders, long language lists, and bodies with trailing text."""

import pytest
from pyspark.sql import functions as F

from repopulse.operators import cumulative
from repopulse.operators.watermark import late_push_counts
from repopulse.plans import streams
from repopulse.session import run_folder
from repopulse.sources.tables import sightings
from repopulse.streaming import running, watermark
from repopulse.streaming.sources import sightings_stream
from tests.compare import assert_same_rows, rows_of_spark

STREAMS = [streams.running_sighting_counts, streams.running_star_sums, streams.running_words,
           streams.stream_active_repos, streams.stream_decode_feed, streams.resume_after_restart,
           streams.late_push_counts_watermark, streams.live_dashboard_job, streams.live_results_job,
           streams.activity_alerts_job]


@pytest.fixture(scope="module")
def folder_tables(spark, data_root):
    """The smallest tables, each as a folder of three files in the order of arrival."""
    out = run_folder(spark, "folder_tables")
    spark.read.parquet(f"{data_root}/sf0.001/tracked_languages.parquet").write.parquet(
        f"{out}/tracked_languages.parquet")
    for name, key in (("repo_sightings", "seq"), ("feed_lines", "line_seq")):
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        table.repartitionByRange(3, key).sortWithinPartitions(key).write.parquet(
            f"{out}/{name}.parquet")
        assert len(spark.read.parquet(f"{out}/{name}.parquet").inputFiles()) == 3
    return out


@pytest.mark.parametrize("stream", STREAMS, ids=lambda s: s.__name__)
def test_folder_gives_the_same_as_one_file(spark, data_root, folder_tables, stream):
    one = rows_of_spark(stream(spark, f"{data_root}/sf0.001"))
    assert one
    assert_same_rows(rows_of_spark(stream(spark, folder_tables)), one)


def test_any_number_of_languages_is_filled(spark):
    pairs = spark.createDataFrame([(5, "l7", "a/b"), (6, "l7", "a/b"), (6, "x", "a/b")],
                                  "batch_id bigint, language string, repository string")
    languages = spark.range(1001).select(F.concat(F.lit("l"), "id").alias("language"))
    filled = cumulative.zero_filled_push_counts(pairs, languages)
    assert filled.count() == 2 * 1001
    assert filled.agg(F.sum("push_count")).first()[0] == 2


def test_files_in_reverse_order_give_the_same_counts(spark, data_root, folder_tables):
    """The file with the latest batches comes first, then the others, each in its own batch."""
    landing, root = run_folder(spark, "reversed"), run_folder(spark, "late_pushes")
    files = sorted(spark.read.parquet(f"{folder_tables}/repo_sightings.parquet").inputFiles())
    for name in reversed(files):
        spark.read.parquet(name).coalesce(1).write.mode("append").parquet(landing)
        watermark.stream_push_counts(sightings_stream(spark, landing, "*.parquet"), root)
    want = late_push_counts(sightings(spark, f"{data_root}/sf0.001"))
    assert spark.read.parquet(f"{root}/marks").select("epoch").distinct().count() == 3
    assert_same_rows(rows_of_spark(watermark.read_push_counts(spark, root)), rows_of_spark(want))


def test_stream_stops_midway_and_resumes(spark, folder_tables):
    root = run_folder(spark, "midway")
    counts = lambda: running.batch_repo_counts(sightings_stream(spark, folder_tables,
                                                                "repo_sightings.parquet"))
    epochs = lambda: {r[0] for r in spark.read.parquet(f"{root}/changes").select("epoch")
                      .distinct().collect()}
    running.run_state(counts(), root, 4, one_batch=True)
    assert epochs() == {0}
    running.run_state(counts(), root, 4)
    assert epochs() == {0, 1, 2}
