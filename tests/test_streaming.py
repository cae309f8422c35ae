"""Streams over several files equal the batch queries, also across restarts."""

import json
import os
import uuid
from collections import Counter
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from repopulse.operators import metrics, watermark, words
from repopulse.session import prefer_rocksdb_state, run_folder
from repopulse.sources import feed
from repopulse.sources.tables import feed_lines, sightings
from repopulse.streaming import dashboard as live
from repopulse.streaming import feed as feed_stream_ops
from repopulse.streaming import running
from repopulse.streaming import watermark as stream_watermark
from repopulse.streaming.sources import feed_stream, sightings_stream
from tests.compare import assert_same_rows, rows_of_spark


def split_table(source, folder, prefix, masks):
    """Write the rows of ``source`` selected by each mask as one Parquet file in ``folder``."""
    table = pq.read_table(source)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, mask in enumerate(masks):
        path = os.path.join(folder, f"{prefix}-{i}.parquet")
        pq.write_table(table.filter(mask(table)), path)
        paths.append(path)
    return paths


def by_batch(lo, hi):
    return lambda t: pc.and_(pc.greater_equal(t["batch_id"], lo), pc.less(t["batch_id"], hi))


@pytest.fixture()
def workdir(spark):
    return run_folder(spark, "stream-test")


def test_running_counts_across_files_and_restart(spark, sf001, workdir):
    src = os.path.join(sf001, "repo_sightings.parquet")
    landing = os.path.join(workdir, "in")
    first = split_table(src, landing, "repo_sightings", [by_batch(0, 1500), by_batch(1500, 3000)])
    state = os.path.join(workdir, "state")
    running.run_state(running.running_repo_counts(sightings_stream(spark, landing)), state)
    schema = "language string, repository string, sightings bigint, star_sum bigint"
    assert running.compact_state(spark, state, running.REPO_KEY, schema) is not None
    split_table(src, landing, "repo_sightings-late", [by_batch(3000, 10**6)])
    running.run_state(running.running_repo_counts(sightings_stream(spark, landing)), state)
    got = running.read_state(spark, state, running.REPO_KEY,
                             "language string, repository string, sightings bigint, star_sum bigint")
    want = metrics.repo_mean_stars(sightings(spark, sf001)).select(
        "language", "repository", "sightings", "star_sum")
    assert len(first) == 2
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))


def test_running_counts_compact_while_running(spark, sf001, workdir):
    src = os.path.join(sf001, "repo_sightings.parquet")
    landing = os.path.join(workdir, "in")
    bounds = [0, 1000, 2000, 3000, 10**6]
    split_table(src, landing, "repo_sightings",
                [by_batch(lo, hi) for lo, hi in zip(bounds, bounds[1:])])
    state = os.path.join(workdir, "state")
    running.run_state(running.running_repo_counts(sightings_stream(spark, landing)), state,
                      keys=running.REPO_KEY, compact_every=2)
    assert os.path.isdir(os.path.join(state, "changes-compacted"))
    got = running.read_state(spark, state, running.REPO_KEY,
                             "language string, repository string, sightings bigint, star_sum bigint")
    want = metrics.repo_mean_stars(sightings(spark, sf001)).select(
        "language", "repository", "sightings", "star_sum")
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))


def test_split_batches_keep_one_pick(spark, sf001, workdir):
    src = os.path.join(sf001, "repo_sightings.parquet")
    landing = os.path.join(workdir, "in")
    # Every other seq in another file: every batch arrives in two micro-batches.
    split_table(src, landing, "repo_sightings",
                [lambda t: pc.equal(pc.bit_wise_and(t["seq"], 2), 0),
                 lambda t: pc.equal(pc.bit_wise_and(t["seq"], 2), 2)])
    picks_root = os.path.join(workdir, "picks")
    running.run_state(running.running_picks(sightings_stream(spark, landing)), picks_root)
    picks = running.read_state(spark, picks_root, running.PICK_KEY,
                               "batch_id bigint, language string, repository string, "
                               "n_desc bigint, latest_desc string")
    want = words.word_counts(sightings(spark, sf001))
    assert_same_rows(rows_of_spark(running.words_from_picks(picks)), rows_of_spark(want))
    counts_root = os.path.join(workdir, "counts")
    running.run_state(running.batch_repo_counts(sightings_stream(spark, landing)), counts_root)
    got = running.read_state(spark, counts_root, ["batch_id", "language"],
                             "batch_id bigint, language string, push_count bigint")
    assert_same_rows(rows_of_spark(got), rows_of_spark(metrics.active_repos(sightings(spark, sf001))))


def test_watermark_stream_matches_replay(spark, sf001, workdir):
    src = os.path.join(sf001, "repo_sightings.parquet")
    landing = os.path.join(workdir, "in")
    bounds = [0, 700, 1400, 2100, 2800, 3500, 10**6]
    split_table(src, landing, "repo_sightings",
                [by_batch(lo, hi) for lo, hi in zip(bounds, bounds[1:])])
    root = os.path.join(workdir, "late")
    stream_watermark.stream_push_counts(sightings_stream(spark, landing), root)
    got = stream_watermark.read_push_counts(spark, root)
    want = watermark.late_push_counts(sightings(spark, sf001))
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))
    everything = metrics.active_repos(sightings(spark, sf001))
    assert everything.count() > 0


def test_decode_stream_restart_no_duplicates(spark, sf001, workdir):
    src = os.path.join(sf001, "feed_lines.parquet")
    landing = os.path.join(workdir, "in")
    table = pq.read_table(src)
    cut = table["line_seq"].to_pylist()[len(table) // 2]
    split_table(src, landing, "feed_lines", [lambda t: pc.less(t["line_seq"], cut)])
    root = os.path.join(workdir, "decoded")
    feed_stream_ops.decode_to_tables(feed_stream(spark, landing), root)
    split_table(src, landing, "feed_lines-late", [lambda t: pc.greater_equal(t["line_seq"], cut)])
    feed_stream_ops.decode_to_tables(feed_stream(spark, landing), root)
    feed_stream_ops.decode_to_tables(feed_stream(spark, landing), root)
    lines = feed_lines(spark, sf001)
    assert_same_rows(rows_of_spark(feed_stream_ops.read_decoded(spark, root)),
                     rows_of_spark(feed.decode_feed(lines)))
    assert_same_rows(rows_of_spark(feed_stream_ops.read_rejects(spark, root)),
                     rows_of_spark(feed.feed_rejects(lines)))


def test_live_dashboard_posts_every_batch(spark, workdir):
    # Feed lines made up for the test: batch 1 comes in two files, the second one after batch 2.
    landing = os.path.join(workdir, "in")
    os.makedirs(landing)
    minute = lambda m: datetime(2026, 3, 2, 0, m, 30, tzinfo=timezone.utc)
    files = [
        [(1, minute(0), "C\ta/a\t4\tfast, code\tNone"), (2, minute(1), "C\ta/a\t8\told-words\tNone"),
         (3, minute(1), "Go\tb/b\tmany\tbad stars\tNone")],
        [(5, minute(2), "Go\tb/b\t10\tcode\tNone")],
        [(4, minute(1), "C\ta/a\t9\tnew-words code\tNone\nC\tc/c\t1\tNone\tNone")],
    ]
    posted = os.path.join(workdir, "posted")
    os.makedirs(posted)

    def send(endpoint, payload):
        # Records each delivery as a file; runs on the executors.
        with open(os.path.join(posted, uuid.uuid4().hex), "w") as out:
            out.write(json.dumps([endpoint, json.loads(payload)]))

    root = os.path.join(workdir, "live")
    for number, rows in enumerate(files):  # a restart before every file
        pq.write_table(pa.table({"line_seq": [r[0] for r in rows], "received_at": pa.array(
            [r[1] for r in rows], pa.timestamp("us", "UTC")), "line": [r[2] for r in rows]}),
            os.path.join(landing, f"feed_lines-{number}.parquet"))
        live.live_dashboard(feed_stream(spark, landing), root, send=send, trigger=None)

    got = {(r["batch_id"], r["result"], r["language"], r["word"]): r["value"]
           for r in live.published_results(spark, root).collect()}
    mean = (4 + 8 + 9) / 3
    assert got == {
        (0, "languageCount", "C", None): 1, (0, "pushCount", "C", None): 1,
        (0, "starCount", "C", None): 4, (0, "wordCount", "C", "fast,"): 1,
        (0, "wordCount", "C", "code"): 1,
        (1, "languageCount", "C", None): 2, (1, "pushCount", "C", None): 2,
        (1, "starCount", "C", None): pytest.approx((mean + 1) / 2),
        (1, "wordCount", "C", "newwords"): 1, (1, "wordCount", "C", "code"): 2,
        (2, "languageCount", "C", None): 2, (2, "languageCount", "Go", None): 1,
        (2, "pushCount", "Go", None): 1, (2, "starCount", "Go", None): 10,
        (2, "starCount", "C", None): pytest.approx((mean + 1) / 2),
        (2, "wordCount", "Go", "code"): 1}
    last = {(r["result"], r["language"], r["word"]): r["value"]
            for r in live.latest_results(spark, root).collect()}
    assert last == {k[1:]: got[k] for k in sorted(got, key=lambda k: k[0])
                    if k[0] == 2 or k[1] == "wordCount"}
    deliveries = [json.load(open(os.path.join(posted, f))) for f in os.listdir(posted)]
    # Batches 0 and 1, then 2, then 1 and 2 again: four results each.
    assert Counter(d[0] for d in deliveries) == {
        f"updateData_{name}": 5 for name in ("languageCount", "pushCount", "starCount", "wordCount")}
    assert {"Language": ["Go"], "Push_count": [1], "time": ["2026-03-02 00:03:00"]} in [
        d[1] for d in deliveries]
    assert [r["reason"] for r in spark.read.parquet(f"{root}/rejects").collect()] == ["bad_stars"]


def test_failure_after_write_counts_nothing_twice(spark, sf001, workdir):
    from pyspark.errors import StreamingQueryException

    from repopulse.streaming.changelog import read_latest, run_until_caught_up, write_epoch

    src = os.path.join(sf001, "repo_sightings.parquet")
    landing = os.path.join(workdir, "in")
    split_table(src, landing, "repo_sightings", [by_batch(0, 2000), by_batch(2000, 10**6)])
    root = os.path.join(workdir, "state")
    marker = os.path.join(workdir, "failed-once")

    def flaky_sink(df, epoch_id):
        write_epoch(df, epoch_id, f"{root}/changes")
        if epoch_id == 1 and not os.path.exists(marker):
            open(marker, "w").close()
            raise RuntimeError("simulated crash after the write, before the commit")

    def counts():
        return running.running_repo_counts(sightings_stream(spark, landing))

    with pytest.raises(StreamingQueryException):
        run_until_caught_up(counts(), flaky_sink, f"{root}/checkpoint")
    run_until_caught_up(counts(), flaky_sink, f"{root}/checkpoint")
    got = read_latest(spark, f"{root}/changes", running.REPO_KEY,
                      "language string, repository string, sightings bigint, star_sum bigint")
    want = metrics.repo_mean_stars(sightings(spark, sf001)).select(
        "language", "repository", "sightings", "star_sum")
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))


def test_live_mode_runs_until_stopped(spark, sf001, workdir):
    src = os.path.join(sf001, "feed_lines.parquet")
    landing = os.path.join(workdir, "in")
    split_table(src, landing, "feed_lines", [lambda t: pc.greater_equal(t["line_seq"], 0)])
    root = os.path.join(workdir, "live")
    query = live.live_dashboard(feed_stream(spark, landing), root, trigger="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    decoded = live.as_sightings(feed.decode_feed(feed_lines(spark, sf001)))
    totals = {r["language"]: float(r["total_count"])
              for r in metrics.total_repos(decoded).collect()}
    final = {r["language"]: r["value"] for r in live.latest_results(spark, root).collect()
             if r["result"] == "languageCount"}
    assert final == totals
    payloads = spark.read.parquet(os.path.join(root, "payloads"))
    assert payloads.where("name = 'pushCount'").count() == decoded.select("batch_id").distinct().count()


def test_live_dashboard_reads_open_batches_and_totals(spark, workdir):
    # Feed lines made up for the test: a file for each batch, then lines for two folded batches.
    landing, root = os.path.join(workdir, "in"), os.path.join(workdir, "live")
    os.makedirs(landing)
    line = lambda b, k: (10 * b + k, datetime(2026, 3, 2, 0, b, tzinfo=timezone.utc),
                         f"{'C' if b % 3 else 'Go'}\tr/{(b * k) % 5}\t{b + k}\tword{b % 4} all\tNone")
    files = [[line(b, k) for k in range(3)] for b in range(9)]
    files += [[line(2, 4), line(4, 5)], [line(9, 1)], [line(9, 2), line(8, 5)]]
    progress = []
    for number, rows in enumerate(files):
        pq.write_table(pa.table({"line_seq": [r[0] for r in rows], "received_at": pa.array(
            [r[1] for r in rows], pa.timestamp("us", "UTC")), "line": [r[2] for r in rows]}),
            os.path.join(landing, f"feed_lines-{number:02}.parquet"))
        live.live_dashboard(feed_stream(spark, landing), root, trigger=None, open_batches=2)
        progress.append(live._read_progress(spark, root, number + 1))
    assert [p.upto for p in progress[:6]] == [None, None, None, 1, 1, 3]
    for epoch, before in enumerate(progress[:8], 1):  # records of at most four batches are read
        read = live._open_batches(spark, root, before, epoch)
        assert read.select("batch_id").distinct().count() <= 4
        assert len({f.split("epoch=")[1].split("/")[0] for f in read.inputFiles()}) <= 4
    assert (progress[9].since, progress[9].upto) == (7, 6)  # all counted again after late lines

    once = os.path.join(workdir, "once")
    live.live_dashboard(feed_stream(spark, landing, max_files=100), once, trigger=None)
    assert_same_rows(rows_of_spark(live.published_results(spark, root)),
                     rows_of_spark(live.published_results(spark, once)))


def test_a_stream_that_is_behind_takes_all_files_at_once(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "live")
    for k in range(3):
        spark.range(k, k + 1).select(
            F.col("id").alias("line_seq"), F.timestamp_seconds(F.col("id") * 60 + 1772409600)
            .alias("received_at"), F.lit("Go\ta/b\t1\tone two\tNone").alias("line")
        ).coalesce(1).write.mode("append").parquet(landing)
    query = live.live_dashboard(feed_stream(spark, landing, "*.parquet", None), root, trigger=None)
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [3]
    merged = spark.read.parquet(f"{root}/merged")
    assert merged.count() == 3  # one row for each batch of the repository
    words = live.published_results(spark, root).where("word = 'two'").orderBy("batch_id")
    assert [r["value"] for r in words.collect()] == [1, 2, 3]


def test_running_counts_catch_up_in_one_micro_batch(spark, workdir, sf001):
    landing, state = os.path.join(workdir, "in"), os.path.join(workdir, "state")
    split_table(f"{sf001}/repo_sightings.parquet", landing, "repo_sightings",
                [by_batch(0, 1000), by_batch(1000, 2000), by_batch(2000, 9999)])
    running.run_state(running.running_repo_counts(
        sightings_stream(spark, landing, max_files=None)), state)
    assert spark.read.parquet(f"{state}/changes").select("epoch").distinct().count() == 1
    counts = running.read_state(spark, state, running.REPO_KEY, "")
    assert counts.agg(F.sum("sightings")).first()[0] == sightings(
        spark, sf001).select("seq").distinct().count()


def test_state_settings_that_were_chosen_are_kept(spark):
    key = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "true")
        prefer_rocksdb_state(spark)
        assert spark.conf.get(key) == "true"
    finally:
        spark.conf.set(key, before)
    assert before == "false"
