"""Jobs write tables that equal the plain queries, and reruns change nothing."""

import pytest
from pyspark.sql import functions as F

from repopulse.plans import jobs
from repopulse.session import run_folder
from repopulse.sinks import landing, merges
from repopulse.sources.tables import feed_lines, search_pages, sightings
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (jobs.feed_landing_job, jobs.FEED_LANDING_JOB_SQL),
    (jobs.page_landing_job, jobs.PAGE_LANDING_JOB_SQL),
    (jobs.replay_results_job, jobs.REPLAY_RESULTS_JOB_SQL),
    (jobs.feed_export_job, jobs.FEED_EXPORT_JOB_SQL),
    (jobs.upsert_repo_latest, jobs.UPSERT_REPO_LATEST_SQL),
    (jobs.merge_word_totals, jobs.MERGE_WORD_TOTALS_SQL),
    (jobs.dashboard_audit_job, jobs.DASHBOARD_AUDIT_JOB_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(rows_of_spark(job(spark, data_dir)), rows_of_sql(duck(data_dir), sql))


def test_feed_landing_rerun_replaces(spark, sf001):
    root = run_folder(spark, "test_feed_landing")
    lines = feed_lines(spark, sf001)
    landing.land_feed(lines, root)
    first = spark.read.parquet(f"{root}/sightings").count()
    landing.land_feed(lines, root)
    assert spark.read.parquet(f"{root}/sightings").count() == first
    rejects = spark.read.parquet(f"{root}/rejects")
    assert set(r[0] for r in rejects.select("reason").distinct().collect()) <= {
        "too_few_fields", "bad_stars"}


def test_page_landing_skips_landed_pages(spark, sf001):
    root = run_folder(spark, "test_page_landing")
    pages = search_pages(spark, sf001)
    landing.land_pages(pages.where(F.col("page_seq") % 2 == 0), root)
    landing.land_pages(pages, root)
    landing.land_pages(pages, root)
    landed = spark.read.parquet(f"{root}/sightings")
    assert landed.count() == landed.select("page_seq", "item_pos").distinct().count()
    quarantined = spark.read.parquet(f"{root}/quarantine")
    assert quarantined.count() == quarantined.select("page_seq").distinct().count()


def test_merges_of_split_and_repeated_batches(spark, sf001):
    rows = sightings(spark, sf001)
    one = run_folder(spark, "test_merge_one")
    merges.merge_repo_latest(rows, rows, f"{one}/repos")
    merges.merge_word_totals(rows, rows, f"{one}/words")
    parts = run_folder(spark, "test_merge_parts")
    # Nearly every batch arrives in two parts, and the second part arrives twice.
    half = F.pmod(F.xxhash64("seq"), F.lit(2))
    first, second = rows.where(half == 0), rows.where(half == 1)
    split = first.select("batch_id").intersect(second.select("batch_id")).count()
    assert split > 0.5 * rows.select("batch_id").distinct().count()
    for arrived, landed in ((first, first), (second, rows), (second, rows)):
        merges.merge_repo_latest(arrived, landed, f"{parts}/repos")
        merges.merge_word_totals(arrived, landed, f"{parts}/words")
    assert_same_rows(rows_of_spark(merges.read_repo_latest(spark, f"{parts}/repos")),
                     rows_of_spark(merges.read_repo_latest(spark, f"{one}/repos")))
    assert_same_rows(rows_of_spark(merges.read_word_totals(spark, f"{parts}/words")),
                     rows_of_spark(merges.read_word_totals(spark, f"{one}/words")))
