"""Streaming queries over the stored tables equal their reference SQL."""

import pytest

from repopulse.plans import streams
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (streams.running_sighting_counts, streams.RUNNING_SIGHTING_COUNTS_SQL),
    (streams.running_star_sums, streams.RUNNING_STAR_SUMS_SQL),
    (streams.running_words, streams.RUNNING_WORDS_SQL),
    (streams.stream_active_repos, streams.STREAM_ACTIVE_REPOS_SQL),
    (streams.stream_decode_feed, streams.STREAM_DECODE_FEED_SQL),
    (streams.resume_after_restart, streams.RESUME_AFTER_RESTART_SQL),
    (streams.late_push_counts_watermark, streams.LATE_PUSH_COUNTS_WATERMARK_SQL),
    (streams.live_dashboard_job, streams.LIVE_DASHBOARD_JOB_SQL),
    (streams.live_results_job, streams.LIVE_RESULTS_JOB_SQL),
    (streams.activity_alerts_job, streams.ACTIVITY_ALERTS_JOB_SQL),
    (streams.rolling_dashboard_job, streams.ROLLING_DASHBOARD_JOB_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_stream_matches_sql(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(rows_of_spark(query(spark, data_dir)), rows_of_sql(duck(data_dir), sql))
