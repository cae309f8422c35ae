"""Feed, page and post queries equal their reference SQL run by DuckDB."""

import pytest

from repopulse.plans import ingest, serving
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (ingest.decode_feed, ingest.DECODE_FEED_SQL),
    (ingest.feed_rejects, ingest.FEED_REJECTS_SQL),
    (ingest.feed_reject_stats, ingest.FEED_REJECT_STATS_SQL),
    (ingest.encode_feed, ingest.ENCODE_FEED_SQL),
    (ingest.scan_search_pages, ingest.SCAN_SEARCH_PAGES_SQL),
    (ingest.valid_pages, ingest.VALID_PAGES_SQL),
    (ingest.poll_coverage, ingest.POLL_COVERAGE_SQL),
    (serving.delivery_gaps, serving.DELIVERY_GAPS_SQL),
    (ingest.flatten_pages, ingest.FLATTEN_PAGES_SQL),
    (ingest.poll_page_stats, ingest.POLL_PAGE_STATS_SQL),
    (serving.malformed_posts, serving.MALFORMED_POSTS_SQL),
    (serving.payload_rows, serving.PAYLOAD_ROWS_SQL),
    (serving.latest_snapshot, serving.LATEST_SNAPSHOT_SQL),
    (serving.ready_snapshot, serving.READY_SNAPSHOT_SQL),
    (serving.snapshot_history, serving.SNAPSHOT_HISTORY_SQL),
    (serving.dashboard_staleness, serving.DASHBOARD_STALENESS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    got = rows_of_spark(query(spark, data_dir))
    want = rows_of_sql(duck(data_dir), sql)
    assert_same_rows(got, want)
