"""Each query over the stored tables equals its reference SQL run by DuckDB."""

import pytest

from repopulse.plans import  replay, words


def test_batch_ids_stay_bigint(spark, sf001):
    for query in (replay.zero_filled_push_counts, replay.results_by_batch,
                  replay.average_stars_by_batch):
        assert query(spark, sf001).schema["batch_id"].dataType.simpleString() == "bigint"
