"""Physical plans keep the properties the operators rely on at scale."""

import re

import pytest

from repopulse.operators.rolling import rolling_dashboard
from repopulse.plans import activity, metrics, words


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


CORE = [metrics.total_repos, metrics.active_repos, metrics.average_stars, words.word_counts,
        words.top_words, activity.hot_repos, activity.session_repo_activity,
        activity.sliding_active_repos, metrics.repo_batch]


@pytest.mark.parametrize("query", CORE, ids=[q.__name__ for q in CORE])
def test_core_queries_stay_in_the_jvm(spark, sf001, query):
    plan = plan_of(query(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(metrics.total_repos(spark, sf001))
    assert "ReadSchema: struct<language:string,repository:string>" in plan


def test_description_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(words.word_counts(spark, sf001))
    assert "IsNotNull(description)" in plan and "Not(EqualTo(description,None))" in plan


def test_dedup_is_hash_based(spark, sf001):
    plan = plan_of(metrics.batch_sighting_counts(spark, sf001))
    assert "SortAggregate" not in plan


@pytest.mark.parametrize("query", [words.top_words, activity.hot_repos, activity.recent_repos])
def test_top_k_limits_groups_before_the_shuffle(spark, sf001, query):
    df = query(spark, sf001)
    df.collect()
    plan = plan_of(df)
    assert "WindowGroupLimit" in plan


def test_global_positions_avoid_a_single_partition_window(spark, sf001):
    plan = plan_of(words.sorted_word_counts(spark, sf001))
    # The only ordered window runs over one row per partition (the partition sizes).
    assert "row_number" not in plan
    assert plan.count("Exchange SinglePartition") == 1
    assert "functions=[count(1)], output=[_part" in plan


def test_sliding_windows_repeat_no_sighting(spark, sf001):
    assert "Expand" not in plan_of(activity.sliding_active_repos(spark, sf001))


def test_periods_of_a_repository_or_word_are_not_shuffled(spark):
    batches = spark.sql("SELECT id AS batch_id, concat('L', id % 2) AS language, concat('a/', id % 7) "
                        "AS repository, 1L AS star_n, 2L AS star_sum, 1L AS n_desc, 'one two' AS last_desc FROM range(180)")
    plan = plan_of(rolling_dashboard(batches))
    shuffled = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert any("period" in keys for keys in shuffled)
    assert not [k for k in shuffled if "period" in k and ("repository" in k or "word" in k)]
