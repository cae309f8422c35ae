"""Hand-worked rows for alerts, poll coverage, delivery gaps, audits and distinctive words."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from repopulse.operators.alerts import activity_alerts
from repopulse.operators.audit import audit_posts
from repopulse.operators.words import distinctive_words


def alerts(spark, counts):
    """Alerts for one language with these counts from batch 100 on; another one sets the range."""
    rows = [(100 + k, "C", n) for k, n in enumerate(counts) if n] + [(100, "x", 1),
                                                                   (99 + len(counts), "x", 1)]
    found = activity_alerts(spark.createDataFrame(
        rows, "batch_id bigint, language string, push_count bigint"), spark.createDataFrame(
        [("C",), ("C",)], "language string"))
    return sorted(tuple(r) for r in found.collect())


def test_exactly_three_spreads_are_usual(spark):
    half = [8, 12] * 30  # mean 10, spread 2
    assert alerts(spark, half + [16]) == [] == alerts(spark, half + [4])
    assert alerts(spark, half + [17]) == [(160, "C", 17, 10.0, 2.0)]
    assert alerts(spark, half + [3]) == [(160, "C", 3, 10.0, 2.0)]


def test_even_and_idle_hours(spark):
    assert alerts(spark, [5] * 59 + [9]) == []  # 59 batches before it
    assert alerts(spark, [5] * 60 + [6]) == [(160, "C", 6, 5.0, 0.0)]
    assert alerts(spark, [0] * 60 + [1]) == [(160, "C", 1, 0.0, 0.0)]
    assert alerts(spark, [5] * 60 + [0]) == [(160, "C", 0, 5.0, 0.0)]


def test_alerts_over_a_long_history(spark):
    """Far apart batches are not joined by rows for all those between them."""
    gap = 1 << 40
    busy = [(b, "C", 5) for start in (-70, 4090, gap) for b in range(start, start + 61)]
    counts = spark.createDataFrame(busy + [(gap + 61, "C", 9), (gap + 500, "Go", 1)],
                                   "batch_id bigint, language string, push_count bigint")
    found = activity_alerts(counts, spark.createDataFrame([("C",)], "language string"))
    rows = {r["batch_id"]: r["push_count"] for r in found.collect()}
    # The first of each run after quiet, the batch of 9, and the first quiet one after each run.
    assert {b: rows.get(b) for b in (-9, 4090, 4151, gap, gap + 61)} == {
        -9: 0, 4090: 5, 4151: 0, gap: 5, gap + 61: 9}
    assert -70 not in rows and gap - 1 not in rows and gap + 400 not in rows


def test_alerts_without_sightings(spark):
    empty = spark.createDataFrame([], "batch_id bigint, language string, push_count bigint")
    assert activity_alerts(empty, spark.createDataFrame([("C",)], "language string")).collect() == []


def posted(spark, minutes):
    """Language counts made up for the test, delivered for these minutes of an hour."""
    body = lambda m: json.dumps({"Language": ["C"], "Total_count": [1], "time": [m]})
    rows = [(i, dt.datetime(2026, 3, 2), "updateData_languageCount", body(m))
            for i, m in enumerate(minutes)]
    return spark.createDataFrame(rows, "post_id bigint, received_at timestamp, endpoint string, "
                                       "body string")


def test_numbers_are_checked_as_of_their_time(spark):
    batches = spark.createDataFrame(
        [(0, "C", "a/a", 1, 4, 1, "x "), (2, "C", "b/b", 1, 8, 0, None), (5, "C", "a/a", 1, 8, 1, "x")],
        "batch_id bigint, language string, repository string, star_n bigint, star_sum bigint, "
        "n_desc bigint, last_desc string")
    at = lambda m: f"2026-03-02 00:{m:02}:00"
    cases = [("languageCount", "", 1, 1), ("languageCount", "", 2, 1), ("languageCount", "", 3, 2),
             ("languageCount", "", 0, None), ("starCount", "", 4, 6), ("starCount", "", 59, 7),
             ("pushCount", "", 3, 1), ("pushCount", "", 4, None), ("wordCount", "x", 5, 1),
             ("wordCount", "x", 6, 2), ("wordCount", "", 9, 1), ("wordCount", "y", 9, None),
             ("wordCount", None, 9, None)]
    posts = spark.createDataFrame(
        [(i, 0, f"updateData_{name}", "C", word if name == "wordCount" else None, 1.0, at(m))
         for i, (name, word, m, _) in enumerate(cases)] + [(99, 0, "updateData_pushCount", "C", None,
                                                            1.0, "soon")],
        "post_id bigint, pos int, endpoint string, language string, word string, value double, "
        "time string")
    got = {r["post_id"]: (r["expected"], r["matches"]) for r in audit_posts(posts, batches).collect()}
    assert got == {i: (n, n == 1) for i, (*_, n) in enumerate(cases)} | {99: (None, False)}


@pytest.mark.parametrize("others", [[], [("D", "b", 3)]])
def test_words_of_one_language_only(spark, others):
    counts = spark.createDataFrame([("C", "a", 2), ("C", "b", 2), *others],
                                   "language string, word string, word_count bigint")
    got = [tuple(r) for r in distinctive_words(counts).where(F.col("language") == "C").collect()]
    # Without another language there is nothing to compare with.
    assert got == ([("C", 1, "a", 2, pytest.approx(4 * math.log(7 / 4)))] if others else [])
