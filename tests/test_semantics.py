"""Hand-checked cases for the dashboard semantics, the feed format, pages and posts.

All rows below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from repopulse.operators import metrics, repo_batch, words
from repopulse.schemas import FEED_LINES, SIGHTINGS
from repopulse.sources import feed

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

# (seq, batch_id, language, repository, stars, description)
CASE = [
    (1, 0, "Python", "a/x", 10, "Fast, tiny lib"),
    (2, 0, "Python", "a/x", 20, "Fast, tiny lib v2!"),
    (3, 0, "Python", "b/y", 1, "Fast, tool"),
    (4, 0, "Ruby", "c/z", 5, None),
    (5, 0, "C", "d/w", 7, "a - b"),
    (6, 0, "C", "d/w", 8, "a - b"),
    (7, 1, "Python", "a/x", 60, "Fast, tiny lib v2!"),
    (8, 1, "Ruby", "c/z", 6, "café gem"),
    (9, 1, "Ruby", "c/z", 7, "None"),
    (10, 1, "Ruby", "a/x", 100, None),
]


@pytest.fixture(scope="module")
def case(spark):
    rows = [(seq, b, T0 + dt.timedelta(seconds=60 * b + seq), lang, repo, stars, desc, None)
            for seq, b, lang, repo, stars, desc in CASE]
    # The last row is delivered twice; the copy must not count.
    rows.append(rows[-1])
    return spark.createDataFrame(rows, SIGHTINGS)


def as_dict(df, key, value):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r[value]
            for r in df.collect()}


def test_totals_and_batches(case):
    assert as_dict(metrics.total_repos(case), ["language"], "total_count") == {
        "Python": 2, "Ruby": 2, "C": 1}
    active = as_dict(metrics.active_repos(case), ["batch_id", "language"], "push_count")
    assert active == {(0, "Python"): 2, (0, "Ruby"): 1, (0, "C"): 1,
                      (1, "Python"): 1, (1, "Ruby"): 2}


def test_average_is_mean_of_repository_means(case):
    got = as_dict(metrics.average_stars(case), ["language"], "average_star")
    assert got == pytest.approx({"Python": 15.5, "Ruby": 53.0, "C": 7.5})
    shown = as_dict(metrics.truncated_average_stars(case), ["language"], "average_star")
    assert shown == {"Python": 15, "Ruby": 53, "C": 7}


def test_dashboard_word_counts(case):
    got = as_dict(words.word_counts(case), ["language", "word"], "word_count")
    assert got == {
        ("Python", "Fast,"): 2, ("Python", "lib"): 2, ("Python", "tiny"): 2,
        ("Python", "Fast"): 1, ("Python", "tool"): 1, ("Python", "v"): 1, ("Python", "v2!"): 1,
        ("Ruby", "café"): 1, ("Ruby", "gem"): 1,
        ("C", ""): 1, ("C", "a"): 1, ("C", "b"): 1}


def test_latest_description_word_counts(case):
    got = as_dict(words.word_counts_latest(case), ["language", "word"], "word_count")
    assert got == {("Python", "Fast"): 2, ("Python", "lib"): 1, ("Python", "tiny"): 1,
                   ("Python", "tool"): 1, ("Python", "v"): 1,
                   ("Ruby", "caf"): 1, ("Ruby", "gem"): 1, ("C", "a"): 1, ("C", "b"): 1}


def test_repo_batch_fuses_the_aggregates(case):
    rows = {(r["batch_id"], r["language"], r["repository"]): r
            for r in repo_batch.repo_batch(case).collect()}
    assert rows[(0, "Python", "a/x")]["last_desc"] == "Fast tiny lib v"
    assert rows[(0, "Python", "b/y")]["last_desc"] == "Fast, tool"
    assert rows[(1, "Ruby", "c/z")]["n_desc"] == 1
    assert rows[(1, "Ruby", "c/z")]["last_desc"] == "café gem"
    assert rows[(1, "Ruby", "a/x")]["n"] == 1
    assert rows[(1, "Ruby", "a/x")]["last_desc"] is None


FEED_CASES = [
    # (line, expected accepted rows as (record_no, language, repo, stars, description, pushed), rejects)
    ("Python\ta/x\t10\tFast, tiny lib\t2024-01-01T00:00:05Z",
     [(0, "Python", "a/x", 10, "Fast, tiny lib", dt.datetime(2024, 1, 1, 0, 0, 5))], []),
    ("Ruby\tc/z\t5\tNone\t2024-01-01T00:00:07Z\n",
     [(0, "Ruby", "c/z", 5, None, dt.datetime(2024, 1, 1, 0, 0, 7))], []),
    ('C\td/w\t7\t"quoted"\tNone', [(0, "C", "d/w", 7, '"quoted"', None)], []),
    ("C\td/w\t7\t\t2024-01-01T00:00:09Z\r", [(0, "C", "d/w", 7, "", dt.datetime(2024, 1, 1, 0, 0, 9))], []),
    ("C\td/w\t7\tleft\tright\t2024-01-01T00:00:09Z", [(0, "C", "d/w", 7, "left", None)], []),
    ("C\td/w\t+7 \ttext", [(0, "C", "d/w", 7, "text", None)], []),
    ("C\td/w\tmany\ttext\t2024-01-01T00:00:09Z", [], [(0, "bad_stars")]),
    ("C\td/w\t1.2k\ttext", [], [(0, "bad_stars")]),
    ("C\td/w\t١٢\ttext", [], [(0, "bad_stars")]),
    ("C\td/w\t99999999999999999999\ttext", [], [(0, "bad_stars")]),
    ("C\td/w", [], [(0, "too_few_fields")]),
    ("", [], []),
    ("\n\r\nGo\tg/o\t3\tx\t2024-13-01T00:00:00Z\n",
     [(2, "Go", "g/o", 3, "x", None)], []),
]


@pytest.mark.parametrize("line,accepted,rejected", FEED_CASES)
def test_feed_records(spark, line, accepted, rejected):
    lines = spark.createDataFrame([(7, T0 + dt.timedelta(seconds=125), line)], FEED_LINES)
    got = [(r["record_no"], r["language"], r["repository"], r["stars"], r["description"],
            r["pushed_at"].astimezone(dt.timezone.utc).replace(tzinfo=None) if r["pushed_at"] else None)
           for r in feed.decode_feed(lines).orderBy("record_no").collect()]
    assert got == accepted
    assert all(r["batch_id"] == 2 for r in feed.decode_feed(lines).collect())
    bad = [(r["record_no"], r["reason"]) for r in feed.feed_rejects(lines).collect()]
    assert bad == rejected


def test_encode_then_decode_round_trip(spark):
    rows = [(1, 0, T0, "Py\tthon", "a/x", 10, "line\nbreak\ttab\r", T0),
            (2, 0, T0, "C", "b/y", None, None, None),
            (3, 0, T0, "C", "c/z", -4, "None", None)]
    sightings = spark.createDataFrame(rows, SIGHTINGS)
    lines = feed.encode_feed(sightings)
    texts = {r["seq"]: r["line"] for r in lines.collect()}
    assert texts[1] == "Py thon\ta/x\t10\tline break tab \t2026-03-02T00:00:00Z"
    assert texts[2] == "C\tb/y\tNone\tNone\tNone"
    as_feed = lines.select(F.col("seq").alias("line_seq"), F.lit(T0).alias("received_at"), "line")
    decoded = {r["line_seq"]: r for r in feed.decode_feed(as_feed).collect()}
    assert set(decoded) == {1, 3}
    assert decoded[1]["description"] == "line break tab "
    assert decoded[3]["stars"] == -4


PAGE_BODIES = [
    (1, '{"items":[{"full_name":"a/x","stargazers_count":10,"description":"Fast, tiny lib",'
        '"pushed_at":"2024-01-01T00:00:05Z","forks":3,"topics":["x"]}]}', "ok", 1),
    (2, '{"items":[{"full_name":"c/z","stargazers_count":5,"description":null,'
        '"pushed_at":null}]}', "ok", 1),
    (3, '{"items":[]}', "ok", 0),
    (4, '{"message":"API rate limit exceeded"}', "no_items", None),
    (5, '{"items":[{"full_name":"a/x"', "invalid", None),
    (6, None, "invalid", None),
    (7, "[1, 2]", "invalid", None),
    (8, '{"items": 5, "message": 7}', "no_items", None),
]


POSTS = [
    (1, "updateData_languageCount", '{"Language":["Python","Ruby"],"Total_count":[2,1],'
                                    '"time":["2024-01-01 00:01:00","2024-01-01 00:01:00"]}', None),
    (2, "updateData_pushCount", '{"Language":["Python"],"Push_count":[1,2],"time":["t"]}', "misaligned"),
    (3, "updateData_starCount", '{"Language":["C"],"time":["t"]}', "missing_list"),
    (4, "updateData_wordCount", '{"Language":["C"', "invalid_json"),
    (5, "updateData_other", '{}', "unknown_endpoint"),
    (6, "updateData_wordCount", '{"Language":["C","C"],"word":["a",""],"count":[3,1],'
                                '"time":["t","t"]}', None),
    (7, "updateData_languageCount", '{"Language":["Python"],"Total_count":[5],"time":["t"]}', None),
]
