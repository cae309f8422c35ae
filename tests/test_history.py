"""Dated histories and identities of repositories: hand-worked rows, and merges in any order."""

import datetime as dt

import pytest

from repopulse.operators.history import PERIOD
from repopulse.plans import jobs
from repopulse.session import run_folder
from repopulse.sinks import merges
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [(jobs.repo_history_job, jobs.REPO_HISTORY_JOB_SQL),
         (jobs.repo_identity_job, jobs.REPO_IDENTITY_JOB_SQL)]
SCHEMA = ("seq bigint, batch_id bigint, ingest_ts timestamp, language string, repository string, "
          "stars bigint, description string")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(rows_of_spark(job(spark, data_dir)), rows_of_sql(duck(data_dir), sql))


def at(seq):
    return dt.datetime(2026, 3, 2, 0, 0, seq)


@pytest.fixture()
def seen(spark):
    """Sightings made up for the test, over three periods of one repository, one delivered twice."""
    rows = [(1, 0, None, "a"), (2, 0, 5, "a"), (3, 1, None, "a"), (4, 1, 5, "None"),
            (5, PERIOD, None, None), (6, PERIOD, 5, "a"), (7, 5 * PERIOD, 6, "a"), (7, 5 * PERIOD, 6, "a"),
            (8, 5 * PERIOD + 1, 6, "a")]
    return spark.createDataFrame([(s, b, at(s), "C", "x/y", stars, text)
                                  for s, b, stars, text in rows], SCHEMA)


def test_late_batches_correct_the_versions_around_them(spark, seen):
    root = run_folder(spark, "history")
    got = lambda: sorted((r["from_seq"], r["valid_to"] and r["valid_to"].second, r["stars"],
                          r["description"], r["sightings"])
                         for r in merges.read_repo_history(spark, root).collect())
    assert got() == []
    early = seen.where("batch_id NOT IN (1, {0})".format(PERIOD))
    merges.merge_repo_history(early, early, root)
    assert got() == [(1, 2, None, "a", 1), (2, 7, 5, "a", 1), (7, None, 6, "a", 2)]
    for late in (f"batch_id = {PERIOD}", "batch_id = 1", f"batch_id = {PERIOD}"):  # one comes twice
        merges.merge_repo_history(seen.where(late), seen, root)
    assert got() == [(1, 2, None, "a", 1), (2, 4, 5, "a", 2), (4, 6, 5, None, 2), (6, 7, 5, "a", 1),
                     (7, None, 6, "a", 2)]


def test_names_of_one_repository_are_one_row(spark, seen):
    root = run_folder(spark, "identities")
    moved = seen.selectExpr("*", "if(seq >= 6, 'z/y', if(seq = 3, 'X/y', repository)) AS name").drop(
        "repository").withColumnRenamed("name", "repository")
    ids = spark.createDataFrame([(s, 9) for s in range(1, 8)], "seq bigint, repo_id bigint")
    for part in ("seq > 4", "seq <= 4", "seq > 4"):
        merges.merge_identities(moved.where(part), moved, ids, root)
    row, = merges.read_identities(spark, root).collect()
    assert (row["repository"], row["other_names"], row["sightings"], row["stars"]) == (
        "z/y", ["X/y", "x/y"], 7, 6)
    assert (row["first_seen"].second, row["last_seen"].second) == (1, 7)
    assert [r["seq"] for r in merges.read_unidentified(spark, root).collect()] == [8]
