"""Jobs that land, replay, export and merge tables under the shared checkpoint folder.

Each job writes into a fresh folder below ``spark.checkpoint.dir`` and returns what it
wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.config import BATCH_SECONDS
from repopulse.operators import cumulative
from repopulse.operators.audit import audit_posts
from repopulse.operators.dashboard import stored_repo_batch
from repopulse.operators.repo_batch import repo_batch
from repopulse.operators.words import cumulative_word_counts
from repopulse.functions.text import usable_description
from repopulse.schemas import DECODED_FEED
from repopulse.session import run_folder
from repopulse.sinks import landing, merges
from repopulse.sinks.export import export_feed
from repopulse.sources import feed
from repopulse.sources.posts import payload_rows
from repopulse.sources.tables import dashboard_posts, feed_lines, search_pages, sighting_ids
from repopulse.sources.tables import sightings as read_sightings
from repopulse.plans.ingest import DECODE_FEED_SQL, ENCODE_FEED_SQL, FLATTEN_PAGES_SQL
from repopulse.plans.replay import AVERAGE_STARS_BY_BATCH_SQL, RESULTS_BY_BATCH_SQL
from repopulse.plans.metrics import ACTIVE_REPOS_SQL
from repopulse.plans.serving import PAYLOAD_ROWS_SQL
from repopulse.plans.words import WORD_COUNTS_BY_BATCH_SQL, WORD_COUNTS_SQL


BATCHES_PER_DAY = 86400 // BATCH_SECONDS


def feed_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed as a typed sightings table plus a rejects table; rerunnable."""
    root = run_folder(spark, "feed_landing")
    landing.land_feed(feed_lines(spark, data_dir), root)
    return spark.read.schema(DECODED_FEED).parquet(f"{root}/{landing.SIGHTINGS_TABLE}")


def feed_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed with the records put back together that unescaped text cut or split.

    Unreadable records and stray pieces go to a table of their own, with the reason.
    """
    root = run_folder(spark, "feed_repair")
    landing.land_repaired_feed(feed_lines(spark, data_dir), root)
    return spark.read.schema(DECODED_FEED).parquet(f"{root}/{landing.SIGHTINGS_TABLE}")


def page_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land search results as sightings, each page once; a rerun adds nothing."""
    root = run_folder(spark, "page_landing")
    landing.land_pages(search_pages(spark, data_dir), root)
    return spark.read.parquet(f"{root}/{landing.SIGHTINGS_TABLE}")


def replay_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sightings batch by batch and write the history of dashboard results.

    The per-batch repository aggregate is written once; the result history (partitioned by
    batch) and the cumulative word counts per batch are both derived from it.
    """
    root = run_folder(spark, "replay_results")
    repo_batch(read_sightings(spark, data_dir)).write.mode("overwrite").parquet(f"{root}/repo_batch")
    batches = spark.read.parquet(f"{root}/repo_batch")
    present = batches.select("batch_id").distinct()
    totals = cumulative.results_by_batch(batches.select("batch_id", "language", "repository"))
    stars = cumulative.average_stars_by_batch(
        batches.select("batch_id", "language", "repository", "star_sum", "star_n"))
    push = batches.groupBy("batch_id", "language").agg(F.count(F.lit(1)).alias("push_count"))
    history = (totals.select("batch_id", F.lit("languageCount").alias("result"), "language",
                             F.col("total_count").cast("double").alias("value"))
               .unionByName(stars.select("batch_id", F.lit("starCount").alias("result"),
                                         "language", F.col("average_star").alias("value")))
               .join(present, "batch_id", "left_semi")
               .unionByName(push.select("batch_id", F.lit("pushCount").alias("result"), "language",
                                        F.col("push_count").cast("double").alias("value"))))
    # One folder per day of batches, sorted by batch inside: per-minute folders would
    # create 1440 small files a day, while Parquet statistics still prune by batch_id.
    (history.withColumn("batch_day", F.floor(F.col("batch_id") / BATCHES_PER_DAY))
     .repartition("batch_day").sortWithinPartitions("batch_id")
     .write.mode("overwrite").partitionBy("batch_day").parquet(f"{root}/results"))
    picks = batches.where(F.col("n_desc") > 0).select("batch_id", "language", "last_desc")
    cumulative_word_counts(picks, "last_desc").write.mode("overwrite").parquet(
        f"{root}/word_counts_by_batch")
    return spark.read.parquet(f"{root}/results").select("batch_id", "result", "language", "value")


def feed_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sightings as feed text and check that it decodes back."""
    root = run_folder(spark, "feed_export")
    lines = feed.encode_feed(read_sightings(spark, data_dir))
    folder = export_feed(lines, root)
    check_round_trip(spark, folder, read_sightings(spark, data_dir))
    return lines


def check_round_trip(spark: SparkSession, path: str, sightings: DataFrame) -> None:
    """Decode an exported folder and require every sighting with stars back, field for field."""
    written = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_seq"),
        F.current_timestamp().alias("received_at"), F.col("value").alias("line"))
    decoded = feed.decode_feed(written).select("language", "repository", "stars", "description")
    clean = lambda c: F.translate(F.col(c), "\t\r\n", "   ")
    expected = (sightings.dropDuplicates(["seq"]).where(F.col("stars").isNotNull())
                .select(clean("language").alias("language"), clean("repository").alias("repository"),
                        "stars", usable_description(clean("description")).alias("description")))
    cols = ["language", "repository", "stars", "description"]
    want = expected.groupBy(*cols).agg(F.count(F.lit(1)).alias("want"))
    got = decoded.groupBy(*cols).agg(F.count(F.lit(1)).alias("got"))
    same = [want[c].eqNullSafe(got[c]) for c in cols]
    differing = (want.join(got, same, "full")
                 .where(~F.coalesce(F.col("want"), F.lit(0)).eqNullSafe(F.col("got"))))
    if not differing.isEmpty():
        raise RuntimeError(f"feed export does not decode back to the sightings at {path}")


def _chunks(sightings: DataFrame, parts: int) -> list[tuple[int, int]]:
    bounds = cumulative.batch_bounds(sightings)
    if bounds is None:
        return []
    lo, hi = bounds
    step = max(1, (hi - lo + parts) // parts)
    return [(start, min(start + step, hi + 1)) for start in range(lo, hi + 1, step)]


def upsert_repo_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the sightings into the repository table in batch ranges."""
    root = run_folder(spark, "repo_latest")
    sightings = read_sightings(spark, data_dir)
    for lo, hi in _chunks(sightings, 3):
        merges.merge_repo_latest(sightings.where(F.col("batch_id").between(lo, hi - 1)), sightings,
                                 root)
    return merges.read_repo_latest(spark, root)


def merge_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each batch range's word counts to the totals table."""
    root = run_folder(spark, "word_totals")
    sightings = read_sightings(spark, data_dir)
    for lo, hi in _chunks(sightings, 3):
        merges.merge_word_totals(sightings.where(F.col("batch_id").between(lo, hi - 1)), sightings,
                                 root)
    return merges.read_word_totals(spark, root)


def repo_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the sightings into a dated history of every repository, the latest batches first.

    The first range is merged again at the end, which changes nothing.
    """
    root = run_folder(spark, "repo_history")
    sightings = read_sightings(spark, data_dir)
    ranges = _chunks(sightings, 2)[::-1]
    for lo, hi in ranges + ranges[:1]:
        merges.merge_repo_history(sightings.where(F.col("batch_id").between(lo, hi - 1)), sightings,
                                  root)
    return merges.read_repo_history(spark, root)


def repo_identity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the sightings into a table with one row per stable repository id."""
    root = run_folder(spark, "repo_identity")
    sightings, ids = read_sightings(spark, data_dir), sighting_ids(spark, data_dir)
    for lo, hi in _chunks(sightings, 2):
        merges.merge_identities(sightings.where(F.col("batch_id").between(lo, hi - 1)), sightings,
                                ids, root)
    return merges.read_identities(spark, root)


def dashboard_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every posted number against the sightings; wrong ones go to a table of their own."""
    root = run_folder(spark, "dashboard_audit")
    checked = audit_posts(payload_rows(dashboard_posts(spark, data_dir)),
                          stored_repo_batch(read_sightings(spark, data_dir)))
    checked.write.parquet(f"{root}/checked")
    checked = spark.read.parquet(f"{root}/checked")
    checked.where("NOT matches").write.parquet(f"{root}/mismatches")
    return checked


# Reference results of the jobs, in SQL over the stored tables.
REPO_HISTORY_JOB_SQL = """
WITH s AS (SELECT DISTINCT seq, ingest_ts, language, repository, stars,
                  CASE WHEN description <> 'None' THEN description END AS description
           FROM repo_sightings),
f AS (SELECT *, last_value(stars IGNORE NULLS) OVER (PARTITION BY language, repository ORDER BY seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS known FROM s),
c AS (SELECT *, lag(seq) OVER w IS NULL OR known IS DISTINCT FROM lag(known) OVER w
               OR description IS DISTINCT FROM lag(description) OVER w AS starts
      FROM f WINDOW w AS (PARTITION BY language, repository ORDER BY seq)),
v AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY language, repository ORDER BY seq) AS v
      FROM c),
g AS (SELECT language, repository, v, min(seq) AS from_seq, arg_min(ingest_ts, seq) AS valid_from,
             arg_min((known, description), seq) AS state, count(*) AS sightings
      FROM v GROUP BY ALL)
SELECT language, repository, from_seq, timezone('UTC', valid_from) AS valid_from,
       timezone('UTC', lead(valid_from) OVER (PARTITION BY language, repository ORDER BY v)) AS valid_to,
       state[1] AS stars, state[2] AS description, sightings
FROM g
"""

DASHBOARD_AUDIT_JOB_SQL = """
WITH p AS (SELECT *, CASE WHEN regexp_full_match(time, '[0-9]{{4}}(-[0-9][0-9]){{2}} [0-9][0-9](:[0-9][0-9]){{2}}')
                          THEN CAST(floor((epoch_us(try_strptime(time, '%Y-%m-%d %H:%M:%S'))
                                           - epoch_us(TIMESTAMP '2026-03-02')) / 60000000) AS BIGINT) - 1
                     END AS b FROM ({payloads})),
hi AS (SELECT max(batch_id) AS hi FROM repo_sightings),
totals AS ({totals}), stars AS ({stars}), pushes AS ({pushes}), words AS ({words}),
asked AS (SELECT DISTINCT language, word, b FROM p WHERE endpoint = 'updateData_wordCount'),
counted AS (SELECT asked.*, max(word_count) AS n FROM asked JOIN words
            ON words.language = asked.language AND words.word = asked.word AND batch_id <= b GROUP BY ALL),
x AS (SELECT p.*, CASE endpoint WHEN 'updateData_languageCount' THEN total_count
                                WHEN 'updateData_starCount' THEN average_star
                                WHEN 'updateData_pushCount' THEN push_count
                                ELSE counted.n END AS expected
      FROM p CROSS JOIN hi
      LEFT JOIN totals ON totals.language = p.language AND totals.batch_id = least(b, hi)
      LEFT JOIN stars ON stars.language = p.language AND stars.batch_id = least(b, hi)
      LEFT JOIN pushes ON pushes.language = p.language AND pushes.batch_id = b
      LEFT JOIN counted ON counted.language = p.language AND counted.word = p.word AND counted.b = p.b)
SELECT post_id, pos, endpoint, language, word, value, CAST(expected AS DOUBLE) AS expected,
       coalesce(abs(value - expected) <= 1e-6 * expected, false) AS matches
FROM x
""".format(payloads=PAYLOAD_ROWS_SQL, totals=RESULTS_BY_BATCH_SQL, stars=AVERAGE_STARS_BY_BATCH_SQL,
           pushes=ACTIVE_REPOS_SQL, words=WORD_COUNTS_BY_BATCH_SQL)

REPO_IDENTITY_JOB_SQL = """
WITH s AS (SELECT DISTINCT * FROM repo_sightings JOIN sighting_ids USING (seq)),
g AS (SELECT repo_id, arg_max(language, seq) AS language, arg_max(repository, seq) AS repository,
             list_sort(list(DISTINCT repository)) AS names, min(ingest_ts) AS first_seen,
             max(ingest_ts) AS last_seen, count(*) AS sightings, arg_max(stars, seq) AS stars
      FROM s GROUP BY repo_id)
SELECT repo_id, language, repository, list_filter(names, lambda n: n <> repository) AS other_names,
       timezone('UTC', first_seen) AS first_seen, timezone('UTC', last_seen) AS last_seen, sightings,
       stars
FROM g
"""

FEED_LANDING_JOB_SQL = DECODE_FEED_SQL

FEED_EXPORT_JOB_SQL = ENCODE_FEED_SQL

MERGE_WORD_TOTALS_SQL = WORD_COUNTS_SQL

UPSERT_REPO_LATEST_SQL = """
SELECT language, repository, timezone('UTC', min(ingest_ts)) AS first_seen,
       timezone('UTC', max(ingest_ts)) AS last_seen, count(DISTINCT seq) AS sightings,
       arg_max(stars, seq) AS stars,
       arg_max(description, seq) FILTER (WHERE description <> 'None') AS description,
       timezone('UTC', max(pushed_at)) AS pushed_at
FROM repo_sightings GROUP BY ALL
"""

PAGE_LANDING_JOB_SQL = """
SELECT page_seq, item_pos,
       CAST(floor((epoch_us(fetched_at) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 60000000)
            AS BIGINT) AS batch_id,
       timezone('UTC', fetched_at) AS fetched_at, language, repository, stars, description,
       pushed_at
FROM ({flatten}) AS flat
""".format(flatten=FLATTEN_PAGES_SQL.replace("timezone('UTC', fetched_at) AS fetched_at",
                                            "fetched_at AS fetched_at"))

REPLAY_RESULTS_JOB_SQL = """
SELECT batch_id, 'languageCount' AS result, language, CAST(total_count AS DOUBLE) AS value
FROM ({totals}) AS t WHERE batch_id IN (SELECT batch_id FROM repo_sightings)
UNION ALL
SELECT batch_id, 'starCount', language, average_star
FROM ({stars}) AS a WHERE batch_id IN (SELECT batch_id FROM repo_sightings)
UNION ALL
SELECT batch_id, 'pushCount', language, CAST(count(DISTINCT repository) AS DOUBLE)
FROM repo_sightings GROUP BY batch_id, language
""".format(totals=RESULTS_BY_BATCH_SQL, stars=AVERAGE_STARS_BY_BATCH_SQL)
