"""Checking the numbers posted to the dashboard against the stored sightings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.config import RESULT_ENDPOINTS
from repopulse.functions.time import batch_of
from repopulse.operators.cumulative import result_changes

#: Share of the expected number by which a posted one may differ.
TOLERANCE = 1e-6
_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def audit_posts(posted: DataFrame, repo_batches: DataFrame) -> DataFrame:
    """``posted`` numbers with what the sightings give for them: ``expected`` and ``matches``.

    ``posted`` has the columns of ``payload_rows``, ``repo_batches`` those of ``repo_batch``. A
    number stands for the last batch ended by its ``time``: the distinct repositories of that
    batch alone for push counts, everything up to it for the other results. These are known for
    the batches in which they change; the last change up to each batch asked for is found in one
    ordered pass per language and word, so no batch is filled in.
    """
    time = F.try_to_timestamp(F.concat("time", F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    words = F.col("endpoint") == RESULT_ENDPOINTS["wordCount"]
    posted = posted.withColumn("batch_id", F.when(F.col("time").rlike(_TIME), batch_of(time) - 1)
                               ).withColumn("_word", F.when(words, F.col("word")).otherwise(""))
    key = ["endpoint", "language", "_word"]
    asked = posted.where("batch_id IS NOT NULL AND language IS NOT NULL AND _word IS NOT NULL"
                         ).select(*key, "batch_id").distinct()
    names = F.create_map(*[F.lit(x) for pair in RESULT_ENDPOINTS.items() for x in pair])
    changes = result_changes(repo_batches).select(
        names[F.col("result")].alias("endpoint"), "language",
        F.coalesce("word", F.lit("")).alias("_word"), "batch_id", F.col("value").alias("expected"))
    pushed = F.col("endpoint") == RESULT_ENDPOINTS["pushCount"]
    so_far = (Window.partitionBy(*key).orderBy("batch_id", "asks")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (changes.where(~pushed).withColumn("asks", F.lit(False))
             .unionByName(asked.where(~pushed).withColumns({
                 "asks": F.lit(True), "expected": F.lit(None).cast("double")}))
             .withColumn("expected", F.last("expected", True).over(so_far)).where("asks")
             .drop("asks").unionByName(changes.where(pushed)))
    value, expected = F.col("value"), F.col("expected")
    return posted.join(found, [*key, "batch_id"], "left").select(
        "post_id", "pos", "endpoint", "language", "word", "value", "expected",
        F.coalesce(F.abs(value - expected) <= TOLERANCE * F.abs(expected), F.lit(False))
        .alias("matches"))
