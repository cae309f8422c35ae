"""Approximate top words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.config import TOP_WORDS
from repopulse.functions.text import split_words
from repopulse.operators.ranking import top_per_group

#: Words that a language's sketch follows; an estimate is off by under 0.05 % of all words.
TRACKED_WORDS = 10_000


def approx_top_words(picks: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """Estimated top ``k`` words per language from the dashboard's picked descriptions.

    ``picks`` has (language, description) rows. Only the sketches, not the vocabulary, cross
    the shuffle.
    """
    words = picks.select("language", F.explode(split_words("description")).alias("word"))
    top = words.groupBy("language").agg(
        F.expr(f"approx_top_k(word, {k}, {TRACKED_WORDS})").alias("top"))
    found = top.select("language", F.explode("top").alias("w")).select(
        "language", F.col("w.item").alias("word"), F.col("w.count").cast("double")
        .alias("est_count"))
    return top_per_group(found, ["language"], [F.desc("est_count"), F.asc("word")], k).select(
        "language", "rank", "word", "est_count")
