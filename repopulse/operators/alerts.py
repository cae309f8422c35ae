"""Batches in which a language is far more or less active than in the hour before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.operators.cumulative import batch_bounds

#: Batches that a batch is compared with, and how many spreads away from their mean are usual.
COMPARED, SPREADS = 60, 3
#: Binary logarithm of the batches of a language that are compared in one group.
BLOCK_BITS = 12


def activity_alerts(push_counts: DataFrame, languages: DataFrame) -> DataFrame:
    """(batch_id, language, push_count, mean_count, spread) of the unusual batches.

    ``push_counts`` (batch_id, language, push_count) has all languages, whose batches set the
    range; ``languages`` (language) are those to watch, with 0 where they have no row. A batch
    counts as unusual if it lies more than SPREADS standard deviations from the mean of exactly
    the COMPARED batches before it. With x the count, S and Q the sum and the sum of squares of
    the n counts before, that is (n x - S)^2 > SPREADS^2 (n Q - S^2), which is compared in whole
    numbers.

    The batches of a language are compared in blocks, each with the COMPARED batches before it, so
    a long history is spread over many tasks. Blocks whose counts are all 0, as are those before
    them, have no unusual batch and are not made.
    """
    bounds = batch_bounds(push_counts)
    if bounds is None:
        return push_counts.sparkSession.createDataFrame(
            [], "batch_id bigint, language string, push_count bigint, mean_count double, "
                "spread double")
    first, last = (F.lit(b).cast("bigint") for b in bounds)
    begin = F.shiftleft("block", BLOCK_BITS)
    reached = F.array(*[F.shiftright(F.col("batch_id").cast("bigint") + n, BLOCK_BITS)
                        for n in (0, COMPARED)])
    blocks = push_counts.where("push_count != 0").join(languages, "language", "left_semi").select(
        "language", F.explode(reached).alias("block")).distinct()
    every = F.sequence(F.greatest(first, begin - COMPARED),
                       F.least(last, begin + (1 << BLOCK_BITS) - 1))
    filled = blocks.where(begin <= last).select(
        "language", "block", F.explode(every).alias("batch_id")).join(
        push_counts, ["batch_id", "language"], "left").select(
        "batch_id", "language", "block", F.coalesce("push_count", F.lit(0)).alias("push_count"))
    # One row for each batch of a block and each of those before it.
    hour = Window.partitionBy("language", "block").orderBy("batch_id").rowsBetween(-COMPARED, -1)
    x = F.col("push_count").cast("decimal(18,0)")
    compared = filled.select("*", F.count("push_count").over(hour).alias("n"),
                             F.sum(x).over(hour).cast("decimal(18,0)").alias("s"),
                             F.sum(x * x).over(hour).cast("decimal(34,0)").alias("q"))
    away, spread = F.expr(f"{COMPARED} * cast(push_count AS decimal(18,0)) - s"), F.expr(
        f"{COMPARED} * q - s * s")
    own = F.col("batch_id") >= begin
    return compared.where(own & (F.col("n") == COMPARED) & (away * away > SPREADS ** 2 * spread)).select(
        "batch_id", "language", "push_count", (F.col("s").cast("double") / COMPARED)
        .alias("mean_count"), (F.sqrt(spread.cast("double")) / COMPARED).alias("spread"))
