"""Ranking without funnelling a whole group, or the whole table, through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.session import cut_lineage


def top_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k.

    ``row_number() <= k`` lets Spark insert a partial group limit before the shuffle, so
    each map task forwards at most ``k`` rows per group even for a group holding most rows.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(window))
            .where(F.col(rank_col) <= k))


def ordered_chunks(df: DataFrame, order: str, rows: int = 100_000) -> Column:
    """The number of a range of ``order`` with about ``rows`` rows of ``df``, rising with it."""
    parts = min(-(-df.count() // rows), 1000)
    if parts < 2:
        return F.lit(0)
    bounds = df.agg(F.percentile_approx(order, [k / parts for k in range(1, parts)])).first()[0]
    return F.size(F.filter(F.lit(bounds), lambda bound: bound < F.col(order)))


def with_previous(df: DataFrame, keys: list[str], order: str, value: str, name: str,
                  chunk: Column) -> DataFrame:
    """``df`` with the ``value`` (never null) of the row before, by ``order`` within ``keys``.

    Rows are ordered within a ``chunk`` (see ``ordered_chunks``); its first row gets the last
    value of the chunk before it. So a key with most of the rows isn't ordered in one task.
    """
    rows = df.withColumn("_chunk", chunk)
    last = rows.groupBy(*keys, "_chunk").agg(F.max_by(value, order).alias("_last"))
    before = last.select(*keys, "_chunk", F.lag("_last").over(
        Window.partitionBy(*keys).orderBy("_chunk")).alias("_before"))
    inside = Window.partitionBy(*keys, "_chunk").orderBy(order)
    return (rows.join(before, [*keys, "_chunk"])
            .withColumn(name, F.coalesce(F.lag(value).over(inside), "_before"))
            .drop("_chunk", "_before"))


def with_global_position(df: DataFrame, order: list[Column], name: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Number all rows 1..N in one global order, distributed.

    Rows are range-partitioned and sorted within partitions; each row's place is its index
    inside its partition plus the sizes of all earlier partitions. The order must be total
    (no ties) for the numbering to be deterministic. A window without a partition would
    instead move every row into a single task.
    """
    # Without an explicit count AQE sizes the range partitions to the data; coalescing
    # merges neighbouring ranges, so the global order is kept.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = (ranged.sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()))
    # Materialise once so partition ids, local indexes and the offsets agree.
    ranged = cut_lineage(ranged.withColumn(
        "_local", F.col("_local") - F.shiftleft(F.col("_part").cast("long"), 33)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded table, safe to broadcast.
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local") + 1)
            .drop("_part", "_local", "_offset"))
