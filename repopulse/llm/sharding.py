"""Splitting a corpus into shards of bounded size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.llm.stored import stored

#: Bits of a hash used at most.
MOST_BITS = 62
#: Bits that one pass looks at, so that an open bucket has at most 4096 cells in it.
BITS_AT_ONCE = 12


def _prefix(hashed: Column | str, bits: int) -> Column:
    return F.shiftrightunsigned(hashed, 64 - bits) if bits else F.lit(0).cast("bigint")


def shard_documents(docs: DataFrame, most_bytes: int = 64 << 20, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """A shard for each document, by extendible hashing on the document's id and text.

    The directory starts with one bucket. Only a bucket with more than ``most_bytes`` of text
    is split, on the next bit of the hash, until each fits; so shards differ in depth and a
    corpus that grows splits few of them. A pass adds up the bytes of 4096 cells in each open
    bucket and reads the splits off them; what still doesn't fit goes on with more bits.
    A document over the limit gets a shard of its own.

    One row for each row of ``docs``: ``id_col``, n_bytes, shard (its hash bits as text),
    shard_bytes. Null texts have no bytes. Repeated rows are numbered before they are hashed,
    so they spread like any others.
    """
    rows = (docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint")
                        .alias("n_bytes"))
            .groupBy("id", "text_key", "n_bytes").agg(F.count("*").alias("rows"))
            .select("id", "n_bytes", "text_key", F.explode(F.sequence(F.lit(1), "rows")).alias("k"))
            .select("id", "n_bytes", F.xxhash64("id", "text_key", "k").alias("hashed")))
    open_rows, depth, done = stored(rows, "shards"), 0, []
    while not open_rows.isEmpty():
        end = min(depth + BITS_AT_ONCE, MOST_BITS)
        cells = (open_rows.groupBy(_prefix("hashed", end).alias("cell"))
                 .agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("n")))
        up = F.expr(f"shiftrightunsigned(cell, {end} - depth)")
        above = cells.select("*", F.explode(F.sequence(F.lit(depth), F.lit(end))).alias("depth")
                             ).withColumn("bucket", up)
        fits = (F.sum("bytes") <= most_bytes) | (F.sum("n") == 1) | (F.col("depth") == MOST_BITS)
        buckets = (above.groupBy("depth", "bucket")
                   .agg(F.sum("bytes").alias("shard_bytes"), fits.alias("fits")).where("fits"))
        # A cell's shard is the first bucket on its way down that fits.
        shards = (above.drop("bytes", "n").join(buckets, ["depth", "bucket"]).groupBy("cell")
                  .agg(F.min(F.struct("depth", "bucket", "shard_bytes")).alias("s")))
        placed = stored(open_rows.withColumn("cell", _prefix("hashed", end))
                        .join(shards, "cell", "left"), "shards")
        done.append(placed.where("s IS NOT NULL").select(
            F.col("id").alias(id_col), "n_bytes",
            F.expr("right(concat(repeat('0', 64), bin(s.bucket)), s.depth)").alias("shard"),
            "s.shard_bytes"))
        open_rows, depth = placed.where("s IS NULL").select("id", "n_bytes", "hashed"), end
    return reduce(DataFrame.union, done) if done else rows.select(
        F.col("id").alias(id_col), "n_bytes", F.lit("").alias("shard"),
        F.col("n_bytes").alias("shard_bytes"))
