"""Documents whose sets of word n-grams are nearly the same, over whole corpora."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.llm.components import connected_components
from repopulse.llm.hashed import mix, shingle_sets, text_groups, word_hashes
from repopulse.llm.stored import stored
from repopulse.session import ship_code

Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
ROWS_AT_ONCE = 1000
#: Shingles compared in one task; larger groups are dealt to several tasks.
SHINGLES_AT_ONCE = 1_000_000
#: Bits by which sets of large groups are compared before their shingles are; sets with more
#: shingles than that are compared again, by SKETCH_GROWTH times as many.
SKETCH_BITS = 2048
SKETCH_GROWTH = 8
#: Documents with candidates whose ids are broadcast at most, 24 bytes each.
BROADCAST_ROWS = 2_000_000


def size_classes(percent: int, largest: int) -> np.ndarray:
    """Least size of each class, so that sets as similar as that are at most a class apart."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return np.array(bounds)


def prefix_keys(hashes: np.ndarray, at: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of each set such that any two similar sets share one; and each key's set.

    The sets are listed under many global token orders: order k puts the tokens of its own
    hash class first, and they are the prefix. Two sets of at most u tokens that reach the
    threshold differ in at most d = 2u (100 - percent) / (100 + percent) tokens, and each of
    those changes one prefix only. The orders are taken two by two and a key stands for the
    prefixes under both, so a candidate has passed both filters; with more than d pairs of
    orders, one pair at least is untouched. With some spare pairs, more are untouched than
    spare, so each set can leave out as many keys as are spare, those with the fewest tokens:
    the fullest untouched key is among the rest of both sets. u, and so the number of orders,
    comes from the size class; each set gives keys for its class and for the next.
    """
    sizes = np.diff(at)
    bounds = size_classes(percent, int(sizes.max(initial=1)))
    own = np.searchsorted(bounds, sizes, "right") - 1
    keys, sets = [], []
    values, spread = mix(hashes + np.uint64(1)), mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    of = np.repeat(np.arange(len(sizes)), sizes)
    for step in (0, 1):
        scheme = own + step
        upper = np.array([bounds[c + 1] - 1 if c + 1 < len(bounds) else bounds[-1] * 100 // percent
                          for c in range(len(bounds) + 1)])[scheme]
        differ = 2 * upper * (100 - percent) // (100 + percent)
        spare = (differ + 1) // 4
        pairs = differ + 1 + spare
        first = np.concatenate([[0], np.cumsum(2 * pairs)])
        order = (spread >> np.uint64(32)) * (2 * pairs[of]).astype(np.uint64) >> np.uint64(32)
        slot = first[of] + order.astype(np.int64)
        prefix = np.zeros(first[-1], np.uint64)
        np.add.at(prefix, slot, values)
        tokens = np.bincount(slot, minlength=first[-1]).reshape(-1, 2).sum(axis=1)
        whose = np.repeat(np.arange(len(sizes)), pairs)
        number = np.arange(len(whose)) - (first // 2)[whose]
        key = mix(mix(prefix[::2]) + np.uint64(3) * prefix[1::2])
        key = mix(key + mix((scheme[whose] << 32 | number).astype(np.uint64)))
        keep = np.lexsort((number, tokens, whose))
        keep = keep[number >= spare[whose]]  # ranks by fullness: whose is sorted already
        keys.append(key[keep])
        sets.append(whose[keep])
    return np.concatenate(keys), np.concatenate(sets)


def linked_sets(ids: np.ndarray, hashes: np.ndarray, at: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the least id that it reaches by links within these sets.

    Exact, yet not pair by pair. With the tokens in order of rarity here, similar sets share
    one of their first tokens, so only such sets are compared, and a set that has been reached
    is not compared again.
    """
    codes, counts = np.unique(hashes, return_inverse=True, return_counts=True)[1:]
    sizes = np.diff(at)
    of = np.repeat(np.arange(len(ids)), sizes)
    order = np.lexsort((codes, counts[codes], of))
    codes = codes[order]
    place = np.arange(len(codes)) - at[:-1][of]
    first = place <= (sizes * (100 - percent) // 100)[of]
    holders = np.flatnonzero(first & (counts[codes] > 1))
    holders = holders[np.argsort(codes[holders], kind="stable")]
    begin = np.searchsorted(codes[holders], np.arange(len(counts) + 1))
    holders = of[holders]
    open_, reached = np.ones(len(ids), bool), ids.copy()
    marked = np.zeros(len(counts), np.int32)
    for root in np.argsort(ids, kind="stable"):
        queue = [root] if open_[root] else []
        open_[root] = False
        while queue:
            one = queue.pop()
            mine = codes[at[one]:at[one + 1]]
            lists = [holders[begin[c]:begin[c + 1]] for c in mine[:sizes[one] * (100 - percent)
                                                                  // 100 + 1]]
            near = np.unique(np.concatenate([x[open_[x]] for x in lists]))
            if not len(near):
                continue
            marked[mine] = 1
            starts = np.cumsum(sizes[near]) - sizes[near]
            places = np.arange(sizes[near].sum()) + np.repeat(at[near] - starts, sizes[near])
            common = np.add.reduceat(marked[codes[places]], starts)
            marked[mine] = 0
            near = near[100 * common >= percent * (sizes[near] + sizes[one] - common)]
            open_[near] = False
            reached[near] = ids[root]
            queue.extend(near.tolist())
    return reached


def _set_ids(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit id of each set: equal for equal sets; 0 stands for the empty set."""
    ids = np.zeros(len(at) - 1, np.uint64)
    np.add.at(ids, np.repeat(np.arange(len(ids)), np.diff(at)), mix(hashes))
    return np.where(np.diff(at) > 0, mix(ids) | np.uint64(1), 0).view(np.int64)


def _with_tasks(members: DataFrame) -> DataFrame:
    """``members`` of groups with the number of parts that each group is checked in."""
    tasks = members.groupBy("root").agg(
        F.ceil(F.sum("n") / SHINGLES_AT_ONCE).cast("int").alias("tasks"))
    return stored(members.join(tasks, "root"), "similarity")


def parity_sketches(bits: int) -> Step:
    """A step that gives each set ``bits`` bits: is the number of its shingles in each cell odd?

    A shingle that only one of two sets has changes one bit, so their sketches differ in at most
    as many bits as the sets have different shingles.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = batch.column("shingles")
            sizes = np.diff(shingles.offsets.to_numpy()).astype(np.int64)
            of = np.repeat(np.arange(len(sizes)), sizes)
            odd = np.bincount(of * bits + (shingles.flatten().to_numpy() & (bits - 1)),
                              minlength=len(sizes) * bits) & 1
            ends = np.arange(len(sizes) + 1, dtype=np.int32) * (bits // 8)
            sketches = pa.Array.from_buffers(pa.binary(), len(sizes), [
                None, pa.py_buffer(ends), pa.py_buffer(np.packbits(odd.astype(bool)))])
            yield pa.RecordBatch.from_arrays([batch.column("set_id"), pa.array(sizes), sketches],
                                             ["set_id", "n", "sketch"])
    return sketch


def _sketch_bits(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of 64-bit numbers for each sketch."""
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(len(sketches), -1)


def may_link(a: np.ndarray, n_a: np.ndarray, b: np.ndarray, n_b: np.ndarray, percent: int
             ) -> np.ndarray:
    """Whether sets with these sketches and sizes can be as similar as ``percent``."""
    differ = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)
    return differ * (100 + percent) <= (n_a + n_b) * (100 - percent)


def _near_ties(shared: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Ties (a, b) between sets that share a key and whose sketches allow a link.

    ``shared`` (key, a, b) has the sets ``a`` of each key with the least of them. Each set is first
    compared with that one, which settles most keys of near copies. Where a key still has sets
    that don't hang together, all of them are compared with each other.
    """
    def near_least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = may_link(_sketch_bits(batch.column("sketch")), batch.column("n").to_numpy(),
                                _sketch_bits(batch.column("other")), batch.column("m").to_numpy(),
                                percent)
                yield batch.select(["a", "b"]).filter(pa.array(near))

    def near_any(table: pa.Table) -> pa.Table:
        ids, sizes = table["a"].to_numpy(), table["n"].to_numpy()
        groups, bits = table["root"].to_numpy(), _sketch_bits(table["sketch"])
        left, ties = np.arange(len(ids)), []
        while len(left):  # a set that has been reached is not compared with the others again
            queue, left = [left[0]], left[1:]
            while queue and len(left):
                one = queue.pop()
                near = (groups[left] == groups[one]) | may_link(
                    bits[left], sizes[left], bits[one], sizes[one], percent)
                ties += [(ids[one], x) for x in ids[left[near]]]
                queue.extend(left[near])
                left = left[~near]
        return pa.table({"a": pa.array([a for a, _ in ties], pa.int64()),
                         "b": pa.array([b for _, b in ties], pa.int64())})

    other = sketches.select(F.col("set_id").alias("b"), F.col("n").alias("m"),
                            F.col("sketch").alias("other"))
    shared = stored(shared.join(sketches.select(F.col("set_id").alias("a")), "a", "left_semi")
                    .distinct(), "similarity")
    first = stored(shared.select("a", "b").where("a != b").distinct()
                   .join(sketches.withColumnRenamed("set_id", "a"), "a").join(other, "b")
                   .select("a", "b", "n", "sketch", "m", "other")
                   .mapInArrow(near_least, "a bigint, b bigint"), "similarity")
    grouped = shared.join(connected_components(first), F.col("a") == F.col("node"), "left").select(
        "key", "a", F.coalesce("root", "a").alias("root"))
    same_key = Window.partitionBy("key")
    open_ = (grouped.select("*", F.min("root").over(same_key).alias("least"),
                            F.max("root").over(same_key).alias("most"))
             .where("least != most").select("key", "a", "root"))
    return first.union(open_.join(sketches.withColumnRenamed("set_id", "a"), "a")
                       .groupBy("key").applyInArrow(near_any, "a bigint, b bigint"))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Send whole texts to Python workers ROWS_AT_ONCE at a time, not ten times as many."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, ROWS_AT_ONCE)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def similar_documents(docs: DataFrame, shingle: int = 5, percent: int = 80,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by word ``shingle``-grams of Jaccard similarity >= percent / 100.

    Candidates share prefix tokens under two global token orders at once (``prefix_keys``), and
    every group of candidates is checked exactly on its whole shingle sets, so no link between
    different texts is missed. Documents with equal sets are one node from the start. Pairs are
    never listed: candidates hang on the least set with their key, and only groups come out of
    the checks. Sets and words are told apart by 64-bit hashes.

    One row for each row of ``docs``: ``id_col``, n_shingles, component_id (the least id
    reachable by links, itself included), set_id. Null and empty texts, and texts without words,
    have n_shingles 0 and are linked with nothing. Repeated rows are copies of each other.
    """
    with small_batches(docs.sparkSession):
        return _similar(docs, shingle, percent, id_col, text_col)


def _similar(docs: DataFrame, shingle: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    spark = docs.sparkSession
    ship_code(spark)
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"),
                       F.col(text_col).cast("string").alias("text"))

    def sets_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, at = shingle_sets(*word_hashes(batch.column("text")), shingle)
        return hashes, at, _set_ids(hashes, at)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches, 1):
            _, at, ids = sets_of(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(at)), pa.array(ids)],
                ["id", "n_shingles", "set_id"])

    def all_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task give their keys once
        for batch in text_groups(batches, 1):
            hashes, at, ids = sets_of(batch)
            new = np.zeros(len(ids), bool)
            new[np.unique(ids, return_index=True)[1]] = True
            new &= np.array([i != 0 and i not in seen for i in ids.tolist()], bool)
            seen.update(ids[new].tolist())
            keys, whose = prefix_keys(hashes[np.repeat(new, np.diff(at))],
                                      np.append(0, np.cumsum(np.diff(at)[new])), percent)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[new][whose]), pa.array(keys.view(np.int64))], ["set_id", "key"])

    # The keys are many times larger than this table, so they go straight to their shuffle.
    indexed = stored(rows.mapInArrow(index, "id bigint, n_shingles bigint, set_id bigint"),
                     "similarity")
    same_key = Window.partitionBy("key")
    # Most keys belong to one set alone.
    shared = stored(rows.mapInArrow(all_keys, "set_id bigint, key bigint")
                    .select("key", F.col("set_id").alias("a"),
                            F.min("set_id").over(same_key).alias("b"),
                            F.max("set_id").over(same_key).alias("most"))
                    .where("b != most").drop("most"), "similarity")
    candidates = connected_components(shared.select("a", "b"))

    members = (indexed.where("set_id != 0").groupBy("set_id")
               .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n"))
               .join(candidates, F.col("set_id") == F.col("node")).drop("node"))
    members = _with_tasks(members)

    def read_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches, 0):
            hashes, at, ids = sets_of(batch)
            wanted = batch.column("set_id").to_numpy() == ids  # an id may stand for two texts
            yield pa.RecordBatch.from_arrays([
                batch.column("root"), batch.column("tasks"), pa.array(ids),
                pa.ListArray.from_arrays(at.astype(np.int32), hashes.view(np.int64)),
            ], ["root", "tasks", "set_id", "shingles"]).filter(pa.array(wanted))

    def check(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        shingles = table["shingles"].combine_chunks()
        ids = table["set_id"].to_numpy()
        at = shingles.offsets.to_numpy().astype(np.int64)
        hashes = shingles.values.to_numpy().view(np.uint64)
        return pa.table({"a": ids, "b": linked_sets(ids, hashes, at, percent)})

    def with_set(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches, 0):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets_of(batch)[2])],
                                             ["text", "set_id"])

    def shingles_of(chosen: DataFrame, then: Step = lambda sets: sets,
                    schema: str = "root bigint, tasks int, set_id bigint, shingles array<bigint>"
                    ) -> DataFrame:
        few = chosen.count() <= BROADCAST_ROWS
        columns = ["text", "root", "tasks", "set_id"]
        found = rows.join(F.broadcast(chosen) if few else chosen, "id").select(columns)
        unnamed = chosen.where("id IS NULL").drop("id")
        if not unnamed.isEmpty():  # sets that only rows without an id have
            texts = rows.where("id IS NULL").select("text").mapInArrow(
                with_set, "text string, set_id bigint")
            found = found.union(texts.join(F.broadcast(unnamed) if few else unnamed, "set_id")
                                .dropDuplicates(["set_id"]).select(columns))
        return found.mapInArrow(lambda batches: then(read_again(batches)), schema)

    large, bits = members.where("tasks > 1"), SKETCH_BITS
    while not large.isEmpty():
        sketches = stored(shingles_of(large, parity_sketches(bits),
                                      "set_id bigint, n bigint, sketch binary")
                          .dropDuplicates(["set_id"]), "similarity")
        parted = connected_components(_near_ties(shared, sketches, percent))
        smaller = _with_tasks(large.drop("tasks", "root").join(
            parted, F.col("set_id") == F.col("node")).drop("node"))
        members = members.join(large.select("root").distinct(), "root", "left_anti").unionByName(
            smaller)
        long = smaller.where("tasks > 1").groupBy("root").agg(
            F.sum(F.when(F.col("n") > bits, F.col("n"))).alias("long"), F.sum("n").alias("all"))
        large = smaller.join(long.where("2 * long > all"), "root", "left_semi")
        bits *= SKETCH_GROWTH
    texts = shingles_of(members)
    # A group over the size of a task is cut in parts, and every two parts meet in a task.
    part = F.pmod(F.xxhash64("set_id"), F.col("tasks")).cast("int")
    dealt = (texts.withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)))
             .withColumn("one", F.least("part", "other"))
             .withColumn("two", F.greatest("part", "other")))
    links = dealt.groupBy("root", "one", "two").applyInArrow(check, "a bigint, b bigint")
    groups = connected_components(links)

    firsts = (indexed.where("set_id != 0").groupBy("set_id").agg(F.min("id").alias("first"))
              .join(groups, F.col("set_id") == F.col("node"), "left")
              .select("set_id", "first", F.coalesce("root", "set_id").alias("root")))
    least = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    named = firsts.join(least, "root").select("set_id", "component_id")
    return (indexed.join(named, "set_id", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component_id", "id").alias("component_id"), "set_id"))
