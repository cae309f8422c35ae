"""Grouping misspelt words with the frequent words that they stand for."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm.decontamination import LOWER, UPPER
from repopulse.llm.hashed import mix
from repopulse.llm.stored import stored
from repopulse.session import ship_code

#: Letters of words once A-Z are lower-cased: 90, so there are at most 8,100 bigrams.
LETTERS = r"a-zÀ-ÿ"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_counts(docs: DataFrame, text_col: str, shortest: int) -> DataFrame:
    """(word, n): how often each run of ``shortest`` letters or more stands in all texts."""
    runs = F.regexp_extract_all(F.translate(text_col, UPPER, LOWER),
                                F.lit(f"[{LETTERS}]{{{shortest},}}+"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def pivots(ranks: np.ndarray, cost: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The gram prefix of each word, its last rank, and two disjoint pivots out of the prefix.

    Rows are words of one length, columns the places of their bigrams. The prefix is the three
    rarest bigrams, with all that rank as the third. An edit changes two neighbouring bigrams at
    most, so it spares one of two disjoint ones. The pair of least cost comes from one pass: the
    best first pivot up to each place, and the best second one after it.
    """
    last = np.partition(ranks, 2, axis=1)[:, 2]
    prefix = ranks <= last[:, None]
    cost = np.where(prefix, cost, np.inf)
    best = np.minimum.accumulate(cost, axis=1)
    second = np.argmin(cost[:, 2:] + best[:, :-2], axis=1) + 2
    rows = np.arange(len(ranks))
    first = np.argmax(cost == best[rows, second - 2][:, None], axis=1)
    return prefix, last, np.column_stack([first, second])


def _sides(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word up to the end of each bigram, and from the start of each on."""
    powers = np.multiply.accumulate(np.full(codes.shape[1], _STEP))
    codes = codes.astype(np.uint64)
    heads = np.cumsum(codes * powers, axis=1, dtype=np.uint64)[:, 1:]
    tails = np.cumsum((codes * powers[::-1])[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1][:, :-1]
    return mix(heads), mix(tails + np.uint64(1))


def near_words(words: DataFrame) -> DataFrame:
    """(word, other, other_n) for all words one inserted, deleted or replaced letter apart.

    ``words`` has distinct ``word`` of four letters or more and ``n``. Bigrams are ranked by the
    number of words that have them. Of two near words, one has the lower last prefix rank, and
    one of its pivots is in the other's prefix. That bigram stands either as far from the start
    of both words, after equal letters, or as far from the end, before equal letters. So the
    join key is a pivot with all letters on one side of it, and one of the three lengths that the
    other word may have. The sets of letters, which an edit changes by two at most, and then the
    exact edit distance are checked on what it joins.
    """
    ship_code(words.sparkSession)
    grams = (words.select(F.explode(F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))))
        .alias("gram")).groupBy("gram").count().orderBy("count", "gram").collect())
    rank, count = np.zeros(1 << 16, np.int32), np.zeros(1 << 16)
    for i, (gram, n) in enumerate(grams):
        rank[ord(gram[0]) << 8 | ord(gram[1])] = i
        count[ord(gram[0]) << 8 | ord(gram[1])] = n

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.utf8_length(batch.column(0)).to_numpy()
            for size in np.unique(sizes).tolist():
                chosen = np.flatnonzero(sizes == size)
                group = batch.take(pa.array(chosen))
                codes = np.array(group.column(0).to_pylist(), f"U{size}").view(np.uint32)
                codes = codes.reshape(-1, size)
                gram = codes[:, :-1] << 8 | codes[:, 1:]
                prefix, last, pair = pivots(rank[gram], count[gram])
                pivot = np.zeros(prefix.shape, bool)
                np.put_along_axis(pivot, pair, True, axis=1)
                letters = np.bitwise_or.reduce(np.uint64(1) << (codes & 63).astype(np.uint64), axis=1)
                heads, tails = _sides(codes)
                for side, rest in ((heads, slice(0, -1)), (tails, slice(1, None))):
                    there = np.zeros(prefix.shape, bool)  # where the side isn't the whole word
                    there[:, rest] = prefix[:, rest]
                    row, place = np.nonzero(there)
                    yield pa.RecordBatch.from_arrays([
                        group.column(0).take(pa.array(row)), group.column(1).take(pa.array(row)),
                        pa.array(np.full(len(row), size, np.int32)),
                        pa.array(letters[row].view(np.int64)), pa.array(last[row]),
                        pa.array(pivot[row, place]), pa.array(side[row, place].view(np.int64))],
                        ["word", "n", "size", "letters", "last", "pivot", "key"])

    keys = words.select("word", "n").mapInArrow(
        index, "word string, n bigint, size int, letters bigint, last int, pivot boolean, key bigint")
    keys = stored(keys, "spelling")
    a, b = keys.where("pivot").withColumn("size", F.explode(F.sequence(
        F.col("size") - 1, F.col("size") + 1))).alias("a"), keys.alias("b")
    pairs = (a.join(b, ["key", "size"])
             .where("a.last <= b.last AND bit_count(a.letters ^ b.letters) <= 2")
             .where(F.levenshtein("a.word", "b.word", 1) == 1))
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a.word").alias("word"), F.col("b.word").alias("other"),
                 F.col("b.n").alias("other_n")),
        F.struct(F.col("b.word").alias("word"), F.col("a.word").alias("other"),
                 F.col("a.n").alias("other_n")))).alias("p"))
    return both.select("p.*").distinct()


def spelling_variants(docs: DataFrame, text_col: str = "text", shortest: int = 7, least: int = 2,
                      ratio: int = 10) -> DataFrame:
    """Words of a corpus with the more frequent word that each is probably a misspelling of.

    A word is a run of letters (A-Z lower-cased, and U+00C0 to U+00FF) of ``shortest`` letters
    or more that occurs ``least`` times or more in all texts. Its ``form`` is the most frequent
    word that differs by one inserted, deleted or replaced letter (ties: the first in code-point
    order), if that is at least ``ratio`` times as frequent, else null. ``root`` follows the
    forms to the last one; a word without a form is its own root. Columns: word, form, root, n
    (occurrences), n_near (words one letter apart), form_n.

    Every row of ``docs`` counts, repeated ones too; null and empty texts have no words; other
    columns are ignored.
    """
    words = stored(word_counts(docs, text_col, shortest).where(F.col("n") >= least), "words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"),
        F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    enough = -F.col("best.less") >= ratio * F.col("n")
    formed = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, F.col("best.other")).alias("form"),
        F.when(enough, -F.col("best.less")).alias("form_n")), "forms")
    # Each form is ``ratio`` times as frequent as its word, which bounds the length of a chain.
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(math.log(most, max(ratio, 2)) + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), "roots")
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
