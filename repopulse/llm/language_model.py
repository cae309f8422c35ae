"""Scoring texts with a bigram language model that backs off to single words."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.llm.hashed import mix, text_groups, word_hashes
from repopulse.llm.packed import pack, pack_sorted, unpack, unpack_sorted
from repopulse.llm.stored import stored
from repopulse.session import ship_code

#: Counts up to this are discounted; larger ones are taken as they are.
DISCOUNTED = 5
END, BEGIN = np.uint64(1), np.uint64(2)
#: Tokens in a block of texts, roughly (one longer text is a block of its own).
BLOCK_TOKENS = 2_000_000
#: Tokens whose words and pairs are added up in one task, roughly; copies within a block count once.
PART_TOKENS = 4_000_000
BLOCKS = ("ids array<bigint>, learn array<boolean>, sizes array<bigint>, words binary, "
          "tokens binary, n bigint")
ASKED = "part int, block bigint, kind string, keys binary, amounts binary"
ANSWERS = "part int, block bigint, kind string, amounts binary, model array<bigint>"


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts (id, learn, text): their distinct words, and their tokens as places there.

    Words are 64-bit hashes. Every text ends with one end token.
    """
    def block() -> pa.RecordBatch:
        words, places = np.unique(np.concatenate([*tokens, [BEGIN, END]]), return_inverse=True)
        values = [ids, learn, np.concatenate(sizes), pack_sorted(words), pack(places[:-2]),
                  len(places) - 2]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, [
            pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary(),
            pa.int64()], strict=True)], ["ids", "learn", "sizes", "words", "tokens", "n"])

    ids, learn, sizes, tokens = [], [], [], []
    for batch in text_groups(batches, 2):
        words, at = word_hashes(batch.column(2))
        ids += batch.column(0).to_pylist()
        learn += batch.column(1).to_pylist()
        sizes.append(np.diff(at) + 1)
        tokens.append(np.insert(words, at[1:], END))
        if sum(map(len, tokens)) >= BLOCK_TOKENS:
            yield block()
            ids, learn, sizes, tokens = [], [], [], []
    if ids:
        yield block()


class Block(NamedTuple):
    """A block of texts with its distinct words and word pairs, both in the order of their hashes."""

    words: np.ndarray
    pairs: np.ndarray
    text: np.ndarray  # of each token, and so are the next three
    word: np.ndarray
    before: np.ndarray  # the first word of a text follows a begin token
    pair: np.ndarray
    first: np.ndarray  # a token of each pair

    @classmethod
    def read(cls, row: dict) -> Block:
        words, word = unpack_sorted(row["words"]), unpack(row["tokens"])
        sizes = np.array(row["sizes"])
        before = np.append(0, word[:-1])
        before[np.cumsum(sizes) - sizes] = np.searchsorted(words, BEGIN)
        pairs, first, pair = np.unique(mix(words + np.uint64(3))[before] + words[word],
                                       return_index=True, return_inverse=True)
        return cls(words, pairs, np.repeat(np.arange(len(sizes)), sizes), word, before, pair, first)


def _dealt(block: int, kind: str, keys: np.ndarray, amounts: np.ndarray, parts: int) -> list[tuple]:
    """Rows of ASKED: sorted ``keys`` and a row of ``amounts`` for each, cut in ``parts`` ranges."""
    cuts = np.searchsorted(keys, np.array([(k << 64) // parts for k in range(1, parts)], np.uint64))
    return [(part, block, kind, pack_sorted(k), pack(a.ravel())) for part, (k, a) in enumerate(
        zip(np.split(keys, cuts), np.split(amounts, cuts), strict=True)) if len(k)]


def _table(rows: list[tuple], schema: str) -> pa.Table:
    types = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string(), "binary": pa.binary(),
             "boolean": pa.bool_(), "double": pa.float64(), "array<bigint>": pa.list_(pa.int64())}
    fields = pa.schema([(name, types[t]) for name, t in map(str.split, schema.split(", "))])
    columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)], fields)


def _added_up(asked: list[dict], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The sums of all amounts of each key; where each asked key is among them; which ask is its
    first; and where the keys of each row end."""
    keys = [unpack_sorted(row["keys"]) for row in asked]
    amounts = np.concatenate([unpack(row["amounts"]).reshape(-1, width) for row in asked])
    _, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    sums = np.stack([np.bincount(place, column, len(first)) for column in amounts.T], 1)
    is_first = np.zeros(len(place), bool)
    is_first[first] = True
    return sums.astype(np.int64), place, is_first, np.cumsum([len(k) for k in keys])[:-1]


def count_part(table: pa.Table) -> pa.Table:
    """How often the words and pairs of a part were learned, told to each block that has them.

    The lowest bit of an answer tells one block of each word or pair that it is its first. One
    answer of each kind has a row of the model: tokens and distinct words, or how many pairs
    have each count up to DISCOUNTED + 1.
    """
    out = []
    for kind in ("word", "pair"):
        asked = [row for row in table.to_pylist() if row["kind"] == kind]
        if asked:
            sums, place, first, ends = _added_up(asked, 1)
            sums = sums[:, 0]
            model = ([sums.sum(), np.count_nonzero(sums)] + [0] * (DISCOUNTED + 1) if kind == "word"
                     else [0, 0, *np.bincount(sums[sums <= DISCOUNTED + 1],
                                              minlength=DISCOUNTED + 2)[1:]])
            out += [(row["part"], row["block"], kind, pack(answer), None if k else model)
                    for k, (row, answer) in enumerate(zip(
                        asked, np.split(2 * sums[place] + first, ends), strict=True))]
    return _table(out, ANSWERS)


def _answers(told: list[dict], kind: str) -> np.ndarray:
    rows = sorted((row for row in told if row["kind"] == kind), key=lambda row: row["part"])
    return np.concatenate([unpack(row["amounts"]) for row in rows])


def taken_off(counts: dict[int, int]) -> float:
    """What is taken off a count that has no discount of its own, from 0.1 to 0.9 of a pair."""
    n1, n2 = counts.get(1, 0), counts.get(2, 0)
    return min(max(n1 / (n1 + 2 * n2) if n1 + n2 else 0.5, 0.1), 0.9)


def good_turing(counts: dict[int, int]) -> dict[int, float]:
    """Katz's discount for each count r up to DISCOUNTED, from how many pairs have each count.

    Where the counts of counts are too uneven for a ratio between 0 and 1, ``taken_off`` is
    taken off each count instead.
    """
    n = {r: counts.get(r, 0) for r in range(1, DISCOUNTED + 2)}
    out = {}
    unseen = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1
    for r in range(1, DISCOUNTED + 1):
        ratio = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 0
        d = (ratio - unseen) / (1 - unseen) if unseen < 1 else 0
        out[r] = d if 0 < d < 1 else 1 - taken_off(counts) / r
    return out


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text"
                ) -> DataFrame:
    """The log10 probability of each text under a Katz backoff model of the texts in ``learn``.

    A word pair seen r times has d(r) r / c(before), with Good-Turing discounts d; any other has
    the weight of its first word times the second word's own probability, (c + 1) / (N + V + 1)
    for c of N tokens and V distinct ones. After a word with frequent pairs only, which have no
    discounts, ``taken_off`` comes off each, so that new pairs have a chance there too. The weights
    come from all pairs of the word, so that the probabilities after it add up to exactly one.

    Texts are kept in blocks. Each block asks for the counts of its distinct words and pairs, and
    then for the weights of its words. Tasks that each have a range of the hashes add up what all
    blocks have of them and answer in the order asked. So no table has to fit on one machine, a
    frequent pair is one number in each block, and no text is sent along with its pairs.

    Each row of ``docs`` gives a row, repeated ones too; null and empty texts have the end
    token alone. Columns: ``id_col``, learned, n_tokens, n_known, train_tokens, base_score (by
    single words only), score.
    """
    spark = docs.sparkSession
    ship_code(spark)
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"),
                       F.coalesce(learn, F.lit(False)).alias("learn"),
                       F.col(text_col).cast("string").alias("text"))
    blocks = stored(rows.mapInArrow(text_blocks, BLOCKS)
                    .withColumn("block", F.monotonically_increasing_id()), "text_blocks")
    size = blocks.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    parts = max(ceil(size / PART_TOKENS), spark.sparkContext.defaultParallelism)

    def ask_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                block = Block.read(row)
                learned = np.array(row["learn"])[block.text]
                asked = []
                for kind, keys, of in (("word", block.words, block.word),
                                       ("pair", block.pairs, block.pair)):
                    n = np.bincount(of[learned], minlength=len(keys))
                    asked += _dealt(row["block"], kind, keys, n[:, None], parts)
                yield from _table(asked, ASKED).to_batches()

    counts = stored(blocks.mapInArrow(ask_counts, ASKED).groupBy("part")
                    .applyInArrow(count_part, ANSWERS), "text_counts")
    tokens, distinct, *seen = counts.agg(*[
        F.coalesce(F.sum(F.col("model")[k]), F.lit(0)) for k in range(DISCOUNTED + 3)]).first()
    seen = dict(enumerate(seen, 1))
    lost = np.array([r * (1 - d) for r, d in good_turing(seen).items()])
    rare_off, all_words = taken_off(seen), tokens + distinct + 1

    def ask_weights(texts: pa.Table, told: pa.Table) -> pa.Table:
        """Of the pairs that the block is the first to have, by the word before: their number, the
        sums of their counts and of their second words' c + 1, and how many have each low count."""
        row, told = texts.to_pylist()[0], told.to_pylist()
        block, c, r = Block.read(row), _answers(told, "word") >> 1, _answers(told, "pair")
        own = (r & 1 > 0) & (r > 1)
        r, first = r[own] >> 1, block.first[own]
        before = block.before[first]
        amounts = [np.ones(len(r)), r, c[block.word[first]] + 1,
                   *[r == k for k in range(1, DISCOUNTED + 1)]]
        sums = np.stack([np.bincount(before, a, len(c)) for a in amounts], 1).astype(np.int64)
        return _table(_dealt(row["block"], "weight", block.words, sums, parts), ASKED)

    def weigh_part(table: pa.Table) -> pa.Table:
        asked = table.to_pylist()
        sums, place, _, ends = _added_up(asked, DISCOUNTED + 3)
        n, total, after, low = sums[:, 0], sums[:, 1], sums[:, 2], sums[:, 3:]
        off = np.where((n > 0) & (low.sum(1) == 0), rare_off, 0.0)
        weight = np.where(n > 0, (low @ lost + off * n) / np.maximum(total, 1)
                          / (1 - after / all_words), 1.0)
        # What is taken off is the same for all such words, so a sign tells which they are.
        answers = np.split(np.where(off > 0, -weight, weight)[place], ends)
        return _table([(row["part"], row["block"], "weight", pack(a), None)
                       for row, a in zip(asked, answers, strict=True)], ANSWERS)

    def score(texts: pa.Table, told: pa.Table) -> pa.Table:
        row, told = texts.to_pylist()[0], told.to_pylist()
        block, c, r = Block.read(row), _answers(told, "word") >> 1, _answers(told, "pair") >> 1
        weight = _answers(told, "weight").view(np.float64)
        own = (c + 1) / all_words
        total = c.copy()  # each text that was learned has one begin and one end token
        total[np.searchsorted(block.words, BEGIN)] = c[np.searchsorted(block.words, END)]
        kept = r - np.append(0, np.append(lost, 0))[np.minimum(r, DISCOUNTED + 1)]
        word, before = block.word[block.first], block.before[block.first]
        p = np.where(r > 0, (kept - np.where(weight < 0, rare_off, 0)[before])
                     / np.maximum(total[before], 1), np.abs(weight)[before] * own[word])
        add = lambda x: np.bincount(block.text, x, len(row["ids"]))
        return pa.table([pa.array(row["ids"], pa.int64()), pa.array(row["learn"], pa.bool_()),
                         pa.array(row["sizes"], pa.int64()),
                         pa.array(add(c[block.word] > 0).astype(np.int64)),
                         pa.array(add(np.log10(own)[block.word])),
                         pa.array(add(np.log10(p)[block.pair]))],
                        ["id", "learned", "n_tokens", "n_known", "base_score", "score"])

    def with_answers(told: DataFrame):
        return blocks.groupBy("block").cogroup(told.drop("model").groupBy("block"))

    weights = stored(with_answers(counts).applyInArrow(ask_weights, ASKED).groupBy("part")
                     .applyInArrow(weigh_part, ANSWERS), "text_weights")
    scores = with_answers(counts.union(weights)).applyInArrow(
        score, "id bigint, learned boolean, n_tokens bigint, n_known bigint, base_score double, "
               "score double")
    return scores.select(F.col("id").alias(id_col), "learned", "n_tokens", "n_known",
                         F.lit(tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
