"""Shared beginnings of conversations, as a tree of turns."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm.stored import stored
from repopulse.session import ship_code

#: Lower bits of an id that tell the conversations of a shard apart; SPAN is the size of bitsets.
SHARD_BITS = 12
SPAN = 1 << SHARD_BITS
_PRIME, _BASE = (1 << 127) - 1, 0x9E3779B97F4A7C15F39CC0605CEDC835
_WORD = r"[^\x20\x09-\x0D]+"

PARTS = ("shard bigint, place int, size int, up int, node binary, depth bigint, first bigint, "
         "n bigint, words bigint, read bigint, ends array<bigint>")
_PART_TYPES = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.int64(), pa.int64(),
               pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]


class Trie(NamedTuple):
    """``nodes``: node, depth, conv_id, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens. ``ends``: node, shard, ids (conversations that end there, ascending; those of a
    lower shard come first)."""

    nodes: DataFrame
    ends: DataFrame


def _bits(members: int) -> Iterator[int]:
    while members:
        low = members & -members
        yield low.bit_length() - 1
        members ^= low


def shard_trie(shard: int, known: np.ndarray, of: np.ndarray, keys: np.ndarray, words: np.ndarray
               ) -> list[tuple]:
    """The nodes of one shard's conversations, parents first, as rows of PARTS.

    ``known`` are the bits of all conversations; ``of``, ``keys`` and ``words`` have a row for
    each turn, in order. The index maps each (position, turn) to the bitset of the conversations
    that have it. From a node's bitset, the first conversation left names the next turn, whose
    posting cuts the child out, until none is left.
    """
    begins = np.searchsorted(of, np.arange(SPAN + 1))
    position = np.arange(len(of)) - begins[of]
    turns = np.column_stack([position.astype(np.uint64), keys])
    values, slot = np.unique(turns, axis=0, return_inverse=True)
    slot = slot.reshape(-1).tolist()
    postings = [0] * len(values)
    for bit, s in zip(of.tolist(), slot, strict=True):
        postings[s] |= 1 << bit
    weight = np.zeros(len(values), np.int64)
    weight[slot] = words
    weight, keys, begins = weight.tolist(), values[:, 1:].tolist(), begins.tolist()
    ended: Counter = Counter()
    for bit in known.tolist():
        ended[begins[bit + 1] - begins[bit]] |= 1 << bit

    nodes, stack = [], [(0, -1, 1, sum(1 << b for b in known.tolist()), 0)]
    while stack:
        depth, up, path, members, n_words = stack.pop()
        ends, place = members & ended.get(depth, 0), len(nodes)
        first = shard * SPAN + (members & -members).bit_length() - 1
        n = members.bit_count()
        nodes.append([shard, place, 1, up, path.to_bytes(16), depth, first, n, n_words, n * n_words,
                      [shard * SPAN + b for b in _bits(ends)]])
        rest = members ^ ends
        while rest:
            s = slot[begins[(rest & -rest).bit_length() - 1] + depth]
            child = rest & postings[s]
            rest ^= child
            high, low = keys[s]
            stack.append((depth + 1, place, (path * _BASE + (high << 64 | low) + 1) % _PRIME, child,
                          weight[s]))
    for node in reversed(nodes[1:]):
        above = nodes[node[3]]
        above[2] += node[2]
        above[9] += node[9]
    return nodes


def _grow(table: pa.Table) -> pa.Table:
    """Nodes of a shard from its turns; see ``conversation_trie``."""
    ids, turn, high, low, words = (table[c].combine_chunks() for c in (
        "id", "turn", "high", "low", "words"))
    bits = ids.to_numpy() % SPAN
    there = words.is_valid().to_numpy(False)
    number, missing = turn.fill_null(0).to_numpy(), turn.is_null().to_numpy(False)
    high, low = (k.fill_null(0).to_numpy().view(np.uint64) for k in (high, low))
    order = np.lexsort((low, high, number, ~missing, bits))
    order = order[there[order]]
    nodes = shard_trie(int(ids[0].as_py()) // SPAN, np.unique(bits), bits[order],
                       np.column_stack([high, low])[order],
                       words.fill_null(0).to_numpy()[order])
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*nodes), _PART_TYPES)],
                                [c.split()[0] for c in PARTS.split(", ")])


def _add_up(table: pa.Table) -> pa.Table:
    """For each node of a shard, what only the shard with the node's first conversation counts."""
    table = table.combine_chunks().sort_by("place")
    column = lambda c: table[c].to_numpy()
    place, up, size, own = column("place"), column("up"), column("size"), column("own")
    below = lambda x: np.append(0, np.cumsum(x))[place + size] - np.append(0, np.cumsum(x))[place]
    children = np.bincount(up[1:][own[1:]], minlength=len(up))
    above = pa.array(column("conv_id")[up], mask=up < 0)
    return pa.table({
        "node": table["node"], "depth": table["depth"], "conv_id": table["conv_id"],
        "n_convs": table["n_convs"], "parent_conv_id": above, "n_children": children,
        "n_leaves": below(own & column("leaf")),
        "saved": column("read") - below(np.where(own, column("words"), 0))})


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                      text_col: str = "text") -> Trie:
    """The tree of all beginnings that conversations have, with what sharing them would save.

    A node of depth d is a sequence of d turns (role and text) with which some conversation
    begins; the root has none. For each: its conversations and the least id among them
    (``conv_id``), its children, the leaves in its subtree, and ``saved_tokens``, the words that
    need not be read again if every shared turn in the subtree is read once.

    ``SPAN`` consecutive ids make a shard, whose tree comes from bitsets (``shard_trie``). Only
    hashes of turns are shuffled. Equal nodes of several shards are then put together: a node
    belongs to the shard of its first conversation, which alone counts it in the subtrees above.
    So no task has more than a shard, however many conversations begin alike.

    Ids are integers. Turns go by ``turn_col``, null first, ties by a hash; a null role or text
    counts as empty; rows without an id are left out; other columns are ignored.
    ``conversations`` may add ids of conversations without turns.
    """
    ship_code(turns.sparkSession)
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col)]
    rows = turns.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(turn_col).cast("bigint").alias("turn"),
        F.xxhash64(*said).alias("high"), F.xxhash64(F.lit(1), *reversed(said)).alias("low"),
        F.regexp_count(said[1], F.lit(_WORD)).cast("bigint").alias("words"))
    if conversations is not None:
        none = F.lit(None).cast("bigint")
        rows = rows.unionByName(conversations.select(
            F.col(id_col).cast("bigint").alias("id"),
            *[none.alias(c) for c in ("turn", "high", "low", "words")]))
    parts = stored(rows.where("id IS NOT NULL").groupBy(F.shiftright("id", SHARD_BITS))
                   .applyInArrow(_grow, PARTS), "conversation_trie")
    whole = parts.groupBy("node").agg(
        F.min("shard").alias("owner"), F.min("first").alias("conv_id"), F.sum("n").alias("n_convs"),
        (F.sum("n") == F.sum(F.size("ends"))).alias("leaf"))
    known = parts.drop("ends", "first", "n").join(whole, "node").withColumn(
        "own", F.col("shard") == F.col("owner")).drop("owner")
    summed = known.groupBy("shard").applyInArrow(
        _add_up, "node binary, depth bigint, conv_id bigint, n_convs bigint, parent_conv_id bigint, "
        "n_children bigint, n_leaves bigint, saved bigint")
    nodes = summed.groupBy("node", "depth", "conv_id", "n_convs", "parent_conv_id").agg(
        *[F.sum(c).alias(c) for c in ("n_children", "n_leaves")],
        F.sum("saved").alias("saved_tokens"))
    return Trie(nodes, parts.where(F.size("ends") > 0).select(
        "node", "shard", F.col("ends").alias("ids")))


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, sha256) of the comma-joined ids that end at each node of ``Trie.ends``.

    Lists go through the hash piece by piece, so one of any length needs no memory.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, running = None, hashlib.sha256()
        done: list[tuple[bytes, str]] = []
        for batch in batches:
            for node, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if node == last:
                    running.update(b",")
                else:
                    if last is not None:
                        done.append((last, running.hexdigest()))
                    last, running = node, hashlib.sha256()
                running.update(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()),
                                              pa.array([d[1] for d in done], pa.string())],
                                             ["node", "sha256"])
            done.clear()
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()),
                                              pa.array([running.hexdigest()])], ["node", "sha256"])

    return (ends.select("node", "shard", F.array_join(F.col("ids").cast("array<string>"), ",")
                        .alias("text")).repartition("node").sortWithinPartitions("node", "shard")
            .select("node", "text").mapInArrow(digest, "node binary, sha256 string"))
