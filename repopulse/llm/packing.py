"""Packing documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm.tokens import slices, text_encoder, tokenizer_path
from repopulse.session import ship_code

#: Document ends that wait for a window together, at most 2 KB of ids for each 512 tokens.
WAITING = 4096


def fullest_window(counts: dict[int, int], capacity: int) -> Counter:
    """How many pieces of each length fill a window of ``capacity`` with the least slack.

    The longest piece that waits is always taken. Bit s of ``sums`` says that some choice of
    the other lengths adds up to s; counts are taken in blocks of 1, 2, 4, ..., and the blocks
    that made the best sum are traced back.
    """
    longest = max(counts)
    room = capacity - longest
    sums, blocks = 1, []
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        block = 1
        while left > 0 and not sums >> room & 1:
            take = min(block, left)
            blocks.append((length, take, sums))
            sums |= sums << length * take & (2 << room) - 1
            left -= take
            block *= 2
        if sums >> room & 1:
            break
    rest, chosen = sums.bit_length() - 1, Counter({longest: 1})
    for length, take, before in reversed(blocks):
        if not before >> rest & 1:
            chosen[length] += take
            rest -= length * take
    return chosen


def pack_lengths(waiting: dict[int, list], capacity: int, keep: int) -> Iterator[list]:
    """Windows of pieces taken out of ``waiting`` (length -> pieces) until ``keep`` are left."""
    left = sum(map(len, waiting.values()))
    while left > keep:
        chosen = fullest_window({n: len(p) for n, p in waiting.items()}, capacity)
        for _ in range(min(len(waiting[n]) // k for n, k in chosen.items())):
            yield [waiting[n].pop() for n, k in chosen.items() for _ in range(k)]
            left -= chosen.total()
        for n in chosen:
            if not waiting[n]:
                del waiting[n]


def pack_sequences(docs: DataFrame, capacity: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text",
                   tokenizer: str | None = None) -> DataFrame:
    """Every token of every text, and ``end_id`` after each text, in sequences of ``capacity``.

    Long texts first give whole sequences of their own. What is left of each text waits with
    others of the same partition, and the set of lengths with the least slack fills the next
    sequence. At the end of a partition, a sequence that isn't full is cut into sequences of
    power-of-two lengths, which need no padding. Nothing is shuffled, and a task holds at most
    ``WAITING`` remainders, so memory doesn't grow with the input. A task that runs again
    gives the same sequences.

    A null or empty text is a lone ``end_id``; repeated rows are packed each; other columns
    are left out. One row for each piece: ``id_col``, start (the text's ids before it), length,
    doc_tokens, sequence_id, offset (in its sequence), ids (little-endian unsigned 32 bit).
    """
    ship_code(docs.sparkSession)
    path = tokenizer_path(tokenizer)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path)
        sequence = TaskContext.get().partitionId() << 33
        waiting: dict[int, list] = defaultdict(list)
        out: list[tuple] = []

        def place(pieces: list) -> None:
            nonlocal sequence
            offset = 0
            for doc, start, ids, total in pieces:
                out.append((doc, start, len(ids), total, sequence, offset, ids.tobytes()))
                offset += len(ids)
            sequence += 1

        def written() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True)) or [()] * 7
            out.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in slices(batches):
            types[0] = batch.schema.field(0).type
            for doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = np.append(encoder.ids(text or ""), np.uint32(end_id)).astype("<u4")
                whole = len(ids) // capacity * capacity
                for start in range(0, whole, capacity):
                    place([(doc, start, ids[start:start + capacity], len(ids))])
                if whole < len(ids):
                    waiting[len(ids) - whole].append((doc, whole, ids[whole:].copy(), len(ids)))
            if sum(map(len, waiting.values())) >= WAITING:
                for pieces in pack_lengths(waiting, capacity, WAITING // 2):
                    place(pieces)
            yield written()
        for pieces in pack_lengths(waiting, capacity, 0):
            for part in without_padding(pieces, capacity):
                place(part)
        if out:
            yield written()

    names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    types = [pa.int64(), *[pa.int64()] * 5, pa.binary()]
    return rows.mapInArrow(pack, f"id {kind.simpleString()}, start bigint, length bigint, "
                           "doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
                           ).withColumnRenamed("id", id_col)


def without_padding(pieces: list, capacity: int) -> Iterator[list]:
    """``pieces`` as one full sequence, or cut into sequences of power-of-two lengths."""
    left = sum(len(ids) for _, _, ids, _ in pieces)
    room = left if left == capacity else 1 << left.bit_length() - 1
    part = []
    for doc, start, ids, total in pieces:
        while len(ids):
            part.append((doc, start, ids[:room], total))
            taken = len(part[-1][2])
            start, ids, room, left = start + taken, ids[taken:], room - taken, left - taken
            if not room:
                yield part
                part, room = [], 1 << left.bit_length() - 1 if left else 0
