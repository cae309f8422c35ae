"""Token ids of a corpus in compact files, in the order of the documents' ids."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from repopulse.llm.hashed import text_groups
from repopulse.session import ship_code

WORD_BPE_FILE = "word_bpe_49k.json"
#: Bits of each id in a 64-bit word, by the selector in the word's upper 4 bits.
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64)
PER_WORD = np.append(60 // WIDTHS.astype(np.int64), 1)
#: Selector of a word that holds the place of an id of over 60 bits in the block's list of those.
ESCAPE = len(WIDTHS)
#: Ids from which a block is full; a longer text is a block of its own.
BLOCK_IDS = 1 << 16
#: Pieces of text whose ids a worker keeps at most, and their longest length.
PIECES_KEPT, PIECE_LENGTH = 1_000_000, 64
#: New words that the tokenizer's model gets at once.
WORDS_AT_ONCE = 1000
#: Latin letters; the punctuation after one shares no ids with it.
LETTERS = r"A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{FF}"
_WORD = re.compile("[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+")

BLOCKS = ("file bigint, start bigint, n_ids bigint, doc_ids array<{kind}>, ends array<int>, "
          "first_words array<int>, words binary, large binary")


def pack_ids(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Simple-8b words of ``ids``, the first word of each text, and the ids of over 60 bits.

    ``ends`` has the number of ids up to the end of each text. Every text begins with a word of
    its own, so it can be read alone. A word takes as many of the next ids as fit with one width
    for all; where a text ends, the rest of its last word repeats what follows.
    """
    need = np.searchsorted(np.uint64(1) << WIDTHS, ids, "right").astype(np.uint8)
    widest = {1: np.append(need, np.zeros(64, np.uint8))}  # over the next 1, 2, 4, ... ids
    for size in (1, 2, 4, 8, 16):
        widest[2 * size] = np.maximum(widest[size], np.append(widest[size][size:],
                                                              np.zeros(size, np.uint8)))
    chosen = np.full(len(ids), ESCAPE, np.uint8)
    for selector in range(len(WIDTHS) - 1, -1, -1):
        n = int(PER_WORD[selector])
        size = 1 << n.bit_length() - 1
        over = np.maximum(widest[size][:len(ids)], widest[size][n - size:][:len(ids)])
        chosen[over <= selector] = selector
    steps, begins, first_words, at = PER_WORD[chosen].tolist(), [], [], 0
    for end in ends.tolist():
        first_words.append(len(begins))
        while at < end:
            begins.append(at)
            at += steps[at]
        at = end
    begins = np.array(begins, np.int64)
    selectors = chosen[begins]
    words = selectors.astype(np.uint64) << np.uint64(60)
    padded = np.append(ids, np.zeros(64, np.uint64))
    for selector in np.unique(selectors[selectors != ESCAPE]).tolist():
        rows = np.flatnonzero(selectors == selector)
        for k in range(PER_WORD[selector]):
            words[rows] |= padded[begins[rows] + k] << np.uint64(k) * WIDTHS[selector]
    escaped = np.flatnonzero(selectors == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return words, np.array(first_words, np.int32), ids[begins[escaped]]


def unpack_ids(words: np.ndarray, ends: np.ndarray, first_words: np.ndarray, large: np.ndarray
               ) -> np.ndarray:
    """The ids that ``pack_ids`` made these words of, all words of a selector at a time."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    before = np.cumsum(PER_WORD[selectors]) - PER_WORD[selectors]
    texts = np.diff(np.append(first_words, len(words)))
    filled = np.flatnonzero(texts)
    starts = np.append(0, ends[:-1])[filled] - before[first_words[filled]]
    begins = before + np.repeat(starts, texts[filled])
    ids = np.zeros((int(ends[-1]) if len(ends) else 0) + 64, np.uint64)
    for selector in np.unique(selectors).tolist():
        rows = np.flatnonzero(selectors == selector)
        if selector == ESCAPE:
            ids[begins[rows]] = large[(words[rows] & np.uint64((1 << 60) - 1)).astype(np.int64)]
            continue
        width = WIDTHS[selector]
        for k in range(PER_WORD[selector]):
            ids[begins[rows] + k] = (words[rows] >> np.uint64(k) * width
                                     & (np.uint64(1) << width) - np.uint64(1))
    return ids[:-64]


class PieceIds(dict):
    """Ids of the pieces of text between spaces, as little-endian unsigned 32-bit integers.

    For byte-level tokenizers that drop white space and the case of letters and keep runs of
    letters whole, so that a text's ids are those of its pieces in a row. Words that are new in a
    batch of texts go to the tokenizer's model together, without its rules for other text.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.words = Tokenizer(self.tokenizer.model)
        self.words.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        special = "'" + "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.marks = re.escape("".join(c for c in string.punctuation if c not in special))

    def __missing__(self, piece: str) -> bytes:
        return np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, pieces: list[str]) -> None:
        """Keep the ids of these new pieces, but for very long ones."""
        pieces = [piece for piece in pieces if len(piece) <= PIECE_LENGTH]
        words = {piece: piece.lower() for piece in pieces if _WORD.fullmatch(piece)}
        new = list(set(words.values()) - self.keys())
        for at in range(0, len(new), WORDS_AT_ONCE):
            some = new[at:at + WORDS_AT_ONCE]
            found = self.words.encode(" ".join(some), add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
            ends = 4 * np.searchsorted(np.array(found.word_ids), np.arange(len(some) + 1))
            ends = ends.tolist()
            self.update(zip(some, map(ids.__getitem__, map(slice, ends, ends[1:])), strict=True))
        self.update([(piece, self[words.get(piece, piece)]) for piece in pieces])

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids before each text and after the last."""
        texts = texts.cast(pa.large_string()).fill_null("")
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(
            texts, f"([{LETTERS}])([{self.marks}])", r"\1 \2"))
        pieces = split.flatten().dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self) >= PIECES_KEPT:
            self.clear()
        self._learn([piece for piece in distinct if piece not in self])
        found = [self[piece] for piece in distinct]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begins, codes = np.cumsum(sizes) - sizes, pieces.indices.to_numpy()
        before = np.append(0, np.cumsum(sizes[codes]))
        places = np.repeat(begins[codes] - before[:-1], sizes[codes]) + np.arange(before[-1])
        offsets = split.offsets.to_numpy()
        return np.frombuffer(b"".join(found), "<u4")[places], before[offsets - offsets[0]]


@lru_cache(maxsize=1)
def piece_ids(path: str) -> PieceIds:
    """One table for each file and Python worker."""
    return PieceIds(path)


def write_token_files(docs: DataFrame, path: str, end_id: int = 2, id_col: str = "doc_id",
                      text_col: str = "text", tokenizer: str | None = None) -> None:
    """Write the ids of every text and ``end_id`` after each to new files in ``path``.

    Documents are dealt by ranges of their ids, and every task writes its range in order: file
    after file, the ids are those of all documents in ascending order (rows without an id first,
    equal ids by text). A row of a file is a block of whole documents: ``file``, ``start`` (ids
    in the file before it), ``n_ids``, ``doc_ids``, ``ends`` (ids up to each document's end),
    ``first_words`` (where each document begins in ``words``), ``words`` (little-endian 64-bit
    words, see ``pack_ids``) and ``large``. A null or empty text is a lone ``end_id``. Repeated
    rows are written each; other columns are left out.
    """
    ship_code(docs.sparkSession)
    file = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE_FILE)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    end = np.array([end_id], "<u4")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number = piece_ids(file), TaskContext.get().partitionId()
        docs, texts, start, held = [], [], 0, 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate([part for ids in texts for part in (ids, end)]).astype(np.uint64)
            ends = np.cumsum([len(ids) + 1 for ids in texts])
            words, first_words, large = pack_ids(ids, ends)
            return pa.RecordBatch.from_arrays([
                pa.array([number]), pa.array([start]), pa.array([len(ids)]),
                pa.array([docs], pa.list_(kind)), pa.array([ends], pa.list_(pa.int32())),
                pa.array([first_words], pa.list_(pa.int32())),
                pa.array([words.astype("<u8").tobytes()]), pa.array([large.astype("<u8").tobytes()])],
                ["file", "start", "n_ids", "doc_ids", "ends", "first_words", "words", "large"])

        kind = pa.int64()
        for batch in text_groups(batches, 1):
            kind = batch.schema.field(0).type
            ids, ends = known.of(batch.column(1))
            for k, doc in enumerate(batch.column(0).to_pylist()):
                docs.append(doc)
                texts.append(ids[ends[k]:ends[k + 1]])
                held += len(texts[-1]) + 1
                if held >= BLOCK_IDS:
                    yield block()
                    start, held = start + held, 0
                    docs.clear()
                    texts.clear()
        if docs:
            yield block()

    schema = BLOCKS.format(kind=rows.schema["id"].dataType.simpleString())
    (rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(write, schema)
     .write.parquet(path))


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """The documents of ``write_token_files``: ``id_col``, start, n_tokens, ids.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned 32-bit
    integers.
    """
    ship_code(spark)
    blocks = spark.read.parquet(path)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (blocks.groupBy("file").agg(F.sum("n_ids").alias("n"))  # one row for each file
             .select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                start, docs, ends, first_words, words, large = (c[k] for c in batch.columns)
                ends = ends.values.to_numpy()
                ids = unpack_ids(np.frombuffer(words.as_py(), "<u8"), ends,
                                 first_words.values.to_numpy(), np.frombuffer(large.as_py(), "<u8"))
                begins = np.append(0, ends[:-1])
                yield pa.RecordBatch.from_arrays([
                    docs.values, pa.array(start.as_py() + begins), pa.array(
                        (ends - begins).astype(np.int64)),
                    pa.Array.from_buffers(pa.binary(), len(ends), [
                        None, pa.py_buffer(np.append(0, 4 * ends).astype(np.int32)),
                        pa.py_buffer(ids.astype("<u4"))])], ["id", "start", "n_tokens", "ids"])

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return (blocks.join(F.broadcast(files), "file")
            .select((F.col("start") + F.col("before")).alias("start"), "doc_ids", "ends",
                    "first_words", "words", "large")
            .mapInArrow(read, f"id {kind}, start bigint, n_tokens bigint, ids binary")
            .withColumnRenamed("id", id_col))
