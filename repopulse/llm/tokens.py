"""Token ids and exact token counts of whole texts for byte-level BPE vocabularies."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from repopulse.session import ship_code

BYTE_BPE_FILE = "byte_bpe_50k.json"
#: The split pattern of byte-level BPE vocabularies of this family.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts encoded before their results leave the worker, so that few are held at a time.
TEXTS_AT_ONCE = 256

_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE_FILE)


def _byte_letters() -> dict[str, int]:
    """The byte that each printable letter of a byte-level vocabulary stands for."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """Encodes texts as the tokenizer file says, adding no ids.

    Ids come from a faster library over the same vocabulary; texts that hold one of the
    tokenizer's special strings go to the tokenizer itself, which gives each its own id.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i
                 for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items()
                 if token not in self.special}
        self.bpe = tiktoken.Encoding("bytes", pat_str=PIECES, mergeable_ranks=ranks,
                                     special_tokens={})
        self.sizes = np.zeros(self.tokenizer.get_vocab_size(), np.int32)  # bytes of each id
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]
        for token, i in self.tokenizer.get_vocab().items():
            if token in self.special:
                self.sizes[i] = len(token.encode())

    def ids(self, text: str) -> np.ndarray:
        found = (self.tokenizer.encode(text, add_special_tokens=False).ids
                 if any(s in text for s in self.special) else self.bpe.encode_ordinary(text))
        return np.array(found, "<u4")

    def token_ends(self, text: str) -> np.ndarray:
        """For the first 1, 2, ... tokens, the bytes of text they make up."""
        return np.cumsum(self.sizes[self.ids(text)], dtype=np.int32)

    def tokens_of_prefix(self, text: str, ends: np.ndarray, characters: int) -> int:
        """Exact token count of the first ``characters`` of ``text``, from its stored ends.

        Up to the last space where every encoding starts anew the count is looked up; only
        the unfinished word after it is encoded.
        """
        prefix = text[:characters]
        if any(s in text for s in self.special):
            return len(self.ids(prefix))
        cuts = [m.start() for m in _SAFE_CUT.finditer(prefix)]
        cut = cuts[-1] if cuts else 0
        before = int(np.searchsorted(ends, len(prefix[:cut].encode()), side="right"))
        return before + len(self.ids(prefix[cut:]))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each file and Python worker."""
    return TextEncoder(path)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most TEXTS_AT_ONCE."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def prefix_token_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        tokenizer: str | None = None) -> DataFrame:
    """The exact token count of every prefix of each text, one row for each row of ``docs``.

    ``token_ends[k]`` is the number of bytes that the first k + 1 tokens cover. So the
    text cut to a budget of k tokens ends at ``token_ends[k - 1]``, a cut at b bytes keeps as
    many whole tokens as there are ends up to b, and the last index gives the whole count, all
    without encoding the text again. Each end is the one before plus the next token's bytes.

    A null or empty text has no tokens and an empty array. Repeated rows each get their row;
    other columns of ``docs`` are left out. Columns: ``id_col``, n_bytes, n_tokens, token_ends.
    """
    spark = docs.sparkSession
    ship_code(spark)
    path = tokenizer_path(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path)
        for batch in slices(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            ends = [encoder.token_ends(t) for t in texts]
            offsets = np.cumsum([0, *map(len, ends)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([int(e[-1]) if len(e) else 0 for e in ends], pa.int64()),
                pa.array([len(e) for e in ends], pa.int64()),
                pa.ListArray.from_arrays(offsets, np.concatenate(ends)),
            ], ["id", "n_bytes", "n_tokens", "token_ends"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        count, f"id {kind}, n_bytes bigint, n_tokens bigint, token_ends array<int>"
    ).withColumnRenamed("id", id_col)
