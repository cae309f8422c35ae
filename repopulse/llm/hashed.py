"""64-bit hashes of the words and shingles of Arrow text columns, without Python per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once (one longer text is hashed alone); needs about 40 times that.
BYTES_AT_ONCE = 2_000_000
_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[_SPACES] = 0
    return values


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole value; distinct stay distinct."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_groups(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about BYTES_AT_ONCE bytes of text."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + BYTES_AT_ONCE, "right")))
            yield batch.slice(start, end - start)
            start = end


def _plain(data: np.ndarray) -> np.ndarray:
    """Which bytes are no punctuation: neither ASCII's nor U+0080-U+00BF nor U+2000-U+203F."""
    plain = ~_MARKS[data]
    two = np.flatnonzero(data == 0xC2)
    three = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    for places in (two, two + 1, three, three + 1, three + 2):
        plain[places] = False
    return plain


def word_hashes(texts: pa.Array, plain: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words begin.

    Words are runs of other characters than space, tab, line feed, vertical tab, form feed and
    carriage return; A-Z count as a-z. With ``plain``, punctuation separates words too. The second array has one entry more than there are texts.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    word = _plain(data) if plain else ~_SPACES[data]
    edge = np.zeros(len(data) + 1, bool)  # a word ends or begins before this byte
    edge[offsets] = True
    before, after = np.append(False, word), np.append(word, False)
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    sums = np.append(np.uint64(0), np.cumsum(_VALUES[data] * _table(_UP, len(data)),
                                             dtype=np.uint64))
    hashes = (sums[ends] - sums[starts]) * _table(_DOWN, len(data))[starts]
    return mix(hashes), np.searchsorted(starts, offsets)


_VALUES = _byte_values()
_UP = [_MULTIPLIER, _powers(_MULTIPLIER, 1)]
_DOWN = [pow(_MULTIPLIER, -1, 2**64), _powers(1, 1)]


def _table(kept: list, n: int) -> np.ndarray:
    """The first ``n`` powers of a base; the longest table made so far is kept."""
    if len(kept[1]) < n:
        kept[1] = _powers(kept[0], n)
    return kept[1][:n]


def shingle_sets(words: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``size``-word shingles of each text, sorted, and where each text's begin.

    A text with fewer words, but at least one, has its whole sequence as its one shingle.
    """
    counts = np.diff(at)
    of = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - at[:-1][of]
    hashes = np.zeros(len(words), np.uint64)
    for k in range(size):  # words beyond the text's end add nothing
        inside = np.flatnonzero(place + k < counts[of])
        hashes[inside] += words[inside + k] * np.uint64(pow(_MULTIPLIER, k + 1, 2**64))
    keep = place <= np.maximum(counts - size, 0)[of]
    hashes, of = mix(hashes[keep]), of[keep]
    order = np.lexsort((hashes, of))
    hashes, of = hashes[order], of[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])
    hashes, of = hashes[new], of[new]
    return hashes, np.searchsorted(of, np.arange(len(counts) + 1))
