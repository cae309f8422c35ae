"""Finding license notices in documents."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm.hashed import mix, text_groups, word_hashes
from repopulse.llm.notices import NOTICES
from repopulse.session import ship_code

SHINGLE = 5
#: Chance at most that a notice isn't retrieved from a window that has enough of it.
MISSED = 1e-5


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; the order of the words counts."""
    n = len(words) - size + 1
    return mix(sum(words[k:n + k] * np.uint64(2 * k + 3) for k in range(size))) if n > 0 else (
        np.zeros(0, np.uint64))


class Minima:
    """Templates by the least hash of their shingles in one band."""

    def __init__(self, shingles: dict[int, np.ndarray], seed: np.uint64):
        self.templates: dict[int, list[int]] = {}
        for i, wanted in shingles.items():
            self.templates.setdefault(int(mix(wanted ^ seed).min()), []).append(i)
        self.values = np.array(list(self.templates), np.uint64)
        self.maybe = np.zeros(4096, bool)
        self.maybe[self.values & np.uint64(4095)] = True

    def among(self, low: np.ndarray) -> list[tuple[int, int]]:
        """(template, window) for the windows with the minima ``low``."""
        windows = np.flatnonzero(self.maybe[low & np.uint64(4095)])
        windows = windows[np.isin(low[windows], self.values)]
        return [(i, w) for w in windows.tolist() for i in self.templates[int(low[w])]]


class Templates:
    """Shingles of the notices, and the windows to look for them in.

    A notice of fewer than SHINGLE words is one shingle of its own length.
    """

    def __init__(self, notices: list[tuple[str, str]], least: float):
        self.least, self.names = least, [name for name, _ in notices]
        words, at = word_hashes(pa.array([text for _, text in notices], pa.string()), plain=True)
        self.shingles, alike = [], {}
        for i, (a, b) in enumerate(zip(at, at[1:])):
            size = int(min(SHINGLE, b - a))
            self.shingles.append(np.unique(_shingles(words[a:b], size)) if size else words[:0])
            if size:
                step = 1 << (len(self.shingles[i]) - 1).bit_length()
                alike.setdefault(size, {}).setdefault(step, {})[i] = self.shingles[i]
        self.bands = {}
        for size, steps in alike.items():
            needed = {step: self._bands(step, group) for step, group in steps.items()}
            seeds = mix(np.arange(1, max(needed.values()) + 1, dtype=np.uint64))
            self.bands[size] = [
                (seed, {step: Minima(group, seed) for step, group in steps.items()
                        if band < needed[step]}) for band, seed in enumerate(seeds)]

    def _bands(self, step: int, group: dict[int, np.ndarray]) -> int:
        """Bands of one minimum each, so that at most MISSED of the notices are missed.

        A band agrees with the chance of the similarity of window and notice, which is least for
        the shortest notices of a step with no more than ``least`` of them in the window.
        """
        if step == 1:
            return 1
        sizes = np.array([len(wanted) for wanted in group.values()])
        there = np.maximum(np.ceil(self.least * sizes), 1)
        similar = (there / (2 * step + sizes - there)).min()
        return math.ceil(math.log(MISSED) / math.log(1 - similar))

    def found(self, words: np.ndarray, at: np.ndarray) -> list[set[str]]:
        """Names of the notices in each text.

        Windows of two steps begin at every step, and a notice is at most a step long, so each
        lies in one. A single shingle is its own window.
        """
        found: list[set[str]] = [set() for _ in at[1:]]
        for size, bands in self.bands.items():
            shingles, near = _shingles(words, size), set()
            for seed, steps in bands if len(shingles) else ():
                low, step = mix(shingles ^ seed), 1
                while True:
                    if step in steps:
                        window = np.minimum(low, np.append(low[1:], low[-1])) if step > 1 else low
                        near.update((i, w * step, (w + (2 if step > 1 else 1)) * step)
                                    for i, w in steps[step].among(window))
                    if step >= max(steps):
                        break
                    low = np.minimum.reduceat(low, np.arange(0, len(low), 2))
                    step *= 2
            for i, start, end in near:
                self._verify(words, at, found, i, size, start, end)
        return [{name for name in names if not any(x.startswith(f"{name}-") for x in names)}
                for names in found]

    def _verify(self, words, at, found, i, size, start, end) -> None:
        """Exact share of the notice's shingles within the window, text by text."""
        wanted, text = self.shingles[i], int(np.searchsorted(at, start, "right")) - 1
        while text < len(found) and at[text] < end:
            a, b = max(start, at[text]), min(end + size - 1, at[text + 1])
            if b > a and self.names[i] not in found[text] and np.isin(
                    wanted, _shingles(words[a:b], size)).sum() >= self.least * len(wanted):
                found[text].add(self.names[i])
            text += 1


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None,
                  least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licenses that each document names, one row for each row of ``docs``.

    MinHash bands over overlapping windows of the whole text retrieve notices (``MISSED``); one
    counts if ``least`` of its 5-word shingles stand in the window, checked exactly. Case and
    punctuation don't matter, and shorter notices must be there in full. A name without version
    or variant, such as GPL, is left out where a fuller one, such as GPL-3.0, is found. One scan,
    no shuffle. Null and empty texts name none; repeated rows each get a row. Columns:
    ``id_col``, licenses (sorted), n_licenses.
    """
    ship_code(docs.sparkSession)
    templates = Templates(NOTICES if notices is None else notices, least)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches, 1):
            found = templates.found(*word_hashes(batch.column(1), plain=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([sorted(f) for f in found], pa.list_(pa.string()))],
                ["id", "licenses"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(scan, f"id {kind}, licenses array<string>")
            .select(F.col("id").alias(id_col), "licenses",
                    F.size("licenses").cast("bigint").alias("n_licenses")))
