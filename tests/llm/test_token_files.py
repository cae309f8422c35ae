"""Token files: packing round trips, and files against the tokenizer itself."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from repopulse.llm.token_files import (
    WORD_BPE_FILE, PieceIds, pack_ids, read_token_files, unpack_ids, write_token_files,
)
from repopulse.session import run_folder

# Texts made up for the test: odd spaces, special strings, combining marks, one very long.
TEXTS = [None, "", " \n\t ", "Don't stop me\x1cnow", "a\n\nb  c", "<|endoftext|> x<|startoftext|>",
         "é ́e ÉÀ 12ab!?..", "ΑΣ ΣΑΣ İ", "x" * 70_000, "words " * 30_000, "same", "same"]


@pytest.mark.parametrize("bits", [[1], [60], [64], [0, 16], [1, 5, 16, 33, 61, 64]])
def test_packed_ids_come_back(bits):
    random = np.random.default_rng(3)
    for n in (0, 1, 59, 1000):
        ids = random.integers(0, 2**64, n, dtype=np.uint64, endpoint=False)
        shift = np.uint64(64) - random.choice(np.array(bits, np.uint64), n)
        ids = np.where(shift == 64, 0, ids >> np.minimum(shift, np.uint64(63)))
        ends = np.sort(np.append(random.integers(0, n + 1, 7), n))  # some texts without ids
        words, first_words, large = pack_ids(ids, ends)
        assert (unpack_ids(words, ends, first_words, large) == ids).all()
        for k, end in enumerate(ends):  # a text alone, from its first word on
            start = ends[k - 1] if k else 0
            own = words[first_words[k]:first_words[k + 1] if k + 1 < len(ends) else None]
            alone = unpack_ids(own, np.array([end - start]), np.zeros(1, np.int32), large)
            assert (alone[:end - start] == ids[start:end]).all()


def test_small_ids_share_words():
    words, _, _ = pack_ids(np.ones(600, np.uint64), np.array([600]))
    assert len(words) == 10


class Counted:
    """A tokenizer that counts how often it is called."""

    def __init__(self, tokenizer):
        self.tokenizer, self.calls = tokenizer, 0

    def encode(self, *args, **kwargs):
        self.calls += 1
        return self.tokenizer.encode(*args, **kwargs)


def test_new_words_are_encoded_together():
    known = PieceIds(os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE_FILE))
    whole = known.tokenizer
    letters = "abcdefghijklmnop\u00e9"
    words = [a + b + c for a in letters for b in letters for c in letters]
    # Made up for the test: words with capitals, marks and special strings in odd places.
    texts = [" ".join(words), None, ", ".join(w.title() for w in words), "it's IT'S x_y. a\u0301.b",
             "no<|endoftext|>more <|ENDOFTEXT|> end.<|endoftext|>", "\u00c9t\u00e9!? \u0130. \u00df#"]
    known.tokenizer, known.words = Counted(whole), Counted(known.words)
    ids, ends = known.of(pa.array(texts))
    assert known.tokenizer.calls + known.words.calls < 50 < len(words)
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [
        whole.encode(text or "", add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("first", [0, -3])
def test_files_hold_all_ids_in_order(spark, first):
    rows = [(first + i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "no id", 1), (first, "b", 1)]
    docs = spark.createDataFrame(rows[::-1], "doc_id bigint, text string, file int").repartition(4)
    path = run_folder(spark, "token_files")
    write_token_files(docs, path)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE_FILE))
    want, start = [], 0
    for doc, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc, start, len(ids), ids))
        start += len(ids)
    got = [(r["doc_id"], r["start"], r["n_tokens"], np.frombuffer(r["ids"], "<u4").tolist())
           for r in read_token_files(spark, path).orderBy("start").collect()]
    assert got == want


def test_no_documents(spark):
    path = run_folder(spark, "token_files")
    write_token_files(spark.createDataFrame([], "doc_id string, text string"), path)
    assert read_token_files(spark, path).collect() == []
