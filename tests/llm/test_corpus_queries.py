"""The columns that the corpus queries return, against plain versions on texts made up here."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from repopulse.llm import queries
from repopulse.session import run_folder

PASSAGE = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
# Addresses, numbers and cards below are made up for the test.
TEXTS = [None, "", "one", f"Before. {PASSAGE.upper()}, after", f"{PASSAGE} {PASSAGE}", "word " * 1500,
         "é🙂 write to a.b@mail.example.org or 10.0.0.1, not 10.0.0.999",
         "card 4111 1111 1111 1111 or 4111 1111 1111 1112, call +49 (30) 1234-5678 or +1 23",
         "a@b x@y.z@w.example 1.2.3.4.5.6.7.8", "one"]
PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
           lambda found: all(int(part) <= 255 for part in found.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda found: 13 <= len(digits(found)) <= 19 and luhn(found)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: 9 <= len(digits(found)) <= 15),
}


def digits(text):
    return [int(c) for c in text if c.isdigit()]


def luhn(text):
    back = digits(text)[::-1]
    return (sum(back[::2]) + sum(sum(divmod(2 * d, 10)) for d in back[1::2])) % 10 == 0


def sha(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark):
    path = run_folder(spark, "test_corpus_queries")
    rows = [(i, t, "en", "src") for i, t in enumerate(TEXTS)]
    (spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
     .write.parquet(f"{path}/documents.parquet"))
    (spark.createDataFrame([(10, PASSAGE), (9, PASSAGE + " mu"), (3, "one"), (4, None)],
                           "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet"))
    return path


def rows_of(query, spark, folder):
    return sorted(query(spark, folder).collect(), key=lambda r: r["doc_id"])


def test_benchmark_items(spark, folder):
    got = rows_of(queries.benchmark_contamination, spark, folder)
    items = {2: ["3"], 3: ["10", "9"], 4: ["10", "9"], 9: ["3"]}
    hit = {2: 1, 3: 11, 4: 22, 9: 1}
    assert [(r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) for r in got] == [
        (hit.get(i, 0), len(items.get(i, [])), sha(items.get(i, [])), i in hit)
        for i in range(len(TEXTS))]


def test_personal_data_places(spark, folder):
    for text, row in zip(TEXTS, rows_of(queries.personal_data, spark, folder), strict=True):
        spans, counts = [], []
        for kind, (pattern, holds) in PATTERNS.items():
            found = [m for m in re.finditer(pattern, text or "") if holds(m[0])]
            spans += [f"{kind}:{m.start()}:{m.end()}" for m in found]
            counts.append(len(found))
        assert [row[f"n_{kind}"] for kind in PATTERNS] == counts
        assert row["base_sha256"] == sha(spans)
        assert set(spans) <= set(row["spans"].split(","))


def test_tokens_and_their_checksums(spark, folder):
    byte_bpe, word_bpe = (Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
                          for name in ("byte_bpe_50k.json", "word_bpe_49k.json"))
    crc = lambda ids: zlib.crc32(np.array(ids, "<u4").tobytes())
    ids = [byte_bpe.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    counts = rows_of(queries.token_counts, spark, folder)
    assert [(r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in counts] == [
        (len((t or "").encode()), len(x), len(x) > 1024) for t, x in zip(TEXTS, ids)]
    for piece in queries.packed_sequences(spark, folder).collect():
        whole = [*ids[piece["doc_id"]], 1]
        part = whole[piece["start"]:piece["start"] + piece["length"]]
        assert (piece["ids_crc32"], piece["doc_tokens"]) == (crc(part), len(whole))
    start = 0
    for text, row in zip(TEXTS, rows_of(queries.token_files, spark, folder), strict=True):
        whole = [*word_bpe.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(whole), crc(whole))
        start += len(whole)


def test_documents_held_out_of_the_language_model(spark, folder):
    got = rows_of(queries.language_scores, spark, folder)
    assert [r["held_out"] for r in got] == [
        zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(TEXTS))]
