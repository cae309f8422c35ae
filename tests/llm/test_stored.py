"""What intermediate tables and their shuffles take."""

import time

import numpy as np
import pyarrow as pa

from repopulse.llm.language_model import Block, _dealt, text_blocks
from repopulse.llm.packed import pack, pack_sorted, unpack, unpack_sorted
from repopulse.llm.stored import stored


def test_shuffle_files_go_once_a_table_is_stored(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    names = lambda: {f.getName() for f in (files.getAllFiles().apply(i) for i in range(
        files.getAllFiles().size())) if f.getName().startswith("shuffle_")}
    before = names()
    table = stored(spark.range(1000).repartition(7, "id"), "test")
    for _ in range(50):  # files are removed in the background
        if names() <= before:
            break
        time.sleep(0.1)
    assert names() <= before
    assert table.count() == 1000


def test_packed_numbers_are_the_same_again():
    for values in ([], [0], [-1, 5, 2**63 - 1, -2**63]):
        assert unpack(pack(np.array(values, np.int64))).tolist() == values
    hashes = np.array([0, 3, 3, 2**64 - 1], np.uint64)
    assert unpack_sorted(pack_sorted(hashes)).tolist() == hashes.tolist()


def test_a_word_pair_takes_few_bytes(spark):
    pick = np.random.default_rng(1)
    texts = [" ".join(f"w{k}" for k in pick.integers(0, 5000, 500)) for _ in range(200)]
    rows = pa.RecordBatch.from_arrays([pa.array(range(200)), pa.array([True] * 200), pa.array(texts)],
                                      ["id", "learn", "text"])
    block = Block.read(next(text_blocks(iter([rows]))).to_pylist()[0])
    assert len(block.word) == 200 * 501
    n = np.bincount(block.pair)[:, None]
    asked = _dealt(0, "pair", block.pairs, n, 8)
    assert len(asked) == 8
    assert sum(len(keys) + len(amounts) for *_, keys, amounts in asked) < 8 * len(block.pairs)
