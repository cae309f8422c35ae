"""The tree of conversations against one grown turn by turn."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from repopulse.llm.conversation_trie import conversation_trie, end_digests


def plain_trie(conversations):
    """{beginning: (least id, conversations, children, leaves, saved words, ids that end there)}"""
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, ids in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(ids) - 1) * len(path[-1][1].split()) if path else 0
    return sorted((ids[0], len(path), members[path[:-1]][0] if path else -1, len(ids),
                   children[path], leaves[path], saved[path],
                   ",".join(str(c) for c in ids if len(conversations[c]) == len(path)))
                  for path, ids in members.items())


def tree_of(spark, rows, ids=None):
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, "
                                  "node int").repartition(3)
    known = ids and spark.createDataFrame([(i,) for i in ids], "conv_id bigint")
    trie = conversation_trie(turns, known)
    digests = {bytes(r["node"]): r["sha256"] for r in end_digests(trie.ends).collect()}
    return sorted((r["conv_id"], r["depth"], -1 if r["parent_conv_id"] is None else
                   r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"],
                   r["saved_tokens"], digests.get(bytes(r["node"]))) for r in trie.nodes.collect())


def hashed(rows):
    return [(*r[:-1], hashlib.sha256(r[-1].encode()).hexdigest() if r[-1] else None) for r in rows]


def test_equals_plain_tree_over_several_shards(spark):
    # Conversations made up for the test: few different turns, so that many begin alike.
    pick = random.Random(2)
    said = [("user", "hello there"), ("user", ""), ("bot", "hello there"), ("bot", "a b c")]
    conversations = {i * 411: pick.choices(said, (6, 1, 2, 2), k=pick.randint(1, 6))
                     for i in range(60)}
    conversations |= {i: said[:3] for i in range(5000, 5040)}  # copies
    rows = [(c, t, role, text, 0) for c, turns in conversations.items()
            for t, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    conversations |= {7: [], 9000: []}
    assert tree_of(spark, rows, [7, 9000, 411]) == hashed(plain_trie(conversations))


def test_odd_turns(spark):
    # Turns made up for the test: nulls, a turn without number, a long conversation, no id.
    rows = [(1, 2, None, "b", 0), (1, None, "u", None, 0), (2, 0, "u", "", 0), (2, 1, "", "b", 0),
            (None, 1, "u", "x", 0), *[(3, k, "u", "again", 0) for k in range(3000)]]
    conversations = {1: [("u", ""), ("", "b")], 2: [("u", ""), ("", "b")], 3: [("u", "again")] * 3000}
    got = tree_of(spark, rows)
    assert len(got) == 3003 and got[0][:7] == (1, 0, -1, 3, 2, 2, 1)
    assert got[:3] == hashed(plain_trie({c: conversations[c] for c in (1, 2)} | {3: conversations[3][:1]})
                             )[:3]


def test_no_conversations(spark):
    assert tree_of(spark, []) == []


@pytest.mark.parametrize("ids", [[4], [4, 4]])
def test_only_conversations_without_turns(spark, ids):
    assert tree_of(spark, [], ids)[0][:7] == (4, 0, -1, 1, 0, 1, 0)
