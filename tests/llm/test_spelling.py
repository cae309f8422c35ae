"""Spelling variants against comparing every two words."""

import random
from collections import Counter

import numpy as np

from repopulse.llm.spelling import pivots, spelling_variants


def apart_by_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts, ratio):
    near = {w: [o for o in counts if apart_by_one(w, o)] for w in counts}
    best = {w: min(near[w], key=lambda o: (-counts[o], o), default=None) for w in counts}
    form = {w: b if b and counts[b] >= ratio * counts[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_equals_comparing_all_words(spark):
    # Words made up for the test: few letters, so that many are one letter apart; repeated grams.
    pick = random.Random(4)
    words = {"".join(pick.choices("aabcdé", k=pick.randint(7, 9))) for _ in range(150)}
    words |= {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "abababab", "babababa", "ababababa", "z" * 500,
              "z" * 501}
    for word in sorted(words)[:100]:
        at = pick.randrange(len(word))
        words |= {word[:at] + word[at + 1:], word[:at] + "x" + word[at:], word[:at] + "é" + word[at + 1:]}
    spoken = [w for w in sorted(words) for _ in range(pick.choice([1, 2, 3, 20, 250]))]
    pick.shuffle(spoken)
    texts = [" ".join(spoken[k::40]).replace("b", "B") for k in range(40)]
    rows = [(t, 1) for t in (*texts, None, "", "short words", "lone'wordthatisseenonce")]
    counts = {w: n for w, n in Counter(spoken).items() if len(w) >= 7 and n >= 2}
    got = spelling_variants(spark.createDataFrame(rows, "text string, word int").repartition(5))
    want = plain_variants(counts, 10)
    assert {tuple(r) for r in got.collect()} == want
    assert len({root for _, form, root, *_ in want if form and root != form}) > 3


def test_pivots_are_disjoint_and_cheapest():
    ranks = np.random.default_rng(1).permuted(np.tile(np.arange(9), (200, 1)), axis=1)
    prefix, last, pair = pivots(ranks, ranks.astype(float))
    assert (last == 2).all() and (prefix.sum(axis=1) == 3).all()
    for row, (a, b) in zip(ranks, pair):
        places = [i for i in range(9) if row[i] <= 2]
        assert b - a >= 2 and row[a] + row[b] == min(
            row[i] + row[j] for i in places for j in places if j - i >= 2)


def test_no_words(spark):
    empty = spark.createDataFrame([], "text string")
    assert spelling_variants(empty).collect() == []
