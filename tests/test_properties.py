"""Generated sightings: the operators agree with a brute-force reading of the rules.

The generated rows are made up; they mix repeated keys, re-delivered copies, null and
'None' descriptions, double spaces, punctuation and non-ASCII letters.
"""

import datetime as dt
import re
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from repopulse.operators import metrics, repo_batch, words
from repopulse.schemas import SIGHTINGS

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
TEXTS = ["a b", "a  b", "", " ", "None", "none", "Fast, tiny lib v2!", "café gem", "x\ty",
         "The the THE", "émoji 🚀 ok", "a - b"]

sighting = st.tuples(
    st.integers(0, 3),                         # batch_id
    st.sampled_from(["Python", "Ruby", "C", "python", "Ruby "]),
    st.sampled_from(["a/x", "b/y", "A/x", "c/z"]),
    st.one_of(st.none(), st.integers(0, 50)),  # stars
    st.one_of(st.none(), st.sampled_from(TEXTS)),
    st.booleans(),                             # delivered twice
)


def brute_force(rows):
    batch_picks = defaultdict(list)
    repo_stars = defaultdict(list)
    repos = defaultdict(set)
    for seq, (batch, lang, repo, stars, desc) in enumerate(rows):
        repos[lang].add(repo)
        if stars is not None:
            repo_stars[(lang, repo)].append(stars)
        if desc is not None and desc != "None":
            batch_picks[(batch, lang, repo)].append((seq, desc))
    counts = Counter()
    for (batch, lang, repo), picks in batch_picks.items():
        text = max(picks)[1]
        if len(picks) > 1:
            text = re.sub(r"[^a-zA-Z ]", "", text)
        for word in text.split(" "):
            counts[(lang, word)] += 1
    means = defaultdict(list)
    for (lang, repo), values in repo_stars.items():
        means[lang].append(sum(values) / len(values))
    average = {lang: sum(v) / len(v) for lang, v in means.items()}
    return ({k: len(v) for k, v in repos.items()}, dict(counts), average)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(sighting, min_size=1, max_size=40), st.integers(1, 5))
def test_operators_match_brute_force(spark, generated, partitions):
    rows, table = [], []
    for seq, (batch, lang, repo, stars, desc, twice) in enumerate(generated):
        row = (seq, batch, T0 + dt.timedelta(seconds=60 * batch + seq), lang, repo, stars, desc, None)
        table.append(row)
        if twice:
            table.append(row)
        rows.append((batch, lang, repo, stars, desc))
    df = spark.createDataFrame(table, SIGHTINGS).repartition(partitions)
    totals, counts, average = brute_force(rows)
    assert {r["language"]: r["total_count"] for r in metrics.total_repos(df).collect()} == totals
    got = {(r["language"], r["word"]): r["word_count"] for r in words.word_counts(df).collect()}
    assert got == counts
    got_avg = {r["language"]: r["average_star"] for r in metrics.average_stars(df).collect()}
    assert got_avg.keys() == average.keys()
    assert all(abs(got_avg[k] - average[k]) < 1e-9 for k in average)
    fused = repo_batch.repo_batch(df)
    assert sum(r["n"] for r in fused.collect()) == len(rows)
