"""Weighted draws: the same rows as scoring and sorting everything in plain Python."""

import collections
import hashlib
import math
import random
import zlib

from corpus import ALNUM, LOWER, documents, texts

from anemo.llm import resampling


def _buckets(text):
    return [zlib.crc32(w.encode()) % 500 for w in ALNUM.findall((text or "").translate(LOWER))]


def _plain(rows, target, percent, min_words):
    corpus = collections.Counter(b for _, t in rows for b in _buckets(t))
    wanted = collections.Counter(b for t in target for b in _buckets(t))
    size, aim = sum(corpus.values()) + 500, sum(wanted.values()) + 500
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * size / ((corpus[b] + 1) * aim))) for b in range(500)}
    scored = {}
    for i, text in rows:
        found = _buckets(text)
        chance = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        scored[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((chance + 0.5) / 2**32))))
    able = sorted((i for i in scored if scored[i][0] >= min_words), key=lambda i: (-scored[i][2], i))
    ranks = {i: n for n, i in enumerate(able[:len(able) * percent // 100], 1)}
    return {i: (*scored[i], ranks.get(i)) for i in scored}


def test_draws_what_sorting_all_scores_draws(spark):
    rows, target = texts(), [t for _, t in texts(8)[:5]] + [None, ""]
    for percent, min_words in ((10, 5), (50, 0), (100, 20), (0, 5), (10, 10**6)):
        got = resampling.resample(documents(spark, rows).repartition(7), documents(spark, list(enumerate(target))), percent, min_words,
                                  buckets=500, seed=7).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == _plain(rows, target, percent, min_words)


def test_cutoff_is_exact_among_ties(spark):
    rng = random.Random(4)
    keys = [(rng.choice([1, 2, 2, 2, 9]), -i // 3, -i) for i in range(400)]
    table = spark.createDataFrame(keys, "score long, by_id long, by_row long").repartition(9)
    for wanted in (1, 2, 37, 200, 399):
        cutoff = resampling.find_cutoff(table, wanted)
        assert sum(k > cutoff for k in keys) == wanted
    assert resampling.find_cutoff(table, 400) is None


def test_odd_rows(spark):
    rows = [(None, "a b c"), (1, None), (2, ""), (3, "x y z"), (3, "x y z"), (3, "x y z")]
    got = resampling.resample(documents(spark, rows), documents(spark, []), 50, 1).collect()
    assert len(got) == 6 and sorted(r.rank for r in got if r.rank) == [1]
    assert all(r.score is None for r in got if r.doc_id is None)
    assert resampling.resample(documents(spark, []), documents(spark, [])).count() == 0


def test_longer_runs_are_features_too(spark):
    counts = resampling.bucket_counts(documents(spark, [(1, "b a b a"), (2, "a")]), 97, 2)
    want = collections.Counter(zlib.crc32(f) % 97 for f in [b"b", b"a", b"b", b"a", b"b a", b"a b", b"b a", b"a"])
    assert {b: n for b, n in enumerate(counts) if n} == want
