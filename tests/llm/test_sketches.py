"""Sketches: exact for short texts, close for long ones, and the same however a text's parts are merged."""

import random

from corpus import WORD, documents, texts
from pyspark.sql import functions as F

from anemo.llm import sketches


def _shingles(text):
    words = WORD.findall(text or "")
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def test_short_texts_are_compared_exactly(spark):
    rows = [(i, t) for i, t in texts() if len(_shingles(t)) <= 60]
    docs = sketches.fingerprint_documents(documents(spark, rows)).select("doc_id", "sketch")
    other = docs.select(F.col("doc_id").alias("other"), F.col("sketch").alias("its"))
    mine, its = F.col("sketch"), F.col("its")
    pairs = docs.crossJoin(other).select("doc_id", "other", sketches.resemblance(mine, its).alias("same"),
                                         sketches.containment(mine, its).alias("inside"), sketches.distinct_shingles(mine).alias("n"))
    known = {i: _shingles(t) for i, t in rows}
    for r in pairs.collect():
        a, b = known[r.doc_id], known[r.other]
        assert r.n == len(a)
        assert abs(r.same - (len(a & b) / len(a | b) if a | b else 1)) < 1e-9
        assert abs(r.inside - (len(a & b) / len(a) if a else 1)) < 1e-9


def test_long_texts_are_estimated_closely(spark):
    rng = random.Random(2)
    words = [f"w{rng.random()}" for _ in range(30_000)]
    rows = [(1, " ".join(words[:20_000])), (2, " ".join(words[10_000:])), (3, " ".join(words[:5_000]))]
    got = {r.doc_id: r.sketch for r in sketches.fingerprint_documents(documents(spark, rows), size=512).collect()}
    table = spark.createDataFrame([(got[1], got[2], got[3])], "a array<long>, b array<long>, c array<long>")
    a, b, c = (F.col(x) for x in "abc")
    r = table.select(sketches.resemblance(a, b, 512), sketches.containment(c, a, 512), sketches.containment(a, c, 512),
                     sketches.distinct_shingles(a, 512)).first()
    assert abs(r[0] - 1 / 3) < 0.08 and r[1] > 0.8 and abs(r[2] - 0.25) < 0.08 and abs(r[3] / 19_996 - 1) < 0.15


def test_merged_parts_have_the_sketch_of_the_whole(spark):
    lines = [(i % 3, f"made up line number {i % 40} of part {i % 3} which goes on for some words {i % 40}") for i in range(300)]
    parts = sketches.fingerprint_documents(documents(spark, lines + [(9, None)]), 16).select("doc_id", "sketch")
    merged = {r.doc_id: r.sketch for r in sketches.merge_sketches(parts, ["doc_id"], size=16).collect()}
    held = {}
    for r in parts.collect():
        held.setdefault(r.doc_id, set()).update(r.sketch)
    assert merged == {i: sorted(h)[:16] for i, h in held.items()} and merged[9] == []


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "one"), (6, "a " * 100_000)]
    got = {r.doc_id: r for r in sketches.fingerprint_documents(documents(spark, rows)).select(
        "doc_id", "sketch", sketches.as_text(F.col("sketch")).alias("shown"), "shard").collect()}
    assert got[1].sketch == got[2].sketch == got[3].sketch == [] and got[1].shown == ""
    assert got[4].shown == got[5].shown != "" and len(got[6].sketch) == 1 and got[1].shard == "clash"
    assert sketches.fingerprint_documents(documents(spark, [])).count() == 0
