"""Loaded positions as ranges, compared with sets of positions."""

import os
import random

import pytest

from anemo.operators import ranges
from anemo.plans import load
from anemo.sources.ledger import LoadLedger

POSITIONS = "topic string, partition int, offset bigint"


def _set(df):
    return {(r.topic, r.partition, o) for r in df.collect() for o in range(r.start, r.end)}


def test_ranges_hold_what_sets_of_positions_hold(spark, monkeypatch):
    monkeypatch.setattr(ranges, "BUCKET", 4)
    rng = random.Random(6)
    for _ in range(4):
        a, b = ({("t", rng.randint(0, 2), rng.randint(0, 90)) for _ in range(n)} for n in (150, rng.choice([0, 120])))
        left, right = (spark.createDataFrame(sorted(s) + sorted(s)[:9], POSITIONS) for s in (a, b))
        one, two = ranges.position_ranges(left), ranges.position_ranges(right)
        assert _set(one) == a and one.count() == sum((t, p, o - 1) not in a for t, p, o in a)
        assert _set(ranges.union(one, two)) == a | b and _set(ranges.difference(one, two)) == a - b
        assert {tuple(r) for r in ranges.inside(left, two).collect()} == a & b
        assert {tuple(r) for r in ranges.outside(left, two).collect()} == a - b


def test_a_load_that_failed_between_its_tables_is_completed(spark, small, scratch, monkeypatch):
    whole = {tuple(r)[:3] for r in load.load_topic_to_table(spark, small).collect()}
    finish = LoadLedger.finish
    monkeypatch.setattr(LoadLedger, "finish", lambda *_: (_ for _ in ()).throw(OSError("made up: connection lost")))
    with pytest.raises(OSError):
        load.replay_safe_load(spark, small, target=scratch)
    monkeypatch.setattr(LoadLedger, "finish", finish)
    for _ in range(2):
        got = [tuple(r)[:3] for r in load.replay_safe_load(spark, small, target=scratch).collect()]
        assert len(got) == len(set(got)) and set(got) == whole
    assert len(os.listdir(f"{scratch}/loaded/done")) == 2
