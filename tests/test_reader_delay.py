"""Commit delays, reader lag and hourly summaries against plain searches over small and odd tables."""

import collections
import datetime as dt
import math

import pytest

from anemo.plans import power_summaries, reader_delay, topic_reports
from anemo.sources.tables import Tables


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_first_covering_commit_and_lag(spark, folder, monkeypatch):
    monkeypatch.setattr(reader_delay, "BUCKET", 5)
    tables = Tables(spark, folder)
    commits = collections.defaultdict(list)
    for r in tables.committed_offsets.collect():
        commits[r.group_id, r.topic, r.partition].append((r.committed_offset, r.committed_at))
    groups = {g for g, _, _ in commits}
    messages = tables.topic_messages.select("topic", "partition", "offset", "timestamp").collect()
    want, unread = collections.Counter(), collections.Counter()
    for m in messages:
        for g in groups:
            mine = commits[g, m.topic, m.partition]
            at = min((t for o, t in mine if o > m.offset), default=None)
            want[g, m.topic, m.partition, m.offset, m.timestamp, at, at and (at - m.timestamp).total_seconds()] += 1
            position = max(mine, key=lambda c: (c[1], c[0]))[0] if mine else None
            unread[g, m.topic, m.partition, position] += position is None or m.offset >= position
    assert collections.Counter(tuple(r) for r in reader_delay.commit_delay_per_message(spark, folder).collect()) == want
    lag = {(r.group_id, r.topic, r.partition, r.position): r.lag_messages for r in topic_reports.consumer_lag(spark, folder).collect()}
    assert lag == dict(unread)


def test_spans_answered_from_summaries_stay_within_their_error(spark, folder):
    held = collections.defaultdict(list)
    for r in Tables(spark, folder).stored_readings.select("turbine_id", "timestamp", "power").collect():
        if r.turbine_id is not None and r.timestamp is not None:
            day = r.timestamp.replace(hour=0, minute=0, second=0, microsecond=0)
            for span in (("day", day), ("week", day - dt.timedelta(days=day.weekday())), ("all", None)):
                held[span].append((r.turbine_id, r.power))
    got = {(r.span, r.span_start): r for r in power_summaries.power_quantiles_any_span(spark, folder).collect()}
    assert got.keys() == held.keys()
    for span, rows in held.items():
        power = sorted(p for _, p in rows if p is not None and math.isfinite(p))
        labels = len({t for t, _ in rows})
        r = got[span]
        assert (r.readings, r.power_values) == (len(rows), len(power))
        assert math.floor(labels * 0.95) <= r.approx_turbines <= math.ceil(labels * 1.05)
        for name, q in power_summaries.QUANTILES.items():
            if power:
                ranks = [i for i, p in enumerate(power, 1) if p == r[name]]
                n = len(power)
                assert ranks and ranks[-1] >= math.floor(q * n - 0.02 * n) and ranks[0] <= math.ceil(q * n + 0.02 * n)
            else:
                assert r[name] is None
