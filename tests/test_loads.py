"""Loads: what is stored and set aside, positions, ids and replays."""

import os

from pyspark.sql import functions as F

import python_rules as R
from anemo.plans import load, topic_reports
from anemo.sources.tables import Tables
from compare import assert_same_rows, rows_of


def _expected_outcomes(tables):
    return {(m.topic, m.partition, m.offset): R.message_outcome(m.value)[0]
            for m in tables.topic_messages.collect()}


def test_load_stores_and_sets_aside_every_message(spark, odd, scratch):
    tables = Tables(spark, odd)
    want = _expected_outcomes(tables)
    stored = load.load_topic_to_table(spark, odd, target=scratch)
    rejects = spark.read.parquet(os.path.join(scratch, "rejects"))
    got = {(r.topic, r.partition, r.offset): "stored" for r in stored.collect()}
    for r in rejects.collect():
        assert r.stage == "load"
        got[(r.topic, r.partition, r.offset)] = r.reject_reason
    assert got == want
    assert stored.count() == len([o for o in want.values() if o == "stored"])


def test_route_rejects_keeps_payload_bytes(spark, small):
    tables = Tables(spark, small)
    values = {(m.partition, m.offset): m.value for m in tables.topic_messages.collect()}
    for r in load.route_rejects(spark, small).collect():
        assert r.payload == values[(r.partition, r.offset)]


def test_load_audit_accounts_for_every_record(spark, odd):
    tables = Tables(spark, odd)
    audit = {(r.stage, r.outcome): r.records for r in topic_reports.load_audit(spark, odd).collect()}
    assert sum(v for (s, _), v in audit.items() if s == "load") == tables.topic_messages.count()
    assert sum(v for (s, _), v in audit.items() if s == "publish") == tables.turbine_log.count()
    lines = [R.line_status(l.line)[0] for l in tables.turbine_log.collect()]
    assert audit.get(("publish", "blank"), 0) == lines.count("blank")
    assert audit.get(("publish", "invalid_json"), 0) == lines.count("invalid_json")


def _positions(commits, group):
    best = {}
    for c in commits:
        if c.group_id != group:
            continue
        k = (c.topic, c.partition)
        cand = (c.committed_at, c.committed_offset)
        if k not in best or cand > best[k]:
            best[k] = cand
    return {k: v[1] for k, v in best.items()}


def test_resume_reads_only_after_committed_positions(spark, odd, scratch):
    tables = Tables(spark, odd)
    pos = _positions(tables.committed_offsets.collect(), "readings-loader")
    want = {(m.topic, m.partition, m.offset) for m in tables.topic_messages.collect()
            if ((m.topic, m.partition) not in pos or m.offset >= pos[(m.topic, m.partition)])
            and R.message_outcome(m.value)[0] == "stored"}
    got = load.resume_load_from_committed(spark, odd, target=scratch)
    assert {(r.topic, r.partition, r.offset) for r in got.collect()} == want
    commits = spark.read.parquet(os.path.join(scratch, "commits")).collect()
    assert all(c.group_id == "readings-loader" for c in commits)


def test_replay_safe_load_stores_each_position_once(spark, small, scratch):
    got = load.replay_safe_load(spark, small, target=scratch)
    again = load.replay_safe_load(spark, small, target=scratch)
    assert got.count() == again.count() == got.select("topic", "partition", "offset").distinct().count()
    assert_same_rows(rows_of(again), rows_of(load.topic_readings(spark, small)), {3, 4, 5, 6, 7, 8, 9, 10, 11,
                                                                                    12, 13, 14, 15})


def test_append_with_row_ids_continues_without_gaps(spark, small, scratch):
    tables = Tables(spark, small)
    top = tables.stored_readings.agg(F.max("id")).first()[0]
    first = load.append_with_row_ids(spark, small, target=scratch).collect()
    n = len(first)
    assert sorted(r.id for r in first) == list(range(top + 1, top + n + 1))
    second = load.append_with_row_ids(spark, small, target=scratch).collect()
    assert sorted((r.id, r.offset) for r in second) == sorted((r.id, r.offset) for r in first)


def test_state_is_the_latest_candidate_of_each_turbine(spark, small, scratch):
    tables = Tables(spark, small)
    candidates = [((r.timestamp, 0, r.id, 0), r) for r in tables.stored_readings.collect() if r.timestamp]
    candidates += [((r.timestamp, 1, r.offset, r.partition), r) for r in load.topic_readings(spark, small).collect() if r.timestamp]
    best = {}
    for rank, row in candidates:
        if row.turbine_id is not None and (row.turbine_id not in best or rank > best[row.turbine_id][0]):
            best[row.turbine_id] = rank, row
    got = load.upsert_turbine_state(spark, small, target=scratch).collect()
    measures = tables.spec.measure_columns
    assert {r.turbine_id: (r.timestamp, r.source, r.ref, *(repr(r[c]) for c in measures)) for r in got} == {
        t: (rank[0], ("table", "topic")[rank[1]], rank[2], *(repr(row[c]) for c in measures)) for t, (rank, row) in best.items()}


def test_upsert_state_is_idempotent(spark, small, scratch):
    once = rows_of(load.upsert_turbine_state(spark, small, target=scratch))
    twice = rows_of(load.upsert_turbine_state(spark, small, target=scratch))
    assert_same_rows(twice, once, set(range(4, 16)))
    assert len({r[0] for r in once}) == len(once)
