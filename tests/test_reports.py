"""Reports over loaded readings and the log, against brute-force Python over the same rows."""

import collections
import datetime as dt
import json
import math
import os

import pytest

import python_rules as R
from anemo.plans import table_reports, topic_reports, load
from anemo.sources.tables import Tables


def _loaded(tables):
    """(message, typed row) for every message the loader stores."""
    out = []
    for m in tables.topic_messages.collect():
        outcome, row = R.message_outcome(m.value)
        if outcome == "stored":
            out.append((m, row))
    return out


@pytest.fixture(scope="module")
def loaded(spark, odd):
    return _loaded(Tables(spark, odd))


def _utc(ts):
    return ts if ts.tzinfo is None else ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_top_turbines(spark, odd, loaded):
    counts = collections.Counter(r["turbine_id"] for _, r in loaded if r["turbine_id"] is not None)
    total = sum(counts.values())
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = topic_reports.top_turbines_by_readings(spark, odd).orderBy("rank").collect()
    assert [(r.turbine_id, r.readings) for r in got] == want
    assert [r.rank for r in got] == list(range(1, len(want) + 1))
    assert all(abs(r.share - r.readings / total) < 1e-12 for r in got)


def test_label_variants(spark, odd, loaded):
    counts = collections.Counter(r["turbine_id"] for _, r in loaded if r["turbine_id"] is not None)
    canon = collections.defaultdict(set)
    for label in counts:
        canon[label.strip().lower()].add(label)
    want = {(l, c, counts[l]) for c, labels in canon.items() if len(labels) > 1 for l in labels}
    got = {(r.turbine_id, r.canonical, r.readings) for r in topic_reports.turbine_label_variants(spark, odd).collect()}
    assert got == want


def test_reporting_intervals(spark, odd, loaded):
    times = collections.defaultdict(list)
    for _, r in loaded:
        if r["turbine_id"] is not None and r["timestamp"] is not None:
            times[r["turbine_id"]].append(r["timestamp"])
    got = {r.turbine_id: r for r in topic_reports.reporting_interval_stats(spark, odd).collect()}
    assert set(got) == set(times)
    for t, ts in times.items():
        d = sorted(set(ts))
        gaps = [(b - a).total_seconds() for a, b in zip(d, d[1:])]
        g = got[t]
        assert (g.readings, g.distinct_times, g.intervals) == (len(ts), len(d), len(d) - 1)
        if gaps:
            assert g.min_interval == min(gaps) and g.max_interval == max(gaps)
            assert abs(g.avg_interval - sum(gaps) / len(gaps)) < 1e-6
        else:
            assert g.min_interval is None and g.avg_interval is None


def test_publish_delay_and_late_rows(spark, odd, loaded):
    delayed = {(m.topic, m.partition, m.offset) for m, r in loaded if r["timestamp"] is not None
               and (_utc(m.timestamp) - r["timestamp"]).total_seconds() > 3600}
    got = {(r.topic, r.partition, r.offset) for r in topic_reports.publish_delay_report(spark, odd).collect()}
    assert got == delayed
    by_part = collections.defaultdict(list)
    for m, r in loaded:
        if r["timestamp"] is not None:
            by_part[(m.topic, m.partition)].append((m.offset, r["timestamp"]))
    late = set()
    for (topic, part), rows in by_part.items():
        seen = None
        for off, ts in sorted(rows):
            if seen is not None and (seen - ts).total_seconds() > 3600:
                late.add((topic, part, off))
            seen = ts if seen is None else max(seen, ts)
    got = {(r.topic, r.partition, r.offset) for r in topic_reports.watermark_late_rows(spark, odd).collect()}
    assert got == late


def test_reading_freshness(spark, odd, loaded):
    newest = max(_utc(m.timestamp) for m in Tables(spark, odd).topic_messages.collect())
    per = collections.defaultdict(list)
    for m, r in loaded:
        if r["turbine_id"] is not None:
            per[r["turbine_id"]].append((m, r))
    got = {r.turbine_id: r for r in topic_reports.reading_freshness(spark, odd).collect()}
    assert set(got) == set(per)
    for t, rows in per.items():
        last_pub = max(_utc(m.timestamp) for m, _ in rows)
        readings = [r["timestamp"] for _, r in rows if r["timestamp"] is not None]
        assert got[t].messages == len(rows)
        assert got[t].last_published == last_pub
        assert got[t].last_reading == (max(readings) if readings else None)
        assert got[t].silent_seconds == (newest - last_pub).total_seconds()


def test_approx_distinct_turbines(spark, odd, loaded):
    per = collections.defaultdict(list)
    for _, r in loaded:
        if r["turbine_id"] is not None and r["timestamp"] is not None:
            per[r["timestamp"].replace(minute=0, second=0, microsecond=0)].append(r["turbine_id"])
    got = {r.hour_start: r for r in topic_reports.approx_distinct_turbines_per_hour(spark, odd).collect()}
    assert set(got) == set(per)
    for h, labels in per.items():
        exact = len(set(labels))
        assert got[h].readings == len(labels)
        assert abs(got[h].approx_turbines - exact) <= 0.05 * exact


def test_reject_rate_by_hour(spark, odd):
    tables = Tables(spark, odd)
    counts = collections.Counter()
    totals = collections.Counter()
    for m in tables.topic_messages.collect():
        hour = _utc(m.timestamp).replace(minute=0, second=0, microsecond=0)
        outcome, _ = R.message_outcome(m.value)
        totals[(m.topic, m.partition, hour)] += 1
        if outcome != "stored":
            counts[(m.topic, m.partition, hour, outcome)] += 1
    got = {(r.topic, r.partition, r.hour_start, r.reject_reason): r for r in
           topic_reports.reject_rate_by_hour(spark, odd).collect()}
    assert set(got) == set(counts)
    for k, n in counts.items():
        assert got[k].rejects == n and abs(got[k].share - n / totals[k[:3]]) < 1e-12


def test_schema_drift(spark, odd):
    tables = Tables(spark, odd)
    seen = collections.Counter()
    for m in tables.topic_messages.collect():
        if m.value is None:
            continue
        try:
            obj = json.loads(bytes(m.value).decode("utf-8"), object_pairs_hook=lambda p: [k for k, _ in p])
        except (UnicodeDecodeError, ValueError):
            continue
        if isinstance(obj, list) and (not obj or all(isinstance(k, str) for k in obj)) and \
                bytes(m.value).decode("utf-8").strip(" \t\n\r").startswith("{"):
            seen.update(set(obj))
    got = {r.key_name: r for r in topic_reports.schema_drift_report(spark, odd).collect()}
    assert {k: r.messages for k, r in got.items()} == dict(seen)
    lower = {k.lower(): k for k in R.WIRE_KEYS}
    for k, r in got.items():
        assert r.known == (k in R.WIRE_KEYS)
        assert r.case_variant_of == (None if r.known else lower.get(k.lower()))


def test_iterative_outlier_trim(spark, odd):
    values = collections.defaultdict(list)
    for r in Tables(spark, odd).stored_readings.collect():
        if r.turbine_id is not None and r.power is not None and math.isfinite(r.power):
            values[r.turbine_id].append(r.power)
    got = {r.turbine_id: r for r in table_reports.iterative_outlier_trim(spark, odd).collect()}
    assert set(got) == set(values)
    for t, vs in values.items():
        rounds = 0
        while True:
            n = len(vs)
            mean = sum(vs) / n
            std = math.sqrt(sum((v - mean) ** 2 for v in vs) / n)
            kept = [v for v in vs if abs(v - mean) <= 3 * std]
            if len(kept) == n:
                break
            vs, rounds = kept, rounds + 1
        assert (got[t].rounds, got[t].kept) == (rounds, len(vs))
        assert math.isclose(got[t].mean_power, mean, rel_tol=1e-9)


def test_quantiles_within_rank_bound(spark, odd):
    values = collections.defaultdict(list)
    for r in Tables(spark, odd).stored_readings.collect():
        if r.turbine_id is not None and r.power is not None and math.isfinite(r.power):
            values[r.turbine_id].append(r.power)
    for r in table_reports.approx_power_quantiles(spark, odd).collect():
        vs = sorted(values[r.turbine_id])
        n = len(vs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and any(lo <= k <= hi for k in ranks)


def test_sample_is_stable_and_within_bound(spark, odd):
    a = {r.id for r in table_reports.sample_readings_by_turbine(spark, odd).collect()}
    b = {r.id for r in table_reports.sample_readings_by_turbine(spark, odd).collect()}
    assert a == b
    per = collections.Counter(r.turbine_id for r in Tables(spark, odd).stored_readings.collect()
                              if r.turbine_id is not None)
    kept = collections.Counter(r.turbine_id for r in table_reports.sample_readings_by_turbine(spark, odd).collect())
    for t, n in per.items():
        assert abs(kept[t] - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1


def test_load_time_range_selects_by_publish_time(spark, odd, scratch):
    lo, hi = dt.datetime(2026, 2, 3), dt.datetime(2026, 2, 4)
    want = {(m.topic, m.partition, m.offset) for m, _ in _loaded(Tables(spark, odd)) if lo <= _utc(m.timestamp) < hi}
    got = {(r.topic, r.partition, r.offset) for r in load.load_time_range(spark, odd, target=scratch).collect()}
    assert got == want


def test_archive_rerun_adds_nothing(spark, odd, scratch):
    path = scratch + "/archive"
    topic_reports.archive_topic_raw(spark, odd, archive=path)
    out = topic_reports.archive_topic_raw(spark, odd, archive=path)
    assert out.groupBy().sum("messages").first()[0] == Tables(spark, odd).topic_messages.count()


def test_bad_value_report(spark, odd):
    want = collections.Counter()
    for m in Tables(spark, odd).topic_messages.collect():
        outcome, _ = R.message_outcome(m.value)
        if outcome not in ("bad_number", "bad_timestamp"):
            continue
        obj = json.loads(bytes(m.value).decode("utf-8"))
        for key, col in zip(R.WIRE_KEYS, R.COLUMNS):
            v = obj.get(key)
            text = v if isinstance(v, str) or v is None else json.dumps(v, separators=(",", ":"))
            if outcome == "bad_number" and col not in ("turbine_id", "timestamp") and not R._measure(v)[0]:
                want[("bad_number", key, text)] += 1
            if outcome == "bad_timestamp" and col == "timestamp":
                want[("bad_timestamp", key, text)] += 1
    got = {(r.reject_reason, r.wire_key, r.raw_value): r.messages
           for r in topic_reports.bad_value_report(spark, odd).collect()}
    assert got == dict(want)


def test_copies_with_nan_zero_and_null_swaps(spark, scratch):
    """Copies compare NaN equal to NaN and -0.0 to 0.0; rows whose nulls sit in other columns differ."""
    from anemo.schema import FieldSpec, stored_schema

    spec = FieldSpec.default()
    schema = stored_schema(spec)
    base = {c: None for c in schema.fieldNames()}
    ts = dt.datetime(2026, 1, 20, 12, 0, 0)

    def row(i, **values):
        r = dict(base, id=i, turbine_id="Turbine_1", timestamp=ts)
        r.update(values)
        return tuple(r[c] for c in schema.fieldNames())

    # Made-up rows for the test.
    rows = [row(1, power=float("nan")), row(2, power=float("nan")), row(3, power=0.0), row(4, power=-0.0),
            row(5, power=5.0), row(6, wind_speed=5.0), row(7, power=5.0)]
    path = os.path.join(scratch, "stored_readings.parquet")
    spark.createDataFrame(rows, schema).write.parquet(path)
    got = {(r.id, r.first_id, r.copies) for r in table_reports.duplicate_readings_report(spark, scratch).collect()}
    assert got == {(2, 1, 2), (4, 3, 2), (7, 5, 2)}
    kept = {r.id: r.power for r in table_reports.dedupe_readings(spark, scratch).collect()}
    assert set(kept) == {1, 3, 5, 6}


@pytest.mark.parametrize("micros", [60_000_000, 900_000_000, 86_400_000_000])
def test_ordered_scans_do_not_depend_on_bucket_width(spark, odd, micros):
    from compare import assert_same_rows, rows_of

    for job in (table_reports.reading_gaps, table_reports.turbine_activity_sessions,
                table_reports.rolling_power_last_10):
        assert_same_rows(rows_of(job(spark, odd, bucket_micros=micros)), rows_of(job(spark, odd)), {3, 4})
