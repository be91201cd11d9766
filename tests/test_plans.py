"""Plan checks: the stateless load path has no Python, no shuffle and one parse per payload."""

import re

import pytest

from anemo.operators.classify import classify_lines, classify_messages, load_rejects, stored_readings
from anemo.operators.joins import measured
from anemo.plans import table_reports, topic_reports
from anemo.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _checks(plan: str):
    assert "EvalPython" not in plan
    # Only the optional spreading of few-split scans may shuffle.
    exchanges = [l for l in plan.splitlines() if "Exchange" in l]
    assert all("RoundRobinPartitioning" in l for l in exchanges), exchanges


def test_load_path_is_narrow_and_parses_once(spark, small):
    tables = Tables(spark, small)
    classified = classify_messages(tables.read("topic_messages"), tables.spec)
    for df in (stored_readings(classified, tables.spec), load_rejects(classified)):
        plan = _plan(df)
        _checks(plan)
        # One parse for objects, one for other values, each under a CASE on the first character.
        assert len(re.findall(r"from_json\(", plan)) == 2, plan


def test_publish_path_is_narrow(spark, small):
    plan = _plan(classify_lines(Tables(spark, small).read("turbine_log")).filter("publish_outcome = 'published'"))
    _checks(plan)
    assert len(re.findall(r"from_json\(", plan)) == 2, plan


@pytest.fixture()
def large_tables(spark):
    """As if no table were small by Spark's own estimate."""
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for name in names:
        spark.conf.set(name, "-1")
    yield
    for name in names:
        spark.conf.unset(name)


@pytest.mark.parametrize("job", [table_reports.gear_temp_zscore_anomalies, table_reports.dedupe_readings,
                                 topic_reports.duplicate_payloads])
def test_rows_stay_in_place_when_what_they_are_joined_with_is_small(spark, small, large_tables, job):
    plan = _plan(job(spark, small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_what_is_not_small_is_not_broadcast(spark, large_tables):
    rows = spark.range(100)
    assert "BroadcastHashJoin" in _plan(rows.join(measured(spark.range(10)), "id"))
    assert "BroadcastHashJoin" not in _plan(rows.join(measured(spark.range(10), max_bytes=10), "id"))
