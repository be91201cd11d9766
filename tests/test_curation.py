"""The curated readings table, and retiring readings in several runs."""

import math

import pytest

from anemo.functions.text import PY_WHITESPACE
from anemo.plans import curation, load, table_reports
from anemo.sources.tables import Tables
from compare import assert_same_rows, float_columns, rows_of


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_curated_rows_equal_a_plain_loop(spark, request, folder):
    source = request.getfixturevalue(folder)
    tables = Tables(spark, source)
    measures = tables.spec.measures
    columns = ["turbine_id", "timestamp", *tables.spec.measure_columns]
    stored = rows_of(tables.stored_readings.orderBy("id").select(*columns))
    envelope = tables.topic_messages.selectExpr("topic", "partition", "offset", "timestamp as _at")
    topic = rows_of(load.topic_readings(spark, source).join(envelope, ["topic", "partition", "offset"])
                    .orderBy("_at", "topic", "partition", "offset").select(*columns))
    want = {}
    for turbine, at, *values in stored + topic:
        turbine = (turbine or "").strip(PY_WHITESPACE).lower()
        if turbine and at:
            row = want.setdefault((turbine, at), [0, *[None] * len(values)])
            row[0] += 1
            for i, (field, value) in enumerate(zip(measures, values), 1):
                if value is not None and math.isfinite(value) and (field.lo is None or value >= field.lo) and (field.hi is None or value <= field.hi):
                    row[i] = value
    got = curation.curate_readings(spark, source)
    assert_same_rows(rows_of(got), [(*key, *row) for key, row in want.items()], float_columns(got))


def test_readings_are_retired_once_even_after_a_failed_run(spark, small, scratch, monkeypatch):
    readings = Tables(spark, small).stored_readings
    root = f"{scratch}/table"
    want = sorted(rows_of(readings), key=lambda row: row[0])

    def together():
        kept = spark.read.parquet(curation.latest_version(spark, f"{root}/readings")[0])
        return sorted(rows_of(kept.unionByName(curation.archived_readings(spark, root))), key=lambda row: row[0])

    def no_space(rows):
        raise OSError("no space left")  # made up for the test: fails after the archive is written

    curation.retire_readings(readings, root, "2026-01-15")
    assert repr(together()) == repr(want)
    with monkeypatch.context() as patched:
        patched.setattr(curation, "hourly_parts", no_space)
        with pytest.raises(OSError):
            curation.retire_readings(readings, root, "2026-01-25")
    assert repr(together()) == repr(want)
    first = rows_of(curation.retire_old_readings(spark, small, root))
    assert repr(together()) == repr(want)
    assert sorted(first, key=str) == sorted(rows_of(curation.retire_old_readings(spark, small, root)), key=str)
    hours = table_reports.hourly_turbine_stats(spark, small).where("hour_start < '2026-01-25'")
    assert_same_rows(rows_of(curation.retired_hours(spark, root)), rows_of(hours.select(*curation.retired_hours(spark, root).columns)),
                     float_columns(curation.retired_hours(spark, root)))
