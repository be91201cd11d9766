"""Readings that come late or were first rejected: the hourly table and recovered timestamps."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from anemo.operators.classify import classify_messages, load_rejects, recovered_readings, stored_readings
from anemo.plans import hourly_table, load, table_reports
from anemo.plans.imports import read_readings_csv
from anemo.schema import ENVELOPE_SCHEMA, FieldSpec, stored_schema
from anemo.sources.tables import Tables
from compare import assert_same_rows, float_columns, rows_of


@pytest.mark.parametrize("loads", [1, 3])
def test_hourly_table_equals_computing_all_hours_again(spark, odd, scratch, loads):
    tables = Tables(spark, odd)
    spec = tables.spec
    new = stored_readings(classify_messages(tables.topic_messages, spec), spec).persist()
    hourly_table.start_hourly_table(tables.stored_readings, scratch + "/hourly")
    for i in reversed(range(loads)):
        hourly_table.add_to_hourly_table(new.where(F.col("offset") % loads == i), scratch + "/hourly")
    got = rows_of(hourly_table.hourly_table(spark, scratch + "/hourly"))
    both = tables.stored_readings.unionByName(new.dropDuplicates(["topic", "partition", "offset"])
                                              .select(F.lit(0).cast("long").alias("id"), *spec.columns))
    both.write.parquet(scratch + "/tables/stored_readings.parquet")
    want = table_reports.hourly_turbine_stats(spark, scratch + "/tables")
    assert_same_rows(got, rows_of(want), float_columns(want))
    hourly_table.add_to_hourly_table(new, scratch + "/hourly")  # the same positions again
    assert_same_rows(rows_of(hourly_table.hourly_table(spark, scratch + "/hourly")), got, float_columns(want))


def test_other_spellings_of_a_time_are_recovered(spark):
    # Made-up messages: timestamp text, and the UTC time it names or None if it stays rejected.
    cases = [
        ("2026-02-03T10:00:00", dt.datetime(2026, 2, 3, 16)), ("2026-02-03T10:00:00Z", dt.datetime(2026, 2, 3, 10)),
        ("2026-02-03 10:00:00.25+05:30", dt.datetime(2026, 2, 3, 4, 30, 0, 250000)), ("2026-02-30T10:00:00", None),
        ("2026-02-03T10:00", None), ("2026-02-03T10:00:00.1234567", None), (" 2026-02-03T10:00:00", None), ("", None),
        ("2026-02-03T10:00:00Z\n", None), ("2026-02-03  10:00:00", None), ("2026-02-03T10:00:00+0530", None),
        ("2026-02-03T24:00:00", None), ("2026-02-03T10:00:00+25:00", None), ("yesterday", None),
        ("2026-02-03 10:00:00", None),  # loaded at once, never rejected
    ]
    rows = [(None, json.dumps({"Turbine_ID": "T", "Power": 1.5, "Timestamp": text}).encode(), "t", 0, i, None, 0)
            for i, (text, _) in enumerate(cases)]
    rows.append((None, b'{"Power": "x", "Timestamp": "2026-02-03T10:00:00"}', "t", 0, 99, None, 0))
    messages = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    spec = FieldSpec.default()
    rejects = load_rejects(classify_messages(messages, spec))
    got = recovered_readings(rejects, spec).withColumn("us", F.unix_micros("timestamp")).collect()
    epoch = dt.datetime(1970, 1, 1)
    assert {r.offset: r.us for r in got} == {i: (t - epoch) // dt.timedelta(microseconds=1) for i, (_, t) in enumerate(cases) if t}


def test_recovery_moves_rows_from_rejects_to_readings_once(spark, odd, scratch):
    first = load.recover_rejected_readings(spark, odd, scratch).count()
    stored = spark.read.parquet(scratch + "/readings").count()
    rejected = spark.read.parquet(scratch + "/rejects").count()
    assert first + spark.read.parquet(scratch + "/remaining_rejects/v000001").count() == rejected
    assert load.recover_rejected_readings(spark, odd, scratch).count() == first
    assert spark.read.parquet(scratch + "/readings").count() == stored


def test_csv_files_with_line_breaks_quotes_and_empty_fields(spark, scratch):
    schema = stored_schema(FieldSpec.default())
    head = ",".join(f'"{f.name}"' for f in schema.fields)
    labels = ['"a, ""b""\\"', '" two\r\nlines\n "', '""', ""]
    rest = ',"NaN","-Infinity"' + "," * 10
    for part, chosen in enumerate((labels[:2], labels[2:])):
        lines = [head] * (part == 0) + [f"{part * 2 + i},{label}{rest}" + ',"2026-02-03 10:00:00.5-06"' * (i == 0) + "," * (i == 1)
                                        for i, label in enumerate(chosen)]
        with open(f"{scratch}/part-{part}.csv", "w", newline="") as file:
            file.write("\r\n".join(lines) + "\r\n")
    got = {r.id: r for r in read_readings_csv(spark, scratch, schema).withColumn("us", F.unix_micros("timestamp")).collect()}
    assert [got[i].turbine_id for i in range(4)] == ['a, "b"\\', " two\r\nlines\n ", "", None]
    assert got[0].us == 1770134400500000 and got[1].timestamp is None and str(got[1][2]) == "nan"
