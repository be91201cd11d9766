"""What jobs write beside their result: rejects, counts, topic messages, day folders."""

import collections
import json
import math
import os

from pyspark.sql import functions as F

import python_rules as R
from anemo.plans import exports, topic_reports
from anemo.sources.tables import Tables
from compare import assert_same_rows, rows_of


def test_inspect_topic_statuses(spark, odd):
    got = {(r.partition, r.offset): r for r in topic_reports.inspect_topic(spark, odd).collect()}
    for m in Tables(spark, odd).topic_messages.collect():
        g = got[(m.partition, m.offset)]
        if m.value is None:
            assert (g.status, g.text) == ("null_payload", None)
            continue
        try:
            text = bytes(m.value).decode("utf-8")
            assert (g.status, g.text) == ("ok", text)
        except UnicodeDecodeError:
            assert (g.status, g.text) == ("invalid_utf8", None)


def test_parquet_by_day_reads_back_exactly(spark, odd, scratch):
    exports.export_parquet_by_day(spark, odd, out_dir=scratch)
    table = Tables(spark, odd).stored_readings
    back = spark.read.parquet(os.path.join(scratch, "by_day")).select(*table.columns)
    assert_same_rows(rows_of(back), rows_of(table), set(range(2, 14)))


def test_republished_messages_load_back(spark, small, scratch):
    values = {r.id: r.value for r in exports.republish_table_to_topic(spark, small, out_dir=scratch).collect()}
    rows = {r.id: r for r in Tables(spark, small).stored_readings.collect()}
    assert values.keys() == rows.keys()
    topic = spark.read.parquet(os.path.join(scratch, "topic"))
    assert topic.count() == len(rows)
    counts = spark.read.parquet(os.path.join(scratch, "partition_counts"))
    assert counts.agg(F.sum("messages")).first()[0] == len(rows)
    for i, text in values.items():
        outcome, back = R.message_outcome(text.encode("utf-8"))
        row = rows[i]
        if row.timestamp is None:
            continue
        assert outcome == "stored", text
        for c in R.COLUMNS[1:-1]:
            v = row[c]
            if v is not None and math.isfinite(v) and c != "hub_speed":
                assert abs(back[c] - v) <= 0.005 + 1e-9
        assert json.loads(text)["Turbine_ID"] == row.turbine_id
