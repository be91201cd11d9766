"""Exports and re-encoding of the readings table."""

import csv
import json
import io
import math
import os

from pyspark.sql import functions as F

import python_rules as R
from anemo.plans import exports
from anemo.sources.tables import Tables


def _py_number(v):
    if v is None:
        return None
    if math.isnan(v):
        return "NaN"
    text = repr(v)
    if "e" in text or "E" in text:
        from decimal import Decimal
        text = format(Decimal(text), "f")
    return text[:-2] if text.endswith(".0") else text


def test_csv_lines_follow_the_export_format(spark, odd):
    tables = Tables(spark, odd)
    readings = tables.stored_readings
    columns = readings.columns
    lines = {r.id: r.line for r in exports.export_lines(readings).collect()}
    for row in readings.collect():
        fields = next(csv.reader(io.StringIO(lines[row.id])))
        assert fields[0] == str(row.id)
        for name, text in zip(columns[1:], fields[1:]):
            value = row[name]
            if value is None:
                assert text == ""
            elif name == "turbine_id":
                assert text == value
            elif name == "timestamp":
                assert text.endswith("-06")
            else:
                assert text == _py_number(value), (name, value, text)


def test_csv_folder_has_one_header_and_ascending_ids(spark, small, scratch):
    exports.export_readings_csv(spark, small, out_dir=scratch)
    folder = os.path.join(scratch, "csv")
    text = b"".join(open(os.path.join(folder, f), "rb").read() for f in sorted(os.listdir(folder))
                    if f.startswith("part-"))
    lines = text.decode("utf-8").split("\r\n")
    assert lines[0].startswith('"id","turbine_id"')
    ids = [int(l.split(",", 1)[0]) for l in lines[1:] if l]
    assert ids == sorted(ids) and len(ids) == Tables(spark, small).stored_readings.count()


def test_encoded_lines_load_back_to_the_rows(spark, small):
    tables = Tables(spark, small)
    lines = {r.id: r.line for r in exports.encode_readings_to_log(spark, small).collect()}
    for row in tables.stored_readings.collect():
        status, back = R.line_status(lines[row.id])
        if row.timestamp is None or status != "ok":
            continue
        for c in R.COLUMNS:
            if c in ("turbine_id",):
                assert back[c] == row[c]
            elif c == "timestamp":
                assert back[c] == row[c].replace(microsecond=0)
            elif row[c] is not None and not math.isnan(row[c]) and not math.isinf(row[c]):
                assert abs(back[c] - row[c]) <= (0.5 if c == "hub_speed" else 0.005 + 1e-9)


def test_parquet_by_day_reads_back_whole_table(spark, odd, scratch):
    out = exports.export_parquet_by_day(spark, odd, out_dir=scratch)
    assert out.agg(F.sum("readings")).first()[0] == Tables(spark, odd).stored_readings.count()


def test_non_finite_measures_are_bare_tokens(spark):
    from anemo.functions.encode import wire_record
    from anemo.schema import FieldSpec

    spec = FieldSpec.default()
    row = {c: None for c in spec.columns}
    row.update(turbine_id="NaN", power=float("nan"), wind_speed=float("inf"), hub_speed=float("nan"))
    df = spark.createDataFrame([tuple(row[c] for c in spec.columns)], spec.reading_struct())
    line = df.select(wire_record(spec).alias("l")).first().l
    obj = json.loads(line)
    assert obj["Turbine_ID"] == "NaN" and math.isnan(obj["Power"]) and obj["Wind_Speed"] == float("inf")
    assert str(obj["Hub_Speed"]) == "nan" and obj["Timestamp"] is None


def test_csv_export_reads_back_to_the_table(spark, odd, scratch):
    """Exact round trip: the CSV folder parsed by Spark's reader equals the table."""
    exports.export_readings_csv(spark, odd, out_dir=scratch)
    table = Tables(spark, odd).stored_readings
    back = (spark.read.schema(table.schema).option("header", "true").option("lineSep", "\r\n")
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]X").csv(os.path.join(scratch, "csv")))
    want = {r.id: r for r in table.collect()}
    got = {r.id: r for r in back.collect()}
    assert got.keys() == want.keys()
    for i, w in want.items():
        for c in table.columns:
            a, b = got[i][c], w[c]
            if isinstance(b, float):
                assert (math.isnan(a) and math.isnan(b)) if b != b else a == b, (i, c, a, b)
            else:
                assert a == b, (i, c, a, b)
