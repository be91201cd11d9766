"""Long messages, path spellings, second runs and exact values."""

import json
import os

import pytest
from pyspark.sql import functions as F

from anemo.functions.encode import number_text, wire_record
from anemo.functions.text import json_value_key, last_key_wins
from anemo.operators.classify import classify_lines, classify_lines_for_load
from anemo.plans import load
from anemo.schema import LOG_SCHEMA, FieldSpec
from anemo.sources.sinks import folder_exists
from anemo.sources.tables import Tables

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _lines(spark, texts):
    return spark.createDataFrame([("made-up.jsonl", i, t) for i, t in enumerate(texts)], LOG_SCHEMA)


@pytest.mark.parametrize("size", [20_000, 1_000_000])
def test_long_strings_with_non_finite_tokens_do_not_hurt(spark, size):
    # Made-up notes that hold tokens which are errors outside a string.
    texts = ['{"Note":"%s -NaN \\" +INF"}' % ("x" * size), '{"Note":"%s","Power":-NaN}' % ("x" * size)]
    assert [r.publish_outcome for r in classify_lines(_lines(spark, texts)).orderBy("line_no").collect()] == [
        "published", "invalid_json"]


def test_numbers_and_labels_are_exact(spark):
    # Made-up payloads at the edge of what is a number and what is a label.
    texts = ['{"Power":"12.5\\n"}', '{"Power":"\\"NaN\\""}', '{"Power":NaN}', '{"Turbine_ID":NaN}', '{"Turbine_ID":"\\"NaN\\""}']
    rows = classify_lines_for_load(_lines(spark, texts), FieldSpec.default()).orderBy("line_no").collect()
    assert [r.status for r in rows] == ["bad_number", "bad_number", "ok", "ok", "ok"]
    assert [r.turbine_id for r in rows[3:]] == ["NaN", '"NaN"']


def test_published_value_is_the_stripped_line(spark):
    # Made-up values that a parser would change.
    texts = [' {"a": 1111111111111111111111111111111111111111} ', '"\\ud800"']
    assert [r.value for r in classify_lines(_lines(spark, texts)).orderBy("line_no").collect()] == [t.strip() for t in texts]


def test_value_keys_keep_types(spark):
    pairs = [("NaN", '"NaN"'), ("56", '"56"'), ('{"a":1}', '"{\\"a\\":1}"'), ('[NaN]', '["NaN"]')]
    with last_key_wins(spark):
        df = spark.createDataFrame(pairs, "a string, b string").select(json_value_key("a"), json_value_key("b"))
    assert all(a != b for a, b in df.collect())
    with last_key_wins(spark):
        same = spark.createDataFrame([('{"b": NaN, "a":1}', '{"a":1,"b":NaN}')], "a string, b string").select(
            json_value_key("a"), json_value_key("b"))
    assert all(a == b for a, b in same.collect())


def test_numbers_are_written_without_exponent(spark):
    values = [1e-20, 1e21, 1.2345678901234568e-10, -1.5e7, 12345678.9, 0.5, 3.0, 1e7]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(number_text("v")).collect()]
    assert all("E" not in g and float(g) == v for g, v in zip(got, values)), got
    assert got[:2] == ["0.00000000000000000001", "1" + "0" * 21]


def test_non_finite_hub_speed_is_written_bare(spark):
    spec = FieldSpec.default()
    row = {c: None for c in spec.columns}
    schema = ", ".join(f"{f.column_name} {'timestamp' if f.column_name == 'timestamp' else 'double' if f.is_measure else 'string'}"
                       for f in spec.fields)
    rows = [tuple({**row, "hub_speed": v}.values()) for v in (float("nan"), float("-inf"), 12.5, None)]
    lines = [r[0] for r in spark.createDataFrame(rows, schema).select(wire_record(spec)).collect()]
    assert [repr(json.loads(line)["Hub_Speed"]) for line in lines] == ["nan", "-inf", "12", "None"]


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_loads_see_their_target_however_it_is_written(spark, small, scratch, prefix):
    target = f"{prefix}{scratch}/load"
    first = load.replay_safe_load(spark, small, target).count()
    assert first > 0 and folder_exists(spark, target)
    assert load.replay_safe_load(spark, small, target).count() == first


def test_resumed_load_continues_from_its_own_positions(spark, small, scratch):
    first = load.resume_load_from_committed(spark, small, target=scratch + "/resume").count()
    assert load.resume_load_from_committed(spark, small, target=scratch + "/resume").count() == first


def _split(spark, small, folder, parts):
    topic = Tables(spark, small).topic_messages
    topic.repartition(parts, F.xxhash64("partition", "offset")).write.parquet(f"{folder}/topic_messages.parquet")
    Tables(spark, small).read("field_specs").write.parquet(f"{folder}/field_specs.parquet")
    return folder
