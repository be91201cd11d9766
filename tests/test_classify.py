"""Publish and load rules, checked against a plain-Python statement of them."""

import json
import random

import pytest
from pyspark.sql import functions as F

import python_rules as R
from anemo.operators.classify import classify_lines, classify_lines_for_load, classify_messages
from anemo.schema import ENVELOPE_SCHEMA, FieldSpec, LOG_SCHEMA
from anemo.sources.tables import Tables


def _check_messages(spark, messages, spec):
    got = {(r.partition, r.offset): r for r in classify_messages(messages, spec).collect()}
    for m in messages.collect():
        outcome, row = R.message_outcome(m.value)
        g = got[(m.partition, m.offset)]
        assert g.outcome == outcome, (m.value, g.outcome, outcome)
        if row:
            for c in R.COLUMNS:
                if c in ("turbine_id", "timestamp"):
                    assert getattr(g, c) == row[c], (c, m.value)
                else:
                    assert R.same_double(getattr(g, c), row[c]), (c, m.value)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_messages_follow_python_rules(spark, request, folder):
    tables = Tables(spark, request.getfixturevalue(folder))
    _check_messages(spark, tables.topic_messages, tables.spec)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_lines_follow_python_rules(spark, request, folder):
    tables = Tables(spark, request.getfixturevalue(folder))
    got = {(r.log_file, r.line_no): r for r in classify_lines_for_load(tables.turbine_log, tables.spec).collect()}
    for l in tables.turbine_log.collect():
        status, _ = R.line_status(l.line)
        assert got[(l.log_file, l.line_no)].status == status, l.line


# Hand-made edge cases; the payloads are invented for the test.
EDGE_LINES = [
    ("", "blank"), ("\t\xa0 ", "blank"), ("　\r", "blank"), ("﻿", "blank"),
    ('{"Power":', "invalid_json"), ('{"Power":1,}', "invalid_json"), ('{"Power":01}', "invalid_json"),
    ("{'Power':1}", "invalid_json"), ('{"Power":1} x', "invalid_json"), ('{"Power":1}{"Power":2}', "invalid_json"),
    ('{"Power":1}] x', "invalid_json"), ("1,2", "invalid_json"), ('{"Power":+INF}', "invalid_json"),
    ("42", "not_an_object"), ("null", "not_an_object"), ('"x"', "not_an_object"), ("[]", "not_an_object"),
    ('[{"Power":1}]', "not_an_object"), ('"{not an object"', "not_an_object"),
    ("{}", "ok"), ('{"power":1}', "ok"), ('{"Power":1,"Power":2}', "ok"), ('{"Power":NaN}', "ok"),
    ('{"Power":"12.5"}', "ok"), ('{"Power":"abc"}', "bad_number"), ('{"Power":"1d"}', "bad_number"),
    ('{"Power":true}', "bad_number"), ('{"Power":{"a":1}}', "bad_number"), ('{"Power":" 2"}', "bad_number"),
    ('{"Power":-99999}', "ok"), ('{"Power":"NaN"}', "ok"), ('{"Power":-Infinity}', "ok"),
    ('{"Timestamp":"2026-02-30 00:00:00"}', "bad_timestamp"), ('{"Timestamp":"2026-02-03T10:00:00"}', "bad_timestamp"),
    ('{"Timestamp":"2026-02-03 10:00:00.250"}', "bad_timestamp"), ('{"Timestamp":"2026-02-03 10:00:00"}', "ok"),
    ('  {"Power":1}\t', "ok"), ('﻿{"Power":1}', "ok"), ('{"Turbine_ID": 7}', "ok"),
]


def test_edge_lines(spark):
    rows = [("f", i + 1, line) for i, (line, _) in enumerate(EDGE_LINES)]
    df = spark.createDataFrame(rows, LOG_SCHEMA)
    got = {r.line_no: r for r in classify_lines_for_load(df, FieldSpec.default()).collect()}
    for i, (line, status) in enumerate(EDGE_LINES):
        assert got[i + 1].status == status, line
        assert R.line_status(line)[0] == status, line


def test_edge_values(spark):
    lines = ['{"Power":1,"Power":2}', '{"Power":NaN}', '{"Power":"12.5"}', '{"power":1}', '{"Turbine_ID": 7}',
             '{"Timestamp":"2026-01-02 19:08:16"}']
    df = spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)], LOG_SCHEMA)
    got = {r.line_no: r for r in classify_lines_for_load(df, FieldSpec.default()).collect()}
    assert got[1].power == 2.0
    assert got[2].power != got[2].power
    assert got[3].power == 12.5
    assert got[4].power is None
    assert got[5].turbine_id == "7"
    assert str(got[6].timestamp) == "2026-01-03 01:08:16"


def test_bad_bytes_and_null_payload(spark):
    rows = [(None, None, "t", 0, 1, None, 0), (None, bytes([0xFF, 0x41]), "t", 0, 2, None, 0),
            (None, b'{"Power": 3}', "t", 0, 3, None, 0), (None, b"", "t", 0, 4, None, 0)]
    df = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    got = {r.offset: r.outcome for r in classify_messages(df, FieldSpec.default()).collect()}
    assert got == {1: "null_payload", 2: "invalid_utf8", 3: "stored", 4: "invalid_json"}


def _mutate(rng, text):
    ops = [
        lambda s: s[:-1], lambda s: s + " x", lambda s: s + ",", lambda s: s.replace('"', "'", 2),
        lambda s: s.replace(": ", ": 0", 1), lambda s: "[" + s + "]", lambda s: s.replace("}", ",}"),
        lambda s: s.replace(", ", ",, ", 1), lambda s: s + s, lambda s: s.replace("1", "NaN", 1),
        lambda s: s.replace('"', "", 1), lambda s: s.replace("2", "Infinity", 1), lambda s: s[: rng.randrange(len(s))],
        lambda s: s.replace(" ", "\t", 1), lambda s: s.replace('"T', '"\\T', 1), lambda s: s.replace("0", "-0", 1),
    ]
    # Defects hidden inside a key that no reading column uses, which the reader skips.
    hidden = ['[1, 2,]', '01', '"bad \\x escape"', "{'a': 1}", '"tab\there"', '[1 2]', '{"a": 1,}', '+INF',
              '"ok"', '[{"deep": [NaN, -Infinity]}]', '1.5e+3', '"\\u00e9"', '{"a": {"b": {"c": [1]}}}', '-', 'tru']
    ops.append(lambda s: s.replace("{", '{"Extra": ' + rng.choice(hidden) + ", ", 1))
    ops.append(lambda s: s.replace("{", '{"Extra": ' + rng.choice(hidden) + ", ", 1))
    for _ in range(rng.randrange(1, 3)):
        text = rng.choice(ops)(text)
    return text


def test_json_check_matches_python_on_mutated_lines(spark, small):
    """Differential test: the Spark check against json.loads on randomly damaged lines."""
    rng = random.Random(11)
    base = [r.line for r in Tables(spark, small).turbine_log.limit(300).collect() if r.line.strip()]
    mutated = [_mutate(rng, rng.choice(base)) for _ in range(6000)]
    df = spark.createDataFrame([("m", i + 1, s) for i, s in enumerate(mutated)], LOG_SCHEMA)
    got = {r.line_no: r.publish_outcome for r in classify_lines(df).collect()}
    status = {r.line_no: r.status for r in classify_lines_for_load(df, FieldSpec.default()).collect()}
    for i, s in enumerate(mutated):
        clean = R.strip_line(s)
        want = "blank" if not clean else ("published" if R.is_json(clean) else "invalid_json")
        assert got[i + 1] == want, s
        assert status[i + 1] == R.line_status(s)[0], s


def test_published_value_equals_line_as_json(spark, small):
    df = classify_lines(Tables(spark, small).turbine_log).filter(F.col("publish_outcome") == "published")
    nan = "<nan>"
    for r in df.select("line", "value").collect():
        a = json.loads(R.strip_line(r.line), parse_constant=lambda c: nan if c == "NaN" else float(c))
        b = json.loads(r.value, parse_constant=lambda c: nan if c == "NaN" else float(c))
        assert a == b, (r.line, r.value)
