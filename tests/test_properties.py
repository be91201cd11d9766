"""Property tests: column expressions against Python on generated inputs."""

import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import python_rules as R
from anemo.functions.payload import measure_ok, measure_text, measure_value
from anemo.functions.text import strip_line
from anemo.functions.time import parse_wire_time

SPACES = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u200a\u2028\u2029\u202f\u205f\u3000\ufeff\u200b\x00"
texts = st.text(alphabet=st.sampled_from(list(SPACES) + list("ab{}\"1 ")), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=50))
def test_strip_line_matches_python(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    got = {r.i: r.t for r in df.select("i", strip_line("s").alias("t")).collect()}
    assert got == {i: R.strip_line(s) for i, s in enumerate(lines)}


numbers = st.one_of(
    st.from_regex(r"[+-]?[0-9]{1,4}(\.[0-9]{1,3})?([eE][+-]?[0-9]{1,2})?", fullmatch=True),
    st.sampled_from(["NaN", "Infinity", "-Infinity", "1d", " 2", "2 ", "12,5", "", "abc", ".5", "5.", "+", "0x1F",
                     "1e", "--1", "inf", "nan", "1_000", '"NaN"', '"Infinity"']),
    st.text(alphabet="0123456789.eE+-dDfF ", max_size=6))


@settings(max_examples=25, deadline=None)
@given(st.lists(numbers, min_size=1, max_size=60))
def test_measure_text_matches_python(spark, values):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(values)], "i int, s string")
    text = measure_text("s")
    got = {r.i: (r.ok, r.v) for r in df.select("i", measure_ok(text).alias("ok"), measure_value(text).alias("v"))
           .collect()}
    for i, s in enumerate(values):
        bare = s[1:-1] if re.fullmatch(r'"(NaN|Infinity|-Infinity)"', s) else s
        ok, v = R._measure(bare)
        assert got[i][0] == ok, s
        assert R.same_double(got[i][1], v), s


times = st.one_of(
    st.from_regex(r"20[0-9]{2}-[0-1][0-9]-[0-3][0-9] [0-2][0-9]:[0-5][0-9]:[0-6][0-9]", fullmatch=True),
    st.sampled_from(["2026-02-30 00:00:00", "2026-02-03T10:00:00", "2026-02-03 10:00:00Z", "", "not-a-time",
                     "2026-02-03 10:00:00.250", "02/03/2026 10:00", "2024-02-29 23:59:59", "2023-02-29 00:00:00"]))


@settings(max_examples=25, deadline=None)
@given(st.lists(times, min_size=1, max_size=60))
def test_wire_time_matches_python(spark, values):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(values)], "i int, s string")
    got = {r.i: r.t for r in df.select("i", parse_wire_time("s").alias("t")).collect()}
    for i, s in enumerate(values):
        ok, want = R._time(s)
        assert got[i] == (want if ok else None), s


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-10**6, 10**6) | st.floats(allow_nan=True, allow_infinity=True)
    | st.text(max_size=6),
    lambda children: st.lists(children, max_size=4) | st.dictionaries(st.text(max_size=5), children, max_size=4),
    max_leaves=12)


def _render(value, rng_choice):
    text = json.dumps(value, ensure_ascii=rng_choice[0], separators=rng_choice[1])
    edit, pos, ch = rng_choice[2]
    if edit == "none" or not text:
        return text
    pos = pos % (len(text) + 1)
    if edit == "insert":
        return text[:pos] + ch + text[pos:]
    if edit == "delete":
        return text[:pos] + text[pos + 1:]
    return text[:pos] + ch + text[pos + 1:]


edits = st.tuples(st.sampled_from(["none", "none", "insert", "delete", "replace"]), st.integers(0, 200),
                  st.sampled_from(list('{}[]",:01 .eE+-tnfNI\'\\x\t')))
renders = st.tuples(st.booleans(), st.sampled_from([(",", ":"), (", ", ": "), (" ,", " : ")]), edits)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(json_values, renders), min_size=1, max_size=40))
def test_generated_json_checked_like_python(spark, cases):
    from anemo.operators.classify import classify_lines_for_load
    from anemo.schema import FieldSpec, LOG_SCHEMA

    lines = [_render(v, r) for v, r in cases]
    df = spark.createDataFrame([("g", i + 1, s) for i, s in enumerate(lines)], LOG_SCHEMA)
    got = {r.line_no: r.status for r in classify_lines_for_load(df, FieldSpec.default()).collect()}
    for i, s in enumerate(lines):
        assert got[i + 1] == R.line_status(s)[0], s


measure_values = st.one_of(st.none(), st.booleans(), st.integers(-10**9, 10**9),
                           st.floats(allow_nan=True, allow_infinity=True), numbers, st.just({"a": 1}), st.just([1]))
time_values = st.one_of(st.none(), times, st.integers(0, 10))
records = st.fixed_dictionaries(
    {}, optional={**{k: measure_values for k in R.WIRE_KEYS[1:-1]}, "Turbine_ID": st.one_of(st.text(max_size=8),
                                                                                            st.integers()),
                  "Timestamp": time_values, "power": measure_values, "Note": st.text(max_size=10)})


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(records, st.booleans()), min_size=1, max_size=40))
def test_generated_records_typed_like_python(spark, cases):
    from anemo.operators.classify import classify_lines_for_load
    from anemo.schema import FieldSpec, LOG_SCHEMA

    lines = []
    for record, repeat in cases:
        text = json.dumps(record)
        if repeat and record:
            key = next(iter(record))
            # A key given twice: the last value wins.
            text = "{" + json.dumps(key) + ": 0, " + text[1:]
        lines.append(text)
    df = spark.createDataFrame([("g", i + 1, s) for i, s in enumerate(lines)], LOG_SCHEMA)
    got = {r.line_no: r for r in classify_lines_for_load(df, FieldSpec.default()).collect()}
    for i, s in enumerate(lines):
        status, row = R.line_status(s)
        g = got[i + 1]
        assert g.status == status, s
        if row:
            for c in R.COLUMNS:
                if c in ("turbine_id", "timestamp"):
                    assert g[c] == row[c], (s, c)
                else:
                    assert R.same_double(g[c], row[c]), (s, c)
