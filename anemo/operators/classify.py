"""Classifying log lines and topic messages and typing the readings they carry.

A log line is first cleaned and tested for being exactly one JSON value (the
publish stage). A message is decoded, cleaned and tested the same way, then an
object's fields are looked up by their exact wire keys and typed (the load
stage). Every record gets the first outcome that applies; nothing is dropped and
a bad record never fails the job. All steps are narrow column expressions: no
shuffle, no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.payload import decode_utf8, typed_fields
from ..functions.text import (extra_non_finite, is_blank, object_probe_input, object_probe_parse,
                              object_probe_whole, probe_canonical, probe_digest, probe_input, probe_is_json,
                              probe_parse, starts_object, strip_json_whitespace, strip_line)
from ..functions.time import SOURCE_OFFSET, parse_iso_time
from ..schema import POSITION_COLUMNS, TIME_COLUMN, FieldSpec

_INTERNAL = ("_text", "_probe", "_is_json", "_is_object", "_raw", "_bad_number", "_bad_time")


def with_probe(df: DataFrame, text: str, name: str = "_probe") -> DataFrame:
    """Add the JSON probe of column ``text``: ``[<text>,"<hash of text>"]`` parsed as an array of strings.

    Spark's JSON reader stops after the first complete value and ignores what
    follows, so it accepts ``{"a":1} x``. The hash coming back as the second and last
    element proves that the reader consumed exactly one value: any trailing text
    breaks the array or shifts the hash. ``probe_is_json`` reads the result.

    The hash and the wrapped text are computed in a generated-code projection;
    only the parse itself sits behind the one-row generator.
    """
    step = df.withColumn("_digest", probe_digest(F.col(text)))
    step = step.withColumn("_wrapped", probe_input(F.col(text), F.col("_digest")))
    step = with_computed(step, _items=probe_parse(F.col("_wrapped")))
    return step.withColumn(name, F.struct(F.col("_items").alias("items"), F.col("_digest").alias("digest"))).drop(
        "_digest", "_wrapped", "_items")


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns computed once per row, behind a one-row generator.

    Catalyst substitutes a projected expression wherever a later filter or
    projection refers to it, so a filter on the outcome would copy the whole JSON
    parse into the predicate (and split the struct parse into one parse per
    field). Producing the columns with ``inline(array(struct(...)))`` makes them
    opaque attributes: each is evaluated once, and filters on them stay above.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*df.columns, F.inline(F.array(packed)))


def with_parsed_object(df: DataFrame, text: str, fields: T.StructType) -> DataFrame:
    """Add ``_is_json``, ``_is_object`` and ``_raw`` (the object's ``fields`` as text) in one parse.

    An object text is wrapped with a marker object holding its hash and parsed
    straight into ``fields``: the marker coming back as the second and last
    element proves that the whole text was one object. Other texts (arrays,
    scalars, garbage) take the array-of-strings probe. Either way each row is
    parsed once; the hash and wrapping run in generated code before it.
    """
    is_obj = starts_object(F.col(text))
    step = df.withColumn("_digest", probe_digest(F.col(text)))
    step = step.withColumn("_wrapped", F.when(is_obj, object_probe_input(F.col(text), F.col("_digest")))
                           .otherwise(probe_input(F.col(text), F.col("_digest"))))
    step = with_computed(step,
                         _obj_items=F.when(is_obj, object_probe_parse(F.col("_wrapped"), fields)),
                         _any_items=F.when(~is_obj, probe_parse(F.col("_wrapped"))))
    any_whole = F.coalesce((F.size("_any_items") == 2) & (F.element_at("_any_items", 2) == F.col("_digest")),
                           F.lit(False))
    whole = F.when(is_obj, object_probe_whole(F.col("_obj_items"), F.col("_digest"))).otherwise(any_whole)
    step = step.withColumn("_is_json", whole & ~extra_non_finite(F.col(text)))
    step = step.withColumn("_is_object", F.col("_is_json") & is_obj)
    step = step.withColumn("_raw", F.when(F.col("_is_object"), F.element_at("_obj_items", 1)))
    return step.drop("_digest", "_wrapped", "_obj_items", "_any_items")


def assess_json_text(df: DataFrame, text: str, spec: FieldSpec, offset: str = SOURCE_OFFSET,
                     with_keys: bool = False) -> DataFrame:
    """Add the JSON checks and the typed reading for a column of cleaned text.

    Adds ``_is_json``, ``_is_object``, ``_bad_number``, ``_bad_time``, the typed
    reading columns named by ``spec`` and, with ``with_keys``, ``_keys``: the
    object's top-level keys (repeats kept). Without keys each row is parsed once;
    listing keys needs the reader's re-serialized text, so it parses twice.
    """
    if with_keys:
        step = with_probe(df, text)
        step = step.withColumn("_is_json", probe_is_json(F.col("_probe"), F.col(text)))
        step = step.withColumn("_is_object", F.col("_is_json") & starts_object(F.col(text)))
        step = step.withColumn("_canonical", probe_canonical(F.col("_probe")))
        step = with_computed(
            step, _raw=F.when(F.col("_is_object"), F.from_json(F.col("_canonical"), spec.raw_struct())),
            _keys=F.when(F.col("_is_object"), F.json_object_keys(F.col("_canonical"))))
        step = step.drop("_probe", "_canonical")
    else:
        step = with_parsed_object(df, text, spec.raw_struct())
    typed, bad_number, bad_time = typed_fields(F.col("_raw"), spec, offset)
    keep = [c for c in step.columns if c not in spec.columns]
    return step.select(*keep, *typed, bad_number.alias("_bad_number"), bad_time.alias("_bad_time"))


def _reading_outcome(invalid_json: str) -> Column:
    return (F.when(~F.col("_is_json"), F.lit(invalid_json))
            .when(~F.col("_is_object"), F.lit("not_an_object"))
            .when(F.col("_bad_number"), F.lit("bad_number"))
            .when(F.col("_bad_time"), F.lit("bad_timestamp")))


def classify_messages(messages: DataFrame, spec: FieldSpec, offset: str = SOURCE_OFFSET,
                      with_keys: bool = False) -> DataFrame:
    """Give every topic message its load outcome and typed reading.

    Input has Kafka's envelope columns. Output keeps ``value``, the position and the
    envelope time (renamed ``published_at``, as ``timestamp`` names the reading's
    time), and adds ``outcome`` (null_payload, invalid_utf8, invalid_json,
    not_an_object, bad_number, bad_timestamp or stored) and the typed columns.
    """
    envelope = [c for c in messages.columns if c != "timestamp"]
    df = messages.select(*envelope, F.col("timestamp").alias("published_at"))
    df = df.withColumn("_text", strip_json_whitespace(decode_utf8("value")))
    df = assess_json_text(df, "_text", spec, offset, with_keys)
    outcome = (F.when(F.col("value").isNull(), F.lit("null_payload"))
               .when(F.col("_text").isNull(), F.lit("invalid_utf8"))
               .otherwise(F.coalesce(_reading_outcome("invalid_json"), F.lit("stored"))))
    extra = ["_keys"] if with_keys else []
    keep = [c for c in df.columns if c not in _INTERNAL and c not in extra]
    return with_computed(df.select(*keep, *extra, "_is_json", "_is_object", "_bad_number", "_bad_time", "_text"),
                         outcome=outcome).drop(*_INTERNAL)


def for_both_sinks(classified: DataFrame, spec: FieldSpec) -> DataFrame:
    """The columns the readings and rejects sinks need, payload bytes kept only for rejects.

    This is what a load persists between its two writes: stored messages keep
    their typed columns, rejected ones their bytes, so the cached copy is a
    fraction of the topic's size.
    """
    return classified.select(
        *POSITION_COLUMNS, "outcome", *spec.columns,
        F.when(F.col("outcome") != "stored", F.col("value")).alias("value"))


def stored_readings(classified: DataFrame, spec: FieldSpec) -> DataFrame:
    """Position and typed columns of the messages that can be stored."""
    return classified.filter(F.col("outcome") == "stored").select(*POSITION_COLUMNS, *spec.columns)


def load_rejects(classified: DataFrame) -> DataFrame:
    """One reject row per message that cannot be stored, with its bytes and position."""
    return classified.filter(F.col("outcome") != "stored").select(
        F.lit("load").alias("stage"), F.col("outcome").alias("reject_reason"),
        F.col("value").alias("payload"), *POSITION_COLUMNS)


def recovered_readings(rejects: DataFrame, spec: FieldSpec, offset: str = SOURCE_OFFSET) -> DataFrame:
    """Position and typed columns of rejects whose only fault is another ISO 8601 spelling of the timestamp.

    ``rejects`` are rows of ``load_rejects``; all others stay out.
    """
    late = rejects.where("reject_reason = 'bad_timestamp'").select(
        *POSITION_COLUMNS, strip_json_whitespace(decode_utf8("payload")).alias("_text"))
    parsed = with_parsed_object(late, "_text", spec.raw_struct())
    typed, _, _ = typed_fields(F.col("_raw"), spec, offset)
    instant = parse_iso_time(F.col("_raw")[spec.by_column(TIME_COLUMN).wire_key], offset)
    columns = [instant.alias(c) if c == TIME_COLUMN else t for c, t in zip(spec.columns, typed)]
    return parsed.select(*POSITION_COLUMNS, *columns).where(F.col(TIME_COLUMN).isNotNull())


def classify_lines(lines: DataFrame) -> DataFrame:
    """Give every log line its publish outcome: blank, invalid_json or published.

    Adds ``had_padding`` (cleaning changed the line), ``clean`` (the stripped
    text) and ``value`` (the same text, set for published lines).
    """
    df = lines.withColumn("clean", strip_line("line"))
    df = with_parsed_object(df, "clean", T.StructType([])).drop("_is_object", "_raw")
    publish = (F.when(is_blank("clean"), F.lit("blank"))
               .when(~F.col("_is_json"), F.lit("invalid_json"))
               .otherwise(F.lit("published")))
    df = with_computed(df, publish_outcome=publish)
    return df.select(*lines.columns, (F.col("clean") != F.col("line")).alias("had_padding"), "clean",
                     "publish_outcome",
                     F.when(F.col("publish_outcome") == "published", F.col("clean")).alias("value"))


def classify_lines_for_load(lines: DataFrame, spec: FieldSpec, offset: str = SOURCE_OFFSET,
                            with_keys: bool = False) -> DataFrame:
    """Publish outcome and, for valid lines, the load outcome their message would get.

    ``status`` is blank, invalid_json, not_an_object, bad_number, bad_timestamp or ok.
    """
    df = lines.withColumn("clean", strip_line("line"))
    df = df.withColumn("had_padding", F.col("clean") != F.col("line"))
    df = assess_json_text(df, "clean", spec, offset, with_keys)
    status = F.when(is_blank("clean"), F.lit("blank")).otherwise(
        F.coalesce(_reading_outcome("invalid_json"), F.lit("ok")))
    return with_computed(df, status=status).drop(*_INTERNAL)
