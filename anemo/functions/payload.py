"""Decoding message bytes and typing the fields of a wire record.

Fields are parsed as text first and typed afterwards, so that a string holding a
number is accepted, an unconvertible value marks the row instead of failing the
job, and NaN and the infinities survive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import FieldSpec, TIME_COLUMN
from .time import SOURCE_OFFSET, parse_wire_time

# A measure given as text must be exactly a decimal number (optional sign, digits,
# optional fraction and exponent) or one of the non-finite names.
NUMBER_TEXT_REGEX = r"^([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity)\z"
# Spark's reader hands bare non-finite JSON numbers to a text field wrapped in quotes.
_QUOTED_NON_FINITE = r'^"(NaN|Infinity|-Infinity)"$'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value: Column | str) -> Column:
    """Message bytes as text; null when the bytes are null or not strict UTF-8."""
    return F.try_validate_utf8(_col(value).cast("string"))


def measure_text(raw: Column | str) -> Column:
    """Undo the quoting of bare NaN and infinities so they read like their string forms."""
    raw = _col(raw)
    return F.when(raw.startswith('"'), F.regexp_replace(raw, _QUOTED_NON_FINITE, "$1")).otherwise(raw)


def label_text(raw: Column | str) -> Column:
    """A label's JSON text: bare non-finite tokens without the reader's quotes, strings as they are."""
    raw = _col(raw)
    bare = F.regexp_replace(F.regexp_replace(raw, _QUOTED_NON_FINITE, "$1"), '\u0001(?="$)', "")
    return F.when(raw.startswith('"'), bare).otherwise(raw)


def measure_ok(text: Column | str) -> Column:
    text = _col(text)
    return text.isNull() | text.rlike(NUMBER_TEXT_REGEX)


def measure_value(text: Column | str) -> Column:
    text = _col(text)
    return F.when(text.rlike(NUMBER_TEXT_REGEX), text.try_cast("double"))


def typed_fields(raw: Column, spec: FieldSpec, offset: str = SOURCE_OFFSET) -> tuple[list[Column], Column, Column]:
    """Typed reading columns from a struct of raw field texts.

    Returns the typed columns (aliased by column name), a flag that some measure
    is not a number, and a flag that the timestamp does not name a real time.
    """
    columns: list[Column] = []
    bad_number = F.lit(False)
    bad_time = F.lit(False)
    for f in spec.fields:
        value = raw[f.wire_key]
        if f.column_name == TIME_COLUMN:
            ts = parse_wire_time(value, offset)
            columns.append(ts.alias(f.column_name))
            bad_time = value.isNotNull() & ts.isNull()
        elif f.is_measure:
            text = measure_text(value)
            columns.append(measure_value(text).alias(f.column_name))
            bad_number = bad_number | ~measure_ok(text)
        else:
            columns.append(label_text(value).alias(f.column_name))
    return columns, bad_number, bad_time
