"""Rendering readings as wire records and as database-export CSV lines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import TIME_COLUMN, FieldSpec
from .time import SOURCE_OFFSET, local_wall_time


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wire_record(spec: FieldSpec, offset: str = SOURCE_OFFSET) -> Column:
    """A stored row as a JSON wire record: wire keys, two-decimal measures, integer hub speed, local time.

    Rounding is half to even (``bround``); nulls are written as JSON null.
    """
    parts = []
    for f in spec.fields:
        c = F.col(f.column_name)
        if f.column_name == TIME_COLUMN:
            value = F.date_format(local_wall_time(c, offset), "yyyy-MM-dd HH:mm:ss")
        elif f.wire_type == "integer":
            value = F.when(F.abs(c) < float("inf"), F.bround(c, 0).try_cast("long").cast("string")).otherwise(c.cast("string"))
        elif f.is_measure:
            value = F.bround(c, 2)
        else:
            value = c
        parts.append(value.alias(f.wire_key))
    text = F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})
    # Spark quotes non-finite numbers; wire records carry them bare, as Python's json does.
    keys = "|".join(re.escape(f.wire_key) for f in spec.measures)
    text = F.regexp_replace(text, f'"({keys})":"(NaN|Infinity|-Infinity)"', '"$1":$2')
    integers = "|".join(re.escape(f.wire_key) for f in spec.measures if f.wire_type == "integer")
    return F.regexp_replace(text, f'"({integers})":"(-?[0-9]+)"', '"$1":$2') if integers else text


def number_text(c: Column | str) -> Column:
    """Shortest decimal text of a double, without exponent and without a trailing ``.0``."""
    c = _col(c)
    text = c.cast("string")
    plain = F.regexp_replace(text, r"\.0$", "")
    # With an exponent the text is d.dddE±n: move the decimal point in the text, digit for digit.
    sign = F.regexp_extract(text, "^-", 0)
    digits = F.concat(F.regexp_extract(text, r"([0-9])\.", 1),
                      F.regexp_replace(F.regexp_extract(text, r"\.([0-9]+)E", 1), "0+$", ""))
    power = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.rpad(digits, F.greatest(F.length(digits), power + 1), F.lit("0"))
    rest = F.substr(whole, power + 2)
    large = F.concat(F.substr(whole, F.lit(1), power + 1), F.when(rest != "", F.concat(F.lit("."), rest)).otherwise(""))
    return F.when(text.contains("E"), F.concat(sign, F.when(power < 0, small).otherwise(large))).otherwise(plain)


def csv_quoted(text: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def export_time_text(ts: Column | str, offset: str = SOURCE_OFFSET) -> Column:
    """Local time at ``offset`` with the offset's hours as suffix; fractions only when non-zero."""
    wall = local_wall_time(ts, offset)
    base = F.date_format(wall, "yyyy-MM-dd HH:mm:ss")
    frac = F.regexp_replace(F.date_format(wall, "SSSSSS"), "0+$", "")
    suffix = offset[:3] if offset.endswith(":00") else offset
    return F.concat(base, F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")), F.lit(suffix))


def export_line(columns: list[tuple[str, str]], offset: str = SOURCE_OFFSET) -> Column:
    """A CSV data line: ``id`` bare, every other value quoted, nulls as empty fields.

    ``columns`` lists (name, kind) with kind one of id, text, number, time.
    """
    fields = []
    for name, kind in columns:
        c = F.col(name)
        if kind == "id":
            rendered = c.cast("string")
        elif kind == "number":
            rendered = csv_quoted(number_text(c))
        elif kind == "time":
            rendered = csv_quoted(export_time_text(c, offset))
        else:
            rendered = csv_quoted(c)
        fields.append(F.coalesce(rendered, F.lit("")))
    return F.concat_ws(",", *fields)
