"""Cleaning log lines and checking that they hold exactly one JSON value.

Everything here is a Column expression, so it runs inside whole-stage code
generation on the executors and serves batch and streaming input alike.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The code points Python's str.strip() removes: Unicode white space plus the
# information separators U+001C to U+001F (29 characters in all).
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The white space JSON itself allows around and between tokens.
JSON_WHITESPACE = " \t\n\r"

BOM = "\ufeff"

# Bare non-finite tokens Spark's JSON reader accepts but Python's json module does not.
_EXTRA_NON_FINITE = r"[+]INF|[+]Infinity|-INF(?!inity)|[+]NaN|-NaN"
# A JSON string literal, used to blank out strings before looking for bare tokens. The
# possessive quantifiers never backtrack, so a string of any length needs no stack.
_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'
# A string value that consists of a quoted non-finite name, quotes included.
_ESCAPED_NON_FINITE = r'"\\"(NaN|Infinity|-Infinity)\\""'
# Stand-ins for bare non-finite tokens when values are compared: numbers no sensor sends.
_NON_FINITE_NUMBERS = {"-Infinity": "-1.2345678987654321e-301", "Infinity": "1.2345678987654321e-301",
                       "NaN": "1.2345678987654321e-302"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line(line: Column | str) -> Column:
    """Remove one leading byte-order mark, then leading and trailing white space as str.strip does."""
    line = _col(line)
    no_bom = F.when(line.startswith(BOM), F.substr(line, F.lit(2))).otherwise(line)
    return F.btrim(no_bom, F.lit(PY_WHITESPACE))


def strip_json_whitespace(text: Column | str) -> Column:
    """Remove the white space json.loads tolerates around a document."""
    return F.btrim(_col(text), F.lit(JSON_WHITESPACE))


def is_blank(stripped: Column | str) -> Column:
    return F.length(_col(stripped)) == 0


def probe_digest(text: Column | str) -> Column:
    return F.xxhash64(_col(text)).cast("string")


def probe_input(text: Column | str, digest: Column) -> Column:
    """``[<text>,"<digest>"]``: the text wrapped for ``probe_parse``."""
    return F.concat(F.lit("["), _col(text), F.lit(',"'), digest, F.lit('"]'))


def probe_parse(wrapped: Column) -> Column:
    return F.from_json(wrapped, T.ArrayType(T.StringType()), {"allowSingleQuotes": "false"})


def probe_canonical(probe: Column) -> Column:
    """The probed value as the reader re-serializes it (objects compact, bare NaN quoted)."""
    return F.element_at(probe["items"], 1)


def extra_non_finite(text: Column | str) -> Column:
    """True when the text holds a bare ``+INF``, ``-INF``, ``+Infinity`` or signed NaN.

    Spark's reader accepts those tokens; to Python only NaN, Infinity and
    -Infinity are JSON. A plain substring test comes first: almost no text holds
    them, so the regular expressions run only on the few that might.
    """
    text = _col(text)
    maybe = text.contains("INF") | text.contains("+Inf") | text.contains("NaN")
    return F.when(
        maybe & text.rlike(_EXTRA_NON_FINITE),
        F.regexp_replace(text, _STRING_LITERAL, '""').rlike(_EXTRA_NON_FINITE),
    ).otherwise(F.lit(False))


def probe_is_json(probe: Column, text: Column | str) -> Column:
    """True when the probed text is exactly one JSON value under Python's rules."""
    items = probe["items"]
    whole = (F.size(items) == 2) & (F.element_at(items, 2) == probe["digest"])
    return F.coalesce(whole, F.lit(False)) & ~extra_non_finite(text)


# Key of the marker object that follows an object text in ``object_probe_input``.
MARKER_KEY = "__anemo_digest__"


def object_probe_input(text: Column | str, digest: Column) -> Column:
    """``[<object text>,{"<marker>":"<digest>"}]``: an object wrapped for ``object_probe_parse``.

    The reader hands over a bare ``NaN`` in quotes; a string that really holds those
    quotes gets U+0001 before the last one, so that both stay apart.
    """
    text = _col(text)
    marked = F.when(text.contains('"\\"'), F.regexp_replace(text, _ESCAPED_NON_FINITE, r'"\\"$1\\u0001\\""')).otherwise(text)
    return F.concat(F.lit("["), marked, F.lit(',{"' + MARKER_KEY + '":"'), digest, F.lit('"}]'))


def object_probe_parse(wrapped: Column, fields: T.StructType) -> Column:
    """Parse a wrapped object straight into ``fields`` plus the marker: one parse checks and extracts.

    Both elements are objects, so they share one struct type; the object's keys
    outside ``fields`` are skipped, yet still checked for syntax by the reader.
    """
    element = T.StructType(list(fields.fields) + [T.StructField(MARKER_KEY, T.StringType(), True)])
    return F.from_json(wrapped, T.ArrayType(element), {"allowSingleQuotes": "false"})


def object_probe_whole(items: Column, digest: Column) -> Column:
    return F.coalesce((F.size(items) == 2) & (F.element_at(items, 2)[MARKER_KEY] == digest), F.lit(False))


def starts_object(text: Column | str) -> Column:
    return _col(text).startswith("{")


def json_value_key(text: Column | str) -> Column:
    """A text that is equal for equal JSON values: sorted keys, one spelling per number, types kept.

    Bare NaN and infinities, which the variant parser refuses, are compared as
    numbers of their own. Objects with repeated keys must keep the last value, as
    Python's json module reads them: build the column inside ``last_key_wins`` so
    the variant parser is resolved in that mode. Texts that are no JSON stand for
    themselves.
    """
    text = _col(text)
    finite = text
    for token, number in _NON_FINITE_NUMBERS.items():
        finite = F.regexp_replace(finite, rf"(?<=^|[:,\[\s]){token}(?=[,\]}}\s]|$)", number)
    maybe = text.contains("NaN") | text.contains("Infinity")
    parsed = F.try_parse_json(text)
    return F.coalesce(F.to_json(parsed), F.when(maybe, F.to_json(F.try_parse_json(finite))), text)


@contextmanager
def last_key_wins(spark):
    """Resolve variant parsing in DataFrames built inside the block with repeated keys allowed, last wins.

    The mode is fixed into the parse expression when the DataFrame is analyzed,
    so the session setting is restored on leaving the block.
    """
    key = "spark.sql.variant.allowDuplicateKeys"
    old = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def value_hash(text: Column | str) -> Column:
    """A 128-bit hash of a text as a struct of two independent 64-bit hashes.

    Used as a compact join key: it keeps shuffles small and makes a collision
    among hundreds of billions of rows practically impossible.
    """
    text = _col(text)
    return F.struct(F.xxhash64(text).alias("h1"), F.xxhash64(F.lit("anemo"), text).alias("h2"))
