"""Secrets in text: sure patterns, and weak parts that only count together.

An account name, a short password or a server address alone means little; found
close to each other they are a usable credential. Parts are cut into scopes, bins
as wide as the gap across which parts still belong together, and joined with the
nearest complementary parts of the neighbouring bins. That needs two positions per
kind and bin, so documents full of candidates never yield pairs of them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .store import written

SCOPE = 200  # characters between parts that still belong together
# kind: pattern, group whose length counts, fewest characters of it. The first three stand alone.
SURE = {
    "assign": (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
WEAK = {
    "account": (r"(?i:\b(?:user|username|login|client_?id|account|access_?key_?id))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9@._-]+)", 1, 3),
    "credential": (r"(?i:\b(?:pwd|pass|key|auth|credential))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 6),
    "endpoint": (r"(?i:\bhttps?://|\b(?:host|server|endpoint)\x20*[:=]\x20*)([A-Za-z0-9.-]+)", 1, 4),
}
KINDS = [*SURE, *WEAK]
# What a kind is part of: who signs in, with what, and where.
ROLE = {"assign": "secret", "hex": "secret", "credential": "secret", "access": "name", "account": "name", "endpoint": "place"}
# A weak part is reported when all of these roles are near it.
NEEDS = {"account": ("secret",), "credential": ("name",), "endpoint": ("name", "secret")}
GROUP = 64  # matches whose positions are added up in one go
SPANS = "array<struct<start:int,kind:int,end:int>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used inside."""
    return F.element_at(F.transform(F.array(value), use), 1)


def find_spans(text: Column, kind: str) -> Column:
    """All non-overlapping matches of a kind from the left, as (start, kind, end) in characters.

    Splitting the text at the pattern gives the gaps between the matches; the
    lengths of gaps and matches add up to the positions.
    """
    pattern, group, least = (SURE | WEAK)[kind]
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    matches = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    counted = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length) if group else matches
    parts = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(matches)).alias("gap"), matches.alias("match"), counted.alias("counted"))

    def spans(group: Column, at: Column) -> Column:
        nothing = F.struct(at.alias("at"), F.array().cast(SPANS).alias("spans"))
        return F.aggregate(group, nothing, lambda seen, p: F.struct(
            (seen["at"] + p["gap"] + p["match"]).alias("at"),
            F.when(p["counted"] >= least, F.concat(seen["spans"], F.array(F.struct(
                (seen["at"] + p["gap"]).alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                (seen["at"] + p["gap"] + p["match"]).alias("end"))))).otherwise(seen["spans"]).alias("spans")),
            lambda seen: seen["spans"])

    def placed(groups: Column) -> Column:
        lengths = F.transform(groups, lambda g: F.aggregate(g, F.lit(0), lambda n, p: n + p["gap"] + p["match"]))
        begins = F.aggregate(lengths, F.array(F.lit(0)), lambda seen, n: F.concat(seen, F.array(F.element_at(seen, -1) + n)))
        return F.flatten(F.zip_with(groups, F.slice(begins, F.lit(1), F.size(groups)), spans))

    # Positions are added up group by group: a list that grows match by match is copied each time.
    groups = _once(parts, lambda all_parts: F.transform(
        F.sequence(F.lit(0), F.size(all_parts), F.lit(GROUP)), lambda i: F.slice(all_parts, i + 1, GROUP)))
    walk = _once(groups, placed)
    return F.when(text.rlike(pattern), walk).otherwise(F.array().cast(SPANS))


def _binned(parts: DataFrame, scope: int) -> DataFrame:
    """Each part once for every bin that it reaches into."""
    return parts.withColumn("bin", F.explode(F.sequence(F.floor(F.col("start") / scope), F.floor(F.col("end") / scope))))


def _near(parts: DataFrame, weak: DataFrame, role: str, scope: int) -> DataFrame:
    """The weak parts with at most ``scope`` characters between them and a part of ``role``.

    Bins are ``scope`` wide: any part in the same bin is near, of the bin before only
    the last end can decide, of the bin after only the first start.
    """
    ends = (_binned(parts.where(F.col("role") == role), scope).groupBy("id", "bin")
            .agg(F.min("start").alias("first"), F.max("end").alias("last")))
    none = F.lit(None).cast("int")
    seen = F.array(F.struct((F.col("bin") - 1).alias("bin"), none.alias("before"), F.col("first").alias("after")),
                   F.struct("bin", none.alias("before"), none.alias("after")),
                   F.struct((F.col("bin") + 1).alias("bin"), F.col("last").alias("before"), none.alias("after")))
    around = ends.select("id", F.inline(seen))
    gap = F.coalesce(F.col("start") - F.col("before"), F.col("after") - F.col("end"), F.lit(0))
    return _binned(weak, scope).join(around, ["id", "bin"]).where(gap <= scope).select(weak.columns).distinct()


def find_secrets(docs: DataFrame, scope: int = SCOPE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, base, linked): spans of sure patterns, and of weak parts whose complements are near.

    Spans are (start, kind, end) by start, then kind as listed in ``KINDS``, in
    characters, end exclusive. Two parts are near when at most ``scope`` characters
    lie between them, however long they are. A null text has no spans. doc_id must be a key; a row without
    id keeps its base spans and links nothing. Other columns are ignored.
    """
    text = F.coalesce(text_col, F.lit(""))
    found = written(docs.select(
        F.col(id_col).alias("id"), F.array_sort(F.concat(*(find_spans(text, k) for k in SURE))).alias("base"),
        F.concat(*(find_spans(text, k) for k in WEAK)).alias("weak")), "secret-spans")
    role = F.get(F.lit([ROLE[k] for k in KINDS]), "kind")
    parts = (found.where("size(weak) > 0").select("id", F.inline(F.concat("base", "weak")))
             .withColumn("role", role))
    linked = []
    for kind, needs in NEEDS.items():
        weak = parts.where(F.col("kind") == KINDS.index(kind))
        linked.append(reduce(lambda left, need: _near(parts, left, need, scope), needs, weak).select("id", "start", "kind", "end"))
    linked = (reduce(DataFrame.unionByName, linked).groupBy("id")
              .agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("linked")))
    return (found.join(linked, "id", "left")
            .select(F.col("id").alias(id_col), "base", F.coalesce("linked", F.array().cast(SPANS)).alias("linked")))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    names = F.lit(KINDS)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")
