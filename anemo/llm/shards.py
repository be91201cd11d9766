"""Splitting a corpus into shards of equal bytes by histogram sort.

Rows are ordered by a hash of their text, then of their id, so equal texts lie side
by side. Candidate boundaries are laid over the key space and the exact bytes
between them are counted over all partitions; boundaries that are not yet close
enough to their share are probed again, more finely, around where it must lie.
Only counts travel until then; the rows are exchanged once, when all splitters stand.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ids import dense_numbering
from .store import written

HALF = 31  # bits of the key from the text, and as many from the id
PROBES = 256
TOLERANCE = 0.001


def _bits(value: Column) -> Column:
    return F.xxhash64(value).bitwiseAND(F.lit((1 << HALF) - 1))


def _probe(keyed: DataFrame, lows: set[int], width: int, step: int) -> dict[int, list[int]]:
    """Exact bytes in each step of the brackets that start at ``lows``, multiples of their ``width``."""
    low = F.col("key") - F.col("key") % F.lit(width)
    counted = (keyed.withColumn("low", low).where(F.col("low").isin(*lows))
               .groupBy("low", F.expr(f"(key - low) div {step}").alias("at")).agg(F.sum("size").alias("size")))
    found = {low: [0] * (width // step) for low in lows}
    for row in counted.collect():
        found[row["low"]][row["at"]] = row["size"]
    return found


def find_splitters(keyed: DataFrame, parts: int, tolerance: float = TOLERANCE) -> list[int]:
    """``parts - 1`` keys that cut (key, size) into parts of equal size.

    Each is off by ``tolerance`` of a part at most, or by the rows of a single key.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    target = {i: total * i // parts for i in range(1, parts)}
    splitters = dict.fromkeys(target, 0)
    # Per open splitter: where its bracket starts and the bytes below it. All steps of a round are equally wide.
    search = {i: (0, 0) for i in target if total}
    width = 1 << 2 * HALF
    while search:
        step = max(1, width // PROBES)
        counts = _probe(keyed, {low for low, _ in search.values()}, width, step)
        following = {}
        for i, (low, below) in search.items():
            at = 0
            while at < width // step - 1 and below + counts[low][at] <= target[i]:
                below += counts[low][at]
                at += 1
            after = below + counts[low][at]
            splitters[i] = low + step * (at if target[i] - below <= after - target[i] else at + 1)
            if min(target[i] - below, after - target[i]) > tolerance * total / parts and step > 1:
                following[i] = (low + at * step, below)
        search, width = following, step
    return [splitters[i] for i in sorted(splitters)]


def shard_by_bytes(docs: DataFrame, shards: int = 8, rows_per_range: int = 1 << 20, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``docs`` with ``shard`` and ``slot``: shards of nearly equal bytes, slots gapless from 0 in each.

    A row's size is the UTF-8 length of its text plus one; a null text counts as
    empty. Equal texts stay in one shard unless they outweigh the tolerance. Each
    shard is sorted in ranges of about ``rows_per_range`` rows, so no task holds a
    whole shard. Repeated rows get a slot each, rows without id too. Columns named
    ``shard`` and ``slot`` are replaced.
    """
    text = F.coalesce(text_col, F.lit(""))
    key = F.shiftleft(_bits(text), HALF).bitwiseOR(_bits(F.col(id_col)))
    size = F.octet_length(text).cast("long") + 1
    keyed = written(docs.select(key.alias("key"), size.alias("size")), "shard-keys")
    ranges = 1 + keyed.count() // (shards * rows_per_range)
    splitters = find_splitters(keyed, shards * ranges)
    part = F.size(F.filter(F.lit(splitters), lambda s: s <= F.col("_key"))) if len(splitters) > 64 else \
        reduce(lambda n, s: n + (F.col("_key") >= s).cast("int"), splitters, F.lit(0))
    ranged = docs.drop("shard", "slot").withColumn("_key", key).withColumn("_range", part)
    ranged = ranged.withColumn("shard", F.floor(F.col("_range") / ranges).cast("int"))
    return dense_numbering(ranged, ["shard"], ["_range"], ["_key", id_col], 0, "slot").drop("_key", "_range")
