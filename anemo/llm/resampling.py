"""Drawing the documents that look most like a target text collection.

Word runs are hashed into buckets; how much more often the target uses a bucket than
the corpus does is its gain, and a document's weight is the sum of its gains. Random
noise, fixed by the document's id, turns the weights into scores whose highest values
are a weighted sample without replacement. The cutoff is found by weighted
medians: every partition tells its median and size, the median of those medians
splits the candidates, and at least a quarter of them is settled each time. Only
the winners are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .contamination import words
from .store import written

BUCKETS = 10_000
MEMORY = 1 << 19  # word runs whose bucket a worker remembers
# Rows with higher keys are drawn first: by score, then the smaller id, then the earlier of repeated rows.
KEY = ["score", "by_id", "by_row"]


class _Bucket(dict):
    """The bucket of a word run, remembered."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, run: bytes) -> int:
        if len(self) >= MEMORY:
            self.clear()
        self[run] = bucket = zlib.crc32(run) % self.buckets
        return bucket


def features(text: str | None, bucket: _Bucket, longest_run: int) -> np.ndarray:
    """The buckets of all runs of 1 to ``longest_run`` words, repeats included."""
    one = words(text)
    runs = [one, *(list(map(b" ".join, zip(*(one[i:] for i in range(n))))) for n in range(2, longest_run + 1))]
    return np.fromiter(map(bucket.__getitem__, (run for kind in runs for run in kind)), dtype=np.int64, count=sum(map(len, runs)))


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS, longest_run: int = 1, text_col: str = "text") -> np.ndarray:
    """How often each bucket occurs in all texts; one array of counts per partition is added up."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, counts = _Bucket(buckets), np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(features(text.as_py(), bucket, longest_run), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])
    total = np.zeros(buckets, dtype=np.int64)
    for row in docs.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more often the target uses each bucket, rounded down; one is added to each count."""
    size, wanted = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([floor(1000 * log((t + 1) * size / ((s + 1) * wanted))) for s, t in zip(corpus.tolist(), target.tolist())])


def _weigh(gains: np.ndarray, longest_run: int):
    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bucket = _Bucket(len(gains))
        for batch in texts:
            rows = []
            for text in batch:
                found = features(text, bucket, longest_run)
                # Runs of 1 to r words: n, n - 1, ... of them, as far as the text goes.
                rows.append((len(words(text)) if longest_run > 1 else len(found), len(found), gains[found].sum()))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])
    return weigh


def _above(columns: list[np.ndarray], key: tuple | None, unbounded: bool) -> np.ndarray:
    """Which rows have a higher key; all or none of them where there is no key to compare with."""
    if key is None:
        return np.full(len(columns[0]), unbounded)
    higher, level = np.zeros(len(columns[0]), dtype=bool), np.ones(len(columns[0]), dtype=bool)
    for column, value in zip(columns, key):
        higher |= level & (column > value)
        level &= column == value
    return higher


def _halves(low: tuple | None, pivot: tuple | None, high: tuple | None):
    """Per partition: size and median key of the candidates above the pivot and of the others.

    Candidates lie above ``low`` and not above ``high``.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            keys = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            held = _above(keys, low, True) & ~_above(keys, high, False)
            parts.append([c[held] for c in keys])
        if not parts:
            return
        keys = [np.concatenate(c) for c in zip(*parts)]
        upper, rows = _above(keys, pivot, False), []
        for side in (True, False):
            half = [c[upper == side] for c in keys]
            if len(half[0]):
                # The lower of two middle rows: never the highest of several, so each pass settles some.
                middle = np.lexsort(half[::-1])[(len(half[0]) - 1) // 2]
                rows.append((side, len(half[0]), *(int(c[middle]) for c in half)))
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), names=["upper", "n", *KEY])
    return measure


def _weighted_median(medians: list) -> tuple[int, ...]:
    medians = sorted((*(r[c] for c in KEY), r.n) for r in medians)
    reached = np.cumsum([m[-1] for m in medians])
    return medians[int(np.searchsorted(reached, reached[-1] / 2))][:-1]


def find_cutoff(keys: DataFrame, wanted: int) -> tuple[int, ...] | None:
    """The key that exactly ``wanted`` of all rows lie above; None if all of them do. Keys are ``KEY`` and distinct.

    Each pass counts the candidates on both sides of the weighted median of the
    partitions' medians, drops the side that cannot hold the cutoff, and brings the
    medians for the next pass.
    """
    low = pivot = high = None
    while True:
        rows = keys.mapInArrow(_halves(low, pivot, high), "upper boolean, n long, " + ", ".join(f"{c} long" for c in KEY)).collect()
        upper, lower = ([r for r in rows if r.upper == side] for side in (True, False))
        above = sum(r.n for r in upper)
        if pivot is not None and above == wanted:
            return pivot
        if above > wanted:
            low, rest = pivot, upper
        else:
            wanted, high, rest = wanted - above, pivot, lower
        if wanted >= sum(r.n for r in rest):
            return low
        pivot = _weighted_median(rest)


def numbered_in_order(rows: DataFrame, order: list, name: str) -> DataFrame:
    """``rows`` with their place in the whole order, from 1: one range sort, then a small table of partition sizes."""
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    ordered = written(ordered, "resampling-winners")
    part = F.shiftright("_at", 33)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per partition.
    bases = F.broadcast(sizes.select("_part", before.alias("_before")))
    place = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return ordered.withColumn("_part", part).join(bases, "_part").withColumn(name, place).drop("_at", "_part", "_before")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest_run: int = 1,
             buckets: int = BUCKETS, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_features, weight, score, rank): all documents, and in which order ``percent`` of them are drawn.

    ``target`` has a text column of the same name. Only documents of ``min_words``
    words or more are drawn, ``percent`` in a hundred of them, highest scores first and
    smaller ids first among equals; the others have no rank. Words are runs of letters,
    digits and anything beyond ASCII, with A-Z as a-z. Ids are longs; repeated rows are
    drawn one by one, and a row without id has neither score nor rank. Null and empty
    texts have no features and weight 0. An empty target or table is fine; other columns
    are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest_run, text_col), bucket_counts(target, buckets, longest_run, text_col))
    weighed = docs.select(F.col(id_col).cast("long").alias("_id"), _weigh(gains, longest_run)(text_col).alias("_w"))
    chance = F.conv(F.left(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("_id").cast("string")), 256), F.lit(8)), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((chance + 0.5) / 4294967296.0)))
    scored = written(weighed.select("_id", "_w.*").withColumns({"score": F.col("weight") + noise, "_row": F.monotonically_increasing_id()}),
                     "resampling-scores")
    keys = [F.col("score"), -F.col("_id"), -F.col("_row")]
    able = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    wanted = scored.where(able).count() * percent // 100
    result = [F.col("_id").alias(id_col), "n_features", "weight", "score"]
    won = F.lit(False)
    if wanted:
        cutoff = find_cutoff(scored.where(able).select(*(k.alias(c) for k, c in zip(keys, KEY))), wanted)
        won = able if cutoff is None else able & (F.struct(*keys) > F.struct(*(F.lit(v).cast("long") for v in cutoff)))
    winners = numbered_in_order(scored.where(won), [F.desc("score"), F.asc("_id"), F.asc("_row")], "rank")
    others = scored.where(~F.coalesce(won, F.lit(False))).select(*result, F.lit(None).cast("long").alias("rank"))
    return winners.select(*result, "rank").unionByName(others)
