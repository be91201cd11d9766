"""Benchmark passages in training documents, found with suffix arrays over the documents.

Each task cuts its documents into shards of bounded size, encodes their words in
the benchmark's vocabulary and sorts the word suffixes that can still match: a
suffix array of the shard. Every benchmark suffix is looked up by binary search;
its interval gives all places where it occurs verbatim, and neighbouring places
join into the longest matches. Documents are never shuffled or compared with each
other. The benchmark is sent to the tasks in blocks of bounded size, one at a time.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .store import written

# ASCII bytes that are no digit or letter separate words; A-Z become a-z; other bytes stay.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                   for c in range(256))
FILTER_BITS = 22


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def _pack(ids: np.ndarray, first: int, count: int, bits: int) -> np.ndarray:
    """One integer of ``count`` words for every suffix, starting ``first`` words in; ids end in padding."""
    n = max(0, len(ids) - first - count + 1)
    key = ids[first:first + n].copy()
    for j in range(1, count):
        key <<= bits
        key |= ids[first + j:first + j + n]
    return key


def _bisect(values: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, after: bool) -> np.ndarray:
    """Binary search of each wanted value inside its own interval of ``values``."""
    low, high = low.copy(), high.copy()
    while (busy := low < high).any():
        middle = (low + high) >> 1
        value = values[np.where(busy, middle, 0)]
        right = busy & ((value <= wanted) if after else (value < wanted))
        low = np.where(right, middle + 1, low)
        high = np.where(busy & ~right, middle, high)
    return low


class Windows:
    """The benchmark's windows of one length: their sorted keys and where they stand."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, length: int, bits: int):
        self.length, self.bits = length, bits
        per = 63 // bits
        self.parts = [(at, min(per, length - at)) for at in range(0, length, per)]
        keys = np.stack([_pack(ids, at, n, bits)[starts] for at, n in self.parts])
        order = np.lexsort(keys[::-1])
        keys, self.places = keys[:, order], starts[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
        self.first = np.append(np.flatnonzero(new), len(order))  # places of window w: first[w] to first[w + 1]
        self.keys = keys[:, new]
        self.at = np.full(len(ids) + 1, -1)  # the window that begins at each place
        self.at[self.places] = np.cumsum(new) - 1
        self.maybe = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.maybe[self._slot(self.keys[0])] = True

    @staticmethod
    def _slot(key: np.ndarray) -> np.ndarray:
        return (key.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All shard positions where a window begins, ascending, and which window that is."""
        at, n = self.parts[0]
        leading = _pack(ids, at, n, self.bits)
        # Suffixes whose first words open no window can match nothing: leave them out of the array.
        suffixes = np.flatnonzero(self.maybe[self._slot(leading)])
        suffixes = suffixes[suffixes + self.length <= len(ids)]
        columns = [leading[suffixes]]
        for at, n in self.parts[1:]:
            key = ids[suffixes + at]
            for j in range(1, n):
                key = (key << self.bits) | ids[suffixes + at + j]
            columns.append(key)
        order = np.lexsort(columns[::-1])
        low = np.zeros(self.keys.shape[1], dtype=np.int64)
        high = np.full(self.keys.shape[1], len(order), dtype=np.int64)
        for column, wanted in zip(columns, self.keys):
            column = column[order]
            if len(column):
                low, high = _bisect(column, low, high, wanted, False), _bisect(column, low, high, wanted, True)
        found = np.flatnonzero(low < high)
        copies = high[found] - low[found]
        window = np.repeat(found, copies)
        place = suffixes[order[np.arange(len(window)) - np.repeat(np.cumsum(copies) - copies, copies) + low[window]]]
        order = np.argsort(place)
        return place[order], window[order]

    def _edges(self, place: np.ndarray, window: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        """The (shard position, benchmark position) where matches begin (``step`` -1) or end (1).

        A window may stand at several places of the benchmark. A match goes on at those
        places where the neighbouring windows agree too. That depends on the two windows
        alone, so it is settled once for each pair of neighbours, however often it occurs.
        """
        near = np.full(len(place), -2)  # no window there
        if step < 0:
            beside = np.flatnonzero(place[1:] == place[:-1] + 1) + 1
        else:
            beside = np.flatnonzero(place[1:] == place[:-1] + 1)
        near[beside] = window[beside + step]
        pairs, pair = np.unique(window * (self.keys.shape[1] + 3) + near + 2, return_inverse=True)
        own, other = np.divmod(pairs, self.keys.shape[1] + 3)
        copies = self.first[own + 1] - self.first[own]
        of = np.repeat(np.arange(len(pairs)), copies)
        there = self.places[np.arange(len(of)) - np.repeat(np.cumsum(copies) - copies, copies) + self.first[own[of]]]
        edge = self.at[there + step] != other[of] - 2
        of, there = of[edge], there[edge]
        count = np.bincount(of, minlength=len(pairs))
        begin = np.cumsum(count) - count
        times = count[pair]
        row = np.repeat(np.arange(len(place)), times)
        return place[row], there[np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times) + begin[pair[row]]]

    def runs(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(shard position, benchmark position, words) of every match that cannot be made longer."""
        place, window = self.find(ids)
        (begin, there), (end, last) = self._edges(place, window, -1), self._edges(place, window, 1)
        # Along one diagonal, matches follow each other: the first beginning belongs to the first end.
        opening, closing = np.lexsort((begin, begin - there)), np.lexsort((end, end - last))
        return begin[opening], there[opening], end[closing] - begin[opening] + self.length


class Benchmark:
    """One block of benchmark texts, ready to be searched for in documents."""

    def __init__(self, ids: pa.Array, texts: Iterable[str | None], window: int):
        self.ids = ids
        vocabulary: dict[bytes, int] = {}
        coded = [[vocabulary.setdefault(w, len(vocabulary) + 1) for w in words(t)] for t in texts]
        sizes = np.array([len(c) for c in coded], dtype=np.int64)
        self.vocabulary = vocabulary
        self.begin = np.cumsum(sizes + 1) - sizes - 1
        codes = np.zeros(int((sizes + 1).sum()) + window, dtype=np.int64)
        for at, c in zip(self.begin, coded):
            codes[at:at + len(c)] = c
        bits = max(1, len(vocabulary).bit_length())
        by_length: dict[int, list[np.ndarray]] = {}
        for at, n in zip(self.begin, sizes):
            if n:
                length = min(window, int(n))
                by_length.setdefault(length, []).append(np.arange(at, at + n - length + 1))
        self.windows = [Windows(codes, np.concatenate(starts), length, bits) for length, starts in by_length.items()]

    def matches(self, ids: np.ndarray) -> np.ndarray:
        """Rows (item, item_start, position, n_words) by position: the longest match of each item that begins there."""
        rows = []
        for windows in self.windows:
            place, there, n_words = windows.runs(ids)
            item = np.searchsorted(self.begin, there, "right") - 1
            rows.append(np.stack([item, there - self.begin[item], place, n_words], axis=1))
        found = np.concatenate(rows) if rows else np.zeros((0, 4), dtype=np.int64)
        found = found[np.lexsort((found[:, 1], -found[:, 3], found[:, 0], found[:, 2]))]
        new = np.ones(len(found), dtype=bool)
        new[1:] = (found[1:, 0] != found[:-1, 0]) | (found[1:, 2] != found[:-1, 2])
        return found[new]


def _search(benchmark, id_type: str, shard_words: int):
    @F.arrow_udf(f"struct<n_words:int,matches:array<struct<item_id:{id_type},item_start:int,start:int,n_words:int>>>")
    def search(text: pa.Array) -> pa.Array:
        index = benchmark.value
        code = index.vocabulary.get
        sizes, counts, found = [], [], []

        def flush(shard: list[list[int]]) -> None:
            n = np.array([len(c) for c in shard], dtype=np.int64)
            begin = np.cumsum(n + 1) - n - 1
            ids = np.zeros(int((n + 1).sum()) + 1, dtype=np.int64)
            for at, c in zip(begin, shard):
                ids[at:at + len(c)] = c
            rows = index.matches(ids)
            doc = np.searchsorted(begin, rows[:, 2], "right") - 1
            rows[:, 2] -= begin[doc]
            sizes.extend(n)
            counts.extend(np.bincount(doc, minlength=len(shard)))
            found.append(rows)

        shard: list[list[int]] = []
        held = 0
        for one in text:
            coded = [code(w, 0) for w in words(one.as_py())]
            shard.append(coded)
            held += len(coded)
            if held >= shard_words:
                flush(shard)
                shard, held = [], 0
        if shard:
            flush(shard)
        rows = np.concatenate(found) if found else np.zeros((0, 4), dtype=np.int64)
        columns = [index.ids.take(pa.array(rows[:, 0])), *(pa.array(c, pa.int32()) for c in rows.T[1:])]
        structs = pa.StructArray.from_arrays(columns, names=["item_id", "item_start", "start", "n_words"])
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int32()), pa.ListArray.from_arrays(offsets, structs)],
                                          names=["n_words", "matches"])
    return search


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 16 << 20,
                            shard_words: int = 1 << 19, id_col: str = "doc_id", text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, matches): verbatim matches of ``window`` words or more, per document.

    A match is (item_id, item_start, start, n_words), in words, as long as it runs; where
    several places of an item match from the same word on, the longest match counts.
    An item of fewer words matches as a whole. Case of A-Z and everything between
    words are ignored. The benchmark is broadcast in blocks of about ``block_bytes``
    of text, one at a time: a larger one is searched for in several passes over the
    documents, which are written in between. Null texts have no
    words; items without words match nothing; a repeated item is reported per row;
    an empty benchmark leaves every document without matches. Other columns are
    ignored.
    """
    out, n_words, matches = _with_matches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", benchmark,
                                          window, block_bytes, shard_words, item_col, item_text_col)
    return out.select(F.col("id").alias(id_col), n_words.alias("n_words"), matches.alias("matches"))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 16 << 20,
                               shard_words: int = 1 << 19, text_col: str = "text", item_col: str = "item_id",
                               item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without any match, all columns unchanged; rows are matched as above, null texts stay."""
    found, _, matches = _with_matches(docs, text_col, benchmark, window, block_bytes, shard_words, item_col, item_text_col)
    return found.where(F.size(matches) == 0).select(docs.columns)


def _with_matches(docs: DataFrame, text_col: str, benchmark: DataFrame, window: int, block_bytes: int, shard_words: int,
                  item_col: str, item_text_col: str) -> tuple[DataFrame, Column, Column]:
    """``docs`` with what was found of each benchmark block, and the columns of all words and matches."""
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // block_bytes
    prefix = "_found"
    while any(c.startswith(prefix) for c in docs.columns):
        prefix += "_"
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == block).toArrow()
        index = spark.sparkContext.broadcast(Benchmark(rows["id"].combine_chunks(), rows["text"].to_pylist(), window))
        docs = docs.withColumn(f"{prefix}{block}", _search(index, items.schema["id"].dataType.simpleString(), shard_words)(text_col))
        if n_blocks > 1:
            docs = written(docs, "benchmark-passages")
            index.unpersist()
    found = [F.col(f"{prefix}{block}") for block in range(n_blocks)]
    return docs, found[0]["n_words"].cast("long"), F.concat(*(f["matches"] for f in found))


def covered_words(matches: Column) -> Column:
    """How many words of a document lie inside any of its matches, overlaps counted once."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), (m["start"] + m["n_words"]).alias("end"))))
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("covered"))
    return F.aggregate(spans, zero, lambda seen, s: F.struct(
        F.greatest(seen["end"], s["end"]).alias("end"),
        (seen["covered"] + F.greatest(F.lit(0), s["end"] - F.greatest(seen["end"], s["start"]))).alias("covered")),
        lambda seen: seen["covered"])
