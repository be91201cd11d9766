"""Packing documents into training sequences of fixed length by minimum bin slack.

Documents are tokenized and cut into full windows and one rest each. How many
rests there are of each length is all that the packing needs: a table of at most
one row per length. For every sequence a subset-sum search over a bitset picks the
lengths that fill it closest to capacity, and that choice is repeated as often as
the counts allow. The plan stays small however many documents there are; Spark
then numbers the pieces of each length and joins them to their places.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..operators.ids import dense_numbering
from .store import written

CAPACITY = 2048
END_ID = 1
# How byte-level BPE vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# tiktoken gives up on longer runs of white space; such texts take the slower library.
LONG_SPACE = re.compile(r"\s{10000}")
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
ROWS_PER_BUCKET = 1 << 20


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a tokenizer file, whose ids are its merge ranks."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in printable}
    shown |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    ranks = {bytes(shown[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _load_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> list[int]:
    """The ids of a whole text, special tokens not added."""
    if LONG_SPACE.search(text):
        return _load_tokenizer(path).encode(text, add_special_tokens=False).ids
    return load_encoding(path).encode(text, allowed_special="all")


def _cut(tokenizer: str, capacity: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, kept = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*token_ids(text.as_py(), tokenizer), END_ID], dtype="<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    rows.append((doc, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
                    if keep_ids:
                        kept.append(piece.astype(np.int32))
            columns = list(zip(*rows)) or [[]] * 5
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            arrays = [pa.array(c, pa.int64()) for c in columns]
            if keep_ids:
                names, arrays = [*names, "ids"], [*arrays, pa.array(kept, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(arrays, names=names)
    return run


def fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths, the longest among them, whose sum comes closest to ``capacity``.

    Bit s of the bitset says that sum s can be reached; each length enters in
    powers of two up to its count, and the sets before each entry lead back from
    the best sum to the counts that make it.
    """
    longest = max(counts)
    room = capacity - longest
    reached, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        times = 1
        while left > 0 and not reached >> room & 1:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= reached << (length * times) & mask
            left -= times
            times *= 2
    total = reached.bit_length() - 1
    chosen = {longest: 1}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + times
            total -= length * times
    return chosen


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, from_rank, to_rank, per_sequence, first_sequence, first_offset) that place all pieces."""
    left = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    rows, sequence = [], 0
    while left:
        chosen = fill(left, capacity)
        repeats = min(left[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in chosen.items():
            rows.append((length, used[length], used[length] + n * repeats, n, sequence, offset))
            used[length] += n * repeats
            offset += n * length
            left[length] -= n * repeats
            if not left[length]:
                del left[length]
        sequence += repeats
    return rows


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, keep_ids: bool = False,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    A document is its token ids and an end id (1); it is cut every ``capacity``
    ids, so each id lies in one piece, and no sequence holds more than
    ``capacity``. With ``keep_ids`` the pieces carry their ``ids``. ``tokenizer``
    is the path of a byte-level BPE tokenizer file that every worker can read.
    Null and empty texts are the end id alone; a row with null id is packed like
    any other; repeated rows are packed once each; an empty table gives an empty
    result. Other columns are ignored.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    schema = PIECES + (", ids array<int>" if keep_ids else "")
    pieces = written(source.mapInArrow(_cut(tokenizer, capacity, keep_ids), schema), "packing-pieces")
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    buckets = 1 + sum(counts.values()) // ROWS_PER_BUCKET
    slim = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
    ranked = dense_numbering(slim, ["length"], ["_bucket"], ["doc_id", "start"], 0, "_rank")
    places = spark.createDataFrame(
        plan(counts, capacity), "length long, low long, high long, each long, sequence long, first_offset long")
    at = F.col("_rank") - F.col("low")
    # The plan's size depends on the capacity alone, not on the documents.
    return (ranked.join(F.broadcast(places), "length").where("_rank >= low and _rank < high")
            .select(F.col("doc_id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens",
                    (F.col("sequence") + F.floor(at / F.col("each"))).alias("sequence_id"),
                    (F.col("first_offset") + at % F.col("each") * F.col("length")).alias("offset"),
                    *(["ids"] if keep_ids else [])))
