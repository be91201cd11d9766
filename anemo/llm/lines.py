"""Lines repeated across documents: all but the first document's copies go.

Every line gets a 128-bit hash of its key (white space stripped at both ends,
A-Z lower-cased). The hashes are range-partitioned together with document and
position, so a line that a third of all documents share is spread over many
tasks. Each task streams its sorted rows, remembers only the first document of
the current hash, and reports the later ones. A hash that crosses a partition
border is settled with one small row per partition. The result is a compressed
bitmap per document; texts are not moved to find it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from .store import written

WHITE_SPACE = b" \t\n\v\f\r"
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

LINES = "hi long, lo long, doc long, line int"
# kind: 0 a line to drop; 1 a line of the partition's first hash, which may have begun
# in an earlier partition; 2 the partition's last hash with its first document.
SEEN = "kind int, hi long, lo long, doc long, line int, first_doc long"


def line_keys(text: str) -> list[bytes]:
    return [line.strip(WHITE_SPACE) for line in text.encode("utf-8", "replace").translate(LOWER).split(b"\n")]


def _code_points(key: bytes) -> int:
    return len(key) if key.isascii() else len(key.decode("utf-8", "replace"))


def _hash_lines(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, numbers, digests = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for number, key in enumerate(line_keys(text.as_py())):
                    if len(key) >= min_chars and _code_points(key) >= min_chars:
                        docs.append(doc)
                        numbers.append(number)
                        digests.append(xxhash.xxh3_128_digest(key))
            halves = np.frombuffer(b"".join(digests), dtype=">i8").astype(np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(docs, pa.int64()), pa.array(numbers, pa.int32())],
                names=["hi", "lo", "doc", "line"])
    return run


def _later_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream rows sorted by hash, document and line; keep one hash and one document in mind."""
    names = ["kind", "hi", "lo", "doc", "line", "first_doc"]
    leading = key = first = None
    for batch in batches:
        if not batch.num_rows:
            continue
        hi, lo, doc, line = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        starts = np.ones(len(hi), dtype=bool)
        starts[1:] = (hi[1:] != hi[:-1]) | (lo[1:] != lo[:-1])
        begin = np.flatnonzero(starts)
        firsts = doc[begin]
        if key == (hi[0], lo[0]):
            firsts[0] = first
        elif leading is None:
            leading = (hi[0], lo[0])
        first_doc = firsts[np.cumsum(starts) - 1]
        kind = ((hi == leading[0]) & (lo == leading[1])).astype(np.int32)
        told = (doc != first_doc) | (kind == 1)
        yield pa.RecordBatch.from_arrays([pa.array(c[told]) for c in (kind, hi, lo, doc, line, first_doc)], names=names)
        key, first = (hi[-1], lo[-1]), firsts[-1]
    if key is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([2], pa.int32()), *(pa.array([int(v)], pa.int64()) for v in key), pa.array([None], pa.int64()),
             pa.array([None], pa.int32()), pa.array([int(first)], pa.int64())], names=names)


@F.pandas_udf(BinaryType())
def _bitmap(dropped: pd.Series) -> pd.Series:
    def pack(lines: np.ndarray) -> bytes:
        keep = np.ones(int(max(lines)) // 8 * 8 + 8, dtype=bool)  # whole bytes: no stray zeros at the end
        keep[np.asarray(lines)] = False
        return zlib.compress(np.packbits(keep).tobytes())
    return dropped.map(pack)


@F.pandas_udf(StructType([StructField("text", StringType()), StructField("n_lines", LongType()),
                          StructField("n_dropped", LongType())]))
def _apply(text: pd.Series, bitmap: pd.Series) -> pd.DataFrame:
    rows = []
    for body, packed in zip(text, bitmap):
        lines = body.split("\n")
        kept = lines
        if packed is not None:
            bits = np.unpackbits(np.frombuffer(zlib.decompress(packed), dtype=np.uint8))
            kept = [line for i, line in enumerate(lines) if i >= len(bits) or bits[i]]
            body = "\n".join(kept)
        rows.append((body, len(lines), len(lines) - len(kept)))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


def keep_bitmaps(docs: DataFrame, min_chars: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, keep_bitmap) of the documents that lose lines.

    A line is lost when its key has ``min_chars`` code points or more and a
    document with a smaller id holds it too; that document keeps all its copies.
    The bitmap is zlib-compressed, one bit per line, first line in the highest
    bit, 1 for keep; lines past its end are kept. Ids are longs. Rows without id
    or text neither lose lines nor count as holders; rows that share an id are
    one document. An empty table gives an empty result; other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).dropna()
    lines = written(source.mapInArrow(_hash_lines(min_chars), LINES), "line-hashes")
    order = ["hi", "lo", "doc", "line"]
    seen = written(lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_later_copies, SEEN),
                   "line-copies")
    # One row per partition at most, so the broadcast does not grow with the rows of a hash.
    carried = seen.where("kind = 2").groupBy("hi", "lo").agg(F.min("first_doc").alias("carried"))
    open_rows = (seen.where("kind = 1").join(F.broadcast(carried), ["hi", "lo"], "left")
                 .where(F.col("doc") != F.least("first_doc", "carried")))
    dropped = seen.where("kind = 0").select("doc", "line").unionByName(open_rows.select("doc", "line"))
    return (dropped.groupBy("doc").agg(F.collect_list("line").alias("lines"))
            .select(F.col("doc").alias(id_col), _bitmap("lines").alias("keep_bitmap")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of the texts, plus ``n_lines`` and ``n_dropped``.

    ``n_lines`` counts the lines before. A null text counts as one empty line and
    becomes an empty text. Columns already named ``n_lines`` or ``n_dropped`` are
    replaced.
    """
    bitmaps = keep_bitmaps(docs, min_chars, id_col, text_col).select(F.col(id_col).alias("_doc"), "keep_bitmap")
    bitmaps = bitmaps.withColumnRenamed("keep_bitmap", "_keep_bitmap")
    joined = docs.join(bitmaps, docs[id_col].cast("long") == F.col("_doc"), "left")
    out = joined.withColumn("_kept", _apply(F.coalesce(text_col, F.lit("")), "_keep_bitmap"))
    return (out.withColumns({text_col: F.col("_kept.text"), "n_lines": F.col("_kept.n_lines"),
                             "n_dropped": F.col("_kept.n_dropped")})
            .drop("_doc", "_keep_bitmap", "_kept"))
