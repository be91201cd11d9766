"""Document fingerprints: bottom-k sketches of the five-word shingles of a text.

A sketch is the sorted array of the k smallest hashes among a text's distinct
shingles. The sketch of several parts is the k smallest of their sketches together,
so parts can be fingerprinted apart and merged. Two sketches estimate how much two
texts resemble each other, how much of one lies in the other, and how many distinct
shingles each has; texts with at most k shingles are compared exactly. Everything is
a column expression: texts are not exploded, shuffled or handed to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"[ \t-\r]+"
SHINGLE_WORDS = 5
SIZE = 128
# Hashes are spread evenly over the signed longs.
LOWEST, SPAN = float(-(1 << 63)), float(1 << 64)


def shingle_hashes(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """One hash per run of ``shingle_words`` words, repeats included.

    Words are runs of anything but white space. A shorter text is one shingle, a
    text without words has none, and neither has a null text.
    """
    words = F.transform(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), ""), lambda w: F.xxhash64(w))

    def joined(codes: Column) -> Column:
        # The lambda sees the hashed words as a variable, so they are computed once for each text.
        starts = F.slice(codes, 1, F.greatest(F.size(codes) - (shingle_words - 1), F.least(F.size(codes), F.lit(1))))
        return F.transform(starts, lambda first, i: F.xxhash64(first, *(F.get(codes, i + k) for k in range(1, shingle_words))))
    return F.flatten(F.transform(F.array(words), joined))


def sketch(text: Column, size: int = SIZE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The ``size`` smallest distinct shingle hashes of a text, ascending; empty for a text without words."""
    return F.slice(F.array_sort(F.array_distinct(shingle_hashes(text, shingle_words))), 1, size)


def merge(left: Column, right: Column, size: int = SIZE) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.array_sort(F.array_union(left, right)), 1, size)


def merge_sketches(parts: DataFrame, keys: list[str], sketch_col: str = "sketch", size: int = SIZE) -> DataFrame:
    """One sketch for each group of ``keys`` from the sketches of its parts, however many.

    Hashes are made distinct first and ranked within their group, so that only a
    group's smallest hashes are gathered, also where a third of all parts belong to it.
    Null sketches add nothing; a group without any hash has an empty sketch.
    """
    hashes = parts.select(*keys, F.explode_outer(sketch_col).alias("_hash")).distinct()
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.asc_nulls_last("_hash")))
    return (hashes.withColumn("_place", place).where(F.col("_place") <= size)
            .groupBy(*keys).agg(F.array_sort(F.collect_list("_hash")).alias(sketch_col)))


def distinct_shingles(one: Column, size: int = SIZE) -> Column:
    """How many distinct shingles the sketched text has: exact below ``size``, else from its largest kept hash."""
    share = (F.element_at(one, -1).cast("double") - F.lit(LOWEST)) / F.lit(SPAN)
    return F.when(F.size(one) < size, F.size(one).cast("double")).otherwise(F.lit(size - 1) / share)


def resemblance(left: Column, right: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of either text that both have; 1 for two texts without words."""
    both = merge(left, right, size)
    shared = F.size(F.array_intersect(both, F.array_intersect(left, right)))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def containment(left: Column, right: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of ``left`` that ``right`` has too; 1 if ``left`` has none."""
    together = distinct_shingles(merge(left, right, size), size)
    shared = resemblance(left, right, size) * together
    return F.when(F.size(left) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(left, size)))


def as_text(one: Column) -> Column:
    """A sketch as base64 text of its hashes, eight bytes each."""
    return F.base64(F.unhex(F.array_join(F.transform(one, lambda h: F.lpad(F.hex(h), 16, "0")), "")))


def fingerprint_documents(docs: DataFrame, size: int = SIZE, shingle_words: int = SHINGLE_WORDS,
                          text_col: str = "text") -> DataFrame:
    """``docs`` with ``sketch``: the bottom-k sketch of each whole text.

    Null and empty texts have an empty sketch; repeated rows get the same one; an
    empty table gives an empty result. A column named ``sketch`` is replaced, all
    others stay.
    """
    return docs.withColumn("sketch", sketch(F.col(text_col), size, shingle_words))
