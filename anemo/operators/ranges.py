"""Sets of topic positions as ranges: few rows however many messages they cover.

A range is (topic, partition, start, end), end exclusive, as Kafka counts. Offsets
are read in order, so what a loader has stored is a handful of ranges per partition,
and comparing a batch with them replaces a join with every stored position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schema import POSITION_COLUMNS

PARTITION = ["topic", "partition"]
RANGES = "topic string, partition int, start bigint, end bigint"
BUCKET = 20  # bits: offsets are sorted and compared within spans of a million


def _bucket(offset: Column) -> Column:
    return F.shiftright(offset, BUCKET)


def _combined(left: DataFrame, right: DataFrame, keep) -> DataFrame:
    """The stretches where ``keep(ranges of left there, ranges of right there)`` holds, as long as possible."""
    edges = None
    for ranges, sides in ((left, (1, 0)), (right, (0, 1))):
        marks = F.array(*(F.struct(F.col(c).alias("start"), F.lit(s * sides[0]).alias("a"), F.lit(s * sides[1]).alias("b"))
                          for c, s in (("start", 1), ("end", -1))))
        marked = ranges.where("start < end").select(*PARTITION, F.inline(marks))
        edges = marked if edges is None else edges.unionByName(marked)
    order = Window.partitionBy(*PARTITION).orderBy("start")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    held = (edges.groupBy(*PARTITION, "start").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
            .select(*PARTITION, "start", F.lead("start").over(order).alias("end"),
                    F.sum("a").over(upto).alias("a"), F.sum("b").over(upto).alias("b"))
            .where(keep(F.col("a"), F.col("b"))))
    begins = F.coalesce(F.col("start") != F.lag("end").over(order), F.lit(True))
    return (held.withColumn("_begins", begins).withColumn("_run", F.sum(F.col("_begins").cast("long")).over(upto))
            .groupBy(*PARTITION, "_run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_run"))


def union(left: DataFrame, right: DataFrame) -> DataFrame:
    """The positions in either, overlapping and touching ranges joined."""
    return _combined(left, right, lambda a, b: (a > 0) | (b > 0))


def difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """The positions of ``left`` that ``right`` lacks."""
    return _combined(left, right, lambda a, b: (a > 0) & (b == 0))


def position_ranges(rows: DataFrame) -> DataFrame:
    """The offsets of ``rows`` (topic, partition, offset), repeated ones included, as ranges.

    Offsets are sorted within spans of a million, so no task sorts a whole partition.
    """
    spans = rows.select(*POSITION_COLUMNS).distinct().withColumn("_span", _bucket(F.col("offset")))
    place = F.row_number().over(Window.partitionBy(*PARTITION, "_span").orderBy("offset"))
    pieces = (spans.withColumn("_run", F.col("offset") - place).groupBy(*PARTITION, "_span", "_run")
              .agg(F.min("offset").alias("start"), (F.max("offset") + 1).alias("end")).drop("_span", "_run"))
    return union(pieces, pieces.limit(0))


def _joined(rows: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    spans = ranges.where("start < end").select(
        F.col("topic").alias("_t"), F.col("partition").alias("_p"), "start", "end",
        F.explode(F.sequence(_bucket(F.col("start")), _bucket(F.col("end") - 1))).alias("_span"))
    here = ((F.col("topic") == F.col("_t")) & (F.col("partition") == F.col("_p")) & (_bucket(F.col("offset")) == F.col("_span"))
            & (F.col("offset") >= F.col("start")) & (F.col("offset") < F.col("end")))
    return rows.join(spans, here, how)


def inside(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """The rows whose position lies in a range."""
    return _joined(rows, ranges, "left_semi")


def outside(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """The rows whose position lies in no range, those without a position included."""
    return _joined(rows, ranges, "left_anti")
