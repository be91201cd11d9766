"""Gapless numbering without moving all rows into one task.

A global ``row_number()`` sorts every row in a single task. Instead, rows are
cut into bounded buckets (for example a topic partition and ``offset div N``),
the buckets are counted (a small table with map-side combine), a running sum
over that small table gives each bucket its first number, and ``row_number()``
runs inside each bucket only. The result equals the global numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per numbering bucket: bounds the rows one window task sorts.
DEFAULT_BUCKET_ROWS = 1 << 20


def dense_numbering(df: DataFrame, group_cols: list[str], bucket_cols: list[str], order_cols: list[str],
                    start: Column | int = 1, name: str = "row_id") -> DataFrame:
    """Number rows 0.. within each group in (bucket, order) order, plus ``start``.

    ``start`` may be a column (for example the next free offset of a partition).
    Buckets must be ordered consistently with ``order_cols``.
    """
    keys = group_cols + bucket_cols
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    before = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    if group_cols:
        before = Window.partitionBy(*group_cols).orderBy(*bucket_cols).rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(*keys, F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_bucket_base"))
    within = Window.partitionBy(*keys).orderBy(*order_cols)
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = df.join(bases, keys).withColumn(
        name, start_col + F.col("_bucket_base") + F.row_number().over(within) - F.lit(1))
    return numbered.drop("_bucket_base")


def assign_row_ids(readings: DataFrame, start: Column | int, bucket_rows: int = DEFAULT_BUCKET_ROWS,
                   name: str = "id") -> DataFrame:
    """Ids ``start``, ``start+1``, ... for rows keyed by topic position.

    Within a partition a higher offset gets a higher id; partitions follow each
    other in (topic, partition) order. The ids depend only on the positions, so a
    replayed batch gets the same ids again.
    """
    df = readings.withColumn("_bucket", F.floor(F.col("offset") / F.lit(bucket_rows)))
    out = dense_numbering(df, [], ["topic", "partition", "_bucket"], ["offset"], start, name)
    return out.drop("_bucket")
