"""Ordered scans per key (previous row, sessions, trailing frames) that tolerate hot keys.

A window partitioned by turbine alone puts all of one turbine's rows in one
task; with a turbine holding a large share of the data that task is the job.
Here every key's rows are also cut by a time bucket (an hour by default): the
window runs per (key, bucket), and what crosses a bucket boundary (the last row
of the previous bucket, running counts, trailing rows) comes from a small
per-(key, bucket) summary table, whose own window holds one row per bucket.
With hourly buckets both windows stay bounded for any realistic reporting rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_HOUR

DEFAULT_BUCKET_MICROS = MICROS_PER_HOUR


def time_bucket(ts: Column | str, micros: int = DEFAULT_BUCKET_MICROS) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(micros)).cast("long")


def with_previous(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                  bucket: str = "_bucket") -> DataFrame:
    """Add ``prev_<c>`` for each carried column: its value on the previous row of the key.

    Rows are ordered by ``order`` within each key; ``bucket`` must be a coarse,
    order-compatible part of that ordering (for example ``time_bucket(ts)``). The
    first row of a key gets nulls. ``order`` should be total for a defined result.
    """
    within = Window.partitionBy(*keys, bucket).orderBy(*order)
    out = df
    for c in carry:
        out = out.withColumn(f"_lag_{c}", F.lag(c).over(within))
    out = out.withColumn("_first_in_bucket", F.row_number().over(within) == 1)
    last = df.groupBy(*keys, bucket).agg(
        F.max_by(F.struct(*carry), F.struct(*order)).alias("_last"))
    across = Window.partitionBy(*keys).orderBy(bucket)
    prev_last = last.select(*keys, bucket, F.lag("_last").over(across).alias("_prev_last"))
    out = out.join(prev_last, [*keys, bucket], "left")
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_first_in_bucket"), F.col(f"_prev_last.{c}"))
                             .otherwise(F.col(f"_lag_{c}")))
    return out.drop("_first_in_bucket", "_prev_last", *[f"_lag_{c}" for c in carry])


def running_count(df: DataFrame, keys: list[str], order: list[str], flag: str, name: str,
                  bucket: str = "_bucket") -> DataFrame:
    """Add ``name``: how many rows up to and including this one (in key order) have ``flag`` true."""
    within = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    flag_int = F.coalesce(F.col(flag).cast("long"), F.lit(0).cast("long"))
    out = df.withColumn("_local", F.sum(flag_int).over(within))
    per_bucket = df.groupBy(*keys, bucket).agg(F.sum(flag_int).alias("_bucket_flags"))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    bases = per_bucket.select(*keys, bucket, F.coalesce(F.sum("_bucket_flags").over(before), F.lit(0))
                              .alias("_base"))
    out = out.join(bases, [*keys, bucket], "left")
    return out.withColumn(name, F.col("_base") + F.col("_local")).drop("_local", "_base")


def trailing_mean(df: DataFrame, keys: list[str], order: list[str], value: str, rows: int, name: str,
                  bucket: str = "_bucket") -> DataFrame:
    """Add ``name``: the mean of ``value`` over this row and the ``rows - 1`` rows before it.

    Nulls are skipped by the mean (pass NaN as null to skip it too). The rows
    needed from earlier buckets are the last ``rows - 1`` of the concatenated
    per-bucket tails: each bucket keeps at most that many rows, so the tail table
    is small and its window per key is cheap.
    """
    need = rows - 1
    rank_from_end = Window.partitionBy(*keys, bucket).orderBy(*[F.col(c).desc() for c in order])
    tails = (df.withColumn("_from_end", F.row_number().over(rank_from_end))
             .filter(F.col("_from_end") <= need).drop("_from_end"))
    prior = Window.partitionBy(*keys).orderBy(bucket, *order).rowsBetween(-need, -1)
    tails = tails.withColumn("_carry", F.collect_list(F.struct(*order, value)).over(prior))
    tails = tails.withColumn("_first_tail", F.row_number().over(
        Window.partitionBy(*keys, bucket).orderBy(*order)) == 1)
    # The carried rows of a bucket are those before its first tail row.
    carry = (tails.filter("_first_tail").select(*keys, bucket, F.explode("_carry").alias("_c"))
             .select(*keys, bucket, *[F.col(f"_c.{c}").alias(c) for c in order],
                     F.col(f"_c.{value}").alias(value), F.lit(True).alias("_carried")))
    base = df.withColumn("_carried", F.lit(False))
    carry_full = carry
    for c in base.columns:
        if c not in carry_full.columns:
            carry_full = carry_full.withColumn(c, F.lit(None).cast(base.schema[c].dataType))
    both = base.unionByName(carry_full.select(*base.columns))
    frame = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(-need, 0)
    out = both.withColumn(name, F.avg(value).over(frame))
    return out.filter(~F.col("_carried")).drop("_carried")


def running_max_before(df: DataFrame, keys: list[str], order: list[str], value: str, name: str,
                       bucket: str = "_bucket") -> DataFrame:
    """Add ``name``: the largest ``value`` among rows of the key strictly before this one."""
    within = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = df.withColumn("_local_max", F.max(value).over(within))
    per_bucket = df.groupBy(*keys, bucket).agg(F.max(value).alias("_bucket_max"))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    bases = per_bucket.select(*keys, bucket, F.max("_bucket_max").over(before).alias("_prior_max"))
    out = out.join(bases, [*keys, bucket], "left")
    best = F.when(F.col("_prior_max").isNull(), F.col("_local_max")).when(
        F.col("_local_max").isNull(), F.col("_prior_max")).otherwise(F.greatest("_prior_max", "_local_max"))
    return out.withColumn(name, best).drop("_local_max", "_prior_max")
