"""Messages that a loader committed past without storing or rejecting them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import SOURCE_OFFSET
from ..operators.classify import classify_messages, for_both_sinks
from ..operators.joins import measured
from ..operators.ranges import BUCKET, PARTITION, outside, position_ranges, union
from ..operators.sequence import running_count
from ..schema import POSITION_COLUMNS, FieldSpec
from ..session import work_dir
from .load import load_ledger, store_noted


def lost_messages(messages: DataFrame, positions: DataFrame, stored: DataFrame, rejected: DataFrame) -> DataFrame:
    """The messages below the loader's position that neither table holds, with ``run``: lost ones in a row share it.

    ``positions`` has one row per topic partition (topic, partition, position); a
    partition without one has lost nothing. What the tables hold is compared as ranges.
    """
    held = union(position_ranges(stored), position_ranges(rejected))
    below = (messages.join(F.broadcast(positions), PARTITION).where(F.col("offset") < F.col("position")).drop("position")
             .dropDuplicates(POSITION_COLUMNS))
    lost = outside(below.select(*POSITION_COLUMNS), held).withColumn("_lost", F.lit(True))
    marked = (below.select(*POSITION_COLUMNS).join(lost, POSITION_COLUMNS, "left")
              .select(*POSITION_COLUMNS, F.col("_lost").isNull().alias("_held"), F.shiftright("offset", BUCKET).alias("_bucket")))
    runs = running_count(marked, PARTITION, ["offset"], "_held", "run").where(~F.col("_held"))
    return below.join(runs.select(*POSITION_COLUMNS, "run"), POSITION_COLUMNS)


def reload_lost(messages: DataFrame, positions: DataFrame, spec: FieldSpec, root: str, offset: str = SOURCE_OFFSET) -> DataFrame:
    """Load what was lost after all, each position once; returns one row per lost range.

    ``root`` holds the loader's ``readings`` and ``rejects``. Committed positions stay as
    they are. A second run finds nothing and returns no rows.
    """
    spark = messages.sparkSession
    readings, rejects = os.path.join(root, "readings"), os.path.join(root, "rejects")
    staged = os.path.join(work_dir(spark, "reload_lost_messages"), "lost")
    lost_messages(messages, positions, spark.read.parquet(readings), spark.read.parquet(rejects)).write.parquet(staged)
    lost = classify_messages(spark.read.parquet(staged), spec, offset)
    found = os.path.join(os.path.dirname(staged), "ranges")
    stored = F.col("outcome") == "stored"
    (lost.join(spark.read.parquet(staged).select(*POSITION_COLUMNS, F.col("run").alias("_run")), POSITION_COLUMNS)
     .groupBy(*PARTITION, "_run").agg(
         F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("messages"),
         F.count(F.when(stored, 1)).alias("stored"), F.count(F.when(~stored, 1)).alias("rejected"))
     .drop("_run").write.parquet(found))
    # The ledger may hold lost positions, so it does not decide here; it learns of them.
    ledger = load_ledger(spark, root)
    store_noted(for_both_sinks(lost, spec), spec, ledger, measured(ledger.loaded()))
    return spark.read.parquet(found)
