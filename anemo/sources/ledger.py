"""What a loader has stored, as ranges of positions kept beside its tables.

A load notes the ranges it is about to store, stores them, and then counts them as
loaded. Where a load failed in between, the next one looks at the stored positions
themselves, and only within the noted ranges.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators.ranges import RANGES, inside, position_ranges, union
from ..schema import POSITION_COLUMNS
from .sinks import folder_exists, latest_version


class LoadLedger:
    """Versions of the loaded ranges under ``root``, for the tables in ``sinks``; one load at a time may write."""

    def __init__(self, spark: SparkSession, root: str, sinks: list[str]):
        self.spark, self.sinks = spark, sinks
        self.begun, self.done = os.path.join(root, "begun"), os.path.join(root, "done")

    def loaded(self) -> DataFrame:
        """All loaded positions as ranges. Tables filled before the ledger began are read once."""
        done, _ = latest_version(self.spark, self.done)
        begun, _ = latest_version(self.spark, self.begun)
        loaded = self.spark.read.parquet(done) if done else self.spark.createDataFrame([], RANGES)
        failed = begun is not None and (done is None or os.path.basename(begun) > os.path.basename(done))
        if failed or done is None:
            for sink in self.sinks:
                if folder_exists(self.spark, sink):
                    stored = self.spark.read.parquet(sink).select(*POSITION_COLUMNS)
                    # Without any finished load, all that the tables hold is in doubt.
                    loaded = union(loaded, position_ranges(inside(stored, self.spark.read.parquet(begun)) if done else stored))
        return loaded

    def begin(self, loaded: DataFrame, batch: DataFrame) -> str:
        """Note the ranges of a batch that is about to be stored beside those loaded; returns the version's name."""
        _, version = latest_version(self.spark, self.begun)
        union(loaded, batch).coalesce(1).write.parquet(version)
        return os.path.basename(version)

    def finish(self, version: str) -> None:
        """Count what the version noted as loaded."""
        self.spark.read.parquet(os.path.join(self.begun, version)).coalesce(1).write.parquet(os.path.join(self.done, version))
