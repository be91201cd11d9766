"""Joins of many rows with a result that is usually, but not surely, small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

BROADCAST_BYTES = 64 << 20


def measured(small: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``small``, computed once and marked for broadcast if its rows take at most ``max_bytes`` as text.

    Before a query runs, Spark takes an aggregate of a large table to be large and
    shuffles the rows joined with it. Measured first, a small one is sent to the rows
    instead; a large one is joined by shuffle as usual.
    """
    ensure_checkpoint_dir(small.sparkSession)
    small = small.checkpoint()
    size = small.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(small) if size <= max_bytes else small
