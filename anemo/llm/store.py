"""Intermediate tables of the corpus operators, written once to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import work_dir


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet under ``spark.checkpoint.dir`` and read back.

    Cuts the lineage: what reads the result twice does not compute it twice, and
    a lost executor costs a re-read, not a recomputation.
    """
    path = f"{work_dir(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
