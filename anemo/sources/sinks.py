"""Writing readings, rejects and other outputs.

Parquet folders stand in for the SQL table where no database is reachable; the
JDBC writers are what a deployment with PostgreSQL uses. Writes either commit
whole or not at all (Spark's file commit protocol), which the replay-safe mode
relies on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import POSITION_COLUMNS


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def folder_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, on any file system Hadoop can reach."""
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath)


def is_single_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a file, not a folder of files."""
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    if not folder_exists(spark, path):
        return []
    fs, hpath = _fs_path(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def latest_version(spark: SparkSession, root: str) -> tuple[str | None, str]:
    """The newest committed version folder under ``root`` and the name for the next one.

    Versions are folders ``v000001``, ``v000002``...; a version counts once its
    ``_SUCCESS`` marker exists, so a failed write leaves the previous one current.
    """
    versions = [n for n in list_folder(spark, root) if n.startswith("v") and n[1:].isdigit()]
    done = [n for n in versions if folder_exists(spark, os.path.join(root, n, "_SUCCESS"))]
    current = os.path.join(root, done[-1]) if done else None
    number = int(versions[-1][1:]) + 1 if versions else 1
    return current, os.path.join(root, f"v{number:06d}")


def append_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Insert rows into an existing SQL table, one transaction per Spark partition.

    ``numPartitions`` caps the concurrent connections; ``batchsize`` groups inserts.
    Connection settings (user, password, driver) come from the caller.
    """
    writer = df.write.mode("append").option("batchsize", str(batch_size))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.jdbc(url, table, mode="append", properties=properties or {})


def without_positions(batch: DataFrame, present: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The rows of ``batch`` whose position ``present`` lacks.

    Only positions within the batch's offset range of each topic partition are
    compared, so a new batch is not checked against all that came before.
    """
    keys = keys or POSITION_COLUMNS
    # One row per topic partition.
    reach = F.broadcast(batch.groupBy("topic", "partition").agg(F.min("offset").alias("_from"), F.max("offset").alias("_to")))
    near = present.select(*keys).join(reach, ["topic", "partition"]).where("offset between _from and _to")
    return batch.join(near.select(*keys), keys, "left_anti")


def append_new_positions_parquet(batch: DataFrame, target: str, staging: str,
                                 keys: list[str] | None = None) -> None:
    """Replay-safe append: stage the batch, then add only positions the target lacks.

    The staged copy fixes the batch's content, so a repeated run compares the same
    rows. The anti join reads only the key columns of the target; rows already
    present (from an earlier or failed-and-repeated run) are skipped.
    """
    keys = keys or POSITION_COLUMNS
    spark = batch.sparkSession
    batch.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    if folder_exists(spark, target):
        staged = without_positions(staged, spark.read.parquet(target), keys)
    staged.dropDuplicates(keys).write.mode("append").parquet(target)


def append_new_positions_jdbc(batch: DataFrame, url: str, table: str, staging_table: str,
                              properties: dict[str, str] | None = None) -> None:
    """Replay-safe JDBC load: overwrite a staging table, then insert positions the target lacks.

    The final statement runs in the database, so it is atomic there. It needs the
    target to carry topic, partition and offset columns beside the readings.
    """
    props = dict(properties or {})
    # Topic names have 249 characters at most; a bounded type can be compared and indexed.
    types = "topic VARCHAR(249)"
    batch.write.mode("overwrite").option("createTableColumnTypes", types).jdbc(url, staging_table, properties=props)
    # Creates the target with the batch's columns the first time; adds no rows.
    batch.limit(0).write.mode("append").option("createTableColumnTypes", types).jdbc(url, table, properties=props)
    spark = batch.sparkSession
    cols = ", ".join(f'"{c}"' for c in batch.columns)
    statement = (
        f'INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging_table} s WHERE NOT EXISTS '
        f'(SELECT 1 FROM {table} t WHERE t."topic" = s."topic" '
        f'AND t."partition" = s."partition" AND t."offset" = s."offset")')
    jvm = spark.sparkContext._jvm
    java_props = jvm.java.util.Properties()
    for k, v in props.items():
        java_props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, java_props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(statement)
        conn.commit()
        stmt.close()
    finally:
        conn.close()
