"""Exports of the readings table: CSV as the database export looks, Parquet by day,
wire-record logs and a replay onto the topic."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.encode import csv_quoted, export_line, wire_record
from ..functions.time import SOURCE_OFFSET, local_date
from ..session import work_dir
from ..sources.tables import Tables
from ..sources.topic import append_outbox


def _kinds(df: DataFrame) -> list[tuple[str, str]]:
    out = []
    for f in df.schema.fields:
        if f.name == "id":
            out.append((f.name, "id"))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out.append((f.name, "number"))
        elif isinstance(f.dataType, T.TimestampType):
            out.append((f.name, "time"))
        else:
            out.append((f.name, "text"))
    return out


def export_lines(readings: DataFrame, offset: str = SOURCE_OFFSET) -> DataFrame:
    """id and the rendered CSV data line of every row."""
    return readings.select("id", export_line(_kinds(readings), offset).alias("line"))


def write_csv_export(readings: DataFrame, header: str, path: str, offset: str = SOURCE_OFFSET) -> None:
    """Write readings as CSV lines in ascending id order with CRLF ends and one header at the start.

    Rows are range-partitioned and sorted by id before the lines are rendered, so
    part files in name order hold ascending ids and each line is rendered once,
    after the shuffle. The header travels as a row with a null id, which sorts
    first and so starts the first file. An existing folder at ``path`` is an
    error: an export never replaces files it did not write.
    """
    spark = readings.sparkSession
    kinds = _kinds(readings)
    head = spark.createDataFrame([(header,)], "_header string")
    rows = readings.withColumn("_header", F.lit(None).cast("string")).unionByName(head, allowMissingColumns=True)
    ordered = rows.repartitionByRange(F.col("id").asc_nulls_first()).sortWithinPartitions(
        F.col("id").asc_nulls_first())
    line = F.when(F.col("_header").isNotNull(), F.col("_header")).otherwise(export_line(kinds, offset))
    ordered.select(line.alias("line")).write.mode("errorifexists").option("lineSep", "\r\n").text(path)


def export_readings_csv(spark: SparkSession, source: str, out_dir: str | None = None,
                        offset: str = SOURCE_OFFSET) -> DataFrame:
    """The readings table as CSV lines in id order, with offset-stamped local times."""
    readings = Tables(spark, source).stored_readings
    header = ",".join(f'"{c}"' for c in readings.columns)
    path = os.path.join(out_dir or work_dir(spark, "export_readings_csv"), "csv")
    write_csv_export(readings, header, path, offset)
    return export_lines(readings, offset)


def export_parquet_by_day(spark: SparkSession, source: str, out_dir: str | None = None,
                          offset: str = SOURCE_OFFSET) -> DataFrame:
    """Write the readings into one Parquet folder per local date; overwrite only the dates written.

    Returns, per local date (null included), the rows found there on reading
    the folders back, with the lowest and highest id.
    """
    readings = Tables(spark, source).stored_readings
    path = os.path.join(out_dir or work_dir(spark, "export_parquet_by_day"), "by_day")
    out = readings.withColumn("local_date", local_date("timestamp", offset))
    # One task writes a date, unless it is large: then Spark splits it.
    (out.hint("rebalance", "local_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("local_date").parquet(path))
    back = spark.read.parquet(path)
    return back.groupBy("local_date").agg(F.count(F.lit(1)).alias("readings"), F.min("id").alias("min_id"),
                                          F.max("id").alias("max_id"))


def encode_readings_to_log(spark: SparkSession, source: str, log_dir: str | None = None,
                           offset: str = SOURCE_OFFSET) -> DataFrame:
    """Stored rows as wire-record JSON lines, appended to a log folder with LF ends."""
    tables = Tables(spark, source)
    lines = tables.stored_readings.select("id", wire_record(tables.spec, offset).alias("line"))
    path = log_dir or os.path.join(work_dir(spark, "encode_readings_to_log"), "log")
    lines.select("line").write.mode("append").option("lineSep", "\n").text(path)
    return lines


def republish_table_to_topic(spark: SparkSession, source: str, out_dir: str | None = None,
                             offset: str = SOURCE_OFFSET) -> DataFrame:
    """Replay the readings table onto the topic, one keyless message per row.

    Messages wait in an outbox folder, ``topic``; how many there are for each partition
    is written beside it as ``partition_counts``.
    """
    tables = Tables(spark, source)
    records = tables.stored_readings.select("id", wire_record(tables.spec, offset).alias("value"))
    root = out_dir or work_dir(spark, "republish_table_to_topic")
    topic_path = os.path.join(root, "topic")
    append_outbox(records, topic_path)
    topic = spark.read.parquet(topic_path)
    topic.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("messages")).write.mode(
        "overwrite").parquet(os.path.join(root, "partition_counts"))
    return records


__all__ = ["export_readings_csv", "export_parquet_by_day", "encode_readings_to_log", "republish_table_to_topic",
           "export_lines", "write_csv_export", "csv_quoted"]
