"""Looking after the readings table: one clean table for analysis, and old readings moved to an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import PY_WHITESPACE
from ..functions.time import SOURCE_OFFSET, utc_date
from ..operators.classify import classify_messages
from ..session import work_dir
from ..sources.sinks import folder_exists, latest_version, list_folder
from ..sources.tables import Tables
from .hourly_table import hourly_parts, merged_parts, with_means
from .power_reports import in_range


def curate_readings(spark: SparkSession, source: str, target: str | None = None, offset: str = SOURCE_OFFSET) -> DataFrame:
    """One row per turbine and instant from the stored readings and the topic, written to ``target``.

    Labels that differ in letter case or outer white space are one turbine. Each measure
    is the last to arrive that is finite and in its physical range, so replays, NaN and
    impossible values never replace a good one; the stored table arrived before the topic.
    """
    tables = Tables(spark, source)
    spec = tables.spec
    nothing = F.lit(None)
    stored = tables.stored_readings.select(
        *spec.columns, F.struct(F.lit(0).alias("source"), F.col("id").cast("long").alias("id"),
                                nothing.cast("timestamp").alias("published_at"), nothing.cast("string").alias("topic"),
                                nothing.cast("int").alias("partition"), nothing.cast("long").alias("offset")).alias("_arrived"))
    loaded = classify_messages(tables.topic_messages, spec, offset).where("outcome = 'stored'").select(
        *spec.columns, F.struct(F.lit(1).alias("source"), nothing.cast("long").alias("id"), "published_at", "topic",
                                "partition", "offset").alias("_arrived"))
    turbine = F.lower(F.btrim("turbine_id", F.lit(PY_WHITESPACE)))
    rows = stored.unionByName(loaded).withColumn("turbine", turbine).where("turbine <> '' and timestamp is not null")
    last_good = [F.max_by(c, F.when(in_range(spec, c), F.col("_arrived"))).alias(c) for c in spec.measure_columns]
    curated = rows.groupBy("turbine", "timestamp").agg(F.count(F.lit(1)).alias("source_rows"), *last_good)
    path = f"{target or work_dir(spark, 'curate_readings')}/curated"
    curated.write.parquet(path)
    return spark.read.parquet(path)


def _completed(spark: SparkSession, root: str, part: str) -> list[str]:
    """The folders of ``part`` written by runs that completed."""
    return [f"{root}/{part}/{run}" for run in list_folder(spark, f"{root}/readings")
            if folder_exists(spark, f"{root}/readings/{run}/_SUCCESS")]


def archived_readings(spark: SparkSession, root: str) -> DataFrame:
    """All readings that were retired under ``root``."""
    return spark.read.parquet(*_completed(spark, root, "archive"))


def retired_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hourly statistics of all readings that were retired under ``root``."""
    return with_means(merged_parts(spark.read.parquet(*_completed(spark, root, "hourly"))))


def retire_readings(readings: DataFrame, root: str, first_kept_day: str) -> DataFrame:
    """Move readings of UTC days before ``first_kept_day`` to the archive under ``root``; return those that stay.

    ``readings`` is the table on the first run; later runs continue the table under
    ``root/readings``. A run writes the archive and the hourly statistics first. The
    table without the retired rows comes last and makes the run count: a run that fails
    leaves the table as it was, and what it had written is never read.
    """
    spark = readings.sparkSession
    current, following = latest_version(spark, f"{root}/readings")
    table = spark.read.parquet(current) if current else readings
    old = F.coalesce(utc_date("timestamp") < F.lit(first_kept_day).cast("date"), F.lit(False))
    if current and table.where(old).isEmpty():
        return table
    version = following.rsplit("/", 1)[1]
    archive = f"{root}/archive/{version}"
    table.where(old).write.mode("overwrite").parquet(archive)
    hourly_parts(spark.read.parquet(archive)).write.mode("overwrite").parquet(f"{root}/hourly/{version}")
    table.where(~old).write.mode("overwrite").parquet(following)
    return spark.read.parquet(following)


def retire_old_readings(spark: SparkSession, source: str, target: str | None = None,
                        first_kept_day: str = "2026-01-25") -> DataFrame:
    """Per UTC day: its readings, whether they were retired, and the hourly statistics kept of them."""
    root = target or work_dir(spark, "retire_old_readings")
    kept = retire_readings(Tables(spark, source).stored_readings, root, first_kept_day)
    day = utc_date("timestamp").alias("utc_date")
    rows = archived_readings(spark, root).select(day, F.lit(True).alias("retired")).unionByName(kept.select(day, F.lit(False).alias("retired")))
    days = rows.groupBy("utc_date", "retired").agg(F.count(F.lit(1)).alias("readings"))
    hours = retired_hours(spark, root).groupBy(utc_date("hour_start").alias("_day")).agg(F.count(F.lit(1)).alias("_hours"))
    return days.join(hours, F.col("retired") & (F.col("utc_date") == F.col("_day")), "left").select(
        "utc_date", "retired", "readings", F.coalesce("_hours", F.lit(0)).cast("long").alias("hourly_rows"))
