"""The hourly statistics table, kept up to date load by load.

The table stores what can be merged (counts, sums, extremes) instead of means, so a
load only aggregates its own readings and merges them into the hours they belong to,
however late they are. It is kept by UTC day. Each load writes a new version: the days
that got readings, the ranges of positions counted so far, and a list of which version
holds which day. A version counts once that list is complete, so a load that fails is
simply repeated, and positions counted by an earlier version are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.stats import usable
from ..functions.time import SOURCE_OFFSET, utc_hour
from ..operators.classify import classify_messages, stored_readings
from ..operators.joins import measured
from ..operators.ranges import RANGES, outside, position_ranges, union
from ..schema import POSITION_COLUMNS
from ..session import work_dir
from ..sources.sinks import folder_exists, list_folder
from ..sources.tables import Tables

KEY = ["turbine_id", "hour_start"]
MEASURES = ["power", "wind_speed", "gear_temp"]
PARTS = ("turbine_id string, hour_start timestamp, readings bigint, n_power bigint, sum_power double, min_power double, "
         "max_power double, n_wind bigint, sum_wind double, max_gear_temp double")


def hourly_parts(readings: DataFrame) -> DataFrame:
    """Mergeable statistics per turbine and UTC hour."""
    power, wind = usable("power"), usable("wind_speed")
    rows = readings.where(F.col("turbine_id").isNotNull() & F.col("timestamp").isNotNull())
    return rows.groupBy("turbine_id", utc_hour("timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.count(power).alias("n_power"), F.sum(power).alias("sum_power"),
        F.min(power).alias("min_power"), F.max(power).alias("max_power"), F.count(wind).alias("n_wind"),
        F.sum(wind).alias("sum_wind"), F.max(usable("gear_temp")).alias("max_gear_temp"))


def merged_parts(parts: DataFrame) -> DataFrame:
    how = {"min_power": F.min, "max_power": F.max, "max_gear_temp": F.max}
    return parts.groupBy(*KEY).agg(*(how.get(c, F.sum)(c).alias(c) for c in parts.columns if c not in KEY))


def _versions(spark: SparkSession, root: str) -> tuple[str | None, str]:
    """The newest complete version and the folder of the next one."""
    names = [n for n in list_folder(spark, root) if n.startswith("v")]
    done = [n for n in names if folder_exists(spark, f"{root}/{n}/days/_SUCCESS")]
    return f"{root}/{done[-1]}" if done else None, f"{root}/v{int(names[-1][1:]) + 1 if names else 1:06d}"


def _read_days(spark: SparkSession, root: str, days: dict) -> DataFrame:
    """The statistics of the given days, each from the version that holds it."""
    if not days:
        return spark.createDataFrame([], PARTS)
    return spark.read.schema(PARTS).parquet(*(f"{root}/{version}/table/day={day}" for day, version in sorted(days.items())))


def _write_version(parts: DataFrame, version: str, days: dict) -> None:
    """Write the days of ``parts`` and the list of all days; ``days`` names the versions of the others."""
    spark = parts.sparkSession
    parts.withColumn("day", F.date_format("hour_start", "yyyy-MM-dd")).repartition("day").write.partitionBy("day").parquet(f"{version}/table")
    written = [n.split("=")[1] for n in list_folder(spark, f"{version}/table") if n.startswith("day=")]
    days = days | dict.fromkeys(written, version.rsplit("/", 1)[1])
    spark.createDataFrame(list(days.items()), "day string, version string").coalesce(1).write.parquet(f"{version}/days")


def _days(spark: SparkSession, version: str | None) -> dict:
    """Which version holds each day: one row per day."""
    return {r.day: r.version for r in spark.read.parquet(f"{version}/days").collect()} if version else {}


def start_hourly_table(readings: DataFrame, root: str) -> None:
    """Write the first version under ``root`` from readings that carry no position."""
    _write_version(hourly_parts(readings), _versions(readings.sparkSession, root)[1], {})


def add_to_hourly_table(readings: DataFrame, root: str) -> None:
    """Count readings keyed by topic position into the newest version; positions counted before change nothing.

    Only the days that got readings are read and written again.
    """
    spark = readings.sparkSession
    done, following = _versions(spark, root)
    counted = spark.createDataFrame([], RANGES)
    if done and folder_exists(spark, f"{done}/counted"):
        counted = measured(spark.read.parquet(f"{done}/counted"))
    new = outside(readings.select(*POSITION_COLUMNS, "turbine_id", "timestamp", *MEASURES), counted).dropDuplicates(POSITION_COLUMNS)
    new.write.parquet(f"{following}/read")
    new = spark.read.parquet(f"{following}/read")
    union(counted, position_ranges(new)).coalesce(1).write.parquet(f"{following}/counted")
    hourly_parts(new).write.parquet(f"{following}/added")
    added = spark.read.parquet(f"{following}/added")
    days = _days(spark, done)
    changed = {r.day for r in added.select(F.date_format("hour_start", "yyyy-MM-dd").alias("day")).distinct().collect()}
    before = _read_days(spark, root, {day: version for day, version in days.items() if day in changed})
    _write_version(merged_parts(before.unionByName(added)), following, days)


def with_means(parts: DataFrame) -> DataFrame:
    """Hourly statistics with means in place of sums."""
    return parts.select(
        *KEY, "readings", (F.col("sum_power") / F.nullif("n_power", F.lit(0))).alias("avg_power"), "min_power", "max_power",
        (F.col("sum_wind") / F.nullif("n_wind", F.lit(0))).alias("avg_wind_speed"), "max_gear_temp")


def hourly_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version, with means."""
    return with_means(_read_days(spark, root, _days(spark, _versions(spark, root)[0])))


def refresh_hourly_stats(spark: SparkSession, source: str, target: str | None = None,
                         offset: str = SOURCE_OFFSET) -> DataFrame:
    """Hourly statistics of the stored readings, brought up to date with the topic's.

    With ``target``, the table there is continued: a second run over the same topic
    changes nothing.
    """
    tables = Tables(spark, source)
    root = f"{target or work_dir(spark, 'refresh_hourly_stats')}/hourly"
    if _versions(spark, root)[0] is None:
        start_hourly_table(tables.stored_readings, root)
    add_to_hourly_table(stored_readings(classify_messages(tables.topic_messages, tables.spec, offset), tables.spec), root)
    return hourly_table(spark, root)
