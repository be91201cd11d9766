"""Power over time and against peers: energy per day, even series, and turbines that underperform."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.stats import finite
from ..functions.time import (MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_SECOND, SOURCE_OFFSET, floor_to, local_date,
                              offset_seconds)
from ..operators.sequence import time_bucket, with_previous
from ..schema import FieldSpec
from ..sources.tables import Tables


def in_range(spec: FieldSpec, column: str) -> Column:
    """Whether a measure is finite and in its physical range, bounds included; a missing bound is open."""
    field = spec.by_column(column)
    value = F.col(column)
    inside = finite(column)
    if field.lo is not None:
        inside &= value >= field.lo
    if field.hi is not None:
        inside &= value <= field.hi
    return inside


def daily_energy_yield(spark: SparkSession, source: str, offset: str = SOURCE_OFFSET,
                       silent_minutes: int = 30) -> DataFrame:
    """Per turbine and local day: energy produced, hours covered by readings, and hours of silence among them.

    Power is taken to run straight from one reading to the next. Readings at the same
    time are one point, the mean of their distinct values, so a reading stored again
    changes nothing. A stretch across midnight counts on each day for its part there.
    """
    tables = Tables(spark, source)
    rows = tables.stored_readings.where(
        F.col("turbine_id").isNotNull() & F.col("timestamp").isNotNull() & in_range(tables.spec, "power"))
    points = (rows.select("turbine_id", "timestamp", "power").distinct()
              .groupBy("turbine_id", "timestamp").agg(F.avg("power").alias("power"))
              .withColumn("_bucket", time_bucket("timestamp")))
    lines = with_previous(points, ["turbine_id"], ["timestamp"], ["timestamp", "power"]).where("prev_timestamp is not null")
    days = F.sequence(local_date("prev_timestamp", offset), local_date("timestamp", offset))
    lines = lines.select("turbine_id", F.unix_micros("prev_timestamp").alias("t0"), F.unix_micros("timestamp").alias("t1"),
                         F.col("prev_power").alias("p0"), F.col("power").alias("p1"), F.explode(days).alias("local_date"))
    midnight = F.unix_date("local_date").cast("long") * MICROS_PER_DAY - offset_seconds(offset) * MICROS_PER_SECOND
    parts = lines.withColumns({"a": F.greatest("t0", midnight), "b": F.least("t1", midnight + MICROS_PER_DAY)}).where("a < b")
    middle = ((F.col("a") - F.col("t0")) + (F.col("b") - F.col("t0"))) / 2 / (F.col("t1") - F.col("t0"))
    length = F.col("b") - F.col("a")
    silent = F.col("t1") - F.col("t0") > silent_minutes * 60 * MICROS_PER_SECOND
    hour = float(MICROS_PER_HOUR)
    return parts.groupBy("turbine_id", "local_date").agg(
        F.sum((F.col("p0") + (F.col("p1") - F.col("p0")) * middle) * length / hour).alias("energy_kwh"),
        (F.sum(length) / hour).alias("covered_hours"),
        (F.sum(F.when(silent, length).otherwise(0)) / hour).alias("silent_hours"))


def peer_power_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Per turbine: its mean power, and what the other turbines produced in the same wind.

    Rows are reduced to one per turbine and whole m/s of wind speed first; what the
    peers did is that bin's total less the turbine's own share. Rows in wind that no
    other turbine has seen are left out.
    """
    tables = Tables(spark, source)
    rows = tables.stored_readings.where(
        F.col("turbine_id").isNotNull() & in_range(tables.spec, "power") & in_range(tables.spec, "wind_speed"))
    own = rows.groupBy("turbine_id", F.floor("wind_speed").alias("ws_bin")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("power").alias("power"))
    same_wind = Window.partitionBy("ws_bin")
    peers = own.select("turbine_id", "n", "power", (F.sum("n").over(same_wind) - F.col("n")).alias("peer_n"),
                       (F.sum("power").over(same_wind) - F.col("power")).alias("peer_power")).where("peer_n > 0")
    totals = peers.groupBy("turbine_id").agg(
        F.sum("n").alias("readings"), (F.sum("power") / F.sum("n")).alias("avg_power"),
        (F.sum(F.col("n") * F.col("peer_power") / F.col("peer_n")) / F.sum("n")).alias("expected_power"))
    return totals.withColumn("power_ratio", F.try_divide("avg_power", "expected_power"))


def regular_power_series(spark: SparkSession, source: str, minutes: int = 10) -> DataFrame:
    """Per turbine and interval of ``minutes``, from its first reading to its last: mean power, gaps filled.

    ``filled_power`` carries the latest mean forward. Readings are reduced to one row
    per interval before anything is ordered, so an ordered scan holds one turbine's
    intervals, not its readings.
    """
    tables = Tables(spark, source)
    micros = minutes * 60 * MICROS_PER_SECOND
    rows = tables.stored_readings.where(F.col("turbine_id").isNotNull() & F.col("timestamp").isNotNull())
    seen = rows.groupBy("turbine_id", floor_to("timestamp", micros).alias("start")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(F.when(in_range(tables.spec, "power"), F.col("power"))).alias("avg_power"))
    in_order = Window.partitionBy("turbine_id").orderBy("start")
    filled = seen.withColumns({"filled_power": F.last("avg_power", ignorenulls=True).over(in_order),
                               "next": F.lead("start").over(in_order)})
    empty = F.coalesce((F.unix_micros("next") - F.unix_micros("start")) / micros, F.lit(1)).cast("long")
    steps = filled.withColumn("step", F.explode(F.sequence(F.lit(0).cast("long"), empty - 1)))
    first = F.col("step") == 0
    return steps.select(
        "turbine_id", F.timestamp_micros(F.unix_micros("start") + F.col("step") * micros).alias("interval_start"),
        F.when(first, F.col("readings")).otherwise(0).alias("readings"), F.when(first, F.col("avg_power")).alias("avg_power"),
        "filled_power")
