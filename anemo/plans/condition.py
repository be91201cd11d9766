"""Early signs of damage in the stored readings: gears that run hot, and sensors that are stuck."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import SOURCE_OFFSET, local_date
from ..operators.joins import measured
from ..operators.sequence import running_count, time_bucket, with_previous
from ..session import ensure_checkpoint_dir
from ..sources.tables import Tables
from .power_reports import in_range
from .table_reports import dedupe_readings


def gear_heat_drift(spark: SparkSession, source: str, first_day: str = "2026-01-25", min_baseline: int = 10,
                    offset: str = SOURCE_OFFSET) -> DataFrame:
    """Per turbine and local day from ``first_day`` on: how much hotter its gear ran than its load explains.

    What the load explains is a straight line of gear temperature over power, fitted to
    the turbine's readings of earlier days. Turbines with fewer than ``min_baseline`` of
    them, or with a single power value among them, have no line and are left out.
    """
    spec = Tables(spark, source).spec
    rows = dedupe_readings(spark, source).where(
        F.col("turbine_id").isNotNull() & F.col("timestamp").isNotNull() & in_range(spec, "power") & in_range(spec, "gear_temp"))
    ensure_checkpoint_dir(spark)
    rows = rows.select("turbine_id", local_date("timestamp", offset).alias("local_date"), "power", "gear_temp").checkpoint()
    earlier = F.col("local_date") < F.lit(first_day).cast("date")
    lines = rows.where(earlier).groupBy("turbine_id").agg(
        F.regr_slope("gear_temp", "power").alias("_slope"), F.regr_intercept("gear_temp", "power").alias("_intercept"),
        F.count(F.lit(1)).alias("_rows"), (F.min("power") < F.max("power")).alias("_varies"))
    lines = lines.where(F.col("_varies") & (F.col("_rows") >= min_baseline)).drop("_varies", "_rows")
    days = rows.where(~earlier).groupBy("turbine_id", "local_date").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("gear_temp").alias("avg_gear_temp"), F.avg("power").alias("_power"))
    expected = F.col("_intercept") + F.col("_slope") * F.col("_power")
    return days.join(measured(lines), "turbine_id").select(
        "turbine_id", "local_date", "readings", "avg_gear_temp", expected.alias("expected_gear_temp"),
        (F.col("avg_gear_temp") - expected).alias("excess_temp"))


def frozen_sensor_runs(spark: SparkSession, source: str, min_readings: int = 6) -> DataFrame:
    """Runs of ``min_readings`` or more readings in a row in which a turbine's sensor reports the same value.

    Readings without a value are passed over, and NaN equals NaN. Whole-number sensors
    repeat by nature and are left out.
    """
    sensors = [f.column_name for f in Tables(spark, source).spec.fields if f.wire_type == "float"]
    rows = dedupe_readings(spark, source).where("turbine_id is not null and timestamp is not null")
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in sensors))
    values = rows.select("turbine_id", "timestamp", "id", F.inline(cells)).where("value is not null")
    ensure_checkpoint_dir(spark)
    values = values.withColumn("_bucket", time_bucket("timestamp")).checkpoint()
    keys, order = ["turbine_id", "column_name"], ["timestamp", "id"]
    before = with_previous(values, keys, order, ["value"])
    # Only readings that change the value begin a run; the others take its number.
    changes = before.withColumn("_changed", ~F.col("value").eqNullSafe(F.col("prev_value"))).drop("prev_value").checkpoint()
    runs = running_count(changes, keys, order, "_changed", "_run")
    first = F.min_by(F.struct("id", "value"), F.struct(*order))
    return runs.groupBy(*keys, "_run").agg(
        first.alias("_first"), F.min("timestamp").alias("run_start"), F.max("timestamp").alias("run_end"),
        F.count(F.lit(1)).alias("readings")).where(F.col("readings") >= min_readings).select(
        *keys, F.col("_first.id").alias("first_id"), "run_start", "run_end", "readings", F.col("_first.value").alias("value"))
