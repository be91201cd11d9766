"""Models learned from the stored readings: operating states, and power in the next hour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_HOUR
from ..session import ensure_checkpoint_dir
from ..sources.tables import Tables
from .power_reports import in_range

STATE_MEASURES = ("wind_speed", "power", "blade_pitch_angle")


def name_states(centres: list[tuple[float, float]]) -> list[str]:
    """Names for cluster centres of (wind speed, power); several may share one, and a name may be missing.

    A state is curtailed if another produces clearly more in weaker wind. The others are
    idle, partial load or full load by their share of the most powerful state.
    """
    top = max(power for _, power in centres)

    def name(wind: float, power: float) -> str:
        if any(other_wind <= wind and other - power > top / 10 for other_wind, other in centres):
            return "curtailed"
        return "idle" if power <= top / 5 else "full load" if power >= top * 4 / 5 else "partial load"

    return [name(*centre) for centre in centres]


def operating_states(readings: DataFrame, seed: int = 1) -> DataFrame:
    """Add ``state`` to readings that have wind speed, power and pitch: the nearest of four k-means centres.

    Each measure counts by its spread. Centres are seeded in parallel over all rows.
    """
    spread = readings.agg(*(F.stddev_pop(c).alias(c) for c in STATE_MEASURES), *(F.avg(c).alias(f"{c}_mean") for c in STATE_MEASURES)).first()
    if spread["power"] is None:
        return readings.withColumn("state", F.lit(None).cast("string"))
    scaled = [((F.col(c) - spread[f"{c}_mean"]) / (spread[c] or 1.0)).alias(f"_{c}") for c in STATE_MEASURES]
    points = VectorAssembler(inputCols=[f"_{c}" for c in STATE_MEASURES], outputCol="_point").transform(readings.select("*", *scaled))
    model = KMeans(k=4, seed=seed, initSteps=5, maxIter=100, featuresCol="_point", predictionCol="_cluster").fit(points.select("_point"))
    centres = [tuple(float(at) * (spread[c] or 1.0) + spread[f"{c}_mean"] for at, c in zip(centre, STATE_MEASURES[:2]))
               for centre in model.clusterCenters()]
    names = F.array(*map(F.lit, name_states(centres)))
    return model.transform(points).select(*readings.columns, F.get(names, F.col("_cluster")).alias("state"))


def kmeans_operating_states(spark: SparkSession, source: str) -> DataFrame:
    """Each stored reading's operating state: idle, partial load, full load or curtailed.

    Readings without a physically possible wind speed, power and pitch have no state and are left out.
    """
    tables = Tables(spark, source)
    rows = tables.stored_readings.select("id", "turbine_id", "timestamp", *STATE_MEASURES)
    for measure in STATE_MEASURES:
        rows = rows.where(in_range(tables.spec, measure))
    return operating_states(rows)


def _smoothed(recent: Column, hour: Column, keep: float) -> Column:
    """The mean power of recent (hour, power) pairs, where an hour weighs ``keep`` times as much as the one after it."""
    def weight(pair: Column) -> Column:
        return F.pow(F.lit(keep), hour - pair["hour"] - 1)

    total = F.aggregate(recent, F.lit(0.0), lambda sum_, pair: sum_ + weight(pair) * pair["power"])
    return total / F.aggregate(recent, F.lit(0.0), lambda sum_, pair: sum_ + weight(pair))


def hourly_forecasts(hours: DataFrame, memory_hours: int = 48,
                     keeps: tuple[float, ...] = (0.0, 0.3, 0.5, 0.7, 0.8, 0.9, 0.95, 1.0)) -> DataFrame:
    """Forecast each hour of (turbine_id, hour, power) from the ``memory_hours`` before it, by exponential smoothing.

    Rows may have no power: they are only forecast. How fast the past fades is one of
    ``keeps``, the one with the smallest squared error over all hours that have a power
    and a past; 0 repeats the last hour. Adds ``forecast`` (null without a past).
    """
    past = Window.partitionBy("turbine_id").orderBy("hour").rangeBetween(-memory_hours, -1)
    recent = F.collect_list(F.when(F.col("power").isNotNull(), F.struct("hour", "power"))).over(past)
    ensure_checkpoint_dir(hours.sparkSession)
    rows = hours.withColumn("_recent", recent).checkpoint()
    # With a weight of zero, only the latest hour with a power counts.
    last = F.element_at(F.array_sort("_recent"), -1)["power"]
    tried = {keep: F.when(F.size("_recent") > 0, last if keep == 0 else _smoothed(F.col("_recent"), F.col("hour"), keep)) for keep in keeps}
    errors = rows.agg(*(F.avg(F.pow(F.col("power") - forecast, F.lit(2))).alias(str(keep)) for keep, forecast in tried.items())).first()
    best = min(keeps, key=lambda keep: float("inf") if errors[str(keep)] is None else errors[str(keep)])
    return rows.withColumn("forecast", tried[best]).drop("_recent")


def power_forecast_next_hour(spark: SparkSession, source: str) -> DataFrame:
    """Each turbine's mean power in the hour after its latest reading, forecast from its two days before."""
    tables = Tables(spark, source)
    rows = tables.stored_readings.where(
        F.col("turbine_id").isNotNull() & F.col("timestamp").isNotNull() & in_range(tables.spec, "power"))
    hour = F.floor(F.unix_micros("timestamp") / F.lit(MICROS_PER_HOUR))
    hours = rows.groupBy("turbine_id", hour.alias("hour")).agg(F.avg("power").alias("power"))
    following = hours.groupBy("turbine_id").agg((F.max("hour") + 1).alias("hour"), F.lit(None).cast("double").alias("power"))
    forecasts = hourly_forecasts(hours.unionByName(following)).where("power is null")
    return forecasts.select("turbine_id", F.timestamp_micros(F.col("hour") * F.lit(MICROS_PER_HOUR)).alias("hour_start"),
                            F.col("forecast").alias("forecast_power"))
