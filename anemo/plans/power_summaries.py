"""Hourly summaries of the readings that answer questions about any span of hours.

A summary holds two sketches that can be merged: one of the power values, for
quantiles, and one of the turbine labels, for distinct counts. It takes a few
kilobytes an hour however many readings the hour has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.stats import finite_or_null
from ..functions.time import MICROS_PER_DAY, utc_hour
from ..session import work_dir
from ..sources.tables import Tables

POWER_ITEMS = 400  # of the quantile sketch: a rank is off by less than 1% of all values
LABEL_BITS = 14  # of the label sketch: counts are off by less than 1% two times in three
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def summarize_hours(readings: DataFrame) -> DataFrame:
    """One summary per UTC hour of the readings that have a turbine and a time."""
    power = finite_or_null("power")
    return (readings.where("turbine_id is not null and timestamp is not null")
            .groupBy(utc_hour("timestamp").alias("hour_start")).agg(
                F.count(F.lit(1)).alias("readings"), F.count(power).alias("power_values"),
                F.hll_sketch_agg("turbine_id", LABEL_BITS).alias("turbines"), F.kll_sketch_agg_double(power, POWER_ITEMS).alias("power")))


def answer_spans(hours: DataFrame, spans: Column) -> DataFrame:
    """Counts and power quantiles of each span that ``spans``, an array of (span, span_start), gives for an hour.

    Only the summaries are read. A span without power values has null quantiles.
    """
    merged = (hours.select(F.inline(spans), "readings", "power_values", "turbines", "power").groupBy("span", "span_start").agg(
        F.sum("readings").alias("readings"), F.sum("power_values").alias("power_values"),
        F.hll_sketch_estimate(F.hll_union_agg("turbines")).alias("approx_turbines"),
        F.kll_merge_agg_double(F.when(F.col("power_values") > 0, F.col("power"))).alias("power")))
    quantiles = (F.when(F.col("power_values") > 0, F.kll_sketch_get_quantile_double("power", F.lit(q))).alias(name)
                 for name, q in QUANTILES.items())
    return merged.select("span", "span_start", "readings", "power_values", "approx_turbines", *quantiles)


def power_quantiles_any_span(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Power quantiles and turbine counts per UTC day, per week from Monday, and over all time, from hourly summaries."""
    path = f"{target or work_dir(spark, 'power_quantiles_any_span')}/hours"
    summarize_hours(Tables(spark, source).stored_readings).write.parquet(path)
    day = F.floor(F.unix_micros("hour_start") / F.lit(MICROS_PER_DAY))
    # Day 0 was a Thursday.
    monday = day - F.pmod(day + 3, F.lit(7))
    spans = [F.struct(F.lit(name).alias("span"), F.timestamp_micros((start * F.lit(MICROS_PER_DAY)).cast("long")).alias("span_start"))
             for name, start in (("day", day), ("week", monday), ("all", F.lit(None).cast("long")))]
    return answer_spans(spark.read.parquet(path), F.array(*spans))
