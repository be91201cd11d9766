"""Reports over the stored readings table.

All of them are grouped aggregates (map-side partial aggregation, so a turbine
holding a large share of the rows is still reduced in parallel), joins of rows
with small per-turbine statistics, or ordered scans through the skew-tolerant
helpers of ``operators.sequence``. Turbine labels are compared as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.stats import finite, finite_or_null, usable
from ..functions.time import MICROS_PER_HOUR, SOURCE_OFFSET, local_date, seconds_between, utc_hour
from ..operators.joins import measured
from ..operators.sequence import DEFAULT_BUCKET_MICROS, running_count, time_bucket, trailing_mean, with_previous
from ..sources.tables import Tables

MEASURE_PAIRS = (("wind_speed", "power"), ("power", "gear_temp"), ("power", "generator_temp"),
                 ("ambient_air_temp", "bearing_temp"))


def _readings(spark: SparkSession, source: str) -> DataFrame:
    return Tables(spark, source).stored_readings


def _with_turbine_and_time(df: DataFrame) -> DataFrame:
    return df.filter(F.col("turbine_id").isNotNull() & F.col("timestamp").isNotNull())


def power_curve_bins(spark: SparkSession, source: str) -> DataFrame:
    """Per turbine and whole m/s wind-speed bin: readings and power statistics."""
    df = _readings(spark, source).filter(
        F.col("turbine_id").isNotNull() & finite("power") & finite("wind_speed"))
    return df.groupBy("turbine_id", F.floor("wind_speed").cast("int").alias("ws_bin")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("power").alias("avg_power"),
        F.min("power").alias("min_power"), F.max("power").alias("max_power"))


def yaw_misalignment_stats(spark: SparkSession, source: str) -> DataFrame:
    """Per turbine: how far the nacelle points from the wind, in degrees within [0, 180]."""
    df = _readings(spark, source).filter(
        F.col("turbine_id").isNotNull() & finite("nacelle_position") & finite("wind_direction"))
    d = F.abs(F.col("nacelle_position") - F.col("wind_direction")) % F.lit(360.0)
    df = df.withColumn("_mis", F.least(d, F.lit(360.0) - d))
    return df.groupBy("turbine_id").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("_mis").alias("avg_misalignment"),
        F.max("_mis").alias("max_misalignment"),
        F.avg(F.when(F.col("_mis") > 30, 1.0).otherwise(0.0)).alias("share_over_30"))


def gear_temp_zscore_anomalies(spark: SparkSession, source: str, threshold: float = 3.0) -> DataFrame:
    """Rows whose gear temperature is more than ``threshold`` population deviations from the turbine mean."""
    df = _readings(spark, source).filter(F.col("turbine_id").isNotNull() & finite("gear_temp"))
    stats = df.groupBy("turbine_id").agg(F.avg("gear_temp").alias("_mean"),
                                         F.stddev_pop("gear_temp").alias("_std"))
    z = (F.col("gear_temp") - F.col("_mean")) / F.col("_std")
    return (df.join(measured(stats.filter(F.col("_std") > 0)), "turbine_id")
            .select("id", "turbine_id", "gear_temp", z.alias("z")).filter(F.abs("z") > threshold))


def iterative_outlier_trim(spark: SparkSession, source: str, k: float = 3.0) -> DataFrame:
    """Per turbine: repeatedly drop power values beyond k population deviations until none go.

    Every kept set is all of a turbine's values within some interval, so a
    turbine's state is just (lo, hi) = (min, max) of its kept values plus their
    statistics. Each round is one grouped aggregate over the finite values joined
    with that small per-turbine state; the state is checkpointed each round so
    its lineage stays short. The loop ends when no turbine loses a value.
    """
    values = _readings(spark, source).filter(F.col("turbine_id").isNotNull() & finite("power")).select(
        "turbine_id", F.col("power").alias("v"))

    def summarize(df: DataFrame, suffix: str) -> DataFrame:
        return df.groupBy("turbine_id").agg(
            F.count(F.lit(1)).alias("n" + suffix), F.avg("v").alias("mean" + suffix),
            F.stddev_pop("v").alias("std" + suffix), F.min("v").alias("lo" + suffix),
            F.max("v").alias("hi" + suffix))

    state = summarize(values, "").withColumn("rounds", F.lit(0)).withColumn("done", F.lit(False)).checkpoint()
    while True:
        active = state.filter(~F.col("done")).select("turbine_id", "lo", "hi", "mean", "std")
        if active.isEmpty():
            break
        kept = values.join(measured(active), "turbine_id").filter(
            (F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi"))
            & (F.abs(F.col("v") - F.col("mean")) <= F.lit(k) * F.col("std")))
        nxt = summarize(kept.select("turbine_id", "v"), "2")
        merged = state.join(nxt, "turbine_id", "left")
        changed = ~F.col("done") & F.col("n2").isNotNull() & (F.col("n2") < F.col("n"))
        pick = lambda c: F.when(changed, F.col(c + "2")).otherwise(F.col(c)).alias(c)
        state = merged.select(
            "turbine_id", pick("n"), pick("mean"), pick("std"), pick("lo"), pick("hi"),
            (F.col("rounds") + F.when(changed, 1).otherwise(0)).alias("rounds"),
            (F.col("done") | ~changed).alias("done")).checkpoint()
    return state.select("turbine_id", F.col("rounds").cast("int").alias("rounds"), F.col("n").alias("kept"),
                        F.col("mean").alias("mean_power"), F.col("std").alias("std_power"))


def wind_rose_sectors(spark: SparkSession, source: str) -> DataFrame:
    """Per turbine and 22.5-degree compass sector (0 centred on north): readings and mean wind speed."""
    df = _readings(spark, source).filter(F.col("turbine_id").isNotNull() & finite("wind_direction"))
    d = F.pmod(F.col("wind_direction"), F.lit(360.0))
    sector = F.floor(F.pmod(d + F.lit(11.25), F.lit(360.0)) / F.lit(22.5)).cast("int")
    return df.groupBy("turbine_id", sector.alias("sector")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(finite_or_null("wind_speed")).alias("avg_wind_speed"))


def measure_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Per turbine and measure pair: rows with both values finite and their Pearson correlation."""
    df = _readings(spark, source).filter(F.col("turbine_id").isNotNull())
    pairs = F.array(*[F.struct(F.lit(x).alias("x_column"), F.lit(y).alias("y_column"),
                               F.col(x).alias("x"), F.col(y).alias("y")) for x, y in MEASURE_PAIRS])
    # Every turbine gets a row for every pair; rows count only where both values are finite.
    long = df.select("turbine_id", F.inline(pairs))
    both = finite("x") & finite("y")
    long = long.select("turbine_id", "x_column", "y_column", F.when(both, F.col("x")).alias("x"),
                       F.when(both, F.col("y")).alias("y"))
    agg = long.groupBy("turbine_id", "x_column", "y_column").agg(
        F.count("x").alias("n"), F.corr("x", "y").alias("_r"),
        F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"))
    r = F.when((F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0), F.col("_r"))
    return agg.select("turbine_id", "x_column", "y_column", "n", r.alias("r"))


def approx_power_quantiles(spark: SparkSession, source: str, accuracy: int = 10_000) -> DataFrame:
    """Per turbine: exact count and approximate median, 95th and 99th percentile of finite power.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy) and merges sketches map-side, so no group is ever sorted whole.
    """
    df = _readings(spark, source).filter(F.col("turbine_id").isNotNull() & finite("power"))
    q = F.percentile_approx("power", [0.5, 0.95, 0.99], accuracy)
    agg = df.groupBy("turbine_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("turbine_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                      F.col("_q")[2].alias("p99"))


def sample_readings_by_turbine(spark: SparkSession, source: str, fraction: float = 0.01,
                               seed: int = 7) -> DataFrame:
    """Keep every row with a turbine independently with probability ``fraction``.

    The draw is a hash of the row id and the seed, so it does not depend on how
    the table is split into tasks and the same seed keeps the same rows.
    """
    df = _readings(spark, source).filter(F.col("turbine_id").isNotNull())
    buckets = 1 << 40
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(buckets)) / F.lit(float(buckets))
    return df.filter(draw < fraction).select("id", "turbine_id")


def power_curve_regression(spark: SparkSession, source: str) -> DataFrame:
    """Per turbine: least-squares line of power on wind speed, with r2."""
    df = _readings(spark, source).filter(F.col("turbine_id").isNotNull() & finite("power") & finite("wind_speed"))
    agg = df.groupBy("turbine_id").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("wind_speed", "power").alias("_cov"),
        F.var_pop("wind_speed").alias("_vx"), F.var_pop("power").alias("_vy"),
        F.avg("wind_speed").alias("_mx"), F.avg("power").alias("_my"))
    agg = agg.filter((F.col("n") >= 2) & (F.col("_vx") > 0))
    slope = F.col("_cov") / F.col("_vx")
    r2 = F.when(F.col("_vy") > 0, (F.col("_cov") * F.col("_cov")) / (F.col("_vx") * F.col("_vy")))
    return agg.select("turbine_id", "n", slope.alias("slope"),
                      (F.col("_my") - slope * F.col("_mx")).alias("intercept"), r2.alias("r2"))


def turbine_daily_summary(spark: SparkSession, source: str, offset: str = SOURCE_OFFSET) -> DataFrame:
    """Per turbine and local calendar day: readings and power, temperature extremes."""
    df = _with_turbine_and_time(_readings(spark, source))
    return df.groupBy("turbine_id", local_date("timestamp", offset).alias("local_date")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(usable("power")).alias("avg_power"),
        F.max(usable("gearbox_sump_temp")).alias("max_gearbox_sump_temp"),
        F.max(usable("generator_temp")).alias("max_generator_temp"),
        F.min(usable("ambient_air_temp")).alias("min_ambient_air_temp"))


def hourly_turbine_stats(spark: SparkSession, source: str) -> DataFrame:
    """Per turbine and UTC hour: readings, power statistics, mean wind speed and peak gear temperature."""
    df = _with_turbine_and_time(_readings(spark, source))
    power = usable("power")
    return df.groupBy("turbine_id", utc_hour("timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(power).alias("avg_power"), F.min(power).alias("min_power"),
        F.max(power).alias("max_power"), F.avg(usable("wind_speed")).alias("avg_wind_speed"),
        F.max(usable("gear_temp")).alias("max_gear_temp"))


def hourly_power_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Power totals per hour and turbine, with per-hour subtotals and a grand total (ROLLUP)."""
    df = _with_turbine_and_time(_readings(spark, source)).select(
        utc_hour("timestamp").alias("hour_start"), "turbine_id", usable("power").alias("power"))
    agg = df.rollup("hour_start", "turbine_id").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("power").alias("sum_power"),
        F.grouping_id().alias("_level"))
    level = F.when(F.col("_level") == 0, "turbine").when(F.col("_level") == 1, "hour").otherwise("all")
    return agg.select(level.alias("level"), "hour_start", "turbine_id", "readings", "sum_power")


def _distinct_times(df: DataFrame) -> DataFrame:
    return _with_turbine_and_time(df).select("turbine_id", "timestamp").distinct()


def consecutive_gaps(times: DataFrame, bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Each distinct (turbine, timestamp) with the previous distinct timestamp of that turbine.

    ``times`` holds each (turbine_id, timestamp) once; other columns ride along.
    ``bucket_micros`` is the time bucket of the ordered scan: one task sorts one
    turbine's bucket at a time.
    """
    times = times.withColumn("_bucket", time_bucket("timestamp", bucket_micros))
    out = with_previous(times, ["turbine_id"], ["timestamp"], ["timestamp"])
    return out.drop("_bucket")


def reading_gaps(spark: SparkSession, source: str, minutes: int = 30,
                 bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Pairs of consecutive distinct timestamps of a turbine further apart than ``minutes``."""
    gaps = consecutive_gaps(_distinct_times(_readings(spark, source)), bucket_micros)
    secs = seconds_between("timestamp", "prev_timestamp")
    return gaps.filter(F.col("prev_timestamp").isNotNull() & (secs > minutes * 60)).select(
        "turbine_id", F.col("prev_timestamp").alias("gap_start"), F.col("timestamp").alias("gap_end"),
        secs.alias("gap_seconds"))


def turbine_activity_sessions(spark: SparkSession, source: str, minutes: int = 15,
                              bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Sessions of a turbine's readings separated by silences longer than ``minutes``.

    Readings are first reduced to one row per turbine and time. Session numbers are
    running counts of session starts, carried across time buckets; a session
    spanning many buckets is then one grouped aggregate.
    """
    power = usable("power")
    df = _with_turbine_and_time(_readings(spark, source)).groupBy("turbine_id", "timestamp").agg(
        F.count(F.lit(1)).alias("_readings"), F.count(power).alias("_powers"), F.sum(power).alias("_power"))
    df = df.withColumn("_bucket", time_bucket("timestamp", bucket_micros))
    order = ["timestamp"]
    df = with_previous(df, ["turbine_id"], order, ["timestamp"])
    starts = F.col("prev_timestamp").isNull() | (seconds_between("timestamp", "prev_timestamp") > minutes * 60)
    df = df.withColumn("_start", starts)
    df = running_count(df, ["turbine_id"], order, "_start", "_session")
    return df.groupBy("turbine_id", "_session").agg(
        F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"),
        F.sum("_readings").alias("readings"),
        (F.sum("_power") / F.nullif(F.sum("_powers"), F.lit(0))).alias("avg_power")).drop("_session")


def sliding_window_power(spark: SparkSession, source: str) -> DataFrame:
    """Mean power per turbine over one-hour windows starting every UTC quarter hour."""
    df = _with_turbine_and_time(_readings(spark, source))
    w = F.window("timestamp", "60 minutes", "15 minutes")
    agg = df.groupBy("turbine_id", w.alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(usable("power")).alias("avg_power"))
    return agg.select("turbine_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "readings", "avg_power")


def rolling_power_last_10(spark: SparkSession, source: str, rows: int = 10,
                          bucket_micros: int = MICROS_PER_HOUR // 60) -> DataFrame:
    """Every reading with the mean power of its turbine's last ``rows`` readings up to it."""
    df = _with_turbine_and_time(_readings(spark, source)).select(
        "id", "turbine_id", "timestamp", usable("power").alias("_power"))
    df = df.withColumn("_bucket", time_bucket("timestamp", bucket_micros))
    out = trailing_mean(df, ["turbine_id"], ["timestamp", "id"], "_power", rows, "rolling_avg_power")
    return out.select("id", "turbine_id", "timestamp", "rolling_avg_power")


def _content_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != "id"]


def _content_hash(df: DataFrame, cols: list[str]):
    """A 128-bit hash of a row's content, equal for rows that are copies.

    Doubles are normalized first (every NaN alike, -0.0 as 0.0), as grouping
    does. Different rows may share a hash (nulls do not change it); that only
    makes them candidates, which the exact grouping then tells apart.
    """
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    norm = [F.when(F.isnan(c), F.lit(float("nan"))).when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c))
            if c in doubles else F.col(c) for c in cols]
    return F.struct(F.xxhash64(*norm).alias("h1"), F.xxhash64(F.lit("copies"), *norm).alias("h2"))


def _copy_candidates(df: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may have copies and those that surely have none.

    Only the 16-byte content hash is shuffled to find repeated hashes (with
    map-side combine); rows are then split by a semi and an anti join with that
    set. While the set is small it is broadcast, and unique rows never move.
    """
    keyed = df.withColumn("_h", _content_hash(df, cols))
    repeated = keyed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("_h")
    repeated = measured(repeated)
    maybe = keyed.join(repeated, "_h", "left_semi").drop("_h")
    unique = keyed.join(repeated, "_h", "left_anti").drop("_h")
    return maybe, unique


def duplicate_readings_report(spark: SparkSession, source: str) -> DataFrame:
    """Rows equal in every column but id to a row with a smaller id (null equals null, NaN equals NaN).

    Candidates are found by content hash first; only they are grouped by their
    exact values and joined back to their groups.
    """
    df = _readings(spark, source)
    cols = _content_columns(df)
    maybe, _ = _copy_candidates(df, cols)
    groups = maybe.groupBy(*cols).agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    groups = groups.filter(F.col("copies") > 1)
    cond = [maybe[c].eqNullSafe(groups[c]) for c in cols]
    joined = maybe.join(groups, cond)
    return joined.filter(maybe["id"] != groups["first_id"]).select(maybe["id"], "first_id", "copies")


def dedupe_readings(spark: SparkSession, source: str) -> DataFrame:
    """The table with exact replays removed: one row per group of copies, the one with the smallest id.

    Rows whose content hash is unique pass through untouched; only candidates
    are grouped, keeping the row with the smallest id whole (``min_by``), so its
    values come back exactly as stored.
    """
    df = _readings(spark, source)
    cols = _content_columns(df)
    maybe, unique = _copy_candidates(df, cols)
    first = F.min_by(F.struct("id", *cols), F.col("id")).alias("_first")
    kept = maybe.groupBy(*cols).agg(first).select("_first.*").select("id", *cols)
    return unique.select("id", *cols).unionByName(kept)


def out_of_range_readings(spark: SparkSession, source: str) -> DataFrame:
    """Measure values outside the specification's physical range, or not finite."""
    tables = Tables(spark, source)
    df = tables.stored_readings
    ranged = [f for f in tables.spec.fields if f.lo is not None and f.hi is not None and f.column_name in df.columns]
    cells = F.array(*[F.struct(F.lit(f.column_name).alias("column_name"), F.col(f.column_name).alias("value"),
                               F.lit(f.lo).alias("lo"), F.lit(f.hi).alias("hi")) for f in ranged])
    long = df.select("id", F.inline(cells))
    bad = ~finite("value") | (F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi"))
    return long.filter(F.col("value").isNotNull() & bad)


def column_null_profile(spark: SparkSession, source: str) -> DataFrame:
    """Per column of the readings table: rows, nulls and NaN values, in one pass."""
    df = _readings(spark, source)
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"n_{c}"))
        aggs.append((F.count(F.when(F.isnan(c), 1)) if c in doubles else F.lit(0).cast("long")).alias(f"x_{c}"))
    one = df.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("null_count"),
                               F.col(f"x_{c}").alias("nan_count")) for c in df.columns])
    return one.select(F.col("_rows").alias("row_count"), F.inline(cells)).select(
        "column_name", "row_count", "null_count", "nan_count")
