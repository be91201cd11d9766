"""Reports over the topic: raw inspection, partitions, reader positions and load outcomes.

Reader positions come from the commit history; everything else is one pass over
the topic with grouped aggregates, plus joins with small per-partition tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.payload import decode_utf8
from ..functions.text import PY_WHITESPACE, value_hash
from ..functions.time import MICROS_PER_DAY, SOURCE_OFFSET, seconds_between, utc_date, utc_hour
from ..operators.classify import classify_messages
from ..operators.joins import measured
from ..operators.sequence import running_max_before, time_bucket, with_previous
from ..session import ensure_checkpoint_dir, work_dir
from ..sources.sinks import folder_exists
from ..sources.tables import Tables
from .load import group_positions
from .reader_delay import reader_groups


def inspect_topic(spark: SparkSession, source: str) -> DataFrame:
    """Every raw message as text with its position; undecodable values never stop the job.

    A batch read commits nothing, so it never moves any reader group's position.
    """
    return inspect_messages(Tables(spark, source).topic_messages)


def inspect_messages(messages: DataFrame) -> DataFrame:
    """Position, publish time, decode status and text of each message, for batch or streaming input."""
    text = decode_utf8("value")
    status = F.when(F.col("value").isNull(), "null_payload").when(text.isNull(), "invalid_utf8").otherwise("ok")
    return messages.select("topic", "partition", "offset", F.col("timestamp").alias("published_at"),
                           status.alias("status"), text.alias("text"))


def topic_partition_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per topic partition: messages, null values, offset and publish-time range, gaps and bytes."""
    m = Tables(spark, source).topic_messages
    agg = m.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_published"), F.max("timestamp").alias("last_published"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("value_bytes"))
    return agg.select("topic", "partition", "messages", "null_values", "min_offset", "max_offset",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing_offsets"),
                      "first_published", "last_published", "value_bytes")


def duplicate_payloads(spark: SparkSession, source: str) -> DataFrame:
    """Message values (byte for byte) that occur at two or more positions.

    Values are first counted by a 128-bit hash, which shuffles 16 bytes per message
    with map-side combine; only messages whose hash repeats are then grouped by
    their exact bytes.
    """
    m = Tables(spark, source).topic_messages.filter(F.col("value").isNotNull())
    m = m.withColumn("_h", value_hash(F.col("value")))
    repeated = m.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("_h")
    dups = m.join(measured(repeated), "_h", "left_semi")
    agg = dups.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct("partition").alias("partitions"),
        F.min("timestamp").alias("first_published"), F.max("timestamp").alias("last_published"))
    return agg.filter(F.col("copies") > 1)


def consumer_lag(spark: SparkSession, source: str) -> DataFrame:
    """Per reader group and partition: committed position, end offset and messages still to read.

    Each message is counted once, by how many of its partition's committed positions it
    has reached; what a group has yet to read is the sum from its own position on.
    """
    tables = Tables(spark, source)
    where = ["topic", "partition"]
    positions = measured(group_positions(tables.committed_offsets))
    # One row per topic partition, with a position per reader group at most.
    marks = F.broadcast(positions.groupBy(*where).agg(F.sort_array(F.collect_set("position")).alias("_marks")))
    reached = F.coalesce(F.size(F.filter("_marks", lambda mark: mark <= F.col("offset"))), F.lit(0))
    counted = measured(tables.topic_messages.select(*where, "offset").join(marks, where, "left")
                       .groupBy(*where, reached.alias("_reached"))
                       .agg(F.count(F.lit(1)).alias("_messages"), (F.max("offset") + 1).alias("_end")))
    groups = F.explode(F.array(*map(F.lit, reader_groups(tables.committed_offsets))).cast("array<string>"))
    rows = (counted.select(groups.alias("group_id"), "*").join(positions, ["group_id", *where], "left")
            .join(marks, where, "left"))
    unread = F.col("position").isNull() | (F.col("_reached") >= F.array_position("_marks", F.col("position")))
    return rows.groupBy("group_id", *where, "position").agg(
        F.max("_end").alias("end_offset"),
        F.coalesce(F.sum(F.when(unread, F.col("_messages"))), F.lit(0)).cast("long").alias("lag_messages"))


def offset_resets(spark: SparkSession, source: str) -> DataFrame:
    """Commits that moved a group backwards on a partition, with how far.

    Each commit is compared with the one before it in (time, offset) order; the
    scan runs per (group, partition, day) with the last commit of earlier days
    carried in, so a long commit history is never sorted by one task.
    """
    c = Tables(spark, source).committed_offsets.select(
        "group_id", "topic", "partition", "committed_at", "committed_offset").distinct()
    c = c.withColumn("_bucket", time_bucket("committed_at", MICROS_PER_DAY))
    c = with_previous(c, ["group_id", "topic", "partition"], ["committed_at", "committed_offset"],
                      ["committed_offset"]).withColumnRenamed("prev_committed_offset", "previous_offset")
    return c.filter(F.col("committed_offset") < F.col("previous_offset")).select(
        "group_id", "topic", "partition", "committed_at", "committed_offset", "previous_offset",
        (F.col("previous_offset") - F.col("committed_offset")).alias("rewound"))


def _classified(spark: SparkSession, source: str, offset: str = SOURCE_OFFSET, with_keys: bool = False):
    tables = Tables(spark, source)
    return classify_messages(tables.topic_messages, tables.spec, offset, with_keys), tables.spec


def load_outcome_counts(classified: DataFrame) -> DataFrame:
    return classified.groupBy("outcome").agg(F.count(F.lit(1)).alias("records"))


def load_audit(spark: SparkSession, source: str, offset: str = SOURCE_OFFSET) -> DataFrame:
    """Records by stage and outcome: log lines at publish, messages at load."""
    from ..operators.classify import classify_lines

    tables = Tables(spark, source)
    publish = classify_lines(tables.turbine_log).groupBy(F.col("publish_outcome").alias("outcome")).agg(
        F.count(F.lit(1)).alias("records")).withColumn("stage", F.lit("publish"))
    load = load_outcome_counts(classify_messages(tables.topic_messages, tables.spec, offset)).withColumn(
        "stage", F.lit("load"))
    return publish.unionByName(load).select("stage", "outcome", "records")


def schema_drift_report(spark: SparkSession, source: str) -> DataFrame:
    """Top-level payload keys on the topic: how many messages carry each, known or a case variant."""
    classified, spec = _classified(spark, source, with_keys=True)
    keys = classified.filter(F.col("_keys").isNotNull()).select(
        F.explode(F.array_distinct("_keys")).alias("key_name"))
    counts = keys.groupBy("key_name").agg(F.count(F.lit(1)).alias("messages"))
    known = F.col("key_name").isin(spec.wire_keys)
    lowered = {k.lower(): k for k in spec.wire_keys}
    variant = F.lit(None).cast("string")
    for low, key in lowered.items():
        variant = F.when(F.lower("key_name") == low, F.lit(key)).otherwise(variant)
    return counts.select("key_name", "messages", known.alias("known"),
                         F.when(~known, variant).alias("case_variant_of"))


def reject_rate_by_hour(spark: SparkSession, source: str) -> DataFrame:
    """Rejected messages per partition, publish hour and reason, with their share of the hour's messages."""
    classified, _ = _classified(spark, source)
    hour = utc_hour("published_at").alias("hour_start")
    counts = classified.groupBy("topic", "partition", hour, "outcome").agg(F.count(F.lit(1)).alias("rejects"))
    total = Window.partitionBy("topic", "partition", "hour_start")
    counts = counts.withColumn("_all", F.sum("rejects").over(total))
    return counts.filter(F.col("outcome") != "stored").select(
        "topic", "partition", "hour_start", F.col("outcome").alias("reject_reason"), "rejects",
        (F.col("rejects") / F.col("_all")).alias("share"))


def archive_topic_raw(spark: SparkSession, source: str, archive: str | None = None) -> DataFrame:
    """Land every raw message in Parquet folders by publish date; reruns add nothing.

    Positions already in the archive are skipped by an anti join restricted to the
    dates being written, so a rerun over the same messages writes no rows.
    """
    tables = Tables(spark, source)
    path = archive or os.path.join(work_dir(spark, "archive_topic_raw"), "archive")
    m = tables.topic_messages.withColumn("publish_date", utc_date("timestamp"))
    if folder_exists(spark, path):
        # Joining on the partition column too lets Spark prune the archive to
        # the dates being written (dynamic partition pruning).
        present = spark.read.parquet(path).select("publish_date", "topic", "partition", "offset")
        m = m.join(present, ["publish_date", "topic", "partition", "offset"], "left_anti")
    # One task writes a date, unless it is large: then Spark splits it.
    m.hint("rebalance", "publish_date").write.mode("append").partitionBy("publish_date").parquet(path)
    archived = spark.read.parquet(path)
    return archived.groupBy("topic", "partition", "publish_date").agg(
        F.count(F.lit(1)).alias("messages"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"))


def bad_value_report(spark: SparkSession, source: str, offset: str = SOURCE_OFFSET) -> DataFrame:
    """Which field values make messages fail to load, and how often.

    For every message rejected as bad_number, each measure whose value is not a
    number; for every message rejected as bad_timestamp, its time text. Values are
    the field's JSON text (strings without quotes). One row per reason, wire key
    and value, with the number of messages.
    """
    from ..functions.payload import measure_ok, measure_text
    from ..functions.time import parse_wire_time
    from ..operators.classify import assess_json_text, with_computed
    from ..functions.text import strip_json_whitespace

    tables = Tables(spark, source)
    spec = tables.spec
    df = tables.topic_messages.select(strip_json_whitespace(decode_utf8("value")).alias("_text"))
    df = assess_json_text(df.filter(F.col("_text").isNotNull()), "_text", spec, offset)
    # Materialize the flags before filtering on them, so the filter does not
    # repeat every field test in its predicate.
    df = with_computed(df.select("_is_object", "_raw", "_bad_number", "_bad_time"),
                       _bad=F.col("_is_object") & (F.col("_bad_number") | F.col("_bad_time")))
    df = df.filter(F.col("_bad"))
    # One row per (message, field) first, so each test below is one small expression.
    fields = F.array(*[F.struct(F.lit(f.wire_key).alias("wire_key"), F.col("_raw")[f.wire_key].alias("raw_value"),
                                F.lit(f.is_measure).alias("measure"),
                                F.lit(f.column_name == "timestamp").alias("time"))
                       for f in spec.fields if f.is_measure or f.column_name == "timestamp"])
    cells = df.select("_bad_number", F.inline(fields))
    raw = F.col("raw_value")
    bad_number = F.col("measure") & F.col("_bad_number") & ~measure_ok(measure_text(raw))
    bad_time = F.col("time") & ~F.col("_bad_number") & raw.isNotNull() & parse_wire_time(raw, offset).isNull()
    cells = cells.filter(bad_number | bad_time).select(
        F.when(F.col("measure"), F.lit("bad_number")).otherwise(F.lit("bad_timestamp")).alias("reject_reason"),
        "wire_key", "raw_value")
    return cells.groupBy("reject_reason", "wire_key", "raw_value").agg(F.count(F.lit(1)).alias("messages"))


# --- reports on the rows the loader stores -------------------------------------------------

def _topic_rows(spark: SparkSession, source: str, offset: str = SOURCE_OFFSET) -> DataFrame:
    classified, spec = _classified(spark, source, offset)
    return classified.filter(F.col("outcome") == "stored").select(
        "topic", "partition", "offset", "published_at", *spec.columns)


def top_turbines_by_readings(spark: SparkSession, source: str, top: int = 10) -> DataFrame:
    """The ``top`` turbines by loaded readings, with their share of all loaded readings."""
    rows = _topic_rows(spark, source).filter(F.col("turbine_id").isNotNull())
    counts = rows.groupBy("turbine_id").agg(F.count(F.lit(1)).alias("readings"))
    ensure_checkpoint_dir(spark)
    counts = counts.checkpoint()  # read twice: for the total and for the leaders
    total = counts.agg(F.sum("readings")).first()[0]
    # Only the leaders are ranked; the other turbines never meet in one task.
    order = [F.col("readings").desc(), F.col("turbine_id").asc()]
    ranked = counts.orderBy(*order).limit(top).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.withColumn("share", F.col("readings") / F.lit(total)).select(F.col("rank").cast("int"), "turbine_id", "readings", "share")


def turbine_label_variants(spark: SparkSession, source: str) -> DataFrame:
    """Exact turbine labels that share a trimmed, lower-cased form with another exact label."""
    rows = _topic_rows(spark, source).filter(F.col("turbine_id").isNotNull())
    labels = rows.groupBy("turbine_id").agg(F.count(F.lit(1)).alias("readings"))
    labels = labels.withColumn("canonical", F.lower(F.btrim("turbine_id", F.lit(PY_WHITESPACE))))
    shared = labels.groupBy("canonical").agg(F.count(F.lit(1)).alias("_labels")).filter(F.col("_labels") > 1)
    return labels.join(shared.select("canonical"), "canonical").select("turbine_id", "canonical", "readings")


def approx_distinct_turbines_per_hour(spark: SparkSession, source: str, rsd: float = 0.01) -> DataFrame:
    """Per reading hour: exact readings and a HyperLogLog estimate of distinct turbines."""
    rows = _topic_rows(spark, source).filter(F.col("turbine_id").isNotNull() & F.col("timestamp").isNotNull())
    return rows.groupBy(utc_hour("timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.approx_count_distinct("turbine_id", rsd).alias("approx_turbines"))


def reporting_interval_stats(spark: SparkSession, source: str) -> DataFrame:
    """Per turbine: readings, distinct reading times and the spacing between consecutive ones.

    Readings are first reduced to (turbine, time, copies), one parse of the topic
    with map-side combine; that table is checkpointed, since the ordered scan
    reads it twice. The mean spacing is (last - first) / (distinct - 1).
    """
    from .table_reports import consecutive_gaps

    rows = _topic_rows(spark, source).filter(F.col("turbine_id").isNotNull() & F.col("timestamp").isNotNull())
    times = rows.groupBy("turbine_id", "timestamp").agg(F.count(F.lit(1)).alias("_copies")).checkpoint()
    gaps = consecutive_gaps(times)
    secs = seconds_between("timestamp", "prev_timestamp")
    stats = gaps.groupBy("turbine_id").agg(
        F.sum("_copies").alias("readings"), F.count(F.lit(1)).alias("distinct_times"),
        F.min(secs).alias("min_interval"), F.max(secs).alias("max_interval"),
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    intervals = F.col("distinct_times") - 1
    avg = F.when(intervals > 0, seconds_between("_last", "_first") / intervals)
    return stats.select("turbine_id", "readings", "distinct_times", intervals.alias("intervals"),
                        "min_interval", avg.alias("avg_interval"), "max_interval")


def reading_freshness(spark: SparkSession, source: str) -> DataFrame:
    """Per turbine: latest reading and publish time, and its silence before the topic's last message."""
    tables = Tables(spark, source)
    rows = _topic_rows(spark, source).filter(F.col("turbine_id").isNotNull())
    # One scalar: the newest envelope time of any message on the topic.
    newest = tables.topic_messages.agg(F.max("timestamp")).first()[0]
    per = rows.groupBy("turbine_id").agg(
        F.count(F.lit(1)).alias("messages"), F.max("timestamp").alias("last_reading"),
        F.max("published_at").alias("last_published"))
    return per.select("turbine_id", "messages", "last_reading", "last_published",
                      seconds_between(F.lit(newest).cast("timestamp"), "last_published").alias("silent_seconds"))


def publish_delay_report(spark: SparkSession, source: str, max_delay_seconds: int = 3600) -> DataFrame:
    """Stored readings published more than ``max_delay_seconds`` after their reading time."""
    rows = _topic_rows(spark, source).filter(F.col("timestamp").isNotNull())
    delay = seconds_between("published_at", "timestamp")
    return rows.filter(delay > max_delay_seconds).select(
        "topic", "partition", "offset", "turbine_id", "timestamp", "published_at", delay.alias("delay_seconds"))


def watermark_late_rows(spark: SparkSession, source: str, late_seconds: int = 3600,
                        offsets_per_bucket: int = 1 << 16) -> DataFrame:
    """Readings more than ``late_seconds`` behind the newest reading time seen earlier in their partition.

    The running maximum over offsets is computed per (partition, offset bucket)
    with the maxima of earlier buckets taken from a small summary, so a busy
    partition is never scanned by one task.
    """
    rows = _topic_rows(spark, source).filter(F.col("timestamp").isNotNull()).select(
        "topic", "partition", "offset", "turbine_id", "timestamp")
    # The scan reads the rows twice (per bucket and for the bucket maxima): parse once.
    rows = rows.withColumn("_bucket", F.floor(F.col("offset") / F.lit(offsets_per_bucket))).checkpoint()
    out = running_max_before(rows, ["topic", "partition"], ["offset"], "timestamp", "max_seen")
    lateness = seconds_between("max_seen", "timestamp")
    return out.filter(F.col("max_seen").isNotNull() & (lateness > late_seconds)).select(
        "topic", "partition", "offset", "turbine_id", "timestamp", "max_seen", lateness.alias("lateness_seconds"))
