"""Loading the topic into the readings table, and the loads derived from it.

The loader decodes, validates and types every message (``classify_messages``),
appends the storable rows to the readings sink and every other message to the
rejects sink with its reason. No step shuffles except where a job needs ids,
committed positions or a merge.
"""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import SOURCE_OFFSET
from ..operators.classify import classify_messages, for_both_sinks, load_rejects, recovered_readings, stored_readings
from ..operators.ids import assign_row_ids
from ..operators.joins import measured
from ..operators.ranges import outside, position_ranges
from ..schema import POSITION_COLUMNS, REJECT_SCHEMA, FieldSpec
from ..session import work_dir
from ..sources.ledger import LoadLedger
from ..sources.sinks import append_new_positions_parquet, append_parquet, folder_exists, latest_version
from ..sources.tables import Tables
from ..sources.topic import within_ranges


def _sink_dirs(spark: SparkSession, job: str, target: str | None) -> tuple[str, str]:
    root = target or work_dir(spark, job)
    return os.path.join(root, "readings"), os.path.join(root, "rejects")


def write_load(classified: DataFrame, spec: FieldSpec, readings_path: str, rejects_path: str) -> None:
    """Append stored rows and rejects from one classified set, computing it once.

    Only the sinks' columns are persisted between the two writes, with payload
    bytes kept for rejects alone.
    """
    classified = for_both_sinks(classified, spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append_parquet(stored_readings(classified, spec), readings_path)
        append_parquet(load_rejects(classified), rejects_path)
    finally:
        classified.unpersist()


def _read_back(spark: SparkSession, path: str, spec: FieldSpec) -> DataFrame:
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
                           T.StructField("offset", T.LongType())] + list(spec.reading_struct().fields))
    if folder_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def load_messages(messages: DataFrame, spec: FieldSpec, readings_path: str, rejects_path: str,
                  offset: str = SOURCE_OFFSET) -> DataFrame:
    """Load a set of messages; returns the rows stored by this call."""
    write_load(classify_messages(messages, spec, offset), spec, readings_path, rejects_path)
    return _read_back(messages.sparkSession, readings_path, spec)


def load_topic_to_table(spark: SparkSession, source: str, target: str | None = None,
                        offset: str = SOURCE_OFFSET) -> DataFrame:
    """Decode, validate and type every topic message; store the good ones, set the rest aside."""
    tables = Tables(spark, source)
    readings_path, rejects_path = _sink_dirs(spark, "load_topic_to_table", target)
    return load_messages(tables.topic_messages, tables.spec, readings_path, rejects_path, offset)


def topic_readings(spark: SparkSession, source: str, offset: str = SOURCE_OFFSET) -> DataFrame:
    """The rows the loader would store, without writing them: input to the reports."""
    tables = Tables(spark, source)
    return stored_readings(classify_messages(tables.topic_messages, tables.spec, offset), tables.spec)


def route_rejects(spark: SparkSession, source: str, target: str | None = None,
                  offset: str = SOURCE_OFFSET) -> DataFrame:
    """Every message that cannot be stored, with stage, first reason, bytes and position."""
    tables = Tables(spark, source)
    rejects = load_rejects(classify_messages(tables.topic_messages, tables.spec, offset))
    path = os.path.join(target or work_dir(spark, "route_rejects"), "rejects")
    append_parquet(rejects, path)
    return spark.read.schema(REJECT_SCHEMA).parquet(path)


def recover_rejected_readings(spark: SparkSession, source: str, target: str | None = None,
                              offset: str = SOURCE_OFFSET) -> DataFrame:
    """Store the readings that were rejected only for another ISO 8601 spelling of their timestamp.

    Loads the topic first, replay-safe. Recovered rows join the readings table, once
    per position however often this runs; the rejects that remain are written as a new
    version under ``remaining_rejects``. Returns the recovered rows.
    """
    tables = Tables(spark, source)
    spec = tables.spec
    root = target or work_dir(spark, "recover_rejected_readings")
    readings_path, rejects_path = os.path.join(root, "readings"), os.path.join(root, "rejects")
    staging = os.path.join(root, "staging", uuid.uuid4().hex)
    load_replay_safe(classify_messages(tables.topic_messages, spec, offset), spec, root)
    rejects = spark.read.schema(REJECT_SCHEMA).parquet(rejects_path)
    recovered_path = os.path.join(staging, "recovered")
    append_new_positions_parquet(recovered_readings(rejects, spec, offset), readings_path, recovered_path)
    recovered = _read_back(spark, recovered_path, spec)
    _, remaining = latest_version(spark, os.path.join(root, "remaining_rejects"))
    rejects.join(recovered.select(*POSITION_COLUMNS), POSITION_COLUMNS, "left_anti").write.parquet(remaining)
    return recovered


def published_between(start: str, end: str) -> Column:
    """Whether a message was published in [start, end), both UTC."""
    lo, hi = (F.to_timestamp(F.lit(t + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX") for t in (start, end))
    return (F.col("timestamp") >= lo) & (F.col("timestamp") < hi)


def load_time_range(spark: SparkSession, source: str, start: str = "2026-02-03 00:00:00",
                    end: str = "2026-02-04 00:00:00", target: str | None = None,
                    offset: str = SOURCE_OFFSET) -> DataFrame:
    """Backfill the messages published in [start, end) UTC, as a bounded batch read.

    The envelope-time filter is applied to the scan, so Parquet row groups outside
    the range are skipped; Kafka would take the same bounds as
    ``startingOffsetsByTimestamp`` and ``endingOffsetsByTimestamp``.
    """
    tables = Tables(spark, source)
    messages = tables.topic_messages.filter(published_between(start, end))
    readings_path, rejects_path = _sink_dirs(spark, "load_time_range", target)
    return load_messages(messages, tables.spec, readings_path, rejects_path, offset)


def group_positions(commits: DataFrame, group: str | None = None) -> DataFrame:
    """Each group's current position per (topic, partition).

    The position is the offset of the commit with the latest ``committed_at``;
    among commits at the same instant the largest offset counts. A later lower
    offset is a reset and counts. This is a grouped max over (time, offset), so it
    combines map-side and never sorts a whole group.
    """
    if group is not None:
        commits = commits.filter(F.col("group_id") == group)
    latest = F.max_by(F.col("committed_offset"), F.struct("committed_at", "committed_offset"))
    return commits.groupBy("group_id", "topic", "partition").agg(latest.alias("position"))


def bounded_topic_read(spark: SparkSession, source: str, group: str = "readings-loader",
                       start: str = "2026-02-03 00:00:00", end: str = "2026-02-04 00:00:00") -> DataFrame:
    """The offset ranges that hold what a group has yet to read, and what was published in [start, end) UTC.

    Per selection (committed, time) and topic partition: the smallest range holding
    all selected messages, how many those are and how many messages the range holds.
    A partition without any has an empty range at its end. ``kafka_offsets`` turns
    such ranges into the bounds of a Kafka read.
    """
    tables = Tables(spark, source)
    messages = tables.topic_messages.select("topic", "partition", "offset", "timestamp")
    positions = measured(group_positions(tables.committed_offsets, group).drop("group_id"))
    unread = F.col("position").isNull() | (F.col("offset") >= F.col("position"))
    selections = F.array(F.struct(F.lit("committed").alias("selection"), unread.alias("_in")),
                         F.struct(F.lit("time").alias("selection"), published_between(start, end).alias("_in")))
    chosen = messages.join(positions, ["topic", "partition"], "left").select(
        "topic", "partition", "offset", F.inline(selections))
    picked = F.when(F.col("_in"), F.col("offset"))
    after = F.max("offset") + 1
    ranges = measured(chosen.groupBy("selection", "topic", "partition").agg(
        F.coalesce(F.min(picked), after).alias("start_offset"), F.coalesce(F.max(picked) + 1, after).alias("end_offset"),
        F.count(picked).alias("selected_messages")))
    inside = (F.col("offset") >= F.col("start_offset")) & (F.col("offset") < F.col("end_offset"))
    read = (messages.select("topic", "partition", "offset").where(within_ranges(ranges)).join(ranges, ["topic", "partition"]).filter(inside)
            .groupBy("selection", "topic", "partition").agg(F.count(F.lit(1)).alias("_read")))
    return ranges.join(read, ["selection", "topic", "partition"], "left").select(
        "selection", "topic", "partition", "start_offset", "end_offset", "selected_messages",
        F.coalesce("_read", F.lit(0)).alias("read_messages"))


def resume_load_from_committed(spark: SparkSession, source: str, group: str = "readings-loader",
                               target: str | None = None, offset: str = SOURCE_OFFSET) -> DataFrame:
    """Load only the messages at or above the group's committed positions, then commit the new ones.

    Partitions where the group never committed are read from their earliest
    offset. After the rows are stored, the new position of each partition read
    (highest offset plus one) is appended to the job's commit log under ``target``,
    where the next run on that target finds it; other groups' positions are left
    alone.
    """
    tables = Tables(spark, source)
    root = target or work_dir(spark, "resume_load_from_committed")
    commits = tables.committed_offsets
    own = os.path.join(root, "commits")
    if folder_exists(spark, own):
        commits = commits.unionByName(spark.read.parquet(own))
    # One row per topic partition: small however long the topic is.
    positions = F.broadcast(group_positions(commits, group).drop("group_id"))
    messages = (tables.topic_messages.join(positions, ["topic", "partition"], "left")
                .filter(F.col("position").isNull() | (F.col("offset") >= F.col("position")))
                .drop("position"))
    readings_path, rejects_path = os.path.join(root, "readings"), os.path.join(root, "rejects")
    spec = tables.spec
    classified = for_both_sinks(classify_messages(messages, spec, offset), spec).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        append_parquet(stored_readings(classified, spec), readings_path)
        append_parquet(load_rejects(classified), rejects_path)
        # Positions are committed only after both sinks are written.
        commits = classified.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset"))
        commits = commits.select(F.lit(group).alias("group_id"), "topic", "partition", "committed_offset",
                                 F.current_timestamp().alias("committed_at"))
        append_parquet(commits, os.path.join(root, "commits"))
    finally:
        classified.unpersist()
    return _read_back(spark, readings_path, spec)


def replay_safe_load(spark: SparkSession, source: str, target: str | None = None,
                     offset: str = SOURCE_OFFSET) -> DataFrame:
    """Load into a position-keyed table so that re-runs and overlapping runs add nothing twice.

    Rejects are keyed by position the same way.
    """
    tables = Tables(spark, source)
    root = target or work_dir(spark, "replay_safe_load")
    load_replay_safe(classify_messages(tables.topic_messages, tables.spec, offset), tables.spec, root)
    return _read_back(spark, os.path.join(root, "readings"), tables.spec)


def load_replay_safe(classified: DataFrame, spec: FieldSpec, root: str) -> None:
    """Store one classified batch in ``readings`` and ``rejects`` under ``root``, each position once.

    The batch is compared with the ranges of positions loaded so far, not with the
    stored rows (see ``LoadLedger``); a load that failed midway is completed by
    repeating it.
    """
    ledger = load_ledger(classified.sparkSession, root)
    loaded = measured(ledger.loaded())
    store_noted(outside(for_both_sinks(classified, spec), loaded), spec, ledger, loaded)


def load_ledger(spark: SparkSession, root: str) -> LoadLedger:
    """The ledger of the ``readings`` and ``rejects`` under ``root``."""
    return LoadLedger(spark, os.path.join(root, "loaded"), [os.path.join(root, name) for name in ("readings", "rejects")])


def store_noted(new: DataFrame, spec: FieldSpec, ledger: LoadLedger, loaded: DataFrame) -> None:
    """Store classified rows that neither table holds, between two entries in the ledger."""
    new = new.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        version = ledger.begin(loaded, position_ranges(new))
        for rows, sink in zip((stored_readings(new, spec), load_rejects(new)), ledger.sinks):
            append_parquet(rows.dropDuplicates(POSITION_COLUMNS), sink)
        ledger.finish(version)
    finally:
        new.unpersist()


def append_with_row_ids(spark: SparkSession, source: str, target: str | None = None,
                        offset: str = SOURCE_OFFSET) -> DataFrame:
    """Append newly loaded readings to the stored table, continuing its ids without gaps.

    New rows get ids max(id)+1 .. max(id)+n in position order (see
    ``assign_row_ids``). Positions already appended are skipped, so a re-run adds
    nothing and a replayed batch gets the same ids.
    """
    tables = Tables(spark, source)
    spec = tables.spec
    root = target or work_dir(spark, "append_with_row_ids")
    appended_path = os.path.join(root, "appended")
    new = stored_readings(classify_messages(tables.topic_messages, spec, offset), spec)
    stored_max = tables.stored_readings.agg(F.max("id").alias("m"))
    if folder_exists(spark, appended_path):
        done = spark.read.parquet(appended_path)
        new = new.join(done.select(*POSITION_COLUMNS), POSITION_COLUMNS, "left_anti")
        stored_max = stored_max.unionByName(done.agg(F.max("id").alias("m"))).agg(F.max("m").alias("m"))
    start = stored_max.select(F.coalesce(F.col("m"), F.lit(0)) + 1).first()[0]
    # Numbering reads the new rows twice (bucket counts, then the rows): parse once.
    new = new.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with_ids = assign_row_ids(new, start)
        append_parquet(with_ids.select("id", *POSITION_COLUMNS, *spec.columns), appended_path)
    finally:
        new.unpersist()
    return spark.read.parquet(appended_path).select("id", *POSITION_COLUMNS, *spec.columns)


def upsert_turbine_state(spark: SparkSession, source: str, target: str | None = None,
                         offset: str = SOURCE_OFFSET) -> DataFrame:
    """One current-state row per turbine: its latest reading across the table and the topic.

    Candidates from both sources are reduced per turbine with ``max_by`` over a
    ranking struct (timestamp, source, offset or id, partition), which combines
    map-side, so a turbine with a third of all rows is still reduced in parallel.
    The merge with the existing state table keeps whichever row ranks higher, so
    merging the same candidates again changes nothing.
    """
    tables = Tables(spark, source)
    spec = tables.spec
    measures = spec.measure_columns
    table_rows = tables.stored_readings.filter(F.col("turbine_id").isNotNull() & F.col("timestamp").isNotNull())
    table_rows = table_rows.select(
        "turbine_id", "timestamp", F.lit("table").alias("source"), F.col("id").alias("ref"),
        F.struct(F.col("timestamp"), F.lit(0).alias("src"), F.col("id").alias("k1"),
                 F.lit(0).alias("k2")).alias("_rank"), *measures)
    topic_rows = stored_readings(classify_messages(tables.topic_messages, spec, offset), spec)
    topic_rows = topic_rows.filter(F.col("turbine_id").isNotNull() & F.col("timestamp").isNotNull())
    topic_rows = topic_rows.select(
        "turbine_id", "timestamp", F.lit("topic").alias("source"), F.col("offset").alias("ref"),
        F.struct(F.col("timestamp"), F.lit(1).alias("src"), F.col("offset").alias("k1"),
                 F.col("partition").cast("long").alias("k2")).alias("_rank"), *measures)
    candidates = table_rows.unionByName(topic_rows)
    state_root = os.path.join(target or work_dir(spark, "upsert_turbine_state"), "state")
    current, next_version = latest_version(spark, state_root)
    if current is not None:
        candidates = candidates.unionByName(spark.read.parquet(current))
    payload = ["timestamp", "source", "ref", *measures]
    best = candidates.groupBy("turbine_id").agg(
        F.max_by(F.struct(*payload, "_rank"), F.col("_rank")).alias("_best"))
    state = best.select("turbine_id", "_best.*")
    state.write.mode("errorifexists").parquet(next_version)
    merged = spark.read.parquet(next_version)
    return merged.select("turbine_id", "timestamp", "source", "ref", *measures)
