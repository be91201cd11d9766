"""How long messages waited until a reader group had committed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import seconds_between
from ..operators.ranges import BUCKET
from ..operators.sequence import running_max_before
from ..sources.tables import Tables


def reader_groups(commits: DataFrame) -> list[str]:
    """The reader groups that ever committed: a handful, however long the history."""
    return [r.group_id for r in commits.select("group_id").distinct().collect()]


def commit_delay_per_message(spark: SparkSession, source: str) -> DataFrame:
    """Per reader group and message: the earliest commit beyond the message, and the time from publishing to it.

    Walking a partition from its highest offset down, a message is covered by the
    commits passed before it, so the earliest of them is a running minimum. It runs
    within spans of a million offsets and takes the minimum of all later spans from a
    small table; no task sorts a whole partition. Repeated commits and resets to lower
    offsets change nothing.
    """
    tables = Tables(spark, source)
    commits = tables.committed_offsets
    groups = F.explode(F.array(*map(F.lit, reader_groups(commits))).cast("array<string>"))
    messages = tables.topic_messages.select(groups.alias("group_id"), "topic", "partition", "offset", F.col("timestamp").alias("published_at"))
    covering = (commits.groupBy("group_id", "topic", "partition", F.col("committed_offset").alias("offset"))
                .agg((-F.min(F.unix_micros("committed_at"))).alias("_commit")))
    # At the same offset the message comes first: a commit names the next offset to read.
    rows = (messages.withColumns({"_commit": F.lit(None).cast("long"), "_is_commit": F.lit(0)})
            .unionByName(covering.withColumns({"published_at": F.lit(None).cast("timestamp"), "_is_commit": F.lit(1)})))
    rows = rows.withColumns({"_down": -F.col("offset"), "_bucket": F.shiftright(-F.col("offset"), BUCKET)})
    found = running_max_before(rows, ["group_id", "topic", "partition"], ["_down", "_is_commit"], "_commit", "_earliest")
    found = found.where("_is_commit = 0").withColumn("committed_at", F.timestamp_micros(-F.col("_earliest")))
    return found.select("group_id", "topic", "partition", "offset", "published_at", "committed_at",
                        seconds_between("committed_at", "published_at").alias("delay_seconds"))
