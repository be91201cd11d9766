"""The tables a job reads, from a folder holding one Parquet dataset per table."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..schema import FieldSpec
from .sinks import folder_exists, is_single_file

TURBINE_LOG = "turbine_log"
TOPIC_MESSAGES = "topic_messages"
STORED_READINGS = "stored_readings"
COMMITTED_OFFSETS = "committed_offsets"
FIELD_SPECS = "field_specs"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def stream_table(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a Parquet table that grows by new files.

    A single file is streamed through its folder with a file-name filter, since
    the file source watches folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_single_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


class Tables:
    """Lazy access to the ingestion tables kept in one folder.

    ``turbine_log`` holds raw log lines, ``topic_messages`` the topic with Kafka's
    envelope, ``stored_readings`` the readings table before this load,
    ``committed_offsets`` the readers' commit history and ``field_specs`` the
    wire field specification.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.folder, name))

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    @property
    def turbine_log(self) -> DataFrame:
        return self.read(TURBINE_LOG)

    @property
    def topic_messages(self) -> DataFrame:
        return self.read(TOPIC_MESSAGES)

    @property
    def stored_readings(self) -> DataFrame:
        return self.read(STORED_READINGS)

    @property
    def committed_offsets(self) -> DataFrame:
        return self.read(COMMITTED_OFFSETS)

    @cached_property
    def spec(self) -> FieldSpec:
        if folder_exists(self.spark, self.path(FIELD_SPECS)):
            return FieldSpec.from_table(self.read(FIELD_SPECS))
        return FieldSpec.default()
