"""Reading the database's CSV export of the readings table back into typed readings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import FieldSpec, stored_schema
from ..session import work_dir
from ..sources.tables import Tables
from .exports import export_readings_csv

# Stands for an empty field without quotes while reading: a code point that no text may hold.
NULL_FIELD = "\uffff"


def _typed(name: str, kind: T.DataType) -> Column:
    text = F.col(name)
    if isinstance(kind, T.TimestampType):
        # The offset is written as hours, or hours and minutes; one carriage return may follow the last field.
        text = F.regexp_replace(F.regexp_replace(text, r"\r$", ""), r"([+-]\d{2})$", "$1:00")
        return F.nullif(text, F.lit("")).cast(kind).alias(name)
    return text.cast(kind).alias(name)


def read_readings_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed readings from a file or folder of CSV exports, whatever the number of files and their order.

    Quoted fields may hold commas, quotes, backslashes and line breaks, so a file is
    read by one task; exports of many files are read in parallel. Header lines are
    recognised by their first field and left out wherever they stand.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    rows = (spark.read.schema(texts).option("multiLine", True).option("lineSep", "\n").option("escape", '"')
            .option("nullValue", NULL_FIELD).option("emptyValue", "").option("mode", "FAILFAST").csv(path))
    first = schema.fields[0].name
    return rows.where(F.col(first) != first).select(*(_typed(f.name, f.dataType) for f in schema.fields))


def import_readings(spark: SparkSession, path: str, table_path: str, spec: FieldSpec) -> DataFrame:
    """Append an export's readings to the table at ``table_path``; the table's rows."""
    schema = stored_schema(spec)
    read_readings_csv(spark, path, schema).write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)


def import_readings_csv(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """The readings table after a trip through its CSV export: exported, read back and stored again."""
    root = target or work_dir(spark, "import_readings_csv")
    export_readings_csv(spark, source, root)
    return import_readings(spark, os.path.join(root, "csv"), os.path.join(root, "readings"), Tables(spark, source).spec)
