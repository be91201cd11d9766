"""Reading and appending JSON Lines log files.

Gateways write one ``.jsonl`` file per day. Lines are split on LF only, so a
trailing CR stays part of the line and is removed later by cleaning, as Python's
``str.strip`` would. Line numbers are rebuilt from each file's splits: rows are
counted per (file, split) and numbered within their split, so no file is ever
read by a single task just to number it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ids import dense_numbering


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """log_file, line_no (1-based) and line for every physical line under ``path``."""
    raw = spark.read.option("lineSep", "\n").text(path)
    df = raw.select(F.col("_metadata.file_path").alias("log_file"),
                    F.col("_metadata.file_block_start").alias("_split"),
                    F.monotonically_increasing_id().alias("_seq"), F.col("value").alias("line"))
    numbered = dense_numbering(df, ["log_file"], ["_split"], ["_seq"], 1, "line_no")
    return numbered.select("log_file", "line_no", "line")


def stream_log_text(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Finished log files landing in ``folder`` as a stream of whole files.

    Each file is read as one text value and split into numbered lines, so a
    stream can number lines without state; this suits the daily file of one
    gateway, which is bounded in size. The empty piece after a final LF is not
    a line.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.text(folder, wholetext=True).select(F.col("_metadata.file_path").alias("log_file"), "value")
    pieces = files.select("log_file", F.size(F.split("value", "\n")).alias("_n"),
                          F.posexplode(F.split(F.col("value"), "\n")).alias("_i", "line"))
    pieces = pieces.filter(~((F.col("_i") == F.col("_n") - 1) & (F.col("line") == "")))
    return pieces.select("log_file", (F.col("_i") + 1).cast("long").alias("line_no"), "line")


def append_log_lines(lines: DataFrame, folder: str) -> None:
    """Append one UTF-8 line per row of column ``line`` with LF ends; earlier files are kept."""
    lines.select("line").write.mode("append").option("lineSep", "\n").text(folder)
