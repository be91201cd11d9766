"""Log files that are still being written, as a stream of finished lines.

Progress is one byte position per file, so a restart goes on where the last batch
ended and no file is read again. A line counts once its line feed is there; what
follows the last one waits for the next batch. New bytes are cut into splits that
are read side by side, so a file of any size, also one that grew by a lot at once,
is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from ..session import import_on_workers

CHUNK = 1 << 20
SPLIT_BYTES = 64 << 20
LINE = pa.schema([("log_file", pa.string()), ("start", pa.int64()), ("line", pa.binary())])


def finished_bytes(file: pa.NativeFile, size: int) -> int:
    """Where the last finished line ends: read backwards from the end, a chunk at a time."""
    end = size
    while end > 0:
        begin = max(0, end - CHUNK)
        feed = file.read_at(end - begin, begin).rfind(b"\n")
        if feed >= 0:
            return begin + feed + 1
        end = begin
    return 0


def lines_from(file: pa.NativeFile, start: int, stop: int, end: int) -> Iterator[tuple[int, bytes]]:
    """(position, line) of the lines that begin in [start, stop); a line ends before ``end``, which follows a line feed."""
    parts, at = [], start
    while start < stop:
        chunk = file.read_at(min(CHUNK, end - at), at)
        if not chunk:
            raise OSError(f"a log file ends at {at} though it held {end} bytes before: log files may only grow")
        at += len(chunk)
        *done, rest = chunk.split(b"\n")
        for line in done:
            if parts:
                line = b"".join([*parts, line])
                parts = []
            if start >= stop:
                return
            yield start, line
            start += len(line) + 1
        parts.append(rest)


class _Reader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.suffix = options.get("suffix", ".jsonl")
        self.split_bytes = int(options.get("splitBytes", SPLIT_BYTES))
        self.seen: dict[str, tuple[int, int]] = {}  # per file: its size and how much of that is finished lines

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        files, root = fs.FileSystem.from_uri(self.path)
        found = {}
        for info in files.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=True)):
            if info.type != fs.FileType.File or not info.path.endswith(self.suffix):
                continue
            name = info.path[len(root.rstrip("/")) + 1:]
            if self.seen.get(name, (-1, 0))[0] != info.size:
                with files.open_input_file(info.path) as file:
                    self.seen[name] = info.size, finished_bytes(file, info.size)
            found[name] = self.seen[name][1]
        return found

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition((name, start.get(name, 0), at, min(at + self.split_bytes, until), until))
                for name, until in sorted(end.items()) for at in range(start.get(name, 0), until, self.split_bytes)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        name, first, start, stop, end = partition.value
        files, root = fs.FileSystem.from_uri(self.path)
        with files.open_input_file(f"{root.rstrip('/')}/{name}") as file:
            if start > first:
                # The line that reaches into this split belongs to the one before.
                at, line = next(lines_from(file, start - 1, start, end))
                start = at + len(line) + 1
            rows, held = [], 0
            for at, line in lines_from(file, start, stop, end):
                rows.append((at, line))
                held += len(line)
                if held >= CHUNK or len(rows) == 10_000:
                    yield self._batch(name, rows)
                    rows, held = [], 0
            if rows:
                yield self._batch(name, rows)

    @staticmethod
    def _batch(name: str, rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
        starts, lines = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array([name] * len(rows)), pa.array(starts, pa.int64()), pa.array(lines, pa.binary())],
                                          schema=LINE)


class GrowingLogs(DataSource):
    """The ``growing_logs`` format: options ``path``, ``suffix`` (.jsonl) and ``splitBytes``."""

    @classmethod
    def name(cls) -> str:
        return "growing_logs"

    def schema(self) -> str:
        return "log_file string, start long, line binary"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _Reader(dict(self.options))


def stream_growing_logs(spark: SparkSession, folder: str, suffix: str = ".jsonl", split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """(log_file, start, line): each finished line once, from all files at any depth of ``folder``.

    ``log_file`` is the path below the folder and ``start`` the line's first byte.
    Files may only grow at their end. One that is taken away is forgotten; put back
    later, it is read from its beginning. ``folder`` is an absolute path or a URI that
    the driver and all workers can read.
    """
    import_on_workers(spark)
    spark.dataSource.register(GrowingLogs)
    raw = spark.readStream.format("growing_logs").options(path=folder, suffix=suffix, splitBytes=str(split_bytes)).load()
    # Cast, not decoded: bytes that are not UTF-8 stay as they are, as in Spark's text source.
    return raw.withColumn("line", F.col("line").cast("string"))
