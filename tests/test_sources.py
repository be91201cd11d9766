"""Log files on disk and the JDBC sink (embedded, in-process Derby)."""

import os

from anemo.plans import load
from anemo.sources.log import append_log_lines, read_log_files
from anemo.sources.sinks import append_jdbc, append_new_positions_jdbc
from anemo.operators.classify import classify_lines_for_load
from anemo.schema import FieldSpec


def _write(path, data: bytes):
    with open(path, "wb") as fh:
        fh.write(data)


def test_log_files_are_numbered_like_python(spark, scratch):
    # Made-up log content: CRLF ends, a byte-order mark, blank and padded lines.
    files = {
        "a.jsonl": "﻿{\"Power\": 1}\r\n\r\n  {\"Power\": 2}\n{\"Power\": 3}".encode("utf-8"),
        "b.jsonl": ("\n".join('{"Power": %d}' % i for i in range(2000)) + "\n").encode("utf-8"),
    }
    for name, data in files.items():
        _write(os.path.join(scratch, name), data)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = {(os.path.basename(r.log_file), r.line_no): r.line for r in read_log_files(spark, scratch).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {}
    for name, data in files.items():
        text = data.decode("utf-8")
        lines = text.split("\n")
        if text.endswith("\n"):
            lines = lines[:-1]
        for i, line in enumerate(lines):
            want[(name, i + 1)] = line
    # The text reader drops a leading byte-order mark; cleaning would remove it anyway.
    want[("a.jsonl", 1)] = want[("a.jsonl", 1)].lstrip("﻿")
    assert got == want


def test_appended_log_reads_back(spark, scratch):
    df = spark.createDataFrame([('{"Power": %d}' % i,) for i in range(10)], "line string")
    append_log_lines(df, scratch)
    append_log_lines(df, scratch)
    back = read_log_files(spark, scratch)
    assert back.count() == 20
    statuses = classify_lines_for_load(back, FieldSpec.default()).groupBy("status").count().collect()
    assert [(r.status, r["count"]) for r in statuses] == [("ok", 20)]


def test_jdbc_append_and_replay_safe_insert(spark, small):
    url = "jdbc:derby:memory:anemo_readings;create=true"
    rows = load.topic_readings(spark, small).limit(200)
    rows = spark.createDataFrame(rows.collect(), rows.schema)
    append_jdbc(rows, url, "READINGS_PLAIN", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}, batch_size=50)
    append_jdbc(rows, url, "READINGS_PLAIN", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}, batch_size=50)
    plain = spark.read.jdbc(url, "READINGS_PLAIN", properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert plain.count() == 400  # plain append stores a replay twice
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    for _ in range(2):
        append_new_positions_jdbc(rows, url, "READINGS_KEYED", "READINGS_STAGING", props)
    keyed = spark.read.jdbc(url, "READINGS_KEYED", properties=props)
    assert keyed.count() == 200
    assert keyed.select("topic", "partition", "offset").distinct().count() == 200


def test_text_stream_numbers_lines_like_the_batch_reader(spark, scratch):
    from anemo.sources.log import stream_log_text

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # Made-up log content with a CRLF line, a blank line and no final line end.
    _write(os.path.join(landing, "a.jsonl"), b'{"Power": 1}\r\n\n{"Power": 2}\n{"Power": 3}')
    _write(os.path.join(landing, "b.jsonl"), b'{"Power": 4}\n')
    out = os.path.join(scratch, "out")
    q = (stream_log_text(spark, landing).writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = {(os.path.basename(r.log_file), r.line_no, r.line) for r in spark.read.parquet(out).collect()}
    want = {(os.path.basename(r.log_file), r.line_no, r.line) for r in read_log_files(spark, landing).collect()}
    assert got == want


def test_log_files_written_from_the_table_read_back_line_for_line(spark, odd, scratch):
    """Write each log of the table as a .jsonl file, read the files back, compare every line."""
    from urllib.parse import unquote

    from anemo.sources.tables import Tables

    log = Tables(spark, odd).read("turbine_log")
    folder = os.path.join(scratch, "logs")
    (log.repartition("log_file").sortWithinPartitions("log_file", "line_no").select("log_file", "line")
     .write.partitionBy("log_file").option("lineSep", "\n").text(folder))
    back = read_log_files(spark, folder).collect()
    got = {}
    for r in back:
        part = [p for p in r.log_file.split("/") if p.startswith("log_file=")][0]
        got[(unquote(unquote(part.split("=", 1)[1])), r.line_no)] = r.line
    want = {(r.log_file, r.line_no): r.line for r in log.collect()}
    assert got.keys() == want.keys()
    for k, line in want.items():
        # The text reader drops a byte-order mark at the start of a file.
        expected = line.lstrip("﻿") if k[1] == 1 else line
        assert got[k] == expected, k
