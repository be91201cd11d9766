"""Log files that grow between and during runs. All lines are made up."""

import io
import os
import random

import pyarrow as pa

from anemo.sources import growing


def test_every_split_reads_the_lines_that_begin_in_it(monkeypatch, scratch):
    monkeypatch.setattr(growing, "CHUNK", 7)
    rng = random.Random(1)
    for case in range(60):
        lines = ["x" * rng.choice([0, 0, 1, 5, 40]) for _ in range(rng.randint(0, 30))]
        data = "".join(line + "\n" for line in lines).encode()
        with open(f"{scratch}/{case}.jsonl", "wb") as file:
            file.write(data + b"unfinished"[:rng.choice([0, 3, 10])])
        reader = growing._Reader({"path": scratch, "splitBytes": str(rng.randint(1, 50))})
        name, first = f"{case}.jsonl", rng.choice([0, len(lines[0]) + 1 if lines else 0])
        end = reader.latestOffset()
        assert end[name] == len(data)
        got = [row for p in reader.partitions({**end, name: first}, end) for batch in reader.read(p) for row in batch.to_pylist()]
        assert [r["line"].decode() for r in got] == (lines[1:] if first else lines)
        assert all(data[r["start"]:].startswith(r["line"] + b"\n") for r in got)


def test_a_file_that_shrinks_is_an_error():
    file = pa.PythonFile(io.BytesIO(b"ab\n"), "r")
    try:
        list(growing.lines_from(file, 0, 9, 9))
        raise AssertionError("no error")
    except OSError as error:
        assert "may only grow" in str(error)
