"""Command line: run one job over a folder of tables.

    python -m anemo JOB SOURCE [--out FOLDER] [--master URL] [--show N]

The result is written as Parquet to ``--out`` when given; otherwise its first
rows are printed. ``python -m anemo --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import (anomalies, condition, curation, exports, hourly_table, imports, load, models, power_reports, power_summaries,
                    publish, reader_delay, table_reports, topic_reports)
from .streaming import alarms, ingest

_MODULES = (publish, load, topic_reports, table_reports, power_reports, power_summaries, reader_delay, hourly_table,
            anomalies, condition, curation, models, imports, exports, ingest, alarms)


def jobs() -> dict:
    """Every public job taking (spark, source) in the plans and streaming modules."""
    out = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="anemo", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source", nargs="?", help="folder holding the tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", default=None, help="Spark master (default: the environment's)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and stop")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            print(name)
        return 0
    if args.job not in registry or not args.source:
        parser.error(f"unknown job {args.job!r} or missing source")
    from .session import build_session

    spark = build_session(args.master) if args.master else build_session()
    df = registry[args.job](spark, args.source)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
