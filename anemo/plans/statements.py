"""SQL statements of what some jobs return, over views named after the tables.

They restate a job's result independently of its Spark plan and are used by
the tests, with DuckDB, as a second opinion.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def oracle_statements() -> dict[str, str]:
    out = {}
    if os.path.isdir(SQL_DIR):
        for name in sorted(os.listdir(SQL_DIR)):
            if name.endswith(".sql"):
                with open(os.path.join(SQL_DIR, name)) as fh:
                    out[name[:-4]] = fh.read()
    return out
