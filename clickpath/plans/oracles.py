"""DuckDB SQL stating the results of the queries whose answer SQL can express.

Each file in ``sql/`` is named for the query it checks and runs over the
stored tables registered as views under their own names.  The tests compare
the Spark jobs with these.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL text."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
