"""Reference SQL for the queries, in DuckDB's dialect, over the input tables
registered as views under their own names.

Each ``sql/<name>.sql`` states what the query ``name`` returns in plain
relational form (range joins, unnest and regroup), independently of how the
Spark operator computes it. ``@other@`` inside a file stands for the query
``other`` as a parenthesised subquery.
"""

from __future__ import annotations

import functools
import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
_INCLUDE = re.compile(r"@([a-z_0-9]+)@")


@functools.lru_cache(maxsize=None)
def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _INCLUDE.sub(lambda m: "(" + reference_sql(m.group(1)) + ")", body).strip()


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
