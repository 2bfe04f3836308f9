"""Compare a Spark query with its reference SQL run by DuckDB."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, decimal.Decimal):
        return norm(float(v), digits) if v != v.to_integral_value() else int(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    return v


def rows_of(values, digits: int = 6):
    return collections.Counter(tuple(norm(x, digits) for x in r) for r in values)


def compare(spark_df, sql: str, base_dir: str, digits: int = 6, con=None):
    """Return (ok, message). Rows are compared as multisets, columns by name."""
    con = con or duck(base_dir)
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    duck_rows = rel.fetchall()
    cols = spark_df.columns
    if sorted(cols) != sorted(duck_cols):
        return False, f"columns differ: spark={cols} duckdb={duck_cols}"
    idx = [duck_cols.index(c) for c in cols]
    expected = rows_of([[r[i] for i in idx] for r in duck_rows], digits)
    got = rows_of([list(r) for r in spark_df.collect()], digits)
    if expected == got:
        return True, f"{sum(got.values())} rows match"
    missing = expected - got
    extra = got - expected
    return False, (f"spark rows={sum(got.values())} duckdb rows={sum(expected.values())}; "
                   f"missing in spark: {list(missing.items())[:3]}; extra in spark: {list(extra.items())[:3]}")
