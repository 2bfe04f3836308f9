"""Source and sink queries over a folder of tables: period reads and
day-partition replacement."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linescope.sources import schemas
from linescope.sources.readers import read_period
from linescope.sources.sinks import replace_partitions
from linescope.session import run_dir


def read_ping_period(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Every ping row of one day or of the inclusive period, repeated rows
    included; without ``start``, of all days."""
    path = os.path.join(base_dir, "pings.parquet")
    if start is None:
        return spark.read.schema(schemas.PINGS).parquet(path)
    return read_period(spark, path, start, end, schema=schemas.PINGS)


def overlapping_halves(df: DataFrame, overlap: int = 7, date_col: str = "dt") -> list[tuple[dt.date, dt.date]]:
    """The table's days as two ranges that share up to ``overlap`` days."""
    first, last = df.agg(F.min(date_col), F.max(date_col)).first()
    if first is None:
        return []
    middle = first + (last - first) / 2
    return [(first, middle), (max(first, middle - dt.timedelta(days=overlap - 1)), last)]


def replace_day_partitions(spark: SparkSession, base_dir: str, out_dir: str | None = None, ranges=None) -> DataFrame:
    """Write the pings of each range in turn into one day-partitioned table,
    each write replacing only its own days, and return the table read back:
    the pings of the union of the ranges, each day written exactly once and sorted
    by line, so that one line's pings are found in a small part of a day's files.
    Without ``ranges``, the table's days are written as two overlapping ranges."""
    pings = read_ping_period(spark, base_dir)
    ranges = overlapping_halves(pings) if ranges is None else ranges
    if not ranges:
        return pings
    path = os.path.join(out_dir or run_dir(spark, "ping_days"), "pings")
    for start, end in ranges:
        replace_partitions(read_ping_period(spark, base_dir, start, end), path, start, end, sort_cols=("subscriber_id",))
    return spark.read.schema(schemas.PINGS).parquet(path).select(*schemas.PINGS.fieldNames())
