"""Writers that make reruns safe."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linescope.sources.readers import parse_date_arg


def replace_partitions(df: DataFrame, path: str, start, end=None, date_col: str = "dt",
                       extra_partition_cols: tuple[str, ...] = (), sort_cols: tuple[str, ...] = ()) -> None:
    """Write a table partitioned by ``date_col`` (then ``extra_partition_cols``),
    replacing exactly the days ``start..end`` and leaving all other days alone.

    Rows outside the period are not written. Days of the period that receive
    rows are replaced by Spark's dynamic partition overwrite; a day of the
    period that now has no rows is overwritten with an empty partition, so a
    rerun after the source lost a day empties it. Writing the same period twice
    gives the same table. With ``sort_cols`` each day is split into ranges of them
    and sorted, so that a lookup reads few row groups.
    """
    lo = parse_date_arg(start)
    hi = parse_date_arg(end) if end is not None else lo
    out = df.where(F.col(date_col).between(F.lit(lo), F.lit(hi)))
    # The days with rows are noted while they are written.
    seen = Observation()
    rows = out.observe(seen, F.collect_set(F.col(date_col).cast("date")).alias("days"))
    if sort_cols:
        keys = [date_col, *extra_partition_cols, *sort_cols]
        rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(date_col, *extra_partition_cols).parquet(path))
    empty = out.where(F.lit(False)).drop(date_col, *extra_partition_cols)
    written = set(seen.get.get("days") or [])
    for n in range((hi - lo).days + 1):
        day = lo + _dt.timedelta(days=n)
        if day not in written:
            empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{date_col}={day}")


def replace_partition_values(df: DataFrame, path: str, partition_col: str, value=None) -> None:
    """Dynamic overwrite on any partition column: only the values present in
    ``df`` are replaced (used for a month or a window start). With ``value``,
    that partition is left empty if no row has it. The old partition stays until
    the new rows are written, so a run that fails loses nothing."""
    seen = Observation()
    held = F.count_if(F.col(partition_col) == F.lit(value)) if value is not None else F.count(F.lit(1))
    (df.observe(seen, held.alias("rows")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    if value is not None and not seen.get.get("rows"):
        df.where(F.lit(False)).drop(partition_col).write.mode("overwrite").parquet(
            f"{path.rstrip('/')}/{partition_col}={value}")


def write_snapshot(df: DataFrame, path: str | None = None, table: str | None = None,
                   bucket_cols: tuple[str, ...] | None = None, buckets: int = 80) -> None:
    """Fully refresh a snapshot table. With ``table`` it is saved to the catalog and its
    statistics are collected for the optimizer. ``bucket_cols`` deal its rows into sorted
    buckets, one file each; tables with equal buckets join on them without a shuffle."""
    if table is None:
        df.write.mode("overwrite").parquet(path)
        return
    if bucket_cols:
        df = df.repartition(buckets, *bucket_cols)
    writer = df.write.mode("overwrite").format("parquet")
    if path is not None:
        writer = writer.option("path", path)
    if bucket_cols:
        writer = writer.bucketBy(buckets, *bucket_cols).sortBy(*bucket_cols)
    writer.saveAsTable(table)
    df.sparkSession.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS")


def append_rows(df: DataFrame, path: str) -> None:
    """Append to a table that only grows."""
    df.write.mode("append").parquet(path)


def write_by_status(df: DataFrame, path: str, status_col: str = "status", sep: str = "\x01") -> None:
    """Write accepted and rejected rows to separate delimited outputs in one pass:
    one folder per status value, rows kept as text."""
    (df.select([F.col(c).cast("string").alias(c) for c in df.columns])
     .write.mode("overwrite").partitionBy(status_col)
     .option("sep", sep).option("nullValue", "\\N").option("quote", "\u0000").csv(path))
