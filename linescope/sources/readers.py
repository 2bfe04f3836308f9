"""Readers: whole tables, periods of a day-partitioned table, raw extracts and
the building registry."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linescope.sources import schemas


def read_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its explicit schema."""
    schema = schema or schemas.TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, base_dir: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """The files of ``<base_dir>/<name>.parquet`` as a stream, oldest first."""
    # A plain path must be a folder; a pattern may also name a single file.
    return (spark.readStream.schema(schemas.TABLES[name]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{base_dir.rstrip('/')}/{{{name}}}.parquet"))


def parse_date_arg(text) -> _dt.date:
    """A date parameter as ``yyyy-MM-dd`` or ``yyyyMMdd`` text (or a date)."""
    if isinstance(text, _dt.datetime):
        return text.date()
    if isinstance(text, _dt.date):
        return text
    s = str(text).strip()
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
        return _dt.date(int(s[0:4]), int(s[5:7]), int(s[8:10]))
    if re.fullmatch(r"\d{8}", s):
        return _dt.date(int(s[0:4]), int(s[4:6]), int(s[6:8]))
    raise ValueError(f"date must be yyyy-MM-dd or yyyyMMdd, got {text!r}")


def in_period(df: DataFrame, start, end=None, date_col: str = "dt") -> DataFrame:
    """Rows with ``start <= date_col <= end``. Literal dates let the filter reach
    the scan, as a partition filter on a partitioned table."""
    lo = parse_date_arg(start)
    hi = parse_date_arg(end) if end is not None else lo
    if hi < lo:
        raise ValueError(f"period ends before it starts: {lo} .. {hi}")
    return df.where(F.col(date_col).between(F.lit(lo), F.lit(hi)))


def read_period(spark: SparkSession, path: str, start, end=None, date_col: str = "dt",
                schema: T.StructType | None = None) -> DataFrame:
    """One day or an inclusive range of a table, every column unchanged."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return in_period(reader.parquet(path), start, end, date_col)


def read_extract(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\x02",
                 null_value: str = "\\N") -> DataFrame:
    """Read a headerless extract split on a control character.

    Lines are read as text and split on ``sep``, so a field equal to
    ``null_value`` is NULL while an empty field stays an empty string (the CSV
    reader cannot tell the two apart without quoting). Missing trailing fields
    are NULL. Each field is then cast to ``schema`` with ``try_cast``, so a bad
    value becomes NULL instead of failing the job.
    """
    parts = F.split(F.col("value"), re.escape(sep), -1)
    fields = []
    for i, f in enumerate(schema.fields):
        text = F.get(parts, i)
        text = F.when(text == F.lit(null_value), F.lit(None).cast("string")).otherwise(text)
        fields.append((text if isinstance(f.dataType, T.StringType) else text.try_cast(f.dataType)).alias(f.name))
    return spark.read.text(path).select(*fields)


REGISTRY_ENCODING = "x-windows-949"


def read_building_registry(spark: SparkSession, path: str, encoding: str = REGISTRY_ENCODING,
                           file_glob: str = "build*") -> DataFrame:
    """Read the building registry: ``build*`` files anywhere under ``path``,
    in the legacy Korean encoding, pipe-separated; the first 19 fields are kept
    in registry order and typed as the buildings table."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    fields = schemas.BUILDINGS.fields
    raw = (spark.read.schema(schemas.all_text(schemas.BUILDINGS))
           .option("sep", "|").option("encoding", encoding).option("quote", "\u0000")
           .option("header", "false").option("nullValue", "\\N").option("emptyValue", "")
           .option("recursiveFileLookup", "true").option("pathGlobFilter", file_glob)
           .csv(path))
    return raw.select([F.col(f.name).try_cast(f.dataType).alias(f.name)
                       if not isinstance(f.dataType, T.StringType) else F.coalesce(F.col(f.name), F.lit(""))
                       .alias(f.name) for f in fields])
