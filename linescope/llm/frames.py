"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linescope.session import stored

__all__ = ["one_row_per_id", "read", "stored", "utf8"]

BATCH_BYTES = 4 << 20


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def utf8(df: DataFrame, column: str) -> Column:
    """A text column as UTF-8 bytes; null is the empty text.

    Texts may be long, so the session's Arrow batches are bounded by their bytes
    from here on, not by their rows alone."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def one_row_per_id(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Keep one row of each id. Only ids that occur more than once are moved
    with their whole rows; the rest of the table stays where it is."""
    repeated = df.groupBy(F.col(id_col).alias("repeated_id")).count().filter("count > 1").select("repeated_id")
    same = df[id_col].eqNullSafe(repeated["repeated_id"])
    once = df.join(repeated, same, "left_anti")
    return once.unionByName(df.join(repeated, same, "left_semi").dropDuplicates([id_col]))
