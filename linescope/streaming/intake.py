"""Structured Streaming intake: deduplicated pings, dwell kept current under
late pings, and a payment ledger upserted by key.

Each job processes micro-batches with ``foreachBatch`` and writes every batch
into its own partitions by day and ``batch_id`` with dynamic overwrite, so a batch that is
replayed after a restart replaces exactly what it wrote before, and progress
is kept in the query's checkpoint. Readers of the tables resolve the current
state: the first arrival of a ping, or the newest batch's rows of a key.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from linescope.operators import payments as P
from linescope.operators import visits as V

PING_KEY = V.PING_KEY
LEDGER_KEY = ["payment_id", "subscriber_id", "category_id"]


FIRST_PINGS = "subscriber_id long, dt date, second int, site_id string, sector_id string, radio string, first_received_at timestamp_ntz"
RAW_PINGS = FIRST_PINGS.replace("first_received_at", "received_at")
TOUCHED = "subscriber_id long, dt date"
DWELL = f"subscriber_id long, dt date, site_id string, sector_id string, {' long, '.join(band for band, _, _ in V.DAY_BANDS)} long, total_seconds long, is_transit boolean"
LEDGER = ("payment_id long, dt date, hour int, subscriber_id long, source string, brand string, shop_code string, "
          "shop_name string, amount long, category_id string, profile_id string")


def _kept(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All stored batches; none if no row has come yet."""
    schema += ", batch_id long"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    # Brought together by day, so that a day gets few files; very large days are split.
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).hint("rebalance", "dt")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt", "batch_id").parquet(path))


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id``; None before the first."""
    try:
        return spark.read.parquet(path).where(F.col("batch_id") < batch_id)
    except AnalysisException:
        return None


def _same_key(left: DataFrame, right: DataFrame, cols) -> Column:
    return functools.reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def _day_range(batch: DataFrame):
    """First and last day of a batch (one aggregate row), so reads of stored
    rows skip the partitions of other days."""
    return batch.agg(F.min("dt"), F.max("dt")).first()


def _start(stream: DataFrame, handler, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


# ----------------------------------------------------------------------------------------------
# Pings, deduplicated


def ping_stream_dedup(pings: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
                      ) -> StreamingQuery:
    """Append each ping once, with its first arrival time.

    ``pings`` is a streaming DataFrame of raw pings. Within a batch the
    earliest ``received_at`` of a ping wins; a ping already stored by an earlier
    batch is dropped (an anti join, NULL-safe on the ping key, against earlier
    batches of the same days only) unless it now shows an earlier arrival.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = batch.groupBy(*PING_KEY).agg(F.min("received_at").alias("first_received_at"))
        earlier = _earlier(spark, table, batch_id)
        if earlier is not None:
            lo, hi = _day_range(batch)
            seen = earlier.where(F.col("dt").between(F.lit(lo), F.lit(hi)))
            known = _same_key(firsts, seen, PING_KEY) & (seen["first_received_at"] <= firsts["first_received_at"])
            firsts = firsts.join(seen, known, "left_anti")
        _write_batch(firsts, table, batch_id)

    return _start(pings, handle, checkpoint, trigger)


def read_deduplicated_pings(spark: SparkSession, table: str) -> DataFrame:
    """Each stored ping once, with its earliest arrival."""
    return _kept(spark, table, FIRST_PINGS).groupBy(*PING_KEY).agg(F.min("first_received_at").alias("first_received_at"))


# ----------------------------------------------------------------------------------------------
# Dwell by band, restated by late pings


def stream_dwell_by_band(pings: DataFrame, cells: DataFrame, base: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep dwell by band current while pings stream in.

    Each batch stores its raw pings, then recomputes the stays of every
    (line, day) it touched from all pings stored so far for that line and
    day, and stores those rows together with the list of touched pairs. The
    current table takes, for each line and day, the rows of the newest batch
    that touched it, so a late ping restates its whole day.
    """
    raw, touched_path, dwell_path = (os.path.join(base, n) for n in ("raw", "touched", "dwell"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _write_batch(batch.select(*PING_KEY, "received_at"), raw, batch_id)
        touched = batch.select("subscriber_id", "dt").distinct()
        _write_batch(touched, touched_path, batch_id)
        lo, hi = _day_range(batch)
        stored = (_kept(spark, raw, RAW_PINGS)
                  .where((F.col("batch_id") <= batch_id) & F.col("dt").between(F.lit(lo), F.lit(hi)))
                  .join(touched, ["subscriber_id", "dt"], "left_semi"))
        _write_batch(V.dwell_by_band(V.dwell_intervals(stored), cells), dwell_path, batch_id)

    return _start(pings, handle, checkpoint, trigger)


def read_current_dwell(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the newest batch that touched each (line, day)."""
    newest = (_kept(spark, os.path.join(base, "touched"), TOUCHED)
              .groupBy("subscriber_id", "dt").agg(F.max("batch_id").alias("batch_id")))
    dwell = _kept(spark, os.path.join(base, "dwell"), DWELL)
    return dwell.join(newest, ["subscriber_id", "dt", "batch_id"], "left_semi").drop("batch_id")


# ----------------------------------------------------------------------------------------------
# Payment ledger, upserted


def payment_ledger_upsert_stream(payments: DataFrame, subscribers: DataFrame, categories: DataFrame,
                                 table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge each batch of raw payments into the ledger by (payment_id,
    subscriber_id, category_id): a key seen again is replaced by its newest
    version, so redelivered rows never count twice."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(P.ledger_from_raw(batch, subscribers, categories), table, batch_id)

    return _start(payments, handle, checkpoint, trigger)


def read_current_ledger(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of each ledger key."""
    stored = _kept(spark, table, LEDGER)
    cols = [c for c in stored.columns if c != "batch_id"]
    return (stored.groupBy(*LEDGER_KEY)
            .agg(F.max_by(F.struct(*[c for c in cols if c not in LEDGER_KEY]), "batch_id").alias("r"))
            .select(*LEDGER_KEY, "r.*").select(*P.PAYMENT_COLUMNS, "category_id", "profile_id"))
