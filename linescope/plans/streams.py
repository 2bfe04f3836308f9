"""Streaming intake over a folder of input tables: each query streams the files
of a table from its first to its last and returns the table kept by the stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from linescope.plans.common import Tables
from linescope.session import run_dir
from linescope.sources.readers import stream_table
from linescope.streaming import intake


def _places(spark: SparkSession, name: str, out_dir: str | None) -> tuple[str, str]:
    run = out_dir or run_dir(spark, name)
    return os.path.join(run, "table"), os.path.join(run, "progress")


def ping_stream_dedup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each ping once, with its first arrival. Run again with the same
    ``out_dir``, it takes in only files that came since."""
    table, progress = _places(spark, "ping_stream", out_dir)
    intake.ping_stream_dedup(stream_table(spark, base_dir, "pings"), table, progress).awaitTermination()
    return intake.read_deduplicated_pings(spark, table)


def stream_dwell_by_band(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dwell by band, where late pings restate the day of their line."""
    table, progress = _places(spark, "dwell_stream", out_dir)
    intake.stream_dwell_by_band(stream_table(spark, base_dir, "pings"), Tables(spark, base_dir).cells,
                                table, progress).awaitTermination()
    return intake.read_current_dwell(spark, table)


def payment_ledger_upsert_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The payment ledger, where a payment delivered again replaces itself."""
    t = Tables(spark, base_dir)
    table, progress = _places(spark, "ledger_stream", out_dir)
    intake.payment_ledger_upsert_stream(stream_table(spark, base_dir, "payments"), t.subscribers, t.categories,
                                        table, progress).awaitTermination()
    return intake.read_current_ledger(spark, table)
