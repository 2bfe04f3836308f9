"""Reruns replace only their own period; streams survive a restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from harness import compare
from linescope.plans import jobs
from linescope.plans.common import Tables
from linescope.plans.oracle import reference_sql
from linescope.sources import schemas
from linescope.sources.readers import in_period
from linescope.sources.sinks import replace_partitions
from linescope.streaming import intake


def test_day_replacement_is_idempotent_and_empties_lost_days(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="days-"), "t")
    pings = Tables(spark, sf_small).pings
    replace_partitions(pings, out, "2026-11-02", "2026-11-08")
    replace_partitions(pings, out, "2026-11-02", "2026-11-08")
    first = spark.read.parquet(out).count()
    assert first == pings.where(F.col("dt").between("2026-11-02", "2026-11-08")).count()
    # The source loses 2026-11-03: a rerun of the week empties that day and keeps the rest.
    replace_partitions(pings.where(F.col("dt") != "2026-11-03"), out, "2026-11-02", "2026-11-08")
    again = spark.read.parquet(out)
    assert again.where(F.col("dt") == "2026-11-03").count() == 0
    assert again.count() == first - pings.where(F.col("dt") == "2026-11-03").count()
    # A period read of the written table prunes partitions rather than filtering rows.
    plan = in_period(again, "2026-11-04", "2026-11-05")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan and "2026-11-04" in plan


def test_weekly_job_fails_on_a_weekday_and_writes_nothing(spark, sf_small):
    out = tempfile.mkdtemp(prefix="weekly-")
    with pytest.raises(ValueError):
        jobs.weekly_visit_profile_job(spark, sf_small, "2026-12-23", out_dir=out)
    assert os.listdir(out) == []


def test_monthly_job_does_nothing_before_month_end(spark, sf_small):
    out = tempfile.mkdtemp(prefix="monthly-")
    assert jobs.payment_monthly_job(spark, sf_small, "2026-11-29", out_dir=out).count() == 0
    assert os.listdir(out) == []


def test_address_job_appends_nothing_on_a_second_run(spark, sf_small):
    key_dir = tempfile.mkdtemp(prefix="keys-")
    first = jobs.address_key_incremental_job(spark, sf_small, key_dir).count()
    second = jobs.address_key_incremental_job(spark, sf_small, key_dir).count()
    assert first == second > 0


def _arrivals(spark, sf_dir, path, upto_week):
    pings = Tables(spark, sf_dir).pings
    week = F.floor(F.datediff(F.to_date("received_at"), F.lit("2026-11-02")) / 7)
    for w in range(upto_week + 1):
        cond = week <= 0 if w == 0 else (week == w if w < 9 else week >= 9)
        pings.where(cond).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, f"part={w:04d}"))


def _stream(spark, path):
    return (spark.readStream.schema(schemas.PINGS).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(path))


def test_ping_streams_restart_without_loss_or_duplicates(spark, sf_small):
    run = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(run, "in")
    cells = Tables(spark, sf_small).cells
    _arrivals(spark, sf_small, src, 4)
    intake.ping_stream_dedup(_stream(spark, src), os.path.join(run, "dedup"),
                             os.path.join(run, "ck1")).awaitTermination()
    intake.stream_dwell_by_band(_stream(spark, src), cells, os.path.join(run, "dwell"),
                                os.path.join(run, "ck2")).awaitTermination()
    _arrivals(spark, sf_small, src, 9)  # the rest arrives; both queries restart from their checkpoints
    intake.ping_stream_dedup(_stream(spark, src), os.path.join(run, "dedup"),
                             os.path.join(run, "ck1")).awaitTermination()
    intake.stream_dwell_by_band(_stream(spark, src), cells, os.path.join(run, "dwell"),
                                os.path.join(run, "ck2")).awaitTermination()
    ok, msg = compare(intake.read_deduplicated_pings(spark, os.path.join(run, "dedup")),
                      reference_sql("first_arrival_pings"), sf_small)
    assert ok, msg
    ok, msg = compare(intake.read_current_dwell(spark, os.path.join(run, "dwell")),
                      reference_sql("dwell_by_band"), sf_small)
    assert ok, msg


def test_a_period_without_rows_is_emptied(spark, tmp_path):
    days = spark.sql("SELECT DATE'2026-11-02' + CAST(id AS int) AS dt, id FROM range(3)")
    out = str(tmp_path / "t")
    replace_partitions(days, out, "2026-11-02", "2026-11-04")
    replace_partitions(days.where("id > 5"), out, "2026-11-02", "2026-11-03")
    replace_partitions(days.limit(0), out, "2026-11-02")
    assert [r.id for r in spark.read.parquet(out).collect()] == [2]
