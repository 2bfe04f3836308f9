"""What the writers leave on disk, on rows made up for each case."""

import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linescope.plans import jobs, streams
from linescope.sources import schemas
from linescope.sources.sinks import replace_partition_values, replace_partitions, write_by_status, write_snapshot

DAY = dt.date(2026, 12, 1)


def test_bucketed_line_tables_join_without_a_shuffle(spark):
    lines = spark.range(500).select(F.col("id").alias("subscriber_id"), (F.col("id") % 7).alias("n"))
    for name in ("bucketed_visits", "bucketed_spend"):
        write_snapshot(lines, table=name, bucket_cols=("subscriber_id",), buckets=4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table("bucketed_visits").join(spark.table("bucketed_spend"), "subscriber_id")
        per_line = joined.groupBy("subscriber_id").count()
        assert per_line.count() == 500
        assert "Exchange" not in per_line._jdf.queryExecution().executedPlan().toString()
        assert spark.sql("DESCRIBE EXTENDED bucketed_visits").where("col_name = 'Statistics'").first().data_type.endswith("500 rows")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        for name in ("bucketed_visits", "bucketed_spend"):
            spark.sql(f"DROP TABLE {name}")


def test_a_lookup_reads_few_files_of_a_sorted_day(spark, tmp_path):
    rows = spark.range(20_000).select((F.col("id") * 7919 % 1000).alias("subscriber_id"), F.lit(DAY).alias("dt"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small data would make one file
    replace_partitions(rows.repartition(6), str(tmp_path), DAY, sort_cols=("subscriber_id",))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    groups = [f.metadata.row_group(i).column(0).statistics for f in map(pq.ParquetFile, glob.glob(f"{tmp_path}/dt=*/*.parquet"))
              for i in range(f.num_row_groups)]
    assert len(groups) > 4 and sum(g.min <= 500 <= g.max for g in groups) <= 2
    assert spark.read.parquet(str(tmp_path)).where("subscriber_id = 500").count() == 20


def test_a_run_that_fails_leaves_the_old_partition(spark, tmp_path):
    path, rows = str(tmp_path), spark.createDataFrame([(1, "a"), (2, "b")], "n long, part string")
    replace_partition_values(rows, path, "part")
    with pytest.raises(Exception, match="made to fail"):
        replace_partition_values(rows.withColumn("n", F.raise_error(F.lit("made to fail")).cast("long")), path, "part", "a")
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(1, "a"), (2, "b")]


def test_days_without_rows_are_emptied(spark, tmp_path):
    path, days = str(tmp_path), [DAY + dt.timedelta(days=n) for n in range(4)]
    rows = spark.createDataFrame([(n, day) for n, day in enumerate(days)], "n long, dt date")
    replace_partitions(rows, path, days[0], days[-1])
    replace_partitions(rows.where("n = 1").withColumn("n", F.lit(9).cast("long")), path, days[0], days[2])
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(3, days[3]), (9, days[1])]


def test_accepted_and_rejected_rows_are_read_back(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a b", "ok"), (2, None, "ok"), (3, 'say "x", y', "bad")], "n long, text string, status string")
    write_by_status(rows, str(tmp_path))
    back = spark.read.option("sep", "\x01").option("nullValue", "\\N").option("quote", "\u0000").csv(str(tmp_path))
    assert sorted(map(tuple, back.collect())) == [("1", "a b", "ok"), ("2", None, "ok"), ("3", 'say "x", y', "bad")]


@pytest.mark.parametrize("job", [jobs.daily_visit_job, jobs.payment_daily_job, streams.ping_stream_dedup,
                                 streams.stream_dwell_by_band, streams.payment_ledger_upsert_stream])
def test_empty_tables_give_empty_results(spark, tmp_path, job):
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = job(spark, str(tmp_path))
    assert found.count() == 0 and len(found.columns) > 4
