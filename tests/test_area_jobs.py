"""Households, trips, spending by area and erasure over small made-up rows, and reruns."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from linescope.operators import households


def test_households_join_over_chains(spark):
    rows = [(1, 10, 100, None), (2, 11, 100, 7), (3, 12, 101, 7), (4, 13, 102, None), (5, 14, 103, None)]
    lines = spark.createDataFrame(rows, "subscriber_id long, customer_id long, account_id long, billing_address_id long")
    assert sorted(map(tuple, households.household_groups(lines).collect())) == [
        (1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]
    assert not households.household_groups(lines.limit(0)).count()


@pytest.fixture(scope="module")
def cells(spark):
    return spark.createDataFrame([(a, "1", a, f"area {a}", 37.0, 127.0) for a in "ABB"],
                                 "site_id string, sector_id string, neighbourhood_id string, neighbourhood string, lat double, lon double")


def stays(spark, rows):
    return spark.createDataFrame([(1, dt.date(2026, 12, 1), a, b, site, "1", b - a) for a, b, site in rows],
                                 "subscriber_id long, dt date, second int, end_second int, site_id string, sector_id string, seconds int")


def test_payments_without_a_phone_do_not_meet_in_one_task(spark):
    session = spark.newSession()
    for key, value in {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}.items():
        session.conf.set(key, value)
    # Made up for the test: wallet payments have no phone, one carrier payment is of the erased line.
    payments = session.range(8003).selectExpr("IF(id < 8000, id, NULL) AS subscriber_id", "IF(id < 8000, 'wallet', 'carrier') AS feed",
                                              "CASE id WHEN 8000 THEN 'p1' WHEN 8001 THEN 'p2' END AS phone")
    subscribers = session.createDataFrame([(1, "p1"), (2, "p2")], "subscriber_id long, phone string")
    kept = households.without_lines(payments, "payments", subscribers, session.createDataFrame([(1,)], "erased_id long"))
    assert {r.phone for r in kept.where("feed = 'carrier'").collect()} == {"p2", None}
    tasks = kept.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 8001 and max(r["count"] for r in tasks) < 4000
