"""The wide per-line feature snapshot for downstream analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linescope.operators import demographics as D
from linescope.operators import payments as P
from linescope.operators import visits as V
from linescope.plans import mobility, visits
from linescope.plans.common import DEFAULT_END, Tables


def subscriber_feature_snapshot(spark: SparkSession, base_dir: str, end_date=DEFAULT_END) -> DataFrame:
    """One row per line seen in any part: four-week visit habits (places
    visited, places visited every week or on the same weekday every week),
    the weekly mobility profile, spend of the latest month, and the latest
    demographic signals. Every part is reduced to one row per line before the
    joins, so each join is one-to-one on ``subscriber_id``."""
    t = Tables(spark, base_dir)
    profile = V.visit_profile(visits.daily_place_visits(spark, base_dir), end_date)
    habits = profile.groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("places_visited"),
        F.sum("visit_days").cast("bigint").alias("place_visit_days"),
        F.sum("every_week").cast("bigint").alias("places_every_week"),
        F.sum("same_day_every_week").cast("bigint").alias("places_same_day_every_week"))
    mob = mobility.mobility_profile(spark, base_dir, end_date).drop("window_start", "start_week", "end_week")
    monthly = P.monthly_spend(P.daily_spend(P.ledger_from_raw(t.payments, t.subscribers, t.categories)))
    last_month = monthly.agg(F.max("month").alias("month"))
    spend = (monthly.join(last_month, "month").groupBy("subscriber_id")
             .agg(F.sum("pay_count").cast("bigint").alias("month_pay_count"),
                  F.sum("pay_amount").cast("bigint").alias("month_pay_amount"),
                  F.count(F.lit(1)).alias("month_profiles")))
    demo = D.demographic_profile(D.service_usage(t.subscribers, end_date), D.anniversary_signals(t.anniversaries))
    demo = demo.groupBy("subscriber_id").agg(
        F.max_by(F.struct("married", "has_child", "usage_month"), "usage_month").alias("d")).select(
        "subscriber_id", F.col("d.married").alias("married"), F.col("d.has_child").alias("has_child"),
        F.col("d.usage_month").alias("usage_month"))
    ids = (habits.select("subscriber_id").unionByName(mob.select("subscriber_id"))
           .unionByName(spend.select("subscriber_id")).unionByName(demo.select("subscriber_id")).distinct())
    return (ids.join(habits, "subscriber_id", "left").join(mob, "subscriber_id", "left")
            .join(spend, "subscriber_id", "left").join(demo, "subscriber_id", "left")
            .withColumn("snapshot_date", F.lit(DEFAULT_END if end_date is None else end_date).cast("date")))
