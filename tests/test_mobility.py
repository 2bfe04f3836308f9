"""Nearest residence by grid search equals the brute-force pairing of every
home with every place of its neighbourhood."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from linescope.functions import great_circle_km, squared_degrees
from linescope.operators import mobility as MO


def brute_force(homes, places):
    cand = homes.join(places.select("neighbourhood", "place_id", "level_2", F.col("lat").alias("p_lat"),
                                    F.col("lon").alias("p_lon")), "neighbourhood")
    w = Window.partitionBy("subscriber_id", "day_type").orderBy(
        F.asc_nulls_last(squared_degrees("lat", "lon", "p_lat", "p_lon")), "place_id")
    best = cand.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return best.select("subscriber_id", "day_type", "place_id", F.col("level_2").alias("housing_type"),
                       great_circle_km("lat", "lon", "p_lat", "p_lon").alias("distance_km"))


def test_grid_search_equals_brute_force(spark):
    rng = random.Random(7)
    names = ["가동", "나동", "다동"]
    # Made-up homes and places: one neighbourhood packs its homes into a tiny area,
    # one place is a copy of another at the same spot, and some coordinates are missing.
    homes = [(i, t, names[i % 3], 37 + rng.random() * (0.001 if i % 3 == 0 else 0.5), 127 + rng.random() * 0.5)
             for i in range(600) for t in ("weekday", "weekend")]
    homes += [(9999, "weekday", "가동", None, 127.1), (9998, "weekend", "라동", 37.2, 127.2)]
    places = [(f"P{j:04d}", "아파트", names[j % 3], 37 + rng.random() * 0.5, 127 + rng.random() * 0.5)
              for j in range(120)]
    places += [("PDUP", "아파트", "나동", places[1][3], places[1][4]), ("PNULL", "빌라", "가동", None, None)]
    h = spark.createDataFrame(homes, "subscriber_id long, day_type string, neighbourhood string, lat double, "
                                     "lon double")
    p = spark.createDataFrame(places, "place_id string, level_2 string, neighbourhood string, lat double, "
                                      "lon double")
    got = MO.nearest_residence(h, p)
    want = brute_force(h, p)
    assert got.count() == want.count() == 1201
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_commute_distance_is_never_nan(spark):
    rows = [(1, 37.5, 127.0, 37.5, 127.0), (2, 37.5, 127.0, None, 127.0), (3, 37.5, 127.0, 37.9, 127.3)]
    df = spark.createDataFrame(rows, "subscriber_id long, a double, b double, c double, d double")
    km = {r.subscriber_id: r.km for r in df.select("subscriber_id",
                                                 great_circle_km("a", "b", "c", "d").alias("km")).collect()}
    assert km[1] == 0.0 and km[2] is None and 50 < km[3] < 52
