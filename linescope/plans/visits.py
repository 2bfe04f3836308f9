"""Visit queries over a folder of tables: stays, day bands, Wi-Fi hits,
navigation arrivals, daily visits and four-week habits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linescope.operators import visits as V
from linescope.plans.common import DEFAULT_END, Tables


def dwell_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.dwell_intervals(Tables(spark, base_dir).pings)


def dwell_by_band(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return V.dwell_by_band(V.dwell_intervals(t.pings), t.cells)


def wifi_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return V.wifi_hits(t.pings, t.access_points)


def navigation_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return V.navigation_arrivals(t.routes, t.pois)


def place_visit_inputs(t: Tables):
    dwell = V.dwell_by_band(V.dwell_intervals(t.pings), t.cells)
    return dwell, V.wifi_hits(t.pings, t.access_points), V.navigation_arrivals(t.routes, t.pois)


def daily_place_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.daily_place_visits(*place_visit_inputs(Tables(spark, base_dir)))


def transit_presence(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    dwell = V.dwell_by_band(V.dwell_intervals(t.pings), t.cells)
    return V.transit_presence(dwell, V.wifi_hits(t.pings, t.access_points))


def daily_car_use(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.daily_car_use(Tables(spark, base_dir).routes)


def daily_fare_use(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.daily_fare_use(Tables(spark, base_dir).payments)


def visit_profile(spark: SparkSession, base_dir: str, end_date=DEFAULT_END) -> DataFrame:
    return V.visit_profile(daily_place_visits(spark, base_dir), end_date)


def place_map(cat) -> DataFrame:
    """(source, place_key, place_id, category_id): the catalogue place behind
    each cell, access point and destination POI."""
    from pyspark.sql import functions as F
    cells = cat.cell_places.select(F.lit("cell").alias("source"),
                                   F.concat_ws(":", "site_id", "sector_id").alias("place_key"),
                                   "place_id", "category_id")
    wifi = cat.wifi_places.select(F.lit("wifi").alias("source"), F.col("mac").alias("place_key"),
                                  "place_id", "category_id")
    pois = cat.poi_places.select(F.lit("nav").alias("source"), F.col("poi_id").alias("place_key"),
                                 "place_id", "category_id")
    return cells.unionByName(wifi).unionByName(pois).distinct()


def profile_map(categories: DataFrame) -> DataFrame:
    """(category_id, profile_id) of the visit mapping types."""
    from pyspark.sql import functions as F
    return (categories.where(F.col("mapping_type").isin("LP", "HAB") & F.col("profile_id").isNotNull())
            .select("category_id", "profile_id").distinct())


def daily_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    from linescope.plans.places import Catalogue
    cat = Catalogue.of(spark, base_dir)
    return V.daily_visits(daily_place_visits(spark, base_dir), place_map(cat), profile_map(cat.categories))
