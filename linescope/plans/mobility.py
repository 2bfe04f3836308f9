"""Home and mobility queries over a folder of tables: homes, housing near
home, activity radius, transport modes, commute and the weekly profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linescope.operators import mobility as MO
from linescope.operators import visits as V
from linescope.plans.common import DEFAULT_END, Tables
from linescope.plans.places import Catalogue


def home_locations(spark: SparkSession, base_dir: str, as_of=DEFAULT_END) -> DataFrame:
    return MO.home_locations(Tables(spark, base_dir).home_profiles, as_of)


def commute_metrics(spark: SparkSession, base_dir: str, as_of=DEFAULT_END) -> DataFrame:
    return MO.commute_metrics(Tables(spark, base_dir).home_profiles, as_of)


def commuter_flows(spark: SparkSession, base_dir: str, as_of=DEFAULT_END) -> DataFrame:
    return MO.commuter_flows(Tables(spark, base_dir).home_profiles, as_of)


def _residential(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = Catalogue.of(spark, base_dir)
    return MO.residential_places(cat.cell_places, cat.categories, cat.cells)


def residential_places(spark: SparkSession, base_dir: str) -> DataFrame:
    return _residential(spark, base_dir)


def nearest_residence(spark: SparkSession, base_dir: str, as_of=DEFAULT_END) -> DataFrame:
    homes = MO.home_locations(Tables(spark, base_dir).home_profiles, as_of)
    return MO.nearest_residence(homes, _residential(spark, base_dir))


def _dwell(t: Tables) -> DataFrame:
    return V.dwell_by_band(V.dwell_intervals(t.pings), t.cells)


def activity_radius(spark: SparkSession, base_dir: str, end_date=DEFAULT_END) -> DataFrame:
    t = Tables(spark, base_dir)
    return MO.activity_radius(_dwell(t), t.cells, t.home_profiles, end_date)


def _modes(t: Tables, dwell: DataFrame, end_date) -> DataFrame:
    presence = V.transit_presence(dwell, V.wifi_hits(t.pings, t.access_points))
    return MO.transport_modes(V.daily_car_use(t.routes), V.daily_fare_use(t.payments), presence, end_date)


def transport_modes(spark: SparkSession, base_dir: str, end_date=DEFAULT_END) -> DataFrame:
    t = Tables(spark, base_dir)
    return _modes(t, _dwell(t), end_date)


def mobility_profile(spark: SparkSession, base_dir: str, end_date=DEFAULT_END) -> DataFrame:
    t = Tables(spark, base_dir)
    dwell = _dwell(t)
    homes = MO.home_locations(t.home_profiles, end_date)
    return MO.mobility_profile(t.home_profiles, _modes(t, dwell, end_date),
                               MO.activity_radius(dwell, t.cells, t.home_profiles, end_date),
                               MO.commute_metrics(t.home_profiles, end_date),
                               MO.nearest_residence(homes, _residential(spark, base_dir)), end_date)
