"""Home and mobility: homes, housing type, commute, range and transport modes.

Windows are the 14 days ending on a Sunday. Distances use the spherical law
of cosines on a 6,371 km sphere, clamped so they are never NaN.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linescope.functions import great_circle_km, is_weekday, squared_degrees
from linescope.operators.visits import check_sunday
from linescope.session import materialize
from linescope.sources.readers import parse_date_arg

HOUSING_LEVEL_1 = "주거지형태"  # top taxonomy level of housing types
METRO_PROFILE_PREFIX = "LOC0901"  # interest profile of subway places
MIN_PRESENCE = 80
COMMUTE_KMH = 40.0
LONG_COMMUTE_KM = 30.0
NEAR_RESIDENCE_KM = 0.3
MODES = ["metro", "bus", "taxi", "car", "train"]


def window_days(end_date, days: int = 14) -> tuple[_dt.date, _dt.date]:
    end = check_sunday(end_date)
    return end - _dt.timedelta(days=days - 1), end


def home_locations(home_profiles: DataFrame, as_of) -> DataFrame:
    """Weekday and weekend home of each line from one snapshot, in long form."""
    day = parse_date_arg(as_of)
    snap = home_profiles.where(F.col("dt") == F.lit(day))
    long = snap.select("subscriber_id", F.inline(F.array(
        F.struct(F.lit("weekday").alias("day_type"), F.col("wd_home_code").alias("neighbourhood_code"),
                 F.col("wd_home_name").alias("neighbourhood"), F.col("wd_home_lat").alias("lat"),
                 F.col("wd_home_lon").alias("lon")),
        F.struct(F.lit("weekend").alias("day_type"), F.col("we_home_code").alias("neighbourhood_code"),
                 F.col("we_home_name").alias("neighbourhood"), F.col("we_home_lat").alias("lat"),
                 F.col("we_home_lon").alias("lon")))))
    return long.where(F.col("neighbourhood_code").isNotNull()).dropDuplicates(["subscriber_id", "day_type"])


def commute_metrics(home_profiles: DataFrame, as_of, kmh: float = COMMUTE_KMH, long_km: float = LONG_COMMUTE_KM
                    ) -> DataFrame:
    """Weekday home-to-work distance, hours at ``kmh`` and a long/short label
    (an unknown distance counts as short)."""
    day = parse_date_arg(as_of)
    km = great_circle_km("wd_home_lat", "wd_home_lon", "wd_work_lat", "wd_work_lon")
    return (home_profiles.where(F.col("dt") == F.lit(day)).dropDuplicates(["subscriber_id"])
            .select("subscriber_id", km.alias("commute_km"))
            .select("subscriber_id", "commute_km", (F.col("commute_km") / kmh).alias("commute_hours"),
                    F.when(F.col("commute_km") > long_km, "long").otherwise("short").alias("commute_type")))


def commuter_flows(home_profiles: DataFrame, as_of) -> DataFrame:
    """Lines and mean commute distance per (home neighbourhood, work neighbourhood)."""
    day = parse_date_arg(as_of)
    rows = (home_profiles.where((F.col("dt") == F.lit(day)) & F.col("wd_home_code").isNotNull()
                                & F.col("wd_work_code").isNotNull()).dropDuplicates(["subscriber_id"]))
    km = great_circle_km("wd_home_lat", "wd_home_lon", "wd_work_lat", "wd_work_lon")
    return (rows.groupBy(F.col("wd_home_code").alias("home_code"), F.col("wd_work_code").alias("work_code"))
            .agg(F.count(F.lit(1)).alias("lines"), F.avg(km).alias("mean_km")))


def activity_radius(dwell: DataFrame, cells: DataFrame, home_profiles: DataFrame, end_date) -> DataFrame:
    """Greatest distance in metres from the weekday home to any cell stayed at
    in the 14-day window."""
    start, end = window_days(end_date)
    cells_seen = (dwell.where(F.col("dt").between(F.lit(start), F.lit(end)))
                  .select("subscriber_id", "site_id", "sector_id").distinct())
    located = cells_seen.join(cells.groupBy("site_id", "sector_id").agg(F.first("lat").alias("lat"),
                                                                          F.first("lon").alias("lon")),
                              ["site_id", "sector_id"])
    homes = (home_profiles.where((F.col("dt") == F.lit(end)) & F.col("wd_home_lat").isNotNull()
                                 & F.col("wd_home_lon").isNotNull())
             .groupBy("subscriber_id").agg(F.first("wd_home_lat").alias("h_lat"), F.first("wd_home_lon").alias("h_lon")))
    km = great_circle_km("h_lat", "h_lon", "lat", "lon")
    return (located.join(homes, "subscriber_id")
            .groupBy("subscriber_id").agg(F.max(km * 1000).alias("_m"))
            .select("subscriber_id", F.col("_m").cast("bigint").alias("radius_m")))


def transport_modes(car: DataFrame, fares: DataFrame, presence: DataFrame, end_date,
                    min_presence: int = MIN_PRESENCE) -> DataFrame:
    """Days of use and of commuting by metro, bus, taxi, car and train over
    the 14 days ending ``end_date``.

    Metro days add fare days and days of subway-cell presence over
    ``min_presence`` (a day in both counts twice); a mode with no source row
    for a line is NULL rather than 0; train has no source and is always NULL.
    """
    start, end = window_days(end_date)
    inside = F.col("dt").between(F.lit(start), F.lit(end))

    def rows(df, mode, used, commuted):
        return df.where(inside).select("subscriber_id", F.lit(mode).alias("mode"),
                                       F.when(used, 1).otherwise(0).alias("used"),
                                       F.when(used & commuted, 1).otherwise(0).alias("commuted"))

    f = fares.where(inside)
    parts = [rows(car, "car", F.col("requests") > 0, F.col("commute") == 1)]
    for mode in ("bus", "taxi", "metro"):
        parts.append(rows(f, mode, F.col(f"{mode}_fares") > 0, F.col(f"{mode}_commute") == 1))
    # Presence is counted in days: one row per line and day, whatever the number of subway cells.
    cell_days = (presence.where((F.col("source") == "cell") & inside)
                 .groupBy("subscriber_id", "dt")
                 .agg(F.max(F.col("all_day") > min_presence).alias("_used"),
                      F.max(is_weekday("dt") & ((F.col("morning") > min_presence)
                                                | (F.col("evening") > min_presence))).alias("_commuted")))
    parts.append(rows(cell_days, "metro", F.col("_used"), F.col("_commuted")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    aggs = []
    for mode in MODES:
        if mode == "train":
            aggs += [F.lit(None).cast("bigint").alias("train_days"), F.lit(None).cast("bigint").alias("train_commute_days")]
            continue
        is_mode = F.col("mode") == mode
        aggs += [F.sum(F.when(is_mode, F.col("used"))).cast("bigint").alias(f"{mode}_days"),
                 F.sum(F.when(is_mode, F.col("commuted"))).cast("bigint").alias(f"{mode}_commute_days")]
    return stacked.groupBy("subscriber_id").agg(*aggs)


def residential_places(cell_places: DataFrame, categories: DataFrame, cells: DataFrame) -> DataFrame:
    """Places of housing type at their cells: (place_id, category_id, level_2,
    site_id, sector_id, neighbourhood, lat, lon)."""
    housing = categories.where(F.col("level_1") == HOUSING_LEVEL_1).select("category_id", "level_2")
    located = cells.groupBy("site_id", "sector_id").agg(
        F.first("neighbourhood").alias("neighbourhood"), F.first("lat").alias("lat"), F.first("lon").alias("lon"))
    return (cell_places.select("place_id", "category_id", "site_id", "sector_id").distinct()
            .join(housing, "category_id").join(located, ["site_id", "sector_id"])
            .select("place_id", "category_id", "level_2", "site_id", "sector_id", "neighbourhood", "lat", "lon"))


# Grid sizes, in degrees, of the nearest-residence search, finest first.
GRID_LEVELS = (0.002, 0.01, 0.05, 0.25)


def _grid_candidates(homes: DataFrame, places: DataFrame, size: float) -> DataFrame:
    """Homes joined to the places of their own and the eight surrounding grid
    cells of ``size`` degrees, within the same neighbourhood."""
    def cell(c):
        return F.floor(F.col(c) / F.lit(size)).cast("bigint")

    around = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                       for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    h = (homes.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
         .select("*", F.explode(around).alias("_d"))
         .select("*", (cell("lat") + F.col("_d.dx")).alias("_gx"), (cell("lon") + F.col("_d.dy")).alias("_gy"))
         .drop("_d"))
    p = (places.where(F.col("p_lat").isNotNull() & F.col("p_lon").isNotNull())
         .select("*", cell("p_lat").alias("_gx"), cell("p_lon").alias("_gy")))
    return h.join(p, ["neighbourhood", "_gx", "_gy"])


def _best(cand: DataFrame) -> DataFrame:
    """Nearest place per home by squared degrees (unknown last), then place id."""
    d2 = F.coalesce(squared_degrees("lat", "lon", "p_lat", "p_lon"), F.lit(float("inf")))
    return (cand.groupBy("subscriber_id", "day_type")
            .agg(F.min(F.struct(d2.alias("d2"), "place_id", "level_2", "lat", "lon", "p_lat", "p_lon")).alias("b"))
            .select("subscriber_id", "day_type", "b.*"))


def nearest_residence(homes: DataFrame, residential: DataFrame, levels=GRID_LEVELS) -> DataFrame:
    """Nearest residential place in the same neighbourhood (by name) as each
    home, for weekday and weekend homes in one pass. Ranked by squared degree
    difference (unknown last), then place id; reported in great-circle km.

    Exact, without pairing every home with every place of its neighbourhood:
    at each grid size, a home meets only the places of the 3 x 3 cells around
    it, and its nearest one is final when it is closer than the cell size
    (every place outside those cells is at least that far). Homes not settled
    at the coarsest size, and homes without coordinates, meet all places of
    their neighbourhood. Each level's split of settled and remaining homes is
    checkpointed, so the next level starts from it rather than from the
    lineage of all levels before.
    """
    keys = ["subscriber_id", "day_type"]
    home = homes.select(*keys, "neighbourhood", "lat", "lon")
    places = residential.select("neighbourhood", "place_id", "level_2",
                                F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"))
    found_cols = ["d2", "place_id", "level_2", "p_lat", "p_lon"]
    settled = []
    remaining = home
    for size in levels:
        best = _best(_grid_candidates(remaining, places, size)).select(*keys, *found_cols)
        judged = materialize(remaining.join(best, keys, "left")
                             .withColumn("_ok", F.coalesce(F.col("d2") < size * size, F.lit(False))))
        settled.append(judged.where(F.col("_ok")).drop("_ok", "neighbourhood"))
        remaining = judged.where(~F.col("_ok")).select(*keys, "neighbourhood", "lat", "lon")
    # Without coordinates no place is nearer than another, so only the lowest place id can win.
    unlocated = F.col("lat").isNull() | F.col("lon").isNull()
    lowest = (places.groupBy("neighbourhood").agg(F.min(F.struct("place_id", "level_2", "p_lat", "p_lon")).alias("p"))
              .select("neighbourhood", "p.*"))
    settled.append(_best(remaining.where(~unlocated).join(places, "neighbourhood")))
    settled.append(_best(remaining.where(unlocated).join(lowest, "neighbourhood")))
    best = settled[0]
    for part in settled[1:]:
        best = best.unionByName(part)
    return best.select("subscriber_id", "day_type", "place_id", F.col("level_2").alias("housing_type"),
                       great_circle_km("lat", "lon", "p_lat", "p_lon").alias("distance_km"))


LOCATION_FIELDS = [
    (prefix, part)
    for prefix in ("wd_home", "we_home", "wd_work", "wd_night")
    for part in ("code", "name", "seconds")
]


def mobility_profile(home_profiles: DataFrame, modes: DataFrame, radius: DataFrame, commute: DataFrame,
                     residences: DataFrame, end_date) -> DataFrame:
    """Wide weekly mobility row per line seen in any input or in any earlier
    snapshot: home, work and
    night areas of the snapshot, transport modes, activity radius (whole
    metres), commute, and the housing types where the weekday and the weekend
    residence are under 0.3 km away, plus the window and its ISO week numbers."""
    start, end = window_days(end_date)
    snap = home_profiles.where(F.col("dt") == F.lit(end)).dropDuplicates(["subscriber_id"])
    ids = (home_profiles.select("subscriber_id").unionByName(modes.select("subscriber_id"))
           .unionByName(radius.select("subscriber_id")).unionByName(commute.select("subscriber_id"))
           .distinct())
    areas = snap.select("subscriber_id", *[F.col(f"{p}_{q}") for p, q in LOCATION_FIELDS])
    housing = residences.where(F.col("distance_km") < NEAR_RESIDENCE_KM).groupBy("subscriber_id").agg(
        F.max(F.when(F.col("day_type") == "weekday", F.col("housing_type"))).alias("housing_type"),
        F.max(F.when(F.col("day_type") == "weekend", F.col("housing_type"))).alias("weekend_housing_type"))
    out = (ids.join(areas, "subscriber_id", "left").join(modes, "subscriber_id", "left")
           .join(radius, "subscriber_id", "left").join(commute, "subscriber_id", "left")
           .join(housing, "subscriber_id", "left"))
    return out.withColumns({"window_start": F.lit(start), "start_week": F.weekofyear(F.lit(start)),
                            "end_week": F.weekofyear(F.lit(end))})
