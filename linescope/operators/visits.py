"""Visits: from raw pings and routes to daily stays, visit flags and habits.

Every grouping key carries ``dt``, so one call handles any number of days.
Hour ranges are half-open; weekdays are ISO (Monday = 1).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linescope.functions import band_overlap, commute_hour, hour_in, is_weekday, iso_weekday, parse_day, leading_hour

PING_KEY = ["subscriber_id", "dt", "second", "site_id", "sector_id", "radio"]

# Day bands of dwell_by_band as (column, first hour, end hour), half-open.
DAY_BANDS = [("s_00_06", 0, 6), ("s_06_09", 6, 9), ("s_09_10", 9, 10), ("s_10_16", 10, 16),
             ("s_16_17", 16, 17), ("s_17_20", 17, 20), ("s_20_22", 20, 22), ("s_22_24", 22, 24)]

# Hour ranges of Wi-Fi hit counts, half-open.
WIFI_RANGES = [("hits_10_16", 10, 16), ("hits_16_22", 16, 22), ("hits_06_09", 6, 9), ("hits_17_20", 17, 20)]

SUBWAY_TAG = "(지)"
MIN_VISIT_SECONDS = 1800
DAY_SECONDS = 86400


def distinct_pings(pings: DataFrame) -> DataFrame:
    """A ping is a distinct (subscriber, day, second, site, sector, radio);
    repeated deliveries and the arrival time are ignored."""
    return pings.select(*PING_KEY).dropDuplicates(PING_KEY)


def dwell_intervals(pings: DataFrame, radio_prefix: str = "4g", chunk_seconds: int = 900) -> DataFrame:
    """Each ping lasts until the line's next ping of the same day (ordered by
    second, site, sector, radio with NULLs first), or until midnight.

    The radio filter is applied only afterwards, so a Wi-Fi or 3G ping still
    ends a 4G stay. The day is cut into ``chunk_seconds`` slices so that one
    very active line never lands whole in one task: the next ping is found
    inside the slice, and the last ping of a slice takes the first second of
    the next non-empty slice, from a table of one row per line, day and slice.

    Repeated deliveries of a ping sort next to each other, so one sorted pass
    finds both the next ping and the copies: of a run of equal pings only the
    last is kept, and its next row is the next distinct ping. No separate
    deduplication shuffle is needed.
    """
    order = [F.col("second"), F.col("site_id").asc_nulls_first(), F.col("sector_id").asc_nulls_first(),
             F.col("radio").asc_nulls_first()]
    sliced = (pings.select(*PING_KEY)
              .withColumn("_slice", (F.col("second") / F.lit(chunk_seconds)).cast("int")))
    in_slice = Window.partitionBy("subscriber_id", "dt", "_slice").orderBy(*order)
    ranked = sliced.select("*", *[F.lead(c).over(in_slice).alias(f"_n_{c}")
                                  for c in ("second", "site_id", "sector_id", "radio")])
    copy_of_next = F.coalesce((F.col("_n_second") == F.col("second"))
                              & F.col("_n_site_id").eqNullSafe(F.col("site_id"))
                              & F.col("_n_sector_id").eqNullSafe(F.col("sector_id"))
                              & F.col("_n_radio").eqNullSafe(F.col("radio")), F.lit(False))
    kept = ranked.where(~copy_of_next)
    slices = ranked.groupBy("subscriber_id", "dt", "_slice").agg(F.min("second").alias("_first"))
    following = Window.partitionBy("subscriber_id", "dt").orderBy("_slice")
    slices = slices.select("subscriber_id", "dt", "_slice",
                           F.lead("_first").over(following).alias("_after"))
    stays = (kept.join(slices, ["subscriber_id", "dt", "_slice"], "left")
             .withColumn("end_second", F.coalesce("_n_second", "_after", F.lit(DAY_SECONDS)).cast("int")))
    return (stays.where(F.col("radio").startswith(radio_prefix))
            .select("subscriber_id", "dt", "second", "end_second", "site_id", "sector_id", "radio",
                    (F.col("end_second") - F.col("second")).cast("int").alias("seconds")))


def cell_flags(cells: DataFrame) -> DataFrame:
    """One row per (site, sector) of the cell table with its subway flag."""
    return (cells.groupBy("site_id", "sector_id")
            .agg(F.max(F.col("label").contains(SUBWAY_TAG)).alias("is_transit")))


def dwell_by_band(intervals: DataFrame, cells: DataFrame, bands=DAY_BANDS) -> DataFrame:
    """Seconds per line, day and known cell, cut into day bands.

    Stays are summed per cell before the cell table is joined, so the join
    sees one row per line, day and cell rather than one per ping.
    """
    band_sums = [F.sum(band_overlap("second", "end_second", lo * 3600, hi * 3600)).cast("bigint").alias(name)
                 for name, lo, hi in bands]
    per_cell = intervals.groupBy("subscriber_id", "dt", "site_id", "sector_id").agg(*band_sums)
    total = sum((F.col(name) for name, _, _ in bands[1:]), F.col(bands[0][0]))
    return (per_cell.join(cell_flags(cells), ["site_id", "sector_id"], "inner")
            .select("subscriber_id", "dt", "site_id", "sector_id", *[name for name, _, _ in bands],
                    total.cast("bigint").alias("total_seconds"), "is_transit"))


def wifi_hits(pings: DataFrame, access_points: DataFrame, ranges=WIFI_RANGES) -> DataFrame:
    """Wi-Fi ping counts per line, day and known access point, by hour range."""
    hour = (F.col("second") / 3600).cast("int")
    wifi = distinct_pings(pings.where(F.col("radio") == "wifi"))
    counts = (wifi.groupBy("subscriber_id", "dt", F.col("site_id").alias("mac"))
              .agg(*[F.count_if(hour_in(hour, lo, hi)).alias(name) for name, lo, hi in ranges],
                   F.count(F.lit(1)).alias("hits_all")))
    return counts.join(access_points.select("mac").distinct(), "mac", "left_semi").select(
        "subscriber_id", "dt", "mac", *[name for name, _, _ in ranges], "hits_all")


def distinct_routes(routes: DataFrame) -> DataFrame:
    """Routes with a line; repeated deliveries of a route count once."""
    return routes.where(F.col("subscriber_id").isNotNull()).dropDuplicates(["route_id"])


def navigation_arrivals(routes: DataFrame, pois: DataFrame) -> DataFrame:
    """Route counts per line, day and known destination POI, by arrival hour."""
    hour = F.hour("arrives_at")
    counts = (distinct_routes(routes)
              .groupBy("subscriber_id", "dt", F.col("dest_poi_id").alias("poi_id"))
              .agg(F.count_if(hour_in(hour, 10, 16)).alias("arrivals_10_16"),
                   F.count_if(hour_in(hour, 16, 22)).alias("arrivals_16_22"),
                   F.count(F.lit(1)).alias("arrivals_all")))
    return counts.join(pois.select("poi_id").distinct(), "poi_id", "left_semi").select(
        "subscriber_id", "dt", "poi_id", "arrivals_10_16", "arrivals_16_22", "arrivals_all")


def _flag(cond) -> F.Column:
    return F.when(cond, 1).otherwise(0).cast("int")


def daily_place_visits(dwell: DataFrame, wifi: DataFrame, nav: DataFrame,
                       min_seconds: int = MIN_VISIT_SECONDS) -> DataFrame:
    """Visit flags per line, day, source and place for 10-16, 16-22 and all day:
    a stay of more than ``min_seconds``, any Wi-Fi hit, or any arrival."""
    cell = dwell.select(
        "subscriber_id", "dt", F.lit("cell").alias("source"),
        F.concat_ws(":", "site_id", "sector_id").alias("place_id"),
        _flag(F.col("s_10_16") > min_seconds).alias("visit_10_16"),
        _flag(F.col("s_16_17") + F.col("s_17_20") + F.col("s_20_22") > min_seconds).alias("visit_16_22"),
        _flag(F.col("total_seconds") > min_seconds).alias("visit_all"))
    wifi_rows = wifi.select(
        "subscriber_id", "dt", F.lit("wifi").alias("source"), F.col("mac").alias("place_id"),
        _flag(F.col("hits_10_16") >= 1).alias("visit_10_16"), _flag(F.col("hits_16_22") >= 1).alias("visit_16_22"),
        _flag(F.col("hits_all") >= 1).alias("visit_all"))
    nav_rows = nav.select(
        "subscriber_id", "dt", F.lit("nav").alias("source"), F.col("poi_id").alias("place_id"),
        _flag(F.col("arrivals_10_16") >= 1).alias("visit_10_16"),
        _flag(F.col("arrivals_16_22") >= 1).alias("visit_16_22"),
        _flag(F.col("arrivals_all") >= 1).alias("visit_all"))
    return (cell.unionByName(wifi_rows).unionByName(nav_rows)
            .withColumn("weekday", iso_weekday("dt")))


def daily_visits(place_visits: DataFrame, place_map: DataFrame, profile_map: DataFrame) -> DataFrame:
    """Visit flags per line, day and interest profile.

    ``place_map`` (source, place_key, place_id, category_id) names the canonical
    place behind each cell, access point or POI; ``profile_map``
    (category_id, profile_id) maps categories to profiles. Flags are summed
    over the profile's places and the set of places seen is kept (a place
    seen through two sources counts twice, and places below the dwell
    threshold are still listed).
    """
    mapped = (place_visits.join(place_map.withColumnRenamed("place_id", "canonical_id")
                                .withColumnRenamed("place_key", "place_id"), ["source", "place_id"], "inner")
              .join(profile_map, "category_id", "inner"))
    return (mapped.groupBy("subscriber_id", "dt", "profile_id")
            .agg(F.sum("visit_10_16").cast("bigint").alias("visits_10_16"),
                 F.sum("visit_16_22").cast("bigint").alias("visits_16_22"),
                 F.sum("visit_all").cast("bigint").alias("visits_all"),
                 F.array_sort(F.collect_set("canonical_id")).alias("places"))
            .withColumn("weekday", iso_weekday("dt")))


def transit_presence(dwell: DataFrame, wifi: DataFrame) -> DataFrame:
    """Morning (06-09), evening (17-20) and all-day presence at subway cells
    (seconds) stacked with the hit counts of every Wi-Fi access point."""
    cell = dwell.where(F.col("is_transit")).select(
        "subscriber_id", "dt", F.lit("cell").alias("source"),
        F.concat_ws(":", "site_id", "sector_id").alias("place_id"),
        F.col("s_06_09").alias("morning"), F.col("s_17_20").alias("evening"),
        F.col("total_seconds").alias("all_day"))
    wifi_rows = wifi.select(
        "subscriber_id", "dt", F.lit("wifi").alias("source"), F.col("mac").alias("place_id"),
        F.col("hits_06_09").alias("morning"), F.col("hits_17_20").alias("evening"),
        F.col("hits_all").alias("all_day"))
    return cell.unionByName(wifi_rows)


def daily_car_use(routes: DataFrame) -> DataFrame:
    """Route requests per line and day, and whether any fell in commute hours
    on a weekday."""
    ts = F.col("requested_at")
    in_commute = is_weekday(F.to_date(ts)) & commute_hour(F.hour(ts))
    return (distinct_routes(routes).groupBy("subscriber_id", "dt")
            .agg(F.count(F.lit(1)).alias("requests"), F.max(_flag(in_commute)).alias("commute")))


TRANSIT_MODES = [("bus", "버스"), ("taxi", "택시"), ("metro", "지하철")]  # transport modes and their card merchant names
NORMAL_STATUS = "정상"  # payment status meaning "normal"


def card_fares(payments: DataFrame) -> DataFrame:
    """Normal transit-card fares: (subscriber, dt, hour, mode)."""
    merchant_to_mode = F.create_map(*[x for mode, name in TRANSIT_MODES for x in (F.lit(name), F.lit(mode))])
    fares = (payments.where((F.col("feed") == "card") & (F.col("status") == NORMAL_STATUS)
                            & F.col("merchant").isin([name for _, name in TRANSIT_MODES]))
             .dropDuplicates(["payment_id"]))
    return (fares.select("subscriber_id", parse_day("pay_date", "yyyy-MM-dd").alias("dt"),
                         leading_hour("pay_time").alias("hour"), merchant_to_mode[F.col("merchant")].alias("mode"))
            .where(F.col("dt").isNotNull()))


def daily_fare_use(payments: DataFrame) -> DataFrame:
    """Bus, taxi and metro fares per line and day, with a commute flag per mode."""
    fares = card_fares(payments)
    commute = is_weekday("dt") & commute_hour("hour")
    aggs = []
    for mode, _ in TRANSIT_MODES:
        aggs.append(F.count_if(F.col("mode") == mode).alias(f"{mode}_fares"))
    for mode, _ in TRANSIT_MODES:
        aggs.append(F.max(_flag((F.col("mode") == mode) & commute)).alias(f"{mode}_commute"))
    return fares.groupBy("subscriber_id", "dt").agg(*aggs)


WEEKDAY_NAMES = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def check_sunday(end_date) -> _dt.date:
    from linescope.sources.readers import parse_date_arg
    d = parse_date_arg(end_date)
    if d.isoweekday() != 7:
        raise ValueError(f"end_date must be a Sunday, got {d} ({d.strftime('%A')})")
    return d


def visit_profile(place_visits: DataFrame, end_date, weeks: int = 4) -> DataFrame:
    """Visit habits per line and place over the ``weeks`` weeks ending on a
    Sunday, from days with an all-day visit."""
    end = check_sunday(end_date)
    start = end - _dt.timedelta(days=7 * weeks - 1)
    days = (place_visits.where(F.col("dt").between(F.lit(start), F.lit(end)) & (F.col("visit_all") == 1))
            .withColumn("_wd", iso_weekday("dt"))
            .withColumn("_week", (F.datediff("dt", F.lit(start)) / 7).cast("int")))
    weekday = F.col("_wd") <= 5
    weekend = ~weekday
    aggs = [F.count(F.lit(1)).alias("visit_days"),
            F.count_if(weekday).alias("weekday_days"), F.count_if(weekend).alias("weekend_days"),
            F.count_if(weekday & (F.col("visit_10_16") == 1)).alias("weekday_10_16"),
            F.count_if(weekday & (F.col("visit_16_22") == 1)).alias("weekday_16_22"),
            F.count_if(weekend & (F.col("visit_10_16") == 1)).alias("weekend_10_16"),
            F.count_if(weekend & (F.col("visit_16_22") == 1)).alias("weekend_16_22")]
    aggs += [F.count_if(F.col("_wd") == i + 1).alias(f"days_{name}") for i, name in enumerate(WEEKDAY_NAMES)]
    aggs += [F.max(_flag(F.col("_week") == w)).alias(f"_w{w}") for w in range(weeks)]
    aggs += [F.min("dt").alias("_first"), F.max("dt").alias("_last")]
    prof = days.groupBy("subscriber_id", "source", "place_id").agg(*aggs)
    weeks_seen = sum((F.col(f"_w{w}") for w in range(1, weeks)), F.col("_w0"))
    busiest_day = F.greatest(*[F.col(f"days_{n}") for n in WEEKDAY_NAMES])
    return prof.select(
        "subscriber_id", "source", "place_id", F.lit(start).alias("window_start"),
        "visit_days", "weekday_days", "weekend_days", "weekday_10_16", "weekday_16_22",
        "weekend_10_16", "weekend_16_22", *[f"days_{n}" for n in WEEKDAY_NAMES],
        _flag(weeks_seen == weeks).alias("every_week"), _flag(busiest_day >= weeks).alias("same_day_every_week"),
        F.weekofyear("_first").cast("int").alias("first_week"), F.weekofyear("_last").cast("int").alias("last_week"))
