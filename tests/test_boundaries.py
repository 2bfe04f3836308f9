"""Thresholds and edges of the visit, mobility, place and payment rules, on
small hand-built rows."""

import datetime as dt

import pytest

from linescope.functions import parse_amount
from linescope.operators import mobility as MO
from linescope.operators import places as PL
from linescope.operators import visits as V
from linescope.sources import schemas

MON = dt.date(2026, 11, 2)
PLACE_VISITS = ("subscriber_id long, dt date, source string, place_id string, visit_10_16 int, visit_16_22 int, "
                "visit_all int, weekday int")


def test_a_wifi_ping_ends_a_cell_stay(spark):
    ts = dt.datetime(2026, 11, 2, 23)
    rows = [(1, MON, 30000, "AAAA0001", "01", "4g", ts), (1, MON, 37000, "0123456789AB", "00", "wifi", ts),
            (1, MON, 80000, "AAAA0001", "01", "4g", ts)]
    got = sorted((r.second, r.end_second) for r in V.dwell_intervals(spark.createDataFrame(rows, schemas.PINGS))
                 .collect())
    assert got == [(30000, 37000), (80000, 86400)]


def test_a_visit_needs_more_than_1800_seconds(spark):
    dwell = spark.createDataFrame(
        [(1, MON, "A", "01", 0, 0, 0, 1800, 0, 0, 0, 0, 1800, False),
         (1, MON, "B", "01", 0, 0, 0, 1801, 0, 0, 0, 0, 1801, False)],
        "subscriber_id long, dt date, site_id string, sector_id string, s_00_06 long, s_06_09 long, s_09_10 long, "
        "s_10_16 long, s_16_17 long, s_17_20 long, s_20_22 long, s_22_24 long, total_seconds long, is_transit boolean")
    wifi = spark.createDataFrame([], "subscriber_id long, dt date, mac string, hits_10_16 long, hits_16_22 long, "
                                     "hits_06_09 long, hits_17_20 long, hits_all long")
    nav = spark.createDataFrame([], "subscriber_id long, dt date, poi_id string, arrivals_10_16 long, "
                                    "arrivals_16_22 long, arrivals_all long")
    got = {r.place_id: (r.visit_10_16, r.visit_all) for r in V.daily_place_visits(dwell, wifi, nav).collect()}
    assert got == {"A:01": (0, 0), "B:01": (1, 1)}


def test_commute_hours_edges(spark):
    rows = [(1, 1, MON, "0000000001", dt.datetime(2026, 11, 2, 8, 59), None),
            (2, 2, MON, "0000000001", dt.datetime(2026, 11, 2, 9, 0), None),
            (3, 3, dt.date(2026, 11, 7), "0000000001", dt.datetime(2026, 11, 7, 8, 0), None)]
    got = {r.subscriber_id: r.commute
           for r in V.daily_car_use(spark.createDataFrame(rows, schemas.ROUTES)).collect()}
    assert got == {1: 1, 2: 0, 3: 0}


def test_weekly_regularity_flags(spark):
    end = dt.date(2026, 11, 29)
    mondays = [(1, MON + dt.timedelta(days=7 * w), "cell", "A:01", 0, 0, 1, 1) for w in range(4)]
    spread = [(2, MON + dt.timedelta(days=7 * w + w), "cell", "A:01", 0, 0, 1, w + 1) for w in range(4)]
    got = {r.subscriber_id: (r.visit_days, r.every_week, r.same_day_every_week, r.days_mon)
           for r in V.visit_profile(spark.createDataFrame(mondays + spread, PLACE_VISITS), end).collect()}
    assert got == {1: (4, 1, 1, 4), 2: (4, 1, 0, 1)}
    with pytest.raises(ValueError):
        V.visit_profile(spark.createDataFrame(mondays, PLACE_VISITS), "2026-11-28")


def test_metro_presence_threshold_and_missing_modes(spark):
    end = dt.date(2026, 11, 15)
    car = spark.createDataFrame([(3, MON, 2, 1)], "subscriber_id long, dt date, requests long, commute int")
    fares = spark.createDataFrame([], "subscriber_id long, dt date, bus_fares long, taxi_fares long, "
                                      "metro_fares long, bus_commute int, taxi_commute int, metro_commute int")
    presence = spark.createDataFrame([(1, MON, "cell", "A:01", 80, 0, 80), (2, MON, "cell", "A:01", 81, 0, 81)],
                                     "subscriber_id long, dt date, source string, place_id string, morning long, "
                                     "evening long, all_day long")
    got = {r.subscriber_id: (r.metro_days, r.metro_commute_days, r.bus_days, r.car_days, r.train_days)
           for r in MO.transport_modes(car, fares, presence, end).collect()}
    assert got == {1: (0, 0, None, None, None), 2: (1, 1, None, None, None), 3: (None, None, None, 1, None)}


def test_label_cleaning_and_bigrams(spark):
    base = dict(radio="4g", lat=37.0, lon=127.0, block_code="1", province="서울", district_id="1",
                neighbourhood_id="1", neighbourhood="역삼동", station_ids=[], building_id=None)
    rows = [dict(base, site_id="A", sector_id="01", label="BR_푸른 타워(인)(주)[A]", district="서초구"),
            dict(base, site_id="B", sector_id="01", label="강남타워", district="강남구"),
            dict(base, site_id="C", sector_id="01", label="솔", district="강남구")]
    cells = spark.createDataFrame([tuple(r[f] for f in schemas.CELLS.fieldNames()) for r in rows], schemas.CELLS)
    cleaned = PL.clean_cells(cells)
    a = cleaned.where("site_id = 'A'").first()
    assert (a.name, a.building_tag, a.parking_tag, a.transit_tags) == ("푸른타워", "(인)", "(주)", None)
    grams = {r.site_id: r.bigrams for r in PL.name_bigrams(cleaned).collect()}
    assert grams["B"] == ["남타", "타워"] and grams["C"] is None


def test_amount_text(spark):
    df = spark.createDataFrame([("1,200",), ("",), ("N/A",), ("12",)], "a string")
    assert [r.v for r in df.select(parse_amount("a").alias("v")).collect()] == [1200, None, None, 12]


def test_preferred_address_rank_with_only_area_and_other(spark):
    from linescope.operators import master as M
    lines = spark.createDataFrame([(1, 10, 100), (2, 20, 200), (3, 30, 300)],
                                  "subscriber_id long, customer_id long, account_id long")
    billing = spark.createDataFrame([(100, None, None)], "account_id long, billing_email string, "
                                                         "billing_address_id long")
    addresses = spark.createDataFrame([(10, None, 9001), (20, None, 9002), (30, None, None)],
                                      "customer_id long, signup_address_id long, other_address_id long")
    location = spark.createDataFrame([(1, MON, "11110101"), (3, MON, None)],
                                      "subscriber_id long, dt date, night_area_code string")
    got = {r.subscriber_id: (r.address_id, r.address_rank)
           for r in M.preferred_address(lines, billing, addresses, location).collect()}
    assert got == {1: (9001, 3), 2: (9002, 4), 3: (None, 5)}
