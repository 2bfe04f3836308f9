"""Stays and day bands on small hand-built pings, including ties, NULL
sectors, Wi-Fi pings ending a cell stay and one very busy line."""

import datetime as dt

import pandas as pd

from linescope.operators import visits as V
from linescope.sources import schemas

D = dt.date(2026, 11, 2)
TS = dt.datetime(2026, 11, 2, 23, 0)


def pings(spark, rows):
    return spark.createDataFrame([(s, D, sec, site, sector, radio, TS) for s, sec, site, sector, radio in rows],
                                 schemas.PINGS)


def test_stays_end_at_next_ping_and_wifi_ends_a_cell_stay(spark):
    df = pings(spark, [(1, 100, "AAAA0001", "01", "4g"), (1, 200, "0123456789AB", "00", "wifi"),
                       (1, 200, "0123456789AB", "00", "wifi"),  # a repeated row counts once
                       (1, 300, "AAAA0001", None, "4g_lte"), (1, 300, "AAAA0002", "01", "4g"),
                       (1, 500, "AAAA0003", "02", None), (2, 86000, "AAAA0001", "01", "5g")])
    got = {(r.second, r.site_id, r.sector_id): (r.end_second, r.seconds)
           for r in V.dwell_intervals(df).collect()}
    assert got == {(100, "AAAA0001", "01"): (200, 100), (300, "AAAA0001", None): (300, 0),
                   (300, "AAAA0002", "01"): (500, 200)}


def test_seconds_before_the_radio_filter_sum_to_the_rest_of_the_day(spark):
    rows = [(7, sec, f"B{sec % 5:07d}", "01", ["4g", "wifi", "3g"][sec % 3]) for sec in range(0, 86400, 611)]
    df = pings(spark, rows)
    stays = V.dwell_intervals(df, radio_prefix="")
    assert stays.agg({"seconds": "sum"}).first()[0] == 86400 - min(r[1] for r in rows)


def test_busy_line_matches_a_plain_lead_over_the_whole_day(spark):
    # One line with many pings spread over every slice of the day, plus a quiet line.
    rows = [(9, (i * 37) % 86400, f"C{i % 11:07d}", "0" + str(i % 3 + 1), "4g") for i in range(3000)]
    rows += [(10, 5000, "C0000001", "01", "4g")]
    got = V.dwell_intervals(pings(spark, rows)).toPandas()
    p = pd.DataFrame(rows, columns=["subscriber_id", "second", "site_id", "sector_id", "radio"]).drop_duplicates()
    p = p.sort_values(["subscriber_id", "second", "site_id", "sector_id", "radio"])
    p["end_second"] = p.groupby("subscriber_id")["second"].shift(-1).fillna(86400).astype(int)
    merged = got.merge(p, on=["subscriber_id", "second", "site_id", "sector_id", "radio"], suffixes=("", "_x"))
    assert len(merged) == len(p) == len(got)
    assert (merged["end_second"] == merged["end_second_x"]).all()


def test_band_split_of_one_stay(spark):
    df = pings(spark, [(1, 30000, "AAAA0001", "01", "4g"), (1, 37000, "0123456789AB", "00", "wifi")])
    cells = spark.createDataFrame([("AAAA0001", "01", "역(지)"), ("AAAA0001", "01", "역(지)")],
                                  "site_id string, sector_id string, label string")
    r = V.dwell_by_band(V.dwell_intervals(df), cells).collect()
    assert len(r) == 1
    assert (r[0].s_06_09, r[0].s_09_10, r[0].s_10_16, r[0].total_seconds, r[0].is_transit) == (2400, 3600, 1000,
                                                                                              7000, True)


def test_visit_profile_refuses_a_day_that_is_not_sunday(spark):
    import pytest
    with pytest.raises(ValueError):
        V.check_sunday("2026-12-26")
