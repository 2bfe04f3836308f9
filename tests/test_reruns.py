"""Empty results, periods and numbered neighbourhoods, on rows made up for each case."""

import datetime as dt

from linescope.operators import addresses as AD
from linescope.plans import jobs, sources
from linescope.sources import schemas
from linescope.sources.sinks import replace_partition_values


def rows_of(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(n) for n in schema.fieldNames()) for r in rows], schema)


def test_unnumbered_neighbourhood_meets_any_number(spark):
    place = dict(legal_area_code="1" * 10, province="가나도", city_district="다라시", village="", mountain_flag="0", sub_lot=0,
                 road_code="2" * 12, road="마바로", basement_flag="0", number=5, sub_number=0, name="", block_name="")
    buildings = rows_of(spark, schemas.BUILDINGS, [
        dict(place, legal_neighbourhood="사아12동", admin_neighbourhood="사아12동", lot=77, building_id="A" * 25),
        dict(place, legal_neighbourhood="사아동", admin_neighbourhood="사아동", lot=78, building_id="B" * 25)])
    bases = ["가나도 다라시 사아동 77", "가나도 다라시 사아3동 78", "가나도 다라시 사아3동 77", "가나도 다라시 사아12동 77"]
    addresses = rows_of(spark, schemas.ADDRESSES, [dict(address_id=i, customer_id=1, base=b) for i, b in enumerate(bases)])
    found = AD.resolve_buildings(addresses, AD.standardize_addresses(addresses), AD.build_gazetteer(buildings))
    got = {r.address_id: (r.building_id or "")[:1] for r in found.collect()}
    assert got == {0: "A", 1: "B", 2: "", 3: "A"}


def test_ping_periods(spark, tmp_path):
    days = [dt.date(2026, 12, 1), dt.date(2026, 12, 2), dt.date(2027, 2, 3)]
    pings = rows_of(spark, schemas.PINGS, [dict(subscriber_id=i, dt=d, second=i) for i, d in enumerate(days)])
    pings.write.parquet(str(tmp_path / "pings.parquet"))

    def seen(df):
        return sorted(r.dt for r in df.collect())

    assert seen(sources.read_ping_period(spark, str(tmp_path))) == days
    assert seen(sources.read_ping_period(spark, str(tmp_path), "2026-12-01")) == days[:1]
    assert seen(sources.read_ping_period(spark, str(tmp_path), "20261201", "20261202")) == days[:2]
    assert seen(sources.replace_day_partitions(spark, str(tmp_path))) == days


def test_month_without_payments(spark, sf_small, tmp_path):
    daily, out = str(tmp_path / "daily"), str(tmp_path / "out")
    assert jobs.payment_monthly_job(spark, sf_small, "2031-01-31").count() == 0
    assert jobs.payment_monthly_job(spark, sf_small, "2026-11-30", out_dir=out).count() > 0
    jobs.payment_daily_job(spark, sf_small, "2031-01-01", "2031-01-31", out_dir=daily)
    assert jobs.payment_monthly_job(spark, sf_small, "2026-11-30", daily_dir=daily, out_dir=out).count() == 0


def test_rerun_without_rows_empties_its_partition(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n long, part string")
    replace_partition_values(rows, path, "part")
    replace_partition_values(rows.limit(0), path, "part", "a")
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(2, "b")]
