"""Scheduled jobs: each reads its inputs, writes its tables so that a rerun
replaces only its own period, and returns the main output as read back.

Every job takes the folder of input tables and, optionally, an output folder;
without one it writes under a new folder of the shared checkpoint directory
(``spark.checkpoint.dir``). Later stages read the tables written by earlier
ones, which cuts the lineage: a lost executor never forces a recomputation
from the raw inputs.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from linescope.operators import addresses as AD
from linescope.operators import demographics as D
from linescope.operators import master as M
from linescope.operators import mobility as MO
from linescope.operators import payments as P
from linescope.operators import visits as V
from linescope.plans.addresses import first_pass
from linescope.plans.common import DEFAULT_END, Tables
from linescope.plans.places import Catalogue
from linescope.sources import schemas
from linescope.sources.readers import in_period, parse_date_arg
from linescope.sources.sinks import append_rows, replace_partition_values, replace_partitions, write_by_status, \
    write_snapshot
from linescope.session import run_dir

# Last day of the first complete month of the data, the default monthly run.
DEFAULT_MONTH_END = _dt.date(2026, 11, 30)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or run_dir(spark, name)


def _date_range(df: DataFrame, date_col: str = "dt") -> tuple[_dt.date, _dt.date]:
    """First and last day present: one aggregate row. A table without rows counts as
    one empty day, so that jobs still write their tables."""
    lo, hi = df.agg(F.min(date_col), F.max(date_col)).first()
    return (lo, hi) if lo else (DEFAULT_END, DEFAULT_END)


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _try_read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


# ----------------------------------------------------------------------------------------------
# Visits


def daily_visit_job(spark: SparkSession, base_dir: str, start=None, end=None, out_dir: str | None = None
                    ) -> DataFrame:
    """Build the dwell, Wi-Fi, navigation and daily visit tables for the days
    ``start..end`` (default: every day in pings), replacing those days only.

    Pings and routes are read whole with explicit schemas, so late arrivals of
    a day are included. Each table is written before the next is built from
    it, so the daily visit table is assembled from the written tables.
    """
    t = Tables(spark, base_dir)
    if start is None:
        start, end = _date_range(t.pings)
    out = _out(spark, out_dir, "daily_visits")
    pings = in_period(t.pings, start, end)
    routes = in_period(t.routes, start, end)
    paths = {name: os.path.join(out, name) for name in
             ("dwell_by_band", "wifi_hits", "navigation_arrivals", "daily_place_visits")}
    replace_partitions(V.dwell_by_band(V.dwell_intervals(pings), t.cells), paths["dwell_by_band"], start, end)
    replace_partitions(V.wifi_hits(pings, t.access_points), paths["wifi_hits"], start, end)
    replace_partitions(V.navigation_arrivals(routes, t.pois), paths["navigation_arrivals"], start, end)
    written = [in_period(_read(spark, paths[n]), start, end)
               for n in ("dwell_by_band", "wifi_hits", "navigation_arrivals")]
    replace_partitions(V.daily_place_visits(*written), paths["daily_place_visits"], start, end)
    visits = in_period(_read(spark, paths["daily_place_visits"]), start, end)
    return visits.select("subscriber_id", "dt", "source", "place_id", "visit_10_16", "visit_16_22", "visit_all",
                         "weekday")


def weekly_visit_profile_job(spark: SparkSession, base_dir: str, end_date=DEFAULT_END,
                             visits_dir: str | None = None, out_dir: str | None = None, weeks: int = 4
                             ) -> DataFrame:
    """Roll the 28 days of daily visits ending on a Sunday into habits and
    replace that window's partition (keyed by its start date, so no year ever
    overwrites another). Fails before writing anything if ``end_date`` is not
    a Sunday. Without ``visits_dir`` the daily job is run for the window first.
    """
    end = V.check_sunday(end_date)
    start = end - _dt.timedelta(days=7 * weeks - 1)
    out = _out(spark, out_dir, "visit_profile")
    if visits_dir is None:
        daily_visit_job(spark, base_dir, start, end, out_dir=os.path.join(out, "daily"))
        visits_dir = os.path.join(out, "daily")
    daily = in_period(_read(spark, os.path.join(visits_dir, "daily_place_visits")), start, end)
    path = os.path.join(out, "visit_profile")
    replace_partition_values(V.visit_profile(daily, end, weeks), path, "window_start", start)
    profile = _read(spark, path).where(F.col("window_start") == F.lit(start))
    return profile.select("subscriber_id", "source", "place_id", F.col("window_start").cast("date"),
                          *[c for c in profile.columns if c not in ("subscriber_id", "source", "place_id",
                                                                   "window_start")])


# ----------------------------------------------------------------------------------------------
# Payments


def payment_daily_job(spark: SparkSession, base_dir: str, start=None, end=None, out_dir: str | None = None
                      ) -> DataFrame:
    """Read the raw feeds, set aside rows with an unparseable date or amount,
    write the ledger by day and replace the days ``start..end`` of the daily
    spend table (default: every day of the ledger)."""
    t = Tables(spark, base_dir)
    out = _out(spark, out_dir, "payments")
    payments = t.payments if start is None else P.paid_between(t.payments, start, end)
    ledger = P.ledger_from_raw(payments, t.subscribers, t.categories)
    if start is None:
        start, end = _date_range(ledger)
    P.quarantined_payments(t.payments).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    replace_partitions(ledger, os.path.join(out, "ledger"), start, end)
    written = in_period(_read(spark, os.path.join(out, "ledger")), start, end)
    replace_partitions(P.daily_spend(written), os.path.join(out, "daily_spend"), start, end)
    daily = in_period(_read(spark, os.path.join(out, "daily_spend")), start, end)
    return daily.select("subscriber_id", "dt", "profile_id", *P.SPEND_MEASURES, "is_weekday")


def is_month_end(day) -> bool:
    d = parse_date_arg(day)
    return (d + _dt.timedelta(days=1)).month != d.month


def payment_monthly_job(spark: SparkSession, base_dir: str, run_date=DEFAULT_MONTH_END,
                        daily_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """On a month's last day, roll that month's daily spend up and replace the
    month's partition. On any other day nothing is written and no rows are
    returned. Without ``daily_dir`` the daily job is run for the month first."""
    day = parse_date_arg(run_date)
    first = day.replace(day=1)
    columns = ["subscriber_id", "month", "profile_id", *P.SPEND_MEASURES, "weekday_count", "weekday_amount",
               "weekend_count", "weekend_amount"]
    if not is_month_end(day):
        t = Tables(spark, base_dir)
        return P.monthly_spend(P.daily_spend(P.ledger_from_raw(t.payments, t.subscribers, t.categories))) \
            .where(F.lit(False)).select(*columns)
    out = _out(spark, out_dir, "monthly_spend")
    if daily_dir is None:
        payment_daily_job(spark, base_dir, first, day, out_dir=os.path.join(out, "daily"))
        daily_dir = os.path.join(out, "daily")
    daily = in_period(_read(spark, os.path.join(daily_dir, "daily_spend")), first, day)
    path = os.path.join(out, "monthly_spend")
    replace_partition_values(P.monthly_spend(daily), path, "month", first)
    return _read(spark, path).where(F.col("month") == F.lit(first)).select(
        "subscriber_id", F.col("month").cast("date"), *columns[2:])


# ----------------------------------------------------------------------------------------------
# Demographics, mobility, catalogue


def as_extract(df: DataFrame, schema) -> DataFrame:
    """A table as a raw extract delivers it, every field text, typed again by
    an explicit schema with ``try_cast`` (a bad value becomes NULL)."""
    text = df.select([F.col(f.name).cast("string").alias(f.name) for f in schema.fields])
    return text.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def demographic_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_END, out_dir: str | None = None
                    ) -> DataFrame:
    """Build anniversary signals and service usage, then replace the usage
    month's partition of the demographic profile."""
    t = Tables(spark, base_dir)
    out = _out(spark, out_dir, "demographics")
    subscribers = as_extract(t.subscribers, schemas.SUBSCRIBERS)
    anniversaries = as_extract(t.anniversaries, schemas.ANNIVERSARIES)
    write_snapshot(D.anniversary_signals(anniversaries), os.path.join(out, "anniversary_signals"))
    replace_partition_values(D.service_usage(subscribers, as_of), os.path.join(out, "service_usage"), "usage_month")
    usage = _read(spark, os.path.join(out, "service_usage"))
    signals = _read(spark, os.path.join(out, "anniversary_signals"))
    profile = D.demographic_profile(usage, signals)
    path = os.path.join(out, "demographic_profile")
    replace_partition_values(profile, path, "usage_month")
    months = [r[0] for r in usage.select(F.col("usage_month").cast("string")).distinct().collect()]
    return (_read(spark, path).withColumn("usage_month", F.col("usage_month").cast("string"))
            .where(F.col("usage_month").isin(months))
            .select("subscriber_id", "usage_month", "married", "has_child"))


def mobility_profile_job(spark: SparkSession, base_dir: str, end_date=DEFAULT_END, out_dir: str | None = None,
                         catalogue_dir: str | None = None) -> DataFrame:
    """For the 14 days ending on a Sunday: write transport modes, activity
    radius and commute, then replace that week's mobility profile partition.
    Housing types come from the cell map published by the catalogue job in
    ``catalogue_dir``; without one the catalogue is rebuilt for this run."""
    start, end = MO.window_days(end_date)
    t = Tables(spark, base_dir)
    out = _out(spark, out_dir, "mobility")
    pings = in_period(t.pings, start, end)
    dwell_path = os.path.join(out, "dwell_by_band")
    replace_partitions(V.dwell_by_band(V.dwell_intervals(pings), t.cells), dwell_path, start, end)
    dwell = in_period(_read(spark, dwell_path), start, end)
    presence = V.transit_presence(dwell, V.wifi_hits(pings, t.access_points))
    modes = MO.transport_modes(V.daily_car_use(in_period(t.routes, start, end)),
                               V.daily_fare_use(t.payments), presence, end)
    parts = {"transport_modes": modes,
             "activity_radius": MO.activity_radius(dwell, t.cells, t.home_profiles, end),
             "commute_metrics": MO.commute_metrics(t.home_profiles, end)}
    for name, df in parts.items():
        replace_partition_values(df.withColumn("window_start", F.lit(start)), os.path.join(out, name), "window_start", start)
    written = {name: _read(spark, os.path.join(out, name)).where(F.col("window_start") == F.lit(start))
               .drop("window_start") for name in parts}
    if catalogue_dir is not None:
        cell_places = _read(spark, os.path.join(catalogue_dir, "cell_places"))
        residential = MO.residential_places(cell_places, t.categories, t.cells)
    else:
        cat = Catalogue.of(spark, base_dir)
        residential = MO.residential_places(cat.cell_places, cat.categories, cat.cells)
    residences = MO.nearest_residence(MO.home_locations(t.home_profiles, end), residential)
    profile = MO.mobility_profile(t.home_profiles, written["transport_modes"], written["activity_radius"],
                                  written["commute_metrics"], residences, end)
    path = os.path.join(out, "mobility_profile")
    replace_partition_values(profile, path, "window_start", start)
    return _read(spark, path).where(F.col("window_start") == F.lit(start))


def place_catalogue_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the catalogue: prepare POIs and cells, match them, and replace
    the POI, cell and Wi-Fi maps and the catalogue as whole snapshots."""
    out = _out(spark, out_dir, "catalogue")
    cat = Catalogue.of(spark, base_dir)
    for name, df in (("poi_places", cat.poi_places), ("cell_places", cat.cell_places),
                     ("wifi_places", cat.wifi_places), ("place_catalogue", cat.catalogue)):
        write_snapshot(df, os.path.join(out, name))
    return _read(spark, os.path.join(out, "place_catalogue"))


# ----------------------------------------------------------------------------------------------
# Address keys and the customer master


def address_key_incremental_job(spark: SparkSession, base_dir: str, key_dir: str | None = None) -> DataFrame:
    """Key the addresses whose id has no key yet.

    Resolves and keys them, keys the rejects from the replies of an outside
    address service, writes accepted and rejected rows to
    separate delimited outputs of this run, and appends the accepted keys to
    the key table, which only grows. Returns the key table read back. A second
    run over the same addresses appends nothing.
    """
    t = Tables(spark, base_dir)
    key_dir = _out(spark, key_dir, "address_keys")
    table = os.path.join(key_dir, "keys")
    keyed = _try_read(spark, table)
    keys = AD.merge_external_resolutions(first_pass(t, keyed), t.resolved_parts)
    run = run_dir(spark, "address_key_run")
    accepted = F.col("status").isin("matched", "external")
    staged = os.path.join(run, "staged")
    keys.withColumn("accepted", F.when(accepted, "accepted").otherwise("rejected")) \
        .write.mode("overwrite").parquet(staged)
    result = _read(spark, staged)
    todo = AD.latest_address_versions(t.addresses).select("address_id", "base", "detail")
    write_by_status(result.join(todo, "address_id", "left").drop("status"), os.path.join(run, "by_status"),
                    status_col="accepted")
    new_keys = result.where(F.col("accepted") == "accepted").drop("accepted")
    append_rows(new_keys.select("address_id", "building_id", "floor", "unit", "address_key", "status"), table)
    return _read(spark, table)


def customer_master_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        key_dir: str | None = None) -> DataFrame:
    """Assemble lines, billing, addresses, device and address keys and
    overwrite the master table. Without ``key_dir`` the address key job runs
    first."""
    t = Tables(spark, base_dir)
    out = _out(spark, out_dir, "customer_master")
    if key_dir is None:
        key_dir = os.path.join(out, "address_keys")
        address_key_incremental_job(spark, base_dir, key_dir)
    keys = _read(spark, os.path.join(key_dir, "keys"))
    lines = M.active_lines(t.subscribers)
    billing = M.billing_contacts(t.subscribers)
    preferred = M.preferred_address(lines, billing, M.customer_addresses(t.subscribers),
                                    M.latest_location(t.home_profiles))
    master = M.customer_master(lines, billing, M.contact_columns(M.line_contacts(t.subscribers)),
                               M.device_identity(t.subscribers), preferred, keys)
    path = os.path.join(out, "customer_master")
    write_snapshot(master, path)
    return _read(spark, path)
