"""Explicit schemas of the input tables, so jobs never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, DT = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.DateType()
TS = T.TimestampNTZType()
ARR = T.ArrayType(T.StringType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


PINGS = _schema(("subscriber_id", L), ("dt", DT), ("second", I), ("site_id", S), ("sector_id", S),
                ("radio", S), ("received_at", TS))

ROUTES = _schema(("route_id", L), ("subscriber_id", L), ("dt", DT), ("dest_poi_id", S),
                 ("requested_at", TS), ("arrives_at", TS))

PAYMENTS = _schema(("payment_id", L), ("feed", S), ("subscriber_id", L), ("phone", S), ("pay_date", S),
                   ("pay_time", S), ("store_type", S), ("store_code", S), ("store_name", S), ("merchant", S),
                   ("org_id", S), ("product_id", S), ("amount", S), ("status", S), ("cancel_code", S))

_HOME_GROUPS = ("wd_home", "we_home", "wd_work")
HOME_PROFILES = _schema(
    ("subscriber_id", L), ("dt", DT),
    *[f for g in _HOME_GROUPS for f in ((f"{g}_lat", D), (f"{g}_lon", D), (f"{g}_code", S),
                                        (f"{g}_name", S), (f"{g}_seconds", I))],
    ("wd_night_code", S), ("wd_night_name", S), ("wd_night_seconds", I))

SUBSCRIBERS = _schema(("subscriber_id", L), ("customer_id", L), ("account_id", L), ("contract_id", L),
                      ("phone", S), ("service_type", S), ("status", S), ("company_class", S),
                      ("start_date", S), ("bill_type", S), ("email", S), ("billing_address_id", L),
                      ("signup_address_id", L), ("other_address_id", L), ("device_model", S),
                      ("device_serial", S), ("device_mac", S), ("packets", L), ("lte_packets", L),
                      ("web_packets", L), ("voice_seconds", L), ("usage_month", S))

ANNIVERSARIES = _schema(("customer_id", L), ("kind", S), ("anniversary_date", S), ("calendar", S))

ACCOUNTS = _schema(("account_id", L), ("subscriber_id", L))

RELATIONS = _schema(("relation_id", L), ("source", S), ("subscriber_id", L), ("account_id", L),
                    ("relation_code", S), ("agent_code", S), ("card_number", S))

ADDRESSES = _schema(("address_id", L), ("customer_id", L), ("base", S), ("detail", S), ("updated_at", TS))

# Parts of addresses as an outside address service reads them; NULL throughout if it could not.
RESOLVED_PARTS = _schema(("address_id", L), *[(name, S) for name in (
    "legal_area_code", "road_code", "basement_flag", "number", "sub_number", "block", "floor", "unit")])

CELLS = _schema(("site_id", S), ("sector_id", S), ("label", S), ("radio", S), ("lat", D), ("lon", D),
                ("block_code", S), ("province", S), ("district_id", S), ("district", S),
                ("neighbourhood_id", S), ("neighbourhood", S), ("station_ids", ARR), ("building_id", L))

POIS = _schema(("poi_id", S), ("name", S), ("name_2", S), ("name_3", S), ("name_4", S), ("aliases", ARR),
               ("lat", D), ("lon", D), ("area_code", S), ("postcode", S), ("province_code", S),
               ("district_code", S), ("neighbourhood_code", S), ("village_code", S), ("province", S),
               ("district", S), ("neighbourhood", S), ("class_1", I), ("class_2", I), ("class_3", I),
               ("class_4", I), ("category_entries", ARR), ("building_id", L), ("station_line", S),
               ("basement_flag", I))

ACCESS_POINTS = _schema(("mac", S), ("name", S), ("category_1", S), ("category_2", S), ("lat", D), ("lon", D))

CATEGORIES = _schema(("category_id", S), ("kind", S), ("level_1", S), ("level_2", S), ("level_3", S),
                     ("level_4", S), ("poi_path", S), ("wifi_path", S), ("brand_words", S),
                     ("category_words", S), ("weak_words", S), ("landmark_words", S), ("profile_id", S),
                     ("mapping_type", S), ("apartment_flag", I), ("building_flag", I), ("area_flag", I))

BUILDINGS = _schema(("legal_area_code", S), ("province", S), ("city_district", S), ("legal_neighbourhood", S),
                    ("village", S), ("mountain_flag", S), ("lot", I), ("sub_lot", I), ("road_code", S),
                    ("road", S), ("basement_flag", S), ("number", I), ("sub_number", I), ("name", S),
                    ("block_name", S), ("building_id", S), ("neighbourhood_seq", S), ("admin_code", S),
                    ("admin_neighbourhood", S))

TABLES = {
    "pings": PINGS, "routes": ROUTES, "payments": PAYMENTS, "home_profiles": HOME_PROFILES,
    "subscribers": SUBSCRIBERS, "anniversaries": ANNIVERSARIES, "addresses": ADDRESSES, "cells": CELLS, "indoor_cells": CELLS,
    "pois": POIS, "access_points": ACCESS_POINTS, "categories": CATEGORIES, "buildings": BUILDINGS,
    "accounts": ACCOUNTS, "relations": RELATIONS, "resolved_parts": RESOLVED_PARTS,
}


def all_text(schema: T.StructType) -> T.StructType:
    """The same column names, every one as text: the shape of a raw extract."""
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
