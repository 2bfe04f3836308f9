"""Address resolution on small hand-built addresses and registry rows."""

import datetime as dt

from linescope.operators import addresses as AD
from linescope.sources import schemas

T0 = dt.datetime(2026, 1, 1)


def addresses(spark, rows):
    return spark.createDataFrame([(i, 1, base, detail, T0) for i, base, detail in rows], schemas.ADDRESSES)


def test_units_from_detail(spark):
    rows = [(1, "x", "204동 2001호"), (2, "x", "3층"), (3, "x", "12345호"), (4, "x", None), (5, "x", ""),
            (6, "x", "111-2174"), (7, "x", "204동"), (8, "x", "아파트 12345678호"), (9, "x", "3층 302")]
    got = {r.address_id: (r.floor, r.unit) for r in AD.resolve_units(addresses(spark, rows)).collect()}
    assert got == {1: (20, 2001), 2: (3, 0), 3: (123, 12345), 4: (0, 0), 5: (0, 0), 6: (21, 2174), 7: (0, 0),
                   8: (0, 0), 9: (3, 302)}


def building_rows(spark):
    # Made-up registry rows: one complex of two blocks and one plain building.
    fields = schemas.BUILDINGS.fieldNames()
    base = dict(legal_area_code="1111010100", province="가나특별시", city_district="다라구",
                legal_neighbourhood="마바동", village="", mountain_flag="0", lot=120, sub_lot=3,
                road_code="111104100001", road="사아로", basement_flag="0", number=45, sub_number=0,
                name="자차아파트", building_id="B1", neighbourhood_seq="01", admin_code="1111051000",
                admin_neighbourhood="마바1동")
    rows = [dict(base, block_name="101동", building_id="B1"), dict(base, block_name="102동", building_id="B2"),
            dict(base, lot=7, sub_lot=0, number=9, road="카타길", block_name="", building_id="B3")]
    return spark.createDataFrame([tuple(r[f] for f in fields) for r in rows], schemas.BUILDINGS)


def resolve(spark, rows):
    adr = addresses(spark, rows)
    b = building_rows(spark)
    resolved = AD.resolve_buildings(adr, AD.standardize_addresses(adr), AD.build_gazetteer(b))
    return AD.address_keys(resolved, AD.resolve_units(adr), b)


def test_four_spellings_of_one_unit_give_one_key(spark):
    # Made-up addresses of one unit in the made-up registry, written four ways.
    rows = [(1, "가나특별시 다라구 사아로 45", "102동 1503호"),
            (2, "가나 다라구 마바동 사아로 45", "102동 1503호"),
            (3, "다라구 마바동 120-3번지", "102동 1503호"),
            (4, " 가나특별시,  다라구 마바1동 120-3 (자차아파트)", "102-1503")]
    got = {r.address_id: (r.building_id, r.address_key, r.status) for r in resolve(spark, rows).collect()}
    keys = {v[1] for v in got.values()}
    assert {v[0] for v in got.values()} == {"B2"} and len(keys) == 1
    (key,) = keys
    assert len(key) == 49 and key.isdigit() and key.startswith("11111010100")
    assert key[-20:] == "00000102" + "00000015" + "1503"  # block, floor, unit


def test_everyday_spellings_find_the_building(spark):
    # Made-up registry rows: two buildings of one city's districts, and a namesake town elsewhere.
    fields = schemas.BUILDINGS.fieldNames()
    base = dict(building_rows(spark).first().asDict(), province="가나다도", city_district="라마시 바사구", road="나무로",
                legal_neighbourhood="아자동", admin_neighbourhood="아자1동", number=12, sub_number=0, lot=5, sub_lot=0,
                block_name="", building_id="C1")
    rows = [base, dict(base, city_district="바사구", number=14, building_id="C2"),
            dict(base, city_district="라마시 차카구", number=16, building_id="C3"),
            dict(base, province="타파특별시", city_district="바사구", number=18, building_id="C4"),
            dict(base, province="타파특별시", city_district="바사구", number=14, building_id="C5")]
    b = spark.createDataFrame([tuple(r[f] for f in fields) for r in rows], schemas.BUILDINGS)
    # Made-up addresses: spellings of one building, then ones that must stay apart.
    spellings = ["가나다도 라마시 바사구 나무로 12", "라마시 나무로 12", "가다 라마시 나무로 12", "가나 바사구 나무로 12",
                 "가나다도 라마시 바사구 나무로 12 한빛타워", "가나다도 라마시 옛이름 나무로 12", "가나다도 라마시 나무로12",
                 "가나다도 바사구 아자동 나무로 12 101동", "라마시 바사구 아자2동 나무로 12"]
    others = {"하하시 나무로 12": None, "타파특별시 라마시 나무로 12": None, "라마시 차카구 나무로 12": None,
              "라마시 나무로 16": "C3", "가나다도 라마시 바사구 나무로 14": "C2", "바사구 나무로 14": None,
              "타파 바사구 나무로 14": "C5", "나무로 12": None}
    adr = addresses(spark, [(i, text, None) for i, text in enumerate([*spellings, *others])])
    resolved = AD.resolve_buildings(adr, AD.standardize_addresses(adr), AD.build_gazetteer(b))
    got = {r.base: r.building_id for r in resolved.collect()}
    assert got == dict.fromkeys(spellings, "C1") | others


def test_ambiguous_or_unknown_addresses_stay_unmatched(spark):
    # Made-up addresses against the made-up registry.
    rows = [(1, "가나특별시 다라구 사아로 45", "15층"),  # two named blocks, none given
            (2, "가나특별시 다라구 없는로 1", "1호"),
            (3, "가나특별시 다라구 카타길 9", ""),  # the only, unnamed block
            (4, "주소 아님", None)]
    got = {r.address_id: (r.building_id, r.address_key, r.status) for r in resolve(spark, rows).collect()}
    assert got[1] == (None, AD.PLACEHOLDER_KEY, "unmatched")
    assert got[2][2] == "unmatched" and got[4][2] == "unmatched"
    assert got[3][0] == "B3"


def test_external_parts_key_the_rejects(spark):
    # Made-up first-pass rejects and externally resolved parts.
    keys = spark.createDataFrame([(1, None, 0, 0, AD.PLACEHOLDER_KEY, "unmatched"),
                                  (2, None, 0, 0, AD.PLACEHOLDER_KEY, "unmatched"),
                                  (3, None, 0, 0, AD.PLACEHOLDER_KEY, "unmatched")],
                                 "address_id bigint, building_id string, floor bigint, unit bigint, "
                                 "address_key string, status string")
    ext = spark.createDataFrame([(1, "1111010100", "111104100001", "0", "45", "0", "102동", "x", "1503"),
                                 (2, "1111010100", None, None, None, None, None, None, None)],
                                "address_id bigint, legal_area_code string, road_code string, basement_flag string, "
                                "number string, sub_number string, block string, floor string, unit string")
    got = {r.address_id: (r.address_key, r.status) for r in AD.merge_external_resolutions(keys, ext).collect()}
    assert got[1][1] == "external" and got[1][0] == "1" + "1111010100" + "4100001" + "0" + "00045" + "00000" \
        + "00000102" + "00000015" + "1503"
    assert got[2] == (AD.PLACEHOLDER_KEY, "malformed")
    assert got[3] == (AD.PLACEHOLDER_KEY, "unmatched")
    report = {r.status: r.addresses for r in AD.resolution_report(AD.merge_external_resolutions(keys, ext)).collect()}
    assert report == {"matched": 0, "external": 1, "malformed": 1, "unmatched": 1}


def test_hand_tried_address_shapes(spark):
    fields = schemas.BUILDINGS.fieldNames()
    base = dict(legal_area_code="1111010100", province="가나특별시", city_district="다라구",
                legal_neighbourhood="마바동", village="", mountain_flag="0", lot=300, sub_lot=0,
                road_code="111104100002", road="하나로", basement_flag="0", number=12, sub_number=3,
                name="하나빌딩", block_name="", building_id="B4", neighbourhood_seq="01", admin_code="1111051000",
                admin_neighbourhood="마바1동")
    # Made-up registry rows: a building with a sub-number and one in a two-word city and district.
    extra = [base, dict(base, city_district="갑시 을구", legal_neighbourhood="병동", admin_neighbourhood="병동",
                        lot=77, road="정로", number=5, sub_number=0, building_id="B5")]
    b = building_rows(spark).unionByName(
        spark.createDataFrame([tuple(r[f] for f in fields) for r in extra], schemas.BUILDINGS))
    # Made-up addresses in the five shapes.
    adr = addresses(spark, [(1, "가나특별시 다라구 하나로 12-3", "5층"),
                            (2, "가나특별시 갑시 을구 병동 77", "1203호"),
                            (3, "가나 다라구 마바동 7번지 (자차빌라)", ""),
                            (4, "가나특별시 다라구 마바1동 120-3", "102동 B01호"),
                            (5, "다라구 마바동 120-3", "101동 1502호")])
    resolved = AD.resolve_buildings(adr, AD.standardize_addresses(adr), AD.build_gazetteer(b))
    keys = {r.address_id: (r.building_id, r.floor, r.unit)
            for r in AD.address_keys(resolved, AD.resolve_units(adr), b).collect()}
    assert keys == {1: ("B4", 5, 0), 2: ("B5", 12, 1203), 3: ("B3", 0, 0), 4: ("B2", 0, 0), 5: ("B1", 15, 1502)}
