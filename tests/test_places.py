"""The keyword classifier equals a plain re-implementation of its rules over
the cells and category dictionary."""

from pyspark.sql import functions as F

from linescope.operators import places as PL
from linescope.plans import places
from linescope.plans.common import Tables


def brute_force(cells, categories, deny=()):
    pois = [c for c in categories if c["kind"] == "POI"]

    def words(row, column):
        return [w for w in (row[column] or "").split("|") if w not in ("", "NA")]

    out = set()
    for cell in cells:
        name = cell["name"] or ""
        if "(지)" in cell["label"] or any(d in name for d in deny):
            continue
        for tier, column in PL.KEYWORD_TIERS:
            lexicon = sorted({w for row in pois for w in words(row, column)}, key=lambda w: (-len(w), w))
            hits = [(start, pos, w) for pos, w in enumerate(lexicon)
                    for start in range(len(name)) if name.startswith(w, start)]
            if hits:
                word = min(hits)[2]
                out |= {(cell["site_id"], cell["sector_id"], row["category_id"], tier, word)
                        for row in pois if word in words(row, column)}
                break
    return out


def test_keyword_classifier_matches_brute_force(spark, sf_mid):
    t = Tables(spark, sf_mid)
    cleaned = PL.clean_cells(t.cells)
    claimed = cleaned.select("site_id", "sector_id").where("false")
    got = {tuple(r) for r in PL.classify_by_keyword(cleaned, claimed, t.categories).collect()}
    want = brute_force([r.asDict() for r in cleaned.collect()], [r.asDict() for r in t.categories.collect()])
    assert got == want and len(got) > 0
    # A word that some classified cell holds vetoes every cell with it.
    names = {(r.site_id, r.sector_id): r.name for r in cleaned.collect()}
    word = names[min(got)[:2]][:2]
    deny = spark.createDataFrame([(word,)], "word string")
    got = {tuple(r) for r in PL.classify_by_keyword(cleaned, claimed, t.categories, deny_words=deny).collect()}
    less = brute_force([r.asDict() for r in cleaned.collect()], [r.asDict() for r in t.categories.collect()], [word])
    assert got == less and len(less) < len(want)


def _rows(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def test_building_and_area_matches_end_to_end(spark):
    from linescope.plans.places import Catalogue
    from linescope.sources import schemas
    region = dict(province="가도", district="나시", neighbourhood="다동")
    # Made-up map data: two buildings, each with one cell and POIs.
    cells = [dict(site_id="0000A001", sector_id="01", label="BR_가나타워(인)", radio="4g", lat=37.0, lon=127.0,
                  block_code="1", district_id="11", neighbourhood_id="1111", station_ids=[], building_id=1, **region),
             dict(site_id="0000A002", sector_id="01", label="마바공원 입구", radio="5g", lat=37.1, lon=127.1,
                  block_code="1", district_id="11", neighbourhood_id="1111", station_ids=[], building_id=2, **region)]
    poi = dict(name_2="", aliases=[], area_code="1", postcode="1", province_code="11", district_code="22",
               neighbourhood_code="33", village_code="00", class_1=1, class_2=1, class_3=1, class_4=1, lat=37.0,
               lon=127.0, **region)
    pois = [dict(poi, poi_id="0000000001", name="가나타워", building_id=1, category_entries=["ABCD상업:건물:오피스:빌딩:1"]),
            dict(poi, poi_id="0000000002", name="사아상가", building_id=1, category_entries=["ABCD상업:건물:오피스:빌딩:1"]),
            dict(poi, poi_id="0000000003", name="마바공원", building_id=2, category_entries=["ABCD여가:공원:도시:근린:1"])]
    cat = dict(kind="POI", brand_words="NA", category_words="NA", weak_words="NA", landmark_words="NA",
               mapping_type="LP", apartment_flag=0)
    categories = [dict(cat, category_id="C00000000000001", level_1="상업", level_2="건물", level_3="오피스",
                       level_4="빌딩", poi_path="상업:건물:오피스:빌딩", profile_id="LOC0101", building_flag=1, area_flag=0),
                  dict(cat, category_id="C00000000000002", level_1="여가", level_2="공원", level_3="도시",
                       level_4="근린", poi_path="여가:공원:도시:근린", profile_id="LOC0201", building_flag=0, area_flag=1)]
    c = Catalogue(_rows(spark, schemas.POIS, pois), _rows(spark, schemas.CELLS, cells),
                  _rows(spark, schemas.ACCESS_POINTS, []), _rows(spark, schemas.CATEGORIES, categories))
    buildings = {(r.site_id, r.poi_id, r.category_id) for r in c.buildings.collect()}
    areas = {(r.site_id, r.poi_id, r.category_id) for r in c.areas.collect()}
    assert buildings == {("0000A001", "0000000001", "C00000000000001")}
    assert areas == {("0000A002", "0000000003", "C00000000000002")}
    places = {(r.site_id, r.place_id) for r in c.cell_places.collect()}
    assert ("0000A001", "C00000000000001" + "11" + "22" + "33" + "00" + "TM" + "000000000001") in places


def test_indoor_cells_find_places_of_their_own_building(spark, sf_small):
    t = Tables(spark, sf_small)
    found = places.map_indoor_cells_to_places(spark, sf_small).cache()
    assert found.count() == found.select("site_id", "sector_id").distinct().count()
    assert {r.match_type for r in found.select("match_type").distinct().collect()} >= {"apartment", "building", "area"}
    matched = found.where("match_type IN ('apartment', 'building', 'area')")
    homes = t.indoor_cells.select("site_id", "sector_id", "building_id").distinct()
    pois = t.pois.select(F.col("poi_id").alias("poi"), F.col("building_id").alias("home")).distinct()
    near = (matched.join(homes, ["site_id", "sector_id"]).join(pois, F.substring("place_id", -10, 10) == F.col("poi"))
            .where("home = building_id").select("site_id", "sector_id").distinct())
    assert near.count() == matched.count() > 0


def test_shared_texts_give_the_scores_of_all_pairs_that_have_any(spark, sf_small):
    c = places.Catalogue.of(spark, sf_small, indoor=True)
    scored = c.evidence.select(*PL.PAIR_KEY, *PL.keyword_scores(), *PL.bigram_scores())
    columns = [*PL.PAIR_KEY, "hits", "exact_num", "exact_ratio", "partial_num", "keywords_hit"]
    want = scored.where("exact_num > 0 OR partial_num > 0").select(*columns).collect()
    got = c.matched.withColumn("hits", F.when(F.size("hits") > 0, F.col("hits"))).select(*columns).collect()
    assert sorted(map(str, got)) == sorted(map(str, want)) and len(want) > 0


def test_buildings_are_the_best_ranked_pairs_of_free_cells(spark, sf_small):
    t, c = Tables(spark, sf_small), places.Catalogue.of(spark, sf_small, indoor=True)
    scored = c.evidence.select(*PL.PAIR_KEY, *PL.keyword_scores(), *PL.bigram_scores()).collect()
    flags = {(r.poi_id, r.category_id): r.building_flag for r in c.enriched.collect()}
    categories = [r.asDict() for r in t.categories.where("kind = 'POI'").collect()]
    level_3 = {r["category_id"]: r["level_3"] for r in categories}
    words = {w for r in categories for _, column in PL.KEYWORD_TIERS for w in (r[column] or "").split("|")} - {"", "NA"}
    own = {}
    for r in t.pois.collect():
        own.setdefault(r.poi_id, set()).update({r.name, r.name_2, r.name_3, r.name_4})
    taken = {(r.site_id, r.sector_id) for df in (c.apartments, c.fallback) for r in df.collect()}
    taken |= {(r.site_id, r.sector_id) for r in c.cells.collect() if any(w in (r.name or "") for w in words)}
    best = {}
    for r in scored:
        rank = (not own[r.poi_id] & set(r.hits or []), -(r.exact_num or 0), -(r.exact_ratio or 0), -(r.partial_num or 0),
                -(r.keywords_hit or 0), r.poi_id, r.category_id is None, r.category_id or "")
        best[r.site_id, r.sector_id] = min(best.get((r.site_id, r.sector_id), (rank, r)), (rank, r), key=lambda x: x[0])
    want = {(*cell, r.poi_id, r.category_id) for cell, (_, r) in best.items()
            if cell not in taken and flags[r.poi_id, r.category_id] == 1 and r.exact_num
            and level_3.get(r.category_id) not in (None, PL.CAR_PARK_LEVEL_3)}
    assert {tuple(r) for r in places.match_buildings(spark, sf_small).collect()} == want and len(want) > 0
