"""Place catalogue: resolve cells, Wi-Fi access points and map POIs to
canonical places.

The flow: POIs are consolidated and their primary categories mapped to
canonical categories; cells are cleaned, tagged and split into bigrams; cells
and POIs that share a building are paired and scored by keyword and bigram
evidence; a cascade of matchers (apartments, fallback apartments, keyword
tiers, buildings, areas, subway stations) assigns places; and the three maps
are published as one catalogue.

All text matching is literal (keywords are never used as patterns) and
NULL-safe; blank keywords are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linescope.functions import pad_left, sorted_set, word_list

SUBWAY_TAG = "(지)"
# Label tags of each kind, as they appear in raw cell labels.
TRANSIT_TAGS = ["(지)", "(철)", "(철2)", "(철K)", "(철K2)"]
APARTMENT_TAGS = ["(아)"]
PARKING_TAGS = ["(주)"]
BUILDING_TAGS = ["(인)"]
LABEL_PREFIXES = ["BR_", "PR_"]
BRANCH_SUFFIX = "점"  # suffix of branch names, e.g. "강남점"
OTHER_APARTMENT_CATEGORY = "N02040200010000"
CAR_PARK_LEVEL_3 = "주차장"
POI_PLACE_MARK = "TM"
CELL_PLACE_MARK = "00CE"
WIFI_PLACE_MARK = "TW"
WIFI_AREA_ZEROS = "0000000000"

# Keyword tiers in priority order, with the crosswalk column listing their words.
KEYWORD_TIERS = [("brand", "brand_words"), ("category", "category_words"), ("weak", "weak_words"),
                 ("landmark", "landmark_words")]

GROUP_COLS = ["poi_id", "name", "province_code", "district_code", "neighbourhood_code", "village_code",
              "class_1", "class_2", "class_3", "class_4"]
POI_KEY = ["poi_id", "province_code", "district_code", "neighbourhood_code", "village_code"]
LEVELS = ["level_1", "level_2", "level_3", "level_4"]


# ---------------------------------------------------------------- POIs

def _keywords_of_row() -> Column:
    """Keyword pieces of one raw POI row: names and aliases joined with '_',
    brackets and commas blanked, split on '_', trimmed, blanks dropped."""
    joined = F.concat_ws("_", "name", "name_2", "name_3", "name_4", F.coalesce("aliases", F.array()))
    blanked = F.regexp_replace(joined, r"[()\[\]{},]", " ")
    return F.filter(F.transform(F.split(blanked, "_"), lambda p: F.trim(p)), lambda p: p != "")


def consolidate_pois(pois: DataFrame) -> DataFrame:
    """One row per POI group (id, name, region codes and classes agree):
    plain average coordinates and the sorted keyword set of all its rows."""
    return (pois.groupBy(*GROUP_COLS)
            .agg(F.max("province").alias("province"), F.max("district").alias("district"),
                 F.max("neighbourhood").alias("neighbourhood"),
                 F.avg("lat").alias("lat"), F.avg("lon").alias("lon"),
                 sorted_set(F.flatten(F.collect_list(_keywords_of_row()))).alias("keywords"),
                 sorted_set(F.flatten(F.collect_list(F.coalesce("category_entries", F.array()))))
                 .alias("category_entries"),
                 F.max("building_id").alias("building_id"), F.max("station_line").alias("station_line"),
                 F.max("basement_flag").alias("basement_flag"))
            .select("poi_id", "name", "province_code", "district_code", "neighbourhood_code", "village_code",
                    "province", "district", "neighbourhood", "class_1", "class_2", "class_3", "class_4",
                    "lat", "lon", "keywords", "category_entries", "building_id", "station_line", "basement_flag"))


def primary_entries(consolidated: DataFrame) -> DataFrame:
    """Every consolidated column plus level_1..level_4 of each primary entry
    (ending ':1'); a POI without one keeps a row with NULL levels."""
    primaries = F.array_distinct(F.filter("category_entries", lambda e: e.endswith(":1")))
    exploded = consolidated.withColumn("_entry", F.explode_outer(primaries))
    body = F.expr("substring(_entry, 5, greatest(length(_entry) - 6, 0))")
    parts = F.split(body, ":")
    return exploded.select("*", *[F.when(F.col("_entry").isNotNull(), F.get(parts, i)).alias(LEVELS[i])
                                  for i in range(4)]).drop("_entry")


def primary_category(consolidated: DataFrame) -> DataFrame:
    """POI key and the four levels of each primary category entry."""
    return primary_entries(consolidated).select(*POI_KEY, *LEVELS).distinct()


def _path(cols) -> Column:
    """Colon-joined path; NULL if any level is NULL."""
    out = F.col(cols[0])
    for c in cols[1:]:
        out = F.concat(out, F.lit(":"), F.col(c))
    return out


def poi_categories(categories: DataFrame) -> DataFrame:
    return categories.where(F.col("kind") == "POI")


def map_pois_to_places(primary: DataFrame, categories: DataFrame) -> DataFrame:
    """POI x canonical category with its 39-character place id."""
    cats = poi_categories(categories).select("category_id", F.col("poi_path").alias("_path"))
    joined = primary.withColumn("_path", _path(LEVELS)).join(cats, "_path", "inner")
    place = F.concat("category_id", "province_code", "district_code", "neighbourhood_code", "village_code",
                     F.lit(POI_PLACE_MARK), pad_left("poi_id", 12))
    return joined.select("poi_id", "category_id", place.alias("place_id")).distinct()


def distinctive_keywords(consolidated: DataFrame, branch_suffix: str = BRANCH_SUFFIX) -> DataFrame:
    """Keywords less the stop forms of the POI's own region names (each name
    whole and without its last character; each as is, without digits, and with
    the branch suffix). Order and numeric keywords are kept."""
    names = F.filter(F.array("province", "district", "neighbourhood"), lambda n: n.isNotNull())
    bases = F.flatten(F.transform(names, lambda n: F.array(
        n, F.substring(n, F.lit(1), F.greatest(F.length(n) - 1, F.lit(0))))))
    forms = F.flatten(F.transform(bases, lambda b: F.array(b, F.regexp_replace(b, "[0-9]", ""),
                                                            F.concat(b, F.lit(branch_suffix)))))
    kept = F.filter("keywords", lambda k: ~F.array_contains(forms, k))
    return consolidated.select(*POI_KEY, kept.alias("keywords"))


def enrich_building_pois(consolidated: DataFrame, categories: DataFrame, branch_suffix: str = BRANCH_SUFFIX
                         ) -> DataFrame:
    """POIs inside buildings with the apartment, building and area flags of
    their primary category and their distinctive keywords."""
    entries = primary_entries(consolidated).where(F.col("building_id").isNotNull())
    cats = poi_categories(categories).select(F.col("poi_path").alias("_path"), "category_id", "apartment_flag",
                                             "building_flag", "area_flag")
    flagged = entries.withColumn("_path", _path(LEVELS)).join(cats, "_path", "left")
    kw = distinctive_keywords(consolidated, branch_suffix).withColumnRenamed("keywords", "_dk")
    with_kw = flagged.join(kw, POI_KEY, "left")
    return with_kw.select("poi_id", "building_id", "category_id", "apartment_flag", "building_flag", "area_flag",
                          F.col("_dk").alias("keywords"),
                          F.array_join(F.col("_dk"), "_").alias("keyword_text")).distinct()


# ---------------------------------------------------------------- cells

def _tags_among(tags: Column, wanted: list[str]) -> Column:
    hit = F.array_sort(F.array_intersect(tags, F.array(*[F.lit(t) for t in wanted])))
    return F.when(F.size(hit) > 0, F.array_join(hit, " "))


def clean_cells(cells: DataFrame) -> DataFrame:
    """One row per cell: the label cleaned into a name, its bracket tags, and
    the transit, apartment, parking and in-building tags picked out."""
    cells = cells.dropDuplicates(["site_id", "sector_id"])
    groups = r"\([^)]*\)|\[[^\]]*\]"
    name = F.regexp_replace("label", groups, "")
    for prefix in LABEL_PREFIXES:
        name = F.replace(name, F.lit(prefix), F.lit(""))
    name = F.replace(name, F.lit(" "), F.lit(""))
    tags = sorted_set(F.regexp_extract_all("label", F.lit(f"({groups})"), 1))
    return cells.select(
        "site_id", "sector_id", name.alias("name"), tags.alias("tags"),
        _tags_among(tags, TRANSIT_TAGS).alias("transit_tags"), _tags_among(tags, APARTMENT_TAGS).alias("apartment_tag"),
        _tags_among(tags, PARKING_TAGS).alias("parking_tag"), _tags_among(tags, BUILDING_TAGS).alias("building_tag"),
        "province", "district", "neighbourhood", "building_id", "station_ids", "lat", "lon",
        "neighbourhood_id", "label")


def _bigrams(text: Column) -> Column:
    """All two-character substrings (code points); empty for shorter text or NULL."""
    n = F.coalesce(F.length(text), F.lit(0))
    return F.when(n >= 2, F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.substring(text, i, 2))) \
        .otherwise(F.array().cast("array<string>"))


def name_bigrams(cleaned: DataFrame) -> DataFrame:
    """Bigrams of the cell name that are not bigrams of its own region names
    and hold only letters and digits; NULL if none remain."""
    region = F.array_union(F.array_union(_bigrams(F.col("province")), _bigrams(F.col("district"))),
                           _bigrams(F.col("neighbourhood")))
    kept = F.filter(F.array_except(_bigrams(F.col("name")), region),
                    lambda b: b.rlike(r"^[\p{L}\p{Nd}]{2}$"))
    grams = F.array_sort(F.array_distinct(kept))
    return cleaned.select("site_id", "sector_id", F.when(F.size(grams) > 0, grams).alias("bigrams"))


def link_cells_to_buildings(cleaned: DataFrame, bigrams: DataFrame) -> DataFrame:
    """Cells with a building, carrying name, tags and bigrams."""
    return (cleaned.where(F.col("building_id").isNotNull())
            .select("site_id", "sector_id", "building_id", "name", "transit_tags", "apartment_tag")
            .join(bigrams, ["site_id", "sector_id"], "left"))


def stations(consolidated: DataFrame) -> DataFrame:
    """Subway stations: one row per POI with a line."""
    return (consolidated.where(F.col("station_line").isNotNull()).groupBy("poi_id")
            .agg(F.avg("lat").alias("s_lat"), F.avg("lon").alias("s_lon"),
                 F.max("station_line").alias("station_line"), F.max("basement_flag").alias("basement_flag"),
                 F.max("province").alias("station_city")))


def nearest_station(cleaned: DataFrame, consolidated: DataFrame) -> DataFrame:
    """For each cell the closest linked station (squared degrees, then id);
    only afterwards are subway-tagged cells at surface stations kept.

    The choice is an aggregate of (distance, id) structs per cell, so partial
    minima combine before any shuffle."""
    cand = (cleaned.select("site_id", "sector_id", "lat", "lon", "transit_tags",
                           F.explode("station_ids").alias("poi_id"))
            .join(stations(consolidated), "poi_id"))
    d2 = F.pow(F.col("lat") - F.col("s_lat"), 2) + F.pow(F.col("lon") - F.col("s_lon"), 2)
    best = (cand.groupBy("site_id", "sector_id")
            .agg(F.min(F.struct(d2.alias("d2"), F.col("poi_id"), F.col("station_line"), F.col("basement_flag"),
                                F.col("station_city"))).alias("b"),
                 F.max("transit_tags").alias("transit_tags")))
    kept = best.where(F.coalesce(F.col("transit_tags").contains(SUBWAY_TAG), F.lit(False))
                      & (F.col("b.basement_flag") == 0))
    return kept.select("site_id", "sector_id", F.col("b.poi_id").alias("station_id"),
                       F.col("b.station_line").alias("station_line"), (F.sqrt("b.d2") * 100000).alias("dist"),
                       F.col("b.station_city").alias("station_city"))


def subway_line_categories(consolidated: DataFrame, poi_places: DataFrame) -> DataFrame:
    """(city, line, category_id) of subway lines, taken from the categories the
    station POIs themselves map to."""
    st = consolidated.where(F.col("station_line").isNotNull()).select(
        "poi_id", F.col("province").alias("city"), F.col("station_line").alias("line"))
    return st.join(poi_places.select("poi_id", "category_id"), "poi_id").select("city", "line", "category_id").distinct()


def categorize_subway_cells(station_cells: DataFrame, lines: DataFrame) -> DataFrame:
    """Subway cells get the category of their station's city and line."""
    return (station_cells.join(lines, (station_cells.station_city == lines.city)
                               & (station_cells.station_line == lines.line))
            .select("site_id", "sector_id", "category_id").distinct())


# ---------------------------------------------------------------- pairing and scoring

def candidate_pairs(enriched: DataFrame, linked: DataFrame) -> DataFrame:
    """Every in-building POI with every non-subway cell of the same building.
    The building is the blocking key; adaptive execution splits skewed blocks."""
    cells = linked.where(~F.coalesce(F.col("transit_tags").contains(SUBWAY_TAG), F.lit(False)))
    return (cells.select("site_id", "sector_id", "building_id")
            .join(enriched.select("poi_id", "category_id", "building_id"), "building_id")
            .select("site_id", "sector_id", "poi_id", "category_id", "building_id").distinct())


def pair_evidence(pairs: DataFrame, linked: DataFrame, keywords: DataFrame) -> DataFrame:
    """Pairs with the cell's name and bigrams and the POI's distinctive keywords."""
    kw = keywords.groupBy("poi_id").agg(sorted_set(F.flatten(F.collect_list("keywords"))).alias("keywords"))
    return (pairs.join(linked.select("site_id", "sector_id", "name", "bigrams"), ["site_id", "sector_id"], "left")
            .join(kw, "poi_id", "left"))


def keyword_scores() -> list[Column]:
    words = F.array_distinct(F.filter("keywords", lambda k: k != ""))
    hits = F.array_sort(F.filter(words, lambda k: F.col("name").contains(k)))
    some = F.col("name").isNotNull() & F.col("keywords").isNotNull() & (F.size(hits) > 0)
    return [F.when(some, hits).alias("hits"), F.when(some, F.size(hits)).alias("exact_num"),
            F.when(some, F.size(hits) / F.size(words)).alias("exact_ratio"),
            F.when(some, F.get(hits, 0)).alias("name_matched")]


def bigram_scores() -> list[Column]:
    words = F.array_distinct(F.filter("keywords", lambda k: k != ""))
    grams = F.col("bigrams")
    hits = F.array_sort(F.array_distinct(F.filter(grams, lambda b: F.exists(words, lambda k: k.contains(b)))))
    words_hit = F.size(F.filter(words, lambda k: F.exists(grams, lambda b: k.contains(b))))
    some = grams.isNotNull() & F.col("keywords").isNotNull() & (F.size(hits) > 0)
    return [F.when(some, hits).alias("partial_hits"), F.when(some, F.size(hits)).alias("partial_num"),
            F.when(some, F.size(hits) / F.size(F.array_distinct(grams))).alias("partial_ratio"),
            F.when(some, words_hit).alias("keywords_hit")]


PAIR_KEY = ["site_id", "sector_id", "poi_id", "category_id"]


def score_keywords(evidence: DataFrame) -> DataFrame:
    return evidence.select(*PAIR_KEY, *keyword_scores())


def score_bigrams(evidence: DataFrame) -> DataFrame:
    return evidence.select(*PAIR_KEY, *bigram_scores())


def matched_texts(enriched: DataFrame, linked: DataFrame, keywords: DataFrame) -> DataFrame:
    """Both scores of the pairs that share any text, which are all that a matcher can take.

    The keywords of each building's POIs form an index: by their first characters for
    whole keywords, by their bigrams for parts. Names of the building's non-subway cells
    are looked up in it, so a cell and a POI without a common word never meet."""
    cells = linked.where(~F.coalesce(F.col("transit_tags").contains(SUBWAY_TAG), F.lit(False)))
    cells = cells.select("site_id", "sector_id", "building_id", "name", "bigrams")
    words = keywords.groupBy("poi_id").agg(
        F.filter(sorted_set(F.flatten(F.collect_list("keywords"))), lambda k: k != "").alias("words"))
    pois = enriched.select("poi_id", "building_id").distinct().join(words, "poi_id")
    index = pois.select("building_id", "poi_id", F.explode("words").alias("word"))
    pair = ["site_id", "sector_id", "building_id", "poi_id"]

    exact = word_hits(cells, pair[:3], "name", index, within="building_id").select(*pair, F.col("word").alias("hit"))
    at = F.when(F.length("word") > 1, F.sequence(F.lit(1), F.length("word") - 1))
    pieces = index.select("*", F.explode(F.transform(at, lambda i: F.substring("word", i, F.lit(2)))).alias("piece"))
    partial = cells.select(*pair[:3], F.explode("bigrams").alias("piece")).join(pieces, ["building_id", "piece"])
    found = (exact.unionByName(partial.select(*pair, "piece", "word"), allowMissingColumns=True).groupBy(*pair)
             .agg(F.array_sort(F.collect_set("hit")).alias("hits"), F.nullif(F.count_distinct("piece"), F.lit(0)).alias("partial_num"),
                  F.nullif(F.count_distinct("word"), F.lit(0)).alias("keywords_hit")))
    exact_num = F.nullif(F.size("hits"), F.lit(0))
    return (found.join(enriched.select("poi_id", "building_id", "category_id").distinct(), ["poi_id", "building_id"])
            .join(words, "poi_id").join(cells.select("site_id", "sector_id", "name").distinct(), ["site_id", "sector_id"])
            .select(*PAIR_KEY, "name", "hits", exact_num.alias("exact_num"),
                    (exact_num / F.size("words")).alias("exact_ratio"), "partial_num", "keywords_hit"))


# ---------------------------------------------------------------- matching cascade

def _null_safe_pair_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    right = right.withColumnsRenamed({"poi_id": "_poi_id", "category_id": "_category_id"})
    same = (F.col("poi_id") == F.col("_poi_id")) & F.col("category_id").eqNullSafe(F.col("_category_id"))
    return left.join(right, same, how).drop("_poi_id", "_category_id")


def match_apartments(scored: DataFrame, enriched: DataFrame, categories: DataFrame) -> DataFrame:
    """Every apartment-flagged pair with a keyword hit or at least two bigram hits."""
    flags = enriched.select("poi_id", "category_id", "apartment_flag").distinct()
    ok = scored.where((F.coalesce("exact_num", F.lit(0)) > 0) | (F.coalesce("partial_num", F.lit(0)) > 1))
    apt = _null_safe_pair_join(ok, flags).where(F.col("apartment_flag") == 1)
    levels = poi_categories(categories).select("category_id", *LEVELS)
    return (apt.join(levels, "category_id", "left")
            .select("site_id", "sector_id", "poi_id", "category_id", "name", *LEVELS).distinct())


def fallback_apartments(cleaned: DataFrame, apartments: DataFrame,
                        category_id: str = OTHER_APARTMENT_CATEGORY) -> DataFrame:
    """Apartment-tagged cells that no apartment POI matched get a fixed category."""
    return (cleaned.where(F.col("apartment_tag").isNotNull()).select("site_id", "sector_id")
            .join(apartments.select("site_id", "sector_id"), ["site_id", "sector_id"], "left_anti")
            .select("site_id", "sector_id", F.lit(category_id).alias("category_id")))


def tier_lexicon(categories: DataFrame) -> DataFrame:
    """(tier, tier_rank, word) from the crosswalk's own word lists."""
    parts = []
    for rank, (tier, column) in enumerate(KEYWORD_TIERS):
        parts.append(poi_categories(categories)
                     .select(F.explode(word_list(column)).alias("word"))
                     .select(F.lit(tier).alias("tier"), F.lit(rank).alias("tier_rank"), "word"))
    lex = parts[0]
    for p in parts[1:]:
        lex = lex.unionByName(p)
    return lex.distinct()


def word_hits(texts: DataFrame, key_cols: list[str], text_col: str, words: DataFrame, within: str | None = None
              ) -> DataFrame:
    """Every (text, word, start) where ``word`` occurs literally in the text.

    An equi-join blocked on each word's first two characters (one for one-
    character words), then a literal comparison of the whole word; no pair of
    a text and a word is compared unless they share that prefix. With ``within``, a
    column of both tables, texts only meet the words of their own group."""
    n = F.length(F.col(text_col))
    starts = texts.select(*key_cols, F.col(text_col).alias("_t"),
                          F.explode(F.when(n > 0, F.sequence(F.lit(1), n))).alias("start"))
    keyed = starts.select(*key_cols, "_t", "start", F.inline(F.array(
        F.struct(F.substring("_t", F.col("start"), F.lit(1)).alias("_k"), F.lit(1).alias("_kl")),
        F.struct(F.substring("_t", F.col("start"), F.lit(2)).alias("_k"), F.lit(2).alias("_kl")))))
    w = words.select("*", F.substring("word", 1, 2).alias("_k"),
                     F.least(F.length("word"), F.lit(2)).alias("_kl"))
    return (keyed.join(w, ["_k", "_kl", *([within] if within else [])])
            .where(F.substring("_t", F.col("start"), F.length("word")) == F.col("word"))
            .drop("_k", "_kl", "_t"))


def misleading_regions(cleaned: DataFrame, categories: DataFrame) -> DataFrame:
    """(word): names of the cells' own regions that contain a category word, such
    as a district named after a harbour. In a cell's name they say where it is,
    not what it is."""
    names = cleaned.select(F.explode(F.array("province", "district", "neighbourhood")).alias("region")).distinct()
    hits = word_hits(names.where("region IS NOT NULL"), ["region"], "region", tier_lexicon(categories))
    return hits.select(F.col("region").alias("word")).distinct()


def classify_by_keyword(cleaned: DataFrame, claimed: DataFrame, categories: DataFrame,
                        lexicon: DataFrame | None = None, deny_words: DataFrame | None = None) -> DataFrame:
    """Categorise non-subway cells not already claimed by the words in their names.

    A word of ``deny_words(word)`` anywhere vetoes the cell. Otherwise the first
    tier with a hit wins (brand, category, weak, landmark); within it the
    leftmost hit, then the longest word. The winning word is looked up in that tier's crosswalk
    lists; an unmapped winner gives no row and does not fall through."""
    lexicon = tier_lexicon(categories) if lexicon is None else lexicon
    cells = (cleaned.where(~F.col("label").contains(SUBWAY_TAG)).select("site_id", "sector_id", "name")
             .join(claimed.select("site_id", "sector_id"), ["site_id", "sector_id"], "left_anti"))
    key = ["site_id", "sector_id"]
    if deny_words is not None:
        vetoed = word_hits(cells, key, "name", deny_words).select(*key).distinct()
        cells = cells.join(vetoed, key, "left_anti")
    hits = word_hits(cells, key, "name", lexicon)
    best = (hits.groupBy(*key)
            .agg(F.min(F.struct("tier_rank", "start", (-F.length("word")).alias("_shorter"), "word", "tier")).alias("b")))
    winners = best.select(*key, F.col("b.tier").alias("tier"), F.col("b.word").alias("word"))
    mapping = []
    for tier, column in KEYWORD_TIERS:
        mapping.append(poi_categories(categories).select(
            "category_id", F.lit(tier).alias("tier"), F.explode(word_list(column)).alias("word")))
    crosswalk = mapping[0]
    for m in mapping[1:]:
        crosswalk = crosswalk.unionByName(m)
    return (winners.join(crosswalk.distinct(), ["tier", "word"])
            .select("site_id", "sector_id", "category_id", "tier", "word"))


def cells_with_keywords(cleaned: DataFrame, categories: DataFrame, deny_words: DataFrame | None = None) -> DataFrame:
    """(site_id, sector_id) of the cells whose names hold a word of any category. A name
    with one of ``deny_words`` counts as having none."""
    key = ["site_id", "sector_id"]
    found = word_hits(cleaned, key, "name", tier_lexicon(categories).select("word").distinct()).select(*key).distinct()
    if deny_words is None:
        return found
    return found.join(word_hits(cleaned, key, "name", deny_words).select(*key).distinct(), key, "left_anti")


def ranked_candidates(matched: DataFrame, enriched: DataFrame, categories: DataFrame, claimed: DataFrame,
                      pois: DataFrame) -> DataFrame:
    """The best candidate of every unclaimed cell: first pairs with one of the POI's own
    names among the hits, then by exact_num, exact_ratio, partial_num and keywords hit
    (each descending, NULLs last), then by POI and category id."""
    flags = enriched.select("poi_id", "category_id", "building_flag", "area_flag").distinct()
    cand = (matched.join(claimed.select("site_id", "sector_id").distinct(), ["site_id", "sector_id"], "left_anti"))
    cand = _null_safe_pair_join(cand, flags, "left")
    levels = poi_categories(categories).select("category_id", F.col("level_3").alias("_level_3"))
    cand = cand.join(levels, "category_id", "left")
    own = F.explode(F.array("name", "name_2", "name_3", "name_4")).alias("_name")
    names = pois.select("poi_id", own).groupBy("poi_id").agg(F.collect_set("_name").alias("_names"))
    cand = cand.join(names, "poi_id", "left")
    named = F.coalesce(F.arrays_overlap("hits", "_names"), F.lit(False))
    order = [named.desc(), F.col("exact_num").desc_nulls_last(),
             F.col("exact_ratio").desc_nulls_last(), F.col("partial_num").desc_nulls_last(),
             F.col("keywords_hit").desc_nulls_last(),
             F.col("poi_id").asc_nulls_last(), F.col("category_id").asc_nulls_last()]
    w = Window.partitionBy("site_id", "sector_id").orderBy(*order)
    return cand.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank", "_names")


MATCH_COLUMNS = ["site_id", "sector_id", "poi_id", "category_id", "name", "exact_num", "exact_ratio",
                 "partial_num", "keywords_hit"]


def match_buildings(best: DataFrame) -> DataFrame:
    """Winners that are building-flagged, not car parks, with a keyword hit."""
    return best.where((F.col("building_flag") == 1) & F.col("_level_3").isNotNull()
                      & (F.col("_level_3") != CAR_PARK_LEVEL_3) & (F.col("exact_num") > 0)).select(*MATCH_COLUMNS)


def match_areas(best: DataFrame) -> DataFrame:
    """Winners that are area-flagged with a keyword hit."""
    return best.where((F.col("area_flag") == 1) & (F.col("exact_num") > 0)).select(*MATCH_COLUMNS)


def cell_place_id(category: Column, cells_prefix: str = "") -> Column:
    p = cells_prefix
    return F.concat(category, F.col(f"{p}neighbourhood_id"), F.lit(CELL_PLACE_MARK), pad_left(F.col(f"{p}site_id"), 10),
                    pad_left(F.col(f"{p}sector_id"), 2))


def map_cells_to_places(apartments: DataFrame, buildings: DataFrame, areas: DataFrame, subway: DataFrame,
                        fallback: DataFrame, keyword: DataFrame, poi_places: DataFrame, cleaned: DataFrame
                        ) -> DataFrame:
    """Every matched cell with a place id: POI matches inherit the POI's place
    (with its own category); subway, fallback and keyword cells get an id
    minted from category, neighbourhood and cell. One row per cell and place."""
    poi_matched = (apartments.select("site_id", "sector_id", "poi_id", "category_id", F.lit("apartment").alias("how"))
                   .unionByName(buildings.select("site_id", "sector_id", "poi_id", "category_id",
                                                 F.lit("building").alias("how")))
                   .unionByName(areas.select("site_id", "sector_id", "poi_id", "category_id",
                                             F.lit("area").alias("how"))))
    inherited = (poi_matched.join(poi_places, ["poi_id", "category_id"])
                 .select("site_id", "sector_id", "place_id", "category_id", F.lit(False).alias("is_transit"), "how"))
    minted_src = (subway.select("site_id", "sector_id", "category_id", F.lit(True).alias("is_transit"),
                                F.lit("subway").alias("how"))
                  .unionByName(fallback.select("site_id", "sector_id", "category_id", F.lit(False).alias("is_transit"),
                                               F.lit("fallback").alias("how")))
                  .unionByName(keyword.select("site_id", "sector_id", "category_id", F.lit(False).alias("is_transit"),
                                              F.lit("keyword").alias("how"))))
    minted = (minted_src.join(cleaned.select("site_id", "sector_id", "neighbourhood_id"), ["site_id", "sector_id"])
              .select("site_id", "sector_id", cell_place_id(F.col("category_id")).alias("place_id"), "category_id",
                      "is_transit", "how"))
    both = inherited.unionByName(minted)
    return (both.groupBy("site_id", "sector_id", "place_id")
            .agg(F.first("category_id").alias("category_id"), F.max("is_transit").alias("is_transit"),
                 F.array_join(F.array_sort(F.collect_set("how")), ",").alias("match_type")))


def map_wifi_to_places(access_points: DataFrame, categories: DataFrame) -> DataFrame:
    """Access points mapped to a Wi-Fi category by their two-level path."""
    cats = categories.where(F.col("kind") == "WIFI").select("category_id", F.col("wifi_path").alias("_path"))
    aps = access_points.withColumn("_path", F.concat("category_1", F.lit(":"), "category_2"))
    return (aps.join(cats, "_path")
            .select("mac", "category_id",
                    F.concat("category_id", F.lit(WIFI_AREA_ZEROS), F.lit(WIFI_PLACE_MARK), pad_left("mac", 12))
                    .alias("place_id"), "name", "lat", "lon"))


def place_catalogue(poi_places: DataFrame, consolidated: DataFrame, cell_places: DataFrame, cleaned: DataFrame,
                    wifi_places: DataFrame, categories: DataFrame) -> DataFrame:
    """POI, cell and Wi-Fi places with name, location and five taxonomy levels
    (the kind of category, then the category's own four),
    distinct within each source. A matched place appears for its POI and for
    each of its cells, so place_id is not unique."""
    poi_loc = consolidated.groupBy("poi_id").agg(F.max("name").alias("name"), F.avg("lat").alias("lat"),
                                                 F.avg("lon").alias("lon"))
    pois = poi_places.join(poi_loc, "poi_id").select(
        "place_id", F.lit("poi").alias("source"), "category_id", "name", "lat", "lon",
        F.col("poi_id").alias("source_key"))
    cells = cell_places.join(cleaned.select("site_id", "sector_id", "name", "lat", "lon"), ["site_id", "sector_id"]) \
        .select("place_id", F.lit("cell").alias("source"), "category_id", "name", "lat", "lon",
                F.concat_ws(":", "site_id", "sector_id").alias("source_key"))
    wifi = wifi_places.select("place_id", F.lit("wifi").alias("source"), "category_id", "name", "lat", "lon",
                              F.col("mac").alias("source_key"))
    taxonomy = categories.select("category_id", *[F.col(c).alias(f"level_{i}")
                                                  for i, c in enumerate(["kind", *LEVELS], 1)])
    return pois.unionByName(cells).unionByName(wifi).join(taxonomy, "category_id", "left").distinct()
