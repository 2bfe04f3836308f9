"""Address resolution: free-text addresses to registry buildings, units and a
49-digit address key.

The registry becomes a flat gazetteer with one row per lookup key; each
address is cleaned and expanded into a bounded set of candidate keys; an
equi-join on town, road or neighbourhood, and number finds the buildings, which
are then compared with the address level by level. Floor and unit come from the detail part. Nothing is matched
row by row in Python, and no table passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linescope.functions import fixed_digits

FORMS = ["road", "legal_road", "lot", "admin_lot"]
PLACEHOLDER_KEY = "1" + "0" * 48
KEY_LENGTH = 49

ADDRESS_COLS = ["address_id", "customer_id", "base", "detail", "updated_at"]


# ----------------------------------------------------------------------------------------------
# Versions of an address


def latest_address_versions(addresses: DataFrame) -> DataFrame:
    """The current row of each address id: greatest ``updated_at``, then the
    greatest detail (NULL lowest). One aggregation, no window over an id."""
    best = F.max_by(F.struct(*ADDRESS_COLS),
                    F.struct("updated_at", F.coalesce(F.col("detail").isNotNull(), F.lit(False)), "detail"))
    return addresses.groupBy("address_id").agg(best.alias("r")).select("r.*")


def unkeyed_addresses(addresses: DataFrame, keyed: DataFrame | None = None) -> DataFrame:
    """Current versions of addresses whose id has no key yet. ``keyed`` holds
    the ``address_id`` of earlier runs; an edit under a keyed id is not picked up."""
    latest = latest_address_versions(addresses)
    if keyed is None:
        return latest
    return latest.join(keyed.select("address_id").distinct(), "address_id", "left_anti")


def address_change_capture(addresses: DataFrame) -> DataFrame:
    """Ids delivered more than once: number of versions, first and current
    detail and their times."""
    return (addresses.groupBy("address_id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min_by("detail", "updated_at").alias("first_detail"),
                 F.max_by("detail", "updated_at").alias("current_detail"),
                 F.min("updated_at").alias("first_at"), F.max("updated_at").alias("current_at"))
            .where(F.col("versions") > 1))


# ----------------------------------------------------------------------------------------------
# Gazetteer


def _at(arr, i) -> Column:
    """1-based array element (negative counts from the end); NULL when out of range."""
    arr = F.col(arr) if isinstance(arr, str) else arr
    return F.try_element_at(arr, i if isinstance(i, Column) else F.lit(i))


def _num(c) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def _txt(c) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def build_gazetteer(buildings: DataFrame) -> DataFrame:
    """Every building under four lookup keys for each province form (full,
    first two characters, none): road, legal neighbourhood + road, legal
    neighbourhood + village + lot, administrative neighbourhood + village +
    lot; each ends in the sub-number and the block name. ``blocks_per_key``
    counts the buildings sharing a key."""
    b = buildings.select(
        "building_id", _txt("province").alias("_prov"), _txt("city_district").alias("_cd"),
        _txt("road").alias("_road"), _num("number").alias("_no"), _num("sub_number").alias("_sub"),
        _txt("legal_neighbourhood").alias("_legal"), _txt("village").alias("_village"),
        _num("lot").alias("_lot"), _num("sub_lot").alias("_sublot"), _txt("admin_neighbourhood").alias("_admin"),
        _txt("block_name").alias("_block"))
    provinces = F.array_distinct(F.array(F.col("_prov"), F.substring("_prov", 1, 2), F.lit("")))
    forms = F.array(
        F.struct(F.lit("road").alias("form"), F.concat_ws("|", "_cd", "_road", "_no", "_sub", "_block").alias("rest")),
        F.struct(F.lit("legal_road").alias("form"),
                 F.concat_ws("|", "_cd", "_legal", "_road", "_no", "_sub", "_block").alias("rest")),
        F.struct(F.lit("lot").alias("form"),
                 F.concat_ws("|", "_cd", "_legal", "_village", "_lot", "_sublot", "_block").alias("rest")),
        F.struct(F.lit("admin_lot").alias("form"),
                 F.concat_ws("|", "_cd", "_admin", "_village", "_lot", "_sublot", "_block").alias("rest")))
    keys = (b.select("building_id", F.explode(provinces).alias("_p"), F.inline(forms))
            .select(F.concat_ws("|", "_p", "rest").alias("lookup_key"), "building_id", "form")
            .distinct())
    # Buildings per key: a count of the (key, building) rows, each distinct per form.
    per_key = (keys.select("lookup_key", "building_id").distinct()
               .groupBy("lookup_key").agg(F.count(F.lit(1)).alias("blocks_per_key")))
    return keys.join(per_key, "lookup_key")


# ----------------------------------------------------------------------------------------------
# Standardisation


def clean_text(c) -> Column:
    """Control characters, commas and bracketed names become spaces; 'N번지M호'
    becomes 'N-M'; '번지' is dropped; runs of spaces collapse."""
    x = F.regexp_replace(F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")), r"[\x00-\x1f,]", " ")
    x = F.regexp_replace(x, r"\([^)]*\)|\[[^\]]*\]", " ")
    x = F.regexp_replace(x, r"([0-9]+)번지\s*([0-9]+)호", "$1-$2")
    x = F.regexp_replace(x, "번지", "")
    return F.trim(F.regexp_replace(x, r"\s+", " "))


def _tokens(text: Column) -> Column:
    return F.filter(F.split(text, " "), lambda t: t != "")


def _block_of_detail(detail: Column) -> Column:
    """Block number named in the detail part: 'N동', '제N동', 'N동M호' or
    'N-M' give 'N동'; otherwise NULL."""
    toks = _tokens(F.regexp_replace(clean_text(detail), ",", " "))
    hit = _at(F.filter(toks, lambda t: t.rlike(r"^(제)?[0-9]+동([0-9]+호)?$|^[0-9]+-[0-9]+$")), 1)
    n = F.regexp_extract(hit, r"^(?:제)?([0-9]+)", 1)
    return F.when(hit.isNotNull() & (n != ""), F.concat(n, F.lit("동")))


NUMBER = r"^[0-9]+[^0-9 -]*(-[0-9]+)?$"
ROAD = "(로|길)$"
NEIGHBOURHOOD = "^[^0-9].*(동|읍|면|가)$"


def standardize_addresses(addresses: DataFrame) -> DataFrame:
    """Clean each current address and expand it into ranked candidate keys.

    An address is read by levels: region words, then a road or a neighbourhood with an
    optional village, then the first number behind it. What follows the number is
    ignored, and a number written on to its road is split off. One row per region word
    that may be the town: ``lookup`` is town, road or neighbourhood (without its own
    number), number and sub-number; ``priority`` counts the words between the town and
    the road or neighbourhood. ``words`` are all words before it, ``neighbourhood`` and
    ``village`` the names as written (lot forms), ``block`` the block named in the
    detail (NULL if none).
    """
    spaced = F.regexp_replace(clean_text("base"), r"(로|길|동|읍|면|리)([0-9]+(?:-[0-9]+)?)(?= |$)", "$1 $2")
    a = addresses.select("address_id", _tokens(spaced).alias("_t"), _block_of_detail(F.col("detail")).alias("block"))
    at = F.sequence(F.lit(1), F.greatest(F.size("_t"), F.lit(1)))

    def number_after(i):
        return F.array_min(F.filter(at, lambda j: (j > i) & _at("_t", j).rlike(NUMBER) & ~_at("_t", j).rlike("(동|층)$")))

    road_at = F.array_max(F.filter(at, lambda i: _at("_t", i).rlike(ROAD)))
    nb_at = F.array_min(F.filter(at, lambda i: _at("_t", i).rlike(NEIGHBOURHOOD)))
    a = a.select("*", road_at.alias("_road_at"), nb_at.alias("_nb_at"))
    a = a.select("*", number_after(F.col("_road_at")).alias("_road_no"), number_after(F.col("_nb_at")).alias("_lot_no"))
    by_road = F.col("_road_no").isNotNull()
    name_at = F.when(by_road, F.col("_road_at")).when(F.col("_lot_no").isNotNull(), F.col("_nb_at"))
    a = a.select("address_id", "block", "_t", by_road.alias("_by_road"), name_at.alias("_name_at"),
                 _at("_t", F.when(by_road, F.col("_road_no")).otherwise(F.col("_lot_no"))).alias("_no"))
    a = a.where(F.col("_name_at") > 1)
    name, after = _at("_t", F.col("_name_at")), _at("_t", F.col("_name_at") + 1)
    sub = F.coalesce(F.nullif(F.regexp_extract("_no", r"-([0-9]+)", 1), F.lit("")), F.lit("0"))
    a = a.select("address_id", "block", F.when(F.col("_by_road"), "road").otherwise("lot").alias("form"),
                 F.slice("_t", 1, F.col("_name_at") - 1).alias("words"),
                 F.when(F.col("_by_road"), "").otherwise(name).alias("neighbourhood"),
                 F.when(~F.col("_by_road") & after.rlike("리$"), after).otherwise("").alias("village"),
                 F.concat_ws("|", F.when(F.col("_by_road"), name).otherwise(unnumbered(name)),
                             F.regexp_extract("_no", r"^([0-9]+)", 1), sub).alias("_rest"))
    # Towns of two words are found by either word.
    towns = a.select("*", F.posexplode("words").alias("_i", "_town"))
    return (towns.groupBy("address_id", F.concat_ws("|", "_town", "_rest").alias("lookup"), "form", "words",
                          "neighbourhood", "village", "block")
            .agg(F.min(F.size("words") - 1 - F.col("_i")).alias("priority")))


# ----------------------------------------------------------------------------------------------
# Resolution


def unnumbered(neighbourhood: Column) -> Column:
    """A neighbourhood's name without its number: '가나12동' is '가나동'."""
    return F.regexp_replace(neighbourhood, "[0-9]+동$", "동")


def province_names(province: Column) -> Column:
    """The names a province goes by: in full, its first two characters, and for four-
    character names the first and third ('충청북도' is '충북')."""
    short = F.concat(F.substring(province, 1, 1), F.substring(province, 3, 1))
    names = F.array(province, F.substring(province, 1, 2), F.when(F.length(province) == 4, short))
    return F.filter(F.array_distinct(names), lambda n: n.isNotNull() & (n != ""))


def _registry_levels(gazetteer: DataFrame) -> DataFrame:
    """The gazetteer's keys by level: province, town words, road or neighbourhood,
    village, numbers and block; one row per building and form."""
    parts = F.split("lookup_key", r"\|")
    rest = F.slice(parts, 2, F.size(parts))
    g = (gazetteer.select("building_id", "form", _at(parts, 1).alias("_p"), rest.alias("_r"))
         .groupBy("building_id", "form", "_r").agg(F.max_by("_p", F.length("_p")).alias("province")))
    road, legal_road = F.col("form") == "road", F.col("form") == "legal_road"
    named = F.when(road, "").otherwise(_at("_r", 2))
    name = F.when(road, _at("_r", 2)).when(legal_road, _at("_r", 3)).otherwise(unnumbered(named))
    return g.select("building_id", "form", "province", _tokens(_at("_r", 1)).alias("town_words"),
                    named.alias("neighbourhood_name"),
                    F.when(road | legal_road, "").otherwise(_at("_r", 3)).alias("village_name"),
                    F.concat_ws("|", name, _at("_r", -3), _at("_r", -2)).alias("_rest"), _at("_r", -1).alias("block_name"))


def resolve_buildings(addresses: DataFrame, candidates: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """One building per current address, or NULL.

    Candidates meet the registry where keys are most selective: at the town, the road or
    neighbourhood, and the number. The other levels are then compared by word. A region
    that the address names must be the building's own; a district is known by every name
    that the registry gives it. Words that name nothing in the registry are skipped.

    A candidate is accepted when the registry has the block named in the detail (rank 0),
    an unnamed block (rank 1), or only one building there (rank 2). The best is the
    lowest (rank, priority): a missing province costs 1, a neighbourhood that agrees only
    without its number 2, a skipped village 1, and each skipped word 2. An address that
    fits buildings of two places equally well stays unresolved.

    The registry is first reduced to one row per key and block and one per key, so a
    complex of many blocks, however many addresses name it, never multiplies the rows.
    """
    g = _registry_levels(gazetteer)
    district = ["province", "_district"]
    g = g.withColumn("_district", F.coalesce(_at("town_words", -1), F.lit("")))
    names = (g.select(*district, F.explode_outer("town_words").alias("_w")).distinct()
             .groupBy(*district).agg(F.collect_set("_w").alias("_words"))
             .select(*district, F.concat(province_names(F.col("province")), "_words").alias("own"),
                     F.when(F.size("_words") > 0, F.col("_words")).otherwise(province_names(F.col("province"))).alias("_towns")))
    g = g.join(names, district).withColumn("_town", F.explode("_towns"))
    key = [F.concat_ws("|", "_town", "_rest").alias("lookup"), "form", "province", "own", "neighbourhood_name", "village_name"]
    with_block = g.groupBy(*key, "block_name").agg(F.min("building_id").alias("building_id"))
    unnamed = F.min(F.when(F.col("block_name") == "", F.col("building_id")))
    only = F.when(F.min("building_id") == F.max("building_id"), F.min("building_id"))
    without = g.groupBy(*key).agg(F.coalesce(unnamed, only).alias("building_id"),
                                  F.when(unnamed.isNotNull(), 1).otherwise(2).alias("block_rank"))

    # Which words of an address name a region of the registry.
    regions = names.select(F.explode("own").alias("_w")).distinct()
    named = (candidates.select("address_id", F.explode("words").alias("_w")).distinct().join(regions, "_w")
             .groupBy("address_id").agg(F.collect_set("_w").alias("regions")))
    c = candidates.withColumnRenamed("form", "_form").join(named, "address_id")
    kind = F.when(F.col("form").isin("road", "legal_road"), "road").otherwise("lot") == F.col("_form")
    hits = (c.join(with_block, "lookup").where(kind & (F.col("block") == F.col("block_name"))).drop("block_name")
            .withColumn("block_rank", F.lit(0))
            .unionByName(c.join(without.where(F.col("building_id").isNotNull()), "lookup").where(kind)))

    written, registered = F.col("neighbourhood"), F.col("neighbourhood_name")
    lot, same_name = F.col("_form") == "lot", F.col("neighbourhood") == F.col("neighbourhood_name")
    fits = ((F.size(F.array_except("regions", "own")) == 0)
            & (~lot | same_name | (written == unnumbered(written)) | (registered == unnumbered(registered)))
            & ((F.col("village") == F.col("village_name")) | (F.col("village") == "")))
    skipped = F.size(F.filter("words", lambda w: ~F.array_contains("own", w) & (unnumbered(w) != unnumbered(registered))))
    priority = (2 * skipped + F.when(lot & ~same_name, 2).otherwise(0)
                + F.when(F.col("village") != F.col("village_name"), 1).otherwise(0)
                + F.when(F.arrays_overlap("words", province_names(F.col("province"))), 0).otherwise(1))
    hits = hits.where(fits).select("address_id", "block_rank", priority.alias("priority"), "building_id", "form")
    best = hits.groupBy("address_id").agg(
        F.min(F.struct("block_rank", "priority", "building_id", "form")).alias("b"),
        F.max_by("building_id", F.struct(-F.col("block_rank"), -F.col("priority"), "building_id")).alias("_last"))
    best = best.where(F.col("b.building_id") == F.col("_last"))
    return (addresses.select("address_id", "customer_id", "base", "detail")
            .join(best, "address_id", "left")
            .select("address_id", "customer_id", "base", "detail", F.col("b.building_id").alias("building_id"),
                    F.col("b.form").alias("matched_form"), F.col("b.block_rank").alias("block_rank"),
                    F.col("b.priority").alias("priority")))


def _first_from_right(tokens: Column, pattern: str) -> Column:
    return _at(F.filter(F.reverse(tokens), lambda t: t.rlike(pattern)), 1)


def resolve_units(addresses: DataFrame) -> DataFrame:
    """Floor and unit from the detail part of each address.

    Tokens are the detail split on spaces, commas and hyphens. From the right,
    the first 'N호' or 'N동M호' gives the unit. Failing that, 'N층' gives the
    floor and, unless a token is 'N동', the last all-digit token gives the
    unit. With a unit and no floor, floor = unit div 100; a unit of eight or
    more digits counts as 0. Anything missing is 0.
    """
    toks = F.filter(F.split(F.coalesce(F.col("detail"), F.lit("")), "[ ,\\-]"), lambda t: t != "")
    d = addresses.select("address_id", toks.alias("_t"))
    unit_tok = _first_from_right(F.col("_t"), r"^[0-9]+호$|^[0-9]+동[0-9]+호$")
    floor_tok = _first_from_right(F.col("_t"), r"^[0-9]+층$")
    digit_tok = _first_from_right(F.col("_t"), r"^[0-9]+$")
    has_block = F.exists("_t", lambda t: t.rlike(r"^[0-9]+동$"))
    unit_text = F.when(unit_tok.isNotNull(), F.regexp_extract(unit_tok, r"([0-9]+)호$", 1)) \
        .when(~has_block, digit_tok)
    floor_text = F.when(unit_tok.isNull(), F.regexp_extract(floor_tok, r"^([0-9]+)", 1))
    d = d.select("address_id",
                 F.when(unit_text.isNotNull(),
                        F.when(F.length(unit_text) >= 8, F.lit(0)).otherwise(unit_text.try_cast("bigint")))
                 .alias("_unit"),
                 floor_text.try_cast("bigint").alias("_floor"))
    floor = F.coalesce(F.col("_floor"), F.floor(F.col("_unit") / 100).cast("bigint"), F.lit(0))
    return d.select("address_id", floor.cast("bigint").alias("floor"),
                    F.coalesce(F.col("_unit"), F.lit(0)).cast("bigint").alias("unit"))


def key_from_parts(area, road_code, basement, number, sub_number, block, floor, unit) -> Column:
    """The 49-digit key: '1', legal area code (10), last 7 digits of the road
    code, basement flag (1), building number (5), sub-number (5), the block's
    leading digits (8), floor (8), unit (4). A field that is missing, not a
    number or too wide becomes zeros."""
    road7 = F.when(F.length(road_code) >= 7, F.substring(road_code, -7, 7)).otherwise(road_code)
    block_digits = F.nullif(F.regexp_extract(F.coalesce(block, F.lit("")), r"^([0-9]+)", 1), F.lit(""))
    return F.concat(F.lit("1"), fixed_digits(area, 10), fixed_digits(road7, 7), fixed_digits(basement, 1),
                    fixed_digits(number, 5), fixed_digits(sub_number, 5), fixed_digits(block_digits, 8),
                    fixed_digits(floor, 8), fixed_digits(unit, 4))


def address_keys(resolved: DataFrame, units: DataFrame, buildings: DataFrame) -> DataFrame:
    """Address key per resolved address; unmatched ones get the placeholder
    key ('1' and 48 zeros) and status 'unmatched'."""
    parts = buildings.groupBy("building_id").agg(
        F.first("legal_area_code").alias("legal_area_code"), F.first("road_code").alias("road_code"),
        F.first("basement_flag").alias("basement_flag"), F.first("number").alias("number"),
        F.first("sub_number").alias("sub_number"), F.first("block_name").alias("block_name"))
    r = resolved.select("address_id", "building_id").join(units, "address_id", "left").join(parts, "building_id", "left")
    matched = F.col("building_id").isNotNull()
    key = F.when(matched, key_from_parts(F.col("legal_area_code"), F.col("road_code"), F.col("basement_flag"),
                                         F.col("number"), F.col("sub_number"), F.col("block_name"),
                                         F.col("floor"), F.col("unit"))).otherwise(F.lit(PLACEHOLDER_KEY))
    return r.select("address_id", "building_id", F.coalesce("floor", F.lit(0)).alias("floor"),
                    F.coalesce("unit", F.lit(0)).alias("unit"), key.alias("address_key"),
                    F.when(matched, "matched").otherwise("unmatched").alias("status"))


EXTERNAL_PARTS = ["legal_area_code", "road_code", "basement_flag", "number", "sub_number", "block", "floor", "unit"]


def merge_external_resolutions(keys: DataFrame, external: DataFrame) -> DataFrame:
    """Second pass over the first pass's rejects, from a table of externally
    resolved parts (``address_id`` and the text fields of EXTERNAL_PARTS).

    A non-numeric area, block, floor or unit becomes zeros, as does a road code
    that is not 12 long. A record with fewer than three non-empty parts is
    malformed and gets the placeholder key. Status: 'matched' (first pass),
    'external', 'malformed' or 'unmatched'.
    """
    ext = external.select("address_id", *[F.col(c).cast("string").alias(f"x_{c}") for c in EXTERNAL_PARTS]) \
        .dropDuplicates(["address_id"]).withColumn("replied", F.lit(True))
    filled = sum((F.when(F.trim(F.coalesce(F.col(f"x_{c}"), F.lit(""))) != "", 1).otherwise(0)
                  for c in EXTERNAL_PARTS), F.lit(0))
    road = F.when(F.length("x_road_code") == 12, F.col("x_road_code"))
    block_digits = F.when(F.col("x_block").rlike("^[0-9]+"), F.regexp_extract("x_block", "^([0-9]+)", 1))
    unit = F.col("x_unit")
    floor = F.coalesce(F.when(F.col("x_floor").rlike("^[0-9]+$"), F.col("x_floor")),
                       F.when(unit.rlike("^[0-9]+$") & (F.length(unit) < 8),
                              F.floor(unit.try_cast("bigint") / 100).cast("string")))
    ext_key = key_from_parts(F.col("x_legal_area_code"), road, F.col("x_basement_flag"), F.col("x_number"),
                             F.col("x_sub_number"), block_digits, floor, unit)
    rejected = keys.where(F.col("status") != "matched").join(ext, "address_id", "left")
    has_ext = F.coalesce("replied", F.lit(False))
    malformed = has_ext & (filled < 3)
    second = rejected.select(
        "address_id", "building_id", "floor", "unit",
        F.when(has_ext & ~malformed, ext_key).otherwise(F.lit(PLACEHOLDER_KEY)).alias("address_key"),
        F.when(malformed, "malformed").when(has_ext, "external").otherwise("unmatched").alias("status"))
    return keys.where(F.col("status") == "matched").unionByName(second)


def resolution_report(keys: DataFrame) -> DataFrame:
    """Addresses per resolution status, every status listed (0 if none)."""
    statuses = keys.sparkSession.createDataFrame(
        [(s,) for s in ("matched", "external", "malformed", "unmatched")], "status string")
    counts = keys.groupBy("status").agg(F.count(F.lit(1)).alias("addresses"))
    return statuses.join(counts, "status", "left").select(
        "status", F.coalesce("addresses", F.lit(0)).cast("bigint").alias("addresses"))
