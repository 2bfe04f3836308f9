"""Place-catalogue queries over a folder of tables.

:class:`Catalogue` builds each stage once per query plan, so a query that
needs several stages reuses the same sub-plans.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from linescope.operators import places as PL
from linescope.plans.common import Tables
from linescope.session import stored


def stage(build):
    """A catalogue stage that feeds several others: built on first use, then
    written once as a table of the shared work folder, so later stages read it
    instead of re-deriving it and know its size. Stages with a single consumer
    stay lazy and are planned into it."""
    def compute(self):
        return stored(build(self), build.__name__.replace("_", "-"))
    compute.__name__ = build.__name__
    compute.__doc__ = build.__doc__
    return functools.cached_property(compute)


class Catalogue:
    """The stages of the catalogue rebuild over one set of input tables."""

    def __init__(self, pois: DataFrame, cells: DataFrame, access_points: DataFrame, categories: DataFrame):
        self.raw_pois, self.raw_cells, self.access_points, self.categories = pois, cells, access_points, categories

    @classmethod
    def of(cls, spark: SparkSession, base_dir: str, indoor: bool = False) -> "Catalogue":
        """With ``indoor``, the radio cells inside buildings are matched too; a sector
        in both tables counts as in ``cells``."""
        t = Tables(spark, base_dir)
        cells = t.cells
        if indoor:
            cells = cells.unionByName(t.indoor_cells.join(t.cells.select("site_id", "sector_id"), ["site_id", "sector_id"], "left_anti"))
        return cls(t.pois, cells, t.access_points, t.categories)

    @stage
    def pois(self):
        return PL.consolidate_pois(self.raw_pois)

    @stage
    def primary(self):
        return PL.primary_category(self.pois)

    @stage
    def poi_places(self):
        return PL.map_pois_to_places(self.primary, self.categories)

    @stage
    def cells(self):
        return PL.clean_cells(self.raw_cells)

    @stage
    def stations(self):
        return PL.nearest_station(self.cells, self.pois)

    @functools.cached_property
    def subway(self):
        return PL.categorize_subway_cells(self.stations, PL.subway_line_categories(self.pois, self.poi_places))

    @functools.cached_property
    def bigrams(self):
        return PL.name_bigrams(self.cells)

    @stage
    def linked(self):
        return PL.link_cells_to_buildings(self.cells, self.bigrams)

    @functools.cached_property
    def keywords(self):
        return PL.distinctive_keywords(self.pois)

    @stage
    def enriched(self):
        return PL.enrich_building_pois(self.pois, self.categories)

    @functools.cached_property
    def pairs(self):
        return PL.candidate_pairs(self.enriched, self.linked)

    @functools.cached_property
    def evidence(self):
        return PL.pair_evidence(self.pairs, self.linked, self.keywords)

    @stage
    def matched(self):
        return PL.matched_texts(self.enriched, self.linked, self.keywords)

    @stage
    def apartments(self):
        return PL.match_apartments(self.matched, self.enriched, self.categories)

    @stage
    def fallback(self):
        return PL.fallback_apartments(self.cells, self.apartments)

    @stage
    def deny_words(self):
        return PL.misleading_regions(self.cells, self.categories)

    @stage
    def keyword_cells(self):
        claimed = self.apartments.select("site_id", "sector_id").unionByName(self.fallback.select("site_id", "sector_id"))
        return PL.classify_by_keyword(self.cells, claimed, self.categories, deny_words=self.deny_words)

    def best_candidates(self, deny_words: DataFrame | None) -> DataFrame:
        """The best POI of each cell that is no apartment and whose name holds no keyword."""
        claimed = (self.apartments.select("site_id", "sector_id")
                   .unionByName(self.fallback.select("site_id", "sector_id"))
                   .unionByName(PL.cells_with_keywords(self.cells, self.categories, deny_words)))
        return PL.ranked_candidates(self.matched, self.enriched, self.categories, claimed, self.raw_pois)

    @stage
    def best(self):
        return self.best_candidates(self.deny_words)

    @functools.cached_property
    def buildings(self):
        return PL.match_buildings(self.best)

    @functools.cached_property
    def areas(self):
        return PL.match_areas(self.best)

    @stage
    def cell_places(self):
        return PL.map_cells_to_places(self.apartments, self.buildings, self.areas, self.subway, self.fallback,
                                      self.keyword_cells, self.poi_places, self.cells)

    @stage
    def wifi_places(self):
        return PL.map_wifi_to_places(self.access_points, self.categories)

    @functools.cached_property
    def catalogue(self):
        return PL.place_catalogue(self.poi_places, self.pois, self.cell_places, self.cells, self.wifi_places,
                                  self.categories)


def consolidate_pois(spark: SparkSession, base_dir: str) -> DataFrame:
    return Catalogue.of(spark, base_dir).pois


def primary_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return Catalogue.of(spark, base_dir).primary


def map_pois_to_places(spark: SparkSession, base_dir: str) -> DataFrame:
    return Catalogue.of(spark, base_dir).poi_places


def clean_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    c = Catalogue.of(spark, base_dir).cells
    return c.drop("neighbourhood_id", "label")


def nearest_station(spark: SparkSession, base_dir: str) -> DataFrame:
    return Catalogue.of(spark, base_dir).stations.drop("station_city")


def categorize_subway_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return Catalogue.of(spark, base_dir).subway


def name_bigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    return Catalogue.of(spark, base_dir).bigrams


def link_cells_to_buildings(spark: SparkSession, base_dir: str) -> DataFrame:
    return Catalogue.of(spark, base_dir).linked


def distinctive_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    return Catalogue.of(spark, base_dir).keywords


def enrich_building_pois(spark: SparkSession, base_dir: str) -> DataFrame:
    return Catalogue.of(spark, base_dir).enriched


def candidate_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return Catalogue.of(spark, base_dir).pairs


def score_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    return PL.score_keywords(Catalogue.of(spark, base_dir).evidence)


def score_bigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    return PL.score_bigrams(Catalogue.of(spark, base_dir).evidence)


def match_apartments(spark: SparkSession, base_dir: str) -> DataFrame:
    return Catalogue.of(spark, base_dir).apartments


def fallback_apartments(spark: SparkSession, base_dir: str) -> DataFrame:
    return Catalogue.of(spark, base_dir).fallback


def classify_by_keyword(spark: SparkSession, base_dir: str) -> DataFrame:
    return Catalogue.of(spark, base_dir).keyword_cells


def match_buildings(spark: SparkSession, base_dir: str, deny_words: DataFrame | None = None) -> DataFrame:
    """The building-flagged POI that each free cell's name fits best, indoor cells included."""
    best = Catalogue.of(spark, base_dir, indoor=True).best_candidates(deny_words)
    return PL.match_buildings(best).select("site_id", "sector_id", "poi_id", "category_id")


def match_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    return Catalogue.of(spark, base_dir, indoor=True).areas


def map_cells_to_places(spark: SparkSession, base_dir: str) -> DataFrame:
    return Catalogue.of(spark, base_dir, indoor=True).cell_places


def map_indoor_cells_to_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of the radio cells inside buildings, which are delivered apart. Their
    labels mostly name something in the building, so the same matching finds it."""
    t = Tables(spark, base_dir)
    return Catalogue(t.pois, t.indoor_cells, t.access_points, t.categories).cell_places


def map_wifi_to_places(spark: SparkSession, base_dir: str) -> DataFrame:
    return Catalogue.of(spark, base_dir).wifi_places


def place_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    return Catalogue.of(spark, base_dir).catalogue
