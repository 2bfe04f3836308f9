"""Address queries over a folder of tables: current versions, the gazetteer,
standardisation, building and unit resolution, keys and their report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linescope.operators import addresses as AD
from linescope.plans.common import Tables


def latest_address_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return AD.latest_address_versions(Tables(spark, base_dir).addresses)


def unkeyed_addresses(spark: SparkSession, base_dir: str, keyed: DataFrame | None = None) -> DataFrame:
    return AD.unkeyed_addresses(Tables(spark, base_dir).addresses, keyed)


def address_change_capture(spark: SparkSession, base_dir: str) -> DataFrame:
    return AD.address_change_capture(Tables(spark, base_dir).addresses)


def build_gazetteer(spark: SparkSession, base_dir: str) -> DataFrame:
    return AD.build_gazetteer(Tables(spark, base_dir).buildings)


def standardize_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    return AD.standardize_addresses(AD.latest_address_versions(Tables(spark, base_dir).addresses))


def first_pass(t: Tables, keyed: DataFrame | None = None) -> DataFrame:
    """Resolve and key the unkeyed current addresses against the registry."""
    todo = AD.unkeyed_addresses(t.addresses, keyed)
    resolved = AD.resolve_buildings(todo, AD.standardize_addresses(todo), AD.build_gazetteer(t.buildings))
    return AD.address_keys(resolved, AD.resolve_units(todo), t.buildings)


def resolve_buildings(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    todo = AD.latest_address_versions(t.addresses)
    return AD.resolve_buildings(todo, AD.standardize_addresses(todo), AD.build_gazetteer(t.buildings))


def resolve_units(spark: SparkSession, base_dir: str) -> DataFrame:
    return AD.resolve_units(AD.latest_address_versions(Tables(spark, base_dir).addresses))


def address_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_pass(Tables(spark, base_dir))


def merge_external_resolutions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys of all current addresses; those that the registry cannot place get theirs from
    the replies of an outside address service."""
    t = Tables(spark, base_dir)
    return AD.merge_external_resolutions(first_pass(t), t.resolved_parts)


def resolution_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return AD.resolution_report(merge_external_resolutions(spark, base_dir))
