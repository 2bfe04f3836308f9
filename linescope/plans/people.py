"""Demographic and customer-master queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linescope.operators import demographics as D
from linescope.operators import households as H
from linescope.operators import master as M
from linescope.plans.common import DEFAULT_END, Tables


def anniversary_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.anniversary_signals(Tables(spark, base_dir).anniversaries)


def service_usage(spark: SparkSession, base_dir: str, as_of=DEFAULT_END) -> DataFrame:
    return D.service_usage(Tables(spark, base_dir).subscribers, as_of)


def family_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spouse and child evidence per line from the relation codes of card
    payments, account changes, auto-pay and membership cards."""
    t = Tables(spark, base_dir)

    def of(source: str, *columns) -> DataFrame:
        return t.relations.where(F.col("source") == source).select(*columns)

    code = F.col("relation_code").alias("relation")
    return D.family_signals(
        of("card_payment", "subscriber_id", code), of("account_change", "account_id", code),
        of("auto_pay", "account_id", F.col("relation_code").alias("depositor_relation"),
           F.col("agent_code").alias("agent_relation")),
        of("membership", "subscriber_id", code, F.trim("card_number").alias("card_number")),
        t.accounts.select(F.col("subscriber_id").alias("main_subscriber_id"), "account_id")
        .where(F.col("main_subscriber_id").isNotNull()))


def demographic_profile(spark: SparkSession, base_dir: str, as_of=DEFAULT_END) -> DataFrame:
    t = Tables(spark, base_dir)
    return D.demographic_profile(D.service_usage(t.subscribers, as_of), D.anniversary_signals(t.anniversaries))


def household_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.household_groups(Tables(spark, base_dir).subscribers)


def active_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.active_lines(Tables(spark, base_dir).subscribers)


def billing_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.billing_contacts(Tables(spark, base_dir).subscribers)


def contact_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contacts per customer, as their lines give them."""
    return M.contact_columns(M.line_contacts(Tables(spark, base_dir).subscribers))


def customer_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.customer_addresses(Tables(spark, base_dir).subscribers)


def latest_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.latest_location(Tables(spark, base_dir).home_profiles)


def device_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.device_identity(Tables(spark, base_dir).subscribers)


def preferred_address(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return M.preferred_address(M.active_lines(t.subscribers), M.billing_contacts(t.subscribers),
                               M.customer_addresses(t.subscribers), M.latest_location(t.home_profiles))


def customer_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """Master rows of the sampled active lines, with the address key of each
    line's preferred address from a fresh key pass over all addresses."""
    from linescope.plans.addresses import first_pass
    t = Tables(spark, base_dir)
    lines = M.active_lines(t.subscribers)
    billing = M.billing_contacts(t.subscribers)
    preferred = M.preferred_address(lines, billing, M.customer_addresses(t.subscribers),
                                    M.latest_location(t.home_profiles))
    return M.customer_master(lines, billing, M.contact_columns(M.line_contacts(t.subscribers)),
                             M.device_identity(t.subscribers), preferred, first_pass(t))
