"""Households, and the erasure of lines from all tables with personal records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linescope.operators.components import components

SHARED = ("customer_id", "account_id", "billing_address_id")


def household_groups(subscribers: DataFrame) -> DataFrame:
    """The household of each line, named by its smallest line, with its number of lines.

    Lines that share a customer, an account or a billing address belong together,
    directly or over other lines. Each line is linked to the smallest line of
    everything it shares, so an account with very many lines makes one link a line,
    not one a pair."""
    values = [F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in SHARED]
    held = (subscribers.where(F.col("subscriber_id").isNotNull()).select("subscriber_id", F.inline(F.array(*values)))
            .where(F.col("value").isNotNull()))
    first = (held.groupBy("kind", "value").agg(F.min("subscriber_id").alias("b"), F.max("subscriber_id").alias("last"))
             .where("b < last").drop("last"))
    roots = components(held.join(first, ["kind", "value"]).select(F.col("subscriber_id").alias("a"), "b"))
    named = (subscribers.select("subscriber_id").where(F.col("subscriber_id").isNotNull()).distinct()
             .join(roots, F.col("subscriber_id") == F.col("node"), "left")
             .select("subscriber_id", F.coalesce("root", "subscriber_id").alias("household_id")))
    return named.join(named.groupBy("household_id").agg(F.count("*").alias("lines")), "household_id").select(
        "subscriber_id", "household_id", "lines")


def lost_values(subscribers: DataFrame, lines: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` that erased lines hold and no remaining line does."""
    gone = F.col("erased_id").isNotNull()
    return (subscribers.join(lines, F.col("subscriber_id") == F.col("erased_id"), "left")
            .where(F.col(column).isNotNull()).groupBy(F.col(column).alias(f"lost_{column}"))
            .agg(F.every(gone).alias("all_gone")).where("all_gone").drop("all_gone"))


def without_lines(table: DataFrame, name: str, subscribers: DataFrame, lines: DataFrame) -> DataFrame:
    """The rows of a table that stay when ``lines(erased_id)`` are erased.

    Rows of the lines themselves go, and those of customers, accounts and carrier
    phone numbers that are left without any line. Customers, accounts and phones that
    never had a line stay."""
    kept = table
    if "subscriber_id" in table.columns:
        kept = kept.join(lines, F.col("subscriber_id") == F.col("erased_id"), "left_anti")
    if name in ("anniversaries", "addresses"):
        lost = lost_values(subscribers, lines, "customer_id")
        kept = kept.join(lost, F.col("customer_id") == F.col("lost_customer_id"), "left_anti")
    if name in ("accounts", "relations"):
        lost = lost_values(subscribers, lines, "account_id")
        kept = kept.join(lost, F.col("account_id") == F.col("lost_account_id"), "left_anti")
    if name == "payments":
        lost = lost_values(subscribers, lines, "phone")
        # Most payments have no phone number. They stay out of the join, where one task would get them all.
        billed = (F.col("feed") == "carrier") & F.col("phone").isNotNull()
        kept = kept.where(~F.coalesce(billed, F.lit(False))).unionByName(
            kept.where(billed).join(lost, F.col("phone") == F.col("lost_phone"), "left_anti"))
    return kept


def customer_records(table: DataFrame, subscribers: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """(customer_id, all columns of the table): each customer's own records, repeated rows once.

    A record belongs to the customer of its line. A carrier payment has no line; it belongs
    to the customer of its phone number, if no other customer has the same number."""
    lines = subscribers.select("customer_id", "subscriber_id", "phone").distinct()
    numbers = (lines.where("phone IS NOT NULL").groupBy(F.col("phone").alias("own_phone"))
               .agg(F.min("customer_id").alias("customer_id"), F.max("customer_id").alias("other")).where("customer_id = other").drop("other"))
    owners = lines.select("customer_id", F.col("subscriber_id").alias("own_line")).distinct()
    if customers is not None:
        asked = customers.select("customer_id").distinct()
        owners, numbers = owners.join(asked, "customer_id", "left_semi"), numbers.join(asked, "customer_id", "left_semi")
    columns = ["customer_id", *table.columns]
    found = table.join(owners, F.col("subscriber_id") == F.col("own_line")).select(*columns)
    if "feed" in table.columns:
        carrier = table.where(F.col("feed") == "carrier")
        found = found.unionByName(carrier.join(numbers, F.col("phone") == F.col("own_phone")).select(*columns))
    return found.distinct()
