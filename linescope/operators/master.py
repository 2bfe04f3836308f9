"""Customer master: which account, device, contacts and address belong to a line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAIN_COMPANIES = ["T", "A"]
LINE_SERVICE_TYPES = ["A", "C", "I", "P"]
ACTIVE = "AC"
SAMPLE_DIGITS = "01234"  # tenth character of the line id that puts it in the fixed sample
CONTACT_TYPES = ["04", "05", "08"]  # customer contact types pivoted into columns
OWN_RELATION = "01"  # contact or address held by the customer themself
EMAIL_BILL_TYPES = ["I", "K", "A", "0", "G", "5", "E"]  # bill types delivered by e-mail
POSTAL_BILL_TYPES = ["1", "4", "C", "8"]  # bill types delivered by post
OTHER_ADDRESS_TYPES = ["01", "03"]


def active_lines(subscribers: DataFrame, sample_digits: str | None = SAMPLE_DIGITS) -> DataFrame:
    """Active lines of the main companies and service types with their contract
    keys; optionally only the fixed sample of ids whose tenth character is one
    of ``sample_digits``."""
    lines = subscribers.where((F.col("status") == ACTIVE) & F.col("company_class").isin(MAIN_COMPANIES)
                              & F.col("service_type").isin(LINE_SERVICE_TYPES))
    if sample_digits is not None:
        tenth = F.substring(F.col("subscriber_id").cast("string"), 10, 1)
        lines = lines.where(tenth.isin(list(sample_digits)))
    return lines.select("subscriber_id", "customer_id", "account_id", "contract_id", "phone")


def line_contacts(subscribers: DataFrame) -> DataFrame:
    """Contact records read off the lines themselves: each line's phone number
    (type 04) and e-mail (type 05) as its customer's own contacts."""
    own = F.array(F.struct(F.lit("04").alias("contact_type"), F.col("phone").alias("value")),
                  F.struct(F.lit("05").alias("contact_type"), F.col("email").alias("value")))
    return (subscribers.select("customer_id", F.lit(OWN_RELATION).alias("relation"), "company_class", F.inline(own))
            .where(F.col("value").isNotNull()))


def contact_columns(contacts: DataFrame, value_col: str = "value") -> DataFrame:
    """One column per contact type (``contact_04`` ...) for each customer, from
    contact records (customer_id, relation, company_class, contact_type, value).
    Only the customer's own contacts of the main companies count; the greatest
    value of a type wins."""
    own = contacts.where((F.col("relation") == OWN_RELATION) & F.col("company_class").isin(MAIN_COMPANIES)
                         & F.col("contact_type").isin(CONTACT_TYPES))
    pivoted = own.groupBy("customer_id").pivot("contact_type", CONTACT_TYPES).agg(F.max(value_col))
    return pivoted.select("customer_id", *[F.col(t).alias(f"contact_{t}") for t in CONTACT_TYPES])


def billing_contacts(subscribers: DataFrame) -> DataFrame:
    """Per account of company class T: the billing e-mail or postal address id,
    chosen by bill type."""
    rows = subscribers.where(F.col("company_class") == "T")
    return rows.groupBy("account_id").agg(
        F.max(F.when(F.col("bill_type").isin(EMAIL_BILL_TYPES), F.col("email"))).alias("billing_email"),
        F.max(F.when(F.col("bill_type").isin(POSTAL_BILL_TYPES), F.col("billing_address_id")))
        .alias("billing_address_id"))


def customer_addresses(subscribers: DataFrame) -> DataFrame:
    """Per customer of the main companies: sign-up address and greatest other address id."""
    rows = subscribers.where(F.col("company_class").isin(MAIN_COMPANIES))
    return rows.groupBy("customer_id").agg(F.max("signup_address_id").alias("signup_address_id"),
                                           F.max("other_address_id").alias("other_address_id"))


def latest_location(home_profiles: DataFrame) -> DataFrame:
    """Each line's weekday night-time area code from its newest snapshot.

    One aggregate with map-side combining: no line's history is gathered in
    one place, and (line, day) is unique so the newest row is a single row."""
    newest = home_profiles.groupBy("subscriber_id").agg(
        F.max_by(F.struct("dt", "wd_night_code"), "dt").alias("_n"))
    return newest.select("subscriber_id", F.col("_n.dt").alias("dt"), F.col("_n.wd_night_code").alias("night_area_code"))


def device_identity(subscribers: DataFrame) -> DataFrame:
    """Each line's device model and serial, and the SHA-256 of its MAC exactly as stored."""
    return subscribers.select("subscriber_id", "device_model", "device_serial",
                              F.sha2(F.col("device_mac"), 256).alias("mac_sha256"))


def preferred_address(lines: DataFrame, billing: DataFrame, addresses: DataFrame, location: DataFrame) -> DataFrame:
    """The first address present (billing, sign-up, other) and the rank of its
    source: 1 billing, 2 sign-up, 3 estimated area, 4 other, 5 none. The
    estimated area changes the rank only, never the address."""
    j = (lines.select("subscriber_id", "customer_id", "account_id")
         .join(billing.select("account_id", F.col("billing_address_id").alias("_bill")), "account_id", "left")
         .join(addresses.select("customer_id", F.col("signup_address_id").alias("_sign"),
                                F.col("other_address_id").alias("_other")), "customer_id", "left")
         .join(location.select("subscriber_id", F.col("night_area_code").alias("_area")), "subscriber_id", "left"))
    rank = (F.when(F.col("_bill").isNotNull(), 1).when(F.col("_sign").isNotNull(), 2)
            .when(F.col("_area").isNotNull(), 3).when(F.col("_other").isNotNull(), 4).otherwise(5))
    return j.select("subscriber_id", F.coalesce("_bill", "_sign", "_other").alias("address_id"),
                    rank.cast("int").alias("address_rank"))


def customer_master(lines: DataFrame, billing: DataFrame, contacts: DataFrame | None, devices: DataFrame,
                    preferred: DataFrame, address_keys: DataFrame | None) -> DataFrame:
    """One row per line: contract keys, person id ('1' + line id), contacts,
    billing e-mail, device, preferred address with its rank and address key."""
    m = (lines.join(billing.select("account_id", "billing_email"), "account_id", "left")
         .join(devices, "subscriber_id", "left")
         .join(preferred, "subscriber_id", "left"))
    if contacts is not None:
        m = m.join(contacts, "customer_id", "left")
    else:
        for t in CONTACT_TYPES:
            m = m.withColumn(f"contact_{t}", F.lit(None).cast("string"))
    if address_keys is not None:
        m = m.join(address_keys.select("address_id", "address_key"), "address_id", "left")
    else:
        m = m.withColumn("address_key", F.lit(None).cast("string"))
    return m.select("subscriber_id", F.concat(F.lit("1"), F.col("subscriber_id").cast("string")).alias("person_id"),
                    "customer_id", "account_id", "contract_id", "phone",
                    *[f"contact_{t}" for t in CONTACT_TYPES], "billing_email",
                    "device_model", "device_serial", "mac_sha256", "address_id", "address_rank", "address_key")
