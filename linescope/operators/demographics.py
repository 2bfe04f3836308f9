"""Demographics: tenure, data use and household signals.

Signals use 'Y' for evidence and '#' for "no evidence" (not "no").
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linescope.functions import parse_day
from linescope.sources.readers import parse_date_arg

YES, NO_EVIDENCE = "Y", "#"

# Anniversary kinds: wedding, spouse's birthday, child's birthday (08-12).
WEDDING_KINDS = ["01"]
SPOUSE_BIRTH_KINDS = ["03"]
CHILD_BIRTH_KINDS = ["08", "09", "10", "11", "12"]
# Kinds that give a customer a row even without a usable date.
SIGNAL_KINDS = ["01", "02", "03", "08", "09", "10", "11", "12", "22"]

SPOUSE_RELATION, CHILD_RELATION = "031", "050"  # family relation codes
MEMBER_CARD_DIGITS = 10
ACTIVE_STATUSES = ["AC", "SP"]
PACKET_BYTES = 512


def _latest(kinds, date, calendar):
    """Greatest counting date of the kinds and the calendar of a row with that
    date (greatest calendar on ties), taken together as one struct."""
    picked = F.max(F.when(F.col("kind").isin(kinds) & date.isNotNull(), F.struct(date.alias("d"), calendar.alias("c"))))
    return picked


def anniversary_signals(anniversaries: DataFrame) -> DataFrame:
    """Marriage and child signals per customer from anniversary records."""
    trimmed = F.trim(F.col("anniversary_date"))
    date = F.when(F.length(trimmed) == 8, trimmed)
    agg = (anniversaries.where(F.col("kind").isin(SIGNAL_KINDS))
           .groupBy("customer_id")
           .agg(_latest(WEDDING_KINDS, date, F.col("calendar")).alias("w"),
                _latest(SPOUSE_BIRTH_KINDS, date, F.col("calendar")).alias("s"),
                _latest(CHILD_BIRTH_KINDS, date, F.col("calendar")).alias("k")))
    married = F.when(F.col("w.d").isNotNull() | F.col("s.d").isNotNull(), YES).otherwise(NO_EVIDENCE)
    child = F.when(F.col("k.d").isNotNull(), YES).otherwise(NO_EVIDENCE)
    return agg.select("customer_id", married.alias("married"),
                      F.col("w.d").alias("wedding_date"), F.col("w.c").alias("wedding_calendar"),
                      F.col("s.d").alias("spouse_birth_date"), F.col("s.c").alias("spouse_birth_calendar"),
                      child.alias("has_child"),
                      F.col("k.d").alias("child_birth_date"), F.col("k.c").alias("child_birth_calendar"))


def service_usage(subscribers: DataFrame, as_of) -> DataFrame:
    """Per line and usage month: status, whole years of tenure and bytes used.

    Tenure is 0 unless the start date is 8 characters of valid ``yyyyMMdd``;
    bytes are NULL if any packet count is NULL."""
    day = parse_date_arg(as_of)
    start = F.when(F.length("start_date") == 8, parse_day("start_date", "yyyyMMdd"))
    tenure = F.when(start.isNotNull(), F.floor(F.datediff(F.lit(day), start) / 365)).otherwise(0)
    data = (F.col("packets") + F.col("lte_packets") + F.col("web_packets")) * PACKET_BYTES
    return subscribers.select("subscriber_id", "customer_id", "usage_month", "status",
                              tenure.cast("int").alias("tenure_years"), data.cast("bigint").alias("data_bytes"),
                              "voice_seconds")


def family_signals(card_pay: DataFrame, changes: DataFrame, autopay: DataFrame, members: DataFrame,
                   accounts: DataFrame) -> DataFrame:
    """Spouse and child evidence per line from four relation sources.

    - ``card_pay`` (subscriber_id, relation)
    - ``changes`` (account_id, relation), through the account's main line
    - ``autopay`` (account_id, depositor_relation, agent_relation), through the main line
    - ``members`` (subscriber_id, relation, card_number); a row whose card number
      is not 10 characters still gives the line a row, with no evidence
    - ``accounts`` (main_subscriber_id, account_id)
    Lines with no spouse or child code in any source give no row, except
    through the membership rule above.
    """
    codes = [SPOUSE_RELATION, CHILD_RELATION]
    main = accounts.select(F.col("main_subscriber_id").alias("subscriber_id"), "account_id")
    parts = [
        card_pay.where(F.col("relation").isin(codes)).select("subscriber_id", "relation"),
        changes.where(F.col("relation").isin(codes)).join(main, "account_id").select("subscriber_id", "relation"),
        autopay.select("account_id", F.explode(F.array("depositor_relation", "agent_relation")).alias("relation"))
        .where(F.col("relation").isin(codes)).join(main, "account_id").select("subscriber_id", "relation"),
        members.where(F.col("relation").isin(codes)).select(
            "subscriber_id",
            F.when(F.length("card_number") == MEMBER_CARD_DIGITS, F.col("relation")).alias("relation")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("subscriber_id").agg(
        F.coalesce(F.max(F.when(F.col("relation") == SPOUSE_RELATION, YES)), F.lit(NO_EVIDENCE)).alias("married"),
        F.coalesce(F.max(F.when(F.col("relation") == CHILD_RELATION, YES)), F.lit(NO_EVIDENCE)).alias("has_child"))


def demographic_profile(usage: DataFrame, anniversaries_signals: DataFrame, family: DataFrame | None = None
                        ) -> DataFrame:
    """Per active or suspended line and month: married and has-child signals.

    A child in either source implies marriage. Without ``family`` (relation
    evidence per line) only the anniversary signals count."""
    lines = usage.where(F.col("status").isin(ACTIVE_STATUSES)).select("subscriber_id", "customer_id", "usage_month")
    ann = anniversaries_signals.select("customer_id", F.col("married").alias("_am"), F.col("has_child").alias("_ac"))
    joined = lines.join(ann, "customer_id", "left")
    if family is not None:
        joined = joined.join(family.select("subscriber_id", F.col("married").alias("_fm"),
                                           F.col("has_child").alias("_fc")), "subscriber_id", "left")
    else:
        joined = joined.withColumn("_fm", F.lit(None).cast("string")).withColumn("_fc", F.lit(None).cast("string"))
    child = (F.col("_ac") == YES) | (F.col("_fc") == YES)
    spouse = (F.col("_am") == YES) | (F.col("_fm") == YES)
    child = F.coalesce(child, F.lit(False))
    spouse = F.coalesce(spouse, F.lit(False))
    return joined.select("subscriber_id", "usage_month",
                         F.when(spouse | child, YES).otherwise(NO_EVIDENCE).alias("married"),
                         F.when(child, YES).otherwise(NO_EVIDENCE).alias("has_child"))
