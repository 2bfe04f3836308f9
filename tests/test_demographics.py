"""Demographic rules on rows made up for each rule."""

import datetime as dt

from linescope.operators import demographics as D
from linescope.sources import schemas


def test_anniversary_signals(spark):
    rows = [
        (1, "01", "19990521", "2"), (1, "01", " 20030708 ", "1"),      # the later wedding date and its calendar
        (2, "03", "1980-02-03", "1"), (2, "08", None, "1"),            # no date of eight characters: a row, no evidence
        (3, "09", "20110415", "1"), (3, "12", "20110415", "2"),        # equal dates: the greater calendar
        (4, "77", "20010101", "1"),                                    # a kind that is no signal: no row
    ]
    got = {r.customer_id: r for r in D.anniversary_signals(spark.createDataFrame(rows, schemas.ANNIVERSARIES)).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1].married, got[1].wedding_date, got[1].wedding_calendar, got[1].has_child) == ("Y", "20030708", "1", "#")
    assert (got[2].married, got[2].spouse_birth_date, got[2].has_child) == ("#", None, "#")
    assert (got[3].married, got[3].has_child, got[3].child_birth_date, got[3].child_birth_calendar) == (
        "#", "Y", "20110415", "2")


def test_service_usage(spark):
    fields = schemas.SUBSCRIBERS.fieldNames()
    day = dt.date(2026, 3, 1)

    def line(number, start, *packets):
        values = dict(zip(("packets", "lte_packets", "web_packets"), packets), subscriber_id=number, start_date=start)
        return tuple(values.get(f) for f in fields)

    before = [(day - dt.timedelta(days=n)).strftime("%Y%m%d") for n in (364, 365, 3650)]
    rows = [line(1, before[0], 1, 2, 3), line(2, before[1], 0, 0, 0), line(3, before[2], 5, None, 5),
            line(4, "20261399", 1, 1, 1), line(5, "2020-01-01", 1, 1, 1), line(6, None, 1, 1, 1)]
    got = {r.subscriber_id: (r.tenure_years, r.data_bytes)
           for r in D.service_usage(spark.createDataFrame(rows, schemas.SUBSCRIBERS), day).collect()}
    assert got == {1: (0, 6 * 512), 2: (1, 0), 3: (10, None), 4: (0, 3 * 512), 5: (0, 3 * 512), 6: (0, 3 * 512)}


def test_family_signals(spark):
    spouse, child, other = D.SPOUSE_RELATION, D.CHILD_RELATION, "999"
    accounts = spark.createDataFrame([(21, 500), (22, 501)], "main_subscriber_id long, account_id long")
    card = spark.createDataFrame([(20, spouse), (23, other), (24, None)], "subscriber_id long, relation string")
    changes = spark.createDataFrame([(500, child), (999, spouse)], "account_id long, relation string")
    autopay = spark.createDataFrame([(501, other, spouse), (501, child, None)],
                                    "account_id long, depositor_relation string, agent_relation string")
    members = spark.createDataFrame([(20, child, "9876543210"), (25, spouse, "98765"), (26, other, "9876543210")],
                                    "subscriber_id long, relation string, card_number string")
    got = {r.subscriber_id: (r.married, r.has_child)
           for r in D.family_signals(card, changes, autopay, members, accounts).collect()}
    # An unknown account names no line; a card number of the wrong length gives a row without evidence.
    assert got == {20: ("Y", "Y"), 21: ("#", "Y"), 22: ("Y", "Y"), 25: ("#", "#")}
