"""Source readers on small files written by the test."""

import os
import tempfile

from linescope.plans import visits
from linescope.plans.common import Tables
from linescope.sources import schemas
from linescope.sources.readers import read_building_registry, read_extract


def test_registry_keeps_extended_hangul_and_empty_fields(spark):
    root = tempfile.mkdtemp(prefix="registry-")
    os.makedirs(os.path.join(root, "2026", "12"))
    # A made-up registry line: '똠' exists in the legacy encoding's extension only; the village is empty.
    fields = ["1111010100", "가나특별시", "다라구", "똠방동", "", "0", "12", "0", "111104100001", "사아로", "0",
              "45", "0", "똠빌딩", "101동", "1111010100100000000000001", "01", "1111051000", "똠방1동", "extra"]
    with open(os.path.join(root, "2026", "12", "build_seoul.txt"), "wb") as fh:
        fh.write(("|".join(fields) + "\n").encode("cp949"))
    with open(os.path.join(root, "2026", "notes.txt"), "wb") as fh:
        fh.write("not a registry file\n".encode("cp949"))
    rows = read_building_registry(spark, root).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.legal_neighbourhood, r.name, r.village, r.lot, r.admin_neighbourhood) == ("똠방동", "똠빌딩", "", 12,
                                                                                      "똠방1동")


def test_extract_types_fields_and_keeps_empty_text(spark):
    path = tempfile.mkdtemp(prefix="extract-")
    # Made-up extract lines split on \x02; a bad number becomes NULL, \N is NULL, an empty field stays empty.
    lines = ["111\x0201\x0220160101\x021", "x12\x0203\x02\x022", "333\x02\\N\x02 20111111\x022"]
    with open(os.path.join(path, "part-0.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    got = {tuple(r) for r in read_extract(spark, path, schemas.ANNIVERSARIES).collect()}
    assert got == {(111, "01", "20160101", "1"), (None, "03", "", "2"), (333, None, " 20111111", "2")}


def test_larger_tables_are_read_by_more_tasks(spark, sf_small):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "48m")
    Tables(session, sf_small)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == f"{16 << 20}b"
    assert session.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes") == f"{32 << 20}b"
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "48m"  # set by hand, so kept


def test_few_shuffle_partitions_do_not_make_larger_tasks(spark, sf_small):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    plan = visits.dwell_intervals(session, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(" in plan and ", 400)" in plan and ", 8)" not in plan
