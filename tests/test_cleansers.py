"""Hand-written cases for the id, email, landline and mobile cleansers."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from linkwise.functions.conform import id_reject_reason, int32_or_null
from linkwise.functions.contact import email_clean, landline_clean
from linkwise.functions.phones import mobile_clean, mobile_valid, with_phone_parts
from linkwise.sources.tables import read_phone_plan


def _one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_integer_ids(spark):
    values = [" 123 ", "+5", "-7", "007", "123.0", "x123", "99999999999", "2147483647", "-2147483648", "", None]
    assert _one_column(spark, values, int32_or_null) == [123, 5, -7, 7, None, None, None, 2147483647, -2147483648, None, None]
    reasons = _one_column(spark, values, id_reject_reason)
    assert reasons == [None, None, None, None, "malformed", "malformed", "out_of_range", None, None, "malformed", "missing"]


EMAIL_CASES = [
    ("ann.lee+x@example.co.uk", "ann.lee+x@example.co.uk"),
    ("ANN@Example.COM", "ANN@Example.COM"),
    ("ann@example.", "ann@example."),
    ("ann@example", None),
    ("ann@example.c0m", None),
    ("o'neil@example.com", None),
    (" ann@example.com", None),
    ("ann@example.com\n", None),
    ("ann@exämple.com", None),
    ("", None),
    (None, None),
]


def test_email(spark):
    got = _one_column(spark, [v for v, _ in EMAIL_CASES], email_clean)
    assert got == [e for _, e in EMAIL_CASES]


LANDLINE_CASES = [
    ("202-555-0143", "2025550143"),
    ("2025550143", "2025550143"),
    ("abc-def-ghij", "abcdefghij"),
    ("(202) 555-0143", None),
    ("1-202-555-0143", None),
    ("éééééééééé", "éééééééééé"),
    (None, None),
]


def test_landline(spark):
    got = _one_column(spark, [v for v, _ in LANDLINE_CASES], landline_clean)
    assert got == [e for _, e in LANDLINE_CASES]


MOBILE_CASES = [
    ("(202) 555-0143", "US", "12025550143", True),
    ("1-202-555-0143", "US", "12025550143", True),
    ("07400 123456", "GB", "447400123456", True),
    ("+44 7400 123456", "US", "447400123456", True),
    ("011 44 7400 123456", "US", "447400123456", True),
    ("+1 202 555 0143", None, "12025550143", True),
    ("202-555-014399", "US", "12025550143", True),
    ("202-555-0143 99999999", "US", "12025550143", True),
    ("555-01", "US", "155501", False),
    ("555-01" + "0" * 13, "US", None, False),
    ("202-555-0143", "United States", None, False),
    ("202-555-0143", "us", None, False),
    ("n/a", "US", None, False),
    ("9123456789", "IN", "919123456789", True),
    ("0011 61 412 345 678", "AU", "61412345678", True),
    ("+", "US", None, False),
]


@pytest.mark.parametrize("number,country,clean,valid", MOBILE_CASES)
def test_mobile(spark, number, country, clean, valid):
    plan = read_phone_plan(spark, data_dir())
    df = spark.createDataFrame([(number, country)], "MobilePhone string, Country string")
    out, parts = with_phone_parts(df, plan)
    row = out.select(mobile_clean(parts).alias("c"), mobile_valid(parts).alias("v")).first()
    assert (row["c"], row["v"]) == (clean, valid)


def test_mobile_null_number(spark):
    plan = read_phone_plan(spark, data_dir())
    df = spark.createDataFrame([(None, "US")], "MobilePhone string, Country string")
    out, parts = with_phone_parts(df, plan)
    row = out.select(mobile_clean(parts).alias("c"), mobile_valid(parts).alias("v")).first()
    assert (row["c"], row["v"]) == (None, False)


def test_label_time_and_stamp_ignore_session_time_zone(spark):
    from linkwise.functions.keys import audit_stamp, label_time

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2024_01_01_00_00_00",), ("2024_13_01_00_00_00",), ("junk",)], "b string")
        rows = df.select(F.unix_seconds(label_time(F.col("b"))).alias("t"), audit_stamp(F.col("b")).alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(r.t, r.s) for r in rows] == [(1704067200, "01-01-2024 00:00:00"), (None, None), (None, None)]
