"""Row rules: which lines pass, and the first rule a bad line breaks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from akindo.functions.parsing import parse_int_text, parse_iso_date, utc_day
from akindo.operators import quality
from fixtures import raw_feed, raw_line


@pytest.mark.parametrize(
    "text,value",
    [("12", 12), ("-1", -1), ("2.0", 2), ("2.00", 2), ("007", 7), ("0", 0),
     (" 3", None), ("３", None), ("1,980", None), ("¥3980", None), ("abc", None), ("2.", None),
     ("+5", None), ("2.5", None), ("99999999999", None), ("3000000000", None), (None, None)],
)
def test_integer_text(spark, text, value):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_int_text("s")).first()[0] == value


@pytest.mark.parametrize(
    "text,value",
    [("2024-03-15", dt.date(2024, 3, 15)), ("2024/03/15", None), ("20240315", None),
     ("2024-02-30", None), ("2023-13-01", None), (" 2024-03-15", None), ("2024-3-5", None),
     ("2024-02-29", dt.date(2024, 2, 29)), (None, None)],
)
def test_iso_date(spark, text, value):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_iso_date("s")).first()[0] == value


def test_utc_day_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 4, 2, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert df.select(utc_day("t")).first()[0] == dt.date(2025, 4, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


CASES = [
    (raw_line("A1"), None),
    (raw_line("A2", quantity="0"), ("quantity", "positive")),
    (raw_line("A3", quantity="-1"), ("quantity", "positive")),
    (raw_line("A4", status="unknown"), ("status", "in_set")),
    (raw_line("A5", status="Completed"), ("status", "in_set")),
    (raw_line("A6", product_id="P999"), ("product_id", "in_set")),
    (raw_line("A7", product_id=" P002"), ("product_id", "in_set")),
    (raw_line("A8", quantity="abc"), ("quantity", "type")),
    (raw_line("A9", unit_price="1,980"), ("unit_price", "type")),
    (raw_line("A9b", quantity="5\n"), ("quantity", "type")),
    (raw_line("A9c", unit_price="450\r\n"), ("unit_price", "type")),
    (raw_line("A9d", date="2024-09-05\n"), ("order_date", "type")),
    (raw_line("A10", date="2024-02-30"), ("order_date", "type")),
    (raw_line("A11", date=None), ("order_date", "not_null")),
    (raw_line(None), ("order_id", "not_null")),
    (raw_line("A13", customer_name=None), ("customer_name", "not_null")),
    # Two broken fields: the earlier column is reported.
    (raw_line("A14", product_id="P999", quantity="0"), ("product_id", "in_set")),
    (raw_line("A15", quantity="2.0", unit_price="3000000000"), ("unit_price", "type")),
    (raw_line("A16", status=None), ("status", "not_null")),
    (raw_line("A17", customer_name="NA"), None),
]


def test_first_failure_per_line(spark):
    feed = raw_feed(spark, [c[0] for c in CASES])
    got = {(r["order_id"]): (r["failed_column"], r["check"]) for r in quality.rejected_rows(feed).collect()}
    for line, expected in CASES:
        if expected is None:
            assert line[0] not in got
        else:
            assert got[line[0]] == expected, line[0]


def test_valid_plus_rejected_is_every_line(spark):
    lines = [c[0] for c in CASES] + [CASES[0][0]]
    feed = raw_feed(spark, lines)
    valid = quality.valid_rows(feed)
    assert valid.count() + quality.rejected_rows(feed).count() == len(lines)
    # Identical lines are both kept, typed, with text untouched.
    a1 = valid.where(F.col("order_id") == "A1").collect()
    assert len(a1) == 2 and a1[0]["quantity"] == 3 and a1[0]["order_date"] == dt.date(2024, 9, 5)


def test_allowed_products_are_a_parameter(spark):
    from akindo.schema import OrderRules

    feed = raw_feed(spark, [raw_line("B1", product_id="P008")])
    assert quality.valid_rows(feed).count() == 0
    rules = OrderRules(products=("P001", "P008"))
    assert quality.valid_rows(feed, rules).count() == 1


def test_batch_failure_cases(spark):
    long_name = "x" * 101
    lines = [raw_line("D1"), raw_line("D1"), raw_line("D2", customer_name=long_name), raw_line("D3", quantity="0")]
    valid = quality.valid_rows(raw_feed(spark, lines))
    cases = {(r["column"], r["check"], r["failure_case"], r["n_rows"]) for r in quality.failure_cases(valid).collect()}
    assert cases == {("order_id", "unique", "D1", 2), ("customer_name", "max_length", long_name, 1)}


def test_a_repeat_whose_twin_was_dropped_passes(spark):
    lines = [raw_line("E1"), raw_line("E1", quantity="0")]
    valid = quality.valid_rows(raw_feed(spark, lines))
    assert quality.failure_cases(valid).count() == 0


def test_check_domain_and_positive_keep_repeats(spark):
    lines = [raw_line("F1", product_id=None, status="shipped"), raw_line("F1", product_id=None, status="shipped"),
             raw_line("F2", quantity="0", unit_price="-5")]
    feed = raw_feed(spark, lines)
    dom = sorted((r["column"], r["value"]) for r in quality.check_domain(feed).collect())
    assert dom == [("product_id", None), ("product_id", None), ("status", "shipped"), ("status", "shipped")]
    pos = sorted((r["column"], r["value"]) for r in quality.check_positive(feed).collect())
    assert pos == [("quantity", 0), ("unit_price", -5)]


def test_primary_key_check(spark):
    from fixtures import orders

    staging = orders(spark, [("K1", None, None, None, None, None, None, None, None)] * 2
                     + [(None, None, None, None, None, None, None, None, None)])
    got = {(r["order_id"], r["problem"], r["rows"]) for r in quality.check_primary_key(staging).collect()}
    assert got == {("K1", "repeated", 2), (None, "null", 1)}


def test_frame_schema_raises_with_its_violations(spark):
    from fixtures import orders

    good = orders(spark, [("G1", "C", "n", "P001", "p", 1, 1, dt.date(2024, 1, 1), "completed")])
    assert quality.require_frame_schema(good) is good
    bad = orders(spark, [("G2", None, "n", "P009", "p", 0, 1, dt.date(2024, 1, 1), "done")])
    with pytest.raises(quality.Violations) as err:
        quality.require_frame_schema(bad)
    found = {(r["column"], r["check"]) for r in err.value.violations.collect()}
    assert found == {("customer_id", "not_null"), ("quantity", "greater_than_0"), ("product_id", "isin"), ("status", "isin")}
    with pytest.raises(quality.Violations):
        quality.require_frame_schema(good.withColumn("quantity", F.col("quantity").cast("string")))


def test_loadable_batch_raises_with_all_failure_cases(spark):
    lines = [raw_line("H1"), raw_line("H1"), raw_line("H2", customer_id="C-123456789")]
    valid = quality.valid_rows(raw_feed(spark, lines))
    with pytest.raises(quality.Violations) as err:
        quality.require_loadable(valid)
    assert {(r["column"], r["check"]) for r in err.value.violations.collect()} == {("order_id", "unique"), ("customer_id", "max_length")}
    ok = quality.valid_rows(raw_feed(spark, [raw_line("H3")]))
    assert quality.require_loadable(ok) is ok
