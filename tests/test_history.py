"""Orders and customers through time, on small made-up rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from akindo.operators.history import customer_history, customer_retention, monthly_sales_as_of, staging_lag_by_day
from akindo.operators.quality import valid_rows
from akindo.operators.star import fact_source
from akindo.operators.strict import star_breaches
from akindo.plans.daily import ensure_tables, strict_star_load
from akindo.sources.warehouse import Warehouse
from fixtures import at, orders, raw_feed, raw_line


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _order(order_id, customer, name, day, quantity=1, price=10, product="P001", product_name="cap", status="completed"):
    return (order_id, customer, name, product, product_name, quantity, price, day, status)


def test_corrections_restate_later_months_only(spark):
    lines = [
        raw_line("A", "2024-01-10", quantity="1", unit_price="100", received_at=at("2024-01-11")),
        raw_line("A", "2024-01-10", quantity="1", unit_price="100", received_at=at("2024-01-12")),
        # Received together: the later date counts, then the larger amount.
        raw_line("A", "2024-02-01", quantity="2", unit_price="100", received_at=at("2024-04-02")),
        raw_line("A", "2024-02-01", quantity="3", unit_price="100", received_at=at("2024-04-02")),
        raw_line("A", "2024-01-31", quantity="9", unit_price="100", received_at=at("2024-04-02")),
        raw_line("B", "2024-01-20", quantity="1", unit_price="7", received_at=at("2024-02-01")),
        raw_line("C", "no date", received_at=at("2024-09-01")),
    ]
    jan, feb, march, april = (dt.date(2024, m, 1) for m in (1, 2, 3, 4))
    assert _rows(monthly_sales_as_of(valid_rows(raw_feed(spark, lines)))) == [
        (jan, jan, 1, 100), (feb, jan, 2, 107), (march, jan, 2, 107), (april, jan, 1, 7), (april, feb, 1, 300),
    ]


def test_a_name_that_comes_back_starts_another_period(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3, 4)]
    rows = [
        _order("A", "C1", "Ann", days[0]), _order("B", "C1", "Bea", days[1]), _order("C", "C1", "Ann", days[1]),
        _order("D", "C1", "Bea", days[2]), _order("E", "C1", "Ann", days[3]), _order("F", "C1", None, days[3]),
        _order("G", None, "Cy", days[0]), _order("H", "C2", "Dan", None), _order("I", "C2", "Dan ", days[0]),
    ]
    assert _rows(customer_history(orders(spark, rows))) == [
        ("C1", "Ann", days[0], days[1], False), ("C1", "Ann", days[3], None, True),
        ("C1", "Bea", days[2], days[2], False), ("C2", "Dan ", days[0], None, True),
    ]


def test_retention_counts_each_customer_once_a_month(spark):
    rows = [
        _order("A", "C1", "x", dt.date(2023, 12, 1)), _order("B", "C1", "x", dt.date(2024, 1, 9)),
        _order("C", "C1", "x", dt.date(2024, 1, 9), status="cancelled"), _order("D", "C2", "x", dt.date(2023, 12, 31)),
        _order("E", "C3", "x", dt.date(2024, 1, 1)),
    ]
    dec, jan = dt.date(2023, 12, 1), dt.date(2024, 1, 1)
    assert _rows(customer_retention(fact_source(orders(spark, rows)))) == [
        (dec, 0, 2, 20, 1.0), (dec, 1, 1, 20, 0.5), (jan, 0, 1, 10, 1.0),
    ]


def test_staging_may_equal_any_of_the_tied_latest_lines(spark):
    tied = [raw_line("A", "2024-01-10", quantity=q, received_at=at("2024-01-11")) for q in ("1", "2")]
    others = [
        raw_line("B", "2024-01-10", quantity="1", received_at=at("2024-01-11")),
        raw_line("B", "2024-01-12", quantity="2", received_at=at("2024-01-13")),
        raw_line("C", "2024-01-12", received_at=at("2024-01-13")),
        raw_line("D", "2024-01-10", received_at=at("2024-01-13")),
    ]
    line = raw_line("A")
    stored = [(k, *line[1:5], q, 450, dt.date(2024, 1, 10), s) for k, q, s in (("A", 1, "completed"), ("B", 1, "completed"), ("D", 3, None))]
    lag = staging_lag_by_day(valid_rows(raw_feed(spark, tied + others)), orders(spark, stored), dt.date(2024, 1, 10))
    assert _rows(lag) == [(dt.date(2024, 1, 10), 0, 1, True), (dt.date(2024, 1, 12), 1, 1, False)]


def test_any_breach_leaves_the_star_as_it_is(spark, tmp_path):
    day = dt.date(2024, 1, 1)
    wh = Warehouse(spark, str(tmp_path))
    ensure_tables(wh)
    good = [_order("A", "C1", "Ann", day), _order("B", "C1", None, day)]
    bad = [_order("C", "C2", None, day), _order("D", None, "x" * 101, day), _order("E", "C1", "Ann", None, price=11)]
    wh.write("staging_orders", orders(spark, good + bad))
    want = [
        ("dim_customer", "C2", "customer_name", "not_null"), ("dim_product", "P001", "product_id", "unique"),
        ("fact_orders", "D", "customer_id", "not_null"), ("fact_orders", "E", "order_date", "not_null"),
    ]
    stars = ("dim_customer", "dim_product", "dim_date", "fact_orders")
    before = [wh.version(name) for name in stars]
    assert _rows(strict_star_load(wh)) == want
    assert [wh.version(name) for name in stars] == before
    wh.write("staging_orders", orders(spark, good))
    assert _rows(strict_star_load(wh)) == []
    assert {r["order_id"] for r in wh.read("fact_orders").collect()} == {"A", "B"}
    assert star_breaches(orders(spark, []), wh.read("dim_customer")).isEmpty()
