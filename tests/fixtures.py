"""Small hand-built feeds and tables for the tests.

Names and orders here are made up for the tests; some lines are broken on
purpose (bad numbers, impossible dates, stray spaces) to exercise the rules.
"""

from __future__ import annotations

import datetime as dt

from akindo.schema import ORDER_SCHEMA, RAW_FEED_SCHEMA

UTC = dt.timezone.utc


def at(day: str, hour: int = 3) -> dt.datetime:
    d = dt.date.fromisoformat(day)
    return dt.datetime(d.year, d.month, d.day, hour, 0, 0, tzinfo=UTC)


def raw_line(order_id, date="2024-09-05", status="completed", quantity="3", unit_price="450",
             product_id="P005", customer_id="C-717", customer_name="長谷川 凪",
             product_name="毛糸の靴下", file_name="f.csv", received_at=None):
    return (order_id, customer_id, customer_name, product_id, product_name, quantity, unit_price,
            date, status, file_name, received_at or at("2024-09-06"))


def raw_feed(spark, lines):
    return spark.createDataFrame(lines, RAW_FEED_SCHEMA)


def orders(spark, rows):
    return spark.createDataFrame(rows, ORDER_SCHEMA)


# Orders around the turn of months and of a year; each product and month mixes statuses.
REPORT_LINES = [
    raw_line("R-1", "2023-11-30", "completed", "3", "1200", "P004", "C-1", "森", "傘"),
    raw_line("R-2", "2023-12-01", "completed", "1", "1200", "P004", "C-2", "Ito Ltd", "傘"),
    raw_line("R-3", "2023-12-31", "pending", "2", "450", "P005", "C-1", "森", "靴下"),
    raw_line("R-4", "2024-01-01", "cancelled", "5", "450", "P005", "C-3", "原", "靴下"),
    raw_line("R-5", "2023-12-15", "completed", "4", "900", "P002", "C-3", "原", "帽子"),
    raw_line("R-6", "2023-11-02", "pending", "1", "900", "P002", "C-2", "Ito Ltd", "帽子"),
]
