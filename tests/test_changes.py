"""Kept sales totals and the change feed of the fact, against the fact tables themselves. The orders are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from akindo.plans.change_feed import fact_changes
from akindo.plans.daily import ensure_tables, load_days
from akindo.sources.warehouse import Warehouse
from fixtures import at, orders, raw_feed, raw_line

DAYS = [dt.date(2024, 9, d) for d in (6, 7, 8, 9)]
FEED = [
    raw_line("A", "2024-09-05", quantity="1", received_at=at("2024-09-06")),
    raw_line("B", "2024-09-05", received_at=at("2024-09-06")),
    # A changes its date and quantity.
    raw_line("A", "2024-09-06", quantity="2", received_at=at("2024-09-07")),
    raw_line("S", "2024-09-06", "pending", received_at=at("2024-09-07")),
    # C repeats, so this day fails.
    raw_line("C", "2024-09-07", received_at=at("2024-09-08")),
    raw_line("C", "2024-09-07", received_at=at("2024-09-08")),
    raw_line("S", "2024-09-08", "completed", received_at=at("2024-09-09")),
    raw_line("D", "2024-09-08", "no status", received_at=at("2024-09-09")),
]


def _warehouse(spark, root) -> Warehouse:
    wh = Warehouse(spark, str(root))
    ensure_tables(wh)
    day = dt.date(2024, 9, 1)
    staged = [("S", "C1", "Ann", "P001", "cap", 1, 10, day, "pending"), ("T", "C1", "Ann", "P001", "cap", 1, 10, day, "pending"),
              ("U", "C9", None, "P001", "cap", 1, 10, day, "pending")]
    wh.write("staging_orders", orders(spark, staged))
    # The fact holds T out of date and an order that staging lacks.
    wh.write("fact_orders", spark.createDataFrame(
        [("T", "C1", "P001", day, 7, 10, 70, "pending"), ("V", "C7", "P003", day, 1, 5, 5, "completed")], wh.read("fact_orders").select(
            "order_id", "customer_id", "product_id", "order_date", "quantity", "unit_price", "amount", "status").schema))
    return wh


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _applied(fact: list, changes: list) -> dict:
    held = {r["order_id"]: r.asDict() for r in fact}
    for r in sorted(changes, key=lambda r: (r["receive_day"], r["change"] != "before")):
        row = {k: v for k, v in r.asDict().items() if k not in ("receive_day", "change", "log_partition")}
        if r["change"] == "before":
            assert held.pop(r["order_id"]) == row
        else:
            assert r["order_id"] not in held
            held[r["order_id"]] = row
    return held


def test_changes_read_each_table_once(spark, tmp_path):
    wh = _warehouse(spark, tmp_path)
    wh.write("dim_customer", spark.createDataFrame([("C9", "Eve")], "customer_id string, customer_name string"))
    line = wh.read("staging_orders").where("order_id = 'S'").withColumn("receive_day", F.lit(DAYS[0])).withColumn("quantity", F.lit(3))
    line = spark.createDataFrame(line.collect(), line.schema)
    told = fact_changes(wh, line, DAYS[0])
    # Staging's S gives way to the line of the same day; U has no name of its own, but its customer has one.
    assert sorted((r["order_id"], r["change"], r["quantity"]) for r in told.collect()) == [
        ("S", "insert", 3), ("T", "after", 1), ("T", "before", 7), ("U", "insert", 1),
    ]
    assert told._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2
