"""Reports over a few worked orders: warehouse reports count every status, raw ones only completed."""

from __future__ import annotations

from akindo.operators import quality, reports, star
from akindo.schema import DIM_DATE, DIM_PRODUCT, FACT_ORDERS
from fixtures import REPORT_LINES, raw_feed


def _star(spark):
    feed = raw_feed(spark, REPORT_LINES)
    staging = quality.valid_rows(feed).drop("file_name", "received_at")
    dim_date = star.insert_dim_date(staging, spark.createDataFrame([], DIM_DATE.schema))
    dim_product = star.upsert_dim_product(staging, spark.createDataFrame([], DIM_PRODUCT.schema))
    fact = star.upsert_fact_orders(staging, spark.createDataFrame([], FACT_ORDERS.schema))
    return feed, fact, dim_date, dim_product


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_warehouse_reports(spark):
    _, fact, dim_date, dim_product = _star(spark)
    assert rows(reports.monthly_sales(fact, dim_date)) == [(2023, 11, 4500, 2), (2023, 12, 5700, 3), (2024, 1, 2250, 1)]
    assert rows(reports.product_sales_ranking(fact, dim_product)) == [
        ("傘", 4800, 4), ("帽子", 4500, 5), ("靴下", 3150, 7)
    ]
    assert rows(reports.status_summary(fact)) == [("completed", 3, 8400), ("pending", 2, 1800), ("cancelled", 1, 2250)]


def test_raw_reports(spark):
    feed, *_ = _star(spark)
    assert rows(reports.raw_monthly_sales(feed)) == [(2023, 11, 3600, 1), (2023, 12, 4800, 2)]
    assert rows(reports.raw_product_sales_ranking(feed)) == [("傘", 4800, 4), ("帽子", 3600, 4)]
    assert rows(reports.raw_status_summary(feed)) == [("completed", 3, 8400), ("pending", 2, 1800), ("cancelled", 1, 2250)]


def test_two_ids_with_one_name_give_one_row(spark):
    fact = spark.createDataFrame(
        [("O1", "C1", "P001", None, 1, 100, 100, "completed"), ("O2", "C1", "P008", None, 2, 100, 200, "completed")],
        FACT_ORDERS.schema,
    )
    dim = spark.createDataFrame([("P001", "傘", 100), ("P008", "傘", 100)], DIM_PRODUCT.schema)
    assert rows(reports.product_sales_ranking(fact, dim)) == [("傘", 300, 3)]


def test_amount_does_not_overflow(spark):
    from fixtures import orders

    staging = orders(spark, [("O1", "C1", "n", "P001", "p", 100000, 100000, None, "completed")])
    assert star.fact_projection(staging).first()["amount"] == 10_000_000_000


def test_monthly_sales_broadcasts_the_calendar_and_aggregates_first(spark):
    _, fact, dim_date, _ = _star(spark)
    plan = reports.monthly_sales(fact, dim_date)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
