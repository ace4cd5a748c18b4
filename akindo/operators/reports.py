"""Sales reports, from the star schema or straight from the raw feed.

The warehouse reports count every status; the raw-feed reports read the
unvalidated lines and the monthly and product ones keep only lines whose
status is exactly ``completed``. The two families therefore differ by
design, and ``monthly_report_diff`` sets them side by side.

The warehouse reports aggregate the fact by its join key first (one row per
date or product, partially aggregated before the shuffle) and only then join
the dimension, so the join sees a few thousand rows however large the fact.
Ties in every ordering are broken by the group key, nulls last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from akindo.sources.feed import typed_feed

COMPLETED = "completed"


def _amount() -> F.Column:
    return F.col("quantity").cast("long") * F.col("unit_price").cast("long")


def monthly_sales(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue and order count per (year, month) of dim_date, all statuses.

    Fact rows whose date has no dim_date row drop out. dim_date holds one
    row per calendar day, so it is broadcast.
    """
    per_day = fact.groupBy("order_date").agg(
        F.sum("amount").alias("_amount"), F.count(F.lit(1)).alias("_orders")
    )
    dates = F.broadcast(dim_date.select(F.col("date_id").alias("order_date"), "year", "month"))
    return (
        per_day.join(dates, "order_date")
        .groupBy("year", "month")
        .agg(
            F.sum("_amount").cast("long").alias("total_amount"),
            F.sum("_orders").cast("long").alias("order_count"),
        )
        .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))
    )


def product_sales_ranking(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue and units per dimension product name, highest revenue first, all statuses.

    Two product ids sharing a name give one row; fact rows with no product drop out.
    """
    per_product = fact.groupBy("product_id").agg(
        F.sum("amount").alias("_amount"), F.sum(F.col("quantity").cast("long")).alias("_quantity")
    )
    return (
        per_product.join(dim_product.select("product_id", "product_name"), "product_id")
        .groupBy("product_name")
        .agg(
            F.sum("_amount").cast("long").alias("total_amount"),
            F.sum("_quantity").cast("long").alias("total_quantity"),
        )
        .orderBy(F.desc_nulls_last("total_amount"), F.asc_nulls_last("product_name"))
    )


def status_summary(fact: DataFrame) -> DataFrame:
    """Order count and revenue per stored status, most orders first."""
    return (
        fact.groupBy("status")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("amount").cast("long").alias("total_amount"))
        .orderBy(F.desc("order_count"), F.asc_nulls_last("status"))
    )


def raw_lines(raw: DataFrame) -> DataFrame:
    """Raw feed lines typed as read, with ``amount`` (null when a factor did not parse)."""
    return typed_feed(raw).withColumn("amount", _amount())


def raw_monthly_sales(raw: DataFrame) -> DataFrame:
    """Revenue and line count per month of completed lines with a parsed date, unvalidated."""
    lines = raw_lines(raw).where((F.col("status") == COMPLETED) & F.col("order_date").isNotNull())
    return (
        lines.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.sum("amount").cast("long").alias("total_amount"), F.count(F.lit(1)).alias("order_count"))
        .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))
    )


def raw_product_sales_ranking(raw: DataFrame) -> DataFrame:
    """Revenue and units per product name as written on completed lines, unvalidated."""
    lines = raw_lines(raw).where(F.col("status") == COMPLETED)
    return (
        lines.groupBy("product_name")
        .agg(
            F.sum("amount").cast("long").alias("total_amount"),
            F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
        )
        .orderBy(F.desc_nulls_last("total_amount"), F.asc_nulls_last("product_name"))
    )


def raw_status_summary(raw: DataFrame) -> DataFrame:
    """Line count and revenue per status text exactly as given, no filter."""
    return (
        raw_lines(raw)
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("amount").cast("long").alias("total_amount"))
        .orderBy(F.desc("order_count"), F.asc_nulls_last("status"))
    )


def monthly_report_diff(warehouse_report: DataFrame, raw_report: DataFrame) -> DataFrame:
    """Full outer match of the warehouse and raw monthly reports, with the amount difference."""
    wh = warehouse_report.select(
        "year", "month", F.col("total_amount").alias("wh_amount"), F.col("order_count").alias("wh_orders")
    )
    rw = raw_report.select(
        "year", "month", F.col("total_amount").alias("raw_amount"), F.col("order_count").alias("raw_orders")
    )
    return (
        wh.join(rw, ["year", "month"], "full_outer")
        .select(
            "year",
            "month",
            "wh_amount",
            "wh_orders",
            "raw_amount",
            "raw_orders",
            (F.col("raw_amount") - F.col("wh_amount")).alias("amount_diff"),
        )
        .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))
    )


# Reference SQL for the reports, over tables named as in the warehouse and
# the raw feed table ``order_feed``; used by the tests to check the
# DataFrame versions.

MONTHLY_SALES_SQL = """
SELECT CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month,
       CAST(SUM(f.amount) AS BIGINT) AS total_amount, CAST(COUNT(*) AS BIGINT) AS order_count
FROM fact_orders f JOIN dim_date d ON f.order_date = d.date_id
GROUP BY d.year, d.month
ORDER BY year, month
"""

PRODUCT_SALES_RANKING_SQL = """
SELECT p.product_name, CAST(SUM(f.amount) AS BIGINT) AS total_amount,
       CAST(SUM(f.quantity) AS BIGINT) AS total_quantity
FROM fact_orders f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.product_name
ORDER BY total_amount DESC, product_name
"""

STATUS_SUMMARY_SQL = """
SELECT status, CAST(COUNT(*) AS BIGINT) AS order_count, CAST(SUM(amount) AS BIGINT) AS total_amount
FROM fact_orders
GROUP BY status
ORDER BY order_count DESC, status
"""

# The raw feed typed as the reader types it: integer text and exact ISO dates.
RAW_LINES_SQL = r"""
WITH typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(quantity, '-?[0-9]+(\.0+)?')
         THEN TRY_CAST(regexp_extract(quantity, '^(-?[0-9]+)', 1) AS INTEGER) END AS q,
    CASE WHEN regexp_full_match(unit_price, '-?[0-9]+(\.0+)?')
         THEN TRY_CAST(regexp_extract(unit_price, '^(-?[0-9]+)', 1) AS INTEGER) END AS p,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(order_date AS DATE) END AS d
  FROM order_feed
), lines AS (SELECT *, CAST(q AS BIGINT) * CAST(p AS BIGINT) AS amount FROM typed)
"""

RAW_MONTHLY_SALES_SQL = RAW_LINES_SQL + """
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(SUM(amount) AS BIGINT) AS total_amount, CAST(COUNT(*) AS BIGINT) AS order_count
FROM lines WHERE status = 'completed' AND d IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

RAW_PRODUCT_SALES_RANKING_SQL = RAW_LINES_SQL + """
SELECT product_name, CAST(SUM(amount) AS BIGINT) AS total_amount, CAST(SUM(q) AS BIGINT) AS total_quantity
FROM lines WHERE status = 'completed'
GROUP BY product_name ORDER BY total_amount DESC NULLS LAST, product_name NULLS LAST
"""

RAW_STATUS_SUMMARY_SQL = RAW_LINES_SQL + """
SELECT status, CAST(COUNT(*) AS BIGINT) AS order_count, CAST(SUM(amount) AS BIGINT) AS total_amount
FROM lines GROUP BY status ORDER BY order_count DESC, status NULLS LAST
"""

MONTHLY_REPORT_DIFF_SQL = RAW_LINES_SQL + """
, wh AS (
  SELECT CAST(d2.year AS INTEGER) AS year, CAST(d2.month AS INTEGER) AS month,
         CAST(SUM(f.amount) AS BIGINT) AS wh_amount, CAST(COUNT(*) AS BIGINT) AS wh_orders
  FROM fact_orders f JOIN dim_date d2 ON f.order_date = d2.date_id GROUP BY 1, 2
), rw AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         CAST(SUM(amount) AS BIGINT) AS raw_amount, CAST(COUNT(*) AS BIGINT) AS raw_orders
  FROM lines WHERE status = 'completed' AND d IS NOT NULL GROUP BY 1, 2
)
SELECT COALESCE(wh.year, rw.year) AS year, COALESCE(wh.month, rw.month) AS month,
       wh_amount, wh_orders, raw_amount, raw_orders, raw_amount - wh_amount AS amount_diff
FROM wh FULL OUTER JOIN rw ON wh.year = rw.year AND wh.month = rw.month
ORDER BY 1, 2
"""
