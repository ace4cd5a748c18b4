"""The star schema: three dimensions and one fact, loaded from all of staging.

Each function is a pure transform from the current tables to the next
version of one table. Dimensions are merged, never rebuilt, so a dimension
row outlives the orders that created it. Names and prices are taken from
the latest staging row by ``(order_date, order_id)``, a total order, so the
result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from akindo.functions.keyed import insert_if_absent, latest_per_key, upsert
from akindo.schema import FACT_ORDERS

_LATEST = ("order_date", "order_id")


def fact_projection(staging: DataFrame) -> DataFrame:
    """Staging rows as fact rows: both names dropped, ``amount = quantity * unit_price`` as bigint.

    The product is taken in 64 bits, so it never overflows; it is null when
    either factor is.
    """
    return staging.select(
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "quantity",
        "unit_price",
        (F.col("quantity").cast("long") * F.col("unit_price").cast("long")).alias("amount"),
        "status",
    )


def date_parts(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Calendar year, quarter, month and day of ``date_col``; nulls stay null."""
    d = F.col(date_col)
    return df.select(
        "*",
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
    )


def customer_source(staging: DataFrame) -> DataFrame:
    """One row per customer in staging: the name on its latest row with a non-null name."""
    named = staging.where(F.col("customer_id").isNotNull() & F.col("customer_name").isNotNull())
    return latest_per_key(named, "customer_id", _LATEST, ["customer_name"])


def upsert_dim_customer(staging: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """dim_customer after merging all staging customers; the latest name overwrites."""
    return upsert(dim_customer, customer_source(staging), "customer_id")


def product_source(staging: DataFrame) -> DataFrame:
    """One row per product in staging: name and price together from its latest row that has both."""
    known = staging.dropna(subset=["product_id", "product_name", "unit_price"])
    return latest_per_key(known, "product_id", _LATEST, ["product_name", "unit_price"])


def upsert_dim_product(staging: DataFrame, dim_product: DataFrame) -> DataFrame:
    """dim_product after merging all staging products; name and price come from one row."""
    return upsert(dim_product, product_source(staging), "product_id")


def date_source(staging: DataFrame) -> DataFrame:
    """One dim_date row per distinct non-null order date in staging."""
    dates = staging.where(F.col("order_date").isNotNull()).select(F.col("order_date").alias("date_id")).distinct()
    return date_parts(dates, "date_id")


def insert_dim_date(staging: DataFrame, dim_date: DataFrame) -> DataFrame:
    """dim_date with a row added for each staging order date it lacks; existing rows untouched."""
    return insert_if_absent(dim_date, date_source(staging), "date_id")


def fact_source(staging: DataFrame) -> DataFrame:
    """Fact rows for every staging order that has all fact columns, whatever its status."""
    facts = fact_projection(staging)
    complete = F.lit(True)
    for c in FACT_ORDERS.columns:
        complete = complete & F.col(c).isNotNull()
    return facts.where(complete)


def upsert_fact_orders(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """fact_orders after merging every complete staging order; fact-only orders stay."""
    return upsert(fact, fact_source(staging), "order_id")


def strict_product_conflicts(staging: DataFrame) -> DataFrame:
    """Products with more than one (name, price) pair in staging: what a strict load rejects."""
    pairs = staging.groupBy("product_id", "product_name", "unit_price").agg(F.count(F.lit(1)).alias("orders"))
    # The pairs frame holds one row per distinct pair, so a window per product is small.
    n_pairs = F.count(F.lit(1)).over(Window.partitionBy("product_id"))
    return pairs.withColumn("_pairs", n_pairs).where(F.col("_pairs") > 1).drop("_pairs")


# Reference SQL (DuckDB) for the star loads, over the warehouse tables; the
# tests compare the DataFrame versions with it. The latest row of a key is
# the greatest by (order_date, order_id), a missing date ranking lowest.

FACT_PROJECTION_SQL = """
SELECT order_id, customer_id, product_id, order_date, quantity, unit_price,
       CAST(quantity AS BIGINT) * CAST(unit_price AS BIGINT) AS amount, status
FROM staging_orders
"""

DATE_PARTS_SQL = """
SELECT order_id, order_date, CAST(year(order_date) AS INTEGER) AS year,
       CAST(quarter(order_date) AS INTEGER) AS quarter, CAST(month(order_date) AS INTEGER) AS month,
       CAST(day(order_date) AS INTEGER) AS day
FROM staging_orders
"""

UPSERT_DIM_CUSTOMER_SQL = """
WITH src AS (
  SELECT customer_id, customer_name FROM (
    SELECT customer_id, customer_name, row_number() OVER (
      PARTITION BY customer_id ORDER BY order_date DESC NULLS LAST, order_id DESC NULLS LAST) AS rn
    FROM staging_orders WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL
  ) WHERE rn = 1
)
SELECT customer_id, customer_name FROM dim_customer d
WHERE NOT EXISTS (SELECT 1 FROM src WHERE src.customer_id = d.customer_id)
UNION ALL SELECT customer_id, customer_name FROM src
"""

UPSERT_DIM_PRODUCT_SQL = """
WITH src AS (
  SELECT product_id, product_name, unit_price FROM (
    SELECT product_id, product_name, unit_price, row_number() OVER (
      PARTITION BY product_id ORDER BY order_date DESC NULLS LAST, order_id DESC NULLS LAST) AS rn
    FROM staging_orders WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND unit_price IS NOT NULL
  ) WHERE rn = 1
)
SELECT product_id, product_name, unit_price FROM dim_product d
WHERE NOT EXISTS (SELECT 1 FROM src WHERE src.product_id = d.product_id)
UNION ALL SELECT product_id, product_name, unit_price FROM src
"""

INSERT_DIM_DATE_SQL = """
SELECT date_id, year, quarter, month, day FROM dim_date
UNION ALL
SELECT order_date, CAST(year(order_date) AS INTEGER), CAST(quarter(order_date) AS INTEGER),
       CAST(month(order_date) AS INTEGER), CAST(day(order_date) AS INTEGER)
FROM (SELECT DISTINCT order_date FROM staging_orders WHERE order_date IS NOT NULL) s
WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id = s.order_date)
"""

UPSERT_FACT_ORDERS_SQL = """
WITH src AS (
  SELECT order_id, customer_id, product_id, order_date, quantity, unit_price,
         CAST(quantity AS BIGINT) * CAST(unit_price AS BIGINT) AS amount, status
  FROM staging_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND order_date IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL AND status IS NOT NULL
)
SELECT * FROM fact_orders f WHERE NOT EXISTS (SELECT 1 FROM src WHERE src.order_id = f.order_id)
UNION ALL SELECT * FROM src
"""

# Loading the star schema leaves the fact exactly as merging it does; the
# dimensions only gain rows.
LOAD_STAR_SCHEMA_SQL = UPSERT_FACT_ORDERS_SQL

DIM_PRODUCT_CONFLICTS_SQL = """
WITH pairs AS (
  SELECT product_id, product_name, unit_price, CAST(COUNT(*) AS BIGINT) AS orders
  FROM staging_orders GROUP BY 1, 2, 3
)
SELECT product_id, product_name, unit_price, orders
FROM (SELECT *, COUNT(*) OVER (PARTITION BY product_id) AS n FROM pairs) WHERE n > 1
"""
