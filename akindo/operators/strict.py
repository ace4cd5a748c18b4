"""Every breach of the star schema's constraints, found before any of its tables is written.

The usual load takes a customer's latest name, a product's latest name and price,
and leaves incomplete orders out of the fact. A strict load accepts none of that:
each row that the star would get must be complete, unambiguous and short enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from akindo.schema import DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDERS, TableSpec

NOT_NULL = "not_null"
UNIQUE = "unique"
MAX_LENGTH = "max_length"


def _too_long(spec: TableSpec) -> dict[tuple[str, str], Column]:
    return {(column, MAX_LENGTH): F.length(column) > limit for column, limit in spec.max_length.items()}


def _listed(rows: DataFrame, table: str, key: str, flags: dict[tuple[str, str], Column]) -> DataFrame:
    """One row for each flag that is true."""
    breaches = F.array(
        *[F.when(flag, F.struct(F.lit(c).alias("column"), F.lit(check).alias("check"))) for (c, check), flag in flags.items()]
    )
    return rows.select(
        F.lit(table).alias("table_name"), F.col(key).alias("row_key"), F.inline(F.filter(breaches, lambda b: b.isNotNull()))
    )


def _per_key(staging: DataFrame, key: str, flags: dict[tuple[str, str], Column]) -> tuple[DataFrame, dict[tuple[str, str], Column]]:
    """One row per key, and for each flag whether any of the key's rows has it."""
    names = {breach: "_".join(breach) for breach in flags}
    rows = staging.where(F.col(key).isNotNull()).groupBy(key)
    merged = rows.agg(*[F.bool_or(F.coalesce(flag, F.lit(False))).alias(names[breach]) for breach, flag in flags.items()])
    return merged, {breach: F.col(name) for breach, name in names.items()}


def star_breaches(staging: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """What keeps staging from being loaded as it is: ``(table_name, row_key, column, check)``.

    * ``dim_customer``: a customer has no name, neither in staging nor in the dimension;
    * ``dim_product``: a product has several pairs of name and price, or an order lacks one of them;
    * ``fact_orders``: an order lacks a value;
    * all three: a text is too long.

    Orders without customer or product are breaches of the fact alone. Repeated
    orders give one row per breach.
    """
    customers, flags = _per_key(
        staging, "customer_id", {("customer_name", "present"): F.col("customer_name").isNotNull()} | _too_long(DIM_CUSTOMER)
    )
    named = dim_customer.where(F.col("customer_name").isNotNull()).select("customer_id", F.lit(True).alias("_known")).distinct()
    in_staging = flags.pop(("customer_name", "present"))
    flags["customer_name", NOT_NULL] = ~in_staging & F.col("_known").isNull()
    of_customers = _listed(customers.join(named, "customer_id", "left"), DIM_CUSTOMER.name, "customer_id", flags)

    # Pairs first, so that a product's orders are never gathered in one place.
    pairs = staging.select("product_id", "product_name", "unit_price").distinct()
    missing = {(c, NOT_NULL): F.col(c).isNull() for c in ("product_name", "unit_price")}
    products, flags = _per_key(pairs, "product_id", missing | _too_long(DIM_PRODUCT))
    several = pairs.groupBy("product_id").agg((F.count(F.lit(1)) > 1).alias("_several"))
    flags["product_id", UNIQUE] = F.col("_several")
    of_products = _listed(products.join(several, "product_id"), DIM_PRODUCT.name, "product_id", flags)

    required = ("customer_id", "product_id", "order_date", "quantity", "unit_price", "status")
    flags = {(c, NOT_NULL): F.col(c).isNull() for c in required} | _too_long(FACT_ORDERS)
    of_orders = _listed(staging, FACT_ORDERS.name, "order_id", flags).distinct()
    return of_customers.unionByName(of_products).unionByName(of_orders)


# Reference SQL (DuckDB), one rule after another.
STAR_BREACHES_SQL = """
SELECT 'dim_customer' AS table_name, customer_id AS row_key, 'customer_name' AS "column", 'not_null' AS "check"
FROM staging_orders s WHERE customer_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM dim_customer d WHERE d.customer_id = s.customer_id AND d.customer_name IS NOT NULL)
GROUP BY customer_id HAVING COUNT(customer_name) = 0
UNION SELECT 'dim_customer', customer_id, 'customer_id', 'max_length' FROM staging_orders WHERE length(customer_id) > 10
UNION SELECT 'dim_customer', customer_id, 'customer_name', 'max_length' FROM staging_orders
  WHERE customer_id IS NOT NULL AND length(customer_name) > 100
UNION SELECT 'dim_product', product_id, 'product_id', 'unique'
  FROM (SELECT DISTINCT product_id, product_name, unit_price FROM staging_orders WHERE product_id IS NOT NULL)
  GROUP BY product_id HAVING COUNT(*) > 1
UNION SELECT 'dim_product', product_id, 'product_name', 'not_null' FROM staging_orders WHERE product_id IS NOT NULL AND product_name IS NULL
UNION SELECT 'dim_product', product_id, 'unit_price', 'not_null' FROM staging_orders WHERE product_id IS NOT NULL AND unit_price IS NULL
UNION SELECT 'dim_product', product_id, 'product_id', 'max_length' FROM staging_orders WHERE length(product_id) > 10
UNION SELECT 'dim_product', product_id, 'product_name', 'max_length' FROM staging_orders
  WHERE product_id IS NOT NULL AND length(product_name) > 100
UNION SELECT 'fact_orders', order_id, 'customer_id', 'not_null' FROM staging_orders WHERE customer_id IS NULL
UNION SELECT 'fact_orders', order_id, 'product_id', 'not_null' FROM staging_orders WHERE product_id IS NULL
UNION SELECT 'fact_orders', order_id, 'order_date', 'not_null' FROM staging_orders WHERE order_date IS NULL
UNION SELECT 'fact_orders', order_id, 'quantity', 'not_null' FROM staging_orders WHERE quantity IS NULL
UNION SELECT 'fact_orders', order_id, 'unit_price', 'not_null' FROM staging_orders WHERE unit_price IS NULL
UNION SELECT 'fact_orders', order_id, 'status', 'not_null' FROM staging_orders WHERE status IS NULL
UNION SELECT 'fact_orders', order_id, 'order_id', 'max_length' FROM staging_orders WHERE length(order_id) > 20
UNION SELECT 'fact_orders', order_id, 'customer_id', 'max_length' FROM staging_orders WHERE length(customer_id) > 10
UNION SELECT 'fact_orders', order_id, 'product_id', 'max_length' FROM staging_orders WHERE length(product_id) > 10
UNION SELECT 'fact_orders', order_id, 'status', 'max_length' FROM staging_orders WHERE length(status) > 20
"""
