"""Merging a validated batch into staging.

Staging is keyed by ``order_id``: a batch row inserts a new order or
overwrites every other column of an existing one; nothing is deleted. A
batch is one delivery day and small next to staging. Persist it before the
merge: the planner then knows its size, and broadcasts its keys if they are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from akindo.functions.keyed import same_values, upsert
from akindo.operators.quality import VALIDATED_BATCH_CTE
from akindo.schema import ORDER_COLUMNS

INSERT = "insert"
UPDATE = "update"
UNCHANGED = "unchanged"


def upsert_orders(staging: DataFrame, batch: DataFrame) -> DataFrame:
    """Staging after merging ``batch`` (unique ``order_id``) by exact key match."""
    return upsert(staging, batch.select(*ORDER_COLUMNS), "order_id")


def merge_change_set(staging: DataFrame, batch: DataFrame) -> DataFrame:
    """For each batch order: insert (new key), update (a column differs) or unchanged.

    Columns are compared null-safely.
    """
    others = [c for c in ORDER_COLUMNS if c != "order_id"]
    b = batch.select(*ORDER_COLUMNS).alias("b")
    s = staging.select(*ORDER_COLUMNS).alias("s")
    joined = b.join(s, F.col("b.order_id") == F.col("s.order_id"), "left")
    action = (
        F.when(F.col("s.order_id").isNull(), F.lit(INSERT))
        .when(same_values("b", "s", others), F.lit(UNCHANGED))
        .otherwise(F.lit(UPDATE))
    )
    return joined.select(F.col("b.order_id").alias("order_id"), action.alias("action"))


# Reference SQL (DuckDB): the validated batch of the default delivery day
# merged into, and compared with, ``staging_orders``.

UPSERT_ORDERS_SQL = VALIDATED_BATCH_CTE + """
SELECT * FROM staging_orders s WHERE NOT EXISTS (SELECT 1 FROM validated v WHERE v.order_id = s.order_id)
UNION ALL SELECT * FROM validated
"""

MERGE_CHANGE_SET_SQL = VALIDATED_BATCH_CTE + """
SELECT v.order_id,
  CASE WHEN s.order_id IS NULL THEN 'insert'
       WHEN v.customer_id IS NOT DISTINCT FROM s.customer_id AND v.customer_name IS NOT DISTINCT FROM s.customer_name
        AND v.product_id IS NOT DISTINCT FROM s.product_id AND v.product_name IS NOT DISTINCT FROM s.product_name
        AND v.quantity IS NOT DISTINCT FROM s.quantity AND v.unit_price IS NOT DISTINCT FROM s.unit_price
        AND v.order_date IS NOT DISTINCT FROM s.order_date AND v.status IS NOT DISTINCT FROM s.status
       THEN 'unchanged' ELSE 'update' END AS action
FROM validated v LEFT JOIN staging_orders s ON v.order_id = s.order_id
"""
