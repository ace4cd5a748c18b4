"""What each daily load changes in the fact table, with old and new values.

A replay of many days merges the fact once, so the changes of each day can't be
read off its tables. They follow from the versions of each order instead: the
given fact row, then one version for each day that brought the order. Two
versions in a row that differ are a change on the later one's day.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from akindo.operators.star import fact_source
from akindo.plans.merging import DIMENSIONS, star_is_current, waiting_orders
from akindo.schema import FACT_ORDERS
from akindo.sources.warehouse import Warehouse

FACT_CHANGES = "fact_changes"


def changes_between(before: DataFrame, versions: DataFrame, spare: DataFrame | None = None) -> DataFrame:
    """Changes that ``versions`` (fact rows with ``receive_day``, one per order and day) make to the fact ``before``.

    An added row gives one row with change ``insert``; an altered one gives its
    old values as ``before`` and its new ones as ``after``. Equal values are no change.
    Rows of ``spare`` count as versions where ``versions`` has none of their order and day.
    """
    columns = FACT_ORDERS.columns
    # One row for each day that brought the order; nulls, the given fact, come first.
    by_day = Window.partitionBy("order_id").orderBy("receive_day")

    def packed(rows: DataFrame, is_spare: bool = False) -> DataFrame:
        return rows.select("order_id", "receive_day", F.struct(*columns).alias("new"), F.lit(is_spare).alias("spare"))

    every = packed(before.withColumn("receive_day", F.lit(None).cast("date"))).unionByName(packed(versions))
    if spare is not None:
        same_day = by_day.rangeBetween(Window.currentRow, Window.currentRow)
        every = every.unionByName(packed(spare, True)).withColumn("brought", F.bool_or(~F.col("spare")).over(same_day))
        every = every.where(~F.col("spare") | ~F.col("brought"))
    changed = every.withColumn("old", F.lag("new").over(by_day)).where(F.col("receive_day").isNotNull() & ~F.col("old").eqNullSafe(F.col("new")))
    one = F.array(F.struct(F.lit("insert").alias("change"), F.col("new").alias("row")))
    two = F.array(
        F.struct(F.lit("before").alias("change"), F.col("old").alias("row")),
        F.struct(F.lit("after").alias("change"), F.col("new").alias("row")),
    )
    told = changed.select("receive_day", F.inline(F.when(F.col("old").isNull(), one).otherwise(two)))
    return told.select("receive_day", "change", "row.*")


def unnamed_ids(dimension: DataFrame, staged: DataFrame, lines: DataFrame, needed: tuple[str, ...]) -> DataFrame | None:
    """Ids in ``staged`` that have no dimension row and get none, or ``None`` if there are none.

    A row with all ``needed`` columns brings its dimension row along, so only the
    ids of other rows are looked up. Mostly the dimension knows them all.
    """
    key, *others = needed
    partial = staged.where(reduce(or_, [F.col(c).isNull() for c in others]))
    missing = partial.select(key).dropna().distinct().join(dimension.select(key), key, "left_anti")
    if missing.isEmpty():
        return None
    named = staged.select(*needed).unionByName(lines.select(*needed)).dropna().select(key)
    return missing.join(named, key, "left_anti")


def fact_changes(warehouse: Warehouse, lines: DataFrame, first_day: dt.date) -> DataFrame:
    """The changes that loading ``lines`` (typed orders with ``receive_day``) will make to the warehouse's fact.

    ``first_day`` is the first day that loads. It also brings the orders in
    staging that the fact lacks or holds out of date. If the star schema is up to
    date, that is only those that waited for a customer's or product's name,
    and of the fact only the orders concerned are compared.
    """
    current = star_is_current(warehouse)
    fact, columns = warehouse.read("fact_orders"), FACT_ORDERS.columns
    amount = F.col("quantity").cast("long") * F.col("unit_price").cast("long")
    # Lines that can be loaded have no nulls, so each is a fact row.
    versions = lines.withColumn("amount", amount).select(*columns, "receive_day")
    staged, others = waiting_orders(warehouse) if current else warehouse.read("staging_orders"), None
    if staged is not None:
        others = fact_source(staged)
        for name, (_, needed) in DIMENSIONS.items():
            missing = unnamed_ids(warehouse.read(name), staged, lines, needed)
            if missing is not None:
                others = others.join(missing, needed[0], "left_anti")
        others = others.withColumn("receive_day", F.lit(first_day))
    if current:
        concerned = versions.select("order_id") if others is None else versions.select("order_id").unionByName(others.select("order_id"))
        fact = fact.join(concerned.distinct(), "order_id", "left_semi")
    return changes_between(fact, versions, others)
