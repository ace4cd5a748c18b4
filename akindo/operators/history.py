"""Orders and customers through time.

Each function first reduces the rows to one per key and period, with partial
aggregation before the shuffle. The windows that follow therefore see at most
one row per day or month of a key, however many orders that key has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from akindo.functions.keyed import same_values
from akindo.functions.parsing import utc_day
from akindo.operators.quality import CHECKED_FEED_CTE
from akindo.schema import ORDER_COLUMNS

PENDING = "pending"


def _month(date: Column | str) -> Column:
    return F.trunc(date, "month")


def monthly_sales_as_of(valid: DataFrame) -> DataFrame:
    """Each order month's orders and revenue as known at the end of every receive month.

    ``valid`` holds valid feed lines. An order counts once, by its latest line
    received so far; of lines received at the same time, the later order date
    counts, then the larger amount. A new version takes the order's old amount
    out of one month and adds the new one to another. These corrections are
    summed per pair of months first; running sums then give every receive month.
    """
    amount = F.col("quantity").cast("long") * F.col("unit_price").cast("long")
    version = F.struct("received_at", "order_date", amount.alias("amount"))
    versions = (
        valid.groupBy("order_id", _month(utc_day("received_at")).alias("as_of_month"))
        .agg(F.max(version).alias("now"))
        .withColumn("before", F.lag("now").over(Window.partitionBy("order_id").orderBy("as_of_month")))
    )
    # An order's first version has nothing to take out; its null month is dropped.
    effects = F.array(
        F.struct(_month("now.order_date").alias("order_month"), F.lit(1).alias("n"), F.col("now.amount").alias("amount")),
        F.struct(_month("before.order_date").alias("order_month"), F.lit(-1).alias("n"), (-F.col("before.amount")).alias("amount")),
    )
    changes = (
        versions.select("as_of_month", F.inline(effects))
        .where(F.col("order_month").isNotNull())
        .groupBy("as_of_month", "order_month")
        .agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    )
    # From here on there is at most one row for each pair of months.
    so_far = Window.partitionBy("order_month").orderBy("as_of_month")
    last = F.max("as_of_month").over(Window.partitionBy())
    totals = changes.select(
        "as_of_month",
        F.coalesce(F.add_months(F.lead("as_of_month").over(so_far), -1), last).alias("_until"),
        "order_month",
        F.sum("n").over(so_far).alias("order_count"),
        F.sum("amount").over(so_far).alias("total_amount"),
    )
    each_month = F.explode(F.sequence("as_of_month", "_until", F.expr("interval 1 month"))).alias("as_of_month")
    return totals.where(F.col("order_count") > 0).select(each_month, "order_month", "order_count", "total_amount")


def customer_history(staging: DataFrame) -> DataFrame:
    """One row per period in which a customer went by one name.

    Rows without customer, name or date don't count. A customer's name on a day
    is that of the day's greatest ``order_id``; a name that comes back later
    starts a new period. The last period has no end.
    """
    named = staging.dropna(subset=["customer_id", "customer_name", "order_date"])
    daily = named.groupBy("customer_id", "order_date").agg(F.max_by("customer_name", "order_id").alias("customer_name"))
    in_order = Window.partitionBy("customer_id").orderBy("order_date")
    starts = daily.withColumn("_before", F.lag("customer_name").over(in_order)).where(
        F.col("_before").isNull() | (F.col("_before") != F.col("customer_name"))
    )
    following = F.lead("order_date").over(in_order)
    return starts.select(
        "customer_id",
        "customer_name",
        F.col("order_date").alias("valid_from"),
        F.date_sub(following, 1).alias("valid_to"),
        following.isNull().alias("is_current"),
    )


def customer_retention(fact: DataFrame) -> DataFrame:
    """How many customers of each first-order month order again in later months, and for how much.

    All statuses count. The amounts add up to the fact's total.
    """
    monthly = fact.groupBy("customer_id", _month("order_date").alias("_month")).agg(F.sum("amount").alias("_amount"))
    cohorts = monthly.withColumn("cohort_month", F.min("_month").over(Window.partitionBy("customer_id")))
    after = (F.year("_month") - F.year("cohort_month")) * 12 + F.month("_month") - F.month("cohort_month")
    counted = cohorts.groupBy("cohort_month", after.cast("int").alias("months_after")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_amount").cast("long").alias("total_amount")
    )
    size = F.max(F.when(F.col("months_after") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("retention", F.col("customers") / size)


def staging_lag_by_day(valid: DataFrame, staging: DataFrame, mark: dt.date | None) -> DataFrame:
    """Orders per order date that staging lacks or holds otherwise than their latest valid lines.

    Several lines may be the latest of an order, received at the same time; the
    order differs if staging equals none of them, and counts under the latest of
    their dates. A null in staging equals nothing. ``lost_to_cutoff`` tells the
    dates on or before ``mark``, whose lines daily loads skip for good.
    """
    others = [c for c in ORDER_COLUMNS if c != "order_id"]
    # Lines and staging rows as of one order; no line has a null, so null-safe equality is plain equality here.
    lines = valid.select(*ORDER_COLUMNS, "received_at").alias("v")
    stored = staging.select(*ORDER_COLUMNS).alias("s")
    compared = lines.join(stored, F.col("v.order_id") == F.col("s.order_id"), "left").select(
        "v.order_id",
        "v.received_at",
        "v.order_date",
        F.col("s.order_id").isNotNull().alias("present"),
        same_values("v", "s", others).alias("equal"),
    )
    # The greatest pair is of the latest time, and true if any line of that time is.
    orders = compared.groupBy("order_id").agg(
        F.max(F.struct("received_at", "order_date"))["order_date"].alias("order_date"),
        F.max(F.struct("received_at", "equal"))["equal"].alias("equal"),
        F.bool_or("present").alias("present"),
    )
    lost = F.lit(False) if mark is None else F.col("order_date") <= F.lit(mark)
    return (
        orders.where(~F.col("equal"))
        .groupBy("order_date")
        .agg(F.count_if(~F.col("present")).alias("missing"), F.count_if("present").alias("differing"))
        .withColumn("lost_to_cutoff", lost)
    )


def pending_backlog(lines: DataFrame, valid: DataFrame) -> DataFrame:
    """Per day, the orders that are pending at its end: how many, their worth and their age.

    ``lines`` holds every feed line and gives the first and last day; ``valid``
    holds the valid ones. An order stands as in its latest line; of lines received
    together, one that isn't pending counts, then the later date, then the larger
    amount. What each day changes is summed per order date first, so the running
    sums see one row per pair of days at most.
    """
    amount = F.col("quantity").cast("long") * F.col("unit_price").cast("long")
    version = F.struct("received_at", (F.col("status") != PENDING).alias("settled"), "order_date", amount.alias("amount"))
    versions = (
        valid.groupBy("order_id", utc_day("received_at").alias("day"))
        .agg(F.max(version).alias("now"))
        .withColumn("before", F.lag("now").over(Window.partitionBy("order_id").orderBy("day")))
        .withColumn("open", ~F.col("now.settled"))
        .withColumn("was_open", F.coalesce(~F.col("before.settled"), F.lit(False)))
        .where("open or was_open")
    )
    come = F.struct(F.col("now.order_date").alias("order_date"), F.lit(1).alias("n"), F.col("now.amount").alias("amount"), (~F.col("was_open")).alias("opened"), F.lit(False).alias("closed"))
    go = F.struct(F.col("before.order_date").alias("order_date"), F.lit(-1).alias("n"), (-F.col("before.amount")).alias("amount"), F.lit(False).alias("opened"), (~F.col("open")).alias("closed"))
    effects = F.filter(F.array(F.when(F.col("open"), come), F.when(F.col("was_open"), go)), lambda x: x.isNotNull())
    changes = versions.select("day", F.inline(effects)).groupBy("day", "order_date").agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount"), F.count_if("opened").alias("opened"), F.count_if("closed").alias("closed")
    )
    moved = changes.groupBy("day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))

    bounds = lines.agg(F.min(utc_day("received_at")).alias("first"), F.max(utc_day("received_at")).alias("last"))
    so_far = Window.partitionBy("order_date").orderBy("day")
    spans = changes.crossJoin(F.broadcast(bounds)).select(
        "order_date",
        "day",
        F.coalesce(F.date_sub(F.lead("day").over(so_far), 1), "last").alias("until"),
        F.sum("n").over(so_far).alias("n"),
        F.sum("amount").over(so_far).alias("amount"),
    )
    standing = spans.where("n > 0").select("order_date", "n", "amount", F.explode(F.sequence("day", "until")).alias("day"))
    open_now = standing.groupBy("day").agg(
        F.sum("n").alias("open_orders"),
        F.sum("amount").alias("open_amount"),
        F.min("order_date").alias("oldest_order_date"),
        (F.sum(F.col("n") * F.datediff("day", "order_date")) / F.sum("n")).alias("mean_age_days"),
    )
    days = bounds.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("opened", "closed", "open_orders", "open_amount")]
    return days.join(moved, "day", "left").join(open_now, "day", "left").select("day", *counts, "oldest_order_date", "mean_age_days")


def _scored(customers: DataFrame, column: str, score: str) -> DataFrame:
    """(column, score): 1 to 5 for each distinct whole number, by the share of customers with a smaller one.

    Values are counted in blocks that agree in their first four digits. There are at
    most some 300,000 blocks, whatever the number of customers; only those are summed
    in one task, and the values within a block by themselves.
    """
    value = F.col(column)
    step = F.pow(F.lit(10), F.greatest(F.length(F.abs(value).cast("string")) - 4, F.lit(0))).cast("long")
    counts = customers.groupBy(column).agg(F.count(F.lit(1)).alias("n")).withColumn("block", value - F.pmod(value, step))
    smaller = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("block").agg(F.sum("n").alias("in_block")).select(
        "block", F.coalesce(F.sum("in_block").over(smaller), F.lit(0)).alias("below"), F.sum("in_block").over(Window.partitionBy()).alias("all")
    )
    within = Window.partitionBy("block").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    worse = F.col("below") + F.coalesce(F.sum("n").over(within), F.lit(0))
    ranked = counts.join(blocks, "block").withColumn("worse", worse)
    return ranked.select(column, F.expr("cast(1 + 5 * worse div all as int)").alias(score))


def customer_scores(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Each customer's last order, orders and revenue, and a score from 1 to 5 (best) for each of the three.

    A score is 1 plus the whole part of five times the share of customers that
    are strictly worse, so equal customers score alike. All statuses count.
    """
    customers = fact.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total_amount")
    ).withColumn("last_day", F.unix_date("last_order_date").cast("long"))
    scored = customers
    for column, score in (("last_day", "recency_score"), ("orders", "frequency_score"), ("total_amount", "monetary_score")):
        scored = scored.join(_scored(customers, column, score), column)
    return scored.join(dim_customer.select("customer_id", "customer_name"), "customer_id", "left").select(
        "customer_id", "customer_name", "last_order_date", "orders", "total_amount", "recency_score", "frequency_score", "monetary_score"
    )


# Reference SQL (DuckDB) over the feed and the warehouse tables. It compares
# whole states where the functions above work with changes.

MONTHLY_SALES_AS_OF_SQL = CHECKED_FEED_CTE + """
, lines AS (
  SELECT order_id, received_at, order_date, CAST(quantity AS BIGINT) * unit_price AS amount,
         date_trunc('month', receive_day) AS month
  FROM checked WHERE failure IS NULL
), as_of AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS as_of_month FROM lines
), known AS (
  SELECT as_of_month, order_date, amount, row_number() OVER (
    PARTITION BY as_of_month, order_id ORDER BY received_at DESC, order_date DESC, amount DESC) AS rn
  FROM as_of JOIN lines ON month <= as_of_month
)
SELECT as_of_month, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       CAST(COUNT(*) AS BIGINT) AS order_count, CAST(SUM(amount) AS BIGINT) AS total_amount
FROM known WHERE rn = 1 GROUP BY 1, 2
"""

DIM_CUSTOMER_HISTORY_SQL = """
WITH daily AS (
  SELECT customer_id, order_date, customer_name FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, order_date ORDER BY order_id DESC NULLS LAST) AS rn
    FROM staging_orders WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND order_date IS NOT NULL
  ) WHERE rn = 1
), starts AS (
  SELECT * FROM (
    SELECT *, lag(customer_name) OVER (PARTITION BY customer_id ORDER BY order_date) AS earlier FROM daily
  ) WHERE earlier IS DISTINCT FROM customer_name
), periods AS (
  SELECT *, lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS next_start FROM starts
)
SELECT customer_id, customer_name, order_date AS valid_from, next_start - 1 AS valid_to, next_start IS NULL AS is_current
FROM periods
"""

CUSTOMER_RETENTION_SQL = """
WITH firsts AS (SELECT customer_id, date_trunc('month', min(order_date)) AS cohort FROM fact_orders GROUP BY 1),
sizes AS (SELECT cohort, COUNT(*) AS size FROM firsts GROUP BY 1)
SELECT CAST(f.cohort AS DATE) AS cohort_month,
       CAST(datediff('month', f.cohort, o.order_date) AS INTEGER) AS months_after,
       CAST(COUNT(DISTINCT o.customer_id) AS BIGINT) AS customers, CAST(SUM(o.amount) AS BIGINT) AS total_amount,
       COUNT(DISTINCT o.customer_id) / any_value(s.size) AS retention
FROM fact_orders o JOIN firsts f ON f.customer_id = o.customer_id JOIN sizes s ON s.cohort = f.cohort
GROUP BY 1, 2
"""

STAGING_LAG_BY_DAY_SQL = CHECKED_FEED_CTE + """
, latest AS (
  SELECT * FROM (SELECT *, rank() OVER (PARTITION BY order_id ORDER BY received_at DESC) AS rk FROM checked WHERE failure IS NULL)
  WHERE rk = 1
), orders AS (
  SELECT order_id, max(order_date) AS order_date,
    EXISTS (SELECT 1 FROM staging_orders s WHERE s.order_id = l.order_id) AS present
  FROM latest l GROUP BY order_id
), matching AS (
  SELECT l.order_id FROM latest l JOIN staging_orders s ON s.order_id = l.order_id AND s.customer_id = l.customer_id
    AND s.customer_name = l.customer_name AND s.product_id = l.product_id AND s.product_name = l.product_name
    AND s.quantity = l.quantity AND s.unit_price = l.unit_price AND s.order_date = l.order_date AND s.status = l.status
)
SELECT order_date, CAST(count_if(NOT present) AS BIGINT) AS missing, CAST(count_if(present) AS BIGINT) AS differing,
       coalesce(order_date <= (SELECT max(last_loaded_at) FROM watermarks WHERE job_name = 'orders_etl'), FALSE) AS lost_to_cutoff
FROM orders WHERE order_id NOT IN (SELECT order_id FROM matching) GROUP BY order_date
"""

CUSTOMER_SCORES_SQL = """
WITH customers AS (
  SELECT customer_id, max(order_date) AS last_order_date, CAST(COUNT(*) AS BIGINT) AS orders,
         CAST(SUM(amount) AS BIGINT) AS total_amount
  FROM fact_orders GROUP BY 1
)
SELECT c.customer_id, d.customer_name, last_order_date, orders, total_amount,
  CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // COUNT(*) OVER () AS INTEGER) AS monetary_score
FROM customers c LEFT JOIN dim_customer d ON d.customer_id = c.customer_id
"""

PENDING_BACKLOG_SQL = CHECKED_FEED_CTE + """
, days AS (
  SELECT CAST(unnest(generate_series(min(receive_day), max(receive_day), INTERVAL 1 DAY)) AS DATE) AS day FROM checked
), lines AS (
  SELECT *, CAST(quantity AS BIGINT) * unit_price AS amount FROM checked WHERE failure IS NULL
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, receive_day
      ORDER BY received_at DESC, status = 'pending', order_date DESC, amount DESC) AS rn FROM lines)
  WHERE rn = 1
), spans AS (
  SELECT order_id, order_date, amount, status = 'pending' AS is_open, receive_day AS start_day,
         lead(receive_day) OVER (PARTITION BY order_id ORDER BY receive_day) AS end_day
  FROM latest
), standing AS (
  SELECT day, s.* FROM days JOIN spans s ON is_open AND start_day <= day AND (end_day IS NULL OR day < end_day)
), flows AS (
  SELECT day, count_if(NOT EXISTS (SELECT 1 FROM standing b WHERE b.order_id = a.order_id AND b.day = a.day - 1)) AS opened
  FROM standing a GROUP BY day
), totals AS (
  SELECT day, COUNT(*) AS n, SUM(amount) AS amount, min(order_date) AS oldest, SUM(day - order_date) / COUNT(*) AS age
  FROM standing GROUP BY day
), joined AS (
  SELECT d.day, coalesce(f.opened, 0) AS opened, coalesce(t.n, 0) AS n, coalesce(t.amount, 0) AS amount, oldest, age
  FROM days d LEFT JOIN totals t ON t.day = d.day LEFT JOIN flows f ON f.day = d.day
)
SELECT day, CAST(opened AS BIGINT) AS opened,
       CAST(coalesce(lag(n) OVER (ORDER BY day), 0) + opened - n AS BIGINT) AS closed,
       CAST(n AS BIGINT) AS open_orders, CAST(amount AS BIGINT) AS open_amount,
       oldest AS oldest_order_date, CAST(age AS DOUBLE) AS mean_age_days
FROM joined
"""
