"""The daily incremental load, and replays of many delivery days.

One daily run, for the lines received on one UTC day:

1. read the job's mark; lines whose order date is a valid date on or before
   it are skipped (not rejected);
2. stop if nothing is left; lines breaking a row rule go to the quarantine;
3. if the remaining valid lines repeat a key or hold a value too long to
   store, the day fails and writes nothing;
4. otherwise merge them into staging, bring the star schema up to date with
   staging, and move the mark to their largest order date if that is later.

Replaying many days one after another would run several Spark jobs per day.
Instead the whole range is planned at once. A day's outcome depends on the
mark before it only through two per-day numbers: the largest valid order
date, and the date above which the day's batch would fail (a key whose
second-latest valid line is dated after the mark repeats; an over-long value
dated after it is kept). Both come from one aggregation over the lines.
The mark then advances through the days in order inside a single Spark
``aggregate`` expression over one row per day, so the recurrence never
reaches the driver. With each day's mark known, every line is classified
(skipped, rejected, loaded) in one pass; the latest loaded line per order
is merged into staging once; and because the star schema follows staging's
state, it is brought up to date once, from the final staging. Day-by-day runs
leave the same staging and fact; their dimensions may hold more rows, for
customers and dates that a later correction replaced.

Writes are published in dependency order (logs, staging, dimensions, fact,
mark). A run that dies part-way leaves the old mark, and running it again
reaches the same state.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from akindo.functions.keyed import latest_per_key
from akindo.functions.parsing import received_between, utc_day
from akindo.operators.quality import CHECKED_FEED_CTE, checked_lines, malformed_lines, over_length, typed_from_checked
from akindo.operators.strict import star_breaches
from akindo.plans.change_feed import FACT_CHANGES, fact_changes
from akindo.plans.merging import HELD_FACTS, ORDER_DATE, load_orders, publish_star
from akindo.plans.watermarks import mark_value, set_watermark
from akindo.schema import DEFAULT_JOB, DEFAULT_RULES, ORDER_COLUMNS, WAREHOUSE_TABLES, OrderRules, TableSpec
from akindo.sources.warehouse import Warehouse

LOADED = "loaded"
FAILED = "failed"
EMPTY = "empty"

LOAD_RUNS = TableSpec(
    "load_runs",
    T.StructType(
        [
            T.StructField("run_no", T.LongType()),
            T.StructField("receive_day", T.DateType()),
            T.StructField("job_name", T.StringType()),
            T.StructField("status", T.StringType()),
            T.StructField("received", T.LongType()),
            T.StructField("skipped", T.LongType()),
            T.StructField("extracted", T.LongType()),
            T.StructField("rejected", T.LongType()),
            T.StructField("valid", T.LongType()),
            T.StructField("mark_before", T.DateType()),
            T.StructField("mark_after", T.DateType()),
        ]
    ),
    key=("run_no", "receive_day", "job_name"),
)

QUARANTINE = "quarantine"
MALFORMED_LINES = "malformed_lines"
FAILURE_CASES = "failure_cases"
RECEIVED_AT = "received_at"


@dataclass
class LoadOutcome:
    """What a load did: the run log, the final staging and per-table change counts."""

    warehouse: Warehouse
    runs: DataFrame
    staging: DataFrame
    changes: dict[str, int] = field(default_factory=dict)
    mark_before: dt.date | None = None
    mark_after: dt.date | None = None

    def metrics(self) -> dict[str, int]:
        """Line counts of the run log summed over its days, plus rows changed per table."""
        totals = self.runs.agg(
            *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("received", "skipped", "extracted", "rejected", "valid")]
        ).first()
        out = {k: int(totals[k]) for k in ("received", "skipped", "extracted", "rejected", "valid")}
        for name in ("staged", "dim_customer", "dim_product", "dim_date", "fact_orders"):
            out[name] = int(self.changes.get(name, 0))
        return out


def ensure_tables(warehouse: Warehouse, specs: tuple[TableSpec, ...] = WAREHOUSE_TABLES) -> list[str]:
    """Create each missing table empty with its declared schema; existing tables are untouched.

    Returns the names of the tables created.
    """
    return [spec.name for spec in specs if warehouse.create_if_absent(spec)]


# -- planning ------------------------------------------------------------------


def _lines_for_days(raw: DataFrame, first_day: dt.date | None, last_day: dt.date | None, rules: OrderRules) -> DataFrame:
    """Checked feed lines received in the day range, with ``receive_day``."""
    if first_day is not None and last_day is not None:
        raw = raw.where(received_between("received_at", first_day, last_day))
    elif first_day is not None:
        raw = raw.where(F.col("received_at") >= F.lit(dt.datetime(first_day.year, first_day.month, first_day.day, tzinfo=dt.timezone.utc)))
    elif last_day is not None:
        nxt = last_day + dt.timedelta(days=1)
        raw = raw.where(F.col("received_at") < F.lit(dt.datetime(nxt.year, nxt.month, nxt.day, tzinfo=dt.timezone.utc)))
    checked = checked_lines(raw, rules).withColumn("receive_day", utc_day("received_at"))
    return checked.withColumn("_valid", F.col("_failure").isNull())


def _over_long_flag(rules: OrderRules) -> F.Column:
    flag = F.lit(False)
    for c, n in rules.length_limits.items():
        flag = flag | F.coalesce(F.length(c) > n, F.lit(False))
    return flag


def day_summaries(lines: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """One row per receive day: ``max_date`` of its valid lines and ``fail_above``.

    The day's batch fails exactly when its mark is null or earlier than
    ``fail_above`` (null: never fails).
    """
    valid = lines.where("_valid")
    # A key repeats among the batch's lines when its second-latest valid line
    # is dated after the mark. Counting per (day, key, date) first keeps the
    # window small: one row per distinct date of a key.
    per_date = valid.groupBy("receive_day", "order_id", "_order_date").agg(F.count(F.lit(1)).alias("_n"))
    w = (
        Window.partitionBy("receive_day", "order_id")
        .orderBy(F.desc("_order_date"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    second = per_date.withColumn("_run", F.sum("_n").over(w)).where(F.col("_run") >= 2)
    repeat_above = second.groupBy("receive_day").agg(F.max("_order_date").alias("_repeat_above"))
    per_day = lines.groupBy("receive_day").agg(
        F.max(F.when(F.col("_valid"), F.col("_order_date"))).alias("max_date"),
        F.max(F.when(F.col("_valid") & _over_long_flag(rules), F.col("_order_date"))).alias("_long_above"),
    )
    return per_day.join(repeat_above, "receive_day", "left").select(
        "receive_day",
        "max_date",
        F.greatest("_repeat_above", "_long_above").alias("fail_above"),
    )


def mark_scan(summaries: DataFrame, mark0: dt.date | None) -> DataFrame:
    """The mark before and after each day, and whether the day failed, in day order.

    ``summaries`` holds one row per receive day, so the single group this
    folds is as long as the calendar, whatever the data volume.
    """
    run_type = "struct<receive_day:date,mark_before:date,failed:boolean,mark_after:date>"
    days = summaries.agg(
        F.array_sort(F.collect_list(F.struct("receive_day", "fail_above", "max_date"))).alias("days")
    )
    init = F.struct(F.lit(mark0).cast("date").alias("mark"), F.array().cast(f"array<{run_type}>").alias("runs"))

    def step(acc, d):
        mark = acc["mark"]
        failed = d["fail_above"].isNotNull() & (mark.isNull() | (d["fail_above"] > mark))
        after = F.when(failed, mark).otherwise(F.greatest(mark, d["max_date"]))
        run = F.struct(
            d["receive_day"].alias("receive_day"),
            mark.alias("mark_before"),
            failed.alias("failed"),
            after.alias("mark_after"),
        )
        return F.struct(after.alias("mark"), F.concat(acc["runs"], F.array(run)).alias("runs"))

    return days.select(F.inline(F.aggregate("days", init, step)["runs"]))


def fixed_marks(summaries: DataFrame, since: dt.date | None) -> DataFrame:
    """``mark_scan`` for a reload: every day skips lines dated on or before ``since``, whatever is stored."""
    cutoff = F.lit(since).cast("date")
    failed = F.col("fail_above").isNotNull() & (cutoff.isNull() | (F.col("fail_above") > cutoff))
    loaded = ~failed & (cutoff.isNull() | (F.col("max_date") > cutoff))
    return summaries.select(
        "receive_day", cutoff.alias("mark_before"), failed.alias("failed"), F.when(loaded, F.col("max_date")).alias("mark_after")
    )


def classify(lines: DataFrame, marks: DataFrame) -> DataFrame:
    """Lines with ``_skipped``, ``_extracted``, ``_rejected`` and ``_loadable`` flags.

    ``marks`` has one row per receive day, so it is broadcast.
    """
    joined = lines.join(F.broadcast(marks), "receive_day")
    skipped = F.coalesce(F.col("_order_date") <= F.col("mark_before"), F.lit(False))
    return (
        joined.withColumn("_skipped", skipped)
        .withColumn("_extracted", ~F.col("_skipped"))
        .withColumn("_rejected", F.col("_extracted") & ~F.col("_valid"))
        .withColumn("_batch", F.col("_extracted") & F.col("_valid"))
        .withColumn("_loadable", F.col("_batch") & ~F.col("failed"))
    )


def run_log(classified: DataFrame, job_name: str, run_no: int) -> DataFrame:
    """One row per receive day: its status and line counts, with the mark before and after."""
    agg = classified.groupBy("receive_day", "mark_before", "mark_after", "failed").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if("_skipped").alias("skipped"),
        F.count_if("_extracted").alias("extracted"),
        F.count_if("_rejected").alias("rejected"),
        F.count_if("_batch").alias("valid"),
    )
    status = (
        F.when(F.col("extracted") == 0, F.lit(EMPTY)).when(F.col("failed"), F.lit(FAILED)).otherwise(F.lit(LOADED))
    )
    return agg.select(
        F.lit(run_no).cast("long").alias("run_no"),
        "receive_day",
        F.lit(job_name).alias("job_name"),
        status.alias("status"),
        "received",
        "skipped",
        "extracted",
        "rejected",
        "valid",
        "mark_before",
        "mark_after",
    )


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Every rejected line with its first failing column and check; skipped lines aren't judged."""
    return classified.where("_rejected").select(
        "order_id",
        "file_name",
        "received_at",
        "_failure.failed_column",
        "_failure.check",
        "receive_day",
    )


def day_failure_cases(classified: DataFrame, rules: OrderRules) -> DataFrame:
    """Batch-level violations of each failed day: (column, check, failure_case, n_rows)."""
    batch = classified.where(F.col("_batch") & F.col("failed"))
    typed = typed_from_checked(batch, ("receive_day",))
    repeated = (
        typed.groupBy("receive_day", "order_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select("receive_day", F.lit("order_id").alias("column"), F.lit("unique").alias("check"), F.col("order_id").alias("failure_case"), "n_rows")
    )
    too_long = (
        over_length(typed, rules)
        .groupBy("receive_day", F.col("_over.column").alias("column"), F.col("_over.value").alias("failure_case"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("receive_day", "column", F.lit("max_length").alias("check"), "failure_case", "n_rows")
    )
    return repeated.unionByName(too_long)


def loadable_orders(classified: DataFrame) -> DataFrame:
    """The line each order ends with: its loadable line from the latest receive day.

    Within one loaded day keys are unique, so the latest day decides.
    """
    loadable = typed_from_checked(classified.where("_loadable"), ("receive_day",))
    return latest_per_key(loadable, "order_id", ("receive_day",), [c for c in ORDER_COLUMNS if c != "order_id"])


# -- loading -------------------------------------------------------------------


def strict_star_load(warehouse: Warehouse) -> DataFrame:
    """Load the star schema from staging, unless any row to be written breaks a constraint.

    The breaches are stored as ``star_breaches`` and returned. If there are
    any, no star table is written.
    """
    breaches = warehouse.write("star_breaches", star_breaches(warehouse.read("staging_orders"), warehouse.read("dim_customer")))
    if breaches.isEmpty():
        publish_star(warehouse, warehouse.read("staging_orders"))
    return breaches


def replay_failure_cases(
    raw: DataFrame,
    mark: dt.date | None,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
    rules: OrderRules = DEFAULT_RULES,
) -> DataFrame:
    """What would stop each failing day of a replay that starts with ``mark``; nothing is written."""
    lines = _lines_for_days(raw, first_day, last_day, rules)
    return day_failure_cases(classify(lines, mark_scan(day_summaries(lines, rules), mark)), rules)


def load_days(
    spark: SparkSession,
    warehouse: Warehouse,
    raw: DataFrame,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
    job_name: str = DEFAULT_JOB,
    rules: OrderRules = DEFAULT_RULES,
    since: dt.date | None = None,
    cursor: str = ORDER_DATE,
    change_feed: bool = False,
) -> LoadOutcome:
    """Run the daily load for every UTC receive day in ``[first_day, last_day]``, in order.

    ``None`` bounds extend to the first or last day with lines. Each day sees
    the staging and mark the previous day left; a failed day writes nothing
    and the next day proceeds. The final star schema is loaded once, from the
    final staging, when at least one day loaded.

    ``since`` reloads from an earlier date: it takes the place of the mark on
    every day, so late orders and corrections that the mark had skipped are
    loaded. It is compared with the order date or, if ``cursor`` is
    ``received_at``, with the receive day. The stored mark only moves forward.

    With ``change_feed``, each day's changes to the fact are added to the log
    ``fact_changes`` before the fact is written.
    """
    if cursor not in (ORDER_DATE, RECEIVED_AT):
        raise ValueError(f"cursor must be {ORDER_DATE} or {RECEIVED_AT}, not {cursor}")
    ensure_tables(warehouse)
    warehouse.specs.setdefault(LOAD_RUNS.name, LOAD_RUNS)
    warehouse.create_if_absent(LOAD_RUNS)
    mark0 = mark_value(warehouse.read("watermarks"), job_name)
    by_receipt = since is not None and cursor == RECEIVED_AT
    if by_receipt:
        first_day = max(first_day or dt.date.min, since + dt.timedelta(days=1))

    lines = _lines_for_days(raw, first_day, last_day, rules)
    if first_day is not None and first_day == last_day:
        # One day's lines are few; a replay reads the feed again instead of keeping a copy.
        lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        summaries = day_summaries(lines, rules)
        marks = mark_scan(summaries, mark0) if since is None else fixed_marks(summaries, None if by_receipt else since)
        marks = marks.persist(StorageLevel.MEMORY_AND_DISK)
        classified = classify(lines, marks)

        warehouse.append_missing(QUARANTINE, quarantine_rows(classified), "file_name", F.trunc("receive_day", "month"))
        malformed = malformed_lines(classified)
        if malformed is not None:
            warehouse.append_missing(MALFORMED_LINES, malformed, "file_name", F.trunc(utc_day("received_at"), "month"))
        if not marks.where("failed").isEmpty():
            cases = day_failure_cases(classified, rules)
            warehouse.append_missing(FAILURE_CASES, cases, "receive_day", F.trunc("receive_day", "month"))
        old_runs = warehouse.read(LOAD_RUNS.name)
        run_no = (old_runs.agg(F.max("run_no")).first()[0] or 0) + 1
        runs = warehouse.write(LOAD_RUNS.name, old_runs.unionByName(run_log(classified, job_name, run_no)))
        day_runs = runs.where(F.col("run_no") == run_no)

        changes: dict[str, int] = {}
        staging = warehouse.read("staging_orders")
        any_loaded = not day_runs.where(F.col("status") == LOADED).isEmpty()
        mark_after = mark0
        if any_loaded:
            if change_feed:
                first_loaded = day_runs.where(F.col("status") == LOADED).agg(F.min("receive_day")).first()[0]
                loading = typed_from_checked(classified.where("_loadable"), ("receive_day",))
                told = fact_changes(warehouse, loading, first_loaded)
                warehouse.append_missing(FACT_CHANGES, told, "receive_day", F.trunc("receive_day", "month"))
            source = loadable_orders(classified).persist(StorageLevel.MEMORY_AND_DISK)
            source.count()
            changes = load_orders(warehouse, source)
            staging = warehouse.read("staging_orders")
            source.unpersist()
            last = marks.agg(F.max("mark_after")).first()[0]
            if last is not None and (mark0 is None or last > mark0):
                warehouse.write(
                    "watermarks", set_watermark(spark, warehouse.read("watermarks"), last, job_name)
                )
                mark_after = last
        marks.unpersist()
        return LoadOutcome(warehouse, day_runs, staging, changes, mark0, mark_after)
    finally:
        lines.unpersist()


def incremental_etl(
    spark: SparkSession,
    warehouse: Warehouse,
    raw: DataFrame,
    run_day: dt.date,
    job_name: str = DEFAULT_JOB,
    rules: OrderRules = DEFAULT_RULES,
) -> LoadOutcome:
    """One daily run for the lines received on UTC day ``run_day``."""
    return load_days(spark, warehouse, raw, run_day, run_day, job_name, rules)


def late_rows_skipped(typed: DataFrame, mark: dt.date | None) -> DataFrame:
    """Lines received after the mark's day whose parsed order date is on or before the mark.

    ``days_late`` counts days from the order date to the UTC receive day.
    """
    if mark is None:
        return typed.where(F.lit(False)).select(
            "order_id", "file_name", "order_date", "status", F.lit(0).alias("days_late")
        )
    nxt = mark + dt.timedelta(days=1)
    start = dt.datetime(nxt.year, nxt.month, nxt.day, tzinfo=dt.timezone.utc)
    late = typed.where((F.col("received_at") >= F.lit(start)) & (F.col("order_date") <= F.lit(mark)))
    return late.select(
        "order_id",
        "file_name",
        "order_date",
        "status",
        F.datediff(utc_day("received_at"), F.col("order_date")).alias("days_late"),
    )


__all__ = [
    "HELD_FACTS",
    "LoadOutcome",
    "classify",
    "day_summaries",
    "ensure_tables",
    "incremental_etl",
    "late_rows_skipped",
    "load_days",
    "mark_scan",
    "publish_star",
]


# Reference SQL (DuckDB) for one daily run of the default day over the given
# tables: staging after the run, and the lines a run skips.

INCREMENTAL_ETL_SQL = CHECKED_FEED_CTE + """
, mark AS (SELECT max(last_loaded_at) AS m FROM watermarks WHERE job_name = 'orders_etl'),
day_lines AS (
  SELECT c.* FROM checked c, mark
  WHERE c.receive_day = DATE '2025-04-02'
    AND NOT (c.order_date IS NOT NULL AND mark.m IS NOT NULL AND c.order_date <= mark.m)
), batch AS (
  SELECT order_id, customer_id, customer_name, product_id, product_name, quantity, unit_price, order_date, status
  FROM day_lines WHERE failure IS NULL
), failing AS (
  SELECT 1 FROM batch GROUP BY order_id HAVING COUNT(*) > 1
  UNION ALL
  SELECT 1 FROM batch WHERE length(order_id) > 20 OR length(customer_id) > 10 OR length(customer_name) > 100
    OR length(product_id) > 10 OR length(product_name) > 100 OR length(status) > 20
), loaded AS (SELECT * FROM batch WHERE NOT EXISTS (SELECT 1 FROM failing))
SELECT * FROM staging_orders s WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.order_id = s.order_id)
UNION ALL SELECT * FROM loaded
"""

LATE_ROWS_SKIPPED_SQL = CHECKED_FEED_CTE + """
, mark AS (SELECT last_loaded_at AS m FROM watermarks WHERE job_name = 'orders_etl')
SELECT order_id, file_name, order_date, status, CAST(datediff('day', order_date, receive_day) AS INTEGER) AS days_late
FROM typed, mark WHERE receive_day > mark.m AND order_date <= mark.m
"""

# Monthly sales after the daily run of the default day: when the day loads,
# the fact is merged from all of the new staging and dim_date gains its
# missing dates; otherwise the star stays as given.
POST_LOAD_MONTHLY_SALES_SQL = CHECKED_FEED_CTE + """
, mark AS (SELECT max(last_loaded_at) AS m FROM watermarks WHERE job_name = 'orders_etl'),
day_lines AS (
  SELECT c.* FROM checked c, mark
  WHERE c.receive_day = DATE '2025-04-02'
    AND NOT (c.order_date IS NOT NULL AND mark.m IS NOT NULL AND c.order_date <= mark.m)
), batch AS (
  SELECT order_id, customer_id, customer_name, product_id, product_name, quantity, unit_price, order_date, status
  FROM day_lines WHERE failure IS NULL
), failing AS (
  SELECT 1 FROM batch GROUP BY order_id HAVING COUNT(*) > 1
  UNION ALL
  SELECT 1 FROM batch WHERE length(order_id) > 20 OR length(customer_id) > 10 OR length(customer_name) > 100
    OR length(product_id) > 10 OR length(product_name) > 100 OR length(status) > 20
), loads AS (
  SELECT 1 AS ok WHERE EXISTS (SELECT 1 FROM day_lines) AND NOT EXISTS (SELECT 1 FROM failing)
), staged AS (
  SELECT * FROM staging_orders s WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.order_id = s.order_id)
  UNION ALL SELECT * FROM batch
), src AS (
  SELECT order_id, customer_id, product_id, order_date, quantity, unit_price,
         CAST(quantity AS BIGINT) * CAST(unit_price AS BIGINT) AS amount, status
  FROM staged
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND order_date IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL AND status IS NOT NULL
), new_fact AS (
  SELECT * FROM fact_orders f WHERE NOT EXISTS (SELECT 1 FROM src WHERE src.order_id = f.order_id)
  UNION ALL SELECT * FROM src
), fact AS (
  SELECT * FROM new_fact WHERE EXISTS (SELECT 1 FROM loads)
  UNION ALL SELECT * FROM fact_orders WHERE NOT EXISTS (SELECT 1 FROM loads)
), dates AS (
  SELECT date_id, year, month FROM dim_date
  UNION ALL
  SELECT DISTINCT order_date, CAST(year(order_date) AS INTEGER), CAST(month(order_date) AS INTEGER)
  FROM staged WHERE order_date IS NOT NULL AND EXISTS (SELECT 1 FROM loads)
    AND order_date NOT IN (SELECT date_id FROM dim_date)
)
SELECT CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month,
       CAST(SUM(f.amount) AS BIGINT) AS total_amount, CAST(COUNT(*) AS BIGINT) AS order_count
FROM fact f JOIN dates d ON f.order_date = d.date_id
GROUP BY 1, 2 ORDER BY 1, 2
"""

# What the daily run of the default day reads, skips, rejects and changes.
LOAD_METRICS_SQL = CHECKED_FEED_CTE + """
, mark AS (SELECT max(last_loaded_at) AS m FROM watermarks WHERE job_name = 'orders_etl'),
received AS (SELECT c.* FROM checked c WHERE c.receive_day = DATE '2025-04-02'),
flagged AS (
  SELECT r.*, (r.order_date IS NOT NULL AND mark.m IS NOT NULL AND r.order_date <= mark.m) AS skipped
  FROM received r, mark
), batch AS (
  SELECT order_id, customer_id, customer_name, product_id, product_name, quantity, unit_price, order_date, status
  FROM flagged WHERE NOT skipped AND failure IS NULL
), failing AS (
  SELECT 1 FROM batch GROUP BY order_id HAVING COUNT(*) > 1
  UNION ALL
  SELECT 1 FROM batch WHERE length(order_id) > 20 OR length(customer_id) > 10 OR length(customer_name) > 100
    OR length(product_id) > 10 OR length(product_name) > 100 OR length(status) > 20
), loads AS (
  SELECT 1 AS ok WHERE EXISTS (SELECT 1 FROM flagged WHERE NOT skipped) AND NOT EXISTS (SELECT 1 FROM failing)
), loaded AS (SELECT * FROM batch WHERE EXISTS (SELECT 1 FROM loads)),
staged AS (
  SELECT * FROM staging_orders s WHERE NOT EXISTS (SELECT 1 FROM loaded b WHERE b.order_id = s.order_id)
  UNION ALL SELECT * FROM loaded
), cust AS (
  SELECT customer_id, customer_name FROM (
    SELECT customer_id, customer_name, row_number() OVER (
      PARTITION BY customer_id ORDER BY order_date DESC NULLS LAST, order_id DESC NULLS LAST) AS rn
    FROM staged WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL) WHERE rn = 1
), prod AS (
  SELECT product_id, product_name, unit_price FROM (
    SELECT product_id, product_name, unit_price, row_number() OVER (
      PARTITION BY product_id ORDER BY order_date DESC NULLS LAST, order_id DESC NULLS LAST) AS rn
    FROM staged WHERE product_id IS NOT NULL) WHERE rn = 1
), src AS (
  SELECT order_id, customer_id, product_id, order_date, quantity, unit_price,
         CAST(quantity AS BIGINT) * CAST(unit_price AS BIGINT) AS amount, status
  FROM staged
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND order_date IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL AND status IS NOT NULL
), metrics AS (
  SELECT 'received' AS metric, COUNT(*) AS value FROM flagged
  UNION ALL SELECT 'skipped', count_if(skipped) FROM flagged
  UNION ALL SELECT 'extracted', count_if(NOT skipped) FROM flagged
  UNION ALL SELECT 'rejected', count_if(NOT skipped AND failure IS NOT NULL) FROM flagged
  UNION ALL SELECT 'valid', count_if(NOT skipped AND failure IS NULL) FROM flagged
  UNION ALL SELECT 'staged', COUNT(*) FROM loaded b WHERE NOT EXISTS (
    SELECT 1 FROM staging_orders s WHERE s.order_id = b.order_id
      AND s.customer_id IS NOT DISTINCT FROM b.customer_id AND s.customer_name IS NOT DISTINCT FROM b.customer_name
      AND s.product_id IS NOT DISTINCT FROM b.product_id AND s.product_name IS NOT DISTINCT FROM b.product_name
      AND s.quantity IS NOT DISTINCT FROM b.quantity AND s.unit_price IS NOT DISTINCT FROM b.unit_price
      AND s.order_date IS NOT DISTINCT FROM b.order_date AND s.status IS NOT DISTINCT FROM b.status)
  UNION ALL SELECT 'dim_customer', COUNT(*) FROM cust c WHERE EXISTS (SELECT 1 FROM loads) AND NOT EXISTS (
    SELECT 1 FROM dim_customer d WHERE d.customer_id = c.customer_id AND d.customer_name IS NOT DISTINCT FROM c.customer_name)
  UNION ALL SELECT 'dim_product', COUNT(*) FROM prod p WHERE EXISTS (SELECT 1 FROM loads) AND NOT EXISTS (
    SELECT 1 FROM dim_product d WHERE d.product_id = p.product_id AND d.product_name IS NOT DISTINCT FROM p.product_name
      AND d.unit_price IS NOT DISTINCT FROM p.unit_price)
  UNION ALL SELECT 'dim_date', COUNT(DISTINCT order_date) FROM staged WHERE EXISTS (SELECT 1 FROM loads)
    AND order_date IS NOT NULL AND order_date NOT IN (SELECT date_id FROM dim_date)
  UNION ALL SELECT 'fact_orders', COUNT(*) FROM src WHERE EXISTS (SELECT 1 FROM loads) AND NOT EXISTS (
    SELECT 1 FROM fact_orders f WHERE f.order_id = src.order_id AND f.customer_id IS NOT DISTINCT FROM src.customer_id
      AND f.product_id IS NOT DISTINCT FROM src.product_id AND f.order_date IS NOT DISTINCT FROM src.order_date
      AND f.quantity IS NOT DISTINCT FROM src.quantity AND f.unit_price IS NOT DISTINCT FROM src.unit_price
      AND f.amount IS NOT DISTINCT FROM src.amount AND f.status IS NOT DISTINCT FROM src.status)
)
SELECT metric, CAST(value AS BIGINT) AS value FROM metrics
"""
