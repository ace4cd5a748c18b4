"""Ready-made jobs over a folder of tables.

Each job takes a ``SparkSession`` and a folder holding the feed table
``order_feed.parquet`` and the six warehouse tables (``staging_orders``,
``dim_customer``, ``dim_product``, ``dim_date``, ``fact_orders``,
``watermarks``, each ``<name>.parquet``), and returns a DataFrame. Jobs that
write work on a fresh warehouse under the session's shared checkpoint folder,
seeded from the given tables, which are only read; they return the written
table read back. Day parameters are UTC receive days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from akindo.functions.parsing import as_date, received_on
from akindo.operators import history, merge, profiling, quality, reports, star, strict
from akindo.operators.totals import SALES_TOTALS
from akindo.plans import daily, watermarks
from akindo.plans.change_feed import FACT_CHANGES, changes_between
from akindo.plans.merging import keep_totals
from akindo.schema import DEFAULT_JOB, DEFAULT_RULES, ORDER_COLUMNS, STAGING, WAREHOUSE_TABLES, OrderRules
from akindo.sources import feed as feed_io
from akindo.sources.warehouse import Warehouse, new_run_root

DEFAULT_RUN_DAY = dt.date(2025, 4, 2)
DEFAULT_SINCE = dt.date(2025, 3, 31)
REPLAY_FROM = dt.date(2025, 4, 1)
RELOAD_SINCE = dt.date(2024, 12, 31)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A given table, with the declared column order and types when it is a warehouse table."""
    df = spark.read.parquet(table_path(tables_dir, name))
    for spec in WAREHOUSE_TABLES:
        if spec.name == name:
            return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])
    return df


def raw_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_io.read_feed_table(spark, table_path(tables_dir, "order_feed"))


def batch_lines(raw: DataFrame, run_day: dt.date) -> DataFrame:
    """The raw lines received on the UTC day ``run_day``: one delivery batch."""
    return raw.where(received_on("received_at", run_day))


def validated_batch(raw: DataFrame, run_day: dt.date, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Row rules, then batch rules, on one delivery: its loadable lines, or none if the batch fails.

    The batch check is an action whose only output to the driver is whether
    any failure case exists.
    """
    valid = quality.valid_rows(batch_lines(raw, run_day), rules)
    if not quality.failure_cases(valid, rules).isEmpty():
        return valid.where(F.lit(False)).select(*ORDER_COLUMNS)
    return valid.select(*ORDER_COLUMNS)


# -- sources ---------------------------------------------------------------------


def feed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed line typed into the order schema; unparseable cells are null."""
    return feed_io.typed_feed(raw_feed(spark, tables_dir))


def incremental_extract(spark: SparkSession, tables_dir: str, since: dt.date | str | None = DEFAULT_SINCE) -> DataFrame:
    """Typed feed lines dated strictly after ``since`` (``None`` keeps all)."""
    return feed_io.extract_raw_after(raw_feed(spark, tables_dir), as_date(since))


FEED_SQL_SCAN_SQL = "SELECT status, COUNT(*) AS lines FROM {feed} GROUP BY status"


def feed_sql_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per status as given, by SQL over the raw feed in place, all columns text."""
    return feed_io.sql_over_feed(spark, raw_feed(spark, tables_dir), FEED_SQL_SCAN_SQL)


def ensure_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create missing warehouse tables empty; list every table's columns as stored.

    Runs on a warehouse seeded from ``tables_dir``: existing tables keep their
    rows, and running it twice changes nothing.
    """
    wh = Warehouse.seeded_from(spark, tables_dir, "ensure-tables")
    daily.ensure_tables(wh)
    daily.ensure_tables(wh)
    rows = []
    for spec in WAREHOUSE_TABLES:
        stored = wh.stored_schema(spec.name)
        for pos, fld in enumerate(stored.fields, start=1):
            rows.append((spec.name, fld.name, fld.dataType.simpleString(), pos, pos == 1))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, position int, is_key boolean"
    )


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write staging as CSV with a header and the nine columns in order, then read it back."""
    out = f"{new_run_root(spark, 'csv-export')}/staging_csv"
    feed_io.write_orders_csv(read_table(spark, tables_dir, "staging_orders"), out)
    return feed_io.read_orders_csv(spark, out, STAGING.schema)


# -- row and batch rules -----------------------------------------------------------


def valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.valid_rows(raw_feed(spark, tables_dir))


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rejected_rows(raw_feed(spark, tables_dir))


def check_row_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_row_types(raw_feed(spark, tables_dir))


def check_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_positive(raw_feed(spark, tables_dir))


def check_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_domain(raw_feed(spark, tables_dir))


def check_frame_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_frame_schema(raw_feed(spark, tables_dir))


def check_storage_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_storage_constraints(quality.valid_rows(raw_feed(spark, tables_dir)))


def check_unique_key(spark: SparkSession, tables_dir: str, run_day: dt.date | str = DEFAULT_RUN_DAY) -> DataFrame:
    valid = quality.valid_rows(batch_lines(raw_feed(spark, tables_dir), as_date(run_day)))
    return quality.check_unique_key(valid)


def failure_cases(spark: SparkSession, tables_dir: str, run_day: dt.date | str = DEFAULT_RUN_DAY) -> DataFrame:
    valid = quality.valid_rows(batch_lines(raw_feed(spark, tables_dir), as_date(run_day)))
    return quality.failure_cases(valid)


def validate_orders(spark: SparkSession, tables_dir: str, run_day: dt.date | str = DEFAULT_RUN_DAY) -> DataFrame:
    """The loadable lines of one day's delivery, or none if a repeated key or an over-long value stops it.

    Two reports are written first, so that a stopped delivery can be looked
    into: ``rejected_lines`` and ``failure_cases``, in a fresh warehouse.
    """
    reports_wh = Warehouse.empty(spark, "validate-orders")
    return validate_delivery(reports_wh, batch_lines(raw_feed(spark, tables_dir), as_date(run_day)))


def validate_delivery(warehouse: Warehouse, raw: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Write the reports ``rejected_lines`` and ``failure_cases`` of a delivery; return its loadable lines."""
    warehouse.write("rejected_lines", quality.rejected_rows(raw, rules))
    valid = quality.valid_rows(raw, rules).select(*ORDER_COLUMNS)
    stopped = not warehouse.write("failure_cases", quality.failure_cases(quality.valid_rows(raw, rules), rules)).isEmpty()
    return valid.where(F.lit(False)) if stopped else valid


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_primary_key(read_table(spark, tables_dir, "staging_orders"))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = [read_table(spark, tables_dir, n) for n in ("fact_orders", "dim_customer", "dim_product", "dim_date")]
    return quality.check_foreign_keys(*tables)


# -- staging-derived views ------------------------------------------------------------


def completed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    staging = read_table(spark, tables_dir, "staging_orders")
    return staging.where(F.col("status") == reports.COMPLETED)


def fact_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.fact_projection(read_table(spark, tables_dir, "staging_orders"))


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    staging = read_table(spark, tables_dir, "staging_orders").select("order_id", "order_date")
    return star.date_parts(staging)


# -- keyed writes -------------------------------------------------------------------------


def upsert_orders(spark: SparkSession, tables_dir: str, run_day: dt.date | str = DEFAULT_RUN_DAY) -> DataFrame:
    """Merge the validated batch of ``run_day`` into staging and return staging."""
    wh = Warehouse.seeded_from(spark, tables_dir, "upsert-orders")
    batch = validated_batch(raw_feed(spark, tables_dir), as_date(run_day)).cache()
    batch.count()
    merged = merge.upsert_orders(wh.read("staging_orders"), batch)
    out = wh.write("staging_orders", merged)
    batch.unpersist()
    return out


def merge_change_set(spark: SparkSession, tables_dir: str, run_day: dt.date | str = DEFAULT_RUN_DAY) -> DataFrame:
    batch = validated_batch(raw_feed(spark, tables_dir), as_date(run_day))
    return merge.merge_change_set(read_table(spark, tables_dir, "staging_orders"), batch)


def full_replace_load(spark: SparkSession, tables_dir: str, run_day: dt.date | str = DEFAULT_RUN_DAY) -> DataFrame:
    """Replace staging with the valid lines of ``run_day``, unless the batch fails its checks."""
    wh = Warehouse.seeded_from(spark, tables_dir, "full-replace")
    valid = quality.valid_rows(batch_lines(raw_feed(spark, tables_dir), as_date(run_day)))
    if quality.failure_cases(valid).isEmpty():
        return wh.write("staging_orders", valid.select(*ORDER_COLUMNS))
    return wh.read("staging_orders")


def upsert_dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse.seeded_from(spark, tables_dir, "dim-customer")
    return wh.write("dim_customer", star.upsert_dim_customer(wh.read("staging_orders"), wh.read("dim_customer")))


def upsert_dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse.seeded_from(spark, tables_dir, "dim-product")
    return wh.write("dim_product", star.upsert_dim_product(wh.read("staging_orders"), wh.read("dim_product")))


def insert_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse.seeded_from(spark, tables_dir, "dim-date")
    return wh.write("dim_date", star.insert_dim_date(wh.read("staging_orders"), wh.read("dim_date")))


def upsert_fact_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse.seeded_from(spark, tables_dir, "fact-orders")
    return wh.write("fact_orders", star.upsert_fact_orders(wh.read("staging_orders"), wh.read("fact_orders")))


def load_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the dimensions, check references, then merge the fact, from all of staging."""
    wh = Warehouse.seeded_from(spark, tables_dir, "star")
    daily.publish_star(wh, wh.read("staging_orders"))
    return wh.read("fact_orders")


def strict_star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the star schema only if all of staging keeps its constraints; the breaches that stopped it, if any."""
    return daily.strict_star_load(Warehouse.seeded_from(spark, tables_dir, "strict-star"))


def dim_customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the customer dimension that keeps name changes."""
    wh = Warehouse.seeded_from(spark, tables_dir, "customer-history")
    return wh.write("dim_customer_history", history.customer_history(wh.read("staging_orders")))


def get_watermark(spark: SparkSession, tables_dir: str, job_name: str = DEFAULT_JOB) -> DataFrame:
    return watermarks.get_watermark(read_table(spark, tables_dir, "watermarks"), job_name)


def advance_watermark(spark: SparkSession, tables_dir: str, run_day: dt.date | str = DEFAULT_RUN_DAY) -> DataFrame:
    """Set the job's mark to the largest order date of the validated batch of ``run_day``."""
    wh = Warehouse.seeded_from(spark, tables_dir, "watermark")
    batch = validated_batch(raw_feed(spark, tables_dir), as_date(run_day))
    return wh.write("watermarks", watermarks.advance_watermark(wh.read("watermarks"), batch))


# -- the daily load ---------------------------------------------------------------------


def _daily(spark: SparkSession, tables_dir: str, run_day: dt.date, label: str) -> daily.LoadOutcome:
    wh = Warehouse.seeded_from(spark, tables_dir, label)
    return daily.incremental_etl(spark, wh, raw_feed(spark, tables_dir), run_day)


def incremental_etl(spark: SparkSession, tables_dir: str, run_day: dt.date | str = DEFAULT_RUN_DAY) -> DataFrame:
    """One daily load of ``run_day``; returns staging after the run."""
    return _daily(spark, tables_dir, as_date(run_day), "daily").staging


def load_metrics(spark: SparkSession, tables_dir: str, run_day: dt.date | str = DEFAULT_RUN_DAY) -> DataFrame:
    """What the daily load of ``run_day`` read, skipped, rejected and changed, one row per metric."""
    outcome = _daily(spark, tables_dir, as_date(run_day), "metrics")
    rows = list(outcome.metrics().items())
    return spark.createDataFrame(rows, "metric string, value bigint")


def post_load_monthly_sales(spark: SparkSession, tables_dir: str, run_day: dt.date | str = DEFAULT_RUN_DAY) -> DataFrame:
    """Monthly sales from the star schema right after the daily load of ``run_day``."""
    wh = _daily(spark, tables_dir, as_date(run_day), "post-load").warehouse
    return reports.monthly_sales(wh.read("fact_orders"), wh.read("dim_date"))


def replay_daily_runs(spark: SparkSession, tables_dir: str, first_day: dt.date | str = REPLAY_FROM) -> DataFrame:
    """Every receive day from ``first_day`` to the last, each run on the state the last one left."""
    wh = Warehouse.seeded_from(spark, tables_dir, "replay")
    return daily.load_days(spark, wh, raw_feed(spark, tables_dir), as_date(first_day), None).staging


def replay_sales_totals(spark: SparkSession, tables_dir: str, first_day: dt.date | str = REPLAY_FROM) -> DataFrame:
    """The sales totals kept beside the fact, after a replay from ``first_day``.

    The first day brings the star schema up to date with staging; from then on
    the totals are corrected by what changes in the fact.
    """
    first, wh = as_date(first_day), Warehouse.seeded_from(spark, tables_dir, "sales-totals")
    keep_totals(wh)
    daily.load_days(spark, wh, raw_feed(spark, tables_dir), first, first)
    daily.load_days(spark, wh, raw_feed(spark, tables_dir), first + dt.timedelta(days=1), None)
    return wh.read(SALES_TOTALS.name).drop("fact_version")


def fact_change_feed(spark: SparkSession, tables_dir: str, first_day: dt.date | str = REPLAY_FROM) -> DataFrame:
    """What each day of a replay from ``first_day`` changes in the fact, with old and new values."""
    wh = Warehouse.seeded_from(spark, tables_dir, "fact-changes")
    daily.load_days(spark, wh, raw_feed(spark, tables_dir), as_date(first_day), None, change_feed=True)
    log = wh.read_log(FACT_CHANGES)
    if log is None:
        return changes_between(wh.read("fact_orders").limit(0), wh.read("fact_orders").limit(0).withColumn("receive_day", F.current_date()))
    return log.drop("log_partition")


def initial_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging built from nothing by replaying every receive day with no stored mark."""
    wh = Warehouse.empty(spark, "initial")
    return daily.load_days(spark, wh, raw_feed(spark, tables_dir)).staging


def replay_failure_cases(spark: SparkSession, tables_dir: str, first_day: dt.date | str = REPLAY_FROM) -> DataFrame:
    """The repeated keys and over-long values that stop days of a replay from ``first_day``."""
    mark = watermarks.mark_value(read_table(spark, tables_dir, "watermarks"), DEFAULT_JOB)
    return daily.replay_failure_cases(raw_feed(spark, tables_dir), mark, as_date(first_day))


def reload_since(
    spark: SparkSession, tables_dir: str, since: dt.date | str = RELOAD_SINCE, cursor: str = daily.ORDER_DATE
) -> DataFrame:
    """Staging after loading the feed again from ``since``, with the late lines that daily runs had skipped."""
    wh = Warehouse.seeded_from(spark, tables_dir, "reload")
    return daily.load_days(spark, wh, raw_feed(spark, tables_dir), since=as_date(since), cursor=cursor).staging


def late_rows_skipped(spark: SparkSession, tables_dir: str, job_name: str = DEFAULT_JOB) -> DataFrame:
    mark = watermarks.mark_value(read_table(spark, tables_dir, "watermarks"), job_name)
    return daily.late_rows_skipped(feed_scan(spark, tables_dir), mark)


def staging_lag_by_day(spark: SparkSession, tables_dir: str, job_name: str = DEFAULT_JOB) -> DataFrame:
    """Orders per day that staging lacks or holds out of date, and whether the cutoff lost them."""
    mark = watermarks.mark_value(read_table(spark, tables_dir, "watermarks"), job_name)
    valid = quality.valid_rows(raw_feed(spark, tables_dir))
    return history.staging_lag_by_day(valid, read_table(spark, tables_dir, "staging_orders"), mark)


# -- profiles ---------------------------------------------------------------------------------


def feed_latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.feed_latest_versions(raw_feed(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.reject_summary(raw_feed(spark, tables_dir))


def file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.file_quality_report(raw_feed(spark, tables_dir))


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.exact_duplicate_rows(raw_feed(spark, tables_dir))


def customer_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.customer_name_conflicts(read_table(spark, tables_dir, "staging_orders"))


def dim_product_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.strict_product_conflicts(read_table(spark, tables_dir, "staging_orders"))


def staging_fact_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.staging_fact_drift(
        read_table(spark, tables_dir, "staging_orders"), read_table(spark, tables_dir, "fact_orders")
    )


def order_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.order_status_changes(quality.valid_rows(raw_feed(spark, tables_dir)))


# -- reports ------------------------------------------------------------------------------------


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_sales(read_table(spark, tables_dir, "fact_orders"), read_table(spark, tables_dir, "dim_date"))


def monthly_sales_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late orders and corrections restated each month's sales."""
    return history.monthly_sales_as_of(quality.valid_rows(raw_feed(spark, tables_dir)))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat orders by months since the customer's first order."""
    return history.customer_retention(read_table(spark, tables_dir, "fact_orders"))


def customer_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers scored by how recently, how often and for how much they ordered."""
    return history.customer_scores(read_table(spark, tables_dir, "fact_orders"), read_table(spark, tables_dir, "dim_customer"))


def pending_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backlog of pending orders at the end of each day."""
    raw = raw_feed(spark, tables_dir)
    return history.pending_backlog(raw, quality.valid_rows(raw))


def product_sales_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_sales_ranking(
        read_table(spark, tables_dir, "fact_orders"), read_table(spark, tables_dir, "dim_product")
    )


def status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.status_summary(read_table(spark, tables_dir, "fact_orders"))


def raw_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.raw_monthly_sales(raw_feed(spark, tables_dir))


def raw_product_sales_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.raw_product_sales_ranking(raw_feed(spark, tables_dir))


def raw_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.raw_status_summary(raw_feed(spark, tables_dir))


def monthly_report_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_report_diff(monthly_sales(spark, tables_dir), raw_monthly_sales(spark, tables_dir))



# Reference SQL (DuckDB) for the jobs above that have a fixed answer over the
# given tables.

COMPLETED_ORDERS_SQL = "SELECT * FROM staging_orders WHERE status = 'completed'"

CSV_EXPORT_SQL = "SELECT * FROM staging_orders"

FULL_REPLACE_LOAD_SQL = quality.VALIDATED_BATCH_CTE + """
SELECT * FROM validated
UNION ALL
SELECT * FROM staging_orders WHERE EXISTS (SELECT 1 FROM failing)
"""


def load_run_log(spark: SparkSession, tables_dir: str, first_day: dt.date | str = REPLAY_FROM) -> DataFrame:
    """Per receive day of a replay from ``first_day``: status, line counts and the mark before and after."""
    wh = Warehouse.seeded_from(spark, tables_dir, "run-log")
    return daily.load_days(spark, wh, raw_feed(spark, tables_dir), as_date(first_day), None).runs.drop("run_no").orderBy("receive_day")


def daily_quarantine(spark: SparkSession, tables_dir: str, first_day: dt.date | str = REPLAY_FROM) -> DataFrame:
    """The lines a replay from ``first_day`` quarantined: each day's rule-breaking lines, but for those skipped at or before the mark."""
    wh = Warehouse.seeded_from(spark, tables_dir, "quarantine")
    daily.load_days(spark, wh, raw_feed(spark, tables_dir), as_date(first_day), None)
    log = wh.read_log(daily.QUARANTINE)
    columns = ["order_id", "file_name", "received_at", "failed_column", "check", "receive_day"]
    if log is None:
        return quality.rejected_rows(raw_feed(spark, tables_dir)).where(F.lit(False)).withColumn(
            "receive_day", F.current_date()
        ).select(*columns)
    return log.select(*columns)


# The six warehouse tables as stored, one row per column, with Spark type names.
ENSURE_TABLES_SQL = """
SELECT table_name, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
                      WHEN 'DATE' THEN 'date' ELSE lower(data_type) END AS data_type,
       CAST(ordinal_position AS INTEGER) AS position, ordinal_position = 1 AS is_key
FROM information_schema.columns
WHERE table_name IN ('staging_orders', 'dim_customer', 'dim_product', 'dim_date', 'fact_orders', 'watermarks')
"""
