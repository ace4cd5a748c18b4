"""Physical plans: built-in expressions only, filters pushed to the scan, bounded broadcasts."""

from __future__ import annotations

import datetime as dt

import pytest

from akindo.operators import merge
from akindo.plans import jobs

READ_ONLY = [
    "feed_scan", "incremental_extract", "feed_sql_scan", "valid_rows", "rejected_rows", "check_row_types",
    "check_positive", "check_domain", "check_frame_schema", "check_storage_constraints", "check_unique_key",
    "failure_cases", "check_primary_key", "check_foreign_keys", "completed_orders", "fact_projection",
    "date_parts", "merge_change_set", "get_watermark", "late_rows_skipped", "feed_latest_versions",
    "reject_summary", "file_quality_report", "exact_duplicate_rows", "customer_name_conflicts",
    "dim_product_conflicts", "staging_fact_drift", "order_status_changes", "monthly_sales",
    "product_sales_ranking", "status_summary", "raw_monthly_sales", "raw_product_sales_ranking",
    "raw_status_summary", "monthly_report_diff",
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_in_plan(spark, small_dir, name):
    text = plan(getattr(jobs, name)(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES), name


def test_batch_filter_reaches_the_scan(spark, small_dir):
    text = plan(jobs.check_unique_key(spark, small_dir))
    assert "PushedFilters: [IsNotNull(received_at), GreaterThanOrEqual(received_at" in text


def test_extract_prefilters_text_at_the_scan(spark, small_dir):
    text = plan(jobs.incremental_extract(spark, small_dir))
    assert "GreaterThan(order_date,2025-03-31)" in text


def test_batch_merge_broadcasts_a_small_persisted_batch(spark, small_dir):
    raw = jobs.raw_feed(spark, small_dir)
    batch = jobs.validated_batch(raw, dt.date(2025, 4, 2)).persist()
    batch.count()
    staging = jobs.read_table(spark, small_dir, "staging_orders")
    text = plan(merge.upsert_orders(staging, batch))
    assert "BroadcastHashJoin" in text and "LeftAnti" in text


def test_daily_load_reads_only_its_days(spark, small_dir):
    from akindo.plans import daily
    from akindo.schema import DEFAULT_RULES

    raw = jobs.raw_feed(spark, small_dir)
    lines = daily._lines_for_days(raw, dt.date(2025, 4, 2), dt.date(2025, 4, 3), DEFAULT_RULES)
    text = plan(lines)
    assert "GreaterThanOrEqual(received_at" in text and "LessThan(received" in text
    assert not any(node in text for node in PYTHON_NODES)


def test_duplicate_lines_are_grouped_after_the_shuffle(spark, small_dir):
    # Nearly all lines differ: grouped before it, a whole input split would fill the task's memory.
    above, below = plan(jobs.exact_duplicate_rows(spark, small_dir)).split("Exchange hashpartitioning")
    assert "Aggregate" in above and "Aggregate" not in below
