"""Properties that must hold whatever the partitioning or the route through the warehouse."""

from __future__ import annotations

from akindo import session
from akindo.operators import quality, reports, star
from akindo.plans import jobs
from akindo.schema import FACT_ORDERS


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_results_do_not_depend_on_partition_count(spark, small_dir):
    names = ["valid_rows", "file_quality_report", "feed_latest_versions", "order_status_changes", "raw_monthly_sales"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = {n: _rows(getattr(jobs, n)(spark, small_dir)) for n in names}
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = {n: _rows(getattr(jobs, n)(spark, small_dir).repartition(7)) for n in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_warehouse_and_raw_status_reports_agree_on_clean_lines(spark, small_dir):
    raw = jobs.raw_feed(spark, small_dir)
    valid = quality.valid_rows(raw)
    clean_raw = raw.join(valid.select("order_id").groupBy("order_id").count().where("count = 1").select("order_id"), "order_id", "left_semi")
    clean_raw = clean_raw.join(quality.rejected_rows(raw).select("order_id").distinct(), "order_id", "left_anti")
    staging = quality.valid_rows(clean_raw).drop("file_name", "received_at")
    fact = star.upsert_fact_orders(staging, spark.createDataFrame([], FACT_ORDERS.schema))
    assert _rows(reports.status_summary(fact)) == _rows(reports.raw_status_summary(clean_raw))


def test_valid_and_rejected_split_the_feed(spark, small_dir):
    raw = jobs.raw_feed(spark, small_dir)
    assert quality.valid_rows(raw).count() + quality.rejected_rows(raw).count() == raw.count()


def test_tuned_conf_scales_with_input():
    small = session.tuned_conf(1 << 20, 8)
    large = session.tuned_conf(100 * (1 << 40), 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(large["spark.sql.shuffle.partitions"]) >= 800_000
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
