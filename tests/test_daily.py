"""The daily load against a plain day-by-day replay written out in Python.

The feed below is made up for the test. It has late lines, corrections, a
file exported twice (every line repeated, so that day fails), a resend,
rejected lines and an unparseable date.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from akindo.plans import daily, jobs
from akindo.schema import ORDER_COLUMNS, STAGING, WATERMARKS
from akindo.sources.warehouse import Warehouse
from fixtures import at, orders, raw_feed, raw_line

ALLOWED = {"P001", "P002", "P003", "P004", "P005"}
STATUSES = {"completed", "pending", "cancelled"}
LIMITS = {"order_id": 20, "customer_id": 10, "customer_name": 100, "product_id": 10, "product_name": 100, "status": 20}


def _int(text):
    if text is None or not re.fullmatch(r"-?[0-9]+(\.0+)?", text):
        return None
    v = int(text.split(".")[0])
    return v if -(2**31) <= v < 2**31 else None


def _date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _typed(line):
    d = dict(zip(ORDER_COLUMNS + ("file_name", "received_at"), line))
    d["quantity"], d["unit_price"], d["order_date"] = _int(d["quantity"]), _int(d["unit_price"]), _date(d["order_date"])
    return d


def _valid(d):
    return (
        all(d[c] is not None for c in ORDER_COLUMNS)
        and d["product_id"] in ALLOWED and d["status"] in STATUSES
        and d["quantity"] > 0 and d["unit_price"] > 0
    )


def replay(lines, staging, mark):
    """Run the daily load one receive day at a time, exactly as described."""
    staging = {r[0]: tuple(r) for r in staging}
    days = sorted({line[-1].astimezone(dt.timezone.utc).date() for line in lines})
    outcome = {}
    for day in days:
        todays = [_typed(x) for x in lines if x[-1].astimezone(dt.timezone.utc).date() == day]
        batch = [d for d in todays if not (d["order_date"] is not None and mark is not None and d["order_date"] <= mark)]
        if not batch:
            outcome[day] = "empty"
            continue
        valid = [d for d in batch if _valid(d)]
        ids = [d["order_id"] for d in valid]
        too_long = any(len(d[c]) > n for d in valid for c, n in LIMITS.items())
        if len(ids) != len(set(ids)) or too_long:
            outcome[day] = "failed"
            continue
        outcome[day] = "loaded"
        for d in valid:
            staging[d["order_id"]] = tuple(d[c] for c in ORDER_COLUMNS)
        if valid:
            top = max(d["order_date"] for d in valid)
            mark = top if mark is None or top > mark else mark
    return staging, mark, outcome


LINES = [
    # Day 1: two new orders, one rejected line, one line dated before the mark (skipped).
    raw_line("O1", "2025-04-01", "pending", received_at=at("2025-04-02")),
    raw_line("O2", "2025-04-01", "completed", received_at=at("2025-04-02")),
    raw_line("O3", "2025-04-01", "shipped", received_at=at("2025-04-02")),
    raw_line("O4", "2025-03-20", "completed", received_at=at("2025-04-02")),
    raw_line("O5", "2025/04/01", "completed", received_at=at("2025-04-02")),
    # Day 2: a correction of O1 (later date), and a resend of O2 in a second file the same day.
    raw_line("O1", "2025-04-02", "completed", file_name="g.csv", received_at=at("2025-04-03")),
    raw_line("O2", "2025-04-01", "completed", file_name="g.csv", received_at=at("2025-04-03")),
    raw_line("O2", "2025-04-01", "completed", file_name="g_resend.csv", received_at=at("2025-04-03", 9)),
    raw_line("O6", "2025-04-02", "pending", file_name="g.csv", received_at=at("2025-04-03")),
    # Day 3: a file exported twice: its keys repeat, so the day fails.
    raw_line("O7", "2025-04-03", "pending", file_name="h.csv", received_at=at("2025-04-04")),
    raw_line("O7", "2025-04-03", "pending", file_name="h.csv", received_at=at("2025-04-04")),
    # Day 4: a late line for the failed day's order and a new order.
    raw_line("O7", "2025-04-03", "completed", file_name="i.csv", received_at=at("2025-04-05")),
    raw_line("O8", "2025-04-04", "completed", file_name="i.csv", received_at=at("2025-04-05")),
    # Day 5: a repeat whose twin was rejected passes; an over-long name fails nothing because it is late.
    raw_line("O9", "2025-04-05", "completed", file_name="j.csv", received_at=at("2025-04-06")),
    raw_line("O9", "2025-04-05", "completed", quantity="0", file_name="j.csv", received_at=at("2025-04-06")),
    raw_line("O10", "2025-04-01", "completed", customer_name="x" * 120, file_name="j.csv", received_at=at("2025-04-06")),
    # Day 6: only lines at or before the mark.
    raw_line("O1", "2025-04-02", "cancelled", file_name="k.csv", received_at=at("2025-04-07")),
]

START = [("O0", "C-9", "既存", "P001", "p", 1, 100, dt.date(2025, 3, 1), "completed"),
         ("O6", "C-9", "既存", "P001", "p", 1, 100, dt.date(2025, 3, 1), "pending")]
MARK = dt.date(2025, 3, 31)


def _warehouse(spark, tmp_path, mark=MARK):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    daily.ensure_tables(wh)
    wh.write("staging_orders", orders(spark, START))
    if mark is not None:
        wh.write("watermarks", spark.createDataFrame([("orders_etl", mark), ("other", dt.date(2020, 1, 1))], WATERMARKS.schema))
    return wh


def _staging(df):
    return {r["order_id"]: tuple(r) for r in df.collect()}


def test_replay_matches_day_by_day_runs(spark, tmp_path):
    wh = _warehouse(spark, tmp_path)
    out = daily.load_days(spark, wh, raw_feed(spark, LINES))
    want, want_mark, want_days = replay(LINES, START, MARK)
    assert _staging(out.staging) == want
    assert out.mark_after == want_mark
    got_days = {r["receive_day"]: r["status"] for r in out.runs.collect()}
    assert got_days == want_days
    assert want_days[dt.date(2025, 4, 4)] == "failed"


def test_each_day_alone_matches_the_replay(spark, tmp_path):
    wh = _warehouse(spark, tmp_path)
    feed = raw_feed(spark, LINES)
    for day in sorted({x[-1].date() for x in LINES}):
        daily.incremental_etl(spark, wh, feed, day)
    want, want_mark, _ = replay(LINES, START, MARK)
    assert _staging(wh.read("staging_orders")) == want
    marks = {r["job_name"]: r["last_loaded_at"] for r in wh.read("watermarks").collect()}
    assert marks == {"orders_etl": want_mark, "other": dt.date(2020, 1, 1)}


def test_initial_replay_without_mark(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "empty"))
    out = daily.load_days(spark, wh, raw_feed(spark, LINES))
    want, want_mark, _ = replay(LINES, [], None)
    assert _staging(out.staging) == want
    assert out.mark_after == want_mark


def test_running_a_day_twice_changes_nothing(spark, tmp_path):
    wh = _warehouse(spark, tmp_path)
    feed = raw_feed(spark, LINES)
    first = daily.incremental_etl(spark, wh, feed, dt.date(2025, 4, 2))
    before = {n: sorted(map(tuple, wh.read(n).collect())) for n in ("staging_orders", "fact_orders", "dim_customer", "dim_date", "watermarks")}
    quarantined = wh.read_log(daily.QUARANTINE).count()
    second = daily.incremental_etl(spark, wh, feed, dt.date(2025, 4, 2))
    after = {n: sorted(map(tuple, wh.read(n).collect())) for n in before}
    assert before == after
    assert wh.read_log(daily.QUARANTINE).count() == quarantined
    assert first.metrics()["received"] == 5 and first.metrics()["skipped"] == 1
    assert second.metrics()["valid"] == 0


def _log(wh, name, *columns):
    return sorted(tuple(r) for r in wh.read_log(name).select(*columns).collect())


def test_only_lines_that_a_run_rejects_are_quarantined(spark, tmp_path):
    wh = _warehouse(spark, tmp_path)
    out = daily.load_days(spark, wh, raw_feed(spark, LINES))
    assert _log(wh, daily.QUARANTINE, "order_id", "failed_column") == [("O3", "status"), ("O5", "order_date"), ("O9", "quantity")]
    assert out.metrics()["rejected"] == 3


def test_a_later_file_of_the_day_adds_its_rejects(spark, tmp_path):
    day = dt.date(2025, 4, 2)
    wh = _warehouse(spark, tmp_path)
    # Made-up bad lines; BAD1 comes twice in its file and counts twice.
    first = [
        raw_line("GOOD", "2025-04-01", received_at=at("2025-04-02")),
        raw_line("OLD", "2025-03-01", quantity="x", received_at=at("2025-04-02")),
        raw_line("BAD1", "2025-04-02", quantity="x", received_at=at("2025-04-02")),
        raw_line("BAD1", "2025-04-02", quantity="x", received_at=at("2025-04-02")),
    ]
    daily.incremental_etl(spark, wh, raw_feed(spark, first), day)
    assert _log(wh, daily.QUARANTINE, "order_id") == [("BAD1",), ("BAD1",)]
    both = raw_feed(spark, [*first, raw_line("BAD2", "2025-04-02", status="?", file_name="late.csv", received_at=at("2025-04-02", 20))])
    for _ in range(2):
        daily.incremental_etl(spark, wh, both, day)
        assert _log(wh, daily.QUARANTINE, "order_id") == [("BAD1",), ("BAD1",), ("BAD2",)]
    runs = sorted((r["run_no"], r["status"], r["valid"]) for r in wh.read("load_runs").collect())
    assert runs == [(1, "loaded", 1), (2, "loaded", 0), (3, "loaded", 0)]


def test_a_half_written_log_is_completed(spark, tmp_path):
    wh = _warehouse(spark, tmp_path)
    rows = spark.createDataFrame([("a.csv", 1), ("a.csv", 1), ("a.csv", 2), ("b.csv", 1)], "file_name string, n int")
    one = F.lit("all")
    wh.append_missing("notes", rows.where("n = 1").limit(1), "file_name", one)
    wh.append_missing("notes", rows, "file_name", one)
    wh.append_missing("notes", rows, "file_name", one)
    assert _log(wh, "notes", "file_name", "n") == [("a.csv", 1), ("a.csv", 1), ("a.csv", 2), ("b.csv", 1)]


def test_reload_from_an_earlier_date_loads_late_corrections(spark, tmp_path):
    wh = _warehouse(spark, tmp_path)
    feed = raw_feed(spark, LINES[:5])
    daily.load_days(spark, wh, feed)
    assert "O4" not in _staging(wh.read("staging_orders"))
    out = daily.load_days(spark, wh, feed, since=dt.date(2025, 3, 19))
    assert set(_staging(out.staging)) == {"O0", "O1", "O2", "O4", "O6"}
    assert out.mark_after == dt.date(2025, 4, 1)
    # By receive day, nothing that landed on or before the date is read again.
    late = raw_feed(spark, [*LINES[:5], raw_line("O0", "2025-02-01", "cancelled", received_at=at("2025-04-03"))])
    out = daily.load_days(spark, wh, late, since=dt.date(2025, 4, 2), cursor="received_at")
    assert [r["receive_day"] for r in out.runs.collect()] == [dt.date(2025, 4, 3)]
    assert _staging(out.staging)["O0"][-1] == "cancelled"
    assert out.mark_after == dt.date(2025, 4, 1)


def test_failure_cases_of_a_replay(spark):
    cases = daily.replay_failure_cases(raw_feed(spark, LINES), MARK)
    got = [(r["receive_day"], r["column"], r["check"], r["failure_case"], r["n_rows"]) for r in cases.collect()]
    assert got == [(dt.date(2025, 4, 4), "order_id", "unique", "O7", 2)]


def test_a_customer_without_a_name_does_not_stop_the_load(spark, tmp_path):
    wh = _warehouse(spark, tmp_path)
    nameless = ("N1", "C-0", None, "P001", "p", 1, 100, dt.date(2025, 3, 2), "completed")
    wh.write("staging_orders", orders(spark, [*START, nameless]))
    daily.incremental_etl(spark, wh, raw_feed(spark, LINES), dt.date(2025, 4, 2))
    assert {r["order_id"] for r in wh.read("fact_orders").collect()} == {"O0", "O1", "O2", "O6"}
    assert _log(wh, daily.HELD_FACTS, "order_id", "check") == [("N1", "no_customer_name")]
    assert _staging(wh.read("staging_orders"))["N1"] == nameless


def test_metrics_add_up(spark, tmp_path):
    wh = _warehouse(spark, tmp_path)
    m = daily.incremental_etl(spark, wh, raw_feed(spark, LINES), dt.date(2025, 4, 2)).metrics()
    assert m["received"] == m["skipped"] + m["extracted"]
    assert m["extracted"] == m["rejected"] + m["valid"]
    assert (m["received"], m["skipped"], m["rejected"], m["valid"], m["staged"]) == (5, 1, 2, 2, 2)


def test_a_failed_write_is_repaired_by_rerunning(spark, tmp_path, monkeypatch):
    feed = raw_feed(spark, LINES)
    wh = _warehouse(spark, tmp_path)
    real_publish = Warehouse._publish

    def broken(self, name, df):
        if name == "fact_orders":
            raise RuntimeError("lost the cluster")
        return real_publish(self, name, df)

    monkeypatch.setattr(Warehouse, "_publish", broken)
    try:
        daily.incremental_etl(spark, wh, feed, dt.date(2025, 4, 3))
    except RuntimeError:
        pass
    monkeypatch.setattr(Warehouse, "_publish", real_publish)
    marks = {r["job_name"]: r["last_loaded_at"] for r in wh.read("watermarks").collect()}
    assert marks["orders_etl"] == MARK
    daily.incremental_etl(spark, wh, feed, dt.date(2025, 4, 3))

    clean = _warehouse(spark, tmp_path / "clean")
    daily.incremental_etl(spark, clean, feed, dt.date(2025, 4, 3))
    for name in ("staging_orders", "fact_orders", "dim_customer", "dim_product", "dim_date", "watermarks"):
        assert sorted(map(tuple, wh.read(name).collect())) == sorted(map(tuple, clean.read(name).collect())), name


def test_star_after_replay_equals_one_load_of_final_staging(spark, tmp_path):
    wh = _warehouse(spark, tmp_path)
    daily.load_days(spark, wh, raw_feed(spark, LINES))
    fact = {r["order_id"]: tuple(r) for r in wh.read("fact_orders").collect()}
    staging = wh.read("staging_orders")
    assert STAGING.columns == staging.columns
    for r in staging.collect():
        want = (r["order_id"], r["customer_id"], r["product_id"], r["order_date"], r["quantity"],
                r["unit_price"], r["quantity"] * r["unit_price"], r["status"])
        assert fact[r["order_id"]] == want
    names = {r["customer_id"]: r["customer_name"] for r in wh.read("dim_customer").collect()}
    assert set(names) >= {r["customer_id"] for r in staging.collect()}


def _feed_lines(tables_dir):
    import pyarrow.parquet as pq

    t = pq.read_table(f"{tables_dir}/order_feed.parquet").to_pylist()
    cols = ORDER_COLUMNS + ("file_name", "received_at")
    return [tuple(r[c] for c in cols) for r in t]


def _given(tables_dir, name):
    import pyarrow.parquet as pq

    return [tuple(r.values()) for r in pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_replays_of_the_test_feeds_match_day_by_day_runs(spark, data_root, which):
    import os

    from akindo.plans import jobs

    tables_dir = os.path.join(data_root, which)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {which} tables")
    lines = _feed_lines(tables_dir)

    staging = _given(tables_dir, "staging_orders")
    marks = dict(_given(tables_dir, "watermarks"))
    later = [x for x in lines if x[-1].astimezone(dt.timezone.utc).date() >= jobs.REPLAY_FROM]
    want, _, _ = replay(later, staging, marks.get("orders_etl"))
    assert _staging(jobs.replay_daily_runs(spark, tables_dir)) == want

    want_initial, _, _ = replay(lines, [], None)
    assert _staging(jobs.initial_replay(spark, tables_dir)) == want_initial


def test_a_product_without_name_or_price_stays_out_of_its_dimension(spark, tmp_path):
    wh = _warehouse(spark, tmp_path)
    rows = [
        ("Q1", "C-1", "甲", "P003", None, 1, 70, dt.date(2025, 3, 2), "completed"),
        ("Q2", "C-1", "甲", "P004", "箱", 1, 80, dt.date(2025, 3, 1), "completed"),
        ("Q3", "C-1", "甲", "P004", None, None, None, dt.date(2025, 3, 2), "completed"),
    ]
    daily.publish_star(wh, wh.write("staging_orders", orders(spark, rows)))
    products = {tuple(r) for r in wh.read("dim_product").collect()}
    assert ("P004", "箱", 80) in products and "P003" not in {p for p, _, _ in products}
    assert "Q2" in {r["order_id"] for r in wh.read("fact_orders").collect()}
    assert _log(wh, daily.HELD_FACTS, "order_id", "check") == [("Q1", "no_product_name")]


def test_a_stopped_delivery_leaves_both_reports(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "reports"))
    lines = [raw_line("V1"), raw_line("V1"), raw_line("V2", quantity="0")]
    assert jobs.validate_delivery(wh, raw_feed(spark, lines)).isEmpty()
    assert [r["order_id"] for r in wh.read("rejected_lines").collect()] == ["V2"]
    assert [r["failure_case"] for r in wh.read("failure_cases").collect()] == ["V1"]
    assert [r["order_id"] for r in jobs.validate_delivery(wh, raw_feed(spark, lines[1:])).collect()] == ["V1"]


def test_stored_columns_are_listed_as_the_files_hold_them(spark, tmp_path):
    spark.createDataFrame([(1, "x")], "job_name int, extra string").write.parquet(str(tmp_path / "watermarks.parquet"))
    got = [tuple(r)[1:3] for r in jobs.ensure_tables(spark, str(tmp_path)).where("table_name = 'watermarks'").collect()]
    assert got == [("job_name", "int"), ("extra", "string")]
