"""CSV round trip, reading drops by header name, and the versioned warehouse."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F
from akindo.schema import ORDER_SCHEMA, STAGING
from akindo.sources import feed
from akindo.sources.warehouse import Warehouse
from fixtures import orders


ROWS = [
    ("ORD-1", "C-1", '有限会社"西西", 第二倉庫', "P001", "傘, 軽量", 1, 100, dt.date(2024, 3, 15), "completed"),
    ("ORD-2", "C-2", " 田中　太郎 ", "P002", "line\nbreak", 2, 200, dt.date(2024, 3, 16), "pending"),
    ("ORD-3", "C-3", None, "P003", None, None, None, None, "NA"),
    ("ORD-4", "C-4", "", "P004", None, 1, 1, dt.date(2024, 3, 17), ""),
]


def test_csv_round_trip_keeps_text(spark, tmp_path):
    out = str(tmp_path / "csv")
    feed.write_orders_csv(orders(spark, ROWS), out)
    back = feed.read_orders_csv(spark, out, STAGING.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ROWS, key=str)
    header = open(next(p for p in (tmp_path / "csv").iterdir() if p.suffix == ".csv"), encoding="utf-8").readline()
    assert header.strip() == ",".join(f.name for f in ORDER_SCHEMA.fields)


def test_csv_writes_null_as_empty_and_empty_text_quoted(spark, tmp_path):
    out = tmp_path / "csv"
    row = ("ORD-4", "C-4", "", "P001", None, 1, 1, dt.date(2024, 1, 1), "completed")
    feed.write_orders_csv(orders(spark, [row]).coalesce(1), str(out))
    text = "".join(p.read_text(encoding="utf-8") for p in out.iterdir() if p.suffix == ".csv")
    assert 'ORD-4,C-4,"",P001,,1,1,2024-01-01,completed' in text


def test_feed_csv_read_by_header_name(spark, tmp_path):
    drop = tmp_path / "drop" / "inbound" / "2024" / "03" / "16"
    drop.mkdir(parents=True)
    # Columns deliberately out of order, with an extra column the reader ignores.
    (drop / "d1.csv").write_text(
        "status,order_id,extra,customer_id,customer_name,product_id,product_name,quantity,unit_price,order_date\n"
        'completed,ORD-9,x,C-9,"名前, ""引用""",P001,品,3,100,2024-03-15\n'
        "pending,ORD-10,y,C-9,,P001,品,,100,2024/03/15\n",
        encoding="utf-8",
    )
    raw = feed.read_feed_csv(spark, str(tmp_path / "drop"))
    rows = {r["order_id"]: r for r in raw.collect()}
    assert rows["ORD-9"]["customer_name"] == '名前, "引用"'
    assert rows["ORD-9"]["quantity"] == "3" and rows["ORD-9"]["file_name"] == "inbound/2024/03/16/d1.csv"
    assert rows["ORD-10"]["customer_name"] is None and rows["ORD-10"]["order_date"] == "2024/03/15"
    typed = {r["order_id"]: r for r in feed.typed_feed(raw).collect()}
    assert typed["ORD-9"]["order_date"] == dt.date(2024, 3, 15) and typed["ORD-10"]["order_date"] is None


def test_warehouse_versions_and_failed_writes(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    assert not wh.exists("staging_orders")
    assert wh.create_if_absent(STAGING)
    assert not wh.create_if_absent(STAGING)
    wh.write("staging_orders", orders(spark, ROWS[:1]))
    assert wh.version("staging_orders") == 2
    # A table may be rewritten from its own current version.
    current = wh.read("staging_orders")
    wh.write("staging_orders", current.unionByName(orders(spark, ROWS[1:2])))
    assert wh.read("staging_orders").count() == 2

    with pytest.raises(Exception):
        wh.write("staging_orders", orders(spark, ROWS).selectExpr(*STAGING.columns[:-1], "CAST(raise_error('boom') AS STRING) AS status"))
    assert wh.read("staging_orders").count() == 2


def test_seeded_tables_are_read_in_place(spark, small_dir):
    wh = Warehouse.seeded_from(spark, small_dir, "seed-test")
    n = spark.read.parquet(f"{small_dir}/staging_orders.parquet").count()
    assert wh.read("staging_orders").count() == n
    assert wh.version("staging_orders") is None


def test_drop_names_survive_special_characters_in_the_landing_path(spark, tmp_path):
    landing = tmp_path / "land ing"
    day = landing / "inbound" / "2025" / "04" / "01"
    day.mkdir(parents=True)
    (day / "orders_s00.csv").write_text(
        ",".join(f.name for f in ORDER_SCHEMA.fields) + "\nO1,C1,n,P001,p,1,1,2025-04-01,completed\n",
        encoding="utf-8",
    )
    names = [r["file_name"] for r in feed.read_feed_csv(spark, str(landing)).collect()]
    assert names == ["inbound/2025/04/01/orders_s00.csv"]


def test_appended_rows_are_computed_once(spark, tmp_path):
    wh, computed = Warehouse(spark, str(tmp_path)), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(10).mapInArrow(counted, "id long")
    wh.append_missing("numbers", rows.where("id < 0"), "id", F.lit("none"))
    assert wh.read_log("numbers") is None
    assert computed.value == 10
    wh.append_missing("numbers", rows, "id", F.col("id") % 2)
    assert computed.value == 20
    assert sorted(r["id"] for r in wh.read_log("numbers").collect()) == list(range(10))
