"""Reading the order feed and writing orders as CSV.

The feed arrives as daily CSV drops. It can be read from the drop folder
itself or from a table that keeps every delivered line as text together with
its ``file_name`` and ``received_at``. Either way the result is the *raw
feed*: nine text columns plus the two delivery columns, selected by name.
``typed_feed`` then parses each cell; nothing is trimmed or normalised.
"""

from __future__ import annotations

import datetime as dt
import os
from urllib.parse import quote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from akindo.functions.parsing import parse_int_text, parse_iso_date
from akindo.operators.quality import CHECKED_FEED_CTE
from akindo.schema import FEED_META_COLUMNS, MALFORMED_LINE, ORDER_COLUMNS

RAW_COLUMNS = ORDER_COLUMNS + FEED_META_COLUMNS

# CSV options shared by reader and writer: RFC 4180 quoting with doubled
# quotes, white space is data.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# What the reader puts in place of a field without text; no order holds it.
NULL_MARK = "\ufffe"


def raw_feed(df: DataFrame) -> DataFrame:
    """The eleven raw feed columns of ``df``, by name, as text plus the delivery columns.

    Feeds read from files keep ``malformed_line`` as well.
    """
    missing = [c for c in RAW_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"feed lacks columns {missing}")
    cols = [F.col(c).cast("string").alias(c) for c in ORDER_COLUMNS]
    malformed = [MALFORMED_LINE] if MALFORMED_LINE in df.columns else []
    return df.select(*cols, F.col("file_name").cast("string"), F.col("received_at").cast("timestamp"), *malformed)


def read_feed_table(spark: SparkSession, path: str) -> DataFrame:
    """The raw feed from a Parquet table of delivered lines."""
    return raw_feed(spark.read.parquet(path))


def relative_file_name(landing: str) -> Column:
    """The path of each input file relative to the ``landing`` folder, as the drop was named."""
    parsed = urlparse(landing)
    root = (parsed.netloc + parsed.path if parsed.scheme else os.path.abspath(landing)).rstrip("/") + "/"
    # Spark reports file paths URL-encoded, so the root is matched in that form.
    root = quote(root, safe="/:@")
    path = F.col("_metadata.file_path")
    # The root occurs once, right after the scheme; what follows it is the drop's name.
    at = F.instr(path, F.lit(root))
    relative = path.substr(at + F.lit(len(root)), F.length(path))
    return F.when(at > 0, relative).otherwise(path)


def read_feed_csv(spark: SparkSession, landing: str, multi_line: bool = False) -> DataFrame:
    """The raw feed from a folder of CSV drops, columns bound by header name.

    Drops may sit in sub-folders (``inbound/2025/04/01/orders_s00.csv``);
    ``file_name`` is the path under ``landing`` and ``received_at`` the
    file's modification time. No schema is inferred, so every order column
    stays text; only an empty field is null. A line with too many or too few
    cells is kept as text in ``malformed_line``, which the row rules reject. Set ``multi_line`` when quoted
    values may hold line breaks; it makes each file a single task, so large
    drops read in parallel only without it.
    """
    reader = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", str(multi_line).lower())
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", "false")
        .option("recursiveFileLookup", "true")
    )
    # Spark tells malformed lines only if the columns are known beforehand; this reads one header.
    columns = reader.csv(landing).schema.add(MALFORMED_LINE, "string")
    return with_delivery(reader.schema(columns).option("columnNameOfCorruptRecord", MALFORMED_LINE).csv(landing), landing)


def with_delivery(df: DataFrame, landing: str) -> DataFrame:
    """Add ``file_name`` and ``received_at`` from each row's file, then keep the raw feed columns."""
    df = df.select(
        "*",
        relative_file_name(landing).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )
    if MALFORMED_LINE in df.columns:
        # Spark counts only the cells of columns that a query needs, so this one refers to them all.
        malformed = F.col(MALFORMED_LINE).isNotNull() & (F.length(F.concat_ws("", *ORDER_COLUMNS)) >= 0)
        df = df.withColumn(MALFORMED_LINE, F.when(malformed, F.col(MALFORMED_LINE)))
    return raw_feed(df)


def read_feed_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """The feed read with every column's type inferred by the CSV reader, dates included.

    The reader samples the files to decide each column's type, so one stray
    value turns a whole column back into text. Meant for exploring a drop,
    not for loading it.
    """
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "false")
        .option("inferSchema", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .option("preferDate", "true")
        .option("recursiveFileLookup", "true")
        .csv(path)
    )


def typed_feed(raw: DataFrame) -> DataFrame:
    """Each feed line typed into the order schema; cells that do not parse become null.

    Text columns pass unchanged. ``quantity`` and ``unit_price`` must be
    integer text in the 32-bit range, ``order_date`` an exact ``YYYY-MM-DD``
    calendar date. Repeated lines are kept.
    """
    return raw.select(
        "order_id",
        "customer_id",
        "customer_name",
        "product_id",
        "product_name",
        parse_int_text("quantity").alias("quantity"),
        parse_int_text("unit_price").alias("unit_price"),
        parse_iso_date("order_date").alias("order_date"),
        "status",
        "file_name",
        "received_at",
    )


def extract_after(typed: DataFrame, since: dt.date | None) -> DataFrame:
    """Typed lines dated strictly after ``since``; ``None`` keeps every line.

    Lines whose date is null or did not parse are dropped when a date is given.
    """
    if since is None:
        return typed
    return typed.where(F.col("order_date") > F.lit(since))


def extract_raw_after(raw: DataFrame, since: dt.date | None) -> DataFrame:
    """Typed lines dated strictly after ``since``, read from the raw feed.

    A valid date is written ``YYYY-MM-DD``, which sorts as text exactly as
    the date does, so comparing the raw text first is a necessary condition
    the Parquet reader can use to skip row groups; the exact comparison on
    the parsed date follows.
    """
    if since is None:
        return typed_feed(raw)
    coarse = raw.where(F.col("order_date") > F.lit(since.isoformat()))
    return extract_after(typed_feed(coarse), since)


def sql_over_feed(spark: SparkSession, raw: DataFrame, query: str) -> DataFrame:
    """Run ``query`` with the raw feed bound as ``{feed}``, every column as text.

    The frame is passed as a query argument rather than a named view, so
    concurrent callers never see each other's data.
    """
    return spark.sql(query, feed=raw)


def write_orders_csv(df: DataFrame, path: str, columns: tuple[str, ...] = ORDER_COLUMNS) -> None:
    """Write orders as UTF-8 CSV with a header, ``columns`` in that order, ISO dates.

    Values holding commas, quotes or line breaks are quoted with quotes
    doubled; a null becomes an empty field and white space is kept.
    """
    (
        df.select(*columns)
        .write.mode("errorifexists")
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .option("quoteAll", "false")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_orders_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read order CSV written by ``write_orders_csv`` back by header name into ``schema``.

    A field without any text is null, a quoted empty field is empty text. Spark
    tells them apart only if nulls have a marker of their own while reading.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("enforceSchema", "false")
    df = reader.option("nullValue", NULL_MARK).option("emptyValue", "").csv(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# Reference SQL (DuckDB) over the raw feed table ``order_feed``.

FEED_SCAN_SQL = CHECKED_FEED_CTE + """
SELECT order_id, customer_id, customer_name, product_id, product_name, quantity, unit_price,
       order_date, status, file_name, received_at
FROM typed
"""

INCREMENTAL_EXTRACT_SQL = FEED_SCAN_SQL + "WHERE order_date > DATE '2025-03-31'"

FEED_SQL_SCAN_DUCKDB_SQL = "SELECT status, CAST(COUNT(*) AS BIGINT) AS lines FROM order_feed GROUP BY status"
