"""The stored high-water date of a batch job.

A job records the latest order date it has loaded; its next run keeps only
lines dated strictly after it. This is a cursor for batch loads, not a
streaming watermark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from akindo.functions.keyed import literal_rows, upsert
from akindo.operators.quality import VALIDATED_BATCH_CTE
from akindo.schema import DEFAULT_JOB, WATERMARKS


def get_watermark(watermarks: DataFrame, job_name: str = DEFAULT_JOB) -> DataFrame:
    """The stored row of ``job_name`` (exact match), or no row for an unknown job."""
    return watermarks.where(F.col("job_name") == F.lit(job_name)).select("job_name", "last_loaded_at")


def mark_value(watermarks: DataFrame, job_name: str = DEFAULT_JOB) -> dt.date | None:
    """The last loaded date of ``job_name`` as a value, or ``None``."""
    row = get_watermark(watermarks, job_name).first()
    return None if row is None else row["last_loaded_at"]


def set_watermark(
    spark: SparkSession,
    watermarks: DataFrame,
    loaded_at: dt.date,
    job_name: str = DEFAULT_JOB,
) -> DataFrame:
    """Watermarks with ``job_name`` set to ``loaded_at``, even if earlier; other jobs unchanged."""
    row = literal_rows(spark, [(job_name, loaded_at)], WATERMARKS.schema)
    return upsert(watermarks, row, "job_name")


def advance_watermark(
    watermarks: DataFrame,
    batch: DataFrame,
    job_name: str = DEFAULT_JOB,
) -> DataFrame:
    """Watermarks with ``job_name`` set to the batch's largest order date.

    The explicit setter: it overwrites even with an earlier date. An empty
    batch changes nothing. The new row is derived by an aggregation, so the
    batch is never brought to the driver.
    """
    latest = (
        batch.agg(F.max("order_date").alias("last_loaded_at"))
        .where(F.col("last_loaded_at").isNotNull())
        .select(F.lit(job_name).alias("job_name"), "last_loaded_at")
    )
    return upsert(watermarks, latest, "job_name")


# Reference SQL (DuckDB) over ``watermarks`` and the raw feed.

GET_WATERMARK_SQL = "SELECT job_name, last_loaded_at FROM watermarks WHERE job_name = 'orders_etl'"

ADVANCE_WATERMARK_SQL = VALIDATED_BATCH_CTE + """
, latest AS (SELECT 'orders_etl' AS job_name, max(order_date) AS last_loaded_at FROM validated HAVING COUNT(*) > 0)
SELECT * FROM watermarks w WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.job_name = w.job_name)
UNION ALL SELECT * FROM latest
"""
