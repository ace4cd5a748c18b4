"""Keyed writes as pure DataFrame functions.

``upsert`` and ``insert_if_absent`` are the two merge shapes every table of
the warehouse uses; ``latest_per_key`` picks one row per key by a total order.
All of them are joins and aggregations Catalyst can plan; none collects rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def literal_rows(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType) -> DataFrame:
    """A frame of a few known rows, made without Python workers."""
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = [
        F.struct(*[F.lit(value).cast(f.dataType).alias(f.name) for value, f in zip(row, schema.fields, strict=True)])
        for row in rows
    ]
    return spark.range(1).coalesce(1).select(F.inline(F.array(*structs)))


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def upsert(target: DataFrame, source: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``source`` replace the ``target`` rows with the same key; new keys are added.

    ``source`` must hold each key once. Target rows whose key is absent from
    the source stay as they are.
    """
    keys = _keys(key)
    cols = target.columns
    src = source.select(*cols)
    kept = target.join(src.select(*keys), keys, "left_anti")
    return kept.unionByName(src)


def insert_if_absent(
    target: DataFrame,
    source: DataFrame,
    key: str | Sequence[str],
) -> DataFrame:
    """Add the ``source`` rows whose key the ``target`` lacks; existing rows never change."""
    keys = _keys(key)
    cols = target.columns
    new = source.select(*cols).join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new)


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row that is greatest by ``order`` (a total order).

    Expressed as ``max_by`` over a struct, so Spark aggregates partially on
    the map side and a hot key never gathers its rows in one task.
    """
    keys = _keys(key)
    cols = [c for c in (columns or df.columns) if c not in keys]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    picked = F.max_by(F.struct(*cols), ordering).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, "_row.*")


def same_values(left: str, right: str, columns: Sequence[str]) -> Column:
    """True when the two aliased rows agree on every column, nulls equal."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def differing_columns(left: str, right: str, columns: Sequence[str]) -> Column:
    """Sorted names of the columns on which the two aliased rows differ, nulls equal."""
    names = [
        F.when(~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")), F.lit(c))
        for c in sorted(columns)
    ]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


CHANGED = "_changed"


def upsert_flagged(target: DataFrame, source: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """``upsert`` as one full outer join, with ``_changed`` true on rows inserted or altered.

    Meant for writes that count their changes with ``DataFrame.observe``, so
    the count comes from the same pass that writes the table.
    """
    keys = _keys(key)
    cols = target.columns
    others = [c for c in cols if c not in keys]
    t = target.select(*cols).alias("t")
    s = source.select(*cols).withColumn("_present", F.lit(True)).alias("s")
    cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    joined = t.join(s, cond, "full_outer")
    take = F.col("s._present").isNotNull()
    picked = [F.when(take, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols]
    existed = F.col(f"t.{keys[0]}").isNotNull()
    changed = take & (~existed | ~same_values("t", "s", others))
    return joined.select(*picked, changed.alias(CHANGED))


def insert_if_absent_flagged(target: DataFrame, source: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """``insert_if_absent`` with ``_changed`` true on the inserted rows."""
    keys = _keys(key)
    cols = target.columns
    new = source.select(*cols).join(target.select(*keys), keys, "left_anti")
    return target.select(*cols, F.lit(False).alias(CHANGED)).unionByName(
        new.select(*cols, F.lit(True).alias(CHANGED))
    )
