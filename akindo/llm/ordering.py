"""Number rows and add up values in order, within groups of any size.

A window function handles each group in one task. Here the rows are first dealt
into ranges of (group, order), so a group that holds a third of all rows is
spread like any other. Each range is then numbered alone, and only the few groups
that reach over several ranges get an offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from akindo.llm.storage import stored

_PART = "_part"


def _spanning(parts: DataFrame, group: Sequence[str]) -> DataFrame:
    """The groups that lie in more than one range; at most one for each border between ranges."""
    whole = F.struct(*group)
    ends = parts.groupBy(_PART).agg(F.min(whole).alias("low"), F.max(whole).alias("high"))
    each = ends.select(F.explode(F.array_distinct(F.array("low", "high"))).alias("g"))
    return each.groupBy("g").count().where("count > 1").select("g.*")


def _with_offsets(frame: DataFrame, spanning: DataFrame, group: Sequence[str], totals: dict[str, Column]) -> DataFrame:
    """Add to each column what the earlier ranges of its group hold in all, as ``totals`` counts it.

    The table of offsets has at most two rows for each range, so it is broadcast.
    """
    held = frame.join(F.broadcast(spanning), list(group), "left_semi").groupBy(*group, _PART).agg(*(t.alias(f"_{c}") for c, t in totals.items()))
    before = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = held.select(*group, _PART, *(F.sum(f"_{c}").over(before).alias(f"_{c}") for c in totals))
    joined = frame.join(F.broadcast(offsets), [*group, _PART], "left")
    return joined.withColumns({c: F.col(c) + F.coalesce(f"_{c}", F.lit(0)) for c in totals}).drop(*(f"_{c}" for c in totals))


def placed(frame: DataFrame, group: Sequence[str], order: Sequence[str], sums: dict[str, Column] | None = None) -> DataFrame:
    """``frame`` with ``place``, each row's number in its group from 0, and running ``sums`` up to and with the row.

    The expressions in ``sums`` may use ``place``. Columns of ``group`` hold no nulls; in
    ``order``, nulls come first. Rows that are equal in all of both are numbered in any order.
    """
    dealt = frame.repartitionByRange(*group, *order)
    # The ranges are drawn anew whenever they are computed, so they are written once.
    parts = stored(dealt.withColumn(_PART, F.spark_partition_id()), "ranges")
    spanning = stored(_spanning(parts, group), "spanning")
    within = Window.partitionBy(*group, _PART)
    numbered = parts.withColumn("place", F.row_number().over(within.orderBy(*order)).cast("long") - 1)
    numbered = _with_offsets(numbered, spanning, group, {"place": F.count(F.lit(1))})
    if sums:
        so_far = within.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        valued = numbered.withColumns(sums)
        running = valued.withColumns({c: F.sum(c).over(so_far) for c in sums})
        # The last row of a range holds the range's total.
        numbered = _with_offsets(running, spanning, group, {c: F.max_by(c, "place") for c in sums})
    return numbered.drop(_PART)
