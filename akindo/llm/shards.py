"""Deal documents into shards of nearly equal size, equal texts together.

Groups of equal texts are ordered by the hash of their text and summed into a
fixed number of runs. Over the sizes of these runs, a binary search finds the
smallest shard capacity for which filling shards greedily is enough; the
order is then cut there. Only the run sizes reach the driver, whatever the
number of documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from akindo.llm.storage import stored


def _cut(total: np.ndarray, start: int, capacity: int) -> int:
    """Where a shard ends that begins at ``start``; total[i] is the size of the first i runs."""
    return int(np.searchsorted(total, total[start] + capacity, side="right")) - 1


def smallest_capacity(total: np.ndarray, start: int, shards: int) -> int:
    """The least capacity with which ``shards`` shards hold all runs from ``start`` on."""
    low, high = -(-int(total[-1] - total[start]) // shards), int(total[-1] - total[start])
    while low < high:
        middle, at = (low + high) // 2, start
        for _ in range(shards):
            at = _cut(total, at, middle)
        low, high = (low, middle) if at == len(total) - 1 else (middle + 1, high)
    return low


def assign(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each run.

    A run above an even share of what is left gets a shard of its own, so
    that one large group doesn't set the capacity of all others. The rest is
    cut in order, and the capacity is searched again after each cut, which
    keeps the last shards as full as the first.
    """
    out = np.zeros(len(sizes), dtype=np.int32)
    rest, left, shard = int(sizes.sum()), shards, 0
    heavy = []
    for run in np.argsort(-sizes, kind="stable"):
        if left == 1 or int(sizes[run]) * left <= rest:
            break
        out[run] = shard
        heavy.append(run)
        rest, left, shard = rest - int(sizes[run]), left - 1, shard + 1
    others = np.setdiff1d(np.arange(len(sizes)), heavy)
    total = np.concatenate(([0], np.cumsum(sizes[others])))
    at = 0
    while at < len(others):
        stop = _cut(total, at, smallest_capacity(total, at, shards - shard))
        out[others[at:stop]] = shard
        at, shard = stop, shard + 1
    return out


def shard_by_bytes(documents: DataFrame, shards: int = 40, overhead: int = 16, runs: int = 1 << 16, lots: int = 256) -> DataFrame:
    """Per document: doc_id, size, text_crc32, law, shard, slot and grown_shard.

    ``size`` is the text's UTF-8 bytes plus ``overhead``; null texts have no
    bytes and count as equal to empty ones. Equal texts share a shard, and
    shard sizes differ by about one run (1 / ``runs`` of all bytes) besides
    groups that exceed an even share. ``slot`` numbers the rows of a shard
    from 0 without gaps; rows are counted in ``lots`` lots per shard, so no
    task sorts a whole shard. ``grown_shard`` is null: adding a shard moves
    all cuts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = stored(
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("mark"),
        ),
        "shard-rows",
    )
    run = F.pmod("mark", F.lit(runs)).cast("int")
    sizes = narrow.groupBy(run.alias("run")).agg(F.sum("size").alias("size")).orderBy("run").collect()
    found = assign(np.array([r["size"] for r in sizes], dtype=np.int64), shards).tolist()
    # At most ``runs`` rows of two numbers.
    table = documents.sparkSession.createDataFrame([(r["run"], s) for r, s in zip(sizes, found)], "run int, shard int")
    lot = F.pmod(F.xxhash64("doc_id", "mark"), F.lit(lots)).cast("int")
    placed = narrow.withColumns({"run": run, "lot": lot}).join(F.broadcast(table), "run")
    filled = placed.groupBy("shard", "lot").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("lot")) - F.col("n")
    starts = filled.select(F.col("shard"), F.col("lot"), before.alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "lot").orderBy("mark", "doc_id")) - 1
    # At most one row for each shard and lot.
    return placed.withColumn("within", within).join(F.broadcast(starts), ["shard", "lot"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("before") + F.col("within")).alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )
