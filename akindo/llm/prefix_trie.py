"""The trie of conversations: which of them begin alike, and what shared prefixes save.

A node is a distinct sequence of first turns; its members are the conversations that begin
so. Most prefixes belong to one conversation alone. A Count-Min sketch of all prefix
digests tells most of those apart: it never counts too little, so an estimate of one proves a
singleton. Everything deeper in that conversation is a chain of nodes of its own, which is
written out where it lies. Only the other prefixes are shuffled, to be grouped exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from akindo.llm.ordering import placed
from akindo.llm.storage import stored

# Independent rows of the sketch.
_ROWS = 2
# Bits in each of Spark's bit maps.
_BITS = 32768
# Ids that are joined to one text at a time, on the way to the digest of all.
_CHUNK = 12


def _key(depth: Column, sums: list[Column]) -> Column:
    """Names the prefix of so many turns whose digests, each hashed with its place, add up to the sums."""
    return F.md5(F.concat_ws(",", depth.cast("string"), *(s.cast("decimal(38,0)").cast("string") for s in sums)).cast("binary"))


def prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, key, parent, size) for each turn: the prefix that it ends, the one before, and the turn's bytes of text."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat_ws(":", F.octet_length(role).cast("string"), role, text), 256)
    rows = turns.where("conv_id is not null").select("conv_id", "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    hashed = {c: F.xxhash64(F.lit(k), F.col("place"), F.col("digest")).cast("decimal(20,0)") for k, c in enumerate(("one", "two"))}
    found = placed(rows, ["conv_id"], ["turn", "digest"], hashed)
    before = [F.col(c) - own for c, own in hashed.items()]
    depth = F.col("place") + 1
    return found.select("conv_id", depth.alias("depth"), _key(depth, [F.col(c) for c in hashed]).alias("key"), _key(F.col("place"), before).alias("parent"), "size")


def _cells(cells: int) -> list[Column]:
    """The cell of a key in each row of the sketch, the rows one after another."""
    return [F.pmod(F.xxhash64(F.lit(k), F.col("key")), F.lit(cells)) + k * cells for k in range(_ROWS)]


def shared_cells(found: DataFrame, cells: int) -> bytearray:
    """Count all keys into the sketch; a bit for each cell, set if it counted more than one."""
    counts = found.select(F.explode(F.array(*_cells(cells))).alias("cell")).groupBy("cell").count()
    maps = counts.where("count > 1").groupBy(F.floor(F.col("cell") / _BITS).alias("part")).agg(F.bitmap_construct_agg(F.col("cell") % _BITS).alias("bits"))
    bits = bytearray(-(-_ROWS * cells // _BITS) * _BITS // 8)
    for row in maps.toLocalIterator():
        bits[row["part"] * _BITS // 8 : (row["part"] + 1) * _BITS // 8] = row["bits"]
    return bits


def _screened(shared):
    """Replace the cells of each key by ``single``: whether one of them counted nothing else."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(shared.value, dtype=np.uint8)
        for batch in batches:
            single = np.zeros(batch.num_rows, dtype=bool)
            for k in range(_ROWS):
                cell = batch.column(f"cell{k}").to_numpy()
                single |= (bits[cell >> 3] >> (cell & 7).astype(np.uint8) & 1) == 0
            kept = batch.select(["conv_id", "depth", "key", "parent", "size"])
            yield kept.append_column("single", pa.array(single))

    return run


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, ends_sha256) from (key, chunk, ids) in order: one digest over all chunks of a key, held as it grows."""
    key, digest = None, None
    for batch in batches:
        keys, digests = [], []
        for now, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if now == key:
                digest.update(b",")
            else:
                if key is not None:
                    keys.append(key)
                    digests.append(digest.hexdigest())
                key, digest = now, sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(digests, pa.string())], names=["key", "ends_sha256"])
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], names=["key", "ends_sha256"])


def _digests_of_ends(ended: DataFrame) -> DataFrame:
    """For each key, the SHA-256 of its conv_ids in ascending order, joined by commas."""
    numbered = placed(ended, ["key"], ["conv_id"])
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    chunks = numbered.groupBy("key", F.shiftright("place", _CHUNK).alias("chunk")).agg(ids.alias("ids"))
    return chunks.repartition("key").sortWithinPartitions("key", "chunk").mapInArrow(_hashed, "key string, ends_sha256 string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, cells: int = 1 << 26) -> DataFrame:
    """The nodes of the trie over (conv_id, turn, role, text), the textless root included.

    Per node: conv_id, its smallest member, which names it together with depth; parent_conv_id,
    that of its parent (null for the root); n_convs, members; n_children; n_leaves, childless nodes
    in its subtree; saved_tokens, the bytes that storing each turn of the subtree once saves; and
    ends_sha256, a digest of the members that end here.

    Turns are ordered by number, null first, and those that share one by a hash. Null roles and
    texts are empty; turns without a conv_id belong to no conversation. ``conversations`` (conv_id) adds
    those without turns, which end at the root. Without any conversation there is no node.
    The sketch has ``cells`` cells in each row; with many more prefixes than that, more of them are
    grouped exactly, to the same result. Prefixes are told apart by 128 bits.
    """
    found = stored(prefixes(turns), "prefixes")
    shared = turns.sparkSession.sparkContext.broadcast(bytes(shared_cells(found, cells)))
    celled = found.select("*", *(c.alias(f"cell{k}") for k, c in enumerate(_cells(cells))))
    schema = T.StructType([*found.schema.fields, T.StructField("single", T.BooleanType())])
    screened = stored(celled.mapInArrow(_screened(shared), schema), "screened")

    extents = screened.groupBy("conv_id").agg(F.max("depth").alias("n_turns"), F.min(F.when(F.col("single"), F.col("depth"))).alias("cut"))
    if conversations is not None:
        turnless = conversations.select(F.col("conv_id").cast(found.schema["conv_id"].dataType)).where("conv_id is not null").distinct().join(extents, "conv_id", "left_anti")
        extents = extents.unionByName(turnless.select("conv_id", F.lit(0).cast("long").alias("n_turns"), F.lit(None).cast("long").alias("cut")))
    extents = stored(extents.withColumn("last", F.coalesce("cut", "n_turns")), "extents")
    known = screened.drop("single").join(extents, "conv_id")
    root = _key(F.lit(0), [F.lit(0), F.lit(0)])
    roots = extents.select("*", F.lit(0).cast("long").alias("depth"), root.alias("key"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("size"))
    # Down to the first prefix that a conversation has for itself, if there is one.
    candidates = stored(known.where("depth <= last").unionByName(roots), "candidates")

    nodes = candidates.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.first("parent").alias("parent"),
        F.count(F.lit(1)).alias("n_convs"),
        F.first("size").alias("size"),
        F.count_if(F.col("depth") == F.col("last")).alias("n_last"),
        F.count_if(F.col("depth") == F.col("n_turns")).alias("n_ended"),
    )
    nodes = stored(nodes, "nodes")
    # Each node's own share is laid to its smallest member, so that the sum over a node's members is that over its subtree.
    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("size")).alias("saved"), (F.col("n_convs") == F.col("n_last")).cast("long").alias("leaves"))
    shares = candidates.select("conv_id", "depth", "key").join(own, ["conv_id", "depth"], "left").fillna(0, ["saved", "leaves"])
    below = placed(shares.withColumn("up", -F.col("depth")), ["conv_id"], ["up"], {"saved": F.col("saved"), "leaves": F.col("leaves")})
    subtrees = below.groupBy("key").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))

    children = nodes.groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("children"))
    ends = _digests_of_ends(candidates.where("depth = n_turns").select("key", "conv_id"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    chain = F.when((F.col("n_last") > 0) & (F.col("n_ended") == 0), 1).otherwise(0)
    joined = nodes.join(subtrees, "key").join(children, "key", "left").join(ends, "key", "left").join(parents, "parent", "left")
    grouped = joined.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        (F.coalesce("children", F.lit(0)) + chain).cast("long").alias("n_children"),
        F.col("n_leaves").cast("long"),
        F.col("saved_tokens").cast("long"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
    ended = F.col("depth") == F.col("n_turns")
    alone = known.where("depth > last").select(
        "conv_id",
        "depth",
        F.col("conv_id").alias("parent_conv_id"),
        F.lit(1).cast("long").alias("n_convs"),
        F.when(ended, 0).otherwise(1).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        F.sha2(F.when(ended, F.col("conv_id").cast("string")).otherwise(""), 256).alias("ends_sha256"),
    )
    return grouped.unionByName(alone)
