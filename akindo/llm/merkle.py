"""A Merkle tree over a table: one digest for all of it, and a short proof for each row.

Every row is a leaf. Leaves of one group stand in order and are joined in pairs,
level by level, up to the group's root; the groups' roots are joined likewise. A
node without a neighbour is hashed alone.

The nodes of a group form an append log in the order in which they are completed:
each node right after everything below it. Leaves are cut into aligned blocks, so
that each block's nodes are a run of this log and can be built alone. The roots
of the blocks are the leaves of the next tier, until one block is left. Where a node
stands in a run follows from the sizes of the subtrees before it, so a proof
picks the siblings by position, without a search or an index.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from akindo.llm.ordering import placed
from akindo.llm.storage import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_DIGEST = 64


def leaf(fields: list[Column]) -> Column:
    """The digest of a row: each value as its number of UTF-8 bytes, a colon and its text, or - for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def height(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    return (leaves - 1).bit_length()


def position(level: int, index: int, leaves: int) -> int:
    """Where the node ``index`` of a level stands in the log of a tree with so many leaves.

    After i leaves, the log holds those and the i - popcount(i) full subtrees over them. Nodes
    that are not full are completed last, from the lowest level up.
    """
    end = (index + 1) << level
    if end <= leaves:
        last = end - 1
        return 2 * last - last.bit_count() + level
    lowest = (leaves & -leaves).bit_length()
    return 2 * leaves - leaves.bit_count() + level - lowest


def node_log(leaves: list[str], levels: int) -> str:
    """All nodes up to a level in order of completion, as one text of 64 digits for each."""
    log: list[str] = []
    # For each level, the node that waits for its neighbour.
    waiting: list[str | None] = [None] * (levels + 1)

    def complete(digest: str, level: int, final: bool = False) -> None:
        """Log a node and all above it that this completes; in the end, nodes without a neighbour too."""
        log.append(digest)
        while level < levels:
            if (left := waiting[level]) is not None:
                waiting[level], digest = None, sha256((left + digest).encode()).hexdigest()
            elif final:
                digest = sha256(digest.encode()).hexdigest()
            else:
                waiting[level] = digest
                return
            level += 1
            log.append(digest)

    for digest in leaves:
        complete(digest, 0)
    lowest = next((level for level in range(levels) if waiting[level] is not None), None)
    if lowest is not None:
        lone, waiting[lowest] = waiting[lowest], None
        complete(sha256(lone.encode()).hexdigest(), lowest + 1, final=True)
    return "".join(log)


def _siblings(log: str, index: int, leaves: int, levels: int) -> str:
    """For each level from the leaf up: L or R for the side of the sibling and its digest, or a dash if there is none."""
    steps = []
    for level in range(levels):
        at = index >> level ^ 1
        if at << level < leaves:
            start = _DIGEST * position(level, at, leaves)
            steps.append("RL"[index >> level & 1] + log[start : start + _DIGEST])
        else:
            steps.append("-")
    return "".join(steps)


def fold(digest: str, steps: str) -> str:
    """The root that a leaf and its siblings lead to."""
    at = 0
    while at < len(steps):
        side, sibling = steps[at], steps[at + 1 : at + 1 + _DIGEST]
        if side == "-":
            digest, at = sha256(digest.encode()).hexdigest(), at + 1
        else:
            digest, at = sha256((digest + sibling if side == "R" else sibling + digest).encode()).hexdigest(), at + 1 + _DIGEST
    return digest


def _built(full: int):
    """Add the log of each block, and its last node. A block that is its whole tree ends at its own root, others at the full height."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = []
            for rows, alone in zip(batch.column("rows"), batch.column("alone").to_pylist()):
                digests = rows.values.field("digest").to_pylist()
                logs.append(node_log(digests, height(len(digests)) if alone else full))
            yield batch.append_column("log", pa.array(logs, pa.string())).append_column("root", pa.array([x[-_DIGEST:] for x in logs], pa.string()))

    return run


def _proved(full: int):
    """For each leaf of a block, its siblings up to the root of all, and the root that the received digest leads to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, rows, alone, log, above in zip(batch.column("tree").to_pylist(), batch.column("rows"), *(batch.column(c).to_pylist() for c in ("alone", "log", "above"))):
                rows = rows.values
                n = len(rows)
                levels = height(n) if alone else full
                steps = [_siblings(log, i, n, levels) + above for i in range(n)]
                folded = [fold(seen, s) for seen, s in zip(rows.field("seen").to_pylist(), steps)]
                columns = [pa.array([tree] * n, pa.string()), *(rows.field(c) for c in ("place", "key", "digest")), pa.array(steps, pa.string()), pa.array(folded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["tree", "place", "key", "digest", "steps", "folded_root"])

    return run


def _tiers(leaves: DataFrame, full: int) -> list[DataFrame]:
    """The blocks of all trees with their logs, tier by tier, from (tree, place, digest, key, seen).

    The last tier has one block for each tree; its ``root`` is the tree's.
    """
    tiers = []
    while True:
        # A block has a fixed number of leaves at most.
        rows = F.array_sort(F.collect_list(F.struct("place", "digest", "key", "seen")))
        blocks = leaves.groupBy("tree", F.shiftright("place", full).alias("block")).agg(rows.alias("rows"))
        longer = leaves.where(F.col("place") == 1 << full).select("tree", F.lit(False).alias("only"))
        marked = blocks.join(longer, "tree", "left").select("tree", "block", "rows", F.coalesce("only", F.lit(True)).alias("alone"))
        schema = T.StructType([*marked.schema.fields, T.StructField("log", T.StringType()), T.StructField("root", T.StringType())])
        tiers.append(stored(marked.mapInArrow(_built(full), schema), "nodes"))
        if tiers[-1].where("not alone").isEmpty():
            return tiers
        leaves = tiers[-1].select("tree", F.col("block").alias("place"), *(F.col("root").alias(c) for c in ("digest", "key", "seen")))


def _proofs(tiers: list[DataFrame], full: int, above: DataFrame | None = None) -> DataFrame:
    """The leaves of the lowest tier with their siblings; ``above`` (tree, above) continues the path of each tree."""
    found = None
    for tier in reversed(tiers):
        if found is not None:
            tier = tier.join(found.select("tree", F.col("place").alias("block"), F.col("steps").alias("above")), ["tree", "block"])
        elif above is not None:
            tier = tier.join(above, "tree")
        else:
            tier = tier.withColumn("above", F.lit(""))
        key = tier.schema["rows"].dataType.elementType["key"].dataType.simpleString()
        found = tier.mapInArrow(_proved(full), f"tree string, place long, key {key}, digest string, steps string, folded_root string")
    return found


def verify(documents: DataFrame, seen: dict[str, str] | None = None, group: str = "lang", key: str = "doc_id", fields: tuple[str, ...] = FIELDS, full: int = 9) -> DataFrame:
    """Build the tree over ``fields`` of a table, and check each row as it was received against it.

    ``seen`` names, for a field, the column that holds it as received; other fields were
    received as they are. Returned per row: the key, the group, leaf (the row's digest), subroot (of its
    group), root (of all), proof (the siblings' digests, from the leaf up), folded_root (what
    the received row and the proof lead to) and verified (whether that is the root).

    Leaves are ordered by ``key``, nulls first, then by digest, so equal rows are leaves side by side.
    Groups are ordered by the bytes of their UTF-8 text, null first. A table without rows gives none. A block has two to the power ``full`` leaves.
    """
    seen = seen or {}
    # Null and empty text are different groups.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    received = leaf([F.col(seen.get(f, f)) for f in fields])
    rows = documents.select(tree.alias("tree"), F.col(key).alias("key"), leaf([F.col(f) for f in fields]).alias("digest"), received.alias("seen"))
    tiers = _tiers(stored(placed(rows, ["tree"], ["key", "digest", "seen"]), "leaves"), full)

    subroots = tiers[-1].select("tree", F.col("root").alias("subroot"))
    ordered = placed(subroots.withColumn("all", F.lit("")), ["all"], ["tree"])
    top = _tiers(stored(ordered.select(F.col("all").alias("tree"), "place", F.col("subroot").alias("digest"), F.col("tree").alias("key"), F.col("subroot").alias("seen")), "subroots"), full)
    to_root = _proofs(top, full).select(F.col("key").alias("tree"), F.col("steps").alias("above"))
    proved = _proofs(tiers, full, to_root)

    # One row: the root of all.
    root = F.broadcast(top[-1].select("root"))
    return proved.join(subroots, "tree").join(root).select(
        F.col("key").alias(key),
        F.when(F.col("tree") != "", F.substr("tree", F.lit(2))).alias(group),
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.translate("steps", "-LR", "").alias("proof"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
