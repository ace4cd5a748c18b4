"""Join documents whose sets of word n-grams overlap, by groups and their token unions.

Documents with equal sets are one node. A set can only reach the wanted
similarity with another if they share one of its first few n-grams, in an
order that all sets have in common; n-grams that many documents hold come last
in it, so a common passage doesn't bring unlike documents together.

1. Each shared first n-gram names a pivot, and every node that has it is
   compared with that pivot alone. The links found put similar nodes into groups.
2. Nodes of different groups may still be similar. For each group, the union of
   its members' first n-grams is stored as a bit map. It bounds how much a node can share with
   any member, and only groups that pass the bound are opened and compared.

Nodes in one group need no comparison with each other, so a group of a
million near copies costs a million comparisons, not their square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from akindo.llm.arrays import SMALL_BLOCK_BYTES, blocks, mix, rolling, words
from akindo.llm.repeats import NO_ID, keyed
from akindo.llm.storage import Passing, stored

# An n-gram is common if one document in so many has it; at most so many times the mean set size are.
COMMON_SHARE = 10_000
# Bits in the map of a group's n-grams, as Spark's bitmap functions have it.
_BITS = 32768
# Bits in the map of wanted texts.
_SLOTS = 1 << 26


def _by_text(owner: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Sort places by text and keep their order within each; small numbers are sorted in linear time."""
    kind = np.uint16 if len(owner) and owner.max() < 1 << 16 else np.int64
    return order[np.argsort(owner[order].astype(kind), kind="stable")]


def shingles(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and fingerprint of each distinct n-gram, in order of both. A shorter text is one n-gram."""
    found = words(data, bounds, fold=True)
    n = len(found.mark) - size + 1
    whole = np.flatnonzero(found.owner[: max(n, 0)] == found.owner[size - 1 :]) if n > 0 else np.zeros(0, np.int64)
    owners, marks = [found.owner[whole]], [rolling(found.mark, size)[whole]]
    counts = np.bincount(found.owner, minlength=len(bounds) - 1)
    origin = np.cumsum(counts) - counts
    for short in range(1, size):
        texts = np.flatnonzero(counts == short)
        if len(texts):
            owners.append(texts)
            marks.append(mix(rolling(found.mark, short)[origin[texts]] ^ np.uint64(short)))
    owner, mark = np.concatenate(owners), np.concatenate(marks)
    order = _by_text(owner, np.argsort(mark))
    owner, mark = owner[order], mark[order]
    new = np.ones(len(mark), dtype=bool)
    new[1:] = (mark[1:] != mark[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], mark[new]


def _counted(size: int):
    """(gram, n): how often each n-gram occurs in a task, without the rare ones."""

    def merged(grams: np.ndarray, counts: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(grams)
        grams, counts = grams[order], counts[order]
        heads = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1]))) if len(grams) else np.zeros(0, np.int64)
        total = np.add.reduceat(counts, heads) if len(heads) else counts
        keep = total * 2 * COMMON_SHARE >= texts
        return grams[heads][keep], total[keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts, texts = [], [], 0
        # Most n-grams occur once; only those that were met before are kept and counted.
        met = np.zeros(1 << 24, dtype=bool)
        for batch in batches:
            for rows, data, bounds in blocks(batch.column(0), SMALL_BLOCK_BYTES):
                texts += rows.stop - rows.start
                found = rolling(words(data, bounds, fold=True).mark, size)
                place = found >> np.uint64(40)
                grams.append(found[met[place]])
                met[place] = True
                counts.append(np.ones(len(grams[-1]), dtype=np.int64))
                if sum(map(len, grams)) > 1 << 20:
                    grams, counts = ([x] for x in merged(np.concatenate(grams), np.concatenate(counts), texts))
        if grams:
            found, total = merged(np.concatenate(grams), np.concatenate(counts), texts)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(total + 1)], names=["gram", "n"])

    return run


def common_shingles(texts: DataFrame, size: int) -> np.ndarray:
    """N-grams that occur at least once in ``COMMON_SHARE`` documents on average, sorted. They only set an order, so near misses don't matter."""
    counted = texts.select("text").mapInArrow(_counted(size), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    least = max(2, texts.count() // COMMON_SHARE)
    found = [r["gram"] for r in counted.where(F.col("n") > least).select("gram").toLocalIterator()]
    return np.sort(np.array(found, dtype=np.int64).view(np.uint64))


def _needed(n, percent: int):
    """How many first n-grams of a set of ``n`` must hold one of any similar set."""
    return n - -(-percent * n // 100) + 1


def _outlined(size: int, percent: int, shared):
    """Per text: size of its set, a key that equal sets share, and its first n-grams.

    A similar set must share one of the first half of them, and about a third of all.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late = shared.value
        for batch in batches:
            for rows, data, bounds in blocks(batch.column(2), SMALL_BLOCK_BYTES):
                owner, gram = shingles(data, bounds, size)
                n = np.bincount(owner, minlength=rows.stop - rows.start)
                begin = np.cumsum(n) - n
                total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(gram))))
                key = mix(total[begin + n] - total[begin] + n.astype(np.uint64))
                common = np.isin(gram, late)
                order = _by_text(owner, np.argsort(common, kind="stable"))
                lead = np.minimum(n, 2 * _needed(n, percent))
                # The top bit puts common n-grams last in the order of the numbers, too.
                placed = (gram >> np.uint64(2)) | (common.astype(np.uint64) << np.uint64(62))
                first = placed[order][np.arange(len(gram)) - begin[owner] < lead[owner]]
                bounds_of = np.concatenate(([0], np.cumsum(lead))).astype(np.int32)
                part = batch.slice(rows.start, rows.stop - rows.start)
                columns = [part.column(0), part.column(1), pa.array(n.astype(np.int64)), pa.array(key.view(np.int64)), pa.ListArray.from_arrays(pa.array(bounds_of), pa.array(first.view(np.int64)))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "mark", "n", "key", "lead"])

    return run


def _fetched(size: int, wanted):
    """Whole sets, packed in order, of the texts whose slot is in the bit map."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(wanted.value, dtype=np.uint8)
        for batch in batches:
            slot = batch.column("slot").to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array((bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)))
            for rows, data, bounds in blocks(batch.column("text"), SMALL_BLOCK_BYTES):
                owner, gram = shingles(data, bounds, size)
                ends = np.searchsorted(owner, np.arange(rows.stop - rows.start + 1)) * 8
                whole = gram.tobytes()
                part = batch.slice(rows.start, rows.stop - rows.start)
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("mark"), pa.array([whole[a:b] for a, b in zip(ends, ends[1:])], pa.binary())], names=["id", "mark", "grams"])

    return run


def sets_of(texts: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(key, grams): the whole sets of the texts that the stored table ``wanted`` names by (key, id, mark).

    A bit map of fixed size says which texts may be wanted, so only those are
    shuffled. Texts that it lets through by chance are dropped in the join.
    """
    slot = F.pmod(F.xxhash64("id", "mark"), F.lit(_SLOTS))
    parts = wanted.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / _BITS).alias("part")).agg(F.bitmap_construct_agg(F.col("slot") % _BITS).alias("bits"))
    bits = bytearray(_SLOTS // 8)
    for row in parts.toLocalIterator():
        bits[row["part"] * _BITS // 8 : (row["part"] + 1) * _BITS // 8] = row["bits"]
    shared = texts.sparkSession.sparkContext.broadcast(bytes(bits))
    found = texts.select("id", "mark", slot.alias("slot"), "text").mapInArrow(_fetched(size, shared), "id long, mark long, grams binary")
    return found.dropDuplicates(["id", "mark"]).join(wanted, ["id", "mark"]).select("key", "grams")


def _mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each list of first n-grams, their places in a bit map, and the bit map."""
    for batch in batches:
        places, maps = [], []
        for lead in batch.column(1):
            at = (lead.values.to_numpy() % _BITS).astype(np.uint16)
            bits = np.zeros(_BITS, dtype=bool)
            bits[at] = True
            places.append(at.tobytes())
            maps.append(np.packbits(bits, bitorder="little").tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(places, pa.binary()), pa.array(maps, pa.binary())], names=["key", "places", "bits"])


def _plausible(percent: int):
    """Drop pairs whose first n-grams differ too much for the wanted similarity.

    Up to the smaller of the two last ones, all n-grams of both sets are
    known here, and those that only one has count against the pair.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b, n in zip(batch.column(2), batch.column(3), batch.column(4).to_pylist()):
                a, b = (x.values.to_numpy() for x in (a, b))
                last = min(a[-1], b[-1])
                a, b = a[: np.searchsorted(a, last, side="right")], b[: np.searchsorted(b, last, side="right")]
                apart = len(a) + len(b) - 2 * len(np.intersect1d(a, b, assume_unique=True))
                keep.append(apart * (100 + percent) <= (100 - percent) * n)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _linked(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (a, b))
                both = len(np.intersect1d(a, b, assume_unique=True)) if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)) else 0
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _qualifying(percent: int):
    """Keep (node, group) pairs whose bit map has enough of the node's first n-grams for a similar member.

    Of two similar sets, one has all its first n-grams below the last of the
    other's. Those that are not shared count against the pair, which leaves
    the least number to share; it is smallest for the smallest similar set, or
    for the largest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column(4).to_numpy()
            small, large = -(-percent * n // 100), 100 * n // percent
            most = lambda other: (100 - percent) * (n + other) // (100 + percent)
            least = np.minimum(np.minimum(small, 2 * _needed(small, percent)) - most(small), np.minimum(n, 2 * _needed(n, percent)) - most(large))
            keep = []
            for places, bits, enough in zip(batch.column(2), batch.column(3), least.tolist()):
                own = np.frombuffer(places.as_buffer(), dtype=np.uint16)
                held = np.frombuffer(bits.as_buffer(), dtype=np.uint8)[own >> 3] >> (own & 7).astype(np.uint8) & 1
                # Sizes between the two may round to a little less.
                keep.append(int(held.sum()) >= enough - 3)
            yield batch.select(["key", "other"]).filter(pa.array(keep, pa.bool_()))

    return run


def connected(links: DataFrame) -> DataFrame:
    """(key, head): for each node of the links (a, b), the smallest node that it can reach.

    Alternates two steps that hang each node's neighbours under the smallest
    of them, until nothing changes. Each step is a grouping and a join, so
    the neighbours of one node never meet in one place.
    """

    def hung(pairs: DataFrame, near: DataFrame) -> DataFrame:
        least = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        moved = pairs.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        return moved.where("a <> b")

    # a > b in every pair.
    pairs = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = hung(both.where("b > a"), both).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("p")).select("p.*")
        pairs = stored(smaller.where("a <> b").distinct(), "links")
        now = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == seen:
            heads = pairs.select(F.col("a").alias("key"), F.col("b").alias("head"))
            return heads.unionByName(heads.select(F.col("head").alias("key"), "head").distinct())
        seen = now


def linked_documents(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id, text_mark (a hash of the text) and class.

    Documents that link, directly or not, share a ``class``; those without words have none.

    Two documents link if they share at least ``percent`` in a hundred of
    their distinct ``size``-word n-grams (A-Z as a-z, words cut at ASCII white
    space). A text with fewer words is one n-gram; one without words, or
    null, links with nothing. ``component_id`` is the smallest doc_id that
    links lead to, the document's own included; rows without a doc_id can link
    but never give it, so it may be null. Fingerprints of n-grams and sets have 64 bits.
    """
    spark = documents.sparkSession
    texts = keyed(documents)
    common = spark.sparkContext.broadcast(common_shingles(texts, size))
    with Passing(texts.mapInArrow(_outlined(size, percent, common), "id long, mark long, n long, key long, lead array<long>"), "leads") as whole:
        nodes = stored(whole.where("n > 0").groupBy("key").agg(F.min(F.struct("id", "mark")).alias("first"), F.first("n").alias("n"), F.first("lead").alias("lead")), "nodes")
        outlines = stored(whole.drop("lead"), "outlines")
    needed = F.expr(f"int(n - ({percent} * n + 99) div 100 + 1)")
    # Sets of n and m n-grams whose first shared one is in place i and j share at most min(n - i, m - j).
    # That is enough only if the room of each is at least ``percent`` times the size of the other.
    leads = nodes.select("key", "n", F.posexplode(F.slice("lead", F.lit(1), needed)).alias("place", "gram"))
    leads = leads.select("key", "gram", F.col("n").cast("int").alias("n"), (100 * F.col("n") - (100 + percent) * F.col("place")).alias("room"))
    repeated = leads.groupBy("gram").agg(F.count("*").alias("times")).where("times > 1").select("gram")
    shared = stored(leads.join(repeated, "gram", "left_semi"), "shared")

    def plausible(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that their sizes and first n-grams allow."""
        left, right = (nodes.select(F.col("key").alias(k), F.col("lead").alias(f"{k}_lead"), F.col("n").alias(f"{k}_n")) for k in ("a", "b"))
        both = pairs.join(left, "a").join(right, "b").select("a", "b", "a_lead", "b_lead", (F.col("a_n") + F.col("b_n")).alias("n"))
        return both.mapInArrow(_plausible(percent), "a long, b long")

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs whose whole sets are similar enough."""
        keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
        named = keys.join(nodes.select("key", "first.id", "first.mark"), "key")
        with Passing(named, "wanted") as wanted, Passing(sets_of(texts, wanted, size), "sets") as sets:
            left, right = (sets.select(F.col("key").alias(k), F.col("grams").alias(f"{k}_grams")) for k in ("a", "b"))
            both = pairs.join(left, "a").join(right, "b").select("a", "b", "a_grams", "b_grams")
            return stored(both.mapInArrow(_linked(percent), "a long, b long"), "links")

    def alike(one: str, other: str) -> F.Column:
        return 100 * F.least(one, other) >= percent * F.greatest(one, other)

    # The node with the fewest n-grams before the shared one has the least of its own, so it is like the most others.
    pivots = shared.groupBy("gram").agg(F.max(F.struct(F.col("room") / F.col("n"), "key", "n")).alias("pivot"))
    starred = shared.join(pivots, "gram").where((F.col("key") != F.col("pivot.key")) & alike("n", "pivot.n"))
    # Groups may miss links, which the second step finds; so pivots with little in common are left out here.
    close = starred.groupBy(F.col("key").alias("a"), F.col("pivot.key").alias("b")).agg(F.count("*").alias("both"), F.first(needed).alias("needed")).where("4 * both >= needed")
    pairs = stored(plausible(close.select("a", "b")), "pairs")
    heads = connected(verified(pairs))

    grouped = shared.join(heads, "key", "left").select("gram", "key", "n", "room", F.coalesce("head", "key").alias("head"))
    # Nodes without room for even the smallest set of an n-gram, or too large for the most room, have no partner there.
    mixed = grouped.groupBy("gram").agg(F.min("head").alias("low"), F.max("head").alias("high"), F.min("n").alias("least"), F.max("room").alias("most_room"))
    mixed = mixed.where("low < high").select("gram", "least", "most_room")
    fits = (F.col("room") >= percent * F.col("least")) & (F.col("most_room") >= percent * F.col("n"))
    # Nodes of the smaller group ask the larger one, so a large group never asks many small ones.
    weights = grouped.groupBy("head").agg(F.count("*").alias("weight"))
    split = stored(grouped.join(mixed, "gram").where(fits).drop("least", "most_room").join(weights, "head"), "split")
    of_group = split.groupBy("gram", F.col("head").alias("other"), F.col("weight").alias("other_weight")).agg(F.min("n").alias("least"), F.max("room").alias("other_room"))
    fitting = (F.col("other_room") >= percent * F.col("n")) & (F.col("room") >= percent * F.col("least"))
    asked = stored(split.join(of_group, "gram").where((F.struct("weight", "head") < F.struct("other_weight", "other")) & fitting).select("key", "other").distinct(), "asked")
    inside = split.select(F.col("key"), F.col("head").alias("other")).distinct().join(asked.select("other").distinct(), "other", "left_semi")
    maps = nodes.select("key", "lead").mapInArrow(_mapped, "key long, places binary, bits binary")
    # The union of each group that is asked for, over all its nodes that share an n-gram with another group.
    unions = inside.join(maps.select("key", "bits"), "key").groupBy("other").agg(F.bitmap_or_agg("bits").alias("bits"))
    sized = maps.select("key", "places").join(split.select("key", F.col("n").cast("long").alias("n")).distinct(), "key")
    open_ = asked.join(sized, "key").join(unions, "other").select("key", "other", "places", "bits", "n").mapInArrow(_qualifying(percent), "key long, other long")
    members = split.select("gram", F.col("key").alias("b"), F.col("n").alias("b_n"), F.col("room").alias("b_room"), F.col("head").alias("other"))
    roomy = (F.col("room") >= percent * F.col("b_n")) & (F.col("b_room") >= percent * F.col("n"))
    opened = open_.join(split.select("gram", "key", "n", "room"), "key").join(members, ["gram", "other"]).where(roomy)
    further = stored(plausible(opened.select(F.col("key").alias("a"), "b").distinct()), "pairs")
    more = verified(further)
    final = connected(heads.select(F.col("key").alias("a"), F.col("head").alias("b")).unionByName(more)) if more.head(1) else heads

    known = nodes.select("key", "first.id").join(final, "key").select("key", "head", "id")
    smallest = known.groupBy("head").agg(F.min("id").alias("component"))
    named = nodes.select("key", "first.id").join(final, "key", "left").join(smallest, "head", "left").select("key", F.coalesce("head", "key").alias("class"), F.coalesce("component", "id").alias("component"))
    found = outlines.select("id", "mark", "n", F.when(F.col("n") > 0, F.col("key")).alias("key")).join(named, "key", "left")
    return found.select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), F.col("n").alias("n_shingles"), F.nullif(F.coalesce("component", "id"), F.lit(NO_ID)).alias("component_id"), F.col("mark").alias("text_mark"), "class")


def group_near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``linked_documents`` without the class: doc_id, n_shingles, component_id and text_mark."""
    return linked_documents(documents, size, percent).drop("class")


def keep_one_each(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of documents that link, directly or not; rows without words all stay.

    The smallest doc_id stays, a missing one only if the group has no other, and
    of texts with the same id that with the smallest hash. Of rows that repeat
    both id and text, any one stays.
    """
    classes = linked_documents(documents, size, percent).where("class is not null")
    rows = stored(classes.groupBy("class", "doc_id", "text_mark").count(), "classes")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_mark")).alias("first")
    told = rows.join(rows.groupBy("class").agg(first), "class").select(
        "doc_id",
        "text_mark",
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_mark") == F.col("first.text_mark"))).alias("stays"),
        "count",
    )
    told = stored(told.where("not stays or count > 1"), "told").alias("t")
    every = documents.alias("d")
    mark = F.xxhash64(F.coalesce(F.col("d.text"), F.lit("")))
    same = F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")) & (mark == F.col("t.text_mark"))
    repeated = every.join(told.where("stays"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return every.join(told, same, "left_anti").unionByName(repeated)
