"""Fingerprints of documents that add up over their paragraphs.

Each paragraph (line) has a wide vector of numbers: some are hashes of the
whole line, the others count, up or down, the hash bits of its three-word
sequences. The fingerprint of a document is the sum of the vectors of its
lines, each number modulo 2^60. So the order of lines doesn't matter, and a
line can be added or taken away without reading the rest. Equal texts have
equal fingerprints, and the distance between two fingerprints estimates how
many word sequences differ.

Two counters of thirty bits are packed into each counting number, so a word
sequence may repeat half a thousand million times before they wrap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MODULUS = (1 << 60) - 1  # as a bit mask
_BITS = 30
_ONES = 1 | 1 << _BITS
_HASHED, _COUNTING = 4, 30
_MIDDLE = _ONES << _BITS - 1


def _wrapped(value: Column) -> Column:
    return value.bitwiseAND(F.lit(_MODULUS))


def _with_vectors(frame: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of column ``text`` as an array of 34 numbers."""
    sequences = F.expr(f"flatten(transform(transform(split({text}, '\\n'), p -> split(p, ' ')), w -> transform(w, (x, i) -> xxhash64(x, get(w, i + 1), get(w, i + 2)))))")
    frame = frame.withColumn("_lines", F.split(text, "\n")).withColumn("_near", sequences)
    lines = F.expr(f"transform(sequence(1, {_HASHED}), i -> aggregate(_lines, 0L, (a, p) -> (a + (xxhash64(i, p) & {_MODULUS}L)) & {_MODULUS}L))")
    ups = F.expr(f"transform(sequence(0, {_COUNTING - 1}), i -> aggregate(_near, 0L, (a, x) -> (a + (shiftrightunsigned(x, i) & {_ONES}L)) & {_MODULUS}L))")
    frame = frame.withColumn("_ups", ups)
    # Each sequence counts 1 up or 1 down in each counter: twice the ups less their number.
    number = F.size("_near").cast("long")
    downs = _wrapped(number + F.shiftleft(number, _BITS))
    counts = F.transform("_ups", lambda u: _wrapped(_wrapped(F.shiftleft(u, 1)) + F.lit(_MODULUS + 1) - downs))
    return frame.withColumn(name, F.concat(lines, counts)).drop("_lines", "_near", "_ups")


def combined(left: Column, right: Column) -> Column:
    """The fingerprint of two texts' lines together."""
    return F.zip_with(left, right, lambda a, b: _wrapped(a + b))


def without(whole: Column, part: Column) -> Column:
    """The fingerprint of a text after the lines of ``part`` are taken away."""
    return F.zip_with(whole, part, lambda a, b: _wrapped(a + F.lit(_MODULUS + 1) - b))


def _energy(vector: Column) -> Column:
    """Sum of the squares of all counters."""

    def squares(x: Column) -> Column:
        moved = _wrapped(x + F.lit(_MIDDLE))
        low = (moved.bitwiseAND(F.lit((1 << _BITS) - 1)) - F.lit(1 << _BITS - 1)).cast("double")
        high = (F.shiftrightunsigned(moved, _BITS) - F.lit(1 << _BITS - 1)).cast("double")
        return low * low + high * high

    return F.aggregate(F.slice(vector, _HASHED + 1, _COUNTING), F.lit(0.0), lambda a, x: a + squares(x))


def likeness(left: Column, right: Column) -> Column:
    """From 0 (nothing in common) to 1 (equal), estimated from two fingerprints to about 0.15.

    It compares how often each word sequence occurs: twice the sum of the products of both
    counts, as a share of the sum of their squares."""
    estimate = 1 - _energy(without(left, right)) / F.greatest(_energy(left) + _energy(right), F.lit(1.0))
    return F.when(left == right, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), estimate.cast("double")))


def as_text(vector: Column) -> Column:
    """A fingerprint as 15 hexadecimal digits for each number."""
    return F.array_join(F.transform(vector, lambda x: F.lpad(F.lower(F.hex(x)), 15, "0")), "")


def with_next(frame: DataFrame, columns: dict[str, str], buckets: int = 1024) -> DataFrame:
    """Add columns of the next row by descending (id, mark), after the last row those of the first.

    Rows are put into ``buckets`` ranges of ids, so no task orders them all.
    The first row of each range also stands at the end of the range before.
    """
    shares = [k / buckets for k in range(1, buckets)]
    cuts = sorted(set(frame.select(F.percentile_approx("id", shares, 10 * buckets)).first()[0] or ()))
    above = F.filter(F.array(*map(F.lit, cuts)).cast("array<bigint>"), lambda c: c > F.col("id"))
    placed = frame.withColumn("bucket", F.size(above))
    heads = {r["bucket"]: r["head"] for r in placed.groupBy("bucket").agg(F.max(F.struct("id", "mark")).alias("head")).collect()}
    filled = sorted(heads)
    before = dict(zip(filled, [*filled[-1:], *filled[:-1]]))
    at = range(len(cuts) + 1)
    head_id, head_mark = (F.array(*(F.lit(heads[b][k] if b in heads else 0).cast("long") for b in at)) for k in (0, 1))
    lent_to = F.array(*(F.lit(before.get(b, 0)) for b in at))
    is_head = (F.get(head_id, F.col("bucket")) == F.col("id")) & (F.get(head_mark, F.col("bucket")) == F.col("mark"))
    own = F.struct(F.col("bucket").alias("bucket"), F.lit(False).alias("lent"))
    lent = F.struct(F.get(lent_to, F.col("bucket")).alias("bucket"), F.lit(True).alias("lent"))
    spread = placed.withColumn("_place", F.explode(F.when(is_head, F.array(own, lent)).otherwise(F.array(own))))
    order = Window.partitionBy("_place.bucket").orderBy("_place.lent", F.desc("id"), F.desc("mark"))
    return spread.withColumns({new: F.lead(old).over(order) for new, old in columns.items()}).where("not _place.lent").drop("_place", "bucket")


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next.

    The edited text is the document with its last half (rounded down)
    replaced by as many characters, or all there are, from the start of the
    next document by descending doc_id; after the last comes the first.
    ``near_edited`` and ``near_next`` are the likeness of the document's
    fingerprint to those of the edited text and of the next document. Null
    texts are empty; rows without a doc_id come last, and rows that share one
    are ordered by a hash of their text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    least = F.lit(-(1 << 63)).cast("long")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), least).alias("id"), F.xxhash64(text).alias("mark"), text.alias("text"))
    followed = with_next(_with_vectors(rows, "text", "vector"), {"next_text": "text", "next_vector": "vector"})
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = followed.withColumn("edited", F.concat(F.substr("text", F.lit(1), n - half), F.substr("next_text", F.lit(1), half)))
    vectors = _with_vectors(edited, "edited", "edited_vector")
    return vectors.select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("vector")).alias("fingerprint"),
        as_text(F.col("edited_vector")).alias("edited_fingerprint"),
        likeness(F.col("vector"), F.col("edited_vector")).alias("near_edited"),
        likeness(F.col("vector"), F.col("next_vector")).alias("near_next"),
    )
