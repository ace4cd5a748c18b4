"""Score texts for toxicity with logistic regression over hashed word n-grams and skip-grams.

The model learns by FTRL-proximal steps: each feature has its own learning
rate, and L1 regularisation leaves most weights at exactly zero. So the
weights are small enough to send to every task, whatever was learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from akindo.llm.arrays import PUNCTUATION, SMALL_BLOCK_BYTES, blocks, marks, mix, rolling, words

_BITS = 20
# Bytes in the beginnings of words.
_BEGINNINGS = (4, 6)


class Rates(NamedTuple):
    """Step size, its smoothing, and the two penalties of FTRL-proximal; passes over the sample."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.0
    passes: int = 3


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and hashed feature of every word, word beginning, pair of neighbours and pair with one word between.

    A-Z count as a-z. Beginnings stand for the many forms of inflected and compound words.
    """
    found = words(data, bounds, PUNCTUATION, fold=True)
    mark, owner = found.mark, found.owner
    parts = [(owner, mark)]
    for size in _BEGINNINGS:
        parts.append((owner, mix(marks(data, found.start, np.minimum(found.end, found.start + size), fold=True))))
    if len(mark) > 1:
        parts.append((np.where(owner[:-1] == owner[1:], owner[1:], -1), rolling(mark, 2)))
    if len(mark) > 2:
        parts.append((np.where(owner[:-2] == owner[2:], owner[2:], -1), mix(mark[:-2] * np.uint64(3) + mark[2:])))
    owners, hashed = (np.concatenate(x) for x in zip(*parts))
    inside = owners >= 0
    return owners[inside], (hashed[inside] >> np.uint64(64 - _BITS)).astype(np.int32)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, bounds in blocks(batch.column(2), SMALL_BLOCK_BYTES):
            owner, feature = features(data, bounds)
            both = np.unique(owner.astype(np.int64) << _BITS | feature)
            ends = np.searchsorted(both >> _BITS, np.arange(rows.stop - rows.start + 1)).astype(np.int32)
            own = pa.ListArray.from_arrays(pa.array(ends), pa.array((both & (1 << _BITS) - 1).astype(np.int32)))
            part = batch.slice(rows.start, rows.stop - rows.start)
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), own], names=["place", "toxic", "features"])


def _learned(rates: Rates):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place is the constant term, which no penalty holds down.
        z, n = np.zeros((1 << _BITS) + 1), np.zeros((1 << _BITS) + 1)
        rows = [(place, label, np.append(own.values.to_numpy(), 1 << _BITS)) for b in batches for place, label, own in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2))]
        rows.sort(key=lambda r: r[0])

        held = np.full(len(z), rates.l1)
        held[-1] = 0

        def weights(at) -> np.ndarray:
            over = np.sign(z[at]) * np.maximum(np.abs(z[at]) - held[at], 0)
            return -over / ((rates.beta + np.sqrt(n[at])) / rates.alpha + rates.l2)

        for _ in range(rates.passes):
            for _, label, own in rows:
                w = weights(own)
                step = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
                z[own] += step - (np.sqrt(n[own] + step * step) - np.sqrt(n[own])) / rates.alpha * w
                n[own] += step * step
        final = weights(slice(None))
        kept = np.flatnonzero(final)
        yield pa.RecordBatch.from_arrays([pa.array(kept.astype(np.int32)), pa.array(final[kept])], names=["feature", "weight"])

    return run


def held_out(doc_id) -> F.Column:
    """Whether a document is kept out of learning: one in five, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn(documents: DataFrame, labels: DataFrame, rows: int = 20_000, rates: Rates = Rates()) -> np.ndarray:
    """The weight of each hashed feature, and last the constant term.

    Learns from the ``rows`` labelled documents (all, if there are fewer)
    that come first by a hash of doc_id and are not held out. This bounds the
    one task that learns; weights that are not zero come to the driver. A
    document labelled both ways counts as toxic. With no labelled documents, every text scores near 0.
    """
    place = F.xxhash64("doc_id")
    known = labels.where("toxic is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
    chosen = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).orderBy(place).limit(rows)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(place.alias("place"), "toxic", "text")
    found = sample.mapInArrow(_extracted, "place long, toxic int, features array<int>").repartition(1).mapInArrow(_learned(rates), "feature int, weight double").collect()
    weights = np.zeros((1 << _BITS) + 1, dtype=np.float32)
    weights[[r["feature"] for r in found]] = [r["weight"] for r in found]
    if not found:
        weights[-1] = -10
    return weights


def score_documents(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """The documents with columns ``toxicity`` (0 to 1) added; each feature of a text counts once, null texts are empty."""
    used = np.flatnonzero(weights[:-1]).astype(np.int32)
    shared = documents.sparkSession.sparkContext.broadcast((used, weights[used], float(weights[-1])))

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        at, values, constant = shared.value
        table = np.zeros(1 << _BITS, dtype=np.float32)
        table[at] = values
        out = np.zeros(len(texts))
        for rows, data, bounds in blocks(pa.array(texts, type=pa.large_string(), from_pandas=True)):
            owner, feature = features(data, bounds)
            telling = table[feature] != 0
            both = np.unique(owner[telling].astype(np.int64) << _BITS | feature[telling])
            out[rows] = np.bincount(both >> _BITS, weights=table[both & (1 << _BITS) - 1], minlength=rows.stop - rows.start)
        return pd.Series(1 / (1 + np.exp(-np.clip(out + constant, -30, 30))))

    return documents.withColumn("toxicity", score("text"))


def classify(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted (1 from a score of 0.5)."""
    scored = score_documents(documents.select("doc_id", "text"), learn(documents, labels))
    return scored.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below 0.5, with their own columns."""
    weights = learn(documents, labels)
    scored = score_documents(documents.select(F.struct("*").alias("row"), "text"), weights)
    return scored.where("toxicity < 0.5").select("row.*")
