"""Repeated passages and substrings against brute force on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from akindo.llm.passages import drop_repeated_passages
from akindo.llm.substrings import drop_repeated_substrings

SCHEMA = "doc_id long, text string, lang string, mark long, low string"


def corpus(seed: int) -> list[tuple]:
    """Texts that share pieces, with copies, odd white space, empty texts, nulls and repeated ids."""
    rng = random.Random(seed)
    vocabulary = ["ab", "c", "é", "do", "Ñu", "x1"]
    pieces = [" ".join(rng.choices(vocabulary, k=rng.randint(3, 40))) for _ in range(12)]
    rows = []
    for i in range(60):
        text = rng.choice([" ", "\n", " \t"]).join(rng.choice(pieces) if rng.random() < 0.5 else " ".join(rng.choices(vocabulary, k=rng.randint(1, 30))) for _ in range(rng.randint(1, 5)))
        rows.append((i * 3 % 61, text))
    rows += [(100 + i, rows[0][1]) for i in range(15)]
    rows += [(200, None), (201, ""), (202, " \n"), (5, "ab c"), (5, rows[3][1]), (5, rows[3][1]), (None, rows[4][1]), (None, None)]
    # Texts that repeat only themselves, at short and long distances.
    rows += [(300 + i, t) for i, t in enumerate(["one line of it\n" * 50, "a" * 500, "b" * 31, "xyz" * 11, "a stretch of twenty-6 bytes" * 2 + "a str", "0123456789" * 3 + "q" + "0123456789" * 3])]
    letters = lambda n: "".join(rng.choices("ghijklmnopqrstuvw", k=n))
    rows += [(400 + i, (twice := letters(33)) + letters(i) + twice) for i in range(40)]
    rng.shuffle(rows)
    return rows


def without(units, marked) -> list:
    return [u for u, m in zip(units, marked) if not m]


def passages_by_hand(rows: list[tuple], length: int) -> Counter:
    order = lambda i: float("inf") if i is None else i
    first: dict = {}
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    for i, w in texts:
        for k in range(len(w) - length + 1):
            key = tuple(w[k : k + length])
            first[key] = min(first.get(key, float("inf")), order(i))
    out = Counter()
    for i, w in texts:
        gone = [False] * len(w)
        for k in range(len(w) - length + 1):
            if first[tuple(w[k : k + length])] < order(i):
                gone[k : k + length] = [True] * length
        kept = without(w, gone)
        out[i, len(w), len(w) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()] += 1
    return out


def substrings_by_hand(rows: list[tuple], length: int) -> Counter:
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k : k + length] for _, t in texts for k in range(len(t) - length + 1))
    out = Counter()
    for i, t in texts:
        gone = [False] * len(t)
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                gone[k : k + length] = [True] * length
        kept = bytes(without(t, gone))
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out[i, len(t), len(t) - len(kept), spans, hashlib.sha256(kept).hexdigest()] += 1
    return out


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("batch", [7, 10000])
def test_both_match_brute_force(spark, seed, batch):
    rows = corpus(seed)
    documents = spark.createDataFrame([(i, t, "en", 1, "x") for i, t in rows], SCHEMA).repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = drop_repeated_passages(documents, window=8, gram=3).drop("kept").collect()
        assert Counter(map(tuple, got)) == passages_by_hand(rows, 8)
        # Small blocks, so that repeats also meet across them.
        got = drop_repeated_substrings(documents, length=30, gram=9, block_bytes=100 * batch).drop("kept").collect()
        assert Counter(map(tuple, got)) == substrings_by_hand(rows, 30)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_table(spark):
    documents = spark.createDataFrame([], SCHEMA)
    assert drop_repeated_passages(documents).count() == 0
    assert drop_repeated_substrings(documents).count() == 0
