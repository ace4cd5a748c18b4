"""Fingerprints: edited texts worked out in Python, sums over lines, and likeness of known overlap."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from akindo.llm.fingerprints import _with_vectors, combined, fingerprint_documents, likeness, without

SCHEMA = "doc_id long, text string, bucket int, vector int"


def test_documents(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdeé🙂", k=5))
    rows = [(i * 7, rng.choice([" ", "\n"]).join(word() for _ in range(rng.randint(0, 90)))) for i in range(3000)]
    rows += [(-5, "one"), (40_000, None), (40_001, ""), (40_002, rows[5][1])]
    documents = spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA)
    got = {r.doc_id: r for r in fingerprint_documents(documents).collect()}
    assert len(got) == len(rows)
    order = sorted(rows, reverse=True)
    near = []
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after, r = text or "", after or "", got[i]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert (r.fingerprint == r.edited_fingerprint) == (text == edited)
        if len(text.split()) > 30:
            near.append((r.near_edited, r.near_next))
    assert got[40_002].fingerprint == got[rows[5][0]].fingerprint
    assert sum(a > b for a, b in near) > 0.97 * len(near)
    assert 0.4 < sum(a for a, _ in near) / len(near) < 0.6


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a b", 0, 0), (1, "a b", 0, 0), (1, "c d", 0, 0), (None, "e f", 0, 0), (None, None, 0, 0)]
    got = fingerprint_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.doc_id or 0 for r in got) == [0, 0, 1, 1, 1]
    assert fingerprint_documents(spark.createDataFrame(rows[:0], SCHEMA)).count() == 0
    alone = fingerprint_documents(spark.createDataFrame(rows[:1], SCHEMA)).first()
    assert alone.near_next == 1.0


def test_likeness_follows_the_true_overlap(spark):
    rng = random.Random(8)
    words = [f"w{k}" for k in range(400)]
    pairs = []
    for shared in range(0, 301, 20):
        pairs.append((" ".join(words[:300]), " ".join(words[300 - shared : 300] + rng.sample(words[300:], 100) + [f"v{k}" for k in range(200 - shared)])))
    for copies in (100, 1000, 4096, 5000):
        pairs += [(" ".join(words[:300] + ["again"] * copies), " ".join(words[:300])), (" ".join(["again"] * copies), " ".join(["again"] * (copies // 2)))]

    def counts(text):
        found = text.split(" ")
        return Counter(zip(found, [*found[1:], None], [*found[2:], None, None]))

    frame = _with_vectors(_with_vectors(spark.createDataFrame(pairs, "a string, b string"), "a", "av"), "b", "bv")
    misses = []
    for r in frame.select("a", "b", likeness(F.col("av"), F.col("bv")).alias("got")).collect():
        a, b = counts(r.a), counts(r.b)
        true = 2 * sum(n * b[k] for k, n in a.items()) / sum(n * n for c in (a, b) for n in c.values())
        misses.append(abs(r.got - true))
    assert max(misses) < 0.4 and sum(misses) / len(misses) < 0.12


def test_lines_add_up_in_any_order(spark):
    frame = spark.createDataFrame([("a b c\nd e\nf", "f\na b c", "d e", "a b c\nf\nd e", "x y z w v\nq")], "whole string, rest string, part string, turned string, other string")
    for name in frame.columns:
        frame = _with_vectors(frame, name, f"{name}_v")
    row = frame.select(
        F.col("whole_v") == F.col("turned_v"),
        F.col("whole_v") == combined(F.col("rest_v"), F.col("part_v")),
        F.col("rest_v") == without(F.col("whole_v"), F.col("part_v")),
        likeness(F.col("whole_v"), F.col("other_v")) < 0.5,
    ).first()
    assert all(row)
