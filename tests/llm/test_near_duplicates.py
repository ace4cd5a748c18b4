"""Near-duplicate groups against comparing all pairs, on texts made up for the tests."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from akindo.llm import near_duplicates
from akindo.llm.near_duplicates import connected, group_near_duplicates, keep_one_each

SCHEMA = "doc_id long, text string, key int, n long, id string"


def by_hand(rows, size, percent) -> Counter:
    sets = []
    for _, text in rows:
        found = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[k : k + size]) for k in range(max(1, len(found) - size + 1))} if found else set())
    parent = list(range(len(rows)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                parent[top(i)] = top(j)
    least: dict = {}
    for i, (doc_id, _) in enumerate(rows):
        least.setdefault(top(i), []).append(doc_id)
    return Counter((doc_id, len(sets[i]), min((x for x in least[top(i)] if x is not None), default=None)) for i, (doc_id, _) in enumerate(rows))


def corpus(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(300)]
    line = rng.choices(vocabulary, k=40)
    texts = []
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.randint(3, 90))
        for _ in range(rng.choice([1, 1, 2, 30])):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy + line if rng.random() < 0.2 else copy))
    texts += ["a b", "A  b", "a b c", "\n", "", None, "a", texts[0].upper()]
    ids = rng.sample(range(1000), len(texts))
    rows = list(zip(ids, texts)) + [(None, texts[3]), (None, None), (ids[0], texts[0])]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed, size, percent", [(1, 4, 85), (2, 5, 80), (3, 2, 60)])
def test_all_pairs(spark, seed, size, percent):
    rows = corpus(seed)
    documents = spark.createDataFrame([(*r, 1, 2, "x") for r in rows], SCHEMA).repartition(3)
    got = group_near_duplicates(documents, size, percent).drop("text_mark").collect()
    assert Counter(map(tuple, got)) == by_hand(rows, size, percent)


def test_one_of_each_stays(spark):
    rows = [(3, "a b c d e f"), (1, "a b c d e f"), (2, "other"), (None, "a b c d e f"), (4, None), (5, None)]
    documents = spark.createDataFrame([(*r, 1, 2, "x") for r in rows], SCHEMA)
    kept = keep_one_each(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4, 5]
    assert group_near_duplicates(documents.limit(0)).count() == 0


def test_one_row_stays_of_repeated_rows_and_ids(spark):
    first, near = " ".join("abcdefghijklmnopqrstuvwxyz"), " ".join("abcdefghijklmnopqrstuvwxy")
    rows = [(5, first), (5, first), (7, near), (5, "a text of its own with this id"), (None, "no id at all here now"), (None, "no id at all here now"), (8, None), (8, None)]
    documents = spark.createDataFrame([(*r, k) for k, r in enumerate(rows)], "doc_id long, text string, _id int")
    kept = keep_one_each(documents)
    assert kept.columns == documents.columns
    want = [(5, rows[3][1]), (5, first), (8, None), (8, None), (None, rows[4][1])]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr) == sorted(want, key=repr)


def test_chains_connect(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    got = {r.key: r.head for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def test_tasks_need_little_memory_beside_the_texts():
    # Made-up words, 2,000 texts of about 2 kB.
    words = np.random.default_rng(7).integers(0, 10**6, (2000, 300)).astype(str)
    texts = pa.array([" ".join(row) for row in words])
    ids = pa.array(range(2000), pa.int64())
    everything = SimpleNamespace(value=b"\xff" * (near_duplicates._SLOTS // 8))
    rows = pa.RecordBatch.from_arrays([ids, ids, ids, texts], names=["id", "mark", "slot", "text"])
    tracemalloc.start()
    try:
        found = sum(batch.num_rows for batch in near_duplicates._fetched(5, everything)(iter([rows])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 2000
    assert peak < 20e6
