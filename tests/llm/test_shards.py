"""Sharding: the capacity against trying every partition, and the promises for documents."""

from __future__ import annotations

import itertools
import random
import zlib
from collections import defaultdict

import numpy as np

from akindo.llm.shards import assign, shard_by_bytes, smallest_capacity

SCHEMA = "doc_id long, text string, size string, run int"


def test_capacity_is_the_smallest():
    rng = random.Random(1)
    for _ in range(100):
        sizes = [rng.randint(1, 30) for _ in range(rng.randint(1, 8))]
        shards = rng.randint(1, 4)
        cuts = itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)
        best = min(max(sum(sizes[a:b]) for a, b in zip([0, *c], [*c, len(sizes)])) for c in cuts)
        assert smallest_capacity(np.concatenate(([0], np.cumsum(sizes))), 0, shards) == best


def test_one_large_group_leaves_the_others_even():
    sizes = np.array([10] * 300 + [5000] + [10] * 300)
    filled = np.bincount(assign(sizes, 11), weights=sizes)
    assert sorted(filled) == [600] * 10 + [5000]


def checked(rows, documents, shards):
    got = shard_by_bytes(documents, shards=shards).collect()
    assert len(got) == len(rows)
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in got) == sorted((i or -1, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in rows)
    slots, places, filled = defaultdict(list), defaultdict(set), defaultdict(int)
    for r in got:
        assert r.law == "bytes" and 0 <= r.shard < shards and r.grown_shard is None
        slots[r.shard].append(r.slot)
        places[r.text_crc32].add(r.shard)
        filled[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in places.values())
    return filled


def test_documents(spark):
    rng = random.Random(2)
    rows = [(i, "é" * rng.randint(0, 50) + str(rng.random())) for i in range(2000)]
    rows += [(5000 + i, "copy " * 20) for i in range(1000)] + [(None, None), (7, ""), (7, ""), (None, "x")]
    documents = spark.createDataFrame([(*r, "a", 1) for r in rows], SCHEMA)
    filled = sorted(checked(rows, documents, 10).values())
    assert filled[-1] == 1000 * 116
    assert filled[-2] < 1.03 * filled[0]
    assert shard_by_bytes(documents.limit(0)).count() == 0
    checked(rows[:3], documents.limit(3), 10)
