"""The Merkle manifest against a plain tree built level by level."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from akindo.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, seen_chars int, place int, key string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row, n_chars) -> str:
    values = [row[0], row[3], row[2], n_chars, row[1]]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_levels(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def plain_path(levels: list[list[str]], at: int) -> list[tuple[list[str], list[str]]]:
    """Per level, the siblings before and after the node."""
    path = []
    for level in levels[:-1]:
        run = level[at // 2 * 2 : at // 2 * 2 + 2]
        path.append((run[: at % 2], run[at % 2 + 1 :]))
        at //= 2
    return path


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 5, 6, 7, 8, 9, 31, 32, 33, 100])
def test_positions_address_the_log(leaves):
    digests = [digest(str(i)) for i in range(leaves)]
    levels = plain_levels(digests)
    log = merkle.node_log(digests, merkle.height(leaves))
    assert len(log) == 64 * sum(map(len, levels))
    for level, nodes in enumerate(levels):
        for i, node in enumerate(nodes):
            at = 64 * merkle.position(level, i, leaves)
            assert log[at : at + 64] == node


@pytest.mark.parametrize("block_levels", [1, 3, 9])
def test_every_proof_equals_the_plain_tree(spark, block_levels):
    # Small blocks give the same trees over several tiers.
    rng = random.Random(3)
    rows = []
    for lang, n in ((None, 5), ("", 1), ("de", 37), ("日本", 8), ("=", 2)):
        for _ in range(n):
            n_chars = rng.choice([None, 7, 12])
            seen = n_chars if n_chars is None or rng.random() < 0.7 else n_chars + 1
            rows.append((rng.randint(0, 10**6), rng.choice([None, "", "né\n", "text"]), lang, rng.choice([None, "web"]), n_chars, seen, 1, "k"))
    rows += [rows[-1], (None, None, None, None, None, None, None, None)]
    got = [tuple(r) for r in merkle.verify(spark.createDataFrame(rows, SCHEMA).repartition(3), {"n_chars": "seen_chars"}, full=block_levels).collect()]

    groups: dict = {}
    for r in rows:
        groups.setdefault(r[2], []).append(((r[0] is not None, r[0] or 0), plain_leaf(r, r[4]), plain_leaf(r, r[5]), r[0]))
    trees = {lang: plain_levels([x[1] for x in sorted(g)]) for lang, g in groups.items()}
    names = sorted(trees, key=lambda k: (k is not None, (k or "").encode()))
    top = plain_levels([trees[k][-1][0] for k in names])
    want = []
    for at, lang in enumerate(names):
        for i, (_, leaf, folded, doc) in enumerate(sorted(groups[lang])):
            path = plain_path(trees[lang], i) + plain_path(top, at)
            for before, after in path:
                folded = digest(*before, folded, *after)
            proof = "".join("".join(b + a) for b, a in path)
            want.append((doc, lang, leaf, trees[lang][-1][0], top[-1][0], proof, folded, folded == top[-1][0]))
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert 0 < sum(not r[-1] for r in got) < len(got)


def test_empty_table(spark):
    assert merkle.verify(spark.createDataFrame([], SCHEMA)).count() == 0
