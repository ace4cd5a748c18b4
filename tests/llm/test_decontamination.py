"""Leaks: copies with known edits among other text, and alignment against the plain recurrence."""

from __future__ import annotations

import random

import numpy as np

from akindo.llm.decontamination import align, drop_leaked, find_leaks, highest_score


def plain_score(item, passage) -> float:
    rows = [[0.0] * (len(passage) + 1)]
    for a in item:
        row = [0.0]
        for j, b in enumerate(passage):
            row.append(max(0, rows[-1][j] + (1 if a == b else -0.5), rows[-1][j + 1] - 0.5, row[j] - 0.5))
        rows.append(row)
    return max(map(max, rows))


def test_alignment():
    rng = random.Random(6)
    for _ in range(300):
        item, passage = (np.array(rng.choices(range(5), k=rng.randint(1, 15)), dtype=np.uint64) for _ in range(2))
        score, start, end = align(item, passage)
        assert score == plain_score(item, passage)
        assert score == plain_score(item, passage[start:end])
        assert score <= highest_score(item, passage)
    assert align(np.arange(5, dtype=np.uint64), np.array([9, 9, 0, 1, 7, 2, 3, 4, 8], dtype=np.uint64)) == (4.5, 2, 8)


def test_documents(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    prose = lambda n: [word() for _ in range(n)]
    items = [prose(rng.randint(15, 50)) for _ in range(30)]
    rows, expected = [], set()
    for i in range(600):
        text = prose(rng.randint(5, 200))
        if i % 3 == 0:
            item = rng.randrange(30)
            step = (100, 12, 8, 6)[i % 4]
            copy = [word() if k % step == step - 1 else w for k, w in enumerate(items[item])]
            at = rng.randint(0, len(text))
            text[at:at] = copy
            expected.add((i, item))
        rows.append((i, rng.choice([" ", ", ", "\n"]).join(text).title(), "x"))
    rows += [(700, None, "x"), (701, "", "x"), (None, "some text", "x"), (3, rows[3][1], "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(i, " ".join(t) + ".") for i, t in enumerate(items)] + [(90, None), (91, ""), (92, "of it")], "item_id long, text string")
    got = find_leaks(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected
    assert len(got) == len(expected) + 1
    kept = drop_leaked(documents, benchmark)
    leaking = {i for i, _ in expected}
    assert kept.count() == sum(r[0] not in leaking for r in rows) and sorted(kept.columns) == sorted(documents.columns)
    assert find_leaks(documents, benchmark.limit(0)).count() == find_leaks(documents.limit(0), benchmark).count() == 0


def test_scripts_without_spaces_and_rows_without_ids(spark):
    items = ["昨日は雨が降った。今日は晴れている。明日は雪だろう。", "one—two—three—four—five—six—seven—eight"]
    rows = [(1, f"前書き。{items[0]}後書き。"), (1, "昨日の新聞を読んだ。"), (None, f"so {items[1]} it ends"), (None, "one two and no more")]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spaced string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert sorted((r.item_id, r.score) for r in find_leaks(documents, benchmark).collect()) == [(0, 1.0), (1, 1.0)]
    assert sorted(r.text for r in drop_leaked(documents, benchmark).collect()) == sorted([rows[1][1], rows[3][1]])


def test_edited_item_in_many_documents(spark):
    item = [f"w{k}" for k in range(32)]
    # Every fourth word is changed, so that most seeds are gone.
    copy = " ".join("other" if k % 4 == 3 else w for k, w in enumerate(item))
    documents = spark.createDataFrame([(i, f"before {i} {copy} after") for i in range(40)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert sorted(r.doc_id for r in find_leaks(documents, benchmark).collect()) == list(range(40))


def test_capitals_of_any_script(spark):
    texts = ["la canción de mañana está aquí", "où était la forêt brûlée", "где была наша старая школа"]
    documents = spark.createDataFrame([(i, f"1 {t.upper()} 2") for i, t in enumerate(texts)] + [(i + 3, t) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, t.title()) for i, t in enumerate(texts)], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.score) for r in find_leaks(documents, benchmark).collect())
    assert got == [(i, i % 3, 1.0) for i in range(6)]
