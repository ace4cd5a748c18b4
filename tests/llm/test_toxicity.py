"""Toxicity: accuracy on documents that the model has not seen, and odd rows."""

from __future__ import annotations

import zlib

from akindo.llm.toxicity import classify, drop_toxic


def test_held_out_accuracy(spark, data_root):
    documents, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    scored = {r.doc_id: r for r in classify(documents, labels).collect()}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in scored.items())
    known = [(r.toxic, scored[r.doc_id].predicted) for r in labels.collect() if scored[r.doc_id].held_out]
    caught = sum(p for t, p in known if t) / sum(t for t, _ in known)
    false = sum(p for t, p in known if not t) / sum(1 - t for t, _ in known)
    assert caught > 0.8 and false < 0.01


def test_odd_rows(spark):
    # Insults made up for the test.
    rows = [(i, f"word{i} you dreadful oaf" if i % 4 == 1 else f"word{i} you kind friend", 9) for i in range(400)]
    rows += [(1000, None, 9), (None, "", 9), (1, "you kind friend", 9), (1001, "dreadful oaf " * 5000, 9)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxicity int")
    labels = spark.createDataFrame([(i, int(i % 4 == 1)) for i in range(400)] + [(3, 1), (None, 1), (4, None)], "doc_id long, toxic int")
    got = classify(documents, labels).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    kept = drop_toxic(documents, labels)
    assert kept.columns == documents.columns
    assert kept.count() == 303
    assert all(r.predicted == 0 for r in classify(documents, labels.limit(0)).collect())
    assert classify(documents.limit(0), labels).count() == 0
