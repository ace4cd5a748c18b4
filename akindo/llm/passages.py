"""Remove passages that an earlier document already holds."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from akindo.llm.repeats import NO_ID, Windows, covered, keyed, repeated_windows


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, spans in zip(*(batch.column(k) for k in ("id", "text", "spans"))):
                found = text.as_buffer().to_pybytes().split()
                total = len(found)
                if spans.is_valid:
                    for a, b in reversed(list(zip(*covered(spans.as_py(), length, total)))):
                        del found[a:b]
                kept = b" ".join(found)
                out.append((None if (i := doc.as_py()) == NO_ID else i, total, total - len(found), hashlib.sha256(kept).hexdigest(), kept))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))], names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    return run


def drop_repeated_passages(documents: DataFrame, window: int = 50, gram: int = 12) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, kept_sha256 and the kept text as UTF-8.

    Words are runs of anything but ASCII white space. Each word goes that a
    window of ``window`` words covers whose word sequence also starts in a
    document with a smaller doc_id; windows are judged on the input texts.
    Kept words are joined by one space. Null texts are empty, rows without a
    doc_id come after all others, and rows that repeat an id don't count as
    earlier than each other.
    """
    texts = keyed(documents)
    found = repeated_windows(texts, Windows(by_words=True, length=window, gram=gram, earlier=True))
    joined = texts.join(found, ["id", "mark"], "left").select("id", "text", "spans")
    return joined.mapInArrow(_cut(window), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept binary")
