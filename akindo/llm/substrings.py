"""Remove long byte strings that occur more than once in a corpus, by sorting suffixes.

Strings that may hold repeats meet in buckets, which Spark's disk-backed
shuffle delivers in order. A task sorts the suffixes of a block of strings by
induction; the common prefixes of neighbours show which windows are equal, byte for byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from akindo.llm.arrays import BLOCK_BYTES, blocks, runs, text_bytes
from akindo.llm.repeats import NO_ID, Windows, covered, keyed, repeated_windows
from akindo.llm.suffixes import window_classes


def _sorted_block(spec: Windows, rows: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """The repeated windows of some strings, and the strings with a window that no string before them has.

    Equal strings are sorted as one: all their windows are repeated.
    """
    ids, marks, first, again = (rows.column(k).to_numpy(zero_copy_only=False) for k in ("id", "mark", "first", "again"))
    encoded = rows.column("packed").dictionary_encode()
    code = encoded.indices.to_numpy()
    copies = np.bincount(code)
    whole = copies > 1
    whole[code[again.astype(bool)]] = True

    data, bounds = text_bytes(encoded.dictionary)
    owner = np.repeat(np.arange(len(copies)), np.diff(bounds))
    place = np.flatnonzero(np.arange(len(data)) <= (bounds[1:] - spec.length)[owner])
    owner, window = owner[place], window_classes(data, spec.length)[place]
    places = np.bincount(window)
    places[window[whole[owner]]] = 2
    start, end = runs(np.bincount(place[places[window] > 1], minlength=len(data)) > 0)
    holder = np.zeros(len(places), dtype=np.int64)
    holder[window[::-1]] = owner[::-1]
    own = np.unique(holder[window])

    # Each run of windows goes to all rows that hold its string.
    of = np.searchsorted(bounds, start, side="right") - 1
    times = copies[of]
    by_code = np.argsort(code, kind="stable")
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    row = by_code[np.repeat((np.cumsum(copies) - copies)[of], times) + nth]
    shift = first[row]
    found = [ids[row], marks[row], np.repeat(start - bounds[of], times) + shift, np.repeat(end - bounds[of], times) + shift]
    earliest = by_code[np.cumsum(copies) - copies]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["id", "mark", "first", "last"]), np.sort(earliest[own])


def _by_suffix(spec: Windows, block_bytes: int):
    """Read buckets in order of their minimisers; say which windows are repeated, by sorting suffixes.

    Strings of the bucket that a block ends in are kept for the next block if
    they have windows of their own. Blocks grow with what is kept, so that it is sorted few times.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = kept = 0

        def settle() -> Iterator[pa.RecordBatch]:
            nonlocal waiting, size, kept
            rows = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
            found, own = _sorted_block(spec, rows)
            if found.num_rows:
                yield found
            low = rows.column("low").to_numpy()
            rows = rows.take(pa.array(own[low[own] == low[-1]]))
            waiting = [rows]
            size = kept = rows.column("packed").nbytes

        for batch in batches:
            known = batch.filter(batch.column("packed").is_null())
            if known.num_rows:
                yield known.select(["id", "mark", "first", "last"])
            batch = batch.filter(batch.column("packed").is_valid())
            for rows, data, _ in blocks(batch.column("packed"), block_bytes):
                waiting.append(batch.slice(rows.start, rows.stop - rows.start))
                size += len(data)
                if size >= kept + max(block_bytes, kept):
                    yield from settle()
        if size > kept:
            yield from settle()

    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, spans in zip(*(batch.column(k) for k in ("id", "text", "spans"))):
                kept = whole = text.as_buffer().to_pybytes()
                n_spans = 0
                if spans.is_valid:
                    starts, ends = covered(spans.as_py(), length, len(whole))
                    n_spans = len(starts)
                    kept = b"".join(whole[a:b] for a, b in zip([0, *ends], [*starts, len(whole)]))
                out.append((None if (i := doc.as_py()) == NO_ID else i, len(whole), len(whole) - len(kept), n_spans, hashlib.sha256(kept).hexdigest(), kept))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return run


def drop_repeated_substrings(documents: DataFrame, length: int = 400, gram: int = 64, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the kept bytes.

    Each byte goes that a string of ``length`` bytes covers which also starts
    at any other place, in the same document or another; strings never cross
    documents and are judged on the input. Null texts are empty. Kept bytes
    may begin or end inside a character, so they are returned as binary.
    Tasks sort about ``block_bytes`` of text at a time.
    """
    texts = keyed(documents)
    found = repeated_windows(texts, Windows(by_words=False, length=length, gram=gram, earlier=False), partial(_by_suffix, block_bytes=block_bytes))
    joined = texts.join(found, ["id", "mark"], "left").select("id", "text", "spans")
    return joined.mapInArrow(_cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
