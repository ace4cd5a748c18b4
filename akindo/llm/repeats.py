"""Find every window of text that occurs more than once in a corpus, by super-k-mer partitioning.

A window is a fixed number of consecutive units (words or bytes). Its
*minimiser* is the smallest fingerprint among the shorter grams inside it.
Consecutive windows mostly share their minimiser, so they travel together, as
one packed string, to the bucket of that minimiser. Equal windows have equal
minimisers, so each bucket can be searched alone, by sorting its windows.

Only strings whose minimiser stands in at least two places travel, be it twice
in one string, as where a text repeats itself. Strings that are equal within
one Arrow batch are settled before the shuffle and sent once, so a passage that
a third of the corpus repeats reaches its bucket as a few rows per task. A
bucket is read as a stream; only its distinct windows are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from akindo.llm.arrays import blocks, byte_units, mix, rolling, runs, sliding_min, words

# Stands for a missing document id: such rows come after all others.
NO_ID = (1 << 63) - 1


@dataclass(frozen=True)
class Windows:
    """What counts as a repeated window.

    ``by_words``: units are words, else bytes. ``length``: units in a window.
    ``gram``: units in the grams that minimisers are taken from.
    ``earlier``: a window counts only if a document with a smaller id has it
    too; else any second place counts, also in the same document.
    """

    by_words: bool
    length: int
    gram: int
    earlier: bool

    def units(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint, text, first byte and end byte of each unit."""
        if self.by_words:
            found = words(data, bounds)
            return found.mark, found.owner.astype(np.int32), found.start, found.end
        at = np.arange(len(data), dtype=np.int32)
        return byte_units(data), np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds)), at, at + 1


def keyed(documents: DataFrame) -> DataFrame:
    """(id, mark, text): a key for each row that equal rows share; null text is empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(text).alias("mark"), text.alias("text"))


def _super_kmers(spec: Windows, data: np.ndarray, bounds: np.ndarray):
    """Runs of windows with one minimiser: text, first window within the text, minimiser, byte bounds."""
    unit, owner, start, end = spec.units(data, bounds)
    n = len(unit) - spec.length + 1
    if n <= 0:
        return None
    low = sliding_min(rolling(unit, spec.gram), spec.length - spec.gram + 1)
    whole = owner[:n] == owner[spec.length - 1 :]
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (low[1:] != low[:-1])
    first = np.flatnonzero(new)
    stop = whole.copy()
    stop[:-1] &= ~whole[1:] | new[1:]
    last = np.flatnonzero(stop)
    origin = np.searchsorted(owner, np.arange(len(bounds) - 1))
    return owner[first], first - origin[owner[first]], last - first + 1, low[first].view(np.int64), start[first], end[last + spec.length - 1]


def _places(spec: Windows, data: np.ndarray, bounds: np.ndarray):
    """Where minimisers stand: text and minimiser, without the third and later ones of a run."""
    unit, owner, _, _ = spec.units(data, bounds)
    n = len(unit) - spec.length + 1
    if n <= 0:
        return None
    grams, width = rolling(unit, spec.gram), spec.length - spec.gram + 1
    low = sliding_min(grams, width)
    low[owner[:n] != owner[spec.length - 1 :]] = 0
    # A gram is a minimiser if it equals the largest minimum of the windows around it.
    around = np.zeros(len(grams) + width - 1, dtype=np.uint64)
    around[width - 1 : width - 1 + n] = low
    at = np.flatnonzero(grams == ~sliding_min(~around, width))
    owner, low = owner[at], grams[at]
    few = np.ones(len(at), dtype=bool)
    few[2:] = (low[2:] != low[1:-1]) | (low[2:] != low[:-2]) | (owner[2:] != owner[:-2])
    return owner[few], low[few].view(np.int64)


def _minimisers(spec: Windows):
    """(low, id, mark) for each place of a minimiser, or each run if only other documents count."""

    def find(data: np.ndarray, bounds: np.ndarray):
        if not spec.earlier:
            return _places(spec, data, bounds)
        found = _super_kmers(spec, data, bounds)
        return found and (found[0], found[3])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            for rows, data, bounds in blocks(batch.column(2)):
                if (found := find(data, bounds)) is not None:
                    owner, low = found[0] + rows.start, found[1]
                    yield pa.RecordBatch.from_arrays([pa.array(low), pa.array(ids[owner]), pa.array(marks[owner])], names=["low", "id", "mark"])

    return run


_TRAVEL = "low long, id long, mark long, first long, last long, again boolean, packed binary"
_TRAVEL_ARROW = pa.schema([("low", pa.int64()), ("id", pa.int64()), ("mark", pa.int64()), ("first", pa.int64()), ("last", pa.int64()), ("again", pa.bool_()), ("packed", pa.binary())])


def _pack(spec: Windows):
    """Strings with a shared minimiser; those that are equal within a block are settled here.

    Settled rows carry no string: their windows are known to be repeated.
    """

    def settle(same: list[tuple], out: list[tuple], low: int, packed: bytes) -> None:
        if spec.earlier:
            smallest = min(row[0] for row in same)
            stay = [row for row in same if row[0] == smallest]
            out += [(low, *row, False, packed) for row in stay]
            out += [(row[1], *row, True, None) for row in same if row[0] != smallest]
        else:
            out.append((low, *same[0], len(same) > 1, packed))
            out += [(row[1], *row, True, None) for row in same[1:]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            wanted = batch.column(3)
            for rows, data, bounds in blocks(batch.column(2)):
                if (found := _super_kmers(spec, data, bounds)) is None:
                    continue
                shared = np.unique(wanted.slice(rows.start, rows.stop - rows.start).flatten().to_numpy(zero_copy_only=False))
                owner, first, count, low, start, end = (x[np.isin(found[3], shared)] for x in found)
                whole, groups = data.tobytes(), {}
                owner = owner + rows.start
                for key, a, b, *row in zip(low.tolist(), start.tolist(), end.tolist(), ids[owner].tolist(), marks[owner].tolist(), first.tolist(), (first + count).tolist()):
                    groups.setdefault((key, whole[a:b]), []).append(tuple(row))
                out: list[tuple] = []
                for (key, packed), same in groups.items():
                    settle(same, out, key, packed)
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*out), _TRAVEL_ARROW)], schema=_TRAVEL_ARROW)

    return run


def _spans(rows: np.ndarray, at: np.ndarray, ids: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
    """Join neighbouring windows of one string: rows and at are sorted together."""
    new = np.ones(len(at), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    return pa.RecordBatch.from_arrays([pa.array(ids[first]), pa.array(marks[first]), pa.array(at[first]), pa.array(at[last] + 1)], names=["id", "mark", "first", "last"])


def by_fingerprint(spec: Windows):
    """Read buckets in order of (minimiser, id); say which windows are repeated, by sorting their fingerprints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Distinct windows so far of the minimiser that the last block ended in.
        held: dict[str, np.ndarray] | None = None
        for batch in batches:
            settled = batch.filter(batch.column("packed").is_null())
            if settled.num_rows:
                yield settled.select(["id", "mark", "first", "last"])
            batch = batch.filter(batch.column("packed").is_valid())
            low, ids, marks, offset = (batch.column(k).to_numpy(zero_copy_only=False) for k in ("low", "id", "mark", "first"))
            again = batch.column("again").to_numpy(zero_copy_only=False).astype(bool)
            for rows, data, bounds in blocks(batch.column("packed")):
                unit, owner, _, _ = spec.units(data, bounds)
                n = len(unit) - spec.length + 1
                place = np.flatnonzero(owner[:n] == owner[spec.length - 1 :])
                row = owner[place] + rows.start
                origin = np.searchsorted(owner, np.arange(len(bounds) - 1))
                now = {"low": low[row], "window": mix(rolling(unit, spec.length)[place] ^ low[row].view(np.uint64)), "id": ids[row], "mark": marks[row], "at": place - origin[owner[place]] + offset[row], "again": again[row], "row": row.astype(np.int64)}
                if held is not None and held["low"][0] == low[rows.start]:
                    now = {k: np.concatenate((held[k], now[k])) for k in now}
                order = np.argsort(now["window"], kind="stable")
                window = now["window"][order]
                head = np.ones(len(window), dtype=bool)
                head[1:] = window[1:] != window[:-1]
                group = np.cumsum(head) - 1
                heads = np.flatnonzero(head)
                repeated = np.zeros(len(window), dtype=bool)
                if spec.earlier:
                    repeated[order] = now["id"][order] > now["id"][order][heads][group]
                else:
                    many = (np.diff(np.append(heads, len(window))) > 1) | np.logical_or.reduceat(now["again"][order], heads)
                    repeated[order] = many[group]
                    now["again"] = repeated
                if repeated.any():
                    yield _spans(now["row"][repeated], now["at"][repeated], now["id"][repeated], now["mark"][repeated])
                keep = np.sort(order[heads])
                keep = keep[now["low"][keep] == low[rows.stop - 1]]
                held = {k: v[keep] for k, v in now.items()}
                held["row"] = -1 - np.arange(len(keep))

    return run


def repeated_windows(texts: DataFrame, spec: Windows, search=by_fingerprint) -> DataFrame:
    """(id, mark, spans): for each text of ``keyed`` with repeated windows, [first, last) runs of their positions.

    ``search`` makes, from ``spec``, the step that finds the repeated windows of the buckets.
    """
    lows = texts.mapInArrow(_minimisers(spec), "low long, id long, mark long")
    shared = lows.groupBy("low").agg(F.count("*").alias("n")).where("n > 1").select("low")
    wanted = lows.join(shared, "low", "left_semi").groupBy("id", "mark").agg(F.collect_set("low").alias("lows"))
    travelling = texts.join(wanted, ["id", "mark"]).select("id", "mark", "text", "lows").mapInArrow(_pack(spec), _TRAVEL)
    found = travelling.repartition("low").sortWithinPartitions("low", "id").mapInArrow(search(spec), "id long, mark long, first long, last long")
    return found.groupBy("id", "mark").agg(F.collect_set(F.struct("first", "last")).alias("spans"))


def covered(spans: list[dict] | None, length: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Merged [start, end) runs of the units that the windows in ``spans`` cover, in a text of ``size`` units."""
    edges = np.zeros(size + 1, dtype=np.int64)
    for span in spans or ():
        edges[span["first"]] += 1
        edges[span["last"] + length - 1] -= 1
    return runs(np.cumsum(edges[:-1]) > 0)
