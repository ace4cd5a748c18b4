"""Find licenses that documents name, quote or link to.

Several hundred signatures stand in a fixed order of priority. A text is first asked for
the few words that a signature needs; only then is its expression tried. Of detections
that lie within each other, the one with the higher priority stays, or else the longer.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from akindo.llm.license_rules import Rule, Rules, all_rules

# Letters in small form and digits stay, and all bytes of other scripts; anything else separates words.
_PLAIN = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


class Place(NamedTuple):
    """A detection: its rule, and its words [start, end)."""

    rule: Rule
    start: int
    end: int


@lru_cache(maxsize=None)
def _rules() -> Rules:
    return all_rules()


@lru_cache(maxsize=None)
def _expression(pattern: str) -> re.Pattern[bytes]:
    # Overlapping places of one signature all count, so nothing is consumed.
    return re.compile(rf"(?<= )(?=({pattern}) )".encode())


def detect(words: list[bytes], rules: Rules) -> list[Place]:
    """All places of all signatures, before any is suppressed."""
    present = rules.vocabulary.intersection(words)
    tried = [r for r in rules if r.needs <= present] if present else []
    if not tried:
        return []
    whole = b" %b " % b" ".join(words)
    places = []
    for rule in tried:
        at = word = 0
        for match in _expression(rule.pattern).finditer(whole):
            word += whole.count(b" ", at, match.start())
            at = match.start()
            places.append(Place(rule, word - 1, word + match.group(1).count(b" ")))
    return places


def resolve(places: list[Place]) -> list[Place]:
    """Drop each place that lies within, or around, one with a higher priority or the same priority and more words.

    Going through the places from the highest priority, those that stay are kept in order. None lies
    within another, so their ends are in order too, and only the neighbours of a place need a look.
    """
    kept: list[tuple[int, int]] = []
    out = []
    for place in sorted(places, key=lambda p: (-p.rule.priority, p.start - p.end, p.start, p.rule.label)):
        at = bisect_right(kept, (place.start, place.end))
        around = at > 0 and kept[at - 1][1] >= place.end or at < len(kept) and kept[at][0] == place.start
        inside = at < len(kept) and kept[at][1] <= place.end or at > 0 and kept[at - 1][0] == place.start
        if not around and not inside:
            kept.insert(at, (place.start, place.end))
            out.append(place)
    return out


_FOUND = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("certainty", pa.float64())]))
_COLUMNS = {
    "n_words": pa.int64(),
    "n_base": pa.int64(),
    "first_word": pa.int64(),
    "last_word": pa.int64(),
    "base_labels": pa.string(),
    "labels": pa.string(),
    "score": pa.float64(),
    "found": _FOUND,
}


def scan(text: bytes, rules: Rules) -> tuple:
    """One value for each of the columns above."""
    words = text.translate(_PLAIN).split()
    places = detect(words, rules)
    base = [p for p in places if p.rule.base]
    stay = sorted({(p.rule.label, p.start, p.end, p.rule.certainty) for p in (*base, *resolve(places))}, key=lambda p: (p[1], p[2], p[0]))
    starts = [p.start for p in base]
    return (
        len(words),
        len(base),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted({p.rule.label for p in base})),
        ",".join(sorted({p[0] for p in stay})),
        max((p[3] for p in stay), default=0.0),
        [dict(zip(("label", "first_word", "end_word", "certainty"), p)) for p in stay],
    )


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rules = _rules()
    for batch in batches:
        rows = [scan(t.as_buffer().to_pybytes() if t.is_valid else b"", rules) for t in batch.column(1)]
        columns = [pa.array(c, type=t) for c, t in zip(zip(*rows), _COLUMNS.values())] if rows else [pa.array([], type=t) for t in _COLUMNS.values()]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", *_COLUMNS])


def scan_documents(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, what its text says of licenses, and the detections themselves.

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z as a-z.
    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the phrases that always count: their
    places, the first and last word that one starts at (from 0, else null) and their labels. ``labels`` has all
    labels that stay. Both are distinct, sorted and joined by commas. ``score`` is the certainty of the surest
    detection, 0 without any. Null texts are empty; each row is judged alone.
    """
    found = "array<struct<label string, first_word long, end_word long, certainty double>>"
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, found {found}"
    return documents.select("doc_id", "text").mapInArrow(_scanned, schema)
