"""Find passages of test items in documents, also where they were edited.

Each item has three-word seeds, which mark places in documents where the item
may stand. There, Smith-Waterman alignment scores how much of the item is found
in order, with words changed, added or left out. Only places with too few of
the item's words to reach the wanted score are passed over.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from akindo.llm.arrays import PUNCTUATION, SMALL_BLOCK_BYTES, blocks, rolling, text_bytes, words

SEED = 3
# Bytes of test items that are held in memory at a time; more are searched for in further rounds.
ITEM_BYTES = 4 << 20
# Scripts that are written without spaces: each character counts as a word.
_UNSPACED = "".join(rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))


def spaced(text: str) -> Column:
    """A text in small letters whose words stand apart, whatever its script and punctuation."""
    small = F.lower(text)
    apart = F.regexp_replace(F.regexp_replace(small, r"[^\p{L}\p{M}\p{N}]+", " "), f"([{_UNSPACED}])", " $1 ")
    # Words of plain ASCII are told apart later on.
    return F.when(small.rlike(r"[^\x00-\x7F]"), apart).otherwise(small)


class Items:
    """A block of test items in small letters: their words as fingerprints, and their seeds."""

    def __init__(self, ids: list, texts: list[str]):
        self.ids = ids
        found = words(*text_bytes(pa.array(texts, pa.string())), PUNCTUATION)
        ends = np.searchsorted(found.owner, np.arange(len(ids) + 1))
        self.words = [found.mark[a:b] for a, b in zip(ends, ends[1:])]
        places = [(rolling(w, SEED), item) for item, w in enumerate(self.words) if len(w) >= SEED]
        self.seed = np.concatenate([np.zeros(0, np.uint64), *(s for s, _ in places)])
        self.item = np.concatenate([np.zeros(0, np.int64), *(np.full(len(s), i) for s, i in places)])
        self.offset = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(s)) for s, _ in places)])
        order = np.argsort(self.seed, kind="stable")
        self.seed, self.item, self.offset = self.seed[order], self.item[order], self.offset[order]


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment: score and the [start, end) words of the passage.

    A matching word counts 1; a changed, added or missing one takes away a half.
    """
    n = len(passage)
    score, begin = np.zeros(n + 1), np.arange(n + 1)
    best = (0.0, 0, 0)
    slope = 0.5 * np.arange(n + 1)
    for word in item:
        step = score[:-1] + np.where(passage == word, 1.0, -0.5)
        down = score[1:] - 0.5
        new = np.concatenate(([0.0], np.maximum(np.maximum(step, down), 0)))
        start = np.concatenate(([0], np.where(new[1:] == 0, np.arange(1, n + 1), np.where(step >= down, begin[:-1], begin[1:]))))
        # Words added in the passage: the best cell to the left, less a half for each step.
        raised = new + slope
        top = np.maximum.accumulate(raised)
        source = np.maximum.accumulate(np.where(raised == top, np.arange(n + 1), 0))
        score, begin = top - slope, start[source]
        at = int(score.argmax())
        if score[at] > best[0]:
            best = (float(score[at]), int(begin[at]), at)
    return best


def highest_score(item: np.ndarray, passage: np.ndarray) -> float:
    """A bound that no alignment exceeds: words of the item count 1, all others take away a half."""
    total = np.concatenate(([0.0], np.cumsum(np.where(np.isin(passage, item), 1.0, -0.5))))
    return float((total - np.minimum.accumulate(total)).max())


def _seeds_in(mark: np.ndarray, owner: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Places where a seed stands within one text."""
    gram = rolling(mark, SEED)
    if not len(gram) or not len(seeds):
        return np.zeros(0, np.int64)
    near = np.searchsorted(seeds, gram)
    near[near == len(seeds)] = 0
    return np.flatnonzero((seeds[near] == gram) & (owner[: len(gram)] == owner[SEED - 1 :]))


def _places(items: Items, mark: np.ndarray, owner: np.ndarray) -> dict[tuple[int, int], list[int]]:
    """For each text and item, where the item would begin."""
    at = _seeds_in(mark, owner, items.seed)
    gram = rolling(mark, SEED)[at]
    low, high = np.searchsorted(items.seed, gram), np.searchsorted(items.seed, gram, side="right")
    out: dict[tuple[int, int], list[int]] = defaultdict(list)
    for place, a, b in zip(at.tolist(), low.tolist(), high.tolist()):
        for k in range(a, b):
            out[int(owner[place]), int(items.item[k])].append(place - int(items.offset[k]))
    return out


def _held(items: Items, column: pa.Array, share: float) -> Iterator[tuple]:
    """(row, item_id, score, first_word, last_word) for each test item that a text of the column holds."""
    for rows, data, bounds in blocks(column, SMALL_BLOCK_BYTES):
        found = words(data, bounds, PUNCTUATION)
        ends = np.searchsorted(found.owner, np.arange(len(bounds)))
        for (text, item), begins in _places(items, found.mark, found.owner).items():
            own, first, last = items.words[item], int(ends[text]), int(ends[text + 1])
            slack, best, reach = len(own) // 2, (0.0, 0, 0), -1
            for begin in sorted(begins):
                # A begin within reach of the last one lies in a passage that was aligned already.
                if begin <= reach:
                    continue
                reach = begin + slack // 2
                a, b = max(first, begin - slack), min(last, begin + 2 * slack + len(own))
                if highest_score(own, found.mark[a:b]) < share * len(own):
                    continue
                score, x, y = align(own, found.mark[a:b])
                best = max(best, (score, a + x - first, a + y - first))
            if best[0] >= share * len(own):
                yield rows.start + text, items.ids[item], best[0] / len(own), best[1], best[2]


def _free_of(shared, share: float):
    """Keep the rows whose last column, the prepared text, holds no test item, without that column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = np.ones(batch.num_rows, dtype=bool)
            clean[[row for row, *_ in _held(shared.value, batch.columns[-1], share)]] = False
            yield batch.select(list(range(batch.num_columns - 1))).filter(pa.array(clean))

    return run


def _aligned(shared, share: float):
    """(doc_id, item, score, first_word, last_word) for each test item that a text holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [(batch.column(0)[row].as_py(), *found) for row, *found in _held(shared.value, batch.column(1), share)]
            if out:
                types = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*out), types)], names=["doc_id", "item_id", "score", "first_word", "last_word"])

    return run


def _item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    ids, texts, size = [], [], 0
    for row in benchmark.where("text is not null").select(F.col("item_id").cast("long"), spaced("text").alias("text")).distinct().toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
        if size >= ITEM_BYTES:
            yield Items(ids, texts)
            ids, texts, size = [], [], 0
    yield Items(ids, texts)


def find_leaks(documents: DataFrame, benchmark: DataFrame, share: float = 0.5) -> DataFrame:
    """Test items that documents hold: doc_id, item_id, score, first_word and last_word (excluded).

    ``score`` is the alignment's as a share of the item's words: 1 for an
    exact copy, and 0.5, the least that is reported, for one with a third of
    its words changed. Words are runs of letters and digits, or single characters
    in scripts without spaces; capitals count as small letters, in any script. An item is found where three of its
    words in a row are unchanged, so items of under three words never are; null
    texts hold nothing.
    """
    context = documents.sparkSession.sparkContext
    chosen = documents.select(F.col("doc_id").cast("long").alias("doc_id"), spaced("text").alias("text"))
    found = None
    for items in _item_blocks(benchmark):
        part = chosen.mapInArrow(_aligned(context.broadcast(items), share), "doc_id long, item_id long, score double, first_word long, last_word long")
        found = part if found is None else found.unionByName(part)
    return found


def drop_leaked(documents: DataFrame, benchmark: DataFrame, share: float = 0.5) -> DataFrame:
    """The documents that hold no test item. Each row is judged by its own text, whatever its doc_id."""
    context = documents.sparkSession.sparkContext
    # Longer than any other name, so it clashes with none.
    prepared = "_".join([*documents.columns, "spaced"])
    kept = documents
    for items in _item_blocks(benchmark):
        kept = kept.withColumn(prepared, spaced("text")).mapInArrow(_free_of(context.broadcast(items), share), documents.schema)
    return kept
