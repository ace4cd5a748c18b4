"""Count greedy word pieces with a linear longest-match automaton.

The vocabulary is a trie. Each node also has a failure link: where to go on
when no child fits, and how many pieces are complete by then. A word is so
counted in one pass over its characters, and no piece is ever built.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from akindo.llm.subword import SPACE, read_model

_CACHED_WORDS, _CACHED_LENGTH = 300_000, 64
# Added to the count of a word that no pieces make up, so that one sum gives both totals.
_UNKNOWN = 1 << 40


class PieceCounter(dict):
    """Number of pieces of words (UTF-8); as a mapping, it fills itself.

    A piece that begins a word starts with ``▁``. A word that the pieces can't
    make up in greedy order counts as one unknown piece.
    """

    def __init__(self, vocabulary: Iterable[str]):
        super().__init__()
        self.children: list[dict[str, int]] = [{}]
        complete = set()
        for piece in vocabulary:
            node = 0
            for c in piece:
                if (child := self.children[node].get(c)) is None:
                    child = self.children[node][c] = len(self.children)
                    self.children.append({})
                node = child
            complete.add(node)
        self.fail = [-1] * len(self.children)
        self.popped = [0] * len(self.children)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for c, node in self.children[parent].items():
                queue.append(node)
                if node in complete:
                    self.fail[node], self.popped[node] = 0, 1
                    continue
                back, count = self.fail[parent], self.popped[parent]
                while back >= 0 and c not in self.children[back]:
                    count += self.popped[back]
                    back = self.fail[back]
                if back >= 0:
                    self.fail[node], self.popped[node] = self.children[back][c], count

    def count(self, word: str) -> int | None:
        """Pieces of one word, or None if it has none."""
        node = total = 0
        for c in SPACE + word:
            while (child := self.children[node].get(c)) is None:
                if self.fail[node] < 0:
                    return None
                total += self.popped[node]
                node = self.fail[node]
            node = child
        while node:
            if self.fail[node] < 0:
                return None
            total += self.popped[node]
            node = self.fail[node]
        return total

    def __missing__(self, word: bytes) -> int:
        found = self.count(word.decode())
        found = _UNKNOWN + 1 if found is None else found
        if len(word) <= _CACHED_LENGTH:
            self[word] = found
        return found


@lru_cache(maxsize=1)
def _counter(path: str, shared) -> PieceCounter:
    return PieceCounter(shared.value)


def count_tokens(spark: SparkSession, documents: DataFrame, model_path: str) -> DataFrame:
    """Per document: doc_id, n_words, n_tokens and n_unknown, over the whole text.

    Words are runs of anything but ASCII white space; null texts have none.
    The vocabulary is the normal pieces of the SentencePiece model at
    ``model_path``, matched greedily, the longest first.
    """
    model = read_model(model_path)
    shared = spark.sparkContext.broadcast(tuple(model.ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_path, shared)
        for batch in batches:
            n_words, totals = [], []
            for text in batch.column(1):
                found = text.as_buffer().to_pybytes().split() if text.is_valid else []
                n_words.append(len(found))
                totals.append(sum(map(counter.__getitem__, found)))
                if len(counter) > _CACHED_WORDS:
                    counter.clear()
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "n_words": pa.array(n_words, pa.int64()), "n_tokens": pa.array([t % _UNKNOWN for t in totals], pa.int64()), "n_unknown": pa.array([t // _UNKNOWN for t in totals], pa.int64())})

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long, n_unknown long")
