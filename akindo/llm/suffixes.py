"""Find equal windows of bytes by induced suffix sorting, with whole array passes and no step per byte.

A suffix whose next different byte is larger than its own is *rising*, else
*falling*. Only the rising suffixes that follow a falling one are sorted
directly. One pass over the bytes in ascending order induces the order of all
falling suffixes from them, and one in descending order that of the rising
ones: each byte has a queue of suffixes, and a suffix that leaves its queue
sends the suffix that starts one byte earlier to the queue of that byte.
Common prefixes follow in text order: where the bytes before two neighbours
are equal, their common prefix is one shorter than that of the suffixes before.
"""

from __future__ import annotations

import numpy as np

_STEPS = np.array([1 << (8 * k) for k in range(8)], dtype=np.uint64)


def _shared(words: np.ndarray, size: int, a: np.ndarray, b: np.ndarray, most: np.ndarray | None = None) -> np.ndarray:
    """Length of the common prefix of the suffixes at a and b, at least up to ``most``; the text ends at ``size``."""
    found = np.zeros(len(a), dtype=np.int64)
    limit = size - np.maximum(a, b)
    stop = limit if most is None else np.minimum(limit, most)
    live, at = np.arange(len(a)), 0
    while len(live):
        differ = words[a[live] + at] ^ words[b[live] + at]
        found[live] = at + 8 - np.searchsorted(_STEPS, differ, side="right")
        at += 8
        live = live[(differ == 0) & (stop[live] > at)]
    return np.minimum(found, limit)


class _Text:
    """Bytes, and for each run of one byte its start and whether its suffixes are rising."""

    def __init__(self, data: np.ndarray):
        self.data, self.size = data, len(data)
        padded = np.concatenate((data, np.zeros(16, dtype=np.uint8)))
        self.words = np.ndarray(self.size + 8, dtype=">u8", buffer=padded, strides=(1,))
        self.heads = np.flatnonzero(np.concatenate(([True], data[1:] != data[:-1])))
        of_run = data[self.heads].astype(np.int16)
        rising = np.append(of_run[1:] > of_run[:-1], False)
        after_falling = np.concatenate(([False], of_run[:-1] > of_run[1:]))
        self.seeds = self.heads[rising & after_falling]
        self.run_start = np.repeat(self.heads, np.diff(np.append(self.heads, self.size)))

    def _bucket(self, queue: list[np.ndarray]) -> np.ndarray:
        """The suffixes of a queue, each followed in later turns by those that start earlier in its run."""
        if not queue:
            return np.zeros(0, dtype=np.int64)
        ends = np.concatenate(queue)
        turns = ends - self.run_start[ends] + 1
        if turns.max(initial=1) == 1:
            return ends
        first = np.cumsum(turns) - turns
        turn = np.arange(turns.sum()) - np.repeat(first, turns)
        return (np.repeat(ends, turns) - turn)[np.argsort(turn, kind="stable")]

    def _send(self, queues: list[list[np.ndarray]], suffixes: np.ndarray, byte: int, up: bool) -> None:
        """Queue the suffixes one byte earlier, if that byte is larger (``up``) or smaller than ``byte``."""
        before = suffixes[suffixes > 0] - 1
        key = self.data[before]
        wanted = key > byte if up else key < byte
        before, key = before[wanted], key[wanted]
        if not len(before):
            return
        order = np.argsort(key, kind="stable")
        before, key = before[order], key[order]
        cuts = np.flatnonzero(key[1:] != key[:-1]) + 1
        for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(key)]):
            queues[key[low]].append(before[low:high])

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        """All suffixes in order, from the seeds in order."""
        by_byte = seeds[np.argsort(self.data[seeds], kind="stable")]
        edges = np.searchsorted(self.data[by_byte], np.arange(257))
        queues: list[list[np.ndarray]] = [[] for _ in range(256)]
        queues[self.data[-1]].append(np.array([self.size - 1]))
        falling = []
        for byte in range(256):
            falling.append(self._bucket(queues[byte]))
            self._send(queues, np.concatenate((falling[byte], by_byte[edges[byte] : edges[byte + 1]])), byte, True)
        queues = [[] for _ in range(256)]
        parts = []
        for byte in range(255, -1, -1):
            rising = self._bucket(queues[byte])
            self._send(queues, np.concatenate((rising, falling[byte][::-1])), byte, False)
            parts += [rising, falling[byte][::-1]]
        return np.concatenate(parts)[::-1]

    def sorted_seeds(self) -> np.ndarray:
        """The seeds in the order of their suffixes: pieces between seeds get numbers, number sequences are ranked by doubling."""
        n = len(self.seeds)
        if n < 2:
            return self.seeds
        number = np.full(self.size, -1, dtype=np.int64)
        number[self.seeds] = np.arange(n)
        rough = number[self.induce(self.seeds)]
        rough = rough[rough >= 0]
        length = np.diff(np.append(self.seeds, self.size)) + 1
        a, b = rough[:-1], rough[1:]
        same = length[a] == length[b]
        same[same] = _shared(self.words, self.size, self.seeds[a[same]], self.seeds[b[same]], length[a[same]]) >= length[a[same]]
        rank = np.empty(n, dtype=np.int64)
        rank[rough] = np.concatenate(([1], 1 + np.cumsum(~same)))
        order, step = rough, 1
        while rank[order[-1]] < n:
            key = rank * (n + 1)
            key[:-step] += rank[step:]
            order = np.argsort(key)
            ranked = key[order]
            rank[order] = np.concatenate(([1], 1 + np.cumsum(ranked[1:] != ranked[:-1])))
            step *= 2
        return self.seeds[order]


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in order, and the common prefix of each with the one before it."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = _Text(data)
    order = text.induce(text.sorted_seeds())
    before = np.empty(len(data), dtype=np.int64)
    before[order] = np.concatenate(([-1], order[:-1]))
    # Compared byte by byte only where the suffixes one byte earlier aren't neighbours as well.
    follows = np.zeros(len(data), dtype=bool)
    follows[1:] = (before[1:] > 0) & (data[:-1] == data[before[1:] - 1])
    fresh = np.flatnonzero(~follows)
    common = np.zeros(len(fresh), dtype=np.int64)
    some = before[fresh] >= 0
    common[some] = _shared(text.words, text.size, fresh[some], before[fresh[some]])
    span = np.diff(np.append(fresh, len(data)))
    prefix = np.repeat(common + fresh, span) - np.arange(len(data))
    return order, prefix[order]


def window_classes(data: np.ndarray, length: int) -> np.ndarray:
    """A number for each byte: equal for two places exactly if the ``length`` bytes from there are equal."""
    order, prefix = suffix_array(data)
    classes = np.empty(len(data), dtype=np.int64)
    classes[order] = np.cumsum(prefix < length)
    return classes
