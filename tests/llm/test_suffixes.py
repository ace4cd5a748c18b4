"""Suffix order and common prefixes against plain sorting, on short strings made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from akindo.llm.suffixes import suffix_array


def by_hand(text: bytes) -> tuple[list[int], list[int]]:
    order = sorted(range(len(text)), key=lambda i: text[i:])
    common = [0] + [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in zip(order, order[1:])]
    return order, common[: len(text)]


@pytest.mark.parametrize("letters", [b"a", b"ab", b"abc", bytes(range(256)), b"\x00\xff"])
def test_random_and_repetitive_strings(letters):
    rng = random.Random(len(letters))
    for size in [0, 1, 2, 3, 5, 8, 13, 40, 200, 700]:
        for _ in range(12):
            piece = bytes(rng.choices(letters, k=size))
            for text in (piece, piece[: size // 3] * 3, piece[:9] + letters[:1] * size + piece[:9]):
                order, common = suffix_array(np.frombuffer(text, dtype=np.uint8))
                assert (order.tolist(), common.tolist()) == by_hand(text)
