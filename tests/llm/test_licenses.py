"""License signatures: phrases that always count against a plain search, and how overlaps are settled."""

from __future__ import annotations

import random
import re

import pytest

from akindo.llm.license_rules import Rule, all_rules
from akindo.llm.licenses import Place, detect, resolve, scan, scan_documents

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def plain_base(text: str) -> tuple:
    """Places of the phrases, found word by word."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    starts, labels = [], set()
    for phrase, label in PHRASES.items():
        own = phrase.split()
        for i in range(len(words)):
            if words[i : i + len(own)] == own:
                starts.append(i)
                labels.add(label)
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels))


def test_phrases_against_a_plain_search(spark):
    rng = random.Random(5)
    parts = ["under", "the", "MIT", "license", "Apache", "License,", "version", "2", "2.0", "cc", "by-nc", "nc", "é", "İ", "K", "by", "\x00", "[", "`", "\n", "mit٣"]
    texts = [rng.choice([" ", "-", ""]).join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(400)]
    texts += [" ".join(rng.choices([*PHRASES, "CC-BY-NC-SA 4.0", "x"], k=20)) for _ in range(50)] + [None, "", "word " * 200_000 + "under the MIT license", "cc by nc by nc"]
    rows = [(i % 440, t, "x", 1) for i, t in enumerate(texts)] + [(None, "cc by nc", "x", 1)]
    got = scan_documents(spark.createDataFrame(rows, "doc_id long, text string, labels string, found int")).collect()
    want = [(i, *plain_base(t or "")) for i, t, *_ in rows]
    assert sorted((tuple(r)[:6] for r in got), key=repr) == sorted(want, key=repr)
    for r in got:
        assert 0 <= r.score <= 1
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))
    assert scan_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize(
    "text, labels",
    [
        ("This work is licensed under the GNU General Public License, version 3.", "gpl-3"),
        ("GNU Lesser General Public License v2.1 or later", "lgpl-2.1-or-later"),
        ("SPDX-License-Identifier: GPL-2.0-only", "gpl-2"),
        ("// SPDX-License-Identifier: BSD-3-Clause", "bsd-3"),
        ("Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa"),
        ("https://creativecommons.org/licenses/by-nc-nd/4.0/", "cc-by-nc-nd"),
        ("MIT licence or Apache-2.0", "apache-2,mit"),
        ("Er kam mit dem Zug; free as in beer.", ""),
    ],
)
def test_common_forms(text, labels):
    assert scan(text.encode(), all_rules())[5] == labels


def test_every_signature_can_be_tried():
    rules = all_rules()
    assert len(rules) > 300 and all(r.needs for r in rules)
    # A text with all words that a signature needs is tried, be it found or not.
    for rule in rules:
        detect(sorted(rule.needs), rules)


def test_nested_places_are_settled_by_priority_and_length():
    rng = random.Random(6)
    for _ in range(300):
        places = []
        for k in range(rng.randint(0, 9)):
            start = rng.randint(0, 12)
            places.append(Place(Rule(f"l{k}", frozenset(), "", rng.randint(1, 3), 1.0), start, start + rng.randint(1, 8)))
        kept: list[Place] = []
        for p in sorted(places, key=lambda p: (-p.rule.priority, p.start - p.end, p.start, p.rule.label)):
            if not any(a.start <= b.start and b.end <= a.end for q in kept for a, b in ((p, q), (q, p))):
                kept.append(p)
        assert resolve(places) == kept
