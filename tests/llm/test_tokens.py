"""Encoding against the sentencepiece library; piece counts against plain greedy matching."""

from __future__ import annotations

import hashlib
import os
import random
import struct

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from akindo.llm.subword import Encoder, encode_documents, read_model
from akindo.llm.token_counts import PieceCounter, count_tokens


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def encoder(model_path):
    return Encoder(read_model(model_path))


def same(encoder, library, text: str) -> None:
    expected = library.encode(text, add_bos=True, add_eos=True)
    packed = encoder.encode(text)
    assert list(struct.unpack(f"<{len(packed) // 4}I", packed)) == expected, text
    assert encoder.decode(packed).decode() == library.decode(expected), text


ODD = ["", " ", "\n", "  a", "a  b ", "▁x", "a▁ b", "<s> x </s>", "<0x41>", "é", "\x00a", "﷽", "🙂🙂 ok", "=" * 3000, "ab" * 2000, " " * 500, "a" * 777 + "b", "\t\r\n x", "日本語のテキスト", "nonbreaking space"]


def test_odd_texts(encoder, library):
    for text in ODD:
        same(encoder, library, text)


def test_random_letters_and_joined_pieces(encoder, library):
    rng = random.Random(5)
    pieces = [p for p in encoder.ids]
    for _ in range(4000):
        same(encoder, library, "".join(rng.choices("aeinorstlhE", k=rng.randint(1, 40))))
        same(encoder, library, "".join(rng.choices(pieces, k=rng.randint(1, 8))).replace("▁", rng.choice(["", " "])))


def test_borders_of_pieces_are_judged_as_by_merging(encoder):
    rng = random.Random(6)
    pieces = list(encoder.ids)
    short = [p for p in pieces if len(p) < 4]
    for _ in range(20000):
        left, right = rng.choice(rng.choice((pieces, short))), rng.choice(rng.choice((pieces, short)))
        if all(len(p) == 1 or encoder.last_merge(p) for p in (left, right)):
            assert encoder.stay_apart(left, right) == (encoder.merged(left + right) == [left, right]), (left, right)


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=60))
def test_any_text(encoder, library, text):
    same(encoder, library, text)


def test_documents(spark, library, model_path, small_dir):
    rows = [(i, t, 0) for i, t in enumerate(ODD)] + [(None, "a b", 1), (7, None, 2), (7, None, 2)]
    made = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    given_table = spark.read.parquet(f"{small_dir}/documents.parquet")
    for documents in (made, given_table, made.limit(0)):
        expected = []
        for doc_id, text in documents.select("doc_id", "text").collect():
            ids = library.encode(text or "", add_bos=True, add_eos=True)
            expected.append((doc_id, len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), hashlib.sha256(library.decode(ids).encode()).hexdigest()))
        got = [tuple(r) for r in encode_documents(spark, documents, model_path).drop("ids").collect()]
        assert sorted(got, key=str) == sorted(expected, key=str)


def greedy(vocabulary: set[str], word: str) -> int | None:
    rest, n = "▁" + word, 0
    while rest:
        size = next((k for k in range(len(rest), 0, -1) if rest[:k] in vocabulary), 0)
        if not size:
            return None
        rest, n = rest[size:], n + 1
    return n


def test_counts_match_greedy_matching():
    rng = random.Random(3)
    for _ in range(300):
        vocabulary = {"".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(12)} | {"▁" + "".join(rng.choices("abc", k=rng.randint(0, 4))) for _ in range(6)}
        counter = PieceCounter(vocabulary)
        for _ in range(60):
            word = "".join(rng.choices("abc", k=rng.randint(1, 12)))
            assert counter.count(word) == greedy(vocabulary, word), (vocabulary, word)


def test_counts_of_documents(spark, model_path):
    vocabulary = set(read_model(model_path).ranks)
    texts = ["the cat\nsat", "", None, " \t", "🙂 ok", "x" * 3000, "the cat\nsat"]
    documents = spark.createDataFrame([(i % 6, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    expected = []
    for i, text in enumerate(texts):
        found = [greedy(vocabulary, w) for w in (text or "").split()]
        expected.append((i % 6, len(found), sum(1 if n is None else n for n in found), found.count(None)))
    assert sorted(map(tuple, count_tokens(spark, documents, model_path).collect())) == sorted(expected)
    assert count_tokens(spark, documents.limit(0), model_path).count() == 0
