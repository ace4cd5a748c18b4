"""SentencePiece BPE encoding by backtracking, and decoding.

Merging pairs in order of rank is not needed to find the pieces of a text. A
row of pieces is the merge result exactly if each two neighbours are: merging
their joined text gives the same two pieces again. So the encoder takes the
longest piece at each position (from one Aho-Corasick pass), checks it against
the piece before, tries shorter ones, and steps back where none fits. A
bitfield of positions that led nowhere keeps it from trying them again.

No piece has the word mark ``▁`` after another character, so merges never
cross the start of a word, and each distinct word is encoded once per task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SPACE = "▁"
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Words kept per task; longer ones are encoded each time.
_CACHED_WORDS, _CACHED_LENGTH = 300_000, 64
# Checked pairs of pieces kept per task; words are mostly new, but made of known pairs.
_CACHED_PAIRS = 500_000
_NORMAL, _CONTROL, _BYTE = 1, 3, 6


class Model(NamedTuple):
    """What the encoder needs of a model file."""

    pieces: tuple[str, ...]
    kinds: tuple[int, ...]
    ranks: dict[str, int]
    begin: int
    end: int


def read_model(path: str) -> Model:
    """Read a SentencePiece model: BPE with byte fallback and unchanged input text.

    Raises ValueError for models that normalise text or don't mark word
    starts, whose pieces this encoder would get wrong.
    """
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    rules, trained = proto.normalizer_spec, proto.trainer_spec
    kinds = tuple(p.type for p in proto.pieces)
    plain = not rules.precompiled_charsmap and rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces
    inner = any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces)
    if trained.model_type != 2 or not trained.byte_fallback or not plain or inner or set(kinds) - {_NORMAL, 2, _CONTROL, _BYTE}:
        raise ValueError(f"{path}: not a BPE model with byte fallback, word marks and unchanged text")
    order = sorted((-p.score, i) for i, p in enumerate(proto.pieces) if p.type == _NORMAL)
    ranks = {proto.pieces[i].piece: rank for rank, (_, i) in enumerate(order)}
    return Model(tuple(p.piece for p in proto.pieces), kinds, ranks, trained.bos_id, trained.eos_id)


class Encoder(dict):
    """Ids of words, as little-endian unsigned 32-bit integers; as a mapping, it fills itself."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model
        self.ids = {p: i for i, (p, kind) in enumerate(zip(model.pieces, model.kinds)) if kind == _NORMAL}
        self.bytes = {int(p[1:-1], 16): i for i, (p, kind) in enumerate(zip(model.pieces, model.kinds)) if kind == _BYTE}
        self.surface = [b"" if kind in (2, _CONTROL) else bytes([int(p[1:-1], 16)]) if kind == _BYTE else p.replace(SPACE, " ").encode() for p, kind in zip(model.pieces, model.kinds)]
        self.fits: dict[tuple[str, str], bool] = {}
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()

    def merged(self, text: str, enough: int = 1) -> list[str]:
        """Pieces by merging the best-ranked pair again and again, the leftmost of equals first, until few enough are left."""
        parts, ranks = list(text), self.model.ranks
        while len(parts) > enough:
            rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two pieces that merging joins last to get this one, or ``None`` if the ranks don't rise up to it."""
        if piece in self.halves:
            return self.halves[piece]
        ranks, found = self.model.ranks, None
        parts = self.merged(piece, 2)
        if len(parts) == 2 and piece in ranks:
            rising = all(len(part) == 1 or ranks[part] < ranks[piece] and self.last_merge(part) for part in parts)
            found = (parts[0], parts[1]) if rising else None
        self.halves[piece] = found
        return found

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether no merge crosses the border of two pieces.

        The merges that made the pieces at the border are undone, the latest
        first. A pair across the border would have been merged if it ranks
        before the merge undone last; of equal ranks, the leftmost comes first.
        """
        ranks = self.model.ranks
        never = len(ranks)
        limit = never
        while True:
            if ranks.get(left + right, never) < limit:
                return False
            made_left = ranks[left] if len(left) > 1 else -1
            made_right = ranks[right] if len(right) > 1 else -1
            if made_left > made_right:
                limit, left = made_left, self.halves[left][1]
            elif made_right >= 0:
                limit, right = made_right + 1, self.halves[right][0]
            else:
                return True

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the joined text gives these two pieces again."""
        key = left, right
        if (known := self.fits.get(key)) is None:
            if all(len(piece) == 1 or self.last_merge(piece) for piece in key):
                known = self.stay_apart(left, right)
            else:
                known = self.merged(left + right) == [left, right]
            self.fits[key] = known
        return known

    def split(self, text: str) -> list[str]:
        """The pieces of a text; characters that no piece has stand alone."""
        # Mostly the longest pieces fit as they are, and then they are the result.
        longest = [piece for _, piece in self.automaton.iter_long(text)]
        if all(map(self.compatible, longest, longest[1:])) and "".join(longest) == text:
            return longest
        starting: list[list[str]] = [[] for _ in text]
        for last, piece in self.automaton.iter(text):
            starting[last - len(piece) + 1].append(piece)
        options = [found or [c] for found, c in zip(starting, text)] + [[]]
        failed = bytearray(len(text) // 8 + 1)
        out: list[str] = []
        untried: list[int] = []  # for each piece in out, how many shorter ones start where it does
        at, left = 0, len(options[0])
        while at < len(text):
            while left:
                left -= 1
                piece = options[at][left]
                stop = at + len(piece)
                if not failed[stop >> 3] >> (stop & 7) & 1 and (not out or self.compatible(out[-1], piece)):
                    out.append(piece)
                    untried.append(left)
                    at, left = stop, len(options[stop])
                    break
            else:
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(out.pop())
                left = untried.pop()
        return out

    def __missing__(self, word: str) -> bytes:
        ids: list[int] = []
        for piece in self.split(word):
            known = self.ids.get(piece)
            ids += [self.bytes[b] for b in piece.encode()] if known is None else [known]
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        if len(word) <= _CACHED_LENGTH:
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """All ids of a text with begin and end, packed."""
        if len(self) > _CACHED_WORDS:
            self.clear()
        if len(self.fits) > _CACHED_PAIRS:
            self.fits.clear()
        marked = SPACE + text.replace(" ", SPACE) if text else ""
        return b"".join((self.model.begin.to_bytes(4, "little"), *map(self.__getitem__, _WORD.findall(marked)), self.model.end.to_bytes(4, "little")))

    def decode(self, packed: bytes) -> bytes:
        """The text of packed ids in UTF-8, without the space that encoding puts in front."""
        text = b"".join(map(self.surface.__getitem__, memoryview(packed).cast("I")))
        return text.removeprefix(b" ")


@lru_cache(maxsize=1)
def _encoder(path: str, shared) -> Encoder:
    return Encoder(shared.value)


def encode_documents(spark: SparkSession, documents: DataFrame, model_path: str) -> DataFrame:
    """Per document: doc_id, n_tokens, ids_sha256, decoded_sha256 and ids.

    ``ids`` are those that the sentencepiece library gives for the whole text
    with begin and end ids, as little-endian unsigned 32-bit integers; the
    first hash is of them, the second of the decoded text in UTF-8. A null
    text counts as empty and has the begin and end ids alone. The model file
    is read once, on the driver, and its pieces (a fixed size) are broadcast.
    """
    shared = spark.sparkContext.broadcast(read_model(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_path, shared)
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                packed = [encoder.encode(text.as_py() or "") for text in part.column(1)]
                columns = {
                    "doc_id": part.column(0),
                    "n_tokens": pa.array([len(p) // 4 for p in packed], pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(p).hexdigest() for p in packed], pa.string()),
                    "decoded_sha256": pa.array([hashlib.sha256(encoder.decode(p)).hexdigest() for p in packed], pa.string()),
                    "ids": pa.array(packed, pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    chosen = documents.selectExpr("cast(doc_id as long) doc_id", "text")
    return chosen.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids binary")
