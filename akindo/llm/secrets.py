"""Find secrets in text: known forms, and strings that compression can't explain.

Known forms are assignments to names such as ``password``, access key ids and
long runs of hexadecimal digits. Other strings count if they follow a telling
word and are new: a compressor that knows common identifiers and the text
around still needs nearly a byte for each of their characters.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "novel")

# Words that secrets follow, and what may stand between; then the string itself.
SENSITIVE = re.compile(r"""(?:auth|bearer|credential|key|passphrase|password|passwd|private|pwd|secret|signature|token)[A-Za-z_]{0,12}["']?[\x20:=>(,]{1,4}["']?([A-Za-z0-9+/_=-]{16,})""", re.ASCII | re.IGNORECASE)

# Common names in source code and settings, which a secret doesn't resemble.
IDENTIFIERS = """access account address admin algorithm api application array async auth author await base64 basic bearer
boolean buffer bytes cache callback certificate class client code column command config configuration connection const
content context controller cookie count create credentials data database date debug decode default delete description
directory document domain element email enable encode encrypted environment error event example exception export false
field file filter float format from function generate get group handler hash header host http https identifier image
import index information input instance integer interface internal item json key language length level library license
list local localhost location logger login main manager map message method model module name namespace network node null
number object offset option output package page parameter parse password path pattern permission placeholder port
position prefix primary private process product project property protocol provider proxy public query queue random read
record reference register release remote request require resource response result return role root route schema secret
security select self server service session setting signature size source start state static status storage string style
subject system table target template test text thread time timeout timestamp title token true type undefined update
upload url user username uuid valid value variable vendor version view window write your-api-key your_secret_token_here"""

# Characters on each side that novelty is measured against, and compressed bytes per character from which a string is new.
AROUND, NOVELTY = 1000, 0.75


class Span(NamedTuple):
    """A find: character positions and kind."""

    start: int
    end: int
    kind: str


class Scanner:
    """Scans texts; holds the compressor that knows the identifiers."""

    def __init__(self, identifiers: str = IDENTIFIERS, novelty: float = NOVELTY):
        known = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False)
        self.novelty = novelty

    def known_forms(self, text: str) -> list[Span]:
        """Finds of the known forms, by start and then by kind."""
        found = [Span(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        found += [Span(*m.span(), kind) for kind, form in (("access", ACCESS), ("hex", HEX)) for m in form.finditer(text)]
        return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))

    def is_novel(self, text: str, start: int, end: int) -> bool:
        """Whether the string adds nearly its own length to the compressed text around it."""
        around = text[max(0, start - AROUND) : start] + text[end : end + AROUND]
        size = lambda s: len(self.compressor.compress(s.encode()))
        return size(around + text[start:end]) - size(around) >= self.novelty * (end - start)

    def scan(self, text: str) -> list[Span]:
        """All finds; novel strings are added only where no known form lies."""
        found = self.known_forms(text)
        added = []
        for m in SENSITIVE.finditer(text):
            start, end = m.span(1)
            if not any(s.start < end and start < s.end for s in found) and self.is_novel(text, start, end):
                added.append(Span(start, end, "novel"))
        return sorted(found + added, key=lambda s: (s.start, KINDS.index(s.kind)))


def _written(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def scan_documents(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_assign, n_access, n_hex, base_sha256 and spans.

    The counts and the hash cover the known forms. ``spans`` lists all finds
    as kind:start:end, joined by commas, in character positions with the end
    excluded. Null texts are empty and have no finds.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        for batch in batches:
            rows = []
            for text in batch.column(1):
                spans = scanner.scan(text.as_py() or "")
                base = [s for s in spans if s.kind != "novel"]
                rows.append((*(sum(s.kind == kind for s in base) for kind in KINDS[:3]), hashlib.sha256(_written(base).encode()).hexdigest(), _written(spans)))
            if rows:
                types = [pa.int64()] * 3 + [pa.string()] * 2
                columns = [pa.array(c, type=t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    chosen = documents.selectExpr("cast(doc_id as long) doc_id", "text")
    return chosen.mapInArrow(run, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact(documents: DataFrame, mask: str = "[removed]") -> DataFrame:
    """The documents with every find replaced by ``mask``; other columns stay, null texts stay null."""

    @F.pandas_udf("string")
    def masked(texts):
        scanner = Scanner()

        def clean(text: str | None) -> str | None:
            parts, at = [], 0
            for span in scanner.scan(text or ""):
                if span.end > at:
                    parts += [text[at : max(at, span.start)], mask if span.start >= at else ""]
                    at = span.end
            return "".join(parts) + text[at:] if parts else text

        return texts.map(clean, na_action="ignore")

    return documents.withColumn("text", masked("text"))
