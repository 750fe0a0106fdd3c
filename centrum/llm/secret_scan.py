"""Find secrets in texts: keyword automaton, then patterns near its hits, then checksums.

1. One Aho-Corasick automaton finds the keywords of every kind of secret in a
   single reading of the text.  Hexadecimal strings have no keyword, so a second
   automaton looks for a long enough run in a copy where all hex digits read ``0``.
2. The pattern of a kind is tried only where one of its keywords begins.
3. Kinds that carry their own checksum are reported only if it is right, so
   an example with made-up letters is not taken for a secret.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.llm.byte_text import text_runs
from centrum.sources.tables import table

HEX_RUN = "0" * 24
HEX_AS_ZERO = bytes(ord("0" if chr(b) in "0123456789abcdef" else " ") for b in range(256))
BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = b"123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def ends_in_crc(found: re.Match) -> bool:
    """Whether the last six characters are the CRC-32 of the thirty before them, in base 62."""
    body, check = found[1], found[2]
    number = 0
    for c in check:
        number = number * 62 + BASE62.index(c)
    return number == zlib.crc32(body)


def is_wallet_key(found: re.Match) -> bool:
    """Whether a base-58 private key ends in the first four bytes of its double SHA-256."""
    number = 0
    for c in found[0]:
        number = number * 58 + BASE58.index(c)
    size = (number.bit_length() + 7) // 8
    key = number.to_bytes(size, "big")
    return size == 37 and key[0] == 0x80 and hashlib.sha256(hashlib.sha256(key[:-4]).digest()).digest()[:4] == key[-4:]


class Kind(NamedTuple):
    """A kind of secret: lower-case keywords it can begin with, its whole pattern, and what else a match must fulfil."""

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    holds: Callable[[re.Match], bool]


GENERAL_KINDS = (
    Kind(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE),
        lambda m: len(m[2]) >= 6,
    ),
    Kind("access", ("akia",), re.compile(rb"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    Kind("hex", (HEX_RUN,), re.compile(rb"[0-9a-f]+"), lambda m: len(m[0]) >= len(HEX_RUN)),
)
CHECKED_KINDS = (
    Kind(
        "code_host",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        re.compile(rb"gh[pousr]_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])"),
        ends_in_crc,
    ),
    Kind("package_host", ("npm_",), re.compile(rb"npm_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])"), ends_in_crc),
    Kind("wallet", ("5h", "5j", "5k"), re.compile(rb"(?<![0-9A-Za-z])5[HJK][1-9A-HJ-NP-Za-km-z]{49}(?![0-9A-Za-z])"), is_wallet_key),
)


class Scanner:
    """Finds the spans of all kinds in UTF-8 texts."""

    def __init__(self, kinds: tuple[Kind, ...]) -> None:
        self.kinds = kinds
        self.words, self.runs = ahocorasick.Automaton(), ahocorasick.Automaton()
        for i, kind in enumerate(kinds):
            for word in kind.keywords:
                (self.runs if word == HEX_RUN else self.words).add_word(word, (i, len(word)))
        for automaton in (self.words, self.runs):
            automaton.make_automaton()

    def hits(self, data: bytes) -> Iterator[tuple[int, int]]:
        """(place, kind) of every keyword, whatever its case."""
        for automaton, text in ((self.words, data.lower()), (self.runs, data.translate(HEX_AS_ZERO))):
            if len(automaton):
                for last, (kind, size) in automaton.iter(text.decode("latin-1")):
                    yield last + 1 - size, kind

    def spans(self, text: bytes, places: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
        """(start, kind, end) of the secrets that begin at these places, in characters.

        A match takes up its characters for its kind, also if it fails, so the
        spans are the leftmost ones that don't overlap.
        """
        free = [0] * len(self.kinds)
        found = []
        for at, kind in sorted(places):
            if at >= free[kind] and (m := self.kinds[kind].pattern.match(text, at)):
                free[kind] = m.end()
                if self.kinds[kind].holds(m):
                    found.append((at, kind, m.end()))
        if found and not text.isascii():
            inner = np.frombuffer(text, np.uint8) & 0xC0 == 0x80
            before = np.arange(len(text) + 1) - np.r_[0, np.cumsum(inner)]
            found = [(int(before[a]), kind, int(before[b])) for a, kind, b in found]
        return found


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", kinds: tuple[Kind, ...] = GENERAL_KINDS + CHECKED_KINDS
) -> DataFrame:
    """(id_col, spans): the secrets in each row's whole text, as (kind, start, end) in characters, end exclusive.

    Spans are ordered by start, then as ``kinds`` lists them; those of different
    kinds may overlap.  A null or empty text has none.  Ids may repeat or be
    null: every row gets its own result.  Other columns are ignored.
    """
    names = [kind.name for kind in kinds]
    schema = f"`{id_col}` long, spans array<struct<kind: string, start: long, end: long>>"
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(kinds)
        for batch in batches:
            spans: list[list[tuple]] = [[] for _ in range(batch.num_rows)]
            for row, data, offsets in text_runs(batch.column(1)):
                run = data.tobytes()
                places: dict[int, list[tuple[int, int]]] = defaultdict(list)
                for at, kind in scanner.hits(run):
                    text = int(np.searchsorted(offsets, at, "right")) - 1
                    places[text].append((at - int(offsets[text]), kind))
                for text, own in places.items():
                    found = scanner.spans(run[offsets[text] : offsets[text + 1]], own)
                    spans[row + text] = [(names[kind], a, b) for a, kind, b in found]
            rows = pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in own] for own in spans], spans_type)
            yield pa.record_batch({id_col: batch.column(0), "spans": rows})

    rows = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(scan, schema)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of the general kinds each document holds, their checksum, and all spans as text."""
    found = find_secrets(table(spark, data_dir, "documents"))
    general = [kind.name for kind in GENERAL_KINDS]
    of_kind = lambda *names: F.filter("spans", lambda s: s["kind"].isin(*names))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(F.size(of_kind(name)).cast("long").alias(f"n_{name}") for name in general),
        F.sha2(listed(of_kind(*general)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
