"""Byte-pair encoding with a pair occurrence index, and decoding.

The distinct words of a partition's batch are laid end to end.  An index maps every
mergeable pair to all its positions in them.  The active pairs are applied in ascending
order of rank, each at all its positions at once, and only the lists of the
pairs next to a merge change.  Texts are then looked up word by word.

The vocabulary is a ``tokenizers`` JSON file of the kind that folds case,
drops white space and marks word ends.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.sources.tables import table

VOCABULARY = "word_bpe_49k.json"
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
ASCII_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ \t\n\r\f\va-z0-9]+"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself if printable Latin-1, else the next one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Vocabulary:
    """The tokens, merges and special tokens of a vocabulary file."""

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        model = spec["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != "</w>":
            raise ValueError("expected a BPE vocabulary with word ends")
        ids = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.by_rank = [(ids[a], ids[b], ids[a + b]) for a, b in merges]
        if len({made for *_, made in self.by_rank}) < len(merges):
            raise ValueError("two merges build the same token, so ranks can't be applied in one ascending pass")
        keys = np.array([(a << 32) | b for a, b, _ in self.by_rank], np.int64)
        self.rank_of = np.argsort(keys)
        self.keys = keys[self.rank_of]
        letters = byte_letters()
        self.inner = np.array([ids[c] for c in letters], np.int64)
        self.final = np.array([ids[c + "</w>"] for c in letters], np.int64)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (1 + max(max(ids.values()), *self.special.values()))
        for token, i in (ids | self.special).items():
            self.tokens[i] = token

    def ranks(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, -1 where there is none."""
        wanted = (first << 32) | second
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[at] == wanted) & (first >= 0) & (second >= 0), self.rank_of[at], -1)


def joined(ids: np.ndarray, ends: np.ndarray, items: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the given items end to end, item i being ids[ends[i - 1]:ends[i]], and where each of ``stops`` items end."""
    if not len(items):
        return ids[:0], np.zeros(len(stops), np.int64)
    start = np.where(items > 0, ends[items - 1], 0)
    size = ends[items] - start
    total = np.cumsum(size)
    return ids[np.repeat(start - total + size, size) + np.arange(total[-1])], np.r_[0, total][stops]


class Encoder:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.special = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self.pieces, self.ascii_pieces = regex.compile(PIECES), re.compile(ASCII_PIECES)

    def words(self, text: str) -> list[str]:
        """Case-folded words, digits and symbol runs.  Special tokens stay whole."""
        if self.special and "<|" in text and len(parts := self.special.split(text)) > 1:
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.words(part))]
        if text.isascii():
            return self.ascii_pieces.findall(text.lower())
        return self.pieces.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids start and end.  A null text has none.

        Each distinct stretch between white space is taken apart once, and
        each distinct word encoded once.
        """
        texts = texts.fill_null("")
        if pc.any(pc.match_substring_regex(texts, r"[\x1c-\x1f]")).as_py():  # Arrow takes these for white space
            lists = pa.array([regex.split(r"\s+", t) for t in texts.to_pylist()], pa.list_(texts.type))
        else:
            lists = pc.utf8_split_whitespace(texts)
        stretches = lists.flatten().dictionary_encode()
        numbers: dict[str, int] = {}
        parts = [[numbers.setdefault(w, len(numbers)) for w in self.words(s)] for s in stretches.dictionary.to_pylist()]
        ids, ends = self.merge(list(numbers))
        words = np.fromiter((w for p in parts for w in p), np.int64)
        ids, ends = joined(ids, ends, words, np.cumsum([*map(len, parts)], dtype=np.int64))
        stops = (lists.offsets.to_numpy() - lists.offsets[0].as_py()).astype(np.int64)
        return joined(ids, ends, stretches.indices.to_numpy().astype(np.int64), stops)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words end to end, and where each word ends."""
        v = self.vocabulary
        coded = [w.encode() for w in words]
        data, ends = np.frombuffer(b"".join(coded), np.uint8), np.cumsum([*map(len, coded)]).astype(np.int64)
        n = len(data)
        if not n:
            return np.zeros(0, np.uint32), ends
        token = np.r_[v.inner[data], -1]  # position n stands for "no neighbour"
        token[ends - 1] = v.final[data[ends - 1]]
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[n], after[ends - 1], before[0], before[ends[:-1]] = n, n, n, n
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(at: np.ndarray) -> None:
            """List the pairs that start at these positions."""
            ranks = v.ranks(token[at], token[after[at]])
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for some, rank in zip(np.split(at, cuts), ranks[np.r_[0, cuts]].tolist() if len(at) else (), strict=False):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(some)

        add(np.arange(n))
        while active:
            rank = heapq.heappop(active)
            first, second, made = v.by_rank[rank]
            at = np.sort(np.concatenate(index.pop(rank)))
            at = at[np.r_[True, at[1:] != at[:-1]]]
            at = at[(token[at] == first) & (token[after[at]] == second)]
            if first == second and len(at) > 1:  # of a run like "aaaa", every other pair
                chained = np.r_[False, after[at[:-1]] == at[1:]]
                begin = np.maximum.accumulate(np.where(chained, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - begin) % 2 == 0]
            gone = after[at]
            token[at], token[gone] = made, -2
            after[at] = after[gone]
            before[after[at]] = at
            add(np.r_[before[at], at])
        for i in np.flatnonzero([w in v.special for w in words]) if v.special else ():
            start = ends[i - 1] if i else 0
            token[start : ends[i]] = -2
            token[start] = v.special[words[i]]
        left = token[:n] >= 0
        return token[:n][left].astype(np.uint32), np.cumsum(left)[ends - 1]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' texts, word-end marks included, joined by spaces."""
        return " ".join(map(self.vocabulary.tokens.__getitem__, ids.tolist()))


def read_vocabulary(spark: SparkSession, folder: str | None = None, name: str = VOCABULARY):
    """A broadcast of the vocabulary file's text; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def text_parts(batches: Iterator[pa.RecordBatch], most: int = 1 << 24) -> Iterator[tuple[pa.Array, pa.Array]]:
    """(ids, texts) of rows of (id, text), at most 16 MB or one text at a time."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(size, (size[i - 1] if i else 0) + most, "right")))
            yield batch.column(0).slice(i, j - i), batch.column(1).slice(i, j - i)
            i = j


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None) -> DataFrame:
    """(id_col, n_tokens, ids, decoded): every text's token ids and what they decode to.

    ``ids`` holds unsigned little-endian 32-bit numbers.  Special tokens'
    strings in a text become those tokens; none are added.  A null or empty
    text has no ids.  Ids of rows may repeat or be null; other columns are ignored.
    """
    source = read_vocabulary(docs.sparkSession, folder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(source.value))
        for keys, texts in text_parts(batches):
            ids, ends = encoder.encode(texts)
            each = [ids[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.record_batch(
                {
                    id_col: keys,
                    "n_tokens": np.diff(ends),
                    "ids": pa.array([x.astype("<u4").tobytes() for x in each], pa.binary()),
                    "decoded": pa.array(map(encoder.decode, each), pa.string()),
                }
            )

    rows = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encode, f"`{id_col}` long, n_tokens long, ids binary, decoded string")


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of each document's token ids and of the text that they decode to."""
    rows = encode_texts(table(spark, data_dir, "documents"))
    return rows.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256")
    )
