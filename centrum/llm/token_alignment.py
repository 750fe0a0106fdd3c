"""Align the tokens of one text under two tokenizers, and count which tokens meet.

Tokens of a byte-level BPE vocabulary (A) and of a SentencePiece model (B) end at
byte offsets.  Offsets where both end cut the text into groups of tokens that
cover the same bytes.  Within a group every A token is linked with every B token.

* Neither vocabulary has a token that goes on from a visible character to a
  space, so texts are cut there, and every distinct stretch is encoded and aligned once.
* The ends of all stretches are merged along the merge path: binary searches on
  its diagonals cut the merge into pieces of equal work, which advance side by
  side.  Pieces emit the ends they find shared; laid in order, these close groups
  that began in an earlier piece.
* Each text keeps its distinct pairs of linked tokens, from which joins count
  how many texts share a pair.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from centrum.llm.bpe import byte_letters, joined
from centrum.llm.byte_text import text_runs
from centrum.llm.components import stored
from centrum.sources.tables import table

BYTE_BPE = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
# how vocabulary A takes texts apart before it merges bytes
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
COMMON = re.compile("[\0-\u052f]*[!-~]")
RUN = 1 << 21
WORK = 64
WIDE = 1 << 12
B_BITS = 20  # a pair's code is the A token's id, then so many bits with the B token's id
MOST_PAIRS = 1 << 21


def shared_ends(a: np.ndarray, b: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray]:
    """(i, j) of all equal values a[i] == b[j] of two strictly ascending arrays, in order.

    Their merge is cut into pieces of ``work`` steps, and all pieces take each step together.
    """
    total = len(a) + len(b)
    diagonal = np.minimum(np.arange(0, total + work, work), total)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while np.any(unsettled := low < high):
        middle = (low + high) >> 1
        first = unsettled & (a[np.minimum(middle, len(a) - 1)] <= b[np.maximum(diagonal - middle - 1, 0)])
        low, high = np.where(first, middle + 1, low), np.where(unsettled & ~first, middle, high)
    i, j, end = low[:-1].copy(), (diagonal - low)[:-1], diagonal[1:]
    most = np.iinfo(np.int64).max
    a, b = np.r_[a, most], np.r_[b, most]
    found, ends_a, ends_b = (np.zeros((work, len(i)), t) for t in (bool, np.int64, np.int64))
    for step in range(work if total else 0):
        x, y, inside = a[i], b[j], i + j < end
        found[step], ends_a[step], ends_b[step] = inside & (x == y), i, j
        i, j = i + (inside & (x <= y)), j + (inside & (x > y))
    return ends_a.T[found.T], ends_b.T[found.T]


class Stretches(NamedTuple):
    """Distinct stretches of text, aligned.  Entry k of ``link_ends`` tells where the links of stretch k end."""

    fine: np.ndarray  # whether both tokenizers gave back the very bytes
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[str]
    pairs: np.ndarray
    times: np.ndarray
    link_ends: np.ndarray


class Aligner:
    """Encodes stretches of text with both tokenizers and aligns them."""

    def __init__(self, byte_bpe: str, pieces: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core already
        self.a, self.b = Tokenizer.from_str(byte_bpe), sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True
        byte_of = {c: i for i, c in enumerate(byte_letters())}
        special = self.a.get_added_tokens_decoder()
        a = [b"" if i in special else bytes(map(byte_of.__getitem__, self.a.id_to_token(i))) for i in range(self.a.get_vocab_size())]
        ids = range(self.b.get_piece_size())
        b = [bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        if any(re.search(rb"[!-~] ", token) for token in a + b):
            raise ValueError("expected vocabularies without tokens that go on from a visible character to a space")
        ranks = {token: i for i, token in enumerate(a) if token}
        self.fast_a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        if max(len(a), len(b)) > 1 << B_BITS:
            raise ValueError("expected vocabularies of at most a million tokens")
        self.bytes_a, self.bytes_b = ((np.frombuffer(b"".join(t), np.uint8), np.cumsum([*map(len, t)])) for t in (a, b))
        self.names = {s: np.array([f"{i}{s}" for i in range(max(len(a), len(b)))], object) for s in ",|;"}

    def encode_a(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The A tokens of all stretches end to end, and where each stretch's tokens begin (plus the total).

        Common stretches go through a faster library in one piece; those with letters that the two libraries'
        Unicode tables may class differently don't.
        """
        common = np.array([COMMON.fullmatch(t) is not None for t in texts], bool)
        joint = "".join(t for t, c in zip(texts, common, strict=True) if c)
        fast = self.fast_a.encode_to_numpy(joint, disallowed_special=()).astype(np.int64)
        size = np.array([len(t.encode()) for t, c in zip(texts, common, strict=True) if c], np.int64)
        ends = np.searchsorted(np.cumsum(np.diff(self.bytes_a[1], prepend=0)[fast]), np.cumsum(size)) + 1
        slow = [e.ids for e in self.a.encode_batch_fast([t for t, c in zip(texts, common, strict=True) if not c], add_special_tokens=False)]
        ids, stops = flat(slow)
        place = np.empty(len(texts), np.int64)
        place[np.r_[np.flatnonzero(common), np.flatnonzero(~common)]] = np.arange(len(texts))
        return joined(np.r_[fast, ids], np.r_[ends, len(fast) + stops[1:]], place, np.arange(len(texts) + 1))

    def align(self, stretches: pa.Array) -> Stretches:
        """Align distinct stretches, each of which begins with a space."""
        texts = stretches.to_pylist()
        _, offsets, data = stretches.buffers()
        offsets = np.frombuffer(offsets, np.int32)[stretches.offset : stretches.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        a, stops_a = self.encode_a(texts)
        b, stops_b = flat(self.b.encode([t[1:] for t in texts], num_threads=1))
        fine = np.ones(len(texts), bool)
        for ids, stops, table_of in ((a, stops_a, self.bytes_a), (b, stops_b, self.bytes_b)):
            fine &= given_back(*joined(table_of[0], table_of[1], ids, stops), data, offsets)
        if not fine.all():
            (a, stops_a), (b, stops_b) = (
                (ids[np.repeat(fine, np.diff(stops))], np.r_[0, np.cumsum(np.diff(stops) * fine)]) for ids, stops in ((a, stops_a), (b, stops_b))
            )

        ends_a, ends_b = (np.cumsum(np.diff(ends, prepend=0)[x]) for x, (_, ends) in ((a, self.bytes_a), (b, self.bytes_b)))
        last_a, last_b = shared_ends(ends_a, ends_b)
        first_a, first_b = np.r_[0, last_a + 1][:-1], np.r_[0, last_b + 1][:-1]
        group_stops = np.searchsorted(last_a, stops_a)  # every stretch ends with a group
        pairs, times, group_of = self.links(a, b, first_a, last_a + 1 - first_a, first_b, last_b + 1 - first_b)

        parts = np.empty(len(a) + len(b), object)
        group_a, group_b = (np.repeat(np.arange(len(last_a)), last + 1 - first) for first, last in ((first_a, last_a), (first_b, last_b)))
        place_a, place_b = np.arange(len(a)) + first_b[group_a], np.arange(len(b)) + last_a[group_b] + 1
        parts[place_a], parts[place_b] = self.names[","][a], self.names[","][b]
        parts[place_a[last_a]], parts[place_b[last_b]] = self.names["|"][a[last_a]], self.names[";"][b[last_b]]
        parts, cuts = parts.tolist(), (stops_a + stops_b).tolist()
        return Stretches(
            fine,
            np.diff(stops_a),
            np.diff(stops_b),
            np.diff(group_stops),
            ["".join(parts[p:q]) for p, q in zip(cuts[:-1], cuts[1:], strict=True)],
            pairs,
            times,
            np.searchsorted(group_of, group_stops[1:]),
        )

    def links(self, a: np.ndarray, b: np.ndarray, first_a, n_a, first_b, n_b) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(pair code, times, group) of all links, by group.  Groups with very many links list each pair once."""
        small = n_a * n_b <= WIDE
        size = np.where(small, n_a * n_b, 0)
        group = np.repeat(np.arange(len(size)), size)
        k = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        pairs = (a[first_a[group] + k // n_b[group]] << B_BITS) + b[first_b[group] + k % n_b[group]]
        times = np.ones(len(pairs), np.int64)
        for g in np.flatnonzero(~small):
            x, n = np.unique(a[first_a[g] : first_a[g] + n_a[g]], return_counts=True)
            y, m = np.unique(b[first_b[g] : first_b[g] + n_b[g]], return_counts=True)
            at = np.searchsorted(group, g)
            many = np.full(len(x) * len(y), g)
            pairs, times = np.insert(pairs, at, np.add.outer(x << B_BITS, y).ravel()), np.insert(times, at, np.outer(n, m).ravel())
            group = np.insert(group, at, many)
        return pairs, times, group


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers end to end, and where each list begins (plus the total)."""
    return np.fromiter(chain.from_iterable(lists), np.int64), np.cumsum([0, *map(len, lists)])


def given_back(back: np.ndarray, stops: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether back[stops[i]:stops[i + 1]] equals data[offsets[i]:offsets[i + 1]], for each i."""
    size = np.diff(offsets)
    fine = np.diff(stops) == size
    at = np.flatnonzero(np.repeat(fine, size))
    shift = np.repeat((stops[:-1] - offsets[:-1] + offsets[0])[fine], size[fine])
    wrong = at[back[at + shift] != data[at + offsets[0]]] + offsets[0]
    fine[np.searchsorted(offsets, wrong, "right") - 1] = False
    return fine


@lru_cache(maxsize=1)
def aligner_of(byte_bpe: str, pieces: bytes) -> Aligner:
    """One aligner for all tasks that a Python worker runs."""
    return Aligner(byte_bpe, pieces)


class Run(NamedTuple):
    """Whole texts that were aligned together: their place in the batch, statistics, and links by text and pair."""

    row: int
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[str]
    text: np.ndarray
    pair: np.ndarray
    times: np.ndarray


def align_run(row: int, data: np.ndarray, offsets: np.ndarray, there: np.ndarray, aligner: Aligner) -> Run:
    """Align whole texts laid end to end, each after a space; ``there`` tells which are more than that space."""
    n = len(offsets) - 1
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (data[1:] == 32) & (data[:-1] > 32) & (data[:-1] < 127)
    cut[offsets[1:] - 1] = False  # a last space alone would be nothing to B, which adds one itself
    cut[offsets] = True
    start = np.flatnonzero(cut)
    text = np.searchsorted(offsets, start[:-1], "right") - 1
    buffers = [None, pa.py_buffer(start.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    coded = pa.Array.from_buffers(pa.string(), len(start) - 1, buffers).dictionary_encode()
    found, of = aligner.align(coded.dictionary), coded.indices.to_numpy()

    fine = there.copy()
    fine[text[~found.fine[of]]] = False
    of, text = of[fine[text]], text[fine[text]]
    n_a, n_b, n_groups = (np.bincount(text, x[of], n).astype(np.int64) for x in (found.n_a, found.n_b, found.n_groups))
    stops = np.searchsorted(text, np.arange(n + 1)).tolist()
    names = [*map(found.groups.__getitem__, of.tolist())]
    groups = ["".join(names[p:q])[:-1] for p, q in zip(stops[:-1], stops[1:], strict=True)]

    same, often = np.unique(text * len(found.fine) + of, return_counts=True)
    text, of = np.divmod(same, len(found.fine))
    begin = np.r_[0, found.link_ends][of]
    size = found.link_ends[of] - begin
    link = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
    key = (np.repeat(text, size) << (2 * B_BITS)) + found.pairs[link]
    order = np.argsort(key)
    key, times = key[order], (np.repeat(often, size) * found.times[link])[order]
    at = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][: len(key)])
    text, pair = key[at] >> (2 * B_BITS), key[at] & ((1 << (2 * B_BITS)) - 1)
    return Run(row, n_a, n_b, n_groups, groups, text, pair, np.add.reduceat(times, at) if len(at) else times)


def aligned_runs(texts: pa.Array, aligner: Aligner) -> Iterator[Run]:
    """Align every text with a space before it.  A null or empty text has no tokens."""
    there = pc.fill_null(pc.greater(pc.binary_length(texts), 0), False).to_numpy(zero_copy_only=False)
    nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    spaced = pc.binary_join_element_wise(nothing, texts.cast(pa.large_string()).fill_null(""), space)
    for row, data, offsets in text_runs(spaced, RUN):
        # a call of its own, so that the arrays of one run are gone before the next
        yield align_run(row, data, offsets, there[row : row + len(offsets) - 1], aligner)


def read_tokenizers(spark: SparkSession, folder: str | None = None):
    """A broadcast of both tokenizer files; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_BPE), encoding="utf-8") as a, open(os.path.join(folder, PIECES), "rb") as b:
        return spark.sparkContext.broadcast((a.read(), b.read()))


def align_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None) -> DataFrame:
    """(id_col, n_a, n_b, n_groups, n_links, groups, pairs, times) for every row.

    ``groups`` lists the token ids of all groups as ``a1,a2|b1;a3|b2,b3``.  ``pairs`` holds a code for each distinct
    pair of linked tokens, ``times`` how often it is linked.  A text that is null or empty, or that one of the
    tokenizers doesn't give back byte for byte, has no tokens.  Ids may repeat or be null; other columns are ignored.
    """
    files = read_tokenizers(docs.sparkSession, folder)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of(*files.value)
        for batch in batches:
            for run in aligned_runs(batch.column(1), aligner):
                n = len(run.n_a)
                stops = pa.array(np.searchsorted(run.text, np.arange(n + 1)).astype(np.int32))
                yield pa.record_batch(
                    {
                        id_col: batch.column(0).slice(run.row, n),
                        "n_a": run.n_a,
                        "n_b": run.n_b,
                        "n_groups": run.n_groups,
                        "n_links": np.diff(np.r_[0, np.cumsum(run.times)][stops]),
                        "groups": pa.array(run.groups, pa.string()),
                        "pairs": pa.ListArray.from_arrays(stops, pa.array(run.pair)),
                        "times": pa.ListArray.from_arrays(stops, pa.array(run.times)),
                    }
                )

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    counts = "n_a long, n_b long, n_groups long, n_links long"
    return texts.mapInArrow(describe, f"`{id_col}` long, {counts}, groups string, pairs array<long>, times array<long>")


def with_link_counts(aligned: DataFrame, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` instead of ``pairs`` and ``times``.

    A pair's count is the number of rows that have it.  ``count_sum`` adds it up over all links of a row;
    ``n_best`` counts the links whose count no other partner of their A token exceeds.  Up to ``most_pairs``
    distinct pairs are broadcast; more are joined by a shuffle.
    """
    spark = aligned.sparkSession
    aligned = stored(spark, aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned-texts")
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counts = stored(spark, counts, "token-pairs")
    a = F.shiftright("pair", B_BITS)
    most = counts.groupBy(a.alias("a")).agg(F.max("n").alias("most"))
    known = counts.withColumn("a", a).join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    known = stored(spark, known, "token-pair-counts")
    if known.count() <= most_pairs:
        known = F.broadcast(known)
    links = aligned.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select("_row", "l.times", F.col("l.pairs").alias("pair"))
    sums = links.join(known, "pair").groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")
    )
    return aligned.drop("pairs", "times").join(sums, "_row", "left").fillna(0, ["n_best", "count_sum"]).drop("_row")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies meet in each document, with a checksum of their groups."""
    aligned = align_tokens(table(spark, data_dir, "documents"))
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))
    found = with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
