"""Exact removal of long repeated byte strings with a sparse suffix array.

Every window of ``length`` bytes is represented by one anchor inside it: the
start of its least-hashed substring of a third of that length.  Equal windows have
equal anchors at equal places, so only anchors (for 400 bytes, about one in 140) are
shuffled, never positions.

1. Neighbouring windows with one anchor form a stretch.  A stretch whose
   bytes occur elsewhere with the same anchor is repeated as a whole.
2. Where stretches share an anchor string but differ further out, one of
   each kind brings its bytes.  Their suffixes, from the anchor on, are sorted by
   mergesort.  Two suffixes are compared by prefix polynomial hashes: a binary
   search finds how far they agree, and the next byte decides.  The common
   lengths of neighbours, together with hashes to the left of the anchor,
   tell which windows are repeated.  Matches are then verified byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from centrum.llm.byte_text import RUN_BYTES, PrefixHashes, least_in_windows, mix, text_runs
from centrum.llm.components import maybe_among, one_row_per_id, stored
from centrum.sources.tables import table

LENGTH = 400
PASSAGE = 250  # bytes that a passage of 50 words has at least
PLACE = np.uint64((1 << 21) - 1)


def stretches(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    """(id, anchor_hash, bytes_hash, at, first, last): stretches of window starts first..last with one anchor, at ``at``."""
    reach = length - anchor + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = PrefixHashes()
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, whole, offsets in text_runs(batch.column(1)):
                for begin in range(0, max(1, len(whole) - length + 1), RUN_BYTES):
                    data = whole[begin : begin + RUN_BYTES + length - 1]
                    n = len(data) - length + 1
                    if n < 1:
                        continue
                    hashes.load(data)
                    at = np.arange(len(data) - anchor + 1)
                    grams = mix(hashes.of(at, at + anchor))
                    best = least_in_windows((grams & ~PLACE) | at.astype(np.uint64), reach) & PLACE
                    text = np.searchsorted(offsets, np.arange(begin, begin + n), "right") - 1
                    inside = np.arange(begin, begin + n) + length <= offsets[text + 1]
                    new = np.r_[True, (best[1:] != best[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])]
                    first = np.flatnonzero(new)
                    last = np.r_[first[1:] - 1, n - 1]
                    first, last = first[inside[first]], last[inside[first]]
                    where = best[first].astype(np.int64)
                    shape = ((where - first) * length + last - first).astype(np.uint64)
                    full = mix(mix(hashes.of(first, last + length)) + shape)
                    shift = begin - offsets[text[first]]
                    yield pa.record_batch(
                        {
                            "id": ids[row + text[first]],
                            "anchor_hash": grams[where].view(np.int64),
                            "bytes_hash": full.view(np.int64),
                            "at": (where + shift).astype(np.int64),
                            "first": (first + shift).astype(np.int64),
                            "last": (last + shift).astype(np.int64),
                        }
                    )

    return texts.mapInArrow(find, "id long, anchor_hash long, bytes_hash long, at long, first long, last long")


class SuffixOrder:
    """Suffixes of packed byte contexts, compared by prefix hashes."""

    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        self.data, self.start, self.end = data, start, end
        self.hashes = PrefixHashes().load(data)

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many bytes suffixes i and j have in common, by binary search over their prefix hashes."""
        a, b = self.start[i], self.start[j]
        low, high = np.zeros_like(a), np.minimum(self.end[i] - a, self.end[j] - b)
        while np.any(low < high):
            middle = (low + high + 1) >> 1
            same = self.hashes.of(a, a + middle) == self.hashes.of(b, b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def less(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether suffix i sorts before suffix j; a suffix sorts after its own prefixes."""
        n = self.common(i, j)
        a, b = self.start[i] + n, self.start[j] + n
        over = (a >= self.end[i]) | (b >= self.end[j])
        last = len(self.data) - 1
        return np.where(over, (a >= self.end[i]) & (b < self.end[j]), self.data[np.minimum(a, last)] < self.data[np.minimum(b, last)])

    def sort(self, group: np.ndarray) -> np.ndarray:
        """Order by group, then suffix: mergesort, merging all pairs of runs of a width at once.

        ``group`` is ascending.  An element's place after a merge is its own
        rank plus its rank in the other run, which a binary search finds.
        """
        n = len(group)
        order, place = np.arange(n), np.arange(n)
        begin = np.searchsorted(group, group, "left")
        end = np.searchsorted(group, group, "right")
        width = 1
        while width < (end - begin).max(initial=0):
            active = np.flatnonzero(end - begin > width)
            run = (active - begin[active]) // width
            other = begin[active] + (run ^ 1) * width
            low = np.minimum(other, end[active])
            high = np.minimum(other + width, end[active])
            base, second = low.copy(), run % 2 == 1
            while np.any(open_ := low < high):
                k = np.flatnonzero(open_)
                middle = (low[k] + high[k]) >> 1
                mine, theirs = order[active[k]], order[middle]
                late = second[k]
                before = self.less(np.where(late, mine, theirs), np.where(late, theirs, mine))
                before = np.where(late, ~before, before)  # equal suffixes keep the first run ahead
                low[k] = np.where(before, middle + 1, low[k])
                high[k] = np.where(before, high[k], middle)
            own = active - begin[active] - run * width
            place[active] = begin[active] + (run >> 1) * 2 * width + own + low - base
            merged = order.copy()
            merged[place[active]] = order[active]
            order, width = merged, width * 2
        return order


def repeated_windows(f: pd.DataFrame, length: int, anchor: int) -> pd.DataFrame:
    """Repeated window starts (id, first, last) among contexts that share anchor strings.

    ``f`` has one row per stretch: id, anchor_hash, at, first, last and its bytes
    from first to last + length.
    """
    f = f.sort_values(["anchor_hash", "id", "at"], kind="stable")
    sizes = f["context"].map(len).to_numpy(np.int64)
    begin = np.r_[0, np.cumsum(sizes)[:-1]].astype(np.int64)
    data = np.frombuffer(b"".join(f["context"]), np.uint8)
    at, first, last = (f[c].to_numpy(np.int64) for c in ("at", "first", "last"))
    suffixes = SuffixOrder(data, begin + at - first, begin + sizes)
    group = np.unique(f["anchor_hash"].to_numpy(), return_inverse=True)[1]
    order = suffixes.sort(group)
    common = np.r_[0, suffixes.common(order[:-1], order[1:])]
    common[1:][group[order[1:]] != group[order[:-1]]] = 0
    start, most, least = suffixes.start[order], (at - first)[order], (at - last)[order]
    found = np.zeros((len(order), length - anchor + 1), bool)
    wrong = np.zeros(0, np.int64)
    window = np.arange(length)
    for back in range(length - anchor + 1):
        alike = np.cumsum(common < length - back)
        has = np.flatnonzero((most >= back) & (least <= back))
        key = mix(suffixes.hashes.of(start[has] - back, start[has])) + alike[has].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        by = np.argsort(key, kind="stable")
        same = np.flatnonzero(key[by[1:]] == key[by[:-1]])
        x, y = has[by[same]], has[by[same + 1]]
        new = ~(found[x, back - 1] & found[y, back - 1]) if back else np.ones(len(x), bool)
        for some in np.array_split(np.flatnonzero(new | (back % 64 == 0)), 1 + len(x) // 2000):
            equal = data[(start[x[some]] - back)[:, None] + window] == data[(start[y[some]] - back)[:, None] + window]
            wrong = np.r_[wrong, some[~equal.all(axis=1)]]
        if len(wrong):
            raise ArithmeticError("two different strings have one 64-bit hash; run again with another BASE")
        found[x, back] = found[y, back] = True
    edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, low = np.nonzero(edge == 1)
    high = np.nonzero(edge == -1)[1] - 1
    place, ids = at[order][row], f["id"].to_numpy()[order][row]
    return pd.DataFrame({"id": ids, "first": place - high, "last": place - low})


def repeated_stretches(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(id, first, last): every byte offset first..last of a text (id, text) starts a string of ``length`` bytes that occurs again."""
    spark = texts.sparkSession
    anchor = length * 8 // 25
    found = stored(spark, stretches(texts, length, anchor), "stretches")
    shared = found.groupBy("anchor_hash").agg(
        F.count("*").alias("n"), (F.min("bytes_hash") != F.max("bytes_hash")).alias("mixed")
    )
    found = stored(spark, found.join(shared.where("n > 1"), "anchor_hash").drop("n"), "shared-stretches")
    kinds = found.where("mixed").groupBy("anchor_hash", "bytes_hash").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "at", "first", "last")).alias("r")
    )
    kinds = stored(spark, kinds, "kinds-of-stretches")
    whole = found.where("mixed").join(kinds.where("n > 1").select("anchor_hash", "bytes_hash"), ["anchor_hash", "bytes_hash"])
    whole = found.where("not mixed").select("id", "first", "last").unionAll(whole.select("id", "first", "last"))

    wanted = kinds.groupBy("r.id").agg(F.collect_list(F.struct("anchor_hash", "r.at", "r.first", "r.last")).alias("cuts"))
    some = maybe_among(texts, wanted.select("id")).where("maybe")
    cut = some.join(wanted, "id").select("id", F.encode("text", "UTF-8").alias("bytes"), F.explode("cuts").alias("c"))
    cut = cut.select("id", "c.*", F.expr(f"substring(bytes, int(c.first) + 1, int(c.last - c.first) + {length})").alias("context"))
    slices = max(1, kinds.count() >> 13)
    part = cut.groupBy(F.pmod(F.xxhash64("anchor_hash"), F.lit(slices)).alias("slice")).applyInPandas(
        lambda f: repeated_windows(f, length, anchor), "id long, first long, last long"
    )
    return whole.unionAll(part)


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """(id_col, n_bytes, n_removed, n_spans, kept): texts without the bytes of repeated strings.

    A byte goes if some string of ``length`` bytes that covers it also starts
    elsewhere, in the same text or another; every occurrence goes, the first
    one too.  ``kept`` holds the remaining bytes, which can end within a
    character.  ``n_spans`` counts the removed runs.  A null text is empty.
    Ids must be unique and not null; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    spans = repeated_stretches(texts.where(F.octet_length("text") >= length), length)
    spans = spans.groupBy("id").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))
    spans = stored(docs.sparkSession, spans, "repeated-spans")
    marked = maybe_among(texts, spans.select("id"))
    untouched = marked.where("not maybe").select("id", "text", *(F.lit(None).cast("array<long>").alias(c) for c in ("first", "last")))
    touched = marked.where("maybe").join(spans, "id", "left").select("id", "text", "first", "last")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            firsts, lasts = batch.column(2), batch.column(3)
            for _, run, offsets in text_runs(batch.column(1)):
                for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                    data, first = run[a:b], firsts[len(out)]
                    if not first.is_valid:
                        out.append((len(data), 0, 0, data.tobytes()))
                        continue
                    change = np.zeros(len(data) + 1, np.int64)
                    np.add.at(change, first.values.to_numpy(), 1)
                    np.add.at(change, lasts[len(out)].values.to_numpy() + length, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                    out.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            size, removed, spans, kept = zip(*out, strict=True) if out else ((), (), (), ())
            yield pa.record_batch(
                {
                    id_col: batch.column(0),
                    "n_bytes": pa.array(size, pa.int64()),
                    "n_removed": pa.array(removed, pa.int64()),
                    "n_spans": pa.array(spans, pa.int64()),
                    "kept": pa.array(kept, pa.binary()),
                }
            )

    schema = f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept binary"
    return untouched.unionAll(touched).mapInArrow(cut, schema)


def repeated_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when strings of 400 bytes that occur twice are removed, and a checksum of the rest."""
    cut = cut_repeats(table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeats(docs: DataFrame, length: int = PASSAGE) -> DataFrame:
    """``docs`` with strings of ``length`` bytes that occur twice cut from ``text``, and ``n_chars`` counted anew.

    Characters of which only some bytes remain go too.  Every row stays; a
    null text stays null.  Rows that repeat a doc_id should hold the same
    text and count as one.
    """
    cut = cut_repeats(one_row_per_id(docs.where("doc_id is not null")), length=length).where("n_removed > 0").select("doc_id", "kept")
    return (
        docs.join(cut, "doc_id", "left")
        .withColumn("text", F.when(F.col("kept").isNull(), F.col("text")).otherwise(whole_characters(F.col("kept"))))
        .withColumn("n_chars", F.when(F.col("kept").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))
        .select(*docs.columns)
    )


@F.pandas_udf(StringType())
def whole_characters(kept: pd.Series) -> pd.Series:
    """Bytes as text, without characters that were cut."""
    return kept.map(lambda b: None if b is None else b.decode("utf-8", "ignore"))
