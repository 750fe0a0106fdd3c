"""Phrases whose words occur together more often than chance would have it.

Counting every run of two to five words would shuffle more data than the texts
themselves, and nearly all runs are rare.  So the work is split in two:

1. Every task summarises its runs of words with Misra-Gries counters, one
   summary for each hash partition.  Summaries merge, and as each holds more
   counters than the partition's mass divided by the threshold, every frequent
   run survives.  Words come first, then pairs of surviving words, then longer
   runs of surviving pairs.
2. A second reading counts the survivors exactly, by their text.

Scores come from these counts with joins, in decimals, so no product is rounded.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centrum.llm.byte_text import BASE, FOLDED_CODES, PrefixHashes, mix, text_runs
from centrum.llm.components import stored
from centrum.sources.tables import table

LONGEST = 5
THRESHOLD = 100
COVERED_PERCENT = 100
TOP = 2000
ROUNDS = ((1,), (2,), (3, 4, 5))
PART_MASS = 1 << 22
FLUSH = 1 << 22
NAMES = 1 << 19
FILTER_BITS = 27
ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
OUTSIDE_WORDS = ENDS_PIECE | np.isin(np.arange(256), list(b" \t"))


class Words(NamedTuple):
    """The words of a run of texts, in order."""

    code: np.ndarray  # hash of the folded word and its text's language
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray  # number of the piece that holds the word
    text: np.ndarray  # row of its text


def words_of(data: np.ndarray, offsets: np.ndarray, langs: np.ndarray, hashes: PrefixHashes) -> Words:
    """Words of texts laid end to end; ``langs`` holds a code for each text's language."""
    solid = np.r_[False, ~OUTSIDE_WORDS[data], False]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(solid[1:-1] & (~solid[:-2] | edge[:-1]))
    end = np.flatnonzero(solid[1:-1] & (~solid[2:] | edge[1:])) + 1
    text = np.searchsorted(offsets, start, "right") - 1
    code = mix(hashes.load(data, FOLDED_CODES).of(start, end) + (end - start).astype(np.uint64)) ^ langs[text]
    return Words(code, start, end, np.cumsum(ENDS_PIECE[data])[start] + text, text)


def longer(words: Words, at: np.ndarray, codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(first words, hashes) of runs of ``size`` words, from those one word shorter; runs end with their piece."""
    last = at + size - 1
    keep = last < len(words.code)
    keep[keep] = words.piece[at[keep]] == words.piece[last[keep]]
    return at[keep], mix(codes[keep] * np.uint64(BASE) + words.code[last[keep]])


def possible_runs(words: Words, sizes: tuple[int, ...], known: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of all runs of these neighbouring sizes that can be frequent.

    ``known`` holds the frequent runs of all smaller sizes: every part of the next
    smaller size must be among them.
    """
    part = min(sizes) - 1
    at, codes = np.arange(len(words.code)), mix(words.code)
    for size in range(2, part + 1):
        at, codes = longer(words, at, codes, size)
    frequent = np.ones(len(words.code), bool)
    if part:
        keep = among(known, codes)
        at, codes = at[keep], codes[keep]
        frequent = np.zeros(len(words.code), bool)
        frequent[at] = True
    for size in sizes:
        if size > 1:
            at, codes = longer(words, at, codes, size)
            keep = frequent[at + size - part]
            at, codes = at[keep], codes[keep]
        yield codes


def among(known: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether each code is in the filter: true for all codes put there, and for few others."""
    spot = codes >> np.uint64(64 - FILTER_BITS)
    return (known[spot >> np.uint64(3)] >> (spot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def lost_counts(counts: np.ndarray, capacity: int) -> int:
    """What to subtract from all counters so that at most ``capacity`` stay above zero."""
    return 0 if len(counts) <= capacity else int(np.partition(counts, -capacity - 1)[-capacity - 1])


def frequent_runs(texts: DataFrame, sizes: tuple[int, ...], known, mass: int, threshold: int) -> DataFrame:
    """(code): hashes of all runs of these sizes that occur ``threshold`` times, and a few of rarer ones.

    Each hash partition gets more counters than twice its share of ``mass``, the most runs there can be, divided by
    the threshold.  Every count lost is lost by that many runs at once, so no run can lose ``threshold`` counts.
    Leading bits of a hash name its partition, and only the next 32 travel: runs that these don't tell apart count together.
    """
    bits = max(1, (mass // PART_MASS).bit_length())
    capacity = 2 * mass // (threshold << bits) + 1
    rest = np.uint64(32 - bits)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held = PrefixHashes(), []

        def summary() -> pa.RecordBatch:
            codes, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            part = codes >> np.uint64(64 - bits)
            short = (codes >> rest).astype("<u4")
            rows = []
            cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            for a, b in zip(cuts, np.r_[cuts[1:], len(codes)], strict=True):
                lost = lost_counts(counts[a:b], capacity)
                keep = counts[a:b] > lost
                left = (counts[a:b][keep] - lost).astype("<i4")
                rows.append((int(part[a]), lost, short[a:b][keep].tobytes(), left.tobytes()))
            return pa.record_batch(dict(zip(("part", "lost", "codes", "counts"), map(list, zip(*rows, strict=True)), strict=True)))

        for batch in batches:
            langs = batch.column(1).to_numpy().view(np.uint64)
            for row, data, offsets in text_runs(batch.column(2)):
                words = words_of(data, offsets, langs[row : row + len(offsets) - 1], hashes)
                held.extend(possible_runs(words, sizes, known.value))
                if sum(map(len, held)) > FLUSH:
                    yield summary()
        if sum(map(len, held)):
            yield summary()

    def merge(f: pd.DataFrame) -> pd.DataFrame:
        codes = np.frombuffer(b"".join(f["codes"]), "<u4")
        counts = np.frombuffer(b"".join(f["counts"]), "<i4").astype(np.int64)
        lost = int(f["lost"].sum())
        if lost >= threshold:
            raise ArithmeticError("hashes fell so unevenly that a frequent run may be lost; run again with another BASE")
        codes, of = np.unique(codes, return_inverse=True)
        total = np.bincount(of, counts, len(codes))
        found = codes[total + lost >= threshold].astype(np.uint64) << rest
        return pd.DataFrame({"code": (found | np.uint64(int(f["part"].iat[0]) << (64 - bits))).view(np.int64)})

    summaries = texts.mapInArrow(summarise, "part long, lost long, codes binary, counts binary")
    return summaries.groupBy("part").applyInPandas(merge, "code long")


def add_to_filter(known: np.ndarray, codes: DataFrame) -> np.ndarray:
    """The filter with further codes.  Only its bits come to the driver: 16 MB, however many codes there are."""
    spot = F.shiftrightunsigned("code", 64 - FILTER_BITS)
    bits = codes.select(F.floor(spot / 32768).alias("part"), (spot % 32768).alias("spot"))
    out = known.copy()
    for part, some in bits.groupBy("part").agg(F.bitmap_construct_agg("spot")).collect():
        out[part * 4096 : (part + 1) * 4096] |= np.frombuffer(some, np.uint8)
    return out


def count_phrases(texts: DataFrame, known, longest: int, mass: int, threshold: int) -> DataFrame:
    """(lang, phrase, size, n): exact counts of the frequent runs of words in the filter.

    The empty phrase occurs once for each word and is always there.  Counts travel as packed arrays, one row for each
    task, language and hash partition, so a phrase known to all tasks costs no row in each.
    """
    parts = 1 + mass // PART_MASS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = PrefixHashes()
        names: dict[int, tuple[str, bytes]] = {}
        seen: list[tuple[np.ndarray, np.ndarray]] = []

        def counted() -> pa.RecordBatch:
            codes, of = np.unique(np.concatenate([c for c, _ in seen]), return_inverse=True)
            n = np.bincount(of, np.concatenate([n for _, n in seen]), len(codes)).astype("<i8")
            part = ((codes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            rows: dict[tuple[str, int], list[int]] = defaultdict(list)
            for i, (code, p) in enumerate(zip(codes.tolist(), part.tolist(), strict=True)):
                rows[names[code][0], p].append(i)
            packed = [(*key, codes[i].tobytes(), n[i].tobytes(), b"\n".join(names[c][1] for c in codes[i].tolist())) for key, i in rows.items()]
            seen.clear()
            names.clear()
            return pa.record_batch(dict(zip(("lang", "part", "codes", "counts", "phrases"), map(list, zip(*packed, strict=True)), strict=True)))

        for batch in batches:
            lang, langs = batch.column(0), batch.column(1).to_numpy().view(np.uint64)
            for row, data, offsets in text_runs(batch.column(2)):
                own = langs[row : row + len(offsets) - 1]
                words = words_of(data, offsets, own, hashes)
                codes, first, of = np.unique(own, return_index=True, return_inverse=True)
                seen.append((codes, np.bincount(of[words.text], minlength=len(codes))))
                names.update((c, (lang[row + i].as_py(), b"")) for c, i in zip(codes.tolist(), first.tolist(), strict=True))
                at, codes = np.arange(len(words.code)), mix(words.code)
                for size in range(1, longest + 1):
                    if size > 1:
                        at, codes = longer(words, at, codes, size)
                    keep = among(known.value, codes)
                    at, codes = at[keep], codes[keep]
                    distinct, first, n = np.unique(codes, return_index=True, return_counts=True)
                    seen.append((distinct, n))
                    for code, i in zip(distinct.tolist(), at[first].tolist(), strict=True):
                        if code not in names:
                            phrase = data[words.start[i] : words.end[i + size - 1]].tobytes().lower().split()
                            names[code] = lang[row + int(words.text[i])].as_py(), b" ".join(phrase)
                if len(names) > NAMES or len(seen) > 1 << 12:
                    yield counted()
        if seen:
            yield counted()

    def merge(f: pd.DataFrame) -> pd.DataFrame:
        codes = np.frombuffer(b"".join(f["codes"]), np.uint64)
        codes, first, of = np.unique(codes, return_index=True, return_inverse=True)
        n = np.bincount(of, np.frombuffer(b"".join(f["counts"]), "<i8"), len(codes)).astype(np.int64)
        phrases = b"\n".join(f["phrases"])
        ends = np.r_[-1, np.flatnonzero(np.frombuffer(phrases, np.uint8) == 10), len(phrases)]
        rows = [(phrases[ends[i] + 1 : ends[i + 1]].decode(), c) for i, c in zip(first, n, strict=True) if c >= threshold or ends[i] + 1 == ends[i + 1]]
        out = pd.DataFrame(rows, columns=["phrase", "n"])
        return out.assign(lang=f["lang"].iat[0], size=[p.count(" ") + 1 if p else 0 for p in out["phrase"]])

    packed = texts.mapInArrow(count, "lang string, part long, codes binary, counts binary, phrases binary")
    merged = packed.groupBy("lang", "part").applyInPandas(merge, "phrase string, n long, lang string, size int")
    return merged.select("lang", "phrase", "size", "n")


def chance_score(a: Column, n: Column, first: Column, rest: Column) -> Column:
    """floor(1000 * a * n / (first * rest)), exactly."""
    a, n, first, rest = (c.cast("decimal(38,0)") for c in (a, n, first, rest))
    return F.call_function("div", F.lit(1000).cast("decimal(38,0)") * a * n, first * rest)


def rank_phrases(counts: DataFrame, covered_percent: int = COVERED_PERCENT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language, from counts as :func:`count_phrases` gives them.

    ``counts`` must hold all parts of its phrases.  The weakest cut of a phrase in two decides its score.
    A phrase goes if a longer one around it occurs at least ``covered_percent`` percent as often.
    """
    words = counts.where("size = 0").select("lang", F.col("n").alias("words"))
    known = counts.where("size > 0")
    part = lambda name, n: known.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    phrases = known.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).select(
        "lang",
        "phrase",
        "a",
        "k",
        F.array_join(F.expr("slice(w, 1, k)"), " ").alias("first"),
        F.array_join(F.expr("slice(w, k + 1, size)"), " ").alias("rest"),
    )
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(words, "lang")
    score = chance_score(F.col("a"), F.col("words"), F.col("l"), F.col("r"))
    weakest = cuts.groupBy("lang", "phrase", "a", F.col("words").alias("n")).agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = "flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), i -> array_join(slice(w, i, m), ' '))))"
    around = phrases.where("size > 2").select("lang", F.explode(F.expr(inner)).alias("phrase"), "a")
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    left = weakest.join(around, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {covered_percent} * a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def find_collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    threshold: int = THRESHOLD,
    covered_percent: int = COVERED_PERCENT,
    top: int = TOP,
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the phrases of two to five words that most exceed chance, for each language.

    Words are split at blanks and tabs, A-Z folded; phrases don't cross punctuation
    or line ends.  A phrase occurs ``a`` >= ``threshold`` times, its two parts
    ``l`` and ``r`` times, among ``n`` words.  Equal scores are ordered by ``a``,
    then by the phrase's bytes.  A null language counts as ``und``, a null text as empty.  Repeated rows
    count each time.  Other columns are ignored.
    """
    spark = docs.sparkSession
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("code"), F.col(text_col).cast("string").alias("text"))
    most = int(texts.agg(F.sum(F.floor(F.octet_length("text") / 2) + 1)).first()[0] or 0)
    known = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for sizes in ROUNDS:
        known = add_to_filter(known, frequent_runs(texts, sizes, spark.sparkContext.broadcast(known), most * len(sizes), threshold))
    counts = count_phrases(texts, spark.sparkContext.broadcast(known), LONGEST, most * LONGEST, threshold)
    counts = stored(spark, counts, "phrase-counts")
    return rank_phrases(counts, covered_percent, top)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return find_collocations(table(spark, data_dir, "documents"))
