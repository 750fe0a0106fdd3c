"""Packing documents into training sequences: dominance reduction, then best fit.

How well pieces can be packed depends only on how many there are of each
length, at most ``size`` numbers however large the corpus.  The driver plans
with these counts alone.

1. Reduction: a piece and the few others that fill its sequence at least as
   well as any other choice could are fixed together for good, which can't
   cost a sequence.
2. Best fit: the rest goes, longest first, into the fullest sequence with room.

The plan says which lengths share a sequence and how often.  Pieces take
their places by their number among the pieces of their length, counted on
the cluster.
"""

from __future__ import annotations

import bisect
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centrum.llm.bpe import Encoder, Vocabulary, read_vocabulary, text_parts
from centrum.llm.components import stored
from centrum.sources.tables import table

SIZE = 4096
END = 1


def cut_pieces(docs: DataFrame, size: int, folder: str | None, id_col: str, text_col: str) -> DataFrame:
    """(id_col, piece, start, length, ids_crc32): every text's ids and an end mark, cut only where longer than ``size``."""
    source = read_vocabulary(docs.sparkSession, folder)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(source.value))
        for keys, texts in text_parts(batches):
            ids, ends = encoder.encode(texts)
            out: list[tuple[int, ...]] = []
            for i, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
                whole = np.append(ids[a:b], END).astype("<u4")
                for piece, start in enumerate(range(0, len(whole), size)):
                    part = whole[start : start + size]
                    out.append((i, piece, start, len(part), zlib.crc32(part)))
            row, *rest = np.array(out, np.int64).reshape(-1, 5).T
            yield pa.record_batch([keys.take(pa.array(row)), *map(pa.array, rest)], ["id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(cut, "id long, piece long, start long, length long, ids_crc32 long")


def dominant_sets(counts: Counter[int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Remove from ``counts`` all sets of up to three lengths that dominate every other way to fill a sequence.

    With a piece of length x and room r = size - x, a set is fixed if each
    other choice can be exchanged for it piece by piece:

    * one piece of length r fills the room;
    * nothing fits: x stays alone;
    * no two pieces fit: the longest that fits;
    * no three fit: the longest that fits, if no two together are longer;
      or two that fill the room, if no two others fit whose longest
      exceeds the smaller of them.

    Returns (how many sequences, their lengths).
    """
    fixed = []

    def fix(n: int, *lengths: int) -> None:
        fixed.append((n, lengths))
        for length, k in Counter(lengths).items():
            counts[length] -= n * k
            if not counts[length]:
                del counts[length]

    for x in sorted(counts, reverse=True):
        if counts[size - x] and (n := counts[x] // 2 if 2 * x == size else min(counts[x], counts[size - x])):
            fix(n, x, size - x)
    lengths = sorted(+counts)
    while lengths:
        x = lengths[-1]
        if not counts[x]:
            lengths.pop()
            continue
        room = size - x
        small = []  # the three shortest other pieces
        for y in lengths:
            small += [y] * min(3, counts[y] - (y == x))
            if len(small) >= 3:
                break
        if not small or small[0] > room:
            fix(counts[x] if x + x > size else 1, x)
            continue
        fitting = [y for y in lengths[: bisect.bisect_right(lengths, room)] if counts[y] - (y == x) > 0]
        longest = fitting[-1]
        if sum(small[:2]) > room or len(small) < 2:
            fix(1 if longest == x else min(counts[x], counts[longest]), x, longest)
            continue
        if len(small) > 2 and sum(small) <= room:
            break  # sequences can hold four or more pieces: left to best fit
        best = (0, 0, 0)
        for y in fitting:
            k = bisect.bisect_right(fitting, min(room - y, y)) - 1
            if k >= 0 and fitting[k] == y and counts[y] - (y == x) < 2:
                k -= 1
            if k >= 0:
                best = max(best, (y + fitting[k], y, fitting[k]))
        total, y, z = best
        above = fitting[bisect.bisect_right(fitting, z) :]
        if longest >= total:
            fix(1, x, longest)
        elif total == room and y == longest and (not above or above[0] + above[min(1, len(above) - 1)] > room):
            fix(1, x, y, z)
        else:
            break
    return fixed


def best_fit(counts: Counter[int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Pack all lengths, longest first, each into the fullest sequence with room; equal sequences are handled together."""
    rooms: list[int] = []
    open_: dict[int, list[tuple[int, tuple[int, ...]]]] = {}

    def put(n: int, room: int, held: tuple[int, ...]) -> None:
        if n:
            if room not in open_:
                bisect.insort(rooms, room)
                open_[room] = []
            open_[room].append((n, held))

    for length in sorted(+counts, reverse=True):
        left = counts[length]
        while left:
            k = bisect.bisect_left(rooms, length)
            if k == len(rooms):
                each = size // length
                put(left // each, size - each * length, (length,) * each)
                put(int(left % each > 0), size - left % each * length, (length,) * (left % each))
                break
            room = rooms[k]
            n, held = open_[room].pop()
            if not open_[room]:
                del open_[room], rooms[k]
            each = min(room // length, left)
            full = min(n, left // each)
            put(full, room - each * length, held + (length,) * each)
            put(n - full, room, held)
            left -= full * each
    return [group for room in rooms for group in open_[room]]


def plan_places(counts: Counter[int], size: int) -> pd.DataFrame:
    """Runs of places: the pieces of a length numbered from ``number`` on sit ``each`` to a sequence from ``sequence`` on, at ``offset``."""
    counts = Counter(counts)
    groups = dominant_sets(counts, size) + best_fit(counts, size)
    used: Counter[int] = Counter()
    rows, sequence = [], 0
    for n, held in groups:
        offset = 0
        for length, each in sorted(Counter(held).items(), reverse=True):
            rows.append((length, used[length], each, sequence, offset))
            used[length] += n * each
            offset += length * each
        sequence += n
    places = pd.DataFrame(rows, columns=["length", "number", "each", "sequence", "offset"], dtype=np.int64)
    return places.sort_values(["length", "number"], ignore_index=True)


def pack(
    docs: DataFrame, size: int = SIZE, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id_col, piece, start, length, ids_crc32, sequence_id, offset): a place for every piece of every text.

    A text is its token ids and an end mark; a null or empty text is the end
    mark alone.  Only texts longer than ``size`` are cut.  Sequences have no
    gaps.  Ids may repeat or be null: each row is packed.  Other columns are
    ignored.
    """
    spark = docs.sparkSession
    pieces = cut_pieces(docs, size, folder, id_col, text_col)
    pieces = stored(spark, pieces.withColumn("task", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()), "pieces")
    here = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    here = stored(spark, here, "piece-counts")
    counts = Counter({r["length"]: r["n"] for r in here.groupBy("length").agg(F.sum("n").alias("n")).collect()})
    places = spark.sparkContext.broadcast(plan_places(counts, size))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    here = here.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    among = Window.partitionBy("length", "task").orderBy("row")
    numbered = pieces.withColumn("number", F.row_number().over(among) - 1).join(here, ["length", "task"])

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs = places.value
        first = {k: (int(v.index[0]), v["number"].to_numpy()) for k, v in runs.groupby("length")}
        for f in frames:
            number, length = (f["number"] + f["before"]).to_numpy(), f["length"].to_numpy()
            at = np.empty(len(f), np.int64)
            order = np.argsort(length, kind="stable")
            for some in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(f) else ():
                begin, starts = first[int(length[some[0]])]
                at[some] = begin + np.searchsorted(starts, number[some], "right") - 1
            run = runs.iloc[at]
            k = number - run["number"].to_numpy()
            each = run["each"].to_numpy()
            f["sequence_id"] = run["sequence"].to_numpy() + k // each
            f["offset"] = run["offset"].to_numpy() + k % each * length
            yield f[["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]]

    schema = "id long, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return numbered.drop("task", "row").mapInPandas(place, schema).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 4096 tokens."""
    return pack(table(spark, data_dir, "documents"))
