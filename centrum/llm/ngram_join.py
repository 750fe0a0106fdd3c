"""N-gram Jaccard join: documents whose sets of 5-word shingles are alike, exactly.

The join skips work by relations between sets:

* Equal sets are one set.  Sets that share a min-hash with a similar set form
  a cluster around that set, their leader, once their similarity is counted.
* Every set lists its rarest shingles (as many as a similar set can't avoid)
  in an index.  Each index list holds one entry per cluster, ordered by set
  size and cut into blocks; block pairs are skipped as a whole if their sizes,
  or the shingles they have left from this one on, rule out a link.
* Two clusters that meet in a list are compared by their leaders.  The
  answer decides for all their members: leaders that link join both
  clusters, leaders farther apart than the members' own distances allow rule
  out every link, and only in between are members compared, block by block.

Only the order of the shingles depends on how frequent they are, never the
result.  Nothing is capped: a set shared by a third of all documents is one
entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.llm.byte_text import PrefixHashes, mix, text_runs, word_shingles
from centrum.llm.components import connected_components, maybe_among, one_row_per_id, stored
from centrum.sources.tables import table

WORDS = 5
PERCENT = 80
HASHES = 4
SKETCH_BITS = 22
SLACK = 1e-9
BLOCK_BYTES = 1 << 20


def frequency_ranks(texts: DataFrame) -> np.ndarray:
    """For each leading SKETCH_BITS of a shingle's hash, its place when these are ordered by how often they occur.

    Used only to order shingles.  Tasks count in sketches of fixed size, which add up to the same however the texts
    are dealt out.  Slices of them are summed as they stream by, so no task holds more than one sketch.
    """
    size, slice_size = 1 << SKETCH_BITS, 1 << 12

    def rows(counts: np.ndarray) -> pa.RecordBatch:
        slices = counts.astype("<u4").reshape(-1, slice_size)
        used = np.flatnonzero(slices.any(axis=1))
        return pa.record_batch({"slice": used, "counts": pa.array([slices[i].tobytes() for i in used], pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, seen = PrefixHashes(), np.zeros(size, np.int64), []
        for batch in batches:
            for _, data, offsets in text_runs(batch.column(0)):
                seen.append(word_shingles(data, offsets, hashes, WORDS)[0] >> np.uint64(64 - SKETCH_BITS))
                if sum(map(len, seen)) > 1 << 21:
                    counts += np.bincount(np.concatenate(seen).astype(np.int64), minlength=size)
                    seen.clear()
        if seen:
            counts += np.bincount(np.concatenate(seen).astype(np.int64), minlength=size)
        yield rows(counts)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((size // slice_size, slice_size), np.int64)
        for batch in batches:
            for i, some in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counts[i] += np.frombuffer(some, "<u4")
        yield rows(np.minimum(counts, (1 << 32) - 1))

    schema = "slice long, counts binary"
    counts = np.zeros((size // slice_size, slice_size), np.uint32)
    for i, some in texts.mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).collect():
        counts[i] = np.frombuffer(some, "<u4")
    ranks = np.empty(size, np.uint32)
    ranks[np.argsort(counts.ravel(), kind="stable")] = np.arange(size, dtype=np.uint32)
    return ranks


def ordered_sets(data: np.ndarray, offsets: np.ndarray, hashes: PrefixHashes, ranks: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """Each text's set of shingles as sorted codes; with ``ranks``, rare shingles come before frequent ones."""
    codes, first = word_shingles(data, offsets, hashes, WORDS)
    if ranks is not None:
        rest = np.uint64(64 - SKETCH_BITS)
        codes = (ranks[codes >> rest].astype(np.uint64) << rest) | (codes & ((np.uint64(1) << rest) - np.uint64(1)))
    for a, b in zip(first[:-1], first[1:], strict=True):
        own = np.sort(codes[a:b])
        yield own[np.r_[True, own[1:] != own[:-1]]] if b > a else own


def prefix_length(n: int, percent: int) -> int:
    """How many of a set's n shingles, in any common order, one of every similar set must be among."""
    return n + (-n * percent) // 100 + 1


def summarise_sets(texts: DataFrame, ranks, percent: int) -> DataFrame:
    """One row per (id, text): set size, two checksums of the set, min-hashes and the index prefix."""
    seeds = mix(np.arange(1, HASHES + 1, dtype=np.uint64))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = PrefixHashes()
        for batch in batches:
            for row, data, offsets in text_runs(batch.column(1)):
                sizes, sums, others, least, prefixes = [], [], [], [], []
                for own in ordered_sets(data, offsets, hashes, ranks.value):
                    spread = mix(own)
                    sizes.append(len(own))
                    sums.append(spread.sum(dtype=np.uint64))
                    others.append(mix(spread + seeds[0]).sum(dtype=np.uint64))
                    least.append([int(mix(own ^ s).min()) >> 1 for s in seeds] if len(own) else None)
                    prefixes.append(own[: prefix_length(len(own), percent)].tobytes() if len(own) else b"")
                yield pa.record_batch(
                    {
                        "id": batch.column(0).slice(row, len(sizes)),
                        "n": pa.array(sizes, pa.int64()),
                        "sum_a": np.array(sums, np.uint64).view(np.int64),
                        "sum_b": np.array(others, np.uint64).view(np.int64),
                        "least": pa.array(least, pa.list_(pa.int64())),
                        "prefix": pa.array(prefixes, pa.binary()),
                    }
                )

    return texts.mapInArrow(summarise, "id long, n long, sum_a long, sum_b long, least array<long>, prefix binary")


def among_pairs(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """``rows`` without most of those whose id is in none of the pairs."""
    ids = pairs.select(F.col("a").alias("id")).unionAll(pairs.select(F.col("b").alias("id")))
    return maybe_among(rows, ids).where("maybe").drop("maybe")


def possible_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Drop pairs (a, b, floor) whose index prefixes already show a similarity below ``floor``."""

    def bounded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            keep = np.zeros(len(f), bool)
            for i, (x, y, n, m, floor) in enumerate(zip(f.x, f.y, f.n, f.m, f.floor, strict=True)):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                last = min(x[-1] if len(x) < n else y[-1], y[-1] if len(y) < m else x[-1])
                p, q = np.searchsorted(x, last, "right"), np.searchsorted(y, last, "right")
                most = len(np.intersect1d(x[:p], y[:q], assume_unique=True)) + min(n - p, m - q)
                keep[i] = most >= (floor - SLACK) * (n + m - most)
            yield f.loc[keep, ["a", "b", "floor"]]

    sets = among_pairs(sets, pairs)
    left = sets.select(F.col("id").alias("a"), F.col("n"), F.col("prefix").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("n").alias("m"), F.col("prefix").alias("y"))
    return pairs.join(left, "a").join(right, "b").mapInPandas(bounded, "a long, b long, floor double")


def count_overlaps(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """(a, b, shared, total): sizes of the intersection and union of both texts' shingle sets."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = PrefixHashes()

        def sets(column: pa.Array) -> Iterator[np.ndarray]:
            for _, data, offsets in text_runs(column):
                yield from ordered_sets(data, offsets, hashes)

        for batch in batches:
            shared, total = [], []
            for x, y in zip(sets(batch.column(2)), sets(batch.column(3)), strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                shared.append(both)
                total.append(len(x) + len(y) - both)
            yield pa.record_batch(
                {"a": batch.column(0), "b": batch.column(1), "shared": pa.array(shared, pa.int64()), "total": pa.array(total, pa.int64())}
            )

    texts = among_pairs(texts, pairs)
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("x"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("y"))
    joined = pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "x", "y")
    return joined.mapInArrow(count, "a long, b long, shared long, total long")


def expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[i], starts[i] + 1, ... for counts[i] numbers each, laid end to end."""
    return np.repeat(starts - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())


def distinct_pairs(rows: list[np.ndarray]) -> np.ndarray:
    """The different rows of arrays with two columns."""
    found = np.concatenate([np.zeros((0, 2), np.int64), *rows])
    found = found[np.lexsort((found[:, 1], found[:, 0]))]
    return found[np.r_[True, (found[1:] != found[:-1]).any(axis=1)][: len(found)]]


def list_pairs(f: pd.DataFrame, percent: int, block: int = 32) -> Iterator[np.ndarray]:
    """Pairs of clusters that share an index list which can be the first that linked sets share.

    Their sizes must allow a link, and both must hold enough shingles from this one on.
    ``f`` holds one entry per row: shingle, cluster, least and most set size, most shingles left from this one on.
    Lists are cut into blocks; a pair of blocks is skipped by their joint bounds before any entries are paired.
    """
    f = f.sort_values(["shingle", "least", "cluster"], kind="stable")
    token, cluster, least, most, ahead = (f[c].to_numpy() for c in ("shingle", "cluster", "least", "most", "ahead"))
    start = np.flatnonzero(np.r_[True, token[1:] != token[:-1]])
    length = np.diff(np.r_[start, len(token)])
    start, length = start[length > 1], length[length > 1]
    if not len(start):
        return
    per = -(-length // block)
    first = np.repeat(start, per) + (expand(np.zeros_like(start), per)) * block
    held = np.minimum(block, np.repeat(start + length, per) - first)
    left = np.repeat(np.cumsum(per), per) - np.arange(per.sum())
    # reduceat over [first, first + held): the odd entries of the result are the gaps
    cuts = np.c_[first, first + held].ravel()
    bounds = [how.reduceat(np.r_[x, x[-1]], cuts)[::2] for how, x in ((np.minimum, least), (np.maximum, most), (np.maximum, ahead))]

    def allowed(i: np.ndarray, j: np.ndarray, low: np.ndarray, high: np.ndarray, left: np.ndarray) -> np.ndarray:
        shared = (100 + percent) * np.minimum(left[i], left[j]) >= percent * (low[i] + low[j])
        return shared & (100 * high[i] >= percent * low[j]) & (100 * high[j] >= percent * low[i])

    for step in range(int(per.max())):
        i = np.flatnonzero(left > step)
        i = i[allowed(i, i + step, *bounds)]
        for part in np.array_split(i, max(1, len(i) * block // (1 << 14))):
            counts = held[part] * held[part + step]
            pair = expand(np.zeros_like(part), counts)
            wide = np.repeat(held[part + step], counts)
            x = np.repeat(first[part], counts) + pair // wide
            y = np.repeat(first[part + step], counts) + pair % wide
            x, y = x[x < y], y[x < y]
            fine = (cluster[x] != cluster[y]) & allowed(x, y, least, most, ahead)
            x, y = cluster[x[fine]], cluster[y[fine]]
            yield distinct_pairs([np.c_[np.minimum(x, y), np.maximum(x, y)]])


def meeting_clusters(members: DataFrame, postings: int, percent: int) -> DataFrame:
    """Distinct pairs (a, b) of clusters, a < b, that meet in the lists of the inverted index.

    Entries travel as packed arrays, one row per task and slice of the index.
    """
    slices = max(1, postings >> 19)
    entry = np.dtype([("shingle", "u8"), ("cluster", "i8"), ("least", "i4"), ("most", "i4"), ("ahead", "i4")])

    def merged(parts: list[np.ndarray]) -> np.ndarray:
        """One entry for each shingle and cluster."""
        rows = np.concatenate(parts)
        rows = rows[np.lexsort((rows["cluster"], rows["shingle"]))]
        new = np.r_[True, (rows["shingle"][1:] != rows["shingle"][:-1]) | (rows["cluster"][1:] != rows["cluster"][:-1])]
        at = np.flatnonzero(new)
        out = rows[at]
        for name, how in (("least", np.minimum), ("most", np.maximum), ("ahead", np.maximum)):
            out[name] = how.reduceat(rows[name], at)
        return out

    def post(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []

        def out() -> pd.DataFrame:
            rows = merged(held)
            held.clear()
            slice_of = (mix(rows["shingle"]) % np.uint64(slices)).astype(np.int64)
            order = np.argsort(slice_of, kind="stable")
            rows, slice_of = rows[order], slice_of[order]
            at = np.flatnonzero(np.r_[True, slice_of[1:] != slice_of[:-1]])
            return pd.DataFrame({"slice": slice_of[at], "entries": [x.tobytes() for x in np.split(rows, at[1:])]})

        for f in frames:
            for cluster, n, prefix in zip(f.cluster, f.n, f.prefix, strict=True):
                shingles = np.frombuffer(prefix, np.uint64)
                rows = np.empty(len(shingles), entry)
                rows["shingle"], rows["cluster"], rows["least"], rows["most"] = shingles, cluster, n, n
                rows["ahead"] = n - np.arange(len(shingles))
                held.append(rows)
            if sum(map(len, held)) > 1 << 19:
                yield out()
        if held:
            yield out()

    def meet(f: pd.DataFrame) -> pd.DataFrame:
        entries = merged([np.frombuffer(x, entry) for x in f.entries])
        columns = {k: entries[k].astype(np.int64) if k != "shingle" else entries[k] for k in entry.names}
        waiting: list[np.ndarray] = []
        for pairs in list_pairs(pd.DataFrame(columns), percent):
            waiting.append(pairs)
            if sum(map(len, waiting[1:])) > 1 << 20:
                waiting = [distinct_pairs(waiting)]
        return pd.DataFrame(distinct_pairs(waiting), columns=["a", "b"])

    posted = members.select("cluster", "n", "prefix").mapInPandas(post, "slice long, entries binary")
    return posted.groupBy("slice").applyInPandas(meet, "a long, b long").distinct()


def possible_members(apart: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of members that may link although their leaders don't.

    ``apart`` holds pairs of clusters and how alike their leaders are.
    Members travel in blocks of about 1 MB.  The index prefixes of a whole block are held against
    one set at a time, so only pairs that pass become rows.
    """
    spark = apart.sparkSession
    wanted = apart.select(F.col("a").alias("cluster")).unionAll(apart.select(F.col("b").alias("cluster"))).distinct()
    inside = members.join(wanted, "cluster", "left_semi").join(sets.select("id", "n", "prefix"), "id").dropDuplicates(["id"])
    inside = stored(spark, inside, "members-between")
    sizes = inside.groupBy("cluster").agg(F.sum(F.length("prefix")).alias("size"))
    sizes = stored(spark, sizes, "cluster-sizes")
    part = F.pmod(F.xxhash64("id"), F.floor(F.col("size") / BLOCK_BYTES) + 1)
    blocks = inside.join(sizes, "cluster").withColumn("part", part).repartition("cluster", "part")
    blocks = blocks.groupBy("cluster", "part").agg(F.collect_list(F.struct("id", "n", "far", "prefix")).alias("sets"))
    blocks = stored(spark, blocks, "member-blocks")

    def unpack(sets: pa.StructArray) -> tuple[np.ndarray, ...]:
        """Ids, set sizes, distances from the leader, all prefixes end to end, and their lengths."""
        prefixes = sets.field("prefix").to_pylist()
        numbers = (sets.field(k).to_numpy(zero_copy_only=False) for k in ("id", "n", "far"))
        return *numbers, np.frombuffer(b"".join(prefixes), np.uint64), np.array([len(x) // 8 for x in prefixes])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            large, small, alike = (batch.column(k).to_numpy() for k in ("large", "small", "alike"))
            for i in range(batch.num_rows):
                ids, n, far, shingles, held = unpack(batch.column("x")[i].values)
                owner, final = np.repeat(np.arange(len(ids)), held), shingles[np.cumsum(held) - 1]
                others, sizes, fars, prefixes, lengths = unpack(batch.column("y")[i].values)
                for other, m, far_y, y in zip(others, sizes, fars, np.split(prefixes, np.cumsum(lengths)[:-1]), strict=True):
                    # both prefixes are complete up to the smaller of their last shingles
                    last = np.minimum(np.where(held < n, final, y[-1]), y[-1] if len(y) < m else final)
                    complete = shingles <= last[owner]
                    found = complete & (y[np.minimum(np.searchsorted(y, shingles), len(y) - 1)] == shingles)
                    both, seen = (np.bincount(owner[k], minlength=len(ids)) for k in (found, complete))
                    most = both + np.minimum(n - seen, m - np.searchsorted(y, last, "right"))
                    keep = (100 * most >= percent * (n + m - most)) & (alike[i] >= percent / 100 - far - far_y - SLACK)
                    keep &= (ids != large[i]) | (other != small[i])
                    if keep.any():
                        yield pa.record_batch({"a": ids[keep], "b": np.full(keep.sum(), other)})

    size = lambda c: sizes.select(F.col("cluster").alias(c), F.col("size").alias(f"size_{c}"))
    pairs = apart.join(size("a"), "a").join(size("b"), "b")
    ends = F.when(F.col("size_a") < F.col("size_b"), F.struct(F.col("b").alias("large"), F.col("a").alias("small")))
    ends = ends.otherwise(F.struct(F.col("a").alias("large"), F.col("b").alias("small")))
    pairs = pairs.select(ends.alias("e"), (F.col("shared") / F.col("total")).alias("alike")).select("e.*", "alike")
    # the larger cluster comes last, so its blocks are shuffled once and not for each pair
    pairs = pairs.join(blocks.select(F.col("cluster").alias("small"), F.col("sets").alias("y")), "small")
    pairs = pairs.join(blocks.select(F.col("cluster").alias("large"), F.col("sets").alias("x")), "large")
    return pairs.select("large", "small", "alike", "x", "y").mapInArrow(compare, "a long, b long")


def jaccard_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT
) -> DataFrame:
    """(id_col, n_shingles, component_id) for every row of ``docs`` with an id.

    Two documents link when 100 * shared >= percent * total over their sets
    of 5-word shingles (A-Z folded; with fewer words, the whole sequence).  A
    null text, or one without words, has no shingles and no links.  Rows
    that repeat an id should hold the same text; a null id is left out.
    ``percent`` is at least 1.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")
    )
    ranks = spark.sparkContext.broadcast(frequency_ranks(texts.select("text")))
    sets = stored(spark, summarise_sets(texts, ranks, percent), "shingle-sets")
    same = ["n", "sum_a", "sum_b"]
    classes = sets.where("n > 0").groupBy(*same).agg(F.min("id").alias("first"))
    firsts = classes.select(F.col("first").alias("id")).distinct()
    distinct = sets.select("id", "n", "least").join(firsts, "id", "left_semi").dropDuplicates(["id"])
    closest = percent / 100

    shared = distinct.select("id", F.posexplode("least").alias("k", "value"))
    leaders = shared.groupBy("k", "value").agg(F.min("id").alias("a"), F.count("*").alias("c")).where("c > 1")
    stars = shared.join(leaders, ["k", "value"]).where("id <> a").select("a", F.col("id").alias("b")).distinct()
    stars = stored(spark, stars.withColumn("floor", F.lit(closest)), "min-hash-pairs")
    stars = stored(spark, possible_pairs(stars, sets), "possible-links")
    linked = F.expr(f"100 * shared >= {percent} * total")
    stars = stored(spark, count_overlaps(stars, texts).where(linked), "leader-links")

    roots = stars.join(stars.select(F.col("b").alias("a")).distinct(), "a", "left_anti")
    roots = roots.groupBy("b").agg(F.min(F.struct("a", (1 - F.col("shared") / F.col("total")).alias("far"))).alias("r"))
    members = distinct.join(roots.withColumnRenamed("b", "id"), "id", "left").select(
        "id", F.coalesce("r.a", "id").alias("cluster"), F.coalesce("r.far", F.lit(0.0)).alias("far")
    )
    members = stored(spark, members, "clusters")

    radius = members.where("far > 0").groupBy("cluster").agg(F.max("far").alias("radius"))
    side = lambda c: radius.select(F.col("cluster").alias(c), F.col("radius").alias(f"radius_{c}"))
    reach = F.coalesce("radius_a", F.lit(0.0)) + F.coalesce("radius_b", F.lit(0.0))
    listed = sets.select("id", "n", "prefix").join(members, "id").select("cluster", "n", "prefix")
    postings = int(sets.agg(F.sum(F.length("prefix"))).first()[0] or 0) // 8
    met = meeting_clusters(listed, postings, percent).join(side("a"), "a", "left").join(side("b"), "b", "left")
    met = stored(spark, met.select("a", "b", (closest - reach).alias("floor")), "meeting-clusters")
    met = stored(spark, possible_pairs(met, sets), "cluster-pairs")
    compared = stored(spark, count_overlaps(met, texts).join(met, ["a", "b"]), "cluster-overlaps")

    apart = compared.where(~linked & (F.col("shared") / F.col("total") >= F.col("floor") - SLACK) & (F.col("floor") < closest))
    between = stored(spark, possible_members(apart, members, sets, percent), "possible-members")
    rest = count_overlaps(between, texts).where(linked)

    links = stars.select("a", "b").unionAll(compared.where(linked).select("a", "b")).unionAll(rest.select("a", "b"))
    found = connected_components(spark, links).withColumnRenamed("id", "first")
    classes = classes.join(found, "first", "left").select(*same, F.coalesce("component", "first").alias("component"))
    return sets.join(classes, same, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_components(table(spark, data_dir, "documents"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near copies: of every group, the document with the smallest doc_id stays.

    Of rows that repeat a doc_id one stays.  Rows without an id stay.  Columns are unchanged.
    """
    groups = jaccard_components(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return one_row_per_id(docs).join(groups, "doc_id", "left_anti").select(*docs.columns)
