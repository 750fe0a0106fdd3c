"""Lloyd's k-means as a driver loop over DataFrame passes.

Each pass is one Spark job: every point picks its nearest centroid (a
narrow projection, the points are never shuffled), then one grouped
aggregate computes the count and element-wise sum per cluster with partial
aggregation before the shuffle.  Only k x d numbers per group come back to
the driver, where the new centroids and their shifts are computed.  The
centroids go back into the next pass as literals, so plans do not grow with
the number of passes.

The loop can run many independent fits at once:

* ``group_col``: one fit per value of a column (e.g. one per dataset).  The
  per-group centroids travel as a table of one row per group, joined to
  the points by broadcast when it is small enough (its size is checked).
* ``shared`` fits: several fits over the *same* points (a k sweep, several
  seeds).  Each point is measured against every active fit in one pass.

Semantics:

* ties in distance go to the lowest cluster_id;
* a centroid that gets no members is dropped for good, survivors keep ids;
* ``stop='all'`` ends a fit after the first pass whose largest shift is
  below ``tol``; ``stop='any'`` after the first pass whose smallest shift
  is below ``tol`` (the early-stop rule: one still centroid ends the fit);
* ``iterations`` counts passes including the stopping one;
* final sizes come from one more assignment against the final centroids,
  so a centroid need not be the mean of its final members after an early
  ``stop='any'`` end.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrum.functions.vectors import (
    UNROLL_LIMIT,
    md5_rank_key,
    nearest,
    python_distance,
)

# A per-group centroid table is broadcast only below this estimated size.
BROADCAST_BYTES = 64 * 1024 * 1024
# Distances that a pass holds at a time when it measures points in blocks.
BLOCK_CELLS = 1 << 18

Group = Hashable
CentroidMap = dict[int, list[float]]

SINGLE: Group = "__all__"


@dataclass
class PassRecord:
    """What one pass did to one group's centroids."""

    iteration: int
    group: Group
    centroids: CentroidMap
    sizes: dict[int, int]
    shifts: dict[int, float]


@dataclass
class KMeansResult:
    """Outcome of one or many fits.  Keys are groups (``SINGLE`` for one fit)."""

    centroids: dict[Group, CentroidMap]
    iterations: dict[Group, int]
    converged: dict[Group, bool]
    sizes: dict[Group, dict[int, int]] = field(default_factory=dict)
    elapsed_seconds: float = 0.0

    def rows(self) -> list[tuple]:
        """(group, cluster_id, centroid, size, iterations, converged) per survivor."""
        out = []
        for g in self.centroids:
            for cid in sorted(self.centroids[g]):
                out.append(
                    (
                        g,
                        cid,
                        self.centroids[g][cid],
                        self.sizes.get(g, {}).get(cid, 0),
                        self.iterations[g],
                        self.converged[g],
                    )
                )
        return out

    def single(self) -> list[tuple[int, list[float]]]:
        return sorted(self.centroids[SINGLE].items())


def persist_points(points: DataFrame, dim: int | None = None) -> DataFrame:
    """Keep the point set across passes, with each coordinate as its own column.

    The ``_x0 .. _x{d-1}`` columns let every pass read plain doubles instead
    of array elements, which keeps the per-pass distance code small enough
    for whole-stage code generation.  ``dim`` defaults to the length of the
    first vector (fit inputs are validated to one length).  MEMORY_AND_DISK
    so a large set spills instead of being recomputed; a lost block is
    rebuilt from its short lineage (scan plus one aggregation).
    """
    if dim is None:
        first = points.select(F.size("features").alias("n")).first()
        dim = int(first.n) if first is not None else 0
    wide = points.select(*points.columns, *[F.col("features")[i].alias(f"_x{i}") for i in range(dim)])
    p = wide.persist(StorageLevel.MEMORY_AND_DISK)
    p.count()
    return p


def coords(points: DataFrame):
    """The per-coordinate columns of a persisted point set, else the array."""
    xs = sorted((c for c in points.columns if c.startswith("_x") and c[2:].isdigit()), key=lambda c: int(c[2:]))
    return [F.col(c) for c in xs] if xs else F.col("features")


def public_columns(points: DataFrame) -> list[str]:
    return [c for c in points.columns if not (c.startswith("_x") and c[2:].isdigit())]


def sample_seeds(
    points: DataFrame,
    k: int,
    seed: int = 42,
    id_col: str = "point_id",
    group_col: str | None = None,
) -> dict[Group, list[tuple[int, list[float]]]]:
    """k seeds per group: the rows with the smallest md5 of ``'<seed>:<id>'``.

    Ties on the digest go to the smaller id; cluster_id is the 0-based rank.
    Rows are drawn without replacement, so equal vectors may both be drawn,
    and a group with fewer than k rows contributes all of them.  The order
    is plain text, so any engine can reproduce the choice.
    """
    key = md5_rank_key(seed, F.col(id_col))
    if group_col is None:
        rows = (
            points.select(key.alias("_key"), F.col(id_col).alias("_id"), "features")
            .orderBy("_key", "_id")
            .limit(k)
            .collect()
        )
        if not rows:
            raise ValueError("cannot seed k-means from an empty point set")
        return {SINGLE: [(i, list(r.features)) for i, r in enumerate(rows)]}
    keyed = points.select(group_col, key.alias("_key"), F.col(id_col).alias("_id"), "features")
    return sample_seeds_by_key(keyed, k, group_col, "_key", "_id")


def sample_seeds_by_key(
    keyed: DataFrame, k: int, group_col: str, key_col: str, id_col: str
) -> dict[Group, list[tuple[int, list[float]]]]:
    """k seeds per group, in order of ``key_col`` then ``id_col``.

    ``row_number() <= k`` lets Spark cut each group to k rows per map task
    before the shuffle (a partial window group limit), so a group holding a
    third of the data costs k rows per task, not a third of the data.
    """
    w = Window.partitionBy(group_col).orderBy(key_col, id_col)
    rows = (
        keyed.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= k)
        .select(group_col, "_rank", "features")
        .collect()
    )
    if not rows:
        raise ValueError("cannot seed k-means from an empty point set")
    out: dict[Group, list[tuple[int, list[float]]]] = {}
    for r in rows:
        out.setdefault(r[group_col], []).append((int(r["_rank"]) - 1, list(r.features)))
    return {g: sorted(v) for g, v in out.items()}


def seeds_for_fits(
    points: DataFrame, fits: dict[Group, tuple[int, int]], id_col: str = "point_id"
) -> dict[Group, list[tuple[int, list[float]]]]:
    """Seeds for several fits over the same points; ``fits`` maps fit -> (k, seed)."""
    return {f: sample_seeds(points, k, seed, id_col)[SINGLE] for f, (k, seed) in fits.items()}


def _wide_centroid_table(
    spark: SparkSession, key: str, key_type: T.DataType, centroids: dict[Group, CentroidMap], slots: int, dim: int
) -> DataFrame:
    """One row per group: slot j holds the group's j-th centroid by cluster_id.

    Columns are ``key``, ``_id{j}`` (null for an unused slot) and
    ``_c{j}_{i}``.  Fixed-width columns keep the distance code small and
    inside whole-stage code generation, whatever the number of groups.
    """
    fields = [T.StructField(key, key_type)]
    for j in range(slots):
        fields.append(T.StructField(f"_id{j}", T.IntegerType()))
        fields += [T.StructField(f"_c{j}_{i}", T.DoubleType()) for i in range(dim)]
    rows = []
    for g, cs in centroids.items():
        row: list = [g]
        items = sorted(cs.items())
        for j in range(slots):
            if j < len(items):
                cid, v = items[j]
                row += [int(cid), *[float(x) for x in v]]
            else:
                row += [None] * (dim + 1)
        rows.append(tuple(row))
    return spark.createDataFrame(rows, T.StructType(fields))


def _wide_nearest(features, slots: int, dim: int) -> Column:
    """Nearest of the slot columns; unused slots are null and skipped by array_min."""
    cands = []
    for j in range(slots):
        total = None
        for i in range(dim):
            diff = features[i] - F.col(f"_c{j}_{i}")
            total = diff * diff if total is None else total + diff * diff
        cands.append(
            F.when(
                F.col(f"_id{j}").isNotNull(),
                F.struct(F.sqrt(total).alias("distance"), F.col(f"_id{j}").alias("cluster_id")),
            )
        )
    return F.array_min(F.array(*cands))


def assign(
    points: DataFrame,
    centroids: dict[Group, CentroidMap],
    group_col: str | None = None,
    shared: bool = False,
    keep_coords: bool = False,
) -> DataFrame:
    """Add ``cluster_id`` and ``distance`` of the nearest centroid to each point.

    Single fit: the centroids are literals in the projection (k x d
    numbers, folded by the optimizer).  With
    ``group_col`` each point is measured against its own group's centroids
    (points of groups without centroids are dropped); with ``shared`` every
    point is measured against every group's centroids and a ``_fit`` column
    names the group.  Both join a table of one row per group, broadcast when
    its size (groups x k x d doubles) is below :data:`BROADCAST_BYTES`, so
    the points themselves are not shuffled.
    """
    xs = coords(points)
    cols = list(points.columns) if keep_coords else public_columns(points)
    if group_col is None and not shared:
        a = nearest(xs, sorted(centroids[SINGLE].items()))
        return points.withColumn("_a", a).select(
            *cols, F.col("_a.cluster_id").alias("cluster_id"), F.col("_a.distance").alias("distance")
        )
    spark = points.sparkSession
    slots = max(len(cs) for cs in centroids.values())
    dim = max(len(v) for cs in centroids.values() for v in cs.values())
    if shared:
        key, key_type = "_fit", T.IntegerType() if all(isinstance(g, int) for g in centroids) else T.StringType()
        fits = F.array(*[F.lit(g) for g in centroids]).cast(T.ArrayType(key_type))
        source = points.select(*points.columns, F.explode(fits).alias(key))
        out_cols = [*cols, key]
    else:
        key, key_type = group_col, points.schema[group_col].dataType
        source = points
        out_cols = cols
    table = _wide_centroid_table(spark, key, key_type, centroids, slots, dim)
    if len(centroids) * slots * (8 * dim + 8) <= BROADCAST_BYTES:
        table = F.broadcast(table)
    joined = source.join(table, key, "inner")
    return joined.withColumn("_a", _wide_nearest(xs, slots, dim)).select(
        *out_cols, F.col("_a.cluster_id").alias("cluster_id"), F.col("_a.distance").alias("distance")
    )


def block_stats(
    points: DataFrame, centroids: dict[Group, CentroidMap], dim: int
) -> dict[Group, dict[int, tuple[int, list[float], float, tuple]]]:
    """:func:`pass_stats` of one or many fits over the same points, for more centroids than unrolled code can hold.

    Tasks measure blocks of points against the centroids of all fits at once, and return one row per fit and cluster.
    Distances and ties are those of :func:`assign`.
    """
    fits = [(g, sorted(cs.items())) for g, cs in centroids.items() if cs]
    centres = np.array([v for _, cs in fits for _, v in cs], float)
    stops = np.cumsum([0, *(len(cs) for _, cs in fits)]).tolist()
    xs = coords(points)
    own = F.xxhash64(*[xs[i] for i in range(dim)])
    halves = [F.shiftrightunsigned(own, 34).alias("_high"), own.bitwiseAND(F.lit((1 << 30) - 1)).alias("_low")]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(centres)
        size, marks = np.zeros(k, np.int64), np.zeros((2, k), np.int64)
        sums = np.zeros((dim + 1, k))  # of every coordinate, and of squared distances
        step = max(1, BLOCK_CELLS // k)
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            for at in range(0, batch.num_rows, step):
                *x, high, low = (c[at : at + step] for c in columns)
                far = np.zeros((k, len(low)))
                for i in range(dim):  # in the order of dimensions, as the plan's own expressions add them
                    gap = x[i] - centres[:, i, None]
                    gap *= gap
                    far += gap
                np.sqrt(far, out=far)
                for a, b in zip(stops[:-1], stops[1:], strict=True):
                    nearest = far[a:b].argmin(axis=0)
                    best = far[a:b].min(axis=0)
                    size[a:b] += np.bincount(nearest, minlength=b - a)
                    for i, values in enumerate((*x, best * best)):
                        sums[i, a:b] += np.bincount(nearest, values, b - a)
                    for i, values in enumerate((high, low)):  # whole numbers, far below where doubles begin to round
                        marks[i, a:b] += np.bincount(nearest, values, b - a).astype(np.int64)
        held = np.flatnonzero(size)
        yield pa.record_batch(
            [pa.array(c) for c in (held, size[held], *marks[:, held], *sums[:, held])], ["_at", "_n", "_high", "_low", *names]
        )

    names = [*(f"_s{i}" for i in range(dim)), "_sse"]
    schema = ", ".join(["_at long, _n long, _high long, _low long", *(f"{n} double" for n in names)])
    parts = points.select(*[xs[i].alias(f"_x{i}") for i in range(dim)], *halves).mapInArrow(measure, schema)
    rows = parts.groupBy("_at").agg(*[F.sum(c).alias(c) for c in ("_n", "_high", "_low", *names)]).collect()
    place = [(g, int(cid)) for g, cs in fits for cid, _ in cs]
    out: dict[Group, dict[int, tuple[int, list[float], float, tuple]]] = {}
    for r in rows:
        g, cid = place[r["_at"]]
        sums = [r[f"_s{i}"] for i in range(dim)]
        out.setdefault(g, {})[cid] = (r["_n"], sums, r["_sse"], (r["_n"], r["_high"], r["_low"]))
    return out


def pass_stats(
    points: DataFrame,
    centroids: dict[Group, CentroidMap],
    dim: int,
    group_col: str | None = None,
    shared: bool = False,
    with_sse: bool = False,
) -> dict[Group, dict[int, tuple[int, list[float], float, tuple]]]:
    """One assignment plus one grouped aggregate: size, sum vector, SSE if asked for, and a checksum of the members per cluster."""
    if group_col is None and (shared or len(centroids[SINGLE]) * dim > UNROLL_LIMIT):
        return block_stats(points, centroids, dim)
    assigned = assign(points, centroids, group_col, shared, keep_coords=True)
    gcol = "_fit" if shared else group_col
    keys = [gcol, "cluster_id"] if gcol else ["cluster_id"]
    xs = coords(points)
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.sum(xs[i]).alias(f"_s{i}") for i in range(dim)]
    own = F.xxhash64(*[xs[i] for i in range(dim)])
    aggs += [F.bit_xor(own).alias("_xor"), F.sum(F.shiftrightunsigned(own, 40)).alias("_mark")]
    if with_sse:
        aggs.append(F.sum(F.col("distance") * F.col("distance")).alias("_sse"))
    rows = assigned.groupBy(*keys).agg(*aggs).collect()
    out: dict[Group, dict[int, tuple[int, list[float], float]]] = {}
    for r in rows:
        g = r[gcol] if gcol else SINGLE
        out.setdefault(g, {})[int(r["cluster_id"])] = (
            int(r["_n"]),
            [float(r[f"_s{i}"]) for i in range(dim)],
            float(r["_sse"]) if with_sse and r["_sse"] is not None else 0.0,
            (int(r["_n"]), r["_xor"], r["_mark"]),
        )
    return out


def lloyd(
    points: DataFrame,
    init: dict[Group, Sequence[tuple[int, Sequence[float]]]],
    *,
    max_iter: int = 300,
    tol: float = 1e-9,
    stop: str = "all",
    group_col: str | None = None,
    shared: bool = False,
    start_iteration: int = 0,
    stop_after: int | None = None,
    on_pass: Callable[[list[PassRecord]], None] | None = None,
    final_sizes: bool = True,
) -> KMeansResult:
    """Run k-means passes until every fit has stopped.

    ``points`` must hold valid vectors of one length in ``features`` (and
    ``group_col`` when given); callers persist it.  ``start_iteration`` and
    ``init`` resume a fit from a saved pass.  ``stop_after`` ends the session
    after that many passes without marking the fits converged, as an
    interruption would.  ``on_pass`` receives every pass's records as soon as
    the pass ends.
    """
    if stop not in ("all", "any"):
        raise ValueError("stop must be 'all' or 'any'")
    started = time.perf_counter()
    state: dict[Group, CentroidMap] = {
        g: {int(cid): [float(x) for x in v] for cid, v in cs} for g, cs in init.items()
    }
    if not state or not any(state.values()):
        raise ValueError("k-means needs at least one initial centroid")
    dims = {len(v) for cs in state.values() for v in cs.values()}
    if len(dims) != 1:
        raise ValueError("initial centroids differ in length")
    dim = dims.pop()
    iterations = {g: start_iteration for g in state}
    converged = {g: False for g in state}
    active = {g for g in state if state[g]}
    passes_run = 0
    # Sums added in another order differ in their last bits.  A cluster whose
    # members have not changed keeps its centroid, so that its shift is exactly 0.
    members: dict[tuple[Group, int], tuple] = {}
    while active:
        if stop_after is not None and passes_run >= stop_after:
            break
        run_now = {g: state[g] for g in active if iterations[g] < max_iter}
        if not run_now:
            break
        stats = pass_stats(points, run_now, dim, group_col, shared)
        passes_run += 1
        records = []
        for g in run_now:
            iterations[g] += 1
            old = state[g]
            new: CentroidMap = {}
            sizes: dict[int, int] = {}
            shifts: dict[int, float] = {}
            for cid, (n, sums, _, mark) in stats.get(g, {}).items():
                centre = old[cid] if members.get((g, cid)) == mark else [s / n for s in sums]
                members[g, cid] = mark
                new[cid] = centre
                sizes[cid] = n
                shifts[cid] = python_distance(centre, old[cid])
            state[g] = new
            records.append(PassRecord(iterations[g], g, dict(new), sizes, shifts))
            if not shifts:
                active.discard(g)
                continue
            test = max(shifts.values()) if stop == "all" else min(shifts.values())
            if test < tol:
                converged[g] = True
                active.discard(g)
            elif iterations[g] >= max_iter:
                active.discard(g)
        if on_pass is not None:
            on_pass(records)
    elapsed = time.perf_counter() - started
    result = KMeansResult(state, iterations, converged, {}, elapsed)
    if final_sizes:
        live = {g: cs for g, cs in state.items() if cs}
        if live:
            stats = pass_stats(points, live, dim, group_col, shared)
            result.sizes = {g: {cid: v[0] for cid, v in stats.get(g, {}).items()} for g in live}
    return result


def inertia(
    points: DataFrame, centroids: dict[Group, CentroidMap], group_col: str | None = None, shared: bool = False
) -> dict[Group, float]:
    """Sum over points of the squared distance to their nearest centroid, per group."""
    dim = len(next(iter(next(iter(centroids.values())).values())))
    stats = pass_stats(points, centroids, dim, group_col, shared, with_sse=True)
    return {g: sum(v[2] for v in cs.values()) for g, cs in stats.items()}


@dataclass
class KMeansModel:
    """Final centroids of a single fit, usable to label any point set."""

    centroids: list[tuple[int, list[float]]]
    iterations: int
    converged: bool
    sizes: dict[int, int]
    elapsed_seconds: float

    @property
    def k(self) -> int:
        return len(self.centroids)

    def transform(self, points: DataFrame) -> DataFrame:
        """Add the nearest ``cluster_id`` and its ``distance`` to valid points."""
        return assign(points, {SINGLE: dict(self.centroids)})

    def centroid_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(cid, v, self.sizes.get(cid, 0)) for cid, v in self.centroids]
        return spark.createDataFrame(rows, "cluster_id INT, centroid ARRAY<DOUBLE>, size BIGINT")


def fit(
    points: DataFrame,
    k: int = 3,
    seed: int = 42,
    max_iter: int = 300,
    tol: float = 1e-9,
    stop: str = "all",
    init: Sequence[tuple[int, Sequence[float]]] | None = None,
    id_col: str = "point_id",
    on_pass: Callable[[list[PassRecord]], None] | None = None,
) -> KMeansModel:
    """Fit one k-means model from sampled seeds or from given centroids.

    The point set is persisted for the duration of the fit and released
    afterwards.
    """
    pts = persist_points(points.select(id_col, "features"))
    try:
        seeds = {SINGLE: list(init)} if init is not None else sample_seeds(pts, k, seed, id_col)
        res = lloyd(pts, seeds, max_iter=max_iter, tol=tol, stop=stop, on_pass=on_pass)
    finally:
        pts.unpersist()
    return KMeansModel(
        res.single(), res.iterations[SINGLE], res.converged[SINGLE], res.sizes.get(SINGLE, {}), res.elapsed_seconds
    )
