"""Initial centroids spread by distance, so that small far-off groups get one of their own."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.functions.vectors import md5_rank_key
from centrum.operators.large_models import assign_to_table

ROUNDS = 6
TRIES = 40


def spread_seeds(points: DataFrame, k: int, seed: int = 42, id_col: str = "point_id", rounds: int = ROUNDS) -> list[tuple[int, list[float]]]:
    """k of the points (fewer if fewer differ), a point being likelier the farther it lies from those already drawn.

    A few rounds draw 4 k candidates each, without repeats and in proportion to the squared distance from all
    candidates so far: the smallest of exponential variables with that rate.  Every variable comes from a hash of the
    seed, the round and the point's id, so the draw does not depend on the order or number of files.  The candidates,
    weighted by the points nearest to them, then stand for all points when k of them are chosen.
    """
    spark = points.sparkSession
    first = points.orderBy(md5_rank_key(seed, F.col(id_col)), id_col).select("features").first()
    if first is None:
        raise ValueError("cannot seed k-means from an empty point set")
    candidates = [list(first.features)]
    table = lambda: spark.createDataFrame(list(enumerate(candidates)), "cluster_id int, centroid array<double>")
    for i in range(rounds):
        far = assign_to_table(points.select(id_col, "features"), table()).where("distance > 0")
        share = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(i), id_col), 11) + 1) / F.lit(float(1 << 53))
        wait = -F.log(share) / F.col("distance") / F.col("distance")
        drawn = [tuple(r.features) for r in far.orderBy(wait, id_col).limit(4 * k).select("features").collect()]
        candidates += map(list, dict.fromkeys(drawn))
        if not drawn:
            break
    weights = np.zeros(len(candidates))
    for r in assign_to_table(points.select("features"), table()).groupBy("cluster_id").count().collect():
        weights[r.cluster_id] = r["count"]
    chosen = choose_spread(np.array(candidates), weights, k, np.random.default_rng(seed))
    return [(i, candidates[c]) for i, c in enumerate(chosen)]


def choose_spread(x: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> list[int]:
    """k rows of ``x`` drawn by weight and squared distance: of several draws, the one that ends best after a few passes."""
    if len(x) <= k:
        return list(range(len(x)))
    apart = ((x[:, None] - x) ** 2).sum(axis=2)
    best, chosen = np.inf, []
    for _ in range(TRIES):
        own = [int(rng.choice(len(x), p=weights / weights.sum()))]
        while len(own) < k and (mass := weights * apart[own].min(axis=0)).sum() > 0:
            own.append(int(rng.choice(len(x), p=mass / mass.sum())))
        centres = x[own]
        for _ in range(10):
            far = ((x[:, None] - centres) ** 2).sum(axis=2)
            share = (far.argmin(axis=1)[:, None] == np.arange(len(centres))) * weights[:, None]
            held = share.sum(axis=0)
            centres = np.where(held[:, None] > 0, share.T @ x / np.maximum(held, 1)[:, None], centres)
        error = (weights * far.min(axis=1)).sum()
        if error < best:
            best, chosen = error, own
    return chosen
