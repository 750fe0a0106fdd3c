"""Models that stay tables, and seeds spread by distance, against NumPy on invented points."""

from __future__ import annotations

import numpy as np
import pytest

from centrum.operators.large_models import assign_to_table, fit_table
from centrum.plans import fit_jobs, seeding, table_jobs

CENTROIDS = "cluster_id int, centroid array<double>"


def as_points(spark, x):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "point_id long, features array<double>")


def plain_nearest(x, centres):
    """The nearest centroid of every point, ties to the first, adding squares in the order of dimensions."""
    far = np.zeros((len(x), len(centres)))
    for i in range(x.shape[1]):
        far += (x[:, i, None] - centres[:, i]) ** 2
    return far.argmin(axis=1), np.sqrt(far.min(axis=1))


def test_two_hundred_thousand_centroids(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(200_000, 4)).round(2) * np.where(rng.random(200_000) < 0.1, 1e4, 1)[:, None]
    x = np.r_[rng.normal(size=(300, 4)).round(1), centres[:50], rng.normal(size=(50, 4)) * 1e4]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(centres)], CENTROIDS)
    found = assign_to_table(as_points(spark, x).repartition(3), table, slice_bytes=3 << 20).orderBy("point_id").collect()
    nearest, distance = plain_nearest(x, centres)
    assert [r.cluster_id for r in found] == nearest.tolist() and [r.distance for r in found] == distance.tolist()


def test_fit_from_a_table_is_that_of_a_small_model(spark):
    rng = np.random.default_rng(5)
    x = np.r_[rng.normal(size=(200, 3)), rng.normal(4, 1, size=(100, 3))].round(2)
    centres = np.r_[x[:9], x[:1], [[999.0] * 3]]  # a repeated centroid, and one without points
    start = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(centres)], CENTROIDS)
    final, passes, rested = fit_table(as_points(spark, x), start, slice_bytes=100)
    want, alive = centres.copy(), np.arange(len(centres))
    for done in range(1, 101):
        near = plain_nearest(x, want)[0]
        held = np.unique(near)
        moved = np.array([x[near == c].mean(axis=0) for c in held])
        shift, want, alive = np.linalg.norm(moved - want[held], axis=1).max(), moved, alive[held]
        if shift < 1e-9:
            break
    got = sorted((r.cluster_id, r.centroid) for r in final.collect())
    assert rested and passes == done and [c for c, _ in got] == alive.tolist()
    assert np.allclose([v for _, v in got], want)


def test_jobs_give_the_same_with_the_model_as_a_table(spark, sf_small):
    rows = lambda frame, key: frame.orderBy(key).collect()
    assert rows(table_jobs.assign_nearest(spark, sf_small, inline=3), "vec_id") == rows(table_jobs.assign_nearest(spark, sf_small), "vec_id")
    small, large = (rows(fit_jobs.kmeans_fit_predict(spark, sf_small, max_iter=5, inline=n), "point_id") for n in (2000, 2))
    assert [r[:2] for r in small] == [r[:2] for r in large] and np.allclose([r.distance for r in small], [r.distance for r in large])


@pytest.fixture(scope="module")
def blobs():
    """A large group, and nine small ones far off."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(9, 12)) * 300
    return np.r_[rng.normal(size=(2000, 12)), np.repeat(centres, 6, axis=0) + rng.normal(size=(54, 12))]


def test_spread_seeds_reach_small_groups(spark, blobs):
    points = as_points(spark, blobs)
    seeds = seeding.spread_seeds(points.repartition(5), 10)
    assert seeds == seeding.spread_seeds(points.orderBy("features").coalesce(1), 10)
    assert {tuple(v) for _, v in seeds} <= set(map(tuple, blobs.tolist()))
    near = plain_nearest(blobs[2000:], np.array([v for _, v in seeds]))[0].reshape(9, 6)
    assert (near == near[:, :1]).all() and len(set(near[:, 0])) == 9


def test_few_different_points_all_become_seeds(spark):
    x = np.repeat(np.arange(12.0).reshape(4, 3), [50, 1, 7, 2], axis=0)
    assert sorted(v for _, v in seeding.spread_seeds(as_points(spark, x), 16)) == np.unique(x, axis=0).tolist()
    with pytest.raises(ValueError, match="empty"):
        seeding.spread_seeds(as_points(spark, x[:0]), 16)


def test_spread_fit_is_near_the_best_known(spark, sf_small):
    found = fit_jobs.kmeans_spread_seeds(spark, sf_small).collect()
    rows = spark.read.parquet(f"{sf_small}/point_vectors.parquet").select("features").collect()
    x = np.array([r.features for r in rows if r.features and len(r.features) == 12 and all(v is not None and np.isfinite(v) for v in r.features)])
    assert sum(r["size"] for r in found) == len(x)
    rng, best = np.random.default_rng(0), np.inf
    for _ in range(60):
        own = seeding.choose_spread(x, np.ones(len(x)), 16, rng) if len(x) < 300 else [int(rng.integers(len(x)))]
        while len(own) < 16:
            mass = ((x[:, None] - x[own]) ** 2).sum(axis=2).min(axis=1)
            own.append(int(rng.choice(len(x), p=mass / mass.sum())))
        centres = x[own]
        for _ in range(30):
            near, far = plain_nearest(x, centres)
            centres = np.array([x[near == c].mean(axis=0) if (near == c).any() else centres[c] for c in range(16)])
        best = min(best, (far**2).sum())
    assert sum(r.inertia for r in found) <= 1.3 * best
