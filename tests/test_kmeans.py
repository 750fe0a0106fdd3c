"""k-means semantics on hand-made points, and fits against a NumPy loop."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from centrum.plans import fit_jobs
from centrum.plans import kmeans as km
from tests import lloyd_numpy as ref
from tests.compare import duck

BLOBS = [
    ([1.0, 1.0, 1.0, 1.0], "Iris-setosa"),
    ([2.0, 1.0, 1.0, 1.0], "Iris-setosa"),
    ([1.0, 2.0, 1.0, 1.0], "Iris-setosa"),
    ([2.0, 2.0, 1.0, 1.0], "Iris-setosa"),
    ([5.0, 5.0, 5.0, 5.0], "Iris-versicolor"),
    ([6.0, 5.0, 5.0, 5.0], "Iris-versicolor"),
    ([5.0, 6.0, 5.0, 5.0], "Iris-versicolor"),
    ([6.0, 6.0, 5.0, 5.0], "Iris-versicolor"),
    ([9.0, 9.0, 9.0, 9.0], "Iris-virginica"),
    ([10.0, 9.0, 9.0, 9.0], "Iris-virginica"),
    ([9.5, 10.5, 9.0, 9.0], "Iris-virginica"),
    ([5.5, 5.5, 5.0, 5.0], "Iris-virginica"),
]


def points(spark, vectors):
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "point_id BIGINT, features ARRAY<DOUBLE>")


def one_d(spark, values):
    return points(spark, [[v] for v in values])


def fit(spark, pts, seeds, **kw):
    return km.lloyd(pts, {km.SINGLE: list(enumerate([[float(x) for x in s] for s in seeds]))}, **kw)


@pytest.mark.parametrize("stop", ["all", "any"])
def test_three_blobs(spark, stop):
    pts = points(spark, [v for v, _ in BLOBS])
    res = fit(spark, pts, [BLOBS[0][0], BLOBS[4][0], BLOBS[8][0]], stop=stop, tol=1e-9)
    assert res.iterations[km.SINGLE] == 2
    assert res.converged[km.SINGLE]
    c = res.centroids[km.SINGLE]
    assert c[0] == pytest.approx([1.5, 1.5, 1, 1])
    assert c[1] == pytest.approx([5.5, 5.5, 5, 5])
    assert c[2] == pytest.approx([9.5, 9.5, 9, 9])
    assert res.sizes[km.SINGLE] == {0: 4, 1: 5, 2: 3}


def final_labels(spark, pts, res):
    rows = km.assign(pts, res.centroids).orderBy("point_id").collect()
    return [r.cluster_id for r in rows]


def test_stop_any_keeps_final_reassignment(spark):
    pts = one_d(spark, [0, 1, 2, 3, 10, 11, 100])
    res = fit(spark, pts, [[0], [1], [100]], stop="any", tol=1e-15)
    assert res.iterations[km.SINGLE] == 1 and res.converged[km.SINGLE]
    assert [v[0] for _, v in res.single()] == pytest.approx([0, 5.4, 100])
    assert final_labels(spark, pts, res) == [0, 0, 0, 1, 1, 1, 2]


def test_stop_all(spark):
    pts = one_d(spark, [0, 1, 2, 3, 10, 11, 100])
    res = fit(spark, pts, [[0], [1], [100]], stop="all", tol=1e-9)
    assert res.iterations[km.SINGLE] == 4 and res.converged[km.SINGLE]
    assert [v[0] for _, v in res.single()] == pytest.approx([1.5, 10.5, 100])
    assert final_labels(spark, pts, res) == [0, 0, 0, 0, 1, 1, 2]


def test_pass_limit_is_not_convergence(spark):
    pts = one_d(spark, [0, 1, 2, 3, 10, 11, 100])
    res = fit(spark, pts, [[0], [1], [100]], stop="all", max_iter=2)
    assert res.iterations[km.SINGLE] == 2 and not res.converged[km.SINGLE]
    assert [v[0] for _, v in res.single()] == pytest.approx([1, 8, 100])


def test_distance_tie_goes_to_lowest_id(spark):
    pts = one_d(spark, [0, 1, 2])
    a = km.assign(pts, {km.SINGLE: {0: [0.0], 1: [2.0]}}).orderBy("point_id").collect()
    b = km.assign(pts, {km.SINGLE: {0: [2.0], 1: [0.0]}}).orderBy("point_id").collect()
    assert [r.cluster_id for r in a] == [0, 0, 1]
    assert [r.cluster_id for r in b] == [1, 0, 0]


@pytest.mark.parametrize("stop,passes", [("any", 1), ("all", 2)])
def test_equal_seeds_leave_an_empty_cluster(spark, stop, passes):
    pts = one_d(spark, [0, 0, 0, 9, 10])
    res = fit(spark, pts, [[0], [0], [10]], stop=stop, tol=1e-9)
    assert res.iterations[km.SINGLE] == passes
    assert {c: v[0] for c, v in res.single()} == pytest.approx({0: 0.0, 2: 9.5})


def test_sampling_more_seeds_than_points(spark):
    pts = one_d(spark, [0, 0, 0, 9, 10])
    assert len(km.sample_seeds(pts, 7)[km.SINGLE]) == 5


def test_empty_point_set_raises(spark):
    pts = one_d(spark, [0.0]).where("point_id < 0")
    with pytest.raises(ValueError):
        km.sample_seeds(pts, 3)


def test_results_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(7)
    vecs = rng.normal(size=(300, 3)).round(2).tolist()
    base = points(spark, vecs)
    a = fit(spark, base.repartition(1), vecs[:4], max_iter=50)
    b = fit(spark, base.repartition(7), vecs[:4], max_iter=50)
    assert a.iterations == b.iterations and a.sizes == b.sizes
    for (_, u), (_, v) in zip(a.single(), b.single()):
        assert u == pytest.approx(v, rel=1e-12)


def test_grouped_fits_equal_separate_fits(spark):
    rng = np.random.default_rng(3)
    rows = [(i, "g1" if i % 3 else "g2", rng.normal(size=2).round(2).tolist()) for i in range(120)]
    df = spark.createDataFrame(rows, "point_id BIGINT, dataset STRING, features ARRAY<DOUBLE>")
    seeds = km.sample_seeds(df, 3, group_col="dataset")
    grouped = km.lloyd(df, seeds, max_iter=30, group_col="dataset")
    for g in ("g1", "g2"):
        alone = km.lloyd(df.where(f"dataset = '{g}'"), {km.SINGLE: seeds[g]}, max_iter=30)
        assert grouped.iterations[g] == alone.iterations[km.SINGLE]
        assert grouped.sizes[g] == alone.sizes[km.SINGLE]
        for cid, v in alone.single():
            assert grouped.centroids[g][cid] == pytest.approx(v, rel=1e-12)


CURRENT_POINTS = """
WITH cur AS (
  SELECT * FROM measurements
  QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY ingested_at DESC) = 1
)
SELECT point_id, dataset, label, dim1, dim2, dim3, dim4 FROM cur
WHERE isfinite(dim1) AND isfinite(dim2) AND isfinite(dim3) AND isfinite(dim4)
ORDER BY point_id
"""


@pytest.fixture(scope="module")
def mid_points(data_root):
    con = duck(os.path.join(data_root, "sf0.01"))
    rows = con.execute(CURRENT_POINTS).fetchall()
    ids = [r[0] for r in rows]
    x = np.array([r[3:] for r in rows], dtype=float)
    return ids, x, rows


def seeded(ids, x, k, seed=42):
    order = ref.md5_order(ids, seed)[:k]
    return {c: x[n] for c, n in enumerate(order)}


def assert_fit(frame_rows, cents, sizes):
    got = {r.cluster_id: r for r in frame_rows}
    assert sorted(got) == sorted(cents)
    for c in cents:
        assert list(got[c].centroid) == pytest.approx(cents[c].tolist(), rel=1e-9, abs=1e-9)
        assert got[c].size == sizes[c]


def test_kmeans_fit_matches_numpy(spark, sf_mid, mid_points):
    ids, x, _ = mid_points
    cents, sizes, _, _, _, _ = ref.lloyd(x, seeded(ids, x, 3), 300)
    assert_fit(fit_jobs.kmeans_fit(spark, sf_mid).collect(), cents, sizes)


def test_reference_rule_matches_numpy(spark, sf_mid, mid_points):
    ids, x, _ = mid_points
    cents, sizes, it, conv, _, _ = ref.lloyd(x, seeded(ids, x, 3), 300, tol=1e-15, stop="any")
    rows = fit_jobs.kmeans_fit_reference_rule(spark, sf_mid).collect()
    assert_fit(rows, cents, sizes)
    assert {(r.iterations, r.converged) for r in rows} == {(it, conv)}


def test_k_sweep_matches_numpy(spark, sf_mid, mid_points):
    ids, x, _ = mid_points
    rows = {r.k: r for r in fit_jobs.kmeans_k_sweep(spark, sf_mid).collect()}
    assert sorted(rows) == list(range(2, 9))
    for k in range(2, 9):
        cents, _, it, conv, _, dist = ref.lloyd(x, seeded(ids, x, k), 20)
        assert (rows[k].clusters, rows[k].iterations, rows[k].converged) == (len(cents), it, conv)
        assert rows[k].inertia == pytest.approx(float((dist**2).sum()), rel=1e-9)


def test_best_of_seeds_matches_numpy(spark, sf_mid, mid_points):
    ids, x, _ = mid_points
    fits = {}
    for s in range(1, 6):
        cents, sizes, _, _, _, dist = ref.lloyd(x, seeded(ids, x, 3, s), 20)
        fits[s] = (float((dist**2).sum()), cents, sizes)
    best = min(fits, key=lambda s: (fits[s][0], s))
    rows = fit_jobs.kmeans_best_of_seeds(spark, sf_mid).collect()
    assert {r.seed for r in rows} == {best}
    assert_fit(rows, fits[best][1], fits[best][2])
    assert rows[0].inertia == pytest.approx(fits[best][0], rel=1e-9)


def test_per_dataset_matches_numpy(spark, sf_mid, mid_points):
    ids, x, rows = mid_points
    got = {(r.dataset, r.cluster_id): r for r in fit_jobs.kmeans_per_dataset(spark, sf_mid).collect()}
    datasets = sorted({r[1] for r in rows})
    n_rows = 0
    for d in datasets:
        idx = [n for n, r in enumerate(rows) if r[1] == d]
        dids, dx = [ids[n] for n in idx], x[idx]
        cents, sizes, it, conv, _, _ = ref.lloyd(dx, seeded(dids, dx, 3), 20)
        for c in cents:
            r = got[(d, c)]
            assert list(r.centroid) == pytest.approx(cents[c].tolist(), rel=1e-9, abs=1e-9)
            assert (r.size, r.iterations, r.converged) == (sizes[c], it, conv)
        n_rows += len(cents)
    assert n_rows == len(got)


def test_resume_equals_uninterrupted(spark, sf_mid):
    resumed = sorted(fit_jobs.kmeans_resume(spark, sf_mid).collect())
    init = fit_jobs._start_set(spark, sf_mid, "start-03")
    pts = km.persist_points(fit_jobs._points(spark, sf_mid))
    try:
        whole = km.lloyd(pts, {km.SINGLE: init}, max_iter=30)
    finally:
        pts.unpersist()
    assert [r.cluster_id for r in resumed] == [c for c, _ in whole.single()]
    for r, (_, v) in zip(resumed, whole.single()):
        assert list(r.centroid) == pytest.approx(v, rel=1e-12)
        assert r.iterations == whole.iterations[km.SINGLE]
        assert r.converged == whole.converged[km.SINGLE]
        assert r.size == whole.sizes[km.SINGLE][r.cluster_id]


def test_pass_history_replays_the_fit(spark, sf_mid, mid_points):
    ids, x, _ = mid_points
    init = dict(fit_jobs._start_set(spark, sf_mid, "start-00"))
    hist = fit_jobs.kmeans_pass_history(spark, sf_mid).collect()
    last_pass = max(r["pass"] for r in hist)
    cents, _, it, _, _, _ = ref.lloyd(x, {c: np.array(v) for c, v in init.items()}, 10)
    assert last_pass == it
    final = {r.cluster_id: r for r in hist if r["pass"] == last_pass}
    for c in cents:
        assert list(final[c].centroid) == pytest.approx(cents[c].tolist(), rel=1e-9)
    first = [r for r in hist if r["pass"] == 1]
    assert sum(r.size for r in first) == len(x)


def test_fit_summary_counts_surviving_clusters(spark, sf_mid, mid_points):
    ids, x, _ = mid_points
    init = dict(fit_jobs._start_set(spark, sf_mid, "start-equal"))
    cents, _, it, conv, _, _ = ref.lloyd(x, {c: np.array(v) for c, v in init.items()}, 100)
    row = fit_jobs.fit_summary(spark, sf_mid).collect()[0]
    assert (row.iterations, row.converged, row.k) == (it, conv, len(cents))
    assert row.k == 2 and row.elapsed_seconds >= 0


def test_fit_predict_labels_every_point(spark, sf_mid, mid_points):
    ids, x, _ = mid_points
    init = dict(fit_jobs._start_set(spark, sf_mid, "start-00"))
    _, _, _, _, lab, dist = ref.lloyd(x, {c: np.array(v) for c, v in init.items()}, 100)
    got = {r.point_id: r for r in fit_jobs.kmeans_fit_predict(spark, sf_mid).collect()}
    assert len(got) == len(ids)
    for i, l, d in zip(ids, lab, dist):
        assert got[i].cluster_id == l
        assert got[i].distance == pytest.approx(d, rel=1e-9, abs=1e-12)


@pytest.mark.parametrize("shared", [False, True])
def test_points_measured_in_blocks_give_the_same_statistics(spark, shared, monkeypatch):
    monkeypatch.setattr(km, "BLOCK_CELLS", 100)  # many blocks
    n = F.col("id")
    points = spark.range(500).select(F.array(*[(n * (i + 3) % 7).cast("double") for i in range(5)]).alias("features"))
    points = km.persist_points(points, dim=5)
    corners = {i: [float(i * (j + 2) % 7) for j in range(5)] for i in range(20, 0, -1)} | {30: [1e9] * 5, 31: [float(2 * j % 7) for j in range(2, 7)]}
    fits = {"a": corners, "b": {4: corners[4], 2: corners[4], 9: corners[9]}} if shared else {km.SINGLE: corners}
    found = km.pass_stats(points, fits, 5, shared=shared, with_sse=True)
    again = km.block_stats(points, fits, 5)
    assert all(again[g][c][3] == found[g][c][3] for g in fits for c in found[g])
    assigned = km.assign(points, fits, shared=shared)
    fit = F.col("_fit") if shared else F.lit(km.SINGLE)
    squares = F.sum(F.col("distance") * F.col("distance")).alias("sse")
    sums = [F.sum(F.col("features")[i]) for i in range(5)]
    rows = assigned.groupBy(fit.alias("fit"), "cluster_id").agg(F.count("*").alias("n"), F.array(*sums).alias("sums"), squares).collect()
    assert {(g, c) for g, own in found.items() for c in own} == {(r.fit, r.cluster_id) for r in rows}
    for r in rows:
        size, total, sse, _ = found[r.fit][r.cluster_id]
        assert (size, total) == (r.n, r.sums) and sse == pytest.approx(r.sse)
    points.unpersist()
