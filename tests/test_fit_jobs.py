"""End-to-end fit jobs checked against a NumPy loop and pandas scoring."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from centrum.plans import fit_jobs
from centrum.sources import sinks
from tests import lloyd_numpy as ref
from tests.compare import duck
from tests.test_kmeans import CURRENT_POINTS, seeded


@pytest.fixture(scope="module")
def frame(data_root):
    con = duck(os.path.join(data_root, "sf0.01"))
    cur = con.execute(CURRENT_POINTS)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=cols)


def score_frame(df: pd.DataFrame, support: pd.Series) -> dict:
    """cluster -> (label, precision, recall, f) by the majority rule, ties to the last label."""
    out = {}
    for c, g in df[df.label.notna()].groupby("cluster"):
        counts = g.label.value_counts()
        best = max(counts.items(), key=lambda kv: (kv[1], kv[0]))
        p, r = best[1] / len(g), best[1] / support[best[0]]
        out[c] = (best[0], p, r, 2 * p * r / (p + r))
    return out


def test_flagship_scores(spark, sf_mid, frame):
    x = frame[["dim1", "dim2", "dim3", "dim4"]].to_numpy(float)
    ids = frame.point_id.tolist()
    cents, sizes, _, _, lab, _ = ref.lloyd(x, seeded(ids, x, 6), 20)
    expected = score_frame(frame.assign(cluster=lab), frame.label.value_counts())
    got = {r.cluster_id: r for r in fit_jobs.cluster_and_score_table(spark, sf_mid).collect()}
    assert sorted(got) == sorted(cents)
    for c, (label, p, r, f) in expected.items():
        row = got[c]
        assert row.size == sizes[c]
        assert list(row.centroid) == pytest.approx(cents[c].tolist(), rel=1e-9)
        assert (row.label, row.precision, row.recall, row.f_score) == pytest.approx((label, p, r, f))


def test_scores_per_dataset(spark, sf_mid, frame):
    got = {(r.dataset, r.cluster_id): r for r in fit_jobs.evaluate_per_dataset(spark, sf_mid).collect()}
    n = 0
    for d, g in frame.groupby("dataset"):
        x = g[["dim1", "dim2", "dim3", "dim4"]].to_numpy(float)
        ids = g.point_id.tolist()
        _, _, _, _, lab, _ = ref.lloyd(x, seeded(ids, x, 3), 20)
        exp = score_frame(g.assign(cluster=lab), g.label.value_counts())
        for c, (label, p, r, f) in exp.items():
            row = got[(d, c)]
            assert (row.label, row.precision, row.recall, row.f_score) == pytest.approx((label, p, r, f))
            n += 1
    assert n == len(got)


def test_classifier_and_accuracy_agree(spark, sf_mid, frame):
    train = frame[(frame.point_id % 5 != 0) & frame.label.notna()]
    x = train[["dim1", "dim2", "dim3", "dim4"]].to_numpy(float)
    cents, _, _, _, lab, _ = ref.lloyd(x, seeded(train.point_id.tolist(), x, 6), 20)
    names = {c: lbl for c, (lbl, *_rest) in score_frame(train.assign(cluster=lab), train.label.value_counts()).items()}
    test = frame[frame.point_id % 5 == 0]
    ids = sorted(cents)
    tlab, _ = ref.nearest(test[["dim1", "dim2", "dim3", "dim4"]].to_numpy(float), ids, np.array([cents[c] for c in ids]))
    pred = {r.point_id: r for r in fit_jobs.cluster_label_classifier(spark, sf_mid).collect()}
    assert len(pred) == len(test)
    for pid, c in zip(test.point_id, tlab):
        assert pred[pid].cluster_id == c and pred[pid].predicted_label == names.get(c)
    acc = {r.label: r for r in fit_jobs.classifier_accuracy(spark, sf_mid).collect()}
    labelled = test.assign(pred=[names.get(c) for c in tlab])
    labelled = labelled[labelled.label.notna()]
    for label, g in labelled.groupby("label"):
        assert (acc[label].n, acc[label].correct) == (len(g), int((g.pred == g.label).sum()))


def test_vectors_fit_matches_numpy(spark, data_root):
    con = duck(os.path.join(data_root, "sf0.01"))
    rows = con.execute("""
        SELECT vec_id, features FROM point_vectors
        WHERE features IS NOT NULL AND len(features) = 12
          AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))
        ORDER BY vec_id
    """).fetchall()
    ids = [r[0] for r in rows]
    x = np.array([r[1] for r in rows], dtype=float)
    cents, sizes, it, _, _, _ = ref.lloyd(x, seeded(ids, x, 8), 30)
    got = {r.cluster_id: r for r in fit_jobs.kmeans_vectors(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert sorted(got) == sorted(cents)
    for c in cents:
        assert list(got[c].centroid) == pytest.approx(cents[c].tolist(), rel=1e-9, abs=1e-9)
        assert (got[c].size, got[c].iterations) == (sizes[c], it)


def text_points(con):
    rows = con.execute("""
        WITH prep AS (
          SELECT line_id, regexp_replace(regexp_replace(value, '\\r$', ''), ',+$', '') AS line FROM specimen_lines
        ), f AS (
          SELECT line_id, string_split(line, ',') AS parts FROM prep WHERE NOT regexp_full_match(line, '\\s*')
        ), g AS (
          SELECT line_id, parts[1:len(parts) - 1] AS nums, parts[len(parts)] AS label FROM f WHERE len(parts) = 5
        )
        SELECT line_id, nums, label FROM g
        WHERE list_bool_and(list_transform(nums, lambda x: regexp_full_match(trim(x, E' \\t'),
              '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?|NaN|[+-]?Infinity')))
        ORDER BY line_id
    """).fetchall()
    keep = []
    for lid, nums, label in rows:
        v = [float(s.strip()) for s in nums]
        if all(np.isfinite(v)):
            keep.append((lid, v, label))
    return keep


def test_text_job_writes_all_outputs(spark, data_root, tmp_path):
    sf = os.path.join(data_root, "sf0.01")
    pts = text_points(duck(sf))
    ids = [p[0] for p in pts]
    x = np.array([p[1] for p in pts])
    cents, sizes, it, conv, _, _ = ref.lloyd(x, seeded(ids, x, 3), 300, tol=1e-15, stop="any")
    root = str(tmp_path / "job")
    got = {r.cluster_id: r for r in fit_jobs.kmeans_text_job(spark, sf, out_dir=root).collect()}
    for c in cents:
        assert list(got[c].centroid) == pytest.approx(cents[c].tolist(), rel=1e-9)
        assert (got[c].size, got[c].iterations, got[c].converged) == (sizes[c], it, conv)
    for folder in ("initial_centroids", "clusters", "final_centroids", "report", "quarantine"):
        assert os.path.isdir(os.path.join(root, folder))
    report = spark.read.text(os.path.join(root, "report")).first().value
    assert report.startswith(f"{it} Iterations took ") and report.endswith(" seconds")
    cluster_lines = spark.read.text(os.path.join(root, "clusters")).collect()
    assert len(cluster_lines) == len(cents)
    members = sum(len(r.value.split("#,", 1)[1].rstrip(")").split("#")) for r in cluster_lines)
    assert members == len(pts)


def test_refit_from_seed_file_scores(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    pts = text_points(duck(sf))
    x = np.array([p[1] for p in pts])
    init = dict(fit_jobs._start_set(spark, sf, "start-00"))
    cents, sizes, it, _, lab, _ = ref.lloyd(x, {c: np.array(v) for c, v in init.items()}, 100)
    df = pd.DataFrame({"label": [p[2] for p in pts], "cluster": lab})
    exp = score_frame(df, df.label.value_counts())
    got = {r.cluster_id: r for r in fit_jobs.refit_from_seed_file(spark, sf).collect()}
    for c, (label, p, r, f) in exp.items():
        assert (got[c].label, got[c].precision, got[c].recall, got[c].f_score) == pytest.approx((label, p, r, f))
        assert (got[c].size, got[c].iterations) == (sizes[c], it)


def test_register_model_replaces_only_its_rows(spark, sf_small):
    merged = fit_jobs.register_model(spark, sf_small)
    first = merged.collect()
    table = spark.read.parquet(os.path.join(sf_small, "centroid_sets.parquet"))
    fitted = sorted((r.cluster_id, list(r.centroid)) for r in first if r.model_id == "m-4d-fit")
    again = fit_jobs.merge_model(merged, fitted, "m-4d-fit").collect()
    key = lambda r: (r.model_id, r.cluster_id, tuple(r.centroid))
    assert sorted(map(key, first)) == sorted(map(key, again))
    assert {r.model_id for r in first} == {r.model_id for r in table.collect()} | {"m-4d-fit"}

