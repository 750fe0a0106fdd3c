"""Quality measures, number text and cluster-file export against brute force."""

from __future__ import annotations

import glob
import math
import os
import re
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from centrum.functions.text import format_vector
from centrum.plans import table_jobs
from centrum.sources import sinks


def _silhouette_brute(rows):
    """Per (run, cluster): size and mean silhouette under squared Euclidean distance."""
    out = {}
    for run in sorted({r[0] for r in rows}):
        pts = [(c, np.array(f)) for rr, _, c, f in rows if rr == run]
        clusters = sorted({c for c, _ in pts})
        scores = {c: [] for c in clusters}
        for i, (ci, xi) in enumerate(pts):
            means = {}
            for c in clusters:
                d = [float(np.sum((xi - xj) ** 2)) for j, (cj, xj) in enumerate(pts) if cj == c and j != i]
                means[c] = sum(d) / len(d) if d else None
            a = means[ci]
            others = [means[c] for c in clusters if c != ci and means[c] is not None]
            if a is None or not others:
                s = 0.0
            else:
                b = min(others)
                s = (b - a) / max(a, b) if max(a, b) > 0 else 0.0
            scores[ci].append(s)
        for c in clusters:
            out[(run, c)] = (len(scores[c]), sum(scores[c]) / len(scores[c]))
    return out


def _current_valid(sf_dir: str) -> pd.DataFrame:
    m = pd.read_parquet(os.path.join(sf_dir, "measurements.parquet"))
    cur = m.sort_values(["point_id", "ingested_at"]).groupby("point_id").tail(1)
    dims = ["dim1", "dim2", "dim3", "dim4"]
    ok = np.isfinite(cur[dims].astype(float)).all(axis=1)
    return cur[ok]


def test_distinct_vectors_near_exact_count(spark, sf_small):
    cur = _current_valid(sf_small)
    dims = ["dim1", "dim2", "dim3", "dim4"]
    exact = {
        ds: (len(g), len(set(map(tuple, (g[dims].to_numpy() + 0.0).tolist()))))
        for ds, g in cur.groupby("dataset")
    }
    got = {r.dataset: r for r in table_jobs.approx_distinct_vectors(spark, sf_small).collect()}
    assert set(got) == set(exact)
    for ds, (points, distinct) in exact.items():
        assert got[ds].points == points
        assert abs(got[ds].approx_distinct - distinct) <= max(2, 0.05 * distinct)


def _jvm_text(x: float) -> str:
    """Shortest round-trip digits in the JVM's layout, written independently for the test."""
    x = float(x)
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    d = Decimal(repr(abs(x)))
    digits = "".join(map(str, d.as_tuple().digits)).lstrip("0").rstrip("0") or "0"
    e = d.adjusted()
    sign = "-" if x < 0 else ""
    if 1e-3 <= abs(x) < 1e7:
        if e >= 0:
            whole = digits[: e + 1].ljust(e + 1, "0")
            frac = digits[e + 1 :] or "0"
        else:
            whole, frac = "0", "0" * (-e - 1) + digits
        return f"{sign}{whole}.{frac}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{e}"


def test_format_vector_writes_jvm_notation(spark):
    vectors = [
        [5.0, 0.25, 1e-4, 1e7],
        [5.1, -3.5, 0.001, 9999999.0],
        [123456.789, 1.25e7, 0.0, -0.0],
        [1e-300, 2.5e300, 0.1 + 0.2, 100.0],
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "i INT, features ARRAY<DOUBLE>")
    got = {r.i: r.t for r in df.select("i", format_vector(F.col("features")).alias("t")).collect()}
    assert got[0] == "5.0,0.25,1.0E-4,1.0E7"
    for i, v in enumerate(vectors):
        assert got[i] == ",".join(_jvm_text(x) for x in v)


def test_format_vector_null_element_gives_null(spark):
    df = spark.createDataFrame([([1.0, None],), (None,)], "features ARRAY<DOUBLE>")
    assert [r.t for r in df.select(format_vector(F.col("features")).alias("t")).collect()] == [None, None]


def test_format_points_round_trips(spark, sf_small):
    got = table_jobs.format_points(spark, sf_small).collect()
    src = {
        r.vec_id: r.features
        for r in spark.read.parquet(os.path.join(sf_small, "point_vectors.parquet")).select("vec_id", "features").collect()
    }
    assert len(got) == len(src)
    for r in got:
        v = src[r.vec_id]
        if v is None or any(x is None for x in v):
            assert r.point_text is None
            continue
        assert r.point_text == ",".join(_jvm_text(x) for x in v)
        back = [float(t.replace("Infinity", "inf")) for t in r.point_text.split(",")] if v else []
        assert all((math.isnan(a) and math.isnan(b)) or a == b for a, b in zip(back, v, strict=True))


NUMBER = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")


def _clean_points(sf_dir: str) -> dict[str, list[tuple[float, ...]]]:
    """Per specimen file: vectors of lines with exactly four finite numbers before the label."""
    lines = pd.read_parquet(os.path.join(sf_dir, "specimen_lines.parquet"))
    out: dict[str, list[tuple[float, ...]]] = {}
    for f, value in zip(lines["source_file"], lines["value"], strict=True):
        line = re.sub(r",+$", "", re.sub(r"\r$", "", value))
        if not line.strip():
            continue
        fields = line.split(",")[:-1]
        if len(fields) != 4 or not all(NUMBER.match(x.strip()) for x in fields):
            continue
        v = tuple(float(x.strip()) for x in fields)
        if all(math.isfinite(x) for x in v):
            out.setdefault(f, []).append(v)
    return out


def test_write_clusters_against_numpy(spark, sf_small):
    out = sinks.new_output_dir(spark, "test-clusters")
    written = table_jobs.write_clusters(spark, sf_small, "m-4d-00", out_dir=out).collect()
    cents = (
        pd.read_parquet(os.path.join(sf_small, "centroid_sets.parquet"))
        .query("model_id == 'm-4d-00'")
        .drop_duplicates("cluster_id")
        .sort_values("cluster_id")
    )
    ids = cents["cluster_id"].tolist()
    c = np.array(cents["centroid"].tolist())
    members: dict[str, list[tuple[float, ...]]] = {}
    for r in written:
        m = re.fullmatch(r"\((.*?)#,(.*)\)", r.line)
        assert m is not None
        assert m.group(1) == ",".join(_jvm_text(x) for x in c[ids.index(r.cluster_id)])
        texts = m.group(2).split("#")
        assert texts == sorted(texts)
        for t in texts:
            v = np.array([float(x) for x in t.split(",")])
            d = np.sqrt(((c - v) ** 2).sum(axis=1))
            assert ids[int(np.argmin(d))] == r.cluster_id
            members.setdefault(r.source_file, []).append(tuple(v))
    expected = _clean_points(sf_small)
    assert {f: sorted(v) for f, v in members.items()} == {f: sorted(v) for f, v in expected.items()}
    text_lines = []
    for path in glob.glob(os.path.join(out.replace("file:", ""), "text", "*", "part-*")):
        with open(path) as fh:
            text_lines.extend(fh.read().splitlines())
    assert sorted(text_lines) == sorted(r.line for r in written)
