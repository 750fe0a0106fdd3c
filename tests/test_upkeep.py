"""Upkeep and file jobs against brute force on small invented tables."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pytest

from centrum.plans import file_jobs, table_jobs
from tests import lloyd_numpy as ref

START = datetime(2026, 1, 30, 12, tzinfo=timezone.utc)
MEASUREMENTS = "point_id LONG, dim1 DOUBLE, dim2 DOUBLE, dim3 DOUBLE, dim4 DOUBLE, label STRING, ingested_at TIMESTAMP"
SEEDS = [[1.0, 1.0, 1.0, 1.0], [5.0, 5.0, 5.0, 5.0], [99.0, 99.0, 99.0, 99.0]]


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def feed():
    """Deliveries with corrections, an invalid correction now and then, repeats, and days without any."""
    rng = random.Random(7)
    rows = []
    for point in range(60):
        for _ in range(rng.randint(1, 4)):
            at = START + timedelta(days=rng.choice([0, 1, 2, 5, 9, 31, 40]), seconds=rng.randint(0, 40_000))
            x = [round(rng.gauss(rng.choice([1, 5]), 0.6), 2) for _ in range(4)]
            if rng.random() < 0.15:
                x[rng.randrange(4)] = rng.choice([None, float("nan"), float("inf")])
            rows += [(point, *x, None, at)] * rng.choice([1, 1, 2])
    return rows


@pytest.fixture(scope="module")
def folder(spark, feed, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("upkeep"))
    save(spark, path, "measurements", feed, MEASUREMENTS)
    lines = [("start-00", i + 1, ",".join(map(str, v))) for i, v in enumerate(SEEDS)]
    lines += [("other", 2, "4,4.0,4e0, 4 ,"), ("other", 1, "2,2,2,2\r"), ("wide", 1, "1,2,3,4,5")]
    save(spark, path, "start_lines", lines, "start_set STRING, line_no LONG, value STRING")
    models = [("m-4d-a", i, v, START) for i, v in enumerate(SEEDS)] + [("m-4d-b", 4, SEEDS[1], START), ("m-x", 0, [1.0], START)]
    save(spark, path, "centroid_sets", models, "model_id STRING, cluster_id INT, centroid ARRAY<DOUBLE>, saved_at TIMESTAMP")
    return path


def state(feed, end):
    """point_id -> vector of every valid point as known before ``end``."""
    newest = {}
    for point, *x, _, at in feed:
        if at < end and (point not in newest or at > newest[point][0]):
            newest[point] = (at, x)
    return {p: x for p, (_, x) in newest.items() if all(v is not None and np.isfinite(v) for v in x)}


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    """Two specimen files and the cluster files of runs over them."""
    path = str(tmp_path_factory.mktemp("files"))
    good = ["1,1,1,1,a", "1.0,1,1,1,b", "2,1,1,1,a,,\r", "8,8,8,8,b", "9,8,8,8,b"]
    lines = [("f", i, v) for i, v in enumerate([*good, "", "x,1,1,1,a", "NaN,1,1,1,a", "1,1,a"], 1)] + [("g", 1, "3,3,3,3,a")]
    save(spark, path, "specimen_lines", lines, "source_file STRING, line_no LONG, value STRING")
    save(spark, path, "start_lines", [("s", 1, "0,0,0,0"), ("s", 2, "9,9,9,9")], "start_set STRING, line_no LONG, value STRING")
    same = ["(8.0,8.0,8.0,8.0#,8.0,8.0,8.0,8.0#9.00,8,8,8#7.0,7.0,7.0,7.0)", "(1.0,1.0,1.0,1.0#,1.0,1.0,1.0,1.0#1.0,1.0,1.0,1.0#2.0,1.0,1.0,1.0)"]
    mixed = ["(1.0,1.0,1.0,1.0#,1.0,1.0,1.0,1.0#8.0,8.0,8.0,8.0#9.0,8.0,8.0,8.0)", "(2.0,1.0,1.0,1.0#,2.0,1.0,1.0,1.0)"]
    seeded = [("f", f"f/{run}", "s", i + 1, v) for run, own in (("s1", same), ("s2", mixed)) for i, v in enumerate(own)]
    save(spark, path, "seeded_cluster_lines", seeded, "source_file STRING, run_name STRING, start_set STRING, line_no INT, value STRING")
    stored = [("g", "g/r1", 1, "(3.0,3.0,3.0,3.0#,3.0,3.0,3.0,3.0#1.0,1.0,1.0,1.0#1.0,1.0,1.0,1.0)"), ("gone", "gone/r1", 2, "(1.0#,1.0)")]
    save(spark, path, "cluster_lines", stored, "source_file STRING, run_name STRING, line_no INT, value STRING")
    return path


def test_unknown_members(spark, files):
    got = {(r.run_name, r.cluster_id, tuple(r.features), r.members) for r in file_jobs.unknown_cluster_members(spark, files).collect()}
    assert got == {("f/s1", 0, (7.0,) * 4, 1), ("g/r1", 0, (1.0,) * 4, 2), ("gone/r1", 1, (1.0,), 1)}


def test_unknown_members_of_odd_vectors_and_their_plan(spark, tmp_path):
    # Made-up lines: repeated lines and members, a negative zero, too few and too many numbers.
    folder = str(tmp_path)
    lines = [("f", n, "0,1,1,1,a") for n in (1, 1, 2)] + [(None, 3, "5,5,5,5,a"), ("f", 4, None)]
    save(spark, folder, "specimen_lines", lines, "source_file STRING, line_no LONG, value STRING")
    value = "(1.0#,-0.0,1,1,1#0.0,1,1,1#0,1,1#0,1,1,1,1#-0.0,2,2,2#0,2,2,2#NaN,1,1,1#NaN,1,1,1)"
    runs = [("f", "f/r1", 1, value), ("f", "f/r1", 1, value), (None, "r2", 1, "(1#,5,5,5,5)"), ("f", "f/r3", 1, None)]
    save(spark, folder, "cluster_lines", runs, "source_file STRING, run_name STRING, line_no INT, value STRING")
    save(spark, folder, "seeded_cluster_lines", [], "source_file STRING, run_name STRING, line_no INT, value STRING")
    found = file_jobs.unknown_cluster_members(spark, folder)
    got = {(r.run_name, str(r.features), r.members) for r in found.collect()}
    assert got == {
        ("f/r1", "[0.0, 1.0, 1.0]", 2), ("f/r1", "[0.0, 1.0, 1.0, 1.0, 1.0]", 2), ("f/r1", "[0.0, 2.0, 2.0, 2.0]", 4),
        ("f/r1", "[nan, 1.0, 1.0, 1.0]", 4), ("r2", "[5.0, 5.0, 5.0, 5.0]", 1),
    }
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = file_jobs.unknown_cluster_members(spark, folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    above, below = plan.split("SortMergeJoin")
    assert "Aggregate" in above and "Aggregate" not in below
    assert not [line for line in below.splitlines() if "Sort [" in line and "transform(" in line]


def test_scoring_fails_on_unknown_members_and_sorts_by_numbers(spark, tmp_path):
    # Made-up lines: a vector with two labels, of which the last counts, and a negative zero.
    lines = [("f", 1, "0,1,1,1,a"), ("f", 3, "-0.0,1,1,1,b"), ("f", 2, "0,1,1,1,c"), ("f", 4, "2,2,2,2,a"), ("f", 5, "1,1,1,1,1,a")]
    value = "(1.0#,0,1,1,1#-0,1,1,1#2,2,2,2{})"
    for name, more in (("known", ""), ("unknown", "#3,3,3,3"), ("longer", "#2,2,2,2,2")):
        folder = str(tmp_path / name)
        save(spark, folder, "specimen_lines", [(i, *x) for i, x in enumerate(lines)], "line_id LONG, source_file STRING, line_no LONG, value STRING")
        save(spark, folder, "cluster_lines", [("f", "f/r1", 1, value.format(more))], "source_file STRING, run_name STRING, line_no INT, value STRING")
    (row,) = table_jobs.score_cluster_file(spark, str(tmp_path / "known")).collect()
    assert (row.label, row.size, row.precision, row.recall) == ("b", 3, 2 / 3, 2.0)
    for name in ("unknown", "longer"):
        with pytest.raises(Exception, match="member has no truth row"):
            table_jobs.score_cluster_file(spark, str(tmp_path / name)).collect()
    plan = table_jobs.score_cluster_file(spark, str(tmp_path / "known"))._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Sort [" in line and "transform(" in line]


def test_refit_agreement(spark, files):
    got = {r.run_name: r for r in file_jobs.refit_agreement(spark, files).collect()}
    assert (got["f/s1"].n, got["f/s1"].adjusted_rand_index, got["f/s1"].overlap) == (5, 1.0, 1.0)
    # cells 1, 2 and 1 of 4 members: index 1, margins 3 and 2, expected 1
    assert (got["f/s2"].n, got["f/s2"].adjusted_rand_index, got["f/s2"].overlap) == (4, 0.0, 0.75)


def test_text_files_are_clustered_and_scored_from_their_path(spark, tmp_path):
    rng = random.Random(3)
    source = tmp_path / "in"
    source.mkdir()
    expected = {}
    for name in ("one+1.data", "two.data"):
        rows = [[round(rng.gauss(m, 0.5), 1) for _ in range(4)] for m in (1, 5, 9) for _ in range(30)]
        text = [",".join(map(str, x)) + f",kind-{rng.choice('ab')}" for x in rows]
        (source / name).write_bytes("\r\n".join([*text, "", "bad,1,2,3,a"]).encode())
        order = ref.md5_order(sorted(set(text)))[:3]
        seeds = {i: np.array(rows[text.index(sorted(set(text))[n])]) for i, n in enumerate(order)}
        *_, labels, _ = ref.lloyd(np.array(rows), seeds, 300, 1e-15, "any")
        last = {tuple(x): t.rsplit(",", 1)[1] for x, t in zip(rows, text, strict=True)}
        df = pd.DataFrame({"c": labels, "own": [t.rsplit(",", 1)[1] for t in text], "label": [last[tuple(x)] for x in rows]})
        for line, (_, g) in enumerate(df.groupby("c")):
            hits, label = max((n, v) for v, n in g.label.value_counts().items())
            expected[name, line] = (len(g), label, hits / len(g), hits / (df.own == label).sum())
    out = str(tmp_path / "out")
    got = file_jobs.cluster_text_files(spark, str(source), out_dir=out).collect()
    assert {(r.source_file, r.cluster_id): (r.size, r.label, r.precision, r.recall) for r in got} == expected
    assert spark.read.parquet(f"{out}/quarantine").count() == 2
    for name, lines in (("initial_centroids", 6), ("final_centroids", 6), ("clusters", 6), ("reports", 2)):
        assert spark.read.text(os.path.join(out, name)).count() == lines
