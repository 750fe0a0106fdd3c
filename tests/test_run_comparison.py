"""Aligned cluster numbers against all permutations, and score intervals against redrawn points."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import numpy as np

from centrum.operators import evaluate
from centrum.operators.compare import align_numbers, best_numbering
from centrum.plans import file_jobs, table_jobs


def plain_numbering(shared):
    """Try every choice of columns."""
    choices = permutations(range(len(shared[0])), len(shared))
    return list(min(choices, key=lambda p: (-sum(row[j] for row, j in zip(shared, p, strict=True)), p)))


def test_numbering_is_the_best_of_all():
    rng = random.Random(1)
    for _ in range(400):
        m = rng.randint(1, 6)
        shared = [[rng.choice([0, 0, 1, 2, 5, 10**12]) for _ in range(m)] for _ in range(rng.randint(1, m))]
        assert best_numbering(shared) == plain_numbering(shared)


def test_runs_are_numbered_like_the_first(spark):
    rng = random.Random(2)
    rows = []
    for file in ("f", "g"):
        for run, k in (("a", 3), ("b", 5), ("c", 2), ("B", 4)):
            rows += [(file, run, c, [float(rng.randrange(6))]) for c in range(k) for _ in range(rng.randint(1, 12))]
    members = spark.createDataFrame(rows, "source_file string, run_name string, cluster_id int, features array<double>")
    found = {(r.source_file, r.run_name, r.cluster_id): (r.aligned_id, r["size"], r.shared) for r in align_numbers(members, ["source_file"]).collect()}
    held = {}
    for file, run, c, v in rows:
        held.setdefault((file, run, c), Counter())[v[0]] += 1
    assert found.keys() == held.keys()
    for file in ("f", "g"):
        for run, k in (("a", 3), ("b", 5), ("c", 2), ("B", 4)):
            overlap = [[(held[file, run, c] & held.get((file, "B", j), Counter())).total() for j in range(max(k, 4))] for c in range(k)]
            numbers = list(range(4)) if run == "B" else plain_numbering(overlap)
            for c, j in enumerate(numbers):
                assert found[file, run, c] == (j, held[file, run, c].total(), overlap[c][j])


def test_members_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    schema = "source_file string, run_name string, cluster_id int, features array<double>"
    rows = [("f", run, i % 2, [float(i)]) for run in "abc" for i in range(10)]
    members = spark.createDataFrame(rows, schema).mapInArrow(count, schema)
    assert len(align_numbers(members, ["source_file"]).collect()) == 6
    assert read.value == 30


def test_file_runs_have_distinct_numbers(spark, sf_small):
    found = file_jobs.align_cluster_numbers(spark, sf_small).toPandas()
    assert len(found) and not found.duplicated(["source_file", "run_name", "aligned_id"]).any()
    base = found[found.run_name == found.groupby("source_file").run_name.transform("min")]
    assert (base.aligned_id == base.cluster_id).all() and (base.shared == base["size"]).all()


def test_intervals_agree_with_redrawn_points(spark):
    rng = np.random.default_rng(4)
    cluster = rng.choice([0, 1, 2, -1], 600, p=[0.5, 0.3, 0.02, 0.18])  # -1: in no cluster
    label = np.where(rng.random(600) < 0.75, np.maximum(cluster, 0), rng.integers(0, 3, 600))
    cells = Counter(zip(cluster.tolist(), label.tolist(), strict=True))
    counts = spark.createDataFrame([("r", c, str(v), n) for (c, v), n in cells.items() if c >= 0], "run_id string, cluster_id int, label string, n long")
    supports = spark.createDataFrame([(str(v), int((label == v).sum())) for v in range(3)], "label string, support long")
    rows, again = ({r.cluster_id: r for r in evaluate.score_intervals(c, supports).collect()} for c in (counts, counts.repartition(3)))
    assert rows == again
    assert rows.keys() == {0, 1, 2}
    for c, r in rows.items():
        scores = []
        for _ in range(4000):
            drawn = rng.integers(0, 600, 600)
            own, right = cluster[drawn] == c, label[drawn] == int(r.label)
            hits = (own & right).sum()
            if hits:
                scores.append((hits / own.sum(), hits / right.sum(), 2 * hits / (own.sum() + right.sum())))
        low, high = np.quantile(scores, [0.025, 0.975], axis=0)
        for i, name in enumerate(evaluate.SCORES):
            allowed = max(0.15 * (high[i] - low[i]), 1 / r["size"])
            assert abs(r[f"{name}_low"] - low[i]) <= allowed and abs(r[f"{name}_high"] - high[i]) <= allowed


def test_intervals_hold_the_scores(spark, sf_small):
    scores = {(r.run_id, r.cluster_id): r for r in table_jobs.score_runs(spark, sf_small).collect()}
    found = table_jobs.score_intervals(spark, sf_small).collect()
    assert {(r.run_id, r.cluster_id) for r in found} == scores.keys()
    for r in found:
        for name in evaluate.SCORES:
            assert r[f"{name}_low"] <= scores[r.run_id, r.cluster_id][name] <= r[f"{name}_high"]
