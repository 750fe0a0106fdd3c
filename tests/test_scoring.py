"""Label scores and clustering comparison on hand-made memberships."""

from __future__ import annotations

import pytest

from centrum.operators import compare as cmp
from centrum.operators import evaluate as ev

# Made-up memberships and labels for the test.
MEMBERS = [(0, 0, "setosa"), (1, 0, "virginica"), (2, 1, "setosa"), (3, 1, "versicolor"), (4, 2, "virginica"), (5, 2, "virginica")]


def scores(spark, members, truth):
    m = spark.createDataFrame([(p, c) for p, c, _ in members], "point_id BIGINT, cluster_id INT")
    t = spark.createDataFrame(truth, "point_id BIGINT, label STRING")
    labeled = m.join(t, "point_id")
    counts = ev.contingency_counts(labeled, ["cluster_id"])
    return {r.cluster_id: r for r in ev.score(counts, ev.label_sizes(t), keys=["cluster_id"]).collect()}


def test_majority_ties_go_to_the_last_label(spark):
    truth = [(p, lab) for p, _, lab in MEMBERS]
    s = scores(spark, MEMBERS, truth)
    assert (s[0].label, s[0].precision, s[0].recall, s[0].f_score) == pytest.approx(("virginica", 0.5, 1 / 3, 0.4))
    assert (s[1].label, s[1].precision, s[1].recall, s[1].f_score) == pytest.approx(("versicolor", 0.5, 1.0, 2 / 3))
    assert (s[2].label, s[2].precision, s[2].recall, s[2].f_score) == pytest.approx(("virginica", 1.0, 2 / 3, 0.8))


def test_recall_counts_unclustered_truth(spark):
    truth = [(p, lab) for p, _, lab in MEMBERS] + [(99, "versicolor")]
    assert scores(spark, MEMBERS, truth)[1].recall == pytest.approx(0.5)


def test_lookup_by_features_takes_last_label(spark):
    # Equal vectors under different rows, as a cluster file without ids sees them.
    truth = spark.createDataFrame(
        [(1, [1.0], "setosa"), (2, [1.0], "setosa"), (3, [1.0], "virginica"), (4, [5.0], "versicolor"), (5, [9.0], "versicolor")],
        "line_no BIGINT, features ARRAY<DOUBLE>, label STRING",
    )
    from pyspark.sql import functions as F

    by_vec = truth.groupBy("features").agg(F.max_by("label", "line_no").alias("label"))
    members = spark.createDataFrame(
        [(0, [1.0]), (0, [1.0]), (0, [1.0]), (1, [5.0]), (2, [9.0])], "cluster_id INT, features ARRAY<DOUBLE>"
    )
    labeled = ev.attach_labels(members, by_vec, on="features")
    counts = ev.contingency_counts(labeled, ["cluster_id"])
    s = {r.cluster_id: r for r in ev.score(counts, ev.label_sizes(truth), keys=["cluster_id"]).collect()}
    assert (s[0].label, s[0].precision, s[0].recall, s[0].f_score) == pytest.approx(("virginica", 1.0, 3.0, 1.5))


def test_unknown_member_fails(spark):
    members = spark.createDataFrame([(1, 0), (7, 0)], "point_id BIGINT, cluster_id INT")
    truth = spark.createDataFrame([(1, "a")], "point_id BIGINT, label STRING")
    with pytest.raises(Exception):
        ev.attach_labels(members, truth).count()


def test_compare_renumbered_clusterings(spark):
    a = spark.createDataFrame(list(enumerate([0, 0, 1, 1, 2, 2])), "point_id BIGINT, cluster_id INT")
    b = spark.createDataFrame(list(enumerate([2, 2, 0, 0, 0, 1])), "point_id BIGINT, cluster_id INT")
    got = {r.cluster_a: (r.cluster_b, r.shared, r.only_a, r.only_b, r.identical) for r in cmp.compare_clusterings(a, b).collect()}
    assert got == {0: (2, 2, 0, 0, True), 1: (0, 2, 0, 1, False), 2: (0, 1, 1, 2, False)}


def test_cluster_sharing_nothing_matches_lowest_b(spark):
    a = spark.createDataFrame([(0, 0), (1, 5)], "point_id BIGINT, cluster_id INT")
    b = spark.createDataFrame([(0, 3), (2, 4)], "point_id BIGINT, cluster_id INT")
    got = {r.cluster_a: (r.cluster_b, r.shared, r.only_a, r.only_b) for r in cmp.compare_clusterings(a, b).collect()}
    assert got[5] == (3, 0, 1, 1)


def test_compare_by_features_counts_repeats(spark):
    a = spark.createDataFrame([("f", 0, [1.0]), ("f", 0, [1.0]), ("f", 1, [2.0])], "source_file STRING, cluster_id INT, features ARRAY<DOUBLE>")
    b = spark.createDataFrame([("f", 0, [1.0]), ("f", 1, [1.0]), ("f", 1, [2.0])], "source_file STRING, cluster_id INT, features ARRAY<DOUBLE>")
    got = {r.cluster_a: (r.cluster_b, r.shared, r.only_a, r.only_b) for r in cmp.compare_by_features(a, b, ["source_file"]).collect()}
    assert got == {0: (0, 1, 1, 0), 1: (1, 1, 0, 1)}


def test_adjusted_rand_index_is_invariant_to_renumbering(spark):
    a = spark.createDataFrame(list(enumerate([0, 0, 1, 1, 2, 2, 2])), "point_id BIGINT, cluster_id INT")
    b = spark.createDataFrame(list(enumerate([5, 5, 7, 7, 9, 9, 9])), "point_id BIGINT, cluster_id INT")
    r = cmp.adjusted_rand_index(a, b).collect()[0]
    assert (r.n, r.rand_index, r.adjusted_rand_index) == pytest.approx((7, 1.0, 1.0))
    c = spark.createDataFrame(list(enumerate([0, 1, 0, 1, 0, 1, 0])), "point_id BIGINT, cluster_id INT")
    r2 = cmp.adjusted_rand_index(a, c).collect()[0]
    assert r2.adjusted_rand_index < 0.5
