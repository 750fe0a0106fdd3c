"""Current-state views: latest row per key, ties and nulls."""

from __future__ import annotations

import datetime as dt

from centrum.sources.tables import current_memberships, run_membership

T0 = dt.datetime(2026, 1, 1)
T1 = dt.datetime(2026, 1, 2)

# Made-up run rows: a re-assignment, a tie on assigned_at, a null cluster and a null point id.
ROWS = [
    ("a", 1, 0, T0), ("a", 1, 2, T1),
    ("a", 2, 1, T1), ("a", 2, 3, T1),
    ("a", 3, None, T1), ("a", 3, 0, T0),
    ("a", 4, None, T1), ("a", 4, 5, T1),
    ("a", None, 7, T1),
    ("b", 1, 9, T0),
]
SCHEMA = "run_id STRING, point_id BIGINT, cluster_id INT, assigned_at TIMESTAMP"


def test_run_membership_latest_row_ties_to_higher_cluster(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.point_id: r.cluster_id for r in run_membership(df, "a", keep_null=True).collect()}
    assert got == {1: 2, 2: 3, 3: None, 4: 5}
    assert {r.point_id: r.cluster_id for r in run_membership(df, "a").collect()} == {1: 2, 2: 3, 4: 5}


def test_run_membership_agrees_with_all_runs_view(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    every = {(r.run_id, r.point_id): r.cluster_id for r in current_memberships(df, keep_null=True).collect()}
    for run in ("a", "b"):
        one = {(run, r.point_id): r.cluster_id for r in run_membership(df, run, keep_null=True).collect()}
        assert one == {k: v for k, v in every.items() if k[0] == run}
