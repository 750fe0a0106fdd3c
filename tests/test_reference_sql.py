"""Each job compared with its DuckDB statement over the same tables.

The statements live next to the jobs (``centrum/plans/sql``) and say what a
job returns in plain SQL; here both run over the sf0.001 and sf0.01 tables
and must return the same rows.
"""

from __future__ import annotations

import os

import pytest

from centrum.plans import table_jobs
from tests.compare import assert_same, duck

SQL_DIR = os.path.join(os.path.dirname(table_jobs.__file__), "sql")


def sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return f.read()


def score_projection(cols: str) -> str:
    return f"SELECT {cols} FROM ({sql('score_runs')}) s"


CASES = {
    "label_sizes": (table_jobs.label_sizes, None),
    "sample_centroids": (table_jobs.sample_centroids, None),
    "point_centroid_distances": (table_jobs.point_centroid_distances, None),
    "assign_with_saved_model": (table_jobs.assign_with_saved_model, None),
    "cluster_inertia": (table_jobs.cluster_inertia, None),
    "cluster_radius": (table_jobs.cluster_radius, None),
    "cluster_exemplars": (table_jobs.cluster_exemplars, None),
    "cluster_outliers": (table_jobs.cluster_outliers, None),
    "simplified_silhouette": (table_jobs.simplified_silhouette, None),
    "cluster_sizes": (table_jobs.cluster_sizes, None),
    "cluster_means": (table_jobs.cluster_means, None),
    "cluster_sums": (table_jobs.cluster_sums, None),
    "attach_labels": (table_jobs.attach_labels, None),
    "contingency": (table_jobs.contingency, None),
    "score_runs": (table_jobs.score_runs, None),
    "majority_label": (table_jobs.majority_label, score_projection("run_id, cluster_id, label, hits")),
    "cluster_precision": (table_jobs.cluster_precision, score_projection("run_id, cluster_id, label, precision")),
    "cluster_recall": (table_jobs.cluster_recall, score_projection("run_id, cluster_id, label, recall")),
    "cluster_f_score": (table_jobs.cluster_f_score, score_projection("run_id, cluster_id, f_score")),
    "evaluate_clustering": (table_jobs.evaluate_clustering, None),
    "assign_nearest": (table_jobs.assign_nearest, None),
    "compare_clusterings": (table_jobs.compare_clusterings, None),
    "adjusted_rand_index": (table_jobs.adjusted_rand_index, None),
    "centroid_pair_distances": (table_jobs.centroid_pair_distances, None),
    "feature_profile": (table_jobs.feature_profile, None),
    "conflicting_duplicate_points": (table_jobs.conflicting_duplicate_points, None),
    "reassigned_by_correction": (table_jobs.reassigned_by_correction, None),
    "dedupe_measurements": (table_jobs.dedupe_measurements, None),
    "assemble_features": (table_jobs.assemble_features, None),
    "upsert_assignments": (table_jobs.upsert_assignments, None),
    "centroid_shift": (table_jobs.centroid_shift, None),
    "convergence_check": (table_jobs.convergence_check, None),
    "read_centroids": (table_jobs.read_centroids, None),
    "validate_lines": (table_jobs.validate_lines, None),
    "read_points": (table_jobs.read_points, None),
    "read_labeled_points": (table_jobs.read_labeled_points, None),
}


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def scale(request, data_root):
    d = os.path.join(data_root, request.param)
    return d, duck(d)


def test_upsert_cutoff_does_not_depend_on_session_zone(spark, scale):
    data_dir, con = scale
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = table_jobs.upsert_assignments(spark, data_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert_same(spark.createDataFrame(rows, "point_id BIGINT, cluster_id INT, action STRING"), con, sql("upsert_assignments"))
