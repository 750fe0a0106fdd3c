"""Jobs over the measurement tables that need no k-means fit.

Each job takes a SparkSession and the folder holding the tables and returns
a DataFrame.  Jobs whose purpose includes a write (a quarantine table, an
export folder, a merged table) perform it into a fresh folder under the
session's ``spark.checkpoint.dir`` and return the result read back from
storage.

Saved models are a few rows each, so they are read to the driver and
inlined into the assignment plan; the points themselves never leave the
executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.functions.text import format_vector
from centrum.functions.vectors import all_finite, md5_rank_key, nearest
from centrum.operators import aggregate as agg
from centrum.operators import assign as asg
from centrum.operators import compare as cmp
from centrum.operators import evaluate as ev
from centrum.operators import quality as q
from centrum.operators.large_models import assign_to_table
from centrum.sources import sinks
from centrum.sources import text as txt
from centrum.sources.tables import (
    DIMS,
    MAX_INLINE_CENTROIDS,
    current_labels,
    current_measurements,
    current_memberships,
    current_points,
    features_col,
    model_centroids,
    model_table,
    models_like,
    run_membership,
    table,
)


def _measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "measurements")


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_memberships(table(spark, data_dir, "run_assignments"))


def _model(spark: SparkSession, data_dir: str, model_id: str):
    return model_centroids(table(spark, data_dir, "centroid_sets"), model_id)


# --- sampling and assignment -------------------------------------------------


def sample_centroids(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """k seed centroids drawn from the current valid measurements, repeatably.

    The rows with the smallest md5 of ``'<seed>:<point_id>'`` are chosen, so
    the draw is a top-k (each task keeps k rows) rather than a sort.
    """
    pts = current_points(_measurements(spark, data_dir))
    rows = (
        pts.select(md5_rank_key(seed, F.col("point_id")).alias("_key"), "point_id", "features")
        .orderBy("_key", "point_id")
        .limit(k)
        .collect()
    )
    if not rows:
        raise ValueError("no valid points to sample centroids from")
    data = [(i, r.point_id, list(r.features)) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "cluster_id INT, point_id BIGINT, centroid ARRAY<DOUBLE>")


def point_centroid_distances(spark: SparkSession, data_dir: str, model_id: str = "m-4d-00") -> DataFrame:
    """Distance from every current valid measurement to every centroid of a model."""
    pts = current_points(_measurements(spark, data_dir))
    return asg.point_centroid_distances(pts, _model(spark, data_dir, model_id))


def assign_nearest(
    spark: SparkSession,
    data_dir: str,
    model_id: str = "m-12d-1",
    rejected_dir: str | None = None,
    inline: int = MAX_INLINE_CENTROIDS,
) -> DataFrame:
    """Nearest centroid of a saved model for each valid point vector.

    A model of more than ``inline`` centroids stays a table.

    Vectors that cannot be measured (null, wrong length, null or non-finite
    element) are written with their vec_id and reason to a rejected table.
    """
    vecs = table(spark, data_dir, "point_vectors").select("vec_id", "features")
    model = model_table(table(spark, data_dir, "centroid_sets"), model_id)
    large = model.limit(inline + 1).count() > inline
    cents = [] if large else _model(spark, data_dir, model_id)
    valid, rejected = asg.split_valid(vecs, len(model.first().centroid if large else cents[0][1]))
    sinks.write_table(
        rejected.select("vec_id", "reason"), rejected_dir or sinks.new_output_dir(spark, "rejected_vectors")
    )
    if large:
        return assign_to_table(valid, model).select("vec_id", "cluster_id", "distance")
    return asg.assign_nearest(valid, cents, keep=["vec_id"])


def centroid_shift(spark: SparkSession, data_dir: str, model_id: str = "m-4d-00") -> DataFrame:
    """One update pass from a saved model: new centroid and shift per centroid."""
    pts = current_points(_measurements(spark, data_dir))
    return asg.centroid_shift(pts, _model(spark, data_dir, model_id))


def convergence_check(spark: SparkSession, data_dir: str, prefix: str = "m-4d-", tol: float = 1e-15) -> DataFrame:
    """Smallest and largest shift of one pass for every 4-d saved model, in one scan."""
    pts = current_points(_measurements(spark, data_dir))
    models = models_like(table(spark, data_dir, "centroid_sets"), prefix)
    return asg.convergence_check(pts, models, tol)


def assign_with_saved_model(
    spark: SparkSession, data_dir: str, model_id: str = "m-4d-00", out_dir: str | None = None
) -> DataFrame:
    """Score current measurements with a saved model and write the assignments table."""
    pts = current_points(_measurements(spark, data_dir), extra=["dataset"])
    assigned = asg.assign_nearest(pts, _model(spark, data_dir, model_id), keep=["point_id", "dataset"])
    return sinks.write_table(assigned, out_dir or sinks.new_output_dir(spark, "assignments"))


def centroid_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between every pair of clusters of every saved model."""
    return asg.centroid_pair_distances(table(spark, data_dir, "centroid_sets"))


# --- stored runs -------------------------------------------------------------


def _run_members_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = current_points(_measurements(spark, data_dir))
    return agg.members_with_features(_members(spark, data_dir), pts)


def cluster_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise sum of member vectors per cluster of every stored run."""
    return agg.cluster_sums(_run_members_with_features(spark, data_dir))


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member count per cluster of every stored run."""
    return agg.cluster_sizes(_members(spark, data_dir))


def cluster_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the members' current readings per cluster of every stored run."""
    return agg.cluster_means(_run_members_with_features(spark, data_dir))


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run member's current label by point id; unknown members fail the job."""
    members = current_memberships(table(spark, data_dir, "run_assignments"), keep_null=True)
    truth = current_measurements(_measurements(spark, data_dir), ["label"]).select("point_id", "label")
    return ev.attach_labels(members, truth).select("run_id", "point_id", "cluster_id", "label")


def label_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support of each non-null current label."""
    return ev.label_sizes(current_labels(_measurements(spark, data_dir)))


def _labeled_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return _members(spark, data_dir).join(current_labels(_measurements(spark, data_dir)), "point_id")


def contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster-by-label counts per stored run, zero cells included."""
    return ev.contingency(_labeled_members(spark, data_dir))


def _run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = current_labels(_measurements(spark, data_dir))
    counts = ev.contingency_counts(_members(spark, data_dir).join(labels, "point_id"))
    return ev.score(counts, ev.label_sizes(labels))


def majority_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent current label per cluster of every stored run."""
    counts = ev.contingency_counts(_labeled_members(spark, data_dir))
    return ev.majority(counts).select("run_id", "cluster_id", "label", "hits")


def cluster_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of a cluster's labelled members carrying its majority label."""
    return _run_scores(spark, data_dir).select("run_id", "cluster_id", "label", "precision")


def cluster_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all points with a cluster's majority label that the cluster holds."""
    return _run_scores(spark, data_dir).select("run_id", "cluster_id", "label", "recall")


def cluster_f_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonic mean of precision and recall per cluster of every stored run."""
    return _run_scores(spark, data_dir).select("run_id", "cluster_id", "f_score")


def score_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full score table of every stored run against the current labels."""
    return _run_scores(spark, data_dir).select(
        "run_id", "cluster_id", ev.cluster_name().alias("cluster_name"), "label", "size", "hits",
        "precision", "recall", "f_score",
    )


def score_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """95 % intervals for the scores of every cluster of every stored run, to tell real differences from chance."""
    labels = current_labels(_measurements(spark, data_dir))
    counts = ev.contingency_counts(_members(spark, data_dir).join(labels, "point_id"))
    return ev.score_intervals(counts, ev.label_sizes(labels))


def evaluate_clustering(spark: SparkSession, data_dir: str, model_id: str = "m-12d-1") -> DataFrame:
    """Score a saved 12-d model's assignment of the point vectors against their grades."""
    vecs = table(spark, data_dir, "point_vectors").select("vec_id", "features", "label")
    cents = _model(spark, data_dir, model_id)
    valid, _ = asg.split_valid(vecs, len(cents[0][1]))
    assigned = asg.assign_nearest(valid, cents, keep=["vec_id", "label"])
    counts = ev.contingency_counts(assigned, ["cluster_id"])
    supports = ev.label_sizes(vecs)
    return ev.score(counts, supports, keys=["cluster_id"]).select(
        "cluster_id", ev.cluster_name().alias("cluster_name"), "label", "precision", "recall", "f_score"
    )


def compare_clusterings(spark: SparkSession, data_dir: str, run_a: str = "km-3a", run_b: str = "km-3b") -> DataFrame:
    """Align two stored runs: best-overlapping cluster of B for each cluster of A."""
    runs = table(spark, data_dir, "run_assignments")
    return cmp.compare_clusterings(run_membership(runs, run_a), run_membership(runs, run_b))


def adjusted_rand_index(spark: SparkSession, data_dir: str, run_a: str = "km-3a", run_b: str = "km-3b") -> DataFrame:
    """Rand index and adjusted Rand index of two stored runs over shared points."""
    runs = table(spark, data_dir, "run_assignments")
    return cmp.adjusted_rand_index(run_membership(runs, run_a), run_membership(runs, run_b))


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette (squared Euclidean) per cluster of every stored run."""
    return q.silhouette(_run_members_with_features(spark, data_dir))


# --- data quality ------------------------------------------------------------


def conflicting_duplicate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors recorded under several point ids with disagreeing labels."""
    pts = current_points(_measurements(spark, data_dir), extra=["label"])
    return q.conflicting_duplicates(pts)


def dedupe_measurements(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current state of the measurement feed, written as a table."""
    m = _measurements(spark, data_dir)
    cur = current_measurements(m, [c for c in m.columns if c != "point_id"], with_versions=True)
    cur = cur.select("point_id", "dataset", *DIMS, "label", "recorded_at", "ingested_at", "versions")
    return sinks.write_table(cur, out_dir or sinks.new_output_dir(spark, "measurements_current"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measurement row in point shape: id, 4-element vector, label."""
    m = _measurements(spark, data_dir)
    return m.select("point_id", features_col().alias("features"), "label")


def format_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each point vector rendered as comma-joined number text."""
    v = table(spark, data_dir, "point_vectors")
    return v.select("vec_id", format_vector(F.col("features")).alias("point_text"))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset and dimension: null, non-finite and usable counts and stats."""
    cur = current_measurements(_measurements(spark, data_dir), ["dataset", *DIMS])
    return q.feature_profile(cur).select(
        "dataset", "dim", "rows", "nulls", "non_finite", "min", "max", "mean", "stddev"
    )


def approx_distinct_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact point count and approximate distinct-vector count per dataset."""
    pts = current_points(_measurements(spark, data_dir), extra=["dataset"])
    return q.approx_distinct_vectors(pts)


# --- quality of a saved model over the current measurements -------------------


def _assigned(spark: SparkSession, data_dir: str, model_id: str, extra=()) -> DataFrame:
    pts = current_points(_measurements(spark, data_dir), extra=list(extra))
    return asg.assign_nearest(pts, _model(spark, data_dir, model_id), keep=["point_id", *extra])


def cluster_inertia(spark: SparkSession, data_dir: str, model_id: str = "m-4d-00") -> DataFrame:
    """Within-cluster sum of squared distances per cluster of a saved model."""
    return q.cluster_inertia(_assigned(spark, data_dir, model_id))


def cluster_radius(spark: SparkSession, data_dir: str, model_id: str = "m-4d-03") -> DataFrame:
    """Mean, standard deviation and maximum member distance per cluster."""
    return q.cluster_radius(_assigned(spark, data_dir, model_id))


def simplified_silhouette(spark: SparkSession, data_dir: str, model_id: str = "m-4d-00") -> DataFrame:
    """Centroid-based silhouette per cluster of a saved model."""
    pts = current_points(_measurements(spark, data_dir))
    return q.simplified_silhouette(pts, _model(spark, data_dir, model_id))


def cluster_exemplars(spark: SparkSession, data_dir: str, model_id: str = "m-4d-00", k: int = 5) -> DataFrame:
    """The k members nearest to each centroid (ties by smaller point_id)."""
    a = _assigned(spark, data_dir, model_id)
    top = q.top_k_per_group(a, ["cluster_id"], [F.asc("distance"), F.asc("point_id")], k)
    return top.select("cluster_id", F.col("rank").cast("int"), "point_id", "distance")


def cluster_outliers(spark: SparkSession, data_dir: str, model_id: str = "m-4d-00", k: int = 10) -> DataFrame:
    """The k members farthest from their centroid (ties by smaller point_id)."""
    a = _assigned(spark, data_dir, model_id, extra=("dataset", "label"))
    top = q.top_k_per_group(a, ["cluster_id"], [F.desc("distance"), F.asc("point_id")], k)
    return top.select("cluster_id", F.col("rank").cast("int"), "point_id", "dataset", "label", "distance")


def approx_cluster_distance_quantiles(spark: SparkSession, data_dir: str, model_id: str = "m-4d-00") -> DataFrame:
    """Approximate median and 90th percentile of member distance per cluster."""
    return q.approx_distance_quantiles(_assigned(spark, data_dir, model_id))


def reassigned_by_correction(spark: SparkSession, data_dir: str, model_id: str = "m-4d-00") -> DataFrame:
    """Points whose latest valid version falls in another cluster than their first.

    One aggregate per point keeps its first and last valid versions (min_by
    and max_by on ingested_at), then both are assigned in one projection.
    """
    m = _measurements(spark, data_dir).where(all_finite(*[F.col(c) for c in DIMS]))
    per_point = m.groupBy("point_id").agg(
        F.min_by(F.struct(features_col().alias("f"), F.col("ingested_at").alias("t")), "ingested_at").alias("first"),
        F.max_by(F.struct(features_col().alias("f"), F.col("ingested_at").alias("t")), "ingested_at").alias("last"),
        F.count_distinct("ingested_at").alias("_versions"),
    ).where(F.col("_versions") >= 2)
    cents = _model(spark, data_dir, model_id)
    out = per_point.select(
        "point_id",
        nearest(F.col("first.f"), cents)["cluster_id"].alias("first_cluster"),
        nearest(F.col("last.f"), cents)["cluster_id"].alias("last_cluster"),
        F.col("first.t").alias("first_ingested_at"),
        F.col("last.t").alias("last_ingested_at"),
    )
    return out.where(F.col("first_cluster") != F.col("last_cluster"))


def upsert_assignments(
    spark: SparkSession,
    data_dir: str,
    run_id: str = "km-3a",
    model_id: str = "m-4d-00",
    since: str = "2026-06-01 00:00:00+00:00",
    out_dir: str | None = None,
) -> DataFrame:
    """Merge fresh assignments of recently changed points into a run's membership.

    The target is the run's current membership (null cluster ids kept), the
    source the points whose current version arrived on or after ``since``
    (a timestamp text; give its zone offset, or the session's zone applies),
    assigned with a saved model.  One full outer join on point_id decides
    each point's action; the merged membership is written as the run's new
    table.
    """
    target = run_membership(table(spark, data_dir, "run_assignments"), run_id, keep_null=True)
    target = target.select("point_id", F.col("cluster_id").alias("_t"))
    cur = current_measurements(_measurements(spark, data_dir), list(DIMS))
    fresh = cur.where(
        (F.col("ingested_at") >= F.to_timestamp(F.lit(since))) & all_finite(*[F.col(c) for c in DIMS])
    ).select("point_id", features_col().alias("features"))
    source = asg.assign_nearest(fresh, _model(spark, data_dir, model_id), keep=["point_id"]).select(
        "point_id", F.col("cluster_id").alias("_s"), F.lit(True).alias("_in_s")
    )
    merged = target.withColumn("_in_t", F.lit(True)).join(source, "point_id", "full_outer").select(
        "point_id",
        F.when(F.col("_in_s").isNotNull(), F.col("_s")).otherwise(F.col("_t")).cast("int").alias("cluster_id"),
        F.when(F.col("_in_s").isNotNull() & F.col("_in_t").isNotNull(), F.lit("updated"))
        .when(F.col("_in_s").isNotNull(), F.lit("inserted"))
        .otherwise(F.lit("kept"))
        .alias("action"),
    )
    return sinks.write_table(merged, out_dir or sinks.new_output_dir(spark, f"run-{run_id}"))


# --- text formats --------------------------------------------------------------


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "specimen_lines").select("line_id", "source_file", "line_no", "value")


def read_points(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Specimen lines as unlabelled vectors; unparsable lines go to quarantine."""
    pts, bad = txt.read_points(_lines(spark, data_dir))
    sinks.write_table(bad, quarantine_dir or sinks.new_output_dir(spark, "quarantine_points"))
    return pts.select("line_id", "source_file", "line_no", "features")


def read_labeled_points(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Specimen lines as ground truth: vector and exact label text."""
    pts, bad = txt.read_labeled_points(_lines(spark, data_dir))
    sinks.write_table(bad, quarantine_dir or sinks.new_output_dir(spark, "quarantine_labeled"))
    return pts.select("line_id", "source_file", "line_no", "features", "label")


def validate_lines(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every specimen line the 4-d clustering job rejects, with the reason, as a table."""
    st = txt.point_line_status(_lines(spark, data_dir), dim=4)
    bad = st.where(F.col("status") != "ok").select("line_id", "source_file", "line_no", F.col("status").alias("reason"))
    return sinks.write_table(bad, quarantine_dir or sinks.new_output_dir(spark, "quarantine_lines"))


def read_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial-centroid files: one centroid per non-blank line, numbered by line order."""
    return txt.read_centroids(table(spark, data_dir, "start_lines"))


def read_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster-file lines unpacked to one row per member."""
    return txt.read_clusters(table(spark, data_dir, "cluster_lines"))


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cluster's members as sorted point text."""
    members = txt.read_clusters(table(spark, data_dir, "cluster_lines"))
    return agg.cluster_members(members)


def _file_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file and vector: the label of its last clean line."""
    truth = txt.clean_truth(_lines(spark, data_dir))
    numbers = [F.col("features")[i].alias(f"x{i}") for i in range(4)]  # cheaper to sort by than whole arrays
    last = truth.groupBy("source_file", *numbers).agg(F.max_by("label", "line_no").alias("label"))
    return last.select("source_file", F.array("x0", "x1", "x2", "x3").alias("features"), "label")


def attach_labels_by_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels for cluster-file members by equal coordinates in their specimen file."""
    members = txt.read_clusters(table(spark, data_dir, "cluster_lines"), keep=("source_file",))
    labeled = ev.attach_labels(members, _file_truth(spark, data_dir), on=["source_file", "features"], dim=4)
    return labeled.select("run_name", "cluster_id", "features", "label")


def score_cluster_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every cluster of every earlier run's cluster file against its specimen file."""
    members = txt.read_clusters(table(spark, data_dir, "cluster_lines"), keep=("source_file",))
    labeled = ev.attach_labels(members, _file_truth(spark, data_dir), on=["source_file", "features"], dim=4)
    counts = ev.contingency_counts(labeled, ["source_file", "run_name", "cluster_id"])
    truth = txt.clean_truth(_lines(spark, data_dir))
    supports = ev.label_sizes(truth, ["source_file"])
    scored = ev.score(counts, supports, keys=["source_file", "run_name", "cluster_id"], support_keys=["source_file"])
    return scored.select(
        "run_name", "cluster_id", ev.cluster_name().alias("cluster_name"), "label", "size",
        "precision", "recall", "f_score",
    )


def compare_file_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cluster of run r1 of a specimen file to its best cluster of run r2."""
    members = txt.read_clusters(table(spark, data_dir, "cluster_lines"), keep=("source_file",))
    a = members.where(F.col("run_name") == F.concat(F.col("source_file"), F.lit("/r1")))
    b = members.where(F.col("run_name") == F.concat(F.col("source_file"), F.lit("/r2")))
    return cmp.compare_by_features(a, b, keys=["source_file"])


def write_centroids(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export each saved centroid set as a text folder; return the lines written."""
    cs = table(spark, data_dir, "centroid_sets").dropDuplicates(["model_id", "cluster_id"])
    return sinks.write_centroids(cs, out_dir or sinks.new_output_dir(spark, "centroids"))


def write_clusters(
    spark: SparkSession, data_dir: str, model_id: str = "m-4d-00", out_dir: str | None = None
) -> DataFrame:
    """Export one cluster file per specimen file under a saved model."""
    st = txt.point_line_status(_lines(spark, data_dir), dim=4)
    pts = st.where(F.col("status") == "ok").select("source_file", "features")
    cents = _model(spark, data_dir, model_id)
    assigned = asg.assign_nearest(pts, cents, keep=["source_file", "features"])
    cframe = spark.createDataFrame(cents, "cluster_id INT, centroid ARRAY<DOUBLE>")
    lines = sinks.cluster_file_lines(assigned, cframe, keys=("source_file",))
    path = out_dir or sinks.new_output_dir(spark, "clusters")
    # The lines are computed once into a table; the text export reads it.
    written = sinks.write_table(lines, f"{path}/table")
    sinks.write_lines(written, f"{path}/text", "source_file", "cluster_id")
    return written
