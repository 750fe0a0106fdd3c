"""Jobs that fit k-means and report or score the result.

Every job persists its point set for the duration of the loop (see
:func:`centrum.plans.kmeans.persist_points`) and releases it afterwards.
The fitted centroids are k x d numbers; result tables built from them are
created from driver-side rows, while anything per point (final
assignments, scores) stays a distributed plan over the persisted points.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrum.functions.vectors import md5_rank_key
from centrum.operators import assign as asg
from centrum.operators import evaluate as ev
from centrum.operators.large_models import assign_to_table, fit_table
from centrum.plans import kmeans as km
from centrum.plans.seeding import spread_seeds
from centrum.sources import sinks
from centrum.sources import text as txt
from centrum.sources.cluster_files import write_cluster_files
from centrum.sources.tables import MAX_INLINE_CENTROIDS, current_points, table

FIT_SCHEMA = "cluster_id INT, centroid ARRAY<DOUBLE>, size BIGINT, iterations INT, converged BOOLEAN"


def _points(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    return current_points(table(spark, data_dir, "measurements"), extra=list(extra))


def _start_table(spark: SparkSession, data_dir: str, start_set: str) -> DataFrame:
    """(cluster_id, centroid) of one initial-centroid file."""
    lines = table(spark, data_dir, "start_lines").where(F.col("start_set") == start_set)
    return txt.read_centroids(lines).select("cluster_id", "centroid")


def _start_set(spark: SparkSession, data_dir: str, start_set: str) -> list[tuple[int, list[float]]]:
    """The centroids of one small initial-centroid file, by line order."""
    rows = _start_table(spark, data_dir, start_set).limit(MAX_INLINE_CENTROIDS + 1).collect()
    if not rows:
        raise ValueError(f"start set {start_set!r} has no centroids")
    if len(rows) > MAX_INLINE_CENTROIDS:
        raise ValueError(f"start set {start_set!r} has more than {MAX_INLINE_CENTROIDS} centroids; use kmeans_fit_predict")
    return sorted((int(r.cluster_id), list(r.centroid)) for r in rows)


def _fit_frame(spark: SparkSession, res: km.KMeansResult) -> DataFrame:
    rows = [(cid, v, size, it, conv) for _, cid, v, size, it, conv in res.rows()]
    return spark.createDataFrame(rows, FIT_SCHEMA)


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42, max_iter: int = 300) -> DataFrame:
    """k-means over all current valid measurements until every centroid is still."""
    pts = km.persist_points(_points(spark, data_dir), dim=4)
    try:
        res = km.lloyd(pts, km.sample_seeds(pts, k, seed), max_iter=max_iter, tol=1e-9, stop="all")
    finally:
        pts.unpersist()
    return _fit_frame(spark, res).select("cluster_id", "centroid", "size")


def kmeans_fit_reference_rule(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """k-means under the early-stop rule: stop once any single centroid moves < 1e-15."""
    pts = km.persist_points(_points(spark, data_dir), dim=4)
    try:
        res = km.lloyd(pts, km.sample_seeds(pts, k, seed), max_iter=300, tol=1e-15, stop="any")
    finally:
        pts.unpersist()
    return _fit_frame(spark, res)


def kmeans_fit_predict(
    spark: SparkSession, data_dir: str, start_set: str = "start-00", max_iter: int = 100, inline: int = MAX_INLINE_CENTROIDS
) -> DataFrame:
    """Fit from a given initial-centroid file and label every point with its final cluster.

    The final assignment is a lazy projection over the points, so the
    labelled table is never gathered.  Files of more than ``inline`` lines
    stay a table throughout.
    """
    start = _start_table(spark, data_dir, start_set)
    if start.limit(inline + 1).count() > inline:
        pts = km.persist_points(_points(spark, data_dir).select("features"), dim=0)
        final, _, _ = fit_table(pts, start, max_iter=max_iter)
        pts.unpersist()
        return assign_to_table(_points(spark, data_dir), final).select("point_id", "cluster_id", "distance")
    init = _start_set(spark, data_dir, start_set)
    pts = km.persist_points(_points(spark, data_dir), dim=4)
    res = km.lloyd(pts, {km.SINGLE: init}, max_iter=max_iter, tol=1e-9, stop="all", final_sizes=False)
    # The returned plan re-reads the source; the persisted copy is released.
    pts.unpersist()
    return asg.assign_nearest(_points(spark, data_dir), res.single(), keep=["point_id"])


def fit_summary(
    spark: SparkSession, data_dir: str, start_set: str = "start-equal", max_iter: int = 100, report_dir: str | None = None
) -> DataFrame:
    """Passes, convergence, surviving k and wall time of a fit; also writes the run report."""
    init = _start_set(spark, data_dir, start_set)
    pts = km.persist_points(_points(spark, data_dir), dim=4)
    try:
        res = km.lloyd(pts, {km.SINGLE: init}, max_iter=max_iter, tol=1e-9, stop="all", final_sizes=False)
    finally:
        pts.unpersist()
    it, conv = res.iterations[km.SINGLE], res.converged[km.SINGLE]
    k = len(res.centroids[km.SINGLE])
    sinks.write_report(
        spark, sinks.run_report_line(it, res.elapsed_seconds), report_dir or sinks.new_output_dir(spark, "run_report")
    )
    return spark.createDataFrame(
        [(it, conv, k, float(res.elapsed_seconds))],
        "iterations INT, converged BOOLEAN, k INT, elapsed_seconds DOUBLE",
    )


HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("pass", T.IntegerType()),
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("centroid", T.ArrayType(T.DoubleType())),
        T.StructField("size", T.LongType()),
        T.StructField("shift", T.DoubleType()),
        T.StructField("converged", T.BooleanType()),
    ]
)


def _history_writer(spark: SparkSession, path: str, tol: float, stop: str):
    """An ``on_pass`` callback appending each pass's centroids to a Parquet table."""

    def write(records: list[km.PassRecord]) -> None:
        rows = []
        for rec in records:
            shifts = list(rec.shifts.values())
            test = (max(shifts) if stop == "all" else min(shifts)) if shifts else None
            done = test is not None and test < tol
            for cid in sorted(rec.centroids):
                rows.append((rec.iteration, cid, rec.centroids[cid], rec.sizes[cid], rec.shifts[cid], done))
        if rows:
            spark.createDataFrame(rows, HISTORY_SCHEMA).coalesce(1).write.mode("append").parquet(path)

    return write


def kmeans_pass_history(
    spark: SparkSession, data_dir: str, start_set: str = "start-00", max_iter: int = 10, history_dir: str | None = None
) -> DataFrame:
    """Every pass of a fit: centroids after the pass, sizes and shifts, appended as it runs."""
    init = _start_set(spark, data_dir, start_set)
    path = history_dir or sinks.new_output_dir(spark, "kmeans_history")
    pts = km.persist_points(_points(spark, data_dir), dim=4)
    try:
        km.lloyd(
            pts, {km.SINGLE: init}, max_iter=max_iter, tol=1e-9, stop="all",
            on_pass=_history_writer(spark, path, 1e-9, "all"), final_sizes=False,
        )
    finally:
        pts.unpersist()
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select("pass", "cluster_id", "centroid", "size", "shift")


def resume_fit(
    spark: SparkSession,
    points: DataFrame,
    init: list[tuple[int, list[float]]],
    state_dir: str,
    max_iter: int,
    tol: float = 1e-9,
    stop_after: int | None = None,
) -> km.KMeansResult:
    """Run or continue a fit whose every pass is saved under ``state_dir``.

    If the folder holds saved passes, the fit continues from the last one
    (its centroids and pass number) instead of from ``init``.
    """
    start, current, done = 0, {km.SINGLE: init}, False
    try:
        saved = spark.read.schema(HISTORY_SCHEMA).parquet(state_dir)
        last = saved.agg(F.max("pass")).collect()[0][0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None  # no saved pass yet
    if last is not None:
        rows = saved.where(F.col("pass") == last).collect()
        start = int(last)
        current = {km.SINGLE: sorted((int(r.cluster_id), list(r.centroid)) for r in rows)}
        done = any(r.converged for r in rows)
    if done or start >= max_iter:
        res = km.KMeansResult({km.SINGLE: dict(current[km.SINGLE])}, {km.SINGLE: start}, {km.SINGLE: done})
        dim = len(current[km.SINGLE][0][1])
        stats = km.pass_stats(points, res.centroids, dim)
        res.sizes = {km.SINGLE: {cid: v[0] for cid, v in stats.get(km.SINGLE, {}).items()}}
        return res
    return km.lloyd(
        points, current, max_iter=max_iter, tol=tol, stop="all", start_iteration=start,
        stop_after=stop_after, on_pass=_history_writer(spark, state_dir, tol, "all"),
    )


def kmeans_resume(
    spark: SparkSession,
    data_dir: str,
    start_set: str = "start-03",
    max_iter: int = 30,
    interrupt_after: int = 2,
    state_dir: str | None = None,
) -> DataFrame:
    """A fit interrupted after ``interrupt_after`` passes and resumed from its saved state.

    The first session saves centroids and pass number after every pass and
    stops; the second reads the last saved pass and finishes.  The result
    equals an uninterrupted fit, and ``iterations`` counts both sessions.
    """
    init = _start_set(spark, data_dir, start_set)
    path = state_dir or sinks.new_output_dir(spark, "kmeans_state")
    pts = km.persist_points(_points(spark, data_dir), dim=4)
    try:
        resume_fit(spark, pts, init, path, max_iter, stop_after=interrupt_after)
        res = resume_fit(spark, pts, init, path, max_iter)
    finally:
        pts.unpersist()
    return _fit_frame(spark, res)


def kmeans_k_sweep(spark: SparkSession, data_dir: str, ks=range(2, 9), seed: int = 42, max_iter: int = 20) -> DataFrame:
    """Within-cluster squared error for each k, all fits run side by side.

    The seeds of every k are prefixes of one md5 order, so one top-k draw
    serves all fits; each pass measures every point against every fit that
    is still running, in one job.
    """
    ks = list(ks)
    pts = km.persist_points(_points(spark, data_dir), dim=4)
    try:
        order = km.sample_seeds(pts, max(ks), seed)[km.SINGLE]
        init = {k: order[:k] for k in ks}
        res = km.lloyd(pts, init, max_iter=max_iter, tol=1e-9, stop="all", shared=True, final_sizes=False)
        sse = km.inertia(pts, {k: res.centroids[k] for k in ks if res.centroids[k]}, shared=True)
    finally:
        pts.unpersist()
    rows = [(k, len(res.centroids[k]), res.iterations[k], res.converged[k], float(sse.get(k, 0.0))) for k in ks]
    return spark.createDataFrame(rows, "k INT, clusters INT, iterations INT, converged BOOLEAN, inertia DOUBLE")


def kmeans_best_of_seeds(spark: SparkSession, data_dir: str, seeds=range(1, 6), k: int = 3, max_iter: int = 20) -> DataFrame:
    """Fits from several seeds side by side; keep the one with least squared error."""
    seeds = list(seeds)
    pts = km.persist_points(_points(spark, data_dir), dim=4)
    try:
        # Seeds for all seed values in one job: a top-k per seed value.
        per_seed = pts.select(F.explode(F.array(*[F.lit(s) for s in seeds])).alias("_seed"), "point_id", "features")
        per_seed = per_seed.withColumn("_key", md5_rank_key(F.col("_seed"), F.col("point_id")))
        init = km.sample_seeds_by_key(per_seed, k, "_seed", "_key", "point_id")
        res = km.lloyd(pts, init, max_iter=max_iter, tol=1e-9, stop="all", shared=True)
        sse = km.inertia(pts, {s: res.centroids[s] for s in seeds if res.centroids.get(s)}, shared=True)
    finally:
        pts.unpersist()
    best = min(seeds, key=lambda s: (sse.get(s, float("inf")), s))
    rows = [
        (best, cid, res.centroids[best][cid], res.sizes[best].get(cid, 0), float(sse[best]))
        for cid in sorted(res.centroids[best])
    ]
    return spark.createDataFrame(rows, "seed INT, cluster_id INT, centroid ARRAY<DOUBLE>, size BIGINT, inertia DOUBLE")


def kmeans_vectors(
    spark: SparkSession, data_dir: str, k: int = 8, seed: int = 42, max_iter: int = 30, rejected_dir: str | None = None
) -> DataFrame:
    """Eight-cluster k-means over the valid 12-d point vectors; rejects are set aside."""
    vecs = table(spark, data_dir, "point_vectors").select("vec_id", "features")
    valid, rejected = asg.split_valid(vecs, 12)
    sinks.write_table(rejected.select("vec_id", "reason"), rejected_dir or sinks.new_output_dir(spark, "rejected_vectors"))
    pts = km.persist_points(valid, dim=12)
    try:
        res = km.lloyd(pts, km.sample_seeds(pts, k, seed, id_col="vec_id"), max_iter=max_iter, tol=1e-9, stop="all")
    finally:
        pts.unpersist()
    return _fit_frame(spark, res).select("cluster_id", "centroid", "size", "iterations")


def kmeans_spread_seeds(
    spark: SparkSession, data_dir: str, k: int = 16, seed: int = 42, max_iter: int = 60, out_dir: str | None = None
) -> DataFrame:
    """k-means over the valid 12-d point vectors from seeds spread by distance: centroid, size and squared error per cluster.

    Rejected vectors and the initial centroids are written below ``out_dir``.
    """
    out_dir = out_dir or sinks.new_output_dir(spark, "spread_seeds")
    valid, rejected = asg.split_valid(table(spark, data_dir, "point_vectors").select("vec_id", "features"), 12)
    sinks.write_table(rejected.select("vec_id", "reason"), f"{out_dir}/rejected")
    pts = km.persist_points(valid, dim=12)
    try:
        seeds = spread_seeds(pts, k, seed, id_col="vec_id")
        sinks.write_table(spark.createDataFrame(seeds, "cluster_id INT, centroid ARRAY<DOUBLE>"), f"{out_dir}/initial_centroids")
        res = km.lloyd(pts, {km.SINGLE: seeds}, max_iter=max_iter, tol=1e-9, final_sizes=False)
        stats = km.pass_stats(pts, res.centroids, 12, with_sse=True)[km.SINGLE]
    finally:
        pts.unpersist()
    rows = [(cid, res.centroids[km.SINGLE][cid], n, sse) for cid, (n, _, sse, _) in sorted(stats.items())]
    return spark.createDataFrame(rows, "cluster_id INT, centroid ARRAY<DOUBLE>, size BIGINT, inertia DOUBLE")


def _per_dataset_fit(spark: SparkSession, data_dir: str, k: int, max_iter: int, extra=()):
    pts = km.persist_points(_points(spark, data_dir, extra=["dataset", *extra]), dim=4)
    seeds = km.sample_seeds(pts, k, 42, group_col="dataset")
    res = km.lloyd(pts, seeds, max_iter=max_iter, tol=1e-9, stop="all", group_col="dataset")
    return pts, res


def kmeans_per_dataset(spark: SparkSession, data_dir: str, k: int = 3, max_iter: int = 20) -> DataFrame:
    """An independent k-means per dataset, all datasets advancing in the same passes.

    A pass is one job over all datasets: each point looks up its dataset's
    centroids, and one aggregate keyed by (dataset, cluster) combines
    map-side, so the dataset holding a large share of rows is split across
    all tasks like any other.
    """
    pts, res = _per_dataset_fit(spark, data_dir, k, max_iter)
    pts.unpersist()
    return spark.createDataFrame(
        res.rows(), "dataset STRING, cluster_id INT, centroid ARRAY<DOUBLE>, size BIGINT, iterations INT, converged BOOLEAN"
    )


def evaluate_per_dataset(spark: SparkSession, data_dir: str, k: int = 3, max_iter: int = 20) -> DataFrame:
    """Per-dataset k-means, each cluster scored against its dataset's labels."""
    pts, res = _per_dataset_fit(spark, data_dir, k, max_iter, extra=["label"])
    try:
        assigned = km.assign(pts, {g: cs for g, cs in res.centroids.items() if cs}, group_col="dataset")
        labeled = assigned.where(F.col("label").isNotNull())
        counts = ev.contingency_counts(labeled, ["dataset", "cluster_id"])
        supports = ev.label_sizes(pts.select("dataset", "label"), ["dataset"])
        out = ev.score(counts, supports, keys=["dataset", "cluster_id"], support_keys=["dataset"])
        out = sinks.write_table(
            out.select("dataset", "cluster_id", "label", "precision", "recall", "f_score"),
            sinks.new_output_dir(spark, "dataset_scores"),
        )
    finally:
        pts.unpersist()
    return out


def _score_assigned(assigned: DataFrame, population: DataFrame) -> DataFrame:
    counts = ev.contingency_counts(assigned.where(F.col("label").isNotNull()), ["cluster_id"])
    return ev.score(counts, ev.label_sizes(population), keys=["cluster_id"])


def cluster_and_score_table(spark: SparkSession, data_dir: str, k: int = 6, max_iter: int = 20) -> DataFrame:
    """Flagship: cluster current valid measurements into k clusters and score them.

    Steps: reduce the feed to current valid points, persist them, seed by md5
    order, run the passes, assign against the final centroids, then score
    with one aggregate and two small joins.
    """
    pts = km.persist_points(_points(spark, data_dir, extra=["label"]), dim=4)
    try:
        res = km.lloyd(pts, km.sample_seeds(pts, k, 42), max_iter=max_iter, tol=1e-9, stop="all", final_sizes=False)
        assigned = km.assign(pts, res.centroids)
        sizes = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
        scores = _score_assigned(assigned, pts.select("label")).select(
            "cluster_id", "label", "precision", "recall", "f_score"
        )
        cents = spark.createDataFrame(res.single(), "cluster_id INT, centroid ARRAY<DOUBLE>")
        out = cents.join(sizes, "cluster_id").join(scores, "cluster_id", "left").select(
            "cluster_id", "centroid", "size", "label", "precision", "recall", "f_score"
        )
        out = sinks.write_table(out, sinks.new_output_dir(spark, "cluster_scores"))
    finally:
        pts.unpersist()
    return out


def _line_points(spark: SparkSession, data_dir: str, labeled: bool) -> DataFrame:
    lines = table(spark, data_dir, "specimen_lines").select("line_id", "source_file", "line_no", "value")
    if labeled:
        return txt.clean_truth(lines).select("line_id", "features", "label")
    st = txt.point_line_status(lines, dim=4)
    return st.where(F.col("status") == "ok").select("line_id", "features")


def refit_from_seed_file(spark: SparkSession, data_dir: str, start_set: str = "start-00", max_iter: int = 100) -> DataFrame:
    """Re-run k-means from a saved seed file over the labelled lines and score the clusters."""
    init = _start_set(spark, data_dir, start_set)
    pts = km.persist_points(_line_points(spark, data_dir, labeled=True), dim=4)
    try:
        res = km.lloyd(pts, {km.SINGLE: init}, max_iter=max_iter, tol=1e-9, stop="all", final_sizes=False)
        assigned = km.assign(pts, res.centroids)
        sizes = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
        scores = _score_assigned(assigned, pts.select("label")).select("cluster_id", "label", "precision", "recall", "f_score")
        cents = spark.createDataFrame(res.single(), "cluster_id INT, centroid ARRAY<DOUBLE>")
        out = cents.join(sizes, "cluster_id").join(scores, "cluster_id", "left").select(
            "cluster_id", "centroid", "size", "label", "precision", "recall", "f_score",
            F.lit(res.iterations[km.SINGLE]).cast("int").alias("iterations"),
        )
        out = sinks.write_table(out, sinks.new_output_dir(spark, "refit_scores"))
    finally:
        pts.unpersist()
    return out


def kmeans_text_job(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """The clustering job end to end over point text lines.

    Parses the lines (bad ones go to a quarantine table with a reason),
    seeds k centroids, runs passes under the stop-on-any-still-centroid rule
    (tolerance 1e-15, at most 300 passes), and writes the seed file, the
    cluster file, the final centroid file and the run report as text.
    """
    root = out_dir or sinks.new_output_dir(spark, "kmeans_text_job")
    lines = table(spark, data_dir, "specimen_lines").select("line_id", "source_file", "line_no", "value")
    st = txt.point_line_status(lines, dim=4)
    sinks.write_table(
        st.where(F.col("status") != "ok").select("line_id", F.col("status").alias("reason")), f"{root}/quarantine"
    )
    pts = km.persist_points(st.where(F.col("status") == "ok").select("line_id", "features"), dim=4)
    try:
        seeds = km.sample_seeds(pts, k, seed, id_col="line_id")
        seed_frame = spark.createDataFrame(
            [("initial", cid, v) for cid, v in seeds[km.SINGLE]], "file STRING, cluster_id INT, centroid ARRAY<DOUBLE>"
        )
        sinks.write_centroids(seed_frame, f"{root}/initial_centroids", key="file")
        res = km.lloyd(pts, seeds, max_iter=300, tol=1e-15, stop="any")
        final = spark.createDataFrame(
            [("final", cid, v) for cid, v in res.single()], "file STRING, cluster_id INT, centroid ARRAY<DOUBLE>"
        )
        assigned = km.assign(pts, res.centroids).withColumn("file", F.lit("clusters"))
        write_cluster_files(assigned, final.drop("file"), f"{root}/clusters", "file")
        sinks.write_centroids(final, f"{root}/final_centroids", key="file")
        sinks.write_report(
            spark,
            sinks.run_report_line(res.iterations[km.SINGLE], res.elapsed_seconds),
            f"{root}/report",
        )
    finally:
        pts.unpersist()
    return _fit_frame(spark, res)


def cluster_label_classifier(spark: SparkSession, data_dir: str, k: int = 6, max_iter: int = 20, holdout: int = 5) -> DataFrame:
    """Clusters as a classifier: fit on training points, predict held-out points.

    Held-out points are those whose point_id is divisible by ``holdout``;
    training points are the others with a label.  Each final cluster is
    named by the majority label of the training points nearest to it.
    """
    model, names, pts = _classifier(spark, data_dir, k, max_iter, holdout)
    try:
        test = pts.where(F.col("point_id") % holdout == 0)
        out = asg.assign_nearest(test, model, keep=["point_id"]).join(F.broadcast(names), "cluster_id", "left")
        out = sinks.write_table(
            out.select("point_id", "cluster_id", F.col("cluster_label").alias("predicted_label")),
            sinks.new_output_dir(spark, "predictions"),
        )
    finally:
        pts.unpersist()
    return out


def _classifier(spark: SparkSession, data_dir: str, k: int, max_iter: int, holdout: int):
    pts = km.persist_points(_points(spark, data_dir, extra=["label"]), dim=4)
    train = pts.where((F.col("point_id") % holdout != 0) & F.col("label").isNotNull())
    res = km.lloyd(train, km.sample_seeds(train, k, 42), max_iter=max_iter, tol=1e-9, stop="all", final_sizes=False)
    model = res.single()
    counts = ev.contingency_counts(asg.assign_nearest(train, model, keep=["label"]), ["cluster_id"])
    # One row per cluster (k rows): named clusters, joined back by broadcast.
    names = ev.majority(counts, ["cluster_id"]).select("cluster_id", F.col("label").alias("cluster_label"))
    return model, names, pts


def classifier_accuracy(spark: SparkSession, data_dir: str, k: int = 6, max_iter: int = 20, holdout: int = 5) -> DataFrame:
    """Per true label: held-out points, correct predictions and accuracy."""
    model, names, pts = _classifier(spark, data_dir, k, max_iter, holdout)
    try:
        test = pts.where((F.col("point_id") % holdout == 0) & F.col("label").isNotNull())
        pred = asg.assign_nearest(test, model, keep=["label"]).join(F.broadcast(names), "cluster_id", "left")
        out = pred.groupBy("label").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("cluster_label").isNotNull() & (F.col("cluster_label") == F.col("label"))).alias("correct"),
        ).withColumn("accuracy", F.col("correct") / F.col("n"))
        out = sinks.write_table(out, sinks.new_output_dir(spark, "accuracy"))
    finally:
        pts.unpersist()
    return out


def register_model(
    spark: SparkSession, data_dir: str, model_id: str = "m-4d-fit", k: int = 3, max_iter: int = 300, out_dir: str | None = None
) -> DataFrame:
    """Fit a model and merge it into the centroid table under ``model_id``.

    Earlier rows of the same model id are replaced; all other models pass
    through unchanged, so running the job twice gives the same table.
    """
    pts = km.persist_points(_points(spark, data_dir), dim=4)
    try:
        res = km.lloyd(pts, km.sample_seeds(pts, k, 42), max_iter=max_iter, tol=1e-9, stop="all", final_sizes=False)
    finally:
        pts.unpersist()
    merged = merge_model(table(spark, data_dir, "centroid_sets"), res.single(), model_id)
    return sinks.write_table(merged, out_dir or sinks.new_output_dir(spark, "centroid_sets"))


def merge_model(centroid_sets: DataFrame, centroids: list[tuple[int, list[float]]], model_id: str) -> DataFrame:
    """Replace the rows of ``model_id`` in a centroid table by new centroids."""
    spark = centroid_sets.sparkSession
    new = spark.createDataFrame(
        [(model_id, cid, v) for cid, v in centroids], "model_id STRING, cluster_id INT, centroid ARRAY<DOUBLE>"
    ).withColumn("saved_at", F.current_timestamp())
    keep = centroid_sets.where(F.col("model_id") != F.lit(model_id)).select("model_id", "cluster_id", "centroid", "saved_at")
    return keep.unionByName(new)
