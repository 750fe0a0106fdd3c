"""Jobs over text files of labelled points and the cluster files of their runs.

Every file is clustered alone, but all files advance in the same passes: a
pass is one aggregate keyed by file and cluster.  Per file, k centroids come
to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.functions.text import prepare_line
from centrum.functions.vectors import equal_vectors, md5_rank_key
from centrum.operators import compare as cmp
from centrum.operators import evaluate as ev
from centrum.plans import kmeans as km
from centrum.sources import sinks
from centrum.sources import text as txt
from centrum.sources.tables import table


def _vectors(lines: DataFrame) -> DataFrame:
    """(source_file, features) of every line that holds four finite numbers and a label."""
    status = txt.point_line_status(lines.select("source_file", "value"), dim=4)
    return status.where(F.col("status") == "ok").select("source_file", "features")


def _all_cluster_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the cluster files of all runs."""
    columns = ["source_file", "run_name", "line_no", "value"]
    return table(spark, data_dir, "cluster_lines").select(*columns).unionByName(table(spark, data_dir, "seeded_cluster_lines").select(*columns))


def align_cluster_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the clusters of all runs over a specimen file alike, so that they can be compared number by number."""
    lines = _all_cluster_lines(spark, data_dir).repartition("source_file", "run_name", "line_no")  # few rows, but long ones
    return cmp.align_numbers(txt.read_clusters(lines, keep=("source_file",)), ["source_file"])


def unknown_cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster-file members that their specimen file does not hold, with how often they are listed.

    A lookup by coordinates fails for these, so their cluster can't be scored.
    """
    lines = _all_cluster_lines(spark, data_dir)
    listed = txt.read_clusters(lines, keep=("source_file",)).alias("listed")
    known = _vectors(table(spark, data_dir, "specimen_lines")).alias("known")
    same = equal_vectors(F.col("listed.features"), F.col("known.features"), dim=4)
    same = same & (F.col("listed.source_file") == F.col("known.source_file"))
    # Counted after the join, so that only unknown members are shuffled once more.
    unknown = listed.join(known, same, "left_anti")
    return unknown.groupBy("source_file", "run_name", "cluster_id", "features").agg(F.count("*").alias("members"))


def refit_agreement(spark: SparkSession, data_dir: str, max_iter: int = 100) -> DataFrame:
    """How far a refit from a run's recorded initial centroids agrees with its stored cluster file.

    Members are matched to the refit by equal coordinates; those that the
    specimen file no longer holds don't count.
    """
    runs = table(spark, data_dir, "seeded_cluster_lines")
    fits = runs.select("source_file", "start_set").distinct().withColumn("fit", F.concat_ws("\n", "source_file", "start_set"))
    starts = txt.read_centroids(table(spark, data_dir, "start_lines").join(fits.select("start_set").distinct(), "start_set", "left_semi"))
    init: dict[str, list] = {}
    for r in fits.join(starts, "start_set").select("fit", "cluster_id", "centroid").collect():
        init.setdefault(r.fit, []).append((r.cluster_id, list(r.centroid)))
    pts = km.persist_points(_vectors(table(spark, data_dir, "specimen_lines")).join(fits, "source_file"), dim=4)
    try:
        res = km.lloyd(pts, init, max_iter=max_iter, tol=1e-9, stop="all", group_col="fit", final_sizes=False)
        live = {fit: centroids for fit, centroids in res.centroids.items() if centroids}
        where = ["source_file", "start_set", "features"]
        refit = km.assign(pts, live, group_col="fit").groupBy(*where).agg(F.min("cluster_id").alias("cb"))
        members = txt.read_clusters(runs, keep=("source_file", "start_set")).withColumnRenamed("cluster_id", "ca")
        keys = ["source_file", "run_name", "start_set"]
        listed = members.groupBy(*keys, "ca", "features").agg(F.count("*").alias("n"))
        cells = listed.join(refit, where).groupBy(*keys, "ca", "cb").agg(F.sum("n").alias("nij"))
        cells = sinks.write_table(cells, sinks.new_output_dir(spark, "refit_cells"))
    finally:
        pts.unpersist()
    overlap = cells.groupBy(*keys, "ca").agg(F.max("nij").alias("best")).groupBy(*keys).agg(F.sum("best").alias("best"))
    return cmp.rand_indexes(cells, keys).join(overlap, keys).select(
        *keys, "n", "adjusted_rand_index", (F.col("best") / F.col("n")).alias("overlap")
    )


def cluster_text_files(spark: SparkSession, path: str, k: int = 3, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Cluster every text file under ``path`` alone, write the result files, and score the clusters from these.

    Under ``out_dir`` go the quarantined lines with their reason, and for
    each file its initial centroids, clusters, final centroids and run
    report.  Seeds are the k distinct lines with the smallest md5 of
    ``'<seed>:<line>'``.  A fit ends once any centroid moves less than 1e-15.
    """
    root = out_dir or sinks.new_output_dir(spark, "text_files")
    lines = txt.with_file_names(txt.scan_text(spark, path)).withColumn("line", prepare_line(F.col("value")))
    status = txt.point_line_status(lines, dim=4)
    bad = status.where(F.col("status") != "ok").select("source_file", "line_no", "value", F.col("status").alias("reason"))
    sinks.write_table(bad, f"{root}/quarantine")
    label = F.substring_index("line", ",", -1).alias("label")
    pts = km.persist_points(status.where(F.col("status") == "ok").select("source_file", "line_no", "line", label, "features"), dim=4)
    try:
        keyed = pts.select("source_file", "line", "features").dropDuplicates(["source_file", "line"])
        keyed = keyed.withColumn("key", md5_rank_key(seed, F.col("line")))
        seeds = km.sample_seeds_by_key(keyed, k, "source_file", "key", "line")
        res = km.lloyd(pts, seeds, max_iter=300, tol=1e-15, stop="any", group_col="source_file", final_sizes=False)
        schema = "source_file STRING, cluster_id INT, centroid ARRAY<DOUBLE>"
        first = spark.createDataFrame([(f, c, v) for f, cs in seeds.items() for c, v in cs], schema)
        final = spark.createDataFrame([(f, c, v) for f, cs in res.centroids.items() for c, v in cs.items()], schema)
        sinks.write_centroids(first, f"{root}/initial_centroids", key="source_file")
        sinks.write_centroids(final, f"{root}/final_centroids", key="source_file")
        assigned = km.assign(pts, res.centroids, group_col="source_file")
        clusters = sinks.cluster_file_lines(assigned.select("source_file", "cluster_id", "features"), final, ("source_file",))
        sinks.write_lines(clusters, f"{root}/clusters", "source_file", "cluster_id")
        reports = [(f, 1, sinks.run_report_line(n, res.elapsed_seconds)) for f, n in res.iterations.items()]
        reports = spark.createDataFrame(reports, "source_file STRING, line_no INT, line STRING")
        sinks.write_lines(reports, f"{root}/reports", "source_file", "line_no")
        scores = score_cluster_files(spark, f"{root}/clusters", pts)
        return sinks.write_table(scores, f"{root}/scores")
    finally:
        pts.unpersist()


def score_cluster_files(spark: SparkSession, path: str, truth: DataFrame) -> DataFrame:
    """Score the cluster files under ``path`` against labelled lines (source_file, line_no, features, label).

    A member takes the label of the last line with equal numbers.
    """
    members = txt.read_clusters(txt.with_file_names(txt.scan_text(spark, path)), run_col="source_file")
    labels = truth.groupBy("source_file", "features").agg(F.max_by("label", "line_no").alias("label"))
    labeled = ev.attach_labels(members, labels, on=["source_file", "features"])
    keys = ["source_file", "cluster_id"]
    counts = ev.contingency_counts(labeled, keys)
    scores = ev.score(counts, ev.label_sizes(truth, ["source_file"]), keys=keys, support_keys=["source_file"])
    return scores.select(*keys, "size", "label", "precision", "recall", "f_score")
