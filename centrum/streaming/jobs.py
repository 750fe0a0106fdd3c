"""Structured Streaming jobs: assignment, parsing and live cluster counts.

Every job reads its table as a file stream, keeps its progress in a
checkpoint folder and writes to sinks that tolerate a replayed batch, so a
restart neither loses nor repeats rows:

every result is written by ``foreachBatch`` into a folder per batch id, which
a replayed batch replaces.  Append-only tables hold each row once; results
that are updated in place are read as "latest version per key".

``run_once`` drives a query with the available-now trigger: it processes
everything present and stops, which is how the jobs run on a schedule and
in tests.  The same queries run continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from centrum.functions.vectors import Centroids, all_finite, nearest
from centrum.sources import sinks
from centrum.sources import text as txt
from centrum.sources.tables import DIMS, features_col, model_centroids, table


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet`` as a stream.

    The table may be a folder of Parquet files, which is streamed as is, or
    a single file, which is streamed from its folder with a file-name filter
    (a file stream source needs a folder).
    """
    base = data_dir.rstrip("/")
    path = f"{base}/{name}.parquet"
    batch = spark.read.parquet(path)
    files = batch.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(path)
    reader = spark.readStream.schema(batch.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
    return reader.parquet(path)


def run_once(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _assigned_versions(stream: DataFrame, centroids: Centroids) -> DataFrame:
    valid = stream.where(all_finite(*[F.col(c) for c in DIMS]))
    a = nearest(features_col(), centroids)
    return valid.withColumn("_a", a).withColumn("cluster_id", F.col("_a.cluster_id")).withColumn(
        "distance", F.col("_a.distance")
    ).drop("_a")


def _model(spark: SparkSession, data_dir: str, model_id: str) -> Centroids:
    return model_centroids(table(spark, data_dir, "centroid_sets"), model_id)


VERSION_SCHEMA = "point_id BIGINT, ingested_at TIMESTAMP, cluster_id INT, distance DOUBLE, recorded_at TIMESTAMP, batch BIGINT, day DATE"


def append_new_versions(spark: SparkSession, batch: DataFrame, batch_id: int, path: str) -> None:
    """Append the batch's versions (point_id, ingested_at) that no other batch has written to the table at ``path``.

    The table is partitioned by batch, then by day of ingestion, so only the
    days that occur in the batch are read, however late they arrive.  A
    replayed batch leaves itself out of the comparison and replaces its own
    folder.  Rows without a key are left out.
    """
    keys = ["point_id", "ingested_at"]
    new = batch.dropna(subset=keys).dropDuplicates(keys).withColumn("day", F.to_date("ingested_at"))
    new.persist()
    try:
        days = [r.day for r in new.select("day").distinct().collect()]
        spark.createDataFrame([], VERSION_SCHEMA).drop("batch", "day").write.mode("ignore").parquet(f"{path}/batch=-1/day=1970-01-01")
        earlier = spark.read.schema(VERSION_SCHEMA).parquet(path).where(F.col("day").isin(days) & (F.col("batch") != batch_id))
        new = new.join(earlier.select(*keys), keys, "left_anti")
        new.write.mode("overwrite").partitionBy("day").parquet(f"{path}/batch={batch_id}")
    finally:
        new.unpersist()


def stream_assign_points(
    spark: SparkSession,
    data_dir: str,
    model_id: str = "m-4d-00",
    root: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Assign each delivered measurement version as it arrives; one row per version.

    Repeated deliveries are found by comparing each batch with the sink, so
    the result is the same in whatever order files arrive, and across restarts.
    """
    root = root or sinks.new_output_dir(spark, "stream_assign_points")
    cents = _model(spark, data_dir, model_id)
    stream = stream_table(spark, data_dir, "measurements", max_files).select("point_id", "ingested_at", *DIMS)
    q = (
        _assigned_versions(stream, cents)
        .drop(*DIMS)
        .writeStream.foreachBatch(lambda batch, i: append_new_versions(spark, batch, i, f"{root}/sink"))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_once(q)
    sink = spark.read.schema(VERSION_SCHEMA).parquet(f"{root}/sink")
    return sink.select("point_id", "ingested_at", "cluster_id", "distance")


def stream_line_status(
    spark: SparkSession, data_dir: str, root: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Parse point lines as they arrive; good lines to the point sink, bad ones to quarantine."""
    root = root or sinks.new_output_dir(spark, "stream_line_status")
    lines = stream_table(spark, data_dir, "specimen_lines", max_files).select("line_id", "source_file", "line_no", "value")
    status = txt.point_line_status(lines, dim=4).select("line_id", "status", "features")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where(F.col("status") == "ok").write.mode("overwrite").parquet(f"{root}/points/batch={batch_id}")
            batch.where(F.col("status") != "ok").write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        finally:
            batch.unpersist()

    q = (
        status.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_once(q)
    schema = "line_id BIGINT, status STRING, features ARRAY<DOUBLE>, batch BIGINT"
    ok = spark.read.schema(schema).parquet(f"{root}/points")
    bad = spark.read.schema(schema).parquet(f"{root}/quarantine")
    return ok.unionByName(bad).select("line_id", "status", "features")


def stream_windowed_cluster_sizes(
    spark: SparkSession,
    data_dir: str,
    model_id: str = "m-4d-00",
    root: str | None = None,
    lateness: str = "2 days",
    max_files: int | None = None,
) -> DataFrame:
    """Daily specimen counts per cluster by measurement time, late deliveries left out.

    A version delivered more than ``lateness`` after it was measured is late
    and ignored; nothing else makes it late, whatever the order of files.
    Each batch adds its new versions to a table and writes the counts of the
    windows they touch to ``updates``.  A window closes once a row ingested
    more than ``lateness`` after its end has arrived; its counts then go to
    ``closed``, and again if a version still arrives for it.
    """
    root = root or sinks.new_output_dir(spark, "stream_window_sizes")
    cents = _model(spark, data_dir, model_id)
    stream = stream_table(spark, data_dir, "measurements", max_files).select("point_id", "ingested_at", "recorded_at", *DIMS)
    late = F.expr(f"INTERVAL {lateness}")
    clock_schema = "latest TIMESTAMP, batch BIGINT"
    count_schema = "window_start TIMESTAMP, cluster_id INT, n BIGINT, batch BIGINT"

    def write(batch: DataFrame, batch_id: int) -> None:
        on_time = _assigned_versions(batch.where(F.col("ingested_at") <= F.col("recorded_at") + late), cents)
        append_new_versions(spark, on_time.drop(*DIMS), batch_id, f"{root}/versions")
        batch.agg(F.max("ingested_at").alias("latest")).write.mode("overwrite").parquet(f"{root}/clock/batch={batch_id}")
        added = spark.read.schema(VERSION_SCHEMA).parquet(f"{root}/versions").where(F.col("batch") == batch_id)
        window = F.window("recorded_at", "1 day").start.alias("window_start")
        added = added.groupBy(window, "cluster_id").agg(F.count("*").alias("n"))
        added.write.mode("overwrite").parquet(f"{root}/added/batch={batch_id}")
        all_added = spark.read.schema(count_schema).parquet(f"{root}/added").where(F.col("batch") <= batch_id)
        counts = all_added.groupBy("window_start", "cluster_id").agg(F.sum("n").alias("n"), F.max("batch").alias("touched"))
        counts.where(F.col("touched") == batch_id).drop("touched").write.mode("overwrite").parquet(f"{root}/updates/batch={batch_id}")
        clock = spark.read.schema(clock_schema).parquet(f"{root}/clock")
        now, before = (clock.where(c).agg(F.max("latest")).first()[0] for c in (F.col("batch") <= batch_id, F.col("batch") < batch_id))
        past = lambda t: F.coalesce(F.col("window_start") + F.expr("INTERVAL 1 DAY") + late < F.lit(t).cast("timestamp"), F.lit(False))
        closed = counts.where(past(now) & (~past(before) | (F.col("touched") == batch_id)))
        closed.drop("touched").write.mode("overwrite").parquet(f"{root}/closed/batch={batch_id}")

    q = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_once(q)
    updates = spark.read.schema(count_schema).parquet(f"{root}/updates")
    return updates.groupBy("window_start", "cluster_id").agg(F.max_by("n", "batch").alias("n"))


def stream_upsert_assignments(
    spark: SparkSession, data_dir: str, model_id: str = "m-4d-00", root: str | None = None, max_files: int | None = None
) -> DataFrame:
    """A membership table keyed by point_id holding each point's newest valid version.

    A streaming aggregation keeps, per point, the valid version with the
    latest ``ingested_at`` (an older version arriving late changes nothing)
    and emits only the points it changed; each batch of changes is merged
    into the table by batch id, and the table is their latest row per point.
    """
    root = root or sinks.new_output_dir(spark, "stream_membership")
    cents = _model(spark, data_dir, model_id)
    stream = stream_table(spark, data_dir, "measurements", max_files).select("point_id", "ingested_at", *DIMS)
    newest = (
        _assigned_versions(stream, cents)
        .groupBy("point_id")
        .agg(F.max_by(F.struct("ingested_at", "cluster_id"), "ingested_at").alias("v"))
        .select("point_id", F.col("v.cluster_id").alias("cluster_id"), F.col("v.ingested_at").alias("ingested_at"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}")

    q = (
        newest.writeStream.foreachBatch(write)
        .outputMode("update")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_once(q)
    return membership_table(spark, f"{root}/changes")


def membership_table(spark: SparkSession, changes_path: str) -> DataFrame:
    """The keyed membership table: the newest change per point_id."""
    changes = spark.read.schema("point_id BIGINT, cluster_id INT, ingested_at TIMESTAMP, batch BIGINT").parquet(
        changes_path
    )
    latest = changes.groupBy("point_id").agg(F.max_by(F.struct("cluster_id", "ingested_at"), "ingested_at").alias("v"))
    return latest.select("point_id", F.col("v.cluster_id").alias("cluster_id"), F.col("v.ingested_at").alias("ingested_at"))


def stream_cluster_label_counts(
    spark: SparkSession, data_dir: str, model_id: str = "m-4d-00", root: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Live cluster-by-label counts of the current measurements under a saved model.

    A streaming aggregate keeps each point's newest version, valid or not,
    and writes the points it changed by batch id.  The counts are taken over
    the newest change of every point, so a correction moves its point.
    """
    root = root or sinks.new_output_dir(spark, "stream_label_counts")
    cents = _model(spark, data_dir, model_id)
    stream = stream_table(spark, data_dir, "measurements", max_files).select("point_id", "ingested_at", "label", *DIMS)
    cluster = F.when(all_finite(*[F.col(c) for c in DIMS]), nearest(features_col(), cents)["cluster_id"])
    version = F.struct("ingested_at", cluster.alias("cluster_id"), "label")
    newest = stream.groupBy("point_id").agg(F.max_by(version, "ingested_at").alias("v")).select("point_id", "v.*")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}")

    q = (
        newest.writeStream.foreachBatch(write)
        .outputMode("update")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_once(q)
    schema = "point_id BIGINT, ingested_at TIMESTAMP, cluster_id INT, label STRING, batch BIGINT"
    changes = spark.read.schema(schema).parquet(f"{root}/changes")
    current = changes.groupBy("point_id").agg(F.max_by(F.struct("cluster_id", "label"), "ingested_at").alias("v")).select("v.*")
    return current.dropna().groupBy("cluster_id", "label").agg(F.count("*").alias("n"))
