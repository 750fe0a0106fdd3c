"""Writers for the text formats and for result tables.

Text files are written with Spark's text source, one folder per file key
(``<key>=<value>/``), each holding the key's lines in order in one part
file: rows are hash-partitioned by the key and sorted within the partition,
which the writer keeps.  Result tables are Parquet.

Output folders are always new (a unique name under the given root), so a
job never overwrites or removes anything it did not create in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.functions.text import format_vector
from centrum.operators.aggregate import sorted_texts


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output: ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system path; it is read from the
    session and never invented here.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
    return d.rstrip("/")


def new_output_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh, unique folder path for one job's output."""
    base = (root or f"{work_dir(spark)}/centrum-output").rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def write_lines(lines: DataFrame, path: str, key: str, order: str) -> None:
    """Write ``lines`` (key, order, line) as one text folder per key, lines in order."""
    (
        lines.select(key, order, F.col("line").alias("value"))
        .repartition(key)
        .sortWithinPartitions(key, order)
        .select(key, "value")
        .write.partitionBy(key)
        .mode("errorifexists")
        .text(path)
    )


def centroid_lines(centroids: DataFrame, key: str = "model_id") -> DataFrame:
    """One text line per centroid: line n holds cluster n-1, numbers joined by ','."""
    return centroids.select(
        key,
        (F.col("cluster_id") + 1).cast("int").alias("line_no"),
        format_vector(F.col("centroid")).alias("line"),
    )


def write_centroids(centroids: DataFrame, path: str, key: str = "model_id") -> DataFrame:
    """Write each centroid set as a text folder; return the lines written."""
    lines = centroid_lines(centroids, key)
    write_lines(lines, path, key, "line_no")
    return lines


def cluster_file_lines(members: DataFrame, centroids: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Cluster-file lines: ``(`` centroid ``#,`` members joined by ``#`` ``)``.

    ``members`` holds keys, cluster_id and features; ``centroids`` holds
    keys (or a subset), cluster_id and centroid.  Members are sorted by
    their text in code point order, repeats kept.  The format puts a whole
    cluster on one line, so the line is as large as the cluster: it is an
    export for modest files, not a storage format.
    """
    text = members.select(*keys, "cluster_id", format_vector(F.col("features")).alias("_t"))
    grouped = sorted_texts(text, [*keys, "cluster_id"], "_t").select(
        *keys, "cluster_id", F.array_join("_texts", "#").alias("_m")
    )
    ckeys = [k for k in keys if k in centroids.columns]
    cents = centroids.select(*ckeys, "cluster_id", format_vector(F.col("centroid")).alias("_c"))
    return grouped.join(cents, [*ckeys, "cluster_id"]).select(
        *keys, "cluster_id", F.concat(F.lit("("), F.col("_c"), F.lit("#,"), F.col("_m"), F.lit(")")).alias("line")
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a result table as Parquet and return it read back from storage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_report_line(iterations: int, elapsed_seconds: float) -> str:
    """The run report: ``<iterations> Iterations took <whole seconds> seconds``."""
    return f"{iterations} Iterations took {int(elapsed_seconds)} seconds"


def write_report(spark: SparkSession, line: str, path: str) -> None:
    """Write a one-line text report as a single-file text folder."""
    spark.createDataFrame([(line,)], "value STRING").coalesce(1).write.mode("errorifexists").text(path)
