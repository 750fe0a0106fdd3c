"""Cluster files whose lines may be of any length.

A cluster file has one line per cluster, ``(`` centroid ``#,`` members joined
by ``#`` ``)``.  A line is as long as its cluster is large, so here no line is
ever held as a whole: a file is written member by member, and read with ``#``
as the separator of records, so that many tasks share one line.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from centrum.functions.text import format_vector, parse_vector
from centrum.sources.sinks import new_output_dir, write_table

CHUNK = 4 << 20

# The writer travels to the executors as code, so they need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri("/" + path[5:].lstrip("/") if path.startswith("file:") else path)


@dataclass
class WrittenFiles(WriterCommitMessage):
    """Files that one task has completed: hidden path and final path."""

    moves: list[tuple[str, str]]


def write_pieces(batches: Iterator[pa.RecordBatch], root: str) -> Iterator[pa.RecordBatch]:
    """Write sorted rows (folder, is_centroid, text) as one piece of each file, without what stands before the piece's first row.

    Returns a row per piece: its folder, number and path, and whether its first and last rows are centroids.
    """
    system, base = file_system(root)
    system.create_dir(base)
    part, found, out = TaskContext.get().partitionId(), [], None
    try:
        for batch in batches:
            texts: list[str] = []
            for name, is_centroid, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not found or name != found[-1]["folder"]:
                    if out:
                        out.write("".join(texts).encode())
                        out.close()
                    texts, piece = [], f"{base}/{uuid.uuid4().hex}"
                    found.append({"folder": name, "part": part, "piece": piece, "opens": is_centroid})
                    out = system.open_output_stream(piece)
                else:
                    texts.append(")\n(" if is_centroid else "#," if found[-1]["ends"] else "#")
                texts.append(text)
                found[-1]["ends"] = is_centroid
            if out:
                out.write("".join(texts).encode())
    finally:
        if out:
            out.close()
    if found:
        yield pa.RecordBatch.from_pylist(found)


class ClusterFileWriter(DataSourceArrowWriter):
    """Joins pieces to files: rows (folder, before, piece) sorted by folder and place, ``before`` being the text between two pieces."""

    def __init__(self, path: str, pieces: str):
        self.path, self.pieces = path, pieces

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        system, root = file_system(self.path)
        source, _ = file_system(self.pieces)
        moves, folder, out = [], None, None
        try:
            for batch in iterator:
                for name, before, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if name != folder:
                        if out:
                            out.write(b")\n")
                            out.close()
                        folder, part = name, uuid.uuid4().hex
                        system.create_dir(f"{root}/{name}")
                        moves.append((f"{root}/{name}/_{part}", f"{root}/{name}/part-{part}.txt"))
                        out = system.open_output_stream(moves[-1][0])
                    out.write(before.encode())
                    with source.open_input_stream(piece) as data:
                        while some := data.read(CHUNK):
                            out.write(some)
            if out:
                out.write(b")\n")
        finally:
            if out:
                out.close()
        return WrittenFiles(moves)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        """Show the files of the tasks that counted; those of lost or repeated tasks stay hidden from readers."""
        system, _ = file_system(self.path)
        for message in messages:
            for hidden, final in message.moves if message else ():
                system.move(hidden, final)


class ClusterFileSink(DataSource):
    """The data source behind :func:`write_cluster_files`."""

    @classmethod
    def name(cls) -> str:
        return "cluster_files"

    def writer(self, schema, overwrite: bool) -> ClusterFileWriter:
        return ClusterFileWriter(self.options["path"], self.options["pieces"])


def write_cluster_files(members: DataFrame, centroids: DataFrame, path: str, key: str) -> None:
    """Write one cluster file per value of ``key``, in a folder ``<key>=<value>`` below ``path``.

    ``members`` holds key, cluster_id and features; ``centroids`` holds
    cluster_id and centroid, and the key if files differ in it.  Clusters
    without members are left out; members are sorted by their text, repeats
    kept.  Many tasks sort and write the pieces of a file, and one joins them,
    a few megabytes at a time.  ``path`` and the session's work folder must be
    folders that all executors share and that PyArrow can open.
    """
    keys = [c for c in (key, "cluster_id") if c in centroids.columns]
    used = members.select(key, "cluster_id").distinct().join(centroids.select(*keys, "centroid"), keys)
    rows = used.select(key, "cluster_id", F.lit(True).alias("is_centroid"), format_vector(F.col("centroid")).alias("text"))
    rows = rows.unionAll(members.select(key, "cluster_id", F.lit(False), format_vector(F.col("features"))))
    value = F.replace(F.replace(F.url_encode(F.col(key).cast("string")), F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A"))
    rows = rows.withColumn("folder", F.concat(F.lit(f"{key}="), F.coalesce(value, F.lit("__HIVE_DEFAULT_PARTITION__"))))
    rows = rows.orderBy("folder", "cluster_id", F.desc("is_centroid"), "text").select("folder", "is_centroid", "text")

    spark = members.sparkSession
    root = new_output_dir(spark, "cluster_pieces")
    schema = "folder string, part long, piece string, opens boolean, ends boolean"
    pieces = rows.mapInArrow(lambda batches: write_pieces(batches, root), schema)
    pieces = write_table(pieces, new_output_dir(spark, "cluster_piece_list"))  # one row per task and file
    after_centroid = F.lag("ends").over(Window.partitionBy("folder").orderBy("part"))
    before = F.when(after_centroid.isNull(), "(").when(F.col("opens"), ")\n(").when(after_centroid, "#,").otherwise("#")
    pieces = pieces.withColumn("before", before).repartition("folder").sortWithinPartitions("folder", "part")
    spark.dataSource.register(ClusterFileSink)
    pieces.select("folder", "before", "piece").write.format("cluster_files").option("pieces", root).mode("append").save(path)
    system, base = file_system(root)
    if system.get_file_info(base).type == fs.FileType.Directory:
        system.delete_dir(base)


def count_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``before``: how many clusters began earlier in this task."""
    seen = 0
    for batch in batches:
        starts = batch.column("starts").to_numpy(zero_copy_only=False).astype(np.int64)
        yield batch.append_column("before", pa.array(seen + np.cumsum(starts) - starts))
        seen += int(starts.sum())


def read_cluster_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Cluster files as centroids (source_file, cluster_id, centroid) and members (source_file, cluster_id, features).

    Line n is cluster n-1; members repeat as often as they are listed.  The
    text is not shuffled: each task numbers the clusters that begin in its
    splits, and a table of one row per split says how many began before.  A
    file of another form, or a number that does not parse, fails the job.
    """
    text = F.col("value")
    starts = F.instr(text, "(") > 0
    member = F.when(starts, F.substring_index(text, "(", 1)).otherwise(text)
    raw = spark.read.text(path, lineSep="#").select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("split"),
        starts.alias("starts"),
        F.when(starts, F.substring_index(text, "(", -1)).alias("centroid"),
        F.when(~F.regexp_like(member, F.lit(r"^\s*$")), member).alias("member"),
    )
    raw = raw.mapInArrow(count_starts, "source_file string, split long, starts boolean, centroid string, member string, before long")
    count = lambda c: F.count_if(c).alias
    splits = raw.groupBy("source_file", "split").agg(
        F.min("before").alias("first"), count(F.col("starts"))("n"),
        count(F.startswith("member", F.lit(",")))("opened"), count(F.regexp_like("member", F.lit(r"\)\s*$")))("closed"),
    )
    file = Window.partitionBy("source_file")
    earlier = F.sum("n").over(file.orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    total = lambda c: F.sum(c).over(file)
    whole = (total("n") > 0) & (total("n") == total("opened")) & (total("n") == total("closed"))
    splits = splits.select("source_file", "split", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("add"), whole.alias("whole"))
    at = F.when(F.col("whole"), F.col("before") + F.col("add")).otherwise(
        F.raise_error(F.concat(F.lit("not a cluster file: "), F.col("source_file")))
    )
    numbered = raw.join(splits, ["source_file", "split"], "left").withColumn("at", at)

    def vector(c: str, written):
        fail = F.raise_error(F.concat(F.lit(f"not a {c} vector: "), F.substring(written, 1, 80)))
        return F.coalesce(parse_vector(written), fail)

    centroids = numbered.where("starts").select(
        "source_file", F.col("at").cast("int").alias("cluster_id"), vector("centroid", F.col("centroid")).alias("centroid")
    )
    members = numbered.where("member is not null").select(
        "source_file",
        (F.col("at") - 1).cast("int").alias("cluster_id"),
        vector("member", F.regexp_replace("member", r"^,|\)\s*$", "")).alias("features"),
    )
    return centroids, members
