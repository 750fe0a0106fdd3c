"""Cluster files of any line length: written in pieces, and read by many tasks."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from centrum.sources import cluster_files, sinks
from centrum.sources.text import read_clusters, scan_text, with_file_names


@pytest.fixture
def clusters(spark):
    n = F.col("id")
    # cluster 1 has no member, cluster 2 most of them, and many members repeat
    cluster = F.when(n % 10 == 0, 0).when(n % 10 == 1, 3).otherwise(2).cast("int")
    name = F.when(n < 50, "a b/c+d%.data").otherwise("big.data")
    members = spark.range(30000).select(name.alias("source_file"), cluster.alias("cluster_id"), F.array(n % 977 / 4, -n).alias("features"), "id")
    centroids = spark.createDataFrame([(i, [i + 0.5, -1e-5]) for i in range(4)], "cluster_id int, centroid array<double>")
    return members.withColumn("features", F.col("features").cast("array<double>")), centroids


def bag(rows):
    return sorted(map(tuple, ((r[0], r[1], tuple(r[2])) for r in rows.collect())))


def test_written_lines_equal_whole_lines(spark, clusters, tmp_path):
    members, centroids = clusters
    cluster_files.write_cluster_files(members, centroids, str(tmp_path / "out"), "source_file")
    lines = with_file_names(scan_text(spark, str(tmp_path / "out" / "*")))
    expected = sinks.cluster_file_lines(members, centroids, ("source_file",))
    got = [(r.source_file, r.value) for r in lines.orderBy("source_file", "line_no").collect()]
    assert got == [(r.source_file, r.line) for r in expected.orderBy("source_file", "cluster_id").collect()]
    assert not [p for p in Path(tmp_path / "out").rglob("_*")]


def test_many_tasks_sort_and_write_one_file(spark, clusters, tmp_path, monkeypatch):
    members, centroids = clusters
    lists = []
    monkeypatch.setattr(cluster_files, "write_table", lambda *a: lists.append(sinks.write_table(*a)) or lists[-1])
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # small partitions stay apart
    try:
        cluster_files.write_cluster_files(members, centroids, str(tmp_path / "out"), "source_file")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    pieces = lists[0].where("folder = 'source_file=big.data'").collect()
    assert len(pieces) > 4 and not any(Path(r.piece).exists() for r in pieces)
    expected = sinks.cluster_file_lines(members.where("source_file = 'big.data'"), centroids, ("source_file",))
    file, = (tmp_path / "out" / "source_file=big.data").glob("part-*.txt")
    assert file.read_text().splitlines() == [r.line for r in expected.orderBy("cluster_id").collect()]


def test_a_line_shared_by_many_tasks_reads_the_same(spark, clusters, tmp_path):
    members, centroids = clusters
    cluster_files.write_cluster_files(members, centroids, str(tmp_path / "out"), "source_file")
    path = str(tmp_path / "out" / "*")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40000")
    try:
        assert spark.read.text(path, lineSep="#").rdd.getNumPartitions() > 10
        centres, found = (with_file_names(x) for x in cluster_files.read_cluster_files(spark, path))
        assert bag(found) == bag(members.withColumn("cluster_id", F.when(F.col("cluster_id") == 0, 0).when(F.col("cluster_id") == 2, 1).otherwise(2)))
        printed = {(r.source_file, r.cluster_id): r.centroid for r in centres.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert printed == {(f, line): [i + 0.5, -1e-5] for f in ("a b/c+d%.data", "big.data") for line, i in enumerate((0, 2, 3))}


def test_short_lines_read_as_by_the_line_reader(spark, clusters, tmp_path):
    members, centroids = clusters
    cluster_files.write_cluster_files(members.where("id < 50"), centroids, str(tmp_path / "out"), "source_file")
    path = str(tmp_path / "out" / "*")
    rows = read_clusters(scan_text(spark, path), "source_file")
    assert bag(cluster_files.read_cluster_files(spark, path)[1]) == bag(rows.select("source_file", "cluster_id", "features"))


@pytest.mark.parametrize("text", ["(1.0#,2.0", "(1.0#2.0)\n", "(1.0#,x)\n", "1.0,2.0\n", "(1.0#,)\n"])
def test_other_files_fail(spark, tmp_path, text):
    (tmp_path / "bad.txt").write_text(text)
    with pytest.raises(Exception, match="not a "):
        cluster_files.read_cluster_files(spark, str(tmp_path / "bad.txt"))[1].collect()


def test_no_members_no_files(spark, clusters, tmp_path):
    members, centroids = clusters
    cluster_files.write_cluster_files(members.limit(0), centroids, str(tmp_path / "out"), "source_file")
    assert not [p for p in Path(tmp_path).rglob("*.txt")]
