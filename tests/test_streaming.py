"""Streaming jobs: final results equal the batch definition, restarts add nothing.

The measurement table is replayed as several files delivered in ingestion
order, so the jobs see several micro-batches, corrections arriving after the
versions they replace.
"""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from centrum.streaming import jobs as sj
from tests.compare import assert_same, duck

SQL_DIR = os.path.join(os.path.dirname(sj.__file__), "sql")


def sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return f.read()


@pytest.fixture(scope="module")
def feed(spark, data_root, tmp_path_factory):
    """The sf0.01 tables with measurements split into 4 files by ingestion time."""
    src = os.path.join(data_root, "sf0.01")
    out = str(tmp_path_factory.mktemp("feed"))
    for name in ("centroid_sets", "specimen_lines"):
        shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(out, f"{name}.parquet"))
    m = spark.read.parquet(os.path.join(src, "measurements.parquet"))
    bounds = m.select(F.percentile_approx("ingested_at", [0.25, 0.5, 0.75]).alias("q")).first().q
    edges = [None, *bounds, None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        part = m
        if lo is not None:
            part = part.where(F.col("ingested_at") >= F.lit(lo))
        if hi is not None:
            part = part.where(F.col("ingested_at") < F.lit(hi))
        part.coalesce(1).write.mode("append").parquet(os.path.join(out, "measurements.parquet"))
    return out, duck(src)


def test_assign_points_one_row_per_version(spark, feed, tmp_path):
    data, con = feed
    root = str(tmp_path / "assign")
    df = sj.stream_assign_points(spark, data, root=root, max_files=1)
    assert_same(df, con, sql("stream_assign_points"))
    again = sj.stream_assign_points(spark, data, root=root, max_files=1)
    assert again.count() == df.count()


def test_results_do_not_depend_on_the_order_of_files(spark, feed, tmp_path):
    data, con = feed
    back = str(tmp_path / "back")
    os.makedirs(os.path.join(back, "measurements.parquet"))
    shutil.copy(os.path.join(data, "centroid_sets.parquet"), back)
    m = spark.read.parquet(os.path.join(data, "measurements.parquet"))
    files = sorted(m.inputFiles(), key=lambda f: spark.read.parquet(f).agg(F.max("ingested_at")).first()[0], reverse=True)
    for i, f in enumerate(files):  # newest rows get the oldest file time, so they are delivered first
        to = os.path.join(back, "measurements.parquet", f"part-{i}.parquet")
        shutil.copy(f.removeprefix("file://"), to)
        os.utime(to, (1_700_000_000 + 60 * i,) * 2)
    for job in (sj.stream_assign_points, sj.stream_windowed_cluster_sizes, sj.stream_cluster_label_counts):
        root = str(tmp_path / job.__name__)
        for _ in range(2):  # a restart adds nothing
            assert_same(job(spark, back, root=root, max_files=1), con, sql(job.__name__))
    closed = spark.read.parquet(str(tmp_path / "stream_windowed_cluster_sizes" / "closed"))
    assert closed.count() > 0


def test_upsert_holds_newest_valid_version(spark, feed, tmp_path):
    data, con = feed
    root = str(tmp_path / "upsert")
    df = sj.stream_upsert_assignments(spark, data, root=root, max_files=1)
    assert_same(df, con, sql("stream_upsert_assignments"))
    again = sj.stream_upsert_assignments(spark, data, root=root, max_files=1)
    assert again.count() == df.count()


def test_label_counts_follow_corrections(spark, feed, tmp_path):
    data, con = feed
    statement = sql("stream_cluster_label_counts")
    root = str(tmp_path / "counts")
    assert_same(sj.stream_cluster_label_counts(spark, data, root=root, max_files=1), con, statement)
    assert_same(sj.stream_cluster_label_counts(spark, data, root=root, max_files=1), con, statement)


def test_windowed_sizes_leave_out_late_rows(spark, feed, tmp_path):
    data, con = feed
    statement = sql("stream_windowed_cluster_sizes")
    assert_same(sj.stream_windowed_cluster_sizes(spark, data, root=str(tmp_path / "win"), max_files=1), con, statement)


def test_line_status_routes_every_line(spark, feed, tmp_path):
    data, con = feed
    root = str(tmp_path / "lines")
    df = sj.stream_line_status(spark, data, root=root, max_files=1)
    assert_same(df, con, sql("stream_line_status"))
    assert_same(sj.stream_line_status(spark, data, root=root, max_files=1), con, sql("stream_line_status"))
    assert sorted(os.listdir(os.path.join(root, "quarantine")))


def test_label_counts_with_a_hot_point(spark, data_root, tmp_path):
    # Made-up feed: point 1 delivered 3,000 times in one batch (copies and
    # corrections), so its rows reach the state update in many Arrow batches.
    src = os.path.join(data_root, "sf0.001")
    data = str(tmp_path / "hot")
    os.makedirs(data)
    shutil.copy(os.path.join(src, "centroid_sets.parquet"), os.path.join(data, "centroid_sets.parquet"))
    base = 1_767_225_600_000_000
    rows = []
    for i in range(3000):
        t = base + (i // 3) * 1_000_000
        rows.append((1, "ds-hot", 5.0 + (i // 3 % 7) * 0.1, 3.0, 1.5, 0.2, f"label-{i // 3 % 4}", base, t))
    rows.append((2, "ds-hot", 6.5, 3.0, 5.5, 2.0, "label-9", base, base))
    rows.append((3, "ds-hot", float("nan"), 3.0, 5.5, 2.0, "label-9", base, base))
    schema = (
        "point_id BIGINT, dataset STRING, dim1 DOUBLE, dim2 DOUBLE, dim3 DOUBLE, dim4 DOUBLE, label STRING, "
        "recorded_at_us BIGINT, ingested_at_us BIGINT"
    )
    m = spark.createDataFrame(rows, schema).select(
        "point_id", "dataset", "dim1", "dim2", "dim3", "dim4", "label",
        F.timestamp_micros("recorded_at_us").alias("recorded_at"),
        F.timestamp_micros("ingested_at_us").alias("ingested_at"),
    )
    m.coalesce(1).write.parquet(os.path.join(data, "measurements.parquet"))
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        got = sj.stream_cluster_label_counts(spark, data, root=str(tmp_path / "counts"))
        assert_same(got, duck(data), sql("stream_cluster_label_counts"))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert sum(r.n for r in got.collect()) == 2
