"""Point, centroid and cluster text formats: parsing, rendering, round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from centrum.functions.text import format_vector, parse_vector
from centrum.plans import table_jobs
from centrum.sources import sinks
from centrum.sources import text as txt


def lines(spark, values, file="f.data"):
    rows = [(i, file, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id BIGINT, source_file STRING, line_no BIGINT, value STRING")


# Made-up point lines covering the awkward forms the readers must accept or reject.
AWKWARD = [
    "5,5.10,a",
    "1e0, 2.5 ,a",
    "1,2,3",
    "1,2,a,",
    "   ",
    "x,2,a",
    "1,,a",
    "NaN,2,a",
    "Infinity,2,a",
    "7,8,b\r",
    "9",
]


def test_read_points_accepts_and_quarantines(spark):
    pts, bad = txt.read_points(lines(spark, AWKWARD))
    got = {r.line_id: list(r.features) for r in pts.collect()}
    assert got[0] == [5.0, 5.1]
    assert got[1] == [1.0, 2.5]
    assert got[2] == [1.0, 2.0]
    assert got[3] == [1.0, 2.0]
    assert 4 not in got  # blank line skipped
    assert got[9] == [7.0, 8.0]
    assert str(got[7][0]) == "nan" and got[8][0] == float("inf")
    quarantined = {r.line_id: r.reason for r in bad.collect()}
    assert set(quarantined) == {5, 6, 10}


def test_read_labeled_points_keeps_label_text(spark):
    pts, bad = txt.read_labeled_points(lines(spark, ["1,2, Iris-setosa", "3,4,Iris-virginica\r", "5,6,", "nolabel"]))
    got = {r.line_id: (list(r.features), r.label) for r in pts.collect()}
    assert got[0] == ([1.0, 2.0], " Iris-setosa")
    assert got[1] == ([3.0, 4.0], "Iris-virginica")
    # trailing comma removed, so the last number becomes the label text
    assert got[2] == ([5.0], "6")
    assert {r.line_id for r in bad.collect()} == {3}


def test_line_status_reasons(spark):
    st = {r.line_id: r.status for r in txt.point_line_status(lines(spark, [
        "1,2,3,4,a", "1,2,3,a", "1,x,3,4,a", "1,2,NaN,4,a", "1,2,3,4,5,a", "",
    ])).collect()}
    assert st == {0: "ok", 1: "wrong_count", 2: "not_a_number", 3: "not_finite", 4: "wrong_count"}


def test_odd_numbers_are_read_alike_by_all_readers(spark):
    # Made-up fields: those that a cast would take but that are no decimal numbers, white space of all kinds, and overflow.
    good = {"5": 5.0, " +5.": 5.0, "-.5e1\t": -5.0, "\x0b5 ": 5.0, "5\n": 5.0, "-0": -0.0, "9" * 120: float("9" * 120), "1e-400": 0.0}
    infinite = ["1e400", "9" * 400, "NaN", " -Infinity"]
    bad = ["5d", "0x1p3", "inf", "nan", "5 1", "", " ", "e5", ".", "\x005", "5\u00a0", "1e", "--1"]
    values = [f"{x},1,2,3,a" for x in [*good, *infinite, *bad]]
    df = lines(spark, values + [None, "", ",,,", "\r", "1,2,3,4", "1,2,3,4,", "1,2,3,4,5,a", "1,2,3,4,a,\r", "1,2,3,4,a\r,", "1,2,3,4,a\r\r"])
    st = {r.line_id: r for r in txt.point_line_status(df).collect()}
    n, m = len(good), len(good) + len(infinite)
    assert [st[i].features for i in range(n)] == [[x, 1.0, 2.0, 3.0] for x in good.values()]
    assert [st[i].status for i in range(n, len(values))] == ["not_finite"] * len(infinite) + ["not_a_number"] * len(bad)
    odd = {i - len(values): r.status for i, r in st.items() if i >= len(values)}
    assert odd == {4: "wrong_count", 5: "wrong_count", 6: "wrong_count", 7: "ok", 8: "ok", 9: "ok"}

    truth = {r.line_id: (r.features, r.label) for r in txt.clean_truth(df).collect()}
    one_line = [i for i, x in enumerate(good) if "\n" not in x]
    assert {i for i in truth if i < len(values)} == set(one_line)
    assert all(truth[i] == (st[i].features, "a") for i in one_line)
    assert [truth[len(values) + i][1] for i in (7, 8, 9)] == ["a", "a\r", "a\r"]
    points, rest = txt.read_labeled_points(df)
    assert {r.line_id for r in points.collect() if r.line_id < len(values)} == {*one_line, *range(n, m)}
    assert rest.count() == len(bad) + 1

    texts = spark.createDataFrame([(x,) for x in [*good, *infinite, *bad, None]], "x STRING")
    got = [r[0] for r in texts.select(parse_vector(F.concat("x", F.lit(",1")))).collect()]
    assert got[:n] == [[x, 1.0] for x in good.values()]
    assert str(got[n:m]) == "[[inf, 1.0], [inf, 1.0], [nan, 1.0], [-inf, 1.0]]"
    assert got[m:] == [None] * (len(bad) + 1)
    long = F.concat(F.repeat(F.lit("1,"), 50_000), F.lit("1"))
    assert spark.range(1).select(F.size(parse_vector(long))).first()[0] == 50_001


def test_read_centroids_numbers_lines_in_order(spark):
    df = spark.createDataFrame(
        [(1, "s", 1, "5,3.40,1.5,0.2"), (2, "s", 2, " 5.9 ,2.8,4.3,1.3"), (3, "s", 3, "6.6,3.0,5.5,2.0,"), (4, "s", 4, "")],
        "start_line_id BIGINT, start_set STRING, line_no INT, value STRING",
    )
    got = sorted((r.cluster_id, list(r.centroid)) for r in txt.read_centroids(df).collect())
    assert got == [(0, [5.0, 3.4, 1.5, 0.2]), (1, [5.9, 2.8, 4.3, 1.3]), (2, [6.6, 3.0, 5.5, 2.0])]


def test_read_centroids_fails_on_bad_field(spark):
    df = spark.createDataFrame([(1, "s", 1, "5,x")], "start_line_id BIGINT, start_set STRING, line_no INT, value STRING")
    with pytest.raises(Exception):
        txt.read_centroids(df).collect()


def test_format_vector_uses_jvm_notation(spark):
    df = spark.createDataFrame(
        [([5.0, 0.25, -3.1],), ([1e-4, 1.25e7, 0.0],), ([-0.0, float("nan")],), ([1.0, None],), (None,)],
        "features ARRAY<DOUBLE>",
    )
    got = [r[0] for r in df.select(format_vector(F.col("features"))).collect()]
    assert got == ["5.0,0.25,-3.1", "1.0E-4,1.25E7,0.0", "-0.0,NaN", None, None]


def test_cluster_line_round_trip(spark):
    members = spark.createDataFrame(
        [("f", 0, [10.0, 9.0]), ("f", 0, [9.0, 9.0]), ("f", 0, [9.0, 9.0]), ("f", 1, [1.5, 2.0])],
        "file STRING, cluster_id INT, features ARRAY<DOUBLE>",
    )
    cents = spark.createDataFrame([(0, [9.5, 9.0]), (1, [1.5, 2.0])], "cluster_id INT, centroid ARRAY<DOUBLE>")
    out = {r.cluster_id: r.line for r in sinks.cluster_file_lines(members, cents, ("file",)).collect()}
    assert out[0] == "(9.5,9.0#,10.0,9.0#9.0,9.0#9.0,9.0)"
    back = spark.createDataFrame(
        [("f/r1", c + 1, line) for c, line in out.items()], "run_name STRING, line_no INT, value STRING"
    )
    rows = txt.read_clusters(back).collect()
    assert sorted((r.cluster_id, tuple(r.features)) for r in rows) == [
        (0, (9.0, 9.0)), (0, (9.0, 9.0)), (0, (10.0, 9.0)), (1, (1.5, 2.0))
    ]


def test_cluster_members_do_not_carry_their_line(spark):
    # a line is as long as its cluster is large, so copying it to every member takes the square of that
    rows = lines(spark, ["(1.5,2#,1,2#3,4)", "(0,0#,5,6)"]).withColumnRenamed("source_file", "run_name")
    found = txt.read_clusters(rows)
    assert sorted((r.cluster_id, r.centroid, r.features) for r in found.collect()) == [
        (0, [1.5, 2.0], [1.0, 2.0]), (0, [1.5, 2.0], [3.0, 4.0]), (1, [0.0, 0.0], [5.0, 6.0]),
    ]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    unpacked, _ = plan.split("Generate explode", 1)
    assert "value#" not in unpacked


def test_read_clusters_fails_on_other_form(spark):
    df = spark.createDataFrame([("r", 1, "1.0,2.0#3.0,4.0")], "run_name STRING, line_no INT, value STRING")
    with pytest.raises(Exception):
        txt.read_clusters(df).collect()


def test_scan_text_numbers_lines(spark, tmp_path):
    p = tmp_path / "pts.data"
    p.write_text("1,2,a\n3,4,b\n\n5,6,c")
    got = sorted((r.line_no, r.value) for r in txt.scan_text(spark, str(p)).collect())
    assert got == [(1, "1,2,a"), (2, "3,4,b"), (3, ""), (4, "5,6,c")]


def test_scan_text_numbers_lines_across_splits(spark, tmp_path):
    expected = {}
    for f in range(3):
        lines = [f"{f},{i},{'x' * (i % 17)}" for i in range(1500 + 700 * f)]
        p = tmp_path / f"f{f}.data"
        p.write_text("\n".join(lines) + "\n")
        expected[p.name] = lines
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
        got = {}
        for r in txt.scan_text(spark, str(tmp_path)).collect():
            got.setdefault(os.path.basename(r.source_file), {})[r.line_no] = r.value
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    for name, lines in expected.items():
        assert [got[name][i + 1] for i in range(len(lines))] == lines
        assert len(got[name]) == len(lines)


def test_write_centroids_reads_back_same_doubles(spark, sf_small):
    out = os.path.join(sinks.work_dir(spark), "test-centroids")
    lines_written = table_jobs.write_centroids(spark, sf_small, out_dir=out + os.urandom(4).hex()).collect()
    by_model = {}
    for r in lines_written:
        by_model.setdefault(r.model_id, {})[r.line_no] = [float(x) for x in r.line.split(",")]
    cs = spark.read.parquet(os.path.join(sf_small, "centroid_sets.parquet")).collect()
    for r in cs:
        assert by_model[r.model_id][r.cluster_id + 1] == list(r.centroid)


def test_write_centroids_folders_hold_lines_in_order(spark, sf_small, tmp_path):
    out = str(tmp_path / "cents")
    table_jobs.write_centroids(spark, sf_small, out_dir=out)
    model_dirs = sorted(d for d in os.listdir(out) if d.startswith("model_id="))
    assert "model_id=m-4d-00" in model_dirs
    folder = os.path.join(out, "model_id=m-4d-00")
    parts = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(parts) == 1
    text = open(os.path.join(folder, parts[0])).read().splitlines()
    cs = spark.read.parquet(os.path.join(sf_small, "centroid_sets.parquet")).where("model_id = 'm-4d-00'").orderBy("cluster_id")
    assert [[float(x) for x in t.split(",")] for t in text] == [list(r.centroid) for r in cs.collect()]


def test_read_points_and_quarantine_cover_every_line(spark, sf_mid):
    lines_df = table_jobs._lines(spark, sf_mid)
    nonblank = txt.point_line_status(lines_df, dim=None).select("line_id")
    kept = table_jobs.read_points(spark, sf_mid).select("line_id")
    _, bad = txt.read_points(lines_df)
    assert kept.count() + bad.count() == nonblank.count()
    assert kept.join(bad, "line_id").count() == 0


def test_cluster_file_jobs_are_consistent(spark, sf_small):
    members = table_jobs.read_clusters(spark, sf_small)
    labeled = table_jobs.attach_labels_by_features(spark, sf_small)
    assert members.count() == labeled.count()
    listing = {(r.run_name, r.cluster_id): r.size for r in table_jobs.cluster_members(spark, sf_small).collect()}
    sizes = {(r.run_name, r.cluster_id): r.size for r in table_jobs.score_cluster_file(spark, sf_small).collect()}
    assert listing == sizes
    for r in table_jobs.compare_file_runs(spark, sf_small).collect():
        assert r.shared >= 0 and r.only_a >= 0 and r.only_b >= 0
        assert r.identical == (r.only_a == 0 and r.only_b == 0)


def test_cluster_members_match_the_stored_lines(spark, sf_small):
    # The stored cluster files print members in the canonical number form, so
    # splitting each line and sorting its members is the expected listing.
    expected = {}
    for r in spark.read.parquet(os.path.join(sf_small, "cluster_lines.parquet")).collect():
        body = r.value[1:-1]
        members = body.split("#,", 1)[1].split("#")
        expected[(r.run_name, r.line_no - 1)] = sorted(members)
    got = {(r.run_name, r.cluster_id): list(r.members) for r in table_jobs.cluster_members(spark, sf_small).collect()}
    assert got == expected
    assert all(r.size == len(r.members) for r in table_jobs.cluster_members(spark, sf_small).collect())
