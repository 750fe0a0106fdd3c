"""Readers for the plain-text formats: point lines, centroid lines, cluster lines.

Each reader works on a DataFrame of lines (``value`` plus whatever
identifies the line: file, line number, id), so the same code serves a
Parquet table of lines and a text scan (:func:`scan_text`).  Parsing is
done with Spark's split, regular expressions and casts; nothing runs in
Python per row.

Line preparation, shared by all readers: remove one trailing carriage
return, then all trailing commas; a line that is empty after trimming
white space is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centrum.functions.text import (
    CLUSTER_LINE_PATTERN,
    all_numbers,
    is_blank,
    ordinary_vector,
    parse_numbers,
    parse_vector,
    prepare_line,
    split_fields,
)
from centrum.functions.vectors import INF


# Above this many file splits the per-split offsets are joined to the lines
# by a shuffle instead of being broadcast (each row is a path and two longs).
MAX_BROADCAST_SPLITS = 200_000


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Scan text files as ``(source_file, line_no, value)``.

    Line numbers are exact without sorting or shuffling the lines.  One task
    reads a file split from start to end, so the ids of
    ``monotonically_increasing_id`` are consecutive within a split, and a
    line's number inside its split is its id minus the split's first id.
    Each split is then offset by the line count of the splits before it in
    the same file, taken from a small aggregate with one row per split.
    """
    raw = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        "value",
    )
    splits = raw.groupBy("source_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    w_blocks = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "source_file",
        "_block",
        "_first",
        F.coalesce(F.sum("_n").over(w_blocks), F.lit(0)).alias("_off"),
    )
    if len(raw.inputFiles()) + raw.rdd.getNumPartitions() <= MAX_BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    return raw.join(offsets, ["source_file", "_block"]).select(
        "source_file", (F.col("_off") + F.col("_pos") - F.col("_first") + 1).cast("bigint").alias("line_no"), "value"
    )


def with_file_names(lines: DataFrame) -> DataFrame:
    """Scanned lines with short file names: the value of a ``source_file=`` folder if there is one, else the file's own name."""
    decoded = lambda c: F.try_url_decode(F.regexp_replace(c, r"\+", "%2B"))
    path = decoded(F.col("source_file"))
    folder = F.regexp_extract(path, "/source_file=([^/]+)/[^/]+$", 1)
    folder = F.coalesce(decoded(folder), folder)  # a folder name is encoded once more than the path
    return lines.withColumn("source_file", F.when(folder != "", folder).otherwise(F.substring_index(path, "/", -1)))


def _prepared(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_line", prepare_line(F.col("value"))).where(~is_blank(F.col("_line")))


def _number_status(fields: Column, dim: int | None) -> Column:
    """'not_a_number', 'wrong_count', 'not_finite' or 'ok' for a list of fields."""
    nums = parse_numbers(fields)
    status = F.when(~all_numbers(fields), F.lit("not_a_number"))
    if dim is not None:
        status = status.when(F.size(fields) != F.lit(dim), F.lit("wrong_count"))
    else:
        status = status.when(F.size(fields) == 0, F.lit("wrong_count"))
    return status.when(
        F.exists(nums, lambda x: F.isnan(x) | (F.abs(x) >= F.lit(INF))), F.lit("not_finite")
    ).otherwise(F.lit("ok"))


def point_line_status(lines: DataFrame, dim: int | None = 4, drop_last: int = 1) -> DataFrame:
    """Classify each non-blank point line and parse its numbers.

    Adds ``status`` (``ok``, ``not_a_number``, ``wrong_count``,
    ``not_finite``) and ``features`` (the numbers for ``ok`` lines, null
    otherwise).  The last ``drop_last`` fields are the label and ignored.
    """
    prep = _prepared(lines)
    fields = split_fields(F.col("_line"))
    kept = F.slice(fields, 1, F.greatest(F.size(fields) - drop_last, F.lit(0))) if drop_last else fields
    prep = prep.withColumn("_fields", F.when(F.size(fields) > drop_last, kept).otherwise(F.array().cast("array<string>")))
    status = _number_status(F.col("_fields"), dim)
    if dim is not None:
        status = F.when(F.regexp_like("_line", F.lit(ordinary_vector(dim, drop_last))), F.lit("ok")).otherwise(status)
    out = prep.withColumn("status", status).withColumn(
        "features", F.when(F.col("status") == "ok", parse_numbers(F.col("_fields")))
    )
    return out.drop("_line", "_fields")


def read_points(lines: DataFrame, drop_last: int = 1) -> tuple[DataFrame, DataFrame]:
    """Point lines as vectors, and the quarantined lines.

    Every kept field must be a number (NaN and Infinity are numbers here;
    fitting rejects them later).  Lines may differ in dimension.  Returns
    ``(points, quarantine)``; quarantine rows carry ``reason``.
    """
    prep = _prepared(lines)
    fields = split_fields(F.col("_line"))
    n = F.size(fields) - F.lit(drop_last)
    kept = F.when(n > 0, F.slice(fields, 1, F.greatest(n, F.lit(1))))
    prep = prep.withColumn("_fields", kept)
    ok = F.col("_fields").isNotNull() & all_numbers(F.col("_fields"))
    base = [c for c in lines.columns if c != "value"]
    points = prep.where(ok).select(*base, parse_numbers(F.col("_fields")).alias("features"))
    quarantine = prep.where(~ok).select(
        *base,
        F.when(F.col("_fields").isNull(), F.lit("no_fields")).otherwise(F.lit("not_a_number")).alias("reason"),
    )
    return points, quarantine


def read_labeled_points(lines: DataFrame, dim: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Point lines as ground truth: vector plus the label after the last comma.

    The label is kept exactly as written.  A line with no comma, or with a
    field before the label that is not a number, is quarantined.  With
    ``dim``, points are only the lines with exactly that many finite numbers;
    other vectors are in neither result.
    """
    prep = _prepared(lines)
    line = F.col("_line")
    has_comma = F.instr(line, ",") > 0
    head = F.regexp_extract(line, r"^(.*),[^,]*$", 1)
    prep = prep.withColumn("_fields", F.when(has_comma, split_fields(head))).withColumn(
        "label", F.when(has_comma, F.substring_index(line, ",", -1))
    )
    ok = F.col("_fields").isNotNull() & all_numbers(F.col("_fields"))
    base = [c for c in lines.columns if c != "value"]
    numbers = parse_numbers(F.col("_fields"))
    kept = ok
    if dim is not None:
        finite = F.forall(numbers, lambda x: ~F.isnan(x) & (F.abs(x) < F.lit(INF)))
        kept = F.regexp_like(line, F.lit(ordinary_vector(dim, others=1))) | (ok & (F.size("_fields") == dim) & finite)
    points = prep.where(kept).select(*base, numbers.alias("features"), "label")
    quarantine = prep.where(~ok).select(
        *base, F.when(has_comma, F.lit("not_a_number")).otherwise(F.lit("no_label")).alias("reason")
    )
    return points, quarantine


def clean_truth(lines: DataFrame, dim: int = 4) -> DataFrame:
    """Labelled lines whose vector is exactly ``dim`` finite numbers."""
    return read_labeled_points(lines, dim)[0]


def read_centroids(lines: DataFrame, file_col: str = "start_set", order_col: str = "line_no") -> DataFrame:
    """Centroid lines to ``(file, cluster_id, centroid)``.

    cluster_id is the 0-based rank of the line within its file among
    non-blank lines.  A field that is not a number fails the job.  Centroid
    files are small (k lines), so numbering them with a window is cheap.
    """
    prep = _prepared(lines)
    vec = parse_vector(F.col("_line"))
    checked = F.when(vec.isNull(), F.raise_error(F.concat(F.lit("not a centroid line: "), F.col("_line")))).otherwise(vec)
    w = Window.partitionBy(file_col).orderBy(order_col)
    return prep.select(
        file_col,
        (F.row_number().over(w) - 1).cast("int").alias("cluster_id"),
        checked.alias("centroid"),
    )


def read_clusters(lines: DataFrame, run_col: str = "run_name", keep: tuple[str, ...] = ()) -> DataFrame:
    """Cluster lines to one row per member: run, cluster_id, printed centroid, member.

    A cluster line is ``(`` centroid ``#,`` members joined by ``#`` ``)``;
    line n is cluster n-1.  A line of another form, or a number that does
    not parse, fails the job.  Members repeat as often as they are listed.
    """
    v = F.col("value")
    matched = F.regexp_like(v, F.lit(CLUSTER_LINE_PATTERN))
    centre = F.regexp_extract(v, CLUSTER_LINE_PATTERN, 1)
    members = F.regexp_extract(v, CLUSTER_LINE_PATTERN, 2)
    fail = F.raise_error(F.concat(F.lit("not a cluster line: "), F.substring(v, 1, 80)))
    # All that needs the whole line is done before the members are unpacked, so that no member's row carries the line.
    parts = lines.select(
        run_col,
        *keep,
        (F.col("line_no") - 1).cast("int").alias("cluster_id"),
        F.when(matched, parse_vector(centre)).otherwise(fail).alias("centroid"),
        F.split(members, "#", -1).alias("_members"),
    )
    base = parts.select(run_col, *keep, "cluster_id", "centroid", F.explode("_members").alias("_m"))
    vec = parse_vector(F.col("_m"))
    bad = F.raise_error(F.concat(F.lit("not a member vector: "), F.substring(F.col("_m"), 1, 80)))
    out = base.select(
        run_col,
        *keep,
        "cluster_id",
        F.when(F.col("centroid").isNull(), bad).otherwise(F.col("centroid")).alias("centroid"),
        F.coalesce(vec, bad).alias("features"),
    )
    return out

