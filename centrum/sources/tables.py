"""Readers for the measurement tables and their current-state views.

The feeds are append-only: a specimen is delivered again when it is
corrected, and a clustering run may write a point twice.  The views here
reduce them to their current state with one grouped aggregation each, with
partial aggregation before the shuffle, so a key that repeats many times
costs one row per map task.  When every carried column is fixed-width the
aggregate is a hash aggregate; string columns make Spark use its
sort-based aggregate, which spills rather than failing on large inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrum.functions.vectors import all_finite

DIMS = ("dim1", "dim2", "dim3", "dim4")

# Column types whose aggregate buffers are fixed-width, so a hash aggregate
# can hold them.
FIXED_WIDTH = (T.NumericType, T.TimestampType, T.BooleanType, T.DateType)

# Models bigger than this stay tables; smaller ones are written into the plan.
MAX_INLINE_CENTROIDS = 2_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def features_col(cols: Sequence[str] = DIMS) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


def current_measurements(
    measurements: DataFrame, columns: Sequence[str] | None = None, with_versions: bool = False
) -> DataFrame:
    """One row per point_id: its delivery with the latest ``ingested_at``.

    ``columns`` limits what is carried through the shuffle (``point_id`` and
    ``ingested_at`` are always kept).  Deliveries that tie on
    ``ingested_at`` are identical, as the feed guarantees, so either is
    right.  ``versions`` counts all rows of the point, repeats included.

    Rows without a point_id are no point's version and are left out.  The
    explicit filter also keeps every use of this view the same plan, so a
    job that reads it twice (say a join and a count) shuffles it once.
    """
    measurements = measurements.where(F.col("point_id").isNotNull())
    keep = [c for c in (columns or measurements.columns) if c not in ("point_id",)]
    if "ingested_at" not in keep:
        keep.append("ingested_at")
    types = {f.name: f.dataType for f in measurements.schema.fields}
    extra = [F.count(F.lit(1)).alias("versions")] if with_versions else []
    tail = ["versions"] if with_versions else []
    if all(isinstance(types[c], FIXED_WIDTH) for c in keep):
        # Fixed-width buffers keep this a hash aggregate (no sort); rows that
        # tie on ingested_at are identical, so per-column picks agree.
        aggs = [F.max("ingested_at").alias("ingested_at")] + [
            F.max_by(F.col(c), F.col("ingested_at")).alias(c) for c in keep if c != "ingested_at"
        ]
        out = measurements.groupBy("point_id").agg(*aggs, *extra)
        return out.select("point_id", *keep, *tail)
    aggs = [F.max_by(F.struct(*[F.col(c) for c in keep]), F.col("ingested_at")).alias("_cur")]
    out = measurements.groupBy("point_id").agg(*aggs, *extra)
    return out.select(F.col("point_id"), *[F.col(f"_cur.{c}").alias(c) for c in keep], *tail)


def valid_points(current: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Current measurements whose four readings are all finite.

    Returns ``point_id, features`` plus the requested pass-through columns.
    """
    return current.where(all_finite(*[F.col(c) for c in DIMS])).select(
        "point_id", *extra, features_col().alias("features")
    )


def current_points(measurements: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The point set most jobs cluster: current, valid measurements."""
    cur = current_measurements(measurements, [*DIMS, *extra])
    return valid_points(cur, extra)


def current_labels(measurements: DataFrame) -> DataFrame:
    """Ground truth: ``point_id, label`` for points whose current label is not null."""
    cur = current_measurements(measurements, ["label"])
    return cur.where(F.col("label").isNotNull()).select("point_id", "label")


def current_memberships(assignments: DataFrame, keep_null: bool = False) -> DataFrame:
    """One row per (run_id, point_id): the row with the latest ``assigned_at``.

    Ties on ``assigned_at`` go to the higher cluster_id, a null cluster_id
    counting as the lowest.  Rows whose current cluster_id is null are
    dropped unless ``keep_null``; rows without a point_id are left out.
    """
    out = assignments.where(F.col("point_id").isNotNull()).groupBy("run_id", "point_id").agg(
        F.max(F.struct("assigned_at", "cluster_id")).alias("_m")
    )
    out = out.select("run_id", "point_id", F.col("_m.cluster_id").alias("cluster_id"))
    return out if keep_null else out.where(F.col("cluster_id").isNotNull())


def run_membership(assignments: DataFrame, run_id: str, keep_null: bool = False) -> DataFrame:
    """:func:`current_memberships` of one run, as ``point_id, cluster_id``.

    Grouped by point_id alone, so the result is hash-partitioned on the
    point key and a join of two runs on point_id needs no further shuffle.
    Rows without a point_id are left out, as in :func:`current_measurements`.
    """
    out = (
        assignments.where((F.col("run_id") == F.lit(run_id)) & F.col("point_id").isNotNull())
        .groupBy("point_id")
        .agg(F.max(F.struct("assigned_at", "cluster_id")).alias("_m"))
        .select("point_id", F.col("_m.cluster_id").alias("cluster_id"))
    )
    return out if keep_null else out.where(F.col("cluster_id").isNotNull())


def model_table(centroid_sets: DataFrame, model_id: str) -> DataFrame:
    """(cluster_id, centroid) of one saved model, of any size."""
    return centroid_sets.where(F.col("model_id") == F.lit(model_id)).select("cluster_id", "centroid").dropDuplicates(["cluster_id"])


def model_centroids(centroid_sets: DataFrame, model_id: str) -> list[tuple[int, list[float]]]:
    """The k centroids of one saved model, ordered by cluster_id.

    A model is a handful of rows; they are brought to the driver so they can
    be inlined into the assignment plan, and the size is checked first.
    """
    rows = model_table(centroid_sets, model_id).orderBy("cluster_id").limit(MAX_INLINE_CENTROIDS + 1).collect()
    if not rows:
        raise ValueError(f"model {model_id!r} has no centroids")
    if len(rows) > MAX_INLINE_CENTROIDS:
        raise ValueError(f"model {model_id!r} has more than {MAX_INLINE_CENTROIDS} centroids")
    return [(int(r.cluster_id), [float(x) for x in r.centroid]) for r in rows]


def models_like(centroid_sets: DataFrame, prefix: str) -> dict[str, list[tuple[int, list[float]]]]:
    """All saved models whose id starts with ``prefix``, each as in :func:`model_centroids`."""
    rows = (
        centroid_sets.where(F.col("model_id").startswith(prefix))
        .select("model_id", "cluster_id", "centroid")
        .dropDuplicates(["model_id", "cluster_id"])
        .limit(MAX_INLINE_CENTROIDS + 1)
        .collect()
    )
    if len(rows) > MAX_INLINE_CENTROIDS:
        raise ValueError(f"models {prefix!r}* exceed {MAX_INLINE_CENTROIDS} centroids")
    out: dict[str, list[tuple[int, list[float]]]] = {}
    for r in rows:
        out.setdefault(r.model_id, []).append((int(r.cluster_id), [float(x) for x in r.centroid]))
    return {m: sorted(cs) for m, cs in sorted(out.items())}
