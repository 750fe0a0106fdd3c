"""Nearest-centroid assignment and the single-pass update operators.

Centroids are a handful of rows, so they are inlined into the plan and each
point is labelled by a narrow projection: the points are never shuffled for
assignment.  Aggregates over the assigned points use partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.functions.exact_sums import exact_mean
from centrum.functions.vectors import (
    Centroids,
    candidates,
    centroid_literal,
    distance,
    is_valid_vector,
    nearest,
    nearest_of,
    python_distance,
    rejection_reason,
)


def point_centroid_distances(points: DataFrame, centroids: Centroids, id_col: str = "point_id") -> DataFrame:
    """Distance from every point to every centroid: ``(id, cluster_id, distance)``.

    The k distances are computed in one projection and exploded, which is a
    nested-loop join against a broadcast of k rows without a join operator.
    """
    return points.select(id_col, F.inline(candidates(F.col("features"), centroids))).select(
        id_col, "cluster_id", "distance"
    )


def assign_nearest(points: DataFrame, centroids: Centroids, keep: Sequence[str] = ()) -> DataFrame:
    """Add the nearest centroid's ``cluster_id`` and ``distance`` to valid points.

    Ties go to the lowest cluster_id.  ``points`` must already be valid (see
    :func:`split_valid`); the extra ``keep`` columns are passed through.
    """
    a = nearest(F.col("features"), centroids)
    cols = [c for c in points.columns if c != "features"] if not keep else list(keep)
    return points.withColumn("_a", a).select(
        *cols, F.col("_a.cluster_id").alias("cluster_id"), F.col("_a.distance").alias("distance")
    )


def split_valid(points: DataFrame, dim: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows into measurable vectors and rejected ones with a reason.

    Both sides are lazy filters of the same scan; a caller writing both
    should persist ``points`` first.
    """
    ok = is_valid_vector(F.col("features"), dim)
    valid = points.where(ok)
    rejected = points.where(~ok).withColumn("reason", rejection_reason(F.col("features"), dim))
    return valid, rejected


def cluster_update(assigned: DataFrame, dim: int, keys: Sequence[str] = ("cluster_id",)) -> DataFrame:
    """Per cluster: member count and element-wise mean of the members, the same in any order of rows."""
    aggs = [F.count(F.lit(1)).alias("size")] + [exact_mean(F.col("features")[i]).alias(f"_m{i}") for i in range(dim)]
    return assigned.groupBy(*keys).agg(*aggs).select(
        *keys, F.array(*[F.col(f"_m{i}") for i in range(dim)]).alias("new_centroid"), "size"
    )


def centroid_shift(points: DataFrame, centroids: Centroids) -> DataFrame:
    """One k-means update: each centroid's mean of members and the distance moved.

    Centroids without members have no row.  The old centroids join back as a
    literal map keyed by cluster_id.
    """
    dim = len(centroids[0][1])
    assigned = assign_nearest(points, centroids, keep=["features"])
    upd = cluster_update(assigned, dim)
    old = F.create_map(*[x for cid, v in centroids for x in (F.lit(int(cid)), F.array(*[F.lit(float(e)) for e in v]))])
    return upd.select(
        "cluster_id",
        "new_centroid",
        distance(F.col("new_centroid"), F.element_at(old, F.col("cluster_id"))).alias("shift"),
    )


# Total centroid coordinates over all models up to which the one-scan
# convergence check unrolls every distance.  Beyond it the generated method
# is too large for the JVM to compile to native code, and walking a folded
# literal is faster.
MODELS_UNROLL_LIMIT = 64


def convergence_check(
    points: DataFrame, models: dict[str, Centroids], tol: float = 1e-15
) -> DataFrame:
    """For each model: smallest and largest shift of one update pass and both stop tests.

    All models are evaluated in one scan of the points: each point emits its
    nearest centroid under every model, and one aggregate keyed by
    (model, cluster) computes the means.
    """
    dim = len(next(iter(models.values()))[0][1])
    coordinates = sum(len(v) for cs in models.values() for _, v in cs)
    if coordinates <= MODELS_UNROLL_LIMIT:
        # Each coordinate as its own column keeps the unrolled distance code
        # small.
        xs = [F.col(f"_x{i}") for i in range(dim)]
        points = points.select("features", *[F.col("features")[i].alias(f"_x{i}") for i in range(dim)])
        per_model = F.array(
            *[F.struct(F.lit(m).alias("model_id"), nearest(xs, cs).alias("_a")) for m, cs in models.items()]
        )
    else:
        # Many models: one folded literal of every model's centroids,
        # walked by higher-order functions, keeps the generated code bounded.
        model_array = F.array(
            *[
                F.struct(F.lit(m).alias("model_id"), centroid_literal(cs).alias("centroids"))
                for m, cs in models.items()
            ]
        )
        per_model = F.transform(
            model_array,
            lambda m: F.struct(
                m["model_id"].alias("model_id"),
                nearest_of(F.col("features"), m["centroids"]).alias("_a"),
            ),
        )
    exploded = points.select("features", F.inline(per_model)).select(
        "model_id", F.col("_a.cluster_id").alias("cluster_id"), "features"
    )
    upd = cluster_update(exploded, dim, keys=("model_id", "cluster_id"))
    old = F.create_map(
        *[
            x
            for m, cs in models.items()
            for cid, v in cs
            for x in (F.lit(f"{m}\u0000{cid}"), F.array(*[F.lit(float(e)) for e in v]))
        ]
    )
    key = F.concat(F.col("model_id"), F.lit("\u0000"), F.col("cluster_id").cast("string"))
    shifts = upd.select("model_id", distance(F.col("new_centroid"), F.element_at(old, key)).alias("shift"))
    return (
        shifts.groupBy("model_id")
        .agg(F.min("shift").alias("min_shift"), F.max("shift").alias("max_shift"))
        .select(
            "model_id",
            "min_shift",
            "max_shift",
            (F.col("min_shift") < F.lit(tol)).alias("stop_any"),
            (F.col("max_shift") < F.lit(tol)).alias("stop_all"),
        )
    )


def centroid_pair_distances(centroid_sets: DataFrame) -> DataFrame:
    """Distance between every pair of clusters within each saved model.

    The self-join is keyed by model_id, so pairs are only formed within a
    model (k^2 / 2 rows per model, never across models).
    """
    cs = centroid_sets.select("model_id", "cluster_id", "centroid").dropDuplicates(["model_id", "cluster_id"])
    a = cs.select("model_id", F.col("cluster_id").alias("cluster_a"), F.col("centroid").alias("ca"))
    b = cs.select("model_id", F.col("cluster_id").alias("cluster_b"), F.col("centroid").alias("cb"))
    return (
        a.join(b, "model_id")
        .where(F.col("cluster_a") < F.col("cluster_b"))
        .select("model_id", "cluster_a", "cluster_b", distance(F.col("ca"), F.col("cb")).alias("distance"))
    )


def shift_between(old: Centroids, new: Centroids) -> dict[int, float]:
    """Driver-side shift of each surviving centroid (k x d numbers)."""
    o = dict(old)
    return {cid: python_distance(v, o[cid]) for cid, v in new}
