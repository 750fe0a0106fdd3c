"""Column expressions over dense vectors stored as ``ARRAY<DOUBLE>``.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
expressions, so it runs inside the JVM and, for the unrolled forms, inside
whole-stage code generation.  No Python runs per row.

Centroids handed to these builders are small driver-side lists of
``(cluster_id, vector)`` pairs; they become literals in the plan, the same
way a broadcast variable would carry them, and the optimizer folds them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# Above this many centroid coordinates the unrolled distance code grows past
# the JVM's method-size limit for generated code, so the higher-order
# (lambda) form is used instead.
UNROLL_LIMIT = 64

Centroids = Sequence[tuple[int, Sequence[float]]]


def is_finite(c: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(INF))


def all_finite(*cols: Column) -> Column:
    """True when every column is a finite double."""
    out = is_finite(cols[0])
    for c in cols[1:]:
        out = out & is_finite(c)
    return out


def is_valid_vector(features: Column, dim: int | None = None) -> Column:
    """A vector that distances can be measured on.

    Non-null, every element non-null and finite, and, when ``dim`` is given,
    exactly ``dim`` elements.
    """
    ok = features.isNotNull() & F.forall(
        features, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(INF))
    )
    if dim is not None:
        ok = ok & (F.size(features) == F.lit(dim))
    return F.coalesce(ok, F.lit(False))


def rejection_reason(features: Column, dim: int | None = None) -> Column:
    """Why a vector cannot be measured, or null when it can."""
    bad_elem = F.exists(features, lambda x: x.isNull())
    non_finite = F.exists(features, lambda x: F.isnan(x) | (F.abs(x) >= F.lit(INF)))
    reason = (
        F.when(features.isNull(), F.lit("null_vector"))
        .when(bad_elem, F.lit("null_element"))
    )
    if dim is not None:
        reason = reason.when(F.size(features) != F.lit(dim), F.lit("wrong_count"))
    return reason.when(non_finite, F.lit("not_finite"))


# A vector as an array column, or as one column per element.
Coords = Column | Sequence[Column]


def _squared_terms_unrolled(features: Coords, centre: Sequence[float]) -> Column:
    total = None
    for i, c in enumerate(centre):
        diff = features[i] - F.lit(float(c))
        term = diff * diff
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def distance_to(features: Coords, centre: Sequence[float]) -> Column:
    """Euclidean distance from each row's vector to one fixed centre."""
    return F.sqrt(_squared_terms_unrolled(features, centre))


def distance(a: Column, b: Column) -> Column:
    """Euclidean distance between two vector columns of equal length.

    Terms are added in dimension order starting from 0.0, so the result is
    bit-for-bit the same as the unrolled form.
    """
    sq = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda s, x: s + x))


def squared_distance(a: Column, b: Column) -> Column:
    sq = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.aggregate(sq, F.lit(0.0), lambda s, x: s + x)


def equal_vectors(a: Column, b: Column, dim: int) -> Column:
    """Join condition: ``a`` holds the same numbers as ``b``, which has ``dim`` of them.

    Each number is a join key of its own.  With whole arrays as keys, Spark
    normalizes both arrays again in every comparison of the join's sort.
    """
    same = F.when(F.size(a) == dim, F.get(a, F.lit(0))) == F.get(b, F.lit(0))
    for i in range(1, dim):
        same = same & (F.get(a, F.lit(i)) == F.get(b, F.lit(i)))
    return same


def centroid_literal(centroids: Centroids) -> Column:
    """The centroid list as a literal ``ARRAY<STRUCT<cluster_id, centroid>>``."""
    return F.array(
        *[
            F.struct(
                F.lit(int(cid)).cast("int").alias("cluster_id"),
                F.array(*[F.lit(float(x)) for x in vec]).alias("centroid"),
            )
            for cid, vec in centroids
        ]
    )


def candidates(features: Coords, centroids: Centroids) -> Column:
    """``ARRAY<STRUCT<distance, cluster_id>>``: the distance to each centroid.

    ``features`` is an array column or a list of per-element columns; the
    latter gives smaller generated code for wide centroid sets.
    """
    dims = sum(len(v) for _, v in centroids)
    if dims <= UNROLL_LIMIT:
        return F.array(
            *[
                F.struct(
                    distance_to(features, vec).alias("distance"),
                    F.lit(int(cid)).cast("int").alias("cluster_id"),
                )
                for cid, vec in centroids
            ]
        )
    return candidates_of(features if isinstance(features, Column) else F.array(*features), centroid_literal(centroids))


def candidates_of(features: Column, centroid_array: Column) -> Column:
    """Like :func:`candidates` for a column of ``ARRAY<STRUCT<cluster_id, centroid>>``."""
    return F.transform(
        centroid_array,
        lambda c: F.struct(
            distance(features, c["centroid"]).alias("distance"),
            c["cluster_id"].alias("cluster_id"),
        ),
    )


def nearest(features: Coords, centroids: Centroids) -> Column:
    """``STRUCT<distance, cluster_id>`` of the nearest centroid.

    Structs compare field by field, so the minimum is the smallest distance
    and, among equal distances, the lowest cluster_id.  Callers must filter
    out vectors that are not valid first: a null distance would win.
    """
    if not centroids:
        raise ValueError("no centroids")
    return F.array_min(candidates(features, centroids))


def nearest_of(features: Column, centroid_array: Column) -> Column:
    """:func:`nearest` for centroids held in a column (one set per group)."""
    return F.array_min(candidates_of(features, centroid_array))


def two_nearest(features: Coords, centroids: Centroids) -> tuple[Column, Column]:
    """The nearest and second-nearest ``STRUCT<distance, cluster_id>``."""
    ranked = F.array_sort(candidates(features, centroids))
    return ranked[0], ranked[1]


def python_distance(a: Sequence[float], b: Sequence[float]) -> float:
    """Driver-side twin of :func:`distance` for k x d centroid arithmetic."""
    total = 0.0
    for x, y in zip(a, b, strict=True):
        total += (x - y) * (x - y)
    return math.sqrt(total)


def md5_rank_key(seed: int | Column, id_col: Column) -> Column:
    """Hex md5 of ``'<seed>:<id>'``: the repeatable sampling order of rows."""
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    return F.md5(F.concat(seed_col.cast("string"), F.lit(":"), id_col.cast("string")))
