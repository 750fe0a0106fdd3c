"""Per-cluster aggregates over stored clustering runs.

Inputs are a membership table ``(run_id, point_id, cluster_id)`` and the
points' vectors.  The join is on point_id, which is unique on both sides
after the current-state reduction, so no key is hot; the aggregates are
keyed by (run_id, cluster_id) and combine map-side first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.functions.exact_sums import exact_mean, exact_sum
from centrum.functions.text import format_vector


def members_with_features(memberships: DataFrame, points: DataFrame) -> DataFrame:
    """Memberships joined to valid point vectors; members without one drop out."""
    return memberships.join(points.select("point_id", "features"), "point_id", "inner")


def cluster_sizes(memberships: DataFrame, keys: Sequence[str] = ("run_id", "cluster_id")) -> DataFrame:
    """Member count per cluster, one row per cluster with at least one member."""
    return memberships.groupBy(*keys).agg(F.count(F.lit(1)).alias("size"))


def cluster_sums(
    members: DataFrame, dim: int = 4, keys: Sequence[str] = ("run_id", "cluster_id")
) -> DataFrame:
    """Element-wise sum of the members' vectors per cluster, the same in any order of rows."""
    aggs = [exact_sum(F.col("features")[i]).alias(f"_s{i}") for i in range(dim)]
    return members.groupBy(*keys).agg(*aggs).select(
        *keys, F.array(*[F.col(f"_s{i}") for i in range(dim)]).alias("total")
    )


def cluster_means(
    members: DataFrame, dim: int = 4, keys: Sequence[str] = ("run_id", "cluster_id")
) -> DataFrame:
    """Element-wise mean of the members' vectors and their count per cluster, the same in any order of rows."""
    aggs = [exact_mean(F.col("features")[i]).alias(f"_m{i}") for i in range(dim)]
    return members.groupBy(*keys).agg(*aggs, F.count(F.lit(1)).alias("size")).select(
        *keys, F.array(*[F.col(f"_m{i}") for i in range(dim)]).alias("centroid"), "size"
    )


def sorted_texts(df: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """Per key: every ``text_col`` value, sorted in code point order, repeats kept.

    Repeats are counted before the shuffle (a partial aggregate per
    distinct text), so only distinct texts and their counts travel; the
    sorted list is expanded again after grouping.
    """
    counted = df.groupBy(*keys, text_col).agg(F.count(F.lit(1)).alias("_k"))
    pairs = F.sort_array(F.collect_list(F.struct(F.col(text_col).alias("t"), F.col("_k").alias("k"))))
    return counted.groupBy(*keys).agg(
        F.flatten(F.transform(pairs, lambda p: F.array_repeat(p["t"], p["k"].cast("int")))).alias("_texts")
    )


def cluster_members(members: DataFrame, keys: Sequence[str] = ("run_name", "cluster_id")) -> DataFrame:
    """Each cluster's members as point text, sorted in code point order.

    This is an export and eyeballing format: a cluster's whole listing is one
    row, so it is meant for modest clusters; comparisons at scale use
    :mod:`centrum.operators.compare`, which never gathers a cluster.
    """
    text = members.select(*keys, format_vector(F.col("features")).alias("_t"))
    return sorted_texts(text, list(keys), "_t").select(
        *keys, F.size("_texts").cast("bigint").alias("size"), F.col("_texts").alias("members")
    )
