"""Scoring clusters against known labels.

Every cluster is named after its majority label; precision is the share of
its labelled members carrying that label, recall the share of all points
with that label that it holds (the denominator includes points that were
never clustered), and the F-score their harmonic mean.  Scores are per
cluster, with no overall average, and several clusters may take the same
label.

All steps are grouped aggregates keyed by (run, cluster) or (run, cluster,
label), so a dominant cluster or label is combined map-side first; the only
joins are against per-label and per-cluster summaries, which are small.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.functions.vectors import equal_vectors


def attach_labels(
    members: DataFrame, truth: DataFrame, on: str | Sequence[str] = "point_id", fail_missing: bool = True, dim: int | None = None
) -> DataFrame:
    """Add each member's true label, failing the job on a member truth lacks.

    ``truth`` holds ``on`` and ``label`` with ``on`` unique; the label may be
    null.  If all vectors of truth have ``dim`` numbers, giving it makes a
    join on ``features`` cheaper.  The check is a filter, so it runs whichever
    columns are read, and part of the label, so that a later filter on labels
    can't drop unknown members first.
    """
    keys = [on] if isinstance(on, str) else list(on)
    m, t = members.alias("m"), truth.select(*keys, "label", F.lit(True).alias("_known")).alias("t")
    pairs = [(k, F.col(f"m.{k}"), F.col(f"t.{k}")) for k in keys]
    same = [equal_vectors(a, b, dim) if dim and k == "features" else a == b for k, a, b in pairs]
    joined = m.join(t, same, "left").select("m.*", "t.label", "_known")
    if fail_missing:
        what = F.concat_ws(" ", *[F.col(k).cast("string") for k in keys])
        unknown = F.raise_error(F.concat(F.lit("member has no truth row: "), what))
        missing = F.col("_known").isNull()
        joined = joined.where(F.when(missing, unknown.cast("boolean")).otherwise(True))
        joined = joined.withColumn("label", F.when(missing, unknown).otherwise(F.col("label")))
    return joined.drop("_known")


def label_sizes(truth: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Support of each non-null label: how many truth rows carry it."""
    return truth.where(F.col("label").isNotNull()).groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("support"))


def contingency_counts(labeled: DataFrame, keys: Sequence[str] = ("run_id", "cluster_id")) -> DataFrame:
    """Non-zero cells: members per cluster and label (null labels dropped)."""
    return labeled.where(F.col("label").isNotNull()).groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("n"))


def contingency(labeled: DataFrame, run_keys: Sequence[str] = ("run_id",), cluster_col: str = "cluster_id") -> DataFrame:
    """Cluster-by-label counts with zero cells.

    The cells of a run are its clusters times the labels seen among its
    members; both lists are small per run, so the grid is a join of two
    distinct lists and the counts are left-joined onto it.
    """
    counts = contingency_counts(labeled, [*run_keys, cluster_col])
    clusters = counts.select(*run_keys, cluster_col).distinct()
    labels = counts.select(*run_keys, "label").distinct()
    grid = clusters.join(labels, list(run_keys)) if run_keys else clusters.crossJoin(labels)
    return grid.join(counts, [*run_keys, cluster_col, "label"], "left").select(
        *run_keys, cluster_col, "label", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def majority(counts: DataFrame, keys: Sequence[str] = ("run_id", "cluster_id")) -> DataFrame:
    """Majority label per cluster with its hits and the labelled cluster size.

    The greatest (hits, label) pair wins, so a tie goes to the label that
    sorts last by code point.
    """
    return (
        counts.groupBy(*keys)
        .agg(F.max(F.struct("n", "label")).alias("_best"), F.sum("n").alias("size"))
        .select(
            *keys,
            F.col("_best.label").alias("label"),
            F.col("_best.n").alias("hits"),
            F.col("size").cast("bigint").alias("size"),
        )
    )


def score(
    counts: DataFrame,
    supports: DataFrame,
    keys: Sequence[str] = ("run_id", "cluster_id"),
    support_keys: Sequence[str] = (),
) -> DataFrame:
    """Majority label, size, hits, precision, recall and F-score per cluster.

    ``counts`` are contingency cells; ``supports`` the per-label support,
    optionally per ``support_keys`` (e.g. per dataset).  The F-score is null
    when precision and recall are both zero.
    """
    maj = majority(counts, keys)
    joined = maj.join(supports, [*support_keys, "label"], "left")
    precision = F.col("hits") / F.col("size")
    recall = F.col("hits") / F.col("support")
    return joined.select(
        *keys,
        "label",
        "size",
        "hits",
        precision.alias("precision"),
        recall.alias("recall"),
    ).withColumn(
        "f_score",
        F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
    )


DRAWS = 20_000
SCORES = ("precision", "recall", "f_score")


def score_intervals(counts: DataFrame, supports: DataFrame, keys: Sequence[str] = ("run_id", "cluster_id"), percent: float = 95) -> DataFrame:
    """Bounds that hold ``percent`` percent of each score if all labelled points were drawn anew, with repeats.

    A cluster keeps its majority label.  Its scores then depend on four numbers only: its points with that label, its
    others, the label's points elsewhere, and the rest.  These are drawn together, so no point is read twice.  Draws
    without a defined score don't count.  ``counts`` are contingency cells, ``supports`` the points per label.
    """
    total = supports.agg(F.sum("support").alias("total"))
    cells = majority(counts, keys).join(supports, "label").crossJoin(F.broadcast(total))  # a single number

    def bounds(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tail = (100 - percent) / 200
        for f in frames:
            rows = []
            for r in f.itertuples(index=False):
                rng = np.random.default_rng(zlib.crc32(repr([str(getattr(r, k)) for k in keys]).encode()))
                parts = np.array([r.hits, r.size - r.hits, r.support - r.hits, r.total - r.size - r.support + r.hits])
                hits, others, elsewhere, _ = rng.multinomial(r.total, parts / r.total, DRAWS).T
                row = []
                for of, there in ((hits + others, hits + others > 0), (hits + elsewhere, hits + elsewhere > 0), (hits + (others + elsewhere) / 2, hits > 0)):
                    score = hits[there] / of[there]
                    row += np.quantile(score, [tail, 1 - tail]).tolist() if len(score) else [None, None]
                rows.append(row)
            names = [f"{s}_{end}" for s in SCORES for end in ("low", "high")]
            yield pd.concat([f[[*keys, "label", "size"]].reset_index(drop=True), pd.DataFrame(rows, columns=names, dtype=float)], axis=1)

    types = {f.name: f.dataType.simpleString() for f in cells.schema.fields}
    columns = [f"`{c}` {types[c]}" for c in [*keys, "label", "size"]]
    columns += [f"{s}_{end} double" for s in SCORES for end in ("low", "high")]
    return cells.mapInPandas(bounds, ", ".join(columns))


def cluster_name(cluster_col: str = "cluster_id"):
    return F.concat(F.lit("Cluster_"), F.col(cluster_col).cast("string"))
