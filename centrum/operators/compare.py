"""Comparing two clusterings whose cluster numbers are not aligned.

Both operators work from the contingency of the two runs, which is computed
by one join on the point key and one aggregate keyed by the cluster pair;
the per-cluster totals come from their own aggregates.  No cluster is ever
gathered into one row, and no pairs of points are formed.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centrum.sources.sinks import new_output_dir, write_table

def _best_match(overlap: DataFrame, sizes_a: DataFrame, sizes_b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each cluster of A: the B cluster with the largest overlap (ties to lowest b).

    ``overlap`` has keys, cluster_a, cluster_b, shared (non-zero cells only).
    A cluster of A without any overlap is matched to the lowest cluster of B
    with shared 0.
    """
    w = Window.partitionBy(*keys, "cluster_a").orderBy(F.desc("shared"), F.asc("cluster_b"))
    best = overlap.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    lowest_b = sizes_b.groupBy(*keys).agg(F.min("cluster_b").alias("_low_b"))
    out = sizes_a.join(best, [*keys, "cluster_a"], "left")
    out = out.join(lowest_b, list(keys), "left") if keys else out.crossJoin(lowest_b)
    out = out.select(
        *keys,
        "cluster_a",
        F.coalesce(F.col("cluster_b"), F.col("_low_b")).alias("cluster_b"),
        F.coalesce(F.col("shared"), F.lit(0)).cast("bigint").alias("shared"),
        "size_a",
    )
    out = out.join(sizes_b, [*keys, "cluster_b"], "left")
    return out.select(
        *keys,
        "cluster_a",
        "cluster_b",
        "shared",
        (F.col("size_a") - F.col("shared")).alias("only_a"),
        (F.coalesce(F.col("size_b"), F.lit(0)) - F.col("shared")).alias("only_b"),
    ).withColumn("identical", (F.col("only_a") == 0) & (F.col("only_b") == 0))


def compare_clusterings(a: DataFrame, b: DataFrame, on: str = "point_id") -> DataFrame:
    """Align run A to run B by shared members keyed by ``on``.

    ``a`` and ``b`` hold ``on`` and ``cluster_id`` with ``on`` unique.  The
    window that picks the best match sees one row per cluster pair, so it
    works on at most k_a x k_b rows.
    """
    ja = a.select(on, F.col("cluster_id").alias("cluster_a"))
    jb = b.select(on, F.col("cluster_id").alias("cluster_b"))
    overlap = ja.join(jb, on).groupBy("cluster_a", "cluster_b").agg(F.count(F.lit(1)).alias("shared"))
    sizes_a = ja.groupBy("cluster_a").agg(F.count(F.lit(1)).alias("size_a"))
    sizes_b = jb.groupBy("cluster_b").agg(F.count(F.lit(1)).alias("size_b"))
    return _best_match(overlap, sizes_a, sizes_b, [])


def compare_by_features(a: DataFrame, b: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Align clusterings of members that carry no id, by equal vectors.

    Equal vectors are interchangeable: the overlap of two clusters is the
    sum over vectors of the smaller of their counts.  ``a`` and ``b`` hold
    ``keys``, ``cluster_id`` and ``features`` (one row per member, repeats
    kept).  Vectors are counted per cluster first, so the join sees one row
    per distinct vector and cluster.
    """
    ca = a.groupBy(*keys, F.col("cluster_id").alias("cluster_a"), "features").agg(F.count(F.lit(1)).alias("na"))
    cb = b.groupBy(*keys, F.col("cluster_id").alias("cluster_b"), "features").agg(F.count(F.lit(1)).alias("nb"))
    overlap = (
        ca.join(cb, [*keys, "features"])
        .groupBy(*keys, "cluster_a", "cluster_b")
        .agg(F.sum(F.least("na", "nb")).alias("shared"))
    )
    sizes_a = ca.groupBy(*keys, "cluster_a").agg(F.sum("na").alias("size_a"))
    sizes_b = cb.groupBy(*keys, "cluster_b").agg(F.sum("nb").alias("size_b"))
    return _best_match(overlap, sizes_a, sizes_b, list(keys))


def best_numbering(shared: Sequence[Sequence[int]]) -> list[int]:
    """A different column for every row, with the largest total; of several, the one whose first rows have the lowest columns.

    There are at least as many columns as rows.  Rows enter one by one along the cheapest chain of changes.  Costs
    are whole numbers in which the order of columns counts less than any difference in the total.
    """
    n, m = len(shared), len(shared[0])
    cost = [[j * (m + 1) ** (n - 1 - i) - x * (m + 1) ** (n + 1) for j, x in enumerate(row)] for i, row in enumerate(shared)]
    of_row, of_column, owner = [0] * n, [0] * (m + 1), [-1] * (m + 1)
    for row in range(n):
        owner[m], column = row, m
        slack, before, done = [None] * m, [m] * m, [False] * (m + 1)
        while owner[column] >= 0:
            done[column], i = True, owner[column]
            for j in range(m):
                if not done[j]:
                    gap = cost[i][j] - of_row[i] - of_column[j]
                    if slack[j] is None or gap < slack[j]:
                        slack[j], before[j] = gap, column
            nearest = min((j for j in range(m) if not done[j]), key=slack.__getitem__)
            step = slack[nearest]
            for j in range(m + 1):
                if done[j]:
                    of_row[owner[j]] += step
                    of_column[j] -= step
                elif j < m:
                    slack[j] -= step
            column = nearest
        while column != m:
            owner[column], column = owner[before[column]], before[column]
        owner[m] = -1
    numbers = [0] * n
    for j, i in enumerate(owner[:m]):
        if i >= 0:
            numbers[i] = j
    return numbers


def align_numbers(members: DataFrame, keys: Sequence[str], run_col: str = "run_name") -> DataFrame:
    """(keys, run, cluster_id, aligned_id, size, shared): clusters of all runs numbered like those of the first run.

    ``members`` holds ``keys``, the run, ``cluster_id`` (from 0) and ``features``, a row per member.  The first run by
    name is the base and keeps its numbers.  The other runs get the one-to-one numbering with the largest
    overlap, in which equal vectors are interchangeable.  Only the overlaps of a run, k x k numbers, meet in one task.
    """
    keys = list(keys)
    counts = members.groupBy(*keys, run_col, "cluster_id", "features").agg(F.count("*").alias("n"))
    counts = write_table(counts, new_output_dir(members.sparkSession, "member_counts"))  # read five times below
    bases = counts.groupBy(*keys).agg(F.min(run_col).alias(run_col))
    base = counts.join(bases, [*keys, run_col]).select(*keys, "features", F.col("cluster_id").alias("base_id"), F.col("n").alias("base_n"))
    clusters = base.groupBy(*keys).agg((F.max("base_id") + 1).alias("base_k"))
    shared = counts.join(base, [*keys, "features"]).groupBy(*keys, run_col, "cluster_id", "base_id")
    shared = shared.agg(F.sum(F.least("n", "base_n")).alias("shared"))
    sizes = counts.groupBy(*keys, run_col, "cluster_id").agg(F.sum("n").alias("size"))
    cells = sizes.join(shared, [*keys, run_col, "cluster_id"], "left").join(clusters, keys)
    cells = cells.join(bases.withColumnRenamed(run_col, "base_run"), keys)

    def number(f: pd.DataFrame) -> pd.DataFrame:
        out = f.drop_duplicates("cluster_id").sort_values("cluster_id")[[*keys, run_col, "cluster_id", "size"]].reset_index(drop=True)
        overlap = [[0] * max(int(f["base_k"].iat[0]), len(out)) for _ in range(len(out))]
        place = {c: i for i, c in enumerate(out["cluster_id"])}
        for c, j, n in f[["cluster_id", "base_id", "shared"]].dropna().itertuples(index=False):
            overlap[place[c]][int(j)] = int(n)
        is_base = f[run_col].iat[0] == f["base_run"].iat[0]
        numbers = [int(c) for c in out["cluster_id"]] if is_base else best_numbering(overlap)
        return out.assign(aligned_id=numbers, shared=[row[j] for row, j in zip(overlap, numbers, strict=True)])

    types = {f.name: f.dataType.simpleString() for f in members.schema.fields}
    columns = [f"`{c}` {types[c]}" for c in [*keys, run_col]]
    schema = ", ".join([*columns, "cluster_id int, size long, aligned_id int, shared long"])
    found = cells.groupBy(*keys, run_col).applyInPandas(number, schema)
    return found.select(*keys, run_col, "cluster_id", "aligned_id", "size", "shared")


def adjusted_rand_index(a: DataFrame, b: DataFrame, on: str = "point_id") -> DataFrame:
    """Pair-counting agreement of two clusterings over the points both hold.

    Computed from the contingency table and its margins (all small), with
    C(x) = x(x-1)/2 in double precision.  The adjusted index is null when
    its denominator is zero.
    """
    joined = a.select(on, F.col("cluster_id").alias("ca")).join(b.select(on, F.col("cluster_id").alias("cb")), on)
    return rand_indexes(joined.groupBy("ca", "cb").agg(F.count(F.lit(1)).alias("nij")))


def rand_indexes(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Members, Rand index and adjusted Rand index per ``keys`` from contingency cells (keys, ca, cb, nij)."""

    def c2(x):
        return x.cast("double") * (x.cast("double") - 1) / 2

    # One pass over the k_a x k_b cells gives the cells (level 0), the row
    # margins (1), the column margins (2) and the total (3).
    by = [F.col(c) for c in keys]
    sets = [[*by, *(F.col(c) for c in more)] for more in (["ca", "cb"], ["ca"], ["cb"], [])]
    levels = cells.groupingSets(sets, *by, "ca", "cb").agg(F.sum("nij").alias("s"), F.grouping_id().alias("g"))

    def at(level, value):
        return F.sum(F.when(F.col("g") == level, value))

    out = levels.groupBy(*keys).agg(
        at(0, c2(F.col("s"))).alias("idx"),
        at(1, c2(F.col("s"))).alias("sa"),
        at(2, c2(F.col("s"))).alias("sb"),
        at(3, F.col("s")).alias("n"),
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    cn = c2(n)
    idx, sa, sb = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("idx", "sa", "sb"))
    expected = F.try_divide(sa * sb, cn)
    maximum = (sa + sb) / 2
    return out.select(
        *keys,
        n.alias("n"),
        F.try_divide(cn + 2 * idx - sa - sb, cn).alias("rand_index"),
        F.when(maximum - expected != 0, (idx - expected) / (maximum - expected)).alias("adjusted_rand_index"),
    )
