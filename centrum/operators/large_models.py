"""Nearest centroids, and k-means, for models too large to be written into a plan.

The centroids stay a table.  It is taken in slices of bounded size, each of
which is handed to all tasks and held against the points in blocks; a point
carries its best centroid from slice to slice.  So points are never shuffled
for an assignment, and no machine holds more than one slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.sources import sinks

SLICE_BYTES = 64 << 20
BLOCK_CELLS = 1 << 22


def nearest_in_slice(x: np.ndarray, ids: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(distance, cluster_id) of each point's nearest centroid, ties to the lowest id; ``ids`` is ascending.

    A matrix product gives every squared distance up to a known rounding error.
    Only centroids that this error leaves in question are measured exactly.
    """
    distance, nearest = np.empty(len(x)), np.empty(len(x), np.int64)
    norms = (centres * centres).sum(axis=1)
    error = 4 * (x.shape[1] + 4) * np.finfo(float).eps
    step = max(1, BLOCK_CELLS // len(ids))
    for a in range(0, len(x), step):
        some = x[a : a + step]
        size = (some * some).sum(axis=1)[:, None] + norms
        rough = size - 2 * some @ centres.T
        size *= error
        row, column = np.nonzero(rough - size <= (rough + size).min(axis=1)[:, None])
        exact = np.zeros(len(row))
        for i in range(x.shape[1]):  # in the order of dimensions, as the plan's own expressions add them
            exact += (some[row, i] - centres[column, i]) ** 2
        exact = np.sqrt(exact)
        order = np.lexsort((column, exact, row))
        first = order[np.searchsorted(row[order], np.arange(len(some)))]
        distance[a : a + step], nearest[a : a + step] = exact[first], ids[column[first]]
    return distance, nearest


def assign_to_table(points: DataFrame, centroids: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``points`` with ``cluster_id`` and ``distance`` of the nearest row of ``centroids`` (cluster_id, centroid).

    Distances and ties are those of small models.  ``points`` holds valid vectors in ``features``, as long as the
    centroids; cluster ids must be unique.  Without centroids this fails.
    """
    spark = points.sparkSession
    size = centroids.agg(F.count("*").alias("k"), F.max(F.size("centroid")).alias("dim")).first()
    if not size.k:
        raise ValueError("no centroids")
    slices = -(-size.k * (size.dim + 1) * 8 // slice_bytes)
    columns = points.columns
    out = points.select("*", F.lit(float("inf")).alias("distance"), F.lit(None).cast("int").alias("cluster_id"))
    schema = out.schema
    for i in range(slices):
        own = centroids.where(F.pmod(F.xxhash64("cluster_id"), F.lit(slices)) == i).toPandas().sort_values("cluster_id")
        if own.empty:
            continue
        held = spark.sparkContext.broadcast((own["cluster_id"].to_numpy(np.int64), np.array(own["centroid"].tolist(), float)))

        def improve(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                at = {name: batch.schema.get_field_index(name) for name in ("features", "distance", "cluster_id")}
                x = batch.column(at["features"]).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                distance, nearest = nearest_in_slice(x, *held.value)
                before = batch.column(at["distance"]).to_numpy()
                known = batch.column(at["cluster_id"]).fill_null(np.iinfo(np.int32).max).to_numpy()
                better = (distance < before) | ((distance == before) & (nearest < known))
                arrays = batch.columns
                arrays[at["distance"]] = pa.array(np.where(better, distance, before))
                arrays[at["cluster_id"]] = pa.array(np.where(better, nearest, known).astype(np.int32))
                yield pa.record_batch(arrays, names=batch.schema.names)

        out = out.mapInArrow(improve, schema)
        if i < slices - 1:  # so that no task needs two slices at once
            out = sinks.write_table(out, sinks.new_output_dir(spark, "nearest-so-far"))
    return out.select(*columns, "cluster_id", "distance")


def fit_table(points: DataFrame, centroids: DataFrame, max_iter: int = 100, tol: float = 1e-9, slice_bytes: int = SLICE_BYTES) -> tuple[DataFrame, int, bool]:
    """k-means from a table of initial centroids: (final centroids, passes, whether every centroid came to rest).

    The rules are those of small fits: a centroid without points is dropped, and the fit ends after the pass whose
    largest shift is below ``tol``.  Each pass writes its centroids to the work folder; the driver sees only the shift.
    """
    spark = points.sparkSession
    dim = centroids.select(F.size("centroid")).first()[0]
    shift = F.sqrt(F.aggregate(F.zip_with("centroid", "old", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v))
    for done in range(1, max_iter + 1):
        assigned = assign_to_table(points.select("features"), centroids, slice_bytes)
        means = [F.avg(F.col("features")[i]) for i in range(dim)]
        moved = assigned.groupBy("cluster_id").agg(F.array(*means).alias("centroid"))
        moved = moved.join(centroids.select("cluster_id", F.col("centroid").alias("old")), "cluster_id").withColumn("shift", shift)
        moved = sinks.write_table(moved.drop("old"), sinks.new_output_dir(spark, "centroids-of-pass"))
        centroids = moved.select("cluster_id", "centroid")
        largest = moved.agg(F.max("shift")).first()[0]
        if largest is None or largest < tol:
            return centroids, done, True
    return centroids, max_iter, False
