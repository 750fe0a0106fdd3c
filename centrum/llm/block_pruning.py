"""Exact top-k search by inner product, a block of vectors at a time.

Vectors are rounded to whole numbers.  A range of vectors forms a block with
a forward index (its vectors) and, for each dimension as a term, the largest
and smallest weight.  The sum of a query's best terms bounds every score in a
block.  Blocks are taken in descending order of that bound, until it falls
below the query's k-th score so far.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.llm.vector_blocks import Search, search_blocks, usable_vectors
from centrum.sources.tables import table

BLOCK = 64
SCALE = 256


def pruned_search(k: int, block: int = BLOCK) -> Search:
    """Search ranges of ``block`` vectors, most promising first."""

    def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        if queries.shape[1] * np.abs(queries).max() * np.abs(vectors).max() >= 2**53:  # beyond exact doubles
            queries, vectors = (np.frompyfunc(int, 1, 1)(x) for x in (queries, vectors))
        order = np.lexsort((ids, np.abs(vectors).argmax(axis=1)))  # vectors alike in their main term share blocks
        ids, vectors = ids[order], vectors[order]
        starts = np.arange(0, len(ids), block)
        most, least = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
        bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
        turns = np.argsort(-bounds, axis=1, kind="stable")
        low = -(1 << 1100) if bounds.dtype == object else -np.inf
        score = np.full((len(queries), k), low, bounds.dtype)
        vec = np.full((len(queries), k), np.iinfo(np.int64).max)
        for turn in turns.T:
            open_ = np.flatnonzero(bounds[np.arange(len(turn)), turn] >= score[:, -1])
            if not len(open_):
                break
            for b in np.unique(turn[open_]):
                rows, span = open_[turn[open_] == b], slice(starts[b], starts[b] + block)
                new = queries[rows] @ vectors[span].T
                found = np.broadcast_to(ids[span], new.shape)
                new = np.where(found == query_ids[rows, None], low, new)
                new, found = np.c_[score[rows], new], np.c_[vec[rows], found]
                top = np.lexsort((found, -new), axis=1)[:, :k]
                score[rows], vec[rows] = np.take_along_axis(new, top, 1), np.take_along_axis(found, top, 1)
        real = score > low
        ends = np.iinfo(np.int64)
        whole = np.array([min(max(int(s), ends.min), ends.max) for s in score[real]], np.int64)
        return np.repeat(query_ids, real.sum(axis=1)), vec[real], whole

    return search


def top_products(
    rows: DataFrame, every: int = 50, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products with every row whose id is divisible by ``every``.

    Each part x of a vector counts as floor(scale * x).  Null vectors and
    those with null or non-finite parts take no part; zero vectors do.  A
    shorter vector counts as filled up with zeros.  Equal scores go to the smaller id, fewer
    than k candidates are all returned, and scores beyond a long are cut to its
    range.  Ids must be unique; other columns are ignored.
    """
    vectors = usable_vectors(rows, id_col, vector_col)
    pruned = pruned_search(k)
    search = lambda a, q, b, v: pruned(a, np.floor(scale * q), b, np.floor(scale * v))
    return search_blocks(vectors, every, k, search, "long")


def strongest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding."""
    return top_products(table(spark, data_dir, "embeddings"))
