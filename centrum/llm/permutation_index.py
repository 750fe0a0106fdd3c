"""Approximate nearest neighbours by cosine, with a permutation index.

Every vector is represented by its nearest pivots in order, and posted in
the inverted file of each of them with the pivot's place in that order.  A
query reads the files of its own nearest pivots.  That sums up the footrule
distance between the two orders; the share of vectors with the least
distance is then ranked by exact cosine.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.llm.vector_blocks import Search, matrix, search_blocks, usable_vectors
from centrum.sources.tables import table

PIVOTS = 256
SAMPLE = 4096
PLACES = 64
SHARE = 0.15


def choose_pivots(vectors: DataFrame, n: int = PIVOTS) -> np.ndarray:
    """Up to n unit vectors of different directions, out of the SAMPLE rows with the smallest hashes of their ids."""
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()["vector"]
    found = matrix(rows, int(rows.map(len).max()) if len(rows) else 1)
    found = found / np.linalg.norm(found, axis=1, keepdims=True)
    chosen: list[int] = []
    for most in (0.7, 1 - 1e-9):  # pivots close to each other tell little, so they come second
        like = (found @ found[chosen].T).max(axis=1, initial=-1)
        for i in range(len(found)):
            if len(chosen) < n and like[i] < most:
                chosen.append(i)
                like = np.maximum(like, found @ found[i])
    return found[chosen]


def pivot_search(pivots: np.ndarray, places: int, share: float, k: int) -> Search:
    """Search one block through its pivots' inverted files."""
    places = min(places, len(pivots))

    def nearest_pivots(unit: np.ndarray) -> np.ndarray:
        width = min(unit.shape[1], pivots.shape[1])
        return np.argsort(-(unit[:, :width] @ pivots[:, :width].T), axis=1, kind="stable")[:, :places]

    def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        # equal vectors are one entry, which stands for their k + 1 smallest ids
        distinct, entry = np.unique(vectors, axis=0, return_inverse=True)
        members = np.argsort(entry.ravel(), kind="stable")
        begin = np.searchsorted(entry.ravel()[members], np.arange(len(distinct) + 1))
        norms, query_norms = np.linalg.norm(distinct, axis=1), np.linalg.norm(queries, axis=1)
        order = nearest_pivots(distinct / norms[:, None])
        by_pivot = np.argsort(order.ravel(), kind="stable")
        posted, place = by_pivot // places, by_pivot % places
        files = np.searchsorted(order.ravel()[by_pivot], np.arange(len(pivots) + 1))
        wanted = min(len(distinct), max(32 * k, int(share * len(distinct))))
        out = []
        for query, vector, norm, own in zip(query_ids, queries, query_norms, nearest_pivots(queries / query_norms[:, None]), strict=True):
            # footrule distance = places * (places + 1) - 2 * agreement
            agreement = np.zeros(len(distinct), np.int64)
            for at, pivot in enumerate(own):
                file = slice(files[pivot], files[pivot + 1])
                agreement[posted[file]] += places - np.maximum(place[file], at)
            # all near copies of a query agree with it closely, however many there are
            cut = min(np.partition(agreement, -wanted)[-wanted], places * (places + 1) // 4)
            near = np.flatnonzero(agreement >= cut)
            cosine = (distinct[near] @ vector) / (norms[near] * norm)
            best = np.argsort(-cosine, kind="stable")[: 2 * k + 2]
            some = [ids[members[begin[e] : min(begin[e] + k + 1, begin[e + 1])]] for e in near[best]]
            vec, score = np.concatenate(some), np.repeat(cosine[best], [*map(len, some)])
            vec, score = vec[vec != query], score[vec != query]
            top = np.lexsort((vec, -score))[:k]
            out.append((np.full(len(top), query), vec[top], score[top]))
        return tuple(map(np.concatenate, zip(*out, strict=True)))

    return search


def nearest_neighbours(
    rows: DataFrame, every: int = 50, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", share: float = SHARE
) -> DataFrame:
    """(query_id, rank, vec_id, score): about the k nearest by cosine to every row whose id is divisible by ``every``.

    Null or zero vectors and those with null or non-finite parts take no part.  A shorter
    vector counts as filled up with zeros.  Equal scores go to the smaller id.  Fewer than k
    candidates are all returned.  Ids must be unique; other columns are ignored.
    """
    vectors = usable_vectors(rows, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    return search_blocks(vectors, every, k, pivot_search(choose_pivots(vectors), PLACES, share, k), "double")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return nearest_neighbours(table(spark, data_dir, "embeddings"))
