"""Running a stated set of query vectors against all vectors, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS = 4096
QUERIES = 1024

#: (query ids, query vectors, vector ids, vectors) -> query id, vec_id and score of the best found in one block.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of rows whose vector is not null and holds only finite numbers."""
    vectors = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite)


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of one array; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return out


def search_blocks(vectors: DataFrame, every: int, k: int, search: Search, score: str) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best, ties to the smaller vec_id.

    Queries are the rows of ``vectors`` whose id is divisible by ``every``.
    Vectors are dealt into blocks of about ROWS and queries into blocks of
    about QUERIES; every pair of blocks is one group, and passes on k rows a query.
    """
    counts = vectors.agg(F.count("*").alias("n"), F.count_if(F.col("id") % every == 0).alias("m")).first()
    blocks, query_blocks = max(1, -(-counts["n"] // ROWS)), max(1, -(-counts["m"] // QUERIES))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    copies = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = vectors.select("id", "vector", deal(blocks).alias("block"), copies(query_blocks).alias("query_block"))
    queries = vectors.where(F.col("id") % every == 0)
    queries = queries.select("id", "vector", deal(query_blocks).alias("query_block"), copies(blocks).alias("block"))

    def run(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(v):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        v = v.sort_values("id")
        width = max(1, int(q["vector"].map(len).max()), int(v["vector"].map(len).max()))
        found = search(q["id"].to_numpy(), matrix(q["vector"], width), v["id"].to_numpy(), matrix(v["vector"], width))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    keys = ["block", "query_block"]
    best = queries.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInPandas(run, f"query_id long, vec_id long, score {score}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
