"""Connected components of an edge table, without bringing it to one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.sources.sinks import new_output_dir


def stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a new table in the shared work folder and read them back, which cuts their lineage."""
    path = new_output_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def maybe_among(rows: DataFrame, ids: DataFrame, id_col: str = "id", bits: int = 26) -> DataFrame:
    """``rows`` with a boolean column ``maybe``: false only if the row's id is not in ``ids`` (id), rarely true without being there.

    Spares wide rows a shuffle to a join that would drop them.  The ids are
    hashed into a bitmap of fixed size (8 MB), which every task gets.
    """
    spot = F.pmod(F.xxhash64("id"), F.lit(1 << bits))
    bitmap = ids.select(F.floor(spot / 32768).cast("int").alias("_part"), (spot % 32768).alias("_spot"))
    bitmap = bitmap.groupBy("_part").agg(F.bitmap_construct_agg("_spot").alias("_bits"))
    own = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << bits))
    byte = F.conv(F.hex(F.substring("_bits", (own % 32768 / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    known = F.floor(byte / F.pow(F.lit(2), own % 8)) % 2 == 1
    marked = rows.withColumn("_part", F.floor(own / 32768).cast("int")).join(F.broadcast(bitmap), "_part", "left")
    return marked.withColumn("maybe", F.coalesce(known, F.lit(False))).drop("_part", "_bits")


def one_row_per_id(rows: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``rows`` with a single row of those that repeat an id; rows without an id all stay.

    Only rows whose id may repeat are shuffled.
    """
    repeated = rows.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.count("*").alias("n")).where("n > 1")
    marked = maybe_among(rows, repeated.select("id"), id_col)
    again = F.col("maybe") & F.col(id_col).isNotNull()
    return marked.where(~again).drop("maybe").unionAll(marked.where(again).drop("maybe").dropDuplicates([id_col]))


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each id of ``edges`` (a, b) can reach.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then does so with the smaller ones.
    Null ends and self-links are ignored; an id without a link has no row.
    Each step is an aggregate and a join on the node, which Spark can split
    for a node with very many links.
    """
    edges = edges.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    ).distinct()
    edges = stored(spark, edges, "links")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u > v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(
            F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v")
        )
        edges = stored(spark, small.where("u > v").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.groupBy("u").agg(F.min("v").alias("component")).withColumnRenamed("u", "id")
    return stars.unionAll(stars.select(F.col("component").alias("id"), "component").distinct())
