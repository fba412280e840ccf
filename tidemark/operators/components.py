"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import scratch_path


def _stored(edges: DataFrame) -> DataFrame:
    """The edges written to the shared folder and read back, which ends their lineage."""
    path = scratch_path(edges.sparkSession, "edges")
    edges.write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)


def _to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Each node's neighbours linked to the least among it and them: the larger neighbours, or the smaller ones and itself."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = edges.join(least, "a")
    if larger_only:
        return moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    own = least.select("a", F.col("least").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own).filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, least) for every node of links (a, b): the least node of its component.

    Large and small stars take turns: neighbours are linked to the least node
    near them until every component is a star around its least node, which
    takes a number of rounds that grows with the logarithm of its size.
    """
    edges = _stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("least")).union(edges.select("b", "b").distinct())
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _stored(_to_least(_to_least(both, larger_only=True), larger_only=False))
