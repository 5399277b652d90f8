"""Connected components of a large graph, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.common import join_groups, staged


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = staged(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"), F.count("*").alias("links")), "smallest")
    return join_groups(both, least, ["u"], "links").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _smaller_together(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    least = staged(edges.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("links")), "smallest")
    moved = join_groups(edges, least, ["u"], "links").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Each linked ``node`` that is not the smallest of its component, and that smallest one as ``root``.

    ``links`` has the two long columns ``a`` and ``b``.  Every round is written
    to the shared folder; rounds grow with the logarithm of a component's size.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    state = None
    while True:
        sums = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if sums == state or not sums[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = sums
        edges = staged(_smaller_together(staged(_to_smallest(edges), "links")), "links")
