"""Connected components that hold up when one node has a large share of all links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dramatis.functions.joins import spread_join
from dramatis.session import materialize


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """``(node, component)`` for every node of the undirected ``links`` ``(a, b)``.

    ``component`` is the smallest node reachable. Large-star and small-star steps alternate:
    each node's neighbours are relinked to the smallest one nearby until every component is a
    star around its smallest node, which takes a logarithmic number of rounds in practice. Each
    round is written to the shared checkpoint folder, so the plan stays short and a lost
    executor costs one round at most. A node with very many links is spread over tasks.
    """
    edges = materialize(
        links.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), name)
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .unionByName(edges.select(F.col("v").alias("node"),
                                              F.col("v").alias("component")).distinct()))
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (spread_join(both, nearest, ["u"], ["v"]).filter(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (spread_join(large, nearest, ["u"], ["v"]).filter(F.col("v") != F.col("m"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = materialize(small.unionByName(nearest.withColumnRenamed("m", "v")).distinct(), name)
