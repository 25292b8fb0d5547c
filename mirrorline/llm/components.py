"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorline.llm.texts import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node``, ``root``; roots themselves are left out.

    ``links`` has two columns of node ids. Links are redirected towards smaller nodes until every
    component is a star around its smallest one ("large-star, small-star"); the rounds needed grow
    with the logarithm of the graph. Each round aggregates before it shuffles and is stored. Stored links
    compress well, so Spark takes them for smaller than they are; no join broadcasts them.
    """
    a, b = links.columns
    links = links.where(f"{a} <> {b}").select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    before = None
    while True:
        links = stored(towards_smallest(links), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % 2**40)).first()
        if state == before:
            return links
        before = state


def towards_smallest(links: DataFrame) -> DataFrame:
    """One round: link every larger neighbour to a node's smallest neighbour, then every smaller one."""
    both = links.union(links.select("root", "node")).toDF("u", "v")
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    large = both.where("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("node"), F.col("m").alias("root")).distinct()
    least = large.groupBy("node").agg(F.min("root").alias("m"))
    small = large.join(least.hint("merge"), "node")
    return (
        small.where("root <> m").select(F.col("root").alias("node"), F.col("m").alias("root"))
        .union(least.toDF("node", "root"))
        .distinct()
    )
