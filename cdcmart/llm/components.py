"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcmart.session import staged


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links of every larger neighbour of a node to the smallest of its neighbours and itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _from_smaller(links: DataFrame) -> DataFrame:
    """Links of a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    low = down.groupBy("a").agg(F.min("b").alias("low"))
    others = down.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.unionByName(low.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link; the component is its smallest node.

    ``links`` has the columns a and b, both long and never null; repeated
    links and links of a node to itself do no harm. Each round halves the
    depth of the trees at least, so the rounds grow with the logarithm of the
    longest chain. A node with very many links is only ever aggregated or on
    the side of a join that Spark can split.
    """
    links = staged(links.where("a != b"), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        links = staged(_from_smaller(_to_smallest(links)), "links")
