"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b), with the smallest node of its component.

    Each round links all larger neighbours of a node to its smallest neighbour,
    and then all smaller ones, which keeps components whole and turns them into
    stars in few rounds.  A node with very many edges is reduced by partial
    aggregation, and no component is gathered in one place.
    """
    checkpoint_root(edges.sparkSession)
    pair = lambda high, low: F.struct(F.greatest(high, low).alias("a"), F.least(high, low).alias("b"))
    links = edges.filter("a <> b").select(pair(F.col("a"), F.col("b")).alias("e")).select("e.*").distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        up = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = up.join(least, "a").select(F.explode(F.array(pair(F.col("b"), F.col("least")), pair(F.col("a"), F.col("least")))).alias("e"))
        links = down.select("e.*").filter("a <> b").distinct().checkpoint()
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return links.toDF("node", "root").union(links.select("b", "b").distinct())
