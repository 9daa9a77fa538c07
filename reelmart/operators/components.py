"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for edges ``a, b`` of longs or texts; component is the smallest node.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until
    every node points at its component's smallest node.  Each step is a
    partially aggregated minimum and a join, so a node with very many
    neighbours is neither collected nor kept in one task.  Edges from a node
    to itself and edges with a NULL end are ignored.
    """
    links = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    previous = None
    while True:
        for large in (True, False):
            if large:
                both = links.union(links.select("b", "a"))
            else:
                both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            low = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
            joined = both.join(low, "a")
            moved = joined.where("b > a" if large else "b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            links = (moved if large else moved.union(low)).where("a <> b").distinct()
        links = stored(links, "edges")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == previous or not state[0]:
            break
        previous = state
    return links.union(links.select("b", "b").distinct()).toDF("node", "component")
