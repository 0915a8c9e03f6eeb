"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.storage import is_empty, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``edges`` (``a``, ``b`` of one integer type).

    Returns ``node``, ``root``, one row for each node that has an edge to
    another.  Each round points every node and its larger neighbours to the
    smallest node next to it, until the edges form stars; the rounds grow with
    the logarithm of the number of nodes.  A node with very many neighbours is
    only ever a key of ``min`` aggregates and joins, never a collected group.
    """
    now = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "edges",
    )
    while not is_empty(now):
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = (
            both.where("b > a")
            .join(lowest, "a")
            .select(F.col("b").alias("a"), F.col("root").alias("b"))
            .union(lowest.where("a <> root").select("a", F.col("root").alias("b")))
            .distinct()
        )
        below = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (
            large.join(below, "a")
            .select(F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("root").alias("b"))
            .distinct()
        )
        then = stored(small, "edges")
        # stars: every node has one edge, and no node that others point to points on
        loose = then.join(then.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
        double = then.groupBy("a").count().where("count > 1")
        now = then
        if is_empty(loose) and is_empty(double):
            break
    roots = now.select("b").distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("b", "b"))
