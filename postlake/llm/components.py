"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.intermediate import written


def _smallest_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _contracted(links: DataFrame) -> DataFrame:
    """One round: hang larger, then smaller neighbours of every node on its smallest neighbour."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = (both.join(_smallest_neighbours(both), "a").where("b > a")
             .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
    least = _smallest_neighbours(large)
    small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.select("a", F.col("least").alias("b")).union(small).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node reachable, for every linked node.

    ``links`` has node columns ``a`` and ``b`` in any direction, repeats allowed; links of a node
    with itself or with null are ignored. Each round writes its links to the shared checkpoint
    folder; the number of rounds grows with the logarithm of the longest path.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    state = None
    while True:
        mark = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state or mark[0] == 0:
            break
        state, links = mark, written(_contracted(links), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
