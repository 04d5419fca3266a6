"""Connected components of a graph of links.

Every round lets each node point its larger neighbours, then its smaller ones,
to the smallest node it sees, until nothing changes. The number of rounds
grows with the logarithm of the longest chain. Each round is written to the
shared checkpoint folder, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.session import shared_dir


def _state(edges: DataFrame) -> tuple[DataFrame, tuple]:
    kept = edges.distinct().checkpoint()
    return kept, tuple(kept.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the smallest node of its component."""
    shared_dir(edges.sparkSession)
    now, before = _state(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")), None
    while now[1] != before:
        before = now[1]
        both = now[0].unionByName(now[0].select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
        # Larger neighbours point to the smallest node seen.
        larger = both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "node")
        # So do the smaller ones, and the node itself.
        smaller = (larger.join(least, F.col("a") == F.col("node"))
                   .select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("e")).select("e.*").where("a > b"))
        now = _state(smaller)
    roots = now[0].select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
