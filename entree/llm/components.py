"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entree.llm.shared import written


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each (a, b) together with the smallest of ``a`` and all that it is linked to."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select(F.col("a").alias("of"), F.least("a", "least").alias("least"))
    return links.join(least, F.col("a") == F.col("of")).select("a", "b", "least")


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component_id) of every id in ``links``, where ``component_id`` is the smallest id it can reach.

    Neighbours of a node are linked to its smallest neighbour instead, in turn from above and from below,
    until only stars are left. Rounds grow with the logarithm of the longest chain, and each is written out.
    """
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b")
    pairs = written(pairs.distinct())
    before = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        larger = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = written(larger.where("a > b").distinct())
        smaller = _to_smallest(larger)
        smaller = smaller.select("b", "least").union(smaller.select("a", "least")).toDF("a", "b").where("a > b")
        pairs = written(smaller.distinct())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = pairs.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return stars.union(pairs.select("b", "b").distinct())
