"""Ordered "next value" per key that stays balanced when one key holds many rows.

A plain ``lead() OVER (PARTITION BY key ORDER BY ...)`` sorts each key in a
single task, so a key holding a third of the rows holds a third of the work.
Here each key is cut into slices by a value of the row itself, such as the
month. ``lead`` runs within each slice, and the last row of a slice takes the
first value of the key's next slice from a small table with one row per
(key, slice).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_within_key(df: DataFrame, key: str, order: Sequence[str], value: str, output: str, slice_of: Column) -> DataFrame:
    """Add ``output``: ``value`` of the next row of the same ``key`` in ``order`` (null for the last).

    ``order`` must be unique within a key. ``slice_of`` must depend on the row
    only and never fall as ``order`` rises; null stands before all else.
    """
    order = list(order)
    sliced = df.withColumn("__slice", slice_of)
    within = Window.partitionBy(key, "__slice").orderBy(*order)
    local = sliced.withColumn("__next", F.lead(value).over(within))
    firsts = sliced.groupBy(key, "__slice").agg(F.min_by(F.col(value), F.struct(*order)).alias("__first"))
    following = Window.partitionBy(key).orderBy("__slice")
    bridge = firsts.select(
        F.col(key).alias("__key"), F.col("__slice").alias("__of"), F.lead("__first").over(following).alias("__bridge")
    )
    same = F.col(key).eqNullSafe(F.col("__key")) & F.col("__slice").eqNullSafe(F.col("__of"))
    joined = local.join(bridge, same, "left").withColumn(output, F.coalesce(F.col("__next"), F.col("__bridge")))
    return joined.drop("__slice", "__next", "__key", "__of", "__bridge")
