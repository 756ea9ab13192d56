"""Seeded, partition-independent split buckets.

A row's bucket depends only on its key and the seed, so every row of one key
lands on the same side of a split, on any cluster, in any row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 10000


def split_bucket(keys, seed: int | Column = 42) -> Column:
    """Bucket 0-9999: the first 8 hex digits of md5('<seed>:<key1>[:<key2>...]') mod 10000.

    The 8 hex digits are read as an unsigned 32-bit integer.
    """
    if isinstance(keys, (str, Column)):
        keys = [keys]
    first = seed.cast("string") if isinstance(seed, Column) else F.lit(str(seed))
    parts = [first] + [(F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    text = F.concat_ws(":", *parts)
    hex8 = F.substring(F.md5(text), 1, 8)
    return (F.conv(hex8, 16, 10).cast("bigint") % F.lit(BUCKETS)).cast("int")
