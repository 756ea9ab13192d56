"""Exactly-once micro-batch sinks and the views that read them back.

Each micro-batch is written to its own ``batch_id=<n>`` partition with
dynamic partition overwrite, so a batch replayed after a failure replaces
its own earlier attempt instead of duplicating it. Together with the
query's checkpoint this gives exactly-once output on a plain file sink.

A changelog sink receives per-batch partial results; the ``*_view``
functions fold it into the final table (latest version per key, or sums of
partial counts).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows under ``path/batch_id=<batch_id>``, replacing a replay."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows appended to a batch sink, with their ``batch_id``; none if no batch had rows for it."""
    return spark.read.schema(StructType([*schema.fields, StructField("batch_id", LongType())])).parquet(path)


def latest_view(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The latest version (greatest ``batch_id``) of every key, without ``batch_id``."""
    others = [c for c in changelog.columns if c not in (*keys, "batch_id")]
    best = changelog.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("__v"))
    return best.select(*keys, *[F.col("__v").getField(c).alias(c) for c in others])


def summed_view(changelog: DataFrame, keys: Sequence[str], sums: Sequence[str] = (), maxes: Sequence[str] = ()) -> DataFrame:
    """Per key: partial counts summed and partial maxima combined across batches."""
    aggs = [F.sum(c).cast("long").alias(c) for c in sums] + [F.max(c).alias(c) for c in maxes]
    return changelog.groupBy(*keys).agg(*aggs)
