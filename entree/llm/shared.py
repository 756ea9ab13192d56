"""Helpers that several operators of this package use: written tables, text expressions, running totals."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: The ASCII white space that separates words and is stripped from lines.
SPACES = " \t\n\x0b\f\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"
#: Running totals are cut into this many slices per group, so that no group is summed by one task.
SLICES = 1024


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under ``spark.checkpoint.dir``, which the driver and all executors share.

    A local session without that setting gets a temporary folder of its own. On a cluster it is needed: the
    driver would find a folder of its own empty, as executors write to theirs.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master", "local")):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="entree-")
        spark.conf.set("spark.checkpoint.dir", root)
    return f"{root.rstrip('/')}/entree-{uuid.uuid4().hex}"


def written(df: DataFrame, folder: str | None = None, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet in a shared folder and read it back, which cuts its lineage.

    Later steps neither repeat the work before it nor depend on an executor that made it.
    """
    spark = df.sparkSession
    folder = folder or shared_folder(spark)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(folder)
    schema = df.schema
    return spark.read.schema(schema).parquet(folder)


def set_apart(docs: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """``docs`` under column names that no operator uses for its own values, and its columns by their given names."""
    names = [f"given_{i}" for i in range(len(docs.columns))]
    return docs.toDF(*names), {column: F.col(name) for column, name in zip(docs.columns, names)}


def given_back(rows: DataFrame, given: dict[str, Column], added: list[str] = ()) -> DataFrame:
    """The columns of a table that was ``set_apart``, and then ``added``, which replace given ones of the same name."""
    replaced = {name.lower() for name in added}
    return rows.select(*[column.alias(name) for name, column in given.items() if name.lower() not in replaced], *added)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    other_capitals = text.rlike(r"[\p{IsUppercase}\p{Lt}&&[^A-Z]]")
    exact = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(other_capitals, exact).otherwise(F.lower(text))


def words_of(text: Column) -> Column:
    """The runs of characters between ASCII white space; an empty array for null or blank text."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE_CLASS + "+"))


def running_start(df: DataFrame, groups: list[str], size: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the sum of ``size`` over the rows before this one in its group.

    Each group is cut into hash slices, which are summed on their own and then shifted by the totals of
    the slices before them, so that a group that holds most rows is still spread over many tasks. The
    order is fixed by the values of ``order``; rows that agree in all of them are interchangeable.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(SLICES)).cast("int"))
    before = W.partitionBy(*groups, "_slice").orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    totals = sliced.groupBy(*groups, "_slice").agg(F.sum(size).alias("_total"))
    shifted = totals.select(
        *[F.col(g).alias(f"_{g}") for g in groups],
        F.col("_slice").alias("_slice_of"),
        F.coalesce(
            F.sum("_total").over(W.partitionBy(*groups).orderBy("_slice").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)
        ).alias("_shift"),
    )
    same = F.col("_slice") == F.col("_slice_of")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    return (
        sliced.withColumn("_within", F.coalesce(F.sum(size).over(before), F.lit(0)))
        .join(shifted, same)
        .withColumn(name, F.col("_within") + F.col("_shift"))
        .drop("_slice", "_within", "_slice_of", "_shift", *[f"_{g}" for g in groups])
    )
