"""Shared inputs of the jobs: the record tables, valid rows, labels and the seeded split.

Every job takes the folder holding the Parquet tables (``base_dir``) and
reads what it needs from there; nothing is cached between jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entree.functions.hashing import split_bucket
from entree.functions.labels import POSITIVE_DIAGNOSIS, encode_label_expr
from entree.operators.features import Features
from entree.operators.prepare import valid_rows
from entree.sources.records import FEATURE_NAMES, read_table

# The default split: seed 42, 70% of sample IDs for training.
DEFAULT_SEED = 42
TRAIN_BUCKETS = 7000

RECORD_FEATURES = Features(columns=tuple(FEATURE_NAMES), size=len(FEATURE_NAMES))


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fna_records")


def valid_labelled_records(spark: SparkSession, base_dir: str, df: DataFrame | None = None) -> DataFrame:
    """Valid record rows (label present, all 30 features finite) with ``label``."""
    df = records(spark, base_dir) if df is None else df
    valid = valid_rows(df, "diagnosis", RECORD_FEATURES)
    return valid.withColumn("label", encode_label_expr("diagnosis", POSITIVE_DIAGNOSIS))


def with_record_split(df: DataFrame, seed: int = DEFAULT_SEED, key: str = "record_id") -> DataFrame:
    """Add ``is_train`` by the seeded md5 bucket of the sample ID."""
    return df.withColumn("is_train", split_bucket(key, seed) < F.lit(TRAIN_BUCKETS))


def split_records(
    spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED, df: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """(training, test) valid labelled records by the seeded split."""
    flagged = with_record_split(valid_labelled_records(spark, base_dir, df), seed)
    return flagged.where(F.col("is_train")).drop("is_train"), flagged.where(~F.col("is_train")).drop("is_train")


def training_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_records(spark, base_dir)[0]
