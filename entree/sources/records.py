"""The labelled record tables and their fixed positional schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The ten nucleus measurements, in their fixed order.
MEASURES = [
    "radius",
    "texture",
    "perimeter",
    "area",
    "smoothness",
    "compactness",
    "concavity",
    "concave_points",
    "symmetry",
    "fractal_dimension",
]
# Each measurement is reported three times, in this order of blocks.
STATISTICS = ["mean", "se", "worst"]

# Feature index f (0-29) names the f-th of these columns.
FEATURE_NAMES = [f"{m}_{s}" for s in STATISTICS for m in MEASURES]

ID_COLUMN = "record_id"
DIAGNOSIS_COLUMN = "diagnosis"

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("diagnosis", T.StringType()),
        T.StructField("taken_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
    + [T.StructField(name, T.DoubleType()) for name in FEATURE_NAMES]
)


def table_path(base_dir: str, name: str) -> str:
    """Location of a named Parquet table under a data folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder by name."""
    return spark.read.parquet(table_path(base_dir, name))


def read_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed labelled records (``fna_records``)."""
    return read_table(spark, base_dir, "fna_records")
