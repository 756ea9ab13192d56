"""Row-level preparation: validation, label encoding, splits, unpivot and sides.

All of these are narrow transformations (projections and filters) except
``binarize`` with grouped thresholds, which joins a small per-group table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entree.functions.hashing import BUCKETS, split_bucket
from entree.functions.labels import POSITIVE_DIAGNOSIS, encode_label_expr
from entree.functions.numbers import all_finite
from entree.operators.features import Features, resolve_features


def valid_rows(df: DataFrame, label: str, features, n_features: int | None = None) -> DataFrame:
    """Rows usable for training: the label is present and every feature is finite.

    An empty or dirty label text is kept; only a null label drops the row.
    Finite but implausible values (such as -1.0 codes) are kept. For an
    array of features, the array must be non-null and of full length.
    """
    feats = resolve_features(df, features, n_features)
    return df.where(F.col(label).isNotNull() & feats.complete() & all_finite(feats.values()))


def encode_label(df: DataFrame, column: str = "diagnosis", positive=POSITIVE_DIAGNOSIS, output: str = "label") -> DataFrame:
    """Add the binary class: 1 when ``column`` equals ``positive`` exactly, else 0."""
    return df.withColumn(output, encode_label_expr(column, positive))


def with_split(
    df: DataFrame,
    keys: Sequence[str] | str,
    train_fraction: float = 0.7,
    seed: int = 42,
    output: str = "is_train",
) -> DataFrame:
    """Add a boolean training flag from a seeded hash bucket of the key.

    All rows of one key land in the same set, independent of row order and
    partitioning; about ``train_fraction`` of distinct keys are training.
    """
    cut = int(round(train_fraction * BUCKETS))
    return df.withColumn(output, split_bucket(keys, seed) < F.lit(cut))


def train_test_split(
    df: DataFrame,
    keys: Sequence[str] | str | None,
    train_fraction: float = 0.7,
    seed: int = 42,
) -> tuple[DataFrame, DataFrame]:
    """Two complementary DataFrames (train, test).

    With keys, the split is the seeded hash of :func:`with_split`; without,
    Spark's ``randomSplit`` with the seed (which depends on partitioning).
    """
    if keys is None:
        train, test = df.randomSplit([train_fraction, 1.0 - train_fraction], seed=seed)
        return train, test
    flagged = with_split(df, keys, train_fraction, seed, output="__is_train")
    train = flagged.where(F.col("__is_train")).drop("__is_train")
    test = flagged.where(~F.col("__is_train")).drop("__is_train")
    return train, test


def unpivot_features(
    df: DataFrame,
    features,
    by: Sequence[str] = (),
    label: str = "label",
    n_features: int | None = None,
) -> DataFrame:
    """Wide to long: one ``(feature_idx, value, label)`` per row and feature.

    Columns: ``*by, feature_idx, value, label``. Other columns (the sample
    ID among them) are dropped.
    """
    feats = resolve_features(df, features, n_features)
    return df.select(
        *by,
        F.posexplode(feats.as_array()).alias("feature_idx", "value"),
        F.col(label).alias("label"),
    ).select(*by, F.col("feature_idx").cast("int"), "value", "label")


def exclude_features(long: DataFrame, used: Sequence[int]) -> DataFrame:
    """Remove observations of features already used; the rest keep their indices."""
    used = [int(u) for u in used]
    if not used:
        return long
    return long.where(~F.col("feature_idx").isin(used))


def threshold_lookup(thresholds: Sequence[float], feature_idx: Column) -> Column:
    """The threshold of a feature index, from a short literal list."""
    return F.get(F.array(*[F.lit(float(t)) for t in thresholds]), feature_idx)


def binarize(long: DataFrame, thresholds, by: Sequence[str] = ()) -> DataFrame:
    """Add ``threshold`` and ``side``: 0 when ``value <= threshold`` (equality left), else 1.

    ``thresholds`` is a list of per-feature values, or a DataFrame with
    ``*by, feature_idx, threshold``. A list becomes a literal lookup, with no
    join; a DataFrame is joined on the group and feature, and the planner
    broadcasts it only when its measured size is small.
    """
    if isinstance(thresholds, DataFrame):
        out = long.join(thresholds.select(*by, "feature_idx", "threshold"), [*by, "feature_idx"])
    else:
        out = long.withColumn("threshold", threshold_lookup(thresholds, F.col("feature_idx")))
    return out.withColumn("side", F.when(F.col("value") <= F.col("threshold"), 0).otherwise(1))


def side_of(value: Column, threshold: float) -> Column:
    """'left' when value <= threshold, 'right' otherwise; null when the value is missing or NaN."""
    return (
        F.when(value.isNull() | F.isnan(value), F.lit(None))
        .when(value <= F.lit(float(threshold)), F.lit("left"))
        .otherwise(F.lit("right"))
    )


def partition_rows(df: DataFrame, feature: str | Column, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Whole rows divided into left (``<= threshold``) and right (``> threshold``)."""
    x = F.col(feature) if isinstance(feature, str) else feature
    return df.where(x <= F.lit(float(threshold))), df.where(x > F.lit(float(threshold)))


def labelled_training_rows(
    df: DataFrame,
    features,
    keys: Sequence[str] | str,
    diagnosis: str = "diagnosis",
    positive=POSITIVE_DIAGNOSIS,
    train_fraction: float = 0.7,
    seed: int = 42,
    n_features: int | None = None,
) -> tuple[DataFrame, DataFrame, Features]:
    """Validate, encode and split in one narrow pass: returns (train, test, features).

    Validation runs before encoding, so a null diagnosis drops the row
    rather than encoding to 0.
    """
    feats = resolve_features(df, features, n_features)
    prepared = encode_label(valid_rows(df, diagnosis, feats), diagnosis, positive)
    train, test = train_test_split(prepared, keys, train_fraction, seed)
    return train, test, feats
