"""How an operator finds a table's numeric features.

Features are either a list of numeric columns (feature ``f`` is the f-th
column) or one array column (feature ``f`` is element ``f``). Both give the
same per-feature column expressions, cast to double.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Features:
    """A fixed, ordered set of numeric features of a table."""

    columns: tuple[str, ...] | None = None
    array: str | None = None
    size: int = 0

    def value(self, i: int) -> Column:
        """Feature i as a double column (null when missing)."""
        if self.columns is not None:
            return F.col(self.columns[i]).cast("double")
        return F.get(F.col(self.array), i).cast("double")

    def values(self) -> list[Column]:
        return [self.value(i) for i in range(self.size)]

    def as_array(self) -> Column:
        """All features as one ``array<double>``, in feature order."""
        return F.array(*self.values())

    def names(self) -> list[str]:
        if self.columns is not None:
            return list(self.columns)
        return [f"{self.array}[{i}]" for i in range(self.size)]

    def source_columns(self) -> list[str]:
        return list(self.columns) if self.columns is not None else [self.array]

    def complete(self) -> Column:
        """True when every feature is present; for arrays, also of the right length."""
        if self.columns is not None:
            return F.lit(True)
        arr = F.col(self.array)
        return arr.isNotNull() & (F.size(arr) == self.size)


def resolve_features(df: DataFrame, features, size: int | None = None) -> Features:
    """Build a :class:`Features` from a column list or an array column name.

    For an array column the number of features must be given, or is read
    from the table's largest array (one small aggregate).
    """
    if isinstance(features, Features):
        return features
    if isinstance(features, str):
        field = df.schema[features]
        if not isinstance(field.dataType, T.ArrayType):
            return Features(columns=(features,), size=1)
        if size is None:
            size = df.select(F.max(F.size(F.col(features)))).first()[0] or 0
        return Features(array=features, size=int(size))
    if isinstance(features, Sequence):
        cols = tuple(features)
        return Features(columns=cols, size=len(cols))
    raise TypeError(f"features must be a column list or an array column name, not {features!r}")


def balanced(df: DataFrame) -> DataFrame:
    """The rows of ``df``, dealt evenly over the session's shuffle partitions.

    For narrow rows that are about to be expanded to one per feature, or stored and read by many passes:
    filters and few input files would leave them in few, uneven partitions. Building the plan runs no job.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
