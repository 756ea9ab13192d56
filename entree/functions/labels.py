"""Binary label encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The diagnosis text that marks a malignant (positive) sample.
POSITIVE_DIAGNOSIS = "M"


def encode_label_expr(column, positive=POSITIVE_DIAGNOSIS) -> Column:
    """1 when the value equals ``positive`` exactly, otherwise 0 (null included).

    Case and white space count: ``'m'`` or ``' M'`` encode to 0.
    """
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c == F.lit(positive), F.lit(1)).otherwise(F.lit(0)).cast("int")
