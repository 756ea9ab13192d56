"""Numeric tests and strict text-to-number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional spaces, sign, digits with an optional
# decimal point (or a leading point), optional exponent, optional spaces.
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
# A plain integer with optional spaces and sign. Both patterns end at \z, the
# very end of the text, so a trailing carriage return never matches.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True when the value is non-null, not NaN and not infinite."""
    x = _col(c)
    return (
        x.isNotNull()
        & ~F.isnan(x)
        & (x != F.lit(float("inf")))
        & (x != F.lit(float("-inf")))
    )


def all_finite(values) -> Column:
    """True when every value is non-null, not NaN and not infinite.

    Each value is tested as ``coalesce(x * 0.0 = 0.0, false)``: the product
    is 0.0 for a finite value and NaN or null otherwise. Spark neither pushes
    this form into the Parquet reader (where 30 per-column predicates cost
    far more than they can skip) nor infers per-column not-null filters
    from it. Each test is its own conjunct, so constraint inference stays
    linear in the number of features.
    """
    cond = F.lit(True)
    for v in values:
        cond = cond & F.coalesce(v * F.lit(0.0) == F.lit(0.0), F.lit(False))
    return cond


def parse_decimal(text) -> Column:
    """The text as a double when it is a plain decimal number, else null.

    ``NaN``, ``inf``, ``n/a`` and other words are null; the regular
    expression runs first so the cast can never fail under ANSI mode.
    """
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), F.trim(t).try_cast("double"))


def parse_integer(text) -> Column:
    """The text as a 64-bit integer when it is a plain integer, else null (overflow too)."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), F.trim(t).try_cast("bigint"))
