"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark SQL
functions, so the expressions stay inside whole-stage code generation.
"""
from entree.functions.hashing import split_bucket
from entree.functions.labels import encode_label_expr
from entree.functions.numbers import is_finite, parse_decimal, parse_integer
from entree.functions.time import month_start, quarter_start

__all__ = [
    "split_bucket",
    "encode_label_expr",
    "is_finite",
    "parse_decimal",
    "parse_integer",
    "month_start",
    "quarter_start",
]
