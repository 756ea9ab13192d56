"""The whole holdout job on any labelled DataFrame: split, train, score, report per leaf."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entree.functions.labels import POSITIVE_DIAGNOSIS
from entree.operators.features import resolve_features
from entree.operators.prepare import labelled_training_rows
from entree.operators.tree import Tree, fit_tree, predict
RULE_SCHEMA = "node_id bigint, rule string, prediction int"


def six_decimals(value: float) -> Decimal:
    """The shortest decimal text of a double, rounded to six places with halves away from zero."""
    return Decimal(repr(float(value))).quantize(Decimal("0.000001"), ROUND_HALF_UP, Context(prec=400))


def leaf_rules(tree: Tree) -> list[tuple[int, str, int]]:
    """``(node_id, rule, prediction)`` of every leaf, with rules such as ``f22 <= 117.345000 AND f7 > 0.100600``."""
    text = lambda n: tree.rule(n, "f{feature} {op} {threshold:f}", number=six_decimals)
    return [(leaf.node_id, text(leaf.node_id), leaf.prediction) for leaf in tree.leaves()]


def leaf_report(scored: DataFrame, tree: Tree, label: str = "label") -> DataFrame:
    """One row per leaf: ``node_id, rule, prediction, n, n_correct``.

    Scored rows are counted per leaf in one aggregate; the leaf table, known
    on the driver and as small as the tree, is left-joined so unreached
    leaves show zeros.
    """
    spark = scored.sparkSession
    leaves = spark.createDataFrame(leaf_rules(tree), RULE_SCHEMA)
    per_leaf = scored.where(F.col("node_id").isNotNull()).groupBy("node_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == F.col("prediction")).alias("n_correct")
    )
    return leaves.join(per_leaf, "node_id", "left").select(
        "node_id",
        "rule",
        "prediction",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("n_correct", F.lit(0)).cast("long").alias("n_correct"),
    )


def holdout_report(
    df: DataFrame,
    keys: Sequence[str] | str,
    features,
    diagnosis: str = "diagnosis",
    positive=POSITIVE_DIAGNOSIS,
    train_fraction: float = 0.7,
    seed: int = 42,
    max_depth: int = 3,
    counting: str = "distinct",
    reuse: str = "tree",
) -> tuple[Tree, DataFrame]:
    """Validate and encode, split by a seeded hash of ``keys``, train on the training
    rows only, score the test rows; returns the tree and its per-leaf report."""
    feats = resolve_features(df, features)
    train, test, feats = labelled_training_rows(df, feats, keys, diagnosis, positive, train_fraction, seed)
    tree = fit_tree(train, feats, max_depth=max_depth, counting=counting, reuse=reuse)
    scored = predict(test.select("label", *feats.source_columns()), tree, feats)
    return tree, leaf_report(scored, tree)
