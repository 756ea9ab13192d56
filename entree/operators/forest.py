"""Forests: many small trees, each with its own rows and features, grown in the same jobs, and their vote."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entree.functions.hashing import BUCKETS, split_bucket
from entree.operators.features import resolve_features
from entree.operators.tree import Tree, check_expression_size, prepare_overlapping_training, train


def tree_features(tree: int, n_features: int, share: int) -> set[int]:
    """The features that a tree of a forest may use: those whose bucket under the tree's number is below ``share``."""
    bucket = lambda f: int(hashlib.md5(f"{tree}:{f}".encode()).hexdigest()[:8], 16) % BUCKETS
    return {f for f in range(n_features) if bucket(f) < share}


def fit_forest(
    df: DataFrame, key: str, features, n_trees: int = 15, row_share: int = 6320, feature_share: int = 5000, label: str = "label", **options
) -> dict[int, Tree]:
    """Trees 1 to ``n_trees``, each as :func:`entree.operators.tree.fit_tree` on its own rows and features.

    Tree ``t`` takes the rows whose ``key`` has a bucket (of 10,000) below ``row_share`` under seed ``t``, and the
    features below ``feature_share``. Rows are stored once with a bit for each of their trees. A tree that gets no rows or
    no features is left out.
    """
    feats = resolve_features(df, features)
    usable = {t: tree_features(t, feats.size, feature_share) for t in range(1, n_trees + 1)}
    numbers = [t for t, own in usable.items() if own]
    if not numbers:
        return {}
    own_rows = {t: split_bucket(key, t) < row_share for t in numbers}
    try:
        ts = prepare_overlapping_training(df, feats, own_rows, group="tree", label=label)
    except ValueError:  # no tree has rows
        return {}
    try:
        trees = train(ts, usable={(t,): own for t, own in usable.items()}, **options)
    finally:
        ts.release()
    return {t: tree for (t,), tree in sorted(trees.items())}


def forest_votes(df: DataFrame, trees: Mapping[int, Tree], features, n_trees: int) -> DataFrame:
    """Add ``votes``, the number of trees that predict 1, and ``prediction``, 1 if they are more than half of ``n_trees``.

    One projection without a shuffle. Trees that are missing, or can't route a row, vote 0.
    """
    feats = resolve_features(df, features)
    check_expression_size(trees)
    ballots = F.array(F.lit(0), *[F.coalesce(t.leaf_expression(feats.value)["prediction"], F.lit(0)) for t in trees.values()])
    votes = df.withColumn("votes", F.aggregate(ballots, F.lit(0), lambda n, vote: n + vote))
    return votes.withColumn("prediction", (2 * F.col("votes") > n_trees).cast("int"))
