"""Surrogate splits: where a split's own feature is missing, the feature that agrees with it best decides."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entree.operators.features import resolve_features
from entree.operators.models import ancestors
from entree.operators.tree import Tree


def rank_surrogates(df: DataFrame, tree: Tree, features) -> dict[int, list[tuple[int, bool]]]:
    """For each split node, all other features as ``(feature_idx, reversed)``, the best stand-in first.

    A feature's side is that of its threshold in ``tree.thresholds``. It agrees with the node's own side in so many of
    the rows of ``df`` that reach the node, or it disagrees in more, and is then reversed. Ties go to the smaller index.
    """
    feats = resolve_features(df, features)
    sides = F.array(*[feats.value(f) > F.lit(float(t)) for f, t in enumerate(tree.thresholds)])
    leaf = tree.leaf_expression(feats.value)["node_id"]
    routed = df.select(sides.alias("sides"), leaf.alias("leaf")).select("sides", F.explode(ancestors("leaf")).alias("node"))
    split = F.create_map(*[F.lit(x) for n in tree.splits() for x in (n.node_id, n.feature_idx)])
    own = routed.withColumn("own", F.get("sides", F.try_element_at(split, F.col("node").cast("int")))).where("own is not null")
    equal = [F.count_if(F.get("sides", F.lit(f)) == F.col("own")).alias(f"f{f}") for f in range(feats.size)]
    counts = {r["node"]: r for r in own.groupBy("node").agg(F.count("*").alias("n"), *equal).collect()}
    ranked = {}
    for node in tree.splits():
        r = counts.get(node.node_id)
        agreed = {f: (r[f"f{f}"], r["n"] - r[f"f{f}"]) if r else (0, 0) for f in range(feats.size) if f != node.feature_idx}
        ranked[node.node_id] = [(f, agreed[f][1] > agreed[f][0]) for f in sorted(agreed, key=lambda f: (-max(agreed[f]), f))]
    return ranked


def _missing(value: Column) -> Column:
    return value.isNull() | F.isnan(value)


def predict_with_surrogates(df: DataFrame, tree: Tree, surrogates: Mapping[int, Sequence[tuple[int, bool]]], features) -> DataFrame:
    """Add ``node_id`` and ``prediction`` of each row's leaf, and ``n_substituted``, how many stand-ins decided on its way.

    One projection without a shuffle. The first stand-in that isn't missing decides; rows that miss all features get a
    null leaf and 0. Rows that miss nothing on their path are routed as by :func:`entree.operators.tree.predict`.
    """
    feats = resolve_features(df, features)
    # Sides are worked out once per row and feature; null where the value is missing.
    sides = F.array(*[F.when(~_missing(feats.value(f)), feats.value(f) > F.lit(float(t))) for f, t in enumerate(tree.thresholds)])
    rows = df.withColumn("__sides", sides)
    side = lambda f: F.get("__sides", F.lit(f))

    def leaf(n: int) -> Column:
        node = tree.node(n)
        if not node.is_split:
            return F.lit(n).cast("long")
        right = F.coalesce(side(node.feature_idx), *[side(f) != F.lit(turned) for f, turned in surrogates[n]])
        return F.when(right, leaf(2 * n + 1)).when(~right, leaf(2 * n))

    rows = rows.withColumn("__leaf", leaf(1))
    prediction = substituted = F.lit(None).cast("int")
    for end in tree.leaves():
        path = [tree.node(end.node_id >> k).feature_idx for k in range(1, end.node_id.bit_length())]
        here = F.col("__leaf") == end.node_id
        prediction = F.when(here, F.lit(end.prediction)).otherwise(prediction)
        substituted = F.when(here, sum((side(f).isNull().cast("int") for f in path), F.lit(0))).otherwise(substituted)
    return rows.select(
        *df.columns, F.col("__leaf").alias("node_id"), prediction.alias("prediction"), F.coalesce(substituted, F.lit(0)).alias("n_substituted")
    )
