"""Gains of pairs of features: what the sides of two features tell together."""

from __future__ import annotations

import json
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entree.functions.entropy import binary_entropy
from entree.operators.features import resolve_features
from entree.operators.stats import collect_thresholds


def pair_gains(df: DataFrame, features, label: str = "label") -> DataFrame:
    """One row per pair: ``feature_a, feature_b, gain_a, gain_b, pair_gain, extra_gain``, rounded to 9 decimals.

    Rows are counted, not distinct values. A row's sides of all features (at most 63) are one number, and rows are
    counted by that number and label first, so that only these counts are multiplied by the pairs. Without rows there are none.
    """
    feats = resolve_features(df, features)
    thresholds = [0.0] * feats.size if df.isEmpty() else collect_thresholds(df, feats)
    bits = sum((F.when(feats.value(f) > F.lit(t), F.lit(1 << f)).otherwise(0).cast("long") for f, t in enumerate(thresholds)), F.lit(0).cast("long"))
    counts = df.select(bits.alias("bits"), F.col(label).alias("label")).groupBy("bits", "label").agg(F.count("*").alias("n"))
    pairs = json.dumps([{"feature_a": a, "feature_b": b} for a, b in combinations(range(feats.size), 2)])
    each = counts.select("*", F.inline(F.from_json(F.lit(pairs), "array<struct<feature_a: int, feature_b: int>>")))
    cell = F.expr("2 * (shiftright(bits, feature_a) & 1) + (shiftright(bits, feature_b) & 1)")
    sums = [F.sum(F.when((cell == c) & (F.col("label") == y), F.col("n")).otherwise(0)).alias(f"n{c}{y}") for c in range(4) for y in (0, 1)]
    joint = each.groupBy("feature_a", "feature_b").agg(*sums)

    def left_over(groups: list[tuple[int, ...]]):
        """Mean entropy of groups of cells, weighted by their rows."""
        total = sum((F.col(f"n{c}{y}") for c in range(4) for y in (0, 1)), F.lit(0))
        sides = [[sum((F.col(f"n{c}{y}") for c in group), F.lit(0)) for y in (1, 0)] for group in groups]
        return sum(((pos + neg) / total * binary_entropy(pos, neg) for pos, neg in sides), F.lit(0.0))

    whole = left_over([(0, 1, 2, 3)])
    gains = {"gain_a": [(0, 1), (2, 3)], "gain_b": [(0, 2), (1, 3)], "pair_gain": [(0,), (1,), (2,), (3,)]}
    exact = joint.select("feature_a", "feature_b", *[(whole - left_over(groups)).alias(name) for name, groups in gains.items()])
    extra = F.greatest(F.col("pair_gain") - F.greatest("gain_a", "gain_b"), F.lit(0.0)).alias("extra_gain")
    exact = exact.select("*", extra)
    return exact.select("feature_a", "feature_b", *[F.round(c, 9).alias(c) for c in ("gain_a", "gain_b", "pair_gain", "extra_gain")])
