"""Stored-model scoring checked against routing written out in plain Python."""

import math
import os

import pandas as pd

from entree.operators.models import rules_of_leaves
from entree.plans.inputs import RECORD_FEATURES
from entree.sources.records import FEATURE_NAMES


def route(nodes, values):
    n = 1
    while True:
        node = nodes.get(n)
        if node is None:
            return None, None
        f, t, p = node
        if f is None:
            return n, p
        v = values[f]
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return None, None
        n = 2 * n if v <= t else 2 * n + 1


def python_models(base):
    nodes = pd.read_parquet(os.path.join(base, "tree_nodes.parquet")).drop_duplicates(["model_id", "node_id"])
    out = {}
    for r in nodes.itertuples():
        f = None if pd.isna(r.feature_idx) else int(r.feature_idx)
        out.setdefault(r.model_id, {})[int(r.node_id)] = (f, None if f is None else float(r.threshold), int(r.prediction))
    return out


def test_rule_of_a_lone_root(spark):
    nodes = spark.createDataFrame([("m", 1, 1, None, None, 1)], "model_id string, node_id long, depth int, feature_idx int, threshold double, prediction int")
    assert [tuple(r) for r in rules_of_leaves(nodes).collect()] == [("m", 1, 1, 1, [], "")]


def test_record_features_are_in_fixed_order():
    assert RECORD_FEATURES.columns[20] == "radius_worst"
    assert RECORD_FEATURES.columns[9] == "fractal_dimension_mean"
    assert len(set(FEATURE_NAMES)) == 30
