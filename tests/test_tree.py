import itertools
import random

import pytest

from entree.operators.tree import Tree, fit_tree, fit_trees, predict
from brute_force_tree import fit as brute_force_fit


def factorial_rows(spark, n_features):
    rows = [tuple(float(b) for b in bits) + (int(bits[0]),) for bits in itertools.product([0, 1], repeat=n_features)]
    cols = ", ".join(f"f{i} double" for i in range(n_features))
    return spark.createDataFrame(rows, f"{cols}, label int"), [f"f{i}" for i in range(n_features)]


def splits_in_preorder(tree):
    return [tree.node(n).feature_idx for n in (1, 2, 4, 5, 3, 6, 7)]


def leaf_predictions(tree):
    return [tree.node(n).prediction for n in range(8, 16)]


def test_factorial_tree_reuse(spark):
    df, feats = factorial_rows(spark, 11)
    tree = fit_tree(df, feats)
    assert splits_in_preorder(tree) == [0, 9, 8, 7, 6, 5, 4]
    assert leaf_predictions(tree) == [0, 0, 0, 0, 1, 1, 1, 1]


def test_factorial_path_reuse(spark):
    df, feats = factorial_rows(spark, 11)
    tree = fit_tree(df, feats, reuse="path")
    assert splits_in_preorder(tree) == [0, 9, 8, 8, 9, 8, 8]
    assert leaf_predictions(tree) == [0, 0, 0, 0, 1, 1, 1, 1]


def test_empty_child(spark):
    rows = [tuple([0.0] * 10) + (0,), tuple([1.0] + [0.0] * 9) + (1,)]
    cols = ", ".join(f"f{i} double" for i in range(10))
    df = spark.createDataFrame(rows, f"{cols}, label int")
    tree = fit_tree(df, [f"f{i}" for i in range(10)])
    splits = {n.node_id: n.feature_idx for n in tree.splits()}
    assert splits == {1: 0, 2: 9, 4: 8, 3: 7, 6: 6}
    leaves = {n.node_id: n.prediction for n in tree.leaves()}
    assert leaves == {12: 1, 5: 0, 7: 0, 8: 0, 9: 0, 13: 0}


def test_empty_input_raises(spark):
    df = spark.createDataFrame([], "x double, label int")
    with pytest.raises(ValueError):
        fit_tree(df, ["x"])


def random_rows(seed, n=300, n_features=6):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        x = [round(rng.gauss(0, 1), 1) for _ in range(n_features)]
        y = 1 if x[0] + 0.5 * x[1] + rng.gauss(0, 0.7) > 0 else 0
        rows.append((tuple(x), y))
    # Odd rows: exact repeats and a constant feature value.
    rows += rows[:25]
    rows = [(x[:5] + (0.0,), y) for x, y in rows]
    return rows


@pytest.mark.parametrize("counting,reuse,depth", [("distinct", "tree", 3), ("rows", "tree", 3), ("distinct", "path", 3), ("distinct", "tree", 5)])
def test_matches_brute_force(spark, counting, reuse, depth):
    rows = random_rows(7)
    df = spark.createDataFrame([x + (y,) for x, y in rows], ", ".join(f"f{i} double" for i in range(6)) + ", label int")
    tree = fit_tree(df, [f"f{i}" for i in range(6)], counting=counting, reuse=reuse, max_depth=depth)
    expected, thresholds = brute_force_fit(rows, depth, counting, reuse)
    got = {n.node_id: (n.feature_idx, n.prediction) for n in tree.nodes}
    assert got == expected
    assert list(tree.thresholds) == pytest.approx(thresholds)


def test_grouped_training_equals_separate(spark):
    rows_a, rows_b = random_rows(1), random_rows(2)
    data = [("a",) + x + (y,) for x, y in rows_a] + [("b",) + x + (y,) for x, y in rows_b]
    df = spark.createDataFrame(data, "g string, " + ", ".join(f"f{i} double" for i in range(6)) + ", label int")
    trees = fit_trees(df, [f"f{i}" for i in range(6)], by=["g"])
    for key, rows in (("a", rows_a), ("b", rows_b)):
        expected, _ = brute_force_fit(rows)
        assert {n.node_id: (n.feature_idx, n.prediction) for n in trees[(key,)].nodes} == expected


def test_row_order_and_partitions_do_not_matter(spark):
    rows = random_rows(3)
    schema = ", ".join(f"f{i} double" for i in range(6)) + ", label int"
    df = spark.createDataFrame([x + (y,) for x, y in rows], schema)
    shuffled = spark.createDataFrame([x + (y,) for x, y in reversed(rows)], schema).repartition(5)
    feats = [f"f{i}" for i in range(6)]
    assert fit_tree(df, feats).rows() == fit_tree(shuffled, feats).rows()


def test_predict_routes_and_guards_missing(spark):
    tree = Tree.from_rows([(1, 1, 0, 0.5, 0.3, None), (2, 2, None, None, None, 0), (3, 2, 1, 2.0, 0.1, None), (6, 3, None, None, None, 1)])
    data = [(0.5, 9.0), (0.7, 2.0), (0.7, 3.0), (None, 1.0), (float("nan"), 1.0), (float("inf"), 1.0), (float("-inf"), None)]
    df = spark.createDataFrame(data, "a double, b double")
    got = [(r.node_id, r.prediction) for r in predict(df, tree, ["a", "b"]).collect()]
    # Node 7 is missing from this table, so (0.7, 3.0) cannot be routed.
    assert got == [(2, 0), (6, 1), (None, None), (None, None), (None, None), (6, 1), (2, 0)]


def test_predict_plan_has_no_shuffle_or_python(spark):
    tree = Tree.from_rows([(1, 1, 0, 0.5, 0.3, None), (2, 2, None, None, None, 0), (3, 2, None, None, None, 1)])
    df = spark.range(10).selectExpr("cast(id as double) as a")
    plan = predict(df, tree, ["a"])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
