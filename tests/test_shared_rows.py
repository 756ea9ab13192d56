"""Trees that share training rows, and trees of several depths over the same rows."""

from __future__ import annotations

import random
from datetime import datetime

from pyspark.sql import functions as F

from entree.operators import forest, tree
from entree.operators.shared_rows import Cuts, node_statistics
from entree.plans import backtest
from entree.sources.records import FEATURE_NAMES


def _rows(n: int, n_groups: int) -> list[tuple]:
    r = random.Random(7)
    return [(r.randint(0, 1), [float(r.randint(0, 9)) for _ in range(6)], [g for g in range(n_groups) if r.random() < 0.6]) for _ in range(n)]


def test_each_group_gets_the_tree_of_its_own_rows(spark):
    n_groups = 70
    rows = _rows(60, n_groups)
    df = spark.createDataFrame(rows, "label int, x array<double>, trains array<int>")
    ts = tree.prepare_overlapping_training(df, "x", "trains", n_features=6)
    trees = tree.train(ts)
    ts.release()
    assert set(trees) == {(g,) for g in range(n_groups)}
    for g in (0, 61, 62, 69):
        own = spark.createDataFrame([(y, x) for y, x, trains in rows if g in trains], "label int, x array<double>")
        assert trees[(g,)].rows() == tree.fit_tree(own, "x", n_features=6).rows()


def test_a_value_shared_by_groups_is_counted_for_each(spark):
    """Groups 0 and 1 have thresholds 2 and 5; equal values with equal labels count once a group."""
    rows = [(1, [1.0], 0b11), (1, [1.0], 0b01), (0, [3.0], 0b11), (1, [9.0], 0b10)]
    cuts = Cuts([(2.0,), (5.0,)])
    df = spark.createDataFrame(rows, "label int, __x array<double>, __trains0 long").select("*", *cuts.row_bits())
    root, right = frozenset(), frozenset({(0, True)})
    found = node_statistics(df, cuts, [(0, root), (1, root), (0, right), (1, right)], "distinct")
    assert found[0, root] == {0: [1, 0, 0, 1, 2, 1]}
    assert found[1, root] == {0: [1, 1, 1, 0, 2, 1]}
    assert found[0, right] == {0: [0, 0, 0, 1, 0, 1]}
    assert found[1, right] == {0: [0, 0, 1, 0, 1, 0]}
    assert node_statistics(df, cuts, [(0, root)], "rows")[0, root] == {0: [2, 0, 0, 1, 2, 1]}


def test_depths_share_the_counts_of_their_nodes(spark, monkeypatch):
    passes = []
    monkeypatch.setattr(tree, "_pass_sql", lambda *a, real=tree._pass_sql: passes.append(a) or real(*a))
    df = spark.createDataFrame([(y, x) for y, x, _ in _rows(80, 1)], "label int, x array<double>")
    ts = tree.prepare_training(df, "x", n_features=6)
    shared = [tree.train(ts, max_depth=d)[()] for d in (1, 2, 3)]
    n = len(passes)
    ts.release()
    assert n <= 5  # 7 when each depth starts anew
    assert [t.rows() for t in shared] == [tree.fit_tree(df, "x", max_depth=d, n_features=6).rows() for d in (1, 2, 3)]


def test_shared_rows_are_stored_with_one_bit_a_group(spark):
    df = spark.createDataFrame([(i % 2, [float(i), float(i % 3)], i) for i in range(30)], "label int, x array<double>, id int")
    ts = tree.prepare_overlapping_training(df, "x", {g: F.col("id") % 4 != g for g in range(5)}, n_features=2)
    assert ts.obs.columns == ["label", "__x", "__trains0"]
    assert ts.sizes == {(0,): 22, (1,): 22, (2,): 23, (3,): 23, (4,): 30}
    ts.release()


def test_depths_grow_in_the_same_passes(spark, monkeypatch):
    passes = []
    monkeypatch.setattr(tree, "node_statistics", lambda *a, real=node_statistics: passes.append(a) or real(*a))
    df = spark.createDataFrame([(y, x) for y, x, _ in _rows(80, 1)], "label int, x array<double>")
    ts = tree.prepare_overlapping_training(df, "x", {0: F.lit(True)}, n_features=6)
    together = tree.train_depths(ts, (1, 2, 3))
    n = len(passes)
    ts.known.clear()
    alone = tree.train(ts, 3)
    assert n <= len(passes) - n + 1
    assert together[3] == alone
    ts.release()
    assert [together[d][(0,)].rows() for d in (1, 2)] == [tree.fit_tree(df, "x", max_depth=d, n_features=6).rows() for d in (1, 2)]


def test_a_forest_draws_the_rows_of_each_tree_once(spark, monkeypatch, capsys):
    plans = []

    def prepare(*args, **options):
        ts = tree.prepare_overlapping_training(*args, **options)
        capsys.readouterr()
        ts.obs.explain()
        plans.append(capsys.readouterr().out)
        return ts

    monkeypatch.setattr(forest, "prepare_overlapping_training", prepare)
    df = spark.range(100).selectExpr("id", "CAST(id % 2 AS INT) AS label", "CAST(id AS DOUBLE) AS a", "CAST(id % 7 AS DOUBLE) AS b")
    assert set(forest.fit_forest(df, "id", ["a", "b"], n_trees=3, feature_share=10000, max_depth=1)) == {1, 2, 3}
    assert "md5(" in plans[0] and not any("Filter" in line and "md5(" in line for line in plans[0].splitlines())


def test_a_backtest_is_the_same_with_many_changed_samples(spark, monkeypatch):
    r = random.Random(3)
    day = lambda n: datetime(2024, 1 + n // 28, 1 + n % 28)
    rows = [(i % 50, day(i * 4 % 330), day(i * 4 % 330 + 1), r.choice("MB"), *[float(r.randint(0, 9)) for _ in FEATURE_NAMES]) for i in range(80)]
    records = spark.createDataFrame(rows, "record_id long, taken_at timestamp, loaded_at timestamp, diagnosis string, " + ", ".join(f"{f} double" for f in FEATURE_NAMES))
    updates = spark.createDataFrame([(i, i * 3, r.choice("MB"), day(i * 20)) for i in range(15)], "update_id long, record_id long, diagnosis string, confirmed_at timestamp")
    few = backtest.backtest(records, updates).collect()
    monkeypatch.setattr(backtest, "MAX_BROADCAST_SAMPLES", 0)
    assert len(few) > 2 and backtest.backtest(records, updates).collect() == few
