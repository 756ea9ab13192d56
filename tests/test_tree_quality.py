"""Stand-ins for missing values, importance, intervals and pair gains, against plain-Python versions."""

import math
import os
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from brute_force_tree import entropy, fit
from test_better_trees import features_of, split, stored_rows
from entree.operators.surrogates import rank_surrogates
from entree.operators.tree import fit_tree, prepare_training
from entree.plans import statistics, training


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


def test_surrogates_decide_where_values_are_missing(spark, folder):
    rows = stored_rows(spark, folder)
    train, _ = split(rows)
    nodes, thresholds = fit(train)
    missing = lambda x: x is None or math.isnan(x)

    def stand_ins(n):
        path = [n >> k for k in range(n.bit_length() - 1, -1, -1)]
        reach = [x for x, _ in train if all((x[nodes[a][0]] > thresholds[nodes[a][0]]) == b % 2 for a, b in zip(path, path[1:]))]
        own = nodes[n][0]
        equal = {f: sum((x[f] > thresholds[f]) == (x[own] > thresholds[own]) for x in reach) for f in range(30) if f != own}
        best = sorted(equal, key=lambda f: (-max(equal[f], len(reach) - equal[f]), f))
        return [(own, False), *((f, 2 * equal[f] < len(reach)) for f in best)]

    ranked = {n: stand_ins(n) for n, (f, _) in nodes.items() if f is not None}
    want = Counter()
    for r in rows:
        x, n, replaced = features_of(r), 1, 0
        while nodes[n][0] is not None and not all(map(missing, x)):
            f, turned = next((f, turned) for f, turned in ranked[n] if not missing(x[f]))
            replaced += f != nodes[n][0]
            n = 2 * n + ((x[f] > thresholds[f]) != turned)
        nothing = all(map(missing, x))
        want[r["record_id"], r["loaded_at"], None if nothing else n, None if nothing else nodes[n][1], replaced] += 1
    got = training.surrogate_splits(spark, folder).collect()
    assert Counter(map(tuple, got)) == want
    assert any(r["n_substituted"] for r in got)


def test_stand_ins_are_ranked_on_the_rows_stored_for_the_tree(spark, folder, monkeypatch):
    plans = []

    def ranked(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return rank_surrogates(df, *args)

    monkeypatch.setattr(training, "rank_surrogates", ranked)
    training.surrogate_splits(spark, folder)
    assert len(plans) == 1 and "InMemoryTableScan" in plans[0]


def test_stored_rows_give_the_same_tree_and_stand_ins(spark):
    rows = [(float(i % 5), -0.0 if i % 2 else 0.0, float(i * i % 7), 1.5, int(i % 5 > 2)) for i in range(60)]
    df = spark.createDataFrame(rows + rows[:20], "a double, b double, c double, same double, label int")
    features = ["a", "b", "c", "same"]
    ts = prepare_training(df, features)
    try:
        tree = fit_tree(ts, features)
        assert (tree.rows(), tree.thresholds) == ((alone := fit_tree(df, features)).rows(), alone.thresholds)
        assert rank_surrogates(ts.obs, tree, ts.stored_features()) == rank_surrogates(df, tree, features)
    finally:
        ts.release()
    with pytest.raises(ValueError, match="empty training input"):
        prepare_training(df.where("false"), features)


def test_importance_of_stored_records(spark, folder):
    got = training.feature_importance(spark, folder).collect()
    used = {n.feature_idx for n in training.train_default_tree(spark, folder)[0].splits()}
    assert len(got) == 30 and all(r["importance"] == 0 for r in got if r["feature_idx"] not in used)


def test_pair_gains(spark, folder):
    train, _ = split(stored_rows(spark, folder))
    middle = [(min(x[f] for x, _ in train) + max(x[f] for x, _ in train)) / 2 for f in range(30)]
    whole = entropy(sum(y for _, y in train), sum(1 - y for _, y in train))

    def gain(*features):
        groups = Counter((tuple(x[f] > middle[f] for f in features), y) for x, y in train)
        sides = {side for side, _ in groups}
        return whole - sum((groups[s, 1] + groups[s, 0]) / len(train) * entropy(groups[s, 1], groups[s, 0]) for s in sides)

    got = {(r["feature_a"], r["feature_b"]): tuple(r)[2:] for r in statistics.pair_gains(spark, folder).collect()}
    assert sorted(got) == list(combinations(range(30), 2))
    for (a, b), found in got.items():
        one, other, both = gain(a), gain(b), gain(a, b)
        assert found == pytest.approx((one, other, both, both - max(one, other)), abs=2e-9) and found[3] >= 0
