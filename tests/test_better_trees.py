"""Best cuts, pruning, forests, backtests and the run from a text file, against plain-Python versions."""

import hashlib
import math
import os
from datetime import date

import pytest
from brute_force_tree import candidates, entropy, fit, route

from entree.operators.cuts import best_cuts
from entree.operators.holdout import six_decimals
from entree.plans import backtest, training
from entree.plans.statistics import best_thresholds
from entree.sources.records import FEATURE_NAMES


def bucket(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) % 10000


def stored_rows(spark, folder, table="fna_records"):
    return spark.read.parquet(os.path.join(folder, f"{table}.parquet")).collect()


def features_of(row):
    return tuple(row[c] for c in FEATURE_NAMES)


def usable(row):
    return all(x is not None and math.isfinite(x) for x in features_of(row))


def split(rows):
    valid = [(r, (features_of(r), int(r["diagnosis"] == "M"))) for r in rows if r["diagnosis"] is not None and usable(r)]
    train = [x for r, x in valid if bucket(42, r["record_id"]) < 7000]
    return train, [(r, x) for r, x in valid if bucket(42, r["record_id"]) >= 7000]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def every_cut(rows, f):
    """(threshold, gain, counts) of the best cut of feature ``f``, trying each of them."""
    pairs = {(x[f] + 0.0, y) for x, y in rows}
    values, parent = sorted({v for v, _ in pairs}), entropy(sum(y for _, y in rows), sum(1 - y for _, y in rows))
    best = None
    for a, b in zip(values, values[1:]):
        counts = [sum((v <= a) == left and y == label for v, y in pairs) for left in (True, False) for label in (1, 0)]
        lp, ln, rp, rn = counts
        child = ((lp + ln) * entropy(lp, ln) + (rp + rn) * entropy(rp, rn)) / len(pairs)
        gain = 1.0 if child == 0 else parent - child
        if best is None or round(gain, 12) > round(best[1], 12):
            best = ((a + b) / 2, gain, counts)
    return best


def test_best_cuts_equal_trying_every_cut(spark):
    random = [((i * 37 % 101) / 4, (i * i) % 23 - 11.0, -0.0 if i % 2 else 0.0, 5.0, float(i % 2)) for i in range(300)]
    rows = [(x, int(x[0] + x[1] > 12 or i % 17 == 0)) for i, x in enumerate(random)]
    df = spark.createDataFrame([(*x, y) for x, y in rows + rows[:40]], "a double, b double, zero double, same double, two double, label int").repartition(7)
    for slices in (1, 2, 9):
        got = best_cuts(df, ["a", "b", "zero", "same", "two"], slices=slices).collect()
        for f, r in enumerate(got):
            want, (*_, midrange_gain) = every_cut(rows + rows[:40], f), candidates(rows + rows[:40], [(min(x[k] for x, _ in rows) + max(x[k] for x, _ in rows)) / 2 for k in range(5)], "distinct")[f]
            assert r["midrange_gain"] == pytest.approx(midrange_gain, abs=1e-12)
            assert (want is None) == (r["threshold"] is None)
            if want:
                assert (r["threshold"], [r["left_pos"], r["left_neg"], r["right_pos"], r["right_neg"]]) == (want[0], want[2])
                assert r["gain"] == pytest.approx(want[1], abs=1e-12) and r["gain"] >= r["midrange_gain"] - 1e-12
    assert [tuple(r)[1:] for r in best_cuts(df.where("false"), ["a", "b"]).collect()] == [(None,) * 7] * 2


def test_best_thresholds_of_stored_records(spark, folder):
    train, _ = split(stored_rows(spark, folder))
    got = {r["feature_idx"]: r for r in best_thresholds(spark, folder).collect()}
    assert sorted(got) == list(range(30))
    for f in (0, 7, 22):
        threshold, gain, _ = every_cut(train, f)
        assert got[f]["threshold"] == threshold and got[f]["gain"] == pytest.approx(gain, abs=1e-12)


def pruned_in_python(nodes, rows):
    """One pruned tree ``{node_id: is_leaf}``, settling each node by routing its rows again."""

    def path(x):
        n, seen = 1, []
        while n in nodes:
            seen.append(n)
            f, threshold, _ = nodes[n]
            if f is None:
                return seen
            n = 2 * n + (x[f] > threshold)
        return []

    def settle(n, own):
        f, threshold, prediction = nodes[n]
        hits = sum(y == prediction for _, y in own)
        if f is None:
            return hits, {n: True}
        sides = [[r for r in own if (r[0][f] > threshold) == right] for right in (False, True)]
        below = [settle(2 * n + k, side) for k, side in enumerate(sides)]
        if hits >= below[0][0] + below[1][0]:
            return hits, {n: True}
        return below[0][0] + below[1][0], {n: False, **below[0][1], **below[1][1]}

    return settle(1, [r for r in rows if path(r[0])])[1]


def test_each_tree_of_a_forest_equals_one_trained_alone(spark, folder):
    rows = stored_rows(spark, folder)
    valid = [(r["record_id"], (features_of(r), int(r["diagnosis"] == "M"))) for r in rows if r["diagnosis"] is not None and usable(r)]
    train = [(i, x) for i, x in valid if bucket(42, i) < 7000]
    trees, _ = training.train_forest(spark, folder)
    alone = {}
    for t in range(1, 16):
        own = {f for f in range(30) if bucket(t, f) < 5000}
        alone[t] = fit([x for i, x in train if bucket(t, i) < 6320], usable=own)
        assert {n.node_id: (n.feature_idx, n.prediction) for n in trees[t].nodes} == alone[t][0]
    _, test = split(rows)
    want = sorted((r["record_id"], y, sum(route(*tree, x)[1] for tree in alone.values())) for r, (x, y) in test)
    votes = training.forest_vote(spark, folder).collect()
    assert sorted((r["record_id"], r["label"], r["votes"]) for r in votes) == want
    assert all(r["prediction"] == int(r["votes"] >= 8) for r in votes)


def test_forest_report_names_both(spark, data_dir, tmp_path):
    report = training.forest_report(spark, os.path.join(data_dir, "sf0.001"), n_trees=3, output=str(tmp_path / "forest"))
    assert {r["model"] for r in report.collect()} == {"forest", "single tree"}
    assert {r["tree"] for r in spark.read.parquet(str(tmp_path / "forest")).collect()} == {1, 2, 3}


def test_backtest_knows_only_the_past(spark, folder):
    rows, updates = stored_rows(spark, folder), stored_rows(spark, folder, "diagnosis_updates")
    by_sample, first = {}, {}
    for u in sorted(updates, key=lambda u: (u["confirmed_at"], u["update_id"])):
        by_sample.setdefault(u["record_id"], []).append(u)
    for r in rows:
        first[r["record_id"]] = min(first.get(r["record_id"], r["loaded_at"]), r["loaded_at"])
    quarter = lambda t: (t.year, (t.month - 1) // 3)

    def label(r, before=(9999, 0)):
        known = [u for u in by_sample.get(r["record_id"], []) if quarter(u["confirmed_at"]) < before]
        diagnosis = known[-1]["diagnosis"] if known else r["diagnosis"]
        return None if diagnosis is None else int(diagnosis == "M")

    want = []
    for q in sorted({quarter(r["taken_at"]) for r in rows if r["taken_at"]}):
        new = [r for r in rows if r["taken_at"] and quarter(r["taken_at"]) == q and quarter(first[r["record_id"]]) >= q and usable(r)]
        test = [(features_of(r), label(r)) for r in new if label(r) is not None]
        past = [(features_of(r), label(r, q)) for r in rows if quarter(r["loaded_at"]) < q and usable(r) and label(r, q) is not None]
        if test:
            tree = fit(past) if past else None
            correct = sum(route(*tree, x)[1] == y for x, y in test) if tree else None
            want.append((date(q[0], 3 * q[1] + 1, 1), len(past), len(test), correct, correct / len(test) if tree else None))
    assert [tuple(r) for r in backtest.walk_forward_backtest(spark, folder).orderBy("quarter").collect()] == want


def test_rules_round_halves_away_from_zero(spark, data_dir):
    cases = {0.0067875: "0.006788", 0.1234565: "0.123457", -0.1234565: "-0.123457", 117.345: "117.345000", 1e-9: "0.000000", 1.5e22: "15000000000000000000000.000000"}
    assert {x: f"{six_decimals(x):f}" for x in cases} == cases
    folder = os.path.join(data_dir, "sf0.001")
    rules = {tuple(r) for r in training.leaf_rule_text_format(spark, folder).collect()}
    assert rules == {tuple(r)[:3] for r in training.holdout_report(spark, folder).select("node_id", "rule", "prediction").collect()}
    assert all(" AND " in rule for _, rule, _ in rules)
