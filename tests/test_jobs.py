"""End-to-end jobs on the record tables, checked against plain-Python versions."""

import hashlib
import math
import os

import pandas as pd
import pytest

from entree.plans import training
from entree.sources.records import FEATURE_NAMES
from brute_force_tree import fit as brute_force_fit


def python_training_rows(base, seed=42):
    df = pd.read_parquet(os.path.join(base, "fna_records.parquet"))
    ok = df["diagnosis"].notna()
    for c in FEATURE_NAMES:
        ok &= df[c].notna() & df[c].apply(lambda v: v is not None and math.isfinite(v))
    df = df[ok]
    bucket = df["record_id"].apply(lambda r: int(hashlib.md5(f"{seed}:{r}".encode()).hexdigest()[:8], 16) % 10000)
    label = (df["diagnosis"] == "M").astype(int)
    rows = [(tuple(float(v) for v in r), int(y)) for r, y in zip(df[FEATURE_NAMES].itertuples(index=False), label)]
    is_train = list(bucket < 7000)
    return [r for r, t in zip(rows, is_train) if t], [r for r, t in zip(rows, is_train) if not t]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fit_tree_job_matches_brute_force(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    train_rows, _ = python_training_rows(base)
    expected, thresholds = brute_force_fit(train_rows)
    got = {r.node_id: (r.feature_idx, r.prediction) for r in training.fit_tree_job(spark, base).collect()}
    assert got == expected


def test_holdout_report_adds_up(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    report = training.holdout_report(spark, base).collect()
    acc = training.holdout_accuracy(spark, base).first()
    assert len(report) == 8
    assert sum(r.n for r in report) == acc.n
    assert sum(r.n_correct for r in report) == acc.n_correct
    _, test_rows = python_training_rows(base)
    assert acc.n == len(test_rows)
    confusion = training.holdout_confusion(spark, base).collect()
    assert sum(r.n for r in confusion) == acc.n
    assert sum(r.n for r in confusion if r.label == r.prediction) == acc.n_correct


def test_seed_sweep_equals_separate_runs(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    sweep = {r.seed: r for r in training.split_seed_sweep(spark, base, seeds=(3, 8)).collect()}
    for s in (3, 8):
        tree, test_rows = training.train_default_tree(spark, base, seed=s)
        train_rows, test_py = python_training_rows(base, seed=s)
        assert sweep[s].n_train == len(train_rows) and sweep[s].n_test == len(test_py)
        from entree.operators.tree import predict
        from entree.plans.inputs import RECORD_FEATURES

        scored = predict(test_rows, tree, RECORD_FEATURES).collect()
        assert sweep[s].n_correct == sum(1 for r in scored if r.prediction == r.label)


def test_kfold_fold_equals_training_without_it(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    folds = {r.fold: r for r in training.kfold_accuracy(spark, base).collect()}
    df = pd.read_parquet(os.path.join(base, "fna_records.parquet"))
    ok = df["diagnosis"].notna()
    for c in FEATURE_NAMES:
        ok &= df[c].apply(lambda v: v is not None and math.isfinite(v))
    df = df[ok]
    fold = df["record_id"].apply(lambda r: int(hashlib.md5(f"42:{r}".encode()).hexdigest()[:8], 16) % 10000 % 10)
    rows = [(tuple(float(v) for v in r), int(y == "M")) for r, y in zip(df[FEATURE_NAMES].itertuples(index=False), df["diagnosis"])]
    for k in (0, 7):
        train_rows = [r for r, f in zip(rows, fold) if f != k]
        test_rows = [r for r, f in zip(rows, fold) if f == k]
        nodes, thresholds = brute_force_fit(train_rows)
        correct = 0
        for x, y in test_rows:
            n = 1
            while nodes[n][0] is not None:
                f = nodes[n][0]
                n = 2 * n if x[f] <= thresholds[f] else 2 * n + 1
            correct += nodes[n][1] == y
        assert (folds[k].n, folds[k].n_correct) == (len(test_rows), correct)
