"""Whole training jobs checked against the plain-Python trainer, with routing written out here."""

import os

import pytest

from brute_force_tree import fit
from entree.functions.hashing import split_bucket
from entree.plans import training
from entree.plans.inputs import RECORD_FEATURES, TRAIN_BUCKETS, split_records


def plain_rows(df, features):
    return [(tuple(float(r[c]) for c in features), r.label) for r in df.select("label", *features).collect()]


def hits(train, test, **options):
    nodes, thresholds = fit(train, **options)
    correct = 0
    for x, label in test:
        node = 1
        while nodes[node][0] is not None:
            feature = nodes[node][0]
            node = 2 * node + int(x[feature] > thresholds[feature])
        correct += nodes[node][1] == label
    return sum(f is not None for f, _ in nodes.values()), correct


def test_depth_sweep(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    train, test = (plain_rows(side, RECORD_FEATURES.columns) for side in split_records(spark, base))
    for row in training.depth_sweep(spark, base, depths=(1, 3, 5)).collect():
        assert row.n == len(test)
        assert (row.n_splits, row.n_correct) == hits(train, test, max_depth=row.max_depth)


def test_returned_line_items(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    rows = training.lineitem_rows(spark, base)
    is_train = split_bucket(["l_orderkey", "l_linenumber"], 42) < TRAIN_BUCKETS
    train, test = (plain_rows(rows.where(side), training.LINEITEM_FEATURES.columns) for side in (is_train, ~is_train))
    got = training.lineitem_returnflag_tree(spark, base).first()
    assert (got.n, got.n_correct) == (len(test), hits(train, test, counting="rows")[1])
    assert got.accuracy == pytest.approx(got.n_correct / got.n)
