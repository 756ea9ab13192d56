"""Single-split cases with counts, entropies and gains worked out by hand."""

import pytest

from entree.operators.stats import information_gain, leaf_labels, split_counts

CASES = {
    "duplicates": [(1, 1)] * 3 + [(1, 0), (2, 0), (9, 1), (9, 0)],
    "negative_gain": [(1, 0)] * 7 + [(1, 1)] + [(9, 0)] * 7 + [(9, 1)],
    "perfect": [(1, 0), (2, 0), (5, 0), (9, 1)],
    "constant": [(4, 1)] * 3,
}
EXPECTED = {
    ("duplicates", "distinct"): ((1, 2, 1, 1), 0.950978, 0.034251, (0, 0)),
    ("duplicates", "rows"): ((3, 2, 1, 1), 0.979250, 0.005978, (1, 0)),
    ("negative_gain", "distinct"): ((1, 1, 1, 1), 1.0, -0.456436, (0, 0)),
    ("negative_gain", "rows"): ((1, 7, 1, 7), 0.543564, 0.0, (0, 0)),
    ("perfect", "distinct"): ((0, 3, 1, 0), 0.0, 1.0, (0, 1)),
    ("perfect", "rows"): ((0, 3, 1, 0), 0.0, 1.0, (0, 1)),
    ("constant", "distinct"): ((1, 0, 0, 0), 0.0, 1.0, (1, 0)),
    ("constant", "rows"): ((3, 0, 0, 0), 0.0, 1.0, (1, 0)),
}


@pytest.mark.parametrize("case,counting", sorted(EXPECTED))
def test_single_split(spark, case, counting):
    df = spark.createDataFrame([(float(x), y) for x, y in CASES[case]], "x double, label int")
    thresholds = [{"duplicates": 5.0, "negative_gain": 5.0, "perfect": 5.0, "constant": 4.0}[case]]
    counts = split_counts(df, ["x"], thresholds, counting=counting)
    gains = information_gain(counts).first()
    labels = leaf_labels(counts).first()
    want_counts, want_child, want_gain, want_leaves = EXPECTED[(case, counting)]
    assert (gains.left_pos, gains.left_neg, gains.right_pos, gains.right_neg) == want_counts
    assert abs(gains.child_entropy - want_child) < 1e-6
    assert abs(gains.gain - want_gain) < 1e-6
    assert (labels.left_label, labels.right_label) == want_leaves


def test_both_modes_in_one_pass(spark):
    df = spark.createDataFrame([(float(x), y) for x, y in CASES["duplicates"]], "x double, label int")
    rows = {r.counting: r for r in split_counts(df, ["x"], [5.0], counting="both").collect()}
    assert (rows["distinct"].left_pos, rows["distinct"].left_neg) == (1, 2)
    assert (rows["rows"].left_pos, rows["rows"].left_neg) == (3, 2)
    assert rows["rows"].parent_pos == 4 and rows["rows"].parent_neg == 3


def test_negative_zero_is_one_value(spark):
    df = spark.createDataFrame([(0.0, 1), (-0.0, 1), (5.0, 0)], "x double, label int")
    row = split_counts(df, ["x"], [1.0], counting="distinct").first()
    assert (row.left_pos, row.left_neg, row.right_pos, row.right_neg) == (1, 0, 0, 1)


@pytest.mark.parametrize("counting", ["distinct", "both"])
def test_values_of_both_classes_missing_values_and_odd_labels(spark, counting):
    rows = [("a", 1.0, 1), ("a", 1.0, 0), ("a", 1.0, 0), ("a", 7.0, 1), ("a", float("nan"), 0), ("a", None, 1), ("a", 2.0, None), ("a", 3.0, 2)]
    rows += [("b", None, 0), ("c", 9.0, None), (None, 1.0, 1)]
    df = spark.createDataFrame(rows, "site string, x double, label int")
    thresholds = spark.createDataFrame([(s, [5.0]) for s in "abc"] + [(None, [5.0])], "site string, thresholds array<double>")
    found = split_counts(df, ["x"], thresholds, ["site"], counting)
    if counting == "both":
        by_rows = found.where("counting = 'rows'").drop("counting")
        assert {tuple(r) for r in by_rows.collect()} == {("a", 0, 1, 2, 1, 1, 2, 3), ("b", 0, 0, 0, 0, 0, 0, 0), ("c", 0, 0, 0, 0, 0, 0, 0)}
        found = found.where("counting = 'distinct'").drop("counting")
    parents = {"distinct": {"a": (3, 3), "b": (0, 1)}, "both": {"a": (2, 3), "b": (0, 0)}}[counting]
    assert {tuple(r) for r in found.collect()} == {("a", 0, 1, 1, 1, 1, *parents["a"]), ("b", 0, 0, 0, 0, 0, *parents["b"]), ("c", 0, 0, 0, 0, 0, 0, 0)}
