"""Physical plans: no Python evaluation, no multi-distinct expansion, pruned and pushed-down scans."""

import os
import re

import pytest
from pyspark.sql import functions as F

from entree.operators import stats
from entree.operators.features import balanced
from entree.operators.stats import root_candidates, split_counts
from entree.plans import statistics
from entree.plans.inputs import RECORD_FEATURES, training_records


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_split_counts_plan_has_no_expand_or_python(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    train = training_records(spark, base)
    plan = plan_of(split_counts(train, RECORD_FEATURES, [0.0] * 30, counting="both"))
    assert "Expand" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_split_counts_shuffle_one_narrow_row_per_value(spark, data_dir):
    train = training_records(spark, os.path.join(data_dir, "sf0.001"))
    for counting in ("distinct", "both"):
        plan = plan_of(split_counts(train, RECORD_FEATURES, [0.0] * 30, counting=counting))
        keys = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
        assert [re.findall(r"[a-z_]+(?=#)", k) for k in keys] == [["feature_idx"], ["feature_idx", "right", "value"]]
        assert "struct(value" not in plan


@pytest.fixture
def no_automatic_broadcast(spark):
    """As for tables that the planner takes to be large."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_rows_are_not_shuffled_to_meet_the_thresholds_of_their_site(spark, data_dir, no_automatic_broadcast):
    plan = plan_of(statistics.top_gain_features_by_site(spark, os.path.join(data_dir, "sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_many_groups_stay_distributed_with_the_same_result(spark, monkeypatch, no_automatic_broadcast):
    rows = [(f"s{i % 4}" if i % 9 else None, float(i * i % 11), float(i % 3), i % 2) for i in range(80)]
    df = spark.createDataFrame(rows + rows[:30], "site string, a double, b double, label int")
    few = root_candidates(df, ["a", "b"], by=["site"])
    monkeypatch.setattr(stats, "MAX_BROADCAST_THRESHOLDS", 6)
    many = root_candidates(df, ["a", "b"], by=["site"])
    assert "SortMergeJoin" in plan_of(many) and "SortMergeJoin" not in plan_of(few)
    found = sorted(map(tuple, few.collect()))
    assert found == sorted(map(tuple, many.collect()))
    # Rows without a site belong to no group.
    assert [r[:2] for r in found] == [(f"s{s}", f) for s in range(4) for f in range(2)]
    assert root_candidates(df.where("false"), ["a", "b"], by=["site"]).collect() == []


def test_scan_is_pruned_and_filter_pushed(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    plan = plan_of(statistics.class_counts_job(spark, base))
    assert "PushedFilters: [IsNotNull(diagnosis)" in plan
    # Only the label, key and feature columns are read; site and times are not.
    assert "site_code" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_balancing_rows_runs_no_job(spark):
    spark.sparkContext.setJobGroup("balancing", "rows behind a shuffle")
    grouped = spark.range(100).groupBy((F.col("id") % 7).alias("k")).count()
    dealt = balanced(grouped)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("balancing")
    assert dealt.count() == 7
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("balancing")
