"""Curation and approximate jobs checked against pandas versions of the same rules."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from entree.operators.models import load_models, score_models
from entree.plans import curation, quality, statistics, training
from entree.plans.inputs import RECORD_FEATURES, training_records
from entree.sources.records import FEATURE_NAMES


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def valid_frame(base):
    df = pd.read_parquet(os.path.join(base, "fna_records.parquet"))
    ok = df["diagnosis"].notna()
    for c in FEATURE_NAMES:
        ok &= np.isfinite(df[c].astype(float))
    out = df[ok].copy()
    out["label"] = (out["diagnosis"] == "M").astype(int)
    return out


def test_current_records_keeps_latest_load(spark, odd):
    df = pd.read_parquet(os.path.join(odd, "fna_records.parquet"))
    latest = df.groupby("record_id")["loaded_at"].max()
    got = curation.current_records(spark, odd).toPandas()
    assert got["record_id"].is_unique
    assert len(got) == df["record_id"].nunique()
    merged = got.set_index("record_id")["loaded_at"]
    assert (merged.sort_index().values == latest.sort_index().values).all()


def test_apply_diagnosis_updates(spark, odd):
    records = pd.read_parquet(os.path.join(odd, "fna_records.parquet"))
    updates = pd.read_parquet(os.path.join(odd, "diagnosis_updates.parquet")).drop_duplicates("update_id")
    winners = updates.sort_values(["confirmed_at", "update_id"]).groupby("record_id").tail(1).set_index("record_id")
    got = curation.apply_diagnosis_updates(spark, odd).toPandas().set_index("record_id")
    assert set(got.index) == set(records["record_id"])
    for rid, row in got.iterrows():
        if rid in winners.index:
            assert row.label_source == "update" and row.update_id == winners.loc[rid, "update_id"]
            w = winners.loc[rid, "diagnosis"]
            assert (row.diagnosis is None and w is None) or row.diagnosis == w
        else:
            assert row.label_source == "record" and pd.isna(row.update_id)


def test_updates_are_written_and_unknown_samples_reported(spark, odd, tmp_path):
    out = str(tmp_path / "merged")
    written = curation.apply_diagnosis_updates(spark, odd, output=out)
    assert sorted(map(str, written.collect())) == sorted(map(str, curation.apply_diagnosis_updates(spark, odd).collect()))
    known = set(pd.read_parquet(os.path.join(odd, "fna_records.parquet"))["record_id"])
    updates = pd.read_parquet(os.path.join(odd, "diagnosis_updates.parquet")).drop_duplicates("update_id")
    unknown = updates[~updates["record_id"].isin(known)]
    got = [r.update_id for r in spark.read.parquet(f"{out}/unknown_updates").collect()]
    assert sorted(got) == sorted(unknown["update_id"])


def test_approx_quantiles_within_rank_error(spark, odd):
    valid = valid_frame(odd)
    n = len(valid)
    got = {r.feature_idx: r for r in quality.approx_feature_quantiles(spark, odd).collect()}
    for i, c in enumerate(FEATURE_NAMES):
        values = np.sort(valid[c].values)
        for q, col in [(0.01, "p01"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            v = getattr(got[i], col)
            assert v in set(values)
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_approx_distinct_counts_within_error(spark, odd):
    df = pd.read_parquet(os.path.join(odd, "fna_records.parquet"))
    exact = df.groupby("site_code")["record_id"].nunique()
    for r in quality.approx_samples_by_site(spark, odd).collect():
        assert abs(r.n_samples_approx - exact[r.site_code]) <= 0.05 * exact[r.site_code] + 1
    train = training_records(spark, odd).toPandas()
    for r in statistics.approx_distinct_pairs(spark, odd).collect():
        feature = FEATURE_NAMES[r.feature_idx]
        pairs = len(train[[feature, "label"]].drop_duplicates())
        assert r.n_obs == len(train) and abs(r.n_pairs_approx - pairs) <= 0.05 * pairs + 1


def test_stored_model_round_trip(spark, odd, tmp_path):
    out = str(tmp_path / "models")
    table = training.train_tree_model(spark, odd, model_id="m1", output=out)
    training.train_tree_model(spark, odd, model_id="m1", output=out)
    stored = spark.read.parquet(out)
    assert stored.count() == table.count()
    tree, test_rows = training.train_default_tree(spark, odd)
    models = load_models(stored.select("model_id", "node_id", "depth", "feature_idx", "threshold", "prediction"))
    # Sample IDs repeat (copies and corrected versions), so compare multisets.
    direct = sorted((r.record_id, r.loaded_at, r.prediction) for r in training.predict_job(spark, odd).collect())
    again = score_models(test_rows, models, RECORD_FEATURES, keep=["record_id", "loaded_at"]).collect()
    assert sorted((r.record_id, r.loaded_at, r.prediction) for r in again) == direct


def test_feature_drift_means(spark, odd):
    valid = valid_frame(odd)
    valid = valid[valid["taken_at"].notna()]
    month = valid["taken_at"].dt.tz_convert("UTC").dt.tz_localize(None).dt.to_period("M").dt.to_timestamp().dt.date
    grouped = valid.assign(month=month).groupby(["month", "label"])
    rows = {(r.month, r.label, r.feature_idx): r for r in quality.feature_drift_by_month(spark, odd).collect()}
    for (m, y), g in list(grouped)[:20]:
        for i, c in enumerate(FEATURE_NAMES[:5]):
            r = rows[(m, y, i)]
            assert r.n == len(g) and r.mean_value == pytest.approx(g[c].mean())
            if len(g) < 2:
                assert r.stddev_value is None
            else:
                assert r.stddev_value == pytest.approx(g[c].std(ddof=1))


def test_threshold_stability_matches_pandas(spark, odd):
    valid = valid_frame(odd)
    valid = valid[valid["taken_at"].notna()]
    ts = valid["taken_at"].dt.tz_convert("UTC").dt.tz_localize(None)
    quarter = ts.dt.to_period("Q").dt.to_timestamp().dt.date
    got = {(r.quarter, r.feature_idx): r for r in quality.threshold_stability_by_quarter(spark, odd).collect()}
    for q, g in valid.assign(quarter=quarter).groupby("quarter"):
        r = got[(q, 0)]
        assert r.n == len(g)
        assert r.threshold == pytest.approx((g["radius_mean"].min() + g["radius_mean"].max()) / 2)
