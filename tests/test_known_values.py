"""Root splits of the shared test tables, worked out independently in two engines."""

import os

from entree.plans import statistics


def test_embedding_root_split(spark, data_dir):
    row = statistics.embedding_best_dimension(spark, os.path.join(data_dir, "sf0.001")).first()
    assert row.feature_idx == 38
    assert abs(row.threshold - (-0.004306)) < 1e-6
    assert (row.left_pos, row.left_neg, row.right_pos, row.right_neg) == (108, 86, 70, 102)
    assert abs(row.gain - 0.016191) < 1e-6


def test_lineitem_root_candidates(spark, data_dir):
    rows = {(r.feature_idx, r.counting): r for r in statistics.lineitem_root_candidates(spark, os.path.join(data_dir, "sf0.01")).collect()}
    q = rows[(0, "distinct")]
    assert (q.left_pos, q.left_neg, q.right_pos, q.right_neg) == (25, 25, 25, 25)
    assert abs(q.gain - (-0.080939)) < 1e-6 and abs(q.parent_entropy - 0.919061) < 1e-6
    r = rows[(0, "rows")]
    assert (r.left_pos, r.left_neg, r.right_pos, r.right_neg) == (10076, 20028, 9970, 19926)
    p = rows[(1, "distinct")]
    assert (p.left_pos, p.left_neg, p.right_pos, p.right_neg) == (9961, 19942, 10068, 19928)
