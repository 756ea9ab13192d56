"""Root-split statistics of the record tables and of two other labelled tables.

Each job reads the tables it needs from ``base_dir`` and returns a
DataFrame. Training rows are the valid records whose sample ID falls in
the seeded 70% split; thresholds are the training midranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entree.functions.hashing import split_bucket
from entree.functions.numbers import all_finite
from entree.operators import pairs
from entree.operators.cuts import best_cuts
from entree.operators.features import Features
from entree.operators.prepare import binarize, exclude_features, side_of, unpivot_features
from entree.operators.stats import (
    COUNT_COLUMNS,
    best_split,
    class_counts,
    class_entropy,
    collect_thresholds,
    features_names_column,
    information_gain,
    leaf_labels,
    midrange_thresholds,
    rank_candidates,
    root_candidates,
    split_counts,
    split_entropy,
    value_label_counts,
)
from entree.plans.inputs import RECORD_FEATURES, TRAIN_BUCKETS, training_records
from entree.sources.records import read_table

BEST_SPLIT_COLUMNS = ["feature_idx", "threshold", "gain", *COUNT_COLUMNS]

# Features used by an example tree, removed by ``exclude_features_job`` by default.
DEFAULT_USED_FEATURES = (22, 27, 7)
# radius_worst, the default feature of ``partition_rows_job``.
DEFAULT_PARTITION_FEATURE = 20


def unpivot_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid training rows as long observations: ``feature_idx, value, label``."""
    return unpivot_features(training_records(spark, base_dir), RECORD_FEATURES)


def exclude_features_job(spark: SparkSession, base_dir: str, used: Sequence[int] = DEFAULT_USED_FEATURES) -> DataFrame:
    """Observations without the features already used in a tree; indices unchanged."""
    return exclude_features(unpivot_features_job(spark, base_dir), used)


def binarize_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each observation with its feature's midrange threshold and side (0 left, 1 right)."""
    train = training_records(spark, base_dir)
    thresholds = collect_thresholds(train, RECORD_FEATURES)
    return binarize(unpivot_features(train, RECORD_FEATURES), thresholds)


def partition_rows_job(spark: SparkSession, base_dir: str, feature: int = DEFAULT_PARTITION_FEATURE) -> DataFrame:
    """Every valid training row tagged 'left' or 'right' of one feature's midrange."""
    train = training_records(spark, base_dir)
    threshold = collect_thresholds(train, RECORD_FEATURES)[feature]
    return train.select("record_id", "loaded_at", side_of(RECORD_FEATURES.value(feature), threshold).alias("side"))


def midrange_thresholds_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature: min, max and midrange threshold over valid training rows."""
    return midrange_thresholds(training_records(spark, base_dir), RECORD_FEATURES)


def class_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per class among valid training rows."""
    return class_counts(training_records(spark, base_dir))


def class_entropy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binary class entropy of the valid training rows."""
    return class_entropy(training_records(spark, base_dir))


def value_label_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of each distinct (feature, value, label) observation."""
    return value_label_counts(unpivot_features_job(spark, base_dir))


def _training_counts(spark: SparkSession, base_dir: str, counting: str) -> DataFrame:
    train = training_records(spark, base_dir)
    return split_counts(train, RECORD_FEATURES, collect_thresholds(train, RECORD_FEATURES), counting=counting)


def split_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """2x2 side-by-class counts per feature, in both counting modes from one pass."""
    counts = _training_counts(spark, base_dir, "both")
    return counts.select("feature_idx", "counting", *COUNT_COLUMNS)


def split_entropy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side entropies and their weighted mean per feature (distinct counting)."""
    return split_entropy(_training_counts(spark, base_dir, "distinct")).select(
        "feature_idx", "left_entropy", "right_entropy", "child_entropy"
    )


def information_gain_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gain of every feature's midrange split at the root."""
    gains = information_gain(_training_counts(spark, base_dir, "distinct"))
    return gains.select("feature_idx", *COUNT_COLUMNS, "parent_entropy", "child_entropy", "gain")


def best_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The root candidate with the highest gain."""
    candidates = root_candidates(training_records(spark, base_dir), RECORD_FEATURES)
    return best_split(candidates, columns=BEST_SPLIT_COLUMNS)


def leaf_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Majority class on each side of every feature's root split."""
    return leaf_labels(_training_counts(spark, base_dir, "distinct"))


def best_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature, the cut with the highest gain among all possible ones, beside the gain of the midrange."""
    return best_cuts(training_records(spark, base_dir), RECORD_FEATURES)


def pair_gains(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every pair of features tells about the class beyond the better of the two."""
    return pairs.pair_gains(training_records(spark, base_dir), RECORD_FEATURES)


def root_gain_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """All features ranked by root gain, with their names and thresholds."""
    candidates = root_candidates(training_records(spark, base_dir), RECORD_FEATURES)
    ranked = rank_candidates(candidates)
    return ranked.select(
        "feature_idx",
        features_names_column(RECORD_FEATURES).alias("feature_name"),
        "threshold",
        "gain",
        F.col("rank").cast("int"),
    )


def approx_distinct_pairs(spark: SparkSession, base_dir: str, relative_error: float = 0.01) -> DataFrame:
    """Exact observation counts and approximate distinct (value, label) pairs per feature.

    ``approx_count_distinct`` is a HyperLogLog++ sketch merged map-side, so
    memory stays fixed whatever the number of distinct values.
    """
    long = unpivot_features_job(spark, base_dir)
    pair = F.struct(F.col("value") + F.lit(0.0), F.col("label"))
    return long.groupBy("feature_idx").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.approx_count_distinct(pair, relative_error).alias("n_pairs_approx"),
    )


def sampled_root_split(spark: SparkSession, base_dir: str, fraction: float = 0.1, seed: int = 43) -> DataFrame:
    """Best root split estimated from a seeded sample of the valid training rows.

    Sampling is the feature here: the sample keeps the sample IDs whose
    md5 bucket under ``seed`` falls below ``fraction``, so it is
    reproducible and independent of partitioning, and thresholds and
    gains come from the sample alone. Columns: the best-split columns plus
    ``sample_rows`` and ``fraction``.
    """
    train = training_records(spark, base_dir)
    sample = train.where(split_bucket("record_id", seed) < F.lit(int(round(fraction * 10000))))
    candidates = root_candidates(sample, RECORD_FEATURES)
    best = best_split(candidates, columns=[*BEST_SPLIT_COLUMNS, "parent_pos", "parent_neg"])
    return best.select(
        *BEST_SPLIT_COLUMNS,
        (F.col("parent_pos") + F.col("parent_neg")).alias("sample_rows"),
        F.lit(float(fraction)).alias("fraction"),
    )


# --------------------------------------------------------------- per site


def per_site_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Midrange thresholds per site and feature over the site's valid training rows."""
    return midrange_thresholds(training_records(spark, base_dir), RECORD_FEATURES, by=["site_code"])


def _site_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return root_candidates(training_records(spark, base_dir), RECORD_FEATURES, by=["site_code"])


def per_site_best_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best root split of each site, with the site's own thresholds."""
    return best_split(_site_candidates(spark, base_dir), by=["site_code"], columns=BEST_SPLIT_COLUMNS)


def top_gain_features_by_site(spark: SparkSession, base_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` features with the highest root gain at each site (a top-k report)."""
    ranked = rank_candidates(_site_candidates(spark, base_dir), by=["site_code"])
    return ranked.where(F.col("rank") <= top).select("site_code", F.col("rank").cast("int"), "feature_idx", "gain")


# ------------------------------------------------------- other labelled tables

EMBEDDING_DIMENSIONS = 64
LINEITEM_FEATURES = Features(columns=("l_quantity", "l_extendedprice", "l_discount", "l_tax"), size=4)


def embedding_rows(spark: SparkSession, base_dir: str) -> tuple[DataFrame, Features]:
    """Usable embedding rows with ``label`` 1 for classes 0-4 and 0 for 5-9."""
    emb = read_table(spark, base_dir, "embeddings")
    feats = Features(array="embedding", size=EMBEDDING_DIMENSIONS)
    usable = emb.where(F.col("label").isNotNull() & feats.complete() & all_finite(feats.values()))
    return usable.withColumn("label", F.when(F.col("label") < 5, 1).otherwise(0)), feats


def embedding_best_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The embedding dimension whose midrange split best separates classes 0-4 from 5-9."""
    rows, feats = embedding_rows(spark, base_dir)
    train = rows.where(split_bucket("vec_id", 42) < F.lit(TRAIN_BUCKETS))
    return best_split(root_candidates(train, feats), columns=BEST_SPLIT_COLUMNS)


def lineitem_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line items with finite quantity, price, discount and tax, and ``label`` 1 for returns."""
    li = read_table(spark, base_dir, "lineitem")
    usable = li.where(F.col("l_returnflag").isNotNull() & all_finite(LINEITEM_FEATURES.values()))
    return usable.withColumn("label", F.when(F.col("l_returnflag") == "R", 1).otherwise(0))


def lineitem_root_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Root candidates for predicting returns, in both counting modes from one pass."""
    rows = lineitem_rows(spark, base_dir)
    thresholds = collect_thresholds(rows, LINEITEM_FEATURES)
    gains = information_gain(split_counts(rows, LINEITEM_FEATURES, thresholds, counting="both"))
    thr = F.get(F.array(*[F.lit(t) for t in thresholds]), F.col("feature_idx"))
    return gains.select(
        "feature_idx",
        "counting",
        thr.alias("threshold"),
        *COUNT_COLUMNS,
        "parent_entropy",
        "child_entropy",
        "gain",
    )


# ----------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their own
# names; the tests compare the jobs above with them.

_FEATURE_LIST = ", ".join(RECORD_FEATURES.columns)
_FINITE = " AND ".join(f"coalesce(isfinite({c}), false)" for c in RECORD_FEATURES.columns)
_BUCKET = "CAST(('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000"
TRAINING_OBSERVATIONS_SQL = f"""
WITH valid AS (
  SELECT *, CAST(CASE WHEN diagnosis = 'M' THEN 1 ELSE 0 END AS INTEGER) AS label
  FROM fna_records WHERE diagnosis IS NOT NULL AND {_FINITE}
), train AS (
  SELECT * FROM valid WHERE {_BUCKET} < 7000
), obs AS (
  SELECT CAST(unnest(range(30)) AS INTEGER) AS feature_idx, unnest([{_FEATURE_LIST}]) AS value, label FROM train
), thr AS (
  SELECT feature_idx, min(value) AS min_value, max(value) AS max_value, (min(value) + max(value)) / 2 AS threshold
  FROM obs GROUP BY feature_idx
), parent AS (
  SELECT CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS pos, CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS neg FROM train
), cells AS (
  SELECT o.feature_idx, o.value, o.label, o.value <= t.threshold AS is_left FROM obs o JOIN thr t USING (feature_idx)
), distinct_counts AS (
  SELECT feature_idx,
    CAST(count(*) FILTER (WHERE is_left AND label = 1) AS BIGINT) AS left_pos,
    CAST(count(*) FILTER (WHERE is_left AND label = 0) AS BIGINT) AS left_neg,
    CAST(count(*) FILTER (WHERE NOT is_left AND label = 1) AS BIGINT) AS right_pos,
    CAST(count(*) FILTER (WHERE NOT is_left AND label = 0) AS BIGINT) AS right_neg
  FROM (SELECT DISTINCT feature_idx, value, label, is_left FROM cells) GROUP BY feature_idx
), row_counts AS (
  SELECT feature_idx,
    CAST(count(*) FILTER (WHERE is_left AND label = 1) AS BIGINT) AS left_pos,
    CAST(count(*) FILTER (WHERE is_left AND label = 0) AS BIGINT) AS left_neg,
    CAST(count(*) FILTER (WHERE NOT is_left AND label = 1) AS BIGINT) AS right_pos,
    CAST(count(*) FILTER (WHERE NOT is_left AND label = 0) AS BIGINT) AS right_neg
  FROM cells GROUP BY feature_idx
), entropies AS (
  SELECT *,
    CASE WHEN left_pos > 0 AND left_neg > 0 THEN
      -(left_pos / (left_pos + left_neg) * log2(left_pos / (left_pos + left_neg))
        + left_neg / (left_pos + left_neg) * log2(left_neg / (left_pos + left_neg))) ELSE 0.0 END AS left_entropy,
    CASE WHEN right_pos > 0 AND right_neg > 0 THEN
      -(right_pos / (right_pos + right_neg) * log2(right_pos / (right_pos + right_neg))
        + right_neg / (right_pos + right_neg) * log2(right_neg / (right_pos + right_neg))) ELSE 0.0 END AS right_entropy
  FROM distinct_counts
), gains AS (
  SELECT e.*,
    CASE WHEN p.pos > 0 AND p.neg > 0 THEN
      -(p.pos / (p.pos + p.neg) * log2(p.pos / (p.pos + p.neg)) + p.neg / (p.pos + p.neg) * log2(p.neg / (p.pos + p.neg)))
      ELSE 0.0 END AS parent_entropy,
    (left_pos + left_neg) / (left_pos + left_neg + right_pos + right_neg) * left_entropy
      + (right_pos + right_neg) / (left_pos + left_neg + right_pos + right_neg) * right_entropy AS child_entropy
  FROM entropies e, parent p
), ranked AS (
  SELECT g.*, CASE WHEN child_entropy = 0 THEN 1.0 ELSE parent_entropy - child_entropy END AS gain, t.threshold
  FROM gains g JOIN thr t USING (feature_idx)
)
"""

UNPIVOT_FEATURES_SQL = TRAINING_OBSERVATIONS_SQL + "SELECT feature_idx, value, label FROM obs"
EXCLUDE_FEATURES_SQL = TRAINING_OBSERVATIONS_SQL + "SELECT feature_idx, value, label FROM obs WHERE feature_idx NOT IN (22, 27, 7)"
BINARIZE_SQL = TRAINING_OBSERVATIONS_SQL + (
    "SELECT o.feature_idx, o.value, o.label, t.threshold, CAST(CASE WHEN o.value <= t.threshold THEN 0 ELSE 1 END AS INTEGER) AS side "
    "FROM obs o JOIN thr t USING (feature_idx)"
)
PARTITION_ROWS_SQL = TRAINING_OBSERVATIONS_SQL + (
    "SELECT record_id, loaded_at, CASE WHEN radius_worst <= (SELECT threshold FROM thr WHERE feature_idx = 20) "
    "THEN 'left' ELSE 'right' END AS side FROM train"
)
MIDRANGE_THRESHOLDS_SQL = TRAINING_OBSERVATIONS_SQL + "SELECT feature_idx, min_value, max_value, threshold FROM thr"
CLASS_COUNTS_SQL = TRAINING_OBSERVATIONS_SQL + "SELECT label, CAST(count(*) AS BIGINT) AS n FROM train GROUP BY label"
CLASS_ENTROPY_SQL = TRAINING_OBSERVATIONS_SQL + (
    "SELECT pos, neg, CASE WHEN pos > 0 AND neg > 0 THEN -(pos / (pos + neg) * log2(pos / (pos + neg)) "
    "+ neg / (pos + neg) * log2(neg / (pos + neg))) ELSE 0.0 END AS entropy FROM parent"
)
VALUE_LABEL_COUNTS_SQL = TRAINING_OBSERVATIONS_SQL + (
    "SELECT feature_idx, value, label, CAST(count(*) AS BIGINT) AS n FROM obs GROUP BY feature_idx, value, label"
)
SPLIT_COUNTS_SQL = TRAINING_OBSERVATIONS_SQL + (
    "SELECT feature_idx, 'distinct' AS counting, left_pos, left_neg, right_pos, right_neg FROM distinct_counts "
    "UNION ALL SELECT feature_idx, 'rows' AS counting, left_pos, left_neg, right_pos, right_neg FROM row_counts"
)
SPLIT_ENTROPY_SQL = TRAINING_OBSERVATIONS_SQL + (
    "SELECT feature_idx, left_entropy, right_entropy, child_entropy FROM gains"
)
INFORMATION_GAIN_SQL = TRAINING_OBSERVATIONS_SQL + (
    "SELECT feature_idx, left_pos, left_neg, right_pos, right_neg, parent_entropy, child_entropy, gain FROM ranked"
)
BEST_SPLIT_SQL = TRAINING_OBSERVATIONS_SQL + (
    "SELECT feature_idx, threshold, gain, left_pos, left_neg, right_pos, right_neg FROM ranked "
    "ORDER BY round(gain, 12) DESC, CAST(feature_idx AS VARCHAR) DESC LIMIT 1"
)
LEAF_LABELS_SQL = TRAINING_OBSERVATIONS_SQL + (
    "SELECT feature_idx, CAST(CASE WHEN left_pos > left_neg THEN 1 ELSE 0 END AS INTEGER) AS left_label, "
    "CAST(CASE WHEN right_pos > right_neg THEN 1 ELSE 0 END AS INTEGER) AS right_label FROM distinct_counts"
)
_NAMES = ", ".join(f"'{n}'" for n in RECORD_FEATURES.columns)
ROOT_GAIN_RANKING_SQL = TRAINING_OBSERVATIONS_SQL + (
    f"SELECT feature_idx, [{_NAMES}][feature_idx + 1] AS feature_name, threshold, gain, "
    "CAST(row_number() OVER (ORDER BY round(gain, 12) DESC, CAST(feature_idx AS VARCHAR) DESC) AS INTEGER) AS rank FROM ranked"
)
PER_SITE_THRESHOLDS_SQL = f"""
WITH train AS (
  SELECT * FROM fna_records WHERE diagnosis IS NOT NULL AND {_FINITE} AND {_BUCKET} < 7000
), obs AS (
  SELECT site_code, CAST(unnest(range(30)) AS INTEGER) AS feature_idx, unnest([{_FEATURE_LIST}]) AS value FROM train
)
SELECT site_code, feature_idx, min(value) AS min_value, max(value) AS max_value, (min(value) + max(value)) / 2 AS threshold
FROM obs GROUP BY site_code, feature_idx
"""

_LINEITEM_FINITE = " AND ".join(f"coalesce(isfinite({c}), false)" for c in LINEITEM_FEATURES.columns)
_LINEITEM_LIST = ", ".join(LINEITEM_FEATURES.columns)
LINEITEM_ROOT_CANDIDATES_SQL = f"""
WITH rows AS (
  SELECT *, CAST(CASE WHEN l_returnflag = 'R' THEN 1 ELSE 0 END AS INTEGER) AS label
  FROM lineitem WHERE l_returnflag IS NOT NULL AND {_LINEITEM_FINITE}
), obs AS (
  SELECT CAST(unnest(range(4)) AS INTEGER) AS feature_idx, unnest([{_LINEITEM_LIST}]) AS value, label FROM rows
), thr AS (
  SELECT feature_idx, (min(value) + max(value)) / 2 AS threshold FROM obs GROUP BY feature_idx
), parent AS (
  SELECT count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM rows
), cells AS (
  SELECT o.feature_idx, o.value, o.label, o.value <= t.threshold AS is_left FROM obs o JOIN thr t USING (feature_idx)
), counts AS (
  SELECT feature_idx, 'distinct' AS counting,
    count(*) FILTER (WHERE is_left AND label = 1) AS left_pos, count(*) FILTER (WHERE is_left AND label = 0) AS left_neg,
    count(*) FILTER (WHERE NOT is_left AND label = 1) AS right_pos, count(*) FILTER (WHERE NOT is_left AND label = 0) AS right_neg
  FROM (SELECT DISTINCT * FROM cells) GROUP BY feature_idx
  UNION ALL
  SELECT feature_idx, 'rows' AS counting,
    count(*) FILTER (WHERE is_left AND label = 1), count(*) FILTER (WHERE is_left AND label = 0),
    count(*) FILTER (WHERE NOT is_left AND label = 1), count(*) FILTER (WHERE NOT is_left AND label = 0)
  FROM cells GROUP BY feature_idx
), ent AS (
  SELECT c.*, t.threshold,
    CASE WHEN p.pos > 0 AND p.neg > 0 THEN -(p.pos / (p.pos + p.neg) * log2(p.pos / (p.pos + p.neg))
      + p.neg / (p.pos + p.neg) * log2(p.neg / (p.pos + p.neg))) ELSE 0.0 END AS parent_entropy,
    CASE WHEN left_pos > 0 AND left_neg > 0 THEN -(left_pos / (left_pos + left_neg) * log2(left_pos / (left_pos + left_neg))
      + left_neg / (left_pos + left_neg) * log2(left_neg / (left_pos + left_neg))) ELSE 0.0 END AS le,
    CASE WHEN right_pos > 0 AND right_neg > 0 THEN -(right_pos / (right_pos + right_neg) * log2(right_pos / (right_pos + right_neg))
      + right_neg / (right_pos + right_neg) * log2(right_neg / (right_pos + right_neg))) ELSE 0.0 END AS re
  FROM counts c JOIN thr t USING (feature_idx), parent p
), fin AS (
  SELECT *, (left_pos + left_neg) / (left_pos + left_neg + right_pos + right_neg) * le
    + (right_pos + right_neg) / (left_pos + left_neg + right_pos + right_neg) * re AS child_entropy FROM ent
)
SELECT feature_idx, counting, threshold, CAST(left_pos AS BIGINT) AS left_pos, CAST(left_neg AS BIGINT) AS left_neg,
  CAST(right_pos AS BIGINT) AS right_pos, CAST(right_neg AS BIGINT) AS right_neg, parent_entropy, child_entropy,
  CASE WHEN child_entropy = 0 THEN 1.0 ELSE parent_entropy - child_entropy END AS gain
FROM fin
"""

# Per-site candidates: the same rules as TRAINING_OBSERVATIONS_SQL, grouped by site.
SITE_CANDIDATES_SQL = f"""
WITH train AS (
  SELECT *, CAST(CASE WHEN diagnosis = 'M' THEN 1 ELSE 0 END AS INTEGER) AS label
  FROM fna_records WHERE diagnosis IS NOT NULL AND {_FINITE} AND {_BUCKET} < 7000
), obs AS (
  SELECT site_code, CAST(unnest(range(30)) AS INTEGER) AS feature_idx, unnest([{_FEATURE_LIST}]) AS value, label FROM train
), thr AS (
  SELECT site_code, feature_idx, (min(value) + max(value)) / 2 AS threshold FROM obs GROUP BY site_code, feature_idx
), parent AS (
  SELECT site_code, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM train GROUP BY site_code
), cells AS (
  SELECT DISTINCT o.site_code, o.feature_idx, o.value, o.label, o.value <= t.threshold AS is_left
  FROM obs o JOIN thr t USING (site_code, feature_idx)
), counts AS (
  SELECT site_code, feature_idx,
    count(*) FILTER (WHERE is_left AND label = 1) AS left_pos, count(*) FILTER (WHERE is_left AND label = 0) AS left_neg,
    count(*) FILTER (WHERE NOT is_left AND label = 1) AS right_pos, count(*) FILTER (WHERE NOT is_left AND label = 0) AS right_neg
  FROM cells GROUP BY site_code, feature_idx
), ent AS (
  SELECT c.*, t.threshold,
    CASE WHEN p.pos > 0 AND p.neg > 0 THEN -(p.pos / (p.pos + p.neg) * log2(p.pos / (p.pos + p.neg))
      + p.neg / (p.pos + p.neg) * log2(p.neg / (p.pos + p.neg))) ELSE 0.0 END AS parent_entropy,
    CASE WHEN left_pos > 0 AND left_neg > 0 THEN -(left_pos / (left_pos + left_neg) * log2(left_pos / (left_pos + left_neg))
      + left_neg / (left_pos + left_neg) * log2(left_neg / (left_pos + left_neg))) ELSE 0.0 END AS le,
    CASE WHEN right_pos > 0 AND right_neg > 0 THEN -(right_pos / (right_pos + right_neg) * log2(right_pos / (right_pos + right_neg))
      + right_neg / (right_pos + right_neg) * log2(right_neg / (right_pos + right_neg))) ELSE 0.0 END AS re
  FROM counts c JOIN thr t USING (site_code, feature_idx) JOIN parent p USING (site_code)
), fin AS (
  SELECT *, (left_pos + left_neg) / (left_pos + left_neg + right_pos + right_neg) * le
    + (right_pos + right_neg) / (left_pos + left_neg + right_pos + right_neg) * re AS child_entropy FROM ent
), gains AS (
  SELECT *, CASE WHEN child_entropy = 0 THEN 1.0 ELSE parent_entropy - child_entropy END AS gain FROM fin
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY site_code ORDER BY round(gain, 12) DESC, CAST(feature_idx AS VARCHAR) DESC) AS rank
  FROM gains
)
"""
PER_SITE_BEST_SPLIT_SQL = SITE_CANDIDATES_SQL + (
    "SELECT site_code, feature_idx, threshold, gain, CAST(left_pos AS BIGINT) AS left_pos, CAST(left_neg AS BIGINT) AS left_neg, "
    "CAST(right_pos AS BIGINT) AS right_pos, CAST(right_neg AS BIGINT) AS right_neg FROM ranked WHERE rank = 1"
)
TOP_GAIN_FEATURES_BY_SITE_SQL = SITE_CANDIDATES_SQL + (
    "SELECT site_code, CAST(rank AS INTEGER) AS rank, feature_idx, gain FROM ranked WHERE rank <= 5"
)

_EMBEDDING_ROWS_SQL = f"""
WITH valid AS (
  SELECT vec_id, embedding, CAST(CASE WHEN label < 5 THEN 1 ELSE 0 END AS INTEGER) AS label
  FROM embeddings
  WHERE label IS NOT NULL AND embedding IS NOT NULL AND len(embedding) = {EMBEDDING_DIMENSIONS}
    AND list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
), train AS (
  SELECT * FROM valid WHERE CAST(('0x' || substr(md5('42:' || CAST(vec_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 7000
), obs AS (
  SELECT CAST(unnest(range({EMBEDDING_DIMENSIONS})) AS INTEGER) AS feature_idx, CAST(unnest(embedding) AS DOUBLE) AS value, label
  FROM train
)"""
# The embedding rows feed the same candidate chain as the record features.
EMBEDDING_BEST_DIMENSION_SQL = (
    _EMBEDDING_ROWS_SQL
    + TRAINING_OBSERVATIONS_SQL[TRAINING_OBSERVATIONS_SQL.index(", thr AS (") :]
    + "SELECT feature_idx, threshold, gain, left_pos, left_neg, right_pos, right_neg FROM ranked "
    "ORDER BY round(gain, 12) DESC, CAST(feature_idx AS VARCHAR) DESC LIMIT 1"
)
