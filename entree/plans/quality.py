"""Data-quality and profiling jobs over the labelled record tables.

All of these are single-pass aggregates (partial aggregation on the map
side, then a shuffle of small per-group partials), plus small broadcast
lookups of the site table where a region is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entree.functions.entropy import binary_entropy
from entree.functions.labels import encode_label_expr
from entree.functions.time import month_start, quarter_start
from entree.operators.stats import midrange_thresholds
from entree.plans.inputs import RECORD_FEATURES, records, valid_labelled_records, with_record_split
from entree.sources.records import FEATURE_NAMES, read_table


def train_test_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record row with its split flag: ``record_id, loaded_at, is_train``."""
    return with_record_split(records(spark, base_dir)).select("record_id", "loaded_at", "is_train")


def valid_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record rows usable for training, all columns unchanged."""
    return valid_labelled_records(spark, base_dir).drop("label")


def encode_label_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record row with its binary class: ``record_id, loaded_at, diagnosis, label``."""
    return records(spark, base_dir).select("record_id", "loaded_at", "diagnosis", encode_label_expr("diagnosis").alias("label"))


def raw_label_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of every raw diagnosis text (null included) and how it encodes."""
    return (
        records(spark, base_dir)
        .groupBy("diagnosis")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("diagnosis", "n", encode_label_expr("diagnosis").alias("label"))
    )


def _feature_stats(i: int, name: str) -> list[Column]:
    x = F.col(name)
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    fx = F.when(finite, x)
    return [
        F.struct(
            F.lit(i).alias("feature_idx"),
            F.lit(name).alias("feature_name"),
            F.count_if(x.isNull()).alias("n_null"),
            F.count_if(F.isnan(x)).alias("n_nan"),
            F.count_if(F.abs(x) == F.lit(float("inf"))).alias("n_inf"),
            F.count_if(x == 0).alias("n_zero"),
            F.count_if(finite & (x < 0)).alias("n_negative"),
            F.count(fx).alias("n_finite"),
            F.min(fx).alias("min_value"),
            F.max(fx).alias("max_value"),
            F.avg(fx).alias("mean_value"),
            F.stddev_samp(fx).alias("stddev_value"),
        ).alias(f"s{i}")
    ]


def feature_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature column: missing and unusual value counts and summary statistics.

    One global aggregate over the wide rows (no explode); its single row
    is unpivoted afterwards.
    """
    aggs = [a for i, n in enumerate(FEATURE_NAMES) for a in _feature_stats(i, n)]
    wide = records(spark, base_dir).agg(*aggs)
    return wide.select(F.inline(F.array(*[F.col(f"s{i}") for i in range(len(FEATURE_NAMES))])))


def exact_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of record rows identical in every column (nulls and NaNs equal), with two or more rows."""
    df = records(spark, base_dir)
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("record_id", "loaded_at", "copies")
    )


def record_label_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples whose loaded versions carry two or more distinct non-null diagnoses."""
    df = records(spark, base_dir)
    per_record = df.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("loaded_at").alias("n_versions"),
        F.array_sort(F.collect_set("diagnosis")).alias("diagnoses"),
    )
    return per_record.where(F.size("diagnoses") >= 2)


def late_loaded_records(spark: SparkSession, base_dir: str, late_days: int = 30) -> DataFrame:
    """Per site and UTC load month: rows, rows loaded more than ``late_days`` after sampling, rows without a sample time."""
    df = records(spark, base_dir)
    # Compare in microseconds so fractions of a second count.
    late = F.col("taken_at").isNotNull() & (
        F.unix_micros("loaded_at") - F.unix_micros("taken_at") > F.lit(late_days * 86400 * 1_000_000)
    )
    return df.groupBy("site_code", month_start("loaded_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.count_if(F.col("taken_at").isNull()).alias("n_no_taken_at"),
    )


def orphan_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record site codes missing from the site table, and update record IDs missing from the records."""
    df = records(spark, base_dir)
    sites = read_table(spark, base_dir, "lab_sites").select("site_code")
    site_counts = df.groupBy("site_code").agg(F.count(F.lit(1)).alias("n"))
    bad_sites = site_counts.join(sites, "site_code", "left_anti").select(
        F.lit("site").alias("kind"), F.col("site_code").alias("ref"), "n"
    )
    updates = read_table(spark, base_dir, "diagnosis_updates")
    update_counts = updates.groupBy("record_id").agg(F.count(F.lit(1)).alias("n"))
    known = df.select("record_id").distinct()
    bad_records = update_counts.join(known, "record_id", "left_anti").select(
        F.lit("record").alias("kind"), F.col("record_id").cast("string").alias("ref"), "n"
    )
    return bad_sites.unionByName(bad_records)


def class_balance_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of malignant labels per region of the submitting site (null region for unknown sites)."""
    valid = valid_labelled_records(spark, base_dir)
    per_site = valid.groupBy("site_code").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("n_pos"))
    sites = read_table(spark, base_dir, "lab_sites").select("site_code", "region")
    joined = per_site.join(sites, "site_code", "left")
    out = joined.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_sites"), F.sum("n").alias("n"), F.sum("n_pos").alias("n_pos")
    )
    return out.select(
        "region",
        "n_sites",
        F.col("n").cast("long"),
        F.col("n_pos").cast("long"),
        (F.col("n_pos") / F.col("n")).alias("pos_rate"),
    )


def site_month_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class entropy per site and UTC month sampled, over valid records."""
    valid = valid_labelled_records(spark, base_dir)
    counts = valid.groupBy("site_code", month_start("taken_at").alias("month")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    return counts.select("site_code", "month", "pos", "neg", binary_entropy("pos", "neg").alias("entropy"))


def feature_drift_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly mean and sample standard deviation of every feature per class."""
    valid = valid_labelled_records(spark, base_dir).where(F.col("taken_at").isNotNull())
    aggs = []
    for i, name in enumerate(FEATURE_NAMES):
        aggs += [F.avg(name).alias(f"m{i}"), F.stddev_samp(name).alias(f"s{i}")]
    wide = valid.groupBy(month_start("taken_at").alias("month"), "label").agg(F.count(F.lit(1)).alias("n"), *aggs)
    per_feature = F.array(
        *[F.struct(F.lit(i).alias("feature_idx"), F.col(f"m{i}").alias("mean_value"), F.col(f"s{i}").alias("stddev_value")) for i in range(len(FEATURE_NAMES))]
    )
    return wide.select("month", "label", "n", F.inline(per_feature)).select(
        "month", "label", "feature_idx", "n", "mean_value", "stddev_value"
    )


def threshold_stability_by_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Midrange thresholds recomputed per UTC calendar quarter sampled."""
    valid = valid_labelled_records(spark, base_dir).where(F.col("taken_at").isNotNull())
    valid = valid.withColumn("quarter", quarter_start("taken_at"))
    thr = midrange_thresholds(valid, RECORD_FEATURES, by=["quarter"])
    counts = valid.groupBy("quarter").agg(F.count(F.lit(1)).alias("n"))
    return thr.join(counts, "quarter").select("quarter", "feature_idx", "n", "min_value", "max_value", "threshold")


def approx_feature_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of every feature over valid records.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna sketch per
    feature, merged across partitions; with ``accuracy`` 10000 the rank
    error is at most 1/10000 of the rows, and every value returned is a
    value of the feature.
    """
    valid = valid_labelled_records(spark, base_dir)
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    aggs = [F.percentile_approx(name, probs, accuracy).alias(f"q{i}") for i, name in enumerate(FEATURE_NAMES)]
    wide = valid.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(i).alias("feature_idx"), *[F.get(F.col(f"q{i}"), k).alias(c) for k, c in enumerate(["p01", "p25", "p50", "p75", "p99"])])
            for i in range(len(FEATURE_NAMES))
        ]
    )
    return wide.select(F.inline(rows))


def approx_samples_by_site(spark: SparkSession, base_dir: str, relative_error: float = 0.01) -> DataFrame:
    """Exact rows and approximate distinct sample IDs per site (HyperLogLog++)."""
    return records(spark, base_dir).groupBy("site_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("record_id", relative_error).alias("n_samples_approx"),
    )



# ----------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their own
# names; the tests compare the jobs above with them.

_FINITE = " AND ".join(f"coalesce(isfinite({c}), false)" for c in FEATURE_NAMES)
_BUCKET = "CAST(('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000"
_LABEL = "CAST(CASE WHEN diagnosis = 'M' THEN 1 ELSE 0 END AS INTEGER)"
_VALID = f"SELECT *, {_LABEL} AS label FROM fna_records WHERE diagnosis IS NOT NULL AND {_FINITE}"
_ENTROPY = (
    "CASE WHEN pos > 0 AND neg > 0 THEN -(pos / (pos + neg) * log2(pos / (pos + neg)) "
    "+ neg / (pos + neg) * log2(neg / (pos + neg))) ELSE 0.0 END"
)

TRAIN_TEST_SPLIT_SQL = f"SELECT record_id, loaded_at, {_BUCKET} < 7000 AS is_train FROM fna_records"
VALID_ROWS_SQL = f"SELECT * FROM fna_records WHERE diagnosis IS NOT NULL AND {_FINITE}"
ENCODE_LABEL_SQL = f"SELECT record_id, loaded_at, diagnosis, {_LABEL} AS label FROM fna_records"
RAW_LABEL_VALUES_SQL = f"SELECT diagnosis, CAST(count(*) AS BIGINT) AS n, {_LABEL} AS label FROM fna_records GROUP BY diagnosis"
EXACT_DUPLICATE_ROWS_SQL = (
    f"SELECT record_id, loaded_at, CAST(count(*) AS BIGINT) AS copies FROM fna_records "
    f"GROUP BY record_id, site_code, diagnosis, taken_at, loaded_at, {', '.join(FEATURE_NAMES)} HAVING count(*) >= 2"
)
RECORD_LABEL_CONFLICTS_SQL = """
SELECT record_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT loaded_at) AS BIGINT) AS n_versions,
  list_sort(list_distinct(list(diagnosis))) AS diagnoses
FROM fna_records GROUP BY record_id HAVING count(DISTINCT diagnosis) >= 2
"""
LATE_LOADED_RECORDS_SQL = """
SELECT site_code, CAST(date_trunc('month', loaded_at AT TIME ZONE 'UTC') AS DATE) AS month,
  CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE taken_at IS NOT NULL AND epoch_us(loaded_at) - epoch_us(taken_at) > CAST(30 AS BIGINT) * 86400 * 1000000) AS BIGINT) AS n_late,
  CAST(count(*) FILTER (WHERE taken_at IS NULL) AS BIGINT) AS n_no_taken_at
FROM fna_records GROUP BY ALL
"""
ORPHAN_REFERENCES_SQL = """
SELECT 'site' AS kind, site_code AS ref, CAST(count(*) AS BIGINT) AS n FROM fna_records
WHERE site_code NOT IN (SELECT site_code FROM lab_sites) GROUP BY site_code
UNION ALL
SELECT 'record' AS kind, CAST(record_id AS VARCHAR) AS ref, CAST(count(*) AS BIGINT) AS n FROM diagnosis_updates
WHERE record_id NOT IN (SELECT record_id FROM fna_records) GROUP BY record_id
"""
CLASS_BALANCE_BY_REGION_SQL = f"""
WITH valid AS ({_VALID})
SELECT s.region, CAST(count(DISTINCT v.site_code) AS BIGINT) AS n_sites, CAST(count(*) AS BIGINT) AS n,
  CAST(sum(v.label) AS BIGINT) AS n_pos, sum(v.label) / count(*) AS pos_rate
FROM valid v LEFT JOIN lab_sites s ON v.site_code = s.site_code GROUP BY s.region
"""
SITE_MONTH_ENTROPY_SQL = f"""
WITH valid AS ({_VALID}), c AS (
  SELECT site_code, CAST(date_trunc('month', taken_at AT TIME ZONE 'UTC') AS DATE) AS month,
    CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS pos, CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS neg
  FROM valid GROUP BY ALL
)
SELECT site_code, month, pos, neg, {_ENTROPY} AS entropy FROM c
"""
FEATURE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT {i} AS feature_idx, '{c}' AS feature_name,
  CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null,
  CAST(count(*) FILTER (WHERE isnan({c})) AS BIGINT) AS n_nan,
  CAST(count(*) FILTER (WHERE isinf({c})) AS BIGINT) AS n_inf,
  CAST(count(*) FILTER (WHERE {c} = 0) AS BIGINT) AS n_zero,
  CAST(count(*) FILTER (WHERE isfinite({c}) AND {c} < 0) AS BIGINT) AS n_negative,
  CAST(count(*) FILTER (WHERE isfinite({c})) AS BIGINT) AS n_finite,
  min({c}) FILTER (WHERE isfinite({c})) AS min_value,
  max({c}) FILTER (WHERE isfinite({c})) AS max_value,
  avg({c}) FILTER (WHERE isfinite({c})) AS mean_value,
  stddev_samp({c}) FILTER (WHERE isfinite({c})) AS stddev_value
FROM fna_records"""
    for i, c in enumerate(FEATURE_NAMES)
)

_MONTH = "CAST(date_trunc('month', taken_at AT TIME ZONE 'UTC') AS DATE)"
_QUARTER = "CAST(date_trunc('quarter', taken_at AT TIME ZONE 'UTC') AS DATE)"
FEATURE_DRIFT_BY_MONTH_SQL = f"""
WITH valid AS ({_VALID}), obs AS (
  SELECT {_MONTH} AS month, label, CAST(unnest(range(30)) AS INTEGER) AS feature_idx,
    unnest([{', '.join(FEATURE_NAMES)}]) AS value
  FROM valid WHERE taken_at IS NOT NULL
)
SELECT month, label, feature_idx, CAST(count(*) AS BIGINT) AS n, avg(value) AS mean_value, stddev_samp(value) AS stddev_value
FROM obs GROUP BY ALL
"""
THRESHOLD_STABILITY_BY_QUARTER_SQL = f"""
WITH valid AS ({_VALID}), obs AS (
  SELECT {_QUARTER} AS quarter, CAST(unnest(range(30)) AS INTEGER) AS feature_idx,
    unnest([{', '.join(FEATURE_NAMES)}]) AS value
  FROM valid WHERE taken_at IS NOT NULL
)
SELECT quarter, feature_idx, CAST(count(*) AS BIGINT) AS n, min(value) AS min_value, max(value) AS max_value,
  (min(value) + max(value)) / 2 AS threshold
FROM obs GROUP BY ALL
"""
