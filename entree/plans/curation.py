"""Curation of the record and update feeds: current versions, confirmed labels, history.

Each "latest row per key" is a ``max_by`` aggregate: a partial aggregate
keeps one candidate per key and map task, so a key holding a large share
of the rows never gathers all its rows in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entree.operators.ordering import next_within_key
from entree.operators.tree import fit_tree, predict
from entree.plans.inputs import RECORD_FEATURES, records, valid_labelled_records, with_record_split
from entree.sources.records import read_table


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple; all columns kept.

    Ties on the whole ordering go to the row with the greatest other values,
    so that the result does not depend on the order of the input.
    """
    others = [c for c in df.columns if c != key]
    ordering = F.struct(*[F.col(c) for c in [*order, *(c for c in others if c not in order)]])
    best = df.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in others]), ordering).alias("__row"))
    return best.select(key, *[F.col("__row").getField(c).alias(c) for c in others]).select(*df.columns)


def current_records_frame(df: DataFrame) -> DataFrame:
    """The current version of each sample: the row with the latest ``loaded_at``."""
    return latest_per_key(df, "record_id", ["loaded_at"])


def current_records(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Deduplicate the record table to one current version per sample.

    With ``output``, a new folder, the table is written as Parquet; rerunning
    on the same input writes the same rows.
    """
    current = current_records_frame(records(spark, base_dir))
    if output:
        current.write.parquet(output)
        return spark.read.parquet(output)
    return current


def distinct_updates(updates: DataFrame) -> DataFrame:
    """The update feed with redelivered copies (same ``update_id``) counted once."""
    return updates.dropDuplicates(["update_id"])


def winning_updates(updates: DataFrame) -> DataFrame:
    """Per sample, the update with the latest ``confirmed_at``, ties to the greater ``update_id``."""
    return latest_per_key(
        updates.select("record_id", "update_id", "diagnosis", "confirmed_at"),
        "record_id",
        ["confirmed_at", "update_id"],
    )


def merge_updates(current: DataFrame, updates: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Current records with their effective diagnosis: ``record_id, diagnosis, label_source, update_id, *keep``.

    A matched sample takes the winning update's diagnosis (null when the
    update retracts the diagnosis); an unmatched one keeps its own.
    Updates for unknown samples are ignored. Merging the same updates again
    changes nothing, because the winner per sample is a pure function of the
    feed.
    """
    win = winning_updates(updates).select(
        "record_id", F.col("update_id").alias("__uid"), F.col("diagnosis").alias("__udiag")
    )
    joined = current.select("record_id", "diagnosis", *keep).join(win, "record_id", "left")
    matched = F.col("__uid").isNotNull()
    return joined.select(
        "record_id",
        F.when(matched, F.col("__udiag")).otherwise(F.col("diagnosis")).alias("diagnosis"),
        F.when(matched, F.lit("update")).otherwise(F.lit("record")).alias("label_source"),
        F.col("__uid").alias("update_id"),
        *keep,
    )


def unknown_updates(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Updates naming no known sample (reported, not merged)."""
    return distinct_updates(updates).join(current.select("record_id"), "record_id", "left_anti")


def apply_diagnosis_updates(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Each current sample's effective label after the confirmed-diagnosis feed.

    With ``output``, a new folder, the merged table is written to its ``labels`` and the updates that name no
    known sample to its ``unknown_updates``.
    """
    current = current_records_frame(records(spark, base_dir))
    updates = read_table(spark, base_dir, "diagnosis_updates")
    merged = merge_updates(current, updates)
    if output:
        merged.write.parquet(f"{output}/labels")
        unknown_updates(current, updates).write.parquet(f"{output}/unknown_updates")
        return spark.read.parquet(f"{output}/labels")
    return merged


def unknown_sample_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confirmed diagnoses of samples that were never loaded, to request the missing records."""
    updates = read_table(spark, base_dir, "diagnosis_updates")
    return unknown_updates(records(spark, base_dir), updates).select(*updates.columns)


def label_history(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Slowly changing history of each sample's confirmed diagnosis.

    One row per distinct update with ``valid_from`` (its confirmation) and
    ``valid_to`` (the next update's, null for the current one). Updates are
    ordered with :func:`entree.operators.ordering.next_within_key`, so a
    sample with a very long history is split over several tasks. With
    ``output``, a new folder, the table is written there.
    """
    updates = distinct_updates(read_table(spark, base_dir, "diagnosis_updates"))
    ordered = next_within_key(
        updates.select("record_id", "update_id", "diagnosis", "confirmed_at"),
        "record_id",
        ["confirmed_at", "update_id"],
        "confirmed_at",
        "valid_to",
        F.date_trunc("month", "confirmed_at"),
    )
    history = ordered.select(
        "record_id",
        "update_id",
        "diagnosis",
        F.col("confirmed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
    if output:
        history.write.parquet(output)
        return spark.read.parquet(output)
    return history


def train_on_confirmed_labels(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Retrain the default tree on current records with confirmed labels; holdout accuracy.

    The curated table (current version, effective diagnosis) is built once and kept while the tree is trained
    and scored on it. With ``output``, a new folder, the trained node table is written there.
    """
    current = current_records_frame(records(spark, base_dir))
    curated = merge_updates(current, read_table(spark, base_dir, "diagnosis_updates"), keep=RECORD_FEATURES.columns)
    flagged = with_record_split(valid_labelled_records(spark, base_dir, curated))
    flagged = flagged.select("is_train", "label", *RECORD_FEATURES.columns).persist()
    try:
        tree = fit_tree(flagged.where("is_train"), RECORD_FEATURES)
        if output:
            tree.to_frame(spark).write.parquet(output)
        counts = predict(flagged, tree, RECORD_FEATURES).agg(
            F.count_if("is_train").alias("n_train"),
            F.count_if(~F.col("is_train")).alias("n_test"),
            F.count_if(~F.col("is_train") & (F.col("prediction") == F.col("label"))).alias("n_correct"),
        )
        report = spark.createDataFrame([counts.first()], counts.schema)
    finally:
        flagged.unpersist()
    return report.withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_test").cast("double")))


__all__ = [
    "latest_per_key",
    "current_records",
    "current_records_frame",
    "winning_updates",
    "merge_updates",
    "unknown_updates",
    "apply_diagnosis_updates",
    "unknown_sample_updates",
    "label_history",
    "train_on_confirmed_labels",
]


# ----------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their own
# names; the tests compare the jobs above with them.

LABEL_HISTORY_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM diagnosis_updates)
SELECT record_id, update_id, diagnosis, confirmed_at AS valid_from,
  lead(confirmed_at) OVER (PARTITION BY record_id ORDER BY confirmed_at, update_id) AS valid_to,
  lead(confirmed_at) OVER (PARTITION BY record_id ORDER BY confirmed_at, update_id) IS NULL AS is_current
FROM u
"""

UNKNOWN_SAMPLE_UPDATES_SQL = """
SELECT DISTINCT ON (update_id) * FROM diagnosis_updates u
WHERE NOT EXISTS (SELECT 1 FROM fna_records r WHERE r.record_id = u.record_id)
"""
