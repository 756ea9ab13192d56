"""From raw CSV lines to the report of a trained tree: parse, split, train, score, report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entree.functions.hashing import split_bucket
from entree.operators.evaluate import confusion_matrix
from entree.operators.features import Features
from entree.operators.holdout import leaf_report
from entree.operators.tree import fit_tree, predict
from entree.plans.inputs import DEFAULT_SEED, TRAIN_BUCKETS
from entree.sources.csv_lines import classify_lines, quarantined_lines, read_text_lines, usable_records
from entree.sources.records import FEATURE_NAMES, read_table

LINE_FEATURES = Features(array="features", size=len(FEATURE_NAMES))


def report_lines(lines: DataFrame, seed: int = DEFAULT_SEED, **options) -> dict[str, DataFrame]:
    """Train on the usable ones of ``lines`` and report how the tree does on held-out samples.

    Returns ``report`` (a row per leaf with its rule, prediction and hits, and the accuracy over all leaves),
    ``confusion`` (counts of the test records per label and prediction) and ``quarantine`` (unusable lines with the
    reason). ``lines`` has ``line_id``, ``file_name`` and ``line``. ``options`` are those of ``fit_tree``, which
    raises ``ValueError`` if no line can be trained on.
    """
    classified = classify_lines(lines)
    records = usable_records(classified).withColumn("is_train", split_bucket("record_id", seed) < TRAIN_BUCKETS)
    tree = fit_tree(records.where("is_train"), LINE_FEATURES, **options)
    scored = predict(records.where("not is_train").select("label", "features"), tree, LINE_FEATURES).drop("features")
    leaves = Window.partitionBy()  # a handful of rows
    accuracy = F.try_divide(F.sum("n_correct").over(leaves).cast("double"), F.sum("n").over(leaves).cast("double"))
    return {
        "report": leaf_report(scored, tree).withColumn("accuracy", accuracy),
        "confusion": confusion_matrix(scored),
        "quarantine": quarantined_lines(classified),
    }


def report_text_files(spark: SparkSession, path: str, quarantine_output: str | None = None, **options) -> dict[str, DataFrame]:
    """:func:`report_lines` for text files of raw lines. With ``quarantine_output``, a new folder, unusable lines are written there."""
    tables = report_lines(read_text_lines(spark, path), **options)
    if quarantine_output:
        tables["quarantine"].write.parquet(quarantine_output)
        tables["quarantine"] = spark.read.parquet(quarantine_output)
    return tables


def csv_to_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The leaf report and holdout accuracy of the default tree, straight from the stored raw lines."""
    return report_lines(read_table(spark, base_dir, "fna_lines"))["report"]
