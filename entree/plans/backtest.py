"""How regular retraining would have performed: each quarter's tree knows only what was loaded and confirmed by then."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entree.functions.labels import POSITIVE_DIAGNOSIS
from entree.functions.numbers import all_finite
from entree.functions.time import quarter_start
from entree.operators.features import Features
from entree.operators.tree import predict_grouped, prepare_overlapping_training, train
from entree.plans.inputs import RECORD_FEATURES, records
from entree.sources.records import read_table

VALUES = Features(array="features", size=RECORD_FEATURES.size)
# Largest table of reloaded or updated samples sent to every executor. With more of them, the rows are shuffled by sample.
MAX_BROADCAST_SAMPLES = 1000000


def diagnosis_history(updates: DataFrame) -> DataFrame:
    """``record_id, history``: the last confirmed diagnosis of every quarter with updates, in order.

    A sample has one entry per quarter at most, however many updates it has.
    """
    last = F.max_by(F.struct("diagnosis"), F.struct("confirmed_at", "update_id")).alias("last")
    per_quarter = updates.groupBy("record_id", quarter_start("confirmed_at").alias("quarter")).agg(last)
    entry = F.struct("quarter", F.col("last.diagnosis").alias("diagnosis"))
    return per_quarter.groupBy("record_id").agg(F.sort_array(F.collect_list(entry)).alias("history"))


def known_label(before: Column | None = None) -> Column:
    """The class by the last update (of quarters before ``before``), else by the row's own diagnosis; null if there is none."""
    known = F.filter("history", lambda h: h["quarter"] < before) if before is not None else F.col("history")
    diagnosis = F.when(F.coalesce(F.size(known), F.lit(0)) > 0, F.try_element_at(known, F.lit(-1))["diagnosis"]).otherwise(F.col("diagnosis"))
    return F.when(diagnosis.isNotNull(), (diagnosis == POSITIVE_DIAGNOSIS).cast("int"))


def backtest(rows: DataFrame, updates: DataFrame, **options) -> DataFrame:
    """``quarter, n_train, n_test, n_correct, accuracy`` for each quarter in which new samples were taken.

    A quarter's tree trains on all usable rows loaded before it, labelled by the updates confirmed before it. It is
    tested on the rows taken in the quarter whose sample had not been loaded before, with their final labels. Each
    row is stored once, with its class as known before each quarter, and all trees grow in the same jobs. ``options``
    are those of :func:`entree.operators.tree.train`.
    """
    spark = rows.sparkSession
    taken = rows.select(quarter_start("taken_at").alias("taken")).where("taken is not null").distinct().collect()
    known = {q: f"known{i}" for i, q in enumerate(sorted(r["taken"] for r in taken))}
    # Most samples were loaded once and never updated. Only the others are joined, so that the rows can stay where they are.
    seen = rows.groupBy("record_id").agg(F.min("loaded_at").alias("first_loaded"), F.count(F.lit(1)).alias("n"))
    changed = seen.join(diagnosis_history(updates), "record_id", "left").where("n > 1 or history is not null").drop("n")
    changed = changed.persist(StorageLevel.MEMORY_AND_DISK)
    samples = F.broadcast(changed) if changed.count() <= MAX_BROADCAST_SAMPLES else changed
    joined = rows.where(all_finite(RECORD_FEATURES.values()) & F.col("record_id").isNotNull()).join(samples, "record_id", "left")
    is_new = quarter_start(F.coalesce("first_loaded", "loaded_at")) >= quarter_start("taken_at")
    usable = joined.select(
        RECORD_FEATURES.as_array().alias("features"), F.when(is_new, quarter_start("taken_at")).alias("taken"), known_label().alias("label"),
        *[F.when(quarter_start("loaded_at") < F.lit(q), known_label(F.lit(q))).alias(name) for q, name in known.items()],
    )
    usable = usable.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        test = usable.where("taken is not null and label is not null").select("taken", "features", "label")
        quarters = {r["taken"]: r["count"] for r in test.groupBy("taken").count().collect()}
        if not quarters:
            return spark.createDataFrame([], "quarter date, n_train bigint, n_test bigint, n_correct bigint, accuracy double")
        own = [known[q] for q in sorted(quarters)]
        n_train: dict = {}
        correct: dict = {}
        if not usable.where(F.coalesce(*own).isNotNull()).isEmpty():
            # A row whose class was corrected trains some quarters as 0 and some as 1.
            lowest, highest = F.array_min(F.array(*own)), F.array_max(F.array(*own))
            classes = F.when(lowest < highest, F.array(lowest, highest)).otherwise(F.array(lowest))
            training = usable.select("features", *own, F.explode(classes).alias("class"))
            trains = {q: F.col(known[q]) == F.col("class") for q in sorted(quarters)}
            ts = prepare_overlapping_training(training, VALUES, trains, group="taken", label="class", stored=True)
            n_train = {q: n for (q,), n in ts.sizes.items()}
            try:
                trees = train(ts, **options)
            finally:
                ts.release()
            scored = predict_grouped(test, trees, ["taken"], VALUES).where("prediction is not null")
            hits = scored.groupBy("taken").agg(F.count_if(F.col("prediction") == F.col("label")).alias("n"))
            correct = {r["taken"]: r["n"] for r in hits.collect()}
    finally:
        usable.unpersist()
        changed.unpersist()
    result = [(q, n_train.get(q, 0), n, correct.get(q), correct[q] / n if q in correct else None) for q, n in sorted(quarters.items())]
    return spark.createDataFrame(result, "quarter date, n_train bigint, n_test bigint, n_correct bigint, accuracy double")


def walk_forward_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarterly retraining of the default tree over the stored records and updates."""
    return backtest(records(spark, base_dir), read_table(spark, base_dir, "diagnosis_updates"))
