"""Streaming jobs over arriving scan events.

Some events are redelivered later with the same payload. One stateful aggregation, :func:`first_arrivals`,
keeps the first-arriving row of every event in Spark's state store, however late a row or its copies come.
Each micro-batch then holds the events that it changed, and ``foreachBatch`` writes them to exactly-once
sinks (:mod:`entree.streaming.changelog`): predictions, malformed scans, first arrivals and partial counts.
The ``*_view`` readers fold these into final tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from entree.functions.labels import encode_label_expr
from entree.functions.time import utc_date
from entree.operators.features import Features
from entree.operators.tree import Tree
from entree.streaming.changelog import latest_view, read_sink, summed_view, write_batch

N_FEATURES = 30
SCAN_FEATURES = Features(array="features", size=N_FEATURES)

SCAN_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("sample_id", T.LongType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("diagnosis", T.StringType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
    ]
)
SCAN_COLUMNS = [f.name for f in SCAN_SCHEMA.fields]
#: Columns of every sink.
SINKS = {
    "arrivals": "event_id long, sample_id long, site_code string, device_id string, event_time timestamp, "
    "ingest_time timestamp, diagnosis string, features array<double>, copies long, is_new boolean",
    "predictions": "event_id long, sample_id long, site_code string, event_time timestamp, node_id long, prediction int",
    "quarantine": "event_id long, site_code string, device_id string, ingest_time timestamp, reason string, n_elements int",
    "late": "event_id long, site_code string, event_time timestamp, ingest_time timestamp",
    "accuracy": "site_code string, n long, n_correct long",
}
OUTPUTS = tuple(SINKS)
LATE_AFTER_SECONDS = 2 * 3600


def first_arrivals(scans: DataFrame) -> DataFrame:
    """Each event's row with the smallest ``ingest_time``, the number of ``copies`` and ``is_new``.

    In a stream (update mode), a micro-batch gives the events that it changed, with all copies so far;
    ``is_new`` marks those that no earlier one held. State grows with the number of events, since a copy
    may come at any time; large streams should keep it in the RocksDB state store.
    """
    others = [c for c in SCAN_COLUMNS if c not in ("event_id", "ingest_time")]
    # All rows of a micro-batch have the same current time, also when it is replayed.
    found = scans.withColumn("read_at", F.current_timestamp()).groupBy("event_id").agg(
        F.min(F.struct("ingest_time", *others)).alias("first"),
        F.count("*").alias("copies"),
        (F.min("read_at") == F.max("read_at")).alias("is_new"),
    )
    columns = [F.col("first").getField(c).alias(c) for c in SCAN_COLUMNS if c != "event_id"]
    return found.select("event_id", *columns, "copies", "is_new")


def well_formed() -> Column:
    """A scan whose feature array has exactly 30 elements, none null or NaN."""
    arr = F.col("features")
    return (
        arr.isNotNull()
        & (F.size(arr) == N_FEATURES)
        & ~F.exists(arr, lambda x: x.isNull() | F.isnan(x))
    )


def quarantine_reason() -> Column:
    """First reason a scan is malformed, or null."""
    arr = F.col("features")
    return (
        F.when(arr.isNull(), F.lit("null_features"))
        .when(F.size(arr) != N_FEATURES, F.lit("wrong_length"))
        .when(F.exists(arr, lambda x: x.isNull()), F.lit("null_element"))
        .when(F.exists(arr, lambda x: F.isnan(x)), F.lit("nan_element"))
    )


def score_scans(first: DataFrame, tree: Tree) -> DataFrame:
    """Add ``well_formed``, ``node_id`` and ``prediction`` (null for malformed scans)."""
    leaf = F.when(well_formed(), tree.leaf_expression(SCAN_FEATURES.value))
    return first.withColumn("__leaf", leaf).select(
        *first.columns,
        well_formed().alias("well_formed"),
        F.col("__leaf.node_id").alias("node_id"),
        F.col("__leaf.prediction").alias("prediction"),
    )


def _sink(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return read_sink(spark, f"{out_dir}/{name}", T.StructType.fromDDL(SINKS[name]))


def _process_batch(out_dir: str, tree: Tree | None, outputs: Sequence[str]):
    def run(batch: DataFrame, batch_id: int) -> None:
        # The other sinks read what was written, so that the state is updated once per micro-batch.
        write_batch(batch, batch_id, f"{out_dir}/arrivals")
        batch = _sink(batch.sparkSession, out_dir, "arrivals").where(F.col("batch_id") == batch_id).drop("batch_id")
        first = batch.where("is_new")
        if "quarantine" in outputs:
            bad = batch.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())
            write_batch(
                bad.select(
                    "event_id", "site_code", "device_id", "ingest_time", "reason",
                    F.when(F.col("features").isNotNull(), F.size("features")).cast("int").alias("n_elements"),
                ),
                batch_id,
                f"{out_dir}/quarantine",
            )
        if "late" in outputs:
            write_batch(batch.select("event_id", "site_code", "event_time", "ingest_time"), batch_id, f"{out_dir}/late")
        if tree is not None and ({"predictions", "accuracy"} & set(outputs)):
            scored = score_scans(first, tree)
            good = scored.where("well_formed")
            if "predictions" in outputs:
                write_batch(
                    good.select("event_id", "sample_id", "site_code", "event_time", "node_id", "prediction"),
                    batch_id,
                    f"{out_dir}/predictions",
                )
            if "accuracy" in outputs:
                labelled = good.where(F.col("diagnosis").isNotNull()).withColumn(
                    "label", encode_label_expr("diagnosis")
                )
                acc = labelled.groupBy("site_code").agg(
                    F.count(F.lit(1)).alias("n"),
                    F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"),
                )
                write_batch(acc, batch_id, f"{out_dir}/accuracy")

    return run


def start_scan_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    tree: Tree | None = None,
    outputs: Sequence[str] = OUTPUTS,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the scan stream from Parquet files arriving under ``source``.

    Progress and per-event state live in ``checkpoint``; restarting with
    the same checkpoint resumes after the last committed batch, and a
    replayed batch overwrites its own output partitions.
    """
    scans = (
        spark.readStream.schema(SCAN_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
        .select(*SCAN_COLUMNS)
    )
    writer = (
        first_arrivals(scans)
        .writeStream.outputMode("update")
        .foreachBatch(_process_batch(out_dir, tree, outputs))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ------------------------------------------------------------- final views


def dedup_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per event: its first arrival's columns and the total number of copies."""
    return latest_view(_sink(spark, out_dir, "arrivals").drop("is_new"), ["event_id"])


def predictions_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """Predictions appended by the stream, one row per well-formed event."""
    return _sink(spark, out_dir, "predictions").drop("batch_id")


def quarantine_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per event whose first arrival is malformed, with the reason."""
    return latest_view(_sink(spark, out_dir, "quarantine"), ["event_id"])


def late_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per site and UTC day measured: events, those that arrived late and the longest delay in whole seconds."""
    micros = F.unix_micros("ingest_time") - F.unix_micros("event_time")
    first = latest_view(_sink(spark, out_dir, "late"), ["event_id"]).withColumn("delay", micros)
    return first.groupBy("site_code", utc_date("event_time").alias("day")).agg(
        F.count("*").alias("n_events"),
        F.count_if(F.col("delay") > LATE_AFTER_SECONDS * 1_000_000).alias("n_late"),
        F.floor(F.max("delay") / 1_000_000).alias("max_delay_seconds"),
    )


def accuracy_view(spark: SparkSession, out_dir: str) -> DataFrame:
    sums = summed_view(_sink(spark, out_dir, "accuracy"), ["site_code"], ["n", "n_correct"])
    return sums.withColumn("accuracy", F.col("n_correct") / F.col("n"))


__all__ = [
    "first_arrivals",
    "start_scan_stream",
    "dedup_view",
    "predictions_view",
    "quarantine_view",
    "late_view",
    "accuracy_view",
]
