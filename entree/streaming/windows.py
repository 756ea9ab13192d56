"""Hourly counts of arriving scans and their predictions per site, each written once, when its hour is final.

This stream reads what :func:`entree.streaming.scans.start_scan_stream` found to be the first arrival of each event.
An hour is final when scans have been measured ``DELAY`` after its end, since none arrives later than that. Spark
keeps the open hours and the events of the last ``DELAY`` in its state, and nothing older.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from entree.operators.tree import Tree
from entree.streaming.changelog import read_sink, write_batch
from entree.streaming.scans import SCAN_COLUMNS, SINKS, score_scans

DELAY = timedelta(days=3)
WINDOWS = "site_code string, window_start timestamp, n_scans long, n_scored long, n_malignant long"


def hourly_counts(scans: DataFrame, tree: Tree) -> DataFrame:
    """Per site and hour measured: distinct events, those that the tree scores and those that it finds malignant.

    Malformed scans aren't scored. Rows without ``event_id`` don't count; an hour with no others has no row. Rows
    with the same event and time, as a repeated micro-batch of the scan stream leaves them, count once.
    """
    events = scans.withWatermark("event_time", f"{DELAY.days} days").dropDuplicates(["event_id", "event_time"])
    counts = score_scans(events, tree).groupBy("site_code", F.window("event_time", "1 hour").alias("hour")).agg(
        F.count("event_id").alias("n_scans"),
        F.count("prediction").alias("n_scored"),
        F.count_if(F.col("prediction") == 1).alias("n_malignant"),
    )
    return counts.where("n_scans > 0").select("site_code", F.col("hour.start").alias("window_start"), "n_scans", "n_scored", "n_malignant")


def start_window_stream(
    spark: SparkSession, scan_dir: str, out_dir: str, checkpoint: str, tree: Tree, available_now: bool = True
) -> StreamingQuery:
    """Start counting the first arrivals that a scan stream writes to its output folder ``scan_dir``.

    A restart over the same ``checkpoint`` resumes after the last finished micro-batch, and a repeated one replaces
    its own output. Hours that aren't final stay in the state; :func:`end_scans` closes them.
    """
    arrivals = spark.readStream.schema(SINKS["arrivals"]).parquet(f"{scan_dir}/{{arrivals/batch_id=*,ends/*}}")
    scans = arrivals.where("is_new").select(*SCAN_COLUMNS)
    writer = (
        hourly_counts(scans, tree)
        .writeStream.outputMode("append")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, out_dir))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def end_scans(spark: SparkSession, scan_dir: str, last_event: datetime) -> None:
    """Tell the window streams of ``scan_dir`` that all hours up to ``last_event`` are final.

    This adds a row that is no event but has a later time. Scans of those hours that arrive after it are ignored.
    """
    row = {"event_time": last_event + DELAY + timedelta(days=1), "is_new": True}
    spark.createDataFrame([row], SINKS["arrivals"]).write.parquet(f"{scan_dir}/ends/{uuid.uuid4().hex}")


def final_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """All hours that were written, one row each."""
    return read_sink(spark, out_dir, T.StructType.fromDDL(WINDOWS)).drop("batch_id")


__all__ = ["hourly_counts", "start_window_stream", "end_scans", "final_windows"]
