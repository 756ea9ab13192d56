"""Continuous upsert of the confirmed-diagnosis feed into a label table.

A streaming aggregation keeps, per sample, the update with the greatest
``(confirmed_at, update_id)`` in Spark's state store; a late-arriving older
update cannot replace it and a redelivered copy changes nothing. Each
micro-batch emits only the samples whose winner changed, appended as an
exactly-once batch partition; :func:`labels_view` reads the latest version
per sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from entree.streaming.changelog import latest_view, read_sink, write_batch

UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("diagnosis", T.StringType()),
        T.StructField("confirmed_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)


def winners(updates: DataFrame) -> DataFrame:
    """Streaming (or batch) winner per sample: ``record_id, update_id, diagnosis, confirmed_at``."""
    win = updates.groupBy("record_id").agg(
        F.max_by(
            F.struct("update_id", "diagnosis", "confirmed_at"), F.struct("confirmed_at", "update_id")
        ).alias("w")
    )
    return win.select("record_id", "w.update_id", "w.diagnosis", "w.confirmed_at")


def start_update_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start upserting update files arriving under ``source`` into ``out_dir/labels``."""
    updates = (
        spark.readStream.schema(UPDATE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
        .select(*[f.name for f in UPDATE_SCHEMA.fields])
    )

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, f"{out_dir}/labels")

    writer = (
        winners(updates).writeStream.outputMode("update").foreachBatch(run).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def labels_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each sample's current confirmed label: the latest upserted winner."""
    schema = winners(spark.createDataFrame([], UPDATE_SCHEMA)).schema
    return latest_view(read_sink(spark, f"{out_dir}/labels", schema), ["record_id"])
