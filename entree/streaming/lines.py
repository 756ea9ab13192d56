"""Continuous ingestion of raw CSV lines into the typed record table.

Each micro-batch of arriving lines is classified on the executors; usable
lines are appended to the typed table and the rest to a quarantine with
their reason, both as exactly-once batch partitions. The checkpoint records
which files are done, so a restart processes every line exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from entree.sources.csv_lines import classify_lines, quarantined_lines, usable_records
from entree.streaming.changelog import read_sink, write_batch

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)


def _process_batch(out_dir: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch).persist()
        try:
            write_batch(usable_records(classified), batch_id, f"{out_dir}/records")
            write_batch(quarantined_lines(classified), batch_id, f"{out_dir}/quarantine")
        finally:
            classified.unpersist()

    return run


def start_line_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting Parquet files of raw lines arriving under ``source``."""
    lines = (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
        .select(*[f.name for f in LINE_SCHEMA.fields])
    )
    writer = lines.writeStream.foreachBatch(_process_batch(out_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def records_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed records appended so far."""
    schema = usable_records(classify_lines(spark.createDataFrame([], LINE_SCHEMA))).schema
    return read_sink(spark, f"{out_dir}/records", schema).drop("batch_id")


def quarantine_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected lines appended so far, with their reason."""
    schema = quarantined_lines(classify_lines(spark.createDataFrame([], LINE_SCHEMA))).schema
    return read_sink(spark, f"{out_dir}/quarantine", schema).drop("batch_id")
