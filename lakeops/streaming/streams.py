"""Structured Streaming building blocks: sources, checkpointed table sinks and runs.

Streams here are stateless (parse, project, filter), so every micro-batch is an
independent, retryable job; the checkpoint records source offsets and the file sink
commits each batch through its metadata log, which makes a stopped and restarted
query neither lose nor repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

# Kafka record columns, as the Kafka source delivers them.
KAFKA_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]

MICRO_BATCH_INTERVAL = "5 seconds"


def kafka_source(spark: SparkSession, brokers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to one topic (needs the Kafka connector on the classpath)."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", brokers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load())


def topic_records(records: DataFrame, topic: str) -> DataFrame:
    """Kafka-shaped records of one topic with position, key, decoded text and time."""
    return records.filter(F.col("topic") == topic).select(
        F.col("partition").cast("int").alias("partition"), F.col("offset").cast("bigint").alias("offset"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("timestamp"))


def table_as_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet table (folder or file pattern) read as a stream: existing files first, then new ones."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_table_sink(stream: DataFrame, path: str, checkpoint: str, partition_cols: list[str] = (),
                     trigger: str | None = MICRO_BATCH_INTERVAL, available_now: bool = False) -> StreamingQuery:
    """Append a stream to a Parquet table, optionally partitioned, checkpointed at ``checkpoint``."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start(path)


def run_available(stream: DataFrame, path: str, checkpoint: str, partition_cols: list[str] = ()) -> None:
    """Process everything available now, then stop; a rerun resumes from the checkpoint."""
    q = start_table_sink(stream, path, checkpoint, partition_cols, available_now=True)
    q.awaitTermination()
    raise_if_failed(q)


def run_until_caught_up(stream: DataFrame, path: str, checkpoint: str, partition_cols: list[str] = (),
                        trigger: str = MICRO_BATCH_INTERVAL) -> None:
    """Run a micro-batch query on its interval until it has processed all input, then stop it."""
    q = start_table_sink(stream, path, checkpoint, partition_cols, trigger=trigger)
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    raise_if_failed(q)


def raise_if_failed(q: StreamingQuery) -> None:
    """Raise the error that ended a query, if one did."""
    err = q.exception()
    if err is not None:
        raise err


def stream_copy(spark: SparkSession, source: str, sink: str, checkpoint: str, schema: StructType) -> DataFrame:
    """Copy what a table holds now into ``sink`` and stop; returns the sink's rows."""
    run_available(table_as_stream(spark, source, schema), sink, checkpoint)
    return spark.read.schema(schema).parquet(sink)
