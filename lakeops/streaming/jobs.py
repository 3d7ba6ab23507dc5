"""Streaming jobs over the tick feed and the readings topic.

``tick_events`` and ``inventory_messages`` are read as file streams standing in for a
live feed and a Kafka topic; sinks are checkpointed Parquet tables under a fresh work
folder, and each job returns the sink's final rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.plans import layers as L
from lakeops.session import new_work_dir
from lakeops.sources.schemas import declared
from lakeops.sources.tables import partitioned_write, read_input, table_scan
from lakeops.streaming import streams as S

TICK_SCHEMA = declared("event_id bigint, time timestamp_ntz, date bigint, hour int, value bigint, batch bigint")
MESSAGE_SCHEMA = declared("msg_id bigint, topic string, topic_partition int, topic_offset bigint, msg_key string, "
                          "value binary, broker_time timestamp_ntz")
READINGS_TOPIC = "inventory_readings"


def _path(data_dir: str, name: str) -> str:
    """A file pattern matching the stored input table (a folder of files or one file)."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def tick_stream_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the tick table, read as a stream, into a sink; a second run adds nothing."""
    root = new_work_dir(spark, "tick-copy")
    for _ in range(2):
        S.run_available(S.table_as_stream(spark, _path(data_dir, "tick_events"), TICK_SCHEMA),
                        f"{root}/sink", f"{root}/checkpoint")
    return table_scan(spark, f"{root}/sink", TICK_SCHEMA)


def table_as_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row the tick table emits as a stream, collected in a checkpointed sink."""
    root = new_work_dir(spark, "tick-stream")
    S.run_available(S.table_as_stream(spark, _path(data_dir, "tick_events"), TICK_SCHEMA),
                    f"{root}/sink", f"{root}/checkpoint")
    return table_scan(spark, f"{root}/sink", TICK_SCHEMA)


def stream_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the tick stream every 5 seconds to a table partitioned by its own date and hour.

    The query is stopped and started again on the same checkpoint; the table still
    holds each row once.
    """
    root = new_work_dir(spark, "tick-sink")
    for _ in range(2):
        S.run_until_caught_up(S.table_as_stream(spark, _path(data_dir, "tick_events"), TICK_SCHEMA),
                              f"{root}/table", f"{root}/checkpoint", ["date", "hour"])
    return table_scan(spark, f"{root}/table", TICK_SCHEMA)


def tick_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick rows written in one batch partitioned by date and hour, read back with declared types."""
    path = new_work_dir(spark, "tick-partitioned") + "/table"
    partitioned_write(read_input(spark, data_dir, "tick_events"), path, ["date", "hour"], mode="overwrite")
    return table_scan(spark, path, TICK_SCHEMA)


def messages_as_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages table read as a stream, shaped like Kafka records."""
    msgs = S.table_as_stream(spark, _path(data_dir, "inventory_messages"), MESSAGE_SCHEMA)
    return msgs.select(F.col("msg_key").alias("key"), "value", "topic",
                       F.col("topic_partition").alias("partition"), F.col("topic_offset").alias("offset"),
                       F.col("broker_time").alias("timestamp"), "msg_id")


def topic_subscribe(spark: SparkSession, data_dir: str, topic: str = READINGS_TOPIC) -> DataFrame:
    """Records of one topic from the earliest offset: position, key, decoded value and time."""
    root = new_work_dir(spark, "topic")
    S.run_available(S.topic_records(messages_as_topic(spark, data_dir), topic), f"{root}/sink", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/sink").select("partition", "offset", "key", "value", "timestamp")


def messages_to_bronze_stream(spark: SparkSession, data_dir: str, allowed: DataFrame | list[str] | None = None) -> DataFrame:
    """Ingest the readings topic into the raw table every 5 seconds, checkpointed, partitioned by
    date and hour; stopped and resumed once, the table holds each message's row once."""
    codes = L.tracked_items(read_input(spark, data_dir, "item_catalog")) if allowed is None else allowed
    root = new_work_dir(spark, "raw-stream")
    for _ in range(2):
        stream = S.table_as_stream(spark, _path(data_dir, "inventory_messages"), MESSAGE_SCHEMA)
        S.run_until_caught_up(L.raw_readings(stream, codes), f"{root}/raw", f"{root}/checkpoint",
                              L.LAYER_PARTITIONS)
    return L.read_bronze(spark, f"{root}/raw")
