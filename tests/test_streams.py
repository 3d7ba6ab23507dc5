"""Checkpointed stream copies: resume after the source grows, and reruns add nothing."""

from __future__ import annotations

import tempfile
from collections import Counter
from datetime import datetime

from lakeops.plans import layers as L
from lakeops.sources.schemas import declared
from lakeops.streaming import streams as S

TICKS = declared("event_id bigint, time timestamp_ntz, date bigint, hour int, value bigint, batch bigint")


def _ticks(spark, ids, batch):
    # Tick rows made up for the test; two share values but not ids, and one has a NULL value.
    rows = [(i, datetime(2031, 5, 4, 17 + i % 3, 40, 0, 250), 20310503, 17 + i % 3, None if i % 5 == 0 else 7, batch)
            for i in ids]
    return spark.createDataFrame(rows, TICKS)


def test_stream_copy_resumes_without_loss_or_repeats(spark):
    root = tempfile.mkdtemp(prefix="lakeops-stream-")
    source, sink, ckpt = f"{root}/source", f"{root}/sink", f"{root}/ckpt"
    _ticks(spark, range(0, 6), 1).write.mode("append").parquet(source)
    first = S.stream_copy(spark, source, sink, ckpt, TICKS)
    assert first.count() == 6
    assert S.stream_copy(spark, source, sink, ckpt, TICKS).count() == 6
    _ticks(spark, range(6, 10), 2).write.mode("append").parquet(source)
    final = S.stream_copy(spark, source, sink, ckpt, TICKS)
    assert Counter(r.event_id for r in final.collect()) == Counter(range(10))


def test_partitioned_stream_sink_keeps_given_date_and_hour(spark):
    root = tempfile.mkdtemp(prefix="lakeops-stream-part-")
    source = f"{root}/source"
    _ticks(spark, range(4), 1).write.mode("append").parquet(source)
    for _ in range(2):
        S.run_until_caught_up(S.table_as_stream(spark, source, TICKS), f"{root}/table", f"{root}/ckpt",
                              ["date", "hour"], trigger="1 second")
    got = spark.read.schema(TICKS).parquet(f"{root}/table").select(*TICKS.fieldNames())
    assert sorted((r.event_id, r.date, r.hour) for r in got.collect()) == [
        (i, 20310503, 17 + i % 3) for i in range(4)]


def test_topic_records_decode_and_filter(spark):
    # Records shaped like a topic's, made up for the test.
    rows = [(b"K", b'{"item": "OATS"}', "readings", 0, 5, datetime(2025, 3, 1)),
            (None, None, "readings", 1, 6, datetime(2025, 3, 1)),
            (b"K", b"x", "other", 0, 7, datetime(2025, 3, 1))]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                     "timestamp timestamp_ntz")
    got = sorted(tuple(r) for r in S.topic_records(df, "readings").collect())
    assert got == [(0, 5, "K", '{"item": "OATS"}', datetime(2025, 3, 1)), (1, 6, None, None, datetime(2025, 3, 1))]
    assert L.raw_readings(df.withColumn("msg_id", df["offset"]), ["OATS"]).count() == 1


def test_topic_source_subscribes_from_the_earliest_offset():
    class Reader:
        """Stands in for a session's stream reader, since no broker is at hand."""

        def __init__(self):
            self.options = {}

        def format(self, name):
            self.options["format"] = name
            return self

        def option(self, key, value):
            self.options[key] = value
            return self

        def load(self):
            return self.options

    session = type("Session", (), {"readStream": Reader()})()
    assert S.kafka_source(session, "one:9092,two:9092", "readings") == {
        "format": "kafka", "kafka.bootstrap.servers": "one:9092,two:9092", "subscribe": "readings", "startingOffsets": "earliest"}
