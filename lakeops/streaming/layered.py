"""Feeding the stored inventory layers from a stream of reading messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakeops.plans.layered_run import LayeredRun
from lakeops.streaming.streams import MICRO_BATCH_INTERVAL, raise_if_failed


def start_ingest(run: LayeredRun, messages: DataFrame, checkpoint: str, interval: str = MICRO_BATCH_INTERVAL) -> StreamingQuery:
    """Store the raw rows of each micro-batch under the micro-batch's number.

    A stream that stopped in the middle of a micro-batch gets the same messages under the same number
    again, so its rows are overwritten and never doubled.
    """
    return (messages.writeStream.option("checkpointLocation", checkpoint).trigger(processingTime=interval)
                    .foreachBatch(lambda rows, number: run.ingest(rows, number + 1)).start())


def refresh_from_topic(run: LayeredRun, messages: DataFrame, checkpoint: str, interval: str = MICRO_BATCH_INTERVAL) -> None:
    """Read what the topic holds from where the stream last stopped, then refresh the refined table and the totals."""
    query = start_ingest(run, messages, checkpoint, interval)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    raise_if_failed(query)
    run.update()
