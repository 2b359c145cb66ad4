"""Continuous normalisation of incoming audit events into the canonical log.

Copies of an event repeat its seq, and may arrive in a later micro-batch; events may also arrive
days late. Deduplication is therefore exact on seq with no watermark (nothing is ever dropped as
late), the state holding one key per event in RocksDB. The file sink commits each micro-batch
once, so a restart from the checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from receiptflow.operators.audit import canonical_events
from receiptflow.schemas import AUDIT_EVENTS
from receiptflow.streaming.common import read_parquet_stream, use_disk_state


def canonical_audit_stream(events: DataFrame) -> DataFrame:
    """Streaming canonical events: copies dropped across batches, late events kept."""
    return canonical_events(events.dropDuplicates(["seq"]))


def start_audit_log_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    use_disk_state(spark)
    events = read_parquet_stream(spark, source, AUDIT_EVENTS, max_files_per_trigger)
    writer = (canonical_audit_stream(events).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)
