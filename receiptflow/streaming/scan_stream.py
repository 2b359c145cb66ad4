"""Answering incoming scans: each scan's receipt id and verdict, at the scan's own time.

The registry (every receipt's expiry and whether an advance or dispute encumbers it) is worked out
once and kept in buckets by receipt. When receipts change, `refresh_registry` works out only their
buckets again; a micro-batch of scans reads only the buckets of the receipts it names. A redelivered
scan is dropped by exact deduplication on request_id in the state store.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from receiptflow.functions.scans import scan_receipt_id
from receiptflow.operators.registry import registry_flags, verify_scan_rows
from receiptflow.schemas import REQUESTS
from receiptflow.sources.buckets import BucketedTable
from receiptflow.streaming.common import read_parquet_stream, use_disk_state

REGISTRY = T.StructType([T.StructField("receipt_id", T.StringType()), T.StructField("status", T.StringType()),
                         T.StructField("expiry_ts", T.TimestampType()), T.StructField("advance_active", T.BooleanType()),
                         T.StructField("open_dispute", T.BooleanType())])


def registry_table(spark: SparkSession, folder: str) -> BucketedTable:
    return BucketedTable(spark, folder, "receipt_id", REGISTRY)


def create_registry(spark: SparkSession, folder: str, receipts: DataFrame, advances: DataFrame, disputes: DataFrame) -> BucketedTable:
    registry = registry_table(spark, folder)
    registry.create(registry_flags(receipts, advances, disputes))
    return registry


def refresh_registry(registry: BucketedTable, changed: DataFrame, receipts: DataFrame, advances: DataFrame, disputes: DataFrame) -> None:
    """Write a new version of the registry in which the buckets of the `changed` receipts (column
    receipt_id) follow the given tables."""
    touched = registry.buckets_of(changed, "receipt_id")
    theirs = lambda df: df.where(registry.bucket_of("receipt_id").isin(touched))
    registry.update(registry.latest() + 1, touched, registry_flags(theirs(receipts), theirs(advances), theirs(disputes)))


def answer_scans(scans: DataFrame, registry: BucketedTable) -> DataFrame:
    """Verdicts of parsed scans (request_id, ts, receipt_id) by the latest registry."""
    named = registry.buckets_of(scans.where("receipt_id IS NOT NULL"), "receipt_id")
    return verify_scan_rows(scans, registry.read(registry.latest(), named))


def start_scan_stream(spark: SparkSession, source: str, registry: BucketedTable, sink: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    use_disk_state(spark)
    requests = read_parquet_stream(spark, source, REQUESTS, max_files_per_trigger)
    scans = (requests.where(F.col("command") == "scan").select("request_id", "ts", "scan_text").dropDuplicates(["request_id"])
             .select("request_id", "ts", scan_receipt_id("scan_text").alias("receipt_id")))

    def answer(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        answer_scans(batch, registry).write.mode("overwrite").parquet(os.path.join(sink, f"batch={batch_id}"))
        batch.unpersist()

    writer = scans.writeStream.option("checkpointLocation", checkpoint).foreachBatch(answer)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def scan_verdicts(spark: SparkSession, sink: str) -> DataFrame:
    """All verdicts written so far."""
    return spark.read.parquet(sink).drop("batch")
