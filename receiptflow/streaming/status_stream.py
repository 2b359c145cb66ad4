"""Keeping every receipt's status current from the audit event stream.

The status of a receipt depends only on (a) its last status-setting event by seq, and (b) the
highest seq of a dispute resolution, which turns 'disputed' into 'active' when it comes later.
Both merge by max, so they are streaming aggregates whose result is the same whatever the batch
boundaries, arrival order or copies. Their state lives in the state store, and a micro-batch only
touches the receipts it has events for.

A sale_settled event names a contract, not a receipt; its receipt comes from the contract's
sale_contract_created event, which may arrive later. So there are two queries, each with the key
it needs: one brings the events of a contract together and passes settled sales on with their
receipt, the other folds them and all other events into the receipts' statuses.

Every micro-batch writes the statuses it changed under `<state>/status/batch=<id>`; a batch replayed
after a restart rewrites its own. No receipt is ever dropped from the state: no status is final.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from receiptflow.operators.audit import (
    DISPUTE_RESOLVED, RECEIPT_FROM_DETAILS, RECEIPT_FROM_OBJECT, RECEIPT_TRANSITIONS, details_receipt, merged_columns)
from receiptflow.schemas import AUDIT_EVENTS
from receiptflow.streaming.common import read_parquet_stream, use_disk_state

SALES = "receipt_id string, seq long"
STATUSES = "receipt_id string, status string, batch long"


def settled_sales(events: DataFrame) -> DataFrame:
    """(receipt_id, seq) of the last settlement of every contract whose receipt is known. A
    contract's receipt is that of its lowest-seq creation event that names one."""
    contract = merged_columns()["entity_id"]
    created = F.when(F.col("event_type") == "sale_contract_created", details_receipt(F.col("details_json")))
    rows = events.where(F.col("event_type").isin("sale_contract_created", "sale_settled") & contract.isNotNull()).select(
        contract.alias("contract_id"), "seq", "event_type", created.alias("receipt_id"))
    found = rows.groupBy("contract_id").agg(
        F.min_by("receipt_id", F.when(F.col("receipt_id").isNotNull(), F.col("seq"))).alias("receipt_id"),
        F.max(F.when(F.col("event_type") == "sale_settled", F.col("seq"))).alias("seq"))
    return found.where("receipt_id IS NOT NULL AND seq IS NOT NULL").select("receipt_id", "seq")


def _status_set_by(event_type: Column) -> Column:
    pairs = [F.lit(x) for pair in RECEIPT_TRANSITIONS.items() for x in pair]
    return F.try_element_at(F.create_map(*pairs), event_type)


def receipt_statuses(events: DataFrame, sales: DataFrame) -> DataFrame:
    """Status per receipt from its events and settled sales."""
    named = F.when(F.col("event_type").isin(*RECEIPT_FROM_OBJECT), merged_columns()["entity_id"]) \
        .when(F.col("event_type").isin(*RECEIPT_FROM_DETAILS), details_receipt(F.col("details_json")))
    moves = events.select(named.alias("receipt_id"), "seq", "event_type").where(F.col("receipt_id").isNotNull()).unionByName(
        sales.select("receipt_id", "seq", F.lit("sale_settled").alias("event_type")))
    target = _status_set_by(F.col("event_type"))
    last = moves.groupBy("receipt_id").agg(
        F.max(F.when(target.isNotNull(), F.struct("seq", target.alias("status")))).alias("last"),
        F.max(F.when(F.col("event_type") == DISPUTE_RESOLVED, F.col("seq"))).alias("resolved"))
    back = (F.col("last.status") == "disputed") & (F.col("resolved") > F.col("last.seq"))
    return last.select("receipt_id", F.when(back, "active").otherwise(F.col("last.status")).alias("status"))


def _start(df: DataFrame, folder: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Write the rows that each micro-batch changes to a folder of its own."""
    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        lambda rows, batch: rows.write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch}")))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def start_status_stream(spark: SparkSession, source: str, state_dir: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start both queries and return the one that writes statuses. With `available_now` the sales
    present are settled first; otherwise both queries run on side by side."""
    use_disk_state(spark)
    sales_dir = os.path.join(state_dir, "sales")
    spark.createDataFrame([], SALES).write.mode("overwrite").parquet(os.path.join(sales_dir, "batch=-1"))
    read = lambda: read_parquet_stream(spark, source, AUDIT_EVENTS, max_files_per_trigger)
    settling = _start(settled_sales(read()), sales_dir, os.path.join(checkpoint, "sales"), available_now)
    if available_now:
        settling.awaitTermination()
    sales = spark.readStream.schema(SALES).option("recursiveFileLookup", "true").parquet(sales_dir)
    return _start(receipt_statuses(read(), sales), os.path.join(state_dir, "status"), os.path.join(checkpoint, "status"), available_now)


def latest_status(spark: SparkSession, state_dir: str) -> DataFrame:
    """The last status written for every receipt."""
    changes = spark.read.schema(STATUSES).parquet(os.path.join(state_dir, "status"))
    return changes.groupBy("receipt_id").agg(F.max_by("status", "batch").alias("status"))
