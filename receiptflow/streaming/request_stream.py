"""Applying the command stream continuously to the ledger.

Each micro-batch of requests is applied, in seq order, by the command-log job against the
snapshots left by the previous micro-batch, so a command sees the effects of every earlier one,
and can name objects by the requests of earlier batches that made them. Tables that commands change
are kept in buckets under `<state>/<table>` (see `sources.buckets`), and a batch rewrites only the
buckets it touches; all others are read where they are. A batch's audit events are written under
`<state>/audit_events/batch=<id>` and its decisions under `<state>/decisions/batch=<id>`. A
redelivered request (already decided in an earlier batch) is skipped.

The first micro-batch reads the given ledger where it is, and writes every bucket. A batch replayed
after a restart reads the same previous version and rewrites its own, so the ledger ends up the
same. Callers must keep request seqs increasing across batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from receiptflow.plans.command_log import CHANGING_TABLES, apply_request_log
from receiptflow.schemas import LEDGER_TABLES, PAYMENTS, REQUESTS
from receiptflow.sources.buckets import BucketedTable
from receiptflow.sources.tables import conform
from receiptflow.streaming.common import read_parquet_stream


def ledger_state(spark: SparkSession, state_dir: str) -> dict[str, BucketedTable]:
    """The tables that commands change. Version n is the ledger after n micro-batches, from 1 on."""
    schemas = {**LEDGER_TABLES, "payments": PAYMENTS}
    return {name: BucketedTable(spark, os.path.join(state_dir, name), key, schemas[name]) for name, key in CHANGING_TABLES.items()}


def decided_before(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame:
    """What earlier batches decided: request_id, command and the id of what the request made."""
    dec = spark.read.parquet(os.path.join(state_dir, "decisions"))
    return dec.where(F.col("batch") < batch_id).select("request_id", "command", "created_id")


def apply_batch(spark: SparkSession, requests: DataFrame, batch_id: int, state_dir: str,
                initial: dict[str, DataFrame]) -> None:
    state = ledger_state(spark, state_dir)
    requests = conform(requests, REQUESTS)
    if batch_id == 0:
        result = apply_request_log(requests, initial)
        for name, table in state.items():
            table.create(result.tables[name], version=1)
    else:
        decided = decided_before(spark, state_dir, batch_id)
        fresh = requests.join(decided.select("request_id"), "request_id", "left_anti")
        result = apply_request_log(fresh, initial | {name: table.read(batch_id) for name, table in state.items()}, decided=decided)
        anyone = next(iter(state.values()))
        touched: dict[str, list[int]] = {name: [] for name in state}
        for name, bucket in result.touched.select("table", anyone.bucket_of("id")).distinct().collect():
            touched[name].append(bucket)
        after = result.tables_from({name: table.read(batch_id, touched[name]) for name, table in state.items()})
        for name, table in state.items():
            table.update(batch_id + 1, touched[name], after[name])
    for name, df in (("audit_events", result.events), ("decisions", result.decisions)):
        df.write.mode("overwrite").parquet(os.path.join(state_dir, name, f"batch={batch_id}"))


def start_request_stream(spark: SparkSession, source: str, initial: dict[str, DataFrame], state_dir: str,
                         checkpoint: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    requests = read_parquet_stream(spark, source, REQUESTS, max_files_per_trigger)
    writer = (requests.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: apply_batch(spark, df, batch_id, state_dir, initial)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_decisions(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(state_dir, "decisions")).drop("batch")
