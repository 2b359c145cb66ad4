"""Streams equal their batch jobs whatever the batch boundaries, arrival order, copies and restarts.

The input table is shuffled and split into files that arrive one per micro-batch; half of the
files are processed, the query stops, and a new query resumes from the same checkpoint after the
rest have arrived."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from receiptflow import jobs
from receiptflow.operators import audit, registry
from receiptflow.sources.tables import read_table
from receiptflow.streaming import audit_stream, scan_stream, status_stream

N_FILES = 6


def _split(df, folder, first, last):
    # Rows, not events, are spread over the files, so copies of one event can arrive in different
    # micro-batches. The row number is stable for a given input file, so both halves agree.
    rows = df.withColumn("__row", F.monotonically_increasing_id())
    parts = rows.withColumn("__part", (F.abs(F.xxhash64("__row", F.lit(7))) % N_FILES).cast("int")).drop("__row")
    for k in range(first, last):
        parts.where(F.col("__part") == k).drop("__part").coalesce(1).write.mode("append").parquet(folder)


def _run_in_two_sessions(start, table, folder):
    _split(table, folder, 0, N_FILES // 2)
    q = start()
    q.awaitTermination()
    _split(table, folder, N_FILES // 2, N_FILES)
    q = start()
    q.awaitTermination()
    return q


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="run-stream-")


def test_audit_stream_equals_batch(spark, odd_dir, run_dir):
    events = read_table(spark, odd_dir, "audit_events")
    src, sink, ck = (os.path.join(run_dir, x) for x in ("src", "sink", "ck"))
    _run_in_two_sessions(lambda: audit_stream.start_audit_log_stream(spark, src, sink, ck, max_files_per_trigger=1),
                         events, src)
    _same(spark.read.parquet(sink), audit.normalize_audit_log(events))


def test_status_stream_equals_replay(spark, odd_dir, run_dir):
    events = read_table(spark, odd_dir, "audit_events")
    src, state, ck = (os.path.join(run_dir, x) for x in ("src", "state", "ck"))
    q = _run_in_two_sessions(lambda: status_stream.start_status_stream(spark, src, state, ck, max_files_per_trigger=1),
                             events, src)
    assert q.lastProgress["batchId"] >= N_FILES - 1
    _same(status_stream.latest_status(spark, state), audit.replay_receipt_status(events))


def test_a_small_batch_writes_only_what_it_changes(spark, odd_dir, run_dir):
    events = read_table(spark, odd_dir, "audit_events")
    src, state, ck = (os.path.join(run_dir, x) for x in ("src", "state", "ck"))
    start = lambda: status_stream.start_status_stream(spark, src, state, ck)
    late = events.where("event_type = 'sale_contract_created' AND details_json LIKE '%DWR-%'").limit(1).collect()
    contract = late[0].entity_id or late[0].object_id
    named = F.coalesce("entity_id", "object_id") == contract
    events.where(~F.coalesce(named & (F.col("event_type") != "sale_settled"), F.lit(False))).write.parquet(src)
    start().awaitTermination()
    events.where(named).write.mode("append").parquet(src)
    q = start()
    q.awaitTermination()
    changed = spark.read.parquet(os.path.join(state, "status", f"batch={q.lastProgress['batchId']}"))
    assert changed.count() <= 1 < status_stream.latest_status(spark, state).count()
    _same(status_stream.latest_status(spark, state), audit.replay_receipt_status(events))


def test_registry_follows_changed_receipts(spark, odd_dir, run_dir):
    t = {n: read_table(spark, odd_dir, n) for n in ("dwr_receipts", "advances", "disputes")}
    flags = scan_stream.create_registry(spark, run_dir, *t.values())
    some = t["dwr_receipts"].select("receipt_id").distinct().limit(2)
    ids = [r.receipt_id for r in some.collect()]
    t["disputes"] = t["disputes"].where(F.col("receipt_id").isin(ids)).withColumn("status", F.lit("open")).unionByName(
        t["disputes"].where(~F.col("receipt_id").isin(ids)))
    t["dwr_receipts"] = t["dwr_receipts"].withColumn("expiry_ts", F.when(F.col("receipt_id").isin(ids), F.lit(None)).otherwise(F.col("expiry_ts")))
    scan_stream.refresh_registry(flags, spark.createDataFrame([(i,) for i in ids], "receipt_id string"), *t.values())
    assert flags.latest() == 1 and sum(v == 1 for v in flags.held(1).values()) <= 2
    _same(flags.read(1), registry.registry_flags(*t.values()))


def test_stream_jobs_on_sample(spark, medium_dir):
    _same(jobs.stream_receipt_status(spark, medium_dir), jobs.replay_receipt_status(spark, medium_dir))


def test_command_stream_decides_each_request_once(spark, small_dir, run_dir):
    from receiptflow.schemas import LEDGER_TABLES
    from receiptflow.streaming import request_stream
    requests = read_table(spark, small_dir, "requests")
    initial = {name: read_table(spark, small_dir, name) for name in LEDGER_TABLES if name != "requests"}
    src, state, ck = (os.path.join(run_dir, x) for x in ("src", "state", "ck"))
    q = _run_in_two_sessions(lambda: request_stream.start_request_stream(spark, src, initial, state, ck,
                                                                         max_files_per_trigger=2), requests, src)
    assert q.lastProgress["batchId"] >= 2
    got = request_stream.stream_decisions(spark, state)
    assert got.count() == requests.select("request_id").distinct().count()
    assert got.select("request_id").distinct().count() == got.count()
    latest = request_stream.ledger_state(spark, state)["dwr_receipts"].read(q.lastProgress["batchId"] + 1)
    assert latest.count() >= read_table(spark, small_dir, "dwr_receipts").count()
