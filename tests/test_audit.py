"""Audit log jobs: canonical layout, event ids, the page's ordering and the status fold."""

from pyspark.sql import Row, functions as F

from receiptflow import jobs
from receiptflow.operators import audit
from receiptflow.schemas import AUDIT_EVENTS

from tests.conftest import duck_rows, normalized


def test_canonical_log_matches_sql_apart_from_ids(spark, odd_dir):
    got = jobs.normalize_audit_log(spark, odd_dir)
    assert normalized(got.drop("event_id").collect()) == normalized(
        duck_rows(audit.NORMALIZE_AUDIT_LOG_EXCEPT_ID_SQL, odd_dir))


def test_event_ids_kept_or_digested(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/audit_events.parquet")
    got = jobs.normalize_audit_log(spark, odd_dir)
    assert got.count() == raw.select("seq").distinct().count()
    assert got.select("event_id").distinct().count() == got.count()
    assert got.where(F.col("event_id").isNull()).count() == 0
    kept = raw.where(F.col("event_id").isNotNull()).select("seq", "event_id").distinct()
    assert kept.join(got, ["seq", "event_id"], "left_anti").count() == 0
    again = jobs.normalize_audit_log(spark, odd_dir)
    assert got.join(again, ["seq", "event_id"], "left_anti").count() == 0


def _event(seq, event_type, entity_id=None, details="{}", object_id=None, ts=None):
    return Row(event_id=None, timestamp=ts, actor="u", event_type=event_type, entity_type=None, entity_id=entity_id,
               details_json=details, event_ts=None, username=None, object_type=None, object_id=object_id, seq=seq)


def test_status_fold_follows_seq_not_arrival(spark):
    rows = [
        _event(5, "dispute_resolved", "D1", '{"receipt_id": "R1"}'),
        _event(1, "receipt_issued", "R1"),
        _event(4, "dispute_filed", "D1", '{"receipt_id": "R1"}'),
        _event(2, "sale_contract_created", "SC1", '{"receipt_id": "R1", "price": 1}'),
        # a released receipt stays released through a dispute resolution
        _event(10, "receipt_issued", None, object_id="R2"),
        _event(11, "released", "R2"),
        _event(12, "dispute_filed", "D2", '{"receipt_id": "R2"}'),
        _event(13, "sale_settled", "SC2", '{"payment_id": "P"}'),
        _event(9, "sale_contract_created", "SC2", '{"receipt_id": "R2"}'),
        _event(14, "dispute_resolved", "D2", '{"receipt_id": "R2"}'),
        # a number may be written np.float64(N); details that are otherwise no JSON are ignored
        _event(20, "receipt_issued", "R3"),
        _event(21, "advance_created", "A3", '{"receipt_id": "R3", "fee": np.float64(1.0)}'),
        _event(22, "dispute_filed", "D3", "{'receipt_id': 'R3'}"),
        # only a resolution: the receipt is named but has no status
        _event(30, "dispute_resolved", "D4", '{"receipt_id": "R4"}'),
        _event(30, "dispute_resolved", "D4", '{"receipt_id": "R4"}'),
    ]
    df = spark.createDataFrame(rows, AUDIT_EVENTS)
    got = {r.receipt_id: r.status for r in audit.replay_receipt_status(df).collect()}
    assert got == {"R1": "active", "R2": "sold", "R3": "advance_active", "R4": None}


def test_audit_page_orders_newest_first_with_unreadable_last(spark):
    rows = [
        _event(1, "x", "A", ts="2024-01-01T00:00:00Z"),
        _event(2, "x", "B", ts="not-a-date"),
        _event(3, "x", "C", ts="2024-01-02T00:00:00+00:00Z"),
        _event(4, "x", "D", ts="2024-01-02T00:00:00.000000"),
    ]
    df = spark.createDataFrame(rows, AUDIT_EVENTS)
    got = [(r.pos, r.seq) for r in audit.audit_log_view(df, limit=3).collect()]
    assert got == [(1, 3), (2, 4), (3, 1)]


def test_search_never_matches_nulls(spark):
    rows = [_event(1, "x", None, details="{}"), _event(2, "x", "nan-1", details="{}")]
    df = spark.createDataFrame(rows, AUDIT_EVENTS)
    assert [r.seq for r in audit.audit_search(df, " nan ").collect()] == [2]
    assert audit.audit_search(df, "   ").count() == 2
