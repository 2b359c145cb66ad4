"""Within one log, later requests can address the lots, receipts and disputes that earlier
requests created; earlier requests cannot. All rows are made up for the test."""

import datetime as dt
import hashlib
import os
from decimal import Decimal

from pyspark.sql import Row

from receiptflow.operators.registry import current_receipts
from receiptflow.plans import command_log
from receiptflow.schemas import LEDGER_TABLES
from receiptflow.streaming import request_stream

T0 = dt.datetime(2025, 3, 1, 8, 0, 0)


def _id(prefix, request_id, ts=T0):
    digest = hashlib.sha256(f"{prefix}|{request_id}".encode()).hexdigest()[:32].upper()
    return f"{prefix}-{ts:%Y%m%d}-{digest}"


def _table(spark, name, rows):
    schema = LEDGER_TABLES[name]
    return spark.createDataFrame([Row(**{f: r.get(f) for f in schema.fieldNames()}) for r in rows], schema)


def _req(seq, username, command, **fields):
    return dict(request_id=f"R{seq}", seq=seq, ts=T0 + dt.timedelta(minutes=seq), username=username, command=command,
                **fields)


def test_objects_created_earlier_in_the_log(spark):
    lot = _id("LOT", "R10", T0 + dt.timedelta(minutes=10))
    receipt = _id("DWR", "R11", T0 + dt.timedelta(minutes=11))
    dispute = _id("DSP", "R13", T0 + dt.timedelta(minutes=13))
    requests = [
        _req(9, "ops", "issue", lot_id=lot),
        _req(10, "keeper", "intake", custodian_id="C-1", tank_id="T-1", owner_entity_id="E-OWN",
             product_type="cheese", quantity_liters=Decimal("100")),
        _req(11, "ops", "issue", lot_id=lot),
        _req(12, "owner", "advance", receipt_id=receipt),
        _req(13, "owner", "dispute", receipt_id=receipt, dispute_type="quality"),
        _req(14, "owner", "scan", scan_text=receipt),
        _req(15, "ops", "resolve", dispute_id=dispute, resolution="checked"),
        _req(16, "owner", "scan", scan_text=f"  {receipt}\t"),
        _req(17, "owner", "sell", receipt_id=receipt, buyer_entity_id="E-OWN"),
    ]
    t = {
        "entities": _table(spark, "entities", [dict(entity_id="E-OWN", entity_type="coop", name="Owners", seq=1),
                                               dict(entity_id="E-PLAT-001", entity_type="platform", name="P", seq=2)]),
        "custodians": _table(spark, "custodians", [dict(custodian_id="C-1", custodian_type="mcc", name="C", seq=1)]),
        "tanks": _table(spark, "tanks", [dict(tank_id="T-1", custodian_id="C-1", status="occupied", seq=1)]),
        "accounts": _table(spark, "accounts", [dict(username="owner", role="owner", entity_id="E-OWN", seq=1),
                                               dict(username="keeper", role="custodian", entity_id="C-1", seq=2),
                                               dict(username="ops", role="platform", entity_id="E-PLAT-001", seq=3)]),
        "requests": _table(spark, "requests", requests),
    }
    for name in ("dairy_lots", "dwr_receipts", "advances", "sales_contracts", "release_orders", "disputes",
                 "audit_events"):
        t[name] = spark.createDataFrame([], LEDGER_TABLES[name])
    result = command_log.apply_request_log(t["requests"], t)
    got = {r.request_id: r for r in result.decisions.collect()}
    assert (got["R9"].accepted, got["R9"].reason) == (False, "unknown_target")
    assert got["R10"].accepted and got["R10"].created_id == lot
    assert got["R11"].accepted and got["R11"].created_id == receipt
    assert got["R12"].accepted and got["R12"].status_before == "active" and got["R12"].status_after == "advance_active"
    assert got["R13"].accepted and got["R13"].status_after == "disputed"
    assert got["R14"].verdict == "WARNING"
    assert got["R15"].accepted and got["R15"].status_after == "active"
    assert got["R16"].verdict == "VERIFIED"
    assert got["R17"].accepted and got["R17"].status_before == "active"
    final = {r.receipt_id: r.status for r in current_receipts(result.tables["dwr_receipts"]).collect()}
    assert final == {receipt: "pending_sale"}
    assert result.tables["disputes"].where("status = 'resolved'").count() == 1


def _ledger_with_receipts(spark, n):
    t = {name: spark.createDataFrame([], schema) for name, schema in LEDGER_TABLES.items()}
    t["accounts"] = _table(spark, "accounts", [dict(username="owner", role="owner", entity_id="E-OWN", seq=1)])
    t["dwr_receipts"] = _table(spark, "dwr_receipts", [
        dict(receipt_id=f"DWR-{i}", lot_id=f"LOT-{i}", owner_entity_id="E-OWN", custodian_id="C-1", status="active", seq=i)
        for i in range(n)])
    return t


def test_lookups_take_only_receipts_that_the_log_names(spark, monkeypatch):
    t = _ledger_with_receipts(spark, 50)
    requests = _table(spark, "requests", [_req(100, "owner", "sell", receipt_id="DWR-7", buyer_entity_id="E-OWN"),
                                          _req(101, "owner", "scan", scan_text="DWR-9"), _req(102, "owner", "scan", scan_text="DWR-99")])
    looked_up = []
    check = command_log.wf.checked_sales
    monkeypatch.setattr(command_log.wf, "checked_sales", lambda r, receipts, *args, **kw: looked_up.append(
        sorted(x.receipt_id for x in receipts.collect())) or check(r, receipts, *args, **kw))
    got = {r.request_id: r for r in command_log.apply_request_log(requests, t).decisions.collect()}
    assert looked_up == [["DWR-7", "DWR-9"]]
    assert got["R100"].accepted and (got["R101"].verdict, got["R102"].verdict) == ("VERIFIED", "NOT_FOUND")


def test_first_batch_reads_the_ledger_where_it_is(spark, tmp_path):
    t = _ledger_with_receipts(spark, 5)
    requests = _table(spark, "requests", [_req(100, "owner", "sell", receipt_id="DWR-3", buyer_entity_id="E-OWN")])
    request_stream.apply_batch(spark, requests, 0, str(tmp_path), t)
    assert not os.path.exists(tmp_path / "dwr_receipts" / "v=0")
    after = request_stream.ledger_state(spark, str(tmp_path))["dwr_receipts"].read(1).collect()
    assert {r.receipt_id: r.status for r in after} == {f"DWR-{i}": "pending_sale" if i == 3 else "active" for i in range(5)}
