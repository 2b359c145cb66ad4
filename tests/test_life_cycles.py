"""A log in which requests name their targets by the requests that make them equals a plain replay:
a Python loop over dictionaries that shares no code with the jobs. Cutting the log into
micro-batches changes nothing."""

import os
from collections import defaultdict
from decimal import Decimal

import duckdb
import pytest

from receiptflow import jobs
from receiptflow.plans import command_log
from receiptflow.schemas import LEDGER_TABLES
from receiptflow.sources.tables import Ledger
from receiptflow.streaming import request_stream

ROLES = {"assign_tank": ("owner", "platform", "admin"), "intake": ("custodian", "platform"), "issue": ("platform", "government"),
         "advance": ("platform", "owner"), "confirm_release": ("custodian", "platform"), "resolve": ("platform", "government")}
CHOICES = {"assign_tank": {"model": ("rental", "rent_to_own", "pay_per_liter")},
           "intake": {"product_type": ("raw_milk", "yogurt", "butter", "cheese", "ghee"), "antibiotic_test": ("pass", "fail", "not_tested"),
                      "quality_grade": ("A", "B", "C")},
           "sell": {"payment_terms": ("mobile_money_instant", "mobile_money_T+1", "cash_on_delivery")},
           "settle": {"method": ("orange_money", "moov_money", "wave", "bank_transfer")},
           "dispute": {"dispute_type": ("quality", "spoilage", "payment_delay", "grading", "custody")}}
LEAST = {"assign_tank": {"duration": 1}, "intake": {"quantity_liters": 1, "fat_pct": 0, "temp_breach_count": 0}, "sell": {"price_xof": 0},
         "advance": {"ltv": Decimal("0.10"), "fee_pct": 0, "tenor_days": 1, "advance_xof": 0}}
MOST = {"advance": {"ltv": Decimal("0.90"), "fee_pct": Decimal("0.15")}}


def table(data_dir, name):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rel = con.execute(f"SELECT * FROM read_parquet('{data_dir}/{name}.parquet') ORDER BY seq")
    names = [c[0] for c in rel.description]
    return [dict(zip(names, row)) for row in rel.fetchall()]


def first(rows, key):
    found = {}
    for row in rows:
        found.setdefault(row[key], dict(row))
    return found


class Replay:
    """The ledger as dictionaries. Objects made by the log are known by their request's id."""

    def __init__(self, data_dir):
        get = lambda name, key: first(table(data_dir, name), key)
        self.accounts = first([{**a, "username": (a["username"] or "").strip()} for a in table(data_dir, "accounts")], "username")
        self.entities, self.custodians = get("entities", "entity_id"), get("custodians", "custodian_id")
        self.tanks, self.lots, self.receipts = get("tanks", "tank_id"), get("dairy_lots", "lot_id"), get("dwr_receipts", "receipt_id")
        self.contracts, self.orders = get("sales_contracts", "contract_id"), get("release_orders", "release_order_id")
        self.disputes = get("disputes", "dispute_id")
        self.advances = defaultdict(list)
        for a in get("advances", "advance_id").values():
            if a["status"] == "active":
                self.advances[a["receipt_id"]].append(a["advance_id"])
        self.repaid = set()

    def decide(self, r):
        """None if the request is accepted, otherwise why it fails."""
        cmd, me = r["command"], self.accounts.get((r["username"] or "").strip())
        if me is None:
            return "unknown_user"
        if cmd in ROLES and me["role"] not in ROLES[cmd]:
            return "forbidden_role"
        bad = [f for f, ok in CHOICES.get(cmd, {}).items() if r[f] is not None and r[f] not in ok]
        bad += [f for f, low in LEAST.get(cmd, {}).items() if r[f] is not None and r[f] < low]
        bad += [f for f, top in MOST.get(cmd, {}).items() if r[f] is not None and r[f] > top]
        return "invalid_input" if bad else getattr(self, cmd)(r, me)

    def assign_tank(self, r, me):
        tank = self.tanks.get(r["tank_id"])
        if tank is None:
            return "unknown_target"
        if tank["status"] != "available":
            return "guard_failed"
        tank["status"] = "occupied"

    def intake(self, r, me):
        tank = self.tanks.get(r["tank_id"])
        if tank is None or r["custodian_id"] not in self.custodians or r["owner_entity_id"] not in self.entities:
            return "unknown_target"
        if me["role"] == "custodian" and me["entity_id"] != r["custodian_id"]:
            return "not_own"
        if tank["custodian_id"] != r["custodian_id"]:
            return "guard_failed"
        self.lots[r["request_id"]] = {**r, "status": "quarantined" if r["antibiotic_test"] == "fail" else "active"}

    def issue(self, r, me):
        lot = self.lots.get(r["lot_id"])
        if lot is None:
            return "unknown_target"
        if lot["status"] != "active":
            return "guard_failed"
        if lot["owner_entity_id"] not in self.entities or lot["custodian_id"] not in self.custodians:
            return "dangling_reference"
        self.receipts[r["request_id"]] = {**lot, "lot_id": r["lot_id"], "status": "active"}

    def advance(self, r, me):
        rec = self.receipts.get(r["receipt_id"])
        if rec is None:
            return "unknown_target"
        if me["role"] == "owner" and me["entity_id"] != rec["owner_entity_id"]:
            return "not_own"
        if rec["lot_id"] not in self.lots or rec["owner_entity_id"] not in self.entities:
            return "dangling_reference"
        if rec["status"] != "active":
            return "guard_failed"
        rec["status"] = "advance_active"
        self.advances[r["receipt_id"]].append(r["request_id"])

    def sell(self, r, me):
        rec = self.receipts.get(r["receipt_id"])
        if rec is None:
            return "unknown_target"
        if rec["status"] not in ("active", "advance_active"):
            return "guard_failed"
        rec["status"] = "pending_sale"
        self.contracts[r["request_id"]] = {"receipt_id": r["receipt_id"], "status": "pending_payment"}

    def _close(self, table, key, open_, closed, becomes):
        thing = table.get(key)
        if thing is None:
            return "unknown_target"
        if thing["status"] != open_:
            return "guard_failed"
        thing["status"] = closed
        rec = self.receipts.get(thing["receipt_id"], {})
        rec["status"] = becomes(rec.get("status"))

    def settle(self, r, me):
        reason = self._close(self.contracts, r["contract_id"], "pending_payment", "settled", lambda s: "sold")
        waiting = self.advances[self.contracts[r["contract_id"]]["receipt_id"]] if reason is None else []
        if waiting:
            self.repaid.add(waiting.pop(0))
        return reason

    def order_release(self, r, me):
        rec = self.receipts.get(r["receipt_id"])
        if rec is None:
            return "unknown_target"
        if rec["status"] != "sold":
            return "guard_failed"
        self.orders[r["request_id"]] = {"receipt_id": r["receipt_id"], "status": "pending"}

    def confirm_release(self, r, me):
        return self._close(self.orders, r["release_order_id"], "pending", "released", lambda s: "released")

    def dispute(self, r, me):
        rec = self.receipts.get(r["receipt_id"])
        if rec is None:
            return "unknown_target"
        rec["status"] = "disputed"
        self.disputes[r["request_id"]] = {"receipt_id": r["receipt_id"], "status": "open"}

    def resolve(self, r, me):
        return self._close(self.disputes, r["dispute_id"], "open", "resolved", lambda s: "active" if s == "disputed" else s)


def replayed(data_dir, log):
    ledger = Replay(data_dir)
    reasons = {k: ledger.decide(r) for k, r in first(table(data_dir, log), "request_id").items() if r["command"] != "scan"}
    return ledger, reasons


@pytest.mark.parametrize("folder, log", [("sf0.01", "flow_requests"), ("odd", "flow_requests"), ("sf0.001", "requests")])
def test_log_equals_a_plain_replay(spark, tmp_path, folder, log):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    ledger, want = replayed(data_dir, log)
    rows = {r.request_id: r for r in jobs.apply_request_log(spark, data_dir, str(tmp_path), log).collect()}
    assert {k: rows[k].reason for k in want} == want
    assert {k for k, r in rows.items() if r.command != "scan"} == set(want)
    made = {r.created_id: k for k, r in rows.items() if r.created_id}

    def statuses(name, key):
        read = spark.read.parquet(os.path.join(tmp_path, name)).orderBy("seq").select(key, "status").collect()
        return {made.get(k, k): v["status"] for k, v in first([r.asDict() for r in read], key).items()}

    for name, key, kept in (("dwr_receipts", "receipt_id", ledger.receipts), ("sales_contracts", "contract_id", ledger.contracts),
                            ("release_orders", "release_order_id", ledger.orders), ("disputes", "dispute_id", ledger.disputes),
                            ("tanks", "tank_id", ledger.tanks), ("dairy_lots", "lot_id", ledger.lots)):
        assert statuses(name, key) == {k: v["status"] for k, v in kept.items()}, name
    before = first(table(data_dir, "advances"), "advance_id")
    now = {k for k, v in statuses("advances", "advance_id").items() if v == "repaid" and before.get(k, {}).get("status") != "repaid"}
    assert now == ledger.repaid
    accepted = [rows[k] for k, reason in want.items() if reason is None]
    assert spark.read.parquet(os.path.join(tmp_path, "audit_events_new")).count() == len(accepted) + len(now)
    if log == "flow_requests":
        assert {"settle", "confirm_release", "resolve"} <= {r.command for r in accepted}


def test_cutting_the_log_changes_nothing(spark, small_dir, tmp_path):
    t = Ledger(spark, small_dir)
    ledger = {name: t.table(name) for name in LEDGER_TABLES if name != "requests"}
    whole = command_log.apply_request_log(t.flow_requests, ledger)
    seqs = sorted(r.seq for r in t.flow_requests.collect())
    cuts = [seqs[len(seqs) // 4], seqs[-5], seqs[-1]]
    state = str(tmp_path)
    for batch, (low, high) in enumerate(zip([0, *cuts], cuts)):
        request_stream.apply_batch(spark, t.flow_requests.where(f"seq > {low} AND seq <= {high}"), batch, state, ledger)
    assert sorted(map(tuple, request_stream.stream_decisions(spark, state).collect())) == sorted(map(tuple, whole.decisions.collect()))
    for name, table in request_stream.ledger_state(spark, state).items():
        now, want = table.read(3), whole.tables[name]
        assert now.count() == want.count() and now.exceptAll(want).isEmpty(), name
        rewritten = sum(version == 3 for version in table.held(3).values())
        assert rewritten <= 4, name  # the last part has four requests
