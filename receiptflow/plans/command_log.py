"""Running the whole command log against the ledger, in seq order, as one Spark job.

Every command sees the effects of the commands before it. The job works in four steps:

1. Requests may name an object by the request that makes it. Such references become the object's
   own id, which is known beforehand.
2. Checks that do not depend on the order of the log (user, role, inputs, whether the target can
   exist) are joins. Objects that the log may make take part in them; a lookup only finds what is
   older than the request.
3. What depends on the order is the life of each receipt, which `life_cycles` replays.
4. The new rows, changes and audit events follow from the written decisions.

Only tables that commands can change get a new snapshot, and new audit events are a table of their
own. The outcome is the same if the log is cut into parts that are applied one after another.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, cached_property, reduce

from pyspark.sql import Column, DataFrame, functions as F

from receiptflow.constants import PLATFORM_ENTITY_ID
from receiptflow.functions.ids import business_id
from receiptflow.functions.scans import scan_receipt_id
from receiptflow.operators import workflows as wf
from receiptflow.operators.access import requests_of
from receiptflow.operators.dedupe import first_per_key, join_reduced
from receiptflow.operators.ledger import append_rows, update_by_key
from receiptflow.operators.registry import NO_ID, NOT_FOUND, current_receipts, expired_at, scans_of, verdict
from receiptflow.plans.life_cycles import replay, steps_of
from receiptflow.schemas import PAYMENTS
from receiptflow.sources.tables import materialize

#: For each command that names an object the log can make: the field, the making command and the id's prefix.
REFERENCES = {
    "issue": ("lot_id", "intake", "LOT"),
    **dict.fromkeys(("advance", "sell", "order_release", "dispute"), ("receipt_id", "issue", "DWR")),
    "settle": ("contract_id", "sell", "SC"),
    "confirm_release": ("release_order_id", "order_release", "RO"),
    "resolve": ("dispute_id", "dispute", "DSP"),
}
KNOWN_COMMANDS = ("scan", "assign_tank", "intake", *REFERENCES)
#: Tables that the log can change, with their keys; `payments` starts empty if there is none.
CHANGING_TABLES = {"tanks": "tank_id", "dairy_lots": "lot_id", "dwr_receipts": "receipt_id", "advances": "advance_id",
                   "sales_contracts": "contract_id", "payments": "payment_id", "release_orders": "release_order_id",
                   "disputes": "dispute_id"}


class LogResult:
    """Decisions of the log, plus new snapshots of the tables it changes and its audit events, both
    planned on first use. `touched` has the (table, id) of every row that is new or changed."""

    def __init__(self, decisions: DataFrame, touched: DataFrame, build_effects: Callable):
        self.decisions, self.touched, self._build = decisions, touched, build_effects

    @cached_property
    def _effects(self) -> tuple[dict[str, DataFrame], DataFrame]:
        return self._build({})

    @property
    def tables(self) -> dict[str, DataFrame]:
        return self._effects[0]

    @property
    def events(self) -> DataFrame:
        return self._effects[1]

    def tables_from(self, parts: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """New snapshots of parts of the tables that hold all touched rows."""
        return self._build(parts)[0]


def resolve_references(requests: DataFrame, decided: DataFrame | None = None) -> DataFrame:
    """Requests that name the making request of their target get the target's own id instead.

    Makers are looked up in `requests` and in `decided`, the decisions of earlier parts of the log.
    A reference to a request of another kind, or to one that made nothing, stays as it is and will
    lead nowhere."""
    fields = sorted({field for field, _, _ in REFERENCES.values()})
    named, wanted = F.lit(None).cast("string"), F.lit(None).cast("string")
    for command, (field, maker, _) in REFERENCES.items():
        named = F.when(F.col("command") == command, F.col(field)).otherwise(named)
        wanted = F.when(F.col("command") == command, F.lit(maker)).otherwise(wanted)
    made = F.lit(None).cast("string")
    for _, maker, prefix in REFERENCES.values():
        made = F.when(F.col("command") == maker, business_id(prefix, F.col("request_id"), F.col("ts"))).otherwise(made)
    makers = requests_of(requests, None).select("request_id", F.col("command").alias("__maker"), made.alias("__made"))
    if decided is not None:
        makers = makers.unionByName(decided.select("request_id", F.col("command").alias("__maker"), F.col("created_id").alias("__made")))
    makers = makers.where(F.col("__made").isNotNull())
    df = join_reduced(requests.withColumn("__named", named).withColumn("__wanted", wanted), "__named", makers, "request_id")
    fits = F.col("__maker") == F.col("__wanted")
    swapped = {f: F.when(fits & F.col("command").isin(*[c for c, r in REFERENCES.items() if r[0] == f]), F.col("__made"))
               .otherwise(F.col(f)).alias(f) for f in fields}
    return df.select(*[swapped.get(c, F.col(c)) for c in requests.columns])


def materialize_together(parts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize several intermediate results in one job (their branches run in parallel) by
    stacking them into one table tagged with their name, then split them again."""
    tagged = [df.withColumn("__part", F.lit(name)) for name, df in parts.items()]
    stored = materialize(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged), "command-log")
    return {name: stored.where(F.col("__part") == name).select(*df.columns) for name, df in parts.items()}


def named_rows(table: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows of a table whose key is among `ids` (one column). Lookups of the log then move only
    the part of the ledger that it names, however large the rest is."""
    wanted = ids.toDF("__named").where(F.col("__named").isNotNull()).distinct()
    return table.join(wanted, F.col(key) == F.col("__named"), "left_semi")


def _in_order(df: DataFrame) -> DataFrame:
    """Decisions of a batch in which the first request for a target wins, in the terms of a log:
    later ones find the target no longer free."""
    return df.withColumn("reason", F.when(F.col("reason") == "duplicate_target", "guard_failed").otherwise(F.col("reason")))


def apply_request_log(requests: DataFrame, t: dict[str, DataFrame], payee: str = PLATFORM_ENTITY_ID,
                      decided: DataFrame | None = None) -> LogResult:
    """Apply every request of the log in seq order; `t` holds the ledger snapshots, and `decided`
    the decisions of earlier parts of the log, if any.

    `decisions` has one row per distinct request: request_id, seq, command, target_id (the object
    the command names), receipt_id (the receipt it moves or verifies), accepted, reason (the first
    failing check; 'guard_failed' when the target's or receipt's status at that moment forbids it,
    'unknown_command' for other commands), created_id (the id of the record it created),
    status_before and status_after (the receipt's status around the request) and verdict (for
    scans: NO_ID, NOT_FOUND, VERIFIED or WARNING at the scan's time, seeing earlier disputes).
    `tables` holds the snapshots after the log and `events` its audit events."""
    acc, ok = t["accounts"], F.col("accepted")
    requests = materialize(resolve_references(requests, decided), "command-log")

    first = materialize_together({"assign_tank": wf.checked_tank_assignments(requests, t["tanks"], acc),
                                  "intake": wf.checked_intakes(requests, t["tanks"], t["custodians"], t["entities"], acc)})
    new_lots, intake_events = wf.intake_effects(first["intake"].where(ok))
    lots = append_rows(t["dairy_lots"], new_lots)
    issued = requests.where("command = 'issue'").select("lot_id")
    issue = materialize(wf.checked_issues(
        requests, named_rows(lots.select("lot_id", "owner_entity_id", "custodian_id", "expiry_ts", "status", "seq"), "lot_id", issued),
        t["entities"], t["custodians"], named_rows(t["dwr_receipts"].select("lot_id").distinct(), "lot_id", issued), acc), "command-log")
    new_receipts, issue_events = wf.issue_effects(issue.where(ok))
    receipts = append_rows(t["dwr_receipts"], new_receipts)

    scans = scans_of(requests).select("request_id", "seq", "ts", scan_receipt_id("scan_text").alias("receipt_id"))
    known = materialize(named_rows(current_receipts(receipts.select(
        "receipt_id", "lot_id", "owner_entity_id", "custodian_id", "status", "expiry_ts", "seq")), "receipt_id",
        requests.select("receipt_id").unionByName(scans.select("receipt_id"))), "command-log")
    pledged = named_rows(lots.select("lot_id", "quantity_liters", "product_type").distinct(), "lot_id", known.select("lot_id"))
    second = materialize_together({
        "advance": wf.with_advance_terms(wf.checked_advances(requests, known, pledged, t["entities"], acc, check_status=False)),
        "sell": wf.checked_sales(requests, known, acc, check_status=False),
        "order_release": wf.checked_release_orders(requests, known, acc, check_status=False).withColumn(
            "release_order_id", wf.when_accepted(business_id("RO", F.col("request_id"), F.col("ts")))),
        "dispute": wf.checked_disputes(requests, known, acc),
        "scan": join_reduced(
            scans, "receipt_id", current_receipts(known.select("receipt_id", "expiry_ts", "seq")).select(
                "receipt_id", "expiry_ts", F.col("seq").alias("born_seq"))).withColumn("accepted", F.lit(True)),
    })
    contracts = append_rows(t["sales_contracts"], wf.sale_effects(second["sell"].where(ok))[0])
    orders = append_rows(t["release_orders"], wf.release_order_effects(
        second["order_release"].where(ok).withColumn("custodian_id", F.col("rec_custodian_id")))[0])
    disputes = append_rows(t["disputes"], wf.dispute_effects(second["dispute"].where(ok))[0])
    closing = named_rows(receipts.select("receipt_id", "status", "seq"), "receipt_id", orders.select("receipt_id").unionByName(
        disputes.select("receipt_id")))
    third = materialize_together({
        "settle": wf.checked_settlements(requests, contracts, acc, check_status=False),
        "confirm_release": wf.checked_confirmations(requests, orders, closing, acc, check_status=False),
        "resolve": wf.checked_resolutions(requests, disputes, closing, acc, check_status=False),
    })
    checked = {**first, "issue": issue, **second, **third}

    found = F.col("born_seq") < F.col("seq")
    steps = reduce(DataFrame.unionByName, [
        steps_of(checked["advance"].where(ok), "advance", "receipt_id", "advance_id"),
        steps_of(checked["sell"].where(ok), "sell", "receipt_id", "contract_id"),
        steps_of(checked["order_release"].where(ok), "order_release", "receipt_id", "release_order_id"),
        steps_of(checked["dispute"].where(ok), "dispute", "receipt_id", "dispute_id"),
        steps_of(checked["scan"].where(found), "scan", "receipt_id", "request_id"),
        steps_of(checked["settle"].where(ok), "settle", "con_receipt_id", "contract_id", F.col("con_status").eqNullSafe("pending_payment")),
        steps_of(checked["confirm_release"].where(ok), "confirm_release", "ord_receipt_id", "release_order_id",
                 F.col("ord_status").eqNullSafe("pending")),
        steps_of(checked["resolve"].where(ok), "resolve", "dsp_receipt_id", "dispute_id", F.col("dsp_status").eqNullSafe("open")),
    ])
    active = wf.active_advances(t["advances"])
    open_disputes = first_per_key(t["disputes"].select("dispute_id", "receipt_id", "status", "seq"), "dispute_id").where("status = 'open'")
    state = reduce(DataFrame.unionByName, [
        steps_of(current_receipts(receipts.select("receipt_id", "status", "seq")), "status", "receipt_id", "status"),
        steps_of(active, "queued", "receipt_id", "advance_id"),
        steps_of(open_disputes, "disputed", "receipt_id", "dispute_id"),
    ])
    touched = steps.select("life").distinct()
    fates = materialize(replay(steps.unionByName(state.join(touched, "life", "left_semi"))), "command-log")
    fate = fates.where(F.col("request_id").isNotNull()).select(
        "request_id", F.col("reason").alias("__reason"), "status_before", "status_after", "repaid_advance_id", "advance_active", "open_dispute")

    def decide(kind: str) -> DataFrame:
        d = checked[kind].join(fate, "request_id", "left")
        reason = F.coalesce(F.col("reason"), F.col("__reason")) if "reason" in d.columns else F.col("__reason")
        return _in_order(d.withColumn("reason", reason)).withColumn("accepted", F.col("reason").isNull()).drop("__reason")

    done = {kind: decide(kind) for kind in checked}

    new_advances, advance_events = wf.advance_effects(done["advance"].where(ok))

    @cache
    def payments_made() -> DataFrame:
        repaid = first_per_key(append_rows(t["advances"], new_advances).select("advance_id", "advance_xof", "fee_xof", "seq"), "advance_id") \
            .drop("seq").withColumnRenamed("advance_id", "repaid_advance_id")
        settled = done["settle"].where(ok).withColumn("receipt_id", F.col("con_receipt_id"))
        return materialize(wf.with_proceeds(settled.join(repaid, "repaid_advance_id", "left")), "command-log")

    def build_effects(parts: dict[str, DataFrame]):
        was, paid = {**t, **parts}, payments_made()
        new_contracts, sale_events = wf.sale_effects(done["sell"].where(ok))
        new_orders, order_events = wf.release_order_effects(
            done["order_release"].where(ok).withColumn("custodian_id", F.col("rec_custodian_id")))
        new_disputes, dispute_events = wf.dispute_effects(done["dispute"].where(ok))
        advances = append_rows(was["advances"], new_advances)
        changed, settle_events = wf.settlement_effects(paid, append_rows(was["sales_contracts"], new_contracts), advances, payee)
        released, confirm_events = wf.confirmation_effects(done["confirm_release"].where(ok).withColumn(
            "receipt_id", F.col("ord_receipt_id")), append_rows(was["release_orders"], new_orders))
        resolved, resolve_events = wf.resolution_effects(done["resolve"].where(ok).withColumn(
            "receipt_id", F.col("dsp_receipt_id")), append_rows(was["disputes"], new_disputes))
        tanks, tank_events = wf.tank_effects(done["assign_tank"].where(ok), was["tanks"])
        statuses = fates.where("kind = 'end'").select(F.col("life").alias("receipt_id"), F.col("status_after").alias("status"))
        before = was["payments"] if "payments" in was else lots.sparkSession.createDataFrame([], PAYMENTS)
        tables = {
            "tanks": tanks, "dairy_lots": append_rows(was["dairy_lots"], new_lots),
            "dwr_receipts": update_by_key(append_rows(was["dwr_receipts"], new_receipts), statuses, "receipt_id"),
            "advances": changed["advances"], "sales_contracts": changed["sales_contracts"],
            "payments": append_rows(before, changed["payments"]), "release_orders": released, "disputes": resolved,
        }
        return tables, reduce(DataFrame.unionByName, [
            tank_events, intake_events, issue_events, advance_events, sale_events, settle_events, order_events, confirm_events,
            dispute_events, resolve_events])

    scanned = (F.when(F.col("receipt_id").isNull(), NO_ID).when(~F.coalesce(found, F.lit(False)), NOT_FOUND)
               .otherwise(verdict(expired_at(F.col("expiry_ts"), F.col("ts")), F.coalesce("open_dispute", F.lit(False)))))
    none = F.lit(None).cast("string")

    def decision(kind: str, target: str, created: str | Column | None = None, receipt: str | None = None, seen: Column = none) -> DataFrame:
        made = none if created is None else F.col(created) if isinstance(created, str) else created
        return done[kind].select(
            "request_id", "seq", F.lit(kind).alias("command"), F.col(target).alias("target_id"),
            (none if receipt is None else F.col(receipt)).alias("receipt_id"), "accepted", "reason",
            F.when(ok, made).alias("created_id"), "status_before", "status_after", seen.alias("verdict"))

    unknown = requests_of(requests, None).where(~F.coalesce(F.col("command").isin(*KNOWN_COMMANDS), F.lit(False)))
    decisions = reduce(DataFrame.unionByName, [
        decision("assign_tank", "tank_id"),
        decision("intake", "request_id", "lot_id"),
        decision("issue", "lot_id", "receipt_id", "receipt_id"),
        decision("advance", "receipt_id", "advance_id", "receipt_id"),
        decision("sell", "receipt_id", "contract_id", "receipt_id"),
        decision("settle", "contract_id", business_id("PAY", F.col("request_id"), F.col("ts")), "con_receipt_id"),
        decision("order_release", "receipt_id", "release_order_id", "receipt_id"),
        decision("confirm_release", "release_order_id", None, "ord_receipt_id"),
        decision("dispute", "receipt_id", "dispute_id", "receipt_id"),
        decision("resolve", "dispute_id", None, "dsp_receipt_id"),
        decision("scan", "receipt_id", None, "receipt_id", scanned),
        unknown.select("request_id", "seq", "command", none.alias("target_id"), none.alias("receipt_id"), F.lit(False).alias("accepted"),
                       F.lit("unknown_command").alias("reason"), *[none.alias(c) for c in ("created_id", "status_before", "status_after", "verdict")]),
    ])

    def named(table: str, kind: str, column: str) -> DataFrame:
        return done[kind].where(ok).select(F.lit(table).alias("table"), F.col(column).alias("id"))

    moved = fates.where("request_id IS NOT NULL AND reason IS NULL AND kind <> 'scan'")
    touched = reduce(DataFrame.unionByName, [
        named("tanks", "assign_tank", "tank_id"), named("dairy_lots", "intake", "lot_id"), named("dwr_receipts", "issue", "receipt_id"),
        moved.select(F.lit("dwr_receipts").alias("table"), F.col("life").alias("id")), named("advances", "advance", "advance_id"),
        moved.where("repaid_advance_id IS NOT NULL").select(F.lit("advances").alias("table"), F.col("repaid_advance_id").alias("id")),
        named("sales_contracts", "sell", "contract_id"), named("sales_contracts", "settle", "contract_id"),
        done["settle"].where(ok).select(F.lit("payments").alias("table"), business_id("PAY", F.col("request_id"), F.col("ts")).alias("id")),
        named("release_orders", "order_release", "release_order_id"), named("release_orders", "confirm_release", "release_order_id"),
        named("disputes", "dispute", "dispute_id"), named("disputes", "resolve", "dispute_id"),
    ])
    return LogResult(decisions, touched, build_effects)
