"""Checking the ledger against its audit log, both ways."""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from receiptflow.operators.audit import details_object, merged_columns

AMOUNT = "decimal(30,8)"


class Trail(NamedTuple):
    """How the log tells of a table's rows: the event that creates one, the details it carries and the
    columns they stand for (texts, then amounts), the event that closes one and the status it leaves."""
    key: str
    created: str
    texts: dict[str, str]
    amounts: dict[str, str]
    closed: str | None = None
    status: str | None = None


TRAILS = {
    "dairy_lots": Trail("lot_id", "lot_created", {"custodian_id": "custodian_id", "owner": "owner_entity_id", "status": "status"}, {}),
    "dwr_receipts": Trail("receipt_id", "receipt_issued", {"lot_id": "lot_id"}, {}),
    "advances": Trail("advance_id", "advance_created", {"receipt_id": "receipt_id"}, {"amount": "advance_xof", "fee": "fee_xof"},
                      "advance_repaid", "repaid"),
    "sales_contracts": Trail("contract_id", "sale_contract_created", {"receipt_id": "receipt_id"}, {"price": "price_xof"},
                             "sale_settled", "settled"),
    "release_orders": Trail("release_order_id", "release_order_created", {"receipt_id": "receipt_id"}, {}, "released", "released"),
    "disputes": Trail("dispute_id", "dispute_filed", {"receipt_id": "receipt_id", "type": "dispute_type"}, {},
                      "dispute_resolved", "resolved"),
}


def _facts(texts: list[Column], amounts: list[Column]) -> Column:
    return F.struct(F.array(*texts).cast("array<string>").alias("texts"), F.array(*amounts).cast(f"array<{AMOUNT}>").alias("amounts"))


def reconcile_audit_log(tables: dict[str, DataFrame], events: DataFrame) -> DataFrame:
    """(table, object_id, finding): rows and closings never logged (not_logged, close_not_logged), logged
    ones missing from the tables (no_row, close_not_applied) and rows that differ from the details of
    their first creating event (differs). Amounts less than 0.01 apart are equal.

    Rows and events are stacked and aggregated once per object, which redelivered copies do not change. Events without an object id are ignored;
    unreadable details count as empty."""
    rows = [tables[name].where(F.col(t.key).isNotNull()).select(
        F.lit(name).alias("table"), F.col(t.key).alias("object_id"), F.lit("row").alias("kind"), "seq",
        _facts([F.col(c) for c in t.texts.values()], [F.col(c) for c in t.amounts.values()]).alias("facts"),
        (F.coalesce(F.col("status") == t.status, F.lit(False)) if t.status else F.lit(False)).alias("closed"))
        for name, t in TRAILS.items()]

    table, kind, facts = F.lit(None).cast("string"), F.lit("close"), F.lit(None)
    details, event = F.col("_details"), F.col("event_type")
    for name, t in TRAILS.items():
        table = F.when(event.isin(*[e for e in (t.created, t.closed) if e]), F.lit(name)).otherwise(table)
        kind = F.when(event == t.created, F.lit("create")).otherwise(kind)
        facts = F.when(event == t.created, _facts([F.try_variant_get(details, f"$.{m}", "string") for m in t.texts],
                                                  [F.try_variant_get(details, f"$.{m}", AMOUNT) for m in t.amounts])).otherwise(facts)
    named = F.when(event == TRAILS["release_orders"].closed, F.try_variant_get(details, "$.release_order_id", "string")) \
        .otherwise(F.col("_object"))
    logged = (events.select("seq", "event_type", merged_columns()["entity_id"].alias("_object"),
                            details_object(F.col("details_json")).alias("_details"))
              .select(table.alias("table"), named.alias("object_id"), kind.alias("kind"), "seq", facts.alias("facts"), F.lit(False).alias("closed"))
              .where("table is not null and object_id is not null"))
    every = logged
    for df in rows:
        every = every.unionByName(df)

    def first(what: str, column: str) -> Column:
        return F.min_by(column, F.when(F.col("kind") == what, F.col("seq")))

    def some(what: str) -> Column:
        return F.max(F.col("kind") == what)

    seen = every.groupBy("table", "object_id").agg(
        some("row").alias("row"), some("create").alias("create"), some("close").alias("close"), first("row", "closed").alias("closed"),
        first("row", "facts").alias("ours"), first("create", "facts").alias("theirs"))
    differ = lambda a, b: F.when(a.isNull() | b.isNull(), ~a.eqNullSafe(b)).otherwise(F.abs(a - b) >= F.lit(Decimal("0.01")))
    apart = F.exists(F.zip_with("ours.amounts", "theirs.amounts", differ), lambda d: d)
    row, create, close, closed = (F.col(c) for c in ("row", "create", "close", "closed"))
    findings = {"not_logged": row & ~create, "no_row": ~row,
                "differs": row & create & (~F.col("ours.texts").eqNullSafe(F.col("theirs.texts")) | apart),
                "close_not_logged": row & closed & ~close, "close_not_applied": row & close & ~closed}
    return seen.select("table", "object_id", F.explode(F.array_compact(F.array(*[
        F.when(test, F.lit(name)) for name, test in findings.items()]))).alias("finding"))


# Reference SQL (DuckDB): table by table, with joins.

_EVENTS = """(SELECT seq, event_type, CASE WHEN event_type = 'released' THEN json_extract_string(d, '$.release_order_id') ELSE oid END AS oid, d
FROM (SELECT seq, event_type, coalesce(entity_id, object_id) AS oid, CASE WHEN json_valid(x) THEN x END AS d
      FROM (SELECT *, regexp_replace(details_json, '(:\\s*)np\\.float64\\(([-+0-9.eE]+)\\)', '\\1\\2', 'g') AS x FROM audit_events)))"""


def _table_sql(name: str, key: str, created: str, differs: str, closed: str = "", status: str = "") -> str:
    return f"""
SELECT '{name}', coalesce(r.{key}, c.oid, z.oid), unnest(list_filter([
    CASE WHEN r.{key} IS NOT NULL AND c.oid IS NULL THEN 'not_logged' END, CASE WHEN r.{key} IS NULL THEN 'no_row' END,
    CASE WHEN r.{key} IS NOT NULL AND c.oid IS NOT NULL AND ({differs}) THEN 'differs' END,
    CASE WHEN r.status = '{status}' AND z.oid IS NULL THEN 'close_not_logged' END,
    CASE WHEN r.{key} IS NOT NULL AND z.oid IS NOT NULL AND r.status IS DISTINCT FROM '{status}' THEN 'close_not_applied' END], lambda x: x IS NOT NULL))
FROM (SELECT * FROM {name} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY seq) = 1) r
FULL JOIN (SELECT oid, arg_min(coalesce(d, '{{}}'), seq) AS d FROM e WHERE event_type = '{created}' AND oid IS NOT NULL GROUP BY 1) c ON c.oid = r.{key}
FULL JOIN (SELECT DISTINCT oid FROM e WHERE event_type = '{closed}' AND oid IS NOT NULL) z ON z.oid = coalesce(r.{key}, c.oid)"""


def _text_sql(member: str, column: str) -> str:
    return f"json_extract_string(c.d, '$.{member}') IS DISTINCT FROM r.{column}"


def _amount_sql(member: str, column: str) -> str:
    value = f"TRY_CAST(json_extract_string(c.d, '$.{member}') AS DECIMAL(30, 8))"
    return f"({value} IS NULL) <> (r.{column} IS NULL) OR coalesce(abs({value} - r.{column}) >= 0.01, false)"


RECONCILE_AUDIT_LOG_SQL = f"WITH e AS {_EVENTS}" + " UNION ALL ".join([
    _table_sql("dairy_lots", "lot_id", "lot_created", " OR ".join(
        [_text_sql("custodian_id", "custodian_id"), _text_sql("owner", "owner_entity_id"), _text_sql("status", "status")])),
    _table_sql("dwr_receipts", "receipt_id", "receipt_issued", _text_sql("lot_id", "lot_id")),
    _table_sql("advances", "advance_id", "advance_created", " OR ".join(
        [_text_sql("receipt_id", "receipt_id"), _amount_sql("amount", "advance_xof"), _amount_sql("fee", "fee_xof")]), "advance_repaid", "repaid"),
    _table_sql("sales_contracts", "contract_id", "sale_contract_created",
               " OR ".join([_text_sql("receipt_id", "receipt_id"), _amount_sql("price", "price_xof")]), "sale_settled", "settled"),
    _table_sql("release_orders", "release_order_id", "release_order_created", _text_sql("receipt_id", "receipt_id"), "released", "released"),
    _table_sql("disputes", "dispute_id", "dispute_filed",
               " OR ".join([_text_sql("receipt_id", "receipt_id"), _text_sql("type", "dispute_type")]), "dispute_resolved", "resolved")])
