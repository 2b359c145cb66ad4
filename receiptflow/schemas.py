"""Fixed schemas of the ledger tables.

Types are never inferred: every table has one StructType and readers conform files to it by
column name. Money is decimal(20,4) (XOF), litres decimal(12,2), rates decimal(3,2), times are UTC
timestamps, and every table carries seq, its delivery order.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(20, 4)
LITRES = T.DecimalType(12, 2)
RATE = T.DecimalType(3, 2)
S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ENTITIES = _schema(("entity_id", S), ("entity_type", S), ("name", S), ("contact_name", S), ("phone", S),
                   ("region", S), ("legal_status", S), ("mobile_money_id", S), ("seq", L))

CUSTODIANS = _schema(("custodian_id", S), ("custodian_type", S), ("name", S), ("region", S),
                     ("license_status", S), ("power_source", S), ("notes", S), ("seq", L))

TANKS = _schema(("tank_id", S), ("custodian_id", S), ("capacity_liters", L), ("cooling_type", S),
                ("temp_min_c", D), ("temp_max_c", D), ("status", S), ("ownership_model", S),
                ("owner_entity_id", S), ("rent_xof_per_day", MONEY), ("rent_to_own_months", L),
                ("purchase_price_xof", MONEY), ("seq", L))

ACCOUNTS = _schema(("username", S), ("role", S), ("entity_id", S), ("seq", L))

DAIRY_LOTS = _schema(("lot_id", S), ("created_at", TS), ("owner_entity_id", S), ("custodian_id", S),
                     ("tank_id", S), ("product_type", S), ("quantity_liters", LITRES), ("fat_pct", D),
                     ("snf_pct", D), ("acidity", D), ("antibiotic_test", S), ("bacterial_score", D),
                     ("temp_avg_c", D), ("temp_breach_count", L), ("collection_time", TS),
                     ("chill_time", TS), ("expiry_ts", TS), ("quality_grade", S), ("status", S),
                     ("notes", S), ("seq", L))

DWR_RECEIPTS = _schema(("receipt_id", S), ("issued_at", S), ("lot_id", S), ("owner_entity_id", S),
                       ("custodian_id", S), ("status", S), ("expiry_ts", TS), ("qr_payload", S),
                       ("lien_active", S), ("lien_holder_id", S), ("seq", L))

ADVANCES = _schema(("advance_id", S), ("receipt_id", S), ("provider_type", S), ("provider_id", S),
                   ("advance_xof", MONEY), ("fee_xof", MONEY), ("tenor_days", L), ("status", S),
                   ("created_at", TS), ("due_at", TS), ("repaid_at", TS), ("notes", S), ("seq", L))

SALES_CONTRACTS = _schema(("contract_id", S), ("receipt_id", S), ("buyer_entity_id", S),
                          ("price_xof", MONEY), ("payment_terms", S), ("status", S), ("created_at", TS),
                          ("settled_at", TS), ("notes", S), ("seq", L))

RELEASE_ORDERS = _schema(("release_order_id", S), ("receipt_id", S), ("custodian_id", S),
                         ("buyer_entity_id", S), ("status", S), ("created_at", TS), ("confirmed_at", TS),
                         ("notes", S), ("seq", L))

DISPUTES = _schema(("dispute_id", S), ("receipt_id", S), ("raised_by_entity_id", S), ("dispute_type", S),
                   ("description", S), ("status", S), ("created_at", TS), ("resolved_at", TS),
                   ("resolution", S), ("seq", L))

AUDIT_EVENTS = _schema(("event_id", S), ("timestamp", S), ("actor", S), ("event_type", S),
                       ("entity_type", S), ("entity_id", S), ("details_json", S), ("event_ts", S),
                       ("username", S), ("object_type", S), ("object_id", S), ("seq", L))

REQUESTS = _schema(("request_id", S), ("seq", L), ("ts", TS), ("username", S), ("command", S),
                   ("tank_id", S), ("model", S), ("duration", L), ("notes", S), ("custodian_id", S),
                   ("owner_entity_id", S), ("product_type", S), ("quantity_liters", LITRES),
                   ("fat_pct", D), ("antibiotic_test", S), ("temp_avg_c", D), ("temp_breach_count", L),
                   ("quality_grade", S), ("lot_id", S), ("receipt_id", S), ("ltv", RATE),
                   ("advance_xof", MONEY), ("fee_pct", RATE), ("tenor_days", L), ("buyer_entity_id", S),
                   ("price_xof", MONEY), ("payment_terms", S), ("contract_id", S), ("method", S),
                   ("release_order_id", S), ("dispute_type", S), ("description", S), ("dispute_id", S),
                   ("resolution", S), ("scan_text", S))

PAYMENTS = _schema(("payment_id", S), ("ref_type", S), ("ref_id", S), ("payer_id", S), ("payee_id", S),
                   ("amount_xof", MONEY), ("method", S), ("status", S), ("created_at", TS),
                   ("confirmed_at", TS), ("provider_ref", S), ("seq", L))

# The canonical audit log: both writer layouts merged, times parsed, every event with an id.
CANONICAL_AUDIT = _schema(("event_id", S), ("seq", L), ("event_time", TS), ("actor", S), ("event_type", S),
                          ("entity_type", S), ("entity_id", S), ("details_json", S))

SLA_COLDCHAIN = _schema(("month", S), ("custodian_id", S), ("lots_received", L), ("avg_temp_c", D),
                        ("temp_breaches", L), ("spoiled_lots", L), ("dispute_rate", D), ("sla_score", L),
                        ("penalty_status", S))

# Ledger tables in the order they are loaded, exported and reported.
LEDGER_TABLES: dict[str, T.StructType] = {
    "entities": ENTITIES,
    "custodians": CUSTODIANS,
    "tanks": TANKS,
    "accounts": ACCOUNTS,
    "dairy_lots": DAIRY_LOTS,
    "dwr_receipts": DWR_RECEIPTS,
    "advances": ADVANCES,
    "sales_contracts": SALES_CONTRACTS,
    "release_orders": RELEASE_ORDERS,
    "disputes": DISPUTES,
    "audit_events": AUDIT_EVENTS,
    "requests": REQUESTS,
}

# Tables that only some reports read, kept outside the ledger's own import, export and snapshots.
SIDE_TABLES: dict[str, T.StructType] = {
    "flow_requests": REQUESTS,
    "liens": _schema(("lien_id", S), ("receipt_id", S), ("lender_type", S), ("lender_id", S), ("principal_xof", MONEY),
                     ("interest_xof", MONEY), ("status", S), ("created_at", TS), ("released_at", TS), ("notes", S),
                     ("seq", L)),
    "reference_prices": _schema(("product_type", S), ("region", S), ("xof_per_liter", LITRES), ("seq", L)),
}

# Columns a login table cannot do without.
REQUIRED_ACCOUNT_COLUMNS = ("username", "role", "entity_id")
