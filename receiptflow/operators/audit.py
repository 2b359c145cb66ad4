"""The audit log: one canonical event table from two writer layouts, filters and search for the
audit page, and the receipt status rebuilt from the log.

The older writer fills event_ts, username, object_type and object_id; the newer one fills
timestamp, actor, entity_type, entity_id and event_id. Both fill event_type, details_json and seq.
A redelivered event repeats its seq and all its columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from receiptflow.functions.text import strip_ws
from receiptflow.functions.timestamps import parse_iso_utc

ALL = "All"

# Default number of events the audit page shows, newest first.
AUDIT_PAGE_SIZE = 400

# Receipt state machine: the status an event moves its receipt to. A resolved dispute returns the
# receipt to 'active' only if it is 'disputed' at that point.
RECEIPT_TRANSITIONS = {
    "receipt_issued": "active",
    "advance_created": "advance_active",
    "sale_contract_created": "pending_sale",
    "sale_settled": "sold",
    "released": "released",
    "dispute_filed": "disputed",
}
DISPUTE_RESOLVED = "dispute_resolved"
# Where each event type names its receipt: the event's object, or details_json's receipt_id.
RECEIPT_FROM_OBJECT = ("receipt_issued", "released")
RECEIPT_FROM_DETAILS = ("advance_created", "sale_contract_created", "dispute_filed", "dispute_resolved")


def event_rows(events: DataFrame) -> DataFrame:
    """Audit rows with redelivered copies removed (copies share seq and every column)."""
    return events.dropDuplicates()


def merged_columns() -> dict[str, Column]:
    """The two layouts' columns merged under the canonical names."""
    return {
        "actor": F.coalesce(F.col("actor"), F.col("username")),
        "entity_type": F.coalesce(F.col("entity_type"), F.col("object_type")),
        "entity_id": F.coalesce(F.col("entity_id"), F.col("object_id")),
        "event_time": parse_iso_utc(F.coalesce(F.col("timestamp"), F.col("event_ts"))),
    }


def content_digest(cols: list[str]) -> Column:
    """Deterministic id of a row from its content (seq included, so distinct rows differ)."""
    return F.concat(F.lit("EVD-"), F.upper(F.sha2(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), 256)))


RAW_AUDIT_COLUMNS = ["event_id", "timestamp", "actor", "event_type", "entity_type", "entity_id", "details_json",
                     "event_ts", "username", "object_type", "object_id", "seq"]


def canonical_events(events: DataFrame) -> DataFrame:
    """Canonical form of every audit row (copies not yet removed); works on streams too."""
    m = merged_columns()
    event_id = F.coalesce(F.col("event_id"), content_digest(RAW_AUDIT_COLUMNS))
    return events.select(event_id.alias("event_id"), "seq", m["event_time"].alias("event_time"),
                         m["actor"].alias("actor"), "event_type", m["entity_type"].alias("entity_type"),
                         m["entity_id"].alias("entity_id"), "details_json")


def normalize_audit_log(events: DataFrame) -> DataFrame:
    """One canonical row per distinct event (per seq)."""
    return canonical_events(event_rows(events))


def _typed(events: DataFrame) -> DataFrame:
    """The columns filters and searches need, redelivered copies included."""
    m = merged_columns()
    return events.select("seq", "event_type", m["entity_type"].alias("entity_type"),
                                     m["entity_id"].alias("entity_id"), "details_json",
                                     m["event_time"].alias("ts"))


def filter_events(df: DataFrame, event_type: str = ALL, entity_type: str = ALL) -> DataFrame:
    if event_type != ALL:
        df = df.where(F.col("event_type") == F.lit(event_type))
    if entity_type != ALL:
        df = df.where(F.col("entity_type") == F.lit(entity_type))
    return df


def search_events(df: DataFrame, pattern: str | None) -> DataFrame:
    """Keep events whose entity_id or details_json contains a match of `pattern` (case-sensitive
    regular expression); a blank pattern keeps everything and nulls never match."""
    p = (pattern or "").strip()
    if not p:
        return df
    hit = F.coalesce(F.col("entity_id").rlike(p), F.lit(False)) | F.coalesce(F.col("details_json").rlike(p), F.lit(False))
    return df.where(hit)


def audit_filter(events: DataFrame, event_type: str = ALL, entity_type: str = ALL) -> DataFrame:
    """Audit events with a given event type and object type ('All' disables a filter)."""
    return filter_events(_typed(events), event_type, entity_type).select(
        "seq", "event_type", "entity_type", "entity_id").distinct()


def audit_search(events: DataFrame, pattern: str) -> DataFrame:
    """Search the audit log with a regular expression over object ids and JSON details."""
    return search_events(_typed(events), pattern).select("seq", "entity_id", "details_json").distinct()


def audit_facets(events: DataFrame) -> DataFrame:
    """Distinct event types and object types, for the filter menus."""
    t = _typed(events)
    et = t.select(F.lit("event_type").alias("facet"), F.col("event_type").alias("value"))
    en = t.select(F.lit("entity_type").alias("facet"), F.col("entity_type").alias("value"))
    return et.unionByName(en).where(F.col("value").isNotNull()).distinct()


def audit_log_view(events: DataFrame, event_type: str = ALL, entity_type: str = ALL, pattern: str = "",
                   limit: int = AUDIT_PAGE_SIZE) -> DataFrame:
    """The audit page: filters, search, then the newest `limit` events (unreadable times last,
    ties to the lower seq). Copies are removed and the page chosen on (time, seq) alone; the wide
    columns are fetched for the chosen events only."""
    df = search_events(filter_events(_typed(events), event_type, entity_type), pattern)
    page = df.select("ts", "seq").distinct().orderBy(F.col("ts").desc_nulls_last(), F.col("seq").asc()).limit(limit)
    top = df.join(F.broadcast(page.select("seq")), "seq").distinct()
    w = Window.orderBy(F.col("ts").desc_nulls_last(), F.col("seq").asc())
    return top.select(F.row_number().over(w).cast("int").alias("pos"), "seq", "ts", "event_type", "entity_type",
                      "entity_id", "details_json")


def details_object(details: Column) -> Column:
    """An event's details as a variant; null unless the whole text is one JSON object, in which a
    number N may be written np.float64(N)."""
    text = F.regexp_replace(details, r"(:\s*)np\.float64\(([-+0-9.eE]+)\)", "$1$2")
    # As the only item of a list, nothing may follow the object.
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(F.try_variant_get(parsed, "$[1]", "variant").isNull(), F.try_variant_get(parsed, "$[0]", "variant"))


def details_receipt(details: Column) -> Column:
    """The receipt_id member of an event's details; null if they cannot be read."""
    return F.try_variant_get(details_object(details), "$.receipt_id", "string")


def receipt_events(events: DataFrame) -> DataFrame:
    """(seq, receipt_id, event_type) of every event that moves a receipt, with its receipt found.

    A sale_settled event names a contract; its receipt is the receipt_id of that contract's
    sale_contract_created event (the lowest-seq one). Events whose receipt cannot be found, with
    unreadable details or of other types, are dropped."""
    m = merged_columns()
    rows = event_rows(events).select("seq", "event_type", m["entity_id"].alias("object_id"), "details_json")
    detail_rid = details_receipt(F.col("details_json"))
    direct = rows.where(F.col("event_type").isin(*RECEIPT_FROM_OBJECT, *RECEIPT_FROM_DETAILS)).select(
        "seq", "event_type",
        F.when(F.col("event_type").isin(*RECEIPT_FROM_OBJECT), F.col("object_id")).otherwise(detail_rid)
        .alias("receipt_id"))
    contract_receipt = (rows.where(F.col("event_type") == "sale_contract_created")
                        .select(F.col("object_id").alias("contract_id"), "seq", detail_rid.alias("receipt_id"))
                        .where(F.col("contract_id").isNotNull() & F.col("receipt_id").isNotNull())
                        .groupBy("contract_id").agg(F.min_by("receipt_id", "seq").alias("receipt_id")))
    settled = (rows.where(F.col("event_type") == "sale_settled")
               .select("seq", "event_type", F.col("object_id").alias("contract_id"))
               .join(contract_receipt, "contract_id")
               .select("seq", "event_type", "receipt_id"))
    return direct.unionByName(settled).where(F.col("receipt_id").isNotNull())


def fold_receipt_status(moves: DataFrame) -> DataFrame:
    """Final status per receipt from its (seq, event_type) moves.

    Every transition but a resolution sets the status outright, so only the last such transition
    matters, plus whether a resolution follows it (which turns 'disputed' into 'active'). Both are
    plain aggregates, computed partially on each task before the shuffle."""
    target = F.lit(None).cast("string")
    for event_type, status in RECEIPT_TRANSITIONS.items():
        target = F.when(F.col("event_type") == event_type, F.lit(status)).otherwise(target)
    g = moves.groupBy("receipt_id").agg(
        F.max(F.when(target.isNotNull(), F.col("seq"))).alias("set_seq"),
        F.max_by(target, F.when(target.isNotNull(), F.col("seq"))).alias("set_status"),
        F.max(F.when(F.col("event_type") == DISPUTE_RESOLVED, F.col("seq"))).alias("resolved_seq"))
    status = (F.when((F.col("set_status") == "disputed") & (F.col("resolved_seq") > F.col("set_seq")), F.lit("active"))
              .otherwise(F.col("set_status")))
    return g.select("receipt_id", status.alias("status"))


def replay_receipt_status(events: DataFrame) -> DataFrame:
    """Each receipt's status rebuilt by folding the audit log through the state machine, in seq order."""
    return fold_receipt_status(receipt_events(events))


def receipt_status_drift(receipts: DataFrame, events: DataFrame) -> DataFrame:
    """Receipts whose stored status (lowest-seq row) differs from the replayed one; a receipt
    missing on one side counts as null there."""
    from receiptflow.operators.registry import current_receipts
    stored = current_receipts(receipts.select("receipt_id", "status", "seq")) \
        .select("receipt_id", F.col("status").alias("stored_status"))
    replayed = replay_receipt_status(events).withColumnRenamed("status", "replayed_status")
    j = stored.join(replayed, "receipt_id", "full")
    return j.where(~F.col("stored_status").eqNullSafe(F.col("replayed_status"))) \
        .select("receipt_id", "stored_status", "replayed_status")


# Reference SQL (DuckDB). The parameterised ones use the defaults of the named jobs.
_TS_TEXT = "coalesce(\"timestamp\", event_ts)"
_PARSED_TS = (f"CASE WHEN regexp_full_match({_TS_TEXT}, "
              r"'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|\+00:00|\+00:00Z)?') "
              f"THEN CAST(regexp_replace({_TS_TEXT}, '(Z|\\+00:00Z?)$', '') || '+00:00' AS TIMESTAMPTZ) END")
_TYPED = f"""
SELECT DISTINCT seq, event_type, coalesce(entity_type, object_type) AS entity_type,
       coalesce(entity_id, object_id) AS entity_id, details_json, {_PARSED_TS} AS ts
FROM audit_events
"""

AUDIT_FILTER_SQL = f"SELECT seq, event_type, entity_type, entity_id FROM ({_TYPED}) WHERE event_type = 'receipt_issued'"

AUDIT_SEARCH_SQL = f"""
SELECT seq, entity_id, details_json FROM ({_TYPED})
WHERE coalesce(regexp_matches(entity_id, 'E-COOP-HUB-01'), false)
   OR coalesce(regexp_matches(details_json, 'E-COOP-HUB-01'), false)
"""

AUDIT_FACETS_SQL = f"""
SELECT DISTINCT 'event_type' AS facet, event_type AS value FROM ({_TYPED}) WHERE event_type IS NOT NULL
UNION SELECT DISTINCT 'entity_type', entity_type FROM ({_TYPED}) WHERE entity_type IS NOT NULL
"""

AUDIT_LOG_VIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ts DESC NULLS LAST, seq) AS INTEGER) AS pos, seq, ts, event_type,
       entity_type, entity_id, details_json
FROM ({_TYPED}) WHERE entity_type = 'dwr'
ORDER BY ts DESC NULLS LAST, seq LIMIT 400
"""

NORMALIZE_AUDIT_LOG_EXCEPT_ID_SQL = f"""
SELECT DISTINCT seq, {_PARSED_TS} AS event_time, coalesce(actor, username) AS actor, event_type,
       coalesce(entity_type, object_type) AS entity_type, coalesce(entity_id, object_id) AS entity_id, details_json
FROM audit_events
"""

REPLAY_RECEIPT_STATUS_SQL = """
WITH e AS (SELECT DISTINCT seq, event_type, coalesce(entity_id, object_id) AS oid,
                  CASE WHEN json_valid(details) THEN details END AS details_json
           FROM (SELECT *, regexp_replace(details_json, '(:\\s*)np\\.float64\\(([-+0-9.eE]+)\\)', '\\1\\2', 'g') AS details FROM audit_events)),
cr AS (SELECT oid AS contract_id, arg_min(json_extract_string(details_json, '$.receipt_id'), seq) AS rid
       FROM e WHERE event_type = 'sale_contract_created' AND oid IS NOT NULL
            AND json_extract_string(details_json, '$.receipt_id') IS NOT NULL GROUP BY 1),
m AS (SELECT seq, event_type,
             CASE WHEN event_type IN ('receipt_issued', 'released') THEN oid
                  WHEN event_type IN ('advance_created', 'sale_contract_created', 'dispute_filed', 'dispute_resolved')
                  THEN json_extract_string(details_json, '$.receipt_id')
                  WHEN event_type = 'sale_settled' THEN (SELECT rid FROM cr WHERE cr.contract_id = e.oid) END AS rid
      FROM e),
s AS (SELECT seq, rid, event_type,
             CASE event_type WHEN 'receipt_issued' THEN 'active' WHEN 'advance_created' THEN 'advance_active'
                  WHEN 'sale_contract_created' THEN 'pending_sale' WHEN 'sale_settled' THEN 'sold'
                  WHEN 'released' THEN 'released' WHEN 'dispute_filed' THEN 'disputed' END AS target
      FROM m WHERE rid IS NOT NULL),
g AS (SELECT rid, max(seq) FILTER (WHERE target IS NOT NULL) AS set_seq,
             arg_max(target, seq) FILTER (WHERE target IS NOT NULL) AS set_status,
             max(seq) FILTER (WHERE event_type = 'dispute_resolved') AS res_seq
      FROM s WHERE target IS NOT NULL OR event_type = 'dispute_resolved' GROUP BY 1)
SELECT rid AS receipt_id,
       CASE WHEN set_status = 'disputed' AND res_seq > set_seq THEN 'active' ELSE set_status END AS status
FROM g
"""

RECEIPT_STATUS_DRIFT_SQL = f"""
WITH st AS (SELECT receipt_id, status FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY seq) rn
                                            FROM dwr_receipts) WHERE rn = 1),
rp AS ({REPLAY_RECEIPT_STATUS_SQL})
SELECT coalesce(st.receipt_id, rp.receipt_id) AS receipt_id, st.status AS stored_status, rp.status AS replayed_status
FROM st FULL JOIN rp ON st.receipt_id = rp.receipt_id
WHERE st.status IS DISTINCT FROM rp.status
"""
