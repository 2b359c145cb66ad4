"""The receipt registry: current receipts, verification verdicts, payloads and printed lines.

A receipt's current row is its lowest-seq row. Verification answers "can a buyer or lender trust
this receipt at time T": it warns when the goods have expired or a dispute is open; the stored
status and active advances are reported but never change the verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from receiptflow.functions.text import strip_ws
from receiptflow.functions.timestamps import format_utc_z, parse_iso_utc, utc_literal
from receiptflow.operators.dedupe import first_per_key, join_reduced
from receiptflow.schemas import MONEY

VERIFIED, WARNING, NO_ID, NOT_FOUND = "VERIFIED", "WARNING", "NO_ID", "NOT_FOUND"

# Width of one printed line of the QR payload.
PAYLOAD_LINE_WIDTH = 90

DOCUMENT_TITLE = "Digital Warehouse Receipt"


def current_receipts(receipts: DataFrame) -> DataFrame:
    """One row per receipt_id: the lowest-seq row."""
    return first_per_key(receipts, "receipt_id")


def lots_by_id(lots: DataFrame, *cols: str) -> DataFrame:
    """One row per lot_id with the chosen columns. Repeated lot rows are exact copies, so a
    distinct over the pruned columns is enough (a partial hash aggregate absorbs hot copies)."""
    return lots.select("lot_id", *[c for c in cols if c != "lot_id"]).distinct()


def _receipt_facts(receipts: DataFrame, advances: DataFrame, disputes: DataFrame) -> DataFrame:
    """One row per receipt id: its lowest-seq status and expiry, and how many active advances and
    open disputes name it.

    Receipt rows, active advances and open disputes are tagged and stacked, then aggregated once
    by receipt id: a single shuffle, with partial aggregation on every task before it, so a receipt
    named by very many rows costs one row per task in the exchange. Advances and disputes naming
    no receipt are dropped (their group has no receipt row)."""
    none_s, none_l, none_t = F.lit(None).cast("string"), F.lit(None).cast("long"), F.lit(None).cast("timestamp")
    r = receipts.select("receipt_id", "seq", "status", "expiry_ts", F.lit(0).alias("adv"), F.lit(0).alias("dsp"))
    a = advances.where(F.col("status") == "active").select("receipt_id", none_l.alias("seq"), none_s.alias("status"),
                                                           none_t.alias("expiry_ts"), F.lit(1).alias("adv"),
                                                           F.lit(0).alias("dsp"))
    d = disputes.where(F.col("status") == "open").select("receipt_id", none_l.alias("seq"), none_s.alias("status"),
                                                         none_t.alias("expiry_ts"), F.lit(0).alias("adv"),
                                                         F.lit(1).alias("dsp"))
    g = r.unionByName(a).unionByName(d).groupBy("receipt_id").agg(
        F.min("seq").alias("__first_seq"),
        F.min_by(F.struct("status", "expiry_ts"), "seq").alias("__cur"),
        F.sum("adv").cast("bigint").alias("active_advances"),
        F.sum("dsp").cast("bigint").alias("open_disputes"))
    return g.where(F.col("__first_seq").isNotNull()).select(
        "receipt_id", F.col("__cur.status").alias("status"), F.col("__cur.expiry_ts").alias("expiry_ts"),
        "active_advances", "open_disputes")


def receipt_encumbrances(receipts: DataFrame, advances: DataFrame, disputes: DataFrame) -> DataFrame:
    """Per receipt: whether, and by how many, active advances and open disputes encumber it.
    (Advance and dispute ids are unique, so counting rows counts distinct ids.)"""
    f = _receipt_facts(receipts, advances, disputes)
    return f.select("receipt_id", (F.col("active_advances") > 0).alias("advance_active"),
                    (F.col("open_disputes") > 0).alias("open_dispute"), "active_advances", "open_disputes")


def registry_flags(receipts: DataFrame, advances: DataFrame, disputes: DataFrame) -> DataFrame:
    """Current receipts with status, expiry and the two encumbrance flags; the basis of every
    verification (batch, per scan and streaming)."""
    f = _receipt_facts(receipts, advances, disputes)
    return f.select("receipt_id", "status", "expiry_ts", (F.col("active_advances") > 0).alias("advance_active"),
                    (F.col("open_disputes") > 0).alias("open_dispute"))


def expired_at(expiry: Column, as_of: Column) -> Column:
    """Strictly expired before `as_of`; an unknown expiry is not expired."""
    return F.coalesce(expiry < as_of, F.lit(False))


def verdict(expired: Column, open_dispute: Column) -> Column:
    return F.when(~expired & ~open_dispute, F.lit(VERIFIED)).otherwise(F.lit(WARNING))


def verify_receipts(receipts: DataFrame, advances: DataFrame, disputes: DataFrame, as_of) -> DataFrame:
    """Registry check of every receipt at `as_of`."""
    at = utc_literal(as_of)
    flags = registry_flags(receipts, advances, disputes)
    expired = expired_at(F.col("expiry_ts"), at)
    return flags.select("receipt_id", "status", expired.alias("expired"), "advance_active", "open_dispute",
                        verdict(expired, F.col("open_dispute")).alias("verdict"))


def flag_expired(receipts: DataFrame, as_of) -> DataFrame:
    """Whether each receipt's goods had expired at `as_of`, and whether the expiry is unknown."""
    at = utc_literal(as_of)
    cur = current_receipts(receipts)
    return cur.select("receipt_id", "expiry_ts", expired_at(F.col("expiry_ts"), at).alias("expired"),
                      F.col("expiry_ts").isNull().alias("expiry_unknown"))


def scans_of(requests: DataFrame) -> DataFrame:
    """Scan commands, one row per request_id (redelivered copies are identical)."""
    return first_per_key(requests.where(F.col("command") == "scan")
                         .select("request_id", "seq", "ts", "username", "scan_text"), "request_id")


def verify_scan_rows(scans: DataFrame, flags: DataFrame) -> DataFrame:
    """Verdict per parsed scan against registry flags, using the scan's own time.

    `scans` has request_id, ts and receipt_id; `flags` is `registry_flags`. Works on batch and
    streaming scans alike (a stream-static left join)."""
    f = flags.select("receipt_id", "expiry_ts", "advance_active", "open_dispute", F.lit(True).alias("__found"))
    j = join_reduced(scans, "receipt_id", f)
    found = F.col("__found").isNotNull()
    expired = expired_at(F.col("expiry_ts"), F.col("ts"))
    v = (F.when(F.col("receipt_id").isNull(), F.lit(NO_ID))
         .when(~found, F.lit(NOT_FOUND))
         .otherwise(verdict(expired, F.col("open_dispute"))))
    return j.select("request_id", "receipt_id", v.alias("verdict"),
                    F.when(found, expired).alias("expired"),
                    F.when(found, F.col("advance_active")).alias("advance_active"),
                    F.when(found, F.col("open_dispute")).alias("open_dispute"))


def receipt_lots(receipts: DataFrame, lots: DataFrame) -> DataFrame:
    """Each receipt (current row) with the lot behind it; receipts of unknown lots are dropped."""
    cur = current_receipts(receipts).select("receipt_id", "lot_id")
    lot = lots_by_id(lots, "product_type", "quantity_liters", "created_at", "status") \
        .withColumnRenamed("status", "lot_status")
    return cur.join(lot, "lot_id", "inner").select("receipt_id", "lot_id", "product_type", "quantity_liters",
                                                  "created_at", "lot_status")


def receipt_dossiers(receipts: DataFrame, lots: DataFrame, entities: DataFrame, custodians: DataFrame) -> DataFrame:
    """Receipt, lot, owner and custodian details side by side, for receipts whose lot, owner and
    custodian all exist. Owner and custodian are the receipt's own ids."""
    cur = current_receipts(receipts).select("receipt_id", "status", "lot_id", "owner_entity_id", "custodian_id")
    lot = lots_by_id(lots, "product_type", "quantity_liters", "expiry_ts").withColumnRenamed("expiry_ts", "lot_expiry_ts")
    owner = first_per_key(entities, "entity_id").select(
        F.col("entity_id").alias("owner_entity_id"), F.col("name").alias("owner_name"),
        F.col("region").alias("owner_region"))
    cust = first_per_key(custodians, "custodian_id").select(
        "custodian_id", F.col("name").alias("custodian_name"),
        F.col("license_status").alias("custodian_license_status"))
    with_owner = join_reduced(cur.join(lot, "lot_id"), "owner_entity_id", owner, how="inner")
    return (join_reduced(with_owner, "custodian_id", cust, how="inner")
            .select("receipt_id", "status", "lot_id", "product_type", "quantity_liters", "lot_expiry_ts",
                    "owner_entity_id", "owner_name", "owner_region", "custodian_id", "custodian_name",
                    "custodian_license_status"))


def qr_payload(receipt_id: Column, lot_id: Column, owner: Column, custodian: Column, issued: Column,
               expiry: Column, status: Column) -> Column:
    """The JSON printed as the receipt's QR code. Members keep their order and nulls stay null.

    `issued` and `expiry` are timestamps; they are written in the single Z form."""
    body = F.struct(receipt_id.alias("receipt_id"), lot_id.alias("lot_id"), owner.alias("owner_entity_id"),
                    custodian.alias("custodian_id"), format_utc_z(issued).alias("issued_at"),
                    format_utc_z(expiry).alias("expiry_ts"), status.alias("status"))
    return F.to_json(body, {"ignoreNullFields": "false"})


def build_qr_payloads(receipts: DataFrame) -> DataFrame:
    """Rebuild each receipt's QR payload from its current fields, expiry included."""
    cur = current_receipts(receipts)
    payload = qr_payload(F.col("receipt_id"), F.col("lot_id"), F.col("owner_entity_id"), F.col("custodian_id"),
                         parse_iso_utc("issued_at"), F.col("expiry_ts"), F.col("status"))
    return cur.select("receipt_id", payload.alias("qr_payload"))


def normalize_timestamps(receipts: DataFrame) -> DataFrame:
    """Receipt issue times read from their three ISO forms and rewritten in one Z form."""
    rows = receipts.select("seq", "receipt_id", "issued_at").distinct()
    ts = parse_iso_utc("issued_at")
    return rows.select("seq", "receipt_id", ts.alias("issued_ts"), format_utc_z(ts).alias("issued_at_z"))


def text_slices(text: Column, width: int = PAYLOAD_LINE_WIDTH) -> Column:
    """Consecutive slices of `width` characters; empty or null text gives one empty slice."""
    t = F.coalesce(text, F.lit(""))
    n = F.greatest(F.ceil(F.char_length(t) / F.lit(width)), F.lit(1)).cast("int")
    return F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.substring(t, i * width + 1, width))


def chunk_payloads(receipts: DataFrame, width: int = PAYLOAD_LINE_WIDTH) -> DataFrame:
    """Each receipt's QR payload cut into printable lines."""
    cur = current_receipts(receipts).select("receipt_id", "qr_payload")
    return cur.select("receipt_id", F.posexplode(text_slices(F.col("qr_payload"), width)).alias("pos", "chunk")) \
        .select("receipt_id", F.col("pos").cast("int"), "chunk")


def _field(label: str, value: Column) -> Column:
    return F.concat(F.lit(label), F.coalesce(value.cast("string"), F.lit("")))


def receipt_document_lines(receipts: DataFrame, lots: DataFrame, width: int = PAYLOAD_LINE_WIDTH) -> DataFrame:
    """The text lines of the printed receipt: header fields, the payload lines and, when the lot
    exists, the lot's details."""
    cur = current_receipts(receipts)
    lot_cols = ["product_type", "quantity_liters", "fat_pct", "snf_pct", "acidity", "antibiotic_test",
                "bacterial_score", "temp_avg_c", "quality_grade", "status"]
    lot = lots_by_id(lots, *lot_cols).select("lot_id", *[F.col(c).alias(f"lot_{c}") for c in lot_cols],
                                             F.lit(True).alias("lot_found"))
    j = cur.join(lot, "lot_id", "left")
    header = F.array(
        F.lit(DOCUMENT_TITLE),
        _field("Issued at: ", F.col("issued_at")),
        _field("Receipt ID: ", F.col("receipt_id")),
        _field("Lot ID: ", F.col("lot_id")),
        _field("Owner Entity: ", F.col("owner_entity_id")),
        _field("Custodian: ", F.col("custodian_id")),
        _field("Status: ", F.col("status")),
        _field("Expiry: ", format_utc_z(F.col("expiry_ts"))),
        F.lit("QR Payload"),
    )
    labels = ["Product Type", "Quantity Liters", "Fat %", "SNF %", "Acidity", "Antibiotic Test",
              "Bacterial Score", "Avg Temp C", "Quality Grade", "Lot Status"]
    details = F.array(F.lit("Lot Details"),
                      *[_field(f"{label}: ", F.col(f"lot_{c}")) for label, c in zip(labels, lot_cols)])
    lines = F.concat(header, text_slices(F.col("qr_payload"), width),
                     F.when(F.col("lot_found"), details).otherwise(F.array().cast("array<string>")))
    return j.select("receipt_id", F.posexplode(lines).alias("pos", "text")) \
        .select("receipt_id", (F.col("pos") + 1).cast("int").alias("line_no"), "text")


def liens_at(moments: DataFrame, liens: DataFrame) -> DataFrame:
    """The liens that rested on a receipt at given moments: adds active_liens, first_lender_id (of
    the lowest-seq one) and liens_xof (principal and interest) to rows of (receipt_id, at).

    A lien runs from created_at up to, but not including, released_at, without end if that is
    null. Moments are reduced to one row each before they meet the liens of their receipt, which are
    summed up before they go back, so no row is multiplied in the result."""
    owed = F.col("principal_xof") + F.coalesce("interest_xof", F.lit(0))
    claims = liens.select(F.col("receipt_id").alias("__receipt"), "created_at", "released_at", "lender_id", owed.alias("owed"), "seq")
    runs = (F.col("created_at") <= F.col("at")) & (F.col("released_at").isNull() | (F.col("at") < F.col("released_at")))
    found = moments.select("receipt_id", "at").distinct().join(claims, (F.col("receipt_id") == F.col("__receipt")) & runs) \
        .groupBy("receipt_id", "at").agg(F.count(F.lit(1)).alias("active_liens"), F.min_by("lender_id", "seq").alias("first_lender_id"),
                                         F.sum("owed").cast(MONEY).alias("liens_xof"))
    df = moments.join(found, ["receipt_id", "at"], "left")
    return df.withColumns({"active_liens": F.coalesce("active_liens", F.lit(0)).cast("long"),
                           "liens_xof": F.coalesce("liens_xof", F.lit(0)).cast(MONEY)})


def receipt_lien_flags(receipts: DataFrame, liens: DataFrame, as_of) -> DataFrame:
    """Whether each receipt carries an active lien at `as_of`, and who holds it (the lender of the
    first one), by the table of liens.

    Receipts keep a flag and a holder of their own, which nothing updates. `recorded_differs` marks
    those that say otherwise: the flag reads 'yes' where there is no lien or the reverse, or it names
    another holder."""
    cur = current_receipts(receipts.select("receipt_id", "lien_active", "lien_holder_id", "seq"))
    df = liens_at(cur.withColumn("at", utc_literal(as_of)), liens)
    active = F.col("active_liens") > 0
    recorded = F.coalesce(F.lower(strip_ws("lien_active")) == "yes", F.lit(False))
    holder = F.nullif(strip_ws("lien_holder_id"), F.lit(""))
    differs = (active != recorded) | (active & ~holder.eqNullSafe(F.col("first_lender_id")))
    return df.select("receipt_id", active.alias("lien_active"), F.col("first_lender_id").alias("lien_holder_id"), "active_liens",
                     "liens_xof", differs.alias("recorded_differs"))


RECEIPT_LIEN_FLAGS_SQL = """
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY seq) AS rn FROM dwr_receipts) WHERE rn = 1),
l AS (SELECT receipt_id, count(*) AS n, arg_min(lender_id, seq) AS lender, sum(principal_xof + coalesce(interest_xof, 0)) AS owed
      FROM liens WHERE created_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
                   AND (released_at IS NULL OR released_at > TIMESTAMPTZ '2025-07-01 00:00:00+00') GROUP BY 1),
j AS (SELECT r.receipt_id, l.n IS NOT NULL AS active, l.lender, coalesce(l.n, 0) AS n, coalesce(l.owed, 0)::DECIMAL(20,4) AS owed,
             coalesce(lower(trim(r.lien_active)) = 'yes', false) AS recorded, nullif(trim(r.lien_holder_id), '') AS holder
      FROM r LEFT JOIN l ON l.receipt_id = r.receipt_id)
SELECT receipt_id, active AS lien_active, lender AS lien_holder_id, n AS active_liens, owed AS liens_xof,
       active <> recorded OR (active AND holder IS DISTINCT FROM lender) AS recorded_differs
FROM j
"""


# Reference SQL (DuckDB) stating what the registry jobs return at the default check time.
VERIFY_RECEIPTS_SQL = """
WITH cur AS (
  SELECT receipt_id, status, expiry_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY seq) AS rn FROM dwr_receipts) WHERE rn = 1),
flags AS (
  SELECT c.receipt_id, c.status,
         coalesce(c.expiry_ts < TIMESTAMPTZ '2025-07-01 00:00:00+00', false) AS expired,
         EXISTS (SELECT 1 FROM advances a WHERE a.receipt_id = c.receipt_id AND a.status = 'active') AS advance_active,
         EXISTS (SELECT 1 FROM disputes d WHERE d.receipt_id = c.receipt_id AND d.status = 'open') AS open_dispute
  FROM cur c)
SELECT receipt_id, status, expired, advance_active, open_dispute,
       CASE WHEN NOT expired AND NOT open_dispute THEN 'VERIFIED' ELSE 'WARNING' END AS verdict
FROM flags
"""

_CURRENT_SQL = "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY seq) AS rn FROM dwr_receipts) WHERE rn = 1"

RECEIPT_ENCUMBRANCES_SQL = f"""
WITH c AS ({_CURRENT_SQL}),
a AS (SELECT receipt_id, count(DISTINCT advance_id) AS n FROM advances WHERE status = 'active' GROUP BY 1),
d AS (SELECT receipt_id, count(DISTINCT dispute_id) AS n FROM disputes WHERE status = 'open' GROUP BY 1)
SELECT c.receipt_id, coalesce(a.n, 0) > 0 AS advance_active, coalesce(d.n, 0) > 0 AS open_dispute,
       coalesce(a.n, 0) AS active_advances, coalesce(d.n, 0) AS open_disputes
FROM c LEFT JOIN a ON a.receipt_id = c.receipt_id LEFT JOIN d ON d.receipt_id = c.receipt_id
"""

FLAG_EXPIRED_SQL = f"""
SELECT receipt_id, expiry_ts, coalesce(expiry_ts < TIMESTAMPTZ '2025-07-01 00:00:00+00', false) AS expired,
       expiry_ts IS NULL AS expiry_unknown
FROM ({_CURRENT_SQL})
"""

RECEIPT_LOTS_SQL = f"""
SELECT c.receipt_id, c.lot_id, l.product_type, l.quantity_liters, l.created_at, l.status AS lot_status
FROM ({_CURRENT_SQL}) c JOIN (SELECT DISTINCT lot_id, product_type, quantity_liters, created_at, status FROM dairy_lots) l
  ON l.lot_id = c.lot_id
"""

RECEIPT_DOSSIERS_SQL = f"""
WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY seq) AS rn FROM entities) WHERE rn = 1),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY custodian_id ORDER BY seq) AS rn FROM custodians) WHERE rn = 1),
l AS (SELECT DISTINCT lot_id, product_type, quantity_liters, expiry_ts FROM dairy_lots)
SELECT c.receipt_id, c.status, c.lot_id, l.product_type, l.quantity_liters, l.expiry_ts AS lot_expiry_ts,
       c.owner_entity_id, e.name AS owner_name, e.region AS owner_region, c.custodian_id,
       k.name AS custodian_name, k.license_status AS custodian_license_status
FROM ({_CURRENT_SQL}) c JOIN l ON l.lot_id = c.lot_id JOIN e ON e.entity_id = c.owner_entity_id
     JOIN k ON k.custodian_id = c.custodian_id
"""

NORMALIZE_TIMESTAMPS_SQL = r"""
WITH r AS (SELECT DISTINCT seq, receipt_id, issued_at FROM dwr_receipts),
p AS (SELECT seq, receipt_id,
             CASE WHEN regexp_full_match(issued_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|\+00:00|\+00:00Z)?')
                  THEN CAST(regexp_replace(issued_at, '(Z|\+00:00Z?)$', '') || '+00:00' AS TIMESTAMPTZ) END AS issued_ts
      FROM r)
SELECT seq, receipt_id, issued_ts, strftime(issued_ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS issued_at_z FROM p
"""

CHUNK_PAYLOADS_SQL = f"""
WITH c AS (SELECT receipt_id, coalesce(qr_payload, '') AS p FROM ({_CURRENT_SQL}))
SELECT receipt_id, CAST(i AS INTEGER) AS pos, substring(p, i * 90 + 1, 90) AS chunk
FROM c, range(0, greatest(CAST(ceil(length(p) / 90.0) AS BIGINT), 1)) AS t(i)
"""

_Z = "strftime({c} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ')"
BUILD_QR_PAYLOADS_SQL = f"""
WITH c AS ({_CURRENT_SQL}),
p AS (SELECT *, CASE WHEN regexp_full_match(issued_at, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(Z|\\+00:00|\\+00:00Z)?')
                      THEN CAST(regexp_replace(issued_at, '(Z|\\+00:00Z?)$', '') || '+00:00' AS TIMESTAMPTZ) END AS issued_ts
      FROM c)
SELECT receipt_id, CAST(json_object('receipt_id', receipt_id, 'lot_id', lot_id, 'owner_entity_id', owner_entity_id,
                                    'custodian_id', custodian_id, 'issued_at', {_Z.format(c='issued_ts')},
                                    'expiry_ts', {_Z.format(c='expiry_ts')}, 'status', status) AS VARCHAR) AS qr_payload
FROM p
"""
