"""Receipt-backed finance: collateral value, advance quotes and terms, outstanding advances,
settlement proceeds and per-owner portfolios."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from receiptflow.constants import (DEFAULT_FEE_PCT, DEFAULT_LTV, DEFAULT_TENOR_DAYS, FALLBACK_XOF_PER_LITER,
                                   OPEN_RECEIPT_STATUSES, SUGGESTED_SHARE)
from receiptflow.functions.timestamps import utc_literal
from receiptflow.operators.dedupe import first_per_key, join_reduced
from receiptflow.operators.registry import current_receipts, lots_by_id
from receiptflow.operators.running import running_by_key
from receiptflow.schemas import LITRES, MONEY, RATE

PRICE_SCHEMA = T.StructType([
    T.StructField("product_type", T.StringType()), T.StructField("region", T.StringType()),
    T.StructField("xof_per_liter", LITRES), T.StructField("seq", T.LongType()),
])


def empty_prices(spark: SparkSession) -> DataFrame:
    """A reference price table with no rows: every lot is then valued at the fallback price."""
    return spark.createDataFrame([], PRICE_SCHEMA)


def with_price(df: DataFrame, prices: DataFrame | None, fallback: int = FALLBACK_XOF_PER_LITER) -> DataFrame:
    """Adds xof_per_liter: the first reference price for the row's product_type in its region, or
    the fallback."""
    other = F.lit(fallback).cast(LITRES)
    if prices is None:
        return df.withColumn("xof_per_liter", other)
    p = first_per_key(prices.select("product_type", "region", "xof_per_liter", "seq"), ["product_type", "region"]) \
        .drop("seq")
    return df.join(p, ["product_type", "region"], "left") \
        .withColumn("xof_per_liter", F.coalesce(F.col("xof_per_liter").cast(LITRES), other))


def value_receipts(receipts: DataFrame, lots: DataFrame, entities: DataFrame, prices: DataFrame | None = None,
                   fallback: int = FALLBACK_XOF_PER_LITER) -> DataFrame:
    """Collateral value of each receipt whose lot exists: litres times the first reference price
    for the lot's product in the owner's region, or the fallback price per litre."""
    cur = current_receipts(receipts.select("receipt_id", "lot_id", "owner_entity_id", "seq"))
    lot = lots_by_id(lots, "product_type", "quantity_liters")
    region = first_per_key(entities.select("entity_id", "region", "seq"), "entity_id") \
        .select(F.col("entity_id").alias("owner_entity_id"), "region")
    j = with_price(join_reduced(cur.join(lot, "lot_id"), "owner_entity_id", region), prices, fallback)
    return j.select("receipt_id", "product_type", "region", "quantity_liters", "xof_per_liter",
                    (F.col("quantity_liters") * F.col("xof_per_liter")).cast(MONEY).alias("est_value"))


def _rate(value) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(Decimal(str(value)))


def quote(est_value: Column, ltv: Column) -> tuple[Column, Column]:
    """(max advance, suggested advance) in whole XOF, truncated from exact decimal products; the
    suggestion is 80% of the exact product, not of the truncated maximum."""
    exact = est_value * ltv
    return (exact.cast("bigint"), (exact * F.lit(Decimal(SUGGESTED_SHARE))).cast("bigint"))


def quote_advances(valued: DataFrame, ltv=DEFAULT_LTV) -> DataFrame:
    """Maximum and suggested advance for every valued receipt at a loan-to-value rate."""
    mx, sug = quote(F.col("est_value"), _rate(ltv))
    return valued.select("receipt_id", "est_value", mx.alias("max_advance"), sug.alias("suggested_advance"))


def fee_and_due(amount: Column, fee_pct: Column, tenor_days: Column, ts: Column) -> tuple[Column, Column]:
    """Flat fee on the amount (exact, whatever the tenor) and the due time after the tenor."""
    fee = (amount * fee_pct).cast(MONEY)
    due = F.timestamp_add("DAY", tenor_days, ts)
    return fee, due


def advance_terms(requests: DataFrame) -> DataFrame:
    """Fee and due date of each advance request, with the form's defaults for null inputs."""
    adv = first_per_key(requests.where(F.col("command") == "advance")
                        .select("request_id", "seq", "ts", "advance_xof", "fee_pct", "tenor_days"), "request_id")
    fee, due = fee_and_due(F.col("advance_xof"), F.coalesce(F.col("fee_pct"), _rate(DEFAULT_FEE_PCT)),
                           F.coalesce(F.col("tenor_days"), F.lit(DEFAULT_TENOR_DAYS)), F.col("ts"))
    return adv.select("request_id", fee.alias("fee_xof"), due.alias("due_at"))


def outstanding_advances(advances: DataFrame, receipts: DataFrame, lots: DataFrame, as_of,
                         xof_per_liter: int = FALLBACK_XOF_PER_LITER) -> DataFrame:
    """Every active advance with the amount due, its collateral's value, whether it is overdue and
    whether the collateral has expired at `as_of`."""
    at = utc_literal(as_of)
    adv = first_per_key(advances.where(F.col("status") == "active")
                        .select("advance_id", "receipt_id", "advance_xof", "fee_xof", "due_at", "seq"), "advance_id")
    rec = current_receipts(receipts.select("receipt_id", "lot_id", "status", "expiry_ts", "seq")) \
        .select("receipt_id", "lot_id", F.col("status").alias("receipt_status"), "expiry_ts")
    lot = lots_by_id(lots, "quantity_liters")
    j = adv.join(rec, "receipt_id", "left").join(lot, "lot_id", "left")
    return j.select(
        "advance_id", "receipt_id", "receipt_status",
        (F.col("advance_xof") + F.coalesce(F.col("fee_xof"), F.lit(0))).cast(MONEY).alias("amount_due"),
        (F.col("quantity_liters") * F.lit(xof_per_liter)).cast(MONEY).alias("collateral_value"),
        (F.col("due_at") < at).alias("overdue"),
        F.coalesce(F.col("expiry_ts") < at, F.lit(False)).alias("collateral_expired"))


def rank_in_receipt(df: DataFrame, id_col: str) -> DataFrame:
    """Number the rows of each receipt by seq (1 = earliest), as a running count that stays
    parallel when one receipt holds very many rows (see operators.running)."""
    counted = running_by_key(df.withColumn("rank_unit", F.lit(1).cast("long")), "receipt_id", ["seq", id_col],
                             sums=["rank_unit"])
    return counted.withColumnRenamed("rank_unit_sum", "rank").drop("rank_unit", "rank_unit_low", "rank_unit_low_prev")


def net_to_owner(price: Column, advance: Column, fee: Column) -> Column:
    """Price less the repaid advance and its fee (null fee as 0); the price itself when no advance
    was repaid. May be negative."""
    return F.when(advance.isNull(), price).otherwise(price - (advance + F.coalesce(fee, F.lit(0)))).cast(MONEY)


def settlement_history(contracts: DataFrame, advances: DataFrame) -> DataFrame:
    """The owner's net proceeds of every settled sale. Within a receipt the n-th settled contract
    (by seq) repaid the n-th repaid advance (by seq)."""
    settled = rank_in_receipt(first_per_key(contracts.where(F.col("status") == "settled")
                                            .select("contract_id", "receipt_id", "price_xof", "seq"), "contract_id"),
                              "contract_id")
    repaid = rank_in_receipt(first_per_key(advances.where(F.col("status") == "repaid")
                                           .select("advance_id", "receipt_id", "advance_xof", "fee_xof", "seq"),
                                           "advance_id"), "advance_id").drop("seq")
    j = settled.join(repaid, ["receipt_id", "rank"], "left")
    net = net_to_owner(F.col("price_xof"), F.col("advance_xof"), F.col("fee_xof"))
    return j.select("contract_id", "receipt_id", "price_xof", F.col("advance_id").alias("repaid_advance_id"),
                    net.alias("net_to_owner_xof"),
                    F.greatest(F.lit(0).cast(MONEY), -net).cast(MONEY).alias("shortfall_xof"))


def owner_portfolio(receipts: DataFrame, lots: DataFrame, advances: DataFrame, disputes: DataFrame,
                    xof_per_liter: int = FALLBACK_XOF_PER_LITER) -> DataFrame:
    """Per owner: receipts held, open collateral value, outstanding advances and open disputes.

    Advances and disputes are first reduced to one row per receipt, then receipts to one row per
    owner; a dominant owner is absorbed by the partial aggregate before the shuffle."""
    rec = current_receipts(receipts.select("receipt_id", "owner_entity_id", "lot_id", "status", "seq"))
    lot = lots_by_id(lots, "quantity_liters")
    adv = (first_per_key(advances.where(F.col("status") == "active").select("advance_id", "receipt_id", "advance_xof",
                                                                            "seq"), "advance_id")
           .groupBy("receipt_id").agg(F.sum("advance_xof").alias("adv_xof")))
    dsp = (disputes.where(F.col("status") == "open").select("dispute_id", "receipt_id").distinct()
           .groupBy("receipt_id").agg(F.count("dispute_id").alias("n_open")))
    is_open = F.col("status").isin(*OPEN_RECEIPT_STATUSES)
    j = rec.join(lot, "lot_id", "left").join(adv, "receipt_id", "left").join(dsp, "receipt_id", "left")
    value = F.when(is_open, F.col("quantity_liters") * F.lit(xof_per_liter))
    return j.groupBy("owner_entity_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("receipts"),
        F.count_if(is_open).cast("bigint").alias("open_receipts"),
        F.coalesce(F.sum(value), F.lit(0)).cast(MONEY).alias("est_value"),
        F.coalesce(F.sum("adv_xof"), F.lit(0)).cast(MONEY).alias("active_advance_xof"),
        F.coalesce(F.sum("n_open"), F.lit(0)).cast("bigint").alias("open_disputes"))


def advances_at_risk(advances: DataFrame, receipts: DataFrame) -> DataFrame:
    """Active advances whose collateral expires before the advance falls due, or whose expiry is
    unknown: at maturity the lender would hold spoiled (or unverifiable) goods.

    uncovered_hours is how long before the due time the goods expire (null when the expiry is
    unknown); amount_due is the advance plus its fee."""
    adv = first_per_key(advances.select("advance_id", "receipt_id", "advance_xof", "fee_xof", "due_at", "status",
                                        "seq"), "advance_id").where(F.col("status") == "active")
    rec = current_receipts(receipts.select("receipt_id", "expiry_ts", "seq")).select(
        "receipt_id", F.col("expiry_ts").alias("collateral_expiry_ts"))
    j = adv.join(rec, "receipt_id", "left")
    uncovered = (F.unix_micros(F.col("due_at")) - F.unix_micros(F.col("collateral_expiry_ts"))) / F.lit(3_600_000_000)
    at_risk = F.col("collateral_expiry_ts").isNull() | (F.col("collateral_expiry_ts") < F.col("due_at"))
    return j.where(at_risk).select(
        "advance_id", "receipt_id", "due_at", "collateral_expiry_ts",
        F.when(F.col("collateral_expiry_ts").isNotNull(), uncovered).cast("double").alias("uncovered_hours"),
        (F.col("advance_xof") + F.coalesce(F.col("fee_xof"), F.lit(0))).cast(MONEY).alias("amount_due"))


# Aging buckets of overdue advances, by whole days past the due time: label, lowest day, highest day.
AGING_BUCKETS = (("current", None, 0), ("1-7", 1, 7), ("8-30", 8, 30), ("over_30", 31, None))


def advance_aging(advances: DataFrame, as_of) -> DataFrame:
    """Active advances per provider and aging bucket at `as_of`: how many, and how much is due
    (advance plus fee). Days overdue are whole days from the due time to `as_of`; advances not yet
    due, or less than a whole day past due, fall in 'current'. One partial aggregate per task,
    then one row per (provider, bucket)."""
    at = utc_literal(as_of)
    adv = first_per_key(advances.select("advance_id", "provider_id", "advance_xof", "fee_xof", "due_at", "status",
                                        "seq"), "advance_id").where(F.col("status") == "active")
    days = F.floor((F.unix_micros(at) - F.unix_micros(F.col("due_at"))) / F.lit(86_400_000_000)).cast("long")
    bucket = F.lit(None).cast("string")
    for label, low, high in reversed(AGING_BUCKETS):
        cond = F.lit(True)
        if low is not None:
            cond = cond & (days >= low)
        if high is not None:
            cond = cond & (days <= high)
        bucket = F.when(cond, F.lit(label)).otherwise(bucket)
    due = (F.col("advance_xof") + F.coalesce(F.col("fee_xof"), F.lit(0)))
    return adv.groupBy("provider_id", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("advances"), F.sum(due).cast(MONEY).alias("amount_due"))


# Reference SQL (DuckDB) for the finance jobs with default parameters (no price rows, LTV 0.70,
# check time 2025-07-01 UTC).
_FIRST = "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {k} ORDER BY seq) AS rn FROM {t}) WHERE rn = 1"

VALUE_RECEIPTS_SQL = f"""
WITH r AS ({_FIRST.format(k='receipt_id', t='dwr_receipts')}),
l AS (SELECT DISTINCT lot_id, product_type, quantity_liters FROM dairy_lots),
e AS ({_FIRST.format(k='entity_id', t='entities')})
SELECT r.receipt_id, l.product_type, e.region, l.quantity_liters, 500::DECIMAL(12,2) AS xof_per_liter,
       (l.quantity_liters * 500)::DECIMAL(20,4) AS est_value
FROM r JOIN l ON l.lot_id = r.lot_id LEFT JOIN e ON e.entity_id = r.owner_entity_id
"""

QUOTE_ADVANCES_SQL = f"""
WITH v AS ({VALUE_RECEIPTS_SQL})
SELECT receipt_id, est_value, trunc(est_value * 0.70)::BIGINT AS max_advance,
       trunc(est_value * 0.70 * 0.8)::BIGINT AS suggested_advance FROM v
"""

ADVANCE_TERMS_SQL = f"""
WITH a AS ({_FIRST.format(k='request_id', t="(SELECT * FROM requests WHERE command = 'advance')")})
SELECT request_id, (advance_xof * coalesce(fee_pct, 0.05))::DECIMAL(20,4) AS fee_xof,
       ts + to_days(coalesce(tenor_days, 7)::INTEGER) AS due_at
FROM a
"""

OUTSTANDING_ADVANCES_SQL = f"""
WITH a AS (SELECT DISTINCT advance_id, receipt_id, advance_xof, fee_xof, due_at FROM advances WHERE status = 'active'),
r AS ({_FIRST.format(k='receipt_id', t='dwr_receipts')}),
l AS (SELECT DISTINCT lot_id, quantity_liters FROM dairy_lots)
SELECT a.advance_id, a.receipt_id, r.status AS receipt_status,
       (a.advance_xof + coalesce(a.fee_xof, 0))::DECIMAL(20,4) AS amount_due,
       (l.quantity_liters * 500)::DECIMAL(20,4) AS collateral_value,
       a.due_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' AS overdue,
       coalesce(r.expiry_ts < TIMESTAMPTZ '2025-07-01 00:00:00+00', false) AS collateral_expired
FROM a LEFT JOIN r ON r.receipt_id = a.receipt_id LEFT JOIN l ON l.lot_id = r.lot_id
"""

SETTLEMENT_HISTORY_SQL = """
WITH c AS (SELECT contract_id, receipt_id, price_xof,
                  row_number() OVER (PARTITION BY receipt_id ORDER BY seq, contract_id) AS rk
           FROM (SELECT DISTINCT contract_id, receipt_id, price_xof, seq FROM sales_contracts WHERE status = 'settled')),
a AS (SELECT advance_id, receipt_id, advance_xof, fee_xof,
             row_number() OVER (PARTITION BY receipt_id ORDER BY seq, advance_id) AS rk
      FROM (SELECT DISTINCT advance_id, receipt_id, advance_xof, fee_xof, seq FROM advances WHERE status = 'repaid')),
j AS (SELECT c.contract_id, c.receipt_id, c.price_xof, a.advance_id AS repaid_advance_id,
             (CASE WHEN a.advance_id IS NULL THEN c.price_xof
                   ELSE c.price_xof - (a.advance_xof + coalesce(a.fee_xof, 0)) END)::DECIMAL(20,4) AS net_to_owner_xof
      FROM c LEFT JOIN a ON a.receipt_id = c.receipt_id AND a.rk = c.rk)
SELECT *, greatest(0, -net_to_owner_xof)::DECIMAL(20,4) AS shortfall_xof FROM j
"""

OWNER_PORTFOLIO_SQL = f"""
WITH r AS ({_FIRST.format(k='receipt_id', t='dwr_receipts')}),
l AS (SELECT DISTINCT lot_id, quantity_liters FROM dairy_lots),
a AS (SELECT receipt_id, sum(advance_xof) AS s FROM (SELECT DISTINCT advance_id, receipt_id, advance_xof FROM advances
                                                     WHERE status = 'active') GROUP BY 1),
d AS (SELECT receipt_id, count(DISTINCT dispute_id) AS n FROM disputes WHERE status = 'open' GROUP BY 1)
SELECT r.owner_entity_id, count(*) AS receipts,
       count(*) FILTER (WHERE r.status IN ('active', 'advance_active', 'pending_sale')) AS open_receipts,
       coalesce(sum(CASE WHEN r.status IN ('active', 'advance_active', 'pending_sale')
                         THEN l.quantity_liters * 500 END), 0)::DECIMAL(20,4) AS est_value,
       coalesce(sum(a.s), 0)::DECIMAL(20,4) AS active_advance_xof,
       coalesce(sum(d.n), 0)::BIGINT AS open_disputes
FROM r LEFT JOIN l ON l.lot_id = r.lot_id LEFT JOIN a ON a.receipt_id = r.receipt_id
     LEFT JOIN d ON d.receipt_id = r.receipt_id
GROUP BY 1
"""

ADVANCES_AT_RISK_SQL = f"""
WITH a AS (SELECT * FROM ({_FIRST.format(k='advance_id', t='advances')}) WHERE status = 'active'),
r AS ({_FIRST.format(k='receipt_id', t='dwr_receipts')})
SELECT a.advance_id, a.receipt_id, a.due_at, r.expiry_ts AS collateral_expiry_ts,
       CASE WHEN r.expiry_ts IS NOT NULL
            THEN (epoch_us(a.due_at) - epoch_us(r.expiry_ts)) / 3600000000.0 END AS uncovered_hours,
       (a.advance_xof + coalesce(a.fee_xof, 0))::DECIMAL(20,4) AS amount_due
FROM a LEFT JOIN r ON r.receipt_id = a.receipt_id
WHERE r.expiry_ts IS NULL OR r.expiry_ts < a.due_at
"""

ADVANCE_AGING_SQL = f"""
WITH a AS (SELECT *, floor((epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(due_at)) / 86400000000.0)::BIGINT AS d
           FROM ({_FIRST.format(k='advance_id', t='advances')}) WHERE status = 'active')
SELECT provider_id,
       CASE WHEN d <= 0 THEN 'current' WHEN d <= 7 THEN '1-7' WHEN d <= 30 THEN '8-30' ELSE 'over_30' END AS bucket,
       count(*) AS advances, sum(advance_xof + coalesce(fee_xof, 0))::DECIMAL(20,4) AS amount_due
FROM a GROUP BY 1, 2
"""
