"""Books kept over the whole ledger: custodians' stock, buyers' accounts, lots pledged beyond their
worth and how far receipts get."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F, types as T

from receiptflow.functions.text import strip_ws
from receiptflow.operators.audit import merged_columns, receipt_events
from receiptflow.operators.dedupe import first_per_key, join_reduced
from receiptflow.operators.finance import with_price
from receiptflow.operators.ordering import number_rows
from receiptflow.operators.registry import current_receipts, lots_by_id
from receiptflow.schemas import MONEY

STOCK = T.DecimalType(20, 2)


def custody_stock_book(lots: DataFrame, receipts: DataFrame, orders: DataFrame) -> DataFrame:
    """Litres deposited, released, held and expired per custodian and day with a movement.

    A lot leaves with the first confirmed release order of any of its receipts. It counts as expired
    from the day its goods expire until it leaves. Each lot becomes at most four dated changes,
    which are summed per custodian and day before the running totals, so these run over days."""
    lot_of = current_receipts(receipts.select("receipt_id", "lot_id", "seq")).drop("seq")
    confirmed = orders.where((F.col("status") == "released") & F.col("confirmed_at").isNotNull()) \
        .groupBy("receipt_id").agg(F.min("confirmed_at").alias("confirmed_at"))
    left = confirmed.join(lot_of, "receipt_id").groupBy("lot_id").agg(F.to_date(F.min("confirmed_at")).alias("out"))
    df = join_reduced(lots_by_id(lots, "custodian_id", "created_at", "quantity_liters", "expiry_ts"), "lot_id", left) \
        .withColumn("day_in", F.to_date("created_at"))
    spoils = F.when(F.col("expiry_ts").isNotNull(), F.greatest("day_in", F.to_date("expiry_ts")))
    spoils = F.when(F.col("out").isNull() | (spoils < F.col("out")), spoils)
    q, none = F.col("quantity_liters"), F.lit(0).cast("decimal(12,2)")

    def change(day, into=none, out=none, expired=none, moves=False):
        return F.struct(day.alias("day"), into.alias("deposited"), out.alias("released"),
                        expired.cast("decimal(13,2)").alias("expired"), F.lit(moves).alias("moves"))

    changes = F.array(change(F.col("day_in"), into=q, moves=True), change(F.col("out"), out=q, moves=True),
                      change(spoils, expired=q), change(F.when(spoils.isNotNull(), F.col("out")), expired=-q))
    days = (df.select("custodian_id", F.inline(changes)).where(F.col("day").isNotNull()).groupBy("custodian_id", "day")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(STOCK).alias(c) for c in ("deposited", "released", "expired")],
                 F.max("moves").alias("moves")))
    so_far = Window.partitionBy("custodian_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("custodian_id", "day", F.col("deposited").alias("deposited_liters"),
                       F.col("released").alias("released_liters"),
                       F.sum(F.col("deposited") - F.col("released")).over(so_far).cast(STOCK).alias("closing_liters"),
                       F.sum("expired").over(so_far).cast(STOCK).alias("expired_liters"), "moves").where("moves").drop("moves")


def buyer_accounts(contracts: DataFrame, entities: DataFrame) -> DataFrame:
    """What each buyer has bought and still owes. Buyer texts match entity ids whatever their case
    and padding; contracts that match none share one row with a null entity. Contracts are summed
    per spelling before the match, so a large buyer costs a few rows there."""
    def owed(status):
        return F.when(F.col("status") == status, F.col("price_xof"))

    spelled = contracts.groupBy("buyer_entity_id").agg(
        F.count(F.lit(1)).alias("contracts"), F.sum(owed("settled")).alias("settled"),
        F.sum(owed("pending_payment")).alias("pending"),
        F.min(F.when(F.col("status") == "pending_payment", F.col("created_at"))).alias("oldest_pending_at"))
    known = first_per_key(entities.select(F.lower(strip_ws("entity_id")).alias("buyer"), "entity_id", "seq"), "buyer")
    matched = spelled.withColumn("buyer", F.lower(strip_ws("buyer_entity_id"))).join(known.drop("seq"), "buyer", "left")
    return matched.groupBy("entity_id").agg(
        F.sum("contracts").alias("contracts"), F.coalesce(F.sum("settled"), F.lit(0)).cast(MONEY).alias("settled_xof"),
        F.coalesce(F.sum("pending"), F.lit(0)).cast(MONEY).alias("pending_xof"),
        F.min("oldest_pending_at").alias("oldest_pending_at"), F.count("buyer_entity_id").alias("spellings"))


def overpledged_lots(lots: DataFrame, receipts: DataFrame, advances: DataFrame, liens: DataFrame, entities: DataFrame,
                     prices: DataFrame | None = None) -> DataFrame:
    """Lots worth less than the active advances and liens on all receipts issued for them."""
    def claims(df, name, main, extra):
        amount = F.col(main) + F.coalesce(F.col(extra), F.lit(0))
        other = "liens_xof" if name == "advances_xof" else "advances_xof"
        return df.where(F.col("status") == "active").select(
            "receipt_id", amount.cast(MONEY).alias(name), F.lit(0).cast(MONEY).alias(other))

    claimed = claims(advances, "advances_xof", "advance_xof", "fee_xof").unionByName(
        claims(liens, "liens_xof", "principal_xof", "interest_xof")).groupBy("receipt_id").agg(
        F.sum("advances_xof").alias("advances_xof"), F.sum("liens_xof").alias("liens_xof"))
    lot_of = current_receipts(receipts.select("receipt_id", "lot_id", "seq")).drop("seq")
    pledged = lot_of.join(claimed, "receipt_id", "left").groupBy("lot_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in ("advances_xof", "liens_xof")]) \
        .where(F.col("advances_xof") + F.col("liens_xof") > 0)
    region = first_per_key(entities.select(F.col("entity_id").alias("owner_entity_id"), "region", "seq"),
                           "owner_entity_id").drop("seq")
    df = lots_by_id(lots, "owner_entity_id", "product_type", "quantity_liters").join(pledged, "lot_id")
    df = with_price(join_reduced(df, "owner_entity_id", region), prices) \
        .withColumn("est_value", (F.col("quantity_liters") * F.col("xof_per_liter")).cast(MONEY))
    uncovered = (F.col("advances_xof") + F.col("liens_xof") - F.col("est_value")).cast(MONEY)
    return df.select("lot_id", "receipts", "advances_xof", "liens_xof", "est_value", uncovered.alias("uncovered_xof")) \
        .where("uncovered_xof > 0")


def receipt_cohorts(events: DataFrame) -> DataFrame:
    """Receipts by month of issue: how many were financed, sold, released or disputed, and the
    median days from issue to first sale. The median is read off a distributed sort, so a month
    with very many sales is never gathered in one task."""
    times = events.select("seq", merged_columns()["event_time"].alias("at")).groupBy("seq").agg(F.min("at").alias("at"))
    kind = F.col("event_type")

    def had(event_type):
        return F.max(kind == event_type)

    lives = (receipt_events(events).join(times, "seq").groupBy("receipt_id").agg(
        had("receipt_issued").alias("issued"), F.min(F.when(kind == "receipt_issued", F.col("at"))).alias("issued_at"),
        F.min(F.when(kind == "sale_settled", F.col("at"))).alias("sold_at"), had("advance_created").alias("financed"),
        had("sale_settled").alias("sold"), had("released").alias("released"), had("dispute_filed").alias("disputed"))
        .where("issued").withColumn("month", F.date_format("issued_at", "yyyy-MM")))
    counts = lives.groupBy("month").agg(F.count(F.lit(1)).alias("issued"), *[
        F.count_if(F.col(c)).alias(c) for c in ("financed", "sold", "released", "disputed")])
    spans = lives.select("receipt_id", F.col("month").alias("m"),
                         (F.unix_micros("sold_at") - F.unix_micros("issued_at")).alias("span")).where("span is not null")
    placed = number_rows(spans, [F.col("m"), F.col("span"), F.col("receipt_id")], kind="long")
    ends = placed.groupBy("m").agg((F.min("pos") + F.max("pos")).alias("twice"))
    middle = placed.join(ends, "m").where(F.abs(2 * F.col("pos") - F.col("twice")) <= 1) \
        .groupBy("m").agg((F.avg("span") / 86_400_000_000).alias("median_days_to_sale"))
    return counts.join(middle, F.col("month") == F.col("m"), "left").drop("m")


# Reference SQL (DuckDB).

_LOT_OF = "(SELECT receipt_id, arg_min(coalesce(lot_id, ''), seq) AS lot_id FROM dwr_receipts GROUP BY 1)"

CUSTODY_STOCK_BOOK_SQL = f"""
WITH l AS (SELECT DISTINCT lot_id, custodian_id, created_at::DATE AS d, quantity_liters AS q, expiry_ts::DATE AS e FROM dairy_lots),
o AS (SELECT r.lot_id, min(confirmed_at)::DATE AS x FROM release_orders JOIN {_LOT_OF} r USING (receipt_id)
      WHERE status = 'released' GROUP BY 1),
m AS (SELECT l.*, x FROM l LEFT JOIN o USING (lot_id)),
k AS (SELECT custodian_id, d AS day FROM m UNION SELECT custodian_id, x FROM m WHERE x IS NOT NULL)
SELECT k.custodian_id, day, coalesce(sum(q) FILTER (WHERE d = day), 0), coalesce(sum(q) FILTER (WHERE x = day), 0),
       coalesce(sum(q) FILTER (WHERE d <= day), 0) - coalesce(sum(q) FILTER (WHERE x <= day), 0),
       coalesce(sum(q) FILTER (WHERE d <= day AND (x IS NULL OR x > day) AND e <= day), 0)
FROM k JOIN m ON m.custodian_id IS NOT DISTINCT FROM k.custodian_id GROUP BY 1, 2
"""

BUYER_ACCOUNTS_SQL = """
WITH e AS (SELECT lower(trim(entity_id, E' \\t\\n\\r')) AS b, arg_min(entity_id, seq) AS entity_id FROM entities GROUP BY 1)
SELECT e.entity_id, count(*), coalesce(sum(price_xof) FILTER (WHERE status = 'settled'), 0),
       coalesce(sum(price_xof) FILTER (WHERE status = 'pending_payment'), 0),
       min(created_at) FILTER (WHERE status = 'pending_payment'), count(DISTINCT buyer_entity_id)
FROM sales_contracts LEFT JOIN e ON b = lower(trim(buyer_entity_id, E' \\t\\n\\r')) GROUP BY 1
"""

OVERPLEDGED_LOTS_SQL = f"""
WITH a AS (SELECT receipt_id, sum(advance_xof + coalesce(fee_xof, 0)) AS v FROM advances WHERE status = 'active' GROUP BY 1),
n AS (SELECT receipt_id, sum(principal_xof + coalesce(interest_xof, 0)) AS v FROM liens WHERE status = 'active' GROUP BY 1),
c AS (SELECT lot_id, count(*) AS receipts, coalesce(sum(a.v), 0) AS av, coalesce(sum(n.v), 0) AS lv
      FROM {_LOT_OF} LEFT JOIN a USING (receipt_id) LEFT JOIN n USING (receipt_id) GROUP BY 1),
l AS (SELECT DISTINCT lot_id, owner_entity_id, product_type, quantity_liters FROM dairy_lots),
e AS (SELECT entity_id, region FROM entities QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY seq) = 1),
p AS (SELECT product_type, region, arg_min(xof_per_liter, seq) AS price FROM reference_prices GROUP BY 1, 2),
v AS (SELECT lot_id, receipts, av, lv, quantity_liters * coalesce(price, 500) AS est FROM c JOIN l USING (lot_id)
      LEFT JOIN e ON entity_id = owner_entity_id LEFT JOIN p ON p.product_type = l.product_type AND p.region = e.region)
SELECT *, av + lv - est FROM v WHERE av + lv > est
"""
