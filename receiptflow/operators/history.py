"""The ledger over time: market prices, borrowers' records, goods that secured several debts at once
and sales to recall. Times are swept in order per owner, lot or tank; rows are never paired up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from receiptflow.operators.dedupe import first_per_key, join_reduced
from receiptflow.operators.ordering import number_rows
from receiptflow.operators.registry import current_receipts, lots_by_id
from receiptflow.operators.running import running_by_key
from receiptflow.schemas import MONEY

#: An owner's record is summed up in blocks of thirty days, so that a large owner spreads over tasks.
BLOCK_MICROS = 30 * 86_400_000_000
FOREVER = "9999-12-31 00:00:00"


def market_prices(contracts: DataFrame, receipts: DataFrame, lots: DataFrame, entities: DataFrame) -> DataFrame:
    """Median price per litre of settled sales for every product and owner's region. Medians are read
    off a distributed sort. Sales without a known lot, litres, product or region are left out."""
    sold = contracts.where((F.col("status") == "settled") & (F.col("price_xof") > 0)).select("contract_id", "receipt_id", "price_xof")
    receipt = current_receipts(receipts.select("receipt_id", "lot_id", "owner_entity_id", "seq")).drop("seq")
    lot = lots_by_id(lots, "product_type", "quantity_liters").where("quantity_liters > 0 and product_type is not null")
    region = first_per_key(entities.select(F.col("entity_id").alias("owner_entity_id"), "region", "seq"), "owner_entity_id").drop("seq")
    paid = (join_reduced(sold.join(receipt, "receipt_id").join(lot, "lot_id"), "owner_entity_id", region).where("region is not null")
            .select("contract_id", "product_type", "region",
                    (F.col("price_xof").cast("double") / F.col("quantity_liters").cast("double")).alias("price")))
    placed = number_rows(paid, [F.col(c) for c in ("product_type", "region", "price", "contract_id")], kind="long")
    ends = placed.groupBy(F.col("product_type").alias("_p"), F.col("region").alias("_r")).agg(
        (F.min("pos") + F.max("pos")).alias("_twice"), F.count(F.lit(1)).alias("_sales"))
    middle = placed.join(ends, (F.col("product_type") == F.col("_p")) & (F.col("region") == F.col("_r"))) \
        .where(F.abs(2 * F.col("pos") - F.col("_twice")) <= 1)
    return middle.groupBy("product_type", "region").agg(F.avg("price").alias("xof_per_liter"), F.max("_sales").alias("sales"))


def borrower_history(advances: DataFrame, receipts: DataFrame, disputes: DataFrame) -> DataFrame:
    """What the owner's record showed just before each advance: earlier advances, late ones, debt not
    yet repaid and disputes. Each advance and dispute changes the record at known times; changes are
    summed per owner and time, and the running totals before an advance's own time are its history.
    An advance on an unknown receipt has no history."""
    owner = current_receipts(receipts.select("receipt_id", "owner_entity_id", "seq")).drop("seq")
    given = join_reduced(advances, "receipt_id", owner)
    counts = ("advances", "late", "owed", "disputes")

    def change(at: Column, **values) -> Column:
        zero = {"owed": F.lit(0).cast(MONEY)}
        return F.struct(F.unix_micros(at).alias("at"), *[
            F.coalesce(values.get(c, zero.get(c, F.lit(0))), F.lit(0)).cast(MONEY if c == "owed" else "bigint").alias(c) for c in counts])

    owed = F.col("advance_xof") + F.coalesce("fee_xof", F.lit(0))
    repaid, due, start = F.col("repaid_at"), F.col("due_at"), F.col("created_at")
    changes = given.select("owner_entity_id", F.inline(F.array(
        change(start, advances=F.lit(1), owed=owed),
        change(F.when(repaid.isNull() | (repaid > due), F.greatest(start, due)), late=F.lit(1)),
        change(F.when(repaid.isNotNull(), F.greatest(start, repaid)), owed=-owed))))
    disputed = join_reduced(disputes, "receipt_id", owner).select(
        "owner_entity_id", F.inline(F.array(change(start, disputes=F.lit(1)))))
    record = (changes.unionByName(disputed).where("owner_entity_id is not null and at is not null")
              .groupBy("owner_entity_id", "at").agg(*[F.sum(c).alias(c) for c in counts]))
    before = running_by_key(record, "owner_entity_id", ["at"], sums=list(counts), block_width=BLOCK_MICROS).select(
        F.col("owner_entity_id").alias("_owner"), F.col("at").alias("_at"), *[(F.col(f"{c}_sum") - F.col(c)).alias(f"_{c}") for c in counts])
    df = given.join(before, (F.col("owner_entity_id") == F.col("_owner")) & (F.unix_micros(start) == F.col("_at")), "left")
    return df.select("advance_id", "owner_entity_id", F.col("_advances").alias("earlier_advances"), F.col("_late").alias("late_advances"),
                     F.col("_owed").cast(MONEY).alias("open_xof"), F.col("_disputes").alias("earlier_disputes"))


def double_pledged_periods(receipts: DataFrame, advances: DataFrame, liens: DataFrame) -> DataFrame:
    """Unbroken stretches of time in which two or more advances or liens ran on one lot, over all its
    receipts, with the largest sum owed at any moment. A stretch that still lasts has no end."""
    lot_of = current_receipts(receipts.select("receipt_id", "lot_id", "seq")).drop("seq")
    kinds = [(advances, "repaid_at", "provider_id", "advance_xof", "fee_xof"),
             (liens, "released_at", "lender_id", "principal_xof", "interest_xof")]
    one, other = [df.select("receipt_id", F.col("created_at").alias("start"), F.col(end).alias("stop"), F.col(lender).alias("lender"),
                            (F.col(main) + F.coalesce(F.col(extra), F.lit(0))).cast(MONEY).alias("xof"))
                  for df, end, lender, main, extra in kinds]
    claims = join_reduced(one.unionByName(other).where("stop is null or stop > start"), "receipt_id", lot_of, how="inner")
    change = lambda at, sign: F.struct(F.col(at).alias("at"), F.lit(sign).alias("n"), (F.col("xof") * sign).alias("xof"))
    marks = (claims.select("lot_id", F.inline(F.array(change("start", 1), change("stop", -1)))).where("at is not null")
             .groupBy("lot_id", "at").agg(F.sum("n").alias("n"), F.sum("xof").alias("xof")))
    order = Window.partitionBy("lot_id").orderBy("at")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    running = marks.select("lot_id", "at", F.sum("n").over(so_far).alias("n"), F.sum("xof").over(so_far).alias("xof"),
                           F.lead("at").over(order).alias("until"))
    begins = (F.col("n") >= 2) & (F.coalesce(F.lag("n").over(order), F.lit(0)) < 2)
    stretches = (running.withColumn("_begins", begins.cast("int")).withColumn("_nr", F.sum("_begins").over(so_far)).where("n >= 2")
                 .groupBy(F.col("lot_id").alias("_lot"), "_nr").agg(F.min("at").alias("started_at"), F.max_by("until", "at").alias("ended_at"),
                                                                    F.max("xof").cast(MONEY).alias("peak_xof")))
    inside = ((F.col("lot_id") == F.col("_lot")) & (F.col("ended_at").isNull() | (F.col("start") < F.col("ended_at")))
              & (F.col("stop").isNull() | (F.col("stop") > F.col("started_at"))))
    return claims.join(stretches, inside).groupBy("lot_id", "started_at").agg(
        F.first("ended_at").alias("ended_at"), F.count(F.lit(1)).alias("claims"), F.count_distinct("lender").alias("lenders"),
        F.first("peak_xof").alias("peak_xof"))


def recall_list(lots: DataFrame, receipts: DataFrame, contracts: DataFrame, orders: DataFrame) -> DataFrame:
    """Sales of goods that lay in a tank together with a lot that failed its antibiotic test.

    A lot lies in its tank from its creation until its first confirmed release or its expiry. Failed
    lots that overlap a stay are those begun before it ends less those ended when it begins, so
    running totals over each tank's times give their number without comparing lots."""
    lot_of = current_receipts(receipts.select("receipt_id", "lot_id", "seq")).drop("seq")
    confirmed = orders.where("status = 'released' and confirmed_at is not null").groupBy("receipt_id").agg(F.min("confirmed_at").alias("out"))
    left = confirmed.join(lot_of, "receipt_id").groupBy("lot_id").agg(F.min("out").alias("out"))
    stays = (join_reduced(lots_by_id(lots, "tank_id", "created_at", "expiry_ts", "antibiotic_test"), "lot_id", left)
             .select("lot_id", "tank_id", F.col("created_at").alias("begin"), F.col("out").isNotNull().alias("released"),
                     F.coalesce(F.least("out", "expiry_ts"), F.lit(FOREVER).cast("timestamp")).alias("end"),
                     F.coalesce(F.col("antibiotic_test") == "fail", F.lit(False)).cast("int").alias("failed"))
             .where("tank_id is not null and begin < end"))
    mark = lambda at, begun, ended: F.struct(F.col(at).alias("at"), begun.alias("begun"), ended.alias("ended"))
    marks = (stays.select("tank_id", F.inline(F.array(mark("begin", F.col("failed"), F.lit(0)), mark("end", F.lit(0), F.col("failed")))))
             .groupBy("tank_id", "at").agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended")))
    so_far = Window.partitionBy("tank_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("tank_id").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    totals = marks.select(F.col("tank_id").alias("_tank"), F.col("at").alias("_at"), F.sum("begun").over(so_far).alias("_begun"),
                          (F.sum("begun").over(so_far) - F.col("begun")).alias("_before"), F.sum("ended").over(so_far).alias("_ended"),
                          F.last(F.when(F.col("begun") > 0, F.col("at")), ignorenulls=True).over(later).alias("_next"))
    at_end = totals.select(F.col("_tank").alias("_tank2"), F.col("_at").alias("_at2"), F.col("_before").alias("_begun_by_end"))
    exposed = (stays.join(totals, (F.col("tank_id") == F.col("_tank")) & (F.col("begin") == F.col("_at")))
               .join(at_end, (F.col("tank_id") == F.col("_tank2")) & (F.col("end") == F.col("_at2")))
               .select("lot_id", (F.col("_begun_by_end") - F.col("_ended")).alias("failed_lots"),
                       F.when(F.col("_begun") > F.col("_ended"), F.col("begin")).otherwise(F.col("_next")).alias("exposed_at"), "released")
               .where("failed_lots > 0"))
    return (join_reduced(contracts.select("contract_id", "buyer_entity_id", "receipt_id"), "receipt_id", lot_of, how="inner")
            .join(exposed, "lot_id").select("contract_id", "buyer_entity_id", "lot_id", "failed_lots", "exposed_at", "released"))


# Reference SQL (DuckDB). It compares rows pair by pair.

_RECEIPT = "(SELECT * FROM dwr_receipts QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY seq) = 1)"

MARKET_PRICES_SQL = f"""
WITH l AS (SELECT DISTINCT lot_id, product_type, quantity_liters FROM dairy_lots WHERE quantity_liters > 0),
e AS (SELECT entity_id, region FROM entities QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY seq) = 1)
SELECT l.product_type, e.region, median(price_xof::DOUBLE / quantity_liters::DOUBLE), count(*)
FROM sales_contracts c JOIN {_RECEIPT} r USING (receipt_id) JOIN l ON l.lot_id = r.lot_id JOIN e ON entity_id = r.owner_entity_id
WHERE c.status = 'settled' AND price_xof > 0 AND product_type IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2
"""

BORROWER_HISTORY_SQL = f"""
WITH r AS {_RECEIPT}, a AS (SELECT a.*, r.owner_entity_id AS o FROM advances a LEFT JOIN r USING (receipt_id)),
d AS (SELECT a.advance_id, count(*) AS n FROM a JOIN r ON r.owner_entity_id = a.o JOIN disputes d ON d.receipt_id = r.receipt_id
      WHERE d.created_at < a.created_at GROUP BY 1),
h AS (SELECT a.advance_id, count(*) AS n, count(*) FILTER (WHERE b.due_at < a.created_at AND (b.repaid_at IS NULL OR b.repaid_at > b.due_at)) AS late,
             sum(b.advance_xof + coalesce(b.fee_xof, 0)) FILTER (WHERE b.repaid_at IS NULL OR b.repaid_at >= a.created_at) AS owed
      FROM a JOIN a b ON a.o = b.o AND b.created_at < a.created_at GROUP BY 1)
SELECT advance_id, o, CASE WHEN o IS NOT NULL THEN coalesce(h.n, 0) END, CASE WHEN o IS NOT NULL THEN coalesce(late, 0) END,
       CASE WHEN o IS NOT NULL THEN coalesce(owed, 0) END, CASE WHEN o IS NOT NULL THEN coalesce(d.n, 0) END
FROM a LEFT JOIN h USING (advance_id) LEFT JOIN d USING (advance_id)
"""

RECALL_LIST_SQL = f"""
WITH r AS {_RECEIPT},
o AS (SELECT lot_id, min(confirmed_at) AS x FROM release_orders q JOIN r USING (receipt_id) WHERE q.status = 'released' GROUP BY 1),
l AS (SELECT DISTINCT d.lot_id, tank_id, created_at AS s, coalesce(least(x, expiry_ts), TIMESTAMPTZ '9999-12-31') AS e,
             antibiotic_test AS test, x IS NOT NULL AS released FROM dairy_lots d LEFT JOIN o USING (lot_id)),
p AS (SELECT l.lot_id, count(*) AS n, min(greatest(l.s, f.s)) AS moment, any_value(l.released) AS released
      FROM l JOIN l f ON f.tank_id = l.tank_id AND f.test = 'fail' AND f.s < l.e AND l.s < f.e AND f.s < f.e AND l.s < l.e GROUP BY 1)
SELECT contract_id, buyer_entity_id, p.lot_id, n, moment, p.released FROM sales_contracts JOIN r USING (receipt_id) JOIN p ON p.lot_id = r.lot_id
"""

DOUBLE_PLEDGED_PERIODS_SQL = f"""
WITH c AS (SELECT lot_id, c.* FROM {_RECEIPT} r JOIN (
             SELECT receipt_id, created_at AS s, coalesce(repaid_at, TIMESTAMPTZ '9999-12-31') AS e, provider_id AS lender,
                    advance_xof + coalesce(fee_xof, 0) AS v FROM advances
             UNION ALL SELECT receipt_id, created_at, coalesce(released_at, TIMESTAMPTZ '9999-12-31'), lender_id,
                    principal_xof + coalesce(interest_xof, 0) FROM liens) c USING (receipt_id) WHERE s < e),
t AS (SELECT lot_id, s AS moment FROM c UNION SELECT lot_id, e FROM c),
m AS (SELECT t.lot_id, moment, count(c.s) AS n, sum(v) AS v FROM t LEFT JOIN c ON c.lot_id = t.lot_id AND s <= moment AND moment < e GROUP BY 1, 2),
b AS (SELECT *, lead(moment) OVER w AS until, n >= 2 AND coalesce(lag(n) OVER w, 0) < 2 AS first FROM m WINDOW w AS (PARTITION BY lot_id ORDER BY moment)),
g AS (SELECT *, count(*) FILTER (WHERE first) OVER (PARTITION BY lot_id ORDER BY moment) AS nr FROM b),
p AS (SELECT lot_id, min(moment) AS s, max(until) AS e, max(v) AS peak FROM g WHERE n >= 2 GROUP BY lot_id, nr)
SELECT p.lot_id, p.s, nullif(p.e, TIMESTAMPTZ '9999-12-31'), count(*), count(DISTINCT lender), any_value(peak)
FROM p JOIN c ON c.lot_id = p.lot_id AND c.s < p.e AND c.e > p.s GROUP BY 1, 2, 3
"""
