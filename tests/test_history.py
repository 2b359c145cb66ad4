"""Double pledges on hand-worked claims, and derived prices used as reference prices."""

from receiptflow import jobs
from receiptflow.operators import finance, history
from receiptflow.sources.tables import Ledger


def test_touching_claims_make_one_stretch(spark):
    receipts = spark.sql("SELECT * FROM VALUES ('R1', 'L', 1L), ('R2', 'L', 2L), ('R3', 'M', 3L) AS t(receipt_id, lot_id, seq)")
    advances = spark.sql("""SELECT receipt_id, timestamp(s) AS created_at, timestamp(e) AS repaid_at, p AS provider_id,
        CAST(x AS DECIMAL(20,4)) AS advance_xof, CAST(NULL AS DECIMAL(20,4)) AS fee_xof FROM VALUES
        ('R1', '2025-01-01', '2025-01-20', 'A', 10), ('R2', '2025-01-05', '2025-01-10', 'B', 5), ('R3', '2025-01-01', NULL, 'A', 7),
        ('R1', '2025-01-30', '2025-01-30', 'A', 99), ('R9', '2025-01-01', NULL, 'A', 99) AS t(receipt_id, s, e, p, x)""")
    liens = spark.sql("""SELECT receipt_id, timestamp(s) AS created_at, timestamp(e) AS released_at, 'A' AS lender_id,
        CAST(x AS DECIMAL(20,4)) AS principal_xof, CAST(1 AS DECIMAL(20,4)) AS interest_xof FROM VALUES
        ('R2', '2025-01-10', '2025-01-12', 8), ('R3', '2025-02-01', NULL, 1) AS t(receipt_id, s, e, x)""")
    got = {(r.lot_id, r.started_at.day, r.ended_at and r.ended_at.day, r.claims, r.lenders, int(r.peak_xof))
           for r in history.double_pledged_periods(receipts, advances, liens).collect()}
    assert got == {("L", 5, 12, 3, 2, 19), ("M", 1, None, 2, 1, 9)}


def test_written_prices_serve_as_reference_prices(spark, small_dir, tmp_path):
    prices = jobs.market_prices(spark, small_dir, str(tmp_path))
    t = Ledger(spark, small_dir)
    valued = finance.value_receipts(t.dwr_receipts, t.dairy_lots, t.entities, spark.read.parquet(str(tmp_path / "market_prices")))
    wanted = {(r.product_type, r.region): r.xof_per_liter for r in prices.collect()}
    found = [r for r in valued.collect() if (r.product_type, r.region) in wanted]
    assert found and all(abs(float(r.xof_per_liter) - wanted[r.product_type, r.region]) <= 0.0051 for r in found)
