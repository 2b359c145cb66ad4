"""Lookups split hot keys, and hand-worked cases of prices, scans, liens and printed receipts. All
rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from receiptflow.operators import access

SPLIT_EARLY = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture
def splitting(spark):
    before = {k: spark.conf.get(k, None) for k in SPLIT_EARLY}
    for k, v in SPLIT_EARLY.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("busy", ["busy", None])
def test_hot_user_is_split(splitting, busy):
    spark = splitting
    ids = spark.range(0, 40_000, 1, 8)
    user = F.when(F.col("id") % 2 == 0, F.lit(busy)).otherwise(F.concat(F.lit("u"), F.col("id") % 200))
    requests = ids.select(F.col("id").cast("string").alias("request_id"), user.alias("username"))
    accounts = spark.range(200).select(F.concat(F.lit("u"), "id").alias("username"), F.lit("owner").alias("role"),
                                       F.lit("E").alias("entity_id"), F.col("id").alias("seq"))
    df = access.with_actor(requests, accounts)
    rows = df.collect()
    assert len(rows) == 40_000 and sum(r.actor_found for r in rows) == 20_000
    assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def _receipt(receipt_id, seq=1, **fields):
    return dict(receipt_id=receipt_id, lot_id="L-1", owner_entity_id="E-OWN", custodian_id="C-1", status="active",
                seq=seq, **fields)


def test_pairs_of_platform_users_and_receipts_take_little_space(spark, tmp_path):
    users, ids = 1501, 2500
    accounts = spark.range(users).select(F.format_string("staff_%06d", "id").alias("username"), F.lit("platform").alias("role"),
                                         F.lit(None).cast("string").alias("entity_id"), F.col("id").alias("seq"))
    receipts = spark.range(ids).select(F.concat(F.lit("DWR-"), F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 20))
                                       .alias("receipt_id"), F.lit("E-1").alias("owner_entity_id"), F.col("id").alias("seq"))
    receipts = receipts.withColumn("receipt_id", F.when(F.col("seq") > 0, F.col("receipt_id")))
    access.visible_receipts(accounts, receipts).write.parquet(str(tmp_path / "pairs"))
    pairs = spark.read.parquet(str(tmp_path / "pairs"))
    assert pairs.count() == users * ids
    assert pairs.groupBy("username").agg(F.count_distinct(F.coalesce("receipt_id", F.lit("none"))).alias("n")) \
        .where(F.col("n") == ids).count() == users
    assert sum(f.stat().st_size for f in (tmp_path / "pairs").glob("*.parquet")) < 0.5 * users * ids
