"""Tanks and intake-side views: the tank directory, the tanks offered at intake and the lots
ready for receipt issue."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from receiptflow.operators.dedupe import first_per_key, join_reduced
from receiptflow.operators.ordering import number_rows
from receiptflow.operators.registry import lots_by_id


def _directory(tanks: DataFrame, custodians: DataFrame) -> DataFrame:
    cust = custodians.select("custodian_id", F.col("name").alias("custodian_name"), "region", "license_status",
                             F.col("seq").alias("custodian_seq"))
    return tanks.join(cust, "custodian_id", "left").select(
        "tank_id", "custodian_id", "status", "capacity_liters", "custodian_name", "region", "license_status",
        "custodian_seq", F.col("seq").alias("tank_seq"))


def tank_directory(tanks: DataFrame, custodians: DataFrame) -> DataFrame:
    """Every tank with its custodian's name, region and licence status.

    A tank whose custodian is null or unknown is kept with null custodian fields; a custodian id
    that repeats in the custodian table multiplies its tanks (one row per matching custodian row,
    told apart by custodian_seq)."""
    return _directory(tanks, custodians).drop("tank_seq")


def sorted_tanks(tanks: DataFrame, custodians: DataFrame) -> DataFrame:
    """The tank directory in display order: status, then capacity (nulls last in both), then the
    tank's seq and the custodian row's seq. pos numbers the rows from 1."""
    d = _directory(tanks, custodians)
    order = [F.col("status").asc_nulls_last(), F.col("capacity_liters").asc_nulls_last(),
             F.col("tank_seq").asc_nulls_last(), F.col("custodian_seq").asc_nulls_last()]
    return number_rows(d, order).select("pos", "tank_id", "custodian_seq", "status", "capacity_liters")


def custodian_tanks(tanks: DataFrame, custodians: DataFrame) -> DataFrame:
    """The tanks of each known custodian, whatever their status."""
    known = custodians.select("custodian_id").distinct()
    return tanks.join(known, "custodian_id", "inner").select("custodian_id", "tank_id", "status").distinct()


def selectable_tanks(tanks: DataFrame) -> DataFrame:
    """Tank ids offered for assignment: every non-null id, as text."""
    return tanks.where(F.col("tank_id").isNotNull()).select(F.col("tank_id").cast("string")).distinct()


def issuable_lots(lots: DataFrame, entities: DataFrame, custodians: DataFrame) -> DataFrame:
    """Active lots whose owner and custodian exist, with their names; lots already backing a
    receipt, or past expiry, are still listed."""
    lot = lots_by_id(lots, "owner_entity_id", "custodian_id", "product_type", "quantity_liters", "temp_avg_c",
                     "expiry_ts", "status").where(F.col("status") == "active")
    owner = first_per_key(entities, "entity_id").select(F.col("entity_id").alias("owner_entity_id"),
                                                        F.col("name").alias("owner_name"))
    cust = first_per_key(custodians, "custodian_id").select("custodian_id", F.col("name").alias("custodian_name"))
    with_owner = join_reduced(lot, "owner_entity_id", owner, how="inner")
    return join_reduced(with_owner, "custodian_id", cust, how="inner").select(
        "lot_id", "owner_entity_id", "owner_name", "custodian_id", "custodian_name", "product_type",
        "quantity_liters", "temp_avg_c", "expiry_ts")


TANK_DIRECTORY_SQL = """
SELECT t.tank_id, t.custodian_id, t.status, t.capacity_liters, c.name AS custodian_name, c.region,
       c.license_status, c.seq AS custodian_seq
FROM tanks t LEFT JOIN custodians c ON t.custodian_id = c.custodian_id
"""

SORTED_TANKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY t.status ASC NULLS LAST, t.capacity_liters ASC NULLS LAST,
                                      t.seq ASC, c.seq ASC NULLS LAST) AS INTEGER) AS pos,
       t.tank_id, c.seq AS custodian_seq, t.status, t.capacity_liters
FROM tanks t LEFT JOIN custodians c ON t.custodian_id = c.custodian_id
"""

CUSTODIAN_TANKS_SQL = """
SELECT DISTINCT t.custodian_id, t.tank_id, t.status
FROM tanks t WHERE t.custodian_id IN (SELECT custodian_id FROM custodians)
"""

SELECTABLE_TANKS_SQL = "SELECT DISTINCT CAST(tank_id AS VARCHAR) AS tank_id FROM tanks WHERE tank_id IS NOT NULL"

ISSUABLE_LOTS_SQL = """
WITH lot AS (SELECT DISTINCT lot_id, owner_entity_id, custodian_id, product_type, quantity_liters, temp_avg_c,
                             expiry_ts, status FROM dairy_lots),
ent AS (SELECT entity_id, name FROM (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY seq) rn
                                     FROM entities) WHERE rn = 1),
cus AS (SELECT custodian_id, name FROM (SELECT *, row_number() OVER (PARTITION BY custodian_id ORDER BY seq) rn
                                        FROM custodians) WHERE rn = 1)
SELECT l.lot_id, l.owner_entity_id, e.name AS owner_name, l.custodian_id, c.name AS custodian_name,
       l.product_type, l.quantity_liters, l.temp_avg_c, l.expiry_ts
FROM lot l JOIN ent e ON e.entity_id = l.owner_entity_id JOIN cus c ON c.custodian_id = l.custodian_id
WHERE l.status = 'active'
"""
