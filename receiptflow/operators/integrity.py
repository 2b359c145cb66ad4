"""References between ledger tables that lead nowhere.

Keys are conventions that nothing enforces, so ids can name rows that do not exist. The check counts
them per column and sets the rows aside.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

#: Column -> (tables that hold it, the table it refers to, that table's key).
REFERENCES = {
    "custodian_id": (("tanks", "dairy_lots", "dwr_receipts", "release_orders"), "custodians", "custodian_id"),
    "owner_entity_id": (("tanks", "dairy_lots", "dwr_receipts"), "entities", "entity_id"),
    "buyer_entity_id": (("sales_contracts", "release_orders"), "entities", "entity_id"),
    "tank_id": (("dairy_lots",), "tanks", "tank_id"),
    "lot_id": (("dwr_receipts",), "dairy_lots", "lot_id"),
    "receipt_id": (("advances", "sales_contracts", "release_orders", "disputes", "liens"), "dwr_receipts", "receipt_id"),
}
QUARANTINE = "table string, column string, value string, seq long, row string"


def dangling_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Every row whose reference leads nowhere, once per failing column: table, column, value, seq and
    the whole row as JSON. Case and white space matter, and empty text is a value. Copies of a row
    are set aside once; they are told from other rows after the join, when few are left."""
    def of(name: str, column: str, target: DataFrame, key: str) -> DataFrame:
        df = tables[name].where(F.col(column).isNotNull())
        lost = df.join(target.select(F.col(key).alias("__id")).distinct(), F.col(column) == F.col("__id"), "left_anti").distinct()
        return lost.select(F.lit(name).alias("table"), F.lit(column).alias("column"), F.col(column).alias("value"), "seq",
                           F.to_json(F.struct(*tables[name].columns)).alias("row"))

    return reduce(DataFrame.unionByName, [of(name, column, tables[target], key)
                                          for column, (names, target, key) in REFERENCES.items() for name in names])


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, column, rows, missing) of every reference. Rows that are equal in every column count
    once; only their seq and a hash of all columns are shuffled to find them."""
    def of(name: str) -> DataFrame:
        columns = [c for c, (names, _, _) in REFERENCES.items() if name in names]
        df = tables[name]
        copies = df.select("seq", F.xxhash64(*df.columns).alias("__row"), *[F.col(c).isNull().alias(c) for c in columns]).distinct()
        counts = copies.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(c) for c in columns])
        return counts.select(F.lit(name).alias("table"), "rows", F.inline(F.array(
            *[F.struct(F.lit(c).alias("column"), F.col(c).alias("missing")) for c in columns]))).select("table", "column", "rows", "missing")

    return reduce(DataFrame.unionByName, [of(name) for name in sorted({n for names, _, _ in REFERENCES.values() for n in names})])


def reference_report(tables: dict[str, DataFrame], quarantined: DataFrame) -> DataFrame:
    """One row per table and column, also where nothing is wrong."""
    lost = quarantined.groupBy("table", "column").agg(F.count(F.lit(1)).alias("dangling"))
    return row_counts(tables).join(lost, ["table", "column"], "left").select(
        "table", "column", "rows", "missing", F.coalesce("dangling", F.lit(0)).cast("long").alias("dangling"))


CHECK_LEDGER_REFERENCES_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS "table", '{column}' AS "column", count(*) AS "rows", count(*) FILTER (WHERE {column} IS NULL) AS missing,
       count(*) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {target} WHERE {key} IS NOT NULL)) AS dangling
FROM (SELECT DISTINCT * FROM {name})""" for column, (names, target, key) in REFERENCES.items() for name in names)
