"""Reading ledger tables from a folder of Parquet files, conformed to the fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from receiptflow.schemas import LEDGER_TABLES, SIDE_TABLES

#: Snapshots of tables are kept for long and hold much text that repeats, so they are packed tighter than by default.
COMPRESSION = "zstd"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name: absent ones become typed nulls, extras are dropped,
    and values that do not fit a column's type become null."""
    present = {f.name: f.dataType for f in df.schema}
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(f"`{field.name}`")
            if present[field.name] != field.dataType:
                c = c.try_cast(field.dataType)
            cols.append(c.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table stored as `<data_dir>/<name>.parquet` (a file or a folder of parts)."""
    schema = schema or LEDGER_TABLES.get(name) or SIDE_TABLES.get(name)
    df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    return conform(df, schema) if schema is not None else df


class Ledger:
    """Lazy access to the ledger tables of one folder; each attribute is a conformed DataFrame.

    The ledger's times are UTC, and months, days and Z-form texts are computed in the session
    time zone, so opening a ledger pins the session to UTC."""

    def __init__(self, spark: SparkSession, data_dir: str):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in LEDGER_TABLES or name in SIDE_TABLES:
            return self.table(name)
        raise AttributeError(name)


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write an intermediate result as a Parquet table in a fresh folder below the shared
    checkpoint folder and read it back: it is computed once, later plans start from it (lineage is
    cut, so a lost executor does not replay it) and adaptive execution sees its real size."""
    from receiptflow.session import fresh_folder
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
