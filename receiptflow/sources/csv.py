"""Headed CSV interchange for the ledger tables.

Reading: every file is read as text by header name (never by position, never inferred), then
conformed to the table's fixed schema: absent columns become null, extra ones are dropped, and
text that does not fit a column's type becomes null while its row is kept. An absent file gives an
empty table (a dimension table can be seeded in its place); a header-only file stays empty.

Writing: headed UTF-8 CSV, one folder of part files per table, with options that read back to the
same rows: nulls are written as nothing and empty text as "", quotes are doubled, values keep
their blanks, newlines, tabs and commas, timestamps keep microseconds in UTC ('Z') and decimals
keep their scale.

Large files are read by many tasks, although values can hold line breaks (see `csv_rows`).
"""

from __future__ import annotations

import csv
import os

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.errors import AnalysisException

from receiptflow.schemas import LEDGER_TABLES, REQUIRED_ACCOUNT_COLUMNS
from receiptflow.sources.csv_rows import csv_blocks, csv_rows, first_row
from receiptflow.sources.tables import conform

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# A null marker that cannot occur in text, so that unquoted empty fields read as null and quoted
# empty fields as empty text.
_READ_NULL = "\u0000"

READ_OPTIONS = {
    "multiLine": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": _READ_NULL, "emptyValue": "", "mode": "PERMISSIVE",
}
WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}

DIMENSION_TABLES = ("entities", "custodians", "tanks", "accounts")


class MissingColumnsError(ValueError):
    """A table file lacks columns the ledger cannot work without."""


def _text_cast(col, dtype: T.DataType):
    """Text to the column's type; text that does not fit becomes null."""
    return col if isinstance(dtype, T.StringType) else col.try_cast(dtype)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame | None:
    """All columns of a headed CSV file (or folder of parts with equal headers) as text; None when
    the path is absent. A file without a header has no columns."""
    try:
        blocks = csv_blocks(spark, path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
    rows = csv_rows(spark, path, blocks)
    head = first_row(rows, blocks)
    if head is None:
        return spark.createDataFrame([], T.StructType())
    names = next(csv.reader([head.lstrip("\ufeff")]))
    fields = ", ".join(f"`{name.replace('`', '``')}` STRING" for name in names)
    return rows.where("block > 0 OR row > 0").select(F.from_csv("text", fields, READ_OPTIONS).alias("r")).select("r.*")


def conform_text(df: DataFrame, schema: T.StructType) -> tuple[DataFrame, list[str]]:
    """Conform text columns to `schema` by name; also return the schema columns absent from `df`."""
    present = set(df.columns)
    cols, missing = [], []
    for field in schema.fields:
        if field.name in present:
            cols.append(_text_cast(F.col(f"`{field.name}`"), field.dataType).alias(field.name))
        else:
            missing.append(field.name)
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols), sorted(missing)


def read_ledger_csv(spark: SparkSession, path: str, schema: T.StructType,
                    required: tuple[str, ...] = ()) -> tuple[DataFrame | None, list[str]]:
    """One table from CSV; (None, all columns) when the file is absent. Raises
    MissingColumnsError naming required columns the file lacks."""
    raw = read_csv_text(spark, path)
    if raw is None:
        return None, sorted(schema.fieldNames())
    df, missing = conform_text(raw, schema)
    lacking = sorted(set(required) & set(missing))
    if lacking:
        raise MissingColumnsError(f"{os.path.basename(path)} lacks required columns: {', '.join(lacking)}")
    return df, missing


def write_csv(df: DataFrame, path: str) -> None:
    df.write.options(**WRITE_OPTIONS).mode("overwrite").csv(path)


def seed_if_absent(spark: SparkSession, path: str, schema: T.StructType, seed: DataFrame | None = None) -> DataFrame:
    """The table at `path`; when no file exists there, `seed` (or an empty table) is written
    first. An existing table, even an empty one, is never replaced."""
    df, _ = read_ledger_csv(spark, path, schema)
    if df is not None:
        return df
    rows = conform(seed, schema) if seed is not None else spark.createDataFrame([], schema)
    write_csv(rows, path)
    df, _ = read_ledger_csv(spark, path, schema)
    return df


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.csv")


def load_ledger_csv(spark: SparkSession, csv_dir: str, output_dir: str | None = None,
                    seeds: dict[str, DataFrame] | None = None) -> DataFrame:
    """Ingest every ledger table from `<csv_dir>/<table>.csv` into its typed schema.

    Dimension tables whose file is absent are seeded (with `seeds[name]`, else empty). Conformed
    tables are written as Parquet under `output_dir` when given. Returns one row per table: rows
    read and the schema columns missing from its file."""
    seeds = seeds or {}
    summary = []
    for name, schema in LEDGER_TABLES.items():
        path = table_path(csv_dir, name)
        required = REQUIRED_ACCOUNT_COLUMNS if name == "accounts" else ()
        df, missing = read_ledger_csv(spark, path, schema, required)
        if df is None:
            if name in DIMENSION_TABLES:
                df = seed_if_absent(spark, path, schema, seeds.get(name))
            else:
                df = spark.createDataFrame([], schema)
        if output_dir is not None:
            df.write.mode("overwrite").parquet(os.path.join(output_dir, name))
            df = spark.read.parquet(os.path.join(output_dir, name))
        summary.append((name, df.count(), missing))
    out_schema = T.StructType([T.StructField("table", T.StringType()), T.StructField("rows", T.LongType()),
                               T.StructField("missing_columns", T.ArrayType(T.StringType()))])
    return spark.createDataFrame(summary, out_schema)


def export_ledger_csv(tables: dict[str, DataFrame], output_dir: str) -> list[tuple[str, int]]:
    """Write every table as headed CSV under `<output_dir>/<table>` and return the rows written.

    `output_dir` must be a fresh folder, never one the tables are read from."""
    written = []
    for name, df in tables.items():
        path = os.path.join(output_dir, name)
        write_csv(df, path)
        written.append((name, df.count()))
    return written
