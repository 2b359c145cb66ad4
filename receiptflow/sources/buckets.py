"""Tables kept in buckets by a hash of their key: a change rewrites only the buckets it touches, and
a lookup of few keys reads only theirs.

Version n of a table consists of the buckets written under `<folder>/v=<n>` and, for all others, of
those of the version before. A small list of which version holds which bucket goes with every
version. Written buckets are never changed, so an update that fails half-way or runs twice leaves
earlier versions as they were.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from receiptflow.sources.tables import COMPRESSION

BUCKETS = 64


class BucketedTable:
    """A table with the key column `key`. The number of buckets is fixed when it is created."""

    def __init__(self, spark: SparkSession, folder: str, key: str, schema: T.StructType, buckets: int = BUCKETS):
        self.spark, self.folder, self.key, self.schema, self.buckets = spark, folder, key, schema, buckets

    def bucket_of(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def _write(self, df: DataFrame, version: int, kept: dict[int, int]) -> None:
        path = os.path.join(self.folder, f"v={version}")
        bucketed = df.withColumn("bucket", self.bucket_of(self.key))
        bucketed.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path, compression=COMPRESSION)
        written = self.spark.read.schema(f"`{self.key}` string, bucket int").parquet(path).select("bucket").distinct().collect()
        rows = sorted((kept | {r.bucket: version for r in written}).items())
        self.spark.createDataFrame(rows, "bucket int, version int").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(self.folder, "held", f"v={version}"))

    def create(self, df: DataFrame, version: int = 0) -> None:
        self._write(df, version, {})

    def held(self, version: int) -> dict[int, int]:
        """Bucket -> the version that holds it, for buckets with rows."""
        return {r.bucket: r.version for r in self.spark.read.parquet(os.path.join(self.folder, "held", f"v={version}")).collect()}

    def read(self, version: int, buckets: Iterable[int] | None = None) -> DataFrame:
        """The table as of a version, or only some of its buckets."""
        held = self.held(version)
        paths = [os.path.join(self.folder, f"v={held[b]}", f"bucket={b}") for b in (held if buckets is None else held.keys() & set(buckets))]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def latest(self) -> int:
        return self.spark.read.parquet(os.path.join(self.folder, "held")).agg(F.max("v")).first()[0]

    def buckets_of(self, df: DataFrame, key: str) -> list[int]:
        """The buckets that the keys in a column fall into."""
        return [r[0] for r in df.select(self.bucket_of(key)).distinct().collect()]

    def update(self, version: int, touched: Iterable[int], rows: DataFrame) -> None:
        """Write `version` from the one before: `rows` are all rows of the touched buckets, and the
        other buckets stay."""
        kept = {b: v for b, v in self.held(version - 1).items() if b not in set(touched)}
        self._write(rows, version, kept)
