"""Numbering rows in a global order without pulling them into one task.

A window without PARTITION BY moves every row to a single task. Instead the rows are range-sorted
across all partitions, each partition numbers its own rows, and a table of per-partition counts
(one row per partition, so its size is bounded by the partition count) supplies the offsets.
The sorted rows are written once with their partition and local number, so the counts and the
rows come from the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from receiptflow.sources.tables import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def number_rows(df: DataFrame, order: list[Column], name: str = "pos", kind: str = "int") -> DataFrame:
    """Add `name` = 1-based position of each row in `order` (which must be a total order),
    of type `kind`."""
    ordered = materialize(df.orderBy(*order).withColumn("__part", F.spark_partition_id())
                          .withColumn("__local", F.monotonically_increasing_id()
                                      .bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))), "ordering")
    counts = ordered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select("__part", (F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")).alias("__offset"))
    out = ordered.join(F.broadcast(offsets), "__part")
    return out.withColumn(name, (F.col("__offset") + F.col("__local") + 1).cast(kind)) \
        .drop("__part", "__local", "__offset")
