"""Running aggregates per key in an order, safe for keys that hold a large share of the rows.

A window partitioned by the key would put all rows of a hot key in one task. Here each key's run
is cut into blocks of the first order column (a sequence number): block = order // block_width.
Rows are distinct in that column, so a block never holds more than block_width rows, however
large the key. Each (key, block) computes its running values locally, and a summary with one row
per (key, block) carries the totals of earlier blocks into later ones; a hot key only has as many
summary rows as it has blocks. Blocks are a pure function of the row, so a recomputed task lands
every row in the same block.

Supported per row, in the key's order:
* `<c>_sum`: running sum of column c, this row included;
* `<c>_low` / `<c>_low_prev`: the lowest running sum of c so far, with / without this row
  (null before the first row);
* `<m>_max_prev`: the highest value of column m on earlier rows (null if none).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

_PART = "__block"
BLOCK_WIDTH = 1 << 16


def running_by_key(df: DataFrame, key: str, order: list[str], sums: list[str] = (), maxes: list[str] = (),
                   block_width: int = BLOCK_WIDTH) -> DataFrame:
    """`order[0]` must be an integral column with distinct values within a key."""
    parted = df.withColumn(_PART, F.floor(F.col(order[0]) / F.lit(block_width)).cast("long"))

    local = Window.partitionBy(_PART, key).orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prior = local.rowsBetween(Window.unboundedPreceding, -1)
    t = parted
    for c in sums:
        t = t.withColumn(f"__{c}_lsum", F.sum(c).over(upto))
    for c in sums:
        t = t.withColumn(f"__{c}_llow", F.min(f"__{c}_lsum").over(upto)) \
            .withColumn(f"__{c}_llow_prev", F.min(f"__{c}_lsum").over(prior))
    for m in maxes:
        t = t.withColumn(f"__{m}_lmax_prev", F.max(m).over(prior))

    aggs = []
    for c in sums:
        aggs += [F.sum(c).alias(f"__{c}_tot"), F.min(f"__{c}_lsum").alias(f"__{c}_min")]
    for m in maxes:
        aggs.append(F.max(m).alias(f"__{m}_pmax"))
    summary = t.groupBy(_PART, key).agg(*aggs) if aggs else t.select(_PART, key).distinct()
    earlier = Window.partitionBy(key).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    for c in sums:
        summary = summary.withColumn(f"__{c}_before", F.coalesce(F.sum(f"__{c}_tot").over(earlier), F.lit(0)))
        summary = summary.withColumn(f"__{c}_cand", F.col(f"__{c}_before") + F.col(f"__{c}_min"))
        summary = summary.withColumn(f"__{c}_carry_low", F.min(f"__{c}_cand").over(earlier))
    for m in maxes:
        summary = summary.withColumn(f"__{m}_carry_max", F.max(f"__{m}_pmax").over(earlier))
    carry_cols = [f"__{c}_before" for c in sums] + [f"__{c}_carry_low" for c in sums] + \
                 [f"__{m}_carry_max" for m in maxes]
    t = t.join(summary.select(_PART, key, *carry_cols), [_PART, key], "left")

    out = t
    for c in sums:
        before = F.col(f"__{c}_before")
        out = out.withColumn(f"{c}_sum", before + F.col(f"__{c}_lsum")) \
            .withColumn(f"{c}_low", F.least(F.col(f"__{c}_carry_low"), before + F.col(f"__{c}_llow"))) \
            .withColumn(f"{c}_low_prev", F.least(F.col(f"__{c}_carry_low"), before + F.col(f"__{c}_llow_prev")))
    for m in maxes:
        out = out.withColumn(f"{m}_max_prev", F.greatest(F.col(f"__{m}_carry_max"), F.col(f"__{m}_lmax_prev")))
    drop = [c for c in out.columns if c.startswith("__")]
    return out.drop(*drop)
