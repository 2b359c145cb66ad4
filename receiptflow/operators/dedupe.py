"""Picking one row per key, the way lookups in the ledger see it.

The ledger has no enforced keys: a redelivered row repeats, and an id can reappear later with
other values. Lookups always take the row with the lowest seq (its delivery order).

Both helpers keep hot keys cheap: `first_per_key` is planned as a partial WindowGroupLimit before
the shuffle, so a key that holds a large share of the rows is reduced on the map side, and
`join_reduced` joins the result so that a hot key on the other side can be split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def first_per_key(df: DataFrame, keys: Sequence[str] | str, order: str = "seq") -> DataFrame:
    """The lowest-`order` row of every key (ties are redelivered copies, so any of them)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_last())
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def join_reduced(df: DataFrame, on: str, side: DataFrame, key: str | None = None, how: str = "left") -> DataFrame:
    """Join `side`, which has one row per text `key` (by default the column `on`), to df[on], and
    drop the key of `side`.

    A window or aggregate leaves `side` partitioned by its key. A join that reuses this has no
    shuffle of its own there, and adaptive execution then never splits a key (or null) that holds
    a large share of `df`. The key is therefore computed anew, which makes the join shuffle the
    reduced rows itself unless they are small enough to broadcast."""
    key = key or on
    side = side.select(F.concat(F.col(key), F.lit("")).alias("__key"), *[c for c in side.columns if c != key])
    return df.join(side, df[on] == side["__key"], how).drop("__key")
