"""Mixing sources to target weights.

Every source gets a target number of words. Its documents fall into blocks by a hash of their id;
whole passes over the source come first, then permuted blocks up to the target. A splitting tree
deals the drawn blocks out to the output shards: at each node the blocks are permuted and halved,
so the blocks that each source sends left follow a multivariate hypergeometric law and the quotas
stay exact. Documents are then shuffled inside their shard only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window as W, functions as F

from receiptflow.llm.text import documents, words
from receiptflow.sources.tables import materialize

#: A source is cut into this many blocks, whatever its size.
BLOCKS = 256
MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source. Sources in code point order (null last) take the weights in turn
    and share the total size; no target exceeds `max_repeats` times its source, and what a capped
    source leaves is shared among the others by weight.

    With sources sorted by cap / weight, those before some place are capped and the rest share
    what is left in proportion to their weight; the place is the first where nobody after it
    would exceed the cap."""
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    every = W.partitionBy(F.lit(1))
    before = W.orderBy("_ratio", F.col("source").asc_nulls_last()).rowsBetween(W.unboundedPreceding, -1)
    table = F.array(*[F.lit(float(w)) for w in weights])
    df = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
          .withColumn("_w", F.get(table, (F.row_number().over(by_name) - 1) % len(weights)))
          .withColumn("_cap", F.col("source_size") * float(max_repeats))
          .withColumn("_ratio", F.col("_cap") / F.col("_w")))
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    open_weight = F.sum("_w").over(every) - F.coalesce(F.sum("_w").over(before), F.lit(0.0))
    df = df.withColumn("_level", left / open_weight)
    level = F.min(F.when(F.col("_level") <= F.col("_ratio"), F.struct("_ratio", "_level"))).over(every)["_level"]
    return df.select("source", "source_size", F.least("_cap", F.col("_w") * level).alias("target"))


def _key(seed: int, *cols: str) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def _deal(drawn: DataFrame, shards: int, seed: int) -> DataFrame:
    """Splitting tree: halve the permuted blocks of every node until there is a leaf per shard.
    `drawn` has a row per drawn block; their number is bounded by sources, blocks and passes."""
    df, level = drawn.withColumn("shard", F.lit(0)), 0
    while 1 << level < shards:
        node = W.partitionBy("shard")
        place = F.row_number().over(node.orderBy(_key(seed + level, "source", "block", "pass"), "source", "block", "pass"))
        df = df.withColumn("shard", F.col("shard") * 2 + (place * 2 > F.count(F.lit(1)).over(node)).cast("int"))
        level += 1
    return df


def mixing_plan(docs: DataFrame, shards: int = 16, seed: int = 7) -> DataFrame:
    """How often each document enters the mix and to which shards it goes.

    Columns: doc_id, source, size, source_size, target, copies, shards (one per copy). Size is the
    number of words; a null text has none. Null is a source of its own. Rows that repeat a doc_id
    are weighed and drawn separately but share their fate. An empty table gives an empty plan.
    A source's drawn words miss its target by at most half of its largest document. The draw
    depends on ids and the seed only, so reruns agree."""
    sizes = materialize(docs.select(
        "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"),
        F.pmod(_key(seed, "doc_id"), F.lit(BLOCKS)).cast("int").alias("block")), "mixing")
    targets = source_targets(sizes).withColumns({
        "_whole": F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
        .cast("int")}).withColumn("_rest", F.col("target") - F.col("_whole") * F.col("source_size"))

    order = W.partitionBy("source").orderBy(_key(seed, "source", "block"), "block")
    blocks = sizes.groupBy("source", "block").agg(F.sum("size").alias("_words"))
    blocks = (blocks.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
              .withColumn("_room", F.col("_rest") - F.coalesce(
                  F.sum("_words").over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))))
    # _room: what the last, partial pass still lacks when the block's turn comes
    blocks = materialize(blocks, "mixing")

    passes = F.sequence(F.lit(0), F.col("_whole") - F.when(F.col("_room") > 0, 0).otherwise(1))
    drawn = blocks.where((F.col("_whole") > 0) | (F.col("_room") > 0)).select("source", "block", F.explode(passes).alias("pass"))
    dealt = (_deal(drawn, shards, seed).groupBy("source", "block")
             .agg(F.sort_array(F.collect_list(F.struct("pass", "shard")))["shard"].alias("_shards")))
    blocks = blocks.join(dealt.select(F.col("source").alias("_s"), F.col("block").alias("_b"), "_shards"),
                         F.col("source").eqNullSafe(F.col("_s")) & (F.col("block") == F.col("_b")), "left")
    blocks = blocks.select(F.col("source").alias("_s"), F.col("block").alias("_b"), "source_size", "target",
                           "_whole", "_room", "_words", F.coalesce("_shards", F.array().cast("array<int>")).alias("_shards"))
    df = sizes.join(blocks, F.col("source").eqNullSafe(F.col("_s")) & (F.col("block") == F.col("_b"))).drop("_s", "_b")

    # The block in which the target is reached gives its documents one by one.
    edge = (F.col("_room") > 0) & (F.col("_room") < F.col("_words"))
    turn = W.partitionBy("source", "block").orderBy(_key(seed + 1, "doc_id"), "doc_id")
    cut = df.where(edge).withColumn("_extra", F.sum("size").over(turn) <= F.col("_room"))
    df = materialize(df.where(~edge).withColumn("_extra", F.col("_room") > 0).unionByName(cut), "mixing")

    # One more document closes most of what is then still missing.
    gaps = (df.groupBy(F.col("source").alias("_s"))
            .agg((F.max(F.col("target") - F.col("_whole") * F.col("source_size"))
                  - F.sum(F.when(F.col("_extra"), F.col("size")).otherwise(0))).alias("_gap")))
    off = F.abs(F.col("size") - F.col("_gap"))
    last = (df.where(~F.col("_extra") & (F.col("size") > 0)).join(gaps, F.col("source").eqNullSafe(F.col("_s")))
            .where(off < F.col("_gap")).groupBy("_s").agg(F.min(F.struct(off.alias("off"), "doc_id")).alias("_last")))
    df = df.join(last, F.col("source").eqNullSafe(F.col("_s")), "left")
    extra = F.col("_extra") | F.coalesce(F.col("doc_id").eqNullSafe(F.col("_last.doc_id")) & F.col("_last").isNotNull(), F.lit(False))
    copies = F.col("_whole") + extra.cast("int")
    home = F.pmod(_key(seed, "source", "block"), F.lit(shards)).cast("int")
    return df.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                     F.slice(F.concat("_shards", F.array(home)), F.lit(1), copies).alias("shards"))


def mix(docs: DataFrame, shards: int = 16, seed: int = 7) -> DataFrame:
    """The mixed corpus: each document as often as the plan says, with its columns as they came,
    dealt to shards and shuffled inside them. Rows that repeat a doc_id are each repeated alike."""
    plan = (mixing_plan(docs, shards, seed).where("copies > 0").groupBy(F.col("doc_id").alias("_id"))
            .agg(F.first("shards").alias("_shards")))
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return (row.join(plan, F.col("doc.doc_id").eqNullSafe(F.col("_id")))
            .select("doc", F.posexplode("_shards").alias("_copy", "_shard"))
            .repartition("_shard", F.pmod(F.xxhash64("doc.doc_id"), F.lit(8)))
            .sortWithinPartitions("_shard", F.xxhash64(F.lit(seed), "doc.doc_id", "_copy"))
            .select("doc.*"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target and drawn words of every document in a mix of all sources."""
    return mixing_plan(documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "shards")
