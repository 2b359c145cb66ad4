"""Merkle manifest of a dataset: one root hash for all rows, and for every row a proof against it.

Rows are leaves, numbered within their group (a source). Every 16 consecutive nodes become the hash
of their hashes until one is left per group; the groups' hashes then form a tree of their own.

A node's number is a row of digits in base 16. Blocks of 4096 nodes are nested by grouping the
digits away one after another, each time with the structs of the level below inside; a block's
three levels need one shuffle. The proofs inside a block come from transforming and exploding that
nested row, without a join. The few block hashes are the nodes of the next tier, built likewise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from receiptflow.llm.text import documents
from receiptflow.operators.ordering import number_rows
from receiptflow.sources.tables import materialize

FAN = 16
LEVELS = 3
BLOCK = FAN ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def leaf_hash(*values: Column) -> Column:
    """Hash of a row: every value as its UTF-8 length, a colon and the text, or `-` for a null."""
    written = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
               for v in values]
    return F.sha2(F.concat(*written), 256)


def _nest(nodes: DataFrame) -> DataFrame:
    """Blocks (group, total, place, hash, kids) of the nodes (group, total, place, hash, item);
    `total` counts the group's nodes and `kids` nests (digit, hash, kids) down to the items."""
    digit = [F.floor(F.col("place") / FAN ** n).cast("long") % FAN for n in range(LEVELS)]
    keys = ["group", "total", "block"]
    df = nodes.select("group", "total", F.floor(F.col("place") / BLOCK).cast("long").alias("block"),
                      *[d.alias(f"digit{n}") for n, d in enumerate(digit)], "hash", F.col("item").alias("kids"))
    df = df.repartition("group", "block")
    for level in range(LEVELS):
        higher = [f"digit{n}" for n in range(level + 1, LEVELS)]
        df = df.groupBy(*keys, *higher).agg(F.sort_array(F.collect_list(F.struct(
            F.col(f"digit{level}").alias("digit"), "hash", "kids"))).alias("kids"))
        joined = F.sha2(F.array_join(F.transform("kids", lambda k: k["hash"]), ""), 256)
        df = df.withColumn("hash", F.when(F.col("total") > FAN ** level, joined).otherwise(F.get("kids", F.lit(0))["hash"]))
    return df.select("group", "total", F.col("block").alias("place"), "hash", "kids")


def _build(nodes: DataFrame) -> list[DataFrame]:
    """The tiers of blocks over the nodes, lowest first; the last has one block for each group."""
    tiers = []
    while True:
        tiers.append(materialize(_nest(nodes), "manifest"))
        if tiers[-1].where("place > 0").isEmpty():
            return tiers
        nodes = tiers[-1].select("group", F.ceil(F.col("total") / BLOCK).alias("total"), "place", "hash", F.lit(0).alias("item"))


def _unnest(blocks: DataFrame, carried: list[str]) -> DataFrame:
    """The nodes (group, place, hash, item, path) of blocks that know their own `path`: for every
    level from a node up to the root the hashes to its left and right, joined."""
    df = blocks
    for level in reversed(range(LEVELS)):
        df = df.withColumn("_all", F.transform("kids", lambda k: k["hash"]))
        beside = F.transform("kids", lambda k, i: F.struct(
            k.alias("node"), F.array_join(F.slice("_all", F.lit(1), i), "").alias("left"),
            F.array_join(F.slice("_all", i + 2, F.lit(FAN)), "").alias("right")))
        df = df.select("group", "total", "place", "path", *carried, F.explode(beside).alias("_k"))
        step = F.array(F.struct("_k.left", "_k.right"))
        df = df.select("group", "total", (F.col("place") * FAN + F.col("_k.node.digit")).alias("place"),
                       F.when(F.col("total") > FAN ** level, F.concat(step, "path")).otherwise(F.col("path")).alias("path"),
                       *carried, F.col("_k.node.hash").alias("hash"), F.col("_k.node.kids").alias("kids"))
    return df.select("group", "place", "hash", F.col("kids").alias("item"), "path", *carried)


def _descend(tiers: list[DataFrame], tops: DataFrame, carried: list[str]) -> DataFrame:
    """The nodes below `tops` (group, place, path and carried columns), one row for each group."""
    for n, blocks in enumerate(reversed(tiers)):
        df = blocks.drop("hash").join(tops.select("group", "place", "path", *carried), ["group", "place"])
        tops = _unnest(df, carried)
    return tops


def prove(leaves: DataFrame) -> DataFrame:
    """Adds `subroot`, `root` and `path` to rows with `source`, `doc_id` and `leaf` (a hash in hex).

    Sources are ordered by their UTF-8 bytes, null first, and leaves by doc_id, null first; rows
    that repeat an id are ordered by leaf and are leaves of their own. Other columns stay as they
    are. An empty table gives an empty result."""
    own = [c for c in leaves.columns if c not in ("source", "leaf")]
    rows = number_rows(leaves.select("source", "leaf", F.struct(*[F.col(f"`{c}`") for c in own]).alias("item")),
                       [F.col("source").asc_nulls_first(), F.col("item.doc_id").asc_nulls_first(), F.col("leaf")], "_at", "long")
    sources = number_rows(rows.groupBy("source").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("total")),
                          [F.col("_first")], "group", "long").withColumnRenamed("source", "_source")
    nodes = rows.join(sources, F.col("source").eqNullSafe(F.col("_source"))).select(
        "group", "total", (F.col("_at") - F.col("_first")).alias("place"), F.col("leaf").alias("hash"), "item")
    tiers = _build(nodes)
    one = F.lit(0).cast("long")
    subroots = tiers[-1].select(one.alias("group"), F.lit(sources.count()).cast("long").alias("total"),
                                (F.col("group") - 1).alias("place"), "hash", one.alias("item"))
    above = _build(subroots)
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    top = above[-1].select("group", "place", nothing.alias("path"), F.col("hash").alias("root"))
    named = materialize(_descend(above, top, ["root"]).select(
        (F.col("place") + 1).alias("group"), one.alias("place"), "path", "root", F.col("hash").alias("subroot"))
        .join(sources.select("group", F.col("_source").alias("source")), "group"), "manifest")
    found = _descend(tiers, named, ["root", "subroot", "source"])
    return found.select(*[F.col(c) if c == "source" else F.col("hash").alias("leaf") if c == "leaf" else F.col(f"item.`{c}`")
                          for c in leaves.columns], "subroot", "root", "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the hashes beside its path give."""
    return F.aggregate(path, leaf, lambda h, p: F.sha2(F.concat(p["left"], h, p["right"]), 256))


def audit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's proof, and whether it exposes a change: in about a fifth of the documents
    the text is put in lower case after the manifest was made."""
    docs = documents(spark, data_dir)
    others = [F.col(c) for c in FIELDS[:-1]]
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = docs.select("doc_id", "source", leaf_hash(*others, F.col("text")).alias("leaf"), F.when(
        changed, leaf_hash(*others, F.translate("text", UPPER, LOWER))).alias("changed"))
    folded = prove(leaves).withColumn("folded_root", fold(F.coalesce("changed", "leaf"), F.col("path")))
    beside = F.array_join(F.transform("path", lambda p: F.concat(p["left"], p["right"])), "")
    return folded.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
