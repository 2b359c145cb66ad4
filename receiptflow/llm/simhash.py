"""Near-duplicate documents by SimHash, found with vantage-point trees.

Fingerprints are partitioned by their Hamming distance to vantage points: each tree node sends
those within its radius one way and the others the other way. A search for neighbours within d bits
prunes a branch when the triangle inequality rules it out, and visits both where its ball
overlaps the boundary. Every leaf is a shard that one task searches exactly.
"""

from __future__ import annotations

from itertools import repeat

from pyspark.sql import DataFrame, SparkSession, functions as F

from receiptflow.llm.graph import components, local_roots
from receiptflow.llm.text import documents, text_slices
from receiptflow.sources.tables import materialize

SHINGLE = 3
MAX_BITS = 2
SEED = 42
#: Fingerprints the tree is grown on, and those a leaf should hold.
SAMPLE = 8192
LEAF = 1024


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, text_hash, fingerprint as a long). Words are lower-cased in A-Z only; a bit is set if more
    than half of the shingles' hashes have it. A text with fewer words than a shingle counts as
    one shingle, one without words (or null) has fingerprint 0."""
    def sign(batches):
        import numpy as np
        import pyarrow as pa
        from xxhash import xxh64_intdigest
        lower = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
        bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
        for part in text_slices(batches):
            hashes, counts = [], []
            for text in part.column(2).to_pylist():
                ws = text.encode().translate(lower).split() if text else []
                grams = zip(*(ws[i:] for i in range(shingle))) if len(ws) >= shingle else [ws] * bool(ws)
                hashes += map(xxh64_intdigest, map(b" ".join, grams), repeat(SEED))
                counts.append(max(len(ws) - shingle + 1, min(len(ws), 1)))
            n = len(counts)
            row = np.repeat(np.arange(n) * 256, counts)
            lanes = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
            found = np.zeros((n, 8), np.uint8)
            for lane in range(8):
                votes = np.bincount(row + lanes[:, lane], minlength=n * 256).reshape(n, 256) @ bits
                found[:, lane] = np.packbits(2 * votes > np.array(counts)[:, None], axis=1, bitorder="little")[:, 0]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(found.view("<i8")[:, 0])],
                                             names=["doc_id", "text_hash", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        sign, "doc_id long, text_hash long, fingerprint long")


def grow_tree(sample, leaves: int) -> list[tuple[int, int]]:
    """Vantage points and radii of a complete binary tree in breadth-first order: a node's radius
    is the median distance of the sample's fingerprints that reach it."""
    import numpy as np
    tree, groups = [], [np.asarray(sample, dtype=np.uint64)]
    while len(groups) < leaves:
        below = []
        for group in groups:
            point = group[len(group) // 2] if len(group) else np.uint64(0)
            far = np.bitwise_count(group ^ point)
            radius = int(np.median(far)) if len(group) else 32
            tree.append((int(point), radius))
            below += [group[far <= radius], group[far > radius]]
        groups = below
    return tree


def route(prints, tree: list[tuple[int, int]], reach: int):
    """(index into prints, leaf) for every leaf that a ball of `reach` bits around a fingerprint
    touches; with reach 0, the leaf that holds it."""
    import numpy as np
    at, node = np.arange(len(prints)), np.zeros(len(prints), np.int64)
    points = np.array([p for p, _ in tree], np.uint64)
    radii = np.array([r for _, r in tree], np.int64)
    for _ in range((len(tree) + 1).bit_length() - 1):
        far = np.bitwise_count(prints[at] ^ points[node]).astype(np.int64)
        near, out = far - reach <= radii[node], far + reach > radii[node]
        at, node = np.concatenate([at[near], at[out]]), np.concatenate([2 * node[near] + 1, 2 * node[out] + 2])
    return at, node - len(tree)


def links(prints: DataFrame, max_bits: int = MAX_BITS, leaf: int = LEAF) -> DataFrame:
    """Edges (a, b) that join all distinct fingerprints (column `fingerprint`) within `max_bits`
    of each other: per leaf a tree over each group of neighbours, not every pair."""
    import numpy as np
    n = prints.count()
    sample = [r[0] for r in prints.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).collect()]
    leaves = 1
    while leaves * leaf < n:
        leaves *= 2
    tree = grow_tree(np.array(sample, np.int64).view(np.uint64), leaves)

    def scatter(batches):
        import pyarrow as pa
        for batch in batches:
            own = batch.column(0).to_numpy()
            at, shard = route(own.view(np.uint64), tree, max_bits)
            home = np.zeros(len(own), np.int64)
            one, where = route(own.view(np.uint64), tree, 0)
            home[one] = where
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(own[at]), pa.array(home[at] == shard)],
                                             names=["shard", "fingerprint", "home"])

    def search(table):
        import pyarrow as pa
        every = np.unique(table.column("fingerprint").to_numpy())
        held = np.searchsorted(every, table.filter(table.column("home")).column("fingerprint").to_numpy())
        root = np.arange(len(every))
        step = max(1, 2_000_000 // max(1, len(held)))
        for start in range(0, len(every), step):
            block = every[start:start + step].view(np.uint64)
            i, j = np.nonzero(np.bitwise_count(block[:, None] ^ every[held].view(np.uint64)[None, :]) <= max_bits)
            root = local_roots(np.concatenate([i + start, np.arange(len(every))]), np.concatenate([held[j], root]), len(every))
        moved = root != np.arange(len(every))
        return pa.table({"a": every[moved], "b": every[root[moved]]})

    routed = prints.select("fingerprint").mapInArrow(scatter, "shard long, fingerprint long, home boolean")
    return routed.groupBy("shard").applyInArrow(search, "a long, b long")


def _labelled(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """Fingerprints with `_label`, which tells components apart whatever ids they hold, and the
    component's smallest doc_id."""
    signed = materialize(fingerprints(docs, shingle), "simhash")
    prints = materialize(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("_first")), "simhash")
    labels = components(links(prints, max_bits))
    groups = prints.join(labels, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("_f"), "_first", F.coalesce("label", "fingerprint").alias("_label"))
    first = groups.groupBy("_label").agg(F.min("_first").alias("component_id"))
    return signed.join(groups.join(first, "_label"), F.col("fingerprint") == F.col("_f"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents are linked when their fingerprints differ in
    at most `max_bits` bits, and a component's id is its smallest doc_id. A null doc_id gets a
    fingerprint but never names a component that has other ids. One row per input row."""
    return _labelled(docs, shingle, max_bits).select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of every component, the one with the smallest doc_id, with its columns as they
    came. Rows are told apart by id and text, so null and repeated ids cost no component its
    document; a null id is chosen only where there is no other."""
    rows = _labelled(docs, shingle, max_bits).groupBy("_label", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("_n"))
    kept = (rows.groupBy("_label").agg(F.min(F.struct(F.col("doc_id").isNull().alias("_none"), "doc_id", "text_hash", "_n")).alias("_row"))
            .select(F.col("_row.doc_id").alias("_id"), F.col("_row.text_hash").alias("_hash"), "_row._n"))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"))
    df = whole.join(kept, F.col("_doc.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("_doc.text") == F.col("_hash")))
    once, often = df.where("_n = 1"), df.where("_n > 1").dropDuplicates(["_id", "_hash"])
    return once.unionByName(often).select(*[F.col(f"_doc.`{c}`") for c in docs.columns])


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return near_duplicates(documents(spark, data_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
