"""Approximate nearest neighbours with an adaptive dimension scan.

Vectors fall into lists around centroids, and a query looks into the nearest lists. There, vectors
are rotated at random and read in blocks of columns. After each block the distance so far, scaled
up to all dimensions, is an estimate whose error a random rotation bounds; a candidate is abandoned
as soon as a test finds it too far to be among the nearest. The rest are measured exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from receiptflow.sources.tables import materialize, read_table

#: Vectors the centroids are fitted on; every vector is indexed.
SAMPLE = 16_384
#: Share of all vectors that the probed lists of a query should hold. Evenly spread vectors need
#: this much for a recall well over 0.9; clustered ones would do with far less.
PROBED = 0.8
#: Vectors one task scans at a time: longer lists are cut.
SHARD = 8_192
#: Queries that meet a shard at a time, about: more come in several blocks.
QUERIES = 8_192
COLUMNS = 16
#: Standard errors by which an estimate must exceed the limit before a candidate is abandoned.
ERRORS = 3.0


def usable(vectors: DataFrame, id_column: str, column: str) -> DataFrame:
    """(vec_id, vector) as doubles, without null, zero or non-finite vectors and those whose
    length differs from most others'."""
    v = F.col(column).cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(v, lambda x: x != 0)
    df = vectors.select(F.col(id_column).cast("long").alias("vec_id"), v.alias("vector")).where(fine & F.col("vec_id").isNotNull())
    sizes = df.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").head(1)
    return df.where(F.size("vector") == (sizes[0]["d"] if sizes else 0))


def in_blocks(queries: DataFrame, n: int) -> DataFrame:
    """Adds `block`, which deals n queries (column query_id) out to blocks of about QUERIES."""
    return queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(max(1, -(-n // QUERIES)))).cast("int"))


def fit_centroids(sample, n: int, rounds: int = 8):
    """Centroids of n lists by Lloyd's algorithm over the sample."""
    import numpy as np
    centres = sample[np.linspace(0, len(sample) - 1, n).astype(int)]
    for _ in range(rounds):
        own = np.argmin((centres ** 2).sum(1) - 2 * sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        counts = np.bincount(own, minlength=n)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def scan_list(query, own_id: int, ids, vectors, turned, turn, k: int):
    """The k nearest of one list to a query as (ids, distances)."""
    import numpy as np
    q, d = query @ turn, len(query)
    left = np.flatnonzero(ids != own_id)
    far = np.zeros(len(left))
    limit, seen = np.inf, 0
    while seen < d and len(left) > k:
        stop = min(seen + COLUMNS, d)
        far += ((turned[left, seen:stop] - q[seen:stop]) ** 2).sum(1)
        if not seen:  # the nearest so far give a distance that k candidates are sure to reach
            first = left[np.argpartition(far, k - 1)[:k]]
            limit = ((vectors[first] - query) ** 2).sum(1).max()
        seen = stop
        near = far * d / seen <= limit * (1 + ERRORS / np.sqrt(seen)) ** 2 + 1e-9 * (q @ q)
        left, far = left[near], far[near]
    exact = np.sqrt(((vectors[left] - query) ** 2).sum(1))
    order = np.lexsort((ids[left], exact))[:k]
    return ids[left][order], exact[order]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k nearest vectors found by Euclidean
    distance, ties to the smaller id, without rows that have the query's own id. With fewer than k
    other vectors all are returned. A repeated row counts once; an empty table gives no rows."""
    import numpy as np
    data = materialize(usable(vectors, id_column, column).dropDuplicates(["vec_id"]), "neighbours")
    n = data.count()
    rows = data.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").collect()
    sample = np.array([r[0] for r in rows]) if rows else np.zeros((1, 1))
    asked = usable(queries, id_column, column).where(F.size("vector") == sample.shape[1]).dropDuplicates(["vec_id"])
    centres = fit_centroids(sample, max(1, min(1024, len(sample) // 16, int(n ** 0.5 / 2))))
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(sample.shape[1],) * 2))[0]

    def distances(v):
        return (centres ** 2).sum(1) - 2 * v @ centres.T

    def matrix(column):
        return column.flatten().to_numpy().reshape(len(column), -1)

    def assign(batches):
        import pyarrow as pa
        for batch in batches:
            if batch.num_rows:
                own = np.argmin(distances(matrix(batch.column(1))), axis=1).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(own), *batch.columns], names=["list", "vec_id", "vector"])

    listed = materialize(data.mapInArrow(assign, "list int, vec_id long, vector array<double>"), "neighbours")
    sizes = np.zeros(len(centres), np.int64)
    for r in listed.groupBy("list").count().collect():
        sizes[r["list"]] = r["count"]
    shards = np.maximum(1, -(-sizes // SHARD))
    wanted = max(PROBED * n, 4 * k + 1)

    def probe(batches):
        import pyarrow as pa
        for batch in batches:
            if not batch.num_rows:
                continue
            order = np.argsort(distances(matrix(batch.column(1))), axis=1, kind="stable")
            before = np.cumsum(sizes[order], axis=1) - sizes[order]
            row, at = np.nonzero((before < wanted) & (sizes[order] > 0))
            lists = order[row, at]
            times = shards[lists]
            part = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            row, lists = np.repeat(row, times), np.repeat(lists, times)
            take = pa.array(row)
            yield pa.RecordBatch.from_arrays([pa.array(lists.astype(np.int32)), pa.array(part.astype(np.int32)), batch.column(0).take(take),
                                              batch.column(1).take(take)], names=["list", "shard", "query_id", "vector"])

    def scan(left, right):
        import pyarrow as pa
        out = [[], [], []]
        if left.num_rows and right.num_rows:
            ids, vectors = left.column("vec_id").to_numpy(), matrix(left.column("vector").combine_chunks())
            turned = vectors @ turn
            for query_id, query in zip(right.column("query_id").to_pylist(), matrix(right.column("vector").combine_chunks())):
                found, far = scan_list(query, query_id, ids, vectors, turned, turn, k)
                for column, values in zip(out, (np.full(len(found), query_id), found, far)):
                    column.append(values)
        merged = [np.concatenate(c) if c else np.zeros(0) for c in out]
        return pa.table({"query_id": merged[0].astype(np.int64), "vec_id": merged[1].astype(np.int64), "score": merged[2]})

    counts = F.array(*[F.lit(int(s)) for s in shards])
    cut = listed.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.get(counts, F.col("list"))).cast("int"))
    n_asked = asked.count()
    cut = cut.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(1, -(-n_asked // QUERIES)) - 1))))
    sent = in_blocks(asked.mapInArrow(probe, "list int, shard int, query_id long, vector array<double>"), n_asked)
    keys = ("list", "shard", "block")
    found = cut.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(scan, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(F.struct("score", "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("rank", "b")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "b.vec_id", "b.score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    table = read_table(spark, data_dir, "embeddings")
    return nearest(table, table.where("vec_id % 100 = 0"))
