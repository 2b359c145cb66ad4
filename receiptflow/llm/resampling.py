"""Resampling of documents towards a target distribution.

Documents whose words are more common in a target set than in the corpus weigh more, and a sample
without replacement follows those weights (Gumbel top-k). Word n-grams fall into hash buckets; a
bucket's gain is the logarithm of its share in the target over its share in the corpus.

N-grams are interned per slice of texts in an open-addressed table, so that a bucket is worked out
once per distinct n-gram and each occurrence only holds the number of its slot.
"""

from __future__ import annotations

import math
import zlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from receiptflow.llm.text import documents, text_slices
from receiptflow.operators.ordering import number_rows
from receiptflow.sources.tables import materialize, read_table

BUCKETS = 10_000
MAX_WORDS = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
#: Bytes to the bytes that words are read from: A-Z in lower case, ASCII other than letters and digits as a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


class GramTable:
    """Open-addressed table of n-grams. `slots` has the slot of every occurrence; `places` are the
    slots in use, with the bucket and count of each in `buckets` and `counts`."""

    def __init__(self, grams: list[bytes], n_buckets: int):
        import numpy as np
        from xxhash import xxh64_intdigest
        n = len(grams)
        mask = (1 << (2 * n + 1).bit_length()) - 1
        hashes = np.fromiter(map(xxh64_intdigest, grams), np.uint64, n)
        texts = np.fromiter(grams, object, n)
        owner = np.full(mask + 1, -1, np.int64)
        self.slots = (hashes & np.uint64(mask)).astype(np.int64)
        left = np.arange(n)
        while len(left):
            place = self.slots[left]
            free = owner[place] < 0
            owner[place[free]] = left[free]  # of several claims to a slot one stays
            held = owner[place]
            same = hashes[held] == hashes[left]
            same[same] = texts[held[same]] == texts[left[same]]
            left = left[~same]
            self.slots[left] = self.slots[left] + 1 & mask
        self.places = np.flatnonzero(owner >= 0)
        self.counts = np.bincount(self.slots, minlength=mask + 1)[self.places]
        self.buckets = np.fromiter(map(zlib.crc32, texts[owner[self.places]]), np.int64, len(self.places)) % n_buckets
        self.size = mask + 1


def _grams(texts: list[str | None], max_words: int) -> tuple[list[bytes], list[int], list[int]]:
    """All runs of 1 to `max_words` words, and per text the number of runs and of words."""
    found, counts, sizes = [], [], []
    for text in texts:
        words = text.encode().translate(WORD_BYTES).split() if text else []
        before = len(found)
        found += words
        for n in range(2, max_words + 1):
            found += map(b" ".join, zip(*(words[i:] for i in range(n))))
        counts.append(len(found) - before)
        sizes.append(len(words))
    return found, counts, sizes


def bucket_counts(texts: DataFrame, max_words: int = MAX_WORDS, n_buckets: int = BUCKETS) -> list[int]:
    """How many n-grams of all texts (column `text`) fall into each bucket. A task sends one row
    per bucket at most, so what the driver receives depends on the number of buckets only."""
    def count(batches):
        import numpy as np
        import pyarrow as pa
        total = np.zeros(n_buckets, np.int64)
        for part in text_slices(batches):
            table = GramTable(_grams(part.column(0).to_pylist(), max_words)[0], n_buckets)
            np.add.at(total, table.buckets, table.counts)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    totals = [0] * n_buckets
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """Thousandths of the logarithm of each bucket's share in the target over that in the corpus,
    rounded down, with one more n-gram in every bucket of both."""
    ours, theirs = sum(corpus) + len(corpus), sum(target) + len(target)
    return [math.floor(1000 * math.log((t + 1) * ours / ((s + 1) * theirs))) for s, t in zip(corpus, target)]


def weigh(docs: DataFrame, gains: list[int], max_words: int = MAX_WORDS) -> DataFrame:
    """(doc_id, n_words, n_features, weight): the sum of the gains of a document's n-grams."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def add(batches):
        import numpy as np
        import pyarrow as pa
        gain = np.array(shared.value, np.int64)
        for part in text_slices(batches):
            grams, counts, sizes = _grams(part.column(1).to_pylist(), max_words)
            table = GramTable(grams, len(gain))
            per_slot = np.zeros(table.size, np.int64)
            per_slot[table.places] = gain[table.buckets]
            upto = np.concatenate([[0], np.cumsum(per_slot[table.slots])])
            ends = np.cumsum(counts)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()), pa.array(upto[ends] - upto[ends - counts])],
                names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(add, "doc_id long, n_words long, n_features long, weight long")


def noise(seed: int = SEED):
    """Thousandths of a Gumbel variate per document, rounded down; it depends on the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             max_words: int = MAX_WORDS, n_buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every document: `rank` counts the drawn ones
    from 1, highest score first and smaller doc_id first among equals, and is null for the rest.

    `percent` of the documents with at least `least_words` words are drawn. A null text has no
    words and weight 0; a null doc_id comes first among equals; repeated rows are weighed and drawn
    each for itself. With an empty target every document is weighed against equal shares. An empty
    corpus gives an empty result."""
    gains = bucket_gains(bucket_counts(docs, max_words, n_buckets), bucket_counts(target, max_words, n_buckets))
    scored = materialize(weigh(docs, gains, max_words).withColumn("score", F.col("weight") + noise(seed)), "resampling")
    enough = F.col("n_words") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    ranked = number_rows(scored, [enough.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_first()], "rank", "long")
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def draw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn towards the distribution of the benchmark texts."""
    return resample(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
