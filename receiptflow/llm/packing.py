"""Best-fit packing of tokenized documents into fixed-length training sequences.

Packing runs in supersteps, one per piece size from the largest down. In a superstep all pieces of
that size meet the gaps, sorted by size: a sweep gives them the smallest gap that is large enough,
pieces that want the same gap take their turn by rank, and the gaps shrink. Pieces of one size are
interchangeable, so a sweep needs only how many there are and how many gaps of each size are open:
at most one count per token of the sequence length. The pieces themselves get their ranks and then
their places in Spark, with no group larger than a hash bucket of one size.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window as W, functions as F

from receiptflow.llm.text import documents, text_slices
from receiptflow.sources.tables import materialize

CAPACITY = 2048
#: Words a worker remembers the token ids of before those not met again lately are forgotten.
REMEMBERED_WORDS = 450_000
#: New words that go through the tokenizer as one text.
WORDS_AT_ONCE = 64
BUCKET_ROWS = 100_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

_encoders: dict[int, WordEncoder] = {}


class WordEncoder:
    """Token ids of texts, word by word. The tokenizer must never join characters across white
    space; ids of frequent words are then looked up instead of computed again."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        special = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special}
        self.mark_id, self.mark = max(special.items(), default=(None, None))

    def _learn(self, words: list[bytes]) -> None:
        """Ids of new words. Many go through the tokenizer as one text, with a special token
        between them that none of them contains."""
        import numpy as np
        alone = [w for w in words if self.mark is None or self.mark.encode() in w]
        for word, found in zip(alone, self.tokenizer.encode_batch_fast([w.decode() for w in alone], add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()
        rest = [w for w in words if w not in self.known]
        runs = [rest[i:i + WORDS_AT_ONCE] for i in range(0, len(rest), WORDS_AT_ONCE)]
        texts = [b" ".join(run).decode().replace(" ", f" {self.mark} ") for run in runs]
        for run, found in zip(runs, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            data, ends = ids.tobytes(), [*(4 * np.flatnonzero(ids == self.mark_id)).tolist(), 4 * len(ids)]
            self.known.update(zip(run, (data[a:b] for a, b in zip([0, *(e + 4 for e in ends)], ends))))

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """For each text its ids as little-endian 32-bit numbers."""
        split = [t.encode().split() if t else [] for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.older = {}, self.known
        used = set()
        for ws in split:
            used.update(ws)
        new = used - self.known.keys()
        again = new & self.older.keys()
        self.known.update((w, self.older[w]) for w in again)
        self._learn(list(new - again))
        for ws in split:
            yield b"".join(map(self.known.__getitem__, ws))


def token_pieces(docs: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = 0,
                 with_ids: bool = False) -> DataFrame:
    """Tokenize every document, close it with `end_id` and cut what is longer than a sequence.

    One row per piece: doc_id, piece, start, length, ids_crc32 and, if asked for, `ids` (binary,
    little-endian 32-bit). A null or empty text is a piece of just the end id."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def cut(batches):
        import pyarrow as pa
        encoder = _encoders.get(shared.value.__hash__())
        if encoder is None:
            encoder = _encoders[shared.value.__hash__()] = WordEncoder(shared.value)
        for part in text_slices(batches):
            rows = [[], [], [], [], [], []]
            for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                ids += end_id.to_bytes(4, "little")
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at:at + 4 * capacity]
                    for column, value in zip(rows, (doc_id, n, at // 4, len(piece) // 4, zlib.crc32(piece), piece)):
                        column.append(value)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            names = ("doc_id", "piece", "start", "length", "ids_crc32", "ids")[:5 + with_ids]
            yield pa.RecordBatch.from_arrays([pa.array(r, k) for r, k in zip(rows, kinds)][:5 + with_ids], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES + ", ids binary" * with_ids)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Supersteps over piece sizes, largest first. Each result row (length, first, n, each,
    sequence, offset) places the pieces of that length with ranks first .. first + n - 1: `each`
    of them after one another from `offset` in every sequence from `sequence` on."""
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs of sequences (first, how many)
    sizes: list[int] = []  # free tokens for which there are runs, ascending
    placed, fresh = [], 0

    def leave(free: int, sequence: int, n: int) -> None:
        if free and n:
            if free not in gaps:
                gaps[free] = []
                bisect.insort(sizes, free)
            gaps[free].append((sequence, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                free = sizes[at]
                sequence, n = gaps[free].pop()
                if not gaps[free]:
                    del gaps[free], sizes[at]
            else:
                free, sequence, n = capacity, fresh, -(-left // (capacity // length))
                fresh += n
            each = min(free // length, left)
            used = min(n, left // each)
            placed.append((length, rank, used * each, each, sequence, capacity - free))
            rank, left = rank + used * each, left - used * each
            leave(free - each * length, sequence, used)
            leave(free, sequence + used, n - used)
    return placed


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds sequence_id and offset to rows with a `length` of 1 to `capacity` tokens; within a
    sequence, pieces lie without gaps from offset 0. Rows that repeat are each packed; an empty
    table gives an empty result."""
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    buckets = -(-sum(counts.values()) // BUCKET_ROWS) or 1
    ids = [c for c in ("doc_id", "piece", "ids_crc32") if c in pieces.columns]
    df = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*ids), F.lit(buckets)))
    before = W.partitionBy("length").orderBy("_bucket").rowsBetween(W.unboundedPreceding, -1)
    starts = (df.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
              .select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    turn = W.partitionBy("length", "_bucket").orderBy(*ids)
    df = df.withColumn("_turn", F.row_number().over(turn) - 1).join(starts, ["length", "_bucket"])
    plan = docs_plan(pieces.sparkSession, best_fit(counts, capacity))
    rank = F.col("_turn") + F.col("_before")
    df = df.withColumn("_rank", rank).join(F.broadcast(plan), (F.col("length") == F.col("_length"))
                                          & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_first") + F.col("_count")))
    nth = F.col("_rank") - F.col("_first")
    return df.select(*[F.col(f"`{c}`") for c in pieces.columns],
                     (F.col("_sequence") + F.floor(nth / F.col("_each"))).cast("long").alias("sequence_id"),
                     (F.col("_offset") + nth % F.col("_each") * F.col("length")).cast("long").alias("offset"))


def docs_plan(spark: SparkSession, placed: list[tuple]) -> DataFrame:
    """The placements as a small table; their number depends on the sequence length only."""
    return spark.createDataFrame(placed, "_length long, _first long, _count long, _each long, _sequence long, _offset long")


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Text of a tokenizer file, by default from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def pack_corpus(docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = True) -> DataFrame:
    """Pieces of all documents with their token ids and places: the `ids` of a sequence_id, joined
    by offset, are a training sequence. Without ids only the places are worked out."""
    return pack(materialize(token_pieces(docs, tokenizer_definition(tokenizer_dir), with_ids=with_ids), "packing"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in packed sequences."""
    return pack_corpus(documents(spark, data_dir), with_ids=False)
