"""Packing and nearest-neighbour search."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from receiptflow.llm import neighbours, packing

from tests.llm.corpus import frame, rows


def test_pieces_hold_the_tokenizers_ids(spark):
    tokenizer = Tokenizer.from_str(packing.tokenizer_definition())
    got = {(r.doc_id, r.piece): r for r in packing.pack_corpus(frame(spark)).collect()}
    n = 0
    for doc_id, text, *_ in rows():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        for start in range(0, len(ids), 2048):
            r, piece = got[doc_id, start // 2048], ids[start:start + 2048]
            assert (r.start, r.length, r.ids_crc32) == (start, len(piece), zlib.crc32(piece.tobytes()))
            n += 1
    assert n == len(got)


def test_forgotten_words_are_looked_up_again(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 5)
    encoder = packing.WordEncoder(packing.tokenizer_definition())
    texts = [t for _, t, *_ in rows()]
    got = [next(encoder.encode([t])) for t in texts]
    assert got == list(packing.WordEncoder(packing.tokenizer_definition()).encode(texts))


def test_packed_sequences_hold_every_token(spark):
    tokenizer = Tokenizer.from_str(packing.tokenizer_definition())
    sequences, places = {}, {}
    for r in packing.pack_corpus(frame(spark)).orderBy("sequence_id", "offset").collect():
        sequence = sequences.setdefault(r.sequence_id, bytearray())
        assert len(sequence) == 4 * r.offset
        sequence += r.ids
        places[r.doc_id, r.piece] = r.sequence_id, r.offset, r.length
    for doc_id, text, *_ in rows():
        got = []
        for piece in range(sum(d == doc_id for d, _ in places)):
            sequence, offset, length = places[doc_id, piece]
            got += np.frombuffer(sequences[sequence], "<u4")[offset:offset + length].tolist()
        assert got == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_sequences_are_full_and_gapless(spark):
    sizes = np.random.default_rng(5).integers(1, 101, 3000).tolist() + [100] * 50
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(sizes)] + [(7, 0, sizes[7])], "doc_id long, piece int, length long")
    got = sorted((r.sequence_id, r.offset, r.length) for r in packing.pack(pieces, 100).collect())
    assert len(got) == len(sizes) + 1
    ends: dict[int, int] = {}
    for sequence, offset, length in got:
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values()) <= 100 and len(ends) <= 1.02 * sum(sizes) / 100 + 1
    assert packing.pack(pieces.where("false"), 100).collect() == []


def test_neighbours_reach_their_recall(spark):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(1500, 24))
    points[200:260] = points[0]  # copies: ties go to the smaller id
    data = [(i, v.tolist()) for i, v in enumerate(points)] + [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [1.0]), (3, points[3].tolist())]
    df = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in neighbours.nearest(df, df.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q, found in got.items():
        far = np.sqrt(((points - points[q]) ** 2).sum(1))
        far[q] = np.inf
        best = np.lexsort((np.arange(1500), far))[:10]
        hits += len({v for v, _ in found} & set(best.tolist()))
        assert all(abs(far[v] - s) < 1e-9 for v, s in found)
    assert len(got) == 30 and hits >= 0.9 * 300
    assert [v for v, _ in got[0]] == list(range(200, 210))


def test_many_queries_come_in_blocks(spark, monkeypatch):
    points = np.random.default_rng(7).normal(size=(300, 8)).tolist()
    df = spark.createDataFrame(list(enumerate(points)), "vec_id long, embedding array<double>")
    whole = sorted(map(tuple, neighbours.nearest(df, df).collect()))
    monkeypatch.setattr(neighbours, "QUERIES", 50)
    sizes = [r["count"] for r in neighbours.in_blocks(df.withColumnRenamed("vec_id", "query_id"), 300).groupBy("block").count().collect()]
    assert len(sizes) == 6 and max(sizes) < 100
    assert sorted(map(tuple, neighbours.nearest(df, df).collect())) == whole


def test_few_vectors_are_all_returned(spark):
    df = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(4)], "vec_id long, embedding array<double>")
    assert [(r.rank, r.vec_id) for r in neighbours.nearest(df, df.where("vec_id = 0")).orderBy("rank").collect()] == [(1, 1), (2, 2), (3, 3)]
    assert neighbours.nearest(df.where("false"), df).collect() == []


def test_tokenizer_folder_is_a_parameter():
    assert packing.tokenizer_definition(os.environ["TOKENIZER_DIR"]) == packing.tokenizer_definition()
