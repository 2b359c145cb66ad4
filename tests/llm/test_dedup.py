"""Repeated passages, repeated byte strings and near-duplicates against brute force."""

import collections
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from receiptflow.llm import simhash, substrings, suffixes
from receiptflow.llm.graph import components
from receiptflow.llm.repeats import mixed, seen_again, sketch

from tests.llm.corpus import frame, rows


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def under(starts, width, n):
    gone = np.zeros(n, bool)
    for s in starts:
        gone[s:s + width] = True
    return gone


def test_words_of_later_passages_go(spark):
    first, want = {}, {}
    for doc_id, text, *_ in sorted(rows(), key=lambda r: r[0]):
        w = split(text)
        late = [k for k in range(len(w) - 19) if first.setdefault(tuple(w[k:k + 20]), (doc_id, k)) != (doc_id, k)]
        gone = under(late, 20, len(w))
        want[doc_id] = (len(w), int(gone.sum()), " ".join(x for x, g in zip(w, gone) if not g))
    got = {r.doc_id: (r.n_words, r.n_removed, r.clean) for r in substrings.remove_repeats(frame(spark)).collect()}
    assert got == want
    assert any(n for _, n, _ in want.values())


def test_bytes_of_repeated_strings_go(spark):
    data = [(r[0], (r[1] or "").encode()) for r in rows()]
    seen = collections.Counter(b[k:k + 200] for _, b in data for k in range(len(b) - 199))
    want = {}
    for doc_id, b in data:
        gone = under([k for k in range(len(b) - 199) if seen[b[k:k + 200]] > 1], 200, len(b))
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        want[doc_id] = (len(b), int(gone.sum()), spans, bytes(x for x, g in zip(b, gone) if not g))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.clean)) for r in suffixes.remove_repeats(frame(spark)).collect()}
    assert got == want


@pytest.mark.parametrize("n", [1 << 18, 1 << 21])
def test_sketch_passes_few_single_anchors_at_any_size(spark, n):
    docs = spark.createDataFrame([(f"{part:08d}",) for part in range(8)], "text string")

    def chosen(texts):
        return np.concatenate([mixed(np.arange(n // 8, dtype=np.uint64) + np.uint64(int(t) * n)) for t in texts])

    bits = sketch(docs, chosen, 64 / n).value
    assert seen_again(bits, chosen(["00000003"])).mean() < 0.03
    assert seen_again(sketch(docs.union(docs), chosen, 64 / n).value, chosen(["00000003"])).all()


def test_equal_stretches_are_merged_and_lone_ones_settled():
    stretches = pa.table({"anchor": [1, 1, 2, 2, 3], "several": [False] * 5, "piece": [b"a", b"a", b"b", b"c", b"d"]})
    merged = suffixes.merge_equal(stretches)
    assert merged.column("piece").to_pylist() == [b"a", b"b", b"c", b"d"]
    assert merged.column("several").to_pylist() == [True, False, False, False]
    assert suffixes.unsettled(merged).column("piece").to_pylist() == [b"b", b"c", b"d"]


@pytest.mark.parametrize("doc_id", [None, 4])
def test_repeated_bytes_go_whatever_the_ids(spark, doc_id):
    letters = np.random.default_rng(8).integers(97, 123, 1100).astype(np.uint8).tobytes().decode()
    shared, one, two = letters[:300], letters[300:700], letters[700:]
    data = [(doc_id, t, None, None, 0, "", 0, "") for t in (shared + one, two[:100] + shared)]
    got = suffixes.remove_repeats(frame(spark, data)).collect()
    assert sorted((r.n_removed, bytes(r.clean).decode()) for r in got) == sorted([(300, one), (300, two[:100])])


def test_suffixes_that_differ_late_are_told_apart():
    base = bytes(range(65, 90)) * 8
    strings = [base, base, base[:150] + b"!" + base[151:], base[:199] + b"!", base[:150] + b"!" + base[151:199] + b"?"]
    data = np.frombuffer(b"".join(strings) + bytes(16), np.uint8)
    assert suffixes.has_twin(data, np.arange(5) * 200, np.zeros(5, int)).tolist() == [True, True, False, False, False]


def brute_components(prints: dict[int, int], bits: int) -> dict[int, int]:
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def fingerprint(text):
    w = split("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    grams = [" ".join(w[k:k + 3]) for k in range(len(w) - 2)] or ([" ".join(w)] if w else [])
    h = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


@pytest.mark.parametrize("bits", [2, 8])
def test_near_duplicates_match_all_pairs(spark, bits):
    prints = {r[0]: fingerprint(r[1]) for r in rows()}
    got = simhash.near_duplicates(frame(spark), max_bits=bits).collect()
    assert {r.doc_id: r.fingerprint % 2 ** 64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == brute_components(prints, bits)


def test_vantage_point_shards_lose_no_link(spark):
    rng = np.random.default_rng(4)
    prints = rng.integers(0, 1 << 63, 300).tolist()
    prints = list({p ^ m for p in prints for m in (0, 1 << int(rng.integers(0, 60)), 3 << int(rng.integers(0, 60)))})
    edges = simhash.links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 2, leaf=16)
    labels = {r.node: r.label for r in components(edges).collect()}
    want = brute_components({p: p for p in prints}, 2)
    assert {p: labels.get(p, p) for p in prints} == want


def test_one_document_of_each_group_stays(spark):
    data = rows() + [rows()[0]]  # a row delivered twice
    kept = simhash.keep_one(frame(spark, data))
    groups = {r.component_id for r in simhash.near_duplicates(frame(spark, data)).collect()}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)
    assert kept.columns == frame(spark).columns


def test_groups_without_ids_of_their_own_keep_a_document(spark):
    texts = [f"{w} " * 30 + w[::-1] for w in ("alpha", "beta", "gamma", "delta")]
    ids = [(None, 0), (None, 0), (None, 1), (7, 2), (7, 3), (8, 3), (None, 3)]
    kept = simhash.keep_one(frame(spark, [(i, texts[t], None, None, 0, "", 0, "") for i, t in ids])).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted(zip(texts, (None, None, 7, 7)))


def test_columns_named_like_the_operators_own_stay(spark):
    docs = frame(spark).selectExpr("*", "doc AS _n", "spans AS _id", "doc AS _hash", "text AS _label", "doc AS _doc")
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns and all(r._n == r.doc == r._doc and r._label == r.text for r in kept.collect())


def test_components_of_a_long_chain(spark):
    ids = np.random.default_rng(3).permutation(60).tolist()
    got = components(spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")).collect()
    assert {r.label for r in got} == {0} and len(got) == 60


def test_empty_tables(spark):
    none = frame(spark, [])
    for result in (substrings.remove_repeats(none), suffixes.remove_repeats(none), simhash.near_duplicates(none), simhash.keep_one(none)):
        assert result.collect() == []
