"""Merkle proofs and target resampling against plain Python, on tables the tests write."""

import hashlib
import math
import re
import zlib

import pytest

from receiptflow.llm import manifest, resampling

from tests.llm.corpus import frame, rows


def sha(*parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def written(v) -> str:
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


def levels(nodes: list[str]) -> list[list[str]]:
    """All levels of a tree over the nodes, from themselves to the last one left."""
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([sha(*found[-1][i:i + 16]) for i in range(0, len(found[-1]), 16)])
    return found


def beside(tree: list[list[str]], at: int) -> list[tuple[str, str]]:
    path = []
    for level in tree[:-1]:
        first = at - at % 16
        path.append(("".join(level[first:at]), "".join(level[at + 1:first + 16])))
        at //= 16
    return path


def proofs(data) -> dict:
    """doc_id -> (leaf, subroot, root, proof digest, folded root, verified)"""
    sources = sorted({r[3] for r in data}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r for r in data if r[3] == s), key=lambda r: r[0]) for s in sources}
    leaf = lambda r, text: sha(*map(written, (r[0], r[3], r[2], r[4], text)))
    trees = {s: levels([leaf(r, r[1]) for r in members[s]]) for s in sources}
    above = levels([trees[s][-1][0] for s in sources])
    found = {}
    for n, s in enumerate(sources):
        for at, r in enumerate(members[s]):
            path = beside(trees[s], at) + beside(above, n)
            text = r[1]
            if text and zlib.crc32(str(r[0]).encode()) % 5 == 0:
                text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            folded = leaf(r, text)
            for left, right in path:
                folded = sha(left, folded, right)
            found[r[0]] = (trees[s][0][at], trees[s][-1][0], above[-1][0], sha(*(x for p in path for x in p)),
                           folded, folded == above[-1][0])
    return found


def test_every_document_has_its_proof(spark, tmp_path):
    data = [(i, t and t.title(), lang, s, n, "x", 0, "") for i, t, lang, s, n, *_ in rows()]
    data += [(10_000 + i, f"Text {i}", None, "hot", None, "x", 0, "") for i in range(300)] + [(5, "Alone É", "fr", "zé", 7, "", 0, "")]
    frame(spark, data).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r[0]: tuple(r[1:]) for r in manifest.audit_documents(spark, str(tmp_path)).collect()}
    assert got == proofs(data)
    assert {v[-1] for v in got.values()} == {True, False}


@pytest.mark.parametrize("n", [1, 16, 17, 65, 70])
def test_blocks_nest_in_further_blocks(spark, monkeypatch, n):
    """With blocks of 4 nodes, 65 leaves need four tiers."""
    for name, value in (("FAN", 2), ("LEVELS", 2), ("BLOCK", 4)):
        monkeypatch.setattr(manifest, name, value)
    leaves = spark.createDataFrame([("s", i, sha(str(i)), i) for i in range(n)], "source string, doc_id long, leaf string, path_ long")
    nodes = [sha(str(i)) for i in range(n)]
    while len(nodes) > 1:
        nodes = [sha(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    got = manifest.prove(leaves).withColumn("again", manifest.fold(manifest.F.col("leaf"), manifest.F.col("path"))).collect()
    assert len(got) == n and {(r.root, r.subroot, r.again) for r in got} == {(nodes[0],) * 3}
    assert all(r.leaf == sha(str(r.doc_id)) and r.path_ == r.doc_id for r in got)


def test_proofs_of_odd_rows(spark):
    leaves = spark.createDataFrame([(None, None, "a", 1), (None, None, "a", 1), (None, 3, "b", 2), ("s", 3, "c", 3)],
                                   "source string, doc_id long, leaf string, total long")
    got = manifest.prove(leaves)
    assert sorted(r.total for r in got.collect()) == [1, 1, 2, 3]
    assert {r.root for r in got.collect()} == {sha(sha("a", "a", "b"), "c")}
    assert manifest.prove(leaves.where("false")).collect() == []


def words(text) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def features(text, most: int) -> list[bytes]:
    w = words(text)
    return [" ".join(w[i:i + n]).encode() for n in range(1, most + 1) for i in range(len(w) - n + 1)]


def drawn(data, target, most=1, buckets=10_000) -> dict:
    def count(texts):
        total = [0] * buckets
        for text in texts:
            for f in features(text, most):
                total[zlib.crc32(f) % buckets] += 1
        return total

    s, t = count([r[1] for r in data]), count(target)
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t)]
    found = {}
    for doc_id, text, *_ in data:
        f = features(text, most)
        weight = sum(gain[zlib.crc32(x) % buckets] for x in f)
        h = int(sha(f"2024:{doc_id}")[:8], 16)
        found[doc_id] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    enough = [r[0] for r in data if len(words(r[1])) >= 20]
    best = sorted(enough, key=lambda d: (-found[d][2], d))
    for rank, doc_id in enumerate(best[:10 * len(enough) // 100], 1):
        found[doc_id][3] = rank
    return {d: tuple(v) for d, v in found.items()}


def test_documents_like_the_target_are_drawn(spark, tmp_path):
    target = [rows()[0][1], rows()[5][1], None, "", "Ünique W0rds, one-two"]
    frame(spark).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r[0]: tuple(r[1:]) for r in resampling.draw_documents(spark, str(tmp_path)).collect()}
    assert got == drawn(rows(), target)
    assert sum(v[-1] is not None for v in got.values()) > 3


def test_longer_ngrams_and_few_buckets(spark):
    target = spark.createDataFrame([("aa bb cc",)], "text string")
    got = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in resampling.resample(frame(spark), target, max_words=3, n_buckets=50).collect()}
    assert got == drawn(rows(), ["aa bb cc"], 3, 50)


def test_slots_tell_equal_hashes_apart(monkeypatch):
    import xxhash
    monkeypatch.setattr(xxhash, "xxh64_intdigest", lambda g: len(g))
    grams = [b"ab", b"cd", b"ab", b"x", b"cd", b"ef", b"ab"]
    table = resampling.GramTable(grams, 1000)
    assert len(table.places) == 4 and sorted(table.counts.tolist()) == [1, 1, 2, 3]
    assert len({(g, int(s)) for g, s in zip(grams, table.slots)}) == 4


def test_draws_of_odd_tables(spark):
    df, none = frame(spark), spark.createDataFrame([], "text string")
    assert resampling.resample(df.where("false"), none).collect() == []
    twice = df.where("doc_id < 30").unionByName(df.where("doc_id < 30")).withColumn("doc_id", resampling.F.lit(None).cast("long"))
    got = resampling.resample(twice, none, percent=100, least_words=0).collect()
    assert sorted(r["rank"] for r in got) == list(range(1, twice.count() + 1))
