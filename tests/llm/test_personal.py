"""Personal data: patterns against their plain expressions, labels against full Viterbi, and names and
numbers that training has not seen. All people and numbers here are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest

from receiptflow.llm import personal
from receiptflow.llm.personal_examples import labelled_examples

from tests.llm.corpus import frame, rows

PATTERNS = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= sum(map(str.isdigit, m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= sum(map(str.isdigit, m)) <= 15),
)
HELD_OUT = (
    ("Please ask Mr. {Walter Quint} about it.", "person"), ("Contact: {Edda Fjord}, room 12", "person"),
    ("Frau {Helga Sturm} kommt morgen.", "person"), ("Monsieur {Guy Lambert} est ici.", "person"), ("Dear Mrs. {Olga Reed}, we are sorry.", "person"),
    ("Phone: {0171 555 9921} after six.", "telephone"), ("Reach us on {(020) 555-7781} today.", "telephone"), ("Tel. {030 5550917} im Büro", "telephone"),
    ("write to {desk at willow dot net} for details", "mailbox"), ("Email: {lamp (at) harbour (dot) org}", "mailbox"),
    ("Die IBAN lautet {AT61 1904 3002 3457 3201} bei uns.", "account"), ("Account {NL91 ABNA 0417 1643 00} is closed.", "account"),
    ("The train leaves at 9 and arrives at 11.", ""), ("It rained in Paris. Nobody was surprised.", ""), ("Chapter 4: The Long Way Home", ""),
)


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def plain(text: str) -> list[tuple[int, int, int, str]]:
    return [(place, m.start(), m.end(), kind) for place, (kind, pattern, keep) in enumerate(PATTERNS)
            for m in re.finditer(pattern, text) if keep(m[0])]


@pytest.fixture(scope="module")
def model(spark):
    return personal.train(labelled_examples(spark))


def test_patterns_find_what_their_expressions_find():
    rng, found = random.Random(4), 0
    pieces = ["+1 (743) 555-3824", "4111 1111 1111 1111", "4111111111111111", "10.2.3.4", "1.2.3.4.5.6.7.8", "256.1.1.1", "007.1.2.3", "a.b@c.d", "@", ".",
              "x_y@e-f.g.h", " ", "-", "+", "12", "é", "(", "a@b", "5105-1051-0510-5100"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 12)))
        want = plain(text)
        assert sorted(personal.pattern_spans(text)) == want, text
        found += len(want)
    assert found > 3000


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000, "1." * 150_000, "+1" + " " * 300_000, "a@" * 150_000, "1 " * 150_000):
        assert [s for s in personal.pattern_spans(text) if s[3] != "ip"] == []


def test_labels_are_those_of_full_viterbi(model):
    texts = [(t or "").encode() for _, t, *_ in rows()] + [s.replace("{", "").replace("}", "").encode() for s, _ in HELD_OUT]
    texts.append(b"Anna Keller 0171 555 2368 " * 40)
    labels, first = personal.Labeller(model).label(texts)
    several = 0
    for text, start in zip(texts, first):
        shapes = [1, *(personal.ShapeRows(model.shapes)[s] for s in text.translate(personal.SHAPES).split()), 1]
        cues = [0, *(model.cues.get(personal._cue(w), 0) for w in text.split()), 0]
        own = [sum(table[plane][row[t + step]] for table, row in ((model.shape_scores, shapes), (model.cue_scores, cues))
                   for plane, step in ((0, 0), (1, -1), (2, 1))) for t in range(1, len(shapes) - 1)]
        best, came = model.moves[0], []
        score = lambda path: sum(o[k] for o, k in zip(own, path)) + sum(model.moves[a, b] for a, b in zip([0, *path], [*path, 0]))
        for t, o in enumerate(own):
            ways = (best[:, None] + model.moves if t else best[None, :]) + o
            came.append(ways.argmax(0))
            best = ways.max(0)
        if own:
            got = labels[start:start + len(own)].tolist()
            assert abs(score(got) - (best + model.moves[:, 0]).max()) < 1e-6
            several += any(got)
    assert several >= 10


def test_unseen_names_and_numbers_are_found(spark, model):
    docs = spark.createDataFrame([(i, re.sub("[{}]", "", s)) for i, (s, _) in enumerate(HELD_OUT)], "doc_id long, text string")
    got = {r.doc_id: {(s.start, s.end, s.kind) for s in r.spans} for r in personal.find_personal_data(docs, model).collect()}
    hits = wrong = 0
    for i, (sentence, kind) in enumerate(HELD_OUT):
        want = {(sentence.index("{"), sentence.index("}") - 1, kind)} if kind else set()
        strip = lambda spans: {(s, e) for s, e, k in spans}
        near = any(k == kind and abs(s - a) <= 1 and abs(e - b) <= 1 for s, e, k in got[i] for a, b, _ in want)
        hits += near
        wrong += len(strip(got[i])) - near
    assert hits >= 10 and wrong <= 2, got


def test_masked_texts_and_odd_rows(spark, model):
    data = [(1, "Mail a.b@example.com or Mr. Anna Keller."), (None, None), (2, ""), (2, "é +1 (743) 555-3824!"), (2, "é +1 (743) 555-3824!")]
    docs = spark.createDataFrame(data, "doc_id long, text string").selectExpr("text", "doc_id", "'x' AS spans", "1 AS masked")
    got = sorted((r.doc_id or 0, r.masked) for r in personal.find_personal_data(docs, model, with_masked=True).collect() if r.masked is not None)
    assert got == [(1, "Mail [EMAIL] or Mr. [PERSON]."), (2, ""), (2, "é [PHONE]!"), (2, "é [PHONE]!")]
    assert personal.find_personal_data(docs.where("false"), model).collect() == []


def test_report_sums_up_the_spans(spark, tmp_path):
    data = [*rows(), (70_001, "é 10.0.0.1, a@b.co +1 (743) 555-3824 b@c.de 4111 1111 1111 1111", "en", "s", 1, "", 0, "")]
    frame(spark, data).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in personal.scan_documents(spark, str(tmp_path)).collect()}
    assert len(got) == len(data)
    for doc_id, text, *_ in data:
        spans = plain(text or "")
        written = ",".join(f"{k}:{s}:{e}" for _, s, e, k in spans)
        r = got[doc_id]
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s[3] == k for s in spans) for k, *_ in PATTERNS)
        assert r.base_sha256 == hashlib.sha256(written.encode()).hexdigest() and r.spans.startswith(written)


def test_rows_that_do_not_fit_are_not_learned(spark):
    labelled = labelled_examples(spark).unionByName(spark.createDataFrame(
        [(None, None), ("two words", ["person"]), ("", [])], "text string, labels array<string>"))
    assert personal.train(labelled).kinds == ["", "account", "mailbox", "person", "telephone"]
    assert np.isfinite(personal.train(labelled, rows=40).moves).all()
