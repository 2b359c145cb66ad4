"""Personal data in texts: patterns, and a linear-chain conditional random field over word shapes.

Patterns find what has a fixed form: e-mail and IP addresses, payment cards and international
phone numbers. The random field labels the words of names, local phone numbers, spelled-out mail
addresses and bank accounts from their shapes (`Aaaa`, `000-0000`), a few cue words and their
neighbours. It is trained on a small labelled table (see `personal_examples`).

Most words cannot belong to a name or number whatever their neighbours are labelled. They are
recognised from upper bounds of their scores, which is exact; Viterbi runs on the stretches between
them, many at once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import groupby, repeat

from pyspark.sql import DataFrame, SparkSession, functions as F

from receiptflow.llm.personal_examples import labelled_examples
from receiptflow.llm.text import documents, text_slices

PATTERN_KINDS = ("email", "ip", "card", "phone")
MAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]")
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A run of digits is tried once, from its first digit.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
NO_DIGIT = re.compile(r"[^0-9]+")

#: Labelled rows that training reads at most; it runs on the driver, on a part of them at each step.
LABELLED_ROWS = 5000
STEPS = 240
PARTS = 4
SMOOTHING = 0.1
REMEMBERED_SHAPES = 500_000
ROUNDS = 4
#: Longer runs of labelled words are headings or lists, not one name or number.
MOST_WORDS = 8
EDGES = "\"'.,:;!?()[]{}<>*#$%&"
#: A cue word keeps its full stop: names follow `Dr.` but not the end of a sentence.
CUE_EDGES = EDGES.replace(".", "").encode()
SHAPES = bytes(65 if 65 <= b <= 90 else 97 if b > 127 or 97 <= b <= 122 else 48 if 48 <= b <= 57 else b for b in range(256))
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
RUNS = re.compile(rb"([Aa0])\1{4,}")
REPEATS = re.compile(rb"([Aa0])\1+")
MARKS = re.compile(rb"[^Aa0]+")
SPANS = "array<struct<place:int,start:int,end:int,kind:string>>"


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(place of the kind, start, end, kind) of every match, in code points."""
    found, free = [], 0
    for m in MAIL_HOST.finditer(text) if "@" in text else ():
        start = m.start()
        while start > free and MAIL_NAME.match(text[start - 1]):
            start -= 1
        if start < m.start():
            found.append((0, start, m.end(), "email"))
            free = m.end()
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            found.append((1, m.start(), m.end(), "ip"))
    for m in CARD.finditer(text):
        digits = NO_DIGIT.sub("", m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, m.start(), m.end(), "card"))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(NO_DIGIT.sub("", m[0])) <= 15:
            found.append((3, m.start(), m.end(), "phone"))
    return found


def _shape_keys(shape: bytes) -> tuple[bytes, bytes, bytes]:
    """A word's shape from coarse to fine: without marks, with runs of one, with runs of up to four."""
    short = REPEATS.sub(rb"\1", shape)
    return b"~~" + MARKS.sub(b"", short), b"~" + short, RUNS.sub(rb"\1\1\1\1", shape)


def _cue(word: bytes) -> bytes:
    return word.translate(LOWER).strip(CUE_EDGES)


@dataclass
class Model:
    """Weights of the random field. Row 0 of each table stands for what training has not seen and
    row 1 of `shape_scores` for the edge of a text. Tables have one plane each for a word's own
    label and for the labels of the next and the previous word. Label 0 is `no personal data`."""

    kinds: list[str]
    shapes: dict[bytes, int]
    cues: dict[bytes, int]
    shape_scores: object
    cue_scores: object
    moves: object


def _log_sum(x, axis: int):
    import numpy as np
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def _marginals(scores, moves, sizes):
    """Label and label-pair probabilities of padded sentences (sentence, word, label)."""
    import numpy as np
    n, length, kinds = scores.shape
    ahead, behind = np.zeros((2, n, length, kinds))
    ahead[:, 0] = scores[:, 0] + moves[0]
    last = np.zeros((n, kinds)) + moves[:, 0]
    behind[:, -1] = last
    for t in range(1, length):
        ahead[:, t] = scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + moves, 1)
    for t in range(length - 2, -1, -1):
        step = _log_sum(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        behind[:, t] = np.where((t + 1 < sizes)[:, None], step, last)
    total = _log_sum(ahead[:, 0] + behind[:, 0], 1)[:, None, None]
    real = (np.arange(length) < sizes[:, None])[:, :, None]
    each = np.exp(np.where(real, ahead + behind - total, -np.inf))
    pairs = ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None, :] - total[..., None]
    return each, np.exp(np.where(real[:, 1:, None], pairs, -np.inf)).sum((0, 1))


def train(labelled: DataFrame, rows: int = LABELLED_ROWS) -> Model:
    """Fit the random field to at most `rows` rows of (text, labels), one label for each word and
    an empty one for words that are no personal data. Rows whose labels do not fit are left out."""
    import numpy as np
    data = [(r.text.encode(), r.labels) for r in labelled.select("text", "labels").dropna().limit(rows).collect()]
    data = [(t, y) for t, y in data if y and len(t.split()) == len(y)]
    kinds = ["", *sorted({k for _, y in data for k in y if k})]
    named = {_cue(w) for t, y in data for w, k in zip(t.split(), y) if k == "person"}
    shapes, above, cues, seen = {}, {}, {}, {}
    for text, _ in data:
        for shape, word in zip(text.translate(SHAPES).split(), map(_cue, text.split())):
            coarser = [0]
            for key in _shape_keys(shape):
                shapes.setdefault(key, len(shapes) + 2)
                above[shapes[key]] = list(coarser)
                coarser.append(shapes[key])
            seen[word] = seen.get(word, 0) + 1
            if seen[word] == 3 and word and word not in named:
                cues[word] = len(cues) + 1

    n_shapes, n = len(shapes) + 2, len(shapes) + 3 + len(cues)
    sizes = np.array([len(y) for _, y in data])
    # A word has five features (any word, three shapes, a cue), and so have the words beside it.
    used = np.full((len(data), sizes.max() + 2, 5), 1)
    used[:, :, -1] = n_shapes
    truth = np.zeros((len(data), sizes.max()), np.int64)
    for i, (text, labels) in enumerate(data):
        truth[i, :len(labels)] = [kinds.index(k or "") for k in labels]
        for t, (shape, word) in enumerate(zip(text.translate(SHAPES).split(), text.split()), 1):
            used[i, t] = [0, *(shapes[k] for k in _shape_keys(shape)), n_shapes + cues.get(_cue(word), 0)]
    used = np.stack([used[:, 1:-1], used[:, :-2] + n, used[:, 2:] + 2 * n], 2).reshape(len(data), -1, 15)
    real = np.arange(truth.shape[1]) < sizes[:, None]
    wanted = np.eye(len(kinds))[truth] * real[:, :, None]
    edge = np.zeros((len(data), 1), np.int64)
    steps = np.concatenate([edge, np.where(real, truth, 0), edge], 1)
    inside = np.arange(steps.shape[1] - 1) <= sizes[:, None]

    weights = np.zeros((3 * n + len(kinds), len(kinds)))
    first, second = np.zeros((2, *weights.shape))
    for step in range(1, STEPS + 1):
        part = slice(step % PARTS, None, PARTS)
        each, between = _marginals(weights[used[part]].sum(2), weights[3 * n:], sizes[part])
        between[0] += each[:, 0].sum(0)
        between[:, 0] += each[np.arange(len(each)), sizes[part] - 1].sum(0)
        slope = -SMOOTHING / PARTS * weights
        missed = np.repeat((wanted[part] - each)[real[part]], used.shape[2], 0)
        held = used[part][real[part]].ravel()
        for k in range(len(kinds)):
            slope[:3 * n, k] += np.bincount(held, missed[:, k], 3 * n)
        np.add.at(slope, (3 * n + steps[part, :-1][inside[part]], steps[part, 1:][inside[part]]), 1)
        slope[3 * n:] -= between
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope ** 2
        weights += 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)

    planes = weights[:3 * n].reshape(3, n, len(kinds))
    # A shape's row adds up what is coarser, so that a shape not seen has the row of a coarser one.
    shape_scores = planes[:, :n_shapes].copy()
    for row, coarser in above.items():
        shape_scores[:, row] += planes[:, coarser].sum(1)
    shape_scores[:, 1] *= 4
    return Model(kinds, shapes, cues, shape_scores, planes[:, n_shapes:], weights[3 * n:])


class ShapeRows(dict):
    """Row of the model's shape scores for every shape met so far; the empty shape is an edge."""

    def __init__(self, known: dict[bytes, int]):
        super().__init__({b"": 1})
        self.known = known

    def __missing__(self, shape: bytes) -> int:
        row = self[shape] = next((self.known[k] for k in reversed(_shape_keys(shape)) if k in self.known), 0)
        return row


class Labeller:
    """Best labels of many words at once."""

    def __init__(self, model: Model):
        self.model = model
        self.rows = ShapeRows(model.shapes)

    def label(self, texts: list[bytes]):
        """Labels of all words, with one for the edge before each text and after the last, and the
        place of each text's first word."""
        import numpy as np
        if len(self.rows) > REMEMBERED_SHAPES:
            self.rows = ShapeRows(self.model.shapes)
        shapes, words, first = [b""], [b""], []
        for text in texts:
            first.append(len(shapes))
            shapes += text.translate(SHAPES).split()
            shapes.append(b"")
            words += text.translate(LOWER).split()
            words.append(b"")
        m, n = self.model, len(shapes)
        shape = np.fromiter(map(self.rows.__getitem__, shapes), np.int64, n)
        cue = np.fromiter(map(m.cues.get, map(bytes.strip, words, repeat(CUE_EDGES)), repeat(0)), np.int64, n)
        labels = np.zeros(n, np.int64)
        beyond = lambda table: (table[..., 1:] - table[..., :1]).max(-1)
        left, right = (m.moves - m.moves[:, :1]).max(0), (m.moves - m.moves[:1]).max(1)
        bound = np.full(n, (left + right)[1:].max())
        for scores, row in ((beyond(m.shape_scores), shape), (beyond(m.cue_scores), cue)):
            bound += scores[0][row]
            bound[1:] += scores[1][row[:-1]]
            bound[:-1] += scores[2][row[1:]]
        open_ = np.flatnonzero((bound > 0) & (shape != 1))
        if not len(open_):
            return labels, first
        own = np.zeros((len(open_), len(m.kinds)))
        for table, row in ((m.shape_scores, shape), (m.cue_scores, cue)):
            own += table[0][row[open_]] + table[1][row[open_ - 1]] + table[2][row[open_ + 1]]
        alone = m.moves[0] - m.moves[0, 0], m.moves[:, 0] - m.moves[0, 0]
        for _ in range(ROUNDS):  # neighbours known to have label 0 lower the bounds of those still open
            before = np.concatenate([[False], np.diff(open_) == 1])
            after = np.concatenate([np.diff(open_) == 1, [False]])
            most = own - own[:, :1] + np.where(before[:, None], left, alone[0]) + np.where(after[:, None], right, alone[1])
            keep = (most[:, 1:] > 0).any(1)
            open_, own = open_[keep], own[keep]
            if not len(open_):
                return labels, first
        begin = np.flatnonzero(np.diff(open_, prepend=-1) != 1)
        size = np.diff(np.append(begin, len(open_)))
        order = np.argsort(-size, kind="stable")
        begin, size = begin[order], size[order]
        best = own[begin] + m.moves[0]
        came = np.zeros((len(open_), len(m.kinds)), np.int8)
        for t in range(1, size[0]):
            n = int(np.searchsorted(-size, -t))
            ways = best[:n, :, None] + m.moves
            came[begin[:n] + t] = ways.argmax(1)
            best[:n] = ways.max(1) + own[begin[:n] + t]
        now = (best + m.moves[:, 0]).argmax(1)
        chosen = np.zeros(len(open_), np.int64)
        for t in range(size[0] - 1, -1, -1):
            n = int(np.searchsorted(-size, -t))
            chosen[begin[:n] + t] = now[:n]
            now[:n] = came[begin[:n] + t, now[:n]]
        labels[open_] = chosen
        return labels, first


def _labelled_spans(text: str, labels: list[int], kinds: list[str]) -> list[tuple[int, int, int, str]]:
    """Runs of equally labelled words as spans, without punctuation at their edges."""
    places = [m.span() for m in WORD.finditer(text)]
    found, at = [], 0
    for label, run in groupby(labels):
        n = len(list(run))
        if label and n <= MOST_WORDS:
            start, end = places[at][0], places[at + n - 1][1]
            piece = text[start:end]
            start += len(piece) - len(piece.lstrip(EDGES))
            end -= len(piece) - len(piece.rstrip(EDGES))
            if start < end:
                found.append((len(PATTERN_KINDS) + label - 1, start, end, kinds[label]))
        at += n
    return found


def _masked(text: str, spans: list[tuple[int, int, int, str]]) -> str:
    parts, done = [], 0
    for start, end, kind in sorted((s, e, k) for _, s, e, k in spans):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_personal_data(docs: DataFrame, model: Model, with_masked: bool = False) -> DataFrame:
    """(doc_id, spans) for every row: spans (place, start, end, kind) in code points, end
    exclusive, ordered by kind and start. A labelled span inside a pattern's span is left out.
    `with_masked` adds the text with every span replaced by its kind in brackets.

    A null text has no spans and stays null when masked. Ids may be null and rows may repeat."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(batches):
        import numpy as np
        import pyarrow as pa
        labeller = Labeller(shared.value)
        kind = pa.list_(pa.struct([("place", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        for part in text_slices(batches):
            texts = part.column(1).to_pylist()
            labels, first = labeller.label([t.encode() if t else b"" for t in texts])
            marked = np.add.reduceat(labels > 0, first)
            ends = [*(f - 1 for f in first[1:]), len(labels) - 1]
            rows = []
            for text, a, b, any_ in zip(texts, first, ends, marked):
                found = pattern_spans(text) if text else []
                if any_:
                    found += [s for s in _labelled_spans(text, labels[a:b].tolist(), shared.value.kinds)
                              if not any(p[1] <= s[1] and s[2] <= p[2] for p in found)]
                rows.append(sorted(found))
            named = [dict(zip(("place", "start", "end", "kind"), s)) for r in rows for s in r]
            offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
            columns = [part.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(named, kind.value_type))]
            if with_masked:
                columns.append(pa.array([t and _masked(t, r) for t, r in zip(texts, rows)], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "spans", "masked"][:len(columns)])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, f"doc_id long, spans {SPANS}" + ", masked string" * with_masked)


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts per pattern kind, a digest of the patterns' spans
    and all spans."""
    found = find_personal_data(documents(spark, data_dir), train(labelled_examples(spark)))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["place"] < len(PATTERN_KINDS))
    return found.select("doc_id", *map(count, PATTERN_KINDS), F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
