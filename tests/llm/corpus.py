"""Small made-up corpora for the tests, with odd rows: nulls, blanks, copies, near-copies, shared
passages and extra columns named like the operators' own."""

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, spans string, doc int, size string"


def texts(seed: int = 1) -> list[str | None]:
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = prose(60)
    out = [prose(rng.randint(0, 120)) for _ in range(60)]
    out += [f"{prose(30)}\n{passage}\t{prose(25)}" for _ in range(8)]
    out += [out[3], out[3], out[5], None, "", " \n\t ", "one", "la " * 90, "a" * 700, prose(3000), f"{prose(9)} x\x1cy"]
    near = prose(200)
    out += [near] + [near.replace(w, "changed", 1) for w in near.split()[:6]]
    return out


def rows(seed: int = 1) -> list[tuple]:
    got = [(i * 3, t, "en", None if i % 9 == 0 else f"s{i % 5}", len(t or ""), "x", i, None) for i, t in enumerate(texts(seed))]
    random.Random(2).shuffle(got)
    return got


def frame(spark, data=None):
    return spark.createDataFrame(rows() if data is None else data, COLUMNS)
