"""Removal of word passages that an earlier document already holds.

A first pass sketches the corpus (see `repeats`), a second groups exactly those 20-word windows that
the sketch counts twice or more and keeps the first occurrence of each, and a third removes every
word that a later occurrence covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from receiptflow.llm.repeats import anchors, covered, doc_key, mixed, odd_numbers, seen_again, sketch
from receiptflow.llm.text import documents, text_slices

WINDOW = 20
GRAM = 8
#: About every seventh word begins an anchor.
ANCHOR_SPACING = 40


def _word_hashes(texts: list[bytes]):
    """A 64-bit hash per word over all texts, and each text's number of words."""
    import numpy as np
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    first = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(first, ends), prepend=0)
    if not len(first):
        return np.zeros(0, np.uint64), counts
    sizes = np.flatnonzero(blank & ~np.concatenate([[True], blank[:-1]])) - first
    begins = np.cumsum(sizes) - sizes
    letters = data[~blank].astype(np.uint64)
    place = np.arange(len(letters), dtype=np.uint64) - np.repeat(begins, sizes).astype(np.uint64)
    return mixed(np.add.reduceat(mixed((place << np.uint64(8) | letters) + np.uint64(1) << np.uint64(20)), begins)), counts


def _windows(texts: list[str | None]):
    """(word hashes, word counts, starts of whole windows, their anchors, chosen anchors)"""
    import numpy as np
    hashes, counts = _word_hashes([t.encode() if t else b"" for t in texts])
    n = len(hashes) - WINDOW + 1
    if n < 1:
        none = np.zeros(0, np.uint64)
        return hashes, counts, none.astype(np.int64), none, none
    grams = np.zeros(len(hashes) - GRAM + 1, np.uint64)
    for j, factor in enumerate(odd_numbers(GRAM, 3)):
        grams += hashes[j:j + len(grams)] * factor
    ends = np.repeat(np.cumsum(counts), counts)[:n]
    inside = np.arange(n) + WINDOW <= ends
    least, chosen = anchors(mixed(grams), inside, WINDOW - GRAM + 1)
    starts = np.flatnonzero(inside)
    return hashes, counts, starts, least[starts], chosen


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, clean): `clean` is the text's remaining words, joined by single
    spaces. A word goes if a 20-word window over it also starts earlier, in a document with a
    smaller id or further up in the same one; windows are judged on the texts as they came.

    Windows are compared by 128 bits of hash. A null text has no words; a null doc_id comes before
    all others. Rows that repeat a document are one document delivered twice and get the same result."""
    docs = docs.select(doc_key().alias("_key"), "doc_id", "text")
    bits = sketch(docs.select("text"), lambda texts: _windows(texts)[4], ANCHOR_SPACING)

    def candidates(batches):
        import numpy as np
        import pyarrow as pa
        for part in text_slices(batches):
            part = part.take(pa.array(np.argsort(part.column(0).to_numpy(), kind="stable")))
            hashes, counts, starts, least, _ = _windows(part.column(1).to_pylist())
            starts = starts[seen_again(bits.value, least)]
            one, two = np.zeros((2, len(starts)), np.uint64)
            for j, (a, b) in enumerate(odd_numbers(2 * WINDOW, 5).reshape(-1, 2)):
                word = hashes[starts + j]
                one += word * a
                two += word * b
            one, first = np.unique(mixed(one), return_index=True)
            row = np.searchsorted(np.cumsum(counts), starts[first], side="right")
            place = starts[first] - (np.cumsum(counts) - counts)[row]
            yield pa.RecordBatch.from_arrays([pa.array(one.view(np.int64)), pa.array(mixed(two[first]).view(np.int64)),
                                              part.column(0).take(pa.array(row)), pa.array(place.astype(np.int32))],
                                             names=["one", "two", "_key", "start"])

    def clean(batches):
        import numpy as np
        import pyarrow as pa
        for part in text_slices(batches):
            texts = part.column(2).to_pylist()
            _, counts, starts, least, _ = _windows(texts)
            starts = starts[seen_again(bits.value, least)]
            begins = np.cumsum(counts) - counts
            kept = part.column(1)
            per_row = np.diff(kept.offsets.to_numpy()) * kept.is_valid().to_numpy(zero_copy_only=False)
            first = np.repeat(begins, per_row) + kept.flatten().to_numpy()
            gone = covered(np.setdiff1d(starts, first), WINDOW, int(counts.sum()))
            rows = []
            for text, begin, n in zip(texts, begins, counts):
                stay = ~gone[begin:begin + n]
                words = text.encode().split() if text else []
                rows.append(b" ".join(words if stay.all() else [words[i] for i in np.flatnonzero(stay)]).decode())
            removed = np.add.reduceat(np.append(gone, 0).astype(np.int64), begins) * (counts > 0)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts.astype(np.int64)), pa.array(removed), pa.array(rows)],
                                             names=["doc_id", "n_words", "n_removed", "clean"])

    firsts = (docs.select("_key", "text").mapInArrow(candidates, "one long, two long, _key long, start int")
              .groupBy("one", "two").agg(F.min("_key").alias("_k"), F.min_by("start", "_key").alias("start"))
              .groupBy("_k").agg(F.collect_list("start").alias("firsts")))
    return (docs.join(firsts, F.col("_key") == F.col("_k"), "left").select(F.col("doc_id").cast("long"), "firsts", "text")
            .mapInArrow(clean, "doc_id long, n_words long, n_removed long, clean string"))


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated passages take from every document."""
    return remove_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("clean", 256).alias("kept_sha256"))
