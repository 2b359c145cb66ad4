"""Count-min prefilter for repeated windows of words or bytes.

A window's anchor is the smallest hash among the short grams inside it. Equal windows have equal
anchors, so a window can only repeat if its anchor does, and neighbouring windows mostly share one:
counting anchors gives an upper bound for every window's count at a small part of the cost. Each
partition sketches its anchors, the sketches are merged, and only windows whose anchor was counted
twice or more go on to an exact comparison. The sketch grows with the corpus, so the share of windows
that go on for nothing stays the same, up to the largest size that is broadcast; beyond it more
windows go on, and none is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, functions as F

from receiptflow.llm.text import text_slices

ROWS = 2
#: Counters of a row that are merged together.
PART_BITS = 21
#: A row has between 2^21 and 2^29 counters. A merged sketch keeps one bit of each: 128 MB at most.
MAX_ROW_BITS = 29
#: Counters a row has at least for every anchor expected, as a power of two.
SPARE_BITS = 3


def odd_numbers(n: int, seed: int):
    """n fixed pseudo-random odd 64-bit multipliers."""
    import numpy as np
    return np.random.default_rng(seed).integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x):
    """Spread every bit of 64-bit values over all bits."""
    import numpy as np
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def sliding(x, width: int, pick):
    """pick (np.minimum or np.maximum) over every `width` neighbours; len(x) - width + 1 values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = pick(x[:-step], x[step:])
        have += step
    return x


def anchors(grams, inside, width: int):
    """For every window of `width` grams its smallest gram hash, and the hashes of the grams that
    are the smallest of some window. `inside` says which windows lie within one text."""
    import numpy as np
    least = sliding(grams, width, np.minimum)
    padded = np.zeros(len(least) + 2 * (width - 1), np.uint64)
    padded[width - 1:width - 1 + len(least)] = np.where(inside, least, 0)
    chosen = sliding(padded, width, np.maximum) == grams
    return least, grams[chosen & (grams != 0)]


def row_bits(n_anchors: float) -> int:
    """Width of a sketch's rows, as a power of two, for a number of anchors."""
    return min(MAX_ROW_BITS, max(PART_BITS, math.ceil(math.log2(max(n_anchors, 1))) + SPARE_BITS))


def _cells(values, width: int) -> Iterator:
    import numpy as np
    for row, factor in enumerate(odd_numbers(ROWS, 11)):
        yield (row << width) + (mixed(values) * factor >> np.uint64(64 - width)).astype(np.int64)


def sketch(docs: DataFrame, chosen: Callable, spacing: float):
    """Merged sketch of all anchors, as one bit per counter that reached two, broadcast.
    `docs` has the text as its only column; `chosen(texts)` gives the anchors of some texts, about
    one in `spacing` bytes."""
    n_bytes = docs.select(F.sum(F.octet_length(docs.columns[0]).cast("long"))).first()[0] or 0
    width = row_bits(n_bytes / spacing)

    def partial(batches):
        import numpy as np
        import pyarrow as pa
        held = [np.concatenate(list(_cells(chosen(part.column(0).to_pylist()), width)))
                for part in text_slices(batches)]
        if not held:
            return
        cells, counts = np.unique(np.concatenate(held), return_counts=True)
        parts, starts = np.unique(cells >> PART_BITS, return_index=True)
        place = (cells & ((1 << PART_BITS) - 1)).astype("<u4") << 1 | (counts > 1)
        for part, start, stop in zip(parts, starts, [*starts[1:], len(cells)]):
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([place[start:stop].astype("<u4").tobytes()])],
                                             names=["part", "cells"])

    def merge(batches):
        import numpy as np
        import pyarrow as pa
        now, counts = None, None

        def result():
            return pa.RecordBatch.from_arrays([pa.array([now], pa.int32()), pa.array([np.packbits(counts > 1).tobytes()])],
                                              names=["part", "cells"])

        for batch in batches:
            for part, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                if part != now:
                    if now is not None:
                        yield result()
                    now, counts = part, np.zeros(1 << PART_BITS, np.uint8)
                cells = np.frombuffer(cells.as_buffer(), "<u4")
                counts[cells >> 1] = np.minimum(2, counts[cells >> 1] + 1 + (cells & 1))
        if now is not None:
            yield result()

    import numpy as np
    schema = "part int, cells binary"
    bits = np.zeros(ROWS << width - 3, np.uint8)
    size = 1 << PART_BITS - 3
    merged = docs.mapInArrow(partial, schema).repartition("part").sortWithinPartitions("part").mapInArrow(merge, schema)
    for part, cells in merged.toLocalIterator():
        bits[part * size:(part + 1) * size] = np.frombuffer(cells, np.uint8)
    return docs.sparkSession.sparkContext.broadcast(bits)


def seen_again(bits, values):
    """Whether the sketch counts each anchor at least twice."""
    import numpy as np
    again = np.ones(len(values), bool)
    for cells in _cells(values, (8 * len(bits) // ROWS).bit_length() - 1):
        again &= bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1 == 1
    return again


def covered(starts, width: int, n: int):
    """Which of n places lie in a window of `width` that begins at one of the starts."""
    import numpy as np
    change = np.zeros(n + width + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return np.cumsum(change[:n]) > 0


def doc_key(column: str = "doc_id"):
    """A document's id as a number that is never null: null sorts before all ids."""
    return F.coalesce(F.col(column).cast("long"), F.lit(-(1 << 63)))
