"""Removal of long byte strings that occur more than once, by sorting suffixes.

Suffixes are compared to the depth of the wanted length. Equal strings have the same anchor (see
`repeats`), so suffixes are dealt to tasks by anchor, and those whose anchor is counted once need
no sorting. A task sorts deep-shallow: multikey quicksort on the first bytes, eight at a time, then
blind tries for the groups that still agree: all of a group are compared with one member, and
branch off where they first differ from it, without looking at the bytes in between again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from receiptflow.llm.repeats import anchors, covered, doc_key, mixed, odd_numbers, seen_again, sketch
from receiptflow.llm.text import documents, text_slices

LENGTH = 200
GRAM = 32
WORD = 8
SHALLOW = 3
SLICE_BYTES = 2_000_000
#: Bytes from one anchor to the next, on average.
ANCHOR_SPACING = (LENGTH - GRAM) / 2
#: Batches of stretches around one anchor that are held before equal ones are merged.
HELD_BATCHES = 8


def _windows(texts: list[bytes]):
    """(all bytes, starts of whole windows, their anchors, chosen anchors)"""
    import numpy as np
    data = np.frombuffer(b"".join(texts), np.uint8)
    n = len(data) - LENGTH + 1
    if n < 1:
        none = np.zeros(0, np.uint64)
        return data, none.astype(np.int64), none, none
    grams, have = odd_numbers(256, 17)[data], 1
    for factor in odd_numbers(GRAM.bit_length() - 1, 19):
        grams = grams[:-have] * factor + grams[have:]
        have *= 2
    sizes = np.array([len(t) for t in texts])
    inside = np.arange(n) + LENGTH <= np.repeat(np.cumsum(sizes), sizes)[:n]
    least, chosen = anchors(mixed(grams), inside, LENGTH - GRAM + 1)
    starts = np.flatnonzero(inside)
    return data, starts, least[starts], chosen


def _encoded(texts: list[str | None]) -> list[bytes]:
    return [t.encode() if t else b"" for t in texts]


def _regroup(group, *keys):
    """Order that sorts by group and keys, and the new group number of each sorted member."""
    import numpy as np
    order = np.lexsort((*reversed(keys), group))
    change = np.zeros(len(order), bool)
    for k in (group, *keys):
        change[1:] |= k[order][1:] != k[order][:-1]
    return order, np.cumsum(change)


def has_twin(data, at, group):
    """For suffixes of `data` starting at `at`: whether another one of the same group agrees with
    it over LENGTH bytes. `data` needs LENGTH + WORD bytes beyond the last start."""
    import numpy as np
    words = np.zeros(len(data) - WORD + 1, np.uint64)
    for r in range(WORD):
        n = (len(data) - r) // WORD
        words[r::WORD] = data[r:r + n * WORD].view(">u8")
    twin = np.zeros(len(at), bool)
    own = np.arange(len(at))

    def several(order, groups):
        many = np.bincount(groups)[groups] > 1 if len(groups) else np.zeros(0, bool)
        return order[many], np.unique(groups[many], return_inverse=True)[1]

    for depth in range(SHALLOW):
        order, group = _regroup(group, words[at[own] + WORD * depth])
        order, group = several(order, group)
        own = own[order]
    end = LENGTH // WORD
    while len(own):
        spine = at[own][np.searchsorted(group, np.arange(group[-1] + 1))][group]
        branch = np.full(len(own), end)
        still = np.arange(len(own))
        for depth in range(SHALLOW, end):
            same = words[at[own[still]] + WORD * depth] == words[spine[still] + WORD * depth]
            branch[still[~same]] = depth
            still = still[same]
        along = branch == end
        twin[own[along & (np.bincount(group, along)[group] > 1)]] = True
        own, group, branch = own[~along], group[~along], branch[~along]
        order, group = _regroup(group, branch, words[at[own] + WORD * branch])
        order, group = several(order, group)
        own = own[order]
    return twin


def _runs(flags, breaks):
    """Starts and lengths of runs of true flags; a run also ends where `breaks` is true."""
    import numpy as np
    begin = np.flatnonzero(flags & (breaks | ~np.concatenate([[False], flags[:-1]])))
    stop = np.flatnonzero(flags & np.concatenate([breaks[1:] | ~flags[1:], [True]]))
    return begin, stop - begin + 1


def merge_equal(stretches):
    """One row for every distinct `piece` of an Arrow table; `several` tells whether it occurs more
    than once."""
    import numpy as np
    import pyarrow as pa
    known = {}
    same = np.fromiter((known.setdefault(piece, i) for i, piece in enumerate(stretches.column("piece").to_pylist())),
                       np.int64, stretches.num_rows)
    kept = np.fromiter(known.values(), np.int64, len(known))
    times = np.bincount(same, 1 + stretches.column("several").to_numpy().astype(np.int64))
    merged = stretches.take(pa.array(kept))
    return merged.set_column(merged.column_names.index("several"), "several", pa.array(times[kept] > 1))


def unsettled(stretches):
    """Distinct stretches without those that have an anchor to themselves and occur several times:
    all their windows repeat, and there is nothing to compare them with."""
    import numpy as np
    import pyarrow as pa
    group = np.unique(stretches.column("anchor").to_numpy(), return_inverse=True)[1]
    alone = np.bincount(group)[group] == 1
    return stretches.filter(pa.array(~(alone & stretches.column("several").to_numpy())))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, clean): `clean` (binary) is what remains of the text's
    UTF-8 bytes without every byte under a LENGTH-byte string that also starts anywhere else in
    the corpus, the same document included; `n_spans` counts the maximal removed runs. Rows are
    told apart by id and text, so ids may be null or repeat.

    Strings are judged on the texts as they came. A null text is empty. Repeated rows are copies
    of each other like any two equal documents."""
    docs = docs.select(doc_key().alias("_key"), F.xxhash64("text").alias("_hash"), "doc_id", "text")
    bits = sketch(docs.select("text"), lambda texts: _windows(_encoded(texts))[3], ANCHOR_SPACING)

    def suspects(batches):
        """Stretches of neighbouring windows with one repeated anchor; equal stretches once."""
        import numpy as np
        import pyarrow as pa
        for part in text_slices(batches, SLICE_BYTES):
            texts = _encoded(part.column(2).to_pylist())
            data, starts, least, _ = _windows(texts)
            again = seen_again(bits.value, least)
            starts, least = starts[again], least[again]
            if not len(starts):
                continue
            begin, n = _runs(np.ones(len(starts), bool), np.concatenate([[True], (np.diff(starts) != 1) | (least[1:] != least[:-1])]))
            ends = np.cumsum([len(t) for t in texts])
            row = np.searchsorted(ends, starts[begin], side="right")
            place = starts[begin] - np.concatenate([[0], ends])[row]
            whole, known, several = data.tobytes(), {}, np.zeros(len(begin), bool)
            for i, (a, count) in enumerate(zip(starts[begin].tolist(), n.tolist())):
                same = known.setdefault(whole[a:a + count + LENGTH - 1], i)
                several[same] |= same != i
            kept = np.fromiter(known.values(), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(least[begin[kept]].view(np.int64)), part.column(0).take(pa.array(row[kept])),
                 part.column(1).take(pa.array(row[kept])), pa.array(place[kept]),
                 pa.array(several[kept]), pa.array(list(known), pa.binary())], names=["anchor", "_key", "_hash", "start", "several", "piece"])

    def singles(batches):
        """Stretches of suspect windows that turn out to occur once."""
        import numpy as np
        import pyarrow as pa

        def solve(batches):
            table = unsettled(merge_equal(pa.Table.from_batches(batches)))
            if not table.num_rows:
                return
            pieces = table.column("piece").combine_chunks()
            if isinstance(pieces, pa.ChunkedArray):
                pieces = pieces.chunk(0)
            offsets = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset:pieces.offset + len(pieces) + 1].astype(np.int64)
            data = np.frombuffer(pieces.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
            offsets = offsets - offsets[0]
            n = np.diff(offsets) - LENGTH + 1
            row = np.repeat(np.arange(len(n)), n)
            within = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            group = np.unique(table.column("anchor").to_numpy(), return_inverse=True)[1][row]
            twin = has_twin(np.concatenate([data, np.zeros(2 * WORD, np.uint8)]), offsets[row] + within, group)
            begin, count = _runs(~twin & ~table.column("several").to_numpy()[row], within == 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(table.column("_key").to_numpy()[row[begin]]), pa.array(table.column("_hash").to_numpy()[row[begin]]),
                 pa.array(table.column("start").to_numpy()[row[begin]] + within[begin]),
                 pa.array(count)], names=["_k", "_h", "start", "n"])

        held = []
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor = batch.column(0).to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))
            if held and (cut or held[-1].column(0)[-1].as_py() != anchor[-1]):
                yield from solve([*held, batch.slice(0, cut)])
                held = []
            elif cut:
                yield from solve([batch.slice(0, cut)])
            held.append(batch.slice(cut))
            if len(held) > HELD_BATCHES:
                held = merge_equal(pa.Table.from_batches(held)).combine_chunks().to_batches()
        if held:
            yield from solve(held)

    def clean(batches):
        import numpy as np
        import pyarrow as pa
        for part in text_slices(batches, SLICE_BYTES):
            texts = _encoded(part.column(2).to_pylist())
            data, starts, least, _ = _windows(texts)
            starts = starts[seen_again(bits.value, least)]
            sizes = np.array([len(t) for t in texts])
            begins = np.cumsum(sizes) - sizes
            once = part.column(1)
            per_row = np.diff(once.offsets.to_numpy()) * once.is_valid().to_numpy(zero_copy_only=False)
            runs = once.flatten()
            n = runs.field(1).to_numpy()
            first = np.repeat(begins, per_row) + runs.field(0).to_numpy()
            single = np.repeat(first, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            gone = covered(np.setdiff1d(starts, single, assume_unique=True), LENGTH, len(data))
            breaks = np.zeros(len(data) + 1, bool)
            breaks[begins] = True
            spans, _ = _runs(gone, breaks[:-1])
            per_text = lambda places: np.diff(np.searchsorted(places, np.append(begins, len(data))))
            stay = ~gone
            rows = [t if s.all() else np.frombuffer(t, np.uint8)[s].tobytes()
                    for t, s in ((t, stay[b:b + len(t)]) for t, b in zip(texts, begins))]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes.astype(np.int64)), pa.array(per_text(np.flatnonzero(gone))),
                 pa.array(per_text(spans)), pa.array(rows, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "clean"])

    once = (docs.select("_key", "_hash", "text").mapInArrow(suspects, "anchor long, _key long, _hash long, start long, several boolean, piece binary")
            .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(singles, "_k long, _h long, start long, n long")
            .groupBy("_k", "_h").agg(F.collect_list(F.struct("start", "n")).alias("once")))
    return (docs.join(once, (F.col("_key") == F.col("_k")) & (F.col("_hash") == F.col("_h")), "left").select(F.col("doc_id").cast("long"), "once", "text")
            .mapInArrow(clean, "doc_id long, n_bytes long, n_removed long, n_spans long, clean binary"))


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated byte strings take from every document."""
    return remove_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("clean", 256).alias("kept_sha256"))
