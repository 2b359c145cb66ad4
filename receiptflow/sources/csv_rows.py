"""Cutting CSV files into rows by many tasks, although rows can hold line breaks.

Where a line break ends a row depends on all quotes before it. Each block of a file is therefore
first read under both assumptions, beginning inside quotes and outside; the answers of all blocks
put in order (one small row a block) say which one holds. A second pass then cuts the blocks at true
row ends. Only rows that run on into another block are put together across tasks, and only the blocks
that hold pieces of such rows are cut again for it.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession, functions as F

QUOTE, DELIMITER = '"', ","


def open_after(line: str, inside: bool) -> bool:
    """Whether a quoted value is still open at the end of a line that begins inside or outside of
    quotes. A quote opens a value only at its start, and two quotes inside stand for one."""
    at = 0
    while True:
        if inside:
            at = line.find(QUOTE, at)
            if at < 0:
                return True
            if line.startswith(QUOTE, at + 1):
                at += 2
                continue
            inside, at = False, at + 1
        elif at == 0 and line.startswith(QUOTE):
            inside, at = True, 1
        else:
            at = line.find(DELIMITER + QUOTE, at)
            if at < 0:
                return False
            inside, at = True, at + 2


def _lines(batches: Iterator) -> Iterator[tuple[tuple[str, int], str]]:
    for batch in batches:
        for file, block, line in zip(*(c.to_pylist() for c in batch.columns)):
            yield (file, block), line


def _block_ends(batches: Iterator) -> Iterator:
    """Per block: whether a value is open at its end if it begins outside and inside of quotes, and
    whether, in the latter case, a row ends within it. A file's first block also tells the file's
    first row, unless that runs on into the next block."""
    import pyarrow as pa
    found: dict[tuple[str, int], list] = {}
    held: list[str] = []
    for key, line in _lines(batches):
        if key not in found:
            found[key], held = [False, True, False, None], []
        state = found[key]
        if QUOTE in line:
            state[0], state[1] = open_after(line, state[0]), open_after(line, state[1])
        state[2] |= not state[1]
        if key[1] == 0 and state[3] is None:
            held.append(line)
            if not state[0]:
                state[3], held = "\n".join(held).rstrip("\r") or None, []
    columns = [list(c) for c in zip(*((*k, *v) for k, v in found.items()))] or [[]] * 6
    kinds = (pa.string(), pa.int64(), *[pa.bool_()] * 3, pa.string())
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                     names=["file", "block", "outside", "inside", "ends", "head"])


def _first_blocks(blocks: list) -> dict[tuple[str, int], int | None]:
    """For every block the block in which the row began that it continues, or None."""
    found, file, begun = {}, None, None
    for b in sorted(blocks, key=lambda b: (b.file, b.block)):
        begun = begun if b.file == file else None
        file, found[b.file, b.block] = b.file, begun
        if begun is None:
            begun = b.block if b.outside else None
        elif b.ends:
            begun = b.block if b.inside else None
    return found


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").select("_metadata.file_path", "_metadata.file_block_start", "value")


def csv_blocks(spark: SparkSession, path: str) -> list[Row]:
    """One small row for every block of the CSV files at `path`, as `_block_ends` finds them."""
    return _read_lines(spark, path).mapInArrow(
        _block_ends, "file string, block long, outside boolean, inside boolean, ends boolean, head string").collect()


def first_row(rows: DataFrame, blocks: list[Row]) -> str | None:
    """The text of the first row of the first file that has any."""
    for b in sorted((b for b in blocks if b.block == 0), key=lambda b: b.file):
        if b.head is not None:
            return b.head
        if b.outside:  # runs on into the next block
            return rows.where((F.col("file") == b.file) & (F.col("block") == 0) & (F.col("row") == 0)).first().text
    return None


def csv_rows(spark: SparkSession, path: str, blocks: list[Row] | None = None) -> DataFrame:
    """(file, block, row, text): the text of every row of the CSV files at `path`. `row` counts a
    block's rows from 0, so the first row of a file has block 0 and row 0. Empty lines are no rows.
    `blocks` are those of `csv_blocks`, if they are known already."""
    lines = _read_lines(spark, path)
    blocks = csv_blocks(spark, path) if blocks is None else blocks
    first_blocks = _first_blocks(blocks)
    shared = {b.block for b in blocks
              if first_blocks[b.file, b.block] is not None or b.outside}  # may hold a piece of a row that runs on
    begun = spark.sparkContext.broadcast(first_blocks)

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa
        names = ["file", "block", "row", "from", "text"]
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
        out, size, key, held, first, row = [], 0, None, [], None, 0

        def batch():
            return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*out), kinds)], names=names)

        for now, line in _lines(batches):
            if now != key:
                if held:  # runs on into the next block
                    out.append((*key, row, key[1] if first is None else first, "\n".join(held)))
                key, held, first, row = now, [], begun.value[now], 0
                inside = first is not None
            held.append(line)
            inside = open_after(line, inside) if QUOTE in line else inside
            if not inside:
                text = "\n".join(held)
                if first is not None or text.strip("\r"):
                    out.append((*key, row, first, text))
                    size += len(text)
                    row += 1
                held, first = [], None
            if size > 4_000_000:
                yield batch()
                out, size = [], 0
        if held:
            out.append((*key, row, key[1] if first is None else first, "\n".join(held)))
        if out:
            yield batch()

    columns = "file string, block long, row long, from long, text string"
    whole = lines.mapInArrow(cut, columns).where("from IS NULL").drop("from") \
        .withColumn("text", F.regexp_replace("text", "\r$", ""))
    if not shared:
        return whole
    pieces = lines.where(F.col("file_block_start").isin(*shared)).mapInArrow(cut, columns)
    joined = pieces.where("from IS NOT NULL").groupBy("file", "from").agg(
        F.sort_array(F.collect_list(F.struct("block", "row", "text"))).alias("parts")).select(
        "file", F.col("from").alias("block"), F.get("parts", F.lit(0))["row"].alias("row"),
        F.regexp_replace(F.array_join(F.transform("parts", lambda p: p["text"]), "\n"), "\r$", "").alias("text"))
    return whole.unionByName(joined)
