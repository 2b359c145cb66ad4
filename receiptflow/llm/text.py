"""Text helpers the corpus operators share: words, and bounded slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from receiptflow.sources.tables import read_table

#: Characters between words: the space and the controls tab, newline, VT, FF and CR.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text, unchanged and in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def text_slices(batches: Iterator, max_bytes: int = 4_000_000, max_rows: int = 4096) -> Iterator:
    """Cut Arrow record batches (columns: ..., text last) into runs of rows holding about
    `max_bytes` of text, so that a task's working memory does not follow the batch size. A text
    is never cut; one longer than the limit comes alone."""
    import numpy as np
    import pyarrow.compute as pc
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
            stop = min(stop, start + max_rows)
            yield batch.slice(start, stop - start)
            start = stop
