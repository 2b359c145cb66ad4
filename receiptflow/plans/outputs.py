"""Writing job results as Parquet tables.

A result is written to `<output_dir>/<name>`, replacing an earlier result of the same name. The
destination must not be a folder the job reads from.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from receiptflow.sources.tables import COMPRESSION


def write_table(df: DataFrame, output_dir: str, name: str, partition_by: list[str] | None = None) -> str:
    path = os.path.join(output_dir, name)
    writer = df.write.mode("overwrite").format("parquet").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_command_result(result, output_dir: str) -> None:
    """Write a command's decisions (with rejected requests and their reasons), the new snapshot
    of every table it changes, and its audit events, each as a table under `output_dir`."""
    write_table(result.decisions, output_dir, "decisions")
    for name, df in result.tables.items():
        write_table(df, output_dir, name)
    write_table(result.events, output_dir, "audit_events_new")
