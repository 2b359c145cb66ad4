"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import glob
import os

from pyspark.sql import DataFrame, SparkSession, types as T

# Large, exact deduplication state is kept in RocksDB on local disk of the executors rather than in
# the JVM heap; it is checkpointed with the query.
STATE_STORE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE_PROVIDER)


def stream_path(path: str) -> str:
    """A file-stream source path: a folder as is; a single file as a glob matching only it (a
    file source must name a folder or a pattern)."""
    if os.path.isdir(path) or glob.has_magic(path) or not os.path.isfile(path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))
