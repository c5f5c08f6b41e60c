"""Streaming readers of click files and line files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwave.sources.tables import CLICKS_SCHEMA
from clickwave.sources.text import located_lines

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keyed state of custom processors lives in RocksDB, spilled to disk, not the heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def click_stream(
    spark: SparkSession, folder: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Click files arriving in ``folder`` as ``seq, user_name, url, ts`` ."""
    reader = spark.readStream.schema(CLICKS_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files arriving under ``folder`` as ``file_name, block, line``; large files are split across tasks.

    ``file_name`` is the path relative to ``folder``.  ``number_lines`` numbers
    the lines of a micro-batch, which holds whole files.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return located_lines(reader.text(folder, lineSep="\n"), folder)
