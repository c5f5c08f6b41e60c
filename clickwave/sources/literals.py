"""Bounded sources from values held by the caller.

These serve tests and small fixed inputs; a job's real input comes from
files and tables.  Position in the given order is kept as ``seq``, because a
DataFrame has no order of its own.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def source_values(spark: SparkSession, rows: Iterable[tuple], schema: str | T.StructType) -> DataFrame:
    """The given rows in order, with their 0-based position as a leading ``seq`` column."""
    struct = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    with_seq = T.StructType([T.StructField("seq", T.LongType(), False)] + list(struct.fields))
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], with_seq)


def source_sequence(spark: SparkSession, lo: int, hi: int) -> DataFrame:
    """Longs from ``lo`` to ``hi``, both inclusive, as ``value``."""
    return spark.range(lo, hi + 1).select(F.col("id").alias("value"))
