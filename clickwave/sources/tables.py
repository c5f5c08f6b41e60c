"""Declared schemas of the click-stream tables and their readers.

Tables are read with their declared schema, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLICKS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("user_name", T.StringType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("ts", T.TimestampType(), True),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

PEOPLE_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType(), True), T.StructField("age", T.IntegerType(), True)]
)

COLOURS_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])
INT_FEED_SCHEMA = T.StructType([T.StructField("value", T.IntegerType(), True)])
LONG_FEED_SCHEMA = T.StructType([T.StructField("value", T.LongType(), True)])

SCHEMAS = {
    "web_clicks": CLICKS_SCHEMA,
    "app_clicks": CLICKS_SCHEMA,
    "behavior_lines": LINES_SCHEMA,
    "text_lines": LINES_SCHEMA,
    "people": PEOPLE_SCHEMA,
    "colour_values": COLOURS_SCHEMA,
    "int_feed": INT_FEED_SCHEMA,
    "long_feed": LONG_FEED_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A small table written as one row group is read by a single task, which
    would then run every narrow step after the scan alone.  Large inputs are
    split by the reader into many partitions and are returned unchanged, so
    no shuffle is added where the scan is already parallel.  Only the
    partition count is planned here; no job runs.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without the RDD API (Spark Connect) keep the reader's split.
        return df
    return df.repartition(cores) if partitions < cores else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one project table with its declared column types."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    if schema is not None:
        df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return spread(df)


def read_clicks(spark: SparkSession, data_dir: str, name: str = "web_clicks") -> DataFrame:
    """A click channel as ``seq, user_name, url, ts``; filters on ``ts`` reach the scan."""
    return read_table(spark, data_dir, name)
