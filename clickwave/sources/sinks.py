"""Sinks: labelled record lines and report blocks as text files, and the clean click table.

Files are written in parallel, one or more per task; the reader gets back the
same multiset of lines.  Lines are separated by ``\\n`` only.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwave.functions import formats


def labelled_click_lines(clicks: DataFrame, label: str = "clicks") -> DataFrame:
    """Each click as ``label> Event{...}``; an empty label leaves the prefix out."""
    record = formats.event_record(F.col("user_name"), F.col("url"), F.col("ts"))
    return clicks.select(formats.labelled_line(label, record).alias("line"))


def write_lines(lines: DataFrame, path: str, col: str = "line") -> None:
    """Write one text line per row to new files under ``path``."""
    lines.select(F.col(col).alias("value")).write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").select(F.col("value").alias("line"))


def write_blocks(blocks: DataFrame, path: str, col: str = "block") -> None:
    """Write multi-line text blocks to text files, back to back, exactly as printed.

    Every block ends with a newline, which the line separator supplies.
    """
    text = F.regexp_replace(F.col(col), "\n\\z", "")
    blocks.select(text.alias("value")).write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read leaderboard blocks back: a block ends with its closing rule line,
    and the next one starts with a rule line."""
    files = spark.read.text(path, wholetext=True)
    boundary = "(?<=" + formats.RULE + "\n)(?=" + formats.RULE[0] + ")"
    parts = F.split(F.col("value"), boundary, -1)
    return files.select(F.explode(parts).alias("block")).where(F.col("block") != "")


def load_new_clicks(clicks: DataFrame, table_dir: str) -> DataFrame:
    """Add clean clicks to a table divided by day and return the whole table.

    A click that the table holds already is left as it is, so loading the same
    input again changes nothing.  Its ``deliveries`` are those of the load that
    brought it.
    """
    spark = clicks.sparkSession
    try:
        known = spark.read.schema(clicks.schema).parquet(table_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        new = clicks
    else:
        same = [clicks[c].eqNullSafe(known[c]) for c in ("day", "channel", "user_name", "url", "ts")]
        new = clicks.join(known, [*same, clicks["ts"].isNotNull() | (clicks["seq"] == known["seq"])], "left_anti")
    # Large days get several files, small ones share a task.
    new.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(table_dir)
    return spark.read.schema(clicks.schema).parquet(table_dir).select(clicks.columns)
