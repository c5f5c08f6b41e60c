"""Word counting over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwave.operators import running, transforms
from clickwave.session import use_utc
from clickwave.sources.tables import read_table


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "text_lines")


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every line with its 0-based position and a count of one."""
    return transforms.tokenize_words(text_lines(spark, data_dir)).select("file_name", "line_no", "pos", "word", "n")


# DuckDB: the same tokenizer (trailing spaces dropped, cut at single spaces).
_TOKENS = """
WITH l AS (SELECT file_name, line_no, line, rtrim(line, ' ') AS r FROM text_lines),
a AS (SELECT file_name, line_no,
             CASE WHEN line = '' THEN [''] WHEN r = '' THEN []::VARCHAR[] ELSE string_split(r, ' ') END AS toks FROM l),
t AS (SELECT file_name, line_no, unnest(range(len(toks))) AS pos, toks FROM a)
"""

TOKENIZE_WORDS_SQL = _TOKENS + """
SELECT file_name, line_no, CAST(pos AS INTEGER) AS pos, toks[pos + 1] AS word, CAST(1 AS BIGINT) AS n FROM t
"""


def final_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total count of every token over all lines."""
    return running.final_word_counts(text_lines(spark, data_dir))


FINAL_WORD_COUNTS_SQL = _TOKENS + """
SELECT toks[pos + 1] AS word, count(*) AS count FROM t GROUP BY 1
"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of each word, one row per token, in (file, line, position) order."""
    return running.running_word_count(text_lines(spark, data_dir))


WORD_COUNT_SQL = _TOKENS + """
SELECT file_name, line_no, CAST(pos AS INTEGER) AS pos, toks[pos + 1] AS word,
       count(*) OVER (PARTITION BY toks[pos + 1] ORDER BY file_name, line_no, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM t
"""
