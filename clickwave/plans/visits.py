"""Jobs over both click channels: the clean click log, visits, and the pages that follow each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwave.operators import visits
from clickwave.session import new_run_dir, use_utc
from clickwave.sources.sinks import load_new_clicks
from clickwave.sources.tables import read_clicks


def clean_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return visits.deduplicated_clicks(read_clicks(spark, data_dir), read_clicks(spark, data_dir, "app_clicks"))


def deduplicated_clicks(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Both channels' clicks without redeliveries, in a table divided by the day they happened."""
    table_dir = table_dir or new_run_dir(spark, "clean-clicks")
    return load_new_clicks(clean_clicks(spark, data_dir), table_dir)


_CLEAN = """
WITH both_channels AS (
  SELECT 'web' AS channel, * FROM web_clicks UNION ALL SELECT 'app' AS channel, * FROM app_clicks),
clean AS (
  SELECT channel, min(seq) AS seq, user_name, url, ts, count(*) AS deliveries
  FROM both_channels GROUP BY channel, user_name, url, ts, CASE WHEN ts IS NULL THEN seq END)
"""

DEDUPLICATED_CLICKS_SQL = _CLEAN + """
SELECT channel, seq, user_name, url, ts, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, deliveries FROM clean
"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits over both channels, cut at 30 minutes of inactivity."""
    return visits.user_sessions(clean_clicks(spark, data_dir))


_VISITS = _CLEAN + """,
known AS (
  SELECT *, lag(ts) OVER (PARTITION BY user_name ORDER BY ts, seq, channel DESC) AS before
  FROM clean WHERE user_name IS NOT NULL AND ts IS NOT NULL),
numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR ts > before + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_name ORDER BY ts, seq, channel DESC ROWS UNBOUNDED PRECEDING) AS visit
  FROM known)
"""

USER_SESSIONS_SQL = _VISITS + """,
ends AS (
  SELECT user_name, visit, ts, first_value(url) OVER w AS entry_url, last_value(url) OVER w AS exit_url
  FROM numbered
  WINDOW w AS (PARTITION BY user_name, visit ORDER BY ts, seq, channel DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT user_name, min(ts) AS session_start, max(ts) AS session_end, count(*) AS clicks, entry_url, exit_url
FROM ends GROUP BY user_name, visit, entry_url, exit_url
"""


def next_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every page, the five pages clicked most often right after it in the same visit."""
    return visits.next_pages(clean_clicks(spark, data_dir))


NEXT_PAGES_SQL = _VISITS + """,
steps AS (
  SELECT url, lead(url) OVER (PARTITION BY user_name, visit ORDER BY ts, seq, channel DESC) AS next_url FROM numbered),
counts AS (
  SELECT url, next_url, count(*) AS steps FROM steps WHERE url IS NOT NULL AND next_url IS NOT NULL GROUP BY url, next_url),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY steps DESC, next_url) AS rank,
         steps / sum(steps) OVER (PARTITION BY url) AS share
  FROM counts)
SELECT url, rank, next_url, steps, CAST(share AS DOUBLE) AS share FROM ranked WHERE rank <= 5
"""
