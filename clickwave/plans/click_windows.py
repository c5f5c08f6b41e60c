"""Windowed jobs over the click channels: counts, distinct URLs, rankings,
report lines and approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwave.functions import formats
from clickwave.operators import approx, event_time, ranking, transforms, windows
from clickwave.plans.clicks import web_clicks
from clickwave.session import use_utc
from clickwave.sources.tables import read_clicks

# DuckDB: the six 60 s windows every 10 s holding each row, in epoch ms.
_SLIDING_PAIRS = """
  SELECT c.*, (epoch_us(ts) // 1000 // 10000 - i) * 10000 AS ws
  FROM web_clicks c, range(6) t(i) WHERE ts IS NOT NULL
"""
_TUMBLING_PAIRS = """
  SELECT c.*, (epoch_us(ts) // 1000 // 10000) * 10000 AS ws FROM web_clicks c WHERE ts IS NOT NULL
"""


def _bounds(size_ms: int) -> str:
    return f"make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + {size_ms}) * 1000) AS window_end"


def sliding_user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per user in 60 s windows sliding every 10 s."""
    return windows.sliding_user_clicks(web_clicks(spark, data_dir))


SLIDING_USER_CLICKS_SQL = f"""
WITH p AS ({_SLIDING_PAIRS})
SELECT {_bounds(60000)}, user_name, count(*) AS clicks FROM p GROUP BY ws, user_name
"""


def tumbling_user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per user in 10 s tumbling windows."""
    return windows.tumbling_user_clicks(web_clicks(spark, data_dir))


TUMBLING_USER_CLICKS_SQL = f"""
WITH p AS ({_TUMBLING_PAIRS})
SELECT {_bounds(10000)}, user_name, count(*) AS clicks FROM p GROUP BY ws, user_name
"""


def tumbling_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and 10 s window: clicks and the time of the last click to arrive."""
    return windows.tumbling_user_activity(web_clicks(spark, data_dir))


TUMBLING_USER_ACTIVITY_SQL = f"""
WITH p AS ({_TUMBLING_PAIRS})
SELECT {_bounds(10000)}, user_name, count(*) AS clicks, arg_max(ts, seq) AS last_click_ts
FROM p GROUP BY ws, user_name
"""


def format_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report line per user and 10 s window with last click time and click count."""
    act = windows.tumbling_user_activity(web_clicks(spark, data_dir))
    return act.select(
        "window_start",
        "user_name",
        formats.user_activity_line(F.col("user_name"), F.col("last_click_ts"), F.col("clicks")).alias("line"),
    )


# Event-time text of a zone-aware time (_FMT) and of a naive UTC time (_FMT_UTC).
_FMT = "regexp_replace(strftime({0} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '(\\.[0-9]([0-9]*[1-9])?)0*$', '\\1')"
_FMT_UTC = "regexp_replace(strftime({0}, '%Y-%m-%d %H:%M:%S.%f'), '(\\.[0-9]([0-9]*[1-9])?)0*$', '\\1')"

FORMAT_USER_ACTIVITY_SQL = f"""
WITH p AS ({_TUMBLING_PAIRS}),
a AS (SELECT ws, user_name, count(*) AS clicks, arg_max(ts, seq) AS last_ts FROM p GROUP BY ws, user_name)
SELECT make_timestamp(ws * 1000) AS window_start, user_name,
       'User: ' || coalesce(user_name, 'null') || ', Last Click Time: ' || {_FMT.format('last_ts')}
       || ', Click Count: ' || CAST(clicks AS VARCHAR) AS line
FROM a
"""


def sliding_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct URLs per 60 s window sliding every 10 s."""
    return windows.sliding_distinct_urls(web_clicks(spark, data_dir))


SLIDING_DISTINCT_URLS_SQL = f"""
WITH p AS ({_SLIDING_PAIRS})
SELECT {_bounds(60000)}, count(DISTINCT url) AS distinct_urls FROM p GROUP BY ws
"""


def tumbling_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct URLs per 10 s tumbling window."""
    return windows.tumbling_distinct_urls(web_clicks(spark, data_dir))


TUMBLING_DISTINCT_URLS_SQL = f"""
WITH p AS ({_TUMBLING_PAIRS})
SELECT {_bounds(10000)}, count(DISTINCT url) AS distinct_urls FROM p GROUP BY ws
"""


def format_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary line per 10 s window with its bounds and distinct URL count."""
    d = windows.tumbling_distinct_urls(web_clicks(spark, data_dir))
    return d.select(
        "window_start",
        formats.window_summary(F.col("window_start"), F.col("window_end"), F.col("distinct_urls")).alias("summary"),
    )


FORMAT_WINDOW_SUMMARY_SQL = f"""
WITH p AS ({_TUMBLING_PAIRS}),
a AS (SELECT make_timestamp(ws * 1000) AS s, make_timestamp((ws + 10000) * 1000) AS e, count(DISTINCT url) AS n FROM p GROUP BY ws)
SELECT s AS window_start,
       'Window Start: ' || {_FMT_UTC.format('s')} || ' Window End: ' || {_FMT_UTC.format('e')}
       || ' Unique View Count: ' || CAST(n AS VARCHAR) AS summary
FROM a
"""


def sliding_url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per URL in 60 s windows sliding every 10 s, with true bounds."""
    return windows.sliding_url_counts(web_clicks(spark, data_dir))


SLIDING_URL_COUNTS_SQL = f"""
WITH p AS ({_SLIDING_PAIRS})
SELECT {_bounds(60000)}, url, count(*) AS views FROM p GROUP BY ws, url
"""

_RANKED = f"""
WITH p AS ({_SLIDING_PAIRS}),
v AS (SELECT ws, url, count(*) AS views FROM p GROUP BY ws, url),
r AS (SELECT ws, url, views, row_number() OVER (PARTITION BY ws ORDER BY views DESC, url ASC NULLS FIRST) AS rank FROM v)
SELECT {_bounds(60000)}, CAST(rank AS BIGINT) AS rank, url, views FROM r
"""


def window_url_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every URL of every 60 s window ranked by views, with no limit."""
    return ranking.window_url_ranking(web_clicks(spark, data_dir))


WINDOW_URL_RANKING_SQL = _RANKED


def window_top_urls(spark: SparkSession, data_dir: str, n: int = ranking.TOP_URLS) -> DataFrame:
    """The top 3 URLs of every 60 s window."""
    return ranking.window_top_urls(web_clicks(spark, data_dir), n=n)


WINDOW_TOP_URLS_SQL = _RANKED + " WHERE rank <= 3"


def channel_top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top 3 URLs of every 60 s window over both channels merged."""
    use_utc(spark)
    both = transforms.union_streams(read_clicks(spark, data_dir, "web_clicks"), read_clicks(spark, data_dir, "app_clicks"))
    return ranking.window_top_urls(both)


CHANNEL_TOP_URLS_SQL = (
    _RANKED.replace("FROM web_clicks c", "FROM (SELECT * FROM web_clicks UNION ALL SELECT * FROM app_clicks) c")
    + " WHERE rank <= 3"
)


def format_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text block per 60 s window listing its top 3 URLs in rank order."""
    top = ranking.window_top_urls(web_clicks(spark, data_dir))
    return ranking.leaderboard_blocks(top, "url", key_label="Url")


FORMAT_LEADERBOARD_SQL = f"""
WITH t AS ({_RANKED} WHERE rank <= 3)
SELECT window_start,
       repeat('=', 54) || chr(10) || 'Window End: ' || {_FMT_UTC.format('window_end')} || chr(10)
       || string_agg(chr(10) || ' No. ' || CAST(rank AS VARCHAR) || ' Url: ' || coalesce(url, 'null')
                     || ' View Count: ' || CAST(views AS VARCHAR) || ' ' || chr(10), '' ORDER BY rank)
       || repeat('=', 54) || chr(10) AS block
FROM t GROUP BY window_start, window_end
"""


def event_time_buffer(spark: SparkSession, data_dir: str, offset: str = "1 millisecond") -> DataFrame:
    """Per 60 s window end, its URL counts sorted by URL, released just after the window closes."""
    counts = windows.sliding_url_counts(web_clicks(spark, data_dir))
    return event_time.event_time_buffer(counts, offset)


EVENT_TIME_BUFFER_SQL = f"""
WITH p AS ({_SLIDING_PAIRS}),
v AS (SELECT ws, url, count(*) AS views FROM p GROUP BY ws, url)
SELECT make_timestamp((ws + 60000) * 1000) AS window_end, make_timestamp((ws + 60001) * 1000) AS release_at,
       list({{'url': url, 'views': views}} ORDER BY url ASC NULLS FIRST) AS entries
FROM v GROUP BY ws
"""


def approx_distinct_urls_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct URLs per 60 s window sliding every 10 s (HyperLogLog++)."""
    return approx.approx_distinct_per_window(web_clicks(spark, data_dir), "url", "approx_distinct_urls")


def approx_unique_visitors_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per 60 s window sliding every 10 s (HyperLogLog++)."""
    return approx.approx_distinct_per_window(web_clicks(spark, data_dir), "user_name", "approx_visitors")


def approx_daily_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per UTC day over both channels, with exact click counts."""
    use_utc(spark)
    both = transforms.union_streams(read_clicks(spark, data_dir, "web_clicks"), read_clicks(spark, data_dir, "app_clicks"))
    return approx.approx_daily_unique_users(both)
