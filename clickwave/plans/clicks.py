"""Jobs over the click channels: reshaping, routing, record texts, running
aggregates and their whole-log forms."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwave.functions import formats
from clickwave.operators import running, transforms, udfs
from clickwave.session import new_run_dir, use_utc
from clickwave.sources import sinks
from clickwave.sources.tables import read_clicks


def web_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_clicks(spark, data_dir, "web_clicks")


def click_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click as a ``(user, 1)`` pair and a ``(user, {url})`` singleton set."""
    return transforms.project_click_pairs(web_clicks(spark, data_dir))


CLICK_PAIRS_SQL = """
SELECT seq, user_name, CAST(1 AS BIGINT) AS one, [url] AS urls FROM web_clicks
"""


def fav_like_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """``fav/`` clicks labelled with the user, ``like/`` clicks with ``user like``; others dropped."""
    return transforms.route_clicks(web_clicks(spark, data_dir))


FAV_LIKE_ROUTING_SQL = """
SELECT seq, url, CASE url WHEN 'fav/' THEN user_name ELSE user_name || ' like' END AS label
FROM web_clicks WHERE url IN ('fav/', 'like/')
"""


def channel_click_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The web and app channels as one click table; nothing deduplicated."""
    use_utc(spark)
    return transforms.union_streams(read_clicks(spark, data_dir, "web_clicks"), read_clicks(spark, data_dir, "app_clicks"))


CHANNEL_CLICK_UNION_SQL = """
SELECT seq, user_name, url, ts FROM web_clicks UNION ALL SELECT seq, user_name, url, ts FROM app_clicks
"""


def _utf16_lengths(batch: pd.DataFrame, encoding: str) -> pd.DataFrame:
    urls = batch["url"]
    lengths = urls.map(lambda u: None if u is None else len(u.encode(encoding)) // 2)
    return pd.DataFrame({"seq": batch["seq"], "url_length": lengths.astype("Int32")})


def url_length_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of each clicked URL in UTF-16 code units, by a map with per-task setup and teardown.

    The setup picks the encoding once per task; the teardown releases it.
    """
    clicks = web_clicks(spark, data_dir).select("seq", "url")
    return udfs.udf_partition_map(
        clicks,
        _utf16_lengths,
        "seq bigint, url_length int",
        setup=lambda task_index: "utf-16-le",
        teardown=lambda encoding: None,
    )


URL_LENGTH_REPORT_SQL = """
SELECT seq, CAST(CASE WHEN url IS NULL THEN NULL ELSE
  length(url) + length(regexp_replace(url, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) END AS INTEGER) AS url_length
FROM web_clicks
"""


def format_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click's event time as ``yyyy-MM-dd HH:mm:ss.f`` text."""
    clicks = web_clicks(spark, data_dir)
    return clicks.select("seq", formats.format_event_time(F.col("ts")).alias("ts_text"))


FORMAT_EVENT_TIME_SQL = """
SELECT seq, regexp_replace(strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '(\\.[0-9]([0-9]*[1-9])?)0*$', '\\1') AS ts_text
FROM web_clicks
"""


def format_click_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click as ``Event{user='U', url='L', timestamp=MS}``."""
    clicks = web_clicks(spark, data_dir)
    return clicks.select("seq", formats.event_record(F.col("user_name"), F.col("url"), F.col("ts")).alias("record"))


FORMAT_CLICK_RECORDS_SQL = """
SELECT seq, 'Event{user=''' || coalesce(user_name, 'null') || ''', url=''' || coalesce(url, 'null')
  || ''', timestamp=' || coalesce(CAST(epoch_us(ts) // 1000 AS VARCHAR), 'null') || '}' AS record
FROM web_clicks
"""


def write_labelled_lines(spark: SparkSession, data_dir: str, label: str = "clicks", out_dir: str | None = None) -> DataFrame:
    """Every click as a ``label> Event{...}`` line written to text files; returns the lines read back."""
    target = out_dir or new_run_dir(spark, "labelled_lines")
    sinks.write_lines(sinks.labelled_click_lines(web_clicks(spark, data_dir), label), target)
    return sinks.read_lines(spark, target)


WRITE_LABELLED_LINES_SQL = """
SELECT 'clicks> Event{user=''' || coalesce(user_name, 'null') || ''', url=''' || coalesce(url, 'null')
  || ''', timestamp=' || coalesce(CAST(epoch_us(ts) // 1000 AS VARCHAR), 'null') || '}' AS line
FROM web_clicks
"""


# --- whole-log aggregates --------------------------------------------------------


def user_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total clicks per user."""
    return running.user_click_counts(web_clicks(spark, data_dir))


USER_CLICK_COUNTS_SQL = """
SELECT user_name, count(*) AS clicks FROM web_clicks GROUP BY user_name
"""


def top_click_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user with the most clicks; ties go to the newer last click."""
    return running.top_click_user(web_clicks(spark, data_dir))


TOP_CLICK_USER_SQL = """
SELECT user_name AS leader, count(*) AS clicks FROM web_clicks GROUP BY user_name
ORDER BY count(*) DESC, max(seq) DESC LIMIT 1
"""


def user_url_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's sorted set of distinct URLs."""
    return running.user_url_sets(web_clicks(spark, data_dir))


USER_URL_SETS_SQL = """
SELECT user_name, coalesce(list_sort(list(DISTINCT url) FILTER (WHERE url IS NOT NULL)), []) AS urls
FROM web_clicks GROUP BY user_name
"""


def format_user_url_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's URL set as ``UserUrlSet{user='U', urls=[a, b]}``."""
    sets = running.user_url_sets(web_clicks(spark, data_dir))
    return sets.select("user_name", formats.user_url_set_record(F.col("user_name"), F.col("urls")).alias("record"))


FORMAT_USER_URL_SETS_SQL = """
WITH s AS (
  SELECT user_name, coalesce(list_sort(list(DISTINCT url) FILTER (WHERE url IS NOT NULL)), []) AS urls
  FROM web_clicks GROUP BY user_name)
SELECT user_name, 'UserUrlSet{user=''' || coalesce(user_name, 'null') || ''', urls=[' || array_to_string(urls, ', ') || ']}' AS record
FROM s
"""


def top_user_by_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user with the most distinct URLs; ties go to the smaller name, null first."""
    return running.top_user_by_distinct_urls(web_clicks(spark, data_dir))


TOP_USER_BY_DISTINCT_URLS_SQL = """
SELECT user_name, count(DISTINCT url) AS distinct_urls FROM web_clicks GROUP BY user_name
ORDER BY distinct_urls DESC, user_name ASC NULLS FIRST LIMIT 1
"""


def earliest_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole record with the earliest event time."""
    return running.earliest_click(web_clicks(spark, data_dir))


EARLIEST_CLICK_SQL = """
SELECT seq, user_name, url, ts FROM web_clicks WHERE ts IS NOT NULL ORDER BY ts, seq LIMIT 1
"""


def latest_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole record with the latest event time."""
    return running.latest_click(web_clicks(spark, data_dir))


LATEST_CLICK_SQL = """
SELECT seq, user_name, url, ts FROM web_clicks WHERE ts IS NOT NULL ORDER BY ts DESC, seq LIMIT 1
"""


def max_click_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest event time, on the fields of the first click to arrive."""
    return running.max_click_time(web_clicks(spark, data_dir))


MAX_CLICK_TIME_SQL = """
SELECT f.seq, f.user_name, f.url, m.max_ts
FROM (SELECT seq, user_name, url FROM web_clicks WHERE ts IS NOT NULL ORDER BY seq LIMIT 1) f,
     (SELECT max(ts) AS max_ts FROM web_clicks) m
"""


# --- running aggregates in arrival order ------------------------------------------


def running_user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each click, how many clicks its user has made so far."""
    return running.running_user_clicks(web_clicks(spark, data_dir))


RUNNING_USER_CLICKS_SQL = """
SELECT seq AS at_seq, user_name,
       count(*) OVER (PARTITION BY user_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clicks
FROM web_clicks
"""


def running_click_leader(spark: SparkSession, data_dir: str, side_output_dir: str | None = None) -> DataFrame:
    """After each click, the user with the most clicks so far (newer record wins ties).

    The running per-user counts are delivered as a side output, to a folder of the
    run's own under the shared folder if none is given.
    """
    per_user = running.running_user_clicks(web_clicks(spark, data_dir))
    side_output_dir = side_output_dir or new_run_dir(spark, "running-user-clicks")
    per_user.write.mode("errorifexists").parquet(side_output_dir)
    return running.leaders_so_far(spark.read.schema(per_user.schema).parquet(side_output_dir))


RUNNING_CLICK_LEADER_SQL = """
WITH c AS (
  SELECT seq, user_name,
         count(*) OVER (PARTITION BY user_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
  FROM web_clicks),
b AS (
  SELECT seq, max({'n': n, 's': seq, 'u': user_name}) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
  FROM c)
SELECT seq AS at_seq, m.u AS leader, m.n AS clicks FROM b
"""


def earliest_click_so_far(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each click, the whole record of the earliest click so far."""
    return running.running_min_by_time(web_clicks(spark, data_dir))


EARLIEST_CLICK_SO_FAR_SQL = """
WITH b AS (
  SELECT seq, min({'t': ts, 's': seq, 'u': user_name, 'l': url}) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
  FROM web_clicks WHERE ts IS NOT NULL)
SELECT seq AS at_seq, m.s AS seq, m.u AS user_name, m.l AS url, m.t AS ts FROM b
"""


def running_latest_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each click, the whole record of the latest click so far."""
    return running.running_max_by_time(web_clicks(spark, data_dir))


RUNNING_LATEST_CLICK_SQL = """
WITH b AS (
  SELECT seq, max({'t': ts, 'r': -seq, 's': seq, 'u': user_name, 'l': url}) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
  FROM web_clicks WHERE ts IS NOT NULL)
SELECT seq AS at_seq, m.s AS seq, m.u AS user_name, m.l AS url, m.t AS ts FROM b
"""


def running_max_click_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each click, the latest time so far on the fields of the first click."""
    return running.running_max_field(web_clicks(spark, data_dir))


RUNNING_MAX_CLICK_TIME_SQL = """
WITH r AS (SELECT * FROM web_clicks WHERE ts IS NOT NULL),
f AS (SELECT seq, user_name, url FROM r ORDER BY seq LIMIT 1)
SELECT r.seq AS at_seq, f.seq, f.user_name, f.url,
       max(r.ts) OVER (ORDER BY r.seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_ts
FROM r, f
"""


def running_user_url_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each click, the sorted set of distinct URLs its user has visited so far."""
    return running.running_url_sets(web_clicks(spark, data_dir))


RUNNING_USER_URL_SETS_SQL = """
SELECT seq AS at_seq, user_name,
       coalesce(list_sort(list_distinct(list(url) OVER (PARTITION BY user_name ORDER BY seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))), []) AS urls
FROM web_clicks
"""
