"""Jobs over raw user-behaviour CSV lines: parsing with quarantine, page-view
filtering, sliding item views and the hourly hot-items leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwave.operators import approx, purchases, ranking, windows
from clickwave.session import new_run_dir, use_utc
from clickwave.sources import behavior, sinks
from clickwave.sources.tables import read_table


def behavior_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "behavior_lines")


def parse_behavior_lines(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Every line parsed into a typed record, with a flag for malformed lines."""
    return behavior.parse_behavior_lines(behavior_lines(spark, data_dir), strict=strict)


# DuckDB: the same validity rule and field cuts.
_PARSED = r"""
  SELECT file_name, line_no, line, string_split(line, ',') AS parts,
         regexp_replace(string_split(line, ',')[5], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS t
  FROM behavior_lines
"""
_TYPED = f"""
WITH s AS ({_PARSED}),
v AS (SELECT *, len(parts) >= 5 AND regexp_full_match(coalesce(t, ''), '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL AS valid FROM s)
SELECT file_name, line_no,
       CASE WHEN valid THEN parts[1] END AS user_id, CASE WHEN valid THEN parts[2] END AS item_id,
       CASE WHEN valid THEN parts[3] END AS category_id, CASE WHEN valid THEN parts[4] END AS behavior,
       CASE WHEN valid THEN make_timestamp(CAST(t AS BIGINT) * 1000000) END AS event_time, valid
FROM v
"""

PARSE_BEHAVIOR_LINES_SQL = _TYPED


def filter_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records whose behaviour is exactly ``pv``."""
    return behavior.page_views(behavior_lines(spark, data_dir))


FILTER_PAGE_VIEWS_SQL = f"""
WITH p AS ({_TYPED})
SELECT file_name, line_no, user_id, item_id, category_id, behavior, event_time FROM p WHERE valid AND behavior = 'pv'
"""


def sliding_item_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per item in 60 min windows sliding every 5 min."""
    return windows.sliding_item_views(behavior.page_views(behavior_lines(spark, data_dir)))


_ITEM_VIEWS = f"""
WITH p AS ({_TYPED}),
w AS (SELECT item_id, (epoch(event_time)::BIGINT // 300 - i) * 300 AS ws FROM p, range(12) t(i) WHERE valid AND behavior = 'pv'),
v AS (SELECT ws, item_id, count(*) AS views FROM w GROUP BY ws, item_id)
"""

SLIDING_ITEM_VIEWS_SQL = _ITEM_VIEWS + """
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 3600) * 1000000) AS window_end, item_id, views FROM v
"""


def hot_items(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Top 5 items by page views per hour, every 5 minutes, from raw behaviour lines."""
    return ranking.hot_items(behavior_lines(spark, data_dir), strict=strict)


HOT_ITEMS_SQL = _ITEM_VIEWS + """,
r AS (SELECT ws, item_id, views, row_number() OVER (PARTITION BY ws ORDER BY views DESC, item_id) AS rank FROM v)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 3600) * 1000000) AS window_end,
       CAST(rank AS BIGINT) AS rank, item_id, views
FROM r WHERE rank <= 5
"""


def hot_items_leaderboard_blocks(lines: DataFrame) -> DataFrame:
    top = ranking.hot_items(lines)
    return ranking.leaderboard_blocks(top, "item_id", key_label="ItemId")


def hot_items_leaderboard_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly top-5 hot items of every 5-minute step, written as text leaderboard blocks."""
    lines = behavior_lines(spark, data_dir)
    run = out_dir or new_run_dir(spark, "hot_items_leaderboard")
    behavior.lines_without_window(lines).write.mode("errorifexists").parquet(f"{run}/quarantine")
    # Compute the blocks once into a table; the text files and the returned
    # rows both come from it.
    hot_items_leaderboard_blocks(lines).write.mode("errorifexists").parquet(f"{run}/table")
    blocks = spark.read.parquet(f"{run}/table")
    sinks.write_blocks(blocks, f"{run}/blocks")
    return blocks


def approx_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 items per hour every 5 minutes with estimated views (within 1% of the window's views)."""
    return approx.approx_hot_items(behavior_lines(spark, data_dir))


def item_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, how many users viewed it, then put it in the cart, then bought it."""
    return purchases.item_funnel(behavior_lines(spark, data_dir))


ITEM_FUNNEL_SQL = f"""
WITH p AS ({_TYPED}),
v AS (SELECT item_id, user_id, min(event_time) AS viewed FROM p WHERE valid AND behavior = 'pv' GROUP BY ALL),
c AS (
  SELECT item_id, user_id, min(event_time) AS carted FROM p JOIN v USING (item_id, user_id)
  WHERE valid AND behavior = 'cart' AND event_time >= viewed GROUP BY ALL),
b AS (
  SELECT DISTINCT item_id, user_id, true AS bought FROM p JOIN c USING (item_id, user_id)
  WHERE valid AND behavior = 'buy' AND event_time >= carted)
SELECT item_id, count(*) AS viewers, count(carted) AS carters, count(bought) AS buyers, count(bought) / count(*) AS conversion
FROM v LEFT JOIN c USING (item_id, user_id) LEFT JOIN b USING (item_id, user_id) GROUP BY item_id
"""


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every item bought, the five other items most often bought by the same users."""
    return purchases.bought_together(behavior_lines(spark, data_dir))


BOUGHT_TOGETHER_SQL = f"""
WITH p AS ({_TYPED}),
b AS (SELECT DISTINCT user_id, item_id FROM p WHERE valid AND behavior = 'buy'),
c AS (
  SELECT one.item_id, other.item_id AS other_item_id, count(*) AS common_buyers
  FROM b one JOIN b other ON one.user_id = other.user_id AND one.item_id <> other.item_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY common_buyers DESC, other_item_id) AS rank FROM c)
SELECT item_id, rank, other_item_id, common_buyers FROM r WHERE rank <= 5
"""
