"""Watermark and late-data audits of the web click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwave.operators import event_time
from clickwave.plans.clicks import web_clicks

# DuckDB: the greatest time among rows that arrived earlier.
_PREV = """
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM web_clicks
"""


def watermark_trace(spark: SparkSession, data_dir: str, delay: str = "0 seconds") -> DataFrame:
    """Every click with the watermark it met (zero delay) and whether it was behind it."""
    return event_time.watermark_trace(web_clicks(spark, data_dir), delay)


WATERMARK_TRACE_SQL = f"""
WITH p AS ({_PREV})
SELECT seq, user_name, url, ts, pm - INTERVAL 1 MILLISECOND AS watermark,
       ts <= pm - INTERVAL 1 MILLISECOND AS behind
FROM p
"""


def watermark_bounded(spark: SparkSession, data_dir: str, delay: str = "5 seconds") -> DataFrame:
    """The bounded-out-of-orderness watermark each click met, 5 s delay by default."""
    return event_time.watermark_bounded(web_clicks(spark, data_dir), delay)


WATERMARK_BOUNDED_SQL = f"""
WITH p AS ({_PREV})
SELECT seq, ts, pm - INTERVAL 5 SECOND - INTERVAL 1 MILLISECOND AS watermark FROM p
"""


def late_event_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """(click, 60 s window) pairs a 1 s-delay watermark would drop."""
    return event_time.late_event_drops(web_clicks(spark, data_dir))


_PAIRS = f"""
WITH p AS ({_PREV}),
w AS (SELECT seq, ts, pm, (epoch_us(ts) // 1000 // 10000 - i) * 10000 AS ws FROM p, range(6) t(i) WHERE ts IS NOT NULL),
d AS (SELECT *, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
             coalesce(ws + 60000 <= epoch_us(pm) // 1000 - 1000, false) AS dropped FROM w)
"""

LATE_EVENT_DROPS_SQL = _PAIRS + "SELECT seq, ts, window_start, window_end FROM d WHERE dropped"


def late_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 60 s window: clicks counted and clicks a 1 s-delay watermark would drop."""
    return event_time.late_data_audit(web_clicks(spark, data_dir))


LATE_DATA_AUDIT_SQL = _PAIRS + """
SELECT window_start, window_end, count(*) AS total, count(*) FILTER (WHERE NOT dropped) AS kept,
       count(*) FILTER (WHERE dropped) AS dropped
FROM d GROUP BY window_start, window_end
"""


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks behind the watermark and clicks lost from 10 s windows, for delays 0, 1 and 5 s."""
    return event_time.watermark_delay_sweep(web_clicks(spark, data_dir))


WATERMARK_DELAY_SWEEP_SQL = f"""
WITH p AS ({_PREV}),
r AS (SELECT epoch_us(ts) // 1000 AS t, epoch_us(pm) // 1000 AS m, (epoch_us(ts) // 1000 // 10000) * 10000 + 10000 AS we
      FROM p WHERE ts IS NOT NULL)
SELECT CAST(d AS INTEGER) AS delay_seconds, count(*) AS rows,
       count(*) FILTER (WHERE m IS NOT NULL AND t <= m - d * 1000 - 1) AS behind,
       count(*) FILTER (WHERE m IS NOT NULL AND we <= m - d * 1000) AS dropped
FROM r, (VALUES (0), (1), (5)) v(d) GROUP BY d
"""


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles (0.5, 0.9, 0.99, 0.999) of out-of-order lateness in ms."""
    return event_time.lateness_quantiles(web_clicks(spark, data_dir))
