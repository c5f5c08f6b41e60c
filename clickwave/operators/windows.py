"""Event-time window aggregations.

Windows are half-open ``[start, start + size)`` with starts aligned to
multiples of the slide since the epoch (UTC); a time on a boundary belongs to
the later window, and a null time to none.  Each row of a sliding window of
size ``k * slide`` lies in ``k`` windows.  An empty window emits nothing.

Spark assigns windows with ``F.window`` (an ``Expand`` in the plan), then a
partial aggregate runs before the shuffle, so each task ships one row per
window and key it saw rather than one per click.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwave.session import tasks_for_growing_rows

# Window sizes of the click and behaviour jobs.
SLIDING_SIZE, SLIDING_SLIDE = "60 seconds", "10 seconds"
TUMBLING_SIZE = "10 seconds"
ITEM_SIZE, ITEM_SLIDE = "60 minutes", "5 minutes"


def assign_windows(df: DataFrame, ts_col: str, size: str, slide: str | None = None) -> DataFrame:
    """Rows with a time, with ``window_start`` and ``window_end``: one row per window holding it."""
    win = F.window(F.col(ts_col), size, slide) if slide else F.window(F.col(ts_col), size)
    return df.where(F.col(ts_col).isNotNull()).select(
        "*", win.start.alias("window_start"), win.end.alias("window_end")
    )


def _grouped(df: DataFrame, ts_col: str, keys, size: str, slide: str | None):
    win = F.window(F.col(ts_col), size, slide) if slide else F.window(F.col(ts_col), size)
    return df.where(F.col(ts_col).isNotNull()).groupBy(win.alias("window"), *keys)


def _flatten(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *cols
    )


_UNITS = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600, "day": 86400, "days": 86400}


def duration_micros(duration: str) -> int | None:
    """Microseconds of a simple duration such as ``"10 seconds"``; None if not simple."""
    parts = duration.split()
    if len(parts) != 2 or parts[1] not in _UNITS or not parts[0].isdigit():
        return None
    return int(parts[0]) * _UNITS[parts[1]] * 1_000_000


def window_counts(
    df: DataFrame,
    keys: list[str],
    size: str,
    slide: str | None = None,
    ts_col: str = "ts",
    count_col: str = "clicks",
) -> DataFrame:
    """Rows per window and key.  Columns: ``window_start, window_end, *keys, count_col``.

    Sliding windows whose size is a multiple of the slide are counted per
    slide-sized pane and key first.  A pane's count enters with the first window
    that holds the pane and leaves after the last, so a running sum along a key's
    windows gives their counts: a task sorts two rows per pane and key, and holds
    none of the ``size / slide`` windows that each pane lies in.  Streams
    count event-time windows directly, which their watermark can close.
    """
    size_us, slide_us = duration_micros(size), duration_micros(slide) if slide else None
    direct = slide is None or size_us is None or slide_us is None or size_us % slide_us or size_us == slide_us
    # A stream keeps window state by the watermarked event-time window, so
    # streams count windows directly.
    if direct or df.isStreaming:
        agg = _grouped(df, ts_col, keys, size, slide).agg(F.count(F.lit(1)).alias(count_col))
        return _flatten(agg, *keys, count_col)
    us = F.unix_micros(F.col(ts_col))
    pane = (us - F.pmod(us, F.lit(slide_us))).alias("_pane")
    panes = df.where(F.col(ts_col).isNotNull()).groupBy(pane, *keys).agg(F.count(F.lit(1)).alias("_n"))
    # Dealt by key alone, a key's panes meet its windows without another shuffle.  The
    # number is given, as Spark would join small partitions before they grow to all windows.
    panes = panes.repartition(tasks_for_growing_rows(df.sparkSession), *keys) if keys else panes
    enters = F.struct((F.col("_pane") - F.lit(size_us - slide_us)).alias("at"), F.col("_n").alias("change"))
    leaves = F.struct((F.col("_pane") + F.lit(slide_us)).alias("at"), (-F.col("_n")).alias("change"))
    changes = panes.select(*keys, F.explode(F.array(enters, leaves)).alias("_c")).select(*keys, "_c.at", "_c.change")
    along = Window.partitionBy(*keys).orderBy("at")
    # Changes at the same window share their sum; all but the last of them span no window.
    spans = changes.select(*keys, "at", F.sum("change").over(along).alias(count_col), F.lead("at").over(along).alias("_next"))
    spans = spans.where((F.col(count_col) > 0) & (F.col("_next") > F.col("at")))
    starts = F.explode(F.sequence("at", F.col("_next") - F.lit(slide_us), F.lit(slide_us)))
    agg = spans.select(starts.alias("_start"), *keys, count_col)
    return agg.select(
        F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + F.lit(size_us)).alias("window_end"),
        *keys,
        count_col,
    )


def sliding_user_clicks(clicks: DataFrame, size: str = SLIDING_SIZE, slide: str = SLIDING_SLIDE) -> DataFrame:
    """Clicks per user in sliding windows."""
    return window_counts(clicks, ["user_name"], size, slide)


def tumbling_user_clicks(clicks: DataFrame, size: str = TUMBLING_SIZE) -> DataFrame:
    """Clicks per user in tumbling windows."""
    return window_counts(clicks, ["user_name"], size)


def sliding_url_counts(clicks: DataFrame, size: str = SLIDING_SIZE, slide: str = SLIDING_SLIDE) -> DataFrame:
    """Views per URL with both true window bounds."""
    return window_counts(clicks, ["url"], size, slide, count_col="views")


def sliding_item_views(records: DataFrame, size: str = ITEM_SIZE, slide: str = ITEM_SLIDE) -> DataFrame:
    """Views per item from behaviour records (already filtered to page views)."""
    return window_counts(records, ["item_id"], size, slide, ts_col="event_time", count_col="views")


def tumbling_user_activity(clicks: DataFrame, size: str = TUMBLING_SIZE) -> DataFrame:
    """Per user and window: clicks, and the time of the last click *to arrive* (greatest seq).

    Columns: ``window_start, window_end, user_name, clicks, last_click_ts``.
    """
    agg = _grouped(clicks, "ts", ["user_name"], size, None).agg(
        F.count(F.lit(1)).alias("clicks"), F.max_by("ts", "seq").alias("last_click_ts")
    )
    return _flatten(agg, "user_name", "clicks", "last_click_ts")


def distinct_per_window(
    df: DataFrame,
    col: str,
    size: str,
    slide: str | None = None,
    ts_col: str = "ts",
    out: str = "distinct_urls",
) -> DataFrame:
    """Exact number of distinct non-null values of ``col`` per window.

    Spark plans the distinct count as an aggregate on ``(window, value)``
    followed by a count per window, so no window's value set is held whole.
    """
    agg = _grouped(df, ts_col, [], size, slide).agg(F.count_distinct(F.col(col)).alias(out))
    return _flatten(agg, out)


def sliding_distinct_urls(clicks: DataFrame, size: str = SLIDING_SIZE, slide: str = SLIDING_SLIDE) -> DataFrame:
    return distinct_per_window(clicks, "url", size, slide)


def tumbling_distinct_urls(clicks: DataFrame, size: str = TUMBLING_SIZE) -> DataFrame:
    return distinct_per_window(clicks, "url", size)


def window_end_of(ts: Column, size_ms: int) -> Column:
    """End of the tumbling window of ``size_ms`` holding ``ts``."""
    ms = F.unix_millis(ts)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(size_ms)) + F.lit(size_ms))
