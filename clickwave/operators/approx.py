"""Approximate aggregates for volumes too large for exact sets or counts.

Distinct counts use HyperLogLog++ (``approx_count_distinct``): a fixed-size
sketch per group, merged across tasks, so memory does not grow with the
number of distinct values.

Approximate hot items use pane-wise lossy counting: exact counts per slide-
sized pane and item are pruned to the items holding more than ``epsilon`` of
the pane's views; a pruned item is charged ``epsilon * pane views`` in each
pane where it was pruned.  A window's estimate then lies in
``[count, count + epsilon * window views]``, and only the surviving
``<= 1 / epsilon`` items per pane are fanned out to the windows and ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwave.operators import windows
from clickwave.operators.ranking import rank_in_windows
from clickwave.sources.behavior import page_views

#: Relative standard error of the distinct-count sketches.
DISTINCT_RSD = 0.02


def approx_distinct_per_window(
    df: DataFrame,
    col: str,
    out: str,
    size: str = windows.SLIDING_SIZE,
    slide: str | None = windows.SLIDING_SLIDE,
    ts_col: str = "ts",
    rsd: float = DISTINCT_RSD,
) -> DataFrame:
    """Estimated distinct non-null values of ``col`` per window holding any row."""
    win = F.window(F.col(ts_col), size, slide) if slide else F.window(F.col(ts_col), size)
    agg = df.where(F.col(ts_col).isNotNull()).groupBy(win.alias("w")).agg(
        F.approx_count_distinct(col, rsd).alias(out)
    )
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), out)


def approx_daily_unique_users(clicks: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC day: estimated distinct users and the exact click count."""
    days = clicks.where(F.col("ts").isNotNull()).groupBy(F.to_date("ts").alias("day"))
    return days.agg(
        F.approx_count_distinct("user_name", rsd).alias("approx_users"), F.count(F.lit(1)).alias("clicks")
    )


def _seconds(duration: str) -> int:
    amount, unit = duration.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit]
    return int(amount) * scale


def approx_hot_items(
    lines: DataFrame,
    n: int = 5,
    epsilon: float = 0.01,
    size: str = windows.ITEM_SIZE,
    slide: str = windows.ITEM_SLIDE,
) -> DataFrame:
    """Top ``n`` items per sliding window with estimated views.

    Every returned item's estimate lies between its count and its count plus
    ``epsilon`` times the window's views, and every item whose count exceeds
    the ``n``-th largest count by more than that margin is returned.
    Columns: ``window_start, window_end, rank, item_id, est_views``.
    """
    slide_s, size_s = _seconds(slide), _seconds(size)
    if size_s % slide_s:
        raise ValueError("the window size must be a multiple of the slide")
    panes_per_window = size_s // slide_s
    views = page_views(lines).select(
        F.expr(f"unix_seconds(event_time) div {slide_s}").alias("pane"), "item_id"
    )
    # Exact per (pane, item) counts; Spark combines them before the shuffle.
    pane_items = views.groupBy("pane", "item_id").agg(F.count(F.lit(1)).alias("c"))
    pane_totals = pane_items.groupBy("pane").agg(
        F.sum("c").alias("pane_views"), F.count(F.lit(1)).alias("pane_keys")
    )
    slack = F.col("pane_views") * F.lit(epsilon)
    # Keep heavy cells, and every cell of a pane with fewer than n items (so a
    # window with fewer than n items keeps them all, exactly).  A pruned cell
    # is charged its pane's slack.
    kept = (
        pane_items.join(pane_totals, "pane")
        .where((F.col("c") > slack) | (F.col("pane_keys") < n))
        .select("pane", "item_id", (F.col("c") - slack).alias("excess"))
    )
    offsets = F.sequence(F.lit(0), F.lit(panes_per_window - 1))
    fan = kept.select("pane", "item_id", "excess", F.explode(offsets).alias("k")).select(
        (F.col("pane") + F.col("k")).alias("last_pane"), "item_id", "excess"
    )
    window_slack = (
        pane_totals.select("pane", slack.alias("s"), F.explode(offsets).alias("k"))
        .groupBy((F.col("pane") + F.col("k")).alias("last_pane"))
        .agg(F.sum("s").alias("window_slack"))
    )
    est = (
        fan.groupBy("last_pane", "item_id")
        .agg(F.sum("excess").alias("excess"))
        .join(window_slack, "last_pane")
        .select(
            F.timestamp_seconds((F.col("last_pane") - panes_per_window + 1) * slide_s).alias("window_start"),
            F.timestamp_seconds((F.col("last_pane") + 1) * slide_s).alias("window_end"),
            "item_id",
            F.round(F.col("excess") + F.col("window_slack"), 6).cast("long").alias("est_views"),
        )
    )
    return rank_in_windows(est, "item_id", value="est_views", n=n)
