"""Clickstream and event analytics on Spark.

Composable ``DataFrame -> DataFrame`` functions for click logs, user-behaviour
CSV lines and text lines: row transforms, running keyed aggregates, tumbling and
sliding event-time windows, exact and approximate distinct counts, per-window
top-N leaderboards, watermark and late-data audits, keyed state with timers,
and a surface for callers' own functions.  Batch functions have streaming
counterparts in :mod:`clickwave.streaming`.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
