"""Watermarks and late data over a stored click log (the table forms).

A bounded-out-of-orderness watermark, met by a row, is the greatest event
time among rows that *arrived earlier* (smaller ``seq``), less the delay, less
one millisecond.  That greatest earlier time, ``prev_max``, comes from the
bucketed prefix scan, so these audits answer "what would a live job with this
delay have dropped?" exactly and deterministically for any log size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwave.operators import prefix, windows



def one_ms():
    return F.expr("INTERVAL 1 MILLISECOND")


def _interval(delay: str):
    return F.expr(f"INTERVAL {delay}")


def with_prev_max(clicks: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add ``prev_max``: the greatest non-null time among rows with a smaller seq."""
    return prefix.running(clicks, F.col(ts_col), F.max, prefix.greatest_of, "prev_max", inclusive=False)


def watermark_of(prev_max, delay: str):
    return prev_max - _interval(delay) - one_ms()


def watermark_bounded(clicks: DataFrame, delay: str = "5 seconds") -> DataFrame:
    """The watermark each row met.  Columns: ``seq, ts, watermark``; null before any time."""
    out = with_prev_max(clicks.select("seq", "ts"))
    return out.select("seq", "ts", watermark_of(F.col("prev_max"), delay).alias("watermark"))


def watermark_trace(clicks: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """Every row unchanged, with the watermark it met and whether it was behind it."""
    cols = clicks.columns
    out = with_prev_max(clicks)
    wm = watermark_of(F.col("prev_max"), delay)
    return out.select(*cols, wm.alias("watermark"), (F.col("ts") <= wm).alias("behind"))


def _late_pairs(clicks: DataFrame, size: str, slide: str | None, delay: str) -> DataFrame:
    rows = with_prev_max(clicks.select("seq", "ts")).where(F.col("ts").isNotNull())
    pairs = windows.assign_windows(rows, "ts", size, slide)
    dropped = F.col("prev_max").isNotNull() & (F.col("window_end") <= F.col("prev_max") - _interval(delay))
    return pairs.withColumn("dropped", dropped)


def late_event_drops(
    clicks: DataFrame, size: str = windows.SLIDING_SIZE, slide: str = windows.SLIDING_SLIDE, delay: str = "1 second"
) -> DataFrame:
    """The (click, window) pairs a window with no allowed lateness would drop.

    Columns: ``seq, ts, window_start, window_end``.
    """
    pairs = _late_pairs(clicks, size, slide, delay)
    return pairs.where("dropped").select("seq", "ts", "window_start", "window_end")


def late_data_audit(
    clicks: DataFrame, size: str = windows.SLIDING_SIZE, slide: str = windows.SLIDING_SLIDE, delay: str = "1 second"
) -> DataFrame:
    """Per window: rows in it, rows that would count, rows dropped as late."""
    pairs = _late_pairs(clicks, size, slide, delay)
    agg = pairs.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("dropped")).alias("dropped")
    )
    return agg.select(
        "window_start", "window_end", "total", (F.col("total") - F.col("dropped")).alias("kept"), "dropped"
    )


def watermark_delay_sweep(clicks: DataFrame, delays_seconds=(0, 1, 5), window_ms: int = 10_000) -> DataFrame:
    """Rows behind the watermark and rows lost from tumbling windows, per delay.

    One pass over the log computes every delay's counts; the result has one
    row per delay: ``delay_seconds, rows, behind, dropped``.
    """
    rows = with_prev_max(clicks.select("seq", "ts")).where(F.col("ts").isNotNull())
    end = windows.window_end_of(F.col("ts"), window_ms)
    known = F.col("prev_max").isNotNull()
    aggs = [F.count(F.lit(1)).alias("rows")]
    for d in delays_seconds:
        shifted = F.col("prev_max") - _interval(f"{d} seconds")
        aggs.append(F.count_if(known & (F.col("ts") <= shifted - one_ms())).alias(f"behind_{d}"))
        aggs.append(F.count_if(known & (end <= shifted)).alias(f"dropped_{d}"))
    wide = rows.agg(*aggs)
    per_delay = F.array(
        *[
            F.struct(
                F.lit(d).cast("int").alias("delay_seconds"),
                F.col(f"behind_{d}").alias("behind"),
                F.col(f"dropped_{d}").alias("dropped"),
            )
            for d in delays_seconds
        ]
    )
    return wide.select("rows", F.inline(per_delay)).select("delay_seconds", "rows", "behind", "dropped")


def lateness_quantiles(
    clicks: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of how late out-of-order rows arrive, in milliseconds.

    A row is out of order when its time is below ``prev_max``; its lateness
    is the difference.  ``percentile_approx`` keeps a bounded sketch per task,
    with rank error at most ``1 / accuracy`` of the count.
    Columns: ``quantile, lateness_ms, late_rows``.
    """
    rows = with_prev_max(clicks.select("seq", "ts")).where(F.col("ts") < F.col("prev_max"))
    late = rows.select((F.unix_millis("prev_max") - F.unix_millis("ts")).alias("lateness_ms"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = late.agg(
        F.percentile_approx("lateness_ms", qs, accuracy).alias("v"), F.count(F.lit(1)).alias("late_rows")
    )
    return agg.select(
        F.inline(F.arrays_zip(qs.alias("quantile"), F.col("v").alias("lateness_ms"))), "late_rows"
    ).select(F.col("quantile"), F.col("lateness_ms").cast("long"), "late_rows")


def event_time_buffer(url_counts: DataFrame, offset: str = "1 millisecond") -> DataFrame:
    """Per window end, its ``(url, views)`` entries sorted by url (null first), released at end + offset.

    Columns: ``window_end, release_at, entries``.
    """
    grouped = url_counts.groupBy("window_end").agg(
        F.array_sort(F.collect_list(F.struct("url", "views"))).alias("entries")
    )
    return grouped.select("window_end", (F.col("window_end") + _interval(offset)).alias("release_at"), "entries")
