"""Clean clicks, visits and the paths through a site.

A crawler can make a third of all clicks, so no window holds all clicks of a
user.  Clicks are cut into buckets of time that hold about equally many rows;
what happens at the borders between a user's buckets is worked out on a small
table with one row per user and bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwave.operators import prefix

GAP = "30 minutes"
NEXT_PAGES = 5


def deduplicated_clicks(web: DataFrame, app: DataFrame) -> DataFrame:
    """One row per click of both channels, however often it was delivered.

    Deliveries are rows of one channel that are equal in user, URL and time; the
    smallest ``seq`` stands for them.  Rows without a time are never merged.  ``day``
    is the day on which the click happened, not on which it arrived.  Columns:
    ``channel, seq, user_name, url, ts, day, deliveries``.
    """
    name = lambda clicks, channel: clicks.select(F.lit(channel).alias("channel"), "seq", "user_name", "url", "ts")
    both = name(web, "web").unionByName(name(app, "app"))
    # Rows without a time have a group of their own.
    lone = F.when(F.col("ts").isNull(), F.col("seq")).alias("_lone")
    merged = both.groupBy("channel", "user_name", "url", "ts", lone).agg(
        F.min("seq").alias("seq"), F.count(F.lit(1)).alias("deliveries")
    )
    return merged.select("channel", "seq", "user_name", "url", "ts", F.to_date("ts").alias("day"), "deliveries")


def _in_buckets(clicks: DataFrame) -> DataFrame:
    """Clicks of known users at known times, with a bucket of time and their place in order."""
    known = clicks.where(F.col("user_name").isNotNull() & F.col("ts").isNotNull())
    place = F.struct("ts", "seq", (F.col("channel") == "app").alias("app"), "url").alias("click")
    timed = known.select("user_name", F.unix_micros("ts").alias("at"), place)
    return timed.select("user_name", "click", prefix.plan_buckets(timed, "at").column())


def _apart(earlier: Column, later: Column, gap: str) -> Column:
    """Whether a visit ends between two clicks."""
    return earlier.isNull() | (later > earlier + F.expr(f"INTERVAL {gap}"))


def user_sessions(clicks: DataFrame, gap: str = GAP) -> DataFrame:
    """Each user's visits: clicks with no more than ``gap`` between one and the next.

    ``clicks`` are deduplicated ones.  Visits are first cut inside each bucket of
    time; pieces of a visit on both sides of a border are then joined.  Columns:
    ``user_name, session_start, session_end, clicks, entry_url, exit_url``.
    """

    def numbered(rows: DataFrame, keys: list[str], first: str, last: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(first)
        rows = rows.withColumn("starts", _apart(F.lag(f"{last}.ts").over(order), F.col(f"{first}.ts"), gap))
        return rows.withColumn("visit", F.count_if("starts").over(order))

    total = lambda count: [F.min("first").alias("first"), F.max("last").alias("last"), count.alias("clicks")]
    single = _in_buckets(clicks).withColumns({"first": F.col("click"), "last": F.col("click")})
    pieces = numbered(single, ["user_name", prefix.BUCKET], "first", "last")
    pieces = pieces.groupBy("user_name", prefix.BUCKET, "visit").agg(*total(F.count(F.lit(1))))
    whole = numbered(pieces.drop("visit"), ["user_name"], "first", "last")
    return whole.groupBy("user_name", "visit").agg(*total(F.sum("clicks"))).select(
        "user_name",
        F.col("first.ts").alias("session_start"),
        F.col("last.ts").alias("session_end"),
        "clicks",
        F.col("first.url").alias("entry_url"),
        F.col("last.url").alias("exit_url"),
    )


def next_pages(clicks: DataFrame, gap: str = GAP, n: int = NEXT_PAGES) -> DataFrame:
    """For every page, the ``n`` pages clicked most often right after it in the same visit.

    Steps from or to a click without a URL are left out, and nothing is joined
    across them.  ``share`` is out of all steps from the page.  Columns: ``url,
    rank, next_url, steps, share``.
    """
    rows = _in_buckets(clicks)
    inside = Window.partitionBy("user_name", prefix.BUCKET).orderBy("click")
    steps = rows.select("click", F.lead("click").over(inside).alias("next"))
    ends = rows.groupBy("user_name", prefix.BUCKET).agg(F.min("click").alias("first"), F.max("click").alias("last"))
    across = Window.partitionBy("user_name").orderBy(prefix.BUCKET)
    borders = ends.select(F.col("last").alias("click"), F.lead("first").over(across).alias("next"))
    pairs = steps.unionByName(borders).where("next is not null and click.url is not null and next.url is not null")
    pairs = pairs.where(~_apart(F.col("click.ts"), F.col("next.ts"), gap))
    counts = pairs.groupBy(F.col("click.url").alias("url"), F.col("next.url").alias("next_url"))
    counts = counts.agg(F.count(F.lit(1)).alias("steps"))
    total = counts.groupBy("url").agg(F.sum("steps").alias("total"))
    order = Window.partitionBy("url").orderBy(F.desc("steps"), "next_url")
    best = counts.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= n)
    return best.join(total, "url").select("url", "rank", "next_url", "steps", (F.col("steps") / F.col("total")).alias("share"))
