"""Jobs that run callers' own functions over the project tables: the examples
show each kind of function the library accepts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwave.operators import udfs, windows
from clickwave.operators.transforms import COLOUR_COPIES
from clickwave.plans.clicks import web_clicks
from clickwave.plans.people import _people
from clickwave.session import new_run_dir, use_utc
from clickwave.sources.tables import read_table
from clickwave.streaming import jobs


def age_band_of(ages: pd.Series) -> pd.Series:
    """A caller's vectorized mapping: age band per age, null for a null age."""
    out = pd.Series([None] * len(ages), dtype="object")
    known = ages.notna()
    out[known & (ages >= 18)] = "adult"
    out[known & (ages >= 10) & (ages < 18)] = "teenager"
    out[known & (ages < 10)] = "kid"
    return out


def udf_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """People with an age band computed by a caller's vectorized function."""
    return udfs.udf_map(_people(spark, data_dir), age_band_of, ["age"], "tag", "string")


def is_adult(ages: pd.Series) -> pd.Series:
    return ages.fillna(-1) >= 18


def udf_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """People kept by a caller's predicate (aged 18 or more)."""
    return udfs.udf_filter(_people(spark, data_dir), is_adult, ["age"])


def replicate_colour(row: dict):
    """A caller's flat-map: ``red`` twice, ``white`` three times, others never."""
    for _ in range(COLOUR_COPIES.get(row["value"], 0)):
        yield (row["value"],)


def udtf_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour values replicated by a caller's one-row-to-many function."""
    use_utc(spark)
    return udfs.udtf_flat_map(read_table(spark, data_dir, "colour_values"), replicate_colour, "value string")


def _lengths_with_task(batch: pd.DataFrame, task_index: int) -> pd.DataFrame:
    lengths = batch["url"].map(lambda u: None if u is None else len(u.encode("utf-16-le")) // 2)
    return pd.DataFrame({"seq": batch["seq"], "task_index": task_index, "url_length": lengths.astype("Int32")})


def udf_partition_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL lengths from a map with per-task setup (which records the task index) and teardown."""
    clicks = web_clicks(spark, data_dir).select("seq", "url")
    return udfs.udf_partition_map(
        clicks, _lengths_with_task, "seq bigint, task_index int, url_length int",
        setup=lambda task_index: task_index, teardown=lambda task_index: None,
    )


def count_and_last_url(acc: dict, row: dict) -> dict:
    """A caller's associative reduce: add click counts, keep the later URL."""
    return {"clicks": acc["clicks"] + row["clicks"], "last_url": row["last_url"]}


def udaf_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: clicks and the URL of the last click to arrive, folded pairwise in arrival order."""
    clicks = web_clicks(spark, data_dir).select(
        "seq", "user_name", F.lit(1).cast("long").alias("clicks"), F.col("url").alias("last_url")
    )
    return udfs.udaf_reduce(clicks, ["user_name"], count_and_last_url, "clicks bigint, last_url string")


def _activity_create():
    return {"clicks": 0, "last_seq": None, "last_ts": None}


def _activity_add(acc, row):
    if acc["last_seq"] is None or row["seq"] > acc["last_seq"]:
        acc = {**acc, "last_seq": row["seq"], "last_ts": row["ts"]}
    return {**acc, "clicks": acc["clicks"] + 1}


def _activity_merge(a, b):
    later = b if a["last_seq"] is None or (b["last_seq"] is not None and b["last_seq"] > a["last_seq"]) else a
    return {"clicks": a["clicks"] + b["clicks"], "last_seq": later["last_seq"], "last_ts": later["last_ts"]}


def _activity_result(acc):
    return acc["clicks"]


def _activity_finish(key, start, end, clicks):
    return f"User: {key['user_name']}, Window: {start} - {end}, Click Count: {clicks}"


def udaf_window_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and 10 s window, an accumulator counting clicks, merged across
    arrival buckets, with a finisher that writes the key and bounds into the result."""
    clicks = web_clicks(spark, data_dir)
    return udfs.udaf_window_aggregate(
        clicks, ["user_name"], windows.TUMBLING_SIZE, None,
        _activity_create, _activity_add, _activity_result, "string",
        merge=_activity_merge, finisher=_activity_finish,
    )


def window_digest(key: dict, start, end, rows: pd.DataFrame) -> dict:
    """A caller's window function: one digest record per window from all its rows."""
    users = rows["user_name"].tolist()
    return {
        "window_start": start, "window_end": end, "clicks": len(users),
        "users": len(set(users)), "first_seq": int(rows["seq"].min()),
    }


def udf_window_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 10 s window's rows handed to a caller's function that emits a digest."""
    clicks = web_clicks(spark, data_dir)
    return udfs.udf_window_process(
        clicks, [], windows.TUMBLING_SIZE, None, window_digest,
        "window_start timestamp, window_end timestamp, clicks bigint, users bigint, first_seq bigint",
    )


def click_follow_up_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per click, the user and the processing time, and a timer 10 s later per user and due time.

    The clicks are read as a stream, whose timers fire while this waits.
    """
    clicks = web_clicks(spark, data_dir)
    if clicks.isEmpty():  # no timer would end the wait
        return spark.createDataFrame([], "user_name string, kind string, at timestamp")
    feed, out, checkpoint = (new_run_dir(spark, f"follow-up-{name}") for name in ("clicks", "out", "checkpoint"))
    clicks.write.parquet(feed)
    query = jobs.start_follow_up_timers(spark, feed, out, checkpoint)
    jobs.run_timers_until_fired(spark, query, out)
    return spark.read.parquet(out).select("user_name", "kind", F.timestamp_millis("at_ms").alias("at"))
