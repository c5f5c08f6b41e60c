"""Approximate queries against exact answers, and callers' functions against
brute-force versions."""

import datetime as dt
import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickwave.operators import event_time, prefix, windows
from clickwave.operators import udfs as udf_ops
from clickwave.plans import click_windows, udfs, watermarks
from clickwave.plans.clicks import web_clicks
from clickwave.sources.tables import CLICKS_SCHEMA
from clickwave.plans.behavior import behavior_lines


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _within(approx, exact, key, est, val, tol=0.10, share=0.95):
    exact_map = {r[key]: r[val] for r in exact.collect()}
    got = {r[key]: r[est] for r in approx.collect()}
    assert set(got) == set(exact_map)
    ok = sum(1 for k, e in exact_map.items() if abs(got[k] - e) <= tol * e)
    assert ok >= share * len(exact_map)


def test_approx_distinct_urls(spark, data_dir):
    approx = click_windows.approx_distinct_urls_per_window(spark, data_dir)
    exact = click_windows.sliding_distinct_urls(spark, data_dir)
    _within(approx, exact, "window_start", "approx_distinct_urls", "distinct_urls")


def test_approx_visitors(spark, data_dir):
    clicks = web_clicks(spark, data_dir)
    exact = windows.distinct_per_window(clicks, "user_name", "60 seconds", "10 seconds", out="e")
    approx = click_windows.approx_unique_visitors_per_window(spark, data_dir)
    _within(approx, exact, "window_start", "approx_visitors", "e")


def test_approx_daily_users(spark, data_dir):
    approx = click_windows.approx_daily_unique_users(spark, data_dir)
    from clickwave.sources.tables import read_clicks

    both = read_clicks(spark, data_dir, "web_clicks").unionByName(read_clicks(spark, data_dir, "app_clicks"))
    exact = both.where("ts is not null").groupBy(F.to_date("ts").alias("day")).agg(
        F.count_distinct("user_name").alias("e"), F.count(F.lit(1)).alias("n")
    )
    _within(approx, exact, "day", "approx_users", "e")
    assert {r["day"]: r["clicks"] for r in approx.collect()} == {r["day"]: r["n"] for r in exact.collect()}


def test_lateness_quantiles_rank_error(spark, data_dir):
    got = watermarks.approx_lateness_quantiles(spark, data_dir).collect()
    rows = event_time.with_prev_max(web_clicks(spark, data_dir).select("seq", "ts")).where("ts < prev_max")
    late = sorted(r[0] for r in rows.select((F.unix_millis("prev_max") - F.unix_millis("ts"))).collect())
    assert all(r["late_rows"] == len(late) for r in got)
    for r in got:
        lo = sum(1 for v in late if v < r["lateness_ms"])
        hi = sum(1 for v in late if v <= r["lateness_ms"])
        target = r["quantile"] * len(late)
        assert lo - 0.01 * len(late) <= target <= hi + 0.01 * len(late)


def test_udaf_reduce_equals_brute_force(spark, data_dir):
    got = {r["user_name"]: (r["clicks"], r["last_url"]) for r in udfs.udaf_reduce(spark, data_dir).collect()}
    rows = web_clicks(spark, data_dir).select("seq", "user_name", "url").collect()
    want = {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        n, _ = want.get(r["user_name"], (0, None))
        want[r["user_name"]] = (n + 1, r["url"])
    assert got == want


def test_udaf_window_aggregate_counts(spark, data_dir):
    got = udfs.udaf_window_aggregate(spark, data_dir)
    exact = windows.tumbling_user_clicks(web_clicks(spark, data_dir))
    counts = {(r["window_start"], r["user_name"]): r["clicks"] for r in exact.collect()}
    rows = got.collect()
    assert len(rows) == len(counts)
    for r in rows:
        assert r["value"].endswith(f"Click Count: {counts[(r['window_start'], r['user_name'])]}")


def test_udf_window_process_digest(spark, data_dir):
    got = {r["window_start"]: (r["clicks"], r["users"]) for r in udfs.udf_window_process(spark, data_dir).collect()}
    clicks = web_clicks(spark, data_dir)
    exact = clicks.where("ts is not null").groupBy(F.window("ts", "10 seconds").start.alias("s")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(F.coalesce("user_name", F.lit("\u0000null"))).alias("u")
    )
    assert got == {r["s"]: (r["n"], r["u"]) for r in exact.collect()}


def test_map_filter_flat_map(spark, data_dir):
    tagged = udfs.udf_map(spark, data_dir).collect()
    for r in tagged:
        a = r["age"]
        want = None if a is None else ("adult" if a >= 18 else "teenager" if a >= 10 else "kid")
        assert r["tag"] == want
    adults = udfs.udf_filter(spark, data_dir).collect()
    assert all(r["age"] is not None and r["age"] >= 18 for r in adults)
    assert len(adults) == sum(1 for r in tagged if r["tag"] == "adult")
    reps = Counter(r["value"] for r in udfs.udtf_flat_map(spark, data_dir).collect())
    assert set(reps) <= {"red", "white"}


def test_partition_map_setup_once_per_task(spark):
    from clickwave.operators import udfs as ops

    setups = spark.sparkContext.accumulator(0)
    teardowns = spark.sparkContext.accumulator(0)

    def setup(index):
        setups.add(1)
        return index

    def teardown(index):
        teardowns.add(1)

    def fn(batch, index):
        return batch.assign(task=index)

    df = spark.range(0, 10_000, numPartitions=5).withColumnRenamed("id", "v")
    out = ops.udf_partition_map(df, fn, "v bigint, task int", setup, teardown).collect()
    assert len(out) == 10_000
    assert setups.value == 5 and teardowns.value == 5
    assert len({r["task"] for r in out}) == 5


def test_hot_key_is_spread_over_buckets(spark):
    # One key holds most rows; the running count must still be exact and the
    # in-bucket window must never hold more than one bucket of the key.
    rows = [(i, "hot" if i % 10 else f"u{i}", "x", None) for i in range(5000)]
    df = spark.createDataFrame(rows, "seq bigint, user_name string, url string, ts timestamp")
    plan = prefix.plan_buckets(df, "seq", rows_per_bucket=256, min_buckets=1)
    from clickwave.operators import running

    sizes = [r["count"] for r in df.groupBy(plan.column()).count().collect()]
    assert len(sizes) > 10 and max(sizes) <= 2 * 256
    got = {r["at_seq"]: r["clicks"] for r in running.running_user_clicks(df, plan=plan).collect()}
    assert got[4999] == sum(1 for i in range(5000) if i % 10)


def test_follow_up_timers_table_form(spark, data_dir):
    out = udfs.click_follow_up_timers(spark, data_dir)
    rows = out.collect()
    clicks = [r for r in rows if r["kind"] == "click"]
    timers = [r for r in rows if r["kind"] == "timer"]
    assert len(clicks) == web_clicks(spark, data_dir).count()
    # Every timer is due 10 s after a click of its user, and fires once per (user, time).
    seen = {(r["user_name"], r["at"]) for r in clicks}
    assert len(timers) == len({(u, t) for u, t in ((r["user_name"], r["at"]) for r in timers)})
    assert all((r["user_name"], r["at"] - dt.timedelta(seconds=10)) in seen for r in timers)
    # They have fired: none is still due.
    assert timers and out.where("at > current_timestamp()").count() == 0


def test_accumulator_takes_rows_as_they_come(spark, monkeypatch):
    clicks = spark.createDataFrame([(1, "a", "x", None)], CLICKS_SCHEMA)
    runs = []
    monkeypatch.setattr(type(clicks), "mapInPandas", lambda df, run, schema: runs.append(run) or spark.createDataFrame([], schema))
    seen = []
    add = lambda acc, row: seen.append("row") or acc + 1
    udf_ops.udaf_window_aggregate(clicks, ["user_name"], "10 seconds", None, int, add, lambda acc: acc, "bigint")

    def batches():
        for at in range(3):
            seen.append("batch")
            yield pd.DataFrame({"_gk": ["{}"], "seq": [at], "user_name": ["a"], "url": ["x"], "ts": [None]})

    out = pd.concat(runs[0](batches()))
    assert out["value"].tolist() == [3]
    assert seen == ["batch", "row"] * 3
