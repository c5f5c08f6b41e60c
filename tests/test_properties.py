"""Properties over random click logs (with nulls, repeated users and equal times):
the last running row equals the whole-log answer, results do not depend on
the bucket width, and sliding counts obey the window law."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickwave.operators import event_time, prefix, running, windows

SCHEMA = "seq bigint, user_name string, url string, ts timestamp"
EPOCH = dt.datetime(2026, 3, 2)

clicks_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "B", "a ", None]),
        st.sampled_from(["fav/", "cart/", "FAV/", "", None]),
        st.one_of(st.none(), st.integers(min_value=0, max_value=120_000)),
    ),
    min_size=1,
    max_size=40,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, rows, gap=7):
    data = [(i * gap + (i % 3), u, l, None if t is None else EPOCH + dt.timedelta(milliseconds=t)) for i, (u, l, t) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA), data


@SETTINGS
@given(rows=clicks_strategy)
def test_last_running_rows_equal_final_forms(spark, rows):
    df, data = frame(spark, rows)
    per_user = running.running_user_clicks(df).collect()
    last = {}
    for r in sorted(per_user, key=lambda r: r["at_seq"]):
        last[r["user_name"]] = r["clicks"]
    assert last == {r["user_name"]: r["clicks"] for r in running.user_click_counts(df).collect()}

    leaders, _ = running.running_click_leader(df)
    final_leader = max(leaders.collect(), key=lambda r: r["at_seq"])
    top = running.top_click_user(df).first()
    assert (final_leader["leader"], final_leader["clicks"]) == (top["leader"], top["clicks"])

    timed = [d for d in data if d[3] is not None]
    if timed:
        earliest = max(running.running_min_by_time(df).collect(), key=lambda r: r["at_seq"])
        assert earliest["seq"] == running.earliest_click(df).first()["seq"]
        latest = max(running.running_max_by_time(df).collect(), key=lambda r: r["at_seq"])
        assert latest["seq"] == running.latest_click(df).first()["seq"]
        sets = max(running.running_url_sets(df).collect(), key=lambda r: r["at_seq"])
        whole = {r["user_name"]: r["urls"] for r in running.user_url_sets(df).collect()}
        assert sets["urls"] == whole[sets["user_name"]]


@SETTINGS
@given(rows=clicks_strategy, width=st.integers(min_value=1, max_value=50))
def test_prev_max_independent_of_bucket_width(spark, rows, width):
    df, data = frame(spark, rows)
    b = prefix.Buckets("seq", tuple(range(width, 300, width)))
    got = prefix.running(df, F.col("ts"), F.max, prefix.greatest_of, "pm", inclusive=False, bucket=b.column())
    got = {r["seq"]: r["pm"] for r in got.collect()}
    best = None
    for seq, _, _, ts in data:
        assert got[seq] == best
        if ts is not None and (best is None or ts > best):
            best = ts
    default = {r["seq"]: r["prev_max"] for r in event_time.with_prev_max(df).collect()}
    assert default == got


@SETTINGS
@given(rows=clicks_strategy)
def test_sliding_counts_law(spark, rows):
    df, data = frame(spark, rows)
    timed = sum(1 for d in data if d[3] is not None)
    total = windows.sliding_user_clicks(df).agg(F.sum("clicks")).first()[0] or 0
    assert total == 6 * timed
    tumbling = windows.tumbling_user_clicks(df).agg(F.sum("clicks")).first()[0] or 0
    assert tumbling == timed


def test_results_do_not_depend_on_partitioning(spark, data_root):
    import os

    import compare
    from clickwave.plans import behavior, clicks, words

    data_dir = os.path.join(data_root, "sf0.001")
    jobs = [behavior.hot_items, clicks.running_click_leader, clicks.running_user_url_sets, words.word_count]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append([compare.spark_rows(job(spark, data_dir)) for job in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
