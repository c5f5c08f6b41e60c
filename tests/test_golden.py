"""Small hand-built inputs with known answers: ties, boundaries, nulls, empty input."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from clickwave.functions import formats
from clickwave.operators import event_time, prefix, running, transforms, windows

CLICK_SCHEMA = "seq bigint, user_name string, url string, ts timestamp"


def ms(v):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=v)


# Made-up clicks: equal times, late arrivals, a user without a name, times on both sides of a
# window boundary, and two URLs with equally many views.
CLICKS = [
    (10, "ana", "home/", 12_000), (11, "ben", "cart/", 12_000), (12, "ana", "home/", 9_999),
    (13, None, "search/", 10_000), (14, "ben", "home/", 21_500), (15, "ana", "cart/", 8_000),
    (16, None, "home/", 21_500), (17, "cy", "search/", 30_000),
]


@pytest.fixture(scope="module")
def clicks(spark):
    return spark.createDataFrame([(s, u, l, ms(t)) for s, u, l, t in CLICKS], CLICK_SCHEMA)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_running_user_clicks(clicks):
    got = rows(running.running_user_clicks(clicks), "at_seq", "clicks")
    assert got == [(10, 1), (11, 1), (12, 2), (13, 1), (14, 2), (15, 3), (16, 2), (17, 1)]


def test_running_leader_newer_wins_tie(spark, clicks):
    leaders, _ = running.running_click_leader(clicks)
    assert [r["leader"] for r in leaders.orderBy("at_seq").collect()] == ["ana", "ben", "ana", "ana", "ben", "ana", "ana", "ana"]
    abba = spark.createDataFrame([(1, "a", "x", ms(1)), (2, "b", "x", ms(2)), (3, "b", "x", ms(3)), (4, "a", "x", ms(4))], CLICK_SCHEMA)
    leaders, _ = running.running_click_leader(abba)
    got = [(r["leader"], r["clicks"]) for r in leaders.orderBy("at_seq").collect()]
    assert got == [("a", 1), ("b", 1), ("b", 2), ("a", 2)]


def test_running_min_and_max_by(clicks):
    mins = running.running_min_by_time(clicks).orderBy("at_seq").collect()
    assert [r["seq"] for r in mins] == [10, 10, 12, 12, 12, 15, 15, 15]
    maxs = running.running_max_by_time(clicks).orderBy("at_seq").collect()
    assert [r["seq"] for r in maxs] == [10, 10, 10, 10, 14, 14, 14, 17]


def test_running_max_field_keeps_first_record(clicks):
    out = running.running_max_field(clicks).orderBy("at_seq").collect()
    assert {(r["user_name"], r["url"]) for r in out} == {("ana", "home/")}
    assert [r["max_ts"] for r in out] == [ms(t) for t in (12_000, 12_000, 12_000, 12_000, 21_500, 21_500, 21_500, 30_000)]


def test_equal_times_keep_first_arrival(spark):
    df = spark.createDataFrame([(7, "a", "x", ms(5)), (3, "b", "y", ms(5))], CLICK_SCHEMA)
    assert running.earliest_click(df).first()["seq"] == 3
    assert running.latest_click(df).first()["seq"] == 3


def test_running_url_sets(clicks):
    last = {r["user_name"]: r["urls"] for r in running.running_url_sets(clicks).orderBy("at_seq").collect()}
    assert last == {"ana": ["cart/", "home/"], "ben": ["cart/", "home/"], None: ["home/", "search/"], "cy": ["search/"]}


def test_sliding_and_tumbling_windows(clicks):
    named = windows.tumbling_user_clicks(clicks).where("user_name is not null")
    assert rows(named, "user_name", "clicks") == [("ana", 1), ("ana", 2), ("ben", 1), ("ben", 1), ("cy", 1)]
    sliding = windows.sliding_user_clicks(clicks)
    assert sliding.count() == 27
    assert sorted({r["window_start"] for r in sliding.collect()}) == [ms(v) for v in range(-50000, 30001, 10000)]


def test_window_boundary(spark):
    df = spark.createDataFrame([(1, "a", "x", ms(9999)), (2, "a", "x", ms(10000))], CLICK_SCHEMA)
    assert windows.tumbling_user_clicks(df).count() == 2


def test_last_click_to_arrive(clicks):
    act = windows.tumbling_user_activity(clicks).where("user_name = 'ana'").orderBy("window_start").first()
    assert act["clicks"] == 2 and act["last_click_ts"] == ms(8_000)


def test_distinct_urls_counts_urls(spark):
    df = spark.createDataFrame([(1, "a", "x", ms(1)), (2, "a", "y", ms(2)), (3, "b", None, ms(3))], CLICK_SCHEMA)
    assert windows.tumbling_distinct_urls(df).first()["distinct_urls"] == 2


def test_watermarks(clicks):
    trace = event_time.watermark_trace(clicks).orderBy("seq").collect()
    wm = [None if r["watermark"] is None else int((r["watermark"] - ms(0)).total_seconds() * 1000) for r in trace]
    assert wm == [None, 11_999, 11_999, 11_999, 11_999, 21_499, 21_499, 21_499]
    assert [r["behind"] for r in trace] == [None, False, True, True, False, True, False, False]


def test_late_drops_depend_on_window_size(clicks):
    assert event_time.late_event_drops(clicks, "40 seconds", None, "0 seconds").count() == 0
    assert rows(event_time.late_event_drops(clicks, "1 second", None, "0 seconds"), "seq") == [(12,), (13,), (15,)]


def test_tokenizer_edges(spark):
    lines = spark.createDataFrame([("f", 1, "a  b "), ("f", 2, " a"), ("f", 3, ""), ("f", 4, "  ")], "file_name string, line_no bigint, line string")
    toks = transforms.tokenize_words(lines).orderBy("line_no", "pos").collect()
    assert [(r["line_no"], r["word"]) for r in toks] == [(1, "a"), (1, ""), (1, "b"), (2, ""), (2, "a"), (3, "")]


def test_word_count_running(spark):
    lines = spark.createDataFrame([("f", 1, "owl fox owl  elk")], "file_name string, line_no bigint, line string")
    got = [(r["word"], r["running_count"]) for r in running.running_word_count(lines).orderBy("pos").collect()]
    assert got == [("owl", 1), ("fox", 1), ("owl", 2), ("", 1), ("elk", 1)]


def test_age_bands(spark):
    people = spark.createDataFrame([("a", 9), ("b", 10), ("c", 17), ("d", 18), ("e", None), ("f", -1), ("g", 150)], "name string, age int")
    got = {r["name"]: r["tag"] for r in transforms.tag_age_band(people).collect()}
    assert got == {"a": "kid", "b": "teenager", "c": "teenager", "d": "adult", "e": None, "f": "kid", "g": "adult"}


def test_colours(spark):
    df = spark.createDataFrame([("red",), ("white",), ("green",), ("Red",), (None,), ("red​",)], "value string")
    assert sorted(r["value"] for r in transforms.replicate_by_value(df).collect()) == ["red", "red", "white", "white", "white"]


def test_event_time_format(spark):
    df = spark.createDataFrame([(ms(v),) for v in (0, 100, 120, 123)], "ts timestamp")
    texts = sorted(r[0] for r in df.select(formats.format_event_time(F.col("ts"))).collect())
    assert texts == ["1970-01-01 00:00:00.0", "1970-01-01 00:00:00.1", "1970-01-01 00:00:00.12", "1970-01-01 00:00:00.123"]


def test_microseconds_are_shown(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 0, 0, 0, 120_456),)], "ts timestamp")
    assert df.select(formats.format_event_time(F.col("ts"))).first()[0] == "2026-03-02 00:00:00.120456"


def test_stray_orders_widen_no_bucket(spark):
    usual = spark.range(100_000, 130_000).select(F.col("id").alias("seq"))
    largest = lambda df: df.groupBy(prefix.plan_buckets(df, "seq", min_buckets=32).column()).count().agg(F.max("count")).first()[0]
    stray = spark.createDataFrame([(1,), (2**62,)], "seq bigint")
    assert largest(usual.unionByName(stray)) <= 2 * largest(usual)


def test_buckets_follow_the_rows(spark):
    """Rows in two far ranges of ids, with gaps: no bucket holds twice its share, and order is kept."""
    ids = spark.range(3000).union(spark.range(10**9, 10**9 + 54_000, 2))
    df = ids.select(F.col("id").alias("seq"))
    for buckets, per_bucket in ((32, 10**9), (1, 10)):  # the latter needs more buckets than there are quantiles
        plan = prefix.plan_buckets(df, "seq", rows_per_bucket=per_bucket, min_buckets=buckets)
        held = df.groupBy(plan.column()).agg(F.count("*").alias("n"), F.min("seq").alias("a"), F.max("seq").alias("b"))
        held = held.orderBy(prefix.BUCKET).collect()
        wanted = max(buckets, 30_000 // per_bucket)
        assert max(r.n for r in held) <= 2 * 30_000 / wanted and len(held) >= 0.9 * wanted
        assert all(x.b < y.a for x, y in zip(held, held[1:]))


def test_totals_of_a_common_word_are_added_in_groups(spark):
    """A word in thousands of files: no window holds all its totals, and counts run on over the files."""
    lines = spark.range(3000).selectExpr("format_string('f%05d', id) file_name", "1L line_no", "'a b a' line")
    counted = running.running_word_count(lines)
    assert counted.where("word = 'a'").agg(F.max("running_count"), F.countDistinct("running_count")).first()[:] == (6000, 6000)
    last = counted.where("file_name = 'f01234' and word = 'a'").orderBy("pos").collect()
    assert [r.running_count for r in last] == [2469, 2470]
    plan = counted._jdf.queryExecution().optimizedPlan().toString()
    carried = re.findall(r"Window \[.*?_bv.*?\], \[(.*?)\]", plan)
    assert any("_group" in keys for keys in carried)


def test_empty_input(spark):
    empty = spark.createDataFrame([], CLICK_SCHEMA)
    assert running.running_user_clicks(empty).count() == 0
    assert running.earliest_click(empty).count() == 0
    assert windows.sliding_user_clicks(empty).count() == 0


def test_prefix_scan_independent_of_bucket_width(spark):
    data = [(i * 7 + (i % 3), f"u{i % 4}", "x", ms(i)) for i in range(300)]
    df = spark.createDataFrame(data, CLICK_SCHEMA)
    want = rows(running.running_user_clicks(df), "at_seq", "clicks")
    for width in (7, 130, 10_000):
        b = prefix.Buckets("seq", tuple(range(width, 2200, width)))
        got = prefix.running(df, F.lit(1).cast("long"), F.sum, prefix.sum_of, "clicks", keys=["user_name"], bucket=b.column())
        assert rows(got.withColumnRenamed("seq", "at_seq"), "at_seq", "clicks") == want


def test_literal_sources(spark):
    from clickwave.sources.literals import source_sequence, source_values

    assert [r["value"] for r in source_sequence(spark, 7, 10).orderBy("value").collect()] == [7, 8, 9, 10]
    vals = source_values(spark, [(1,), (2,), (3,), (4,), (5,), (6,)], "value int")
    assert [(r["seq"], r["value"]) for r in vals.orderBy("seq").collect()] == [(i, i + 1) for i in range(6)]


def test_co_map_labels(spark):
    ints = spark.createDataFrame([(1,), (None,), (-2147483648,)], "value int")
    longs = spark.createDataFrame([(-9223372036854775808,), (6,)], "value bigint")
    out = transforms.co_map_streams(ints, longs, transforms.source_label("Source 1"), transforms.source_label("Source 2"))
    assert sorted(r["line"] or "" for r in out.collect()) == sorted(
        ["Source 1: 1", "", "Source 1: -2147483648", "Source 2: -9223372036854775808", "Source 2: 6"]
    )


def test_utf16_length(spark):
    df = spark.createDataFrame([("ab",), ("é",), ("\U0001F600x",), ("",), (None,)], "url string")
    got = [r[0] for r in df.select(formats.utf16_length(F.col("url"))).collect()]
    assert got == [2, 1, 3, 0, None]


def test_late_drops_table_form(spark):
    base = dt.datetime(2026, 3, 2)
    times = [101_000, 112_000, 105_000, 106_000, 900_000]
    df = spark.createDataFrame([(i, "a", "x", base + dt.timedelta(milliseconds=t)) for i, t in enumerate(times)], CLICK_SCHEMA)
    audit = {r["window_end"]: (r["kept"], r["dropped"]) for r in event_time.late_data_audit(df, "20 seconds", "10 seconds", "0 seconds").collect()}
    assert audit[base + dt.timedelta(seconds=110)] == (1, 2)
    assert audit[base + dt.timedelta(seconds=120)] == (4, 0)
