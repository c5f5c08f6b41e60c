"""Stream jobs over small feeds written by the tests: results equal the table
forms, and a stop and restart from the checkpoint loses and repeats nothing."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from clickwave.operators import running, windows
from clickwave.sources.tables import CLICKS_SCHEMA
from clickwave.streaming import jobs

import compare


def ms(v):
    return dt.datetime(2026, 3, 2) + dt.timedelta(milliseconds=v)


ARROW_CLICKS = pa.schema(
    [("seq", pa.int64()), ("user_name", pa.string()), ("url", pa.string()), ("ts", pa.timestamp("us", tz="UTC"))]
)


def write_feed(spark, folder, batches, start_index=0):
    """One parquet file per batch of click tuples, file times in arrival order."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches, start=start_index):
        cols = list(zip(*rows))
        ts = [None if t is None else t.replace(tzinfo=dt.timezone.utc) for t in cols[3]]
        table = pa.table([list(cols[0]), list(cols[1]), list(cols[2]), ts], schema=ARROW_CLICKS)
        path = os.path.join(folder, f"batch-{i:04d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def clicks_batches():
    # Made-up clicks: users a-c, some late, a null user and a null url.
    rows = []
    seq = 0
    for k in range(60):
        t = k * 1700 if k % 11 else k * 1700 - 25_000
        rows.append((seq, ["a", "b", "c", None][k % 4], ["fav/", "cart/", None, "home/", "like/"][k % 5], ms(t)))
        seq += 1
    return [rows[i : i + 12] for i in range(0, 60, 12)]


def test_channel_union_restart(spark, tmp_path):
    web, app, out, ck = (str(tmp_path / n) for n in ("web", "app", "out", "ck"))
    batches = clicks_batches()
    write_feed(spark, web, batches[:2])
    write_feed(spark, app, [[(1000 + i, "z", "x/", ms(i)) for i in range(5)]])
    jobs.run_until_done(jobs.start_channel_union(spark, web, app, out, ck, max_files_per_trigger=1))
    write_feed(spark, web, batches[2:], start_index=2)
    jobs.run_until_done(jobs.start_channel_union(spark, web, app, out, ck, max_files_per_trigger=1))
    got = sorted(r["seq"] for r in spark.read.parquet(out).collect())
    assert got == list(range(60)) + [1000 + i for i in range(5)]


def test_word_count_stream_equals_table(spark, tmp_path):
    lines_dir, out, ck = (str(tmp_path / n) for n in ("lines", "out", "ck"))
    os.makedirs(lines_dir)
    texts = {"d1.txt": ["a b  a", "", "  "], "d2.txt": ["b a ", "c"], "d3.txt": ["a"]}
    for i, (name, lines) in enumerate(texts.items()):
        path = os.path.join(lines_dir, name)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in lines))
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    jobs.run_until_done(jobs.start_running_word_count(spark, lines_dir, out, ck, max_files_per_trigger=1))
    got = {r["word"]: r["count"] for r in jobs.read_latest(spark, out, ["word"]).collect()}
    table = spark.createDataFrame(
        [(n, i + 1, line) for n, ls in texts.items() for i, line in enumerate(ls)], "file_name string, line_no bigint, line string"
    )
    want = {r["word"]: r["count"] for r in running.final_word_counts(table).collect()}
    assert got == want


def test_sliding_stream_closed_windows_match_table(spark, tmp_path):
    feed, out, ck = (str(tmp_path / n) for n in ("feed", "out", "ck"))
    batches = clicks_batches()
    write_feed(spark, feed, batches)
    jobs.run_until_done(jobs.start_sliding_user_clicks(spark, feed, out, ck, max_files_per_trigger=1))
    got = {(r["window_start"], r["user_name"]): r["clicks"] for r in spark.read.parquet(out).collect()}
    table_rows = [r for b in batches for r in b]
    table = windows.sliding_user_clicks(spark.createDataFrame(table_rows, CLICKS_SCHEMA))
    max_ts = max(r[3] for r in table_rows)
    want = {(r["window_start"], r["user_name"]): r["clicks"] for r in table.collect()}
    assert got
    for key, n in got.items():
        assert key in want and n <= want[key]
        assert key[0] + dt.timedelta(seconds=60) <= max_ts - dt.timedelta(seconds=1)


def test_click_leader_and_url_sets_streams(spark, tmp_path):
    feed = str(tmp_path / "feed")
    batches = clicks_batches()
    write_feed(spark, feed, batches)
    table = spark.createDataFrame([r for b in batches for r in b], CLICKS_SCHEMA)
    out, ck = str(tmp_path / "leader"), str(tmp_path / "ck1")
    jobs.run_until_done(jobs.start_running_click_leader(spark, feed, out, ck, max_files_per_trigger=1))
    assert compare.spark_rows(jobs.read_click_leader(spark, out)) == compare.spark_rows(running.top_click_user(table))
    per_batch = sorted((r["batch_id"], r["clicks"]) for r in spark.read.parquet(out).collect())
    assert [c for _, c in per_batch] == sorted(c for _, c in per_batch)
    out, ck = str(tmp_path / "sets"), str(tmp_path / "ck2")
    jobs.run_until_done(jobs.start_user_url_sets(spark, feed, out, ck, max_files_per_trigger=1))
    got = compare.spark_rows(jobs.read_latest(spark, out, ["user_name"]))
    assert got == compare.spark_rows(running.user_url_sets(table))


def test_click_leader_stays_when_a_batch_lacks_it(spark, tmp_path):
    feed, out, ck = (str(tmp_path / n) for n in ("feed", "out", "ck"))
    clicks = [(i, "a" if i < 10 else "b", "x", ms(i)) for i in range(16)]
    write_feed(spark, feed, [clicks[:10], clicks[10:13]])
    jobs.run_until_done(jobs.start_running_click_leader(spark, feed, out, ck, max_files_per_trigger=1))
    write_feed(spark, feed, [clicks[13:]], start_index=2)
    jobs.run_until_done(jobs.start_running_click_leader(spark, feed, out, ck, max_files_per_trigger=1))
    recorded = spark.read.parquet(out).orderBy("batch_id").collect()
    assert [(r["leader"], r["clicks"]) for r in recorded] == [("a", 10)] * 3


def test_waiting_too_long_is_an_error(spark, tmp_path):
    feed, out, ck = (str(tmp_path / n) for n in ("feed", "out", "ck"))
    write_feed(spark, feed, [[(1, "a", "x", ms(1))]])
    query = jobs.start_follow_up_timers(spark, feed, out, ck, 3_600_000)
    with pytest.raises(TimeoutError):
        jobs.run_timers_until_fired(spark, query, out, timeout_s=1)


def test_click_ingest_rejects_bad_rows(spark, tmp_path):
    feed, out, rejects, ck = (str(tmp_path / n) for n in ("feed", "out", "rejects", "ck"))
    os.makedirs(feed)
    # Made-up feed lines: two good clicks, one without seq, one that is not JSON.
    lines = [
        json.dumps({"seq": 1, "user_name": "a", "url": "fav/", "ts": "2026-03-02T00:00:01.123Z"}),
        json.dumps({"seq": 2, "user_name": None, "url": "x", "ts": None}),
        json.dumps({"user_name": "b", "url": "y", "ts": "2026-03-02T00:00:02Z"}),
        "{not json",
    ]
    with open(os.path.join(feed, "clicks.json"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    jobs.run_until_done(jobs.start_click_ingest(spark, feed, out, rejects, ck, fmt="json"))
    assert sorted(r["seq"] for r in jobs.read_batches(spark, out).collect()) == [1, 2]
    assert jobs.read_batches(spark, rejects).count() == 2
    jobs.run_until_done(jobs.start_click_ingest(spark, feed, out, rejects, ck, fmt="json"))
    assert jobs.read_batches(spark, out).count() == 2


def test_event_time_buffer_stream_matches_table(spark, tmp_path):
    from clickwave.operators import event_time

    feed, out, ck = (str(tmp_path / n) for n in ("feed", "out", "ck"))
    rows = [(i, "u", ["a/", None, "b/"][i % 3], ms(i * 4000)) for i in range(40)]
    write_feed(spark, feed, [rows[i : i + 10] for i in range(0, 40, 10)])
    query = jobs.start_event_time_buffer(spark, feed, out, ck, max_files_per_trigger=1)
    jobs.run_until_done(query)
    # Clicks are counted by Spark's own aggregate before they reach the buffer.
    assert "stateStoreSave" in [o["operatorName"] for o in query.lastProgress["stateOperators"]]
    got = compare.spark_rows(spark.read.parquet(out))
    last = max(r[3] for r in rows)
    table = event_time.event_time_buffer(windows.sliding_url_counts(spark.createDataFrame(rows, CLICKS_SCHEMA)))
    want = compare.spark_rows(table.where(F.col("release_at") <= F.lit(last)))
    assert got == want


@pytest.mark.parametrize("delay_ms", [2000])
def test_follow_up_timers_fire_after_delay(spark, tmp_path, delay_ms):
    feed, out, ck = (str(tmp_path / n) for n in ("feed", "out", "ck"))
    write_feed(spark, feed, [[(i, ["a", "b"][i % 2], "x", ms(i)) for i in range(6)]])
    q = jobs.start_follow_up_timers(spark, feed, out, ck, delay_ms=delay_ms)
    jobs.run_timers_until_fired(spark, q, out, timeout_s=120)
    res = spark.read.parquet(out).collect()
    clicks = [r for r in res if r["kind"] == "click"]
    timers = [r for r in res if r["kind"] == "timer"]
    assert len(clicks) == 6
    seen = {(r["user_name"], r["at_ms"] + delay_ms) for r in clicks}
    assert {(r["user_name"], r["at_ms"]) for r in timers} == seen


def test_follow_up_timers_are_shared(spark, tmp_path):
    feed, out, ck = (str(tmp_path / n) for n in ("feed", "out", "ck"))
    slots = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    users = [None, *[f"u{i}" for i in range(10 * slots)]]
    write_feed(spark, feed, [[(i, user, "x", ms(i)) for i, user in enumerate(users)]])
    q = jobs.start_follow_up_timers(spark, feed, out, ck, delay_ms=2000)
    jobs.run_timers_until_fired(spark, q, out, timeout_s=120)
    timers = [r["user_name"] for r in spark.read.parquet(out).where("kind = 'timer'").collect()]
    assert len(timers) == len(users) and set(timers) == set(users)
    registered = [o["customMetrics"]["numRegisteredTimers"] for p in q.recentProgress for o in p["stateOperators"]]
    assert 0 < max(registered) <= slots


def test_watermark_audit_reports_batch_watermark(spark, tmp_path):
    feed, out, ck = (str(tmp_path / n) for n in ("feed", "out", "ck"))
    # Batches of one row each: times 101 s, 112 s, 105 s, then a late 90 s.
    times = [101_000, 112_000, 105_000, 90_000]
    write_feed(spark, feed, [[(i, "a", "x", ms(t))] for i, t in enumerate(times)])
    jobs.run_until_done(jobs.start_watermark_audit(spark, feed, out, ck, max_files_per_trigger=1))
    got = {r["seq"]: (r["watermark_ms"], r["behind"]) for r in spark.read.parquet(out).collect()}
    assert got[0] == (None, None)
    base = int((ms(0) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    assert got[1][0] == base + 101_000 and got[1][1] is False
    assert got[3][0] == base + 112_000 and got[3][1] is True


@pytest.mark.parametrize("job", ["top_urls", "word_count"])
def test_foreach_batch_jobs_survive_restart(spark, tmp_path, job):
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    if job == "top_urls":
        rows = [(i, "u", ["a/", "b/", "c/"][i % 3 if i % 4 else 0], ms(i * 1500)) for i in range(80)]
        parts = [rows[i : i + 20] for i in range(0, 80, 20)]
        write_feed(spark, once + "-in", parts)
        write_feed(spark, twice + "-in", parts[:2])
        start = lambda src, out, ck: jobs.start_top_urls(spark, src, out, ck, max_files_per_trigger=1)
        read = lambda out: jobs.read_batches(spark, out)
        add_rest = lambda: write_feed(spark, twice + "-in", parts[2:], start_index=2)
    else:
        docs = {f"d{i}.txt": [f"w{i % 3} x  y", "", f"x w{i}"] for i in range(6)}

        def put(folder, names):
            os.makedirs(folder, exist_ok=True)
            for k, name in enumerate(names):
                path = os.path.join(folder, name)
                with open(path, "w") as fh:
                    fh.write("".join(l + "\n" for l in docs[name]))
                os.utime(path, (1_700_000_000 + int(name[1]), 1_700_000_000 + int(name[1])))

        names = sorted(docs)
        put(once + "-in", names)
        put(twice + "-in", names[:3])
        start = lambda src, out, ck: jobs.start_running_word_count(spark, src, out, ck, max_files_per_trigger=1)
        read = lambda out: jobs.read_latest(spark, out, ["word"])
        add_rest = lambda: put(twice + "-in", names[3:])
    jobs.run_until_done(start(once + "-in", once, once + "-ck"))
    jobs.run_until_done(start(twice + "-in", twice, twice + "-ck"))
    add_rest()
    jobs.run_until_done(start(twice + "-in", twice, twice + "-ck"))
    assert compare.spark_rows(read(twice)) == compare.spark_rows(read(once))


def test_hot_items_stream_restart(spark, tmp_path):
    def put(folder, files):
        os.makedirs(folder, exist_ok=True)
        for name, lines in files:
            path = os.path.join(folder, name)
            with open(path, "w") as fh:
                fh.write("".join(l + "\n" for l in lines))
            os.utime(path, (1_700_000_000 + int(name[2:4]), 1_700_000_000 + int(name[2:4])))

    # Made-up behaviour files: one header, one malformed line, times rising by file.
    files = []
    for f in range(6):
        lines = ["user_id,item_id,category_id,behavior,timestamp"] if f == 0 else []
        lines += [f"u{k},i{(k * f) % 4},c,pv,{3600 + f * 900 + k * 30}" for k in range(12)]
        lines += ["bad,line"] if f == 3 else []
        files.append((f"b-{f:02d}.csv", lines))
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    put(once + "-in", files)
    put(twice + "-in", files[:3])

    def run(base):
        main, quarantine = jobs.start_hot_items(spark, base + "-in", base, base + "-q", base + "-ck", max_files_per_trigger=1)
        jobs.run_until_done(main)
        jobs.run_until_done(quarantine)

    run(once)
    run(twice)
    put(twice + "-in", files[3:])
    run(twice)
    got = compare.spark_rows(jobs.read_batches(spark, twice))
    assert got and got == compare.spark_rows(jobs.read_batches(spark, once))
    assert spark.read.parquet(twice + "-q").count() == 2


def test_stream_late_row_counts_until_watermark_moves(spark, tmp_path):
    feed, out, ck = (str(tmp_path / n) for n in ("feed", "out", "ck"))
    times = [101_000, 112_000, 105_000, 106_000, 900_000]
    write_feed(spark, feed, [[(i, "a", "x", ms(t))] for i, t in enumerate(times)])
    q = jobs.start_sliding_user_clicks(spark, feed, out, ck, delay="0 seconds", size="20 seconds", slide="10 seconds", max_files_per_trigger=1)
    jobs.run_until_done(q)
    got = {r["window_end"]: r["clicks"] for r in spark.read.parquet(out).collect()}
    # The row at 105 s still counts (its batch saw the older watermark); 106 s is dropped.
    assert got[ms(110_000)] == 2
    assert got[ms(120_000)] == 4


def test_stream_distinct_urls_last_window_not_emitted(spark, tmp_path):
    feed, out, ck = (str(tmp_path / n) for n in ("feed", "out", "ck"))
    batches = [[(0, "u", "a", ms(101_000)), (1, "u", "a", ms(102_000)), (2, "u", "b", ms(103_000))], [(3, "u", "b", ms(110_000))]]
    write_feed(spark, feed, batches)
    jobs.run_until_done(jobs.start_tumbling_distinct_urls(spark, feed, out, ck, max_files_per_trigger=1))
    got = {r["window_end"]: r["distinct_urls"] for r in spark.read.parquet(out).collect()}
    assert got == {ms(110_000): 2}


def plain_journal(rows):
    """The journal by a loop over all clicks."""
    out, clicks, urls, leader = [], {}, {}, (0, None)
    first = earliest = latest = None
    for row in sorted(rows):
        seq, user, url, ts = row
        clicks[user] = clicks.get(user, 0) + 1
        seen = urls.setdefault(user, set())
        new = url is not None and url not in seen
        if new:
            seen.add(url)
        if clicks[user] >= leader[0]:
            leader = (clicks[user], user)
        if ts is not None:
            first = first or row
            earliest = row if earliest is None or ts < earliest[3] else earliest
            latest = row if latest is None or ts > latest[3] else latest
        out.append((seq, user, clicks[user], len(seen), new, leader[1], leader[0], first, earliest, latest))
    return sorted(tuple(compare.norm(v and Row(*v) if isinstance(v, tuple) else v) for v in r) for r in out)


def test_click_journal_continues_over_batches_and_restarts(spark, tmp_path):
    feed, out, ck = (str(tmp_path / n) for n in ("feed", "out", "ck"))
    batches = clicks_batches()
    batches[0] = [(s, u, l, None if s < 3 else t) for s, u, l, t in batches[0]]
    write_feed(spark, feed, batches[:3])
    jobs.run_until_done(jobs.start_click_journal(spark, feed, out, ck, max_files_per_trigger=1))
    write_feed(spark, feed, batches[3:], start_index=3)
    jobs.run_until_done(jobs.start_click_journal(spark, feed, out, ck, max_files_per_trigger=2))
    assert compare.spark_rows(jobs.read_batches(spark, out)) == plain_journal([r for b in batches for r in b])


def longest_gap(key, start, end, chunks):
    """A made-up window function: rows of the window and its greatest step in time."""
    import pandas as pd

    times = sorted(t for chunk in chunks for t in chunk["ts"])
    gaps = [int((b - a).total_seconds() * 1000) for a, b in zip(times, times[1:])]
    yield pd.DataFrame({"window_end": [end], "rows": [len(times)], "gap": [max(gaps, default=0)]})


def test_callers_functions_on_streams_equal_their_table_forms(spark, tmp_path):
    from clickwave.operators import udfs
    from clickwave.streaming.sources import click_stream

    feed = str(tmp_path / "feed")
    rows = [(i, ["a", "b", None][i % 3], f"p{i % 4}", ms(i * 1700)) for i in range(60)]
    write_feed(spark, feed, [rows[i : i + 15] for i in range(0, 60, 15)])
    table = spark.createDataFrame(rows, CLICKS_SCHEMA)
    stream = lambda: click_stream(spark, feed, max_files_per_trigger=1)
    folders = lambda name: (str(tmp_path / name), str(tmp_path / f"{name}-ck"))
    closed = F.col("window_end") < F.lit(rows[-1][3])  # the last window stays open

    def later(acc, row):
        return {"n": None, "url": row["url"], "seq": acc["seq"] + row["seq"]}

    valued = lambda df: df.withColumn("n", F.lit(None).cast("int"))
    schema = "n int, url string, seq bigint"
    jobs.run_until_done(jobs.start_udaf_reduce(valued(stream()), ["user_name"], later, schema, *folders("reduce")))
    got = jobs.read_latest(spark, folders("reduce")[0], ["user_name"])
    want = udfs.udaf_reduce(valued(table), ["user_name"], later, schema)
    assert compare.spark_rows(got.select(want.columns)) == compare.spark_rows(want)

    window = ("10 seconds", None)
    query = jobs.start_udaf_reduce(valued(stream()), ["user_name"], later, schema, *folders("windowed"), window=window)
    jobs.run_until_done(query)
    want = udfs.udaf_reduce(valued(table), ["user_name"], later, schema, window=window).where(closed)
    got = jobs.read_batches(spark, folders("windowed")[0])
    assert compare.spark_rows(got.select(want.columns)) == compare.spark_rows(want) != []

    parts = (dict, lambda acc, r: {**acc, r["url"]: acc.get(r["url"], 0) + 1}, lambda acc: len(acc), "int")
    name_it = lambda key, start, end, value: value * (10 if key["user_name"] else 1)
    query = jobs.start_udaf_window_aggregate(
        stream(), ["user_name"], "20 seconds", "10 seconds", *parts, *folders("aggregate"), finisher=name_it
    )
    jobs.run_until_done(query)
    want = udfs.udaf_window_aggregate(table, ["user_name"], "20 seconds", "10 seconds", *parts, finisher=name_it).where(closed)
    got = jobs.read_batches(spark, folders("aggregate")[0])
    assert compare.spark_rows(got.select(want.columns)) == compare.spark_rows(want) != []

    schema = "window_end timestamp, rows bigint, gap bigint"
    jobs.run_until_done(jobs.start_udf_window_process(stream(), [], "10 seconds", None, longest_gap, schema, *folders("process")))
    whole = lambda key, start, end, pdf: next(longest_gap((), start, end, iter([pdf])))
    want = udfs.udf_window_process(table, [], "10 seconds", None, whole, schema).where(closed)
    assert compare.spark_rows(jobs.read_batches(spark, folders("process")[0])) == compare.spark_rows(want) != []


def test_timers_without_clicks_end(spark, tmp_path):
    feed, out, ck = (str(tmp_path / n) for n in ("feed", "out", "ck"))
    write_feed(spark, feed, [[(1, "a", "x", ms(0))]])
    empty = spark.read.parquet(feed).where("seq < 0")
    empty.write.parquet(str(tmp_path / "none"))
    query = jobs.start_follow_up_timers(spark, str(tmp_path / "none"), out, ck, delay_ms=100)
    jobs.run_timers_until_fired(spark, query, out, timeout_s=60)
    assert not query.isActive


def test_streams_keep_few_state_partitions(spark, tmp_path):
    """However many shuffle partitions the session has, state follows the cores."""
    feed, out, ck = (str(tmp_path / n) for n in ("feed", "out", "ck"))
    write_feed(spark, feed, clicks_batches()[:1])
    name, before = "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    most = 2 * spark.sparkContext.defaultParallelism
    spark.conf.set(name, most + 30)
    try:
        query = jobs.start_running_user_clicks(spark, feed, out, ck)
        assert spark.conf.get(name) == str(most + 30)
        jobs.run_until_done(query)
    finally:
        spark.conf.set(name, before)
    assert [o["numShufflePartitions"] for o in query.recentProgress[0]["stateOperators"]] == [most]


def test_callers_accumulators_share_timers(spark, tmp_path):
    feed, out, ck = (str(tmp_path / n) for n in ("feed", "out", "ck"))
    slots = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = [(i, "u", f"page-{i % (5 * slots)}/", ms(i)) for i in range(10 * slots)]
    write_feed(spark, feed, [rows, [(10**6, "u", "last/", ms(60_000))]])
    clicks = jobs.click_stream(spark, feed, max_files_per_trigger=1)
    count = lambda n, row: n + 1
    query = jobs.start_udaf_window_aggregate(clicks, ["url"], "10 seconds", None, int, count, int, "bigint", out, ck)
    jobs.run_until_done(query)
    got = {r["url"]: r["value"] for r in jobs.read_batches(spark, out).collect()}
    assert got == {f"page-{i}/": 2 for i in range(5 * slots)}
    registered = [o["customMetrics"]["numRegisteredTimers"] for p in query.recentProgress for o in p["stateOperators"]]
    assert 0 < max(registered) <= slots
