"""The standalone jobs read folders of files and write parquet tables."""

import os

from clickwave import jobs


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))


def test_hot_items_job(spark, tmp_path):
    src = str(tmp_path / "csv")
    # Made-up behaviour lines, including a header and two malformed lines.
    _write(src, "ub/b-1.csv", ["user_id,item_id,category_id,behavior,timestamp", "u1,i1,c1,pv,3600", "u2,i1,c1,pv,3660"])
    _write(src, "ub/b-2.csv", ["u3,i2,c1,pv,3899", "u1,i2,c1,buy,3899", "u2,i2,c1,pv,3900", "u9,i9", ""])
    out, q = str(tmp_path / "out"), str(tmp_path / "q")
    jobs.hot_items_job(spark, src, out, q)
    assert spark.read.parquet(out).count() == 25
    bad = sorted((r["file_name"], r["line_no"]) for r in spark.read.parquet(q).collect())
    assert bad == [("ub/b-1.csv", 1), ("ub/b-2.csv", 4), ("ub/b-2.csv", 5)]


def test_word_count_job(spark, tmp_path):
    src = str(tmp_path / "txt")
    # A double space, a repeated word in two cases, and an empty line.
    _write(src, "d1.txt", ["tea  Tea tea", "", "mint tea"])
    out = str(tmp_path / "out")
    jobs.word_count_job(spark, src, out)
    got = sorted((r["line_no"], r["pos"], r["word"], r["running_count"]) for r in spark.read.parquet(out).collect())
    first = [(1, 0, "tea", 1), (1, 1, "", 1), (1, 2, "Tea", 1), (1, 3, "tea", 2)]
    assert got == [*first, (2, 0, "", 2), (3, 0, "mint", 1), (3, 1, "tea", 3)]


def test_parse_behavior_job_strict_and_quarantine(spark, tmp_path):
    import pytest

    src = str(tmp_path / "csv")
    # Made-up lines: one good, one short.
    _write(src, "b.csv", ["u1,i1,c1,pv,60", "u2,i2"])
    out, q = str(tmp_path / "out"), str(tmp_path / "q")
    jobs.parse_behavior_job(spark, src, out, q)
    assert spark.read.parquet(out).count() == 1
    assert [(r["file_name"], r["line_no"]) for r in spark.read.parquet(q).collect()] == [("b.csv", 2)]
    with pytest.raises(Exception):
        jobs.parse_behavior_job(spark, src, str(tmp_path / "strict"), strict=True)


def test_leaderboard_files_round_trip(spark, data_root, tmp_path):
    from clickwave.plans import behavior
    from clickwave.sources import sinks

    data_dir = os.path.join(data_root, "sf0.001")
    run = str(tmp_path / "board")
    blocks = behavior.hot_items_leaderboard_files(spark, data_dir, out_dir=run)
    written = sorted(r["block"] for r in sinks.read_blocks(spark, f"{run}/blocks").collect())
    assert written == sorted(r["block"] for r in blocks.collect())
    assert spark.read.parquet(f"{run}/quarantine").count() > 0


def test_labelled_lines_round_trip(spark, data_root, tmp_path):
    from clickwave.plans import clicks

    data_dir = os.path.join(data_root, "sf0.001")
    got = clicks.write_labelled_lines(spark, data_dir, label="", out_dir=str(tmp_path / "lines")).collect()
    assert len(got) == 3000 and all(r["line"].startswith("Event{user='") for r in got)


def test_leader_side_output(spark, data_root, tmp_path):
    from clickwave.plans import clicks

    data_dir = os.path.join(data_root, "sf0.001")
    side = str(tmp_path / "side")
    leaders = clicks.running_click_leader(spark, data_dir, side_output_dir=side)
    per_user = spark.read.parquet(side)
    assert per_user.count() == leaders.count() == 3000
    want = sorted(tuple(r) for r in clicks.running_user_clicks(spark, data_dir).collect())
    assert sorted(tuple(r) for r in per_user.select("at_seq", "user_name", "clicks").collect()) == want


def test_quarantine_holds_what_the_output_leaves_out(spark, tmp_path):
    """A valid line whose time no timestamp can hold: parsed as a record, but counted by no window."""
    src = str(tmp_path / "csv")
    _write(src, "b.csv", ["u1,i1,c1,pv,60", f"u2,i1,c1,pv,{2**62}", "short"])
    folders = [str(tmp_path / n) for n in ("parsed", "parsed-q", "hot", "hot-q")]
    jobs.parse_behavior_job(spark, src, folders[0], folders[1])
    jobs.hot_items_job(spark, src, folders[2], folders[3])
    lines = lambda folder: sorted(r["line_no"] for r in spark.read.parquet(folder).collect())
    assert lines(folders[0]) == [1, 2] and lines(folders[1]) == [3] and lines(folders[3]) == [2, 3]


def test_clean_clicks_can_be_loaded_again(spark, data_root, tmp_path):
    web, app = (os.path.join(data_root, "sf0.001", f"{t}_clicks.parquet") for t in ("web", "app"))
    table = str(tmp_path / "clean")
    files = lambda: sorted(os.path.join(d, f) for d, _, names in os.walk(table) for f in names if f.startswith("part"))
    jobs.clean_clicks_job(spark, web, app, table)
    before = files()
    assert any("day=2026-03-02" in f for f in before)
    rows = sorted(map(repr, spark.read.parquet(table).collect()))
    jobs.clean_clicks_job(spark, web, app, table)
    assert files() == before and sorted(map(repr, spark.read.parquet(table).collect())) == rows


def test_reports_as_jobs(spark, data_root, tmp_path):
    from clickwave.operators import purchases, visits
    from clickwave.plans import behavior, visits as plans

    data_dir = os.path.join(data_root, "sf0.001")
    web, app = (f"{data_dir}/{t}_clicks.parquet" for t in ("web", "app"))
    jobs.visits_report_job(spark, visits.user_sessions, web, app, str(tmp_path / "visits"))
    assert spark.read.parquet(str(tmp_path / "visits")).count() == plans.user_sessions(spark, data_dir).count() > 0
    src = str(tmp_path / "csv")
    _write(src, "b.csv", [r["line"] for r in behavior.behavior_lines(spark, data_dir).collect()])
    jobs.behavior_report_job(spark, purchases.item_funnel, src, str(tmp_path / "funnel"), str(tmp_path / "bad"))
    want = sorted(map(tuple, behavior.item_funnel(spark, data_dir).collect()))
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "funnel")).collect())) == want
    assert spark.read.parquet(str(tmp_path / "bad")).count() > 0


def test_a_large_basket_is_paired_in_parts(spark, monkeypatch):
    from clickwave.operators import purchases

    # Made-up purchases: one buyer of 40 items, some of them bought by others too.
    lines = [f"u0,i{i:02d},c,buy,{i}" for i in range(40)] + [f"u{1 + i % 3},i{i % 7:02d},c,buy,1" for i in range(30)]
    table = spark.createDataFrame([("f", n, line) for n, line in enumerate(lines)], "file_name string, line_no bigint, line string")
    whole = sorted(map(tuple, purchases.bought_together(table).collect()))
    monkeypatch.setattr(purchases, "BASKET_PART", 3)
    assert sorted(map(tuple, purchases.bought_together(table).collect())) == whole and len(whole) == 200
