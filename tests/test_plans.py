"""Physical plans: built-in jobs stay on the JVM, and running aggregates never
window raw rows in a single partition."""

import importlib
import inspect
import os
import re

import pytest

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
# Jobs whose point is to run a caller's Python per task.
PYTHON_BY_DESIGN = {"url_length_report"}


def _jobs():
    out = []
    for m in ["people", "clicks", "click_windows", "watermarks", "behavior", "words"]:
        mod = importlib.import_module(f"clickwave.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and params[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                if name in {"adult_people", "minor_age_tags", "write_labelled_lines", "hot_items_leaderboard_files"}:
                    continue  # these write files as they run
                out.append(pytest.param(name, fn, id=name))
    return out


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name, job", _jobs())
def test_no_python_in_builtin_jobs(spark, data_root, name, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    if name in PYTHON_BY_DESIGN:
        assert "MapInPandas" in plan
    else:
        assert not any(node in plan for node in PYTHON_NODES), name


def test_keyless_running_window_is_bucketed(spark, data_root):
    from clickwave.plans import clicks

    plan = _plan(clicks.earliest_click_so_far(spark, os.path.join(data_root, "sf0.001")))
    # Every window over raw rows is partitioned by (key, bucket); only the
    # small per-bucket carry table is windowed without a partition.
    windows = re.findall(r"Window \[.*?\], \[(.*?)\]", plan)
    assert windows and all("_bucket" in w or w == "" for w in windows)
    assert any("_bucket" in w for w in windows)


def test_sliding_counts_hold_no_row_for_each_window(spark, data_root):
    from clickwave.plans import click_windows

    plan = _plan(click_windows.sliding_user_clicks(spark, os.path.join(data_root, "sf0.001")))
    # Plans are printed from the result down: nothing is grouped after the windows are listed.
    assert "Aggregate" not in plan[: plan.index("Generate explode")]
    assert "REPARTITION_BY_NUM" in plan


@pytest.mark.parametrize("job", ["sliding_user_clicks", "window_url_ranking"])
def test_windows_are_sorted_in_many_tasks(spark, data_root, job):
    from clickwave.plans import click_windows

    plan = _plan(getattr(click_windows, job)(spark, os.path.join(data_root, "sf0.001")))
    # The session's 8 partitions would each have to sort an eighth of all windows.
    dealt = re.findall(r"hashpartitioning\((.*), (\d+)\), REPARTITION_BY_NUM", plan)
    assert all(int(tasks) >= 16 * spark.sparkContext.defaultParallelism for _, tasks in dealt)
    assert any("_bucket" in keys if job == "window_url_ranking" else "user_name" in keys for keys, _ in dealt)
