"""Every job that has SQL of its expected result returns exactly the SQL's rows (as a multiset)."""

import importlib
import inspect
import os

import pytest

import compare

MODULES = ["people", "clicks", "click_windows", "watermarks", "behavior", "words", "visits"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"clickwave.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sql = getattr(mod, name.upper() + "_SQL", None)
            if fn.__module__ == mod.__name__ and sql is not None:
                out.append(pytest.param(fn, sql, id=name))
    return out


@pytest.mark.parametrize("folder, time_zone", [("sf0.01", "UTC"), ("odd", "UTC"), ("sf0.01", "America/New_York")])
@pytest.mark.parametrize("job, sql", _cases())
def test_job_matches_sql(spark, data_root, folder, time_zone, job, sql):
    """The SQL's answer must not depend on the SQL session's time zone either."""
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{folder} not present")
    got = compare.spark_rows(job(spark, data_dir))
    want = compare.duck_rows(compare.duck(data_dir, time_zone), sql)
    assert got == want, compare.diff(got, want)
