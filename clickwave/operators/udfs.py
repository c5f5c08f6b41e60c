"""Running callers' own functions over tables.

Built-in column expressions stay on the JVM and should be preferred; these
wrappers are for logic that cannot be written as columns.  All of them move
data to Python in Arrow batches (``pandas_udf``, ``mapInPandas``,
``applyInPandas``), never a row at a time through pickling.

Grouped functions are split so that no group holds an unbounded number of
rows: reductions and accumulators fold arrival buckets of a key first and then
fold the per-bucket partial results.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwave.operators import prefix, windows
from clickwave.session import ship_code


def udf_map(df: DataFrame, fn: Callable[..., pd.Series], inputs: list[str], out: str, return_type) -> DataFrame:
    """One value in, one out: ``fn`` takes pandas Series (one per input column) and returns a Series."""
    ship_code(df.sparkSession)
    vectorized = F.pandas_udf(fn, return_type)
    return df.withColumn(out, vectorized(*[F.col(c) for c in inputs]))


def udf_filter(df: DataFrame, predicate: Callable[..., pd.Series], inputs: list[str]) -> DataFrame:
    """Keep rows where the caller's vectorized predicate is true (null counts as false)."""
    ship_code(df.sparkSession)
    test = F.pandas_udf(predicate, T.BooleanType())
    return df.where(F.coalesce(test(*[F.col(c) for c in inputs]), F.lit(False)))


def udtf_flat_map(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema: str | T.StructType) -> DataFrame:
    """Each row (as a dict) becomes any number of output tuples matching ``schema``."""
    ship_code(df.sparkSession)
    out_schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    names = [f.name for f in out_schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [out for rec in _records(batch, list(batch.columns)) for out in fn(rec)]
            yield pd.DataFrame.from_records(rows, columns=names)

    return df.mapInPandas(run, out_schema)


def udf_partition_map(
    df: DataFrame,
    fn: Callable[[pd.DataFrame, Any], pd.DataFrame],
    schema: str | T.StructType,
    setup: Callable[[int], Any] | None = None,
    teardown: Callable[[Any], None] | None = None,
) -> DataFrame:
    """Map batches with per-task setup and teardown.

    ``setup(task_index)`` runs once per task before its first batch and returns a
    resource handed to every ``fn(batch, resource)`` call; ``teardown(resource)``
    runs once after the last batch, also when the task fails.
    """
    ship_code(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        index = ctx.partitionId() if ctx is not None else 0
        resource = setup(index) if setup else None
        try:
            for batch in batches:
                yield fn(batch, resource)
        finally:
            if teardown:
                teardown(resource)

    return df.mapInPandas(run, schema)


# --- keyed folds ---------------------------------------------------------------

_PARTIAL = T.StructType(
    [
        T.StructField("_key", T.StringType()),
        T.StructField("_rank", T.LongType()),
        T.StructField("_state", T.BinaryType()),
    ]
)


def _records(pdf: pd.DataFrame, cols: list[str]) -> list[dict]:
    """Rows as dicts, built from column lists (much faster than ``to_dict``)."""
    columns = [pdf[c].tolist() for c in cols]
    return [dict(zip(cols, values)) for values in zip(*columns)]


def _group_key(keys: list[str]) -> Column:
    return F.to_json(F.struct(*[F.col(k) for k in keys])) if keys else F.lit("{}")


def per_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame | dict | list[dict]],
    schema: str | T.StructType,
) -> DataFrame:
    """Call ``fn`` once per group, each group's rows sorted by ``order_cols``.

    ``fn`` returns a DataFrame, or one record (dict) or a list of records;
    records of many groups are gathered into one frame per batch.

    Rows are hash-partitioned by the group and sorted within partitions, and
    one ``mapInPandas`` pass walks each partition's Arrow batches, so a Python
    call serves many groups.  A group cut by a batch boundary is carried into
    the next batch.
    """
    staged = df.repartition(*group_cols).sortWithinPartitions(*group_cols, *order_cols)
    out_type = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    names = [f.name for f in out_type.fields]

    def emit(done: pd.DataFrame) -> Iterator[pd.DataFrame]:
        frames, records = [], []
        for _, g in done.groupby(group_cols, sort=False, dropna=False):
            out = fn(g)
            if isinstance(out, dict):
                records.append(out)
            elif isinstance(out, list):
                records.extend(out)
            elif out is not None and len(out):
                frames.append(out)
        if records:
            frames.append(pd.DataFrame.from_records(records, columns=names))
        if frames:
            yield pd.concat(frames, ignore_index=True) if len(frames) > 1 else frames[0]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = None
        for batch in batches:
            if pending is not None and len(pending):
                batch = pd.concat([pending, batch], ignore_index=True)
            if batch.empty:
                continue
            last = batch[group_cols].iloc[-1]
            same = pd.Series(True, index=batch.index)
            for c in group_cols:
                same &= (batch[c] == last[c]) | (batch[c].isna() & pd.isna(last[c]))
            pending = batch[same]
            done = batch[~same]
            if len(done):
                yield from emit(done)
        if pending is not None and len(pending):
            yield from emit(pending)

    return staged.mapInPandas(run, schema)


def _fold_sorted(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    in_cols: list[str],
    first: Callable[[dict], Any],
    add: Callable[[Any, dict], Any],
    finish: Callable[[tuple, Any], dict],
    schema: T.StructType,
) -> DataFrame:
    """Fold each group's records in ``order_col`` order: ``first(record)``, then ``add(acc, record)``.

    ``finish(group, acc)`` gives the group's output record.  A task walks its sorted
    rows once and holds one accumulator, however many groups there are or rows they have.
    """
    staged = df.repartition(*group_cols).sortWithinPartitions(*group_cols, order_col)
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, acc = None, None
        for batch in batches:
            done = []
            for key, record in zip(zip(*[batch[c].tolist() for c in group_cols]), _records(batch, in_cols)):
                if key == group:
                    acc = add(acc, record)
                    continue
                if group is not None:
                    done.append(finish(group, acc))
                group, acc = key, first(record)
            if done:
                yield pd.DataFrame.from_records(done, columns=names)
        if group is not None:
            yield pd.DataFrame.from_records([finish(group, acc)], columns=names)

    return staged.mapInPandas(run, schema)


def _fold_in_two_phases(
    data: DataFrame,
    group_cols: list[str],
    order_col: str,
    in_cols: list[str],
    first: Callable[[dict], Any],
    add: Callable[[Any, dict], Any],
    combine: Callable[[Any, Any], Any],
    finish: Callable[[str, Any], dict],
    out_schema: T.StructType,
) -> DataFrame:
    """Fold every arrival bucket of a group, then fold the buckets' states in order."""
    plan = prefix.plan_buckets(data, order_col)
    columns = dict.fromkeys([order_col, *in_cols])
    staged = data.select(_group_key(group_cols).alias("_gk"), plan.column(), *[F.col(c) for c in columns])
    keep = lambda group, acc: {"_key": group[0], "_rank": group[1], "_state": pickle.dumps(acc)}
    partial = _fold_sorted(staged, ["_gk", prefix.BUCKET], order_col, in_cols, first, add, keep, _PARTIAL)
    state = lambda record: pickle.loads(record["_state"])
    return _fold_sorted(
        partial, ["_key"], "_rank", ["_state"], state, lambda acc, record: combine(acc, state(record)),
        lambda group, acc: finish(group[0], acc), out_schema,
    )


def _unpack_key(folded: DataFrame, data: DataFrame, group_cols: list[str], value_cols: list[str]) -> DataFrame:
    if not group_cols:
        return folded.select(*value_cols)
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data.select(*group_cols).schema.fields)
    return folded.select(F.from_json("_gk", key_schema).alias("_k"), *value_cols).select(
        *[F.col(f"_k.{c}").alias(c) for c in group_cols], *value_cols
    )


def udaf_reduce(
    df: DataFrame,
    keys: list[str],
    reduce_fn: Callable[[dict, dict], dict],
    value_schema: str,
    order_col: str = "seq",
    window: tuple[str, str | None] | None = None,
    ts_col: str = "ts",
) -> DataFrame:
    """Fold each key's rows (or key and window's rows) pairwise in ``order_col`` order.

    ``reduce_fn(acc, row) -> acc`` works on dicts of the value columns and
    must be associative: each arrival bucket of a key is folded first, then
    the buckets' results are folded in order, so a hot key is spread over
    many tasks.  Returns the key columns (and window bounds) with the folded
    value columns.
    """
    ship_code(df.sparkSession)
    value_type = T._parse_datatype_string(value_schema)
    value_cols = [f.name for f in value_type.fields]
    data = df
    group_cols = list(keys)
    if window is not None:
        data = windows.assign_windows(df, ts_col, window[0], window[1])
        group_cols = ["window_start", "window_end", *group_cols]

    def finish(gk: str, acc: dict) -> dict:
        return {"_gk": gk, **{c: acc.get(c) for c in value_cols}}

    out_schema = T.StructType([T.StructField("_gk", T.StringType())] + value_type.fields)
    folded = _fold_in_two_phases(
        data, group_cols, order_col, value_cols, lambda row: row, reduce_fn, reduce_fn, finish, out_schema
    )
    return _unpack_key(folded, data, group_cols, value_cols)


def udaf_window_aggregate(
    df: DataFrame,
    keys: list[str],
    size: str,
    slide: str | None,
    create: Callable[[], Any],
    add: Callable[[Any, dict], Any],
    result: Callable[[Any], Any],
    result_type: str,
    merge: Callable[[Any, Any], Any] | None = None,
    finisher: Callable[[dict, Any, Any, Any], Any] | None = None,
    ts_col: str = "ts",
    order_col: str = "seq",
) -> DataFrame:
    """Aggregate each window and key with an accumulator.

    With ``merge`` the work is two-phase: every arrival bucket of a
    ``(window, key)`` builds its own accumulator, and the accumulators are
    merged per ``(window, key)``.  Without it, one accumulator sees the whole
    group in arrival order.  ``finisher(key, start, end, value)`` may rewrite
    the result with the key and window bounds in view.
    Columns: ``window_start, window_end, *keys, value``.
    """
    ship_code(df.sparkSession)
    import json

    data = windows.assign_windows(df, ts_col, size, slide)
    group_cols = ["window_start", "window_end", *keys]
    in_cols = list(df.columns)
    out_type = T._parse_datatype_string(result_type)
    out_schema = T.StructType([T.StructField("_gk", T.StringType()), T.StructField("value", out_type)])

    def first(record: dict) -> Any:
        return add(create(), record)

    def finish(gk: str, acc: Any) -> dict:
        value = result(acc)
        if finisher is not None:
            key = json.loads(gk)
            value = finisher({k: key.get(k) for k in keys}, key.get("window_start"), key.get("window_end"), value)
        return {"_gk": gk, "value": value}

    if merge is not None:
        folded = _fold_in_two_phases(data, group_cols, order_col, in_cols, first, add, merge, finish, out_schema)
    else:
        staged = data.select(_group_key(group_cols).alias("_gk"), *[F.col(c) for c in in_cols])
        end = lambda group, acc: finish(group[0], acc)
        folded = _fold_sorted(staged, ["_gk"], order_col, in_cols, first, add, end, out_schema)
    return _unpack_key(folded, data, group_cols, ["value"])


def udf_window_process(
    df: DataFrame,
    keys: list[str],
    size: str,
    slide: str | None,
    fn: Callable[[dict, Any, Any, pd.DataFrame], pd.DataFrame],
    schema: str,
    ts_col: str = "ts",
) -> DataFrame:
    """Call ``fn(key, start, end, rows)`` once per window (and key) with all its rows.

    ``fn`` returns a DataFrame, a record (dict) or a list of records.

    The function sees the whole window, so a window's rows must fit one
    task's memory; prefer :func:`udaf_window_aggregate` for large windows.
    """
    ship_code(df.sparkSession)
    data = windows.assign_windows(df, ts_col, size, slide)
    group_cols = ["window_start", "window_end", *keys]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        key = {k: pdf[k].iat[0] for k in keys}
        return fn(key, pdf["window_start"].iat[0], pdf["window_end"].iat[0], pdf)

    return per_group(data, group_cols, [], run, schema)
