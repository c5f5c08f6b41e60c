"""Continuous jobs.  Each ``start_*`` function starts a streaming query and
returns it; ``run_until_done`` drives a query over the files present now
(``availableNow``) and waits for it.  ``read_*`` functions read a job's
output table back.
"""

from __future__ import annotations

import inspect
import sys
import time
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickwave.operators import running, transforms, windows
from clickwave.session import ship_code
from clickwave.sources import behavior
from clickwave.sources.tables import CLICKS_SCHEMA
from clickwave.sources.text import number_lines
from clickwave.streaming import processors
from clickwave.streaming.sources import click_stream, line_stream, use_rocksdb_state

AVAILABLE_NOW = {"availableNow": True}


def _prepare_state(spark: SparkSession) -> None:
    """Ship code for stateful processors and keep their state in RocksDB.

    The processor classes are pickled by value: the state-server side of
    ``transformWithStateInPandas`` starts Python outside the executors'
    code path and could not import this package.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(processors)
    ship_code(spark)
    use_rocksdb_state(spark)


def _start(writer: DataStreamWriter) -> StreamingQuery:
    """Start a query whose state has two partitions for each core, if the session doesn't set fewer.

    Every micro-batch writes files for every partition of the state, however little it
    holds, so on small clusters Spark's default of 200 costs more than the rows do.
    """
    spark = SparkSession.active()
    name = "spark.sql.shuffle.partitions"
    partitions = spark.conf.get(name)
    spark.conf.set(name, min(int(partitions), 2 * spark.sparkContext.defaultParallelism))
    try:
        return writer.start()
    finally:
        spark.conf.set(name, partitions)


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str = "append") -> DataStreamWriter:
    return df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))


def run_until_done(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish, however long it takes.

    With ``timeout_s``, a query that is still running by then is stopped and the
    wait fails.
    """
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()


def _batch_sink(out_dir: str):
    """A ``foreachBatch`` writer that replaces the folder of its own batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """All batch folders of a ``foreachBatch`` sink, without the batch id."""
    return spark.read.parquet(out_dir).drop("batch_id")


def read_latest(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """An update-mode table: per key, the row written by the latest batch."""
    df = spark.read.parquet(out_dir)
    values = [c for c in df.columns if c not in keys and c != "batch_id"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


# --- clicks ------------------------------------------------------------------------


def start_channel_union(
    spark: SparkSession, web_dir: str, app_dir: str, out_dir: str, checkpoint: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append both click channels, unchanged, to one click table."""
    both = transforms.union_streams(
        click_stream(spark, web_dir, max_files_per_trigger=max_files_per_trigger),
        click_stream(spark, app_dir, max_files_per_trigger=max_files_per_trigger),
    )
    return _start(_writer(both, checkpoint, trigger).format("parquet").option("path", out_dir))


def start_click_ingest(
    spark: SparkSession, in_dir: str, out_dir: str, reject_dir: str, checkpoint: str, fmt: str = "parquet",
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Ingest click files into a typed clicks table; rows that do not fit go to ``reject_dir``.

    Text formats (json, csv) are read permissively: a record that does not parse
    to the declared schema keeps its raw text and is rejected.  A row without
    ``seq`` is rejected as well.
    """
    reader = spark.readStream.format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt in ("json", "csv"):
        schema = T.StructType(list(CLICKS_SCHEMA.fields) + [T.StructField("_corrupt_record", T.StringType())])
        raw = reader.schema(schema).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record").load(in_dir)
        bad = F.col("_corrupt_record").isNotNull() | F.col("seq").isNull()
    else:
        raw = reader.schema(CLICKS_SCHEMA).load(in_dir).withColumn("_corrupt_record", F.lit(None).cast("string"))
        bad = F.col("seq").isNull()
    staged = raw.withColumn("_bad", bad).withColumn("ts", F.timestamp_millis(F.unix_millis("ts")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            good = batch.where(~F.col("_bad")).select("seq", "user_name", "url", "ts")
            good.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
            rejects = batch.where(F.col("_bad")).drop("_bad")
            rejects.write.mode("overwrite").parquet(f"{reject_dir}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return _start(_writer(staged, checkpoint, trigger).foreachBatch(write))


def start_sliding_user_clicks(
    spark: SparkSession, in_dir: str, out_dir: str, checkpoint: str, delay: str = "1 second",
    size: str = windows.SLIDING_SIZE, slide: str = windows.SLIDING_SLIDE,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Clicks per user in sliding windows (60 s / 10 s), each appended once its window closes."""
    clicks = click_stream(spark, in_dir, max_files_per_trigger=max_files_per_trigger)
    counts = windows.sliding_user_clicks(clicks.withWatermark("ts", delay), size, slide)
    return _start(_writer(counts, checkpoint, trigger).format("parquet").option("path", out_dir))


def start_tumbling_distinct_urls(
    spark: SparkSession, in_dir: str, out_dir: str, checkpoint: str, delay: str = "0 seconds",
    size: str = windows.TUMBLING_SIZE, trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Distinct URLs per tumbling window, appended once each window closes."""
    clicks = click_stream(spark, in_dir, max_files_per_trigger=max_files_per_trigger)
    return _start(_writer(_distinct_urls(clicks, delay, size), checkpoint, trigger).format("parquet").option("path", out_dir))


def _distinct_urls(clicks: DataFrame, delay: str, *window: str) -> DataFrame:
    """Two chained aggregations (``(window, url)``, then per window) keep the
    distinct count exact without holding a window's URL set in one state row."""
    marked = clicks.where(F.col("ts").isNotNull()).withWatermark("ts", delay)
    pairs = marked.groupBy(F.window("ts", *window).alias("w"), "url").agg(F.count(F.lit(1)).alias("n"))
    per_window = pairs.groupBy("w").agg(F.count("url").alias("distinct_urls"))
    return per_window.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "distinct_urls")


def start_sliding_distinct_urls(
    spark: SparkSession, in_dir: str, out_dir: str, checkpoint: str, delay: str = "0 seconds",
    size: str = windows.SLIDING_SIZE, slide: str = windows.SLIDING_SLIDE,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Distinct URLs per sliding window, appended once each window closes."""
    clicks = click_stream(spark, in_dir, max_files_per_trigger=max_files_per_trigger)
    return _start(_writer(_distinct_urls(clicks, delay, size, slide), checkpoint, trigger).format("parquet").option("path", out_dir))


def start_tumbling_user_activity(
    spark: SparkSession, in_dir: str, out_dir: str, checkpoint: str, delay: str = "0 seconds",
    size: str = windows.TUMBLING_SIZE, trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Clicks and the time of the last click to arrive per user and tumbling window, appended once it closes."""
    clicks = click_stream(spark, in_dir, max_files_per_trigger=max_files_per_trigger).withWatermark("ts", delay)
    activity = windows.tumbling_user_activity(clicks, size)
    return _start(_writer(activity, checkpoint, trigger).format("parquet").option("path", out_dir))


def _rank_batches(out_dir: str, key: str, value: str, n: int):
    from clickwave.operators.ranking import rank_in_windows

    def write(batch: DataFrame, batch_id: int) -> None:
        rank_in_windows(batch, key, value, n).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return write


def start_top_urls(
    spark: SparkSession, in_dir: str, out_dir: str, checkpoint: str, n: int = 3, delay: str = "0 seconds",
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Top ``n`` URLs per 60 s / 10 s window, appended once each window closes.

    The windowed counts arrive complete, once, in append mode; each
    micro-batch ranks only the windows it closed.
    """
    clicks = click_stream(spark, in_dir, max_files_per_trigger=max_files_per_trigger)
    counts = windows.sliding_url_counts(clicks.withWatermark("ts", delay))
    return _start(_writer(counts, checkpoint, trigger).foreachBatch(_rank_batches(out_dir, "url", "views", n)))


def start_user_url_sets(
    spark: SparkSession, in_dir: str, out_dir: str, checkpoint: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep each user's sorted URL set; every micro-batch writes only the users it touched."""
    clicks = click_stream(spark, in_dir, max_files_per_trigger=max_files_per_trigger)
    sets = clicks.groupBy("user_name").agg(F.collect_set("url").alias("urls"))
    sorted_sets = sets.select("user_name", F.array_sort("urls").alias("urls"))
    return _start(_writer(sorted_sets, checkpoint, trigger, "update").foreachBatch(_batch_sink(out_dir)))


def start_running_user_clicks(
    spark: SparkSession, in_dir: str, out_dir: str, checkpoint: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per-user click counts kept in state; every micro-batch writes only the users it touched."""
    clicks = click_stream(spark, in_dir, max_files_per_trigger=max_files_per_trigger)
    counts = clicks.groupBy("user_name").agg(F.count(F.lit(1)).alias("clicks"))
    return _start(_writer(counts, checkpoint, trigger, "update").foreachBatch(_batch_sink(out_dir)))


def start_earliest_click(
    spark: SparkSession, in_dir: str, out_dir: str, checkpoint: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """The earliest click by event time (first arrival on ties), rewritten after
    every micro-batch that changes it."""
    clicks = click_stream(spark, in_dir, max_files_per_trigger=max_files_per_trigger)
    best = clicks.where(F.col("ts").isNotNull()).agg(F.min(F.struct("ts", "seq", "user_name", "url")).alias("b"))
    flat = best.select("b.seq", "b.user_name", "b.url", "b.ts")
    return _start(_writer(flat, checkpoint, trigger, "update").foreachBatch(_batch_sink(out_dir)))


def read_earliest_click(spark: SparkSession, out_dir: str) -> DataFrame:
    """The earliest click recorded over all batches written so far."""
    rec = spark.read.parquet(out_dir)
    best = rec.agg(F.min(F.struct("ts", "seq", "user_name", "url")).alias("b"))
    return best.where(F.col("b").isNotNull()).select("b.seq", "b.user_name", "b.url", "b.ts")


def _whole_so_far(
    spark: SparkSession, aggregate: Callable[[DataFrame], DataFrame], in_dir: str, out_dir: str, checkpoint: str,
    trigger: dict | None, max_files_per_trigger: int | None,
) -> StreamingQuery:
    """One row about all clicks so far, written by every micro-batch that brings any."""
    clicks = click_stream(spark, in_dir, max_files_per_trigger=max_files_per_trigger)
    return _start(_writer(aggregate(clicks), checkpoint, trigger, "update").foreachBatch(_batch_sink(out_dir)))


def start_latest_click(
    spark: SparkSession, in_dir: str, out_dir: str, checkpoint: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """The whole record of the latest click by event time (first arrival on ties), after every micro-batch."""
    return _whole_so_far(spark, running.latest_click, in_dir, out_dir, checkpoint, trigger, max_files_per_trigger)


def start_max_click_time(
    spark: SparkSession, in_dir: str, out_dir: str, checkpoint: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """The latest event time so far on the fields of the first click to arrive, after every micro-batch."""
    return _whole_so_far(spark, running.max_click_time, in_dir, out_dir, checkpoint, trigger, max_files_per_trigger)


def read_last_batch(spark: SparkSession, out_dir: str) -> DataFrame:
    """The row that the latest micro-batch wrote."""
    rows = spark.read.parquet(out_dir)
    values = [c for c in rows.columns if c != "batch_id"]
    return rows.agg(F.max_by(F.struct(*values), "batch_id").alias("v")).where("v is not null").select("v.*")


def start_running_click_leader(
    spark: SparkSession, in_dir: str, out_dir: str, checkpoint: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per-user click counts kept in state; after each micro-batch the leader so far
    is written under the batch id.  A batch holds only the users it touched, so
    it is compared with what the batches before it recorded."""
    clicks = click_stream(spark, in_dir, max_files_per_trigger=max_files_per_trigger)
    per_user = clicks.groupBy("user_name").agg(F.count(F.lit(1)).alias("clicks"), F.max("seq").alias("last_seq"))

    def write(batch: DataFrame, batch_id: int) -> None:
        record = batch.select("clicks", "last_seq", F.col("user_name").alias("leader"))
        if batch_id:
            earlier = batch.sparkSession.read.parquet(out_dir).where(F.col("batch_id") < batch_id)
            record = record.unionByName(earlier.drop("batch_id"))
        best = record.agg(F.max(F.struct("clicks", "last_seq", "leader")).alias("b"))
        best.where(F.col("b").isNotNull()).select("b.leader", "b.clicks", "b.last_seq").write.mode("overwrite").parquet(
            f"{out_dir}/batch_id={batch_id}"
        )

    return _start(_writer(per_user, checkpoint, trigger, "update").foreachBatch(write))


def read_click_leader(spark: SparkSession, out_dir: str) -> DataFrame:
    """The leader after all batches written so far: ``leader, clicks``."""
    rec = spark.read.parquet(out_dir)
    best = rec.agg(F.max(F.struct("clicks", "last_seq", "leader")).alias("b"))
    return best.where(F.col("b").isNotNull()).select("b.leader", "b.clicks")


JOURNAL_STEP = "seq bigint, user_name string, url string, ts timestamp, user_clicks bigint, user_urls bigint, new_url boolean"


def start_click_journal(
    spark: SparkSession, in_dir: str, out_dir: str, checkpoint: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """One row per click with the state of the whole stream after it; files must arrive in ``seq`` order.

    The user's own totals come from keyed state.  The leading user and the first,
    earliest and latest click are prefix scans over the micro-batch, which begin
    with the last row of the batch before it, so the journal doesn't depend on
    how the stream is cut.
    """
    _prepare_state(spark)
    clicks = click_stream(spark, in_dir, max_files_per_trigger=max_files_per_trigger)
    totals = clicks.groupBy("user_name").transformWithStateInPandas(
        processors.UserTotals(), JOURNAL_STEP, "Append", "None"
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        at = lambda name, i: f"{checkpoint}/{name}/batch_id={i}"
        batch.write.mode("overwrite").parquet(at("user-totals", batch_id))
        rows = session.read.schema(batch.schema).parquet(at("user-totals", batch_id))
        before = None
        if batch_id:
            before = session.read.parquet(at("last-row", batch_id - 1))
        journal = running.click_journal(rows, before)
        journal.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        written = session.read.schema(journal.schema).parquet(f"{out_dir}/batch_id={batch_id}")
        written = written if before is None else written.unionByName(before)
        last = written.agg(F.max_by(F.struct("*"), "at_seq").alias("last")).where("last is not null").select("last.*")
        last.write.mode("overwrite").parquet(at("last-row", batch_id))

    return _start(_writer(totals, checkpoint, trigger).foreachBatch(write))


def start_watermark_audit(
    spark: SparkSession, in_dir: str, out_dir: str, checkpoint: str, delay: str = "0 seconds",
    slots: int | None = None, trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Every streamed click with the watermark current when its micro-batch ran.

    The audit keeps no state, so rows are keyed by one of ``slots`` hash slots
    of ``seq`` (default: twice the shuffle partitions) rather than by user:
    each Python call then sees many clicks, and a hot user is spread evenly.
    """
    _prepare_state(spark)
    slots = slots or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    clicks = click_stream(spark, in_dir, max_files_per_trigger=max_files_per_trigger)
    timed = clicks.withColumn("_et", F.coalesce("ts", F.timestamp_millis(F.lit(0)))).withWatermark("_et", delay)
    keyed = timed.drop("_et").withColumn("_slot", F.pmod(F.xxhash64("seq"), F.lit(slots)))
    audited = keyed.groupBy("_slot").transformWithStateInPandas(
        processors.WatermarkAudit(), processors.AUDIT_SCHEMA, "Append", "EventTime"
    )
    return _start(_writer(audited, checkpoint, trigger).format("parquet").option("path", out_dir))


def _closed_window_counts(clicks: DataFrame, size: str, slide: str, delay: str) -> DataFrame:
    """``window_end, url, views`` of each window once it closes.

    Spark counts in every task before it shuffles, so a busy window or URL reaches
    no task as single clicks.
    """
    timed = clicks.where(F.col("ts").isNotNull()).withWatermark("ts", delay)
    counts = timed.groupBy(F.window("ts", size, slide).alias("w"), "url").agg(F.count("*").alias("views"))
    return counts.select(F.col("w.end").alias("window_end"), "url", "views")


def start_event_time_buffer(
    spark: SparkSession, in_dir: str, out_dir: str, checkpoint: str, offset_ms: int = 1,
    size: str = windows.SLIDING_SIZE, slide: str = windows.SLIDING_SLIDE, delay: str = "0 seconds",
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Buffer per-window URL counts by window end and release each buffer once,
    when the watermark passes its end plus ``offset_ms``."""
    _prepare_state(spark)
    clicks = click_stream(spark, in_dir, max_files_per_trigger=max_files_per_trigger)
    released = _closed_window_counts(clicks, size, slide, delay).groupBy("window_end").transformWithStateInPandas(
        processors.EventTimeBuffer(offset_ms), processors.BUFFER_SCHEMA, "Append", "EventTime"
    )
    return _start(_writer(released, checkpoint, trigger).format("parquet").option("path", out_dir))


def start_follow_up_timers(
    spark: SparkSession, in_dir: str, out_dir: str, checkpoint: str, delay_ms: int = 10_000,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per click, the user and the processing time; again from a timer ``delay_ms`` later.

    Users are dealt to twice as many slots as there are shuffle partitions, and each
    slot keeps its users' timers together.
    """
    _prepare_state(spark)
    slots = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    clicks = click_stream(spark, in_dir, max_files_per_trigger=max_files_per_trigger)
    slot = F.pmod(F.xxhash64("user_name"), F.lit(slots)).alias("_slot")
    out = clicks.select("user_name", slot).groupBy("_slot").transformWithStateInPandas(
        processors.FollowUpTimers(delay_ms), processors.FOLLOW_UP_SCHEMA, "Append", "ProcessingTime"
    )
    return _start(_writer(out, checkpoint, trigger or {"processingTime": "1 second"}).format("parquet").option("path", out_dir))


def run_timers_until_fired(spark: SparkSession, query: StreamingQuery, out_dir: str, timeout_s: float | None = None) -> None:
    """Processing-time timers keep a query alive; stop it once every timer of the
    clicks read so far has fired.  Fails if that takes longer than ``timeout_s``."""
    began = time.time()
    while True:
        if timeout_s is not None and time.time() - began > timeout_s:
            query.stop()
            raise TimeoutError(f"timers of stream {query.id} have not all fired in {timeout_s}s")
        if query.exception() is not None:
            raise query.exception()
        progress = query.lastProgress
        if progress and progress.get("numInputRows", 0) == 0:
            out = spark.read.schema(processors.FOLLOW_UP_SCHEMA).parquet(out_dir)
            seen = out.where("kind = 'click'").select("user_name", "at_ms").distinct().count()
            fired = out.where("kind = 'timer'").count()
            if fired >= seen and (seen or not query.status["isDataAvailable"]):
                break
        time.sleep(2)
    query.stop()


def start_keyed_process(
    stream: DataFrame, keys: list[str], processor, schema: str, out_dir: str, checkpoint: str,
    time_mode: str = "EventTime", trigger: dict | None = None,
) -> StreamingQuery:
    """Run a caller's ``StatefulProcessor`` per key over a stream, appending its rows.

    ``time_mode`` is ``"EventTime"`` (timers on the stream's watermark),
    ``"ProcessingTime"`` or ``"None"``.  State lives in RocksDB.
    """
    spark = stream.sparkSession
    from pyspark import cloudpickle

    # The caller's processor class travels by value, like the built-in ones.
    module = sys.modules.get(type(processor).__module__)
    if module is not None and module.__name__ != "__main__":
        cloudpickle.register_pickle_by_value(module)
    _prepare_state(spark)
    out = stream.groupBy(*keys).transformWithStateInPandas(processor, schema, "Append", time_mode)
    return _start(_writer(out, checkpoint, trigger).format("parquet").option("path", out_dir))


def start_window_top_n(
    spark: SparkSession, in_dir: str, out_dir: str, checkpoint: str, n: int = 3, offset_ms: int = 1,
    size: str = windows.SLIDING_SIZE, slide: str = windows.SLIDING_SLIDE, delay: str = "0 seconds",
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Top ``n`` URLs per window end from keyed state and an event-time timer per window end."""
    clicks = click_stream(spark, in_dir, max_files_per_trigger=max_files_per_trigger)
    counts = _closed_window_counts(clicks, size, slide, delay)
    return start_keyed_process(
        counts, ["window_end"], processors.WindowTopN(n, offset_ms), processors.TOP_N_SCHEMA, out_dir, checkpoint,
        trigger=trigger,
    )


# --- callers' own functions ----------------------------------------------------------


def _start_processor(stream: DataFrame, keys: list[str], processor, functions: list, schema: str, time_mode: str) -> DataFrame:
    """Apply a built-in processor that holds callers' functions, whose modules travel by value."""
    from pyspark import cloudpickle

    for module in {f.__module__ for f in functions if inspect.isfunction(f)} - {"__main__"}:
        if module in sys.modules:
            cloudpickle.register_pickle_by_value(sys.modules[module])
    _prepare_state(stream.sparkSession)
    return stream.groupBy(*keys).transformWithStateInPandas(processor, schema, "Append", time_mode)


def _with_slot(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``_slot``: keys are dealt to twice as many slots as there are shuffle partitions."""
    slots = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn("_slot", F.pmod(F.xxhash64(*[f"`{k}`" for k in keys] or [F.lit(0)]), F.lit(slots)))


def _windowed(stream: DataFrame, window: tuple[str, str | None], delay: str, ts_col: str) -> DataFrame:
    timed = stream.where(F.col(ts_col).isNotNull()).withWatermark(ts_col, delay)
    bounds = F.window(ts_col, *[length for length in window if length])
    return timed.select("*", bounds.alias("_w")).select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *stream.columns
    )


def _key_types(stream: DataFrame, keys: list[str]) -> list[str]:
    return [f"`{k}` {stream.schema[k].dataType.simpleString()}" for k in keys]


WINDOW_TYPES = ["window_start timestamp", "window_end timestamp"]


def start_udaf_reduce(
    stream: DataFrame, keys: list[str], reduce_fn: Callable[[dict, dict], dict], value_schema: str,
    out_dir: str, checkpoint: str, window: tuple[str, str | None] | None = None, delay: str = "0 seconds",
    order_col: str = "seq", ts_col: str = "ts", trigger: dict | None = None,
) -> StreamingQuery:
    """Fold the rows of each key, or key and window, pairwise as they stream in.

    ``reduce_fn(acc, row) -> acc`` works on dicts of the value columns, in
    ``order_col`` order within a micro-batch.  Without a window, each micro-batch
    writes the value so far of the keys it touched (``read_latest`` reads the
    table); with one, ``(size, slide)``, values are written once, as windows close.
    """
    names = [f.name for f in T._parse_datatype_string(value_schema).fields]
    all_keys = [*(["window_start", "window_end"] if window else []), *keys]

    def add(acc: dict | None, row: dict) -> dict:
        return row if acc is None else reduce_fn(acc, row)

    def finish(key: tuple, acc: dict) -> list[dict]:
        return [{**dict(zip(all_keys, key)), **{n: acc.get(n) for n in names}}]

    rows = _windowed(stream, window, delay, ts_col) if window else stream
    schema = ", ".join([*(WINDOW_TYPES if window else []), *_key_types(stream, keys), value_schema])
    processor = processors.Accumulate(lambda: None, add, finish, all_keys, names, order_col, bool(window))
    out = _start_processor(
        _with_slot(rows, all_keys), ["_slot"], processor, [reduce_fn], schema, "EventTime" if window else "None"
    )
    return _start(_writer(out, checkpoint, trigger).foreachBatch(_batch_sink(out_dir)))


def start_udaf_window_aggregate(
    stream: DataFrame, keys: list[str], size: str, slide: str | None, create: Callable[[], Any],
    add: Callable[[Any, dict], Any], result: Callable[[Any], Any], result_type: str, out_dir: str, checkpoint: str,
    finisher: Callable[[dict, Any, Any, Any], Any] | None = None, delay: str = "0 seconds",
    order_col: str = "seq", ts_col: str = "ts", trigger: dict | None = None,
) -> StreamingQuery:
    """Aggregate each window and key with a caller's accumulator, written once its window closes.

    The functions are those of :func:`clickwave.operators.udfs.udaf_window_aggregate`;
    the accumulator lives in keyed state.  Columns: ``window_start, window_end, *keys, value``.
    """
    all_keys = ["window_start", "window_end", *keys]

    def finish(key: tuple, acc: Any) -> list[dict]:
        value = result(acc)
        if finisher is not None:
            value = finisher(dict(zip(keys, key[2:])), key[0], key[1], value)
        return [{**dict(zip(all_keys, key)), "value": value}]

    schema = ", ".join([*WINDOW_TYPES, *_key_types(stream, keys), f"value {result_type}"])
    processor = processors.Accumulate(create, add, finish, all_keys, stream.columns, order_col, True)
    rows = _with_slot(_windowed(stream, (size, slide), delay, ts_col), all_keys)
    out = _start_processor(rows, ["_slot"], processor, [create, add, result, finisher], schema, "EventTime")
    return _start(_writer(out, checkpoint, trigger).foreachBatch(_batch_sink(out_dir)))


def start_udf_window_process(
    stream: DataFrame, keys: list[str], size: str, slide: str | None,
    process: Callable[[tuple, Any, Any, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str,
    out_dir: str, checkpoint: str, delay: str = "0 seconds", ts_col: str = "ts", trigger: dict | None = None,
) -> StreamingQuery:
    """Hand all rows of each window, keyed or not, to a caller's function once the window closes.

    ``process(key, start, end, chunks)`` reads the rows from an iterator of
    DataFrames and yields DataFrames of ``schema``.
    """
    rows = _windowed(stream, (size, slide), delay, ts_col)
    processor = processors.WholeWindow(process, stream.columns, stream.schema)
    out = _start_processor(rows, ["window_start", "window_end", *keys], processor, [process], schema, "EventTime")
    return _start(_writer(out, checkpoint, trigger).foreachBatch(_batch_sink(out_dir)))


# --- behaviour lines and text ---------------------------------------------------------


def start_hot_items(
    spark: SparkSession, lines_dir: str, out_dir: str, quarantine_dir: str, checkpoint: str, n: int = 5,
    delay: str = "0 seconds", trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Hot items from behaviour CSV files as they arrive: malformed lines go to the
    quarantine; the top ``n`` items of each closed window are appended once."""
    lines = line_stream(spark, lines_dir, max_files_per_trigger)
    put = _batch_sink(quarantine_dir)
    keep_bad = lambda batch, batch_id: put(behavior.lines_without_window(number_lines(batch)), batch_id)
    quarantine = _start(_writer(lines, f"{checkpoint}/quarantine", trigger).foreachBatch(keep_bad))
    # Windows count views whatever their line.
    unnumbered = lines.withColumn("line_no", F.lit(None).cast("long"))
    views = behavior.page_views(unnumbered).withWatermark("event_time", delay)
    counts = windows.sliding_item_views(views)
    main = _start(_writer(counts, f"{checkpoint}/hot_items", trigger).foreachBatch(_rank_batches(out_dir, "item_id", "views", n)))
    return main, quarantine


def start_running_word_count(
    spark: SparkSession, lines_dir: str, out_dir: str, checkpoint: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Word counts kept in state; each micro-batch writes only the words it touched."""
    lines = line_stream(spark, lines_dir, max_files_per_trigger)
    counts = transforms.tokenize_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return _start(_writer(counts, checkpoint, trigger, "update").foreachBatch(_batch_sink(out_dir)))
