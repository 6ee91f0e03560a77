"""Streaming jobs: the daily running-total job with its sinks, and raw landing.

Each job starts a Structured Streaming query, runs it over what is available
(``trigger(availableNow=True)``, the replay mode; a live deployment passes a
processing-time trigger instead) and returns the table it maintains.  All
state, checkpoints and tables live under ``folder``, a new folder in the
shared checkpoint root unless the caller names one to resume.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping
from typing import TextIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvstream.config import DEFAULTS, FILE_KEY, FILE_ORDER
from pvstream.functions.payload import strip_line
from pvstream.operators.windows import HOUR
from pvstream.session import run_folder
from pvstream.sinks.kv import KeyValueTable
from pvstream.sinks.options import AppendTableSink
from pvstream.sources.files import LINE_SCHEMA, read_landed_file_stream, read_line_table_stream
from pvstream.sources.tables import read_table
from pvstream.sources.topic import read_topic_stream, table_stream_path
from pvstream.streaming.aggregates import Distinct, Mergeable, counted, largest, smallest
from pvstream.streaming.processor import DailyTotalsProcessor, StreamOutputs, with_first_texts

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _day_key() -> dict[str, Column]:
    """The local day that an event names, as a key beside its window."""
    return {"day_key": F.substring("event_time", 1, 10)}


def executor_output() -> TextIO:
    """The standard output of the executor that calls it."""
    return sys.stdout


def run_stream(source: DataFrame, processor: DailyTotalsProcessor, checkpoint: str, trigger: dict | None = None):
    """Drive ``processor`` over ``source`` until the trigger stops, then return the query.

    Texts and lines that a stream remembers are kept in RocksDB, on the executors' disks
    and in the checkpoint, rather than on their heaps.
    """
    conf = source.sparkSession.conf
    before = conf.get(_STATE_STORE, None)
    conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        writer = source.writeStream.foreachBatch(processor).option("checkpointLocation", checkpoint)
        query = writer.trigger(**(trigger or {"availableNow": True})).start()
    finally:
        if before is None:
            conf.unset(_STATE_STORE)
        else:
            conf.set(_STATE_STORE, before)
    query.awaitTermination()
    return query


def daily_totals_stream(
    spark: SparkSession, source: DataFrame, folder: str, outputs: StreamOutputs, *, trigger: dict | None = None, **settings
) -> DailyTotalsProcessor:
    """Run the running-total job over ``source``, which stops at the end of its input unless ``trigger`` says otherwise.

    ``settings`` are those of ``DailyTotalsProcessor``: ``every``, ``lag``, ``zone``,
    ``window``, ``policy``, ``keys`` and the source's ``order`` and ``ident``.  Called
    again with the same folder, the job goes on from its checkpoint.  Returns the
    processor, which reads back the result tables.
    """
    processor = DailyTotalsProcessor(spark, folder, outputs, **settings)
    if outputs.distinct:
        source = with_first_texts(source, outputs.distinct, window=processor.window, lag=processor.lag, zone=processor.zone)
    run_stream(source, processor, f"{folder}/checkpoint", trigger)
    return processor


def _topic(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_topic_stream(spark, table_stream_path(tables_dir, "pv_messages"), max_files_per_trigger=max_files_per_trigger)


def _firings(processor: DailyTotalsProcessor) -> DataFrame:
    columns = [*processor.keys, "window_start", "pv"]
    table = processor.result("firings")
    if table is None:
        return processor.spark.createDataFrame([], ", ".join(f"`{c}` {'BIGINT' if c == 'pv' else 'STRING'}" for c in columns))
    return table.select(*columns)


def streaming_daily_pv(
    spark: SparkSession,
    tables_dir: str,
    *,
    folder: str | None = None,
    max_files_per_trigger: int | None = None,
    console: Callable[[], TextIO] = executor_output,
) -> DataFrame:
    """The whole job: print ``(window_start,pv)`` after every second accepted event of a day.

    Returns the firings, which are also kept in an append-only table.  Name the
    ``folder`` of an earlier run to go on where it stopped.
    """
    outputs = StreamOutputs(firings=True, quarantine=True, console=console)
    source = _topic(spark, tables_dir, max_files_per_trigger)
    return _firings(daily_totals_stream(spark, source, folder or run_folder(spark, "daily-pv"), outputs))


def streaming_daily_pv_epoch_zero(
    spark: SparkSession, tables_dir: str, *, policy: str = "epoch_zero", every: int = DEFAULTS.every, console: Callable[[], TextIO] = executor_output
) -> DataFrame:
    """The running totals per day key and window under a bad-record policy, with windows that never close.

    By default an event with an unreadable time counts at 1970-01-01 00:00:00 UTC, where any
    watermark would find it late.
    """
    outputs = StreamOutputs(firings=True, quarantine=True, console=console)
    folder = run_folder(spark, "daily-pv-policy")
    return _firings(
        daily_totals_stream(spark, _topic(spark, tables_dir), folder, outputs, every=every, lag=None, policy=policy, keys=_day_key())
    )


def streaming_count_by_day_key(
    spark: SparkSession,
    tables_dir: str,
    *,
    zone: str = "+00:00",
    every: int = DEFAULTS.every,
    lag: str = DEFAULTS.lag,
    console: Callable[[], TextIO] = executor_output,
) -> DataFrame:
    """The running totals per day key and window where event times are read in ``zone``.

    Windows still start at +08:00 midnight, so elsewhere one window holds two day keys, and each has its own count.
    """
    outputs = StreamOutputs(firings=True, quarantine=True, console=console)
    folder = run_folder(spark, "day-key-stream")
    return _firings(
        daily_totals_stream(spark, _topic(spark, tables_dir), folder, outputs, every=every, lag=lag, zone=zone, keys=_day_key())
    )


def window_summary_logic() -> dict[str, Mergeable | Distinct]:
    """The summary of a window: events, distinct sessions, first and last event time."""
    return {
        "pv": counted(),
        "sessions": Distinct(F.col("session_id")),
        "first_ts": smallest(F.col("ts")),
        "last_ts": largest(F.col("ts")),
    }


def streaming_window_aggregate(
    spark: SparkSession,
    tables_dir: str,
    *,
    logic: Mapping[str, Mergeable | Distinct] | None = None,
    folder: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A keyed table of each day window's current result under the caller's ``logic``, upserted after every micro-batch.

    ``logic`` names the columns and gives each as an aggregate over decoded, accepted
    events; by default it is ``window_summary_logic``.
    """
    outputs = StreamOutputs(firings=False, quarantine=True, live=logic or window_summary_logic())
    source = _topic(spark, tables_dir, max_files_per_trigger)
    return daily_totals_stream(spark, source, folder or run_folder(spark, "window-aggregate"), outputs).live()


def streaming_daily_pv_kv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job with the key-value sink, starting from the store's current content."""
    folder = run_folder(spark, "daily-pv-kv")
    store = KeyValueTable(spark, f"{folder}/store")
    store.write(read_table(spark, tables_dir, "kv_totals").select("key", "value"), version=0)
    outputs = StreamOutputs(firings=False, kv=store)
    daily_totals_stream(spark, _topic(spark, tables_dir), folder, outputs)
    return store.read()


def streaming_daily_pv_table(
    spark: SparkSession, tables_dir: str, *, sink_name: str = "daily_totals_out", sink_root: str | None = None
) -> DataFrame:
    """The whole job with the append-only table sink declared as ``sink_name``.

    The declaration is validated before the stream starts.  Its ``path`` is
    resolved under ``sink_root`` (default: this run's folder), so a declared
    absolute path names a table inside the deployment's storage.
    """
    folder = run_folder(spark, "daily-pv-table")
    declared = AppendTableSink.from_declaration(read_table(spark, tables_dir, "sink_options"), sink_name)
    root = (sink_root or f"{folder}/tables").rstrip("/")
    path = None if declared.path is None else f"{root}/{declared.path.lstrip('/')}"
    sink = AppendTableSink(declared.name, path)
    daily_totals_stream(spark, _topic(spark, tables_dir), folder, StreamOutputs(firings=False, table=sink))
    if path is None:
        return spark.createDataFrame([], "window_start STRING, pv BIGINT")
    return spark.read.parquet(path).select("window_start", "pv")


def streaming_live_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A keyed table of each day's accepted total, upserted after every micro-batch."""
    outputs = StreamOutputs(firings=False, quarantine=True, live={"pv": counted()})
    return daily_totals_stream(spark, _topic(spark, tables_dir), run_folder(spark, "live-totals"), outputs).live()


def streaming_hourly_live_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A keyed table of each +08:00 hour's accepted total, with lateness judged per hour window."""
    outputs = StreamOutputs(firings=False, live={"pv": counted()})
    return daily_totals_stream(spark, _topic(spark, tables_dir), run_folder(spark, "hourly-totals"), outputs, window=HOUR).live()


def streaming_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarantine table of bad records and late events, each with its reason."""
    folder = run_folder(spark, "quarantine-stream")
    processor = daily_totals_stream(
        spark, _topic(spark, tables_dir), folder, StreamOutputs(firings=False, quarantine=True)
    )
    table = processor.result("quarantine")
    if table is None:
        return spark.createDataFrame([], "partition INT, offset BIGINT, value STRING, reason STRING")
    return table.select("partition", "offset", "value", "reason")


def streaming_deduplicated_daily_pv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live daily totals that count each distinct payload of a window once."""
    outputs = StreamOutputs(firings=False, quarantine=True, live={"pv": Distinct(F.base64(F.unhex(F.sha2("value", 256))))})
    return daily_totals_stream(spark, _topic(spark, tables_dir), run_folder(spark, "dedup-stream"), outputs).live()


def streaming_interval_daily_pv(
    spark: SparkSession, tables_dir: str, *, interval: str = DEFAULTS.interval, console: Callable[[], TextIO] = executor_output
) -> DataFrame:
    """The job with the interval trigger: print each day's running total at every non-empty tick.

    A window's rows are emitted when the watermark closes it; a finished
    replay then flushes the windows still open.
    """
    folder = run_folder(spark, "interval-stream")
    outputs = StreamOutputs(firings=False, quarantine=True, interval=interval, console=console)
    processor = daily_totals_stream(spark, _topic(spark, tables_dir), folder, outputs)
    processor.flush()
    table = processor.result("interval")
    if table is None:
        return spark.createDataFrame([], "window_start STRING, tick STRING, pane_pv BIGINT, pv BIGINT")
    return table.select("window_start", "tick", "pane_pv", "pv")


def ingest_raw_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the topic, from its earliest offsets, unchanged in an append-only raw table."""
    folder = run_folder(spark, "raw-topic")
    return land_raw_stream(_topic(spark, tables_dir), f"{folder}/raw", f"{folder}/checkpoint")


def land_raw_stream(source: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Append a stream unchanged to a Parquet table; the file sink's log makes it exactly-once."""
    query = (
        source.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()
    return source.sparkSession.read.schema(source.schema).parquet(path)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each ``(file_path, line_no)`` of a stream once, without a byte-order mark or carriage return.

    Spark's state store remembers the lines read, so a line listed again in a later micro-batch is dropped as well.
    """
    return lines.dropDuplicates(list(FILE_KEY)).withColumn("value", strip_line(F.col("value")))


def land_files(spark: SparkSession, landing: str, table: str, checkpoint: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land newly arrived JSON-lines files in a raw table, one row per line, oldest first.

    One byte-order mark and one trailing carriage return are removed from each line; blank lines are kept.
    """
    lines = read_landed_file_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    return land_raw_stream(lines.withColumn("value", strip_line(F.col("value"))), table, checkpoint)


def ingest_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the second feed's lines in a raw append-only table, each line once."""
    folder = run_folder(spark, "file-ingest")
    lines = read_line_table_stream(spark, table_stream_path(tables_dir, "pv_file_lines"))
    return land_raw_stream(distinct_lines(lines), f"{folder}/raw", f"{folder}/checkpoint")


def replay_lines(spark: SparkSession, lines: DataFrame, folder: str, *, every: int = DEFAULTS.every, lag: str = DEFAULTS.lag) -> DataFrame:
    """The daily running-total job over a stream of landed lines."""
    outputs = StreamOutputs(firings=True, quarantine=True)
    return _firings(
        daily_totals_stream(spark, distinct_lines(lines), folder, outputs, every=every, lag=lag, order=FILE_ORDER, ident=FILE_KEY, columns=LINE_SCHEMA)
    )


def file_replay_daily_pv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily running-total job over the second feed's landed lines."""
    lines = read_line_table_stream(spark, table_stream_path(tables_dir, "pv_file_lines"))
    return replay_lines(spark, lines, run_folder(spark, "file-replay"))
