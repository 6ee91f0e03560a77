"""Runnable jobs: each reads the tables under ``tables_dir`` and returns its result.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
``<table>.parquet`` per table (``pv_messages``, ``pv_file_lines``,
``pv_outbox``, ``group_offsets``, ``kv_totals``, ``sink_options``).  Jobs that
must also persist something (a quarantine table, the key-value store, a
published topic, offset commits) write it under a new folder in the shared
checkpoint root and return what they wrote.  Streaming jobs live in
``pvstream.streaming.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvstream.config import DEFAULTS, TOPIC_KEY
from pvstream.operators.decode import decode_events as decode
from pvstream.operators.decode import valid_events
from pvstream.operators.windows import HOUR, assign_window
from pvstream.plans import events as E
from pvstream.plans.anomalies import hourly_anomalies
from pvstream.plans.feeds import combined_daily_totals
from pvstream.plans.forecast import forecast_daily
from pvstream.plans.kvstore import reconcile
from pvstream.plans.landed import duplicate_files
from pvstream.plans.offsets import backlog_history
from pvstream.plans.offsets import consumer_lag as lag_report
from pvstream.plans.offsets import progress_commits, resume_positions, resumed_messages
from pvstream.plans.outbox import created_local_times, outbox_messages
from pvstream.session import run_folder
from pvstream.sinks.kv import KeyValueTable
from pvstream.sinks.options import validate_sink_options as check_sinks
from pvstream.sinks.publish import publish_messages
from pvstream.sources.tables import read_table


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pv_messages")


def decode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic message with its decoded ``session_id``, ``name`` and ``event_time``."""
    return E.decoded_fields(_messages(spark, tables_dir))


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every bad message with its reason to a quarantine table and return that table.

    The valid events, each with its ``ts``, go to the ``events`` table beside it.  The
    messages are decoded once, into a table with a partition for each verdict.
    """
    folder = run_folder(spark, "quarantine")
    path = f"{folder}/messages"
    judged = decode(_messages(spark, tables_dir)).withColumn("valid", F.col("ts").isNotNull())
    judged.write.partitionBy("valid").parquet(path)
    judged = spark.read.schema(judged.schema).parquet(path)
    judged.where("valid").drop("valid", "reason").write.parquet(f"{folder}/events")
    judged.where("NOT valid").select(*TOPIC_KEY, "value", "reason").write.parquet(f"{folder}/bad")
    return spark.read.parquet(f"{folder}/bad")


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message's event time read strictly as +08:00 local time, in epoch milliseconds."""
    return E.event_epoch_ms(_messages(spark, tables_dir))


def project_day_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The narrow (day key, session, event time) record of every valid event."""
    return E.day_sessions(_messages(spark, tables_dir))


def tumbling_window_assign(
    spark: SparkSession, tables_dir: str, *, size: str = DEFAULTS.size, shift: str = DEFAULTS.shift
) -> DataFrame:
    """Every valid event's tumbling window and its local label."""
    return E.window_assignments(_messages(spark, tables_dir), size=size, shift=shift)


def daily_pv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact page views of every +08:00 day."""
    return E.daily_totals(_messages(spark, tables_dir))


def hourly_pv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact page views of every +08:00 clock hour."""
    return E.hourly_totals(_messages(spark, tables_dir))


def daily_pv_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact page views per day and visitor name."""
    return E.daily_totals_by_name(_messages(spark, tables_dir))


def window_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: events, distinct sessions, first and last event time."""
    return E.window_summary(_messages(spark, tables_dir))


def deduplicated_daily_pv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: raw totals beside totals without producer retries."""
    return E.deduplicated_totals(_messages(spark, tables_dir))


def count_by_day_key(spark: SparkSession, tables_dir: str, *, zone: str = DEFAULTS.zone) -> DataFrame:
    """Valid events per day key and fixed +08:00 day window, parsing times in ``zone``."""
    return E.day_key_counts(_messages(spark, tables_dir), zone=zone)


def event_time_watermark(spark: SparkSession, tables_dir: str, *, lag: str = DEFAULTS.lag) -> DataFrame:
    """The watermark in force at each message's arrival."""
    return E.arrival_watermarks(_messages(spark, tables_dir), lag=lag)


def late_event_drop(spark: SparkSession, tables_dir: str, *, lag: str = DEFAULTS.lag) -> DataFrame:
    """The valid events whose day window was still open on arrival."""
    return E.accepted_rows(_messages(spark, tables_dir), lag=lag)


def late_events_side_output(spark: SparkSession, tables_dir: str, *, lag: str = DEFAULTS.lag) -> DataFrame:
    """The valid events dropped as late, with the watermark that closed their window."""
    return E.late_rows(_messages(spark, tables_dir), lag=lag)


def running_pv(spark: SparkSession, tables_dir: str, *, lag: str = DEFAULTS.lag) -> DataFrame:
    """Each accepted event's running total within its day window."""
    return E.running_totals(_messages(spark, tables_dir), lag=lag)


def count_triggered_pv(
    spark: SparkSession, tables_dir: str, *, every: int = DEFAULTS.every, lag: str = DEFAULTS.lag
) -> DataFrame:
    """The running total at every ``every``-th accepted event of each day."""
    return E.count_triggered(_messages(spark, tables_dir), every=every, lag=lag)


def evicted_pane_counts(
    spark: SparkSession, tables_dir: str, *, every: int = DEFAULTS.every, lag: str = DEFAULTS.lag
) -> DataFrame:
    """Each count-triggered firing with the events added since the previous one."""
    return E.evicted_panes(_messages(spark, tables_dir), every=every, lag=lag)


def interval_triggered_pv(
    spark: SparkSession, tables_dir: str, *, interval: str = DEFAULTS.interval, lag: str = DEFAULTS.lag
) -> DataFrame:
    """Each day's running total at every non-empty event-time tick."""
    return E.interval_triggered(_messages(spark, tables_dir), interval=interval, lag=lag)


def emitted_vs_exact_pv(
    spark: SparkSession, tables_dir: str, *, every: int = DEFAULTS.every, lag: str = DEFAULTS.lag
) -> DataFrame:
    """Per day: exact total against the last count-triggered total, and what is left out."""
    return E.emitted_vs_exact(_messages(spark, tables_dir), every=every, lag=lag)


def watermark_lag_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per candidate lag and day: events accepted and events lost as late."""
    return E.lag_sweep(_messages(spark, tables_dir))


def arrival_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: count, extremes and mean of the delay from event time to the broker."""
    return E.arrival_delays(_messages(spark, tables_dir))


def approx_arrival_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: approximate 50th, 95th and 99th percentile of arrival delay."""
    return E.arrival_delay_quantiles(_messages(spark, tables_dir))


def approx_daily_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: exact page views and an estimate of distinct sessions."""
    return E.approx_sessions(_messages(spark, tables_dir))


def daily_pv_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's total as it stood at the end of every day on which events arrived for it, to tell when it is final."""
    return E.daily_revisions(_messages(spark, tables_dir))


def day_replay_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offset range of each partition to read again when one day has to be recounted."""
    return E.replay_ranges(_messages(spark, tables_dir))


def bad_record_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad records per arrival day and reason."""
    return E.bad_record_counts(_messages(spark, tables_dir))


def format_epoch_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's ``sent_ms`` header as local +08:00 time text."""
    return E.header_sent_times(_messages(spark, tables_dir))


def republish_clean_events(spark: SparkSession, tables_dir: str, *, topic: str = "pv-clean") -> DataFrame:
    """Re-encode every valid event canonically and write it, without a key, to a cleaned topic."""
    clean = E.clean_messages(_messages(spark, tables_dir))
    publish_messages(clean.select(F.lit(topic).alias("topic"), "value"), folder=run_folder(spark, "republish"))
    return clean


def format_epoch_millis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each outbox view's creation time as local +08:00 text."""
    return created_local_times(read_table(spark, tables_dir, "pv_outbox"))


def publish_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every outbox view once and publish it to its topic without a key."""
    messages = outbox_messages(read_table(spark, tables_dir, "pv_outbox"))
    publish_messages(messages, folder=run_folder(spark, "publish"))
    return messages


def combined_source_daily_pv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: valid events from the topic and from the landed files."""
    return combined_daily_totals(_messages(spark, tables_dir), read_table(spark, tables_dir, "pv_file_lines"))


def kv_store_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored totals against the last totals the streaming job would have written."""
    fired = E.emitted_vs_exact(_messages(spark, tables_dir)).where(F.col("last_emitted_pv").isNotNull())
    expected = fired.select(F.col("window_start").alias("key"), F.col("last_emitted_pv").alias("expected"))
    return reconcile(read_table(spark, tables_dir, "kv_totals"), expected)


def kv_upsert_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set every day's key in the store to its exact total; other keys stay."""
    store = KeyValueTable(spark, run_folder(spark, "kv-store"))
    store.write(read_table(spark, tables_dir, "kv_totals").select("key", "value"), version=0)
    store.upsert(
        E.daily_totals(_messages(spark, tables_dir)).select(
            F.col("window_start").alias("key"), F.col("pv").cast("string").alias("value")
        ),
        version=1,
    )
    return store.read()


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer group and partition: committed offset, log end, lag and status."""
    return lag_report(read_table(spark, tables_dir, "group_offsets"), _messages(spark, tables_dir))


def resume_group_offsets(spark: SparkSession, tables_dir: str, *, group: str = "pv-daily") -> DataFrame:
    """Read each partition from the group's usable last commit and commit the new position."""
    messages = _messages(spark, tables_dir)
    positions = resume_positions(read_table(spark, tables_dir, "group_offsets"), messages, group)
    folder = run_folder(spark, "resume")
    read = resumed_messages(messages, positions)
    read.write.mode("error").parquet(f"{folder}/read")
    landed = spark.read.parquet(f"{folder}/read")
    progress_commits(landed, group).write.mode("append").parquet(f"{folder}/commits")
    return landed


def validate_sink_options(spark: SparkSession, tables_dir: str, *, connector: str = "append-table") -> DataFrame:
    """Each declared sink checked against the append-only sink's option rules."""
    return check_sinks(read_table(spark, tables_dir, "sink_options"), connector)


def daily_pv_forecast(spark: SparkSession, tables_dir: str, *, horizon: int = 7) -> DataFrame:
    """Forecast the coming days' page views from the daily totals."""
    valid = assign_window(valid_events(decode(_messages(spark, tables_dir))))
    daily = valid.groupBy("wstart_us").agg(F.count(F.lit(1)).alias("pv"))
    return forecast_daily(daily, horizon=horizon)


def late_pv_by_arrival_hour(spark: SparkSession, tables_dir: str, *, lag: str = DEFAULTS.lag) -> DataFrame:
    """Per +08:00 arrival hour: valid events accepted and dropped as late."""
    return E.late_by_arrival_hour(_messages(spark, tables_dir), lag=lag)


def producer_arrival_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producer header: valid events, early arrivals, mean and largest arrival delay."""
    return E.producer_delays(_messages(spark, tables_dir))


def consumer_backlog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every commit of every consumer group: records left to read and how old the next one was."""
    return backlog_history(read_table(spark, tables_dir, "group_offsets"), _messages(spark, tables_dir))


def duplicate_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that repeat an earlier file's lines, with the page views they would count twice."""
    return duplicate_files(read_table(spark, tables_dir, "pv_file_lines"))


def hourly_pv_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours with unusually few or many page views for their hour of the week, silent ones included."""
    valid = assign_window(valid_events(decode(_messages(spark, tables_dir))), HOUR)
    return hourly_anomalies(valid.groupBy("wstart_us").agg(F.count(F.lit(1)).alias("pv")))
