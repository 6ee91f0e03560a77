"""Batch reports over the page-view topic.

Each report takes the topic's records as a DataFrame (the schema of
``pvstream.sources.TOPIC_SCHEMA``) and returns its result lazily.  Windows
are +08:00 calendar days unless a report says otherwise; a window's label is
its start as ``yyyy-MM-dd HH:mm:ss`` local text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvstream.config import DEFAULTS, MICROS_PER_MILLI, TOPIC_KEY, TOPIC_ORDER, duration_micros
from pvstream.functions.payload import encode_event
from pvstream.functions.timefmt import epoch_millis, floor_millis, format_epoch_text, local_text
from pvstream.operators.arrival import prefix_max_before, rank_in_arrival_order
from pvstream.operators.decode import bad_records, decode_events, valid_events
from pvstream.operators.emission import firings_from_counts, interval_ticks, panes
from pvstream.operators.lateness import flag_late, late_counts_by_lag
from pvstream.operators.windows import DAY, HOUR, Tumbling, assign_window, window_label


def _valid_in_windows(messages: DataFrame, zone: str = DEFAULTS.zone, window: Tumbling = DAY) -> DataFrame:
    return assign_window(valid_events(decode_events(messages, zone=zone)), window)


def judged_events(
    messages: DataFrame,
    *,
    lag: str = DEFAULTS.lag,
    order: Sequence[str] = TOPIC_ORDER,
    zone: str = DEFAULTS.zone,
    window: Tumbling = DAY,
) -> DataFrame:
    """Valid events with ``wstart_us`` and ``late``: whether their window had closed when they arrived."""

    def at_instants(instants: DataFrame) -> DataFrame:
        # Joined before decoding, so that only the payloads of these instants are parsed.
        return _valid_in_windows(messages.join(instants, order[0], "left_semi"), zone, window)

    return flag_late(_valid_in_windows(messages, zone, window), order, window, lag, at_instants=at_instants)


def _label(zone: str = DEFAULTS.zone) -> F.Column:
    return window_label(F.col("wstart_us"), zone).alias("window_start")


def accepted_events(
    messages: DataFrame,
    *,
    lag: str = DEFAULTS.lag,
    order: Sequence[str] = TOPIC_ORDER,
    zone: str = DEFAULTS.zone,
    window: Tumbling = DAY,
) -> DataFrame:
    """Valid events of windows still open when they arrive, with ``wstart_us``."""
    flagged = judged_events(messages, lag=lag, order=order, zone=zone, window=window)
    return flagged.where(~F.col("late")).drop("late")


def decoded_fields(messages: DataFrame) -> DataFrame:
    """Every message with its decoded payload members; no row is dropped."""
    return decode_events(messages).select(*TOPIC_KEY, "session_id", "name", "event_time")


def quarantined(messages: DataFrame) -> DataFrame:
    """One row per bad message with the first reason that applies."""
    return bad_records(decode_events(messages)).select(*TOPIC_KEY, "value", "reason")


def event_epoch_ms(messages: DataFrame) -> DataFrame:
    """Every message with ``epoch_ms``: its event time in epoch milliseconds, null unless valid."""
    decoded = decode_events(messages)
    return decoded.select(*TOPIC_KEY, "event_time", epoch_millis(F.col("ts")).cast("long").alias("epoch_ms"))


def day_sessions(messages: DataFrame) -> DataFrame:
    """The narrow record shuffled by day: day key, session id and event time of each valid event."""
    valid = valid_events(decode_events(messages))
    return valid.select(*TOPIC_KEY, F.substring("event_time", 1, 10).alias("day_key"), "session_id", "ts")


def window_assignments(
    messages: DataFrame, *, size: str = DEFAULTS.size, shift: str = DEFAULTS.shift, zone: str = DEFAULTS.zone
) -> DataFrame:
    """Each valid event's tumbling window as instants and as a local label."""
    window = Tumbling(size, shift)
    valid = _valid_in_windows(messages, window=window)
    start = F.col("wstart_us")
    return valid.select(
        *TOPIC_KEY,
        F.timestamp_micros(start).alias("window_start"),
        F.timestamp_micros(window.end_of(start)).alias("window_end"),
        window_label(start, zone).alias("window_label"),
    )


def window_totals(messages: DataFrame, window: Tumbling = DAY, *, zone: str = DEFAULTS.zone) -> DataFrame:
    """Exact count of valid events per window, late or not (map-side combined)."""
    valid = _valid_in_windows(messages, zone, window)
    return valid.groupBy("wstart_us").agg(F.count(F.lit(1)).alias("pv")).select(_label(zone), "pv")


def daily_totals(messages: DataFrame) -> DataFrame:
    """Exact page views per +08:00 day over all valid events."""
    return window_totals(messages, DAY)


def hourly_totals(messages: DataFrame) -> DataFrame:
    """Exact page views per +08:00 clock hour over all valid events."""
    return window_totals(messages, HOUR)


def daily_totals_by_name(messages: DataFrame) -> DataFrame:
    """Exact page views per day and visitor name, names compared exactly; null names form one group."""
    valid = _valid_in_windows(messages)
    return valid.groupBy("wstart_us", "name").agg(F.count(F.lit(1)).alias("pv")).select(_label(), "name", "pv")


def window_summary(messages: DataFrame) -> DataFrame:
    """Per day: events, distinct non-null sessions, and the first and last event time."""
    valid = _valid_in_windows(messages)
    return valid.groupBy("wstart_us").agg(
        F.count(F.lit(1)).alias("pv"),
        F.count_distinct("session_id").alias("sessions"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ).select(_label(), "pv", "sessions", "first_ts", "last_ts")


def deduplicated_totals(messages: DataFrame) -> DataFrame:
    """Per day: all valid events, distinct payload texts, and the difference (producer retries)."""
    valid = _valid_in_windows(messages)
    agg = valid.groupBy("wstart_us").agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("value").alias("distinct_pv")
    )
    return agg.select(_label(), "pv", "distinct_pv", (F.col("pv") - F.col("distinct_pv")).alias("retries"))


def day_key_counts(messages: DataFrame, *, zone: str = DEFAULTS.zone) -> DataFrame:
    """Valid events per day key and day window when times are parsed in ``zone``.

    Windows keep their fixed boundaries at 16:00 UTC (+08:00 midnight), so with
    another parse zone one window can hold two day keys under one label.
    """
    valid = assign_window(valid_events(decode_events(messages, zone=zone)), DAY)
    counted = valid.groupBy(F.substring("event_time", 1, 10).alias("day_key"), "wstart_us").agg(
        F.count(F.lit(1)).alias("pv")
    )
    return counted.select("day_key", window_label(F.col("wstart_us"), zone).alias("window_start"), "pv")


def arrival_watermarks(
    messages: DataFrame, *, lag: str = DEFAULTS.lag, blocks: int | None = None, zone: str = DEFAULTS.zone
) -> DataFrame:
    """Every message with the watermark in force when it arrived.

    The watermark is the largest event time among valid messages that arrived
    strictly before, minus ``lag``; null before the first valid message.
    """
    decoded = decode_events(messages, zone=zone)
    rows = decoded.select(*TOPIC_ORDER, F.unix_millis(F.col("ts")).alias("_vms"))
    scanned = prefix_max_before(rows, TOPIC_ORDER, "_vms", blocks=blocks, out="_wm")
    wm_us = F.col("_wm").cast("long") * MICROS_PER_MILLI - F.lit(duration_micros(lag))
    return scanned.select(*TOPIC_KEY, F.timestamp_micros(wm_us).alias("watermark"))


def accepted_rows(messages: DataFrame, *, lag: str = DEFAULTS.lag) -> DataFrame:
    """Valid events whose day window is still open when they arrive."""
    return accepted_events(messages, lag=lag).select(*TOPIC_KEY, _label(), "ts")


def late_rows(messages: DataFrame, *, lag: str = DEFAULTS.lag, blocks: int | None = None) -> DataFrame:
    """Valid events dropped as late, with the watermark that had closed their window."""
    decoded = assign_window(decode_events(messages), DAY)
    rows = decoded.select(
        *TOPIC_ORDER, "ts", "wstart_us", F.unix_millis(F.col("ts")).alias("_vms"), F.col("reason")
    )
    scanned = prefix_max_before(rows, TOPIC_ORDER, "_vms", blocks=blocks, out="_wm")
    wm_us = F.col("_wm").cast("long") * MICROS_PER_MILLI - F.lit(duration_micros(lag))
    closes_at = DAY.end_of(F.col("wstart_us")) - F.lit(MICROS_PER_MILLI)
    late = scanned.where(F.col("reason").isNull() & F.col("_wm").isNotNull() & (wm_us >= closes_at))
    return late.select(
        *TOPIC_KEY,
        _label(),
        "ts",
        F.timestamp_micros(wm_us).alias("watermark"),
        F.col("timestamp").alias("arrival"),
    )


def running_totals(messages: DataFrame, *, lag: str = DEFAULTS.lag, blocks: int | None = None) -> DataFrame:
    """For each accepted event, its window's accepted count up to and including it."""
    accepted = accepted_events(messages, lag=lag).select(*TOPIC_ORDER, "wstart_us")
    ranked = rank_in_arrival_order(accepted, TOPIC_ORDER, "wstart_us", blocks=blocks)
    return ranked.select(*TOPIC_KEY, _label(), "pv")


def accepted_window_counts(messages: DataFrame, *, lag: str = DEFAULTS.lag) -> DataFrame:
    """Accepted events per day window: ``(wstart_us, n)``."""
    return accepted_events(messages, lag=lag).groupBy("wstart_us").agg(F.count(F.lit(1)).alias("n"))


def count_triggered(messages: DataFrame, *, every: int = DEFAULTS.every, lag: str = DEFAULTS.lag) -> DataFrame:
    """The running total at every ``every``-th accepted event of each day window."""
    counts = accepted_window_counts(messages, lag=lag).select("wstart_us", F.lit(0).alias("_before"), F.col("n").alias("_added"))
    fired = firings_from_counts(counts, every, ["wstart_us"])
    return fired.select(_label(), "pv")


def evicted_panes(
    messages: DataFrame, *, every: int = DEFAULTS.every, lag: str = DEFAULTS.lag, blocks: int | None = None
) -> DataFrame:
    """Each count-triggered firing with its pane: the events added since the previous firing."""
    accepted = accepted_events(messages, lag=lag).select(*TOPIC_ORDER, "wstart_us")
    ranked = rank_in_arrival_order(accepted, TOPIC_ORDER, "wstart_us", blocks=blocks)
    grouped = panes(ranked, every, "wstart_us", TOPIC_KEY, TOPIC_ORDER)
    return grouped.select(
        _label(),
        "pv",
        "pane_pv",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        F.col("_last.partition").alias("last_partition"),
        F.col("_last.offset").alias("last_offset"),
    )


def interval_triggered(
    messages: DataFrame, *, interval: str = DEFAULTS.interval, lag: str = DEFAULTS.lag, zone: str = DEFAULTS.zone
) -> DataFrame:
    """Each window's running total at every non-empty event-time tick."""
    ticks = interval_ticks(accepted_events(messages, lag=lag), interval, "wstart_us")
    return ticks.select(_label(zone), local_text(F.col("tick_us"), zone).alias("tick"), "pane_pv", "pv")


def emitted_vs_exact(messages: DataFrame, *, every: int = DEFAULTS.every, lag: str = DEFAULTS.lag) -> DataFrame:
    """Per day: exact, accepted and late counts, the last count-triggered total and what it leaves out."""
    flagged = judged_events(messages, lag=lag)
    per_window = flagged.groupBy("wstart_us").agg(
        F.count(F.lit(1)).alias("exact_pv"),
        F.count_if(~F.col("late")).alias("accepted_pv"),
        F.count_if(F.col("late")).alias("late_pv"),
    )
    accepted = F.col("accepted_pv")
    last = F.when(accepted >= every, accepted - F.pmod(accepted, F.lit(every)))
    return per_window.select(
        "wstart_us",
        "exact_pv",
        "accepted_pv",
        "late_pv",
        last.alias("last_emitted_pv"),
        (F.col("exact_pv") - F.coalesce(last, F.lit(0))).alias("unreported"),
    ).select(_label(), "exact_pv", "accepted_pv", "late_pv", "last_emitted_pv", "unreported")


# Watermark lags compared by the lag sweep, in seconds.
SWEEP_LAGS_SECONDS = (0, 30, 600, 3600, 86400)


def lag_sweep(messages: DataFrame, lags_seconds: Sequence[int] = SWEEP_LAGS_SECONDS) -> DataFrame:
    """Per lag and day, how many valid events would be accepted and how many lost as late."""
    counts = late_counts_by_lag(
        _valid_in_windows(messages),
        TOPIC_ORDER,
        lags_seconds,
        at_instants=lambda instants: _valid_in_windows(messages.join(instants, TOPIC_ORDER[0], "left_semi")),
    )
    return counts.select(F.col("lag_seconds").cast("long"), _label(), "accepted_pv", "late_pv")


def _delays(messages: DataFrame) -> DataFrame:
    valid = _valid_in_windows(messages)
    delay = floor_millis(F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("ts")))
    return valid.select("wstart_us", delay.alias("delay_ms"))


def arrival_delays(messages: DataFrame) -> DataFrame:
    """Per day: how long valid events took from their event time to the broker."""
    delay = F.col("delay_ms")
    stats = _delays(messages).groupBy("wstart_us").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(delay).alias("min_delay_ms"),
        F.max(delay).alias("max_delay_ms"),
        F.avg(delay).alias("avg_delay_ms"),
        F.count_if(delay < 0).alias("early"),
        F.count_if(delay >= 86_400_000).alias("over_1_day"),
    )
    return stats.select(_label(), "n", "min_delay_ms", "max_delay_ms", "avg_delay_ms", "early", "over_1_day")


# Rank accuracy of the delay quantiles: 1 / 10,000 of a window's events.
QUANTILE_ACCURACY = 10_000


def arrival_delay_quantiles(messages: DataFrame) -> DataFrame:
    """Per day: approximate median, 95th and 99th percentile of arrival delay.

    The quantile sketch keeps a bounded summary per window and returns values
    that occur in the data, with rank error at most ``n / QUANTILE_ACCURACY``.
    """
    q = F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    stats = _delays(messages).groupBy("wstart_us").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return stats.select(
        _label(),
        "n",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p95"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


# Relative standard deviation of the distinct-session sketch (HyperLogLog++).
SESSION_SKETCH_RSD = 0.01


def approx_sessions(messages: DataFrame) -> DataFrame:
    """Per day: exact page views and an estimate of distinct sessions in fixed memory per day."""
    valid = _valid_in_windows(messages)
    agg = valid.groupBy("wstart_us").agg(
        F.count(F.lit(1)).alias("pv"),
        F.approx_count_distinct("session_id", SESSION_SKETCH_RSD).cast("double").alias("sessions_est"),
    )
    return agg.select(_label(), "pv", "sessions_est")


def bad_record_counts(messages: DataFrame, *, zone: str = DEFAULTS.zone) -> DataFrame:
    """Bad records per arrival day (broker time in ``zone``) and reason."""
    bad = bad_records(decode_events(messages, zone=zone))
    day = local_text(F.unix_micros(F.col("timestamp")), zone, "yyyy-MM-dd")
    return bad.groupBy(day.alias("arrival_day"), "reason").agg(F.count(F.lit(1)).alias("n"))


def daily_revisions(messages: DataFrame, *, zone: str = DEFAULTS.zone) -> DataFrame:
    """How each day's total grew: the valid events added on every arrival day, and the total when that day ended.

    The running total is taken over one row per window and arrival day.
    """
    valid = _valid_in_windows(messages, zone)
    day = local_text(F.unix_micros(F.col("timestamp")), zone, "yyyy-MM-dd")
    added = valid.groupBy("wstart_us", day.alias("arrival_day")).agg(F.count(F.lit(1)).alias("added"))
    so_far = Window.partitionBy("wstart_us").orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, 0)
    return added.select(_label(zone), "arrival_day", "added", F.sum("added").over(so_far).alias("pv"))


def replay_ranges(messages: DataFrame) -> DataFrame:
    """Per day, topic and partition, the offsets between which all valid events of the day lie, and their number."""
    ranges = _valid_in_windows(messages).groupBy("wstart_us", "topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("pv")
    )
    return ranges.select(_label(), "topic", "partition", "first_offset", "last_offset", "pv")


def clean_messages(messages: DataFrame) -> DataFrame:
    """Every valid event re-encoded as canonical producer JSON, keyed by its source position."""
    valid = valid_events(decode_events(messages))
    value = encode_event(F.col("session_id"), F.col("name"), F.col("event_time"))
    return valid.select(*TOPIC_KEY, value.alias("value"))


def header_sent_times(messages: DataFrame, *, zone: str = DEFAULTS.zone) -> DataFrame:
    """Messages with a ``sent_ms`` header: the header text and its time as local text."""
    sent = F.try_element_at(F.filter("headers", lambda h: h["key"] == F.lit("sent_ms")), F.lit(1))
    with_sent = messages.select(*TOPIC_KEY, sent.alias("_h")).where(F.col("_h").isNotNull())
    text = F.col("_h.value")
    return with_sent.select(*TOPIC_KEY, text.alias("sent_ms"), format_epoch_text(text, zone).alias("sent_local"))


def late_by_arrival_hour(messages: DataFrame, *, lag: str = DEFAULTS.lag, zone: str = DEFAULTS.zone) -> DataFrame:
    """Per +08:00 arrival hour: valid events accepted and dropped as late, to see when stragglers come."""
    flagged = judged_events(messages, lag=lag, zone=zone)
    hour = local_text(F.unix_micros(F.col("timestamp")), zone, "yyyy-MM-dd HH:00:00")
    return flagged.groupBy(hour.alias("arrival_hour")).agg(
        F.count_if(~F.col("late")).alias("accepted_pv"), F.count_if(F.col("late")).alias("late_pv")
    )


def producer_delays(messages: DataFrame) -> DataFrame:
    """Per producer (the first ``producer`` header, null when absent): count and arrival delay of valid events."""
    producer = F.try_element_at(F.filter("headers", lambda h: h["key"] == F.lit("producer")), F.lit(1))["value"]
    valid = _valid_in_windows(messages.withColumn("_producer", producer))
    delay = floor_millis(F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("ts")))
    return valid.groupBy(F.col("_producer").alias("producer")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(delay < 0).alias("early"),
        F.avg(delay).alias("avg_delay_ms"),
        F.max(delay).alias("max_delay_ms"),
    )
