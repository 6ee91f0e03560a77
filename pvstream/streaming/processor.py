"""Exact, batch-independent streaming of daily totals with ``foreachBatch``.

Spark's built-in watermark moves only between micro-batches, so inside one
micro-batch every row would see the same watermark, and the result would
depend on where batches are cut.  These jobs keep the exact per-message
definition instead: a message is late when a valid message that arrived
before it, in this batch or an earlier one, has pushed the watermark past its
window's end minus 1 ms.  Each micro-batch is handed to the batch operators
(lateness by aggregation, firings from counts), and what must outlive the
batch is kept as small state tables:

* ``mark``: the largest valid event time seen so far (one row);
* ``counts``: accepted events per open window;
* ``ticks``: accepted events per open window and event-time tick (interval mode).

The decoded events of the current micro-batch wait in files rather than in memory:
each step reads only the columns it needs, and Spark splits the files between
tasks, however large those of the source are.

State holds counters, never events, and a window's rows are removed once the
watermark closes it.  Distinct counts also need the texts already met; those stay
in Spark's keyed state store, which ``with_first_texts`` adds to the stream.
Outputs are written per batch id and state into a few rotating slots, both with
dynamic partition overwrite, so a batch re-run after a failure replaces its own
rows: outputs are exactly-once and state stays bounded.  Batches must arrive
in arrival order, as a topic replay or a time-ordered file landing provides.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import TextIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvstream.config import DEFAULTS, MICROS_PER_MILLI, TOPIC_KEY, TOPIC_ORDER, duration_micros
from pvstream.functions.timefmt import local_text
from pvstream.operators.decode import apply_bad_record_policy, decode_events, valid_events
from pvstream.operators.emission import firings_from_counts
from pvstream.operators.lateness import flag_after_close, watermark_pushes, window_close_arrivals
from pvstream.operators.windows import DAY, Tumbling, assign_window, window_label
from pvstream.sinks.console import print_lines, tuple_lines
from pvstream.sinks.keyed import KeyedTable
from pvstream.sinks.kv import KeyValueTable, set_with_client
from pvstream.sinks.options import AppendTableSink
from pvstream.sources.topic import TOPIC_SCHEMA
from pvstream.streaming.aggregates import Distinct, Mergeable

# State versions kept: the current batch's, the one before it, and one spare.
STATE_SLOTS = 3

_STATE_SCHEMAS = {
    "mark": T.StructType([T.StructField("max_ms", T.LongType())]),
    "counts": T.StructType([T.StructField("wstart_us", T.LongType()), T.StructField("n", T.LongType())]),
    "ticks": T.StructType(
        [
            T.StructField("wstart_us", T.LongType()),
            T.StructField("tick_us", T.LongType()),
            T.StructField("pane_pv", T.LongType()),
        ]
    ),
}

# A text met for the first time in its window, as a column beside the messages of a micro-batch.
_FIRST = "_first_text"
_FIRST_TYPE = "struct<name: string, wstart_us: bigint, item: string>"


def with_first_texts(
    source: DataFrame, distinct: Mapping[str, Distinct], *, window: Tumbling = DAY, lag: str = DEFAULTS.lag, zone: str = DEFAULTS.zone
) -> DataFrame:
    """The messages of ``source`` and, as rows of their own, each window's texts when they are first met.

    Spark's state store remembers the texts of valid events, late ones included: if the
    first event with a text is late, then its window has closed for all later ones too.
    A window's texts are forgotten after it has closed.
    """
    end = F.timestamp_micros(window.end_of(F.col("wstart_us")))
    items = F.array(*[F.struct(F.lit(name).alias("name"), d.item.cast("string").alias("item")) for name, d in distinct.items()])
    met = (
        assign_window(valid_events(decode_events(source, zone=zone)), window)
        .select(end.alias("_end"), "wstart_us", F.explode(items).alias("_text"))
        .select("_end", "wstart_us", "_text.*")
        .where("item IS NOT NULL")
        .withWatermark("_end", f"{(window.size_us + duration_micros(lag)) // MICROS_PER_MILLI} milliseconds")
        .dropDuplicates(["_end", "name", "item"])
    )
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in source.schema]
    return source.withColumn(_FIRST, F.lit(None).cast(_FIRST_TYPE)).unionAll(
        met.select(*empty, F.struct("name", "wstart_us", "item").cast(_FIRST_TYPE).alias(_FIRST))
    )


@dataclass
class StreamOutputs:
    """Which results a streaming job keeps, besides its state."""

    firings: bool = True
    quarantine: bool = False
    interval: str | None = None
    #: Columns of a keyed table with one row per window, by name.
    live: Mapping[str, Mergeable | Distinct] = field(default_factory=dict)
    #: Print results on the executors, to what this opens there; ``lambda: sys.stdout`` is their own output.
    console: Callable[[], TextIO] | None = None
    kv: KeyValueTable | None = None
    kv_client: Callable[[], object] | None = None
    table: AppendTableSink | None = None

    @property
    def distinct(self) -> dict[str, Distinct]:
        """The live columns that count distinct texts."""
        return {name: a for name, a in self.live.items() if isinstance(a, Distinct)}


@dataclass
class DailyTotalsProcessor:
    """The ``foreachBatch`` function of the daily running-total jobs.

    ``root`` is the job's folder under the shared checkpoint root; state and
    result tables live below it.  Result tables are partitioned by ``batch_id``.
    ``keys`` are text columns, given over decoded events, that split each window's count.
    Without a ``lag`` (None) windows never close.  ``columns`` are those of the source.
    """

    spark: SparkSession
    root: str
    outputs: StreamOutputs = field(default_factory=StreamOutputs)
    every: int = DEFAULTS.every
    lag: str | None = DEFAULTS.lag
    zone: str = DEFAULTS.zone
    window: Tumbling = DAY
    order: Sequence[str] = TOPIC_ORDER
    ident: Sequence[str] = TOPIC_KEY
    policy: str = "quarantine"
    keys: Mapping[str, Column] = field(default_factory=dict)
    columns: T.StructType = field(default_factory=lambda: TOPIC_SCHEMA)

    def __post_init__(self) -> None:
        if self.outputs.distinct and (self.keys or self.lag is None or self.policy == "epoch_zero"):
            raise ValueError("distinct texts are counted per window that closes, not by further keys or at epoch zero")
        self._events = f"{self._path('batch', uuid.uuid4().hex[:12])}/events"

    # ----- state and result tables -------------------------------------------------
    def _path(self, kind: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{kind}/{name}"

    def _decoded(self, batch: DataFrame) -> DataFrame:
        """The decoded messages of a micro-batch, from files that take the place of this run's last batch.

        They are written in one pass, so payloads are parsed once and the state store works through a batch once.
        """
        decoded = decode_events(batch, zone=self.zone)
        if _FIRST in batch.columns:
            # These rows are no messages, so no bad records either.
            decoded = decoded.withColumn("reason", F.when(F.col(_FIRST).isNull(), F.col("reason")))
        decoded = assign_window(apply_bad_record_policy(decoded, self.policy), self.window).withColumns(dict(self.keys))
        if not (self.outputs.quarantine or self.outputs.live):
            # Windows are counted without payloads.
            decoded = decoded.select(*dict.fromkeys([*self.order, *self.keys, "wstart_us", "ts"]))
        decoded.write.mode("overwrite").parquet(self._events)
        return self.spark.read.schema(decoded.schema).parquet(self._events)

    def _write(self, df: DataFrame, kind: str, name: str, batch_id: int) -> None:
        out = df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self._path(kind, name))
        )

    def _write_state(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Write state for ``batch_id`` into slot ``batch_id % STATE_SLOTS``, replacing what the slot held.

        A re-run of a batch reads the state of the batch before it, which sits
        in another slot, so three slots suffice and state stays bounded.
        """
        out = df.withColumn("batch_id", F.lit(int(batch_id)).cast("long")).withColumn(
            "slot", F.lit(int(batch_id) % STATE_SLOTS)
        )
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("slot")
            .parquet(self._path("state", name))
        )

    def _state_schema(self, name: str) -> T.StructType:
        keys = [T.StructField(key, T.StringType()) for key in self.keys] if name == "counts" else []
        return T.StructType(keys + _STATE_SCHEMAS[name].fields)

    def _read_state_slots(self, name: str) -> DataFrame | None:
        schema = self._state_schema(name)
        full = T.StructType(
            schema.fields + [T.StructField("batch_id", T.LongType()), T.StructField("slot", T.IntegerType())]
        )
        try:
            return self.spark.read.schema(full).parquet(self._path("state", name))
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def _read_all(self, kind: str, name: str, schema: T.StructType) -> DataFrame | None:
        full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
        try:
            return self.spark.read.schema(full).parquet(self._path(kind, name))
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def _previous_mark(self, batch_id: int) -> tuple[int | None, int | None]:
        """The latest batch before ``batch_id`` that wrote state, and its largest event time (ms).

        Every state table has a partition for that batch.
        """
        marks = self._read_state_slots("mark")
        if marks is None:
            return None, None
        latest = marks.where(F.col("batch_id") < batch_id).agg(F.max(F.struct("batch_id", "max_ms")).alias("m")).first()["m"]
        return (None, None) if latest is None else (latest["batch_id"], latest["max_ms"])

    def _previous_batch(self, batch_id: int) -> int | None:
        return self._previous_mark(batch_id)[0]

    def _state(self, name: str, previous: int | None) -> DataFrame:
        """The ``name`` state as batch ``previous`` left it, or an empty table."""
        schema = self._state_schema(name)
        slots = None if previous is None else self._read_state_slots(name)
        if slots is None:
            return self.spark.createDataFrame([], schema)
        mine = (F.col("slot") == previous % STATE_SLOTS) & (F.col("batch_id") == previous)
        return slots.where(mine).select(*schema.names)

    def result(self, name: str) -> DataFrame | None:
        """A result table (``firings``, ``quarantine``, ``interval``) as written so far."""
        schemas = {
            "firings": ", ".join([*(f"`{key}` STRING" for key in self.keys), "window_start STRING, pv BIGINT"]),
            "quarantine": f"{', '.join(f'{c} {t}' for c, t in self._ident_types())}, value STRING, reason STRING",
            "interval": "window_start STRING, tick STRING, pane_pv BIGINT, pv BIGINT",
        }
        schema = self.spark.createDataFrame([], schemas[name]).schema
        return self._read_all("out", name, schema)

    def _ident_types(self):
        known = {"partition": "INT", "offset": "BIGINT", "file_path": "STRING", "line_no": "BIGINT"}
        return [(c, known.get(c, "STRING")) for c in self.ident]

    # ----- one micro-batch -----------------------------------------------------------
    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, out = self.spark, self.outputs
        decoded, firsts, pushed, closes = self._decoded(batch), None, None, None
        if _FIRST in decoded.columns:
            # A file holds either messages or texts, and by the statistics of this field Parquet skips the others.
            text = F.col(f"{_FIRST}.name")
            firsts = decoded.where(text.isNotNull()).select(f"{_FIRST}.*")
            decoded = decoded.where(text.isNull()).drop(_FIRST)

        previous, prev_max_ms = self._previous_mark(batch_id)
        valid = valid_events(decoded)
        if self.lag is not None:
            pushed = watermark_pushes(valid, self.order, self.window, (self.lag,)).persist()
        batch_max = (valid if pushed is None else pushed).agg(F.max(F.unix_millis(F.col("ts")))).first()[0]
        new_max_ms = max((v for v in (prev_max_ms, batch_max) if v is not None), default=None)

        if self.lag is None:
            flagged, still_open = decoded.withColumn("late", F.lit(False)), F.lit(True)
        else:
            lag_us = duration_micros(self.lag)
            closes_at_us = F.col("wstart_us") + F.lit(self.window.size_us - MICROS_PER_MILLI)

            def closed_by(max_ms: int | None) -> Column:
                return F.lit(False) if max_ms is None else F.lit(max_ms * MICROS_PER_MILLI - lag_us) >= closes_at_us

            closes = window_close_arrivals(valid, self.order, self.window, (self.lag,), pushed=pushed).persist()
            closes.count()  # Spark then knows its size when it plans the joins.
            flagged = flag_after_close(decoded, closes, self.order, self.window)
            flagged = flagged.withColumn("late", F.col("late") | closed_by(prev_max_ms))
            still_open = ~closed_by(new_max_ms)
        accepted = valid_events(flagged).where(~F.col("late"))
        self._write_state(spark.createDataFrame([(new_max_ms,)], _STATE_SCHEMAS["mark"]), "mark", batch_id)

        if out.firings or out.console or out.kv or out.kv_client or out.table:
            self._count_batch(accepted, batch_id, previous, still_open)
        if out.live:
            self._live_batch(accepted, firsts, batch_id, previous)
        if out.quarantine:
            reason = F.when(F.col("late"), F.lit("late")).otherwise(F.col("reason")).alias("reason")
            aside = flagged.where(F.col("ts").isNull() | F.col("late"))
            self._write(aside.select(*self.ident, "value", reason), "out", "quarantine", batch_id)
        if out.interval:
            self._interval_batch(accepted, batch_id, previous, still_open)

        if closes is not None:
            closes.unpersist()
            pushed.unpersist()

    def _count_batch(self, accepted: DataFrame, batch_id: int, previous: int | None, still_open: Column) -> None:
        """Add the batch to each window's count, and send out the totals at which the count trigger fires."""
        out, keys = self.outputs, list(self.keys)
        added = accepted.groupBy(*keys, "wstart_us").agg(F.count(F.lit(1)).alias("_added"), F.lit(0).alias("_before"))
        prior = self._state("counts", previous).select(*keys, "wstart_us", F.lit(0).alias("_added"), F.col("n").alias("_before"))
        merged = added.unionByName(prior).groupBy(*keys, "wstart_us").agg(F.sum("_before").alias("_before"), F.sum("_added").alias("_added")).persist()
        fired = firings_from_counts(merged.where(F.col("_added") > 0), self.every, [*keys, "wstart_us"])
        firings = fired.select(*keys, self._label(), "pv").persist()
        if out.firings:
            self._write(firings, "out", "firings", batch_id)
        if out.table is not None:
            out.table.write_batch(firings, batch_id)
        if out.kv is not None or out.kv_client is not None:
            latest = firings.groupBy("window_start").agg(F.max("pv").alias("pv"))
            entries = latest.select(F.col("window_start").alias("key"), F.col("pv").cast("string").alias("value"))
            if out.kv is not None:
                out.kv.upsert(entries, batch_id + 1)
            if out.kv_client is not None:
                set_with_client(entries, out.kv_client)
        if out.console is not None and not out.interval:
            print_lines(tuple_lines(firings), out.console)
        firings.unpersist()
        # State comes last: Spark drops what it holds of tables that were read from a folder once that is written to.
        counts = merged.select(*keys, "wstart_us", (F.col("_before") + F.col("_added")).alias("n"))
        self._write_state(counts.where(still_open), "counts", batch_id)
        merged.unpersist()

    def _label(self) -> Column:
        return window_label(F.col("wstart_us"), self.zone).alias("window_start")

    def _live_table(self, accepted: DataFrame) -> KeyedTable:
        """The keyed table of live columns; the caller's expressions over events give its types."""
        plain = {n: a for n, a in self.outputs.live.items() if isinstance(a, Mergeable)}
        types = accepted.agg(F.lit(1), *[a.value.alias(n) for n, a in plain.items()]).schema
        fields = [T.StructField(n, types[n].dataType if n in plain else T.LongType()) for n in self.outputs.live]
        keys = [T.StructField(k, T.StringType()) for k in (*self.keys, "window_start")]
        return KeyedTable(self.spark, self._path("out", "live"), T.StructType(keys + fields), [k.name for k in keys])

    def _live_batch(self, accepted: DataFrame, firsts: DataFrame | None, batch_id: int, previous: int | None) -> None:
        """Merge what the batch adds to each window into the live table."""
        live, distinct = self.outputs.live, self.outputs.distinct
        keys = [*self.keys, "wstart_us"]
        plain = [a.value.alias(n) for n, a in live.items() if isinstance(a, Mergeable)]
        parts = accepted.groupBy(*keys).agg(*plain) if plain else None
        if distinct:
            items = F.array(*[F.struct(F.lit(n).alias("name"), d.item.cast("string").alias("item")) for n, d in distinct.items()])
            # Null texts stay in, so that every window with an accepted event has a row here.
            texts = accepted.select("wstart_us", F.explode(items).alias("_text")).select("wstart_us", "_text.*").distinct()
            is_new = F.col("item").isNotNull()
            if previous is not None:  # All texts of the first micro-batch are new, and a backlog makes it the largest.
                texts = texts.join(firsts.withColumn("_new", F.lit(True)), ["name", "wstart_us", "item"], "left")
                is_new = F.col("_new")
            new = texts.groupBy("wstart_us").agg(*[F.count_if(is_new & (F.col("name") == n)).alias(n) for n in distinct])
            parts = new if parts is None else parts.join(new, "wstart_us")
        merge = {n: (lambda before, now: before + now) if isinstance(a, Distinct) else a.merge for n, a in live.items()}
        self._live_table(accepted).upsert(parts.select(*self.keys, self._label(), *live), batch_id, merge)

    def live(self) -> DataFrame:
        """The live table: one row per window with an accepted event, as of the last micro-batch."""
        events = decode_events(self.spark.createDataFrame([], self.columns), zone=self.zone)
        return self._live_table(assign_window(events, self.window)).read()

    def _interval_batch(self, accepted: DataFrame, batch_id: int, previous: int | None, still_open) -> None:
        step = duration_micros(self.outputs.interval)
        ts_us = F.unix_micros(F.col("ts"))
        tick = ts_us - F.pmod(ts_us, F.lit(step)) + F.lit(step)
        added = accepted.groupBy("wstart_us", tick.alias("tick_us")).agg(F.count(F.lit(1)).alias("pane_pv"))
        ticks = (
            self._state("ticks", previous)
            .unionByName(added)
            .groupBy("wstart_us", "tick_us")
            .agg(F.sum("pane_pv").cast("long").alias("pane_pv"))
            .persist()
        )
        self._emit(ticks.where(~still_open), batch_id)
        self._write_state(ticks.where(still_open), "ticks", batch_id)
        ticks.unpersist()

    def _emit(self, ticks: DataFrame, batch_id: int) -> None:
        """Keep the running total at each tick, and print it when there is a console."""
        emitted = self._emit_ticks(ticks).persist()
        self._write(emitted, "out", "interval", batch_id)
        if self.outputs.console is not None:
            print_lines(tuple_lines(emitted), self.outputs.console)
        emitted.unpersist()

    def _emit_ticks(self, ticks: DataFrame) -> DataFrame:
        from pyspark.sql import Window

        upto = Window.partitionBy("wstart_us").orderBy("tick_us").rowsBetween(Window.unboundedPreceding, 0)
        return ticks.select(
            self._label(),
            local_text(F.col("tick_us"), self.zone).alias("tick"),
            "pane_pv",
            F.sum("pane_pv").over(upto).alias("pv"),
        )

    def last_batch(self) -> int | None:
        """The id of the last micro-batch that wrote state, or None before the first."""
        marks = self._read_state_slots("mark")
        return None if marks is None else marks.agg(F.max("batch_id")).first()[0]

    def flush(self) -> None:
        """Emit the ticks of windows still open once a finite replay has ended.

        The rows go to the partition of the next batch id, so if the stream is
        resumed its next batch replaces them and the windows simply continue.
        """
        last = self.last_batch()
        if self.outputs.interval and last is not None:
            self._emit(self._state("ticks", last), last + 1)
