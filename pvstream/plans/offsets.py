"""Consumer-group positions on the topic: lag and where a restart resumes."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvstream.functions.timefmt import floor_millis
from pvstream.operators.asof import latest_up_to


def partition_bounds(messages: DataFrame) -> DataFrame:
    """Per partition: the earliest retained offset and the log end (largest offset + 1)."""
    return messages.groupBy("partition").agg(
        F.min("offset").alias("earliest"), (F.max("offset") + 1).alias("end_offset")
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """Each (group, partition)'s latest commit: largest ``committed_at``, then largest offset."""
    latest = F.max(F.struct("committed_at", "committed_offset"))
    return commits.groupBy("group_id", "partition").agg(latest["committed_offset"].alias("committed_offset"))


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Per group and partition: committed offset, log end, records left to read, and status.

    Every group is paired with every partition of the topic.  A commit outside
    ``[earliest, end_offset]`` is unusable, so reading restarts at the earliest offset.
    """
    bounds = partition_bounds(messages)
    # Every group for every partition: the bounds are one small value, as a topic has few partitions.
    parts = bounds.select(F.collect_list(F.struct(*bounds.columns)).alias("_parts"))
    pairs = commits.select("group_id").distinct().withColumn("_part", F.explode(parts.scalar())).select("group_id", "_part.*")
    joined = pairs.join(latest_commits(commits), on=["group_id", "partition"], how="left")
    committed = F.col("committed_offset")
    status = (
        F.when(committed.isNull(), F.lit("no_commit"))
        .when((committed < F.col("earliest")) | (committed > F.col("end_offset")), F.lit("out_of_range"))
        .otherwise(F.lit("ok"))
    )
    lag = F.when(status == "ok", F.col("end_offset") - committed).otherwise(F.col("end_offset") - F.col("earliest"))
    return joined.select("group_id", "partition", "committed_offset", "end_offset", lag.alias("lag"), status.alias("status"))


def backlog_history(commits: DataFrame, messages: DataFrame, *, blocks: int | None = None) -> DataFrame:
    """For every distinct commit, how many records and milliseconds its group was behind.

    ``log_end`` follows the last record that had arrived by ``committed_at`` (null before the first).
    Records are counted from the committed offset, or from the earliest one retained,
    since expired records can't be.  ``behind_ms`` is the age of the next record to read, 0 if
    that had not arrived yet.
    """
    place = ["topic", "partition"]
    distinct = commits.select("group_id", *place, "committed_at", "committed_offset").distinct()
    arrived = latest_up_to(
        distinct.withColumn("at", F.col("committed_at")),
        messages.select(*place, F.col("timestamp").alias("at"), (F.col("offset") + 1).alias("log_end")),
        place, "at", "log_end", blocks=blocks,
    )
    earliest = messages.groupBy(*place).agg(F.min("offset").alias("_earliest"))
    started = arrived.join(F.broadcast(earliest), place, "left").withColumn("_start", F.greatest("committed_offset", "_earliest"))
    # With offsets negated, the next record is the latest one up to the start.
    following = latest_up_to(
        started.withColumn("at", -F.col("_start")),
        messages.select(*place, (-F.col("offset")).alias("at"), F.struct((-F.col("offset")).alias("o"), (-F.unix_micros("timestamp")).alias("t")).alias("_next")),
        place, "at", "_next", blocks=blocks,
    )
    waited = F.unix_micros("committed_at") + F.col("_next.t")
    return following.select(
        "group_id",
        *place,
        "committed_at",
        "committed_offset",
        "log_end",
        F.greatest(F.coalesce(F.col("log_end") - F.col("_start"), F.lit(0)), F.lit(0)).alias("backlog"),
        F.greatest(F.coalesce(floor_millis(waited), F.lit(0)), F.lit(0)).alias("behind_ms"),
    )


def resume_positions(commits: DataFrame, messages: DataFrame, group: str) -> DataFrame:
    """Per partition: where ``group`` resumes; its last commit if usable, else the earliest offset."""
    bounds = partition_bounds(messages)
    mine = latest_commits(commits.where(F.col("group_id") == group)).drop("group_id")
    joined = bounds.join(mine, on="partition", how="left")
    committed = F.col("committed_offset")
    usable = committed.between(F.col("earliest"), F.col("end_offset"))
    start = F.when(usable, committed).otherwise(F.col("earliest"))
    return joined.select("partition", start.alias("start_offset"), "end_offset")


def kafka_starting_offsets(positions: DataFrame, topic: str = "pv") -> str:
    """Resume positions as the Kafka source's ``startingOffsets`` JSON.

    One entry per topic partition (metadata, a handful of rows), so it is
    collected to the driver to configure ``read_topic_stream``.
    """
    rows = positions.select("partition", "start_offset").collect()
    return json.dumps({topic: {str(r["partition"]): int(r["start_offset"]) for r in sorted(rows)}})


def resumed_messages(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """The records at or after each partition's resume position."""
    joined = messages.join(positions.select("partition", "start_offset"), on="partition", how="inner")
    return joined.where(F.col("offset") >= F.col("start_offset")).select("partition", "offset", "timestamp", "value")


def progress_commits(read: DataFrame, group: str, topic: str = "pv") -> DataFrame:
    """Commit rows recording how far ``group`` has read: the next offset per partition."""
    return read.groupBy("partition").agg((F.max("offset") + 1).alias("committed_offset")).select(
        F.lit(group).alias("group_id"),
        F.lit(topic).alias("topic"),
        "partition",
        "committed_offset",
        F.current_timestamp().alias("committed_at"),
        F.lit(None).cast("string").alias("metadata"),
    )


# Reference SQL (DuckDB) for the consumer-group reports.
_BOUNDS_AND_COMMITS = """
WITH b AS (SELECT "partition", min("offset") AS earliest, max("offset") + 1 AS end_offset
           FROM pv_messages GROUP BY 1),
c AS (SELECT group_id, "partition", committed_offset FROM (
        SELECT *, row_number() OVER (PARTITION BY group_id, "partition"
                                     ORDER BY committed_at DESC, committed_offset DESC) AS rn
        FROM group_offsets) WHERE rn = 1)
"""

CONSUMER_LAG_SQL = _BOUNDS_AND_COMMITS + """
SELECT g.group_id, b."partition", c.committed_offset, b.end_offset,
  CASE WHEN c.committed_offset BETWEEN b.earliest AND b.end_offset THEN b.end_offset - c.committed_offset
       ELSE b.end_offset - b.earliest END AS lag,
  CASE WHEN c.committed_offset IS NULL THEN 'no_commit'
       WHEN c.committed_offset < b.earliest OR c.committed_offset > b.end_offset THEN 'out_of_range'
       ELSE 'ok' END AS status
FROM (SELECT DISTINCT group_id FROM group_offsets) g CROSS JOIN b
LEFT JOIN c ON c.group_id = g.group_id AND c."partition" = b."partition"
"""

RESUMED_MESSAGES_SQL = _BOUNDS_AND_COMMITS + """,
s AS (SELECT b."partition", CASE WHEN c.committed_offset BETWEEN b.earliest AND b.end_offset
                                 THEN c.committed_offset ELSE b.earliest END AS start_offset
      FROM b LEFT JOIN c ON c."partition" = b."partition" AND c.group_id = 'pv-daily')
SELECT m."partition", m."offset", m."timestamp", m.value
FROM pv_messages m JOIN s ON m."partition" = s."partition" WHERE m."offset" >= s.start_offset
"""

BACKLOG_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", committed_at, committed_offset FROM group_offsets),
b AS (SELECT topic, "partition", min("offset") AS earliest FROM pv_messages GROUP BY ALL),
e AS (SELECT c.*, greatest(c.committed_offset, b.earliest) AS start,
        (SELECT max(m."offset") + 1 FROM pv_messages m
         WHERE m.topic = c.topic AND m."partition" = c."partition" AND m."timestamp" <= c.committed_at) AS log_end
      FROM c LEFT JOIN b USING (topic, "partition")),
n AS (SELECT e.*, (SELECT min(m."offset") FROM pv_messages m
         WHERE m.topic = e.topic AND m."partition" = e."partition" AND m."offset" >= e.start) AS next_offset FROM e)
SELECT DISTINCT n.group_id, n.topic, n."partition", n.committed_at, n.committed_offset, n.log_end,
  greatest(coalesce(n.log_end - n.start, 0), 0) AS backlog,
  greatest(coalesce((epoch_us(n.committed_at) - epoch_us(m."timestamp")) // 1000, 0), 0) AS behind_ms
FROM n LEFT JOIN pv_messages m ON m.topic = n.topic AND m."partition" = n."partition" AND m."offset" = n.next_offset
"""
