"""Reference SQL for the topic reports, written for DuckDB over the same tables.

Each constant states what one report returns, straight from its definition:
the exact watermark as a running maximum over arrival order, ranks as
``row_number``.  Single-node SQL like this is the yardstick the Spark plans
are tested against; it is not how the reports run.  Tables are views named
``pv_messages``, ``pv_file_lines``, ``pv_outbox``, ``group_offsets``,
``kv_totals`` and ``sink_options``; the session zone is UTC.
"""

# Decoded and classified messages: the payload fields, the reason a record is bad,
# the local wall time, the instant (UTC) and the +08:00 day label.
_CLASSIFY = """
  SELECT *,
    CASE WHEN NOT is_obj THEN 'malformed_json'
         WHEN event_time IS NULL THEN 'missing_event_time'
         WHEN length(event_time) < 10 THEN 'short_event_time'
         WHEN local_ts IS NULL THEN 'unparseable_event_time' END AS reason
  FROM (
    SELECT *, CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
                   THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S.%g') END AS local_ts
    FROM (
      SELECT *,
        CASE WHEN is_obj THEN json_extract_string(value, '$.session_id') END AS session_id,
        CASE WHEN is_obj THEN json_extract_string(value, '$.name') END AS name,
        CASE WHEN is_obj THEN json_extract_string(value, '$.event_time') END AS event_time
      FROM (
        SELECT *, coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_obj
        FROM {source}
      )
    )
  )
"""

_MESSAGES = (
    "WITH classified AS (" + _CLASSIFY.replace("{source}", "pv_messages") + "),\n"
    "valid AS (SELECT *, (local_ts - INTERVAL 8 HOUR) AT TIME ZONE 'UTC' AS ts,\n"
    "  strftime(local_ts, '%Y-%m-%d') || ' 00:00:00' AS window_start,\n"
    "  date_trunc('day', local_ts) AS wday FROM classified WHERE reason IS NULL)\n"
)

# The watermark at each arrival and the lateness lateness of valid messages (lag 0).
_ARRIVALS = _MESSAGES + """,
marked AS (
  SELECT j.*, max(CASE WHEN reason IS NULL THEN local_ts END) OVER (
           ORDER BY "timestamp", "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm_local
  FROM classified j),
lateness AS (
  SELECT m.*, (m.local_ts - INTERVAL 8 HOUR) AT TIME ZONE 'UTC' AS ts,
    strftime(m.local_ts, '%Y-%m-%d') || ' 00:00:00' AS window_start,
    coalesce(m.wm_local >= date_trunc('day', m.local_ts) + INTERVAL 1 DAY - INTERVAL 1 MILLISECOND, false) AS late
  FROM marked m WHERE reason IS NULL),
accepted AS (SELECT * FROM lateness WHERE NOT late),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY "timestamp", "partition", "offset") AS pv
  FROM accepted)
"""

DECODED_FIELDS_SQL = (
    "WITH classified AS (" + _CLASSIFY.replace("{source}", "pv_messages") + ")\n"
    'SELECT "partition", "offset", session_id, name, event_time FROM classified'
)

QUARANTINED_SQL = (
    "WITH classified AS (" + _CLASSIFY.replace("{source}", "pv_messages") + ")\n"
    'SELECT "partition", "offset", value, reason FROM classified WHERE reason IS NOT NULL'
)

EVENT_EPOCH_MS_SQL = (
    "WITH classified AS (" + _CLASSIFY.replace("{source}", "pv_messages") + ")\n"
    'SELECT "partition", "offset", event_time,\n'
    "  CASE WHEN reason IS NULL THEN epoch_ms(local_ts - INTERVAL 8 HOUR) END AS epoch_ms FROM classified"
)

DAY_SESSIONS_SQL = _MESSAGES + (
    'SELECT "partition", "offset", substr(event_time, 1, 10) AS day_key, session_id, ts FROM valid'
)

WINDOW_ASSIGNMENTS_SQL = _MESSAGES + (
    'SELECT "partition", "offset", (wday - INTERVAL 8 HOUR) AT TIME ZONE \'UTC\' AS window_start,\n'
    "  (wday + INTERVAL 16 HOUR) AT TIME ZONE 'UTC' AS window_end, window_start AS window_label FROM valid"
)

DAILY_TOTALS_SQL = _MESSAGES + "SELECT window_start, count(*) AS pv FROM valid GROUP BY 1"

HOURLY_TOTALS_SQL = _MESSAGES + (
    "SELECT strftime(local_ts, '%Y-%m-%d %H') || ':00:00' AS window_start, count(*) AS pv FROM valid GROUP BY 1"
)

DAILY_TOTALS_BY_NAME_SQL = _MESSAGES + "SELECT window_start, name, count(*) AS pv FROM valid GROUP BY 1, 2"

WINDOW_SUMMARY_SQL = _MESSAGES + (
    "SELECT window_start, count(*) AS pv, count(DISTINCT session_id) AS sessions,\n"
    "  min(ts) AS first_ts, max(ts) AS last_ts FROM valid GROUP BY 1"
)

DEDUPLICATED_TOTALS_SQL = _MESSAGES + (
    "SELECT window_start, count(*) AS pv, count(DISTINCT value) AS distinct_pv,\n"
    "  count(*) - count(DISTINCT value) AS retries FROM valid GROUP BY 1"
)

DAY_KEY_COUNTS_SQL = _MESSAGES + (
    "SELECT substr(event_time, 1, 10) AS day_key, window_start, count(*) AS pv FROM valid GROUP BY 1, 2"
)

ARRIVAL_WATERMARKS_SQL = _ARRIVALS + (
    'SELECT "partition", "offset", (wm_local - INTERVAL 8 HOUR) AT TIME ZONE \'UTC\' AS watermark FROM marked'
)

ACCEPTED_ROWS_SQL = _ARRIVALS + 'SELECT "partition", "offset", window_start, ts FROM accepted'

LATE_ROWS_SQL = _ARRIVALS + (
    'SELECT "partition", "offset", window_start, ts,\n'
    "  (wm_local - INTERVAL 8 HOUR) AT TIME ZONE 'UTC' AS watermark, \"timestamp\" AS arrival\n"
    "FROM lateness WHERE late"
)

RUNNING_TOTALS_SQL = _ARRIVALS + 'SELECT "partition", "offset", window_start, pv FROM ranked'

COUNT_TRIGGERED_SQL = _ARRIVALS + "SELECT window_start, pv FROM ranked WHERE pv % 2 = 0"

EVICTED_PANES_SQL = _ARRIVALS + """
SELECT window_start, max(pv) AS pv, count(*) AS pane_pv,
  arg_min("partition", pv) AS first_partition, arg_min("offset", pv) AS first_offset,
  arg_max("partition", pv) AS last_partition, arg_max("offset", pv) AS last_offset
FROM ranked GROUP BY window_start, (pv - 1) // 2 HAVING count(*) = 2
"""

INTERVAL_TRIGGERED_SQL = _ARRIVALS + """,
ticks AS (
  SELECT window_start, epoch_ms(ts) // 2000 * 2000 + 2000 AS tick_ms, count(*) AS pane_pv
  FROM accepted GROUP BY 1, 2)
SELECT window_start, strftime(make_timestamp((tick_ms + 8 * 3600 * 1000) * 1000), '%Y-%m-%d %H:%M:%S') AS tick,
  pane_pv, sum(pane_pv) OVER (PARTITION BY window_start ORDER BY tick_ms) AS pv
FROM ticks
"""

EMITTED_VS_EXACT_SQL = _ARRIVALS + """
SELECT window_start, count(*) AS exact_pv, count(*) FILTER (WHERE NOT late) AS accepted_pv,
  count(*) FILTER (WHERE late) AS late_pv,
  CASE WHEN count(*) FILTER (WHERE NOT late) >= 2
       THEN count(*) FILTER (WHERE NOT late) - count(*) FILTER (WHERE NOT late) % 2 END AS last_emitted_pv,
  count(*) - coalesce(CASE WHEN count(*) FILTER (WHERE NOT late) >= 2
       THEN count(*) FILTER (WHERE NOT late) - count(*) FILTER (WHERE NOT late) % 2 END, 0) AS unreported
FROM lateness GROUP BY window_start
"""

LAG_SWEEP_SQL = _MESSAGES + """,
lags AS (SELECT unnest([0, 30, 600, 3600, 86400]) AS lag_seconds),
swept AS (
  SELECT l.lag_seconds, v.window_start, v.local_ts, v."timestamp", v."partition", v."offset",
    max(v.local_ts) OVER (PARTITION BY l.lag_seconds ORDER BY v."timestamp", v."partition", v."offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm_local
  FROM valid v, lags l)
SELECT lag_seconds::BIGINT AS lag_seconds, window_start,
  count(*) FILTER (WHERE NOT coalesce(wm_local - to_seconds(lag_seconds) >= date_trunc('day', local_ts) + INTERVAL 1 DAY - INTERVAL 1 MILLISECOND, false)) AS accepted_pv,
  count(*) FILTER (WHERE coalesce(wm_local - to_seconds(lag_seconds) >= date_trunc('day', local_ts) + INTERVAL 1 DAY - INTERVAL 1 MILLISECOND, false)) AS late_pv
FROM swept GROUP BY 1, 2
"""

ARRIVAL_DELAYS_SQL = _MESSAGES + """,
d AS (SELECT window_start, floor((epoch_us("timestamp") - epoch_us(ts)) / 1000)::BIGINT AS delay_ms FROM valid)
SELECT window_start, count(*) AS n, min(delay_ms) AS min_delay_ms, max(delay_ms) AS max_delay_ms,
  avg(delay_ms)::DOUBLE AS avg_delay_ms, count(*) FILTER (WHERE delay_ms < 0) AS early,
  count(*) FILTER (WHERE delay_ms >= 86400000) AS over_1_day
FROM d GROUP BY 1
"""

BAD_RECORD_COUNTS_SQL = (
    "WITH classified AS (" + _CLASSIFY.replace("{source}", "pv_messages") + ")\n"
    "SELECT strftime(\"timestamp\" + INTERVAL 8 HOUR, '%Y-%m-%d') AS arrival_day, reason, count(*) AS n\n"
    "FROM classified WHERE reason IS NOT NULL GROUP BY 1, 2"
)

DAILY_REVISIONS_SQL = _MESSAGES + """,
added AS (SELECT window_start, strftime("timestamp" + INTERVAL 8 HOUR, '%Y-%m-%d') AS arrival_day, count(*) AS added
          FROM valid GROUP BY 1, 2)
SELECT a.window_start, a.arrival_day, a.added,
  (SELECT sum(b.added) FROM added b WHERE b.window_start = a.window_start AND b.arrival_day <= a.arrival_day) AS pv
FROM added a
"""

REPLAY_RANGES_SQL = _MESSAGES + """
SELECT window_start, topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS pv
FROM valid GROUP BY 1, 2, 3
"""

HEADER_SENT_TIMES_SQL = """
WITH h AS (
  SELECT "partition", "offset", list_filter(headers, lambda x: x.key = 'sent_ms') AS hs FROM pv_messages),
s AS (SELECT "partition", "offset", hs[1].value AS sent_ms FROM h WHERE len(hs) > 0),
n AS (SELECT *, CASE WHEN regexp_full_match(sent_ms, '-?[0-9]{1,18}') THEN sent_ms::BIGINT + 28800000 END AS local_ms FROM s)
SELECT "partition", "offset", sent_ms,
  CASE WHEN local_ms BETWEEN -62135596800000 AND 253402300799999
       THEN strftime(make_timestamp(local_ms * 1000), '%Y-%m-%d %H:%M:%S.%g') END AS sent_local
FROM n
"""

COMBINED_DAILY_TOTALS_SQL = (
    "WITH classified AS (" + _CLASSIFY.replace("{source}", "pv_messages") + "),\n"
    "lines AS (SELECT DISTINCT ON (file_path, line_no) file_path, line_no,\n"
    "  regexp_replace(regexp_replace(value, '^\\x{FEFF}', ''), '\\r$', '') AS value FROM pv_file_lines),\n"
    "classified_lines AS (" + _CLASSIFY.replace("{source}", "lines") + "),\n"
    "t AS (SELECT strftime(local_ts, '%Y-%m-%d') || ' 00:00:00' AS window_start, count(*) AS topic_pv\n"
    "      FROM classified WHERE reason IS NULL GROUP BY 1),\n"
    "f AS (SELECT strftime(local_ts, '%Y-%m-%d') || ' 00:00:00' AS window_start, count(*) AS file_pv\n"
    "      FROM classified_lines WHERE reason IS NULL GROUP BY 1)\n"
    "SELECT coalesce(t.window_start, f.window_start) AS window_start, coalesce(topic_pv, 0) AS topic_pv,\n"
    "  coalesce(file_pv, 0) AS file_pv, coalesce(topic_pv, 0) + coalesce(file_pv, 0) AS pv\n"
    "FROM t FULL OUTER JOIN f ON t.window_start = f.window_start"
)

_LAST_EMITTED = _ARRIVALS + """,
fired AS (
  SELECT window_start AS key, count(*) - count(*) % 2 AS expected FROM accepted GROUP BY 1 HAVING count(*) >= 2)
"""

KV_RECONCILE_SQL = _LAST_EMITTED + """
SELECT coalesce(s.key, f.key) AS key, s.value AS stored, f.expected,
  CASE WHEN s.key IS NULL THEN 'missing'
       WHEN f.key IS NULL THEN 'extra'
       WHEN NOT regexp_full_match(s.value, '-?[0-9]+') OR try_cast(s.value AS BIGINT) IS NULL THEN 'unparseable'
       WHEN try_cast(s.value AS BIGINT) = f.expected THEN 'match'
       ELSE 'differs' END AS status
FROM kv_totals s FULL OUTER JOIN fired f ON s.key = f.key
"""

KV_BACKFILL_SQL = _MESSAGES + """,
d AS (SELECT window_start AS key, count(*)::VARCHAR AS value FROM valid GROUP BY 1)
SELECT coalesce(d.key, s.key) AS key, coalesce(d.value, s.value) AS value
FROM kv_totals s FULL OUTER JOIN d ON s.key = d.key
"""

# What the streaming jobs leave behind after a whole replay.
ACCEPTED_TOTALS_SQL = _ARRIVALS + "SELECT window_start, count(*) AS pv FROM accepted GROUP BY 1"

STREAM_QUARANTINE_SQL = _ARRIVALS + """
SELECT "partition", "offset", value, reason FROM classified WHERE reason IS NOT NULL
UNION ALL
SELECT "partition", "offset", value, 'late' AS reason FROM lateness WHERE late
"""

DISTINCT_ACCEPTED_TOTALS_SQL = _ARRIVALS + "SELECT window_start, count(DISTINCT value) AS pv FROM accepted GROUP BY 1"

KV_AFTER_FIRINGS_SQL = _LAST_EMITTED + """
SELECT coalesce(f.key, s.key) AS key, coalesce(f.expected::VARCHAR, s.value) AS value
FROM kv_totals s FULL OUTER JOIN fired f ON s.key = f.key
"""

RAW_TOPIC_SQL = "SELECT * FROM pv_messages"

# The common prefix of the arrival-order definitions, for reference SQL written elsewhere:
# CTEs classified, valid, marked, lateness, accepted and ranked.
ARRIVAL_CTES = _ARRIVALS

LATE_BY_ARRIVAL_HOUR_SQL = _ARRIVALS + """
SELECT strftime("timestamp" + INTERVAL 8 HOUR, '%Y-%m-%d %H') || ':00:00' AS arrival_hour,
  count(*) FILTER (WHERE NOT late) AS accepted_pv, count(*) FILTER (WHERE late) AS late_pv
FROM lateness GROUP BY 1
"""

PRODUCER_DELAYS_SQL = _MESSAGES + """,
p AS (SELECT list_filter(headers, lambda h: h.key = 'producer') AS ps,
        floor((epoch_us("timestamp") - epoch_us(ts)) / 1000)::BIGINT AS delay_ms FROM valid)
SELECT CASE WHEN len(ps) > 0 THEN ps[1].value END AS producer, count(*) AS n,
  count(*) FILTER (WHERE delay_ms < 0) AS early, avg(delay_ms)::DOUBLE AS avg_delay_ms, max(delay_ms) AS max_delay_ms
FROM p GROUP BY 1
"""

CLEAN_MESSAGES_SQL = _MESSAGES + """
SELECT "partition", "offset",
  json_object('session_id', session_id, 'name', name, 'event_time', event_time)::VARCHAR AS value
FROM valid
"""

HOURLY_ACCEPTED_TOTALS_SQL = _ARRIVALS + """
SELECT strftime(local_ts, '%Y-%m-%d %H') || ':00:00' AS window_start, count(*) AS pv
FROM marked
WHERE reason IS NULL
  AND NOT coalesce(wm_local >= date_trunc('hour', local_ts) + INTERVAL 1 HOUR - INTERVAL 1 MILLISECOND, false)
GROUP BY 1
"""

ACCEPTED_WINDOW_SUMMARY_SQL = _ARRIVALS + (
    "SELECT window_start, count(*) AS pv, count(DISTINCT session_id) AS sessions,\n"
    "  min(ts) AS first_ts, max(ts) AS last_ts FROM accepted GROUP BY 1"
)

# Event times that cannot be read count at epoch zero; no window closes.
EPOCH_ZERO_FIRINGS_SQL = _MESSAGES + """,
counted AS (
  SELECT substr(event_time, 1, 10) AS day_key,
    CASE WHEN reason IS NULL THEN strftime(local_ts, '%Y-%m-%d') ELSE '1970-01-01' END || ' 00:00:00' AS window_start
  FROM classified WHERE reason IS NULL OR reason = 'unparseable_event_time')
SELECT day_key, window_start, pv FROM (
  SELECT *, row_number() OVER (PARTITION BY day_key, window_start) AS pv FROM counted) WHERE pv % 2 = 0
"""

# Event times read at +00:00, in windows that start at 16:00.
DAY_KEY_FIRINGS_SQL = _ARRIVALS + """,
windows AS (
  SELECT *, date_trunc('day', local_ts + INTERVAL 8 HOUR) - INTERVAL 8 HOUR AS start FROM marked WHERE reason IS NULL),
numbered AS (
  SELECT substr(event_time, 1, 10) AS day_key, strftime(start, '%Y-%m-%d %H:%M:%S') AS window_start,
    row_number() OVER (PARTITION BY substr(event_time, 1, 10), start) AS pv
  FROM windows WHERE NOT coalesce(wm_local >= start + INTERVAL 1 DAY - INTERVAL 1 MILLISECOND, false))
SELECT day_key, window_start, pv FROM numbered WHERE pv % 2 = 0
"""

_LINES = r"""
  (SELECT DISTINCT ON (file_path, line_no) file_path, file_mtime, line_no,
     regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '\r$', '') AS value FROM pv_file_lines)
"""

LANDED_LINES_SQL = "SELECT * FROM " + _LINES

FILE_REPLAY_SQL = "WITH classified AS (" + _CLASSIFY.replace("{source}", _LINES) + """),
marked AS (
  SELECT *, max(local_ts) OVER (ORDER BY file_mtime, file_path, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM classified),
numbered AS (
  SELECT strftime(local_ts, '%Y-%m-%d') || ' 00:00:00' AS window_start,
    row_number() OVER (PARTITION BY date_trunc('day', local_ts) ORDER BY file_mtime, file_path, line_no) AS pv
  FROM marked WHERE local_ts IS NOT NULL
    AND NOT coalesce(wm >= date_trunc('day', local_ts) + INTERVAL 1 DAY - INTERVAL 1 MILLISECOND, false))
SELECT window_start, pv FROM numbered WHERE pv % 2 = 0
"""
