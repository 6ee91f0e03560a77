"""The append-only table sink: option rules and the writer.

The sink accepts inserts only.  It requires no option; ``path`` is its only
optional one.  Without a path the sink runs but keeps nothing (``noop``).
Rows are really persisted: Parquet files appended under ``path``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

APPEND_TABLE = "append-table"
PATH_OPTION = "path"


def _is_path(option: Column) -> Column:
    return F.coalesce(option["key"] == F.lit(PATH_OPTION), F.lit(False))


def validate_sink_options(sinks: DataFrame, connector: str = APPEND_TABLE) -> DataFrame:
    """Check each declared sink's options; returns ``(sink_name, valid, reason, path)``.

    ``reason`` is the first rule broken: ``other_connector``, ``unknown_option``
    (any key other than exactly ``path``), ``duplicate_option`` or
    ``null_value``; null when the sink is valid.  ``path`` is set only when valid.
    """
    options = F.coalesce(F.col("options"), F.array())
    paths = F.filter(options, _is_path)
    reason = (
        F.when(~F.coalesce(F.col("connector") == F.lit(connector), F.lit(False)), F.lit("other_connector"))
        .when(F.exists(options, lambda o: ~_is_path(o)), F.lit("unknown_option"))
        .when(F.size(paths) > 1, F.lit("duplicate_option"))
        .when(F.exists(paths, lambda o: o["value"].isNull()), F.lit("null_value"))
    )
    checked = sinks.select("sink_name", reason.alias("reason"), F.try_element_at(paths, F.lit(1))["value"].alias("_path"))
    valid = F.col("reason").isNull()
    return checked.select("sink_name", valid.alias("valid"), "reason", F.when(valid, F.col("_path")).alias("path"))


@dataclass(frozen=True)
class AppendTableSink:
    """A validated append-only sink; ``path`` None means rows are accepted and dropped."""

    name: str
    path: str | None

    @classmethod
    def from_declaration(cls, sinks: DataFrame, name: str, connector: str = APPEND_TABLE) -> "AppendTableSink":
        """Validate the declaration named ``name``; raises ``ValueError`` when it breaks a rule."""
        row = validate_sink_options(sinks.where(F.col("sink_name") == name), connector).first()
        if row is None:
            raise ValueError(f"no sink named {name!r} is declared")
        if not row["valid"]:
            raise ValueError(f"sink {name!r} is invalid: {row['reason']}")
        return cls(name, row["path"])

    def write_batch(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch of rows.

        With ``batch_id`` the rows go to that batch's partition, replacing what
        an earlier attempt of the same batch wrote, so a retried batch is not
        appended twice.
        """
        if self.path is None:
            rows.write.format("noop").mode("overwrite").save()
        elif batch_id is None:
            rows.write.mode("append").parquet(self.path)
        else:
            (
                rows.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(self.path)
            )

    def write_stream(self, rows: DataFrame, checkpoint: str):
        """A streaming writer in append mode; the file sink's log makes it exactly-once."""
        writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
        if self.path is None:
            return writer.format("noop")
        return writer.format("parquet").option("path", self.path)


# Reference SQL (DuckDB) for the option check with the default connector.
SINK_OPTION_CHECK_SQL = """
SELECT sink_name, reason IS NULL AS valid, reason,
  CASE WHEN reason IS NULL THEN list_filter(options, lambda o: o.key = 'path')[1].value END AS path
FROM (
  SELECT *, CASE
    WHEN connector IS DISTINCT FROM 'append-table' THEN 'other_connector'
    WHEN len(list_filter(options, lambda o: o.key IS DISTINCT FROM 'path')) > 0 THEN 'unknown_option'
    WHEN len(list_filter(options, lambda o: o.key = 'path')) > 1 THEN 'duplicate_option'
    WHEN len(list_filter(options, lambda o: o.key = 'path' AND o.value IS NULL)) > 0 THEN 'null_value'
  END AS reason
  FROM sink_options)
"""
