"""A key-value store of window totals, and updates for an external one.

The store maps a window label to its total as decimal text, as a Redis
``SET`` would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvstream.sinks.keyed import KeyedTable

KV_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])


class KeyValueTable(KeyedTable):
    """A keyed table of ``key`` and ``value`` texts; keys are compared exactly."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, KV_SCHEMA, ["key"])


def set_with_client(updates: DataFrame, client_factory) -> None:
    """Send ``(key, value)`` updates to an external key-value service, as ``SET`` commands.

    ``client_factory()`` is called once per partition on the executors and
    must return an object with ``set(key, value)`` (and optionally
    ``close()``), such as a Redis client.  Updates hold at most one row per
    key; repeating them leaves the service in the same state.
    """

    def send(rows):
        client = client_factory()
        try:
            for row in rows:
                client.set(row["key"], row["value"])
        finally:
            close = getattr(client, "close", None)
            if close is not None:
                close()

    updates.select("key", F.col("value").cast("string").alias("value")).foreachPartition(send)
