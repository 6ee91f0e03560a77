"""The page-view topic as a stream.

A topic record has the schema of Spark's Kafka source.  A live job reads the
broker with ``format("kafka")``; a replay reads landed exports of the topic
(Parquet files with the same schema) as a file stream, oldest first, so a job
can be rerun over history with exactly the code that runs live.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField(
            "headers",
            T.ArrayType(
                T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
            ),
        ),
    ]
)


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    bootstrap_servers: str | None = None,
    topic: str = "pv",
    starting_offsets: str = "earliest",
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = True,
) -> DataFrame:
    """Stream topic records, from the earliest retained offsets by default.

    With ``bootstrap_servers`` the broker is read through Spark's Kafka source
    and ``value`` is cast to text; the stream fails when offsets it has not read
    have expired, unless ``fail_on_data_loss`` is false.  Otherwise ``path`` names a folder of landed
    topic exports; files are taken in modification-time order.
    """
    if bootstrap_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("failOnDataLoss", str(fail_on_data_loss).lower())
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        raw = reader.option("includeHeaders", "true").load()
        return raw.selectExpr(
            "topic",
            "partition",
            "offset",
            "timestamp",
            "timestampType AS timestamp_type",
            "CAST(key AS STRING) AS key",
            "CAST(value AS STRING) AS value",
            "transform(headers, h -> named_struct('key', h.key, 'value', CAST(h.value AS STRING))) AS headers",
        )
    if path is None:
        raise ValueError("give either a folder of landed topic exports or bootstrap_servers")
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def table_stream_path(tables_dir: str, name: str) -> str:
    """A file-source path for a landed table stored as ``<tables_dir>/<name>.parquet``.

    The file source needs a folder or a glob; the one-character class matches
    the table's file (or folder) and nothing else.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"
