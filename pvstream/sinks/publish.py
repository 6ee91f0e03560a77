"""Publishing messages to topics: a broker through Spark's Kafka sink, or text folders."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_messages(
    messages: DataFrame, *, folder: str | None = None, bootstrap_servers: str | None = None
) -> None:
    """Write ``(topic, key, value)`` messages once each.

    With ``bootstrap_servers`` each row goes to its topic through Spark's Kafka
    sink, acknowledged by all replicas.  Otherwise each topic becomes a text
    folder ``<folder>/topic=<name>`` with one message value per line;
    rewriting the same messages replaces the folder's content.
    """
    if bootstrap_servers:
        (
            messages.selectExpr("topic", "CAST(key AS STRING) AS key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("kafka.acks", "all")
            .save()
        )
        return
    if folder is None:
        raise ValueError("give a folder or bootstrap_servers")
    messages.select("topic", "value").write.mode("overwrite").partitionBy("topic").text(folder)
