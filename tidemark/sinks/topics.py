"""Topic sinks: keyless JSON or CSV values, spread round robin."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROUND_ROBIN = "org.apache.kafka.clients.producer.RoundRobinPartitioner"


def publish(df: DataFrame, servers: str, topic: str, round_robin: bool = True) -> None:
    """Write the ``value`` column of ``df`` to ``topic`` with no message key."""
    w = df.select("value").write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    if round_robin:
        w = w.option("kafka.partitioner.class", ROUND_ROBIN)
    w.save()


def publish_stream(df: DataFrame, servers: str, topic: str, checkpoint: str, round_robin: bool = True):
    """Continuously write the ``value`` column of a stream to ``topic``."""
    w = df.select("value").writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
    w = w.option("topic", topic).option("checkpointLocation", checkpoint)
    if round_robin:
        w = w.option("kafka.partitioner.class", ROUND_ROBIN)
    return w.start()
