"""Kafka topics as tables: string values, JSON values and CSV values.

The Kafka connector jar must be on the cluster's classpath; the frames
these functions build and parse are plain DataFrames either way, so the
parsing and encoding can be used and tested on any source of ``value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.records import parse_json


def topic_values(spark: SparkSession, servers: str, topic: str, group: str | None = None,
                 starting: str = "latest", stream: bool = True) -> DataFrame:
    """String values of a topic (a stream by default), starting at the latest
    offsets unless told otherwise."""
    reader = spark.readStream if stream else spark.read
    r = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    r = r.option("startingOffsets", starting)
    if group:
        r = r.option("kafka.group.id", group)
    return r.load().select(F.col("value").cast("string").alias("value"))


def json_records(messages: DataFrame, schema: str, value: str = "value") -> DataFrame:
    """Parse JSON values against an explicit schema into typed columns.
    A value that does not parse gives a row of nulls, never an error."""
    parsed = messages.select(parse_json(value, schema).alias("_r"), *[c for c in messages.columns if c != value])
    return parsed.select("_r.*", *[c for c in parsed.columns if c != "_r"])
