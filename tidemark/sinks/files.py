"""File sinks: several labelled outputs of one job, and headerless CSV tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def stored(df: DataFrame, folder: str, *parts: str) -> DataFrame:
    """Write ``df`` as a Parquet table to a new folder, divided by the columns
    ``parts``, and return the table."""
    df.write.partitionBy(*parts).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def write_labelled(df: DataFrame, path: str, tag: str = "output", fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write all outputs of a job in one pass, each under its label
    (``<path>/<tag>=<label>/``)."""
    df.write.mode(mode).partitionBy(tag).format(fmt).save(path)


def write_headerless_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows as comma-separated lines with no header; null is an empty field."""
    df.write.mode(mode).option("header", "false").option("nullValue", "").csv(path)
