"""File sources: text lines, declared CSV tables and landing-folder streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.tables import schema_of


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file or folder, as column ``value``."""
    return spark.read.text(path)


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded text lines from files landing in ``folder``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def parquet_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A log read as a stream, with its declared schema, from whatever is named
    ``<table>*.parquet`` in ``folder``: Parquet files or folders of them."""
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def csv_table(spark: SparkSession, path: str, schema: str, name: str | None = None, sep: str = ",",
              line_sep: str | None = None, mode: str = "FAILFAST") -> DataFrame:
    """A typed, delimited, headerless file as a table with an explicit schema.

    Bad lines fail the read by default; pass ``mode='DROPMALFORMED'`` or
    ``'PERMISSIVE'`` to keep going. With ``name`` the table is also
    registered as a temporary view.
    """
    reader = spark.read.schema(schema).option("sep", sep).option("header", "false").option("mode", mode)
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    df = reader.csv(path)
    if name:
        df.createOrReplaceTempView(name)
    return df


def declare_csv_table(spark: SparkSession, name: str, path: str, schema: str, sep: str = ",") -> DataFrame:
    """Declare a headerless CSV file table in SQL (``CREATE TEMPORARY VIEW ...
    USING csv``) and return it."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {name} ({schema}) USING csv "
        f"OPTIONS (path '{path}', sep '{sep}', header 'false', mode 'FAILFAST')"
    )
    return spark.table(name)


def declare_parquet_table(spark: SparkSession, name: str, path: str, schema: str) -> DataFrame:
    """Declare a Parquet table with its schema in SQL and return it."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} ({schema}) USING parquet OPTIONS (path '{path}')")
    return spark.table(name)
