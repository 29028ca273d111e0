"""Carrying a table's own columns past working columns of any name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack(df: DataFrame, **more: Column) -> DataFrame:
    """All columns of ``df`` in one struct ``row``, beside the given ones."""
    row = F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row")
    return df.select(row, *[value.alias(name) for name, value in more.items()])


def unpack(df: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The packed ``columns`` again, each of ``changed`` instead of, or after,
    the column of its name."""
    kept = [changed[c].alias(c) if c in changed else F.col("row").getField(c).alias(c) for c in columns]
    return df.select(*kept, *[value.alias(name) for name, value in changed.items() if name not in columns])
