"""Distribution of rows over partitions.

Each function returns the repartitioned frame with ``part``, the partition
that holds the row, so placement can be inspected and tested.
"""

from __future__ import annotations

from typing import Sequence as Seq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def by_key(df: DataFrame, n: int, keys: Seq[str], part: str = "part") -> DataFrame:
    """Co-locate equal keys: hash partitioning on ``keys`` into ``n`` parts."""
    return df.repartition(n, *keys).withColumn(part, F.spark_partition_id())


def at_random(df: DataFrame, n: int, row_id: str, seed: int = 42, part: str = "part") -> DataFrame:
    """Spread rows independently of their content: hash of the row's unique
    id with a seed, so a retried task puts every row in the same place."""
    return df.repartition(n, F.xxhash64(F.col(row_id), F.lit(seed))).withColumn(part, F.spark_partition_id())


def round_robin(df: DataFrame, n: int, part: str = "part") -> DataFrame:
    """Deal rows out in turn so parts are nearly equal (Spark sorts before
    dealing, which keeps the assignment stable on retry)."""
    return df.repartition(n).withColumn(part, F.spark_partition_id())
