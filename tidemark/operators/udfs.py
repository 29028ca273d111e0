"""User functions: scalar, table, per-task lifecycle and keyed processing.

Scalar functions are Arrow-batched pandas UDFs; table functions are Python
UDTFs joined laterally in SQL. Per-task setup and teardown run once per
Arrow stream in ``mapInPandas``.
"""

from __future__ import annotations

from typing import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, udtf
from pyspark.sql.types import IntegerType, StringType, StructField, StructType


@pandas_udf(IntegerType())
def code_point_length(s: pd.Series) -> pd.Series:
    """Number of Unicode code points of each string (null stays null)."""
    return s.str.len().astype("Int32")


def register_length(spark: SparkSession, name: str = "code_point_length") -> None:
    """Register the length function under ``name`` for SQL."""
    spark.udf.register(name, code_point_length)


@udtf(returnType=StructType([StructField("pos", IntegerType()), StructField("word", StringType())]), useArrow=True)
class SplitWords:
    """Split a string on '_' into (pos, word) rows, dropping empty pieces;
    ``pos`` counts the kept pieces from 1."""

    def eval(self, text: str):
        if text is None:
            return
        pos = 0
        for word in text.split("_"):
            if word:
                pos += 1
                yield pos, word


def register_split_words(spark: SparkSession, name: str = "split_words") -> None:
    spark.udtf.register(name, SplitWords)


class TaskLifecycle:
    """Hooks run by :func:`map_with_lifecycle` in every task."""

    def open(self, partition_id: int, attempt: int) -> None:
        """Called once when the task starts (for example, open a connection)."""

    def map(self, pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf

    def close(self, failed: bool) -> None:
        """Called once when the task ends, also after a failure."""


def map_with_lifecycle(df: DataFrame, make: Callable[[], TaskLifecycle], schema: str) -> DataFrame:
    """Map Arrow batches through a per-task object: ``open`` before the first
    batch, ``map`` per batch, ``close`` at the end, also on failure. Output
    rows carry the task's partition id and attempt number through ``map``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        pid = ctx.partitionId() if ctx else -1
        attempt = ctx.attemptNumber() if ctx else 0
        worker = make()
        worker.open(pid, attempt)
        failed = True
        try:
            for pdf in batches:
                yield worker.map(pdf.assign(task_partition=pid, task_attempt=attempt))
            failed = False
        finally:
            worker.close(failed)

    return df.mapInPandas(run, schema)


def apply_sorted_groups(
    df: DataFrame, keys: list[str], order: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
    whole_groups: bool = False,
) -> DataFrame:
    """Call ``fn`` on the rows of each group of ``keys``, sorted by ``order``.

    Rows are hash-partitioned by ``keys`` and sorted within partitions, so a
    group's rows arrive together; the last group of each Arrow batch is held
    back and joined to the next batch, so no group is ever cut. By default
    ``fn`` gets one group per call; with ``whole_groups`` it gets a frame of
    one or more complete groups per call, which lets it work vectorised.
    Compared with ``groupBy().applyInPandas`` this avoids one Python round
    trip per group.
    """

    def call(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.reset_index(drop=True)
        if whole_groups:
            return fn(pdf)
        group = pdf.groupby(keys, sort=False, dropna=False).ngroup().to_numpy()
        ends = [*(np.flatnonzero(np.diff(group)) + 1), len(pdf)]
        return pd.concat([fn(pdf.iloc[start:end]) for start, end in zip([0, *ends], ends)], ignore_index=True)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = pdf.iloc[-1]
            tail = pd.Series(True, index=pdf.index)
            for k in keys:
                v = last[k]
                tail &= pdf[k].isna() if pd.isna(v) else (pdf[k] == v)
            done, carry = pdf[~tail], pdf[tail]
            if not done.empty:
                yield call(done)
        if carry is not None and not carry.empty:
            yield call(carry)

    # a fixed number of tasks: the function costs more than its few bytes tell
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys).sortWithinPartitions(*keys, *order).mapInPandas(run, schema)


def keyed_process(
    df: DataFrame, keys: list[str], order: list[str],
    step: Callable[[object, pd.DataFrame], tuple[object, pd.DataFrame]], init: Callable[[], object], schema: str,
) -> DataFrame:
    """Arbitrary ordered logic per key with state, like a keyed process function.

    Rows of each key arrive sorted by ``order`` in Arrow batches;
    ``step(state, rows)`` gets the key's state and its next rows and returns
    the new state and the rows to emit. A key's state starts from ``init()``.
    Only one batch and one state are held at a time, so a large key streams
    through its task instead of being gathered in memory.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            outs = []
            for key, g in pdf.groupby(keys, sort=False, dropna=False):
                key = key if isinstance(key, tuple) else (key,)
                if key != current:
                    current, state = key, init()
                state, out = step(state, g.reset_index(drop=True))
                outs.append(out)
            yield pd.concat(outs, ignore_index=True)

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInPandas(run, schema)
