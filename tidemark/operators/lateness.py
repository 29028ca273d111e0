"""Watermarks and late data, computed exactly in batch.

Let ``M`` be the highest event time among rows that arrived earlier (smaller
``seq``), over all keys. A bounded-disorder watermark after a row is
``max(M, t) - delay - 1``. ``M`` is a global prefix maximum; it is computed
in buckets of ``seq`` (see :mod:`sequencing`), never in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators import sequencing as S

MAX_BEFORE = "_tm_max_before"


def with_max_before(df: DataFrame, time: str, order: str = "seq", name: str = MAX_BEFORE,
                    rows_per_bucket: int | None = None) -> DataFrame:
    """Add the highest ``time`` among rows earlier in ``order`` (null for the first)."""
    return S.prefix_max_before(df, order, time, name, rows_per_bucket)


def watermark_audit(df: DataFrame, time: str, delay: int, order: str = "seq",
                    rows_per_bucket: int | None = None) -> DataFrame:
    """Each row with the watermark it met and the one it left.

    ``wm_before`` is the watermark after the previous row (null for the first),
    ``wm_after`` the watermark after this row, and ``late`` whether the row's
    time is at or behind ``wm_before``.
    """
    d = with_max_before(df, time, order, rows_per_bucket=rows_per_bucket)
    m = F.col(MAX_BEFORE)
    return d.select(
        "*",
        (m - delay - 1).alias("wm_before"),
        (F.greatest(m, F.col(time)) - delay - 1).alias("wm_after"),
        F.coalesce(F.col(time) <= m - delay - 1, F.lit(False)).alias("late"),
    ).drop(MAX_BEFORE)


def drop_behind(df: DataFrame, time: str, delay: int, order: str = "seq",
                rows_per_bucket: int | None = None) -> DataFrame:
    """Drop rows whose time is more than ``delay`` behind the highest time seen
    before them (``time < M - delay``)."""
    d = with_max_before(df, time, order, rows_per_bucket=rows_per_bucket)
    keep = F.col(MAX_BEFORE).isNull() | (F.col(time) >= F.col(MAX_BEFORE) - delay)
    return d.where(keep).drop(MAX_BEFORE)


def window_class(end: Column, delay: int, lateness: int, m: Column | None = None) -> Column:
    """Class of a row for its window ending at ``end``: 'on_time' while
    ``M - delay < end``, 'late' (accepted, re-fires the window) while
    ``M - delay < end + lateness``, else 'too_late'."""
    m = F.col(MAX_BEFORE) if m is None else m
    wm = m - delay
    return (
        F.when(m.isNull() | (wm < end), F.lit("on_time"))
        .when(wm < end + lateness, F.lit("late"))
        .otherwise(F.lit("too_late"))
    )


def window_firings(df: DataFrame, keys: list[str], time: str, size: int, delay: int, lateness: int,
                   order: str = "seq") -> DataFrame:
    """The firings of tumbling windows of ``size`` on ``time`` with bounded
    disorder ``delay`` and allowed ``lateness``: per key and window, one
    firing when the watermark passes the end, with the on-time count
    (``firing`` 0, when there are on-time rows), then one per accepted late
    row in arrival order with the count so far and the row's ``late_<order>``.
    Too-late rows never fire. Returns keys, ``_start`` (window start in the
    units of ``time``), firing, n and ``late_<order>``."""
    df = df.withColumn("_start", F.col(time) - F.pmod(F.col(time), F.lit(size)))
    ordering = S.plan(df, [*keys, "_start"], [order])
    d = with_max_before(df, time, order)
    d = d.withColumn("_class", window_class(F.col("_start") + size, delay, lateness)).where(F.col("_class") != "too_late")
    on_time = d.groupBy(*keys, "_start").agg(F.count(F.when(F.col("_class") == "on_time", 1)).alias("_n0"))
    late = d.where(F.col("_class") == "late")
    late = S.number_rows(late, ordering, "_k")
    refired = late.join(on_time, [*keys, "_start"]).select(
        *keys, "_start", F.col("_k").cast("int").alias("firing"), (F.col("_n0") + F.col("_k")).alias("n"),
        F.col(order).alias("late_" + order))
    first = on_time.where(F.col("_n0") > 0).select(
        *keys, "_start", F.lit(0).alias("firing"), F.col("_n0").alias("n"), F.lit(None).cast("bigint").alias("late_" + order))
    return first.unionByName(refired)
