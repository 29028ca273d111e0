"""Time, count and session windows, and OVER-style frames.

Time windows are epoch-aligned and half-open, ``[start, start + size)``;
windows without rows emit nothing. Count windows and row frames number the
rows of each key (skew-safe, see :mod:`sequencing`) and then either use a
plain row frame or, on bucketed input, send each row's value to the few
window positions that need it and aggregate by ``(key, position)``.
"""

from __future__ import annotations

from typing import Sequence as Seq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators import sequencing as S


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


# Time windows ---------------------------------------------------------------


def tumbling(df: DataFrame, keys: Seq[str], time: Column | str, size: str, aggs: Seq[Column]) -> DataFrame:
    """Aggregate per key and tumbling window of a timestamp column."""
    w = F.window(_c(time), size)
    g = df.groupBy(*keys, w.alias("_tm_w")).agg(*aggs)
    return g.select(*keys, F.col("_tm_w.start").alias("window_start"), F.col("_tm_w.end").alias("window_end"),
                    *[c for c in g.columns if c not in (*keys, "_tm_w")])


def sliding(df: DataFrame, keys: Seq[str], time: Column | str, size: str, slide: str, aggs: Seq[Column]) -> DataFrame:
    """Aggregate per key and sliding window (each row lies in size/slide windows)."""
    w = F.window(_c(time), size, slide)
    g = df.groupBy(*keys, w.alias("_tm_w")).agg(*aggs)
    return g.select(*keys, F.col("_tm_w.start").alias("window_start"), F.col("_tm_w.end").alias("window_end"),
                    *[c for c in g.columns if c not in (*keys, "_tm_w")])


def tag_window(df: DataFrame, time: Column | str, size: str) -> DataFrame:
    """Tag each row with the tumbling window that holds it (no grouping)."""
    w = F.window(_c(time), size)
    return df.select(w.start.alias("window_start"), w.end.alias("window_end"), "*")


# Count windows and row frames ----------------------------------------------


def count_tumble(
    df: DataFrame, keys: Seq[str], order: Seq[str], value: str, size: int,
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Sum of ``value`` over each complete block of ``size`` rows per key.

    Window ``k`` holds rows ``size*k + 1`` to ``size*k + size``; an incomplete
    tail never fires. Returns keys, window_no, first_seq, last_seq, sum_vc.
    """
    o = S.plan(df, keys, order, rows_per_bucket)
    d = S.number_rows(df, o, "_tm_r").withColumn("window_no", F.floor((F.col("_tm_r") - 1) / size).cast("long"))
    g = d.groupBy(*keys, "window_no").agg(
        F.count(F.lit(1)).alias("_tm_n"),
        F.min_by(order[-1], "_tm_r").alias("first_seq"),
        F.max_by(order[-1], "_tm_r").alias("last_seq"),
        F.sum(F.col(value).cast("long")).alias("sum_vc"),
    )
    return g.where(F.col("_tm_n") == size).drop("_tm_n")


def _fires(t: Column, size: int, slide: int, full_only: bool) -> Column:
    if full_only:
        return (t >= size) & (F.pmod(t - size, F.lit(slide)) == 0)
    return F.pmod(t, F.lit(slide)) == 0


def count_slide(
    df: DataFrame, keys: Seq[str], order: Seq[str], value: str, size: int, slide: int,
    full_only: bool = False, rows_per_bucket: int | None = None,
) -> DataFrame:
    """Sliding count windows: ``size`` rows every ``slide`` rows per key.

    With ``full_only`` false a window fires at every ``r`` divisible by
    ``slide`` over rows ``max(1, r-size+1)..r`` (short first windows fire);
    with it true only full windows fire, at ``r >= size`` with
    ``(r - size)`` divisible by ``slide``. Returns keys, r, sum_vc.
    """
    o = S.plan(df, keys, order, rows_per_bucket)
    v = F.col(value).cast("long")
    cold, hot = S.split(df, o)
    parts = []
    if cold is not None:
        w = Window.partitionBy(*keys).orderBy(*order)
        d = cold.select(*keys, F.row_number().over(w).cast("long").alias("r"), F.sum(v).over(w.rowsBetween(1 - size, 0)).alias("sum_vc"))
        parts.append(d.where(_fires(F.col("r"), size, slide, full_only)))
    if hot is not None:
        d = S.number_rows(hot, S.hot_view(o), "r")
        targets = F.filter(F.sequence(F.col("r"), F.col("r") + (size - 1)), lambda t: _fires(t, size, slide, full_only))
        e = d.select(*keys, "r", v.alias("_tm_v"), F.explode(targets).alias("_tm_t"))
        g = e.groupBy(*keys, "_tm_t").agg(
            F.sum("_tm_v").alias("sum_vc"), F.max((F.col("r") == F.col("_tm_t")).cast("int")).alias("_tm_self")
        )
        parts.append(g.where(F.col("_tm_self") == 1).select(*keys, F.col("_tm_t").alias("r"), "sum_vc"))
    return S._union(parts)


def rows_frame(
    df: DataFrame, keys: Seq[str], order: Seq[str], value: str, preceding: int,
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Per row, ``cnt`` (non-null values) and ``sum_vc`` over this row and the
    ``preceding`` rows before it in ``order`` within its key."""
    o = S.plan(df, keys, order, rows_per_bucket)
    v = F.col(value).cast("long")
    cold, hot = S.split(df, o)
    parts = []
    if cold is not None:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(-preceding, 0)
        parts.append(cold.select("*", F.count(v).over(w).alias("cnt"), F.sum(v).over(w).alias("sum_vc")))
    if hot is not None:
        d = S.number_rows(hot, S.hot_view(o), "_tm_r")
        e = d.select(*keys, "_tm_r", v.alias("_tm_v"), F.explode(F.sequence(F.col("_tm_r"), F.col("_tm_r") + preceding)).alias("_tm_t"))
        g = e.groupBy(*keys, F.col("_tm_t").alias("_tm_r")).agg(F.count("_tm_v").alias("cnt"), F.sum("_tm_v").alias("sum_vc"))
        parts.append(S._join_back(d, g, list(keys) + ["_tm_r"]).drop("_tm_r"))
    return S._union(parts)


def range_sum(
    df: DataFrame, keys: Seq[str], order: Seq[str], value: str, lower: int, upper: int = 0,
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Per row, ``sum_vc`` of non-null values of the key's rows whose
    ``order[0]`` lies in ``[v + lower, v + upper]`` (ties included)."""
    o = S.plan(df, keys, order, rows_per_bucket)
    return S.range_frame(df, o, lower, upper, {"sum_vc": ("sum", F.col(value).cast("long"))})


def cumulative_with_peers(
    df: DataFrame, keys: Seq[str], order: Seq[str], value: str, rows_per_bucket: int | None = None,
) -> DataFrame:
    """Cumulative sum in ``order`` where rows tied on ``order[0]`` share a result."""
    o = S.plan(df, keys, order, rows_per_bucket)
    return S.running(df, o, {"sum_vc": ("sum", F.col(value).cast("long"))}, peers=True)


# Sessions ---------------------------------------------------------------------


def session_starts(
    df: DataFrame, keys: Seq[str], time: str, tie: str, gap: int, rows_per_bucket: int | None = None,
    ordering: S.Ordering | None = None,
) -> DataFrame:
    """Add ``session_start`` to each row: rows of a key sorted by the numeric
    ``time`` open a new session when they exceed the previous row's time by
    more than ``gap``; rows exactly ``gap`` apart stay together. ``ordering``
    may be one planned for a table that holds all of these rows."""
    def chain(rows, o):
        d = S.running(rows, o, {"_tm_prev": ("max", time)}, exclusive=True)
        new = F.col("_tm_prev").isNull() | (F.col(time) - F.col("_tm_prev") > gap)
        d = d.withColumn("_tm_open", F.when(new, F.col(time)))
        return S.running(d, o, {"session_start": ("max", "_tm_open")}).drop("_tm_prev", "_tm_open")

    return S.per_part(df, ordering or S.plan(df, keys, (time, tie), rows_per_bucket), chain)


def interval_sessions(
    df: DataFrame, keys: Seq[str], start: str, end: str, tie: str, rows_per_bucket: int | None = None,
) -> DataFrame:
    """Add ``session_start`` for intervals ``[start, end)`` that merge when they
    overlap or touch, transitively, per key."""
    def chain(rows, o):
        d = S.running(rows, o, {"_tm_reach": ("max", end)}, exclusive=True)
        new = F.col("_tm_reach").isNull() | (F.col(start) > F.col("_tm_reach"))
        d = d.withColumn("_tm_open", F.when(new, F.col(start)))
        return S.running(d, o, {"session_start": ("max", "_tm_open")}).drop("_tm_reach", "_tm_open")

    return S.per_part(df, S.plan(df, keys, (start, tie), rows_per_bucket), chain)
