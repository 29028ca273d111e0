"""Keyed state and timers in batch form: alerts, first-seen, dedup, timers."""

from __future__ import annotations

from typing import Sequence as Seq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import sequencing as S


def jump_alerts(df: DataFrame, keys: Seq[str], order: Seq[str], value: str, limit: int,
                rows_per_bucket: int | None = None) -> DataFrame:
    """Rows whose ``value`` differs from the key's previous row by more than
    ``limit``; the first row of a key never alerts. Adds ``prev_<value>``."""
    o = S.plan(df, keys, order, rows_per_bucket)
    d = S.neighbors(df, o, [value], {"prev_": -1})
    prev = F.col("prev_" + value)
    return d.where(prev.isNotNull() & (F.abs(F.col(value) - prev) > limit))


def first_seen(df: DataFrame, keys: Seq[str], order: str, carry: Seq[str]) -> DataFrame:
    """For every row, the first row (smallest ``order``) with the same ``keys``.

    The first rows are a grouped ``min_by`` (partial aggregation); joining
    them back is an equi-join whose hot keys adaptive execution splits.
    Adds ``first_<order>`` and ``first_<col>`` for each carried column.
    """
    firsts = first_of_each(df, keys, order, carry)
    firsts = firsts.select(*keys, *[F.col(c).alias("first_" + c) for c in (order, *carry)])
    return S._join_back(df, firsts, list(keys), "inner")


def first_of_each(df: DataFrame, keys: Seq[str], order: str, carry: Seq[str]) -> DataFrame:
    """Only the first row (smallest ``order``, which is unique) of each ``keys``
    group. Each column has its own aggregate: numbers are then combined in a
    hash table, where a struct of them would need a sort."""
    return df.groupBy(*keys).agg(F.min(order).alias(order), *[F.min_by(c, order).alias(c) for c in carry])


def timers(df: DataFrame, keys: Seq[str], time: str, delay, name: str = "fire_at") -> DataFrame:
    """One firing per distinct ``(key, time + delay)``: equal deadlines of a key
    fire once, and every timer fires by the end of input. ``delay`` is a
    number for numeric times or an interval string for timestamps."""
    if isinstance(delay, str):
        deadline = F.col(time) + F.expr(f"INTERVAL {delay}")
    else:
        deadline = F.col(time) + F.lit(delay)
    return df.select(*keys, deadline.alias(name)).distinct()


def heartbeat_ticks(df: DataFrame, keys: Seq[str], time: str, period_us: int, horizon) -> DataFrame:
    """A timer every ``period_us`` microseconds after each row that re-arms
    itself until ``horizon`` (a timestamp column, for example the last
    arrival of the input). One row per starting row: its first and last tick
    and the number of ticks, rather than one row per tick."""
    start = F.unix_micros(F.col(time))
    end = F.unix_micros(horizon)
    ticks = F.when(end >= start + period_us, F.floor((end - start) / period_us)).otherwise(F.lit(0)).cast("long")
    return df.select(
        "*",
        F.when(ticks > 0, F.timestamp_micros(start + period_us)).alias("first_tick"),
        F.when(ticks > 0, F.timestamp_micros(start + ticks * period_us)).alias("last_tick"),
        ticks.alias("ticks"),
    )


def rising_alerts(
    df: DataFrame, keys: Seq[str], order: str, value: str, time: str, delay_us: int,
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Alerts for values that keep rising for ``delay_us`` of ``time``.

    A row higher than the key's previous row (the first row counts as higher)
    arms a timer at ``time + delay`` unless one is armed; an equal or lower
    row disarms it. A timer fires unless a disarming row arrives strictly
    before its deadline; firing emits an alert and disarms, and a row at or
    after the deadline is handled after the firing. Pending timers fire at
    the end of input.

    Rows are cut into groups, each a disarming row followed by the rising rows
    up to the next disarming row. The timer chain of a group is a JVM
    ``aggregate`` over its sorted rows; the next group's first row ends it.
    Returns ``armed_seq``, the keys and ``alert_at``.
    """
    keys = list(keys)

    def chain(rows, o):
        d = S.neighbors(rows, o, [value], {"_tm_prev_": -1})
        prev = F.col("_tm_prev_" + value)
        d = d.withColumn("_tm_rise", prev.isNull() | (F.col(value) > prev)).withColumn("_tm_t", F.unix_micros(F.col(time)))
        return S.running(d, o, {"_tm_g": ("count", F.when(~F.col("_tm_rise"), F.lit(1)))})

    d = S.per_part(df, S.plan(df, keys, (order,), rows_per_bucket), chain)
    groups = d.groupBy(*keys, "_tm_g").agg(
        F.array_sort(F.collect_list(F.when(F.col("_tm_rise"), F.struct(F.col(order).alias("s"), F.col("_tm_t").alias("t"))))).alias("_tm_rows"),
        F.min(F.when(~F.col("_tm_rise"), F.col("_tm_t"))).alias("_tm_start"),
    )
    ends = groups.select(*keys, (F.col("_tm_g") - 1).alias("_tm_g"), F.col("_tm_start").alias("_tm_stop"))
    g = S._join_back(groups.drop("_tm_start"), ends, keys + ["_tm_g"])
    empty = F.array().cast("array<struct<armed_seq:bigint,alert_at:bigint>>")
    init = F.struct(F.lit(None).cast("bigint").alias("dl"), F.lit(None).cast("bigint").alias("armed"), empty.alias("out"))

    def step(acc, row):
        fired = acc.dl.isNotNull() & (row.t >= acc.dl)
        out = F.when(fired, F.concat(acc.out, F.array(F.struct(acc.armed.alias("armed_seq"), acc.dl.alias("alert_at"))))).otherwise(acc.out)
        idle = acc.dl.isNull() | fired
        return F.struct(
            F.when(idle, row.t + delay_us).otherwise(acc.dl).alias("dl"),
            F.when(idle, row.s).otherwise(acc.armed).alias("armed"),
            out.alias("out"),
        )

    def done(acc):
        last = F.struct(acc.armed.alias("armed_seq"), acc.dl.alias("alert_at"))
        fires = acc.dl.isNotNull() & (F.col("_tm_stop").isNull() | (F.col("_tm_stop") >= acc.dl))
        return F.when(fires, F.concat(acc.out, F.array(last))).otherwise(acc.out)

    alerts = g.select(*keys, F.explode(F.aggregate("_tm_rows", init, step, done)).alias("_tm_a"))
    return alerts.select(
        F.col("_tm_a.armed_seq").alias("armed_seq"), *keys, F.timestamp_micros(F.col("_tm_a.alert_at")).alias("alert_at")
    )
