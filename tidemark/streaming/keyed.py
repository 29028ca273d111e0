"""Operators that keep state for each sensor (``transformWithStateInPandas``).

Each takes a stream of readings and returns a stream. They need the RocksDB
state store, which :func:`tidemark.streaming.live.start` sets for the job. Rows
of one micro-batch are applied in ``seq`` order.
"""

from __future__ import annotations

from bisect import insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor


def _in_order(rows) -> pd.DataFrame:
    return pd.concat(list(rows)).sort_values("seq")


class _Peaks(StatefulProcessor):
    """The highest levels so far, falling, as list state."""

    def __init__(self, size: int):
        self.size = size

    def init(self, handle):
        self.top = handle.getListState("top", "vc int")

    def handleInputRows(self, key, rows, timerValues):
        pdf = _in_order(rows)
        top, lists = [v for (v,) in self.top.get()] if self.top.exists() else [], []
        for vc in pdf["vc"].tolist():
            if len(top) < self.size or vc > top[-1]:
                top = [*top]
                insort(top, vc, key=lambda v: -v)
                del top[self.size :]
            lists.append(top)
        self.top.put([(int(v),) for v in top])
        yield pd.DataFrame({"seq": pdf["seq"], "id": key[0], "top": lists})

    def close(self):
        pass


def peaks(readings: DataFrame, size: int = 3) -> DataFrame:
    """After each reading, the sensor's ``size`` highest levels so far, falling,
    repeated values kept. Readings without a level are passed over."""
    levels = readings.where(F.col("vc").isNotNull()).select("seq", "id", "vc")
    return levels.groupBy("id").transformWithStateInPandas(_Peaks(size), "seq bigint, id string, top array<int>", "Append", "None")


class _Level(StatefulProcessor):
    """The level in force and the event time it is from."""

    def init(self, handle):
        self.current = handle.getValueState("current", "ts long, vc int")

    def handleInputRows(self, key, rows, timerValues):
        pdf = _in_order(rows)
        ts, vc, seq = (pdf[c].to_numpy() for c in ("ts", "vc", "seq"))
        known = self.current.get() if self.current.exists() else None
        before = np.maximum.accumulate(np.append(known[0] if known else np.iinfo(np.int64).min, ts))[:-1]
        newer = ts >= before
        if newer.any():
            ts, vc, seq = ts[newer], vc[newer], seq[newer]
            old = np.append(known[1] if known else vc[0], vc[:-1])
            moved = old != vc
            self.current.update((int(ts[-1]), int(vc[-1])))
            first = slice(0, 0 if known else 1)  # a new sensor leaves no level
            yield pd.DataFrame({
                "seq": np.concatenate([seq[first], seq[moved], seq[moved]]),
                "vc": np.concatenate([vc[first], old[moved], vc[moved]]).astype("int32"),
                "change": np.repeat([1, -1, 1], [len(seq[first]), moved.sum(), moved.sum()]),
            })

    def close(self):
        pass


def level_changes(readings: DataFrame) -> DataFrame:
    """Changes to the number of sensors at each level: ``change`` is -1 for the
    level that a sensor leaves and 1 for the one it comes to.

    A sensor stands at the level with its latest event time, of several the one
    that arrived last. Older readings that arrive late change nothing."""
    levels = readings.where(F.col("vc").isNotNull()).select("seq", "id", "ts", "vc")
    return levels.groupBy("id").transformWithStateInPandas(_Level(), "seq bigint, vc int, change bigint", "Append", "None")


class _Timers(StatefulProcessor):
    """Deadlines in microseconds that have not passed. Spark's timers count
    milliseconds and are set at the next whole one."""

    def init(self, handle):
        self.handle = handle
        self.pending = handle.getListState("pending", "id string, fire_at long")

    def handleInputRows(self, key, rows, timerValues):
        now = timerValues.getCurrentProcessingTimeInMs() * 1000
        for pdf in rows:
            pdf = pdf[["id", "fire_at"]]
            passed = pdf["fire_at"] <= now
            if not passed.all():
                coming = pdf[~passed]
                self.pending.appendList(list(coming.itertuples(index=False, name=None)))
                for at in np.unique(-(-coming["fire_at"].to_numpy() // 1000)).tolist():
                    self.handle.registerTimer(at)
            if passed.any():
                yield pdf[passed]

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        until = expiredTimerInfo.getExpiryTimeInMs() * 1000
        pending = list(self.pending.get()) if self.pending.exists() else []
        due, later = [t for t in pending if t[1] <= until], [t for t in pending if t[1] > until]
        if later:
            self.pending.put(later)
        else:
            self.pending.clear()
        if due:
            yield pd.DataFrame(due, columns=["id", "fire_at"])

    def close(self):
        pass


def arrival_timers(readings: DataFrame, delay_us: int = 5_000_000, groups: int = 1024) -> DataFrame:
    """A processing-time timer ``delay_us`` after the arrival ``pt`` of each
    reading: one row when it fires, with its deadline.

    Equal deadlines of a sensor are one timer, also if one is set again after it
    fired: deadlines are remembered in the state of ``dropDuplicates``. A deadline
    that has passed fires at once, others when the clock reaches them, whether or
    not more readings come.

    Timers are dealt over ``groups`` keys by a hash of sensor and deadline, so
    neither many sensors nor a busy one make a batch slow."""
    deadlines = readings.select("id", (F.unix_micros("pt") + delay_us).alias("fire_at")).dropDuplicates(["id", "fire_at"])
    dealt = deadlines.withColumn("part", F.pmod(F.xxhash64("id", "fire_at"), F.lit(groups)))
    fired = dealt.groupBy("part").transformWithStateInPandas(_Timers(), "id string, fire_at long", "Append", "ProcessingTime")
    return fired.select("id", F.timestamp_micros("fire_at").alias("fire_at"))
