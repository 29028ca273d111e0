"""Sensor jobs over windows: event-time windows with watermarks and late
data, arrival-time windows, sessions, count windows, OVER frames and timers.

Event time ``ts`` is epoch milliseconds; arrival time ``pt`` is a timestamp.
``M`` is the highest event time among earlier arrivals over all sensors; a
watermark of ``d`` bounded disorder drops or re-fires rows exactly as a
bounded stream would when it ends.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.records import floor_to
from tidemark.operators import lateness as L
from tidemark.operators import sequencing as S
from tidemark.operators import state as ST
from tidemark.operators import udfs as U
from tidemark.operators import windows as W
from tidemark.plans.sensor_state import readings, readings_with_level
from tidemark.session import new_run_folder
from tidemark.sinks.files import stored

M = L.MAX_BEFORE


def tumbling_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in 5 s event-time windows; a row whose window end is
    at or behind the highest earlier time is dropped (no disorder tolerated)."""
    d = L.with_max_before(readings(spark, data_dir), "ts")
    start = floor_to("ts", 5000)
    d = d.withColumn("_s", start).where(F.col(M).isNull() | (F.col(M) < F.col("_s") + 5000))
    g = d.groupBy("id", "_s").agg(F.count(F.lit(1)).alias("n"))
    return g.select("id", F.timestamp_millis("_s").alias("window_start"), F.timestamp_millis(F.col("_s") + 5000).alias("window_end"), "n")


TUMBLING_EVENT_COUNTS_SQL = """
WITH m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx,
                  ts - ts % 5000 AS s FROM sensor_readings)
SELECT id, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 5000) * 1000) AS window_end, count(*) AS n
FROM m WHERE mx IS NULL OR mx < s + 5000 GROUP BY id, s
"""


def sliding_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in 6 s event-time windows every 3 s, 2 s disorder
    tolerated, each of a row's two windows judged on its own."""
    d = L.with_max_before(readings(spark, data_dir), "ts")
    first = floor_to("ts", 3000)
    d = d.withColumn("_s", F.explode(F.array(first - 3000, first)))
    d = d.where(F.col(M).isNull() | (F.col(M) - 2000 < F.col("_s") + 6000))
    g = d.groupBy("id", "_s").agg(F.count(F.lit(1)).alias("n"))
    return g.select("id", F.timestamp_millis("_s").alias("window_start"), F.timestamp_millis(F.col("_s") + 6000).alias("window_end"), "n")


SLIDING_EVENT_COUNTS_SQL = """
WITH m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx,
                  ts - ts % 3000 AS f FROM sensor_readings),
w AS (SELECT id, mx, f - 3000 AS s FROM m UNION ALL SELECT id, mx, f AS s FROM m)
SELECT id, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 6000) * 1000) AS window_end, count(*) AS n
FROM w WHERE mx IS NULL OR mx - 2000 < s + 6000 GROUP BY id, s
"""


def session_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in event-time sessions closed by a 5 s gap, rows
    further than 2 s behind the session they would extend dropped as late."""
    r = readings(spark, data_dir)
    d = L.with_max_before(r, "ts")
    d = d.where(F.col(M).isNull() | (F.col("ts") + 5000 > F.col(M) - 2000)).drop(M)
    s = W.session_starts(d, ["id"], "ts", "seq", 5000, ordering=S.plan(r, ["id"], ["ts", "seq"]))
    g = s.groupBy("id", "session_start").agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("_last"))
    return g.select("id", F.timestamp_millis("session_start").alias("window_start"),
                    F.timestamp_millis(F.col("_last") + 5000).alias("window_end"), "n")


SESSION_EVENT_COUNTS_SQL = """
WITH m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM sensor_readings),
k AS (SELECT * FROM m WHERE mx IS NULL OR ts + 5000 > mx - 2000),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) IS NULL
                      OR ts - lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) > 5000 THEN 1 ELSE 0 END AS new FROM k),
s AS (SELECT *, sum(new) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT id, make_timestamp(min(ts) * 1000) AS window_start, make_timestamp((max(ts) + 5000) * 1000) AS window_end, count(*) AS n
FROM s GROUP BY id, sid
"""


def tumbling_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in 10 s arrival-time windows."""
    return W.tumbling(readings(spark, data_dir), ["id"], "pt", "10 seconds", [F.count(F.lit(1)).alias("n")])


TUMBLING_ARRIVAL_COUNTS_SQL = """
WITH b AS (SELECT id, epoch_us(pt) - epoch_us(pt) % 10000000 AS s FROM sensor_readings)
SELECT id, make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end, count(*) AS n FROM b GROUP BY id, s
"""


def sliding_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in 6 s arrival-time windows every 3 s."""
    return W.sliding(readings(spark, data_dir), ["id"], "pt", "6 seconds", "3 seconds", [F.count(F.lit(1)).alias("n")])


SLIDING_ARRIVAL_COUNTS_SQL = """
WITH b AS (SELECT id, epoch_us(pt) - epoch_us(pt) % 3000000 AS f FROM sensor_readings),
w AS (SELECT id, f - 3000000 AS s FROM b UNION ALL SELECT id, f AS s FROM b)
SELECT id, make_timestamp(s) AS window_start, make_timestamp(s + 6000000) AS window_end, count(*) AS n FROM w GROUP BY id, s
"""


def session_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in arrival-time sessions closed by 5 s without arrivals."""
    d = readings(spark, data_dir).withColumn("_t", F.unix_micros("pt"))
    s = W.session_starts(d, ["id"], "_t", "seq", 5_000_000)
    g = s.groupBy("id", "session_start").agg(F.count(F.lit(1)).alias("n"), F.max("_t").alias("_last"))
    return g.select("id", F.timestamp_micros("session_start").alias("window_start"),
                    F.timestamp_micros(F.col("_last") + 5_000_000).alias("window_end"), "n")


SESSION_ARRIVAL_COUNTS_SQL = """
WITH k AS (SELECT id, seq, epoch_us(pt) AS t FROM sensor_readings),
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY id ORDER BY t, seq) <= 5000000 THEN 0 ELSE 1 END AS new FROM k),
s AS (SELECT *, sum(new) OVER (PARTITION BY id ORDER BY t, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT id, make_timestamp(min(t)) AS window_start, make_timestamp(max(t) + 5000000) AS window_end, count(*) AS n
FROM s GROUP BY id, sid
"""


def dynamic_gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-time sessions per sensor where each reading's level, in seconds,
    sets its own gap: reading intervals ``[pt, pt + vc s)`` that overlap or
    touch merge."""
    d = readings(spark, data_dir).where(F.col("vc") > 0)
    d = d.withColumn("_a", F.unix_micros("pt")).withColumn("_b", F.col("_a") + F.col("vc").cast("long") * 1_000_000)
    s = W.interval_sessions(d, ["id"], "_a", "_b", "seq")
    g = s.groupBy("id", "session_start").agg(F.count(F.lit(1)).alias("n"), F.max("_b").alias("_end"))
    return g.select("id", F.timestamp_micros("session_start").alias("window_start"), F.timestamp_micros("_end").alias("window_end"), "n")


DYNAMIC_GAP_SESSIONS_SQL = """
WITH k AS (SELECT id, seq, epoch_us(pt) AS a, epoch_us(pt) + CAST(vc AS BIGINT) * 1000000 AS b FROM sensor_readings WHERE vc > 0),
g AS (SELECT *, CASE WHEN a <= max(b) OVER (PARTITION BY id ORDER BY a, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                THEN 0 ELSE 1 END AS new FROM k),
s AS (SELECT *, sum(new) OVER (PARTITION BY id ORDER BY a, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT id, make_timestamp(min(a)) AS window_start, make_timestamp(max(b)) AS window_end, count(*) AS n FROM s GROUP BY id, sid
"""


def arrival_window_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level sum per sensor in 20 s arrival-time windows, as a 64-bit integer."""
    agg = F.coalesce(F.sum(F.col("vc").cast("long")), F.lit(0).cast("long")).alias("sum_vc")
    return W.tumbling(readings(spark, data_dir), ["id"], "pt", "20 seconds", [agg])


ARRIVAL_WINDOW_SUMS_SQL = """
WITH b AS (SELECT id, vc, epoch_us(pt) - epoch_us(pt) % 20000000 AS s FROM sensor_readings)
SELECT id, make_timestamp(s) AS window_start, make_timestamp(s + 20000000) AS window_end,
       CAST(coalesce(sum(vc), 0) AS BIGINT) AS sum_vc FROM b GROUP BY id, s
"""


def arrival_window_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 20 s arrival window: the first reading's ts, and its level
    minus all later levels in the window (an ordered fold)."""
    d = readings_with_level(spark, data_dir)
    first = F.min_by(F.struct("ts", "vc"), "seq")
    g = W.tumbling(d, ["id"], "pt", "20 seconds", [first.alias("_f"), F.sum(F.col("vc").cast("long")).alias("_s")])
    return g.select("id", "window_start", "window_end", F.col("_f.ts").alias("ts"),
                    (F.col("_f.vc").cast("long") * 2 - F.col("_s")).alias("vc"))


ARRIVAL_WINDOW_FOLD_SQL = """
WITH b AS (SELECT id, seq, ts, vc, epoch_us(pt) - epoch_us(pt) % 20000000 AS s FROM sensor_readings WHERE vc IS NOT NULL)
SELECT id, make_timestamp(s) AS window_start, make_timestamp(s + 20000000) AS window_end,
       arg_min(ts, seq) AS ts, CAST(2 * arg_min(vc, seq) - sum(vc) AS BIGINT) AS vc FROM b GROUP BY id, s
"""


def apply_to_windows(rows: DataFrame, size: str, fn: Callable[[str, pd.Timestamp, pd.Timestamp, pd.DataFrame], pd.DataFrame],
                     schema: str) -> DataFrame:
    """Call ``fn(sensor, start, end, readings)`` once for each sensor's window
    of arrival time, the readings in arrival order, and return what it emits."""
    d = W.tag_window(rows, "pt", size).drop("pt")

    def per_window(window: pd.DataFrame) -> pd.DataFrame:
        return fn(window["id"].iat[0], window["window_start"].iat[0], window["window_end"].iat[0], window)

    return U.apply_sorted_groups(d, ["id", "window_start"], ["seq"], per_window, schema)


def arrival_window_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """A function sees each sensor's 20 s arrival window with its bounds and
    all its readings, and emits one row per reading."""
    schema = "id string, window_start timestamp, window_end timestamp, seq bigint, vc int"
    return apply_to_windows(readings(spark, data_dir).select("id", "pt", "seq", "vc"), "20 seconds", lambda sensor, start, end, rows: rows, schema).select(
        "id", "window_start", "window_end", "seq", "vc")


def global_arrival_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading tagged with its 20 s arrival window, all sensors together."""
    d = W.tag_window(readings(spark, data_dir), "pt", "20 seconds")
    return d.select("window_start", "window_end", "seq", "id", "ts", "vc")


GLOBAL_ARRIVAL_WINDOW_SQL = """
SELECT make_timestamp(epoch_us(pt) - epoch_us(pt) % 20000000) AS window_start,
       make_timestamp(epoch_us(pt) - epoch_us(pt) % 20000000 + 20000000) AS window_end, seq, id, ts, vc FROM sensor_readings
"""


def count_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level sum over each complete block of five readings per sensor."""
    return W.count_tumble(readings_with_level(spark, data_dir), ["id"], ["seq"], "vc", 5)


COUNT_BLOCKS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS r FROM sensor_readings WHERE vc IS NOT NULL)
SELECT id, CAST((r - 1) // 5 AS BIGINT) AS window_no, min(seq) AS first_seq, max(seq) AS last_seq, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM r GROUP BY id, (r - 1) // 5 HAVING count(*) = 5
"""


def count_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every second reading of a sensor, the sum of its last five levels."""
    return W.count_slide(readings_with_level(spark, data_dir), ["id"], ["seq"], "vc", 5, 2).select("id", "r", "sum_vc")


COUNT_SLIDING_SQL = """
SELECT id, r, sum_vc FROM (
  SELECT id, row_number() OVER w AS r,
         CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS BIGINT) AS sum_vc
  FROM sensor_readings WHERE vc IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY seq)) WHERE r % 2 = 0
"""


def count_sliding_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows of three readings every two readings per sensor, full windows only."""
    return W.count_slide(readings_with_level(spark, data_dir), ["id"], ["seq"], "vc", 3, 2, full_only=True).select("id", "r", "sum_vc")


COUNT_SLIDING_FULL_SQL = """
SELECT id, r, sum_vc FROM (
  SELECT id, row_number() OVER w AS r,
         CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS sum_vc
  FROM sensor_readings WHERE vc IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY seq)) WHERE r >= 3 AND (r - 3) % 2 = 0
"""


def over_three_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, level sum over the current and two preceding readings in event-time order."""
    r = W.rows_frame(readings(spark, data_dir), ["id"], ["ts", "seq"], "vc", 2)
    return r.select("seq", "id", "ts", "vc", "sum_vc")


OVER_THREE_ROWS_SQL = """
SELECT seq, id, ts, vc, CAST(sum(vc) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS sum_vc
FROM sensor_readings
"""


def over_named_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum of levels sharing one frame: this reading and the one before."""
    r = W.rows_frame(readings(spark, data_dir), ["id"], ["ts", "seq"], "vc", 1)
    return r.select("seq", "id", "vc", "cnt", "sum_vc")


OVER_NAMED_PAIR_SQL = """
SELECT seq, id, vc, count(vc) OVER w AS cnt, CAST(sum(vc) OVER w AS BIGINT) AS sum_vc FROM sensor_readings
WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)
"""


def over_two_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, level sum over readings in the preceding 2 s of event time, ends included."""
    r = W.range_sum(readings(spark, data_dir), ["id"], ["ts", "seq"], "vc", -2000, 0)
    return r.select("seq", "id", "ts", "vc", "sum_vc")


OVER_TWO_SECONDS_SQL = """
SELECT seq, id, ts, vc, CAST(sum(vc) OVER (PARTITION BY id ORDER BY ts RANGE BETWEEN 2000 PRECEDING AND CURRENT ROW) AS BIGINT) AS sum_vc
FROM sensor_readings
"""


def over_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, cumulative level in event-time order; equal times share a result."""
    r = W.cumulative_with_peers(readings(spark, data_dir), ["id"], ["ts", "seq"], "vc")
    return r.select("seq", "id", "ts", "vc", "sum_vc")


OVER_CUMULATIVE_SQL = """
SELECT seq, id, ts, vc, CAST(sum(vc) OVER (PARTITION BY id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS sum_vc
FROM sensor_readings
"""


def watermark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with the watermark it met and left (2 s disorder, per-row advance)."""
    r = L.watermark_audit(readings(spark, data_dir), "ts", 2000)
    return r.select("seq", "id", "ts", "wm_before", "wm_after", "late")


WATERMARK_AUDIT_SQL = """
WITH m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM sensor_readings)
SELECT seq, id, ts, mx - 2001 AS wm_before, greatest(coalesce(mx, ts), ts) - 2001 AS wm_after,
       coalesce(ts <= mx - 2001, false) AS late FROM m
"""


def late_data_windows(spark: SparkSession, data_dir: str, side: bool = False) -> DataFrame:
    """Readings per sensor in 5 s event-time windows with 2 s disorder and 2 s
    allowed lateness. With ``side`` the too-late rows are returned instead."""
    d = L.with_max_before(readings(spark, data_dir), "ts").withColumn("_s", floor_to("ts", 5000))
    d = d.withColumn("_class", L.window_class(F.col("_s") + 5000, 2000, 2000))
    if side:
        return d.where(F.col("_class") == "too_late").select("seq", "id", "ts", "vc")
    g = d.where(F.col("_class") != "too_late").groupBy("id", "_s").agg(F.count(F.lit(1)).alias("n"))
    return g.select("id", F.timestamp_millis("_s").alias("window_start"), F.timestamp_millis(F.col("_s") + 5000).alias("window_end"), "n")


def late_data_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The too-late readings of :func:`late_data_windows`, unchanged."""
    return late_data_windows(spark, data_dir, side=True)


LATE_DATA_WINDOWS_SQL = """
WITH m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx,
                  ts - ts % 5000 AS s FROM sensor_readings)
SELECT id, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 5000) * 1000) AS window_end, count(*) AS n
FROM m WHERE mx IS NULL OR mx - 2000 < s + 5000 + 2000 GROUP BY id, s
"""


def late_data_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The firings of the 5 s windows of :func:`late_data_windows`: one when
    the watermark passes the window end, with the on-time count (``firing``
    0), and one for each accepted late row, with the count so far and the
    row's ``late_seq``. A window with only late rows first fires at its first
    late row."""
    f = L.window_firings(readings(spark, data_dir), ["id"], "ts", 5000, 2000, 2000)
    return f.select("id", F.timestamp_millis("_start").alias("window_start"), F.timestamp_millis(F.col("_start") + 5000).alias("window_end"),
                    "firing", "n", F.col("late_seq"))


LATE_DATA_FIRINGS_SQL = """
WITH m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx,
                  ts - ts % 5000 AS s FROM sensor_readings),
c AS (SELECT *, CASE WHEN mx IS NULL OR mx - 2000 < s + 5000 THEN 'on_time'
                     WHEN mx - 2000 < s + 7000 THEN 'late' ELSE 'too_late' END AS cls FROM m),
o AS (SELECT id, s, count(*) FILTER (WHERE cls = 'on_time') AS n0 FROM c WHERE cls <> 'too_late' GROUP BY id, s),
l AS (SELECT id, s, seq, row_number() OVER (PARTITION BY id, s ORDER BY seq) AS k FROM c WHERE cls = 'late')
SELECT id, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 5000) * 1000) AS window_end,
       0 AS firing, n0 AS n, CAST(NULL AS BIGINT) AS late_seq FROM o WHERE n0 > 0
UNION ALL
SELECT l.id, make_timestamp(l.s * 1000), make_timestamp((l.s + 5000) * 1000), CAST(l.k AS INTEGER), o.n0 + l.k, l.seq
FROM l JOIN o USING (id, s)
"""


LATE_SIDE_OUTPUT_SQL = """
WITH m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx,
                  ts - ts % 5000 AS s FROM sensor_readings)
SELECT seq, id, ts, vc FROM m WHERE mx - 2000 >= s + 5000 + 2000
"""


def event_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time timers 5 s after each reading; equal deadlines of a sensor fire once."""
    return ST.timers(readings(spark, data_dir), ["id"], "ts", 5000)


EVENT_TIMERS_SQL = "SELECT DISTINCT id, ts + 5000 AS fire_at FROM sensor_readings"


def arrival_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing-time timers 5 s after each arrival, per sensor."""
    return ST.timers(readings(spark, data_dir), ["id"], "pt", "5 seconds")


ARRIVAL_TIMERS_SQL = "SELECT DISTINCT id, make_timestamp(epoch_us(pt) + 5000000) AS fire_at FROM sensor_readings"


def heartbeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading starts a 200 ms timer that re-arms itself; ticks are
    counted up to the last arrival of the log."""
    r = readings(spark, data_dir)
    horizon = r.agg(F.max("pt").alias("_horizon"))
    d = r.crossJoin(F.broadcast(horizon))
    t = ST.heartbeat_ticks(d, ["id"], "pt", 200_000, F.col("_horizon"))
    return t.select("seq", "id", "first_tick", "last_tick", "ticks")


HEARTBEAT_SQL = """
WITH h AS (SELECT max(epoch_us(pt)) AS e FROM sensor_readings),
k AS (SELECT seq, id, epoch_us(pt) AS s, CAST(floor((h.e - epoch_us(pt)) / 200000) AS BIGINT) AS ticks FROM sensor_readings, h)
SELECT seq, id, CASE WHEN ticks > 0 THEN make_timestamp(s + 200000) END AS first_tick,
       CASE WHEN ticks > 0 THEN make_timestamp(s + ticks * 200000) END AS last_tick, ticks FROM k
"""

ARRIVAL_WINDOW_APPLY_SQL = """
SELECT id, make_timestamp(epoch_us(pt) - epoch_us(pt) % 20000000) AS window_start,
       make_timestamp(epoch_us(pt) - epoch_us(pt) % 20000000 + 20000000) AS window_end, seq, vc FROM sensor_readings
"""


def rising_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts when a sensor's level keeps rising for 10 s of arrival time. All
    readings go to the main output and the alerts to another beside it."""
    folder = new_run_folder(spark, "rising-alerts")
    stored(readings(spark, data_dir), f"{folder}/main")
    alerts = ST.rising_alerts(readings_with_level(spark, data_dir), ["id"], "seq", "vc", "pt", 10_000_000)
    return stored(alerts, f"{folder}/alerts")
