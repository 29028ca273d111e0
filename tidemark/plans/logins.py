"""Login job: bursts of adjacent failed logins.

A row more than 20 s behind the highest event time among earlier arrivals is
dropped as late. Per user, rows are ordered by ``(event_time, seq)``. A
burst is a run of two or more failures with no other row of the user
between them whose last time minus first is under 2 s; every such run is
reported, overlapping ones included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import lateness as L
from tidemark.operators import sequencing as S
from tidemark.tables import load

KEYS, ORDER = ["user_id"], ["event_time", "seq"]
DISORDER_S = 20
WITHIN_S = 2


def failure_bursts(logins: DataFrame, within: int = WITHIN_S, ordering: S.Ordering | None = None) -> DataFrame:
    """Bursts in login rows already cleared of late arrivals.

    Failures between two other rows of a user form an island; within an
    island, each failure pairs with every later failure less than ``within``
    seconds after it, found by a range frame (time is whole seconds).
    ``ordering`` may be one planned for a table that holds all of these rows.
    """
    o = ordering or S.plan(logins, KEYS, ORDER)
    d = logins.withColumn("_fail", F.col("event_type") == "fail")
    d = S.running(d, o, {"_isl": ("count", F.when(~F.col("_fail"), F.lit(1)))})
    fo = S.finer(o, "_isl")
    f = S.number_rows(d.where("_fail").drop("_fail"), fo, "_pos")
    f = S.range_frame(f, fo, 0, within - 1, {"_reach": ("max", "_pos")})
    starts = f.where(F.col("_reach") > F.col("_pos")).select(
        "user_id", "_isl", "_pos", F.col("seq").alias("first_seq"), F.col("event_time").alias("first_time"),
        F.explode(F.sequence(F.col("_pos") + 1, F.col("_reach"))).alias("_end"),
    )
    ends = f.select("user_id", "_isl", F.col("_pos").alias("_end"), F.col("seq").alias("last_seq"), F.col("event_time").alias("last_time"))
    m = S._join_back(starts, ends, ["user_id", "_isl", "_end"], "inner")
    return m.select("user_id", "first_seq", "last_seq", "first_time", "last_time",
                    (F.col("_end") - F.col("_pos") + 1).cast("int").alias("fails"))


def login_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of two or more adjacent failed logins by one user within 2 s."""
    log = load(spark, data_dir, "login_log")
    return failure_bursts(L.drop_behind(log, "event_time", DISORDER_S), ordering=S.plan(log, KEYS, ORDER))


LOGIN_FAILURE_BURSTS_SQL = """
WITH m AS (SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM login_log),
k AS (SELECT * FROM m WHERE mx IS NULL OR event_time >= mx - 20),
i AS (SELECT *, sum(CASE WHEN event_type = 'fail' THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY event_time, seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS isl FROM k),
f AS (SELECT *, row_number() OVER (PARTITION BY user_id, isl ORDER BY event_time, seq) AS pos FROM i WHERE event_type = 'fail')
SELECT a.user_id, a.seq AS first_seq, b.seq AS last_seq, a.event_time AS first_time, b.event_time AS last_time,
       CAST(b.pos - a.pos + 1 AS INTEGER) AS fails
FROM f a JOIN f b ON a.user_id = b.user_id AND a.isl = b.isl AND b.pos > a.pos AND b.event_time - a.event_time < 2
"""
