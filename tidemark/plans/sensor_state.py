"""Sensor jobs: totals, running aggregates, top-k, keyed state and routing.

Each job reads ``sensor_readings`` (and ``control_values`` for routing) from
a folder of Parquet logs and returns its result frame. Readings are keyed by
sensor id as exact text and taken in arrival (``seq``) order unless stated.
The ``*_SQL`` constants state the same results in plain SQL over tables of
the same names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import aggregates as A
from tidemark.operators import joins as J
from tidemark.operators import partitioning as P
from tidemark.operators import state as ST
from tidemark.operators import transforms as T
from tidemark.session import new_run_folder
from tidemark.sinks.files import stored
from tidemark.tables import load


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "sensor_readings")


def readings_with_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that carry a water level; a null level is ignored by the
    rolling operators."""
    return readings(spark, data_dir).where(F.col("vc").isNotNull())


def total_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total water level per sensor, re-deliveries and glitch values included."""
    return A.group_total(readings(spark, data_dir), ["id"], "vc", "total")


TOTAL_LEVEL_SQL = "SELECT id, CAST(sum(vc) AS BIGINT) AS total FROM sensor_readings GROUP BY id"


def running_level_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative level per sensor after each reading."""
    r = A.running_total(readings_with_level(spark, data_dir), ["id"], ["seq"], "vc", "running_sum")
    return r.select("seq", "id", "vc", "running_sum")


RUNNING_LEVEL_SUM_SQL = """
SELECT seq, id, vc, CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_sum
FROM sensor_readings WHERE vc IS NOT NULL
"""


def running_level_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running maximum level per sensor; ts stays that of the sensor's first reading."""
    r = A.running_max_keep_first(readings_with_level(spark, data_dir), ["id"], ["seq"], "vc", ["ts"])
    return r.select("seq", "id", "ts", "vc")


RUNNING_LEVEL_MAX_SQL = """
SELECT seq, id,
       first_value(ts) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ts,
       max(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vc
FROM sensor_readings WHERE vc IS NOT NULL
"""


def running_level_max_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each reading, the record with the highest level so far, ties to the latest."""
    r = A.running_max_by(readings_with_level(spark, data_dir), ["id"], ["seq"], "vc", "seq", ["ts"])
    return r.select("seq", "id", "max_seq", F.col("max_ts").alias("ts"), F.col("max_vc").alias("vc"))


RUNNING_LEVEL_MAX_RECORD_SQL = """
WITH r AS (
  SELECT seq, id, max({'vc': vc, 'seq': seq, 'ts': ts}) OVER (PARTITION BY id ORDER BY seq
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM sensor_readings WHERE vc IS NOT NULL)
SELECT seq, id, best.seq AS max_seq, best.ts AS ts, best.vc AS vc FROM r
"""


def running_level_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold per sensor keeping the first ts and summing levels."""
    r = A.running_fold_first_sum(readings_with_level(spark, data_dir), ["id"], ["seq"], "ts", "vc")
    return r.select("seq", "id", "ts", "vc")


RUNNING_LEVEL_FOLD_SQL = """
SELECT seq, id,
       first_value(ts) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ts,
       CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS vc
FROM sensor_readings WHERE vc IS NOT NULL
"""


def running_level_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean level per sensor from a (sum, count) accumulator."""
    r = A.running_mean(readings_with_level(spark, data_dir), ["id"], ["seq"], "vc", "avg_vc")
    return r.select("seq", "id", "avg_vc")


RUNNING_LEVEL_MEAN_SQL = """
SELECT seq, id,
       CAST(sum(vc) OVER w AS DOUBLE) / count(vc) OVER w AS avg_vc
FROM sensor_readings WHERE vc IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def level_sum_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running level sum per sensor as retractions and additions."""
    r = A.changelog(readings_with_level(spark, data_dir), ["id"], ["seq"], "vc", "total")
    return r.select("seq", "is_add", "id", "total")


LEVEL_SUM_CHANGELOG_SQL = """
WITH r AS (
  SELECT seq, id, vc,
         CAST(sum(vc) OVER w AS BIGINT) AS s, row_number() OVER w AS n
  FROM sensor_readings WHERE vc IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, true AS is_add, id, s AS total FROM r
UNION ALL
SELECT seq, false AS is_add, id, s - vc AS total FROM r WHERE n > 1
"""


def mean_level_user_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean level per sensor through a user aggregate with a (sum, count) state."""
    return A.apply_user_aggregate(readings(spark, data_dir), ["id"], "vc", A.MeanAggregate(), "avg_vc")


MEAN_LEVEL_SQL = "SELECT id, CAST(sum(vc) AS DOUBLE) / count(vc) AS avg_vc FROM sensor_readings GROUP BY id"


def top_two_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top two levels per sensor with ranks; a tie at the top fills both ranks."""
    return A.top_k_ranked(readings(spark, data_dir), ["id"], "vc", k=2).select("id", "rank", "vc")


TOP_TWO_LEVELS_SQL = """
SELECT id, CAST(rank AS INTEGER) AS rank, vc FROM (
  SELECT id, vc, row_number() OVER (PARTITION BY id ORDER BY vc DESC) AS rank
  FROM sensor_readings WHERE vc IS NOT NULL) WHERE rank <= 2
"""


def running_top_three(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each reading, the sensor's three highest levels so far, descending."""
    r = A.running_top3(readings_with_level(spark, data_dir), ["id"], ["seq"], "vc", "top3")
    return r.select("seq", "id", "top3")


RUNNING_TOP_THREE_SQL = """
SELECT seq, id, list_slice(list_reverse_sort(list(vc) OVER (PARTITION BY id ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)), 1, 3) AS top3
FROM sensor_readings WHERE vc IS NOT NULL
"""


def jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose level differs from the sensor's previous one by more than 10."""
    r = ST.jump_alerts(readings_with_level(spark, data_dir), ["id"], ["seq"], "vc", 10)
    return r.select("seq", "id", "prev_vc", "vc")


JUMP_ALERTS_SQL = """
SELECT seq, id, prev_vc, vc FROM (
  SELECT seq, id, vc, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev_vc
  FROM sensor_readings WHERE vc IS NOT NULL) WHERE abs(vc - prev_vc) > 10
"""


def first_seen_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every reading, the first reading with the same sensor and level."""
    r = ST.first_seen(readings_with_level(spark, data_dir), ["id", "vc"], "seq", ["ts"])
    return r.select("seq", "id", "vc", "first_seq", "first_ts")


FIRST_SEEN_LEVEL_SQL = """
SELECT seq, id, vc,
       first_value(seq) OVER w AS first_seq, first_value(ts) OVER w AS first_ts
FROM sensor_readings WHERE vc IS NOT NULL
WINDOW w AS (PARTITION BY id, vc ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop repeated levels per sensor, keeping the first reading of each level."""
    r = ST.first_of_each(readings_with_level(spark, data_dir), ["id", "vc"], "seq", ["ts"])
    return r.select("seq", "id", "ts", "vc")


DISTINCT_LEVELS_SQL = """
SELECT seq, id, ts, vc FROM (
  SELECT *, row_number() OVER (PARTITION BY id, vc ORDER BY seq) AS n
  FROM sensor_readings WHERE vc IS NOT NULL) WHERE n = 1
"""


def level_alert_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading under 'main'; readings above level 5 also under 'alert'.
    One pass writes both outputs, each to the folder of its label."""
    r = T.with_side_output(readings(spark, data_dir), F.col("vc") > 5)
    return stored(r.select("seq", "output", "id", "ts", "vc"), new_run_folder(spark, "alerts"), "output")


LEVEL_ALERT_OUTPUTS_SQL = """
SELECT seq, 'main' AS output, id, ts, vc FROM sensor_readings
UNION ALL
SELECT seq, 'alert' AS output, id, ts, vc FROM sensor_readings WHERE vc > 5
"""


def routes(readings: DataFrame) -> DataFrame:
    """Replace the setting ``value`` that applies to each reading by the
    ``route`` it stands for."""
    value = F.col("value")
    route = F.when(value == "1", F.lit("logic_1")).when(value == "2", F.lit("logic_2")).otherwise(F.lit("default"))
    return readings.withColumn("route", route).drop("value")


def routed_by_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each reading by the control setting in force at its event time."""
    ctl = load(spark, data_dir, "control_values")
    r = J.control_asof(readings(spark, data_dir), ctl, "ts", "set_at", "change_id", "value", "setting")
    return routes(r.select("seq", "id", "ts", F.col("setting").alias("value")))


ROUTED_BY_CONTROL_SQL = """
SELECT r.seq, r.id, r.ts,
  CASE c.value WHEN '1' THEN 'logic_1' WHEN '2' THEN 'logic_2' ELSE 'default' END AS route
FROM sensor_readings r
LEFT JOIN LATERAL (
  SELECT value FROM control_values c WHERE c.set_at <= r.ts
  ORDER BY set_at DESC, change_id DESC LIMIT 1) c ON true
"""


def partitioned_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings hash-partitioned by sensor id into 16 parts."""
    return P.by_key(readings(spark, data_dir), 16, ["id"]).select("seq", "id", "part")


def partitioned_at_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings spread over 16 parts by a seeded hash of their arrival number."""
    return P.at_random(readings(spark, data_dir), 16, "seq").select("seq", "id", "part")


def partitioned_evenly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings dealt round robin over 16 parts."""
    return P.round_robin(readings(spark, data_dir), 16).select("seq", "id", "part")


def level_plus_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row in, one row out: each reading's level plus one."""
    r = T.map_rows(readings(spark, data_dir), vc_plus_one=F.col("vc").cast("long") + 1)
    return r.select("seq", "id", "vc_plus_one")


LEVEL_PLUS_ONE_SQL = "SELECT seq, id, CAST(vc AS BIGINT) + 1 AS vc_plus_one FROM sensor_readings"


def id_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row in, one row per non-empty piece of the id split on '_'."""
    return T.flat_map_split(readings(spark, data_dir), "id", "_", "piece").select("seq", "piece")


ID_PIECES_SQL = """
SELECT seq, piece FROM (SELECT seq, unnest(string_split(id, '_')) AS piece FROM sensor_readings) WHERE piece <> ''
"""


def even_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose level is even: a row filter by a predicate on the value."""
    return T.filter_project(readings(spark, data_dir), F.pmod(F.col("vc"), F.lit(2)) == 0, ["seq", "id", "vc"])


EVEN_LEVELS_SQL = "SELECT seq, id, vc FROM sensor_readings WHERE vc % 2 = 0"


def top_two_table_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top two levels per sensor through a user table aggregate with a
    mergeable two-value state, one row per value with its rank."""
    a = A.apply_user_aggregate(readings(spark, data_dir), ["id"], "vc", A.TopTwoAggregate(), "top")
    e = a.select("id", F.posexplode("top").alias("pos", "v"))
    return e.select("id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("v").cast("int").alias("vc"))


def running_sum_by_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative level per sensor through a keyed process function that keeps
    the running sum as its state."""
    from tidemark.operators.udfs import keyed_process

    def step(total, rows):
        sums = rows["vc"].astype("int64").cumsum() + total
        out = rows[["seq", "id", "vc"]].assign(running_sum=sums)
        return int(sums.iloc[-1]), out

    return keyed_process(readings_with_level(spark, data_dir), ["id"], ["seq"], step, lambda: 0,
                         "seq bigint, id string, vc int, running_sum bigint")
