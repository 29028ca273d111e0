"""Sensor jobs written in Spark SQL: group windows over a declared event
table, user functions called by name, and a table scanned from a catalog.

The event table is declared in SQL with a computed time column
``t = ts cut to whole seconds`` and its watermark bound ``wm``, the highest
``t`` among earlier arrivals minus 5 s. A row or window at or behind ``wm``
is late, as it would be for a bounded stream with that watermark.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import lateness as L
from tidemark.operators import sequencing as S
from tidemark.operators import udfs as U
from tidemark.plans.sensor_state import readings
from tidemark.sources import files as SF
from tidemark.tables import SCHEMAS, table_path

EVENT_TABLE_SQL = """
SELECT seq, id, ts, vc, t_s,
       timestamp_seconds(t_s) AS t,
       timestamp_seconds(max_t_before - 5) AS wm
FROM {raw}
"""


def declared_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings declared in SQL with their schema, and their event time in
    whole seconds computed there."""
    SF.declare_parquet_table(spark, "readings_src", table_path(data_dir, "sensor_readings"), SCHEMAS["sensor_readings"])
    return spark.sql("SELECT *, ts DIV 1000 AS t_s FROM readings_src")


def event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings declared as an event table with ``t`` and watermark bound ``wm``."""
    raw = L.with_max_before(declared_readings(spark, data_dir), "t_s", name="max_t_before")
    return spark.sql(EVENT_TABLE_SQL, raw=raw)


SQL_TUMBLE = """
SELECT w.start AS window_start, w.end AS window_end, sum(vc) AS sum_vc
FROM (SELECT *, window(t, '3 seconds') AS w FROM {events}) e
WHERE wm IS NULL OR w.end > wm
GROUP BY id, w
"""


def sql_tumble_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level sums in 3 s tumbling windows grouped by sensor, sensor not selected."""
    return spark.sql(SQL_TUMBLE, events=event_table(spark, data_dir))


SQL_HOP = """
SELECT id, w.start AS window_start, w.end AS window_end, sum(vc) AS sum_vc
FROM (SELECT *, window(t, '2 seconds', '1 second') AS w FROM {events}) e
WHERE wm IS NULL OR w.end > wm
GROUP BY id, w
"""


def sql_hop_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level sums per sensor in 2 s windows sliding every 1 s (size given first)."""
    return spark.sql(SQL_HOP, events=event_table(spark, data_dir))


SQL_SESSION_KEPT = "SELECT * FROM {events} WHERE wm IS NULL OR t + INTERVAL 2 SECONDS > wm"

SQL_SESSION = """
SELECT id, timestamp_seconds(session_start) AS window_start, timestamp_seconds(max(t_s) + 2) AS window_end,
       sum(vc) AS sum_vc, count(*) AS n
FROM {sessions}
GROUP BY id, session_start
"""


def sql_session_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level sum and count per sensor in sessions closed by a 2 s gap.

    Late rows are dropped and sessions grouped in SQL; each row's session
    start comes from the skew-safe gap scan, so a dominant sensor is not
    merged in one task.
    """
    from tidemark.operators.windows import session_starts

    kept = spark.sql(SQL_SESSION_KEPT, events=event_table(spark, data_dir))
    ordering = S.plan(declared_readings(spark, data_dir), ["id"], ["t_s", "seq"])
    sessions = session_starts(kept, ["id"], "t_s", "seq", 2, ordering=ordering)
    return spark.sql(SQL_SESSION, sessions=sessions)


_EVENTS_WITH_WM = """
WITH m AS (SELECT *, ts // 1000 AS t,
                  max(ts // 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5 AS wm
           FROM sensor_readings)
"""

SQL_TUMBLE_SUMS_SQL = _EVENTS_WITH_WM + """
SELECT make_timestamp((t - t % 3) * 1000000) AS window_start, make_timestamp((t - t % 3 + 3) * 1000000) AS window_end,
       CAST(sum(vc) AS BIGINT) AS sum_vc
FROM m WHERE wm IS NULL OR t - t % 3 + 3 > wm GROUP BY id, t - t % 3
"""

SQL_HOP_SUMS_SQL = _EVENTS_WITH_WM + """
, w AS (SELECT id, vc, wm, t - 1 AS s FROM m UNION ALL SELECT id, vc, wm, t AS s FROM m)
SELECT id, make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 2) * 1000000) AS window_end,
       CAST(sum(vc) AS BIGINT) AS sum_vc
FROM w WHERE wm IS NULL OR s + 2 > wm GROUP BY id, s
"""

SQL_SESSION_SUMS_SQL = _EVENTS_WITH_WM + """
, k AS (SELECT * FROM m WHERE wm IS NULL OR t + 2 > wm),
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY id ORDER BY t, seq) <= 2 THEN 0 ELSE 1 END AS new FROM k),
s AS (SELECT *, sum(new) OVER (PARTITION BY id ORDER BY t, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT id, make_timestamp(min(t) * 1000000) AS window_start, make_timestamp((max(t) + 2) * 1000000) AS window_end,
       CAST(sum(vc) AS BIGINT) AS sum_vc, count(*) AS n
FROM s GROUP BY id, sid
"""


ID_LENGTH = "SELECT seq, id, code_point_length(id) AS id_len FROM {r}"


def id_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of each sensor id in code points, through a function registered
    by name and called from SQL."""
    U.register_length(spark, "code_point_length")
    return spark.sql(ID_LENGTH, r=readings(spark, data_dir))


ID_LENGTHS_SQL = "SELECT seq, id, CAST(length(id) AS INTEGER) AS id_len FROM sensor_readings"

ID_WORDS = """
WITH pieces AS (SELECT d.id, w.pos, w.word FROM (SELECT DISTINCT id FROM {r}) d, LATERAL split_words(d.id) w)
SELECT r.seq, p.pos, p.word FROM {r} r JOIN pieces p ON r.id = p.id
"""


def id_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor id split on '_' into (pos, word) rows by a table function
    joined laterally in SQL.

    The function is deterministic, so it is called once per distinct id and
    its rows are joined back to the readings; the Python work grows with the
    number of sensors, not of readings.
    """
    U.register_split_words(spark, "split_words")
    return spark.sql(ID_WORDS, r=readings(spark, data_dir).select("seq", "id"))


ID_WORDS_SQL = """
WITH s AS (SELECT seq, id, row_number() OVER () AS rid FROM sensor_readings),
p AS (SELECT seq, rid, unnest(string_split(id, '_')) AS word, generate_subscripts(string_split(id, '_'), 1) AS x FROM s),
k AS (SELECT * FROM p WHERE word <> '')
SELECT seq, CAST(row_number() OVER (PARTITION BY rid ORDER BY x) AS INTEGER) AS pos, word FROM k
"""


def catalog_scan(spark: SparkSession, data_dir: str, database: str = "sensor_logs",
                 catalog: str = "spark_catalog") -> DataFrame:
    """Register the readings as a table in a named catalog and database, make
    both current, and scan the table by its plain name.

    Each data folder has a database of its own, ``database`` followed by a hash
    of the folder. The table is external: it points at the Parquet files and
    copies nothing. A table that is there already is used as it is, and one
    that points elsewhere raises an error. The session's own catalog and
    database are current again afterwards."""
    path = table_path(data_dir, "sensor_readings")
    database = f"{database}_{hashlib.sha256(path.encode()).hexdigest()[:12]}"
    previous = spark.catalog.currentCatalog(), spark.catalog.currentDatabase()
    spark.catalog.setCurrentCatalog(catalog)
    try:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        spark.catalog.setCurrentDatabase(database)
        spark.sql(f"CREATE TABLE IF NOT EXISTS sensor_readings USING parquet LOCATION '{path}'")
        described = spark.sql("DESCRIBE TABLE EXTENDED sensor_readings").where("col_name = 'Location'").first()
        if not described["data_type"].endswith(path.split(":")[-1].lstrip("/")):
            raise ValueError(f"{database}.sensor_readings is a table at {described['data_type']}, not {path}")
        df = spark.table("sensor_readings")
    finally:
        spark.catalog.setCurrentCatalog(previous[0])
        spark.catalog.setCurrentDatabase(previous[1])
    return df.select("seq", "id", "ts", "vc", F.col("pt").cast("timestamp").alias("pt"))


CATALOG_SCAN_SQL = "SELECT seq, id, ts, vc, pt FROM sensor_readings"
