"""Jobs that write: repeated loads, user writers that fail, and functions
called once per window or task."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tidemark.operators import udfs
from tidemark.plans import reports, sensor_windows, shop
from tidemark.sinks import stores
from tidemark.tables import SCHEMAS, load


def test_a_repeated_load_changes_nothing(spark, sf0001, tmp_path):
    log = load(spark, sf0001, "behavior_log")
    table, quarantine = str(tmp_path / "events"), str(tmp_path / "quarantine")
    first = sorted(shop.load_clean_events(log, table, quarantine).collect())
    bad = spark.read.parquet(quarantine).count()
    assert sorted(shop.load_clean_events(log, table, quarantine).collect(), key=repr) == sorted(first, key=repr)
    assert spark.read.parquet(quarantine).count() == bad == log.where("lower(trim(behavior)) not in ('pv', 'cart', 'fav', 'buy') or behavior is null").count()
    assert glob.glob(f"{table}/day=*")


def test_recommendations_foretell_last_views(spark, sf001):
    best, rates = shop.recommend(load(spark, sf001, "behavior_log").where("behavior = 'pv'"))
    rows, rate = best.orderBy("user_id", "rank").collect(), rates.first()
    lists = {}
    for r in rows:
        lists.setdefault(r.user_id, []).append(r)
    assert len(lists) == rate.users and rate.hit_rate >= 0.8 * rate.popular_hit_rate
    for rs in lists.values():
        assert [r.rank for r in rs] == list(range(1, 11)) and len({r.item_id for r in rs}) == 10
        assert all(a.score >= b.score for a, b in zip(rs, rs[1:]))
    assert len({tuple(r.item_id for r in rs) for rs in lists.values()}) > 10


def test_window_function_is_called_once_per_window(spark, sf0001):
    def size(sensor, start, end, rows):
        assert (rows["id"] == sensor).all() and (end - start).total_seconds() == 20
        return rows.head(1)[["id", "window_start"]].assign(n=len(rows))

    rows = load(spark, sf0001, "sensor_readings")
    found = sensor_windows.apply_to_windows(rows, "20 seconds", size, "id string, window_start timestamp, n long")
    expected = rows.groupBy("id", F.window("pt", "20 seconds").start.alias("s")).count()
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))


class Recorder(udfs.TaskLifecycle):
    """Leaves a file for each call; fails on the level -1."""

    def __init__(self, folder):
        self.folder = folder

    def open(self, partition_id, attempt):
        self.name = f"{self.folder}/{partition_id}"
        open(self.name + ".open", "w").close()

    def map(self, pdf):
        if (pdf["vc"] == -1).any():
            raise ValueError("made-up failure")
        return pdf[["vc"]] + 1

    def close(self, failed):
        open(f"{self.name}.{'failed' if failed else 'closed'}", "w").close()


def test_tasks_are_opened_and_closed_also_after_a_failure(spark, tmp_path):
    folder = str(tmp_path)
    levels = spark.range(0, 8, 1, 2).select(F.col("id").cast("int").alias("vc"))
    assert sorted(r.vc for r in udfs.map_with_lifecycle(levels, lambda: Recorder(folder), "vc int").collect()) == list(range(1, 9))
    assert sorted(os.listdir(folder)) == ["0.closed", "0.open", "1.closed", "1.open"]
    with pytest.raises(Exception, match="made-up failure"):
        udfs.map_with_lifecycle(levels.selectExpr("-1 as vc"), lambda: Recorder(folder), "vc int").collect()
    assert glob.glob(f"{folder}/*.failed")


class FailingWriter(stores.FolderWriter):
    def write(self, row):
        super().write(row)
        if row.vc == 7:
            raise ValueError("made-up failure")


def test_a_failed_task_leaves_no_rows(spark, tmp_path):
    folder = str(tmp_path / "rows")
    levels = spark.range(0, 8, 1, 2).select(F.col("id").cast("int").alias("vc"))
    with pytest.raises(Exception, match="made-up failure"):
        stores.write_with(levels, lambda: FailingWriter(folder))
    assert not glob.glob(f"{folder}/.part-*") and not os.path.exists(f"{folder}/part-00001.jsonl")
    stores.write_with(levels, lambda: stores.FolderWriter(folder))
    assert sorted(r.vc for r in spark.read.json(folder).collect()) == list(range(8))


def test_hours_beyond_timestamps_are_reported(spark, tmp_path):
    # made up: one line whose time fits bigint but no timestamp
    spark.createDataFrame([(1, "s", 7_200_000, 4, None)], SCHEMAS["sensor_readings"]).write.parquet(f"{tmp_path}/sensor_readings.parquet")
    spark.createDataFrame([(1, "s,9000000000000000,5"), (2, "s,7201,6")], "seq long, line string").write.parquet(f"{tmp_path}/sensor_lines.parquet")
    found = reports.hourly_sensor_report(spark, str(tmp_path)).selectExpr("unix_seconds(hour_start) AS hour", "n", "max_vc", "silence_ms")
    assert {tuple(r) for r in found.collect()} == {(7200, 2, 6, 1000), (None, 1, 5, 0)}


def test_a_load_reads_only_the_days_it_reaches(spark, tmp_path):
    log = lambda seq, day: spark.createDataFrame([(seq, 1, 2, 3, "pv", day * 86_400)], SCHEMAS["behavior_log"])
    table, quarantine = f"{tmp_path}/events", f"{tmp_path}/quarantine"
    shop.load_clean_events(log(1, 20_000), table, quarantine)
    for part in (tmp_path / "events" / "day=2024-10-04").glob("*.parquet"):
        part.write_bytes(b"unreadable on purpose")
    shop.load_clean_events(log(2, 20_001), table, quarantine)
    assert spark.read.parquet(f"{table}/day=2024-10-05").count() == 1
