"""Live results on made-up readings: cut into batches, stopped and resumed, they
equal what the whole log gives."""

import datetime
import time

import pytest

from tidemark.streaming import live
from tidemark.tables import schema_of

BASE = 1_772_409_600_000
NOON = datetime.datetime(2026, 3, 2, 12)


def rows_of(*readings):
    """Readings (id, second, level) in the order of their arrival."""
    return [(i, k, BASE + int(t * 1000), v, NOON + datetime.timedelta(seconds=i)) for i, (k, t, v) in enumerate(readings, 1)]


@pytest.fixture
def replay(spark, tmp_path):
    def run(parts, start, table="sensor_readings"):
        """Stop and resume the job after each part."""
        for part in parts:
            spark.createDataFrame(part, schema_of(table)).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{table}")
            start(spark.readStream.schema(schema_of(table)).parquet(f"{tmp_path}/{table}")).awaitTermination()

    return run


def test_a_late_reading_joins_two_sessions(spark, tmp_path, replay):
    # 6 joins 0 and 10; 3 is late when it comes; b falls silent and its session ends
    rows = rows_of(("a", 0, 1), ("b", 1, None), ("a", 10, 1), ("a", 5, 1), ("a", 30, 1), ("a", 3, 1), ("a", 35, 1))
    out, seen = str(tmp_path / "out"), []

    def start(s):
        return live.start_sessions(s, out, str(tmp_path / "c"), available_now=True)

    for part in (rows[:3], rows[3:4], rows[4:5], rows[5:]):
        replay([part], start)
        seen.append(sorted((r.id, (r.first - BASE) / 1000, (r.last - BASE) / 1000, r.n) for r in live.sessions(spark, out).collect()))
    assert seen[0] == [("a", 0, 0, 1), ("a", 10, 10, 1), ("b", 1, 1, 1)]
    assert seen[1] == [("a", 0, 10, 3), ("b", 1, 1, 1)]
    assert seen[3] == [("a", 0, 10, 3), ("a", 30, 35, 2), ("b", 1, 1, 1)]
    # only the open session and the highest event time are kept
    assert spark.read.parquet(f"{out}/open/1").where("n > 0").count() == 1


def test_peaks_go_on_after_each_stop(spark, tmp_path, replay):
    rows = rows_of(("a", 0, 10), ("a", 1, 20), ("b", 1, None), ("a", 2, 40), ("a", 3, 50), ("a", 4, 20), ("b", 5, 7))
    replay([rows[:2], rows[2:4], rows[4:]], lambda s: live.start_peaks(s, str(tmp_path / "out"), str(tmp_path / "c"), True))
    found = {r.seq: list(r.top) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert found == {1: [10], 2: [20, 10], 4: [40, 20, 10], 5: [50, 40, 20], 6: [50, 40, 20], 7: [7]}


def test_census_takes_back_old_levels(spark, tmp_path, replay):
    rows = rows_of(("a", 5, 1), ("b", 5, 1), ("a", 6, 2), ("a", 4, 9), ("b", 5, 3), ("c", 1, 3))
    replay([rows[:2], rows[2:4], rows[4:]], lambda s: live.start_level_census(s, str(tmp_path / "out"), str(tmp_path / "c"), True))
    assert sorted(map(tuple, live.current_table(spark, str(tmp_path / "out")).collect())) == [(2, 1), (3, 2)]


def test_a_repeated_batch_leaves_the_table_as_it_was(spark, tmp_path):
    write = live.changes_sink(str(tmp_path / "t"), ["vc"])
    batches = [spark.createDataFrame(b, "vc int, change bigint") for b in ([(1, 1), (2, 1)], [(1, -1), (3, 1)])]
    for k in (0, 0, 1, 1, 1):
        write(batches[k], k)
    assert sorted(map(tuple, live.current_table(spark, str(tmp_path / "t")).collect())) == [(2, 1), (3, 1)]


def test_settings_may_arrive_after_their_readings(spark, tmp_path):
    readings = rows_of(("a", 10, 1), ("a", 20, 1), ("a", 30, 1), ("a", 5, 1))
    settings = [(1, BASE + 8_000, "1"), (2, BASE + 15_000, "2"), (3, BASE + 25_000, None), (4, BASE + 15_000, "off")]
    found = []
    for some, new in ((readings[:2], []), (readings[2:3], settings[2:3]), (readings[3:], settings[:2]), ([], settings[3:])):
        for name, rows in (("sensor_readings", some), ("control_values", new)):
            spark.createDataFrame(rows, schema_of(name)).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")
        streams = [spark.readStream.schema(schema_of(n)).parquet(f"{tmp_path}/{n}") for n in ("sensor_readings", "control_values")]
        live.start_routing(*streams, str(tmp_path / "out"), str(tmp_path / "c"), True).awaitTermination()
        found.append({r.seq: r.change_id for r in live.routed(spark, str(tmp_path / "out")).collect()})
    assert found == [{1: None, 2: None}, {1: None, 2: None, 3: 3}, {1: 1, 2: 2, 3: 3, 4: None}, {1: 1, 2: 4, 3: 3, 4: None}]


def test_timers_fire_once_across_a_restart(spark, tmp_path):
    now = datetime.datetime.now()
    past, soon = now - datetime.timedelta(minutes=1), now + datetime.timedelta(seconds=25)
    out = str(tmp_path / "out")

    def start(rows):
        spark.createDataFrame(rows, schema_of("sensor_readings")).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(schema_of("sensor_readings")).parquet(str(tmp_path / "in"))
        return live.start_arrival_timers(stream, out, str(tmp_path / "c"))

    query = start([(1, "a", 0, 1, past), (2, "a", 0, 1, past), (3, "b", 0, None, soon)])
    while not (query.lastProgress and query.lastProgress["batchId"] >= 0 and query.lastProgress["numInputRows"] + query.lastProgress["batchId"]):
        time.sleep(0.1)
    query.stop()  # b's timer is still to come; a's is set again after it fired
    live.finish_timers(start([(4, "a", 0, 1, past)]))
    delay = datetime.timedelta(seconds=5)
    assert sorted((r.id, r.fire_at) for r in spark.read.parquet(out).collect()) == [("a", past + delay), ("b", soon + delay)]


def test_timers_of_new_readings_after_a_repeated_batch(spark, tmp_path):
    past, out = datetime.datetime(2026, 3, 2, 12), str(tmp_path / "out")

    def run(rows):
        spark.createDataFrame(rows, schema_of("sensor_readings")).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(schema_of("sensor_readings")).parquet(str(tmp_path / "in"))
        live.finish_timers(live.start_arrival_timers(stream, out, str(tmp_path / "c")))

    def batches(log):
        return [int(f.name) for f in (tmp_path / "c" / log).iterdir() if f.name.isdigit()]

    run([(1, "a", 0, 1, past)])
    # as if the job had been stopped before its last batch, an empty one, was done
    if max(batches("commits")) == max(batches("offsets")):
        (tmp_path / "c" / "commits" / str(max(batches("commits")))).unlink()
    run([(2, "b", 0, 1, past), (3, "a", 0, 1, past)])
    fired = past + datetime.timedelta(seconds=5)
    assert sorted((r.id, r.fire_at) for r in spark.read.parquet(out).collect()) == [("a", fired), ("b", fired)]
