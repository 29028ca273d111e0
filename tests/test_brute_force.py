"""Jobs without a SQL statement, checked against plain-Python simulations of
their rules over the sf0.01 logs (small enough to hold in one process)."""

from collections import Counter, defaultdict

import pytest

from tidemark.operators.sequencing import ROWS_PER_BUCKET_CONF
from tidemark.plans import payments, sensor_state, sensor_windows, traffic
from tidemark.tables import load


def _rows(spark, d, table):
    return [r.asDict() for r in load(spark, d, table).collect()]


@pytest.fixture(params=[None, "1500"], ids=["plain", "bucketed"])
def buckets(request, spark):
    if request.param:
        spark.conf.set(ROWS_PER_BUCKET_CONF, request.param)
    yield
    spark.conf.unset(ROWS_PER_BUCKET_CONF)


def test_reconciliation_matches_simulation(spark, sf001, buckets):
    orders = [r for r in _rows(spark, sf001, "order_events") if r["tx_id"] is not None and r["tx_id"].strip(" ") != ""]
    receipts = _rows(spark, sf001, "receipts")
    events = sorted([(r["seq"], 0, r) for r in orders] + [(r["seq"], 1, r) for r in receipts], key=lambda e: e[0])
    waiting = defaultdict(dict)
    expected = []
    for _, side, r in events:
        slot = waiting[r["tx_id"]]
        other = 1 - side
        if other in slot:
            w = slot.pop(other)
            o, rc = (r, w) if side == 0 else (w, r)
            expected.append((o["order_id"], o["tx_id"], o["event_time"], rc["event_time"]))
        else:
            slot[side] = r
    got = [tuple(r) for r in payments.reconciled_orders(spark, sf001).collect()]
    assert Counter(got) == Counter(expected)


def test_rising_alerts_match_simulation(spark, sf001, buckets):
    rows = sorted((r for r in _rows(spark, sf001, "sensor_readings") if r["vc"] is not None), key=lambda r: r["seq"])
    state = {}
    expected = []
    step = 10_000_000
    for r in rows:
        t = int(r["pt"].timestamp() * 1_000_000)
        prev, deadline, armed = state.get(r["id"], (None, None, None))
        if deadline is not None and t >= deadline:
            expected.append((armed, r["id"], deadline))
            deadline = armed = None
        if prev is None or r["vc"] > prev:
            if deadline is None:
                deadline, armed = t + step, r["seq"]
        else:
            deadline = armed = None
        state[r["id"]] = (r["vc"], deadline, armed)
    for key, (_, deadline, armed) in state.items():
        if deadline is not None:
            expected.append((armed, key, deadline))
    got = [(r.armed_seq, r.id, int(r.alert_at.timestamp() * 1_000_000)) for r in sensor_windows.rising_alerts(spark, sf001).collect()]
    assert Counter(got) == Counter(expected)


def test_running_top_three_matches_simulation(spark, sf001, buckets):
    rows = sorted((r for r in _rows(spark, sf001, "sensor_readings") if r["vc"] is not None), key=lambda r: r["seq"])
    seen = defaultdict(list)
    expected = {}
    for r in rows:
        seen[r["id"]].append(r["vc"])
        expected[r["seq"]] = (r["id"], sorted(seen[r["id"]], reverse=True)[:3])
    got = {r.seq: (r.id, list(r.top3)) for r in sensor_state.running_top_three(spark, sf001).collect()}
    assert got == expected


def test_hourly_unique_visitors_within_error(spark, sf001):
    exact = Counter()
    users = defaultdict(set)
    for r in _rows(spark, sf001, "behavior_log"):
        if r["behavior"] == "pv":
            users[r["ts"] - r["ts"] % 3600].add(r["user_id"])
    got = {int(r.window_start.timestamp()): r.uv_approx for r in traffic.hourly_unique_visitors_approx(spark, sf001).collect()}
    assert set(got) == set(users)
    for h, u in users.items():
        n = len(u)
        if n < 100:
            assert got[h] == n
        else:
            assert abs(got[h] - n) <= 0.05 * n


def test_partition_laws(spark, sf001):
    n_rows = load(spark, sf001, "sensor_readings").count()
    by_key = sensor_state.partitioned_by_sensor(spark, sf001).collect()
    assert len(by_key) == n_rows and all(0 <= r.part < 16 for r in by_key)
    parts = defaultdict(set)
    for r in by_key:
        parts[r.id].add(r.part)
    assert all(len(p) == 1 for p in parts.values())
    rnd = sensor_state.partitioned_at_random(spark, sf001)
    first = {r.seq: r.part for r in rnd.collect()}
    again = {r.seq: r.part for r in sensor_state.partitioned_at_random(spark, sf001).collect()}
    assert first == again and len(first) == n_rows
    sizes = Counter(first.values())
    assert len(sizes) == 16 and all(0.05 * n_rows <= c <= 0.075 * n_rows for c in sizes.values())
    even = Counter(r.part for r in sensor_state.partitioned_evenly(spark, sf001).collect())
    assert sum(even.values()) == n_rows and max(even.values()) - min(even.values()) <= 0.01 * n_rows / 16 + 8


def test_window_apply_sees_every_row_once(spark, sf001):
    out = sensor_windows.arrival_window_apply(spark, sf001).collect()
    src = {r["seq"]: r for r in _rows(spark, sf001, "sensor_readings")}
    assert len(out) == len(src) and {r.seq for r in out} == set(src)
    for r in out:
        s = src[r.seq]
        assert r.window_start <= s["pt"] < r.window_end and r.vc == s["vc"] and r.id == s["id"]


def test_heartbeat_ticks_until_last_arrival(spark, sf001):
    rows = _rows(spark, sf001, "sensor_readings")
    horizon = max(r["pt"] for r in rows)
    got = {r.seq: r for r in sensor_windows.heartbeat(spark, sf001).collect()}
    for r in rows:
        g = got[r["seq"]]
        ticks = int((horizon - r["pt"]).total_seconds() * 1_000_000) // 200_000
        assert g.ticks == ticks
