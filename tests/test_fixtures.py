"""Small hand-built inputs that pin the boundaries of each operator: ties,
exact gaps, exact bounds, partial count windows, late rows, nulls."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import aggregates as A
from tidemark.operators import joins as J
from tidemark.operators import lateness as L
from tidemark.operators import patterns as PT
from tidemark.operators import state as ST
from tidemark.operators import windows as W
from tidemark.plans import logins, sensor_patterns as sp

READING = "seq long, id string, ts long, vc int"
# sensor_1 (A) at 1, 2, 4, 5 s and sensor_2 (B) at 3, 6 s, levels 10 x second
SQL_ROWS = [(1, "A", 1000, 10), (2, "A", 2000, 20), (3, "B", 3000, 30), (4, "A", 4000, 40), (5, "A", 5000, 50), (6, "B", 6000, 60)]


@pytest.fixture(params=[None, 2], ids=["plain", "bucketed"])
def rpb(request):
    return request.param


@pytest.fixture
def six(spark):
    return spark.createDataFrame(SQL_ROWS, READING)


def by_id(rows, col):
    out = {}
    for r in sorted(rows, key=lambda r: r.seq if "seq" in r else 0):
        out.setdefault(r.id, []).append(r[col])
    return out


def test_running_sum_changelog_jump_top3(six, rpb):
    s = A.running_total(six, ["id"], ["seq"], "vc", "s", rows_per_bucket=rpb).collect()
    assert by_id(s, "s") == {"A": [10, 30, 70, 120], "B": [30, 90]}
    c = A.changelog(six.where("id = 'A'"), ["id"], ["seq"], "vc", "total", rows_per_bucket=rpb).collect()
    got = [(r.total if r.is_add else -r.total) for r in sorted(c, key=lambda r: (r.seq, r.is_add))]
    assert got == [10, -10, 30, -30, 70, -70, 120]
    j = ST.jump_alerts(six, ["id"], ["seq"], "vc", 10, rows_per_bucket=rpb).collect()
    assert sorted((r.id, r.ts) for r in j) == [("A", 4000), ("B", 6000)]
    t = A.running_top3(six, ["id"], ["seq"], "vc", rows_per_bucket=rpb).collect()
    assert by_id(t, "top3")["A"] == [[10], [20, 10], [40, 20, 10], [50, 40, 20]]


def test_top_two_and_mean(spark, six):
    t = A.top_k_ranked(six, ["id"], "vc", 2).collect()
    assert sorted((r.id, r.rank, r.vc) for r in t) == [("A", 1, 50), ("A", 2, 40), ("B", 1, 60), ("B", 2, 30)]
    tie = spark.createDataFrame([(1, "X", 0, 7), (2, "X", 0, 7), (3, "X", 0, 3), (4, "Y", 0, 1), (5, "Z", 0, None)], READING)
    t = A.top_k_ranked(tie, ["id"], "vc", 2).collect()
    assert sorted((r.id, r.rank, r.vc) for r in t) == [("X", 1, 7), ("X", 2, 7), ("Y", 1, 1)]
    m = A.apply_user_aggregate(six.union(tie), ["id"], "vc", A.MeanAggregate(), "avg").collect()
    assert {r.id: r.avg for r in m} == {"A": 30.0, "B": 45.0, "X": 17 / 3, "Y": 1.0, "Z": None}


def test_row_and_range_frames(six, rpb):
    r2 = W.rows_frame(six, ["id"], ["ts", "seq"], "vc", 2, rows_per_bucket=rpb).collect()
    assert by_id(r2, "sum_vc") == {"A": [10, 30, 70, 110], "B": [30, 90]}
    r1 = W.rows_frame(six, ["id"], ["ts", "seq"], "vc", 1, rows_per_bucket=rpb).collect()
    assert by_id(r1, "sum_vc") == {"A": [10, 30, 60, 90], "B": [30, 90]}
    rg = W.range_sum(six, ["id"], ["ts", "seq"], "vc", -2000, 0, rows_per_bucket=rpb).collect()
    assert by_id(rg, "sum_vc") == {"A": [10, 30, 60, 90], "B": [30, 60]}


def test_count_windows(six, rpb):
    c = W.count_slide(six, ["id"], ["seq"], "vc", 5, 2, rows_per_bucket=rpb).collect()
    assert by_id(sorted(c, key=lambda r: r.r), "sum_vc") == {"A": [30, 120], "B": [90]}
    f = W.count_slide(six, ["id"], ["seq"], "vc", 3, 2, full_only=True, rows_per_bucket=rpb).collect()
    assert [(r.id, r.r, r.sum_vc) for r in f] == [("A", 3, 70)]
    t = W.count_tumble(six, ["id"], ["seq"], "vc", 2, rows_per_bucket=rpb).collect()
    assert sorted((r.id, r.window_no, r.sum_vc) for r in t) == [("A", 0, 30), ("A", 1, 90), ("B", 0, 90)]


def test_sessions_merge_across_exact_gap(spark, six, rpb):
    s = W.session_starts(six, ["id"], "ts", "seq", 2000, rows_per_bucket=rpb)
    g = s.groupBy("id", "session_start").agg(F.sum("vc").alias("v"), F.max("ts").alias("last")).collect()
    assert sorted((r.id, r.session_start, r.last + 2000, r.v) for r in g) == [
        ("A", 1000, 7000, 120), ("B", 3000, 5000, 30), ("B", 6000, 8000, 60)]
    iv = spark.createDataFrame([(1, "k", 0, 5), (2, "k", 5, 6), (3, "k", 7, 9), (4, "k", 10, 11)], "seq long, id string, a long, b long")
    m = W.interval_sessions(iv, ["id"], "a", "b", "seq", rows_per_bucket=rpb).collect()
    assert sorted((r.seq, r.session_start) for r in m) == [(1, 0), (2, 0), (3, 7), (4, 10)]


def test_late_data_classes(spark, rpb):
    rows = [(i + 1, "k", t * 1000, 1) for i, t in enumerate([1, 7, 2, 9, 3])]
    df = spark.createDataFrame(rows, READING)
    d = L.with_max_before(df, "ts", rows_per_bucket=rpb)
    d = d.withColumn("c", L.window_class(F.col("ts") - F.pmod("ts", F.lit(5000)) + 5000, 2000, 2000))
    assert {r.ts // 1000: r.c for r in d.collect()} == {1: "on_time", 7: "on_time", 2: "late", 9: "on_time", 3: "too_late"}
    a = L.watermark_audit(df, "ts", 2000, rows_per_bucket=rpb).collect()
    assert [(r.wm_before, r.wm_after, r.late) for r in sorted(a, key=lambda r: r.seq)] == [
        (None, -1001, False), (-1001, 4999, False), (4999, 4999, True), (4999, 6999, False), (6999, 6999, True)]


def test_rising_alert_example(spark):
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(i + 1, "k", 0, v, base + dt.timedelta(seconds=s)) for i, (s, v) in enumerate([(0, 1), (4, 2), (12, 3), (15, 3)])]
    df = spark.createDataFrame(rows, "seq long, id string, ts long, vc int, pt timestamp")
    a = ST.rising_alerts(df, ["id"], "seq", "vc", "pt", 10_000_000).collect()
    assert [(r.armed_seq, r.alert_at) for r in a] == [(1, (base + dt.timedelta(seconds=10)).replace(tzinfo=None))]


def test_match_once_runs(spark, rpb):
    # sides in arrival order: O O R | R O | O R R  (one key), then one O alone
    seq = [("t", 0), ("t", 0), ("t", 1), ("t", 1), ("t", 0), ("t", 0), ("t", 1), ("t", 1), ("u", 0)]
    left = spark.createDataFrame([(i, k) for i, (k, s) in enumerate(seq) if s == 0], "seq long, k string")
    right = spark.createDataFrame([(i, k) for i, (k, s) in enumerate(seq) if s == 1], "seq long, k string")
    m = J.match_once(left, right, "k", "seq", {"o": "seq"}, {"r": "seq"}, rows_per_bucket=rpb).collect()
    # 1 waits after 0; 2 takes 1; 3 waits; 4 takes 3; 5 waits; 6 takes 5; 7 waits
    assert sorted((r.o, r.r) for r in m) == [(1, 2), (4, 3), (5, 6)]


def test_control_asof_ties_and_default(spark):
    data = spark.createDataFrame([(1, "a", 5), (2, "a", 10), (3, "a", 25), (4, "a", 40)], "seq long, id string, ts long")
    ctl = spark.createDataFrame([(1, 10, "1"), (2, 10, "2"), (3, 30, " 1"), (4, 20, None)], "change_id long, set_at long, value string")
    for limit in (1000, 0):
        r = J.control_asof(data, ctl, "ts", "set_at", "change_id", "value", broadcast_rows_limit=limit).collect()
        assert {x.seq: x.setting for x in r} == {1: None, 2: "2", 3: None, 4: " 1"}


PATTERN_ROWS = [(i + 1, "s", t * 1000, 10 * (i + 1)) for i, t in enumerate([2, 4, 5, 6, 7, 8])]  # A A B A B A


def _matches(df):
    return sorted(tuple(r.seqs) for r in df.collect())


def test_pattern_sequence(spark, rpb):
    df = spark.createDataFrame(PATTERN_ROWS, READING)
    k, o, a, b = ["id"], ["ts", "seq"], sp.kind_a(), sp.kind_b()
    assert _matches(PT.single(df, k, a)) == [(1,), (2,), (4,), (6,)]
    assert _matches(PT.times(df, k, o, a, 2, rows_per_bucket=rpb)) == [(1, 2), (2, 4), (4, 6)]
    assert _matches(PT.times_range(df, k, o, a, 1, 3, rows_per_bucket=rpb)) == sorted(
        [(1,), (1, 2), (1, 2, 4), (2,), (2, 4), (2, 4, 6), (4,), (4, 6), (6,)])
    assert _matches(PT.until(df, k, o, a, F.col("vc") > 40, rows_per_bucket=rpb)) == sorted([(1,), (1, 2), (1, 2, 4), (2,), (2, 4), (4,)])
    assert _matches(PT.first_after(df, k, o, a, b, rows_per_bucket=rpb)) == [(1, 3), (2, 3), (4, 5)]
    assert _matches(PT.next_row(df, k, o, a, b, negate=True, rows_per_bucket=rpb)) == [(1,)]
    assert _matches(PT.next_row(df, k, o, a, b, rows_per_bucket=rpb)) == [(2, 3), (4, 5)]
    assert _matches(PT.optional_loop_then(df, k, o, a, b, 3, rows_per_bucket=rpb)) == sorted(
        [(3,), (2, 3), (1, 2, 3), (5,), (4, 5), (2, 4, 5), (1, 2, 4, 5)])
    assert _matches(PT.pair_repeated(df, k, o, a, b, 2, rows_per_bucket=rpb)) == [(2, 3, 4, 5)]
    assert _matches(PT.times_or_more(df, k, o, a, 2, 5000, rows_per_bucket=rpb)) == sorted(
        [(1, 2), (1, 2, 4), (2, 4), (2, 4, 6), (4, 6)])
    assert _matches(PT.pairs_within(df, k, o, a, b, 100_000)) == [(1, 3), (1, 5), (2, 3), (2, 5), (4, 5)]
    assert _matches(PT.pairs_within(df, k, o, a, a, 100_000)) == sorted(
        [(1, 2), (1, 4), (1, 6), (2, 4), (2, 6), (4, 6)])
    assert _matches(PT.greedy_loop_then(df, k, o, a, F.col("vc") == 30, 1, 3, rows_per_bucket=rpb)) == [(1, 2, 3), (2, 3)]
    # both A-then-B pairs are exactly 1000 ms apart, and the bound is strict
    assert _matches(PT.next_row(df, k, o, a, b, within=1000, rows_per_bucket=rpb)) == []
    assert _matches(PT.next_row(df, k, o, a, b, within=1001, rows_per_bucket=rpb)) == [(2, 3), (4, 5)]


def test_open_ended_loops_of_one_busy_key_are_shared_by_tasks(spark):
    rows = spark.range(100_000).select(F.col("id").alias("seq"), F.lit("s").alias("id"), (F.col("id") * 1000).alias("ts"))
    found = PT.times_or_more(rows, ["id"], ["ts", "seq"], F.lit(True), 2, 5000)
    tasks = found.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("n"), F.sum(F.size("seqs")).alias("ids")).collect()
    assert sum(t.n for t in tasks) == 4 * 100_000 - 10 and sum(t.ids for t in tasks) == 14 * 100_000 - 40
    assert max(t.n for t in tasks) < 300_000


def test_greedy_rejects_short_loop_when_next_is_loop_row(spark):
    # A rows at 2, 4, 6, 8 s; the fourth has level 30 and is itself A
    rows = [(1, "s", 2000, 1), (2, "s", 4000, 2), (3, "s", 6000, 3), (4, "s", 8000, 30)]
    df = spark.createDataFrame(rows, READING)
    got = _matches(PT.greedy_loop_then(df, ["id"], ["ts", "seq"], sp.kind_a(), F.col("vc") == 30, 1, 3))
    assert got == [(1, 2, 3, 4)]


def test_login_bursts_exact_span(spark, rpb):
    # made-up login attempts; the address is invented for the test
    rows = [(1, 7, "1.2.3.4", "fail", 7), (2, 7, None, "fail", 8), (3, 7, None, "fail", 9), (4, 7, None, "success", 9),
            (5, 7, None, "FAIL", 9), (6, 8, None, "fail", 1), (7, 8, None, "fail", 1)]
    df = spark.createDataFrame(rows, "seq long, user_id long, ip string, event_type string, event_time long")
    if rpb:
        spark.conf.set("tidemark.sequencing.rowsPerBucket", str(rpb))
    try:
        got = sorted((r.user_id, r.first_seq, r.last_seq, r.fails) for r in logins.failure_bursts(df).collect())
    finally:
        spark.conf.unset("tidemark.sequencing.rowsPerBucket")
    assert got == [(7, 1, 2, 2), (7, 2, 3, 2), (8, 6, 7, 2)]


def test_state_first_seen_and_timers(spark, six):
    rows = [(1, "a", 100, 5), (2, "a", 200, 5), (3, "a", 300, 6), (4, "a", 100, 5), (5, "b", 100, 5)]
    df = spark.createDataFrame(rows, READING)
    f = ST.first_seen(df, ["id", "vc"], "seq", ["ts"]).collect()
    assert {r.seq: (r.first_seq, r.first_ts) for r in f} == {1: (1, 100), 2: (1, 100), 3: (3, 300), 4: (1, 100), 5: (5, 100)}
    d = ST.first_of_each(df, ["id", "vc"], "seq", ["ts"]).collect()
    assert sorted(r.seq for r in d) == [1, 3, 5]
    t = ST.timers(df, ["id"], "ts", 5000).collect()
    assert sorted((r.id, r.fire_at) for r in t) == [("a", 5100), ("a", 5200), ("a", 5300), ("b", 5100)]


def test_sorted_groups_whole_across_batches(spark):
    from tidemark.operators import udfs as U

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = [(i, None if i % 5 == 0 else f"k{i % 3}", i) for i in range(200)]
        df = spark.createDataFrame(rows, "seq long, k string, v long")

        def summarise(pdf):
            import pandas as pd

            return pd.DataFrame({"k": [pdf["k"].iloc[0]], "n": [len(pdf)], "ordered": [bool(pdf["seq"].is_monotonic_increasing)]})

        out = U.apply_sorted_groups(df, ["k"], ["seq"], summarise, "k string, n long, ordered boolean").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((r.k or "", r.n) for r in out) == sorted([("", 40), ("k0", 53), ("k1", 54), ("k2", 53)])
    assert all(r.ordered for r in out)


def test_window_firings_refire_for_accepted_late_rows(spark):
    # one key, event seconds 1, 7, 2, 9, 3 in arrival order; 5 s windows, 2 s delay, 2 s lateness
    rows = [(i + 1, "k", t * 1000, 1) for i, t in enumerate([1, 7, 2, 9, 3])]
    df = spark.createDataFrame(rows, READING)
    got = sorted((r._start, r.firing, r.n, r.late_seq) for r in L.window_firings(df, ["id"], "ts", 5000, 2000, 2000).collect())
    assert got == [(0, 0, 1, None), (0, 1, 2, 3), (5000, 0, 2, None)]


def test_first_later_row_takes_one_scan_and_no_join(spark):
    rows = [("a", n, "AB"[n % 3 == 2]) for n in range(9)]
    df = spark.createDataFrame(rows, "k string, seq long, kind string")
    found = PT.first_after(df, ["k"], ["seq"], F.col("kind") == "A", F.col("kind") == "B")
    assert sorted(r.seqs for r in found.collect()) == [[0, 2], [1, 2], [3, 5], [4, 5], [6, 8], [7, 8]]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("LogicalRDD") == 1


def test_changelog_retracts_what_it_added(spark, rpb):
    df = spark.createDataFrame([("a", n, v) for n, v in enumerate([None, 5, None, 2])], "k string, seq long, v int")
    found = A.changelog(df, ["k"], ["seq"], "v", rows_per_bucket=rpb).select("seq", "is_add", "total").collect()
    totals = [0, 5, 5, 7]
    assert sorted(tuple(r) for r in found) == sorted([(n, True, t) for n, t in enumerate(totals)] + [(n + 1, False, t) for n, t in enumerate(totals[:-1])])
