"""Properties of the ordered scans: on random small tables (repeated keys,
ties in the order column, null values), the plain path, the hot-key split
and the every-key split agree with a plain-Python computation."""

from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators import sequencing as S

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "a", "a", "b", "c", None]), st.integers(0, 6), st.one_of(st.none(), st.integers(-5, 20))),
    min_size=1, max_size=40,
)
MODES = [(None, None), (3, None), (3, 1)]  # (rows per bucket, hot-key list limit)


def _frame(spark, rows):
    data = [(i, k, t, v) for i, (k, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, k string, t long, v int"), data


def _expected(data):
    groups = defaultdict(list)
    for r in sorted(data, key=lambda r: (r[2], r[0])):
        groups[r[1]].append(r)
    out = {}
    for rows in groups.values():
        total, best, prev = None, None, None
        for r in rows:
            if r[3] is not None:
                total = r[3] if total is None else total + r[3]
                best = r[3] if best is None else max(best, r[3])
            out[r[0]] = (total, best, prev)
            prev = r[0]
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS)
def test_running_and_neighbours_agree_with_python(spark, rows, monkeypatch_module):
    df, data = _frame(spark, rows)
    want = _expected(data)
    for rpb, limit in MODES:
        monkeypatch_module.setattr(S, "HOT_KEYS_LIMIT", limit if limit is not None else 10_000)
        o = S.plan(df, ["k"], ["t", "seq"], rows_per_bucket=rpb or 10_000)
        run = S.running(df, o, {"s": ("sum", "v"), "m": ("max", "v")})
        got = {r.seq: (r.s, r.m) for r in run.collect()}
        nb = S.neighbors(df, o, ["seq"], {"p_": -1})
        prev = {r.seq: r.p_seq for r in nb.collect()}
        assert {s: (g[0], g[1], prev[s]) for s, g in got.items()} == want, (rpb, limit)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, lo=st.integers(-3, 0), hi=st.integers(0, 3))
def test_range_frames_agree_with_python(spark, rows, lo, hi, monkeypatch_module):
    df, data = _frame(spark, rows)
    want = {}
    for r in data:
        vals = [x[3] for x in data if x[1] == r[1] and r[2] + lo <= x[2] <= r[2] + hi and x[3] is not None]
        want[r[0]] = sum(vals) if vals else None
    for rpb, limit in MODES:
        monkeypatch_module.setattr(S, "HOT_KEYS_LIMIT", limit if limit is not None else 10_000)
        o = S.plan(df, ["k"], ["t", "seq"], rows_per_bucket=rpb or 10_000)
        got = {r.seq: r.s for r in S.range_frame(df, o, lo, hi, {"s": ("sum", "v")}).collect()}
        assert got == want, (rpb, limit)


@pytest.fixture(scope="module")
def monkeypatch_module():
    mp = pytest.MonkeyPatch()
    yield mp
    mp.undo()
