"""Ordered computations per key that stay balanced when one key dominates.

A window ``partitionBy(key).orderBy(seq)`` sends every row of a key to one
task, and an unpartitioned ``orderBy(seq)`` sends the whole table to one
task. Both break when a key, or the whole log, is large. This module keeps
the plain window for ordinary keys and splits only the *hot* ones:

1. :func:`plan` counts rows per key (a grouped count, combined map-side) and
   takes the keys with more than ``rows_per_bucket`` rows as hot. Without
   keys the whole table is one hot group.
2. Hot rows are cut into equi-depth *buckets* of the first order column
   (quantiles from ``approxQuantile``, assigned by the JVM ``Bucketizer``),
   so bucket numbers rise with the order and each bucket holds about
   ``rows_per_bucket`` rows however the rows are spread.
3. Each ``(key, bucket)`` is scanned with an ordinary window. Per-bucket
   totals, one row per ``(key, bucket)``, are prefix-combined over buckets
   and joined back (broadcast when the table is small), so a row sees
   everything before its bucket plus its own bucket's prefix.

Cold keys never pay for the second level. The driver only sees one count,
at most ``HOT_KEYS_LIMIT`` hot keys and a list of bucket boundaries; beyond
that many hot keys every row goes through the two-level path.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Iterable, Sequence as Seq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET_CONF = "tidemark.sequencing.rowsPerBucket"
DEFAULT_ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 20_000
# Hot keys are listed and broadcast only up to this many.
HOT_KEYS_LIMIT = 10_000
# The per-bucket prefix table is broadcast only up to this many rows.
PRIOR_BROADCAST_ROWS = 1_000_000

_BKT = "_tm_bkt"
_BKT_IN = "_tm_bkt_in"


@dataclass(frozen=True)
class Ordering:
    """Keys, order columns and the split chosen for one input.

    ``order[0]`` must be numeric or a timestamp; buckets are a monotone
    function of it, so rows tied on it always share a bucket. ``splits`` is
    None when no key is hot. ``hot`` lists the hot keys; ``all_hot`` sends
    every row through the two-level path.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    splits: tuple[float, ...] | None = None
    hot: DataFrame | None = None
    all_hot: bool = False
    broadcast_prior: bool = True

    @property
    def bucketed(self) -> bool:
        return self.splits is not None


def _rows_per_bucket(df: DataFrame, given: int | None) -> int:
    if given is not None:
        return max(1, int(given))
    return max(1, int(df.sparkSession.conf.get(ROWS_PER_BUCKET_CONF, str(DEFAULT_ROWS_PER_BUCKET))))


def _splits(probe: DataFrame, n: int, nb: int) -> tuple[float, ...] | None:
    nb = min(MAX_BUCKETS, nb)
    if nb <= 1 or n == 0:
        return None
    cuts = probe.approxQuantile(_BKT_IN, [i / nb for i in range(1, nb)], 1.0 / (4 * nb))
    splits = tuple(sorted({c for c in cuts if c is not None}))
    return splits or None


def plan(
    df: DataFrame,
    keys: Iterable[str],
    order: Iterable[str],
    rows_per_bucket: int | None = None,
    min_buckets: int = 1,
) -> Ordering:
    """Choose which keys to split, and the bucket boundaries, for ``df``
    ordered by ``order`` within ``keys``. Without keys the scan is global and
    uses at least one bucket per core."""
    keys, order = tuple(keys), tuple(order)
    rpb = _rows_per_bucket(df, rows_per_bucket)
    spark = df.sparkSession
    if not keys:
        probe = df.select(F.col(order[0]).cast("double").alias(_BKT_IN))
        n = probe.count()
        nb = max(min_buckets, spark.sparkContext.defaultParallelism, -(-n // rpb))
        return Ordering(keys, order, _splits(probe, n, nb), all_hot=True)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_tm_n")).where(F.col("_tm_n") > rpb)
    listed = counts.limit(HOT_KEYS_LIMIT + 1).collect()
    if not listed:
        return Ordering(keys, order, None)
    if len(listed) > HOT_KEYS_LIMIT:
        probe = df.select(F.col(order[0]).cast("double").alias(_BKT_IN))
        n = probe.count()
        return Ordering(keys, order, _splits(probe, n, -(-n // rpb)), all_hot=True, broadcast_prior=False)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields if f.name in keys)
    hot = spark.createDataFrame([tuple(r[k] for k in keys) for r in listed], schema)
    n = sum(r["_tm_n"] for r in listed)
    probe = _semi(df, hot, keys).select(F.col(order[0]).cast("double").alias(_BKT_IN))
    splits = _splits(probe, n, max(min_buckets, -(-n // rpb)))
    if splits is None:
        return Ordering(keys, order, None)
    return Ordering(keys, order, splits, hot=hot, broadcast_prior=len(listed) * (len(splits) + 1) <= PRIOR_BROADCAST_ROWS)


def _null_safe(left: DataFrame, right: DataFrame, on: Seq[str], prefix: str):
    r = right.select(*[F.col(c).alias(prefix + c) for c in on], *[c for c in right.columns if c not in on])
    return r, [left[c].eqNullSafe(r[prefix + c]) for c in on]


def _semi(df: DataFrame, hot: DataFrame, keys: Seq[str], how: str = "left_semi") -> DataFrame:
    r, cond = _null_safe(df, hot, keys, "_h_")
    return df.join(F.broadcast(r), cond, how)


def split(df: DataFrame, o: Ordering) -> tuple[DataFrame | None, DataFrame | None]:
    """Rows of cold keys and rows of hot keys (either may be None)."""
    if not o.bucketed:
        return df, None
    if o.all_hot:
        return None, df
    keys = o.hot.columns
    return _semi(df, o.hot, keys, "left_anti"), _semi(df, o.hot, keys, "left_semi")


def finer(o: Ordering, *more: str) -> Ordering:
    """The same ordering within more keys. What was hot stays split, and no
    group of the finer keys can be larger, so nothing has to be counted."""
    return replace(o, keys=(*o.keys, *more), broadcast_prior=False)


def hot_view(o: Ordering) -> Ordering:
    """The same ordering for rows already known to be hot."""
    return replace(o, all_hot=True)


def per_part(df: DataFrame, o: Ordering, fn) -> DataFrame:
    """Run ``fn(rows, ordering)`` once on the cold rows with the plain
    ordering and once on the hot rows with the two-level one, and union the
    results. Chains of steps over one ordering split the input only once."""
    cold, hot = split(df, o)
    return _union([
        fn(cold, replace(o, splits=None, hot=None, all_hot=False)) if cold is not None else None,
        fn(hot, hot_view(o)) if hot is not None else None,
    ])


def _union(parts: list[DataFrame | None]) -> DataFrame:
    parts = [p for p in parts if p is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _bucketize(df: DataFrame, value: Column, splits: tuple[float, ...], name: str) -> DataFrame:
    from pyspark.ml.feature import Bucketizer

    b = Bucketizer(splits=[float("-inf"), *splits, float("inf")], inputCol=_BKT_IN, outputCol=name + "_d")
    out = b.transform(df.withColumn(_BKT_IN, value.cast("double")))
    return out.withColumn(name, F.col(name + "_d").cast("int")).drop(_BKT_IN, name + "_d")


def with_bucket(df: DataFrame, o: Ordering, name: str = _BKT) -> DataFrame:
    """Add the bucket number of each row (0 for all rows when unbucketed)."""
    if not o.bucketed:
        return df.withColumn(name, F.lit(0))
    return _bucketize(df, F.col(o.order[0]), o.splits, name)


def _join_back(left: DataFrame, right: DataFrame, on: Seq[str], how: str = "left", broadcast: bool = False) -> DataFrame:
    """Join on ``on`` with null-safe equality, keeping one copy of the keys."""
    r, cond = _null_safe(left, right, on, "_r_")
    if broadcast:
        r = F.broadcast(r)
    return left.join(r, cond, how).drop(*["_r_" + c for c in on])


# Running aggregates -------------------------------------------------------

_KINDS = ("sum", "count", "max", "min", "first")


def _window_agg(kind: str, col: Column) -> Column:
    return {
        "sum": F.sum,
        "count": F.count,
        "max": F.max,
        "min": F.min,
        "first": lambda c: F.first(c, ignorenulls=False),
        "collect": F.collect_list,
    }[kind](col)


def _frame(o: Ordering, part: list[str], exclusive: bool, peers: bool):
    w = Window.partitionBy(*part) if part else Window
    if peers:
        return w.orderBy(o.order[0]).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    end = -1 if exclusive else Window.currentRow
    return w.orderBy(*o.order).rowsBetween(Window.unboundedPreceding, end)


def _running_plain(df, o, aggs, exclusive, peers):
    w = _frame(o, list(o.keys), exclusive, peers)
    return df.select("*", *[_window_agg(k, c).over(w).alias(n) for n, (k, c) in aggs.items()])


def _running_two_level(hot: DataFrame, o: Ordering, aggs, exclusive, peers) -> DataFrame:
    keys = list(o.keys)
    part = keys + [_BKT]
    d = with_bucket(hot, o)
    wl = _frame(o, part, exclusive, peers)
    local = d.select("*", *[_window_agg(k, c).over(wl).alias("_l_" + n) for n, (k, c) in aggs.items()])
    # Bucket totals come from the rows of ``local`` itself, which is already
    # partitioned by (key, bucket): no second scan or shuffle of the input.
    order_key = F.struct(*o.order)
    totals = []
    for n, (k, c) in aggs.items():
        if k == "first":
            totals.append(F.min_by(c, order_key).alias("_t_" + n))
        else:
            totals.append(_window_agg(k, c).alias("_t_" + n))
    totals.append(F.count(F.lit(1)).alias("_t_rows"))
    per_bucket = local.groupBy(*part).agg(*totals)
    wb = (Window.partitionBy(*keys) if keys else Window).orderBy(_BKT).rowsBetween(Window.unboundedPreceding, -1)
    prior_cols = []
    for n, (k, _) in aggs.items():
        t = F.col("_t_" + n)
        if k == "first":
            p = F.first(t, ignorenulls=False).over(wb)
        elif k == "count":
            p = F.sum(t).over(wb)
        else:
            p = _window_agg(k, t).over(wb)
        prior_cols.append(p.alias("_p_" + n))
    prior = per_bucket.select(*part, F.sum("_t_rows").over(wb).alias("_p_rows"), *prior_cols)
    j = _join_back(local, prior, part, broadcast=o.broadcast_prior)
    out = []
    for n, (k, _) in aggs.items():
        loc, pri = F.col("_l_" + n), F.col("_p_" + n)
        if k == "sum":
            v = F.when(pri.isNull(), loc).when(loc.isNull(), pri).otherwise(pri + loc)
        elif k == "count":
            v = F.coalesce(pri, F.lit(0)) + loc
        elif k == "max":
            v = F.greatest(pri, loc)
        elif k == "min":
            v = F.least(pri, loc)
        else:
            v = F.when(F.coalesce(F.col("_p_rows"), F.lit(0)) > 0, pri).otherwise(loc)
        out.append(v.alias(n))
    drop = [_BKT, "_p_rows"] + [p + n for n in aggs for p in ("_l_", "_p_")]
    return j.select("*", *out).drop(*drop)


def running(
    df: DataFrame,
    o: Ordering,
    aggs: dict[str, tuple[str, Column | str]],
    exclusive: bool = False,
    peers: bool = False,
) -> DataFrame:
    """Add running aggregates ``name -> (kind, column)`` in the order ``o``.

    ``kind`` is one of sum, count, max, min, first (the value of the first
    row in order). With ``exclusive`` a row sees only the rows before it;
    with ``peers`` it also sees rows tied with it on ``order[0]`` (a RANGE
    frame). Nulls follow SQL: sum, max and min skip them and give null over
    no values; count counts non-nulls.
    """
    for kind, _ in aggs.values():
        if kind not in _KINDS:
            raise ValueError(f"unknown running aggregate {kind!r}")
    if peers and exclusive:
        raise ValueError("peers and exclusive frames cannot be combined")
    aggs = {n: (k, F.col(c) if isinstance(c, str) else c) for n, (k, c) in aggs.items()}
    cold, hot = split(df, o)
    return _union([
        _running_plain(cold, o, aggs, exclusive, peers) if cold is not None else None,
        _running_two_level(hot, o, aggs, exclusive, peers) if hot is not None else None,
    ])


def next_where(df: DataFrame, o: Ordering, name: str, value: str, cond: Column) -> DataFrame:
    """Add the ``value`` of the key's first later row that meets ``cond``
    (null if there is none).

    The rows are scanned backwards once. Hot keys are scanned by bucket, and
    a bucket without such a row looks at the first one of the buckets after it.
    """
    met = F.when(cond, F.col(value))

    def scan(rows, part):
        w = Window.partitionBy(*part).orderBy(*[F.desc(c) for c in o.order]).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumn(name, F.last(met, ignorenulls=True).over(w))

    cold, hot = split(df, o)
    parts = [scan(cold, o.keys) if cold is not None else None]
    if hot is not None:
        part = [*o.keys, _BKT]
        local = scan(with_bucket(hot, o), part)
        firsts = local.groupBy(*part).agg(F.min_by(met, F.when(cond, F.struct(*o.order))).alias("_tm_first"))
        later = Window.partitionBy(*o.keys).orderBy(F.desc(_BKT)).rowsBetween(Window.unboundedPreceding, -1)
        after = firsts.select(*part, F.last("_tm_first", ignorenulls=True).over(later).alias("_tm_after"))
        found = _join_back(local, after, part, broadcast=o.broadcast_prior)
        parts.append(found.withColumn(name, F.coalesce(name, "_tm_after")).drop(_BKT, "_tm_after"))
    return _union(parts)


def number_rows(df: DataFrame, o: Ordering, name: str = "r") -> DataFrame:
    """Add the 1-based position of each row within its key in order ``o``."""
    if not o.bucketed:
        w = (Window.partitionBy(*o.keys) if o.keys else Window).orderBy(*o.order)
        return df.withColumn(name, F.row_number().over(w).cast("long"))
    return running(df, o, {name: ("count", F.lit(1))})


def _neighbors_plain(df, o, cols, offsets):
    w = (Window.partitionBy(*o.keys) if o.keys else Window).orderBy(*o.order)
    extra = []
    for prefix, k in offsets.items():
        fn = F.lead if k > 0 else F.lag
        extra += [fn(c, abs(k)).over(w).alias(prefix + c) for c in cols]
    return df.select("*", *extra)


def _neighbors_two_level(hot, o, cols, offsets):
    keys = list(o.keys)
    aggs = {"_tm_r": ("count", F.lit(1))}
    numbered = _running_two_level(hot, o, aggs, False, False)
    payload = [c for c in numbered.columns if c not in keys]
    roles = [F.struct(F.col("_tm_r").alias("t"), F.lit(0).alias("role"))]
    roles += [F.struct((F.col("_tm_r") - k).alias("t"), F.lit(j).alias("role")) for j, k in enumerate(offsets.values(), 1)]
    e = numbered.select(*keys, F.explode(F.array(*roles)).alias("_tm_e"), F.struct(*payload).alias("_tm_p"))
    role = F.col("_tm_e.role")
    picks = [F.first(F.when(role == 0, F.col("_tm_p")), ignorenulls=True).alias("_tm_self")]
    picks += [
        F.first(F.when(role == j, F.struct(*[F.col("_tm_p." + c).alias(c) for c in cols])), ignorenulls=True).alias(f"_tm_n{j}")
        for j in range(1, len(offsets) + 1)
    ]
    g = e.groupBy(*keys, F.col("_tm_e.t").alias("_tm_t")).agg(*picks).where(F.col("_tm_self").isNotNull())
    out = [F.col("_tm_self." + c).alias(c) for c in payload if c != "_tm_r"]
    for j, prefix in enumerate(offsets, 1):
        out += [F.col(f"_tm_n{j}." + c).alias(prefix + c) for c in cols]
    return g.select(*keys, *out)


def neighbors(df: DataFrame, o: Ordering, cols: Seq[str], offsets: dict[str, int]) -> DataFrame:
    """Add columns of the rows ``offset`` places away within the key.

    For each ``prefix -> offset`` the columns ``cols`` of the row at that
    offset are added as ``prefix + col`` (negative looks back, positive
    ahead); they are null when no such row exists. Include a non-null
    column in ``cols`` to tell a missing neighbour from a null value. Rows
    of hot keys are numbered, then each row is sent to the positions that
    need it and gathered by ``(key, position)``, which no key can skew.
    """
    cold, hot = split(df, o)
    parts = [_neighbors_plain(cold, o, cols, offsets) if cold is not None else None]
    if hot is not None:
        parts.append(_neighbors_two_level(hot, o, cols, offsets).select(*df.columns, *[p + c for p in offsets for c in cols]))
    return _union(parts)


def range_frame(
    df: DataFrame,
    o: Ordering,
    lower: int,
    upper: int,
    aggs: dict[str, tuple[str, Column | str]],
) -> DataFrame:
    """Aggregates over rows of the key whose ``order[0]`` lies in
    ``[v + lower, v + upper]`` for a row with value ``v`` (both ends
    included, ``lower <= 0 <= upper``). Besides the running kinds, ``collect``
    gathers the frame's values into an array.

    Rows of hot keys copy the few rows near a bucket edge into the
    neighbouring buckets that need them (a halo), so each bucket is scanned
    on its own. Gathered arrays can outgrow the rows by far, so buckets that
    make some are dealt over as many tasks as there are buckets.
    """
    t = o.order[0]
    aggs = {n: (k, F.col(c) if isinstance(c, str) else c) for n, (k, c) in aggs.items()}

    def spec(part):
        w = Window.partitionBy(*part) if part else Window
        return w.orderBy(t).rangeBetween(lower, upper)

    cold, hot = split(df, o)
    parts = []
    if cold is not None:
        w = spec(list(o.keys))
        parts.append(cold.select("*", *[_window_agg(k, c).over(w).alias(n) for n, (k, c) in aggs.items()]))
    if hot is not None:
        d = _bucketize(hot, F.col(t), o.splits, "_tm_home")
        d = _bucketize(d, F.col(t) - upper, o.splits, "_tm_lo")
        d = _bucketize(d, F.col(t) - lower, o.splits, "_tm_hi")
        d = d.withColumn(_BKT, F.explode(F.sequence("_tm_lo", "_tm_hi")))
        if any(k == "collect" for k, _ in aggs.values()):
            d = d.repartition(len(o.splits) + 1, *o.keys, _BKT)
        w = spec(list(o.keys) + [_BKT])
        res = d.select("*", *[_window_agg(k, c).over(w).alias(n) for n, (k, c) in aggs.items()])
        parts.append(res.where(F.col(_BKT) == F.col("_tm_home")).drop(_BKT, "_tm_home", "_tm_lo", "_tm_hi"))
    return _union(parts)


def prefix_max_before(
    df: DataFrame, order: str, value: str, name: str, rows_per_bucket: int | None = None
) -> DataFrame:
    """Add, for each row, the largest ``value`` among rows earlier in ``order``
    over the whole table (null for the first row)."""
    o = plan(df, (), (order,), rows_per_bucket)
    return running(df, o, {name: ("max", value)}, exclusive=True)
