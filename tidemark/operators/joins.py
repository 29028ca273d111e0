"""Combining inputs: match-once reconciliation and as-of control lookup."""

from __future__ import annotations

from dataclasses import replace
from typing import Sequence as Seq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators import sequencing as S
from tidemark.session import materialize

# Control tables up to this many rows are broadcast to every task as sorted
# change times; larger ones are merged with the data by a global ordered scan.
BROADCAST_ROWS_LIMIT = 100_000
# Times are compared as doubles in the binary search, exact below 2^53.
_EXACT_DOUBLE = 2 ** 53


def match_once(
    left: DataFrame, right: DataFrame, key: str, order: str,
    left_cols: dict[str, Column | str], right_cols: dict[str, Column | str],
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Symmetric equi-match where each row is consumed at most once.

    Both inputs are processed together per ``key`` in ``order``. At most one
    row per side waits; an arriving row consumes the other side's waiting row
    and emits a match, otherwise it waits, replacing its own side's waiting
    row. Unmatched rows give nothing and nothing expires.

    The rows of a key form runs of one side. A run's first row matches the
    previous run's last row exactly when the previous run left a row waiting,
    which holds after any run of two or more rows and alternates along
    stretches of single-row runs; so a parity over run numbers decides every
    match without a sequential scan. Output columns are ``key`` plus the
    names of ``left_cols`` and ``right_cols``.
    """
    lnames, rnames = list(left_cols), list(right_cols)

    def side(df, tag, mine, other):
        cols = [F.col(c) if isinstance(c, str) else c for c in mine.values()]
        return df.select(
            F.col(key).alias(key), F.col(order).alias("_tm_o"), F.lit(tag).alias("_tm_side"),
            *[c.alias(n) for c, n in zip(cols, mine)], *[F.lit(None).alias(n) for n in other],
        )

    lt = side(left, 0, left_cols, [])
    rt = side(right, 1, right_cols, [])
    lt = lt.select(*lt.columns, *[F.lit(None).cast(rt.schema[n].dataType).alias(n) for n in rnames])
    rt = rt.select(key, "_tm_o", "_tm_side", *[F.lit(None).cast(lt.schema[n].dataType).alias(n) for n in lnames], *rnames)
    both = lt.unionByName(rt)

    def chain(rows, o):
        d = S.neighbors(rows, o, ["_tm_side"], {"_tm_prev": -1})
        d = d.withColumn("_tm_new", F.col("_tm_prev_tm_side").isNull() | (F.col("_tm_prev_tm_side") != F.col("_tm_side")))
        return S.running(d, o, {"_tm_k": ("count", F.when(F.col("_tm_new"), F.lit(1)))})

    o = S.plan(both, (key,), ("_tm_o",), rows_per_bucket)
    d = S.per_part(both, o, chain)
    payload = F.struct(*[F.col(n) for n in lnames + rnames])
    runs = d.groupBy(key, "_tm_k").agg(
        F.count(F.lit(1)).alias("_tm_len"),
        F.first("_tm_side").alias("_tm_side"),
        F.min_by(payload, "_tm_o").alias("_tm_first"),
        F.max_by(payload, "_tm_o").alias("_tm_last"),
    )
    if o.bucketed:  # a key with many rows may have many runs, which are numbered anew
        runs = materialize(runs)
        ro = S.plan(runs, (key,), ("_tm_k",), rows_per_bucket)
    else:
        ro = replace(o, order=("_tm_k",))
    runs = S.running(runs, ro, {"_tm_j": ("max", F.when(F.col("_tm_len") >= 2, F.col("_tm_k")))}, exclusive=True)
    matches_here = F.when(F.col("_tm_j").isNull(), F.pmod(F.col("_tm_k"), F.lit(2)) == 0).otherwise(
        F.pmod(F.col("_tm_k") - F.col("_tm_j"), F.lit(2)) == 1
    )
    runs = runs.withColumn("_tm_match", matches_here)
    prev_last = runs.select(key, (F.col("_tm_k") + 1).alias("_tm_k"), F.col("_tm_last").alias("_tm_wait"))
    m = S._join_back(runs.where(F.col("_tm_match")), prev_last, [key, "_tm_k"], "inner")
    arrive, wait = F.col("_tm_first"), F.col("_tm_wait")
    is_right = F.col("_tm_side") == 1
    return m.select(
        key,
        *[F.when(is_right, wait[n]).otherwise(arrive[n]).alias(n) for n in lnames],
        *[F.when(is_right, arrive[n]).otherwise(wait[n]).alias(n) for n in rnames],
    )


def control_asof(
    data: DataFrame, control: DataFrame, time: str, set_at: str, tie: str, value: str,
    name: str = "setting", broadcast_rows_limit: int = BROADCAST_ROWS_LIMIT,
) -> DataFrame:
    """Add the control ``value`` in force at each data row's ``time``: the
    control row with the largest ``set_at <= time``, ties going to the larger
    ``tie``; null before the first setting.

    A control table of checked size is reduced to its change times, which
    every task searches (the JVM ``Bucketizer``, a binary search per row), and
    a broadcast table from change number to value. A larger one is merged
    with the data and carried forward by a global ordered scan.
    """
    n = control.count()
    if n <= broadcast_rows_limit:
        # The winning row per change time (ties to the larger tie-breaker),
        # then a binary search of each data time among the change times.
        win = control.where(F.col(set_at).isNotNull()).groupBy(set_at).agg(F.max_by(F.col(value), F.col(tie)).alias(name))
        settings = sorted((r[0], r[1]) for r in win.collect())
        times = [t for t, _ in settings]
        if times and all(abs(t) < _EXACT_DOUBLE for t in times):
            from tidemark.operators.sequencing import _bucketize

            ranges = data.sparkSession.createDataFrame(
                [(i, v) for i, (_, v) in enumerate(settings, 1)],
                f"_tm_i int, {name} {control.schema[value].dataType.simpleString()}",
            )
            d = _bucketize(data, F.col(time), tuple(float(t) for t in times), "_tm_i")
            return d.join(F.broadcast(ranges), "_tm_i", "left").drop("_tm_i")
    ctl = control.select(
        F.col(set_at).alias("_tm_t"), F.lit(0).alias("_tm_kind"), F.col(tie).alias("_tm_tie"),
        F.struct(F.col(set_at).alias("a"), F.col(tie).alias("b"), F.col(value).alias("v")).alias("_tm_set"),
    )
    rows = data.select("*", F.col(time).alias("_tm_t"), F.lit(1).alias("_tm_kind"), F.lit(None).cast(ctl.schema["_tm_tie"].dataType).alias("_tm_tie"),
                       F.lit(None).cast(ctl.schema["_tm_set"].dataType).alias("_tm_set"))
    ctl = ctl.select(*[F.lit(None).cast(data.schema[c].dataType).alias(c) for c in data.columns], *ctl.columns)
    both = rows.unionByName(ctl)
    o = S.plan(both, (), ("_tm_t", "_tm_kind", "_tm_tie"))
    r = S.running(both, o, {"_tm_cur": ("max", "_tm_set")})
    return r.where(F.col("_tm_kind") == 1).select(*data.columns, F.col("_tm_cur.v").alias(name))
