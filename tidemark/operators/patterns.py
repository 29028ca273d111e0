"""Event-pattern matching over keyed, ordered rows.

Every function takes the rows, the key columns, the order columns (event
time first, then a unique tie-breaker such as ``seq``) and the step
conditions as Spark columns, and returns one row per match: the keys and
``seqs``, the ids of the matched rows in pattern order. All overlapping
matches are returned (no after-match skipping).

Patterns are expressed with positions in the full key sequence or in the
subsequence of rows meeting a condition, matched by equi-joins on
``(key, position)``, so nothing depends on one task holding a whole key.
Open-ended loops and "any later row" steps take a ``within`` bound, which
keeps their output proportional to the data's density rather than to the
square of a key's size. A second scan over some of the rows reuses the
ordering planned for all of them.
"""

from __future__ import annotations

from typing import Sequence as Seq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators import sequencing as S

#: Open-ended loops return many matches for each row, so keys are split from
#: this many rows on.
LOOP_ROWS = 20_000


def single(df: DataFrame, keys: Seq[str], cond: Column, id_col: str = "seq") -> DataFrame:
    """One step: every row meeting ``cond`` is a match of one row."""
    return df.where(cond).select(*keys, F.array(F.col(id_col).cast("long")).alias("seqs"))


def times(
    df: DataFrame, keys: Seq[str], order: Seq[str], cond: Column, n: int, id_col: str = "seq",
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Exactly ``n`` rows meeting ``cond``, other rows allowed between: each
    such row with the next ``n - 1`` such rows of its key."""
    a = df.where(cond)
    o = S.plan(a, keys, order, rows_per_bucket)
    d = S.neighbors(a, o, [id_col], {f"_tm_n{i}_": i for i in range(1, n)})
    ids = [F.col(id_col)] + [F.col(f"_tm_n{i}_{id_col}") for i in range(1, n)]
    return d.where(ids[-1].isNotNull()).select(*keys, F.array(*ids).cast("array<bigint>").alias("seqs"))


def times_range(
    df: DataFrame, keys: Seq[str], order: Seq[str], cond: Column, lo: int, hi: int, id_col: str = "seq",
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """From ``lo`` to ``hi`` rows meeting ``cond``, other rows allowed between:
    for each such row, the runs of it and the following such rows."""
    a = df.where(cond)
    o = S.plan(a, keys, order, rows_per_bucket)
    d = S.neighbors(a, o, [id_col], {f"_tm_n{i}_": i for i in range(1, hi)})
    arr = F.array(F.col(id_col), *[F.col(f"_tm_n{i}_{id_col}") for i in range(1, hi)]).cast("array<bigint>")
    runs = F.filter(
        F.transform(F.sequence(F.lit(lo), F.lit(hi)), lambda n: F.when(arr[n - 1].isNotNull(), F.slice(arr, 1, n))),
        lambda x: x.isNotNull(),
    )
    return d.select(*keys, F.explode(runs).alias("seqs"))


def times_or_more(
    df: DataFrame, keys: Seq[str], order: Seq[str], cond: Column, n: int, within: int, id_col: str = "seq",
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """``n`` or more rows meeting ``cond``, other rows allowed between, whose
    last time minus first is less than ``within``: every extension is a match."""
    a = df.where(cond)
    o = S.plan(a, keys, order, min(S._rows_per_bucket(df, rows_per_bucket), LOOP_ROWS))
    a = S.number_rows(a, o, "_tm_k")
    rec = F.struct(F.col("_tm_k").alias("k"), F.col(id_col).cast("long").alias("s"))
    d = S.range_frame(a, o, 0, within - 1, {"_tm_win": ("collect", rec)})
    ahead = F.sort_array(F.filter("_tm_win", lambda x: x["k"] >= F.col("_tm_k")))
    d = d.select(*keys, ahead["s"].alias("_tm_ids"))
    sizes = F.when(F.size("_tm_ids") >= n, F.sequence(F.lit(n), F.size("_tm_ids")))
    d = d.select(*keys, "_tm_ids", F.explode(sizes).alias("_tm_size"))
    return d.select(*keys, F.slice("_tm_ids", F.lit(1), F.col("_tm_size")).alias("seqs"))


def until(
    df: DataFrame, keys: Seq[str], order: Seq[str], cond: Column, stop: Column, id_col: str = "seq",
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """One or more rows meeting ``cond`` ended by a ``stop`` row, which is left
    out: every run of successive ``cond`` rows with no stop row at or between
    its first and last row.

    Segments between stop rows are numbered by a skew-safe running count;
    the runs of a segment are then gathered by a window over
    ``(key, segment)``, whose size the stop rows bound and whose output is
    quadratic in that size by definition."""
    o = S.plan(df, keys, order, rows_per_bucket)
    d = df.withColumn("_tm_stop", stop).withColumn("_tm_loop", cond & ~F.col("_tm_stop"))
    d = S.running(d, o, {"_tm_seg": ("count", F.when(F.col("_tm_stop"), F.lit(1)))})
    a = d.where(F.col("_tm_loop"))
    w = Window.partitionBy(*keys, "_tm_seg").orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    a = a.withColumn("_tm_ids", F.collect_list(F.col(id_col).cast("long")).over(w))
    return a.select(*keys, F.explode(F.transform(F.sequence(F.lit(1), F.size("_tm_ids")), lambda m: F.slice("_tm_ids", 1, m))).alias("seqs"))


def first_after(
    df: DataFrame, keys: Seq[str], order: Seq[str], first: Column, then: Column, id_col: str = "seq",
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """A ``first`` row followed, not necessarily directly, by the first later
    ``then`` row. This is also "first, no ``then`` between, then any ``then``"."""
    d = S.next_where(df.where(first | then), S.plan(df, keys, order, rows_per_bucket), "_tm_next", id_col, then)
    return d.where(first & F.col("_tm_next").isNotNull()).select(*keys, F.array(id_col, "_tm_next").cast("array<bigint>").alias("seqs"))


def pairs_within(
    df: DataFrame, keys: Seq[str], order: Seq[str], first: Column, then: Column, within: int,
    id_col: str = "seq",
) -> DataFrame:
    """Every ``first`` row with every later ``then`` row whose time is less than
    ``within`` after it (``followedByAny`` and loop combinations).

    Rows are bucketed by ``within`` of time, so each pair is found by an
    equi-join on ``(key, bucket)`` with the bucket before it.
    """
    keys = list(keys)
    t = order[0]
    a = df.where(first).select(*keys, *[F.col(c).alias("_tm_a_" + c) for c in order], F.col(id_col).alias("_tm_s1"),
                               F.explode(F.array(F.floor(F.col(t) / within), F.floor(F.col(t) / within) + 1)).alias("_tm_tb"))
    b = df.where(then).select(*keys, *[F.col(c).alias("_tm_b_" + c) for c in order], F.col(id_col).alias("_tm_s2"),
                              F.floor(F.col(t) / within).alias("_tm_tb"))
    m = S._join_back(a, b, keys + ["_tm_tb"], "inner")
    later = F.struct(*[F.col("_tm_b_" + c) for c in order]) > F.struct(*[F.col("_tm_a_" + c) for c in order])
    m = m.where(later & (F.col("_tm_b_" + t) - F.col("_tm_a_" + t) < within))
    return m.select(*keys, F.array("_tm_s1", "_tm_s2").cast("array<bigint>").alias("seqs"))


def next_within(
    df: DataFrame, keys: Seq[str], order: Seq[str], first: Column, then: Column, within: int, cols: Seq[str] = (),
    id_col: str = "seq", rows_per_bucket: int | None = None, ordering: S.Ordering | None = None,
) -> DataFrame:
    """``first`` directly followed by a ``then`` row in time, with timeouts.

    Adds to each ``first`` row its ``status``: 'match' if the key's next row
    meets ``then`` less than ``within`` later; 'timeout' if there is no next
    row or it comes later than that, whatever it is. Rows followed in time by
    another kind are left out. The next row's id, time and ``cols`` follow as
    ``next_<name>``. ``ordering`` may be one planned for a table that holds
    all of these rows.
    """
    t = order[0]
    ordering = ordering or S.plan(df, keys, order, rows_per_bucket)
    wanted = list(dict.fromkeys([id_col, t, *cols, "_tm_then"]))
    rows = df.withColumn("_tm_then", then)
    d = S.neighbors(rows, ordering, wanted, {"next_": 1}).where(first)
    in_time = F.col("next_" + t) - F.col(t) < within
    status = F.when(F.col("next__tm_then") & in_time, "match").when(F.col("next_" + id_col).isNull() | ~in_time, "timeout")
    return d.withColumn("status", status).where(F.col("status").isNotNull()).drop("_tm_then", "next__tm_then")


def next_row(
    df: DataFrame, keys: Seq[str], order: Seq[str], first: Column, then: Column | None, negate: bool = False,
    within: int | None = None, id_col: str = "seq", rows_per_bucket: int | None = None,
) -> DataFrame:
    """``first`` directly followed by a ``then`` row (``next``), optionally with
    last time minus first less than ``within``. With ``negate`` the next row
    must exist and not meet ``then`` (``notNext``); the match is the first
    row alone."""
    t = order[0]
    o = S.plan(df, keys, order, rows_per_bucket)
    d = df.withColumn("_tm_a", first).withColumn("_tm_b", then)
    d = S.neighbors(d, o, [id_col, "_tm_b", t], {"_tm_nx": 1})
    nx_id, nx_b, nx_t = F.col("_tm_nx" + id_col), F.col("_tm_nx_tm_b"), F.col("_tm_nx" + t)
    d = d.where(F.col("_tm_a") & nx_id.isNotNull())
    if negate:
        return d.where(~nx_b).select(*keys, F.array(F.col(id_col)).cast("array<bigint>").alias("seqs"))
    d = d.where(nx_b)
    if within is not None:
        d = d.where(nx_t - F.col(t) < within)
    return d.select(*keys, F.array(F.col(id_col), nx_id).cast("array<bigint>").alias("seqs"))


def greedy_loop_then(
    df: DataFrame, keys: Seq[str], order: Seq[str], loop: Column, then: Column, lo: int, hi: int,
    id_col: str = "seq", rows_per_bucket: int | None = None,
) -> DataFrame:
    """A greedy loop of ``lo`` to ``hi`` successive ``loop`` rows (other rows
    between allowed), then the row right after the last loop row, which must
    meet ``then``. Greedy: when that row also meets ``loop`` the loop must
    have taken ``hi`` rows."""
    o = S.plan(df, keys, order, rows_per_bucket)
    d = df.withColumn("_tm_loop", loop).withColumn("_tm_then", then)
    d = S.neighbors(d, o, [id_col, "_tm_loop", "_tm_then"], {"_tm_c": 1})
    a = S.neighbors(d.where("_tm_loop"), o, [id_col], {f"_tm_p{i}_": -i for i in range(1, hi)})
    c_id = F.col("_tm_c" + id_col)
    a = a.where(c_id.isNotNull() & F.col("_tm_c_tm_then"))
    chain = F.array(*[F.col(f"_tm_p{i}_{id_col}") for i in range(hi - 1, 0, -1)], F.col(id_col)).cast("array<bigint>")
    lengths = F.when(F.col("_tm_c_tm_loop"), F.array(F.lit(hi))).otherwise(F.sequence(F.lit(lo), F.lit(hi)))
    runs = F.transform(lengths, lambda m: F.when(chain[hi - m].isNotNull(), F.concat(F.slice(chain, hi - m + 1, m), F.array(c_id.cast("long")))))
    return a.select(*keys, F.explode(F.filter(runs, lambda x: x.isNotNull())).alias("seqs"))


def optional_loop_then(
    df: DataFrame, keys: Seq[str], order: Seq[str], loop: Column, then: Column, hi: int,
    id_col: str = "seq", rows_per_bucket: int | None = None,
) -> DataFrame:
    """An optional loop of up to ``hi`` ``loop`` rows directly followed by a
    ``then`` row: each ``then`` row alone, and, when the row before it is a
    loop row, with that row and up to ``hi - 1`` earlier loop rows."""
    keys = list(keys)
    o = S.plan(df, keys, order, rows_per_bucket)
    d = df.withColumn("_tm_loop", loop).withColumn("_tm_then", then)
    d = S.neighbors(d, o, [id_col, "_tm_loop"], {"_tm_b": -1})
    a = S.neighbors(d.where("_tm_loop"), o, [id_col], {f"_tm_p{i}_": -i for i in range(1, hi)})
    chains = a.select(*keys, F.col(id_col).alias("_tm_b" + id_col),
                      F.array(*[F.col(f"_tm_p{i}_{id_col}") for i in range(hi - 1, 0, -1)], F.col(id_col)).cast("array<bigint>").alias("_tm_chain"))
    b = d.where("_tm_then")
    b = S._join_back(b, chains, keys + ["_tm_b" + id_col])
    chain = F.coalesce(F.col("_tm_chain"), F.array_repeat(F.lit(None).cast("bigint"), hi))
    me = F.array(F.col(id_col).cast("long"))
    after_loop = F.coalesce(F.col("_tm_b_tm_loop"), F.lit(False))
    loops = F.transform(F.sequence(F.lit(1), F.lit(hi)), lambda m: F.when(
        after_loop & chain[hi - m].isNotNull(), F.concat(F.slice(chain, hi - m + 1, m), me)
    ))
    runs = F.concat(F.array(me), loops)
    return b.select(*keys, F.explode(F.filter(runs, lambda x: x.isNotNull())).alias("seqs"))


def pair_repeated(
    df: DataFrame, keys: Seq[str], order: Seq[str], first: Column, then: Column, times_: int = 2,
    id_col: str = "seq", rows_per_bucket: int | None = None,
) -> DataFrame:
    """A sub-pattern (``first`` directly followed by ``then``) repeated
    ``times_`` times: successive pairs of the key's pair list, other rows
    between pairs allowed."""
    p = next_row(df, keys, order, first, then, id_col=id_col, rows_per_bucket=rows_per_bucket)
    p = p.select(*keys, F.col("seqs")[0].alias("_tm_s"), F.col("seqs")[1].alias("_tm_e"))
    first_rows = df.select(*keys, *order, F.col(id_col).cast("long").alias("_tm_s"))
    p = S._join_back(p, first_rows, list(keys) + ["_tm_s"], "inner")
    p = S.neighbors(p, S.plan(df, keys, order, rows_per_bucket), ["_tm_s", "_tm_e"], {f"_tm_q{i}": i for i in range(1, times_)})
    parts = [F.col("_tm_s"), F.col("_tm_e")]
    for i in range(1, times_):
        parts += [F.col(f"_tm_q{i}_tm_s"), F.col(f"_tm_q{i}_tm_e")]
    return p.where(parts[-1].isNotNull()).select(*keys, F.array(*parts).cast("array<bigint>").alias("seqs"))
