"""Final and running aggregates.

Final forms are ``groupBy().agg()`` with partial (map-side) aggregation, so
a dominant key costs one partial row per task. Running forms emit one row
per input row and go through :mod:`tidemark.operators.sequencing`, which
keeps a dominant key spread over many tasks.
"""

from __future__ import annotations

from dataclasses import replace
from typing import Sequence as Seq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators import sequencing as S


def group_total(df: DataFrame, keys: Seq[str], value: str, name: str = "total") -> DataFrame:
    """Sum of ``value`` per key as a 64-bit integer (null when all values are null)."""
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("long")).alias(name))


def running_total(
    df: DataFrame, keys: Seq[str], order: Seq[str], value: str, name: str = "running_sum",
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Cumulative 64-bit sum of ``value`` per key after each row."""
    o = S.plan(df, keys, order, rows_per_bucket)
    return S.running(df, o, {name: ("sum", F.col(value).cast("long"))})


def running_mean(
    df: DataFrame, keys: Seq[str], order: Seq[str], value: str, name: str = "avg",
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Running mean of ``value`` per key: a (sum, count) accumulator, sum over count."""
    o = S.plan(df, keys, order, rows_per_bucket)
    r = S.running(df, o, {"_tm_s": ("sum", F.col(value).cast("long")), "_tm_n": ("count", value)})
    return r.withColumn(name, F.col("_tm_s") / F.col("_tm_n")).drop("_tm_s", "_tm_n")


def running_max_keep_first(
    df: DataFrame, keys: Seq[str], order: Seq[str], value: str, keep: Seq[str],
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Running maximum of ``value``; the ``keep`` columns hold the key's first row."""
    o = S.plan(df, keys, order, rows_per_bucket)
    aggs = {"_tm_max": ("max", value), **{"_tm_f_" + c: ("first", c) for c in keep}}
    r = S.running(df, o, aggs)
    r = r.withColumn(value, F.col("_tm_max"))
    for c in keep:
        r = r.withColumn(c, F.col("_tm_f_" + c))
    return r.drop("_tm_max", *["_tm_f_" + c for c in keep])


def running_max_by(
    df: DataFrame, keys: Seq[str], order: Seq[str], value: str, tie: str, carry: Seq[str],
    prefix: str = "max_", rows_per_bucket: int | None = None,
) -> DataFrame:
    """The whole record holding the highest ``value`` so far; ties go to the
    largest ``tie`` (the latest arrival). Its fields are added as ``prefix + col``."""
    o = S.plan(df, keys, order, rows_per_bucket)
    rec = F.struct(F.col(value).alias("v"), F.col(tie).alias("t"), *[F.col(c).alias("c_" + c) for c in carry])
    r = S.running(df, o, {"_tm_best": ("max", rec)})
    fields = {value: "v", tie: "t", **{c: "c_" + c for c in carry}}
    return r.select("*", *[F.col("_tm_best." + f).alias(prefix + c) for c, f in fields.items()]).drop("_tm_best")


def running_fold_first_sum(
    df: DataFrame, keys: Seq[str], order: Seq[str], first: str, value: str,
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Left fold seeded by the first row: keeps its ``first`` column, sums ``value``."""
    o = S.plan(df, keys, order, rows_per_bucket)
    r = S.running(df, o, {"_tm_f": ("first", first), "_tm_s": ("sum", F.col(value).cast("long"))})
    return r.withColumn(first, F.col("_tm_f")).withColumn(value, F.col("_tm_s")).drop("_tm_f", "_tm_s")


def changelog(
    df: DataFrame, keys: Seq[str], order: Seq[str], value: str, name: str = "total",
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Running sum per key as a changelog.

    Every row emits a retraction of the key's previous total (``is_add``
    false), unless it is the key's first row, followed by the addition of the
    new total (``is_add`` true). A null value adds nothing.
    """
    o = S.plan(df, keys, order, rows_per_bucket)
    v = F.coalesce(F.col(value).cast("long"), F.lit(0))
    r = S.running(df, o, {"_tm_s": ("sum", v), "_tm_n": ("count", F.lit(1))})
    retract = F.struct(F.lit(False).alias("is_add"), (F.col("_tm_s") - v).alias(name))
    add = F.struct(F.lit(True).alias("is_add"), F.col("_tm_s").alias(name))
    events = F.when(F.col("_tm_n") > 1, F.array(retract, add)).otherwise(F.array(add))
    out = r.withColumn("_tm_e", F.explode(events))
    return out.select("*", "_tm_e.is_add", F.col("_tm_e." + name).alias(name)).drop("_tm_e", "_tm_s", "_tm_n")


def running_distinct(
    df: DataFrame, order: str, value: str, name: str = "distinct", rows_per_bucket: int | None = None,
) -> DataFrame:
    """Exact number of distinct ``value`` seen so far, after each row, over the
    whole table in ``order``.

    Each value's first occurrence is found by a grouped ``min`` (partial
    aggregation, so no value can skew it). The first occurrences are merged
    with the rows and counted by a global running sum, with no join.
    """
    firsts = df.groupBy(value).agg(F.min(order).alias(order)).select(
        order, F.lit(0).alias("_tm_kind"), F.lit(1).alias("_tm_inc")
    )
    rows = df.select(order, F.lit(1).alias("_tm_kind"), F.lit(0).alias("_tm_inc"))
    both = firsts.unionByName(rows)
    o = replace(S.plan(df, (), (order,), rows_per_bucket), order=(order, "_tm_kind"))
    r = S.running(both, o, {name: ("sum", F.col("_tm_inc").cast("long"))})
    return r.where(F.col("_tm_kind") == 1).select(order, name)


def top_k_ranked(
    df: DataFrame, keys: Seq[str], value: str, k: int = 2, salts: int = 32,
) -> DataFrame:
    """The ``k`` highest values per key with ranks 1..k, repeated values kept.

    Rows are first counted per ``(key, value)`` with partial aggregation; the
    distinct values of a key are then spread over ``salts`` groups by value,
    each group keeps its ``k`` highest, and the few survivors are ranked.
    """
    keys = list(keys)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_tm_c"))
    counts = counts.withColumn("_tm_salt", F.pmod(F.xxhash64(value), F.lit(salts)))
    w1 = Window.partitionBy(*keys, "_tm_salt").orderBy(F.col(value).desc())
    cand = counts.withColumn("_tm_i", F.row_number().over(w1)).where(F.col("_tm_i") <= k)
    w2 = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    cand = cand.withColumn("_tm_before", F.coalesce(F.sum("_tm_c").over(w2.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    cand = cand.where(F.col("_tm_before") < k)
    ranks = F.sequence(F.col("_tm_before") + 1, F.least(F.col("_tm_before") + F.col("_tm_c"), F.lit(k)))
    out = cand.withColumn("rank", F.explode(ranks))
    return out.select(*keys, F.col("rank").cast("int").alias("rank"), value)


def running_top3(
    df: DataFrame, keys: Seq[str], order: Seq[str], value: str, name: str = "top3",
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """After each row, the key's three highest values so far, descending,
    repeated values kept.

    The j-th highest of a prefix is ``max`` over rows i of
    ``least(v_i, (j-1)-th highest before i)``, so three running maxima give
    the list without keeping any list per key.
    """
    v = F.col(value)

    def chain(rows, o):
        d = S.running(rows, o, {"_tm_m1x": ("max", value)}, exclusive=True)
        d = d.withColumn("_tm_u", F.when(F.col("_tm_m1x").isNull(), None).otherwise(F.least(v, F.col("_tm_m1x"))))
        d = S.running(d, o, {"_tm_m2x": ("max", "_tm_u")}, exclusive=True)
        d = d.withColumn("_tm_w", F.when(F.col("_tm_m2x").isNull(), None).otherwise(F.least(v, F.col("_tm_m2x"))))
        return S.running(d, o, {"_tm_m3x": ("max", "_tm_w")}, exclusive=True)

    d = S.per_part(df, S.plan(df, keys, order, rows_per_bucket), chain)
    m1 = F.greatest(F.col("_tm_m1x"), v)
    m2 = F.greatest(F.col("_tm_m2x"), F.col("_tm_u"))
    m3 = F.greatest(F.col("_tm_m3x"), F.col("_tm_w"))
    top = F.filter(F.array(m1, m2, m3), lambda x: x.isNotNull())
    return d.withColumn(name, top).drop("_tm_m1x", "_tm_u", "_tm_m2x", "_tm_w", "_tm_m3x")


# User-defined aggregates ---------------------------------------------------


class UserAggregate:
    """A user aggregate with a fixed-shape accumulator, written over pandas
    frames so each step is vectorised.

    ``accumulate(rows, keys, value)`` folds the values of each key in a batch
    into one state per key, ``merge(states, keys)`` combines several states
    per key into one, and ``finish(states)`` turns each state into the result.
    Both return frames indexed by the keys with the columns of
    ``state_schema``. Merge must be associative, which lets the states be
    combined in a tree.
    """

    state_schema: str = ""
    result_type: str = ""

    def accumulate(self, rows: pd.DataFrame, keys: list[str], value: str) -> pd.DataFrame:
        raise NotImplementedError

    def merge(self, states: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        raise NotImplementedError

    def finish(self, states: pd.DataFrame):
        raise NotImplementedError


class MeanAggregate(UserAggregate):
    """Arithmetic mean from a (sum, count) accumulator; null over no values."""

    state_schema = "s long, n long"
    result_type = "double"

    def accumulate(self, rows, keys, value):
        g = rows.groupby(keys, dropna=False, sort=False)[value]
        return pd.DataFrame({"s": g.sum(min_count=0).astype("int64"), "n": g.count().astype("int64")})

    def merge(self, states, keys):
        return states.groupby(keys, dropna=False, sort=False)[["s", "n"]].sum()

    def finish(self, states):
        n = states["n"].astype("float64")
        return (states["s"].astype("float64") / n).where(n > 0)


class TopTwoAggregate(UserAggregate):
    """The two highest values, repeated values kept, as a table aggregate:
    one row per value with its rank. The state is the two values."""

    state_schema = "v1 long, v2 long"
    result_type = "array<bigint>"

    @staticmethod
    def _top_two(rows: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        groups = rows[keys].drop_duplicates().set_index(keys)
        ranked = rows.dropna(subset=["v"]).sort_values([*keys, "v"], ascending=[True] * len(keys) + [False], kind="stable")
        pos = ranked.groupby(keys, dropna=False, sort=False).cumcount().to_numpy()
        v1 = ranked[pos == 0].set_index(keys)["v"].rename("v1")
        v2 = ranked[pos == 1].set_index(keys)["v"].rename("v2")
        return groups.join(v1).join(v2).astype("Int64")

    def accumulate(self, rows, keys, value):
        return self._top_two(rows[[*keys, value]].rename(columns={value: "v"}), keys)

    def merge(self, states, keys):
        long = pd.concat([states[[*keys, "v1"]].rename(columns={"v1": "v"}), states[[*keys, "v2"]].rename(columns={"v2": "v"})])
        return self._top_two(long, keys)

    def finish(self, states):
        return [[int(a) for a in (x, y) if pd.notna(a)] for x, y in zip(states["v1"], states["v2"])]


def apply_user_aggregate(
    df: DataFrame, keys: Seq[str], value: str, agg: UserAggregate, name: str, fanout: int = 64,
) -> DataFrame:
    """Run ``agg`` per key as a three-level tree: one state per key and Arrow
    batch, merged per ``(key, salt)`` with the salt spreading a key's batches
    over ``fanout`` groups, then per key. No group ever holds more than one
    state per batch or per salt, whatever the key sizes."""
    from tidemark.operators.udfs import apply_sorted_groups

    keys = list(keys)
    state_cols = [f.strip().split()[0] for f in agg.state_schema.split(",")]
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields if f.name in keys)
    nsalt = fanout

    def partials(batches):
        for i, pdf in enumerate(batches):
            st = agg.accumulate(pdf, keys, value).reset_index()
            st["_tm_salt"] = i % nsalt
            yield st[[*keys, "_tm_salt", *state_cols]]

    states = df.select(*keys, value).mapInPandas(partials, f"{key_schema}, _tm_salt int, {agg.state_schema}")

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        return agg.merge(pdf, [*keys, "_tm_salt"]).reset_index()[[*keys, "_tm_salt", *state_cols]]

    merged = apply_sorted_groups(states, [*keys, "_tm_salt"], [], merge,
                                 f"{key_schema}, _tm_salt int, {agg.state_schema}", whole_groups=True)

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        st = agg.merge(pdf, keys).reset_index()
        st[name] = agg.finish(st)
        return st[[*keys, name]]

    return apply_sorted_groups(merged, keys, [], finish, f"{key_schema}, {name} {agg.result_type}", whole_groups=True)
