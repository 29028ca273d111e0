"""Row-level transforms: map, flat map, filter, side outputs and unions."""

from __future__ import annotations

from typing import Sequence as Seq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import split_keep


def map_rows(df: DataFrame, **exprs: Column) -> DataFrame:
    """One row in, one row out: replace or add the given columns."""
    return df.withColumns(exprs)


def flat_map_split(df: DataFrame, text: str, sep: str, name: str = "piece", drop_empty: bool = True) -> DataFrame:
    """One row in, one row per piece of ``text`` split on a literal ``sep``."""
    parts = split_keep(text, sep)
    if drop_empty:
        parts = F.filter(parts, lambda p: p != F.lit(""))
    return df.select("*", F.explode(parts).alias(name))


def filter_project(df: DataFrame, cond: Column, cols: Seq[str | Column]) -> DataFrame:
    """Keep rows meeting ``cond`` and project ``cols`` (in the order given)."""
    return df.where(cond).select(*cols)


def with_side_output(df: DataFrame, cond: Column, main: str = "main", side: str = "alert", tag: str = "output") -> DataFrame:
    """Every row under the ``main`` label, plus a copy under ``side`` for rows
    meeting ``cond`` (null conditions go only to main). One pass over the
    input; the copy is an ``explode`` of one or two labels."""
    labels = F.when(F.coalesce(cond, F.lit(False)), F.array(F.lit(main), F.lit(side))).otherwise(F.array(F.lit(main)))
    return df.select(F.explode(labels).alias(tag), "*")


def union_tagged(parts: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """Union differently shaped inputs already projected to one set of column
    names; columns missing from an input are null. Each input is tagged."""
    cols: list[str] = []
    for df in parts.values():
        cols += [c for c in df.columns if c not in cols]
    out = None
    for label, df in parts.items():
        types = {f.name: f.dataType for p in parts.values() for f in p.schema.fields}
        sel = [F.lit(label).alias(tag)] + [
            (F.col(c) if c in df.columns else F.lit(None).cast(types[c])).alias(c) for c in cols
        ]
        part = df.select(*sel)
        out = part if out is None else out.unionByName(part)
    return out


def union_all(*dfs: DataFrame) -> DataFrame:
    """Merge inputs of one shape by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out
