"""Shards of nearly equal size by histogram sort.

Rows are ordered by a key and cut into shards at splitters. The splitters are
found without sorting: each round counts the exact bytes between candidate
keys over all partitions at once, and the next round puts its candidates where
a boundary still lies, until every boundary is within the tolerance. Then the
rows are exchanged once.

The key is a hash of the text, so equal texts lie in one shard. Only a group of
equal texts that is larger than the tolerance is cut where a boundary falls
into it, by the same search over ids.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import materialize
from tidemark.tables import table_path

#: How far a boundary may be off, as a share of a shard.
TOLERANCE = 0.002
#: Candidates for each boundary in a round.
PROBES = 16
#: Rows that are exchanged and numbered together.
CELL_ROWS = 200_000


def _histogram(keys: DataFrame, candidates: list[int]) -> list[tuple[int, int, int]]:
    """Bytes with their smallest and largest key for each stretch between
    sorted candidates that has rows."""

    def count(batches):
        edges = np.array(candidates, np.int64)
        for batch in batches:
            key, size = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            order = np.argsort(key, kind="stable")
            key, size = key[order], size[order].astype(np.int64)
            if len(key):
                at = np.searchsorted(edges, key, "right")
                begins = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
                ends = np.append(begins[1:], len(key)) - 1
                columns = at[begins], np.add.reduceat(size, begins), key[begins], key[ends]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["at", "size", "low", "high"])

    found = keys.mapInArrow(count, "at long, size long, low long, high long").groupBy("at")
    rows = found.agg(F.sum("size").alias("size"), F.min("low").alias("low"), F.max("high").alias("high")).orderBy("at").collect()
    return [(r["size"], r["low"], r["high"]) for r in rows]


def splitters(keys: DataFrame, goals: list[float], slack: float) -> list[tuple[int, int, int]]:
    """For each goal a key with the exact bytes below it, and those up to and
    including it. ``keys`` has a long and a size. One of both sums is within
    ``slack`` of the goal, unless a single key holds more."""
    found: dict[int, tuple[int, int, int]] = {}
    candidates: list[int] = []
    while True:
        below, probes = 0, set()
        stretches = _histogram(keys, candidates)
        starts = np.cumsum([0] + [s[0] for s in stretches]).tolist()
        for i, goal in enumerate(goals):
            if i in found:
                continue
            at = min(max(bisect_right(starts, goal) - 1, 0), len(stretches) - 1)
            below, (size, low, high) = starts[at], stretches[at]
            if goal - below <= slack:
                found[i] = low, below, below
            elif below + size - goal <= slack and at + 1 < len(stretches):
                found[i] = stretches[at + 1][1], below + size, below + size
            elif low == high:
                found[i] = low, below, below + size
            else:
                probes |= {low + (high - low) * k // (PROBES + 1) + 1 for k in range(PROBES + 1)}
        if len(found) == len(goals):
            return [found[i] for i in range(len(goals))]
        candidates = sorted(set(candidates) | probes)


def shard(df: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to the rows and lay each shard's
    rows together.

    ``size`` is the text's UTF-8 bytes plus 16. Shards hold nearly the same
    sum of sizes; a single row is never cut. Slots number a shard's rows from 0
    without gaps. Null texts count as empty, null ids come first. Existing
    columns of these names are replaced.
    """
    df = df.withColumn("size", F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 16)
    head = F.xxhash64(F.coalesce(text_col, F.lit("")))
    tail = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    keys = materialize(df.select(head.alias("head"), tail.alias("tail"), "size"))
    rows, total = keys.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    goals, slack = [total * k / shards for k in range(1, shards)], tolerance * total / shards
    cuts = splitters(keys.select("head", "size"), goals, slack) if rows and goals else []
    held: dict[int, list[int]] = {}
    bounds = []
    for i, (key, below, upto) in enumerate(cuts):
        if min(abs(below - goals[i]), abs(upto - goals[i])) <= slack or upto == below:
            bounds.append((key, None) if abs(below - goals[i]) <= abs(upto - goals[i]) else (key + 1, None))
        else:
            held.setdefault(key, []).append(i)
    for key, inside in held.items():  # at most one group of equal texts for each boundary
        group = keys.where(F.col("head") == key).select("tail", "size")
        below = cuts[inside[0]][1]
        for (at, less, upto), i in zip(splitters(group, [goals[i] - below for i in inside], slack), inside):
            goal = goals[i] - below
            bounds.append((key, at if abs(less - goal) <= abs(upto - goal) else at + 1))

    def number(head, tail):
        passed = F.lit(0)
        for key, at in bounds:
            beyond = head >= key if at is None else (head > key) | ((head == key) & (tail >= at))
            passed = passed + beyond.cast("int")
        return passed

    cells = max(1, -(-rows // (CELL_ROWS * shards)))
    cell = lambda tail: F.pmod(F.xxhash64(tail), F.lit(cells)).cast("int")
    counts = keys.select(number(F.col("head"), F.col("tail")).alias("shard"), cell(F.col("tail")).alias("cell")).groupBy("shard", "cell").count().orderBy("shard", "cell").collect()
    first, run = {}, {}
    for r in counts:
        first[r["shard"], r["cell"]] = run.get(r["shard"], 0)
        run[r["shard"]] = run.get(r["shard"], 0) + r["count"]

    placed = df.drop("shard", "slot").withColumns({"_head": head, "_tail": tail}).withColumn("shard", number(F.col("_head"), F.col("_tail"))).withColumn("_cell", cell(F.col("_tail")))
    parts = max(shards, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = placed.repartition(parts, "shard", "_cell").sortWithinPartitions("shard", "_cell", "_head", "_tail").drop("_head", "_tail")

    def slots(batches):
        done: dict[tuple[int, int], int] = {}
        for batch in batches:
            place = np.zeros(batch.num_rows, np.int64)
            where = np.stack([batch.column(batch.num_columns - k).to_numpy() for k in (2, 1)], 1)
            begins = np.flatnonzero(np.concatenate([[True], (where[1:] != where[:-1]).any(1)])) if len(where) else []
            for a, b in zip(begins, [*begins[1:], len(where)]):
                key = tuple(where[a].tolist())
                start = done.get(key, first[key])
                place[a:b] = np.arange(start, start + b - a)
                done[key] = start + int(b - a)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(place)], [*batch.schema.names[:-1], "slot"])

    from pyspark.sql.types import LongType, StructType

    return placed.mapInArrow(slots, StructType([f for f in placed.schema.fields if f.name != "_cell"]).add("slot", LongType()))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of equal bytes."""
    found = shard(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"), 40)
    return found.select(
        "doc_id", "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
