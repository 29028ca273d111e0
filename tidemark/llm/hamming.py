"""Exact nearest neighbours of binary codes by multi-index hashing.

A 64-bit code is cut into segments, and each segment is indexed by its value.
A query first looks up its own segment values, then those with one bit
changed, then two, and so on. After radius ``r`` every code with fewer than
``segments * (r + 1)`` different bits has been met, since it differs in at most
``r`` bits in some segment. A query is done as soon as its k-th verified
distance is below that.

Spark deals the codes and the queries into blocks, and each task searches one
block of codes for one block of queries. A first pass with small radii over all
blocks bounds each query's k-th distance, so that no block has to be searched
further than the whole table needs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import materialize
from tidemark.tables import table_path

SEGMENTS = 4
BITS = 64 // SEGMENTS
#: Codes and queries that a task holds at once.
BLOCK_CODES, BLOCK_QUERIES = 1 << 18, 1 << 16
#: Largest radius of the first pass.
FIRST_RADIUS = 1


def sign_code(vector_col: str) -> Column:
    """A bit for each of up to 64 numbers: 1 if it is positive. Null for a null
    or empty vector."""
    bit = lambda i: F.when(F.get(vector_col, i) > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))
    code = F.aggregate(F.sequence(F.lit(0), F.size(vector_col) - 1), F.lit(0).cast("long"), lambda sum_, i: sum_.bitwiseOR(bit(i)))
    return F.when(F.size(vector_col) > 0, code)


@cache
def _masks(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits."""
    return np.array([sum(1 << bit for bit in bits) for bits in combinations(range(BITS), radius)], np.int64)


def _segments(codes: np.ndarray) -> np.ndarray:
    """The keys of each code in the index: one row per segment."""
    number = np.arange(SEGMENTS)[:, None]
    value = (codes.view(np.uint64) >> (number * BITS).astype(np.uint64)) & np.uint64((1 << BITS) - 1)
    return value.astype(np.int64) + (number << BITS)


def _searcher(k: int, last_radius: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that finds the ``k`` nearest codes of a block for each query
    of another, looking no further than ``last_radius`` and the query's bound."""

    def search(block: pa.Table, queries: pa.Table) -> pa.Table:
        block = block.sort_by("id")  # among equal distances the first row wins
        codes = block["code"].to_numpy()
        keys = _segments(codes).ravel()
        rows = np.argsort(keys, kind="stable") % max(1, len(codes))
        starts = np.searchsorted(np.sort(keys), np.arange((SEGMENTS << BITS) + 1))
        met, slot = np.zeros(len(codes), bool), np.zeros(len(codes), np.int64)
        asked = queries["query"].to_numpy()
        found = []
        for query, own, bound in zip(asked, _segments(asked).T, queries["bound"].to_numpy()):
            near, distances = np.zeros(0, np.int64), np.zeros(0, np.int64)
            for radius in range(last_radius + 1):
                probes = (own[:, None] ^ _masks(radius)).ravel()
                first, count = starts[probes], starts[probes + 1] - starts[probes]
                place = np.arange(count.sum())
                hits = rows[np.repeat(first - np.cumsum(count) + count, count) + place]
                slot[hits] = place  # a code met in several segments counts once
                hits = hits[(slot[hits] == place) & ~met[hits]]
                met[hits] = True
                near = np.concatenate([near, hits])
                distances = np.concatenate([distances, np.bitwise_count((codes[hits] ^ query).view(np.uint64)).astype(np.int64)])
                if len(near) >= k:
                    bound = min(bound, np.partition(distances, k - 1)[k - 1])
                if bound < SEGMENTS * (radius + 1):
                    break
            met[near] = False
            best = np.lexsort([near, distances])[:k]
            best = best[distances[best] <= bound]
            found.append((near[best], distances[best]))
        sizes = [len(near) for near, _ in found]
        return pa.table({
            "query": np.repeat(asked, sizes),
            "id": block["id"].take(pa.array(np.concatenate([near for near, _ in found] or [np.zeros(0, np.int64)]))),
            "distance": np.concatenate([d for _, d in found] or [np.zeros(0, np.int64)]).astype(np.int32),
        })

    return search


def nearest(codes: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest other rows of each query.

    Both tables have ``id`` and ``code`` (long). Returns ``id``, ``rank`` from
    1, ``neighbour`` and ``distance`` in bits; ties go to the smaller id. Rows
    with a null id or code take no part; a repeated row counts once. A query
    has fewer rows if there are fewer others.
    """
    most = k + 1  # a query meets itself
    # of equal codes, the smallest ids are all that the nearest can need
    place = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    codes = materialize(codes.dropna().distinct().withColumn("place", place).where(F.col("place") <= most).select("id", "code"))
    queries = materialize(queries.dropna().distinct())
    asked = queries.select(F.col("code").alias("query")).distinct()
    cores = codes.sparkSession.sparkContext.defaultParallelism
    blocks = max(2 * cores, -(-codes.count() // BLOCK_CODES))
    query_blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    keys = ["block", "query_block"]
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda col, n: F.pmod(F.xxhash64(col), F.lit(n)).cast("int")
    index = codes.withColumn("block", dealt("id", blocks)).withColumn("query_block", each(query_blocks)).repartition(blocks, *keys)

    def search(bounded: DataFrame, last_radius: int) -> DataFrame:
        placed = bounded.withColumn("query_block", dealt("query", query_blocks)).withColumn("block", each(blocks)).repartition(blocks, *keys)
        schema = f"query long, id {codes.schema['id'].dataType.simpleString()}, distance int"
        found = index.groupBy(*keys).cogroup(placed.groupBy(*keys)).applyInArrow(_searcher(most, last_radius), schema)
        order = Window.partitionBy("query").orderBy("distance", "id")
        return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)

    kth = search(asked.withColumn("bound", F.lit(64)), FIRST_RADIUS).where(F.col("place") == most).select("query", F.col("distance").alias("bound"))
    bounded = asked.join(kth, "query", "left").fillna(64, "bound")
    near = search(bounded, BITS).groupBy(F.col("query").alias("code")).agg(F.sort_array(F.collect_list(F.struct("distance", "id"))).alias("near"))
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("id")), 1, k)
    return (
        queries.join(near, "code").select("id", F.posexplode(others).alias("place", "other"))
        .select("id", (F.col("place") + 1).alias("rank"), F.col("other.id").alias("neighbour"), "other.distance")
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector the ten others whose sign codes are nearest."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    codes = materialize(vectors.select(F.col("vec_id").alias("id"), sign_code("embedding").alias("code")))
    return nearest(codes, codes.where("id % 50 = 0"), 10).withColumnRenamed("id", "vec_id")
