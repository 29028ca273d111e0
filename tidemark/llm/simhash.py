"""Near-duplicate documents by SimHash fingerprints.

A text's fingerprint has a bit for each bit of a 64-bit hash: 1 where over
half of the text's word shingles have it set. Texts that share most shingles
get fingerprints with few different bits.

Fingerprints are cut into blocks, more blocks than bits may differ, so that
any close pair agrees in several whole blocks. Rows are joined on each choice
of agreeing blocks and the distance is then verified. A choice of blocks that
very many fingerprints share (thousands of slightly edited copies) is not
joined in pairs: there each fingerprint also lists the fingerprints one bit
away, and two are within two bits exactly if their lists meet, which links
them through a hub instead. Both ways find every link.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import arrays
from tidemark.llm.graph import components
from tidemark.session import materialize
from tidemark.tables import table_path

#: Fingerprints sharing blocks beyond which they are linked through hubs.
CROWD = 64
SLICE_BYTES = 8 << 20


def _fingerprint(text: bytes, shingle: int) -> int:
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, 42)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    digest, n = xxhash.xxh64_intdigest, len(words) - shingle + 1
    spans = zip(starts[:n].tolist(), ends[shingle - 1 :].tolist())
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, n)
    bits = np.zeros(64, np.int64)
    for i in range(0, n, 100_000):
        part = np.unpackbits(hashes[i : i + 100_000].view(np.uint8), bitorder="little").reshape(-1, 64)
        bits += part.sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > n, bitorder="little").view(np.uint64)[0])


def fingerprints(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id_col`` and ``fp`` (long holding the 64 bits) for each row. Letters
    A to Z count as small ones; a text shorter than a shingle is one shingle;
    a text without words, or null, has fingerprint zero."""
    docs = df.select(F.col(id_col), F.col(text_col).alias("_text"))

    def run(batches):
        for batch in batches:
            for row, stop in arrays.slices(batch.column(1), SLICE_BYTES):
                texts = batch.column(1).slice(row, stop - row).cast(pa.large_string()).cast(pa.large_binary()).to_pylist()
                found = np.array([_fingerprint(t or b"", shingle) for t in texts], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, stop - row), pa.array(found)], [id_col, "fp"])

    return docs.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, fp long")


def _masks(bits: int, blocks: int) -> list[int]:
    """For each choice of blocks that a pair with ``bits`` different bits must
    share, the bits of these blocks as a signed number."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    parts = [(1 << edges[k + 1]) - (1 << edges[k]) for k in range(blocks)]
    return [int(np.uint64(sum(c)).view(np.int64)) for c in combinations(parts, blocks - bits)]


def links(fps: DataFrame, bits: int = 2, blocks: int = 5, crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints ``fp`` (distinct values)
    at ``bits`` or fewer different bits, directly or through a hub that is
    itself within that distance. ``bits`` is 1 or 2."""
    if bits not in (1, 2):
        raise ValueError("bits must be 1 or 2")
    masks = F.array(*[F.lit(m) for m in _masks(bits, blocks)])
    keyed = fps.select("fp", F.posexplode(masks).alias("choice", "mask")).select("fp", "choice", F.col("fp").bitwiseAND(F.col("mask")).alias("part"))
    shared = keyed.groupBy("choice", "part").count().where("count > 1")
    keyed = materialize(keyed.join(shared, ["choice", "part"]))
    few, many = keyed.where(F.col("count") <= crowd), keyed.where(F.col("count") > crowd).select("fp").distinct()
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= bits
    pairs = (
        few.select("choice", "part", F.col("fp").alias("a"))
        .join(few.select("choice", "part", F.col("fp").alias("b")), ["choice", "part"])
        .where((F.col("a") < F.col("b")) & near).select("a", "b")
    )
    flips = [0] + [int(np.uint64(1 << k).view(np.int64)) for k in range(64)]
    flipped = F.explode(F.array(*[F.lit(f) for f in flips])).alias("flip")
    around = many.select("fp", flipped).select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("mid"))
    if bits == 1:
        # within one bit: one of the two is the other's neighbour itself
        hubs = around.join(many.select(F.col("fp").alias("mid")), "mid").select(F.col("mid").alias("a"), F.col("fp").alias("b"))
    else:
        low = around.groupBy("mid").agg(F.min("fp").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
        hubs = around.join(low, "mid").select("a", F.col("fp").alias("b"))
    return pairs.unionAll(hubs.where("a <> b")).distinct()


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, bits: int = 2) -> DataFrame:
    """Fingerprint and component of every row.

    Returns ``id_col``, ``fp`` and ``component_id``, the smallest id among the
    rows reachable over links, the row itself included. Null ids are passed
    over for the smallest id, which is null if a component has no other.
    Repeated rows come out as often as they came in; other columns are not
    read.
    """
    rows = materialize(fingerprints(df, id_col, text_col, shingle))
    fps = materialize(rows.groupBy("fp").agg(F.min(id_col).alias("low")))
    roots = components(links(fps.select("fp"), bits)).withColumnRenamed("node", "fp")
    named = fps.join(roots, "fp", "left").select("fp", "low", F.coalesce("root", "fp").alias("root"))
    lowest = named.groupBy("root").agg(F.min("low").alias("component_id"))
    return rows.join(named.join(lowest, "root").select("fp", "component_id"), "fp").select(id_col, "fp", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every
    document."""
    found = near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
