"""Mixing sources to target weights by entropy balancing.

Every document starts at a rate of one copy. The mix changes the rates as
little as possible, in relative entropy, so that each source contributes its
target number of words. The solution tilts rates exponentially: a document of
``s`` words in source ``j`` gets the rate ``exp(lambda_j * s)``, capped at the
largest allowed number of copies. The multipliers solve a convex problem, one
for each source, by Newton steps. Each step needs two sums over all documents,
which Spark takes over a table of document counts by source and size.

Rates are then rounded to whole copies. Documents of one source and size have
the same rate, so their copies are counted together; what rounding adds or
leaves out is carried on to the next smaller size, and only the smallest
documents decide how near a source ends to its target. Which documents of a
size get one copy more is a matter of a hash of their id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import pack, unpack
from tidemark.session import materialize
from tidemark.tables import table_path

#: Largest number of copies of a document, and of a source's size in its target.
MOST_COPIES = 3
#: Documents of one source and size that are ranked together.
CELL_ROWS = 1_000_000
STEPS = 100


def targets(sizes: list[int], weights: list[float], most: float = MOST_COPIES) -> list[float]:
    """Split the total of ``sizes`` by ``weights``, where none may get more
    than ``most`` times its size; the excess goes to the others by weight."""
    total, out = float(sum(sizes)), [0.0] * len(sizes)
    open_, left = list(range(len(sizes))), total
    while open_:
        weight = sum(weights[i] for i in open_)
        over = [i for i in open_ if left * weights[i] / weight > most * sizes[i]]
        if not over:
            for i in open_:
                out[i] = left * weights[i] / weight
            break
        for i in over:
            out[i] = float(most * sizes[i])
        left -= sum(out[i] for i in over)
        open_ = [i for i in open_ if i not in over]
    return out


def _multipliers(classes: DataFrame, sources: pd.DataFrame) -> np.ndarray:
    """Newton steps on every source at once, kept between bounds that each
    step narrows. Sizes count in units of their source's mean. ``classes`` has
    a row for each source and size, ``sources`` one for each source."""
    size, goal = sources["total"].to_numpy(float), sources["target"].to_numpy(float)
    unit = np.maximum(size / np.maximum(sources["rows"].to_numpy(float), 1), 1)
    low, high, now = np.full(len(size), -1e3), np.full(len(size), np.log(MOST_COPIES) * unit), np.zeros(len(size))
    open_ = size > 0
    for _ in range(STEPS):
        tilt = F.element_at(F.lit((now / unit).tolist()).cast("array<double>"), F.col("source_no") + 1) * F.col("size")
        rate = F.least(F.exp(tilt), F.lit(float(MOST_COPIES)))
        words = F.col("n") * F.col("size") * rate
        slope = F.when(tilt < float(np.log(MOST_COPIES)), words * F.col("size")).otherwise(0.0)
        sums = classes.groupBy("source_no").agg(F.sum(words).alias("words"), F.sum(slope).alias("slope")).collect()
        words, slope = np.zeros(len(size)), np.zeros(len(size))
        for r in sums:
            words[r["source_no"]], slope[r["source_no"]] = r["words"], r["slope"]
        miss = words - goal
        open_ &= np.abs(miss) > 1e-6 * np.maximum(goal, 1)
        if not open_.any():
            break
        high, low = np.where(miss > 0, now, high), np.where(miss < 0, now, low)
        step = now - miss / np.maximum(slope / unit, 1e-12)
        step = np.where((step > low) & (step < high), step, (low + high) / 2)
        open_ &= high - low > 1e-12 * np.maximum(np.abs(now), 1)
        now = np.where(open_, step, now)
    return now / unit


def _copies(classes: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for the sizes of one source, largest documents first: how
    often each document is taken, and how many are taken once more. A source of
    T words has at most sqrt(2 T) different sizes."""
    classes = classes.sort_values("size", ascending=False)
    carry, out = 0.0, []
    for size, n, rate in zip(classes["size"].tolist(), classes["n"].tolist(), classes["rate"].tolist()):
        wish = n * size * rate + carry
        copies = min(max(int(np.floor(wish / size + 0.5)), 0), MOST_COPIES * n) if size else n
        carry = wish - copies * size
        out.append(divmod(copies, n))
    each, extra = np.array(out, np.int64).reshape(-1, 2).T
    return classes[["source_no", "size", "n"]].assign(each=each, extra=extra)


def mix(df: DataFrame, weights: list[float], size: Column, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Decide how often each document is taken.

    Sources in order of their code points, null last, get ``weights``,
    repeating; ``size`` counts a document's words. Returns all columns of
    ``df`` with ``size``, ``source_size``, ``target`` and ``copies``, which
    replace columns of these names. A document without words is taken once.
    Rows that repeat an id in a source and size come out alike. One row for
    each source reaches the driver, as each has a weight of its own.
    """
    spark = df.sparkSession
    order = F.xxhash64(F.col(id_col).cast("string"))
    narrow = materialize(df.select(F.col(source_col).alias("source"), size.alias("size"), order.alias("order")))
    totals = narrow.groupBy("source").agg(F.sum("size").alias("total"), F.count(F.lit(1)).alias("rows")).collect()
    sources = sorted(([r["source"], r["total"], r["rows"]] for r in totals), key=lambda r: (r[0] is None, (r[0] or "").encode()))
    sources = pd.DataFrame(sources, columns=["source", "total", "rows"]).assign(source_no=range(len(sources)))
    sources["target"] = targets(sources["total"].tolist(), [weights[i % len(weights)] for i in range(len(sources))])
    cells = max(1, -(-int(sources["rows"].sum()) // CELL_ROWS))

    def numbered(tilts):
        rows = zip(sources["source_no"].tolist(), sources["source"].tolist(), sources["total"].tolist(), sources["target"].tolist(), tilts)
        kind = "source_no int, name string, source_size long, target double, tilt double"
        return F.broadcast(spark.createDataFrame([(a, None if pd.isna(b) else b, int(c), d, float(e)) for a, b, c, d, e in rows], kind))

    numbers = numbered([0.0] * len(sources)).drop("tilt")
    in_cell = lambda rows: rows.join(numbers, F.col("source").eqNullSafe(F.col("name"))).withColumn("cell", F.pmod("order", F.lit(cells)).cast("int"))
    docs = in_cell(narrow)
    groups = materialize(docs.groupBy("source_no", "size", "cell").agg(F.count(F.lit(1)).alias("n")))
    classes = materialize(groups.groupBy("source_no", "size").agg(F.sum("n").alias("n")))
    rate = F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(MOST_COPIES))).alias("rate")
    rated = classes.join(numbered(_multipliers(classes.where("size > 0"), sources)), "source_no").select("source_no", "size", "n", rate)
    copies = rated.groupBy("source_no").applyInPandas(_copies, "source_no int, size long, n long, each long, extra long")
    # cells share the extra copies in proportion to their documents
    upto = F.sum(groups["n"]).over(Window.partitionBy("source_no", "size").orderBy("cell"))
    share = lambda rows: F.floor(F.col("extra") * (rows / copies["n"])).cast("long")
    shared = groups.join(copies, ["source_no", "size"]).select("source_no", "size", "cell", "each", (share(upto) - share(upto - groups["n"])).alias("extra"))
    # the documents with the smallest hashes of a cell get one copy more
    place = F.row_number().over(Window.partitionBy("source_no", "size", "cell").orderBy("order"))
    last = F.max(F.when(F.col("place") <= F.col("extra"), F.col("order"))).alias("last")
    chosen = (
        docs.select("source_no", "size", "cell", "order", place.alias("place")).join(shared, ["source_no", "size", "cell"])
        .groupBy("source_no", "size", "cell").agg(F.first("each").alias("each"), last)
    )
    rows = in_cell(pack(df, source=F.col(source_col), size=size, order=order)).join(chosen, ["source_no", "size", "cell"])
    taken = F.col("each") + F.coalesce((F.col("order") <= F.col("last")).cast("long"), F.lit(0))
    added = {"size": F.col("size"), "source_size": F.col("source_size"), "target": F.col("target"), "copies": taken}
    return unpack(rows, [c for c in df.columns if c not in added], **added)


def word_count(text_col: str = "text") -> Column:
    """Words in a text, 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when the sources weigh 5, 2, 1 in turn."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    sized = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    found = mix(sized, [5, 2, 1], F.col("size"))
    return found.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
