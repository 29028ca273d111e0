"""Whitening of embeddings on their leading principal components.

The components come from subspace iteration with a Chebyshev filter. Each step
needs the covariance times a narrow block of vectors, which one pass over the
centred data gives; the covariance itself is never built. A polynomial of it
damps all that lies below the block's lowest value, then the block is made
orthogonal and turned to its best directions, until each wanted one is an
eigenvector to rounding.

Vectors are whole numbers on a fine grid, so equal ones are found and sums are
exact. Each distinct vector counts once, however many rows hold it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_run_folder
from tidemark.tables import table_path

#: Entries are rounded down to this part of one, then moved by ORIGIN.
GRID, ORIGIN = 64, 1_000_000
#: Entries count as no farther from zero than this many steps of the grid.
FARTHEST = 2**40
#: Vectors that a block of the fit list holds.
BLOCK_VECTORS = 4096
#: Directions that are followed beside the wanted ones, for their speed.
GUARD = 16
#: Largest error of an eigenvector, relative to the largest eigenvalue.
TOLERANCE = 1e-14
#: Components whose part of the variance is smaller are rounding errors.
LEAST_PART = 1e-12


@dataclass(frozen=True)
class Whitening:
    """Exact sums of ``n`` vectors, and their leading components as columns,
    with the variance along each and in total."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    values: np.ndarray
    trace: float
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return _centred(x, self.n, self.sums)


def _centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """Whole numbers less their mean. The whole part of the mean goes first,
    so that nothing is lost to rounding."""
    return (x - np.array([s // n for s in sums], np.int64)) - np.array([s % n / n for s in sums])


def on_grid(df: DataFrame, vector_col: str) -> DataFrame:
    """The rows with a usable vector, which becomes whole numbers.

    Rows go if their vector is null or empty, holds null or non-finite
    entries, or has another length than most (of lengths equally frequent, the
    largest stays)."""
    entry_ok = lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf"))
    sound = df.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0)).where(F.forall(vector_col, entry_ok))
    sizes = sound.groupBy(F.size(vector_col).alias("size")).count()
    size = sizes.agg(F.max(F.struct("count", "size"))["size"]).first()[0]
    step = lambda c: F.floor(F.least(F.greatest(c.cast("double") * GRID, F.lit(-float(FARTHEST))), F.lit(float(FARTHEST)))) + ORIGIN
    return sound.where(F.size(vector_col) == F.lit(size)).withColumn(vector_col, F.transform(vector_col, step))


def _lowest(product: Callable, size: int, steps: int = 12) -> float:
    """A value below (nearly) all eigenvalues, by a few Lanczos steps."""
    basis = np.zeros((size, 0))
    v = np.random.default_rng(11).standard_normal(size)
    while True:
        basis = np.column_stack([basis, v / np.linalg.norm(v)])
        image = product(basis[:, -1:])[:, 0]
        images = np.column_stack([images, image]) if basis.shape[1] > 1 else image[:, None]
        v = image - basis @ (basis.T @ image)
        v -= basis @ (basis.T @ v)
        left = np.linalg.norm(v)
        if basis.shape[1] == min(steps, size) or left <= 1e-12 * np.linalg.norm(image):
            values, turn = np.linalg.eigh((basis.T @ images + images.T @ basis) / 2)
            return max(0.0, values[0] - left * abs(turn[-1, 0]))


def leading(product: Callable, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``wanted`` eigenvalues of a symmetric matrix without negative
    ones, falling, and their eigenvectors. ``product`` multiplies the matrix
    with a block of columns."""
    width = min(size, wanted + GUARD)
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((size, width)))[0]
    low, last = _lowest(product, size) if width < size else 0.0, np.inf
    while True:
        image = product(basis)
        values, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        errors = np.linalg.norm(image - basis * values, axis=0) / max(values[0], 1e-300)
        worst = errors[:wanted].max()
        # certified, or as near as rounding lets it come
        if worst <= TOLERANCE or width == size or (worst < 1e-11 and worst > last / 2):
            return values[:wanted], basis[:, :wanted]
        last = worst
        done = int(np.argmax(errors > TOLERANCE))
        fixed, block = basis[:, :done], basis[:, done:]
        high = max(values[-1], low + 1e-9 * values[0])
        centre, half = (high + low) / 2, (high - low) / 2
        growth = np.arccosh(np.maximum((values - centre) / half, 1))
        # no direction may outgrow another beyond what rounding can carry
        degree = int(np.clip(np.log(1e9) / max(growth[done] - growth[wanted - 1], 1e-3), 1, 16))
        top = half / max(values[done] - centre, half)
        before, sigma = block, top
        block = (product(block) - centre * block) * (sigma / half)
        for _ in range(degree - 1):
            after = 1 / (2 / top - sigma)
            before, block = block, (product(block) - centre * block) * (2 * after / half) - sigma * after * before
            block -= fixed @ (fixed.T @ block)
            sigma = after
        basis = np.linalg.qr(np.column_stack([fixed, block]))[0]


def fit(df: DataFrame, vector_col: str, components: int = 16) -> Whitening | None:
    """Components of the distinct vectors of ``df``, arrays of whole numbers of
    one length, as :func:`on_grid` gives them.

    Fewer components come out if the vectors vary in fewer directions, none if
    all are equal. Without any vector the result is None."""
    spark = df.sparkSession

    def pack(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.column(0).slice(at, BLOCK_VECTORS)
                x = part.flatten().to_numpy().reshape(len(part), -1)
                yield pa.RecordBatch.from_pydict({"n": [len(x)], "sums": [x.sum(0)], "block": [x.tobytes()]})

    folder = new_run_folder(spark, "whitening")
    schema = "n bigint, sums array<bigint>, block binary"
    df.select(vector_col).distinct().mapInArrow(pack, schema).write.parquet(folder)
    blocks = spark.read.schema(schema).parquet(folder)
    n = blocks.agg(F.sum("n")).first()[0]
    if not n:
        return None
    totals = blocks.select(F.posexplode("sums").alias("at", "s")).groupBy("at").agg(F.sum(F.col("s").cast("decimal(38,0)")).alias("s"))
    sums = [int(r["s"]) for r in totals.orderBy("at").collect()]
    size = len(sums)

    def total(of_block: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum of an array over all blocks. Tasks send one array each, and its
        entries are summed in Spark."""

        def run(batches):
            held = None
            for batch in batches:
                for raw in batch.column(0):
                    found = of_block(_centred(np.frombuffer(raw.as_buffer(), np.int64).reshape(-1, size), n, sums))
                    held = found if held is None else held + found
            if held is not None:
                yield pa.RecordBatch.from_pydict({"at": pa.array(np.arange(held.size)), "value": pa.array(held.ravel())})

        parts = blocks.select("block").mapInArrow(run, "at bigint, value double")
        found = parts.groupBy("at").agg(F.sum("value").alias("value")).toPandas().sort_values("at")
        return found["value"].to_numpy()

    trace = float(total(lambda c: (c * c).sum(keepdims=True))[0] / n)
    values, vectors = leading(lambda q: total(lambda c: c.T @ (c @ q)).reshape(q.shape) / n, size, min(components, size))
    real = values > LEAST_PART * trace
    values, vectors = values[real], vectors[:, real]
    if not len(values):
        return Whitening(n, sums, vectors, values, trace, 0.0)
    scaled = vectors / np.sqrt(values)
    spread = total(lambda c: (c @ scaled).T @ (c @ scaled)).reshape(len(values), -1) / n
    return Whitening(n, sums, vectors, values, trace, float(np.abs(spread - np.eye(len(values))).max()))


def whiten(df: DataFrame, model: Whitening, vector_col: str) -> DataFrame:
    """Add ``whitened``, the vector's components with unit variance, and
    ``deviation``, the exact sum over dimensions of (n * x - sum)^2, or null
    where 64 bits cannot hold it. A null vector has nulls in both. Columns of
    these names are replaced."""
    scaled = model.vectors / np.sqrt(model.values)
    whole = np.array([s // model.n for s in model.sums], np.int64)
    rest = np.array([s % model.n for s in model.sums], np.int64)

    @F.arrow_udf("struct<whitened: array<double>, deviation: bigint>")
    def apply(vectors: pa.Array) -> pa.Array:
        given = vectors.is_valid()
        x = vectors.flatten().to_numpy().reshape(-1, len(whole))
        found = model.centred(x) @ scaled
        square = ((model.centred(x) * model.n) ** 2).sum(1)
        fits = square < 2.0**62
        exact = np.where(fits[:, None], (x - whole) * model.n - rest, 0)
        place = pa.array(np.where(given, np.cumsum(given) - 1, 0), mask=~given.to_numpy(zero_copy_only=False))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel()))
        sums = pa.array((exact * exact).sum(1), mask=~fits)
        return pa.StructArray.from_arrays([lists.take(place), sums.take(place)], ["whitened", "deviation"])

    both = apply(F.col(vector_col))
    return df.withColumn("whitened", both).withColumn("deviation", F.col("whitened.deviation")).withColumn("whitened", F.col("whitened.whitened"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of all embeddings, one row for each
    vector and component."""
    rows = on_grid(spark.read.parquet(table_path(data_dir, "embeddings")).select("vec_id", "embedding"), "embedding")
    model = fit(rows, "embedding")
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], schema)
    explained = F.array(*[F.lit(float(v / model.trace)) for v in model.values])
    found = whiten(rows, model, "embedding").select("vec_id", "deviation", F.posexplode(F.arrays_zip("whitened", explained.alias("explained"))).alias("at", "c"))
    return found.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation",
        F.col("c.whitened").alias("whitened"), F.col("c.explained").alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
