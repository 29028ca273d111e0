"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize


def _stars(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on its smallest neighbour, then
    each node's smaller neighbours on the smallest of them. Components stay
    as they are and grow flatter. Minima are combined before the shuffle and
    joined back, so that a node with very many links is split by the engine's
    skewed-join handling."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
    low = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(low, "a").select(F.col("b").alias("x"), "m").where("x > m").select(F.col("x").alias("a"), F.col("m").alias("b"))
    return small.unionAll(low.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two columns ``a`` and ``b`` of one ordered type. Returns
    ``node`` and ``root`` for each node with a link to another one. Each round
    writes its links to the checkpoint folder; the number of rounds grows with
    the logarithm of the longest chain.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state, links = now, materialize(_stars(links))
