"""From raw documents to token ids, in stages.

Each stage is a function of (spark, docs, data_dir) over the documents that its
predecessor kept. Its result is written as Parquet and read again as the next
one's input, so that a lost executor repeats a part of one stage at most. All
stages but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, lines, mixing, quality, simhash
from tidemark.llm.columns import pack, unpack
from tidemark.session import new_run_folder
from tidemark.tables import table_path

#: Words of a shingle and bits that may differ between near duplicates.
SHINGLE, BITS = 3, 2
#: Weights of the sources in the order of their names, repeating.
WEIGHTS = [5, 2, 1]


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit(docs, spark.read.parquet(table_path(data_dir, "labels")))
    name = "quality"
    while name in docs.columns:
        name += "_"
    return quality.score(docs, model, out_col=name).where(F.col(name) >= quality.KEEP_FROM).drop(name)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete runs of lines that an earlier document has, and count the
    characters anew. Copies are left empty and go in the next stage."""
    short = lines.drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        short = short.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return short.select(*[F.col(f"`{c}`") for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the row with the smallest id (of
    several with that id, the one with the smallest hash of its text)."""
    key = F.xxhash64("doc_id", "text")
    named = docs.select(F.struct("doc_id", key.alias("key")).alias("id"), "text")
    groups = simhash.near_duplicates(named, "id", "text", SHINGLE, BITS)
    kept = groups.where("id = component_id").select(F.col("id.key").alias("key")).distinct()
    return unpack(pack(docs, key=key).join(kept, "key", "left_semi").dropDuplicates(["key"]), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of the
    words."""
    sized = mixing.mix(pack(docs, doc_id=F.col("doc_id"), source=F.col("source"), text=F.col("text")), WEIGHTS, mixing.word_count())
    repeated = sized.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return unpack(repeated, docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document and the text that they decode to."""
    return bpe.round_trip(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. The results of the stages stay in a
    new folder below the checkpoint folder."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
