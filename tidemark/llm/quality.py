"""A quality score from compression.

Two zstandard dictionaries are built, one from text labelled good and one
from text labelled bad. A text that resembles good text compresses better
with the first. The difference of both compressed sizes, for each byte of
text, is turned into a probability by a logistic curve fitted on labelled
rows that the dictionaries have not seen. Texts are compressed in short
pieces, so that the end of a long text counts as much as its start.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import arrays, labelled
from tidemark.tables import table_path

#: Labelled rows of each class that the classifier is fitted on.
SAMPLE_ROWS = 3000
#: Of each of them, so many pieces spread over the text go into a dictionary.
SAMPLE_PIECES = 4
PIECE_BYTES = 2048
DICTIONARY_BYTES = 110 << 10
LEVEL = 3
#: Score from which a document counts as good.
KEEP_FROM = 0.3


def _pieces(text: bytes) -> list[bytes]:
    return [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]


def _dictionary(pieces: list[bytes]) -> bytes:
    """A trained dictionary, or plain sample text where there is too little of
    it to train on."""
    pieces = [p for p in pieces if len(p) >= 32]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(pieces)[-DICTIONARY_BYTES:] or b"        "


def _differences(texts: pa.Array, dictionaries: tuple[bytes, bytes]) -> np.ndarray:
    """By how many bytes for each byte of text the bad dictionary does worse."""
    packers = []
    for content in dictionaries:
        known = zstandard.ZstdCompressionDict(content)
        known.precompute_compress(level=LEVEL)
        packers.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False))
    bad, good = packers
    out = np.zeros(len(texts))
    for i, text in enumerate(texts.cast(pa.large_binary())):
        raw = text.as_py() or b""
        total = sum(len(bad.compress(p)) - len(good.compress(p)) for p in _pieces(raw))
        out[i] = total / (len(raw) + 64)
    return out


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", rows: int = SAMPLE_ROWS):
    """Dictionaries of both classes with the slope and intercept of the
    score. ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    0 or 1 in ``label_col``; held-out rows are not used."""
    chosen, counts = labelled.sample(docs, labels, label_col, rows)

    def cut(batches):
        for batch in batches:
            texts, label = batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist()
            found = []
            for t, y in zip(texts, label):
                parts = _pieces(t or b"")
                found += [(parts[i * len(parts) // SAMPLE_PIECES], y) for i in range(SAMPLE_PIECES) if len(parts) > i]
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in found], pa.binary()), pa.array([y for _, y in found], pa.int32())], ["piece", "label"])

    pieces = chosen.where("part = 0").select("text", "label").mapInArrow(cut, "piece binary, label int").distinct().orderBy("label", "piece").collect()
    dictionaries = tuple(_dictionary([bytes(r["piece"]) for r in pieces if r["label"] == c]) for c in (0, 1))

    def compare(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_differences(batch.column(0), dictionaries)), batch.column(1)], ["x", "label"])

    held = chosen.where("part = 1").select("text", "label").mapInArrow(compare, "x double, label int").toPandas()
    held = held.sort_values(["x", "label"])
    return dictionaries, *labelled.fit_logistic(held["x"].to_numpy(), held["label"].to_numpy(), counts)


def score(df: DataFrame, model, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """Add the probability that a text is good, from 0 to 1. Null and empty
    texts are scored like a text that tells nothing. A column named like
    ``out_col`` is replaced."""
    dictionaries, slope, intercept = model

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(labelled.probability(_differences(texts, dictionaries), slope, intercept))

    return df.drop(out_col).withColumn(out_col, run(F.col(text_col)))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and class of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = fit(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (labelled.fold("doc_id") == 0).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"),
    )
