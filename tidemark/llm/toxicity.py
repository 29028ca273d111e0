"""Toxicity from Kneser-Ney language models of toxic and of ordinary text.

Each class has two models. One predicts words from the words before them and
finds phrases (see ``phrases``). The other predicts each byte of a word from up
to five bytes before it, which also catches word forms that were never
labelled. Counts of long contexts belong to a class. The shortest ones, which
rare expressions fall back to, are shared and come from all documents.

A text has two pieces of evidence, both divided by its length in words: the
log-likelihood ratio of all its words as phrases, and that of the words whose
spelling the toxic model predicts clearly better. A logistic curve, fitted on
labelled rows that the models have not seen, turns them into a probability.

A context of bytes is a number, its last byte lowest: shifting it right gives
the context before a byte, and masking it gives the shorter one to fall back
to.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import arrays, labelled, phrases
from tidemark.tables import table_path

#: Labelled rows of each class that the models are fitted on.
SAMPLE_ROWS = 6000
LONGEST = 6
SHARED = 2
DISCOUNT = 0.75
#: Log-likelihood ratios below CLEAR say nothing; beyond MOST they say no more.
CLEAR, MOST = 2.0, 25.0
SLICE_BYTES = 4 << 20

_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[65:91] += 32


def _contexts(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each word and the end of the word: the word's number,
    and the byte with the LONGEST - 1 before it. The mark 1 stands before a
    word."""
    data, ends = arrays.bytes_of(words)
    size = np.diff(ends) + 1
    word = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(word)) - np.repeat(ends[:-1] + np.arange(len(ends) - 1), size)
    raw = np.full(len(word), 32, np.int64)
    raw[place < size[word] - 1] = data
    code = raw.copy()
    for k in range(1, LONGEST):
        before = np.zeros_like(raw)
        before[k:] = raw[:-k]
        before[place < k] = 0
        before[place == k - 1] = 1
        code |= before << (8 * k)
    return word, code


def _summed(code: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(code, kind="stable")
    code = code[order]
    begins = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]])) if len(code) else np.zeros(0, np.int64)
    return code[begins], np.add.reduceat(values[order], begins, axis=0) if len(code) else values


def _class_counts(chosen: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each longest context occurs in both classes."""

    def count(batches):
        for batch in batches:
            for row, stop in arrays.slices(batch.column(0), SLICE_BYTES):
                words, at, first = phrases.split(batch.column(0).slice(row, stop - row))
                toxic = np.repeat(batch.column(1).slice(row, stop - row).to_numpy(), np.diff(first)) == 1
                times = np.stack([np.bincount(at[toxic == c], minlength=len(words)) for c in (True, False)], 1)
                word, code = _contexts(words)
                code, times = _summed(code, times[word])
                yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(times[:, 0]), pa.array(times[:, 1])], ["code", "toxic", "plain"])

    counts = chosen.select("text", "label").mapInArrow(count, "code long, toxic long, plain long")
    found = counts.groupBy("code").agg(F.sum("toxic").alias("toxic"), F.sum("plain").alias("plain")).toPandas().sort_values("code")
    return found["code"].to_numpy(np.int64), found[["toxic", "plain"]].to_numpy(float).reshape(-1, 2)


def _shared_counts(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """After how many different bytes each pair of bytes occurs in any
    document. There are at most 65,536 pairs."""

    def seen(batches):
        found = np.zeros(1 << 24, bool)
        for batch in batches:
            for row, stop in arrays.slices(batch.column(0), SLICE_BYTES):
                data, offsets = arrays.buffer(batch.column(0).slice(row, stop - row))
                space = arrays.SPACE[data]
                raw = np.where(space, 32, _SMALL[data]).astype(np.int32)
                before = np.where(space, 1, raw)
                one, two = np.ones_like(raw), np.zeros_like(raw)
                one[1:], two[2:] = before[:-1], before[:-2]
                two[one == 1] = 0
                begins = offsets[:-1][offsets[:-1] < len(data)]
                one[begins], two[begins] = 1, 0
                two[begins[begins + 1 < len(data)] + 1] = 1
                word = ~(space & (one == 1))
                found[(raw | one << 8 | two << 16)[word]] = True
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(found))], ["code"])

    triples = docs.select("text").mapInArrow(seen, "code long").distinct()
    pairs = triples.groupBy(F.col("code").bitwiseAND(0xFFFF).alias("code")).count().toPandas().sort_values("code")
    return pairs["code"].to_numpy(np.int64), pairs["count"].to_numpy(float)


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted key, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def _lookup(tables, code: np.ndarray, length: int) -> np.ndarray:
    """Probability of each last byte in both classes, given the ``length - 1``
    bytes before it."""
    codes, likely, contexts, rest = tables[length]
    code = code & ((1 << 8 * length) - 1)
    at = _find(codes, code)
    out = likely[at] if len(likely) else np.full((len(code), 2), 1e-4)
    missing = np.flatnonzero(at < 0)
    if not len(missing):
        return out
    if length == SHARED:
        out[missing] = 1e-4
        return out
    shorter = _lookup(tables, code[missing], length - 1)
    before = _find(contexts, code[missing] >> 8)
    out[missing] = np.where((before >= 0)[:, None], rest[before] if len(rest) else 1.0, 1.0) * shorter
    return out


def kneser_ney(code: np.ndarray, counts: np.ndarray, shared: tuple[np.ndarray, np.ndarray]) -> dict:
    """For each context length: known contexts with their last byte's
    probability in both classes, and the share left for shorter contexts."""
    levels = {}
    for length in range(LONGEST, SHARED, -1):
        levels[length] = code, counts
        code, counts = _summed(code & ((1 << 8 * (length - 1)) - 1), (counts > 0).astype(float))
    pairs, after = shared
    before, total = _summed(pairs >> 8, after)
    base = after / total[np.searchsorted(before, pairs >> 8)] if len(pairs) else after
    none = np.zeros(0, np.int64), np.zeros((0, 2))
    tables = {SHARED: (pairs, np.stack([base, base], 1), *none)}
    for length in range(SHARED + 1, LONGEST + 1):
        code, counts = levels[length]
        contexts, sums = _summed(code >> 8, np.concatenate([counts, counts > 0], 1))
        total, kinds = sums[:, :2], sums[:, 2:]
        rest = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        at = np.searchsorted(contexts, code >> 8)
        likely = np.maximum(counts - DISCOUNT, 0) / np.maximum(total[at], 1) + rest[at] * _lookup(tables, code, length - 1)
        tables[length] = code, likely, contexts, rest
    return tables


def _evidence(words: pa.Array, at: np.ndarray, first: np.ndarray, tables) -> np.ndarray:
    """Log-likelihood ratio of clearly toxic words for each word of a text."""
    word, code = _contexts(words)
    code, place = np.unique(code, return_inverse=True)
    likely = _lookup(tables, code, LONGEST)
    ratio = np.bincount(word, np.log(likely[:, 0] / likely[:, 1])[place], len(words))
    ratio = np.where(ratio > CLEAR, np.minimum(ratio, MOST), 0.0)
    total = np.concatenate([[0.0], np.cumsum(ratio[at])])[first]
    return np.diff(total) / np.maximum(np.diff(first), 1)


def _both(texts: pa.Array, spelling, phrasing) -> np.ndarray:
    """Both pieces of evidence for each text, whose words are split once."""
    out = np.zeros((len(texts), 2))
    for row, stop in arrays.slices(texts, SLICE_BYTES):
        found = phrases.split(texts.slice(row, stop - row))
        out[row:stop, 0], out[row:stop, 1] = _evidence(*found, spelling), phrases.evidence(*found, phrasing)
    return out


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", rows: int = SAMPLE_ROWS):
    """Models of both classes with the slopes and intercept of the score.

    The curve is fitted on rows that models of the other rows score; the final
    models then learn from all of them. Phrases are counted in equally many
    rows of each class, since the same discount then means the same in both.
    """
    chosen, sizes = labelled.sample(docs, labels, label_col, rows)
    even, _ = labelled.sample(docs, labels, label_col, min(rows, sizes.get(0, 0), sizes.get(1, 0)))
    counted = phrases.count_expressions(even.where("part = 0")), phrases.count_expressions(even)
    vocabulary = phrases.last_words(*counted)
    after = phrases.shared_counts(docs, vocabulary)
    shared, context = _shared_counts(docs), docs.sparkSession.sparkContext

    def models(rows, levels):
        return context.broadcast((kneser_ney(*_class_counts(rows), shared), phrases.kneser_ney(levels, vocabulary, after)))

    part = models(chosen.where("part = 0"), counted[0])

    def compare(batches):
        for batch in batches:
            found = _both(batch.column(0), *part.value)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1]), batch.column(1)], ["spelling", "phrasing", "label"])

    held = chosen.where("part = 1").select("text", "label").mapInArrow(compare, "spelling double, phrasing double, label int").toPandas()
    held = held.sort_values(["spelling", "phrasing", "label"])
    curve = labelled.fit_logistic(held[["spelling", "phrasing"]].to_numpy(), held["label"].to_numpy(), sizes)
    return models(chosen, counted[1]), *curve


def score(df: DataFrame, model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the probability ``score`` that the text is toxic, from 0
    to 1, for each row. Null and empty texts have no evidence."""
    sent, slope, intercept = model
    docs = df.select(F.col(id_col), F.col(text_col).alias("_text"))

    def run(batches):
        for batch in batches:
            found = labelled.probability(_both(batch.column(1), *sent.value), slope, intercept)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], [id_col, "score"])

    return docs.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and class of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = score(docs, fit(docs, spark.read.parquet(table_path(data_dir, "labels"))))
    return found.select(
        "doc_id",
        (labelled.fold("doc_id") == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
