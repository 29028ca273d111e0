"""Two Kneser-Ney language models over words, compared on whole texts.

Each model predicts a word from up to two words before it, so a phrase made of
ordinary words is evidence like any other. What a class has not seen more than
DISCOUNT times is left to shorter expressions, and at last to counts that both
models share: after how many different words a word occurs in any document.

Spark counts the expressions and leaves out those that stay within the
discount in both classes. Both models give such an expression what its shorter
form gets, so leaving it out changes no score. The shared counts are taken
over all documents and joined to the words of the expressions that remain.

Words and word sequences are 64-bit hashes. Null and empty texts have no
evidence either way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import arrays
from tidemark.llm.bpe import pack, unpack
from tidemark.session import materialize

#: Words of the longest expressions.
LONGEST = 3
#: Occurrences that each expression gives up to shorter ones.
DISCOUNT = 4
SLICE_BYTES = 4 << 20
#: Text whose word pairs are listed together; more of it repeats more pairs.
PAIR_BYTES = 8 << 20

_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)
_CLASSES = "toxic", "plain"
#: Words of the vocabulary whose counts lie in one row.
PART_WORDS = 1 << 16
#: A pair of words is one number; its lowest bits are the second word's place.
_BITS, _NUMBER = np.uint64(28), np.uint64((1 << 28) - 1)


def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words in small letters, the word at each position, and the
    first position of each text."""
    data, offsets = arrays.buffer(texts)
    starts, ends, first = arrays.word_spans(data, offsets)
    coded = arrays.words(_SMALL[data], starts, ends).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), first


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word in small letters, and the first word of each text."""
    words, at, first = split(texts)
    return arrays.hashes(words)[at], first


def _before(words: np.ndarray, first: np.ndarray, steps: int) -> np.ndarray:
    """The word ``steps`` places before each word; 0 before a text begins."""
    out = np.zeros_like(words)
    out[steps:] = words[: max(len(words) - steps, 0)]
    place = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    out[place < steps] = 0
    return out


def _keys(columns: list[np.ndarray], rows: int) -> np.ndarray:
    """One hash for each sequence of words, given first to last."""
    key = np.zeros(rows, np.uint64)
    for word in columns:
        key = arrays.scramble(key * _STEP + word)
    return key


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted hash in the sorted ``keys``, or -1. Only those
    whose highest bits some key shares are searched for."""
    out = np.full(len(wanted), -1)
    if not len(keys):
        return out
    bits = min(len(keys).bit_length() + 3, 24)
    shift, shared = np.uint64(64 - bits), np.zeros(1 << bits, bool)
    shared[keys >> shift] = True
    some = np.flatnonzero(shared[wanted >> shift])
    wanted = wanted[some]
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    out[some] = np.where(keys[at] == wanted, at, -1)
    return out


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted and each once."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _collected(df: DataFrame, names: list[str], values: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    found = df.select(*names, *values).toArrow()
    column = lambda name: found[name].to_numpy()
    return [column(n).view(np.uint64) for n in names], np.stack([column(v) for v in values], 1).astype(float)


def count_expressions(chosen: DataFrame) -> list[tuple]:
    """Expressions of each length, shortest first, that one class has more
    than DISCOUNT times, and the contexts they stand in.

    ``chosen`` has a text and its label, 1 for toxic. Only the longest
    expressions count by occurrence. A shorter one counts by the number of
    different words before it.
    """
    names = [f"w{n}" for n in range(LONGEST)]

    def expressions(batches):
        for batch in batches:
            for row, stop in arrays.slices(batch.column(0), SLICE_BYTES):
                words, first = _words(batch.column(0).slice(row, stop - row))
                toxic = np.repeat(batch.column(1).slice(row, stop - row).to_numpy(), np.diff(first)) == 1
                columns = [_before(words, first, n).view(np.int64) for n in range(LONGEST - 1, -1, -1)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in [*columns, toxic]], [*names, "is_toxic"])

    rows = chosen.select("text", "label").mapInArrow(expressions, ", ".join(f"{n} long" for n in names) + ", is_toxic boolean")
    counts = rows.groupBy(*names).agg(F.count_if("is_toxic").alias("toxic"), F.count_if(~F.col("is_toxic")).alias("plain"))
    levels = []
    while names:
        counts = materialize(counts)
        left = [F.sum(F.least(c, F.lit(DISCOUNT))).alias(f"{c}_left") for c in _CLASSES]
        contexts = counts.groupBy(*names[:-1]).agg(*[F.sum(c).alias(c) for c in _CLASSES], *left)
        known = _collected(counts.where(F.greatest(*_CLASSES) > DISCOUNT), names, [*_CLASSES])
        telling = contexts.where("toxic_left < toxic or plain_left < plain")
        levels.append((*known, *_collected(telling, names[:-1], [*_CLASSES, "toxic_left", "plain_left"])))
        names = names[1:]
        counts = counts.groupBy(*names).agg(*[F.count_if(F.col(c) > 0).alias(c) for c in _CLASSES]) if names else None
    return levels[::-1]


def packed_pairs(texts: pa.Array, vocabulary: np.ndarray, buckets: int) -> list[tuple[int, bytes]]:
    """The distinct pairs of a word of the sorted ``vocabulary`` and the word
    before it, dealt over buckets by the word before. Each of these is stored
    once, as 36 bits of its hash, followed by the numbers of its words."""
    listed, place, first = split(texts)
    hashes = arrays.hashes(listed)
    at = _find(vocabulary, hashes)[place]
    pair = _distinct((_before(hashes[place], first, 1) >> np.uint64(28) << _BITS | at.astype(np.uint64))[at >= 0])
    bucket = (pair >> _BITS) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    pair, bounds = pair[order], np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    out = []
    for b in np.flatnonzero(np.diff(bounds)).tolist():
        part = pair[bounds[b] : bounds[b + 1]]
        before, times = np.unique(part >> _BITS, return_counts=True)
        out.append((b, pack(before, times.astype(np.uint32), (part & _NUMBER).astype(np.uint32))))
    return out


def partial_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """After how many different words of a bucket each word of the sorted
    ``vocabulary`` occurs. A row has the packed ``times`` of PART_WORDS words,
    so their number does not grow with the vocabulary times the buckets."""
    spark = docs.sparkSession
    sent, buckets = spark.sparkContext.broadcast(vocabulary), int(spark.conf.get("spark.sql.shuffle.partitions"))

    def seen(batches):
        for batch in batches:
            for row, stop in arrays.slices(batch.column(0), PAIR_BYTES):
                found = packed_pairs(batch.column(0).slice(row, stop - row), sent.value, buckets)
                yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in found], pa.int32()), pa.array([p for _, p in found], pa.binary())], ["bucket", "pairs"])

    def count(batches):
        known, fresh, size = np.zeros(0, np.uint64), [], 0
        for batch in batches:
            for blob in batch.column(1):
                before, times, words = unpack(blob.as_py())
                fresh.append(np.repeat(before, times) << _BITS | words)
                size += len(words)
                if size > max(len(known), 1 << 20):
                    known, fresh, size = _distinct(np.concatenate([known, *fresh])), [], 0
        known = _distinct(np.concatenate([known, *fresh]))
        if len(known):
            times = np.bincount((known & _NUMBER).astype(np.int64), minlength=len(sent.value))
            rows = [pack(times[i : i + PART_WORDS]) for i in range(0, len(times), PART_WORDS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()), pa.array(rows, pa.binary())], ["part", "times"])

    pairs = docs.select("text").mapInArrow(seen, "bucket int, pairs binary").repartition(buckets, "bucket")
    return pairs.mapInArrow(count, "part int, times binary")


def shared_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """After how many different words each word of the sorted ``vocabulary``
    occurs in any document."""

    def add(batches):
        total = {}
        for batch in batches:
            for part, times in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[part] = total.get(part, 0) + unpack(times.as_py())[0]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([pack(t) for t in total.values()], pa.binary())], ["part", "times"])

    counts = np.zeros(len(vocabulary))
    for part, times in partial_counts(docs, vocabulary).repartition("part").mapInArrow(add, "part int, times binary").collect():
        counts[part * PART_WORDS : (part + 1) * PART_WORDS] = unpack(times)[0]
    return counts


def last_words(*models: list[tuple]) -> np.ndarray:
    """The distinct last words of all expressions of the counted models."""
    return np.unique(np.concatenate([columns[-1] for levels in models for columns, *_ in levels]))


def _likely(columns: list[np.ndarray], out: np.ndarray, tables: list[tuple], shortest: int = 1) -> np.ndarray:
    """Probability of each expression's last word in both classes, where
    ``out`` is what expressions below the ``shortest`` length give."""
    for length in range(shortest, min(len(columns), len(tables)) + 1):
        known, likely, contexts, rest = tables[length - 1]
        part = columns[len(columns) - length :]
        for keys, held in ((contexts, part[:-1]), (known, part)):
            at = _find(keys, _keys(held, len(out)))
            some = np.flatnonzero(at >= 0)
            out[some] = likely[at[some]] if keys is known else out[some] * rest[at[some]]
    return out


def kneser_ney(levels: list[tuple], vocabulary: np.ndarray, shared: np.ndarray) -> list[tuple]:
    """For each length, shortest first: known expressions with the probability
    of their last word in both classes, and contexts with the share that they
    leave to shorter expressions.

    The shared counts become probabilities among the words of ``vocabulary``;
    all other words together count as one more word.
    """
    tables, base = [], (shared + 1) / (shared.sum() + len(shared) + 1)
    for columns, counts, before, sums in levels:
        contexts = _keys(before, len(sums))
        order = np.argsort(contexts)
        contexts, total, left = contexts[order], sums[order, :2], sums[order, 2:]
        rest = np.where(total > 0, left / np.maximum(total, 1), 1.0)
        at = _find(contexts, _keys(columns[:-1], len(counts)))
        shorter = _likely(columns[1:], np.repeat(base[_find(vocabulary, columns[-1]), None], 2, 1), tables) if len(counts) else np.zeros((0, 2))
        likely = np.maximum(counts - DISCOUNT, 0) / np.maximum(total[at], 1) + rest[at] * shorter if len(counts) else shorter
        known = _keys(columns, len(counts))
        order = np.argsort(known)
        tables.append((known[order], likely[order], contexts, rest))
    return tables


def evidence(words: pa.Array, at: np.ndarray, first: np.ndarray, tables: list[tuple]) -> np.ndarray:
    """Log-likelihood ratio of the two models for each whole text that was
    ``split``, divided by its number of words. A word that neither class knows
    has the same shared probability in both, which cancels."""
    listed = arrays.hashes(words)
    alone, words = _likely([listed], np.ones((len(listed), 2)), tables), listed[at]
    columns = [_before(words, first, n) for n in range(LONGEST - 1, 0, -1)] + [words]
    likely = _likely(columns, alone[at], tables, 2)
    total = np.concatenate([[0.0], np.cumsum(np.log(likely[:, 0] / likely[:, 1]))])[first]
    return np.diff(total) / np.maximum(np.diff(first), 1)
