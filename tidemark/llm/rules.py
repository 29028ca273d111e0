"""Quality rules applied as a short-circuit cascade.

Some counts are part of the result and are taken for every text. The other
rules run one after the other, each only on the texts that all earlier ones
let pass. Their order comes from a small sample of the table: how long a rule
takes and how much it rejects, most rejections per second first. The order
changes the cost and never the verdict, since a text is kept only if no rule
rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import arrays
from tidemark.tables import table_path

#: Rows that the cost and selectivity of the rules are estimated on.
SAMPLE_ROWS = 600
#: Bytes of text handled at once.
SLICE_BYTES = 4 << 20
WINDOW = 8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _table(codes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(codes)] = True
    return found


_SYMBOL = _table(b"[#*$%&|<>]"[1:-1])
_UPPER, _LOWER = _table(range(65, 91)), _table(range(97, 123))
_LETTER = _UPPER | _LOWER | _table(range(128, 256))


def _per_text(hits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the flagged bytes or words each text has."""
    return np.diff(np.concatenate([[0], np.cumsum(hits, dtype=np.int64)])[offsets])


def _repeated_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    newline = data == 10
    begins = np.zeros(len(data) + 1, bool)
    begins[np.flatnonzero(newline) + 1] = True
    begins[offsets] = True
    starts = np.flatnonzero(begins)  # the last one ends the buffer
    text = np.searchsorted(offsets, starts[:-1], "right") - 1
    kept = np.concatenate([[0], np.cumsum(~newline, dtype=np.int64)])[starts]
    worded = np.diff(np.concatenate([[0], np.cumsum(~arrays.SPACE[data], dtype=np.int64)])[starts]) > 0
    code = arrays.strings(data[~newline], kept).dictionary_encode().indices.to_numpy().astype(np.int64)
    keys = np.sort((text * (len(starts) + 1) + code)[worded])
    again = keys[1:][keys[1:] == keys[:-1]] // (len(starts) + 1)
    return np.bincount(again, minlength=len(offsets) - 1)


def _repeated_words(words: pa.Array, first: np.ndarray) -> np.ndarray:
    """Words covered by windows of WINDOW words that their text holds twice or
    more. Windows are compared by 64-bit hashes."""
    n = len(words)
    texts = len(first) - 1
    if n < WINDOW:
        return np.zeros(texts, np.int64)
    code = arrays.scramble(words.dictionary_encode().indices.to_numpy().astype(np.uint64) + np.uint64(1))
    windows = n - WINDOW + 1
    key = np.zeros(windows, np.uint64)
    for k in range(WINDOW):
        key = key * np.uint64(0x9E3779B97F4A7C15) + code[k : k + windows]
    text = np.repeat(np.arange(texts), np.diff(first))
    key = arrays.scramble(key ^ arrays.scramble(text[:windows].astype(np.uint64) + np.uint64(1)))
    inside = text[:windows] == text[WINDOW - 1 :]
    ordered = np.sort(key[inside])
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(texts, np.int64)
    at = np.minimum(np.searchsorted(twice, key), len(twice) - 1)
    found = np.flatnonzero((twice[at] == key) & inside)
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, found, 1)
    np.add.at(edges, found + WINDOW, -1)
    return _per_text(np.cumsum(edges[:-1]) > 0, first)


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in MEASURES for each text; all zero for null."""
    data, offsets = arrays.buffer(texts)
    starts, ends, first = arrays.word_spans(data, offsets)
    return {
        "n_words": np.diff(first),
        "word_chars": _per_text(~arrays.SPACE[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _per_text(_SYMBOL[data], offsets),
        "n_dup_lines": _repeated_lines(data, offsets),
        "n_repeat_words": _repeated_words(arrays.words(data, starts, ends), first),
    }


def many_symbols(texts: pa.Array) -> np.ndarray:
    """More than one of # * $ % & | < > for every ten words."""
    data, offsets = arrays.buffer(texts)
    _, _, first = arrays.word_spans(data, offsets)
    return 10 * _per_text(_SYMBOL[data], offsets) > np.diff(first)


def few_letters(texts: pa.Array) -> np.ndarray:
    """Over a fifth of the words have no letter."""
    data, offsets = arrays.buffer(texts)
    starts, ends, first = arrays.word_spans(data, offsets)
    letters = np.concatenate([[0], np.cumsum(_LETTER[data], dtype=np.int64)])
    return 5 * _per_text(letters[ends] == letters[starts], first) > np.diff(first)


def shouting(texts: pa.Array) -> np.ndarray:
    """More capital than small letters (A to Z)."""
    data, offsets = arrays.buffer(texts)
    return _per_text(_UPPER[data], offsets) > _per_text(_LOWER[data], offsets)


def odd_word_length(texts: pa.Array) -> np.ndarray:
    """Words of fewer than 2 or more than 20 characters on average. Characters
    of three bytes or more, as in scripts written without spaces, don't make a
    word too long."""
    data, offsets = arrays.buffer(texts)
    _, _, first = arrays.word_spans(data, offsets)
    chars, words = _per_text(~arrays.SPACE[data] & ((data & 0xC0) != 0x80), offsets), np.diff(first)
    return (chars < 2 * words) | (chars - _per_text(data >= 0xE0, offsets) > 20 * words)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Over 30 % of the lines repeat an earlier one."""
    data, offsets = arrays.buffer(texts)
    lines = _per_text(data == 10, offsets) + 1
    return 10 * _repeated_lines(data, offsets) > 3 * lines


RULES: dict[str, Callable[[pa.Array], np.ndarray]] = {
    "many_symbols": many_symbols,
    "few_letters": few_letters,
    "shouting": shouting,
    "odd_word_length": odd_word_length,
    "repeated_lines": repeated_lines,
}


def cheapest_first(df: DataFrame, text_col: str = "text", rules=RULES, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second on a sample of ``df``: the first
    rows that Spark finds, so that no more partitions are read than needed."""
    texts = pa.array([row[0] for row in df.select(text_col).head(sample_rows)], pa.string())
    rates = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = int(rule(texts).sum())
        rates[name] = rejected / (time.perf_counter() - began + 1e-9)
    return sorted(rules, key=lambda name: -rates[name])


def cascade(texts: pa.Array, order: list[str], alive: np.ndarray, rules=RULES) -> np.ndarray:
    """Which texts no rule rejects. Each rule sees only texts still ``alive``."""
    alive = alive.copy()
    for name in order:
        rows = np.flatnonzero(alive)
        if not len(rows):
            break
        alive[rows] = ~rules[name](texts.take(pa.array(rows)))
    return alive


def assess(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules=RULES) -> DataFrame:
    """Measure every text and decide whether it is kept.

    Returns ``id_col``, the MEASURES, ``base_failed`` (fewer than 20 words, or
    over 30 % of them in repeated windows) and ``kept``. Null and empty texts
    have no words and fail. Repeated rows come out as often as they came in;
    other columns are not read.
    """
    order = cheapest_first(df, text_col, rules)
    docs = df.select(F.col(id_col), F.col(text_col).alias("_text"))

    def run(batches):
        for batch in batches:
            for row, stop in arrays.slices(batch.column(1), SLICE_BYTES):
                texts = batch.column(1).slice(row, stop - row)
                found = measure(texts)
                failed = (found["n_words"] < 20) | (100 * found["n_repeat_words"] > 30 * found["n_words"])
                kept = cascade(texts, order, ~failed, rules)
                columns = [pa.array(found[m].astype(np.int64)) for m in MEASURES]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, stop - row), *columns, pa.array(failed), pa.array(kept)],
                    [id_col, *MEASURES, "base_failed", "kept"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    counts = ", ".join(f"{m} long" for m in MEASURES)
    return docs.mapInArrow(run, f"`{id_col}` {kind}, {counts}, base_failed boolean, kept boolean")


def assessed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    return assess(spark.read.parquet(table_path(data_dir, "documents")))
