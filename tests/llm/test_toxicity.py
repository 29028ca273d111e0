"""Phrase models against plain counting, and phrases of ordinary words."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import phrases, toxicity


def counted_by_hand(rows, docs):
    """Score of a text by the definition: nothing is hashed or left out."""
    split = lambda text: (text or "").lower().split()
    levels = {3: [Counter(), Counter()]}
    for text, label in rows:
        words = ["", "", *split(text)]
        levels[3][1 - label].update(zip(words, words[1:], words[2:]))
    for n in (2, 1):
        levels[n] = [Counter(gram[1:] for gram in counts) for counts in levels[n + 1]]
    known = {g[-1] for pair in levels.values() for counts in pair for g, c in counts.items() if c > phrases.DISCOUNT}
    after = defaultdict(set)
    for text in docs:
        words = ["", *split(text)]
        for before, word in zip(words, words[1:]):
            after[word].add(before)
    total = sum(len(after[w]) for w in known) + len(known) + 1

    def likely(gram, c):
        counts = levels[len(gram)][c]
        inside = [n for g, n in counts.items() if g[:-1] == gram[:-1]]
        shorter = likely(gram[1:], c) if len(gram) > 1 else (len(after[gram[0]]) + 1 if gram[0] in known else 1) / total
        if not inside:
            return shorter
        left = sum(min(n, phrases.DISCOUNT) for n in inside)
        return (max(counts[gram] - phrases.DISCOUNT, 0) + left * shorter) / sum(inside)

    def score(text):
        words = ["", "", *split(text)]
        grams = list(zip(words, words[1:], words[2:]))
        return sum(np.log(likely(g, 0) / likely(g, 1)) for g in grams) / max(len(grams), 1)

    return score


def test_phrase_evidence_equals_plain_counting(spark):
    # made up: few words, so that expressions of every length recur
    rng = random.Random(3)
    text = lambda words: " ".join(rng.choices(words, k=rng.randrange(1, 25)))
    rows = [(text("a b c d E e".split()) if n % 2 else text("b c d f f g".split()), n % 2) for n in range(120)]
    rows += [(None, 1), ("", 0), (" \n", 1), ("a", 0), ("a", 0)]
    others = [text("a b f g h i".split()) for _ in range(50)]
    docs = spark.createDataFrame([(t,) for t, _ in rows] + [(t,) for t in others], "text string").repartition(5)
    levels = phrases.count_expressions(spark.createDataFrame(rows, "text string, label int").repartition(3))
    vocabulary = phrases.last_words(levels)
    tables = phrases.kneser_ney(levels, vocabulary, phrases.shared_counts(docs, vocabulary))
    texts = [t for t, _ in rows[:30]] + others[:20] + [None, "", "new words only", "a b new c d"]
    score = counted_by_hand(rows, [t for t, _ in rows] + others)
    assert phrases.evidence(*phrases.split(pa.array(texts)), tables) == pytest.approx([score(t) for t in texts], abs=1e-9)


def test_a_phrase_of_ordinary_words_is_learned(spark):
    # made up: every text has the same three words, toxic ones as a phrase
    rng, rows = random.Random(1), []
    for n in range(1500):
        words, phrase = [f"word{rng.randrange(200)}" for _ in range(20)], ["go", "home", "now"]
        if n % 2:
            words[9:9] = phrase
        else:
            for word in phrase:
                words.insert(rng.randrange(len(words)), word)
        rows.append((n, " ".join(words), n % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.select("doc_id", "toxic"))
    held = docs.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    found = toxicity.score(held, model).join(held, "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == (r.toxic == 1) for r in found]) >= 0.9


def test_empty_tables_give_a_neutral_score(spark):
    none = spark.createDataFrame([], "doc_id long, text string, toxic int")
    model = toxicity.fit(none, none)
    assert toxicity.score(none, model).collect() == []
    assert [r.score for r in toxicity.score(spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string"), model).collect()] == [0.5, 0.5]


def test_word_pairs_are_stored_in_few_bytes():
    rng = random.Random(5)
    texts = pa.array([" ".join(f"w{int(rng.paretovariate(0.7)) % 5000}" for _ in range(500)) for _ in range(400)])
    vocabulary = np.unique(phrases._words(texts)[0])
    pairs = {pair for text in texts.to_pylist() for pair in zip(["", *text.split()], text.split())}
    found = phrases.packed_pairs(texts, vocabulary, 7)
    assert sum(len(phrases.unpack(blob)[2]) for _, blob in found) == len(pairs)
    assert sum(len(blob) for _, blob in found) < 4 * len(pairs)


def test_counts_of_neighbours_take_one_row_for_each_bucket(spark):
    # made up: many words, each of which follows words of every bucket
    rng = random.Random(7)
    texts = [" ".join(f"w{rng.randrange(300)}" for _ in range(400)) for _ in range(50)]
    docs, vocabulary = spark.createDataFrame([(t,) for t in texts], "text string"), np.unique(phrases._words(pa.array(texts))[0])
    assert phrases.partial_counts(docs, vocabulary).count() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = {pair for text in texts for pair in zip(["", *text.split()], text.split())}
    assert phrases.shared_counts(docs, vocabulary).sum() == len(pairs)
