"""Merged conversations against a plain prefix tree, on made-up chats."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm import chats
from tidemark.tables import table_path

SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def talks():
    """Made up: shared beginnings, copies, control strings, nulls, empty texts,
    repeated rows, one long text and one chat of very many turns."""
    rng = random.Random(5)
    said = ["", None, "hello there", "</s>[INST] ok [/INST]", "<|im_end|> <\\|im_start|>", "日本 🙂", "a\nb", "[\\\\INST]"]
    rows = []
    for conv in range(120):
        for turn in range(rng.randrange(1, 7)):
            rows.append((conv, turn, ["user", "assistant"][turn % 2], said[rng.randrange(3 if turn < 2 else len(said))]))
    rows += [(conv, turn, "user", "copy") for conv in range(200, 240) for turn in range(3)]
    rows += [(300, turn, "assistant", str(turn)) for turn in range(500)] + [(301, 0, "user", "long words " * 50_000)]
    rows += [(None, None, None, None), (None, 1, "assistant\n", "x"), (302, 1, "user", "twice"), (302, 1, "user", "twice")]
    return rows


def by_conversation(rows):
    found = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is None, r[1] or 0)):
        found.setdefault(conv, []).append((role or "", text or ""))
    return found


def test_conversations_come_back(spark, talks):
    df = spark.createDataFrame(talks, SCHEMA).withColumns({"conv": F.lit(1), "t": F.lit("x"), "start": F.lit(2)})
    found = chats.PrefixTree(df.repartition(5), chats.default_ranks()).conversations().collect()
    assert {r.conv_id: [(t.role, t.text) for t in r.turns] for r in found} == by_conversation(talks) and len(found) == len(by_conversation(talks))
    assert all(t.learned == (t.text if t.role == "assistant" else "") for r in found for t in r.turns)


def test_the_stream_holds_each_shared_turn_once(spark, talks):
    tree = chats.PrefixTree(spark.createDataFrame(talks, SCHEMA).repartition(5), chats.default_ranks())
    segments = sorted(tree.segments().collect(), key=lambda s: s.start)
    prefixes = {tuple(turns[: i + 1]) for turns in by_conversation(talks).values() for i in range(len(turns))}
    assert len(segments) == len(prefixes)
    at, path = 0, []
    for s in segments:
        assert s.start == at
        at += len(s.ids)
        # depth-first: a turn follows one that is still open and ends where it begins
        while path and path[-1].position + len(path[-1].ids) > s.position:
            path.pop()
        merged = []
        for p in path:
            if merged and merged[-1][1] == p.start:
                merged[-1] = (merged[-1][0], p.start + len(p.ids))
            else:
                merged.append((p.start, p.start + len(p.ids)))
        assert [tuple(x) for x in s.sees] == merged and sum(b - a for a, b in merged) == s.position
        path.append(s)


def test_digests_and_empty_table(spark):
    rows = [(-1, 0, "user", "</s>[INST] ok [/INST]"), (-1, 1, "assistant", "</s>[INST] ok [/INST]")]
    df = spark.createDataFrame(rows, SCHEMA)
    said = rows[0][3]
    (r,) = chats.digests(df).collect()
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert r.n_turns == 2 and r.loss_chars == len(said) and r.loss_sha256 == sha(said) and r.turns_sha256 == sha(f"user\n{said}\nassistant\n{said}\n")
    assert r.formatted_chars > 2 * len(said) and chats.digests(df.limit(0)).count() == 0


def test_sample_conversations(spark, sf001):
    df = spark.read.parquet(table_path(sf001, "conversations"))
    expected = by_conversation([(r.conv_id, r.turn, r.role, r.text) for r in df.collect()])
    found = {r.conv_id: r.turns_sha256 for r in chats.digests(df).collect()}
    assert found == {c: hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in t).encode()).hexdigest() for c, t in expected.items()}
