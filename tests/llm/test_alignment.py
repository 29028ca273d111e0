"""Token alignment against a version that goes byte by byte, on made-up texts."""

import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.llm import alignment, bpe

# made up: nulls, empty and blank texts, repeated rows, special tokens, control
# characters, characters that no vocabulary holds, a mark that B can't give back
TEXTS = [
    None, "", " ", "  ", "a", " a  b\n\n c \t", "tokenizers align", "tokenizers align", "x<|endoftext|> </s> <0x41>", "日本語 テキスト 😀🧬 ﬁ",
    "a▁b", "b　c  d   e", "x\x00y\r\n;\r z", "naïve café — “quotes” …", "ꙮ ᚠᛇᚻ 𓀀𓀁", "end ", "word " * 50_000, "12 345 6.7%",
]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def byte_by_byte(texts, model):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_str(bpe.default_tokenizer()), SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    table, tokens = bpe.pieces(bpe.default_tokenizer()), []
    for text in texts:
        whole = (" " + text).encode() if text else b""
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        cut_a = [table[i] for i in ids_a]
        cut_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if b"".join(cut_a) != whole or b"".join(cut_b) != whole:
            ids_a, ids_b, cut_a, cut_b = [], [], [], []
        at = [[k for k, t in enumerate(cut) for _ in t] for cut in (cut_a, cut_b)]
        links = sorted(set(zip(*at)))
        groups, first = [], (0, 0)
        for k in range(len(at[0])):
            if k + 1 == len(at[0]) or (at[0][k] != at[0][k + 1] and at[1][k] != at[1][k + 1]):
                last = at[0][k] + 1, at[1][k] + 1
                groups.append("|".join(",".join(map(str, ids[i:j])) for ids, i, j in zip((ids_a, ids_b), first, last)))
                first = last
        tokens.append((len(ids_a), len(ids_b), groups, [(ids_a[i], ids_b[j]) for i, j in links]))
    count = Counter(p for *_, pairs in tokens for p in set(pairs))
    most = {}
    for (i, _), n in count.items():
        most[i] = max(n, most.get(i, 0))
    return [(na, nb, len(g), len(p), sum(count[x] == most[x[0]] for x in p), sum(count[x] for x in p), ";".join(g)) for na, nb, g, p in tokens]


@pytest.mark.parametrize("block", [alignment.BLOCK_BYTES, 40])
def test_alignment_equals_byte_by_byte(spark, model, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumns({"groups": F.lit(1), "id": F.lit("x")})
    found = [tuple(r)[1:] for r in sorted(alignment.align(docs, bpe.default_tokenizer(), model).collect())]
    assert found == byte_by_byte(TEXTS, model)


def test_empty_table_and_odd_ids(spark, model):
    rows = spark.createDataFrame([(None, "a b"), ("x", "a b"), ("x", "a b"), ("y", None)], "name string, body string")
    assert alignment.align(rows.limit(0), bpe.default_tokenizer(), model, "name", "body").count() == 0
    found = alignment.align(rows, bpe.default_tokenizer(), model, "name", "body")
    assert sorted(map(repr, ((r.name, r.count_sum) for r in found.collect()))) == ["('x', 6)", "('x', 6)", "('y', 0)", "(None, 6)"]


def test_documents(spark, sf001, model):
    from tidemark.tables import table_path

    texts = {r.doc_id: r.text for r in spark.read.parquet(table_path(sf001, "documents")).select("doc_id", "text").collect()}
    found = {r.doc_id: tuple(r)[1:] for r in alignment.aligned_documents(spark, sf001).collect()}
    expected = {i: (*r[:-1], hashlib.sha256(r[-1].encode()).hexdigest() if r[-1] else "") for i, r in zip(texts, byte_by_byte(list(texts.values()), model))}
    assert found == expected


def test_tokenizers_are_asked_for_ids_alone(model):
    # an object for each token and its span took more time than the tokenizers
    aligner = alignment._Aligner(bpe.default_tokenizer(), bpe.pieces(bpe.default_tokenizer()), model)
    for ids in aligner._tokens([" tokenizers", " é", " "]):
        assert len(ids) == 3 and all(type(i) is int for part in ids for i in part)
