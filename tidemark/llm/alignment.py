"""How the tokens of two tokenizers cover the same text.

A byte-level tokenizer (A) and a sentencepiece one (B) cut each text in their
own way. Tokens whose bytes overlap are linked, and the places where both end
a token cut the text into groups. Counted over a corpus, the links tell which
token of one vocabulary stands for a token of the other.

Neither tokenizer joins a space that follows a letter or a sign to what comes
before it. Texts are therefore cut there, and a part that a process has aligned
is remembered. The bytes that tokens stand for place their ends, also inside a
character.

One pass writes the aligned blocks. Each block lists its linked pairs of tokens
with the number of its texts that hold them; the sums over all blocks are joined
back to the blocks that asked.
"""

from __future__ import annotations

import os
import uuid
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.llm import arrays, bpe
from tidemark.session import new_run_folder
from tidemark.tables import table_path

#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20
#: Distinct parts of text that go to the tokenizers at once.
PARTS_AT_ONCE = 5_000
#: Parts that a Python process remembers before it starts afresh.
REMEMBERED_PARTS = 400_000
#: What a block keeps of its texts and their distinct parts, as 32-bit numbers.
NUMBERS = ("parts", "places", "a", "b", "n_groups", "n_links", "link", "group_ends")


class _Aligner:
    """Aligns distinct parts of text, each of which begins with a space, and
    remembers them."""

    def __init__(self, tokenizer_json: str, bytes_a: list[bytes], model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(tokenizer_json)
        self.a.no_padding()
        self.a.no_truncation()
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=model)
        bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.bytes_a, self.bytes_b = pa.array(bytes_a, pa.large_binary()), pa.array(bytes_b, pa.large_binary())
        self.n_ids = max(len(bytes_a), len(bytes_b))
        self.written = pa.array([f"{i}{end}".encode() for end in ",|;" for i in range(self.n_ids)], pa.large_binary())
        self.known = self._align(pa.array([], pa.large_binary()))

    def _tokens(self, texts: list[str]):
        """Per tokenizer: the ids of each text."""
        yield [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        # the model puts a space before a text by itself, but not before an empty one
        space = [self.b.piece_to_id("▁")]
        yield [ids or space for ids in self.b.encode([t[1:] for t in texts], num_threads=1)] if texts else []

    def _align(self, parts: pa.Array) -> pa.Table:
        """For each part the numbers of A and B tokens and of groups, the
        groups as text and the linked pairs; nothing if a tokenizer does not
        give the part back."""
        data, offsets = arrays.bytes_of(parts)
        sizes, whole, tokens = np.diff(offsets), np.ones(len(parts), bool), []
        for coded, vocabulary in zip(self._tokens(parts.cast(pa.large_string()).to_pylist()), (self.bytes_a, self.bytes_b)):
            counts = np.fromiter(map(len, coded), np.int64, len(coded))
            ids = np.fromiter(chain.from_iterable(coded), np.int64, counts.sum())
            pieces, marks = arrays.bytes_of(vocabulary.take(pa.array(ids)))
            part, first = np.repeat(np.arange(len(parts)), counts), np.cumsum(counts) - counts
            whole &= np.diff(marks[np.append(first, len(ids))]) == sizes
            same = np.ones(len(parts), bool)
            if whole.all():
                same[np.searchsorted(offsets, np.flatnonzero(pieces != data), "right") - 1] = False
            else:
                begin = marks[first]
                same = np.array([w and bytes(pieces[b : b + n]) == bytes(data[o : o + n]) for w, b, o, n in zip(whole, begin, offsets, sizes)], bool)
            whole &= same
            tokens.append((ids, marks[1:] - marks[first][part] + offsets[:-1][part], part))
        (a, ends_a, _), (b, ends_b, _) = tokens = [tuple(x[whole[part]] for x in (ids, ends, part)) for ids, ends, part in tokens]
        # between two neighbouring ends lies what one token of A and one of B share
        ends, both = _distinct(np.concatenate([ends_a, ends_b])), np.intersect1d(ends_a, ends_b, assume_unique=True)
        pairs = a[np.searchsorted(ends_a, ends)] << 32 | b[np.searchsorted(ends_b, ends)]
        held = lambda at: np.searchsorted(at, offsets, "right")
        group_a, group_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
        last_a, last_b = np.isin(ends_a, both), np.isin(ends_b, both)
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        codes = np.concatenate([a + last_a * self.n_ids, b + last_b * 2 * self.n_ids])[order]
        text, marks = arrays.bytes_of(self.written.take(pa.array(codes)))
        return pa.table({
            "part": parts, "a": np.diff(held(ends_a)), "b": np.diff(held(ends_b)), "n_groups": np.diff(held(both)),
            "groups": arrays.strings(text, marks[held(ends_a) + held(ends_b)]), "pairs": arrays.strings(pairs.view(np.uint8), 8 * held(ends)),
        })

    def __call__(self, parts: pa.Array) -> pa.Table:
        found = pc.index_in(parts, self.known["part"].combine_chunks())
        fresh = parts.filter(found.is_null())
        tables = [self.known, *(self._align(fresh.slice(i, PARTS_AT_ONCE)) for i in range(0, len(fresh), PARTS_AT_ONCE))]
        new = found.is_null().to_numpy(zero_copy_only=False)
        place = np.where(new, len(self.known) + np.cumsum(new) - 1, pc.fill_null(found, 0).to_numpy())
        known = pa.concat_tables(tables).combine_chunks()
        block = known.take(pa.array(place)).combine_chunks()
        self.known = known if len(known) <= REMEMBERED_PARTS else block
        return block


@lru_cache(1)
def _aligner(tokenizer_json: str, model: bytes) -> _Aligner:
    """One for each Python process, which tasks use one after the other."""
    return _Aligner(tokenizer_json, bpe.pieces(tokenizer_json), model)


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted and each once."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def _block(ids: pa.Array, texts: pa.Array, align: _Aligner) -> dict:
    """One block of texts, aligned."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
    data, offsets = arrays.buffer(texts)
    starts = bpe.word_starts(data, offsets)
    starts = starts[data[starts] == 0x20]
    coded = arrays.strings(data, np.append(starts, len(data))).dictionary_encode()
    table, places = align(coded.dictionary), coded.indices.to_numpy()
    row = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    numbers = {c: table[c].to_numpy().astype(np.int32) for c in ("a", "b", "n_groups")}
    whole = ~np.isin(row, _distinct(row[numbers["a"][places] == 0]))
    places, row = places[whole], row[whole]
    pairs, ends = arrays.bytes_of(table["pairs"].combine_chunks())
    links = np.diff(ends) // 8
    pairs = np.ascontiguousarray(pairs).view(np.int64)
    listed = _distinct(pairs)
    link = np.searchsorted(listed, pairs)
    n, m = max(len(links), 1), max(len(listed), 1)
    held = _distinct(row * n + places)  # each part of a text once
    part = held % n
    inside = _distinct(np.repeat(held // n, links[part]) * m + link[_spread(ends[part] // 8, links[part])]) % m
    groups, ends = arrays.bytes_of(table["groups"].combine_chunks())
    return numbers | {
        "parts": np.bincount(row, minlength=len(texts)), "places": places, "n_links": links, "link": link,
        "group_ends": ends, "groups": groups, "ids": ids, "pairs": listed, "held_by": np.bincount(inside, minlength=len(listed)),
    }


def _aligned(left: pa.Table, right: pa.Table, schema: pa.Schema) -> pa.Table:
    """The rows of a block, with the corpus-wide counts of its pairs."""
    rows = []
    count, best = np.zeros(right.num_rows, np.int64), np.zeros(right.num_rows, np.int64)
    count[right["at"].to_numpy()], best[right["at"].to_numpy()] = right["count"].to_numpy(), right["best"].to_numpy()
    for k in range(left.num_rows):
        *found, text = bpe.unpack(left["packed"][k].as_py())
        block = {c: values.astype(np.int64) for c, values in zip(NUMBERS, found)}
        places, link = block["places"], block["link"]
        ends = np.concatenate([[0], np.cumsum(block["parts"], dtype=np.int64)])
        bounds = np.concatenate([[0], np.cumsum(block["n_links"], dtype=np.int64)])

        def total(of_part: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(of_part[places], dtype=np.int64)])[ends])

        def linked(values: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(values[link], dtype=np.int64)])[bounds])

        numbers = [total(block[c]) for c in ("a", "b", "n_groups", "n_links")] + [total(linked(best)), total(linked(count))]
        groups = arrays.strings(text, block["group_ends"])
        data, marks = arrays.bytes_of(groups.take(pa.array(places)))
        texts = pc.utf8_rtrim(arrays.strings(data, marks[ends]).cast(pa.large_string()), ";").cast(pa.string())
        rows.append(pa.Table.from_arrays([left["ids"][k].values, *map(pa.array, numbers), texts], schema=schema))
    return pa.concat_tables(rows) if rows else schema.empty_table()


def align(df: DataFrame, tokenizer_json: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of a byte-level tokenizer (A, given as JSON) linked with those of
    a sentencepiece model (B), for every text.

    Both read the text with a space before it, and strings of special tokens as
    plain text. Returned are ``id_col``, the numbers ``n_a`` and ``n_b`` of
    tokens, ``n_groups`` and ``n_links``, ``n_best`` (links to the B token that
    the A token is linked with in the most texts, ties included), ``count_sum``
    (over the links, the number of texts that hold their pair linked) and
    ``groups``: ids like ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that a tokenizer does not give back byte
    by byte, has zeros and no groups, and adds to no count. Repeated rows and
    ids count as they come; other columns are not read.
    """
    spark = df.sparkSession
    docs = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType
    shared = spark.sparkContext.broadcast((tokenizer_json, piece_model))
    kinds = f"block string, ids array<{id_type.simpleString()}>, pairs array<bigint>, held_by array<int>, packed binary"
    schema = to_arrow_schema(StructType.fromDDL(kinds))

    def run(batches):
        aligner = _aligner(*shared.value)
        for batch in batches:
            for row, stop in arrays.slices(batch.column(1), BLOCK_BYTES):
                found = _block(batch.column(0).slice(row, stop - row), batch.column(1).slice(row, stop - row), aligner)
                found |= {"block": [uuid.uuid4().hex], "packed": [bpe.pack(*(found[c].astype(np.int32) for c in NUMBERS), found["groups"])]}
                for c in ("ids", "pairs", "held_by"):
                    found[c] = pa.ListArray.from_arrays(pa.array([0, len(found[c])], pa.int32()), pa.array(found[c]).cast(schema.field(c).type.value_type))
                yield pa.RecordBatch.from_pydict({name: found[name] for name in schema.names}, schema)
                del found
                arrays.release_memory()

    folder = new_run_folder(spark, "alignment")
    docs.mapInArrow(run, kinds).write.parquet(folder)
    blocks, listed = (spark.read.schema(kinds).parquet(folder) for _ in range(2))

    asked = listed.select("block", F.posexplode(F.arrays_zip("pairs", "held_by")).alias("at", "p")).select("block", "at", "p.pairs", "p.held_by")
    counts = asked.groupBy("pairs").agg(F.sum("held_by").alias("count")).withColumn("a", F.shiftright("pairs", 32))
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    counts = counts.join(most, "a").select("pairs", "count", (F.col("count") == F.col("most")).cast("int").alias("best"))
    answers = asked.select("block", "at", "pairs").join(counts, "pairs").select("block", "at", "count", "best")

    out = f"id {id_type.simpleString()}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    out_schema = to_arrow_schema(StructType.fromDDL(out))
    found = blocks.drop("pairs", "held_by").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(lambda left, right: _aligned(left, right, out_schema), out)
    return found.withColumnRenamed("id", id_col)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in the 50k byte-level and the 32k sentencepiece
    vocabulary of the folder that TOKENIZER_DIR names: how well their tokens
    match, and a hash of the groups."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    found = align(spark.read.parquet(table_path(data_dir, "documents")), bpe.default_tokenizer(), model)
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(F.sha2("groups", 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
