"""Conversations as training tokens, with shared beginnings stored once.

Conversations that begin with the same turns form a prefix tree. Its turns are
laid out depth-first in one long stream of tokens, each shared turn once. A turn
comes with the position its tokens have in their conversation, and with the
stretches of the stream that hold its earlier turns: what its tokens may attend
to, beside the ones before them in their own turn.

The tree is never built. Each conversation becomes a key, the hashes of its
turns in a row. In the order of these keys, a conversation adds to the stream
what it does not share with the one before it, which is the depth-first order.
Only keys and token counts are sorted. Text is shuffled once, by conversation,
whose turns must fit in a task.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.llm import arrays
from tidemark.session import materialize, new_run_folder

#: Before a role, between role and text, and after a text. As tokens they
#: follow the vocabulary.
MARKS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
#: What the marks above and those of other templates begin with. A text that
#: has one gets a backslash after its first character, or one more.
CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
ESCAPED = re.compile(r"([<\[])(\\*)\\(\||/?s>|/?INST\])")
#: How the byte-level vocabulary splits text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The role whose texts are learned.
LEARNED = "assistant"
HASH_CHARS = 32

SEGMENT = (
    "struct<start: bigint, position: bigint, ids: array<int>, loss_from: int, loss_to: int, "
    "sees: array<struct<start: bigint, stop: bigint>>>"
)
TURN = "struct<role: string, text: string, learned: string, chars: int>"


@cache
def _encoder(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("chats", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


@cache
def _pieces(ranks: bytes) -> pa.Array:
    """The bytes of each id; marks have none."""
    found = _encoder(ranks)._mergeable_ranks
    table = [b""] * (max(found.values()) + 1 + len(MARKS))
    for piece, i in found.items():
        table[i] = piece
    return pa.array(table, pa.large_binary())


def _arrow(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)


def _common(a: str, b: str) -> int:
    """How many hashes two keys share from the start."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // HASH_CHARS
    x, y = (np.frombuffer(k[:n].encode(), np.uint8) for k in (a, b))
    return int(np.argmax(x != y)) // HASH_CHARS


def _walk(rows, key: str, starts: list[int], owners: list, at: int) -> Iterator[tuple]:
    """Lay out sorted conversations behind one with the given key, where turn i
    starts and who added it. Yields conversation, key, turns shared with the
    one before, starts, owners and where the stream goes on."""
    for conv, path, sizes in rows:
        shared = _common(key, path)
        starts, owners = starts[:shared], owners[:shared] + [conv] * (len(sizes) - shared)
        for n in sizes[shared:]:
            starts.append(at)
            at += n
        key = path
        yield conv, path, shared, starts, owners, at


def _layout(paths: DataFrame) -> DataFrame:
    """``conv``, ``path``, ``shared`` (turns that are in the stream already),
    ``starts`` of all turns and ``lenders``, who added the shared ones.

    Every task lays out its part of the sorted keys as if it began the stream
    and reports its first and last key. The driver, with one row for each
    task, works out where the parts begin, and the tasks go over them again."""
    paths = materialize(paths.repartitionByRange("path").sortWithinPartitions("path"))
    kind = paths.schema["conv"].dataType.simpleString()

    report_schema = f"part int, first string, sizes array<bigint>, last string, starts array<bigint>, owners array<{kind}>, total bigint"
    layout_schema = f"conv {kind}, path string, shared int, starts array<bigint>, lenders array<{kind}>"

    report_arrow, layout_arrow = _arrow(report_schema), _arrow(layout_schema)

    def rows(batches):
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def report(batches):
        found = rows(batches)
        first = next(found, None)
        if first:
            for last in _walk(chain([first], found), "", [], [], 0):
                pass
            _, path, _, starts, owners, total = last
            yield _batch([(TaskContext.get().partitionId(), *first[1:], path, starts, owners, total)], report_arrow)

    begin, state = {}, ("", [], [], 0)
    for r in sorted(paths.mapInArrow(report, report_schema).collect()):
        begin[r.part] = state
        key, starts, owners, at = state
        known = _common(key, r.first)  # turns of the part's first key that are not added again
        moved = at - sum(r.sizes[:known])
        kept = min(known, _common(r.first, r.last))
        owners = [*owners[:kept], *(o.asDict() for o in r.owners[kept:])]
        state = r.last, starts[:kept] + [s + moved for s in r.starts[kept:]], owners, r.total + moved

    def place(batches):
        held = []
        for conv, path, shared, starts, owners, _ in _walk(rows(batches), *begin.get(TaskContext.get().partitionId(), state)):
            held.append((conv, path, shared, list(starts), owners[:shared]))
            if len(held) == 2000:
                yield _batch(held, layout_arrow)
                held = []
        yield _batch(held, layout_arrow)

    return paths.mapInArrow(place, layout_schema)


class PrefixTree:
    """Conversations merged at their shared beginnings.

    ``df`` has a row for each turn. Turns go by ``turn``, null last, and where
    it is the same by a hash of their content. Null roles and texts are empty,
    a null conversation id is one like any other. Rows repeated within a
    conversation are turns of their own. ``ranks`` is the content of a
    byte-level vocabulary file in tiktoken's format.
    """

    def __init__(self, df: DataFrame, ranks: bytes, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"):
        spark = df.sparkSession
        self.conv_col, self.ranks = conv_col, spark.sparkContext.broadcast(ranks)
        safe = lambda c: F.regexp_replace(F.coalesce(F.col(c), F.lit("")), CONTROL, r"$1$2\\$3")
        rows = df.select(F.struct(F.col(conv_col).alias("id")).alias("conv"), F.col(turn_col).alias("turn"), safe(role_col).alias("role"), safe(text_col).alias("text"))
        rows = rows.select("conv", F.col("turn").isNull().alias("late"), "turn", F.md5(F.concat_ws(MARKS[1], "role", "text")).alias("hash"), "role", "text")
        sized = rows.withColumn("size", self._sizes()(F.col("role"), F.col("text")))
        keys = sized.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("late", "turn", "hash", "size"))).alias("t"))
        keys = keys.select("conv", F.array_join("t.hash", "").alias("path"), F.col("t.size").alias("sizes"))
        folder = new_run_folder(spark, "chats")
        keys.write.parquet(f"{folder}/keys")
        self.members = spark.read.parquet(f"{folder}/keys").select("conv", "path")
        keys = spark.read.parquet(f"{folder}/keys").groupBy("path").agg(F.min(F.struct("conv", "sizes")).alias("c"))
        _layout(keys.select("c.conv", "path", "c.sizes")).write.parquet(f"{folder}/layout")
        self.layout = spark.read.parquet(f"{folder}/layout")
        turns = rows.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("late", "turn", "hash", "role", "text"))).alias("t"))
        self.texts = turns.join(self.layout.select("conv", "shared", "starts"), "conv")

    def _sizes(self):
        ranks = self.ranks

        @F.arrow_udf("bigint")
        def sizes(role: pa.Array, text: pa.Array) -> pa.Array:
            encode = _encoder(ranks.value).encode_ordinary
            return pa.array([len(MARKS) + len(encode(r)) + len(encode(t)) for r, t in zip(role.to_pylist(), text.to_pylist())], pa.int64())

        return sizes

    def _segments(self) -> Column:
        """What a conversation adds to the stream."""
        ranks, segment_type = self.ranks, _arrow(f"s array<{SEGMENT}>").field(0).type

        @F.arrow_udf(f"array<{SEGMENT}>")
        def segments(turns: pa.Array, shared: pa.Array, starts: pa.Array) -> pa.Array:
            encoder = _encoder(ranks.value)
            mark, out = encoder.n_vocab, []
            for parts, own, begins in zip(turns.to_pylist(), shared.to_pylist(), starts.to_pylist()):
                found, sees, position = [], [], 0
                for i, (part, start) in enumerate(zip(parts, begins)):
                    role, text = encoder.encode_ordinary(part["role"]), encoder.encode_ordinary(part["text"])
                    ids = [mark, *role, mark + 1, *text, mark + 2]
                    if i >= own:
                        learned = (len(role) + 2, len(ids) - 1) if part["role"] == LEARNED else (0, 0)
                        found.append({"start": start, "position": position, "ids": ids, "loss_from": learned[0], "loss_to": learned[1], "sees": list(sees)})
                    if sees and sees[-1]["stop"] == start:
                        sees[-1] = {"start": sees[-1]["start"], "stop": start + len(ids)}
                    else:
                        sees.append({"start": start, "stop": start + len(ids)})
                    position += len(ids)
                out.append(found)
            return pa.array(out, segment_type)

        return segments(F.transform("t", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))), F.col("shared"), F.col("starts"))

    def segments(self) -> DataFrame:
        """The stream, one row for each turn in it.

        ``start`` is where its tokens ``ids`` begin in the stream, ``position``
        where they begin in their conversation. ``loss_from`` and ``loss_to``
        bound the tokens to learn, and ``sees`` lists the stretches of the
        stream that hold the turns before it."""
        return self.texts.select(F.inline(self._segments()))

    def conversations(self, *columns: Column) -> DataFrame:
        """Every conversation read back from the stream: its id and ``turns``,
        each with ``role``, ``text``, ``learned`` (the text of its tokens to
        learn) and ``chars``, the length of the formatted turn. If ``columns``
        are given, they replace ``turns``; equal conversations share them."""
        shared = self.layout.select("conv", F.explode(F.arrays_zip(F.slice("starts", F.lit(1), F.col("shared")).alias("start"), "lenders")).alias("s"))
        shared = shared.select("conv", F.col("s.start").alias("start"), F.col("s.lenders").alias("lender"))
        lent = self.texts.join(shared.select(F.col("lender").alias("conv")).distinct(), "conv", "left_semi").select(F.explode(self._segments()).alias("segment"))
        lent = shared.select("conv", "start").join(lent.withColumn("start", F.col("segment.start")), "start")
        lent = lent.groupBy("conv").agg(F.sort_array(F.collect_list("segment")).alias("lent"))
        whole = self.texts.join(lent, "conv", "left")
        ids = F.transform(F.concat(F.coalesce("lent", F.array().cast(f"array<{SEGMENT}>")), self._segments()), lambda s: F.struct(s["ids"].alias("ids"), s["loss_from"].alias("loss_from"), s["loss_to"].alias("loss_to")))
        read = whole.select("conv", self._read()(ids).alias("turns")).select(F.col("conv").alias("owner"), *(columns or ["turns"]))
        copies = self.members.join(self.layout.select("path", F.col("conv").alias("owner")), "path").select("conv", "owner")
        return copies.join(read, "owner").select(F.col("conv.id").alias(self.conv_col), *read.columns[1:])

    def _read(self):
        ranks, kind = self.ranks, _arrow(f"t {TURN}").field(0).type

        @F.arrow_udf(f"array<{TURN}>")
        def read(segments: pa.Array) -> pa.Array:
            pieces, parts = _pieces(ranks.value), segments.flatten()
            ids = parts.field("ids")
            flat = ids.flatten()
            numbers = flat.to_numpy()
            data, ends = arrays.bytes_of(pieces.take(flat))
            data, first = data.tobytes(), np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy(), dtype=np.int64)])
            middle = np.flatnonzero(numbers == len(pieces) - 2)

            def text(a: int, b: int) -> str:
                return data[ends[a] : ends[b]].decode()

            found = []
            for a, m, b, low, high in zip(first[:-1].tolist(), middle.tolist(), first[1:].tolist(), parts.field("loss_from").to_pylist(), parts.field("loss_to").to_pylist()):
                role, said, learned = text(a + 1, m), text(m + 1, b - 1), text(a + low, a + high)
                plain = [ESCAPED.sub(r"\1\2\3", t) for t in (role, said, learned)]
                found.append(dict(zip(("role", "text", "learned"), plain)) | {"chars": len(role) + len(said) + sum(map(len, MARKS))})
            sizes = segments.value_lengths().to_numpy()
            return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(found, kind))

        return read


def default_ranks() -> bytes:
    """The 50k byte-level vocabulary in the folder that the environment
    variable TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def digests(df: DataFrame) -> DataFrame:
    """Merge the conversations ``df`` and read them back: for each its number
    of turns, hashes of all its turns and of what is to be learned, and its
    formatted length."""
    learned = F.array_join("turns.learned", "")
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return PrefixTree(df, default_ranks()).conversations(
        F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.aggregate("turns.chars", F.lit(0).cast("long"), lambda a, n: a + n).alias("formatted_chars"),
    )
