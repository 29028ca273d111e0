"""Byte-pair encoding and decoding through a table of distinct words.

Texts repeat their words, so each distinct word is encoded once and its ids
are put back at every position that holds it:

1. Documents are read in blocks of bounded size. A block lists its distinct
   words, dealt over buckets by a hash of the word.
2. Each bucket of the word table is encoded in one task, every word once,
   and the ids return to the blocks that asked for them.
3. A second read of the documents keeps only the position of each word in
   its block's list; joined with the ids, these give the ids of each text.

Only distinct words and compressed positions are shuffled, never one row per
word of running text. A common word costs one entry per block, so it skews
nothing.

Both reads must see the same rows in the same order, as a Parquet table or
checkpoint gives them; a block is known by a hash of its content, and a
difference raises an error instead of losing text.

Decoding joins every id with its piece in the vocabulary (bounded, shipped to
the tasks). After encoding, each distinct word is decoded once from its ids and
put back by position too; ``decode`` takes any table of ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import arrays
from tidemark.tables import table_path

#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 7 << 20
#: Distinct words whose ids one task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin: at the start of each text and wherever white space
    follows something else. The tokenizer's own split never joins what such a
    cut parts, so pieces between cuts can be encoded alone. After characters
    that may be white space beyond ASCII no cut is made."""
    begins = np.zeros(len(data) + 1, bool)
    space = arrays.SPACE[data]
    np.greater(space[1:], space[:-1], out=begins[1:-1])
    del space
    at = np.flatnonzero(begins[1:-1] & (data[:-1] >= 0x80)) + 1  # few, unlike all words
    one, two, three = (data[np.maximum(at - k, 0)] for k in (1, 2, 3))
    wide = (two == 0xC2) & ((one == 0x85) | (one == 0xA0))
    wide |= (three >= 0xE1) & (three <= 0xE3) & ((two == 0x80) | (two == 0x81) | (two == 0x9A))
    begins[at[wide]] = False
    begins[offsets[:-1]] = True
    return np.flatnonzero(begins[:-1])


def pack(*parts: np.ndarray) -> bytes:
    """Number arrays as one compressed string; bytes of equal weight lie
    together, which compresses small numbers well."""
    head = np.array([len(parts), *(x for p in parts for x in (p.itemsize, len(p)))], np.int64)
    packer = zstandard.ZstdCompressor(level=1).compressobj()
    found = [packer.compress(head)]
    for p in parts:
        planes = np.ascontiguousarray(p).view(np.uint8).reshape(-1, p.itemsize)
        found += [packer.compress(np.ascontiguousarray(planes[:, k])) for k in range(p.itemsize)]
    return b"".join([*found, packer.flush()])


def unpack(blob: bytes) -> list[np.ndarray]:
    """The arrays again, as unsigned numbers of the same width."""
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompressobj().decompress(blob), np.uint8)
    n = int(raw[:8].view(np.int64)[0])
    head, at, out = raw[8 : 8 + 16 * n].view(np.int64), 8 + 16 * n, []
    for size, count in head.reshape(-1, 2).tolist():
        planes = raw[at : at + size * count].reshape(size, count)
        out.append(np.ascontiguousarray(planes.T).reshape(-1).view(f"u{size}"))
        at += size * count
    return out


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Ids and texts of consecutive rows, about BLOCK_BYTES together."""
    ids, texts, held = [], [], 0
    for batch in batches:
        for row, stop in arrays.slices(batch.column(1), BLOCK_BYTES // 4):
            ids.append(batch.column(0).slice(row, stop - row))
            texts.append(batch.column(1).slice(row, stop - row).cast(pa.large_string()))
            held += int(pc.sum(pc.binary_length(texts[-1])).as_py() or 0)
            if held >= BLOCK_BYTES:
                block = pa.concat_arrays(ids), pa.concat_arrays(texts)
                ids, texts, held = [], [], 0
                yield block
                del block
                arrays.release_memory()
    if ids:
        yield pa.concat_arrays(ids), pa.concat_arrays(texts)
        del ids, texts
        arrays.release_memory()


def _listed(texts: pa.Array, buckets: int):
    """A block's name, its distinct words in bucket order, the bounds of the
    buckets, and for each text the places of its words in that list."""
    import xxhash

    data, offsets = arrays.buffer(texts)
    name = xxhash.xxh3_128(data)
    name.update(np.ascontiguousarray(offsets))
    starts = word_starts(data, offsets)
    coded = arrays.strings(data, np.append(starts, len(data))).dictionary_encode()
    bucket = arrays.hashes(coded.dictionary) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    place = np.empty(len(order), np.uint32)
    place[order] = np.arange(len(order), dtype=np.uint32)
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    positions = place[coded.indices.to_numpy()] if len(starts) else np.zeros(0, np.uint32)
    return name.hexdigest(), coded.dictionary.take(pa.array(order)), bounds, positions, np.diff(np.searchsorted(starts, offsets))


def _joined(ids: np.ndarray, ends: np.ndarray, vocabulary: pa.Array) -> pa.Array:
    """The pieces of all ids between neighbouring ``ends``, joined."""
    data, marks = arrays.bytes_of(vocabulary.take(pa.array(ids)))
    return arrays.strings(data, marks[ends])


def _readable(texts: pa.Array) -> pa.Array:
    """Byte strings as text; bytes that form no character are replaced."""
    try:
        return texts.cast(pa.large_string()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


def round_trip(df: DataFrame, tokenizer_json: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text with the tokenizer whose JSON definition is given, and
    decode the ids again.

    Returns ``id_col``, ``ids`` (array of int) and ``decoded``, one row per
    input row. A null or empty text has no ids and decodes to an empty text. Repeated rows and repeated or null ids
    come out as they came in; other columns are not read. Strings of special
    tokens in a text become those tokens. The tokenizer must split on white
    space as byte-level ones do and add no prefix space.
    """
    spark = df.sparkSession
    tokenizer_json = tokenizer_json or default_tokenizer()
    docs = df.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    definition = spark.sparkContext.broadcast(tokenizer_json)
    piece_table = spark.sparkContext.broadcast(pieces(tokenizer_json))

    def list_words(batches):
        for _, texts in _blocks(batches):
            name, words, bounds, *_ = _listed(texts, buckets)
            rows = []
            for b in np.flatnonzero(np.diff(bounds)).tolist():
                part = words.slice(bounds[b], bounds[b + 1] - bounds[b])
                data, ends = arrays.bytes_of(part)
                rows.append((name, b, pack(np.diff(ends).astype(np.uint32), data)))
            yield pa.RecordBatch.from_pydict(dict(zip(("block", "bucket", "words"), map(list, zip(*rows)))), word_schema) if rows else pa.RecordBatch.from_pylist([], word_schema)

    def encode_words(batches):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, known = Tokenizer.from_str(definition.value), {}
        tokenizer.no_padding()
        tokenizer.no_truncation()
        for batch in batches:
            for name, bucket, blob in zip(*(c.to_pylist() for c in batch.columns)):
                sizes, data = unpack(blob)
                words = arrays.strings(data, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])).to_pylist()
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                fresh = [w for w in words if w not in known]
                for i in range(0, len(fresh), 5_000):
                    part = fresh[i : i + 5_000]
                    for w, e in zip(part, tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)):
                        known[w] = np.array(e.ids, np.uint32).tobytes()
                ids = [known[w] for w in words]
                out = pack(np.fromiter(map(len, ids), np.uint32, len(ids)) // 4, np.frombuffer(b"".join(ids), np.uint32))
                yield pa.RecordBatch.from_pydict({"block": [name], "bucket": [bucket], "word_ids": [out]}, id_schema)
        del tokenizer, known
        arrays.release_memory()

    def place_words(batches):
        for keys, texts in _blocks(batches):
            name, _, _, positions, counts = _listed(texts, buckets)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, pa.schema([("key", keys.type)])) as out:
                out.write_batch(pa.RecordBatch.from_arrays([keys], ["key"]))
            yield pa.RecordBatch.from_pydict(
                {"block": [name], "keys": [sink.getvalue().to_pybytes()], "places": [pack(counts.astype(np.uint32), positions)]}, place_schema
            )

    def put_back(left: pa.Table, right: pa.Table) -> pa.Table:
        found = put_ids_back(left, right)
        arrays.release_memory()
        return found

    def put_ids_back(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = {b: blob for b, blob in zip(right["bucket"].to_pylist(), right["word_ids"].to_pylist())}
        parts = [unpack(parts[b]) for b in sorted(parts)]
        sizes = np.concatenate([np.zeros(1, np.int64), *(p[0] for p in parts)])
        values = np.concatenate([np.zeros(0, np.uint32), *(p[1] for p in parts)]).astype(np.int32)
        ends = np.cumsum(sizes)
        table = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
        decoded = _joined(values, ends, pa.array(piece_table.value, pa.large_binary()))
        out = []
        for blob, placed in zip(left["keys"].to_pylist(), left["places"].to_pylist()):
            keys = pa.ipc.open_stream(blob).read_all()["key"].combine_chunks()
            counts, positions = unpack(placed)
            if len(positions) and int(positions.max()) >= len(table):
                raise ValueError("the documents changed between two reads; checkpoint them before encoding")
            first = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
            row = 0
            while row < len(counts):  # about 300,000 words at a time
                stop = max(row + 1, int(np.searchsorted(first, first[row] + 300_000, "right")) - 1)
                places, bounds = pa.array(positions[first[row] : first[stop]]), first[row : stop + 1] - first[row]
                taken = table.take(places)
                ids = pa.ListArray.from_arrays(pa.array(taken.offsets.to_numpy()[bounds], pa.int32()), taken.flatten())
                data, marks = arrays.bytes_of(decoded.take(places))
                texts = _readable(arrays.strings(data, marks[bounds]))
                out.append(pa.RecordBatch.from_arrays([keys.slice(row, stop - row), ids, texts], ["key", "ids", "decoded"]))
                row = stop
        return pa.Table.from_batches(out) if out else pa.table({"key": pa.array([], key_type), "ids": pa.array([], pa.list_(pa.int32())), "decoded": pa.array([], pa.string())})

    from pyspark.sql.pandas.types import to_arrow_type

    key_type = to_arrow_type(docs.schema["key"].dataType)
    word_schema = pa.schema([("block", pa.string()), ("bucket", pa.int32()), ("words", pa.binary())])
    id_schema = pa.schema([("block", pa.string()), ("bucket", pa.int32()), ("word_ids", pa.binary())])
    place_schema = pa.schema([("block", pa.string()), ("keys", pa.binary()), ("places", pa.binary())])

    asked = docs.mapInArrow(list_words, "block string, bucket int, words binary").repartition(buckets, "bucket")
    answers = asked.mapInArrow(encode_words, "block string, bucket int, word_ids binary")
    placed = docs.mapInArrow(place_words, "block string, keys binary, places binary")
    key_kind = docs.schema["key"].dataType.simpleString()
    out = placed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(put_back, f"key {key_kind}, ids array<int>, decoded string")
    return out.select(F.col("key").alias(id_col), "ids", "decoded")


def pieces(tokenizer_json: str) -> list[bytes]:
    """The bytes that each id of a byte-level vocabulary stands for."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    # Byte-level vocabularies write printable bytes as themselves and the
    # others as the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    added = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
    table = [b""] * (max(tokenizer.get_vocab(with_added_tokens=True).values()) + 1)
    for piece, i in tokenizer.get_vocab(with_added_tokens=True).items():
        table[i] = added[i] if i in added else bytes(byte_of[c] for c in piece)
    return table


def decode(df: DataFrame, tokenizer_json: str, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """Add the text that the ids stand for; special tokens keep their string.

    A null or empty array gives an empty text. Ids outside the vocabulary
    raise an error; bytes that form no character become the replacement
    character. A column named like ``out_col`` is replaced.
    """
    table = df.sparkSession.sparkContext.broadcast(pieces(tokenizer_json))
    df = df.drop(out_col)
    at = df.columns.index(ids_col)

    def look_up(batches):
        vocabulary = pa.array(table.value, pa.large_binary())
        for batch in batches:
            ids = batch.column(at)
            sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
            flat, row = ids.flatten(), 0
            while row < len(ids):  # about a million ids at a time
                stop = max(row + 1, int(np.searchsorted(ends, ends[row] + 1_000_000, "right")) - 1)
                part = flat.slice(ends[row], ends[stop] - ends[row]).to_numpy(zero_copy_only=False)
                texts = _readable(_joined(part, ends[row : stop + 1] - ends[row], vocabulary))
                yield pa.RecordBatch.from_arrays([*batch.slice(row, stop - row).columns, texts], [*batch.schema.names, out_col])
                row = stop

    from pyspark.sql.types import StringType, StructType

    return df.mapInArrow(look_up, StructType([*df.schema.fields]).add(out_col, StringType()))


def default_tokenizer() -> str:
    """The JSON definition of the 50k byte-level vocabulary in the folder that
    the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, and SHA-256 of the ids and of the decoded text, for every
    document: what a training job needs to trust a tokenized corpus."""
    coded = round_trip(spark.read.parquet(table_path(data_dir, "documents")))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
