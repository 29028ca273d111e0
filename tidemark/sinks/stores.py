"""Writers to external stores through injected clients.

Each writer runs in ``foreachPartition``: one client per task, opened when
the task starts and closed when it ends, also after a failure. Upserts are
keyed, so a retried task or a replayed batch leaves the same content.
"""

from __future__ import annotations

from typing import Callable, Iterable, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class HashClient(Protocol):
    def hset(self, name: str, mapping: dict[str, str]) -> None: ...
    def close(self) -> None: ...


class BulkClient(Protocol):
    def bulk(self, actions: list[dict]) -> None: ...
    def close(self) -> None: ...


def latest_per_key(df: DataFrame, key: str, order: str, cols: list[str]) -> DataFrame:
    """The row with the largest ``order`` (unique) per ``key``: last write wins.
    Each column has its own ``max_by``, so numbers are combined in a hash table
    before the shuffle, without a sort."""
    return df.groupBy(key).agg(F.max(order).alias(order), *[F.max_by(c, order).alias(c) for c in cols if c != key])


def _each_partition(df: DataFrame, handle: Callable[[Iterable], None]) -> None:
    df.foreachPartition(handle)


def upsert_hash(df: DataFrame, make_client: Callable[[], HashClient], hash_name: str,
                field: str, value: str, batch: int = 500) -> None:
    """``HSET hash_name field value`` for every row, in batches per task."""

    def handle(rows):
        client = make_client()
        try:
            pending: dict[str, str] = {}
            for r in rows:
                pending[r[field]] = r[value]
                if len(pending) >= batch:
                    client.hset(hash_name, pending)
                    pending = {}
            if pending:
                client.hset(hash_name, pending)
        finally:
            client.close()

    _each_partition(df.select(field, value), handle)


def index_documents(df: DataFrame, make_client: Callable[[], BulkClient], index: str,
                    id_col: str, source: str, bulk_size: int = 2) -> None:
    """Bulk-index JSON documents with ids from ``id_col``; requests hold at most
    ``bulk_size`` actions and the remainder is flushed at the end."""

    def handle(rows):
        client = make_client()
        try:
            actions: list[dict] = []
            for r in rows:
                actions.append({"_index": index, "_id": r[id_col], "_source": r[source]})
                if len(actions) >= bulk_size:
                    client.bulk(actions)
                    actions = []
            if actions:
                client.bulk(actions)
        finally:
            client.close()

    _each_partition(df.select(id_col, source), handle)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], batchsize: int = 1000) -> None:
    """Append rows to a relational table through batched prepared inserts.
    Connection options and credentials come from the caller."""
    df.write.mode("append").option("batchsize", str(batchsize)).jdbc(url, table, properties=properties)


class RowWriter(Protocol):
    def open(self, partition_id: int, attempt: int) -> None: ...
    def write(self, row) -> None: ...
    def close(self, failed: bool) -> None: ...


def write_with(df: DataFrame, make_writer: Callable[[], RowWriter]) -> None:
    """Pass every row to a user writer: opened per task, one call per row,
    closed at the task's end, also on failure."""

    def handle(rows):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        w = make_writer()
        w.open(ctx.partitionId() if ctx else 0, ctx.attemptNumber() if ctx else 0)
        failed = True
        try:
            for r in rows:
                w.write(r)
            failed = False
        finally:
            w.close(failed)

    df.foreachPartition(handle)


class FolderWriter:
    """A user writer that stores each task's rows as one JSON-lines file in a
    shared folder, new for each run, on any storage that Arrow reaches. It
    writes to an attempt-specific name and renames it to the partition's name
    on success, so a retried task replaces, never duplicates, its output."""

    def __init__(self, folder: str):
        self.folder = folder

    def open(self, partition_id: int, attempt: int) -> None:
        from pyarrow.fs import FileSystem

        self.fs, folder = FileSystem.from_uri(self.folder)
        self.fs.create_dir(folder)
        self.final = f"{folder}/part-{partition_id:05d}.jsonl"
        self.tmp = f"{folder}/.part-{partition_id:05d}.attempt-{attempt}"
        self.out = self.fs.open_output_stream(self.tmp)

    def write(self, row) -> None:
        import json

        self.out.write((json.dumps(row.asDict(), ensure_ascii=False) + "\n").encode())

    def close(self, failed: bool) -> None:
        self.out.close()
        if failed:
            self.fs.delete_file(self.tmp)
        else:
            self.fs.move(self.tmp, self.final)
