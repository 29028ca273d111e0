"""A user-written parallel source: Parquet row groups replayed as records.

``RowGroupSource`` is a Python data source (``spark.read.format(...)``). Each
row group of the Parquet files under ``path`` is one input partition, read
by its own task with pyarrow and cast to the requested schema, so the source
scales with the number of row groups. ``path`` may be a local path or the
address of a store that pyarrow knows. Its stream reader remembers the files
that it has replayed, whatever their names, and keeps polling for new ones
until the query is stopped (cancelled).
"""

from __future__ import annotations

from dataclasses import dataclass
from fnmatch import fnmatch

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

FORMAT = "parquet_row_groups"


@dataclass
class RowGroup(InputPartition):
    path: str
    index: int


def _store(path: str):
    """The file system that holds ``path``, and the path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


def _files(path: str, pattern: str) -> list[str]:
    """Names of the Parquet files at ``path``, without those still written."""
    from pyarrow import fs

    store, place = _store(path)
    if store.get_file_info(place).type == fs.FileType.File:
        return [place]
    found = store.get_file_info(fs.FileSelector(place))
    return sorted(f.path for f in found if f.type == fs.FileType.File and f.base_name[0] not in "._" and fnmatch(f.base_name, pattern))


def _row_groups(path: str, files: list[str]) -> list[RowGroup]:
    import pyarrow.parquet as pq

    store, out = _store(path)[0], []
    for f in files:
        with store.open_input_file(f) as opened:
            out += [RowGroup(f, i) for i in range(pq.ParquetFile(opened).num_row_groups)]
    return out


def _read(path: str, part: RowGroup, schema: StructType):
    import pyarrow.parquet as pq

    with _store(path)[0].open_input_file(part.path) as opened:
        table = pq.ParquetFile(opened).read_row_group(part.index, columns=schema.names)
    yield from table.select(schema.names).cast(to_arrow_schema(schema)).to_batches()


class _Reader(DataSourceReader):
    def __init__(self, options, schema):
        self.path = options["path"]
        self.pattern = options.get("pattern", "*.parquet")
        self.schema = schema

    def partitions(self):
        return _row_groups(self.path, _files(self.path, self.pattern))

    def read(self, partition):
        return _read(self.path, partition, self.schema)


class _StreamReader(DataSourceStreamReader):
    def __init__(self, options, schema):
        self.path = options["path"]
        self.pattern = options.get("pattern", "*.parquet")
        self.schema = schema

    def initialOffset(self):
        return {"files": []}

    def latestOffset(self):
        return {"files": _files(self.path, self.pattern)}

    def partitions(self, start, end):
        replayed = set(start["files"])
        return _row_groups(self.path, [f for f in end["files"] if f not in replayed])

    def read(self, partition):
        return _read(self.path, partition, self.schema)

    def commit(self, end):
        pass


class RowGroupSource(DataSource):
    """Options: ``path`` (a Parquet file or folder), ``pattern`` (file glob in
    a folder, default ``*.parquet``). The schema must be given by the caller."""

    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        raise ValueError(f"{FORMAT} needs an explicit schema")

    def reader(self, schema):
        return _Reader(self.options, schema)

    def streamReader(self, schema):
        return _StreamReader(self.options, schema)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(RowGroupSource)
