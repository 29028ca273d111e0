"""Ingest and delivery jobs for sensor readings.

Parsing jobs turn the raw text feed into typed readings and quarantine what
does not parse. Delivery jobs build exactly the records a sink receives
(CSV lines, JSON messages, latest-per-sensor upserts, documents) and hand
them to the writers in :mod:`tidemark.sinks`; the ``*_records`` functions
return those records so they can be checked before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.records import json_of
from tidemark.functions.text import parse_id_ts_vc
from tidemark.operators import transforms as T
from tidemark.operators import udfs as U
from tidemark.session import new_run_folder
from tidemark.sinks import stores
from tidemark.sinks.files import stored, write_headerless_csv
from tidemark.sources import custom
from tidemark.sources import files as SF
from tidemark.tables import SCHEMAS, load, schema_of, table_path

READING_SCHEMA = "id string, ts bigint, vc int"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``id, ts, vc`` plus ``reason`` (null when valid)."""
    return lines.select("*", parse_id_ts_vc("line").alias("_p")).select(
        *lines.columns, "_p.id", "_p.ts", "_p.vc", "_p.reason"
    )


def sensor_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sensor feed loaded into a table of typed readings; lines that do
    not parse go to a quarantine table beside it."""
    folder = new_run_folder(spark, "sensor-lines")
    stored(sensor_lines_quarantine(spark, data_dir), f"{folder}/quarantine")
    return stored(valid_lines(spark, data_dir), f"{folder}/readings")


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings from the valid lines of the raw sensor feed."""
    p = parse_lines(load(spark, data_dir, "sensor_lines"))
    return p.where(F.col("reason").isNull()).select("seq", "id", "ts", "vc")


def sensor_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the raw feed that do not parse, unchanged, with the reason."""
    p = parse_lines(load(spark, data_dir, "sensor_lines"))
    return p.where(F.col("reason").isNotNull()).select("seq", "line", "reason")


SENSOR_LINES_QUARANTINE_SQL = """
SELECT seq, line, reason FROM (
  SELECT seq, line, CASE
    WHEN line IS NULL OR line = '' THEN 'empty'
    WHEN len(string_split(line, ',')) <> 3 THEN 'field_count'
    WHEN split_part(line, ',', 1) = '' THEN 'empty_id'
    WHEN NOT regexp_full_match(split_part(line, ',', 2), '-?[0-9]+') THEN 'ts_not_integer'
    WHEN try_cast(split_part(line, ',', 2) AS BIGINT) IS NULL THEN 'ts_out_of_range'
    WHEN NOT regexp_full_match(split_part(line, ',', 3), '-?[0-9]+') THEN 'vc_not_integer'
    WHEN try_cast(split_part(line, ',', 3) AS INTEGER) IS NULL THEN 'vc_out_of_range'
  END AS reason FROM sensor_lines) WHERE reason IS NOT NULL
"""

_VALID_LINE = r"^[^,]+,-?[0-9]+,-?[0-9]+$"

SENSOR_LINES_INGEST_SQL = f"""
SELECT seq, split_part(line, ',', 1) AS id, CAST(split_part(line, ',', 2) AS BIGINT) AS ts,
       CAST(split_part(line, ',', 3) AS INTEGER) AS vc
FROM sensor_lines WHERE regexp_full_match(line, '{_VALID_LINE[1:-1]}')
  AND try_cast(split_part(line, ',', 2) AS BIGINT) IS NOT NULL AND try_cast(split_part(line, ',', 3) AS INTEGER) IS NOT NULL
"""


def merged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed feed and the parsed text feed as one stream of readings
    (text ``ts`` seconds scaled to milliseconds), duplicates kept."""
    typed = load(spark, data_dir, "sensor_readings").select("id", "ts", "vc")
    text = valid_lines(spark, data_dir).select("id", F.try_multiply("ts", F.lit(1000).cast("long")).alias("ts"), "vc")
    return T.union_all(typed, text)


MERGED_READINGS_SQL = """
SELECT id, ts, vc FROM sensor_readings
UNION ALL
SELECT split_part(line, ',', 1), CAST(split_part(line, ',', 2) AS BIGINT) * 1000, CAST(split_part(line, ',', 3) AS INTEGER)
FROM sensor_lines WHERE regexp_full_match(line, '[^,]+,-?[0-9]+,-?[0-9]+')
  AND try_cast(split_part(line, ',', 2) AS BIGINT) IS NOT NULL AND try_cast(split_part(line, ',', 3) AS INTEGER) IS NOT NULL
"""


def sensor_1_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of sensor exactly 'sensor_1' from the readings declared as a
    SQL table with their schema; these are the rows the CSV export inserts."""
    SF.declare_parquet_table(spark, "sensor_readings_src", table_path(data_dir, "sensor_readings"), SCHEMAS["sensor_readings"])
    return spark.sql("SELECT id, ts, vc FROM sensor_readings_src WHERE id = 'sensor_1'")


SENSOR_1_RECORDS_SQL = "SELECT id, ts, vc FROM sensor_readings WHERE id = 'sensor_1'"


def export_sensor_1_csv(spark: SparkSession, data_dir: str, target: str) -> None:
    """Insert sensor_1's readings into a headerless CSV table at ``target``."""
    write_headerless_csv(sensor_1_records(spark, data_dir), target)


def exported_sensor_1(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of a new CSV export of sensor_1's readings."""
    target = new_run_folder(spark, "sensor-csv")
    export_sensor_1_csv(spark, data_dir, target)
    return SF.csv_table(spark, target, READING_SCHEMA)


def db_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading as the (id, ts, vc) row appended to the relational table."""
    return load(spark, data_dir, "sensor_readings").select("id", "ts", "vc")


DB_RECORDS_SQL = "SELECT id, ts, vc FROM sensor_readings"


def append_to_db(spark: SparkSession, data_dir: str, url: str, table: str, properties: dict[str, str],
                 batchsize: int = 1000) -> None:
    """Append every reading to ``table`` through batched inserts."""
    stores.append_jdbc(db_records(spark, data_dir), url, table, properties, batchsize)


def latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest reading of each sensor by arrival, with its JSON payload."""
    r = load(spark, data_dir, "sensor_readings")
    last = stores.latest_per_key(r, "id", "seq", ["ts", "vc"])
    return last.select("id", "seq", "ts", "vc", json_of("id", "ts", "vc").alias("payload"))


LATEST_RECORDS_SQL = """
WITH l AS (SELECT id, max(seq) AS seq, arg_max(ts, seq) AS ts, arg_max(vc, seq) AS vc FROM sensor_readings GROUP BY id)
SELECT id, seq, ts, vc, CAST(json_object('id', id, 'ts', ts, 'vc', vc) AS VARCHAR) AS payload FROM l
"""


def upsert_latest(spark: SparkSession, data_dir: str, make_client, hash_name: str) -> None:
    """Keep each sensor's latest reading as JSON in the hash ``hash_name``."""
    stores.upsert_hash(latest_records(spark, data_dir), make_client, hash_name, "id", "payload")


def document_records(spark: SparkSession, data_dir: str, id_col: str = "id") -> DataFrame:
    """The final content of a search index fed every reading as a JSON document
    with its id from ``id_col``: the latest document per id."""
    r = load(spark, data_dir, "sensor_readings")
    last = stores.latest_per_key(r.withColumn("doc_id", F.col(id_col)), "doc_id", "seq", ["id", "ts", "vc"])
    return last.select("doc_id", "seq", "ts", "vc", json_of("id", "ts", "vc").alias("source"))


DOCUMENT_RECORDS_SQL = """
WITH l AS (SELECT id, max(seq) AS seq, arg_max(ts, seq) AS ts, arg_max(vc, seq) AS vc FROM sensor_readings GROUP BY id)
SELECT id AS doc_id, seq, ts, vc, CAST(json_object('id', id, 'ts', ts, 'vc', vc) AS VARCHAR) AS source FROM l
"""


def index_readings(spark: SparkSession, data_dir: str, make_client, index: str, id_col: str = "id",
                   bulk_size: int = 2) -> None:
    """Bulk-index every reading; later documents with the same id replace
    earlier ones, so only each id's latest document is sent."""
    stores.index_documents(document_records(spark, data_dir, id_col), make_client, index, "doc_id", "source", bulk_size)


def json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading as a keyless JSON message value."""
    r = load(spark, data_dir, "sensor_readings")
    return r.select("seq", json_of("id", "ts", "vc").alias("value"))


JSON_MESSAGES_SQL = "SELECT seq, CAST(json_object('id', id, 'ts', ts, 'vc', vc) AS VARCHAR) AS value FROM sensor_readings"


def parse_sensor_messages(messages: DataFrame) -> DataFrame:
    """Typed readings from JSON message values, one row per message."""
    from tidemark.sources.kafka import json_records

    return json_records(messages, READING_SCHEMA)


def csv_copy_values(lines: DataFrame) -> DataFrame:
    """The valid lines of a CSV feed re-encoded as ``id,ts,vc`` with plain
    decimal numbers; invalid lines are left out."""
    p = parse_lines(lines).where(F.col("reason").isNull())
    return p.select("seq", F.concat_ws(",", "id", F.col("ts").cast("string"), F.col("vc").cast("string")).alias("value"))


def line_topic_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy job applied to the whole feed (the stream form is in
    :mod:`tidemark.streaming.jobs`)."""
    return csv_copy_values(load(spark, data_dir, "sensor_lines"))


LINE_TOPIC_COPY_SQL = """
SELECT seq, split_part(line, ',', 1) || ',' || CAST(CAST(split_part(line, ',', 2) AS BIGINT) AS VARCHAR) || ','
       || CAST(CAST(split_part(line, ',', 3) AS INTEGER) AS VARCHAR) AS value
FROM sensor_lines WHERE regexp_full_match(line, '[^,]+,-?[0-9]+,-?[0-9]+')
  AND try_cast(split_part(line, ',', 2) AS BIGINT) IS NOT NULL AND try_cast(split_part(line, ',', 3) AS INTEGER) IS NOT NULL
"""


def replayed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings read back through the user-written parallel source, one
    task per Parquet row group."""
    custom.register(spark)
    r = spark.read.format(custom.FORMAT).schema(schema_of("sensor_readings")).option("path", table_path(data_dir, "sensor_readings")).load()
    return r.select("seq", "id", "ts", "vc", "pt")


REPLAYED_READINGS_SQL = "SELECT seq, id, ts, vc, pt FROM sensor_readings"


class PlusOne(U.TaskLifecycle):
    """Per-task map that adds 1 to the level and opens once for each task."""

    def open(self, partition_id: int, attempt: int) -> None:
        self.opened = partition_id

    def map(self, pdf):
        out = pdf[["seq", "id", "vc", "task_partition", "task_attempt"]].copy()
        out["vc_plus_one"] = (out["vc"].astype("Int64") + 1).astype("Int64")
        return out


def lifecycle_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings mapped by a per-task object with setup, teardown and task identity."""
    r = load(spark, data_dir, "sensor_readings").select("seq", "id", "vc")
    schema = "seq bigint, id string, vc int, task_partition int, task_attempt int, vc_plus_one bigint"
    return U.map_with_lifecycle(r, PlusOne, schema)


def sink_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading as the (id, ts, vc) row a user sink receives."""
    return load(spark, data_dir, "sensor_readings").select("id", "ts", "vc")


def write_through_user_sink(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Write every reading through :class:`tidemark.sinks.stores.FolderWriter`."""
    stores.write_with(sink_records(spark, data_dir), lambda: stores.FolderWriter(folder))


def written_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the user sink holds after every reading was written to a new folder."""
    folder = new_run_folder(spark, "user-sink")
    write_through_user_sink(spark, data_dir, folder)
    return spark.read.schema(READING_SCHEMA).json(folder)
