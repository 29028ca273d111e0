"""Round trips through the sources and sinks, with recording stand-ins for
external stores (there is no broker, hash store or search index here)."""

import glob
import json
import os
import uuid

from pyspark.sql import functions as F

from tidemark.plans import ingest
from tidemark.sinks import files as SK
from tidemark.sinks import stores
from tidemark.sources import custom
from tidemark.sources import files as SF
from tidemark.tables import load, schema_of, table_path


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_csv_export_round_trip(spark, sf0001, tmp_path):
    target = str(tmp_path / "csv")
    ingest.export_sensor_1_csv(spark, sf0001, target)
    back = SF.csv_table(spark, target, ingest.READING_SCHEMA)
    assert _rows(back) == _rows(ingest.sensor_1_records(spark, sf0001))
    text = "".join(open(f).read() for f in glob.glob(f"{target}/part-*"))
    assert not text.startswith("id,") and all(len(line.split(",")) == 3 for line in text.splitlines())


def test_csv_table_declared_in_sql(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("sensor_1,1,10\nsensor_2,2,\n")
    t = SF.declare_csv_table(spark, "sensor_csv_t", str(path), ingest.READING_SCHEMA)
    assert _rows(t) == [("sensor_1", 1, 10), ("sensor_2", 2, None)]


def test_jdbc_append_to_embedded_database(spark, sf0001):
    url = f"jdbc:derby:memory:tm{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    ingest.append_to_db(spark, sf0001, url, "readings", props, batchsize=100)
    back = spark.read.jdbc(url, "readings", properties=props)
    assert _rows(back) == _rows(ingest.db_records(spark, sf0001))


class RecordingHash:
    """Stands in for a key-value store: every HSET call is appended to a file."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")

    def hset(self, name, mapping):
        with open(self.path, "a") as fh:
            fh.write(json.dumps({"name": name, "mapping": mapping}) + "\n")

    def close(self):
        pass


def test_latest_upsert_into_hash(spark, sf0001, tmp_path):
    folder = str(tmp_path)
    for _ in range(2):  # a re-run leaves the same content
        ingest.upsert_latest(spark, sf0001, lambda: RecordingHash(folder), "sensors")
    content = {}
    for f in glob.glob(f"{folder}/*.jsonl"):
        for line in open(f):
            content.update(json.loads(line)["mapping"])
    latest = {r.id: r for r in ingest.latest_records(spark, sf0001).collect()}
    assert set(content) == set(latest)
    for k, v in content.items():
        assert json.loads(v) == {"id": k, "ts": latest[k].ts, "vc": latest[k].vc}


class RecordingBulk:
    """Stands in for a search index: every bulk request is appended to a file."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")

    def bulk(self, actions):
        with open(self.path, "a") as fh:
            fh.write(json.dumps(actions) + "\n")

    def close(self):
        pass


def test_document_index_bulks_of_two(spark, sf0001, tmp_path):
    folder = str(tmp_path)
    ingest.index_readings(spark, sf0001, lambda: RecordingBulk(folder), "sensors", bulk_size=2)
    docs = {}
    for f in glob.glob(f"{folder}/*.jsonl"):
        for line in open(f):
            req = json.loads(line)
            assert 1 <= len(req) <= 2
            for a in req:
                docs[a["_id"]] = json.loads(a["_source"])
    expected = {r.doc_id: {"id": r.doc_id, "ts": r.ts, "vc": r.vc} for r in ingest.document_records(spark, sf0001).collect()}
    assert docs == expected


def test_json_messages_parse_back(spark, sf0001):
    msgs = ingest.json_messages(spark, sf0001)
    back = ingest.parse_sensor_messages(msgs).select("seq", "id", "ts", "vc")
    assert _rows(back) == _rows(load(spark, sf0001, "sensor_readings").select("seq", "id", "ts", "vc"))
    assert msgs.where(F.col("value").contains('"vc":null')).count() == load(spark, sf0001, "sensor_readings").where("vc IS NULL").count()


def test_user_sink_leaves_no_duplicates_on_rerun(spark, sf0001, tmp_path):
    folder = str(tmp_path / "sink")
    for _ in range(2):
        ingest.write_through_user_sink(spark, sf0001, folder)
    rows = [json.loads(line) for f in glob.glob(f"{folder}/part-*.jsonl") for line in open(f)]
    got = sorted((r["id"], r["ts"], r["vc"]) for r in rows)
    assert got == _rows(ingest.sink_records(spark, sf0001))
    assert not glob.glob(f"{folder}/.part-*")


def test_labelled_outputs(spark, sf0001, tmp_path):
    from tidemark.plans.sensor_state import level_alert_outputs

    out = level_alert_outputs(spark, sf0001)
    SK.write_labelled(out, str(tmp_path / "out"))
    assert sorted(os.listdir(tmp_path / "out"))[:2] == ["_SUCCESS", "output=alert"] or os.path.isdir(tmp_path / "out" / "output=main")
    main = spark.read.parquet(str(tmp_path / "out" / "output=main"))
    assert main.count() == load(spark, sf0001, "sensor_readings").count()


def test_custom_source_batch_and_stream(spark, sf0001, tmp_path):
    batch = ingest.replayed_readings(spark, sf0001)
    assert _rows(batch.select("seq", "id", "ts", "vc")) == _rows(load(spark, sf0001, "sensor_readings").select("seq", "id", "ts", "vc"))
    custom.register(spark)
    stream = spark.readStream.format(custom.FORMAT).schema(schema_of("sensor_readings")).option("path", table_path(sf0001, "sensor_readings")).load()
    q = stream.writeStream.format("parquet").option("path", str(tmp_path / "s")).option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start()
    q.awaitTermination(120)
    assert spark.read.parquet(str(tmp_path / "s")).count() == batch.count()
