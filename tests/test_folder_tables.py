"""Jobs on tables stored as folders of part files, and safety of what exists."""

import pytest
from pyspark.sql import functions as F

from tidemark.plans import ingest, sensor_sql
from tidemark.sources import custom
from tidemark.tables import load, schema_of, table_path


@pytest.fixture(scope="module")
def folders(spark, sf0001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    for name in ("sensor_readings", "sensor_lines"):
        load(spark, sf0001, name).repartition(3).write.parquet(table_path(root, name))
    return root


@pytest.mark.parametrize("job", [ingest.replayed_readings, ingest.sensor_lines_ingest, sensor_sql.catalog_scan])
def test_part_files_give_the_same_rows(spark, sf0001, folders, job):
    one, many = job(spark, sf0001), job(spark, folders)
    assert one.count() == many.count() > 0
    assert one.exceptAll(many).isEmpty()


def test_source_keeps_its_place_when_an_earlier_name_arrives(spark, sf0001, tmp_path):
    rows, landing = load(spark, sf0001, "sensor_readings"), tmp_path / "landing"
    landing.mkdir()
    custom.register(spark)
    for name, half in (("b", 0), ("a", 1)):
        rows.where(F.col("seq") % 2 == half).toPandas().to_parquet(landing / f"{name}.parquet")
        stream = spark.readStream.format(custom.FORMAT).schema(schema_of("sensor_readings")).option("path", str(landing)).load()
        query = stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "state")).start(str(tmp_path / "out"))
        query.processAllAvailable()
        query.stop()
    found = spark.read.parquet(str(tmp_path / "out")).select("seq")
    assert sorted(r.seq for r in found.collect()) == sorted(r.seq for r in rows.select("seq").collect())


def test_lines_ending_in_a_line_break_are_not_valid(spark, tmp_path):
    # made up: a carriage return or line feed after the last field
    lines = [(1, "sensor_1,1,5\r"), (2, "sensor_1,1,5\n"), (3, "sensor_1,1,5")]
    spark.createDataFrame(lines, "seq long, line string").write.parquet(table_path(str(tmp_path), "sensor_lines"))
    assert [r.seq for r in ingest.sensor_lines_ingest(spark, str(tmp_path)).collect()] == [3]
    assert sorted(r.seq for r in ingest.sensor_lines_quarantine(spark, str(tmp_path)).collect()) == [1, 2]


def test_catalog_scan_leaves_existing_tables_alone(spark, sf0001):
    spark.sql("CREATE DATABASE IF NOT EXISTS sensor_logs")
    spark.range(7).write.mode("overwrite").saveAsTable("sensor_logs.sensor_readings")
    before = spark.catalog.currentCatalog(), spark.catalog.currentDatabase()
    assert sensor_sql.catalog_scan(spark, sf0001).count() == load(spark, sf0001, "sensor_readings").count()
    assert spark.table("sensor_logs.sensor_readings").count() == 7
    assert (spark.catalog.currentCatalog(), spark.catalog.currentDatabase()) == before
