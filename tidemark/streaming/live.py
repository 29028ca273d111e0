"""Results that are corrected while their logs arrive.

Each job writes what a micro-batch adds or changes to a folder named for the
batch, or keeps its table in two folders by turns. A batch that is repeated after
a failure reads what the one before it left and replaces its own folder, so
nothing is lost or counted twice. The functions beside the jobs read the current
result.
"""

from __future__ import annotations

import time
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import joins as J
from tidemark.operators import lateness as L
from tidemark.operators import windows as W
from tidemark.streaming import keyed
from tidemark.streaming.jobs import CHECKPOINT_EVERY, batch_folder_sink

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _rocksdb(spark: SparkSession):
    """A job keeps the settings that it starts with."""
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before)


def start(stream: DataFrame, handle, checkpoint: str, available_now: bool = False, every: str = CHECKPOINT_EVERY) -> StreamingQuery:
    """Give each micro-batch of ``stream`` to ``handle(batch, batch_id)``, with
    state in RocksDB. With ``available_now`` the job ends with the input."""
    w = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(handle)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=every)
    with _rocksdb(stream.sparkSession):
        return w.start()


def start_peaks(readings: DataFrame, target: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Each sensor's three highest levels after every reading (see
    :func:`tidemark.streaming.keyed.peaks`)."""
    return start(keyed.peaks(readings), batch_folder_sink(target), checkpoint, available_now)


def start_arrival_timers(readings: DataFrame, target: str, checkpoint: str, every: str = "1 second") -> StreamingQuery:
    """Timers 5 s after each reading (see
    :func:`tidemark.streaming.keyed.arrival_timers`), into a Parquet sink. The
    clock is looked at ``every`` so often, and the job runs until it is stopped."""
    w = keyed.arrival_timers(readings).writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    with _rocksdb(readings.sparkSession):
        return w.trigger(processingTime=every).start()


def finish_timers(query: StreamingQuery) -> None:
    """Wait until a job with timers has read all that has arrived and no timer is
    pending, then stop it.

    A resumed job may first repeat a batch that was planned before it stopped.
    Only later batches look for new input, so the first one never ends the wait."""
    first = None
    while query.isActive:
        p = query.lastProgress
        first = first or p
        if p and p["timestamp"] != first["timestamp"] and not p["numInputRows"] and not sum(o["numRowsTotal"] for o in p["stateOperators"] if o["operatorName"].startswith("transformWithState")):
            break
        time.sleep(0.2)
    if query.exception():
        raise query.exception()
    query.stop()


# A table kept by changes ------------------------------------------------------


def changes_sink(target: str, keys: list[str], change: str = "change"):
    """A ``foreachBatch`` function that adds signed changes to a stored table.

    The table holds the sum of changes for each key. Batches write it to two
    folders by turns, each from the one before, so a repeated batch leaves it as
    it was. Keys at zero stay stored, but :func:`current_table` leaves them out.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.groupBy(*keys).agg(F.sum(change).alias(change))
        if batch_id:
            schema = rows.withColumn("batch", F.lit(0).cast("bigint")).schema
            before = batch.sparkSession.read.schema(schema).parquet(f"{target}/turn={(batch_id - 1) % 2}")
            rows = rows.unionByName(before.select(*keys, change)).groupBy(*keys).agg(F.sum(change).alias(change))
        rows.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(f"{target}/turn={batch_id % 2}")

    return write


def current_table(spark: SparkSession, target: str, change: str = "change") -> DataFrame:
    """The table that :func:`changes_sink` keeps, as of its last batch."""
    stored = spark.read.parquet(target)
    last = stored.agg(F.max("batch")).first()[0]
    return stored.where((F.col("batch") == F.lit(last)) & (F.col(change) != 0)).drop("batch", "turn")


def start_level_census(readings: DataFrame, target: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the number of sensors at each level (columns ``vc`` and ``change``
    of :func:`current_table`)."""
    return start(keyed.level_changes(readings), changes_sink(target, ["vc"]), checkpoint, available_now)


# Sessions ---------------------------------------------------------------------


def start_sessions(readings: DataFrame, target: str, checkpoint: str, gap_ms: int = 5000, delay_ms: int = 2000,
                   available_now: bool = False) -> StreamingQuery:
    """Sessions of each sensor's readings, closed by ``gap_ms`` without one,
    while the log arrives in ``seq`` order.

    A reading is late, and dropped, if its session alone would have ended
    ``delay_ms`` before the highest event time that arrived earlier. A batch
    merges its readings with the sessions that were open before it, as rows that
    last for a while, so a late reading can join two of them. Sessions that no
    accepted reading can reach any more are written once and let go.
    """
    session = "id string, first bigint, last bigint, n bigint, top bigint"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, rows = batch.sparkSession, batch.select("seq", "id", "ts")
        before = spark.createDataFrame([], session)
        if batch_id:
            before = spark.read.schema(session).parquet(f"{target}/open/{(batch_id - 1) % 2}")
        top = before.agg(F.max("top")).first()[0]
        if top is not None:  # stands for all readings before this batch
            rows = rows.unionByName(spark.createDataFrame([(-1, None, top)], rows.schema))
        highest = rows.agg(F.max("ts")).first()[0]
        rows = L.drop_behind(rows, "ts", gap_ms + delay_ms - 1).where("seq >= 0")
        one = rows.select("seq", "id", F.col("ts").alias("first"), F.col("ts").alias("last"), F.lit(1).cast("bigint").alias("n"))
        known = before.where("n > 0").select(F.lit(-1).cast("bigint").alias("seq"), "id", "first", "last", "n")
        both = one.unionByName(known).withColumn("until", F.col("last") + gap_ms)
        merged = W.interval_sessions(both, ["id"], "first", "until", "seq").groupBy("id", "session_start").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
        merged = merged.select("id", "first", "last", "n", F.lit(highest).cast("bigint").alias("top"))
        # kept even if all sessions are over: the highest event time
        mark = spark.createDataFrame([(None, None, None, 0, highest)], session)
        state = f"{target}/open/{batch_id % 2}"
        over = F.col("last") + gap_ms <= F.lit(highest) - (gap_ms + delay_ms)
        found = merged.withColumn("final", F.coalesce(over, F.lit(False)))
        batch_folder_sink(f"{target}/sessions")(found.drop("top"), batch_id)
        stored = spark.read.schema(found.drop("top").schema).parquet(f"{target}/sessions/batch={batch_id}")
        still = stored.where(~F.col("final")).select("id", "first", "last", "n", F.lit(highest).cast("bigint").alias("top"))
        still.unionByName(mark).write.mode("overwrite").parquet(state)

    return start(readings, handle, checkpoint, available_now)


def sessions(spark: SparkSession, target: str) -> DataFrame:
    """All sessions so far (``id``, ``first``, ``last`` and ``n``): those that
    are over, and the open ones as of the last batch."""
    found = spark.read.parquet(f"{target}/sessions")
    last = found.agg(F.max("batch")).first()[0]
    return found.where(F.col("final") | (F.col("batch") == F.lit(last))).drop("final", "batch")


# Control settings that arrive with the data -------------------------------------


def start_routing(readings: DataFrame, settings: DataFrame, target: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Find for each reading the control setting in force at its event time,
    while both logs arrive.

    A reading is given out at once with the setting known by then. When a
    setting arrives later than readings it applies to, those between it and the
    next known setting are looked at again, and what changes is written anew.
    """
    kept = ["change_id", "set_at", "value"]
    both = readings.select("seq", "id", "ts").unionByName(settings.select(*kept), allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            fresh = batch.where("set_at is not null").select(*kept)
            fresh.write.mode("overwrite").parquet(f"{target}/settings/batch={batch_id}")
            known = spark.read.parquet(f"{target}/settings").where(F.col("batch") <= batch_id).select(*kept)
            rows = batch.where("seq is not null").select("seq", "id", "ts")
            low, high = fresh.agg(F.min("set_at"), F.max("set_at")).first()
            if batch_id and low is not None:
                after = known.where(F.col("set_at") > high).agg(F.min("set_at")).first()[0]
                touched = spark.read.parquet(f"{target}/routed").where((F.col("batch") < batch_id) & (F.col("ts") >= low))
                touched = touched if after is None else touched.where(F.col("ts") < after)
                rows = rows.withColumn("old", F.lit(None).cast("struct<change_id: bigint>")).unionByName(
                    _latest(touched).select("seq", "id", "ts", F.struct("change_id").alias("old")))
            found = J.control_asof(rows, known.withColumn("setting", F.struct("change_id", "value")), "ts", "set_at", "change_id", "setting", "setting")
            if "old" in rows.columns:
                found = found.where(F.col("old").isNull() | ~F.col("old.change_id").eqNullSafe(F.col("setting.change_id")))
            found = found.select("seq", "id", "ts", F.col("setting.change_id").alias("change_id"), F.col("setting.value").alias("value"))
            batch_folder_sink(f"{target}/routed")(found, batch_id)
        finally:
            batch.unpersist()

    return start(both, handle, checkpoint, available_now)


def _latest(routed: DataFrame) -> DataFrame:
    last = routed.groupBy("seq").agg(F.max_by(F.struct("id", "ts", "change_id", "value"), "batch").alias("r"))
    return last.select("seq", "r.*")


def routed(spark: SparkSession, target: str) -> DataFrame:
    """Each reading with the ``change_id`` and ``value`` of its setting, as far
    as both logs have arrived."""
    return _latest(spark.read.parquet(f"{target}/routed"))


# A changed job that goes on from saved state --------------------------------------


def saved_counts(spark: SparkSession, checkpoint: str, name: str = "n") -> DataFrame:
    """The state of a stopped :func:`tidemark.streaming.jobs.start_keyed_count`
    as a table: its keys and their counts."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.*", F.col("value.count").alias(name))


def start_count_and_peak(readings: DataFrame, saved: str, target: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Readings per sensor, going on from the counts ``id`` and ``n`` stored in
    the folder ``saved``, with one more state column: the highest level read.

    The counts enter the job as its first rows. ``readings`` must begin where the
    job that saved them stopped. Current totals are the latest per sensor (see
    :func:`counts_and_peaks`).
    """
    first = readings.sparkSession.readStream.schema("id string, n bigint").parquet(saved)
    rows = readings.select("id", F.lit(1).cast("bigint").alias("n"), "vc").unionByName(first, allowMissingColumns=True)
    totals = rows.groupBy("id").agg(F.sum("n").alias("n"), F.max("vc").alias("peak"))
    w = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(batch_folder_sink(target))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=CHECKPOINT_EVERY)
    return w.start()


def counts_and_peaks(spark: SparkSession, target: str) -> DataFrame:
    last = spark.read.parquet(target).groupBy("id").agg(F.max_by(F.struct("n", "peak"), "batch").alias("t"))
    return last.select("id", "t.*")
