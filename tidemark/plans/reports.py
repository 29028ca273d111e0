"""Reports that join several logs: valid ad clicks, install attribution, order
settlement and hourly sensor health.

Jobs with a second output (a blacklist, receipts without a payment) write it
below a new folder of the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import has_text
from tidemark.functions.times import utc_day
from tidemark.operators import sequencing as S
from tidemark.plans.ingest import merged_readings
from tidemark.session import new_run_folder
from tidemark.sinks.files import stored
from tidemark.tables import load

CLICKS_A_DAY = 20
CREDIT_MS = 24 * 3600 * 1000
LATE_PAYMENT_S = 900
HOUR_MS = 3_600_000
#: Hours since the epoch whose start fits a timestamp's 64-bit microseconds.
LAST_HOUR = (2**63 - 1) // 1000 // HOUR_MS
GLITCHES = [9999, -1]


def repeat_clickers(clicks: DataFrame, most: int = CLICKS_A_DAY) -> DataFrame:
    """Users with over ``most`` clicks on one ad in one UTC day, and the
    arrival number of the first click beyond that."""
    keys = ["user_id", "ad_id", "day"]
    clicks = clicks.select("user_id", "ad_id", utc_day("ts").alias("day"), "seq")
    numbered = S.number_rows(clicks, S.plan(clicks, keys, ["seq"]), "place")
    return numbered.where(F.col("place") == most + 1).select(*keys, "seq")


def valid_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per province and ad, those of repeat clickers counted apart. The
    blacklist is written first and then tells which clicks to reject."""
    clicks = load(spark, data_dir, "ad_click_log")
    blacklist = stored(repeat_clickers(clicks), new_run_folder(spark, "blacklist")).withColumnRenamed("seq", "from_seq")
    judged = clicks.withColumn("day", utc_day("ts")).join(blacklist, ["user_id", "ad_id", "day"], "left")
    rejected = F.count_if(F.col("seq") >= F.col("from_seq"))
    return judged.groupBy("province", "ad_id").agg((F.count(F.lit(1)) - rejected).alias("valid"), rejected.alias("rejected"))


VALID_AD_CLICKS_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, ts // 86400 ORDER BY seq) AS n FROM ad_click_log)
SELECT province, ad_id, count(*) FILTER (n <= 20) AS valid, count(*) FILTER (n > 20) AS rejected FROM n GROUP BY province, ad_id
"""


def install_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each install with the last ad its user clicked in the 24 hours before.

    Clicks and installs of a user form one sequence by time, clicks first among
    equals; the latest click so far is a running maximum.
    """
    installs = load(spark, data_dir, "marketing_events").where("behavior = 'install'")
    installs = installs.select("user_id", F.col("ts").alias("at"), F.lit(1).alias("side"), "seq", "channel")
    clicks = load(spark, data_dir, "ad_click_log")
    clicks = clicks.select("user_id", (F.col("ts") * 1000).alias("at"), F.lit(0).alias("side"), "seq", "ad_id", "province")
    both = installs.unionByName(clicks, allowMissingColumns=True)
    click = F.when(F.col("side") == 0, F.struct("at", "seq", "ad_id", "province"))
    rows = S.running(both, S.plan(both, ["user_id"], ["at", "side", "seq"]), {"click": ("max", click)}).where("side = 1")
    credited = F.when(F.col("click.at") >= F.col("at") - CREDIT_MS, F.col("click"))
    rows = rows.select(F.col("seq").alias("install_seq"), "user_id", "channel", credited.alias("click"))
    return rows.select("install_seq", "user_id", "channel", F.col("click.seq").alias("click_seq"), "click.ad_id", "click.province")


INSTALL_ATTRIBUTION_SQL = """
SELECT m.seq AS install_seq, any_value(m.user_id) AS user_id, min(m.channel) AS channel, max_by(c.seq, (c.ts, c.seq)) AS click_seq,
       max_by(c.ad_id, (c.ts, c.seq)) AS ad_id, max_by(c.province, (c.ts, c.seq)) AS province
FROM marketing_events m LEFT JOIN ad_click_log c
  ON c.user_id = m.user_id AND c.ts * 1000 BETWEEN m.ts - 86400000 AND m.ts
WHERE m.behavior = 'install' GROUP BY m.seq
"""


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order from creation through payment to the provider's receipt.
    Receipts that belong to no payment are written apart, unchanged."""
    events, receipts = load(spark, data_dir, "order_events"), load(spark, data_dir, "receipts")
    first = lambda kind: F.min(F.when(F.col("event_type") == kind, F.col("event_time")))
    orders = events.groupBy("order_id").agg(first("create").alias("created_at"), first("pay").alias("paid_at"))
    payments = events.where((F.col("event_type") == "pay") & has_text("tx_id")).select("order_id", "tx_id").distinct()
    stored(receipts.join(payments, "tx_id", "left_anti").select(*receipts.columns), new_run_folder(spark, "orphan-receipts"))
    confirmed = receipts.where(has_text("tx_id")).groupBy("tx_id").agg(F.min("event_time").alias("at"))
    confirmed = payments.join(confirmed, "tx_id").groupBy("order_id").agg(F.min("at").alias("receipt_at"))
    status = F.when(F.col("paid_at").isNull(), "unpaid").when(F.col("receipt_at").isNull(), "unconfirmed").otherwise("settled")
    return orders.join(confirmed, "order_id", "left").select(
        "order_id", "created_at", "paid_at", "receipt_at", status.alias("status"),
        (F.col("paid_at") - F.col("created_at") >= LATE_PAYMENT_S).alias("late"),
    )


ORDER_SETTLEMENT_SQL = """
WITH o AS (SELECT order_id, min(event_time) FILTER (event_type = 'create') AS created_at,
                  min(event_time) FILTER (event_type = 'pay') AS paid_at FROM order_events GROUP BY order_id),
r AS (SELECT e.order_id, min(r.event_time) AS receipt_at FROM order_events e JOIN receipts r ON r.tx_id = e.tx_id
      WHERE e.event_type = 'pay' AND trim(e.tx_id) <> '' GROUP BY e.order_id)
SELECT o.order_id, created_at, paid_at, receipt_at,
       CASE WHEN paid_at IS NULL THEN 'unpaid' WHEN receipt_at IS NULL THEN 'unconfirmed' ELSE 'settled' END AS status,
       paid_at - created_at >= 900 AS late
FROM o LEFT JOIN r ON r.order_id = o.order_id
"""


def hourly_sensor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level, glitches and longest silence of each sensor and hour over the
    typed and the text feed, each reading counted once. Hours too far away for
    a timestamp keep their rows, with a null ``hour_start``."""
    hour = F.floor(F.col("ts") / HOUR_MS).alias("hour")
    feeds = merged_readings(spark, data_dir).where("ts is not null").select("id", hour, "ts", "vc")
    ordering = S.plan(feeds, ["id", "hour"], ["ts"])
    rows = S.running(feeds.distinct(), ordering, {"before": ("max", "ts")}, exclusive=True)
    glitch = F.col("vc").isin(GLITCHES)
    level = F.when(~glitch, F.col("vc"))
    report = rows.groupBy("id", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(glitch).alias("glitches"), F.min(level).alias("min_vc"), F.max(level).alias("max_vc"),
        F.avg(level).alias("avg_vc"), F.coalesce(F.max(F.col("ts") - F.col("before")), F.lit(0)).cast("long").alias("silence_ms"),
    )
    start = F.when(F.abs("hour") <= LAST_HOUR, F.timestamp_millis(F.try_multiply("hour", F.lit(HOUR_MS))))
    return report.select("id", start.alias("hour_start"), "n", "glitches", "min_vc", "max_vc", "avg_vc", "silence_ms")


HOURLY_SENSOR_REPORT_SQL = """
WITH f AS (SELECT id, ts, vc FROM sensor_readings
  UNION SELECT split_part(line, ',', 1), try_cast(split_part(line, ',', 2) AS BIGINT) * 1000, try_cast(split_part(line, ',', 3) AS INTEGER)
  FROM sensor_lines WHERE regexp_full_match(line, '[^,]+,-?[0-9]+,-?[0-9]+')
    AND abs(try_cast(split_part(line, ',', 2) AS HUGEINT)) <= 9223372036854775 AND try_cast(split_part(line, ',', 3) AS INTEGER) IS NOT NULL),
h AS (SELECT *, CAST(floor(ts / 3600000) AS BIGINT) AS h FROM f),
g AS (SELECT *, ts - lag(ts) OVER (PARTITION BY id, h ORDER BY ts) AS gap, CASE WHEN vc NOT IN (9999, -1) THEN vc END AS level FROM h)
SELECT id, make_timestamp(h * 3600000000) AS hour_start, count(*) AS n, count(*) FILTER (vc IN (9999, -1)) AS glitches,
       min(level) AS min_vc, max(level) AS max_vc, avg(level) AS avg_vc, coalesce(max(gap), 0) AS silence_ms
FROM g GROUP BY id, h
"""
